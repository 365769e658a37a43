from purchase_analytics.operators.cidr_join import choose_levels, expanded_rows
from purchase_analytics.session import checkpoint_root, ensure_database, new_work_dir


def test_work_dirs_are_unique_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second and first.startswith(root + "/job-") and second.startswith(root + "/job-")


def test_databases_live_under_the_checkpoint_root(spark):
    name = ensure_database(spark, "purchase_session_test")
    ensure_database(spark, "purchase_session_test")  # created only if absent
    location = spark.sql(f"DESCRIBE DATABASE {name}").where("info_name = 'Location'").first().info_value
    assert "/catalog/purchase_session_test" in location
    assert checkpoint_root(spark).replace("file:", "") in location.replace("file:", "")


def test_level_choice_edges():
    assert choose_levels({}) == []
    assert choose_levels({24: 10}) == [24]
    assert choose_levels({0: 1, 32: 5}, 1.0) == [0, 32]
    levels = choose_levels({8: 1, 24: 1000}, 2.0)
    assert levels == [8, 24] and expanded_rows({8: 1, 24: 1000}, levels) == 1001
    assert choose_levels({23: 100, 24: 100}, 2.0) == [24]
