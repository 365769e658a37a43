import pytest
from pyspark.sql import functions as F
from purchase_analytics.plans import refresh
from purchase_analytics.session import new_work_dir
from purchase_analytics.sources import tables
from purchase_analytics.sources.jdbc import default_target, read_jdbc


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _inputs(spark, d):
    return tables.purchase_events(spark, d), tables.geo_blocks(spark, d), tables.geo_countries(spark, d)


def test_refresh_day_by_day_equals_one_run(spark, odd_dir):
    purchases, blocks, countries = _inputs(spark, odd_dir)
    one = new_work_dir(spark, "refresh-one")
    refresh.refresh_daily_country_spend(purchases, purchases, blocks, countries, one)
    split = new_work_dir(spark, "refresh-split")
    early = purchases.where(F.col("purchase_date") < "2019-07-01")
    refresh.refresh_daily_country_spend(early, early, blocks, countries, split)
    refresh.refresh_daily_country_spend(purchases.where(F.col("purchase_date") >= "2019-07-01"),
                                        purchases, blocks, countries, split)
    # A second run on the same input changes nothing.
    refresh.refresh_daily_country_spend(purchases, purchases, blocks, countries, split)
    assert _bag(refresh.read_daily_country_spend(spark, one)) == \
        _bag(refresh.read_daily_country_spend(spark, split))


def test_jdbc_round_trip_keeps_odd_text_and_reads_in_ranges(spark):
    from purchase_analytics.sources.jdbc import write_jdbc_create
    target = default_target(spark)
    # Made-up country names: commas, quotes, an apostrophe, accents, empty text.
    rows = [("Bonaire, Sint Eustatius and Saba", 10), ('The "Quoted" Isles', 20), ("Côte d'Ivoire", 30),
            ("", 40), ("Åland", 50)]
    df = spark.createDataFrame(rows, "country string, sum_price bigint")
    write_jdbc_create(df, target, "odd_names")
    back = read_jdbc(spark, target, "odd_names", ["country", "sum_price"])
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    ranged = read_jdbc(spark, target, "odd_names", partition_column="sum_price", lower=10, upper=50, partitions=3)
    assert ranged.rdd.getNumPartitions() == 3 and sorted(map(tuple, ranged.collect())) == sorted(rows)


def test_refresh_replaces_days_without_located_purchases(spark, odd_dir):
    purchases, countries = tables.purchase_events(spark, odd_dir), tables.geo_countries(spark, odd_dir)
    blocks = tables.geo_blocks(spark, odd_dir)
    fewer = blocks.where(F.col("network").startswith("1"))
    path, fresh = new_work_dir(spark, "refresh-shrunk"), new_work_dir(spark, "refresh-fresh")
    refresh.refresh_daily_country_spend(purchases, purchases, blocks, countries, path)
    refresh.refresh_daily_country_spend(purchases, purchases, fewer, countries, path)
    refresh.refresh_daily_country_spend(purchases, purchases, fewer, countries, fresh)
    assert _bag(refresh.read_daily_country_spend(spark, path)) == _bag(refresh.read_daily_country_spend(spark, fresh))
