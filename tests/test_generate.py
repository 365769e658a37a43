from collections import Counter

from pyspark.sql import functions as F
from purchase_analytics.plans import generate as gen
from purchase_analytics.sources import tables


def test_same_rows_on_any_partitioning(spark, small_dir):
    catalog = tables.product_catalog(spark, small_dir)
    a = gen.generate_purchases(catalog, n=3000, seed=5, partitions=1)
    b = gen.generate_purchases(catalog.repartition(7), n=3000, seed=5, partitions=9)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = gen.generate_purchases(catalog, n=3000, seed=6, partitions=1)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_rows_follow_catalog_and_distributions(spark, small_dir):
    catalog = tables.product_catalog(spark, small_dir)
    rows = gen.generate_purchases(catalog, n=20000, seed=11)
    checked = rows.join(catalog, "product_name").select(
        F.array_contains("prices", F.col("product_price")).alias("price_ok"),
        F.array_contains("categories", F.col("product_category")).alias("cat_ok"))
    agg = checked.agg(F.count(F.lit(1)), F.min(F.col("price_ok").cast("int")),
                      F.min(F.col("cat_ok").cast("int"))).first()
    assert tuple(agg) == (20000, 1, 1)
    stats = rows.select("client_ip_address").collect()
    octets = [list(map(int, r.client_ip_address.split("."))) for r in stats]
    for i in range(4):
        mean = sum(o[i] for o in octets) / len(octets)
        assert abs(mean - 127.5) <= 0.02 * 127.5
    assert all(0 <= o <= 255 for row in octets for o in row)


def test_mean_offset_is_48_hours(spark, small_dir):
    catalog = tables.product_catalog(spark, small_dir)
    g = gen.truncated_normal(11, F.col("id"), 10.0)
    offsets = spark.range(200000).select((2.0 * (g + 10.0) / 10.0 * 24.0).alias("h")).agg(F.avg("h")).first()[0]
    assert abs(offsets - 48.0) <= 0.01 * 48.0


def test_product_choice_is_uniform(spark, small_dir):
    catalog = tables.product_catalog(spark, small_dir)
    n_products = catalog.count()
    n = 40 * n_products
    counts = Counter(r[0] for r in gen.generate_purchases(catalog, n=n, seed=3).select("product_name").collect())
    expected = n / n_products
    chi2 = sum((counts.get(p, 0) - expected) ** 2 / expected
               for p in [r[0] for r in catalog.select("product_name").collect()])
    dof = n_products - 1
    # 1% upper critical value of chi-square, Wilson-Hilferty approximation.
    z = 2.326
    critical = dof * (1 - 2 / (9 * dof) + z * (2 / (9 * dof)) ** 0.5) ** 3
    assert chi2 < critical


def test_generated_catalog_is_unique_bounded_and_reproducible(spark):
    catalog = gen.generate_catalog(spark, n_products=3000, n_categories=40, seed=4, wide_scale=True)
    rows = catalog.collect()
    names = [r.product_name for r in rows]
    assert len(names) == len(set(names)) == 3000
    assert all(5 <= len(n) <= 24 and n[0].isalpha() and n.isalnum() and n.isascii() for n in names)
    assert all(1 <= len(r.categories) <= 3 and len(set(r.categories)) == len(r.categories) for r in rows)
    assert all(5 <= len(c) <= 19 for r in rows for c in r.categories)
    assert len({c for r in rows for c in r.categories}) <= 40
    prices = [p for r in rows for p in r.prices]
    assert all(1 <= len(r.prices) <= 3 for r in rows) and all(0 <= p <= 4_000_000 for p in prices)
    assert abs(sum(prices) / len(prices) - 2_000_000) < 0.02 * 2_000_000
    again = gen.generate_catalog(spark, n_products=3000, n_categories=40, seed=4, wide_scale=True)
    assert sorted(map(str, again.repartition(5).collect())) == sorted(map(str, rows))
    narrow = gen.generate_catalog(spark, n_products=2000, n_categories=40, seed=4)
    narrow_prices = [p for r in narrow.collect() for p in r.prices]
    assert abs(sum(narrow_prices) / len(narrow_prices) - 500_000) < 0.02 * 500_000


def test_purchases_from_generated_catalog(spark):
    catalog = gen.generate_catalog(spark, n_products=500, n_categories=20, seed=8)
    purchases = gen.generate_purchases(catalog, n=5000, seed=8)
    checked = purchases.join(catalog, "product_name").where(
        F.array_contains("prices", F.col("product_price")) & F.array_contains("categories", F.col("product_category")))
    assert checked.count() == 5000


def test_large_catalogs_give_every_purchase_once_and_the_same_rows_again(spark):
    catalog = gen.generate_catalog(spark, n_products=20_000)
    first = gen.generate_purchases(catalog, partitions=2).collect()
    assert len({r.id for r in first}) == len(first) == 10_000
    again = gen.generate_purchases(catalog.repartition(13), partitions=5).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
