import pytest
from pyspark.sql import functions as F

from purchase_analytics.plans import reports as r
from purchase_analytics.sources import tables


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_distinct_buyers_within_five_percent(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    exact = {row.country: row.buyers for row in r.run_distinct_buyers_per_country(spark, d).collect()}
    approx = {row.country: row.buyers_estimate for row in r.run_approx_distinct_buyers_per_country(spark, d).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_quantiles_rank_error(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    purchases = tables.purchase_events(spark, d)
    prices = {}
    for row in purchases.where(F.col("product_price").isNotNull()).select("product_category", "product_price").collect():
        prices.setdefault(row.product_category, []).append(row.product_price)
    got = {row.product_category: row for row in r.run_approx_price_quantiles_per_category(spark, d).collect()}
    assert set(got) == set(prices)
    for category, values in prices.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[category][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_top_products_bounds(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    purchases = tables.purchase_events(spark, d)
    n = purchases.count()
    counts = {row.product_name: row[1] for row in purchases.groupBy("product_name").count().collect()}
    ordered = sorted(counts.values(), reverse=True)
    tenth = ordered[min(9, len(ordered) - 1)]
    got = {row.product_name: row.purchases_estimate for row in r.run_approx_top_products(spark, d).collect()}
    assert len(got) == min(10, len(counts))
    assert all(abs(est - counts[name]) <= 0.001 * n for name, est in got.items())
    assert all(name in got for name, c in counts.items() if c > tenth + 0.002 * n)
    assert all(counts[name] >= tenth - 0.002 * n for name in got)


def test_approx_top_products_among_many_rare_ones(spark):
    rare = spark.range(300_000).select(F.concat(F.lit("rare"), "id").alias("product_name"))
    popular = spark.range(9_000).select(F.concat(F.lit("popular"), F.col("id") % 9).alias("product_name"))
    top = r.approx_top_products(rare.union(popular)).collect()
    assert len(top) == 10
    assert {(x.product_name, x.purchases_estimate) for x in top[:9]} == {(f"popular{i}", 1000.0) for i in range(9)}
