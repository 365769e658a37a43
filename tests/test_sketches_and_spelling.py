"""Sketch reports against exact counts, misspelt names against all pairs, and catalogs like a given one."""

import os
import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from purchase_analytics.operators.broadcast import MAX_BROADCAST_ROWS_CONF
from purchase_analytics.operators.spelling import close_names
from purchase_analytics.plans import generate, quality, sketches
from purchase_analytics.session import new_work_dir
from purchase_analytics.sources import tables
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_buyers_in_common_are_exact_for_few_buyers(spark, tables_dir):
    rows = duckdb.sql(f"""SELECT DISTINCT product_category, client_ip_address FROM '{tables_dir}/purchase_events.parquet'
        WHERE product_category IS NOT NULL AND client_ip_address IS NOT NULL""").fetchall()
    buyers = {}
    for category, buyer in rows:
        buyers.setdefault(category, set()).add(buyer)
    names = sorted(buyers, key=str.encode)
    wanted = {(a, b): len(buyers[a] & buyers[b]) for i, a in enumerate(names) for b in names[i + 1:]}
    found = sketches.run_buyers_in_common(spark, tables_dir).collect()
    assert len(found) == len(wanted) and {(r.category_a, r.category_b): r.shared_estimate for r in found} == wanted


def test_buyers_in_common_of_large_categories(spark):
    """Categories with 100,000 buyers each, of which they share a half, few or none."""
    ranges = {"a": 0, "b": 50_000, "c": 99_000, "d": 300_000}
    rows = spark.range(400_000).select("id", F.explode(F.array(*[F.when(F.col("id").between(s, s + 99_999), F.lit(n)) for n, s in ranges.items()])).alias("product_category"))
    found = sketches.buyers_in_common(rows.withColumn("client_ip_address", F.col("id").cast("string")), new_work_dir(spark, "buyers"))
    for r in found.collect():
        shared = max(0, 100_000 - abs(ranges[r.category_a] - ranges[r.category_b]))
        assert abs(r.shared_estimate - shared) <= 0.02 * (200_000 - shared)
    assert found.count() == 6


def test_reports_of_ranges_of_days(spark, tables_dir):
    found = {(str(r.first_day), str(r.last_day), r.product_category): r for r in sketches.run_range_report_from_daily_sketches(spark, tables_dir).collect()}
    keys = set()
    for first, last in sketches.REPORTED_RANGES:
        exact = duckdb.sql(f"""SELECT product_category, count(*), count(DISTINCT client_ip_address), list(product_price ORDER BY product_price)
            FROM '{tables_dir}/purchase_events.parquet' WHERE purchase_date BETWEEN '{first}' AND '{last}' GROUP BY 1""").fetchall()
        for category, purchases, buyers, prices in exact:
            keys.add((first, last, category))
            r = found[first, last, category]
            prices = [p for p in prices if p is not None]
            assert r.purchases == purchases and abs(r.buyers_estimate - buyers) <= 0.05 * buyers
            for q, price in ((0.5, r.p50), (0.9, r.p90)):
                if prices:
                    ranks = [i + 1 for i, p in enumerate(prices) if p == price]
                    assert ranks and min(abs(k - q * len(prices)) for k in ranks) <= 0.02 * len(prices) + 1
                else:
                    assert price is None
    assert set(found) == keys


def test_ranges_read_the_summaries_alone(spark, small_dir):
    """Summaries that were appended in two runs give the same report as those of one run."""
    purchases = tables.purchase_events(spark, small_dir)
    one, two = new_work_dir(spark, "summaries"), new_work_dir(spark, "summaries")
    sketches.write_daily_summaries(purchases, one)
    for part in (purchases.where("product_price % 2 = 0"), purchases.where("product_price % 2 <> 0 or product_price is null")):
        sketches.write_daily_summaries(part, two)
    exact = ["first_day", "product_category", "purchases"]
    a, b = (sketches.report_ranges(spark.read.parquet(p), [("2019-05-01", "2019-05-01"), ("2019-01-01", "2020-12-31")]) for p in (one, two))
    assert Counter(a.select(exact).collect()) == Counter(b.select(exact).collect())
    assert "purchase_events" not in a._jdf.queryExecution().toString()


def edits(text, pick, count):
    for _ in range(count):
        at, kind = pick.randint(0, len(text)), pick.randrange(3)
        text = text[:at] + (pick.choice("abcÄ中") if kind else "") + text[at + (kind != 1):]
    return text


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(last[j + 1] + 1, row[j] + 1, last[j] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most_broadcast", ["2000000", "0"])
def test_all_close_names_are_found(spark, most_broadcast):
    pick = random.Random(6)
    correct = ["".join(pick.choices("abcÄ中", k=pick.randint(0, 9))) for _ in range(120)] + ["a much longer name than the others", None]
    names = [edits(pick.choice(correct[:-1]), pick, pick.randint(0, 4)) for _ in range(150)] + ["long " * 5000, "", None]
    wanted = {(a, b): d for a in set(names) - {None} for b in set(correct) - {None} if abs(len(a) - len(b)) <= 2 and 0 < (d := plain_distance(a, b)) <= 2}
    spark.conf.set(MAX_BROADCAST_ROWS_CONF, most_broadcast)
    try:
        found = close_names(spark.createDataFrame([(n,) for n in names * 2], "name string"), "name",
                            spark.createDataFrame([(c,) for c in correct], "correct string"), "correct").collect()
    finally:
        spark.conf.unset(MAX_BROADCAST_ROWS_CONF)
    assert len(found) == len(wanted) and {(r.name, r.correct): r.distance for r in found} == wanted


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_unknown_products_match_sql(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same_rows(quality.run_match_unknown_products(spark, tables_dir), tables_dir, quality.MATCH_UNKNOWN_PRODUCTS_SQL)


def shares(rows):
    """Share of rows per category, number of categories and number of prices, and all prices."""
    counts = Counter(c for r in rows for c in set(r.categories)) + Counter(("categories", len(r.categories)) for r in rows) + Counter(("prices", len(r.prices)) for r in rows)
    return {k: n / len(rows) for k, n in counts.items()}, Counter(p for r in rows for p in r.prices)


def test_catalog_like_another(spark, small_dir):
    catalog = tables.product_catalog(spark, small_dir)
    given, made = catalog.collect(), generate.catalog_like(catalog).collect()
    assert len(made) == 10 * len(given) == len({r.product_name for r in made})
    assert all(re.fullmatch("[A-Za-z][A-Za-z0-9]{4,23}", r.product_name) for r in made)
    (one, prices), (other, more_prices) = shares(given), shares(made)
    assert one == pytest.approx(other) and more_prices == {p: 10 * n for p, n in prices.items()}
    assert len({(tuple(r.categories), tuple(r.prices)) for r in made}) > 5 * len(given)
    again = generate.catalog_like(catalog.repartition(5)).collect()
    assert sorted(again) == sorted(made) != sorted(generate.catalog_like(catalog, seed=7).collect())
    assert generate.catalog_like(catalog.limit(0)).count() == 0
