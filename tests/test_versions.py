"""Dimension histories, location by the block file of the day, and differences of tables, on made-up rows."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from purchase_analytics.functions.ipv4 import address_number, network_parts
from purchase_analytics.operators import differences

START = date(2020, 1, 1)


def snapshots(spark, seed=1, count=6):
    """Successive full files: some rows change, vanish, return or repeat."""
    pick = random.Random(seed)
    rows = [(f"10.{i}.{j}.0/{pick.choice((16, 20, 24))}", pick.choice((1, 2, 3, None)), None, None, 0, 0) for i in range(4) for j in range(6)]
    for number in range(count):
        held = [(n, pick.choice((1, 2)) if pick.random() < 0.2 else g, *rest) for n, g, *rest in rows for _ in range(pick.choice((1, 1, 1, 2, 0)))]
        yield START + timedelta(days=30 * number), held


@pytest.mark.parametrize("most_listed", [1000, 1])
def test_differences_of_tables(spark, monkeypatch, most_listed):
    monkeypatch.setattr(differences, "MOST_LISTED_KEYS", most_listed)
    pick = random.Random(5)
    rows = [(pick.choice((None, "a", "b", "")), pick.choice((None, 0, 1)), f"{i % 50:02}" if i % 50 else None) for i in range(5000)]
    changed = [r for i, r in enumerate(rows) if i != 77] + [("new", 1, "03"), ("new", 1, "03"), (None, 0, None)]
    left, right = (spark.createDataFrame(t, "name string, number int, day string").repartition(3) for t in (rows, changed))
    one, other = Counter(rows), Counter(changed)
    wanted = {r: (one[r], other[r]) for r in one | other if one[r] != other[r]}
    assert len(wanted) == 3
    assert {tuple(r)[:3]: tuple(r)[3:] for r in differences.row_differences(left, right, "day").collect()} == wanted
    assert {tuple(r)[:3]: tuple(r)[3:][::-1] for r in differences.row_differences(right, left, "day").collect()} == wanted
    assert differences.row_differences(left, left.repartition(5), "day").count() == 0


def test_equal_rows_are_not_compared(spark):
    """One changed row of 100,000 makes its bucket of its day's rows suspect, and no others."""
    rows = spark.range(100_000).selectExpr("id", "id % 10 as day")
    one, other = differences.suspect_rows(rows, rows.withColumn("id", F.when(F.col("id") == 5, -5).otherwise(F.col("id"))), "day", buckets=100)
    assert 2 <= one.count() + other.count() < 1000
