"""Lines kept once and visits of buyers, over many small batches of made-up lines and with stops in between."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from purchase_analytics.streaming import once, visits
from tests.oracle import assert_same_rows

START = datetime(2020, 1, 1, 23, 30)


def plain_once(rows, minutes=10):
    kept, last = set(), {}
    for at, line in sorted(rows, key=lambda r: (r[0], str(r[1]))):
        if line not in last or at - last[line] > timedelta(minutes=minutes):
            kept.add((at, line))
            last[line] = at
    return kept


def purchase(at, address, price=5):
    return (datetime(2020, 3, 1), f"item,{price},{at:%Y-%m-%d %H:%M:%S},books,{address}")


def test_buyer_sessions_match_sql(spark, small_dir):
    assert_same_rows(visits.run_buyer_sessions(spark, small_dir), small_dir, visits.BUYER_SESSIONS_SQL)


def test_lines_of_the_table_are_kept_once(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/purchase_lines.parquet").select(F.unix_micros("arrived_at"), "line").collect()
    wanted = plain_once([(START + timedelta(microseconds=t), line) for t, line in rows])
    found = once.run_stream_lines_once(spark, odd_dir).select(F.unix_micros("arrived_at"), "line").collect()
    assert len(found) == len(wanted) and {(START + timedelta(microseconds=t), line) for t, line in found} == wanted
