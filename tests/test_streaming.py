from collections import Counter
from datetime import datetime

import pytest
from purchase_analytics.streaming import live

# Made-up raw lines: a repeat, a late line for a day already stored, and rejects.
FIRST = [
    (datetime(2020, 1, 10, 12, 0, 5), "p1,10,2020-01-10 12:00:00,c1,1.2.3.4"),
    (datetime(2020, 1, 10, 12, 0, 6), "p1,10,2020-01-10 12:00:00,c1,1.2.3.4"),
    (datetime(2020, 1, 10, 12, 0, 7), "p 2,10,2020-01-10 12:00:00,c1,1.2.3.4"),
    (datetime(2020, 1, 10, 12, 0, 8), "p3,1.5,2020-01-10 12:00:00,c2,1.2.3.4"),
]
SECOND = [
    (datetime(2020, 1, 20, 8, 0, 0), "p4,7,2020-01-10 23:59:59,c2,5.6.7.8"),
    (datetime(2020, 1, 20, 8, 0, 1), "p5,7,2019-01-20 01:00:00,c2,5.6.7.8"),
    (datetime(2020, 1, 20, 8, 0, 2), "p6,7,2020-02-30 01:00:00,c2,5.6.7.8"),
    (datetime(2020, 1, 20, 8, 0, 3), ""),
    (datetime(2020, 1, 20, 8, 0, 4), 'p7,7,2020-01-20 08:00:00,say "hi", 5.6.7.8 \r'),
]
# CSV readers turn a carriage return inside a quoted value into a line feed, so
# the CSV store is checked with a quoted value but no carriage return.
CSV_LINES = FIRST + SECOND[:-1] + [(datetime(2020, 1, 20, 8, 0, 5), 'p8,7,2020-01-20 08:00:00,say "hi", 5.6.7.8 ')]


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_located_streams_run_past_the_broadcast_bound(spark, odd_dir):
    expected = sorted(map(tuple, live.run_stream_spend_per_country(spark, odd_dir).collect()), key=repr)
    spark.conf.set("spark.purchase_analytics.maxBroadcastRows", "0")
    try:
        assert sorted(map(tuple, live.run_stream_spend_per_country(spark, odd_dir).collect()), key=repr) == expected
    finally:
        spark.conf.unset("spark.purchase_analytics.maxBroadcastRows")
