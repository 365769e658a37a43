"""Overlaps, list screening, the spending cube and strict mode against SQL and small made-up tables."""

from itertools import product

import pytest
from purchase_analytics.plans import breakdowns, overlaps
from tests.oracle import assert_same_rows

JOBS = {
    "flatten_overlapping_blocks": (overlaps.run_flatten_overlapping_blocks, overlaps.FLATTEN_OVERLAPPING_BLOCKS_SQL),
    "subnet_list_overlap": (overlaps.run_subnet_list_overlap, overlaps.SUBNET_LIST_OVERLAP_SQL),
    "screen_buyers_in_sql": (overlaps.run_screen_buyers_in_sql, overlaps.SCREEN_BUYERS_IN_SQL_SQL),
    "spend_cube": (breakdowns.run_spend_cube, breakdowns.SPEND_CUBE_SQL),
    "strict_country_spend": (breakdowns.run_strict_country_spend, breakdowns.STRICT_COUNTRY_SPEND_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_jobs_match_sql(spark, small_dir, odd_dir, name):
    run, sql = JOBS[name]
    for folder in (small_dir, odd_dir):
        assert_same_rows(run(spark, folder), folder, sql)


def test_cube_counts_buyers_without_repeating_their_rows(spark):
    rows = [(f"2020-0{1 + i % 2}-05" if i % 7 else None, [None, "", "Peru", "Chile"][i % 4], ["toys", None, "food"][i % 3], i if i % 5 else None, i % 11)
            for i in range(60)] * 2
    located = spark.createDataFrame(rows, "purchase_date string, country_name string, product_category string, product_price int, _ip_number long")
    groups = {}
    for date, country, category, price, buyer in rows:
        for by in product((False, True), repeat=3):
            key = tuple(v if own else None for own, v in zip(by, (date and date[:7], country, category)))
            groups.setdefault((*by, *key), []).append((price, buyer))
    cube = breakdowns.spend_cube(located)
    assert {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()} == {
        key: (len(own), sum(p for p, _ in own if p is not None) if any(p is not None for p, _ in own) else None, len({b for _, b in own}))
        for key, own in groups.items()}
    assert cube.count() == len(groups) and breakdowns.spend_cube(located.limit(0)).count() == 0
    repeated = [line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert repeated and not any("_ip_number" in line for line in repeated)


def test_longest_prefix_decides(spark):
    blocks = spark.createDataFrame([("10.0.0.0/8", 1), ("10.1.0.0/16", None), ("10.1.0.0/24", 1), ("10.1.0.0/24", 2),
                                    ("255.255.255.255/32", 3), ("11.0.0.0/8", 1), ("bad", 9)], "network string, geoname_id long")
    ten = 10 << 24
    assert sorted(tuple(r) for r in overlaps.flatten_overlapping_blocks(blocks).collect()) == [
        (ten, ten + 65536 + 255, 1), (ten + 65536 + 256, ten + 2 * 65536 - 1, None), (ten + 2 * 65536, (12 << 24) - 1, 1),
        (2 ** 32 - 1, 2 ** 32 - 1, 3)]
