import ipaddress
import random

import pytest
from pyspark.sql import functions as F

from purchase_analytics.operators.cidr_join import cidr_join
from purchase_analytics.operators.merge import merge_blocks
from purchase_analytics.plans import geo as g
from tests.oracle import assert_same_rows

CASES = [
    (g.run_canonical_block_ranges, g.CANONICAL_BLOCK_RANGES_SQL),
    (g.run_audit_geo_blocks, g.AUDIT_GEO_BLOCKS_SQL),
    (g.run_overlapping_blocks, g.OVERLAPPING_BLOCKS_SQL),
    (g.run_merge_country_subnets, g.MERGE_COUNTRY_SUBNETS_SQL),
    (g.run_merge_all_blocks, g.MERGE_ALL_BLOCKS_SQL),
    (g.run_merge_subnet_lists, g.MERGE_SUBNET_LISTS_SQL),
    (g.run_block_address_coverage_by_country, g.BLOCK_ADDRESS_COVERAGE_BY_COUNTRY_SQL),
    (g.run_join_blocks_to_countries, g.JOIN_BLOCKS_TO_COUNTRIES_SQL),
    (g.run_blocks_without_country, g.BLOCKS_WITHOUT_COUNTRY_SQL),
    (g.run_countries_without_blocks, g.COUNTRIES_WITHOUT_BLOCKS_SQL),
    (g.run_registered_country_mismatch, g.REGISTERED_COUNTRY_MISMATCH_SQL),
    (g.run_join_on_column_pairs, g.JOIN_ON_COLUMN_PAIRS_SQL),
    (g.run_cidr_join_purchases_blocks, g.CIDR_JOIN_PURCHASES_BLOCKS_SQL),
    (g.run_geolocate_purchases, g.GEOLOCATE_PURCHASES_SQL),
    (g.run_multiply_located_purchases, g.MULTIPLY_LOCATED_PURCHASES_SQL),
    (g.run_unlocated_purchases, g.UNLOCATED_PURCHASES_SQL),
    (g.run_purchases_in_subnet_lists, g.PURCHASES_IN_SUBNET_LISTS_SQL),
    (g.run_filter_purchases_in_subnet, g.FILTER_PURCHASES_IN_SUBNET_SQL),
    (g.run_daily_unlocated_share, g.DAILY_UNLOCATED_SHARE_SQL),
    (g.run_spend_share_by_block_size, g.SPEND_SHARE_BY_BLOCK_SIZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_geo_job_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    tables_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


ADDRESSES = ["10.0.0.0", "10.0.0.255", "10.0.1.0", "255.255.255.255", "0.0.0.0", "010.000.000.009",
             None, "1.2.3", "256.1.1.1", "::1", " 10.0.0.1", "10.0.0.1 ", "10.0.0.1\n", "+1.2.3.4"]
BLOCKS = ["10.0.0.9/24", "255.255.255.255/32", "0.0.0.0/0", "10.0.0.0/16", "10.0.0.0/33", None,
          "10.0.0.0", " 10.0.0.0/24", "10.0.0.0/24", "2001:db8::/32"]


def _brute_force_pairs():
    pairs = []
    for a in ADDRESSES:
        if a is None or a != a.strip() or a.count(".") != 3 or not all(
                p.isdigit() and p.isascii() and 1 <= len(p) <= 3 and int(p) <= 255 for p in a.split(".")):
            continue
        number = sum(int(p) << s for p, s in zip(a.split("."), (24, 16, 8, 0)))
        for b in BLOCKS:
            if b is None or "/" not in b or b != b.strip():
                continue
            base, prefix = b.split("/")
            if not prefix.isdigit() or int(prefix) > 32 or base.count(".") != 3 or not all(
                    p.isdigit() and 1 <= len(p) <= 3 and int(p) <= 255 for p in base.split(".")):
                continue
            net = ipaddress.ip_network(f"{'.'.join(str(int(x)) for x in base.split('.'))}/{prefix}",
                                       strict=False)
            if int(net.network_address) <= number <= int(net.broadcast_address):
                pairs.append((a, b))
    return sorted(pairs, key=str)


@pytest.mark.parametrize("max_rows", [0, 1000])
def test_cidr_join_edges_both_strategies(spark, max_rows):
    facts = spark.createDataFrame([(a,) for a in ADDRESSES], "client_ip_address string")
    blocks = spark.createDataFrame([(b,) for b in BLOCKS], "network string")
    got = cidr_join(facts, blocks, max_broadcast_rows=max_rows).collect()
    assert sorted([(r[0], r[1]) for r in got], key=str) == _brute_force_pairs()


def test_cidr_join_plans_no_nested_loop(spark, small_dir):
    from purchase_analytics.plans.reports import run_top_countries_by_spend
    plan = run_top_countries_by_spend(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "BatchEvalPython" not in plan


def _collapse(nets):
    return sorted(str(n) for n in ipaddress.collapse_addresses(
        [ipaddress.ip_network(n, strict=False) for n in nets]))


def test_merge_matches_ipaddress_collapse(spark):
    rng = random.Random(7)
    groups = []
    for gid in range(60):
        nets = []
        base = rng.choice([0, 10 << 24, 0xFFFF0000, 0x0A0A0000])
        for _ in range(rng.randint(1, 12)):
            prefix = rng.choice([8, 15, 16, 17, 23, 24, 25, 30, 31, 32])
            addr = (base + rng.randrange(0, 1 << 20)) & 0xFFFFFFFF
            nets.append(f"{ipaddress.ip_address(addr)}/{prefix}")
        groups.append((gid, nets))
    groups.append((999, ["10.0.0.0/25", "10.0.0.128/25"]))
    groups.append((998, ["10.0.1.0/24", "10.0.2.0/24"]))  # adjacent but not aligned
    groups.append((1000, ["0.0.0.0/0", "1.2.3.4/32"]))
    groups.append((1001, ["10.0.255.0/24", "10.1.0.0/24"]))  # adjacent across a /16 edge
    rows = [(gid, n) for gid, nets in groups for n in nets]
    df = spark.createDataFrame(rows, "gid long, network string")
    parsed = g._valid_ranges(df, "gid")
    got = {}
    for r in merge_blocks(parsed, ["gid"]).collect():
        got.setdefault(r["gid"], []).append(r["network"])
    for gid, nets in groups:
        assert sorted(got[gid]) == _collapse(nets), gid
    assert sorted(got[999]) == ["10.0.0.0/24"]
    assert sorted(got[998]) == ["10.0.1.0/24", "10.0.2.0/24"]


def test_merge_is_idempotent(spark, odd_dir):
    merged = g.run_merge_subnet_lists(spark, odd_dir)
    again = merged.groupBy("list_id").agg(F.collect_list("network").alias("subnets"))
    twice = g.merge_subnet_lists(again)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, twice.collect()))


def _brute_levels(histogram, max_expansion):
    from itertools import combinations
    from purchase_analytics.operators.cidr_join import expanded_rows
    lengths = sorted(histogram)
    budget = max(sum(histogram.values()), max_expansion * sum(histogram.values()))
    for k in range(1, len(lengths) + 1):
        feasible = [list(c) + [lengths[-1]] for c in combinations(lengths[:-1], k - 1)]
        costs = [expanded_rows(histogram, lv) for lv in feasible]
        if min(costs) <= budget:
            return k, min(costs)


def test_choose_levels_is_minimal_and_within_budget():
    from purchase_analytics.operators.cidr_join import choose_levels, expanded_rows
    rng = random.Random(3)
    for _ in range(200):
        lengths = rng.sample(range(33), rng.randint(1, 8))
        histogram = {p: rng.randint(1, 1000) for p in lengths}
        factor = rng.choice([1.0, 1.5, 2.0, 4.0])
        levels = choose_levels(histogram, factor)
        k, _ = _brute_levels(histogram, factor)
        assert len(levels) == k and levels[-1] == max(lengths)
        assert expanded_rows(histogram, levels) <= max(sum(histogram.values()), factor * sum(histogram.values()))


@pytest.mark.parametrize("factor", [1.0, 2.0, 64.0])
def test_cidr_join_same_pairs_for_any_expansion(spark, small_dir, factor):
    from purchase_analytics.sources import tables
    purchases = tables.purchase_events(spark, small_dir).select("client_ip_address")
    blocks = tables.geo_blocks(spark, small_dir).select("network")
    base = cidr_join(purchases, blocks, max_expansion=1.0).groupBy("client_ip_address", "network").count()
    other = cidr_join(purchases, blocks, max_expansion=factor).groupBy("client_ip_address", "network").count()
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, other.collect()))


def test_shuffle_fallback_spreads_hot_addresses(spark, monkeypatch):
    from purchase_analytics.operators import cidr_join as cj
    monkeypatch.setattr(cj, "HOT_ADDRESS_ROWS", 5)
    monkeypatch.setattr(cj, "ROWS_PER_SPLIT", 4)
    # Made-up facts: one hot address (with exact repeats), a few cold ones, odd rows.
    rows = [("10.0.0.7", i % 3) for i in range(40)] + [("10.0.1.1", 1), ("10.9.9.9", 2), (None, 3), ("bad", 4)]
    facts = spark.createDataFrame(rows, "client_ip_address string, v int")
    blocks = spark.createDataFrame([("10.0.0.0/24",), ("10.0.0.0/16",), ("10.0.0.0/16",), ("10.9.0.0/16",)],
                                   "network string")
    fallback = cidr_join(facts, blocks, max_broadcast_rows=0).groupBy("client_ip_address", "v", "network").count()
    broadcast = cidr_join(facts, blocks).groupBy("client_ip_address", "v", "network").count()
    assert sorted(map(tuple, fallback.collect())) == sorted(map(tuple, broadcast.collect()))
    assert cidr_join(facts, blocks, max_broadcast_rows=0).count() == 40 * 3 + 2 + 1
