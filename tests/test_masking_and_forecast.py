"""Masked addresses against plain SQL and a recursive split, and forecasts of series whose future is known."""

import os
import random
from datetime import date, timedelta

import pytest

from purchase_analytics.operators.broadcast import MAX_BROADCAST_ROWS_CONF
from purchase_analytics.plans import forecast, masking
from purchase_analytics.session import new_work_dir
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_masked_addresses_match_sql(spark, tables_dir):
    assert_same_rows(masking.run_mask_buyer_addresses(spark, tables_dir), tables_dir, masking.MASK_BUYER_ADDRESSES_SQL)


def split(addresses, least, first=0, prefix=0):
    half = 1 << (31 - prefix) if prefix < 32 else 0
    halves = [[a for a in addresses if (a >= first + half) == upper] for upper in (False, True)]
    if len(addresses) < least:
        return []
    if any(0 < len(h) < least for h in halves):
        return [(first, prefix)]
    return [n for upper, h in enumerate(halves) if h for n in split(h, least, first + upper * half, prefix + 1)]


@pytest.mark.parametrize("least", [2, 5])
def test_networks_match_a_recursive_split(spark, least):
    """Scattered addresses, crowded blocks, and groups that lie across the borders of blocks."""
    pick = random.Random(least)
    for scattered, crowded, size in [(0, 0, 0), (least - 1, 0, 0), (least, 0, 0), (300, 5, 40), (40, 30, 12), (0, 1, 3000)]:
        addresses = {pick.randrange(1 << 32) for _ in range(scattered)}
        for _ in range(crowded):
            centre, spread = pick.randrange(1 << 31), 1 << pick.randrange(5, 20)
            addresses |= {centre + pick.randrange(spread) for _ in range(size)}
        rows = spark.createDataFrame([(a,) for a in [*addresses, *addresses, None]], "address long")
        found = [tuple(r) for r in masking.shared_networks(rows, least).collect()]
        assert sorted(found) == sorted(split(sorted(addresses), least))


def test_few_buyers_are_not_shown(spark):
    rows = [("a", f"10.0.0.{i % 4}") for i in range(20)] + [("b", None), ("c", "10.0.0.256")]
    purchases = spark.createDataFrame(rows, "product_name string, client_ip_address string")
    shown = masking.mask_buyer_addresses(purchases, new_work_dir(spark, "networks")).collect()
    assert len(shown) == 22 and {r.network for r in shown} == {None}


def test_networks_too_many_to_broadcast(spark, tables_dir):
    spark.conf.set(MAX_BROADCAST_ROWS_CONF, "0")
    try:
        assert_same_rows(masking.run_mask_buyer_addresses(spark, tables_dir), tables_dir, masking.MASK_BUYER_ADDRESSES_SQL)
    finally:
        spark.conf.unset(MAX_BROADCAST_ROWS_CONF)


def test_forecast_finds_each_country_its_method(spark):
    """Made-up spending that is level, follows the week, or grows; the last day has hardly begun."""
    start, days = date(2021, 3, 1), 200
    series = {"level": lambda t: 500, "week": lambda t: 1000 if t % 7 < 5 else 100, "growth": lambda t: 100 + 10 * t + (70 if t % 7 == 2 else 0)}
    rows = [(str(start + timedelta(t)), name, value(t) if t < days else 1) for name, value in series.items() for t in range(days + 1)]
    rows += [(None, "level", 10 ** 9), ("no day", "level", 10 ** 9), ("2021-04-01", None, 10 ** 9)]
    found = forecast.forecast_spend(spark.createDataFrame(rows, "purchase_date string, country string, sum_price long")).collect()
    assert {r.country: r.method for r in found} == {"level": "average", "week": "weekday", "growth": "trend"}
    assert sorted((r.country, r.day) for r in found) == sorted((c, start + timedelta(days + i)) for c in series for i in range(28))
    for r in found:
        wanted = series[r.country]((r.day - start).days)
        assert abs(r.expected_spend - wanted) <= 0.02 * wanted + 1e-6 and r.usual_error <= 0.02 * wanted + 1e-6


def test_forecast_with_little_history(spark):
    schema = "purchase_date string, country string, sum_price long"
    assert forecast.forecast_spend(spark.createDataFrame([], schema)).count() == 0
    few = forecast.forecast_spend(spark.createDataFrame([("2021-03-01", "a", 10), ("2021-03-03", "a", 20)], schema)).collect()
    assert len(few) == 28 and {(r.method, r.expected_spend, r.usual_error) for r in few} == {("average", 5.0, None)}


def test_forecast_covers_every_located_country(spark, tables_dir):
    found = forecast.run_forecast_country_spend(spark, tables_dir).collect()
    countries = {r.country for r in found}
    assert countries and len(found) == 28 * len(countries) and all(r.expected_spend >= 0 for r in found)
