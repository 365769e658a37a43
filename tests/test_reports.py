import pytest

from purchase_analytics.plans import reports as r
from tests.oracle import assert_same_rows

CASES = [
    (r.run_purchases_per_category, r.PURCHASES_PER_CATEGORY_SQL),
    (r.run_purchases_per_category_product, r.PURCHASES_PER_CATEGORY_PRODUCT_SQL),
    (r.run_top_categories, r.TOP_CATEGORIES_SQL),
    (r.run_rank_products_within_category, r.RANK_PRODUCTS_WITHIN_CATEGORY_SQL),
    (r.run_top_products_per_category, r.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (r.run_category_revenue, r.CATEGORY_REVENUE_SQL),
    (r.run_price_stats_per_category, r.PRICE_STATS_PER_CATEGORY_SQL),
    (r.run_monthly_top_categories, r.MONTHLY_TOP_CATEGORIES_SQL),
    (r.run_daily_purchase_counts, r.DAILY_PURCHASE_COUNTS_SQL),
    (r.run_hourly_purchase_profile, r.HOURLY_PURCHASE_PROFILE_SQL),
    (r.run_top_buyers_by_spend, r.TOP_BUYERS_BY_SPEND_SQL),
    (r.run_spend_per_country, r.SPEND_PER_COUNTRY_SQL),
    (r.run_top_countries_by_spend, r.TOP_COUNTRIES_BY_SPEND_SQL),
    (r.run_top_countries_in_date_range, r.TOP_COUNTRIES_IN_DATE_RANGE_SQL),
    (r.run_top_countries_by_purchase_count, r.TOP_COUNTRIES_BY_PURCHASE_COUNT_SQL),
    (r.run_spend_per_continent, r.SPEND_PER_CONTINENT_SQL),
    (r.run_spend_per_country_per_day, r.SPEND_PER_COUNTRY_PER_DAY_SQL),
    (r.run_eu_spend_share, r.EU_SPEND_SHARE_SQL),
    (r.run_top_products_per_country, r.TOP_PRODUCTS_PER_COUNTRY_SQL),
    (r.run_top_categories_per_country, r.TOP_CATEGORIES_PER_COUNTRY_SQL),
    (r.run_distinct_buyers_per_country, r.DISTINCT_BUYERS_PER_COUNTRY_SQL),
    (r.run_top_countries_by_distinct_buyers, r.TOP_COUNTRIES_BY_DISTINCT_BUYERS_SQL),
    (r.run_spend_per_block, r.SPEND_PER_BLOCK_SQL),
    (r.run_proxy_and_satellite_spend, r.PROXY_AND_SATELLITE_SPEND_SQL),
    (r.run_spend_per_registered_country, r.SPEND_PER_REGISTERED_COUNTRY_SQL),
    (r.run_repeat_buyer_share_per_country, r.REPEAT_BUYER_SHARE_PER_COUNTRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    tables_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
