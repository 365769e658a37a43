import pytest
from purchase_analytics.plans import quality as q
from tests.oracle import assert_same_rows

CASES = [
    (q.run_purchases_not_in_catalog, q.PURCHASES_NOT_IN_CATALOG_SQL),
    (q.run_unsold_products, q.UNSOLD_PRODUCTS_SQL),
    (q.run_catalog_price_drift, q.CATALOG_PRICE_DRIFT_SQL),
    (q.run_catalog_category_sizes, q.CATALOG_CATEGORY_SIZES_SQL),
    (q.run_purchase_row_quality, q.PURCHASE_ROW_QUALITY_SQL),
    (q.run_compare_tables_self, q.COMPARE_TABLES_SELF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_quality_job_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    tables_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def _row(df):
    r = df.collect()[0]
    return (r.same, r.reason, r.left_rows, r.right_rows, r.matched_rows)
