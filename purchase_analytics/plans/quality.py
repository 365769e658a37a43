"""Data-quality jobs: purchase rows against the catalog, row health per day, table equality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.functions.ipv4 import address_number
from purchase_analytics.operators.broadcast import has_at_most
from purchase_analytics.operators.compare import compare_tables
from purchase_analytics.operators.spelling import close_names
from purchase_analytics.plans.oracle import PURCHASES_CTE
from purchase_analytics.sources import tables

PURCHASE_EVENT_COLUMNS = ["product_name", "product_price", "purchase_time", "product_category",
                          "client_ip_address", "purchase_date"]


def purchases_not_in_catalog(purchases: DataFrame, catalog: DataFrame,
                             max_broadcast_rows: int | None = None) -> DataFrame:
    """Purchase rows by first mismatch with their catalog row: unknown_product, category, price.

    Purchases are counted per (name, category, price) before the join, so a hot
    product is a handful of rows by the time it meets the catalog.
    """
    combos = purchases.groupBy("product_name", "product_category", "product_price") \
        .agg(F.count(F.lit(1)).alias("n"))
    offered = catalog.select("product_name", "categories", "prices", F.lit(True).alias("_known"))
    if has_at_most(offered, max_broadcast_rows):
        offered = F.broadcast(offered)
    checked = combos.join(offered, "product_name", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_product"))
              .when(F.col("product_category").isNull()
                    | ~F.coalesce(F.array_contains("categories", F.col("product_category")), F.lit(False)),
                    F.lit("category"))
              .when(F.col("product_price").isNull()
                    | ~F.coalesce(F.array_contains("prices", F.col("product_price")), F.lit(False)),
                    F.lit("price")))
    return (checked.select(reason.alias("reason"), "n").where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.sum("n").alias("purchases")))


def match_unknown_products(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog products that unknown names in raw lines probably misspell, numbered by closeness.

    A name is the text before a line's first comma. Per distinct name that is no product: how many lines have it, and every
    product that is one or two inserted, deleted or replaced characters away, ties in the order of product names.
    """
    name = F.substring_index("line", ",", 1).alias("name")
    unknown = lines.where(F.col("line").isNotNull()).groupBy(name).agg(F.count("*").alias("lines")) \
        .join(catalog.select(F.col("product_name").alias("name")), "name", "left_anti")
    close = close_names(unknown, "name", catalog, "product_name")
    order = Window.partitionBy("name").orderBy("distance", "product_name")
    return close.join(unknown, "name").select("name", "lines", "product_name", "distance", F.row_number().over(order).alias("rank"))


def catalog_price_drift(purchases: DataFrame, catalog: DataFrame,
                        max_broadcast_rows: int | None = None) -> DataFrame:
    """Per catalog product with priced purchases: how far purchase prices stray from catalog prices.

    purchases (rows with a price), off_catalog (rows whose price is none of the
    product's catalog prices) and max_drift (the largest distance from a purchase
    price to the nearest catalog price; 0 when all match). Purchases are counted
    per (name, price) first, so each distinct price is compared once.
    """
    prices = purchases.where(F.col("product_price").isNotNull()) \
        .groupBy("product_name", "product_price").agg(F.count(F.lit(1)).alias("n"))
    offered = catalog.select("product_name", "prices")
    if has_at_most(offered, max_broadcast_rows):
        offered = F.broadcast(offered)
    nearest = F.array_min(F.transform("prices", lambda c: F.abs(c.cast("bigint") - F.col("product_price"))))
    checked = prices.join(offered, "product_name").select("product_name", "n", nearest.alias("drift"))
    return checked.groupBy("product_name").agg(
        F.sum("n").alias("purchases"),
        F.coalesce(F.sum(F.when(F.col("drift") > 0, F.col("n"))), F.lit(0).cast("bigint")).alias("off_catalog"),
        F.max("drift").alias("max_drift"))


def unsold_products(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog products no purchase names exactly, with the size of their category list."""
    sold = purchases.select("product_name").distinct()
    return catalog.join(sold, "product_name", "left_anti") \
        .select("product_name", F.size("categories").alias("categories_count"))


def catalog_category_sizes(catalog: DataFrame) -> DataFrame:
    """Catalog products offered under each category."""
    return catalog.select(F.explode("categories").alias("category")) \
        .groupBy("category").agg(F.count(F.lit(1)).alias("products"))


PLAIN_TIME_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def purchase_row_quality(purchases: DataFrame) -> DataFrame:
    """Per stored day: rows, priced, valid address, plain time, with category, distinct rows."""
    def flag(condition):
        return F.count(F.when(condition, F.lit(1)))

    category = F.col("product_category")
    return purchases.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("product_price").alias("priced"),
        flag(address_number("client_ip_address").isNotNull()).alias("valid_address"),
        flag(F.col("purchase_time").rlike(PLAIN_TIME_PATTERN)).alias("plain_time"),
        flag(category.isNotNull() & (category != "")).alias("with_category"),
        F.countDistinct(F.struct(*PURCHASE_EVENT_COLUMNS)).alias("distinct_rows"))


def compare_table_with_itself(df: DataFrame, columns: list[str]) -> DataFrame:
    """The set rule and multiset equality of a table against itself, one row per mode."""
    return compare_tables(df, columns, df, columns, multiset=None)


def run_match_unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_unknown_products(tables.purchase_lines(spark, tables_dir), tables.product_catalog(spark, tables_dir))


def run_purchases_not_in_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases_not_in_catalog(tables.purchase_events(spark, tables_dir),
                                    tables.product_catalog(spark, tables_dir))


def run_catalog_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_price_drift(tables.purchase_events(spark, tables_dir),
                               tables.product_catalog(spark, tables_dir))


def run_unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unsold_products(tables.purchase_events(spark, tables_dir), tables.product_catalog(spark, tables_dir))


def run_catalog_category_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_category_sizes(tables.product_catalog(spark, tables_dir))


def run_purchase_row_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_row_quality(tables.purchase_events(spark, tables_dir))


def run_compare_tables_self(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_table_with_itself(tables.purchase_events(spark, tables_dir), PURCHASE_EVENT_COLUMNS)


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same results, stated independently

MATCH_UNKNOWN_PRODUCTS_SQL = """
WITH n AS (SELECT split_part(line, ',', 1) AS name, count(*) AS lines FROM purchase_lines GROUP BY 1),
d AS (SELECT name, lines, product_name, CAST(levenshtein(name, product_name) AS INTEGER) AS distance
      FROM n JOIN product_catalog c ON abs(length(name) - length(product_name)) <= 2
      WHERE name NOT IN (SELECT product_name FROM product_catalog))
SELECT *, CAST(row_number() OVER (PARTITION BY name ORDER BY distance, product_name) AS INTEGER) AS rank FROM d WHERE distance <= 2
"""

PURCHASES_NOT_IN_CATALOG_SQL = """
SELECT reason, count(*) AS purchases FROM (
  SELECT CASE WHEN c.product_name IS NULL THEN 'unknown_product'
              WHEN p.product_category IS NULL OR NOT coalesce(list_contains(c.categories, p.product_category), false)
                THEN 'category'
              WHEN p.product_price IS NULL OR NOT coalesce(list_contains(c.prices, p.product_price), false)
                THEN 'price' END AS reason
  FROM purchase_events p LEFT JOIN product_catalog c ON p.product_name = c.product_name) t
WHERE reason IS NOT NULL GROUP BY reason
"""

UNSOLD_PRODUCTS_SQL = """
SELECT product_name, CAST(len(categories) AS INTEGER) AS categories_count FROM product_catalog c
WHERE NOT EXISTS (SELECT 1 FROM purchase_events p WHERE p.product_name = c.product_name)
"""

CATALOG_CATEGORY_SIZES_SQL = """
SELECT category, count(*) AS products FROM (SELECT unnest(categories) AS category FROM product_catalog) t
GROUP BY category
"""

PURCHASE_ROW_QUALITY_SQL = "WITH " + PURCHASES_CTE + """,
d AS (SELECT purchase_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM purchase_events) x
      GROUP BY purchase_date)
SELECT q.purchase_date, rows, priced, valid_address, plain_time, with_category, d.distinct_rows
FROM (SELECT purchase_date, count(*) AS rows, count(product_price) AS priced,
             count(ip_num) AS valid_address,
             count(*) FILTER (WHERE regexp_full_match(purchase_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')) AS plain_time,
             count(*) FILTER (WHERE product_category IS NOT NULL AND product_category <> '') AS with_category
      FROM p GROUP BY purchase_date) q
JOIN d ON q.purchase_date IS NOT DISTINCT FROM d.purchase_date
"""

COMPARE_TABLES_SELF_SQL = """
WITH n AS (SELECT count(*) AS c FROM purchase_events),
s AS (SELECT count(*) AS m FROM (SELECT DISTINCT * FROM purchase_events) a
      JOIN (SELECT DISTINCT * FROM purchase_events) b
        ON a.product_name = b.product_name AND a.product_price = b.product_price
       AND a.purchase_time = b.purchase_time AND a.product_category = b.product_category
       AND a.client_ip_address = b.client_ip_address AND a.purchase_date = b.purchase_date)
SELECT 'set' AS mode, s.m = n.c AS same, CASE WHEN s.m <> n.c THEN 'content' END AS reason,
       n.c AS left_rows, n.c AS right_rows, s.m AS matched_rows FROM n, s
UNION ALL
SELECT 'multiset', true, NULL, n.c, n.c, n.c FROM n
"""

CATALOG_PRICE_DRIFT_SQL = """
SELECT p.product_name, count(*) AS purchases,
       count(*) FILTER (WHERE d > 0) AS off_catalog, max(d) AS max_drift
FROM (SELECT p.product_name, list_min(list_transform(c.prices, lambda x: abs(CAST(x AS BIGINT) - p.product_price))) AS d
      FROM purchase_events p JOIN product_catalog c ON p.product_name = c.product_name
      WHERE p.product_price IS NOT NULL) p
GROUP BY p.product_name
"""
