"""Incrementally maintained spending per (purchase_date, country).

A run takes the newly arrived purchases and all stored purchases (the new ones
included). It recomputes only the days the new rows touch, from every stored row
of those days, and replaces just those day partitions with a dynamic partition
overwrite. Re-running on the same input rewrites the same content. A day on which no
purchase can be located any more is replaced too: every day holds a row without
purchases, which readers leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from purchase_analytics.operators.geolocate import geolocate
from purchase_analytics.plans.oracle import LOCATED_CTE
from purchase_analytics.session import new_work_dir
from purchase_analytics.sources import tables

DAILY_COUNTRY_SPEND_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("purchases", T.LongType()),
    T.StructField("sum_price", T.LongType()),
    T.StructField("purchase_date", T.StringType()),
])


def daily_country_spend(stored: DataFrame, blocks: DataFrame, countries: DataFrame) -> DataFrame:
    located = geolocate(stored.where(F.col("purchase_date").isNotNull())
                        .select("product_price", "client_ip_address", "purchase_date"), blocks, countries)
    return located.groupBy("purchase_date", F.col("country_name").alias("country")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col("product_price").cast("bigint")).alias("sum_price"))


def refresh_daily_country_spend(new_rows: DataFrame, stored: DataFrame, blocks: DataFrame,
                                countries: DataFrame, table_path: str) -> None:
    """Replace the day partitions of ``table_path`` that ``new_rows`` touch."""
    days = new_rows.select("purchase_date").where(F.col("purchase_date").isNotNull()).distinct()
    affected = stored.join(F.broadcast(days) if _few_days(days) else days, "purchase_date", "left_semi")
    spend = daily_country_spend(affected, blocks, countries)
    touched = days.select(F.lit(None).cast("string").alias("country"), F.lit(0).cast("bigint").alias("purchases"),
                          F.lit(None).cast("bigint").alias("sum_price"), "purchase_date")
    (spend.select("country", "purchases", "sum_price", "purchase_date").union(touched)
     .repartition("purchase_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("purchase_date").parquet(table_path))


def _few_days(days: DataFrame, max_days: int = 100_000) -> bool:
    """Days are bounded by the calendar; the check still reads at most max_days + 1 rows."""
    return days.limit(max_days + 1).count() <= max_days


def read_daily_country_spend(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(DAILY_COUNTRY_SPEND_SCHEMA).parquet(table_path) \
        .where("purchases > 0").select("purchase_date", "country", "purchases", "sum_price")


def run_refresh_daily_country_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every stored purchase as newly arrived into a fresh table and return the table."""
    purchases = tables.purchase_events(spark, tables_dir)
    table_path = new_work_dir(spark, "daily-country-spend")
    refresh_daily_country_spend(purchases, purchases, tables.geo_blocks(spark, tables_dir),
                                tables.geo_countries(spark, tables_dir), table_path)
    return read_daily_country_spend(spark, table_path)


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same results, stated independently

REFRESH_DAILY_COUNTRY_SPEND_SQL = "WITH " + LOCATED_CTE + """
SELECT purchase_date, country_name AS country, count(*) AS purchases,
       CAST(sum(product_price) AS BIGINT) AS sum_price
FROM located WHERE purchase_date IS NOT NULL GROUP BY purchase_date, country_name
"""
