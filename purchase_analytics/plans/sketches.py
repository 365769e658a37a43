"""Reports from mergeable sketches: buyers that categories share, and any range of days from daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.session import new_work_dir
from purchase_analytics.sources import tables

def _buyer() -> Column:
    """The address with a mark in front: sketches leave out empty text, which is a buyer like any other here."""
    return F.concat(F.lit("="), F.col("client_ip_address"))


# Buyers a theta sketch remembers (2^15): estimates are exact up to that number of buyers in both categories, and
# beyond it the standard error is at most 0.6% of the buyers of either.
THETA_LOG_ENTRIES = 15

# Groups of categories whose pairs are worked out together: every sketch is sent to this many groups of pairs.
PAIR_GROUPS = 8


def buyers_in_common(purchases: DataFrame, work_dir: str) -> DataFrame:
    """Estimated distinct buyers that each pair of categories shares: category_a, category_b, shared_estimate.

    Only sketches are compared, never sets of buyers. Null categories and buyers are left out; text is
    compared exactly. The sketches, one per category, are stored in ``work_dir`` first. Categories are hashed into
    groups, and each pair meets in the one place that its two groups name.
    """
    known = purchases.where(F.col("client_ip_address").isNotNull() & F.col("product_category").isNotNull())
    sketches = known.groupBy(F.col("product_category").alias("category")).agg(
        F.theta_sketch_agg(_buyer(), THETA_LOG_ENTRIES).alias("buyers"))
    sketches.write.parquet(work_dir)
    stored = purchases.sparkSession.read.parquet(work_dir).withColumn("group", F.pmod(F.xxhash64("category"), F.lit(PAIR_GROUPS)))
    other = F.explode(F.sequence(F.lit(0), F.lit(PAIR_GROUPS - 1))).alias("other")
    placed = stored.select("*", other).select("category", "buyers", "group", F.least("group", "other").alias("low"), F.greatest("group", "other").alias("high"))
    one, two = (placed.withColumnsRenamed({c: f"{c}_{side}" for c in ("category", "buyers", "group")}) for side in "ab")
    meet = (F.least("group_a", "group_b") == F.col("low")) & (F.greatest("group_a", "group_b") == F.col("high"))
    return one.join(two, ["low", "high"]).where(meet & (F.col("category_a") < F.col("category_b"))).select(
        "category_a", "category_b", F.theta_sketch_estimate(F.theta_intersection("buyers_a", "buyers_b")).cast("double").alias("shared_estimate"))


def run_buyers_in_common(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers_in_common(tables.purchase_events(spark, tables_dir), new_work_dir(spark, "category-buyers"))


# Sketch sizes of the daily summaries: distinct buyers within 0.8% and price ranks within about 0.7% (standard errors).
HLL_LOG_REGISTERS = 14
KLL_ENTRIES = 400


def write_daily_summaries(purchases: DataFrame, path: str) -> None:
    """Append one row per stored day and category: purchases, a sketch of its buyers and one of its prices.

    Summaries of further days can be appended; rows of one day that come later are merged on reading.
    """
    price = F.col("product_price").cast("bigint")
    purchases.where(F.col("purchase_date").isNotNull()).groupBy("purchase_date", "product_category").agg(
        F.count("*").alias("purchases"), F.count(price).alias("priced"),
        F.hll_sketch_agg(_buyer(), HLL_LOG_REGISTERS).alias("buyers"),
        F.kll_sketch_agg_bigint(price, KLL_ENTRIES).alias("prices")).write.mode("append").parquet(path)


def report_ranges(summaries: DataFrame, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """Purchases, estimated buyers, and median and 90th percentile price per category for ranges of days.

    Reads the summaries only. Both ends of a range (first_day, last_day) are included; ranges may overlap, and a buyer
    counts once in each. Prices are null where a category has none in the range.
    """
    asked = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in ranges])
    fitting = F.filter(asked, lambda r: F.col("purchase_date").between(r["first_day"], r["last_day"]))
    found = (summaries.where(F.col("purchase_date").between(min(a for a, _ in ranges), max(b for _, b in ranges)))
             .select("*", F.explode(fitting).alias("range")).groupBy("range", "product_category")
             .agg(F.sum("purchases").alias("purchases"), F.sum("priced").alias("priced"), F.hll_union_agg("buyers").alias("buyers"),
                  F.kll_merge_agg_bigint("prices", KLL_ENTRIES).alias("prices")))
    quantiles = [F.when(F.col("priced") > 0, F.kll_sketch_get_quantile_bigint("prices", F.lit(q)).cast("int")).alias(n) for q, n in ((0.5, "p50"), (0.9, "p90"))]
    return found.select(F.to_date("range.first_day").alias("first_day"), F.to_date("range.last_day").alias("last_day"), "product_category",
                        "purchases", F.hll_sketch_estimate("buyers").cast("double").alias("buyers_estimate"), *quantiles)


# A month, half a year across months, and a whole year.
REPORTED_RANGES = [("2019-03-01", "2019-03-31"), ("2019-03-15", "2019-09-14"), ("2019-01-01", "2019-12-31")]


def run_range_report_from_daily_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise every stored day once, then report three ranges of days from the summaries."""
    path = new_work_dir(spark, "daily-summaries")
    write_daily_summaries(tables.purchase_events(spark, tables_dir), path)
    return report_ranges(spark.read.parquet(path), REPORTED_RANGES)
