"""Running aggregates over the raw purchase stream.

Each aggregate is a stateful streaming aggregation in update mode: a micro-batch
emits only the keys it changed. ``foreachBatch`` appends them under
``changes/batch_id=<n>``; the current result is the newest row per key, and is itself
stored now and then, so that reading it does not take all changes. A retried batch
recomputes the same rows from the checkpointed state, so a repeat append only
adds identical copies, and reading the newest row per key stays exact across
restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.functions.ipv4 import duckdb_address_number
from purchase_analytics.functions.lines import accepted_purchases, rejected_lines
from purchase_analytics.operators.geolocate import geolocate
from purchase_analytics.plans.lines import ACCEPTED_LINES_SQL, REJECT_REASON_SQL
from purchase_analytics.plans.oracle import BLOCKS_CTE
from purchase_analytics.session import new_work_dir
from purchase_analytics.sources import tables
from purchase_analytics.streaming.ingest import read_purchase_stream, table_stream_source


def run_update_stream(aggregated: DataFrame, out_dir: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None,
                      keys: Sequence[str] = (), snapshot_every: int = 100):
    """Start an update-mode query appending each batch's changed rows under changes/batch_id=<n>.

    With ``available_now`` it processes what has arrived and stops; otherwise it
    keeps running, triggered every ``processing_time`` (e.g. '1 minute') if given.
    Given the grouping ``keys``, it stores the current result under snapshots/ after every
    ``snapshot_every`` batches, so that readers need no change older than that.
    """
    spark = aggregated.sparkSession
    values = [c for c in aggregated.columns if c not in keys]
    empty = spark.createDataFrame([], aggregated.schema)
    for part in ("changes", "snapshots"):
        empty.write.mode("append").parquet(f"{out_dir}/{part}/batch_id=-1")

    def publish(batch: DataFrame, batch_id: int) -> None:
        if keys and batch_id and batch_id % snapshot_every == 0:
            read_latest(spark, out_dir, keys, values).write.mode("append").parquet(f"{out_dir}/snapshots/batch_id={batch_id - 1}")
        batch.write.mode("append").parquet(f"{out_dir}/changes/batch_id={batch_id}")

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_latest(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Newest row per key over the last snapshot and the batches after it.

    A snapshot counts once changes of a later batch are stored, as it was complete before them.
    """
    changes, snapshots = (spark.read.parquet(f"{out_dir}/{part}") for part in ("changes", "snapshots"))
    last_change = changes.agg(F.max("batch_id")).first()[0]
    snapshot = snapshots.where(F.col("batch_id") < F.lit(last_change)).agg(F.max("batch_id")).first()[0]
    batches = changes if snapshot is None else changes.where(F.col("batch_id") > snapshot).unionByName(
        snapshots.where(F.col("batch_id") == snapshot))
    newest = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _run(spark: SparkSession, name: str, aggregated: DataFrame, keys: list[str],
         values: list[str]) -> DataFrame:
    work = new_work_dir(spark, name)
    query = run_update_stream(aggregated, f"{work}/result", f"{work}/checkpoint", keys=keys)
    query.awaitTermination()
    return read_latest(spark, f"{work}/result", keys, values)


def _accepted_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_purchase_stream(spark, table_stream_source(tables_dir, "purchase_lines"))
    return accepted_purchases(lines, keep=("arrived_at",))


def utc_day(timestamp_col: str):
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(timestamp_col), F.current_timezone()))


def stream_spend_per_country(accepted: DataFrame, blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Pairs and spend per country of accepted purchases; blocks and countries are static."""
    located = geolocate(accepted.select("product_price", "client_ip_address"), blocks, countries)
    return located.groupBy(F.col("country_name").alias("country")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col("product_price").cast("bigint")).alias("sum_price"))


def stream_hourly_country_spend(accepted: DataFrame, blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Pairs and spend per event day, event hour and country; late lines update their own hour."""
    located = geolocate(accepted.select("product_price", "client_ip_address", "purchase_date",
                                        F.substring("purchase_time", 1, 2).cast("int").alias("hour")),
                        blocks, countries)
    return located.groupBy("purchase_date", "hour", F.col("country_name").alias("country")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col("product_price").cast("bigint")).alias("sum_price"))


def stream_category_counts(accepted: DataFrame) -> DataFrame:
    """Purchases per event day and category; a late line updates its own day."""
    return accepted.groupBy("purchase_date", "product_category").agg(F.count(F.lit(1)).alias("purchases"))


def stream_late_arrivals(accepted: DataFrame) -> DataFrame:
    """Accepted lines per whole-day lateness: arrival day (UTC) minus event day."""
    late = F.datediff(utc_day("arrived_at"), F.col("purchase_date")).alias("late_days")
    return accepted.groupBy(late).agg(F.count(F.lit(1)).alias("lines"))


def stream_line_occurrences(lines: DataFrame) -> DataFrame:
    """Occurrences and first and last arrival of every line text."""
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"),
                                     F.min("arrived_at").alias("first_arrival"),
                                     F.max("arrived_at").alias("last_arrival"))


def stream_rejected_reasons(lines: DataFrame) -> DataFrame:
    """Rejected raw lines per arrival day (UTC) and first failing rule."""
    rejected = rejected_lines(lines)
    return rejected.groupBy(utc_day("arrived_at").alias("arrival_date"), "reason") \
        .agg(F.count(F.lit(1)).alias("lines"))


def run_stream_rejected_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_purchase_stream(spark, table_stream_source(tables_dir, "purchase_lines"))
    return _run(spark, "stream-rejected-reasons", stream_rejected_reasons(lines), ["arrival_date", "reason"],
                ["lines"])


def run_stream_spend_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    agg = stream_spend_per_country(_accepted_stream(spark, tables_dir),
                                   tables.geo_blocks(spark, tables_dir), tables.geo_countries(spark, tables_dir))
    return _run(spark, "stream-spend-per-country", agg, ["country"], ["purchases", "sum_price"])


def run_stream_hourly_country_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    agg = stream_hourly_country_spend(_accepted_stream(spark, tables_dir), tables.geo_blocks(spark, tables_dir),
                                      tables.geo_countries(spark, tables_dir))
    return _run(spark, "stream-hourly-country-spend", agg, ["purchase_date", "hour", "country"],
                ["purchases", "sum_price"])


def run_stream_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    agg = stream_category_counts(_accepted_stream(spark, tables_dir))
    return _run(spark, "stream-category-counts", agg, ["purchase_date", "product_category"], ["purchases"])


def run_stream_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    agg = stream_late_arrivals(_accepted_stream(spark, tables_dir))
    return _run(spark, "stream-late-arrivals", agg, ["late_days"], ["lines"])


def run_stream_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines received more than once. Only lines already seen twice are written out, so the
    result folder grows with the duplicates, not with every line of the stream."""
    lines = read_purchase_stream(spark, table_stream_source(tables_dir, "purchase_lines"))
    repeated = stream_line_occurrences(lines).where(F.col("occurrences") >= 2)
    return _run(spark, "stream-duplicate-lines", repeated, ["line"],
                ["occurrences", "first_arrival", "last_arrival"])


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the final results, stated independently over the whole line table.

_ACCEPTED = "accepted AS (" + ACCEPTED_LINES_SQL + ")"

STREAM_SPEND_PER_COUNTRY_SQL = (
    "WITH " + _ACCEPTED + ", p AS (SELECT *, " + duckdb_address_number("client_ip_address") +
    " AS ip_num FROM accepted), " + BLOCKS_CTE + """
SELECT c.country_name AS country, count(*) AS purchases, CAST(sum(p.product_price) AS BIGINT) AS sum_price
FROM p JOIN b ON p.ip_num BETWEEN b.lo AND b.hi JOIN geo_countries c ON b.geoname_id = c.geoname_id
GROUP BY c.country_name
""")

STREAM_CATEGORY_COUNTS_SQL = "WITH " + _ACCEPTED + """
SELECT purchase_date, product_category, count(*) AS purchases FROM accepted
GROUP BY purchase_date, product_category
"""

STREAM_LATE_ARRIVALS_SQL = "WITH " + _ACCEPTED + """
SELECT CAST(CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) - purchase_date AS INTEGER) AS late_days,
       count(*) AS lines
FROM accepted GROUP BY 1
"""

STREAM_DUPLICATE_LINES_SQL = """
SELECT line, count(*) AS occurrences, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM purchase_lines GROUP BY line HAVING count(*) >= 2
"""

STREAM_REJECTED_REASONS_SQL = (
    "SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, reason, count(*) AS lines FROM ("
    "SELECT arrived_at, " + REJECT_REASON_SQL + " AS reason FROM purchase_lines) r "
    "WHERE reason IS NOT NULL GROUP BY 1, 2")

STREAM_HOURLY_COUNTRY_SPEND_SQL = (
    "WITH " + _ACCEPTED + ", p AS (SELECT *, " + duckdb_address_number("client_ip_address") +
    " AS ip_num FROM accepted), " + BLOCKS_CTE + """
SELECT p.purchase_date, CAST(substr(p.purchase_time, 1, 2) AS INTEGER) AS hour, c.country_name AS country,
       count(*) AS purchases, CAST(sum(p.product_price) AS BIGINT) AS sum_price
FROM p JOIN b ON p.ip_num BETWEEN b.lo AND b.hi JOIN geo_countries c ON b.geoname_id = c.geoname_id
GROUP BY 1, 2, 3
""")
