"""Visits of buyers, kept up to date while purchase lines arrive.

A visit is a run of one buyer's purchases with no pause longer than a given gap. The stream keeps totals per buyer
and time slot, where a slot is as long as the gap: purchases in one slot always belong to one visit. Late lines
just change their slot's totals, so none is dropped. Visits are joined from the slots when they are read; a buyer
has at most one row for each slot then, however many purchases they made.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.functions.lines import accepted_purchases
from purchase_analytics.plans.lines import ACCEPTED_LINES_SQL
from purchase_analytics.session import new_work_dir
from purchase_analytics.streaming.ingest import read_purchase_stream, table_stream_source
from purchase_analytics.streaming.live import read_latest, run_update_stream

DEFAULT_GAP = timedelta(minutes=30)
SLOT_KEYS, SLOT_VALUES = ["client_ip_address", "slot"], ["first", "last", "purchases", "sum_price"]


def event_second() -> Column:
    """Seconds from 1970 to the event time of a purchase, without any time zone."""
    hours, minutes, seconds = (F.substring("purchase_time", start, 2).cast("int") for start in (1, 4, 7))
    return F.unix_date("purchase_date").cast("long") * 86400 + hours * 3600 + minutes * 60 + seconds


def visit_slots(accepted: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Purchases, spending, first and last second per buyer and slot; works on streams and tables."""
    length = gap // timedelta(seconds=1)
    timed = accepted.select("client_ip_address", F.col("product_price").cast("long").alias("price"), event_second().alias("second"))
    return timed.groupBy("client_ip_address", F.floor(F.col("second") / length).alias("slot")).agg(
        F.min("second").alias("first"), F.max("second").alias("last"), F.count("*").alias("purchases"), F.sum("price").alias("sum_price"))


def join_slots(slots: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """One row per visit, from slots made with the same gap. A purchase exactly ``gap`` later still belongs to the visit."""
    in_order = Window.partitionBy("client_ip_address").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    begins = F.when(pause <= gap // timedelta(seconds=1), 0).otherwise(1)
    epoch = F.lit("1970-01-01").cast("date").cast("timestamp_ntz")
    return (slots.withColumn("_begins", begins).withColumn("_visit", F.sum("_begins").over(in_order))
            .groupBy("client_ip_address", "_visit")
            .agg(F.timestamp_add("SECOND", F.min("first"), epoch).alias("first_purchase"), F.timestamp_add("SECOND", F.max("last"), epoch).alias("last_purchase"),
                 F.sum("purchases").alias("purchases"), F.sum("sum_price").alias("sum_price")).drop("_visit"))


def run_buyer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visits of all buyers, from the accepted lines of the purchase_lines table read as a stream."""
    work = new_work_dir(spark, "buyer-sessions")
    lines = read_purchase_stream(spark, table_stream_source(tables_dir, "purchase_lines"))
    run_update_stream(visit_slots(accepted_purchases(lines)), f"{work}/slots", f"{work}/checkpoint", keys=SLOT_KEYS).awaitTermination()
    return join_slots(read_latest(spark, f"{work}/slots", SLOT_KEYS, SLOT_VALUES))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same result, from every single purchase in order

BUYER_SESSIONS_SQL = "WITH a AS (SELECT *, purchase_date + CAST(purchase_time AS TIME) AS t FROM (" + ACCEPTED_LINES_SQL + """) x),
b AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM a WINDOW w AS (PARTITION BY client_ip_address ORDER BY t)),
v AS (SELECT *, sum(begins) OVER (PARTITION BY client_ip_address ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM b)
SELECT client_ip_address, min(t) AS first_purchase, max(t) AS last_purchase, count(*) AS purchases, CAST(sum(product_price) AS BIGINT) AS sum_price
FROM v GROUP BY client_ip_address, visit
"""
