"""Batch jobs over the raw purchase lines: the ingestion rewrites and the line parser."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from purchase_analytics.functions import lines as rules
from purchase_analytics.sources import tables


def run_extract_event_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.extract_event_date(tables.purchase_lines(spark, tables_dir).select("arrived_at", "line"))


def run_strip_event_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.strip_event_date(tables.purchase_lines(spark, tables_dir).select("arrived_at", "line"))


def run_parse_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.parse_purchase_lines(tables.purchase_lines(spark, tables_dir))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same results, stated independently

_F = "list_extract(string_split(line, ','), {i})"
_PRICE = ("(CASE WHEN regexp_full_match({f}, '[0-9]+') AND length(ltrim({f}, '0')) <= 10 "
          "AND TRY_CAST(coalesce(nullif(ltrim({f}, '0'), ''), '0') AS BIGINT) <= 2147483647 "
          "THEN CAST(coalesce(nullif(ltrim({f}, '0'), ''), '0') AS INTEGER) END)")
_STAMP_OK = ("(regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
             "AND TRY_STRPTIME({f}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")
F1, F2, F3, F4, F5 = (_F.format(i=i) for i in range(1, 6))

REJECT_REASON_SQL = (
    f"CASE WHEN len(string_split(line, ',')) <> 5 THEN 'field_count' "
    f"WHEN NOT regexp_full_match({F1}, '[A-Za-z0-9_]+') THEN 'name' "
    f"WHEN {_PRICE.format(f=F2)} IS NULL THEN 'price' "
    f"WHEN NOT {_STAMP_OK.format(f=F3)} THEN 'timestamp' END")

# Accepted lines as stored purchases, with arrived_at kept.
ACCEPTED_LINES_SQL = (
    f"SELECT arrived_at, {F1} AS product_name, {_PRICE.format(f=F2)} AS product_price, "
    f"substr({F3}, 12, 8) AS purchase_time, {F4} AS product_category, {F5} AS client_ip_address, "
    f"CAST(substr({F3}, 1, 10) AS DATE) AS purchase_date "
    f"FROM purchase_lines WHERE ({REJECT_REASON_SQL}) IS NULL")

EXTRACT_EVENT_DATES_SQL = r"""
SELECT arrived_at, line,
  CASE WHEN m THEN regexp_extract(line, p, 1) END AS year,
  CASE WHEN m THEN regexp_extract(line, p, 2) END AS month,
  CASE WHEN m THEN regexp_extract(line, p, 3) END AS day
FROM (SELECT *, '^[A-Za-z0-9_]+,[0-9]+,([0-9]{4})-([0-9]{2})-([0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2},' AS p,
             regexp_matches(line, '^[A-Za-z0-9_]+,[0-9]+,[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},')
               AS m
      FROM purchase_lines) t
"""

STRIP_EVENT_DATES_SQL = r"""
SELECT arrived_at,
  regexp_replace(line, ',[0-9]{4}-[0-9]{2}-[0-9]{2} ([0-9]{2}:[0-9]{2}:[0-9]{2}),', ',\1,', 'g') AS line
FROM purchase_lines
"""

PARSE_PURCHASE_LINES_SQL = (
    f"SELECT arrived_at, {F1} AS product_name, {_PRICE.format(f=F2)} AS product_price, "
    f"{F3} AS event_time, {F4} AS product_category, {F5} AS client_ip_address, "
    f"({REJECT_REASON_SQL}) IS NULL AS is_valid FROM purchase_lines")
