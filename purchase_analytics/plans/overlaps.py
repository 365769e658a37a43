"""Where IP blocks and subnet lists overlap, and which buyers stand on which list.

Aligned networks either nest or are disjoint, so every overlap is found by looking
up the first address of the inner network (:func:`join_numbers_to_blocks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.functions.ipv4 import duckdb_address_number, duckdb_block_ranges, shift_right
from purchase_analytics.functions.sql import register_sql_functions
from purchase_analytics.operators.cidr_join import (
    ADDRESS_NUMBER, BLOCK_FIRST, BLOCK_LAST, BLOCK_PREFIX, cidr_join, join_numbers_to_blocks, parse_blocks)
from purchase_analytics.operators.merge import BUCKET_BITS, merge_blocks
from purchase_analytics.plans.oracle import BLOCKS_CTE
from purchase_analytics.sources import tables


def _same_id_runs(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Join touching ranges (lo, hi, geoname_id) that have the same id, null included."""
    order = Window.partitionBy(*keys).orderBy("lo")
    continues = (F.lag("hi").over(order) + 1 == F.col("lo")) & F.lag("geoname_id").over(order).eqNullSafe(F.col("geoname_id"))
    runs = ranges.withColumn("_opens", F.when(continues, 0).otherwise(1)).withColumn("_run", F.sum("_opens").over(order))
    return runs.groupBy(*keys, "_run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                                           F.first("geoname_id").alias("geoname_id")).drop("_run")


def flatten_overlapping_blocks(blocks: DataFrame) -> DataFrame:
    """Disjoint address ranges with one geoname_id each: the one of the longest prefix covering them.

    Equal networks take their smallest id, null last. The addresses are cut wherever a block begins
    or ends and at every /16, so that windows hold at most 2^17 cuts; only ranges that touch the edge
    of a /16, two for each at most, are joined across it.
    """
    networks = parse_blocks(blocks.select("network", "geoname_id")) \
        .groupBy(BLOCK_PREFIX, BLOCK_FIRST, BLOCK_LAST).agg(F.min("geoname_id").alias("geoname_id"))
    edges = blocks.sparkSession.range(1 << 32 - BUCKET_BITS).select((F.col("id") * (1 << BUCKET_BITS)).alias("lo"))
    cuts = networks.select(F.explode(F.array(F.col(BLOCK_FIRST), F.col(BLOCK_LAST) + 1)).alias("lo")) \
        .where(F.col("lo") < 1 << 32).union(edges).distinct().withColumn("bucket", shift_right(F.col("lo"), BUCKET_BITS))
    following = F.lead("lo").over(Window.partitionBy("bucket").orderBy("lo"))
    pieces = cuts.withColumn("hi", F.coalesce(following, (F.col("bucket") + 1) * (1 << BUCKET_BITS)) - 1)
    decided = join_numbers_to_blocks(pieces.withColumn(ADDRESS_NUMBER, F.col("lo")), networks) \
        .groupBy("bucket", "lo", "hi").agg(F.max_by(F.struct("geoname_id"), BLOCK_PREFIX).alias("_best")) \
        .select("bucket", "lo", "hi", "_best.geoname_id")
    local = _same_id_runs(decided, ["bucket"])
    at_edge = (F.col("lo") % (1 << BUCKET_BITS) == 0) | ((F.col("hi") + 1) % (1 << BUCKET_BITS) == 0)
    joined = _same_id_runs(local.where(at_edge).drop("bucket"), [])
    return local.where(~at_edge).drop("bucket").unionByName(joined) \
        .select(F.col("lo").alias("first_address"), F.col("hi").alias("last_address"), "geoname_id")


def subnet_list_overlap(lists: DataFrame) -> DataFrame:
    """Pairs of lists with addresses in common, and how many.

    Each list is first merged to its fewest networks, so no address of it counts twice.
    """
    entries = parse_blocks(lists.select("list_id", F.explode("subnets").alias("network")))
    merged = merge_blocks(entries.select("list_id", F.col(BLOCK_FIRST).alias("lo"), F.col(BLOCK_LAST).alias("hi")), ["list_id"])
    inner = merged.select(F.col("list_id").alias("inner_id"), F.col("prefix").alias("inner_prefix"),
                          F.col("first").alias(ADDRESS_NUMBER))
    outer = parse_blocks(merged.select(F.col("list_id").alias("outer_id"), "network"))
    nested = (F.col("inner_prefix") > F.col(BLOCK_PREFIX)) & (F.col("inner_id") != F.col("outer_id"))
    equal = (F.col("inner_prefix") == F.col(BLOCK_PREFIX)) & (F.col("inner_id") < F.col("outer_id"))
    shared = join_numbers_to_blocks(inner, outer).where(nested | equal) \
        .groupBy(F.least("inner_id", "outer_id").alias("list_id_a"), F.greatest("inner_id", "outer_id").alias("list_id_b")) \
        .agg(F.sum(F.expr("shiftleft(1L, 32 - inner_prefix)")).alias("shared_addresses"))
    names = lists.select("list_id", "list_name")
    return shared.join(names.toDF("list_id_a", "list_name_a"), "list_id_a").join(names.toDF("list_id_b", "list_name_b"), "list_id_b") \
        .select("list_id_a", "list_id_b", "list_name_a", "list_name_b", "shared_addresses")


def screen_buyers(purchases: DataFrame, lists: DataFrame) -> DataFrame:
    """Buyer address texts on subnet lists, with their purchases.

    ``host_match`` tells whether an address is neither the first nor the last of some network that
    covers it. Purchases are counted per address before they meet the lists, and the SQL function
    ``is_ip_of_subnets`` states the condition on the pairs that the containment join finds.
    """
    register_sql_functions(purchases.sparkSession)
    per_address = purchases.groupBy("client_ip_address").agg(F.count(F.lit(1)).alias("purchases"))
    entries = lists.select("list_id", F.explode("subnets").alias("network"))
    pairs = cidr_join(per_address, entries, keep_internal=True).where("is_ip_of_subnets(client_ip_address, array(network))")
    host = (F.col(ADDRESS_NUMBER) > F.col(BLOCK_FIRST)) & (F.col(ADDRESS_NUMBER) < F.col(BLOCK_LAST))
    return pairs.groupBy("client_ip_address", "list_id").agg(F.max("purchases").alias("purchases"), F.max(host).alias("host_match"))


def run_flatten_overlapping_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_overlapping_blocks(tables.geo_blocks(spark, tables_dir))


def run_subnet_list_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subnet_list_overlap(tables.subnet_lists(spark, tables_dir))


def run_screen_buyers_in_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screen_buyers(tables.purchase_events(spark, tables_dir), tables.subnet_lists(spark, tables_dir))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same results, stated independently

FLATTEN_OVERLAPPING_BLOCKS_SQL = "WITH " + BLOCKS_CTE + """,
cuts AS (SELECT lo AS x FROM b UNION SELECT hi + 1 FROM b),
pieces AS (SELECT x AS first, lead(x) OVER (ORDER BY x) - 1 AS last FROM cuts),
decided AS (
  SELECT first, last, geoname_id FROM pieces JOIN b ON first BETWEEN lo AND hi
  QUALIFY row_number() OVER (PARTITION BY first ORDER BY prefix DESC, geoname_id ASC NULLS LAST) = 1),
opened AS (
  SELECT *, CASE WHEN lag(last) OVER w + 1 = first AND lag(geoname_id) OVER w IS NOT DISTINCT FROM geoname_id
                 THEN 0 ELSE 1 END AS opens
  FROM decided WINDOW w AS (ORDER BY first)),
runs AS (SELECT *, sum(opens) OVER (ORDER BY first) AS run FROM opened)
SELECT min(first) AS first_address, max(last) AS last_address, max(geoname_id) AS geoname_id FROM runs GROUP BY run
"""

LIST_RANGES_CTE = ("entries AS (SELECT list_id, list_name, unnest(subnets) AS network FROM subnet_lists), "
                   "r AS (" + duckdb_block_ranges("entries") + ")")

SUBNET_LIST_OVERLAP_SQL = "WITH " + LIST_RANGES_CTE + """,
reached AS (SELECT list_id, list_name, lo, hi, max(hi) OVER (PARTITION BY list_id ORDER BY lo, hi
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM r),
own AS (SELECT list_id, list_name, greatest(lo, coalesce(before + 1, lo)) AS lo, hi FROM reached
        WHERE before IS NULL OR hi > before)
SELECT a.list_id AS list_id_a, b.list_id AS list_id_b, a.list_name AS list_name_a, b.list_name AS list_name_b,
       CAST(sum(least(a.hi, b.hi) - greatest(a.lo, b.lo) + 1) AS BIGINT) AS shared_addresses
FROM own a JOIN own b ON a.list_id < b.list_id AND a.lo <= b.hi AND b.lo <= a.hi
GROUP BY ALL
"""

SCREEN_BUYERS_IN_SQL_SQL = "WITH " + LIST_RANGES_CTE + ", p AS (SELECT client_ip_address, " + \
    duckdb_address_number("client_ip_address") + """ AS ip, count(*) AS purchases FROM purchase_events GROUP BY ALL)
SELECT client_ip_address, list_id, max(purchases) AS purchases, bool_or(ip > lo AND ip < hi) AS host_match
FROM p JOIN r ON ip BETWEEN lo AND hi GROUP BY client_ip_address, list_id
"""
