"""Jobs over the IP block and country dimensions, and purchase-to-block diagnostics.

Blocks are kept as stored (repeats, host bits, overlaps, malformed text); every
job states how it treats them. Address and network validity follow
:mod:`purchase_analytics.functions.ipv4`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.functions import ipv4
from purchase_analytics.operators.broadcast import has_at_most
from purchase_analytics.operators.cidr_join import (
    ADDRESS_NUMBER, BLOCK_FIRST, BLOCK_LAST, BLOCK_PREFIX, addresses_in_network, cidr_join,
    join_numbers_to_blocks, parse_blocks)
from purchase_analytics.operators.compare import join_on_column_pairs
from purchase_analytics.operators.geolocate import geolocate, join_blocks_countries
from purchase_analytics.operators.merge import merge_blocks, merge_ranges
from purchase_analytics.plans.oracle import BLOCKS_CTE, LOCATED_CTE, PAIRS_CTE, PURCHASES_CTE
from purchase_analytics.sources import tables


def _small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast hint for a side that passed the size check."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


# ---------------------------------------------------------------------------
# Block geometry


def canonical_block_ranges(blocks: DataFrame) -> DataFrame:
    """Per block row: prefix, masked canonical network, first and last covered address."""
    parts = ipv4.with_network_parts(blocks.select("network"), "network", "prefix", "first_address",
                                    "last_address")
    return parts.select(
        "network", "prefix",
        ipv4.cidr_text(F.col("first_address"), F.col("prefix")).alias("canonical"),
        "first_address", "last_address")


def _range_containment(blocks: DataFrame) -> DataFrame:
    """(outer, inner) pairs of distinct valid ranges where outer contains inner, with multiplicities.

    Aligned ranges either nest or are disjoint, so these pairs are every
    intersection. Each range is one row however often it repeats; ``*_rows`` count
    the block rows behind it.
    """
    ranges = (parse_blocks(blocks.select("network"))
              .groupBy(BLOCK_PREFIX, BLOCK_FIRST, BLOCK_LAST).agg(F.count(F.lit(1)).alias("rows")))
    inner = ranges.select(F.col(BLOCK_FIRST).alias(ADDRESS_NUMBER),
                          F.col(BLOCK_PREFIX).alias("inner_prefix"),
                          F.col("rows").alias("inner_rows"))
    pairs = join_numbers_to_blocks(inner, ranges.withColumn(
        "_block_key", ipv4.network_key(F.col(BLOCK_FIRST), F.col(BLOCK_PREFIX))))
    return pairs.where(F.col(BLOCK_PREFIX) <= F.col("inner_prefix")).select(
        F.col(BLOCK_PREFIX).alias("outer_prefix"), F.col(BLOCK_FIRST).alias("outer_first"),
        F.col("rows").alias("outer_rows"),
        F.col("inner_prefix"), F.col(ADDRESS_NUMBER).alias("inner_first"), "inner_rows")


def audit_geo_blocks(blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per block row, repeats kept, flagging malformed, host bits, overlap, unknown country.

    A row overlaps when at least two valid rows (itself included, repeats counted)
    intersect its range: the rows of ranges containing it plus the rows of ranges
    strictly inside it.
    """
    pairs = _range_containment(blocks)
    containing = pairs.groupBy(F.col("inner_prefix").alias("p"), F.col("inner_first").alias("f")) \
        .agg(F.sum("outer_rows").alias("n"))
    contained = pairs.where(F.col("inner_prefix") > F.col("outer_prefix")) \
        .groupBy(F.col("outer_prefix").alias("p"), F.col("outer_first").alias("f")) \
        .agg(F.sum("inner_rows").alias("n"))
    intersecting = containing.unionByName(contained).groupBy("p", "f").agg(F.sum("n").alias("n"))

    rows = ipv4.with_network_parts(blocks.select("network", "geoname_id"), "network", "p", "f", "_last",
                                   base="_base")
    ids = _small(countries.select(F.col("geoname_id").alias("_id")).distinct())
    audited = (rows.join(intersecting, ["p", "f"], "left")
               .join(ids, F.col("geoname_id") == F.col("_id"), "left"))
    malformed = F.col("p").isNull()
    return audited.select(
        "network", "geoname_id",
        malformed.alias("malformed"),
        F.when(~malformed, F.col("_base") != F.col("f")).alias("host_bits"),
        F.when(~malformed, F.col("n") >= 2).alias("overlapping"),
        F.col("_id").isNotNull().alias("known_country"))


def overlapping_blocks(blocks: DataFrame) -> DataFrame:
    """Distinct (outer, inner) canonical blocks where outer strictly contains inner."""
    pairs = _range_containment(blocks).where(F.col("outer_prefix") < F.col("inner_prefix"))
    return pairs.select(
        ipv4.cidr_text(F.col("outer_first"), F.col("outer_prefix")).alias("outer_network"),
        ipv4.cidr_text(F.col("inner_first"), F.col("inner_prefix")).alias("inner_network")).distinct()


def _valid_ranges(blocks: DataFrame, *keys: str) -> DataFrame:
    parsed = parse_blocks(blocks.select("network", *keys))
    return parsed.select(*keys, F.col(BLOCK_FIRST).alias("lo"), F.col(BLOCK_LAST).alias("hi"))


def merge_country_subnets(blocks: DataFrame) -> DataFrame:
    """Fewest CIDR blocks per geoname_id (null one group) covering its valid blocks."""
    return merge_blocks(_valid_ranges(blocks, "geoname_id"), ["geoname_id"]) \
        .select("geoname_id", "network")


def merge_all_blocks(blocks: DataFrame) -> DataFrame:
    """Fewest CIDR blocks covering every valid block, whatever its country."""
    return merge_blocks(_valid_ranges(blocks)).select("network")


def merge_subnet_lists(lists: DataFrame) -> DataFrame:
    """Fewest CIDR blocks per subnet list covering its valid entries; lists with none give no row."""
    entries = lists.select("list_id", F.explode("subnets").alias("network"))
    return merge_blocks(_valid_ranges(entries, "list_id"), ["list_id"]).select("list_id", "network")


def block_address_coverage_by_country(blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Per known country with valid blocks: block rows and distinct addresses their union covers."""
    ranges = _valid_ranges(blocks, "geoname_id").where(F.col("geoname_id").isNotNull())
    block_rows = ranges.groupBy("geoname_id").agg(F.count(F.lit(1)).alias("blocks"))
    covered = merge_ranges(ranges, ["geoname_id"]).groupBy("geoname_id") \
        .agg(F.sum(F.col("hi") - F.col("lo") + 1).alias("addresses"))
    names = _small(countries.select("geoname_id", "country_name"))
    return (block_rows.join(covered, "geoname_id").join(names, "geoname_id")
            .select("geoname_id", "country_name", "blocks", "addresses"))


# ---------------------------------------------------------------------------
# Blocks and countries


def join_blocks_to_countries(blocks: DataFrame, countries: DataFrame) -> DataFrame:
    return join_blocks_countries(blocks, countries).select(
        "network", "geoname_id", "country_iso_code", "country_name", "continent_name",
        "is_in_european_union")


def blocks_without_country(blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Block rows whose geoname_id is null or names no country, whatever the network."""
    ids = _small(countries.select("geoname_id"))
    return blocks.join(ids, "geoname_id", "left_anti").select(
        "network", "geoname_id", "registered_country_geoname_id", "is_anonymous_proxy",
        "is_satellite_provider")


def countries_without_blocks(blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Countries that no block row (valid or not) is located in."""
    used = blocks.select("geoname_id").where(F.col("geoname_id").isNotNull()).distinct()
    return countries.join(used, "geoname_id", "left_anti") \
        .select("geoname_id", "country_name", "continent_name")


def registered_country_mismatch(blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Blocks located in one country and registered to another, with both names."""
    names = _small(countries.select("geoname_id", "country_name"))
    located = names.select(F.col("geoname_id").alias("_lid"), F.col("country_name").alias("located_country"))
    registered = names.select(F.col("geoname_id").alias("_rid"),
                              F.col("country_name").alias("registered_country"))
    differ = blocks.where(F.col("geoname_id").isNotNull()
                          & F.col("registered_country_geoname_id").isNotNull()
                          & (F.col("geoname_id") != F.col("registered_country_geoname_id")))
    return (differ.join(located, F.col("geoname_id") == F.col("_lid"), "left")
            .join(registered, F.col("registered_country_geoname_id") == F.col("_rid"), "left")
            .select("network", "geoname_id", "registered_country_geoname_id", "located_country",
                    "registered_country"))


def blocks_in_registered_country(blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Blocks located in and registered to the same known country (a two-column-pair join)."""
    names = _small(countries.select("geoname_id", "country_name")
                   .withColumnRenamed("geoname_id", "country_id"))
    joined = join_on_column_pairs(blocks, ["geoname_id", "registered_country_geoname_id"],
                                  names, ["country_id", "country_id"])
    return joined.select("network", "geoname_id", "country_name")


# ---------------------------------------------------------------------------
# Purchases and blocks


def cidr_join_purchases_blocks(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    return cidr_join(
        purchases.select("product_name", "product_price", "product_category", "client_ip_address"),
        blocks.select("network", "geoname_id"))


def geolocate_purchases(purchases: DataFrame, blocks: DataFrame, countries: DataFrame) -> DataFrame:
    located = geolocate(purchases.select("product_name", "product_price", "product_category",
                                         "client_ip_address", "purchase_date"), blocks, countries)
    return located.select("product_name", "product_price", "product_category", "client_ip_address",
                          "purchase_date", "network", "geoname_id", "country_name", "continent_name")


def multiply_located_purchases(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Valid address texts covered by two or more block rows, with block rows and purchase rows.

    Purchases are counted per address text before the join, so a hot address is
    one row by the time it meets the blocks.
    """
    per_address = purchases.groupBy("client_ip_address").agg(F.count(F.lit(1)).alias("purchases"))
    pairs = cidr_join(per_address, blocks.select("network"))
    return (pairs.groupBy("client_ip_address")
            .agg(F.count(F.lit(1)).alias("blocks"), F.max("purchases").alias("purchases"))
            .where(F.col("blocks") >= 2))


def _unlocated_reasons(per_address: DataFrame, blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``reason`` (bad_address, no_block, no_country, or null when located) to rows keyed by
    client_ip_address. Each address text is classified once by its covering blocks."""
    numbered = per_address.withColumn(ADDRESS_NUMBER, ipv4.address_number("client_ip_address"))
    ids = _small(countries.select(F.col("geoname_id").alias("_id")))
    flagged_blocks = (parse_blocks(blocks.select("network", "geoname_id"))
                      .join(ids, F.col("geoname_id") == F.col("_id"), "left")
                      .withColumn("known", F.col("_id").isNotNull())
                      .drop("_id", "geoname_id"))
    addresses = numbered.select("client_ip_address", ADDRESS_NUMBER).distinct()
    covering = join_numbers_to_blocks(addresses, flagged_blocks) \
        .groupBy("client_ip_address").agg(F.max("known").alias("known"))
    return numbered.join(covering, "client_ip_address", "left").withColumn(
        "reason",
        F.when(F.col(ADDRESS_NUMBER).isNull(), "bad_address")
        .when(F.col("known").isNull(), "no_block")
        .when(~F.col("known"), "no_country")).drop(ADDRESS_NUMBER, "known")


def unlocated_purchases(purchases: DataFrame, blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Purchases and spend that cannot be placed in a country: bad_address, no_block, no_country.

    Purchases are pre-aggregated per address text, so a hot address is one row
    before any join.
    """
    per_address = purchases.groupBy("client_ip_address").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("product_price").cast("bigint")).alias("spend"))
    classified = _unlocated_reasons(per_address, blocks, countries)
    return (classified.where(F.col("reason").isNotNull()).groupBy("reason")
            .agg(F.sum("purchases").alias("purchases"),
                 F.coalesce(F.sum("spend"), F.lit(0).cast("bigint")).alias("spend")))


def daily_unlocated_share(purchases: DataFrame, blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Per stored day: purchases, those that cannot be placed in a country, and their share.

    A rising share points at days when the block file lagged behind the address
    ranges buyers came from. Purchases are pre-aggregated per (day, address).
    """
    per_day_address = purchases.groupBy("purchase_date", "client_ip_address").agg(
        F.count(F.lit(1)).alias("n"))
    classified = _unlocated_reasons(per_day_address, blocks, countries)
    daily = classified.groupBy("purchase_date").agg(
        F.sum("n").alias("purchases"),
        F.coalesce(F.sum(F.when(F.col("reason").isNotNull(), F.col("n"))), F.lit(0).cast("bigint"))
        .alias("unlocated"))
    return daily.withColumn("unlocated_share", F.col("unlocated").cast("double") / F.col("purchases"))


def spend_share_by_block_size(purchases: DataFrame, blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Located pairs and spend per prefix length of the covering block, with the share of spend.

    Shows how much of the located money sits in wide blocks, where one row of the
    block file decides the country of many addresses.
    """
    located = geolocate(purchases.select("product_price", "client_ip_address"), blocks, countries,
                        keep_internal=True)
    sizes = located.groupBy(F.col(BLOCK_PREFIX).alias("prefix")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col("product_price").cast("bigint")).alias("sum_price"))
    # At most 33 rows: the share's window over all of them is tiny.
    total = F.sum("sum_price").over(Window.partitionBy())
    return sizes.withColumn("spend_share", F.col("sum_price").cast("double") / total)


def purchases_in_subnet_lists(purchases: DataFrame, lists: DataFrame) -> DataFrame:
    """Per subnet list: purchases from an address in any of its networks, their spend, and the
    same count when entries exclude their first and last address.

    Purchases are pre-aggregated per address value; a purchase counts once per
    list however many entries cover it.
    """
    per_address = (purchases.withColumn(ADDRESS_NUMBER, ipv4.address_number("client_ip_address"))
                   .where(F.col(ADDRESS_NUMBER).isNotNull())
                   .groupBy(ADDRESS_NUMBER)
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.col("product_price").cast("bigint")).alias("spend")))
    entries = parse_blocks(lists.select("list_id", F.explode("subnets").alias("network")))
    pairs = join_numbers_to_blocks(per_address, entries)
    strictly_inside = (F.col(ADDRESS_NUMBER) > F.col(BLOCK_FIRST)) & (F.col(ADDRESS_NUMBER) < F.col(BLOCK_LAST))
    per_list_address = pairs.groupBy("list_id", ADDRESS_NUMBER).agg(
        F.max("n").alias("n"), F.max("spend").alias("spend"), F.max(strictly_inside).alias("host"))
    per_list = per_list_address.groupBy("list_id").agg(
        F.sum("n").alias("purchases"), F.sum("spend").alias("spend"),
        F.sum(F.when(F.col("host"), F.col("n"))).alias("purchases_hosts_only"))
    zero = F.lit(0).cast("bigint")
    return lists.select("list_id").join(per_list, "list_id", "left").select(
        "list_id",
        F.coalesce("purchases", zero).alias("purchases"),
        F.coalesce("spend", zero).alias("spend"),
        F.coalesce("purchases_hosts_only", zero).alias("purchases_hosts_only"))


# Network of the subnet filter job: 77.1.2.3/3 covers 64.0.0.0 to 95.255.255.255.
SUBNET_FILTER_NETWORK = "77.1.2.3/3"


def filter_purchases_in_subnet(purchases: DataFrame, network: str = SUBNET_FILTER_NETWORK) -> DataFrame:
    return addresses_in_network(purchases, network)


# ---------------------------------------------------------------------------
# Jobs over a data set folder


def _bc(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.geo_blocks(spark, tables_dir), tables.geo_countries(spark, tables_dir)


def run_canonical_block_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical_block_ranges(tables.geo_blocks(spark, tables_dir))


def run_audit_geo_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_geo_blocks(*_bc(spark, tables_dir))


def run_overlapping_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlapping_blocks(tables.geo_blocks(spark, tables_dir))


def run_merge_country_subnets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_country_subnets(tables.geo_blocks(spark, tables_dir))


def run_merge_all_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_all_blocks(tables.geo_blocks(spark, tables_dir))


def run_merge_subnet_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_subnet_lists(tables.subnet_lists(spark, tables_dir))


def run_block_address_coverage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_address_coverage_by_country(*_bc(spark, tables_dir))


def run_join_blocks_to_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_blocks_to_countries(*_bc(spark, tables_dir))


def run_blocks_without_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks_without_country(*_bc(spark, tables_dir))


def run_countries_without_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries_without_blocks(*_bc(spark, tables_dir))


def run_registered_country_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registered_country_mismatch(*_bc(spark, tables_dir))


def run_join_on_column_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks_in_registered_country(*_bc(spark, tables_dir))


def run_cidr_join_purchases_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cidr_join_purchases_blocks(tables.purchase_events(spark, tables_dir),
                                      tables.geo_blocks(spark, tables_dir))


def run_geolocate_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geolocate_purchases(tables.purchase_events(spark, tables_dir), *_bc(spark, tables_dir))


def run_multiply_located_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multiply_located_purchases(tables.purchase_events(spark, tables_dir),
                                      tables.geo_blocks(spark, tables_dir))


def run_unlocated_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unlocated_purchases(tables.purchase_events(spark, tables_dir), *_bc(spark, tables_dir))


def run_daily_unlocated_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_unlocated_share(tables.purchase_events(spark, tables_dir), *_bc(spark, tables_dir))


def run_spend_share_by_block_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_share_by_block_size(tables.purchase_events(spark, tables_dir), *_bc(spark, tables_dir))


def run_purchases_in_subnet_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases_in_subnet_lists(tables.purchase_events(spark, tables_dir),
                                     tables.subnet_lists(spark, tables_dir))


def run_filter_purchases_in_subnet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_purchases_in_subnet(tables.purchase_events(spark, tables_dir))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same results, stated independently

CANONICAL_BLOCK_RANGES_SQL = "WITH " + BLOCKS_CTE + """
SELECT g.network, b.prefix,
       CASE WHEN b.prefix IS NOT NULL THEN
         concat_ws('.', (b.lo >> 24) & 255, (b.lo >> 16) & 255, (b.lo >> 8) & 255, b.lo & 255)
         || '/' || CAST(b.prefix AS VARCHAR) END AS canonical,
       b.lo AS first_address, b.hi AS last_address
FROM (SELECT network, row_number() OVER () AS rid FROM geo_blocks) g
LEFT JOIN (SELECT DISTINCT network, prefix, lo, hi FROM b) b ON g.network = b.network
"""

_CANON = ("concat_ws('.', ({x} >> 24) & 255, ({x} >> 16) & 255, ({x} >> 8) & 255, {x} & 255) "
          "|| '/' || CAST({p} AS VARCHAR)")

AUDIT_GEO_BLOCKS_SQL = "WITH " + BLOCKS_CTE + """,
r AS (SELECT DISTINCT network, prefix, lo, hi, b_base FROM b),
n AS (SELECT r1.network, count(*) AS cnt FROM r r1 JOIN b r2 ON r2.lo <= r1.hi AND r2.hi >= r1.lo
      GROUP BY r1.network)
SELECT g.network, g.geoname_id,
       r.prefix IS NULL AS malformed,
       CASE WHEN r.prefix IS NOT NULL THEN r.b_base <> r.lo END AS host_bits,
       CASE WHEN r.prefix IS NOT NULL THEN n.cnt >= 2 END AS overlapping,
       (g.geoname_id IS NOT NULL AND g.geoname_id IN (SELECT geoname_id FROM geo_countries)) AS known_country
FROM geo_blocks g LEFT JOIN r ON g.network = r.network LEFT JOIN n ON g.network = n.network
"""

OVERLAPPING_BLOCKS_SQL = "WITH " + BLOCKS_CTE + """,
r AS (SELECT DISTINCT prefix, lo, hi FROM b)
SELECT DISTINCT """ + _CANON.format(x="o.lo", p="o.prefix") + " AS outer_network, " + \
    _CANON.format(x="i.lo", p="i.prefix") + """ AS inner_network
FROM r o JOIN r i ON i.lo >= o.lo AND i.hi <= o.hi AND o.prefix < i.prefix
"""

# Islands by running maximum, then for each block size the first and last aligned
# block inside the island whose parent block does not fit.
_MERGE_TEMPLATE = """
ranges AS ({ranges}),
marked AS (SELECT *, CASE WHEN max(hi) OVER (PARTITION BY {keys} ORDER BY lo, hi
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 >= lo THEN 0 ELSE 1 END AS opens
           FROM ranges),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY {keys} ORDER BY lo, hi
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM marked),
islands AS (SELECT {keys}, min(lo) AS lo, max(hi) AS hi FROM numbered GROUP BY {keys}, island),
cands AS (SELECT {keys}, lo, hi, k, CAST(1 AS BIGINT) << k AS size,
                 unnest([((lo + (CAST(1 AS BIGINT) << k) - 1) >> k) << k,
                         (((hi + 1) >> k) << k) - (CAST(1 AS BIGINT) << k)]) AS start
          FROM islands, range(0, 33) t(k)),
kept AS (SELECT DISTINCT {keys}, start, 32 - k AS prefix FROM cands
         WHERE start >= lo AND start + size - 1 <= hi
           AND NOT (k < 32 AND ((start >> (k + 1)) << (k + 1)) >= lo
                    AND ((start >> (k + 1)) << (k + 1)) + 2 * size - 1 <= hi))
"""

MERGE_COUNTRY_SUBNETS_SQL = "WITH " + BLOCKS_CTE + "," + _MERGE_TEMPLATE.format(
    ranges="SELECT DISTINCT geoname_id, lo, hi FROM b", keys="geoname_id") + \
    "SELECT geoname_id, " + _CANON.format(x="start", p="prefix") + " AS network FROM kept"

MERGE_ALL_BLOCKS_SQL = "WITH " + BLOCKS_CTE + "," + _MERGE_TEMPLATE.format(
    ranges="SELECT DISTINCT 0 AS g, lo, hi FROM b", keys="g") + \
    "SELECT " + _CANON.format(x="start", p="prefix") + " AS network FROM kept"

MERGE_SUBNET_LISTS_SQL = "WITH e AS (SELECT list_id, unnest(subnets) AS network FROM subnet_lists), " + \
    "eb AS (" + ipv4.duckdb_block_ranges("e") + ")," + _MERGE_TEMPLATE.format(
        ranges="SELECT DISTINCT list_id, lo, hi FROM eb", keys="list_id") + \
    "SELECT list_id, " + _CANON.format(x="start", p="prefix") + " AS network FROM kept"

BLOCK_ADDRESS_COVERAGE_BY_COUNTRY_SQL = "WITH " + BLOCKS_CTE + "," + _MERGE_TEMPLATE.format(
    ranges="SELECT DISTINCT geoname_id, lo, hi FROM b WHERE geoname_id IS NOT NULL", keys="geoname_id") + """
SELECT c.geoname_id, c.country_name, n.blocks, a.addresses
FROM geo_countries c
JOIN (SELECT geoname_id, count(*) AS blocks FROM b GROUP BY geoname_id) n ON c.geoname_id = n.geoname_id
JOIN (SELECT geoname_id, CAST(sum(hi - lo + 1) AS BIGINT) AS addresses FROM islands GROUP BY geoname_id) a
  ON c.geoname_id = a.geoname_id
"""

JOIN_BLOCKS_TO_COUNTRIES_SQL = """
SELECT b.network, b.geoname_id, c.country_iso_code, c.country_name, c.continent_name,
       c.is_in_european_union
FROM geo_blocks b JOIN geo_countries c ON b.geoname_id = c.geoname_id
"""

BLOCKS_WITHOUT_COUNTRY_SQL = """
SELECT network, geoname_id, registered_country_geoname_id, is_anonymous_proxy, is_satellite_provider
FROM geo_blocks b
WHERE b.geoname_id IS NULL OR NOT EXISTS (SELECT 1 FROM geo_countries c WHERE c.geoname_id = b.geoname_id)
"""

COUNTRIES_WITHOUT_BLOCKS_SQL = """
SELECT geoname_id, country_name, continent_name FROM geo_countries c
WHERE NOT EXISTS (SELECT 1 FROM geo_blocks b WHERE b.geoname_id = c.geoname_id)
"""

REGISTERED_COUNTRY_MISMATCH_SQL = """
SELECT b.network, b.geoname_id, b.registered_country_geoname_id,
       l.country_name AS located_country, r.country_name AS registered_country
FROM geo_blocks b
LEFT JOIN geo_countries l ON l.geoname_id = b.geoname_id
LEFT JOIN geo_countries r ON r.geoname_id = b.registered_country_geoname_id
WHERE b.geoname_id IS NOT NULL AND b.registered_country_geoname_id IS NOT NULL
  AND b.geoname_id <> b.registered_country_geoname_id
"""

JOIN_ON_COLUMN_PAIRS_SQL = """
SELECT b.network, b.geoname_id, c.country_name
FROM geo_blocks b JOIN geo_countries c
  ON b.geoname_id = c.geoname_id AND b.registered_country_geoname_id = c.geoname_id
"""

CIDR_JOIN_PURCHASES_BLOCKS_SQL = "WITH " + PAIRS_CTE + """
SELECT product_name, product_price, product_category, client_ip_address, network, geoname_id FROM pairs
"""

GEOLOCATE_PURCHASES_SQL = "WITH " + LOCATED_CTE + """
SELECT product_name, product_price, product_category, client_ip_address, purchase_date, network,
       geoname_id, country_name, continent_name
FROM located
"""

MULTIPLY_LOCATED_PURCHASES_SQL = "WITH " + BLOCKS_CTE + """,
a AS (SELECT client_ip_address, count(*) AS purchases FROM purchase_events GROUP BY client_ip_address),
an AS (SELECT *, """ + ipv4.duckdb_address_number("client_ip_address") + """ AS ip_num FROM a)
SELECT an.client_ip_address, count(*) AS blocks, max(an.purchases) AS purchases
FROM an JOIN b ON an.ip_num BETWEEN b.lo AND b.hi
GROUP BY an.client_ip_address HAVING count(*) >= 2
"""

UNLOCATED_PURCHASES_SQL = "WITH " + PURCHASES_CTE + ", " + BLOCKS_CTE + """,
cls AS (SELECT p.product_price,
          CASE WHEN p.ip_num IS NULL THEN 'bad_address'
               WHEN NOT EXISTS (SELECT 1 FROM b WHERE p.ip_num BETWEEN b.lo AND b.hi) THEN 'no_block'
               WHEN NOT EXISTS (SELECT 1 FROM b JOIN geo_countries c ON b.geoname_id = c.geoname_id
                                WHERE p.ip_num BETWEEN b.lo AND b.hi) THEN 'no_country' END AS reason
        FROM p)
SELECT reason, count(*) AS purchases, CAST(coalesce(sum(product_price), 0) AS BIGINT) AS spend
FROM cls WHERE reason IS NOT NULL GROUP BY reason
"""

PURCHASES_IN_SUBNET_LISTS_SQL = "WITH " + PURCHASES_CTE + """,
e AS (SELECT list_id, unnest(subnets) AS network FROM subnet_lists),
eb AS (""" + ipv4.duckdb_block_ranges("e") + """),
pr AS (SELECT row_number() OVER () AS rid, * FROM p WHERE ip_num IS NOT NULL),
hit AS (SELECT eb.list_id, pr.rid, any_value(pr.product_price) AS price,
               bool_or(pr.ip_num > eb.lo AND pr.ip_num < eb.hi) AS host
        FROM pr JOIN eb ON pr.ip_num BETWEEN eb.lo AND eb.hi GROUP BY eb.list_id, pr.rid),
agg AS (SELECT list_id, count(*) AS purchases, CAST(coalesce(sum(price), 0) AS BIGINT) AS spend,
               count(*) FILTER (WHERE host) AS purchases_hosts_only FROM hit GROUP BY list_id)
SELECT l.list_id, coalesce(a.purchases, 0) AS purchases, coalesce(a.spend, 0) AS spend,
       coalesce(a.purchases_hosts_only, 0) AS purchases_hosts_only
FROM subnet_lists l LEFT JOIN agg a ON l.list_id = a.list_id
"""

FILTER_PURCHASES_IN_SUBNET_SQL = "WITH " + PURCHASES_CTE + """
SELECT product_name, product_price, purchase_time, product_category, client_ip_address, purchase_date
FROM p WHERE ip_num BETWEEN 1073741824 AND 1610612735
"""

DAILY_UNLOCATED_SHARE_SQL = "WITH " + PURCHASES_CTE + ", " + BLOCKS_CTE + """,
cls AS (SELECT p.purchase_date,
          (p.ip_num IS NULL
           OR NOT EXISTS (SELECT 1 FROM b JOIN geo_countries c ON b.geoname_id = c.geoname_id
                          WHERE p.ip_num BETWEEN b.lo AND b.hi)) AS unlocated
        FROM p)
SELECT purchase_date, count(*) AS purchases, count(*) FILTER (WHERE unlocated) AS unlocated,
       CAST(count(*) FILTER (WHERE unlocated) AS DOUBLE) / count(*) AS unlocated_share
FROM cls GROUP BY purchase_date
"""

SPEND_SHARE_BY_BLOCK_SIZE_SQL = "WITH " + LOCATED_CTE + """,
sizes AS (SELECT prefix, count(*) AS purchases, CAST(sum(product_price) AS BIGINT) AS sum_price
          FROM located GROUP BY prefix)
SELECT prefix, purchases, sum_price, CAST(sum_price AS DOUBLE) / sum(sum_price) OVER () AS spend_share FROM sizes
"""
