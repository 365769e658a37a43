"""Purchases for sharing: buyers' addresses give way to networks that several buyers have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.functions.ipv4 import (address_number, block_last, cidr_text, duckdb_address_number, mask_first,
                                               shift_left, shift_right)
from purchase_analytics.operators.cidr_join import cidr_join
from purchase_analytics.session import new_work_dir
from purchase_analytics.sources import tables

# Addresses are looked at in blocks of this prefix length: there are at most 65,536 blocks, of at most 65,536 addresses each.
BLOCK_BITS = 16


def _wide_prefixes(buyers: DataFrame, least: int) -> DataFrame:
    """(block, prefix) of the blocks whose network is wider than a block; -1 where even all buyers are too few.

    Splitting ends at the first network with a half that holds some buyers but fewer than `least`.
    """
    counts = buyers.groupBy("block").agg(F.count("*").alias("buyers"))
    level = F.explode(F.sequence(F.lit(0), F.lit(BLOCK_BITS)))
    node = shift_right(F.col("block"), BLOCK_BITS - F.col("level"))
    halves = counts.select("*", level.alias("level")).groupBy("level", node.alias("half")).agg(F.sum("buyers").alias("buyers"))
    unsplit = halves.where(F.col("buyers") < least).select("level", shift_right(F.col("half"), 1).alias("node")).distinct()
    return (counts.select("block", level.alias("level")).withColumn("node", shift_right(node, 1)).join(unsplit, ["level", "node"])
            .groupBy("block").agg((F.min("level") - 1).alias("prefix")))


def shared_networks(addresses: DataFrame, least: int = 5) -> DataFrame:
    """Disjoint networks (first, prefix) that cover all `address` numbers, each with at least `least` different ones.

    The whole address space is halved again and again, as long as no half is left with some addresses but fewer than
    `least` (2 or more). There is no network if there are fewer addresses in all. Null numbers are left out.
    """
    buyers = addresses.select("address").where("address is not null").distinct().withColumn("block", shift_right(F.col("address"), BLOCK_BITS))
    wide = _wide_prefixes(buyers, least)
    wide_networks = wide.where("prefix >= 0").select(mask_first(shift_left(F.col("block"), BLOCK_BITS), F.col("prefix")).alias("first"), "prefix").distinct()

    # Within a block: the narrowest network around an address that holds enough is that of some run of `least` neighbours.
    in_order = Window.partitionBy("block").orderBy("address")
    differing = F.length(F.bin(F.col("address").bitwiseXOR(F.lead("address", least - 1).over(in_order))))
    narrow = (buyers.join(F.broadcast(wide), "block", "left_anti").withColumn("run", 32 - differing)
              .withColumn("prefix", F.max("run").over(in_order.rowsBetween(1 - least, 0)))
              .withColumn("first", mask_first(F.col("address"), F.col("prefix"))))
    # Such a network cannot be split, so whatever lies inside another one is never reached.
    before = Window.partitionBy("block").orderBy("first", "prefix").rowsBetween(Window.unboundedPreceding, -1)
    outermost = (narrow.withColumn("covered", F.max(block_last(F.col("first"), F.col("prefix"))).over(before))
                 .where("covered is null or covered < first"))
    return wide_networks.unionByName(outermost.select("first", "prefix"))


def mask_buyer_addresses(purchases: DataFrame, work_dir: str, least: int = 5) -> DataFrame:
    """All purchases with `network` in place of client_ip_address: a network with at least `least` buyers.

    Networks never overlap, and repeated purchases do not change them. `network` is null for null and invalid addresses, and
    everywhere if there are fewer than `least` buyers. The networks are stored in ``work_dir`` first.
    """
    address = address_number("client_ip_address")
    found = shared_networks(purchases.select(address.alias("address")), least)
    found.select(cidr_text("first", "prefix").alias("network")).write.parquet(work_dir)
    networks = purchases.sparkSession.read.parquet(work_dir)
    others = purchases.withColumn("network", F.lit(None).cast("string"))
    if networks.isEmpty():
        return others.drop("client_ip_address")
    return cidr_join(purchases, networks).unionByName(others.where(address.isNull())).drop("client_ip_address")


def run_mask_buyer_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mask_buyer_addresses(tables.purchase_events(spark, tables_dir), new_work_dir(spark, "shared-networks"))


MASK_BUYER_ADDRESSES_SQL = f"""
WITH p AS (SELECT *, {duckdb_address_number("client_ip_address")} AS address FROM purchase_events),
buyers AS (SELECT DISTINCT address FROM p WHERE address IS NOT NULL),
paths AS (SELECT address, level, address >> (32 - level) AS half FROM buyers, range(0, 33) AS levels(level)),
too_few AS (SELECT level, half >> 1 AS node FROM paths GROUP BY level, half HAVING count(*) < 5),
ends AS (SELECT address, min(level) - 1 AS prefix FROM paths JOIN (SELECT DISTINCT * FROM too_few) f USING (level) WHERE half >> 1 = node GROUP BY address),
named AS (SELECT address, prefix, (address >> (32 - prefix)) << (32 - prefix) AS first FROM ends WHERE prefix >= 0)
SELECT product_name, product_price, purchase_time, product_category, purchase_date,
    (first >> 24) || '.' || ((first >> 16) & 255) || '.' || ((first >> 8) & 255) || '.' || (first & 255) || '/' || prefix AS network
FROM p LEFT JOIN named USING (address)
"""
