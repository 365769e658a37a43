"""Collapsing address ranges: union of CIDR blocks as islands, then as fewest CIDRs.

Islands are found with a gaps-and-islands window: within a group, ranges ordered
by start open a new island when they start more than one address past the
running maximum end. A window over a whole group would put the group in one
task, so ranges are first cut at /16 boundaries and merged per (group, /16
bucket). Distinct aligned blocks inside one /16 number at most 2^17, which bounds
every window partition. Only islands touching a bucket edge can continue into
the next bucket; at most two per bucket, so the stitching window over them is
bounded by 2^17 rows per group as well. The cut costs one piece per /16 a range
spans: 2^(16-p) pieces for a /p wider than /16 (256 for a /8, 65,536 for a /0),
and pieces are deduplicated per group before any window.

An island [lo, hi] becomes CIDR blocks by taking, for each block size 2^k, the
first and last aligned block of that size inside the island and keeping those
whose parent block does not fit inside it: the maximal aligned blocks, which are
exactly the unique smallest cover.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from purchase_analytics.functions.ipv4 import cidr_text, shift_left, shift_right

BUCKET_BITS = 16


def _islands(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent [lo, hi] ranges within each group of ``keys``."""
    order = Window.partitionBy(*keys).orderBy("lo", "hi")
    reach = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn(
        "_opens", F.when(reach.isNull() | (F.col("lo") > reach + 1), 1).otherwise(0))
    numbered = starts.withColumn(
        "_island", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_island").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")) \
        .drop("_island")


def merge_ranges(ranges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Maximal islands (keys..., lo, hi) covering exactly the union of each group's ranges.

    ``ranges`` holds ``keys`` plus ``lo`` and ``hi`` (BIGINT, inclusive).
    """
    keys = list(keys)
    distinct = ranges.select(*keys, "lo", "hi").distinct()
    bucket = F.explode(F.sequence(shift_right(F.col("lo"), BUCKET_BITS),
                                  shift_right(F.col("hi"), BUCKET_BITS)))
    bucket_lo = shift_left(F.col("bucket"), BUCKET_BITS)
    bucket_hi = bucket_lo + ((1 << BUCKET_BITS) - 1)
    pieces = (distinct.select(*keys, "lo", "hi", bucket.alias("bucket"))
              .select(*keys, "bucket",
                      F.greatest(F.col("lo"), bucket_lo).alias("lo"),
                      F.least(F.col("hi"), bucket_hi).alias("hi"))
              .distinct())
    local = _islands(pieces, keys + ["bucket"])
    at_edge = (F.col("lo") == bucket_lo) | (F.col("hi") == bucket_hi)
    inside = local.where(~at_edge).select(*keys, "lo", "hi")
    stitched = _islands(local.where(at_edge).select(*keys, "lo", "hi"), keys)
    return inside.unionByName(stitched)


def ranges_to_cidrs(islands: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The fewest aligned CIDR blocks covering each island: (keys..., network, first, prefix)."""
    keys = list(keys)
    k = F.col("_k")
    size = shift_left(F.lit(1).cast("bigint"), k)
    first_start = shift_left(shift_right(F.col("lo") + size - 1, k), k)
    last_start = shift_left(shift_right(F.col("hi") + 1, k), k) - size
    candidates = (islands
                  .select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("_k"))
                  .select(*keys, "lo", "hi", "_k",
                          F.explode(F.array(first_start, last_start)).alias("start")))
    parent = shift_left(shift_right(F.col("start"), k + 1), k + 1)
    parent_inside = (k < 32) & (parent >= F.col("lo")) & (parent + 2 * size - 1 <= F.col("hi"))
    fits = (F.col("start") >= F.col("lo")) & (F.col("start") + size - 1 <= F.col("hi"))
    blocks = candidates.where(fits & ~parent_inside) \
        .select(*keys, F.col("start").alias("first"), (32 - k).alias("prefix")).distinct()
    return blocks.withColumn("network", cidr_text(F.col("first"), F.col("prefix")))


def merge_blocks(ranges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fewest CIDR blocks per group covering the union of the given [lo, hi] ranges."""
    return ranges_to_cidrs(merge_ranges(ranges, keys), keys)
