"""The rows in which two large tables differ, found without comparing the rows that agree.

Both tables are summed up as a tree: a digest for each value of a key column, and below it one for each
bucket of rows. A digest is a row count and sums of row hashes, so the order of rows does not matter. Only keys whose
digests differ are looked at again, and only the rows of differing buckets are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Differing keys up to this number are filtered in the scan, so that a partitioned table is read in part.
MOST_LISTED_KEYS = 1000


def row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of a row that tells null from any value and from its neighbours."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def differing_groups(left: DataFrame, right: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """The values of the ``by`` columns for which the tables hold different rows."""
    def digests(rows: DataFrame, sign: int) -> DataFrame:
        digest = row_hash(columns)
        # 22 bits at a time, so that the sums of two million million rows fit into 64 bits
        sums = [F.sum(F.shiftrightunsigned(digest, shift).bitwiseAND(F.lit((1 << 22) - 1))) for shift in (0, 22, 44)]
        return rows.groupBy(*by).agg((F.count("*") * sign).alias("_rows"), *[(s * sign).alias(p) for s, p in zip(sums, parts[1:])])

    parts = ("_rows", "_low", "_middle", "_high")
    sums = digests(left, 1).union(digests(right, -1)).groupBy(*by).agg(*[F.sum(p).alias(p) for p in parts])
    return sums.where(" or ".join(f"{p} <> 0" for p in parts)).select(*by)


def suspect_rows(left: DataFrame, right: DataFrame, key: str, buckets: int = 4096) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables that lie in differing buckets of differing keys."""
    columns = left.columns
    right = right.select(*columns)
    keys = [r[0] for r in differing_groups(left, right, columns, [key]).limit(MOST_LISTED_KEYS + 1).collect()]
    if len(keys) <= MOST_LISTED_KEYS:
        listed = F.col(key).isin([k for k in keys if k is not None])
        left, right = (t.where(listed | F.col(key).isNull() if None in keys else listed) for t in (left, right))
    bucket = F.xxhash64(key, F.col(key).isNull(), F.pmod(row_hash(columns), F.lit(buckets)))
    left, right = (t.withColumn("_bucket", bucket) for t in (left, right))
    differing = differing_groups(left, right, columns, ["_bucket"])
    return tuple(t.join(differing, "_bucket", "left_semi").select(*columns) for t in (left, right))


def row_differences(left: DataFrame, right: DataFrame, key: str, buckets: int = 4096) -> DataFrame:
    """One row per distinct row that the tables hold unequally often, with ``left_rows`` and ``right_rows``.

    Nulls are equal to each other. ``key`` should be a column that the tables are partitioned or sorted by.
    """
    one, other = suspect_rows(left, right, key, buckets)
    both = one.withColumns({"left_rows": F.lit(1), "right_rows": F.lit(0)}).union(other.withColumns({"left_rows": F.lit(0), "right_rows": F.lit(1)}))
    return both.groupBy(*left.columns).agg(F.sum("left_rows").alias("left_rows"), F.sum("right_rows").alias("right_rows")) \
        .where("left_rows <> right_rows")
