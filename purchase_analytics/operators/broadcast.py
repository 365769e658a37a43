"""Broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Default bound on rows of a broadcast dimension. Blocks and countries carry a
# few narrow columns, so this keeps a broadcast relation in the low hundreds of MB.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000

# Session setting that overrides the default bound for a cluster.
MAX_BROADCAST_ROWS_CONF = "spark.purchase_analytics.maxBroadcastRows"


def broadcast_row_limit(spark: SparkSession, given: int | None = None) -> int:
    """The bound to use: an explicit value, else the session setting, else the default."""
    if given is not None:
        return given
    return int(spark.conf.get(MAX_BROADCAST_ROWS_CONF, str(DEFAULT_MAX_BROADCAST_ROWS)))


def has_at_most(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1 of them."""
    limit = broadcast_row_limit(df.sparkSession, max_rows)
    if limit <= 0:
        return False
    return df.limit(limit + 1).count() <= limit
