"""Global and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as one TakeOrderedAndProject."""
    return df.orderBy(*order).limit(k)


def rank_within_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      name: str = "rank") -> DataFrame:
    """Number rows from 1 per group in ``order``; ties never share a number."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 10,
                    name: str = "rank") -> DataFrame:
    """At most ``k`` rows per group, numbered; the literal bound lets Spark limit each group early."""
    return rank_within_group(df, keys, order, name).where(F.col(name) <= k)
