"""Places of rows in a sorted order, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.llm.components import written


def group_name(value: Column, nulls_last: bool = False) -> Column:
    """Text that is never null and sorts by the value's bytes, null before or after all others."""
    text = F.concat(F.lit("1"), value.cast("string"))
    return F.coalesce(text, F.lit("2" if nulls_last else "0"))


def placed(spark: SparkSession, rows: DataFrame, group: str, order: list[str], size: str | None = None,
           about: DataFrame | None = None) -> DataFrame:
    """The rows with their `place` in their group, from 0, and the group's `members`.

    With a `size` column, `before` is the total size of the group's rows in front of a row. `about` is a
    table with one row for each group, whose columns all rows of the group get. The group must not be null.

    The rows are sorted over all tasks by range and stored. Only totals of each group in each range are
    then brought together, so that a group may hold any share of the rows. Equal rows are placed in any order.
    """
    ranged = written(spark, rows.withColumn("tie", F.monotonically_increasing_id())
                     .repartitionByRange(group, *order, "tie").sortWithinPartitions(group, *order, "tie").drop("tie")
                     .withColumn("serial", F.monotonically_increasing_id()), "ordered").withColumn("range", F.shiftright("serial", 33))
    within, earlier = Window.partitionBy(group, "range").orderBy("serial"), Window.partitionBy(group).orderBy("range")
    amount = F.col(size) if size else F.lit(0)
    held = ranged.groupBy(group, "range").agg(F.min("serial").alias("first"), F.count("*").alias("rows"), F.sum(amount).alias("amount"))
    totals = held.select(group, "range", (F.sum("rows").over(earlier) - F.col("rows") - F.col("first")).alias("shift"),
                         F.sum("rows").over(Window.partitionBy(group)).alias("members"),
                         (F.sum("amount").over(earlier) - F.col("amount")).alias("passed"))
    if about is not None:
        totals = totals.join(about, group)
    found = ranged.join(totals, [group, "range"]).withColumn("place", F.col("serial") + F.col("shift"))
    if size:
        found = found.withColumn("before", F.sum(size).over(within) - F.col(size) + F.col("passed"))
    return found.drop("range", "serial", "shift", "passed")
