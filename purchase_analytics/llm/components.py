"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.session import new_work_dir


def written(spark: SparkSession, df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """The rows of df, stored in the shared work folder: computed once, and safe when executors are lost."""
    path = new_work_dir(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (src, dst); root is the smallest node it is connected to.

    Each round hangs every node's larger neighbours, then its smaller ones, below the smallest
    neighbour, until all edges lead to a root. The number of rounds grows with the logarithm of the
    longest path. Minima are combined before the shuffle, so nodes with many edges do no harm.
    """
    edges = written(spark, edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                    .where("src > dst").distinct(), "edges")
    while True:
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        larger = both.where("dst > src").join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        hung = written(spark, larger.distinct(), "edges")
        lowest = hung.groupBy("src").agg(F.min("dst").alias("low"))
        smaller = hung.join(lowest, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        moved = written(spark, smaller.union(lowest).distinct(), "edges")
        if not moved.join(moved.select(F.col("src").alias("dst")), "dst", "left_semi").limit(1).count() \
                and not moved.groupBy("src").count().where("count > 1").limit(1).count():
            break
        edges = moved
    roots = moved.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct()
    return moved.select(F.col("src").alias("node"), F.col("dst").alias("root")).union(roots)
