"""Merkle manifest of a data set: one digest that vouches for every row, and a proof for each row.

The rows of a group are the leaves of a tree, in the order of their keys. While a level has several
nodes, every eight consecutive ones are hashed into one node of the next level. The roots of the groups'
trees are hashed into one root in the same way.

A window over the leaves does it: on each level the nodes stand a fixed number of rows apart, so that lag and
lead with that offset, masked by a node's slot in its run, bring its siblings, and the first child's row
takes the parent's digest. A window covers four levels of 4096 leaves; their tops are the leaves of the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.llm.components import written
from purchase_analytics.llm.ordering import group_name, placed
from purchase_analytics.llm.texts import column

#: Children of a node.
RUN = 8

#: Siblings on the way to the root, one entry for each level: the digests left and right of the node, joined.
PATH = "array<struct<left:string,right:string>>"

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values. Each goes in with its length, so that no text can move to the next column."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Adds `path` over the next `levels` levels; rows that begin a block get its top as `node`."""
    window = Window.partitionBy("tree", "block").orderBy("place")
    path = []
    for level in range(levels):
        step = RUN ** level
        slot, grows = F.expr(f"place div {step} % {RUN}"), F.col("members") > step

        def beside(places: range, moved: Callable) -> Column:
            siblings = [F.when((slot + k).between(0, RUN - 1), moved("node", abs(k) * step).over(window)) for k in places]
            return F.when(F.col("place") % step == 0, F.concat_ws("", *siblings))

        nodes = nodes.select("*", beside(range(1 - RUN, 0), F.lag).alias("left"), beside(range(1, RUN), F.lead).alias("right"))
        path.append(f"beside {level}")
        spread = F.struct(*(F.last(side, ignorenulls=True).over(window).alias(side) for side in ("left", "right")))
        nodes = (nodes.withColumn(path[-1], F.when(grows, spread))
                 .withColumn("node", F.when(grows & (F.col("place") % (step * RUN) == 0), digest("node", "right")).otherwise(F.col("node")))
                 .drop("left", "right"))
    return nodes.withColumn("path", F.array_compact(F.array(*map(column, path))).cast(PATH)).drop(*path)


def prove(spark: SparkSession, leaves: DataFrame, above: Callable[[DataFrame], DataFrame], levels: int) -> DataFrame:
    """The leaves (tree, place, members, node and others) with the `path` to what stands above the trees.

    `above` takes the trees' tops as rows of the same kind and returns them with their path and more columns,
    which all rows below get.
    """
    span = RUN ** levels
    climbed = climb(leaves.select("*", F.expr(f"place div {span}").alias("block")), levels)
    tops = written(spark, climbed.where(F.col("place") % span == 0).select(
        "tree", F.col("block").alias("place"), F.expr(f"(members + {span - 1}) div {span}").alias("members"), "node"), "tree-tops")
    upper = above(tops) if tops.where("members > 1").isEmpty() else prove(spark, tops, above, levels)
    upper = upper.withColumnsRenamed({"place": "block", "path": "upper"}).drop("members", "node")
    return climbed.join(upper, ["tree", "block"]).withColumn("path", F.concat("path", "upper")).drop("upper", "block", "node")


def build_manifest(spark: SparkSession, docs: DataFrame, columns: list[str], *, key: str = "doc_id", group: str = "lang",
                   claimed: Column | None = None, levels: int = 4) -> DataFrame:
    """For every row its key, `leaf` digest, `path`, `subroot` of its group, `root`, and `claimed` as given.

    A leaf is the digest of the row's `columns`. Groups and the rows in them stand in ascending order, null
    first; rows with equal keys are ordered by their digests. An empty table has no rows and no root.
    """
    leaf = row_digest(*map(column, columns))
    leaves = written(spark, docs.select(column(key).alias("key"), group_name(column(group)).alias("tree"), leaf.alias("leaf"),
                                        (leaf if claimed is None else claimed).alias("claimed")), "leaves")

    def root(tops: DataFrame) -> DataFrame:
        return tops.select("tree", "place", F.array().cast(PATH).alias("path"), F.col("node").alias("root"))

    def forest(tops: DataFrame) -> DataFrame:
        subroots = placed(spark, tops.select(F.lit("all").alias("tree"), F.col("tree").alias("name"), "node", F.col("node").alias("subroot")), "tree", ["name"])
        return prove(spark, subroots, root, levels).select(F.col("name").alias("tree"), F.lit(0).alias("place"), "path", "subroot", "root")

    proven = prove(spark, placed(spark, leaves.withColumn("node", F.col("leaf")), "tree", ["key", "leaf"]), forest, levels)
    return proven.select(F.col("key").alias(key), "leaf", "claimed", "path", "subroot", "root")


def run_build_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents by language, checked against a copy in which the capitals of some texts were lost."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    small = F.translate("text", CAPITALS, CAPITALS.lower())
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    claimed = F.when(changed, row_digest(*(small if c == "text" else F.col(c) for c in columns)))
    made = build_manifest(spark, docs, columns, claimed=claimed)
    siblings = F.concat_ws("", F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])))
    return made.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                       folded(F.coalesce("claimed", "leaf"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
