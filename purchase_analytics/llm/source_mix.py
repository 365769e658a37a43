"""A training mix that takes from every source what its weight asks for.

Each source's share of the words follows its weight, but no source is repeated more often than a given
number of times. What the capped sources leave is shared again by weight, until no source is above its cap.
A source's target is then drawn as whole repetitions of all its documents and one last repetition that
covers the beginning of a seeded random order, up to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.llm.components import written
from purchase_analytics.llm.ordering import group_name, placed
from purchase_analytics.llm.texts import column

#: A word is a run of characters other than ASCII white space.
WORD = r"[^ \t-\r]++"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill(sources: DataFrame, budget: float, most: float) -> DataFrame:
    """The sources (source_size, weight) with their `target`; the targets add up to the budget, if the caps allow it.

    The level of the water is the number of words for a unit of weight. It rises as sources reach their cap,
    `most` times their size, and is settled when no other source does. Only this number leaves Spark.
    """
    cap, wanted = F.col("source_size") * most, F.col("weight").cast("double")
    full, level = None, 0.0
    while True:
        above = wanted * level > cap
        r = sources.agg(F.count_if(above).alias("full"), F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)).alias("held"),
                        F.coalesce(F.sum(F.when(~above, wanted)), F.lit(0.0)).alias("open")).first()
        if r.full == full or not r.open:
            return sources.withColumn("target", F.least(cap, wanted * level) if r.open else cap.cast("double"))
        full, level = r.full, (budget - r.held) / r.open


def mix_sources(spark: SparkSession, docs: DataFrame, weigh: Column, *, key: str = "doc_id", text: str = "text", source: str = "source",
                most: float = 3, share: float = 1, seed: int = 0) -> DataFrame:
    """For every document its key, `size` in words, `source_size`, the source's `target`, and what the mix takes:
    `copies` whole ones, the first `part` words once more, and so `taken` words in all.

    `weigh` gives a source's weight, above 0, from its `place` among the sources (by code point from 0, null last).
    The mix has `share` times the words of all documents, or less if every source would be repeated over `most`
    times. Null texts have no words and are not taken. Equal rows and keys are drawn as documents of their own.
    """
    sized = written(spark, docs.select(column(key).alias("key"), group_name(column(source), nulls_last=True).alias("source"),
                                       word_count(column(text)).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("all", F.lit(0))
    sources = written(spark, placed(spark, sources, "all", ["source"]).select("source", "source_size", weigh.alias("weight")), "sources")
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = fill(sources, budget, most).withColumn("copies", copies.cast("long")).withColumn(
        "rest", F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long"))
    drawn = placed(spark, sized.withColumn("draw", F.xxhash64("key", F.lit(seed))), "source", ["draw", "key", "size"], "size", targets)
    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before")))
    return drawn.withColumn("part", part).select(F.col("key").alias(key), "size", "source_size", "target", "copies", "part",
                                                 (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))


def repeated(docs: DataFrame, mix: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents as the mix takes them, whose keys must be distinct: a row for each copy, and one with the first
    words, joined by spaces, where a document is taken in part."""
    words = F.filter(F.split(column(text), r"[ \t-\r]+"), lambda word: word != "")
    shares = mix.select(column(key), F.explode(F.concat(F.array_repeat(F.lit(None).cast("long"), F.col("copies").cast("int")),
                                                        F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<bigint>")))).alias("first words"))
    cut = F.when(column("first words").isNull(), column(text)).otherwise(F.array_join(F.slice(words, 1, column("first words").cast("int")), " "))
    return docs.join(shares, key).withColumn(text, cut).select(*map(column, docs.columns))


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed with weights 5, 2 and 1 in turn for the sources in order, each repeated three times at most."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    weights = F.element_at(F.array(*map(F.lit, (5, 2, 1))), (F.col("place") % 3 + 1).cast("int"))
    return mix_sources(spark, docs, weights).select("doc_id", "size", "source_size", "target", "taken", "copies", "part")
