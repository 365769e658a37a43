"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, tables_dir) and works on what the stage before it kept; all but the
last return the columns of `docs`. Each result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from purchase_analytics.llm import decontaminate, language, packing, quality, simhash
from purchase_analytics.llm.components import written


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.drop_low_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def language_id(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return language.drop_misplaced(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(spark, docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.packed_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents that pass every stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
