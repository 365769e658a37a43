"""Sharding by fixed virtual slots.

Every record belongs for good to one of some thousand slots, by the hash of its id. A small versioned
table says which shard each slot is in. Rebalancing adds a version in which as few slots as needed
have moved, and only their records move with them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.llm.components import written
from purchase_analytics.llm.texts import column
from purchase_analytics.session import new_work_dir

SLOTS = 8192
MAP = "version int, slot int, shard int"


def slot_of(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(column(doc_id)), F.lit(SLOTS)).cast("int")


def rebalance(shard_of: list[int], sizes: list[int], shards: int, tolerance: float) -> list[int]:
    """Move slots out of shards that are above the mean by more than `tolerance`, largest slots first.

    A slot goes to the emptiest shard if that leaves the fuller of the two less full than before; so
    every move brings the shards closer, and the passes end when none does. Other slots stay, but for
    those of shards that no longer exist, which are dealt out first.
    """
    shard_of, loads = list(shard_of), [0] * shards
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            loads[shard] += sizes[slot]
    for slot in sorted((i for i, shard in enumerate(shard_of) if shard >= shards), key=sizes.__getitem__, reverse=True):
        shard_of[slot] = min(range(shards), key=loads.__getitem__)
        loads[shard_of[slot]] += sizes[slot]
    held: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        held[shard].append(slot)
    most, moved = sum(sizes) / shards * (1 + tolerance), True
    while moved:
        moved = False
        for shard in sorted(range(shards), key=loads.__getitem__, reverse=True):
            for slot in sorted(held[shard], key=sizes.__getitem__, reverse=True):
                if loads[shard] <= most or not sizes[slot]:
                    break
                target = min(range(shards), key=loads.__getitem__)
                if loads[target] + sizes[slot] < loads[shard]:
                    shard_of[slot], moved = target, True
                    held[shard].remove(slot)
                    held[target].append(slot)
                    loads[shard] -= sizes[slot]
                    loads[target] += sizes[slot]
    return shard_of


class SlotMap:
    """The versions of a slot-to-shard map, stored as Parquet in a folder of its own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def store(self, version: int, shard_of: list[int]) -> None:
        rows = [(version, slot, shard) for slot, shard in enumerate(shard_of)]
        self.spark.createDataFrame(rows, MAP).coalesce(1).write.mode("append").parquet(self.path)

    def latest(self, shards: int) -> tuple[int, list[int]]:
        """The newest version; a map that is not there yet begins with version 0, the slots in turn."""
        try:
            rows = self.spark.read.schema(MAP).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            self.store(0, [slot % shards for slot in range(SLOTS)])
            return self.latest(shards)
        version = rows.agg(F.max("version")).first()[0]
        return version, [r.shard for r in rows.where(F.col("version") == version).orderBy("slot").collect()]

    def rebalance(self, slot_bytes: DataFrame, shards: int, tolerance: float = 0.002) -> list[int]:
        """Store and return the next version, for (virtual_slot, bytes) as they are now."""
        version, shard_of = self.latest(shards)
        sizes = [0] * SLOTS
        for slot, size in slot_bytes.collect():
            sizes[slot] = size
        moved = rebalance(shard_of, sizes, shards, tolerance)
        if moved != shard_of:
            self.store(version + 1, moved)
        return moved


def shard_records(spark: SparkSession, records: DataFrame, map_path: str, shards: int, *, doc_id: str = "doc_id",
                  size: str = "size", rows_in_part: int = 100_000) -> DataFrame:
    """Every record with its virtual_slot, its shard, and its place there (`slot`, from 0 without gaps).

    The newest version of the map at `map_path` is rebalanced to the records' bytes, and to the number of
    shards if that has changed; where there is no map, one is made that starts with the slots in turn.
    Virtual slots are counted off in parts of about `rows_in_part` rows, so no task sees a whole shard,
    however many records share an id. Null ids share a virtual slot; null sizes count as 0.
    """
    row = "row of the whole table"
    records = written(spark, records.withColumn("virtual_slot", slot_of(doc_id)).withColumn(row, F.monotonically_increasing_id()), "records")
    slots = written(spark, records.groupBy("virtual_slot").agg(F.coalesce(F.sum(size), F.lit(0)).alias("bytes"), F.count("*").alias("rows")), "slots")
    shard_of = SlotMap(spark, map_path).rebalance(slots.select("virtual_slot", "bytes"), shards)
    shard = F.element_at(F.array(*map(F.lit, shard_of)), F.col("virtual_slot") + 1)
    parts = (slots.agg(F.max("rows")).first()[0] or 0) // rows_in_part + 1

    placed = records.withColumn("part", F.pmod(row, F.lit(parts)))
    counted = placed.groupBy("virtual_slot", "part").agg(F.count("*").alias("rows")).withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("virtual_slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    begins = counted.select("virtual_slot", "part", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin"))
    place = F.row_number().over(Window.partitionBy("virtual_slot", "part").orderBy(row)) - 1
    return (placed.withColumn("place", place).join(begins, ["virtual_slot", "part"])
            .withColumn("slot", F.col("begin") + F.col("place")).drop("part", "place", "begin", row))


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shard out of 24 of nearly equal sizes, and its place there."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    records = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    sharded = shard_records(spark, records, new_work_dir(spark, "slot-map"), 24)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
                          F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
