"""Drop lines that the ingest channel sends again shortly after the first time.

The lines kept so far are all the memory this needs: a batch is compared with those that were kept
within the time limit before its first line, and nothing older is read. They are stored by arrival day and
batch. A batch that is repeated after a stop finds the same earlier lines, so it keeps the same ones; storing
them twice does no harm, as a line and its arrival are read once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from purchase_analytics.session import new_work_dir
from purchase_analytics.streaming.ingest import LINES_SCHEMA, read_purchase_stream, table_stream_source

KEPT_SCHEMA = T.StructType([*LINES_SCHEMA.fields, T.StructField("arrival_day", T.DateType()), T.StructField("batch_id", T.LongType())])
DEFAULT_LIMIT = timedelta(minutes=10)


def first_of_repeats(batch: DataFrame, earlier: DataFrame, limit: timedelta) -> DataFrame:
    """The lines of a batch without those that repeat a kept line, of the batch or earlier, within the limit.

    Lines are taken in the order of their arrival. A line that was dropped does not extend the time. One that comes
    after later ones have been kept is dropped if any kept one, before or after it, is within the limit.
    """
    micros = limit // timedelta(microseconds=1)
    at, new = F.unix_micros("arrived_at"), F.col("_new")
    lines = batch.withColumn("_new", F.lit(True)).unionByName(earlier.withColumn("_new", F.lit(False))).groupBy("line").agg(
        F.sort_array(F.collect_set(F.when(new, at))).alias("times"), F.collect_set(F.when(~new, at)).alias("kept"))
    unseen = F.filter("times", lambda t: ~F.exists("kept", lambda k: F.abs(t - k) <= micros))
    kept = F.aggregate(unseen, F.array().cast("array<bigint>"), lambda found, t: F.when(
        F.coalesce(t - F.try_element_at(found, F.lit(-1)) > micros, F.lit(True)), F.concat(found, F.array(t))).otherwise(found))
    return lines.select(F.explode(F.transform(kept, F.timestamp_micros)).alias("arrived_at"), "line")


def keep_lines_once(lines: DataFrame, out_dir: str, checkpoint: str, limit: timedelta = DEFAULT_LIMIT,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a query that stores the stream's lines under ``out_dir`` without repeats within ``limit``."""
    spark = lines.sparkSession
    spark.createDataFrame([], KEPT_SCHEMA).write.mode("append").partitionBy("arrival_day", "batch_id").parquet(out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        first = batch.agg(F.min("arrived_at").alias("t")).select("t", F.to_date("t").alias("day")).first()
        if first.t is None:
            return
        since = F.lit(first.t) - F.lit(limit)
        stored = spark.read.schema(KEPT_SCHEMA).parquet(out_dir)
        earlier = stored.where((F.col("batch_id") < batch_id) & (F.col("arrival_day") >= F.lit(first.day - limit - timedelta(days=1)))
                               & (F.col("arrived_at") >= since))
        found = first_of_repeats(batch.select("arrived_at", "line"), earlier.select("arrived_at", "line"), limit)
        (found.withColumns({"arrival_day": F.to_date("arrived_at"), "batch_id": F.lit(batch_id)})
         .write.mode("append").partitionBy("arrival_day", "batch_id").parquet(out_dir))

    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_lines_once(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(KEPT_SCHEMA).parquet(out_dir).select("arrived_at", "line").distinct()


def run_stream_lines_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase_lines table as a stream, without lines that repeat an equal one within ten minutes."""
    work = new_work_dir(spark, "lines-once")
    lines = read_purchase_stream(spark, table_stream_source(tables_dir, "purchase_lines"))
    keep_lines_once(lines, f"{work}/lines", f"{work}/checkpoint").awaitTermination()
    return read_lines_once(spark, f"{work}/lines")
