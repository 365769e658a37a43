"""The history of a dimension that arrives as full files.

Every load replaces the one before it. Stored are only the rows that a load holds more or less often than
the load before, with how often it holds them, so a file that hardly changed takes hardly any room. Earlier
changes are never rewritten. A load counts once its entry in the list of loads is stored, so one that
failed midway can be repeated.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOADS_SCHEMA = T.StructType([T.StructField("valid_from", T.DateType()), T.StructField("load", T.IntegerType()),
                             T.StructField("folder", T.StringType())])
RESERVED = ("copies", "valid_from", "valid_to", "load")


class DimensionHistory:
    """All loads of one dimension, stored under ``path``; ``schema`` names the dimension's columns.

    Rows are equal if all columns are, nulls being equal. A load may hold a row several times.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        if set(schema.fieldNames()) & set(RESERVED):
            raise ValueError(f"the dimension has a column with one of the names {RESERVED}")
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.columns = schema.fieldNames()

    def loads(self) -> DataFrame:
        """One row per load: valid_from, its number and the folder of its changes."""
        try:
            return self.spark.read.schema(LOADS_SCHEMA).parquet(f"{self.path}/loads")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOADS_SCHEMA)

    def load(self, rows: DataFrame, day: date) -> None:
        """Take ``rows`` as the whole dimension from ``day`` on.

        Loading equal rows again stores no change. A second load for the newest day corrects the first;
        earlier days are closed.
        """
        newest = self.loads().agg(F.max("valid_from").alias("day"), F.max("load").alias("load")).first()
        if newest.day and day < newest.day:
            raise ValueError(f"a load for {newest.day} is already there, none for {day} can follow")
        current = self.rows().where(F.col("valid_to").isNull()).select(*self.columns, F.lit(0).alias("now"), F.col("copies").alias("before"))
        counts = rows.select(*self.columns).withColumns({"now": F.lit(1), "before": F.lit(0)}).union(current) \
            .groupBy(*self.columns).agg(F.sum("now").alias("copies"), F.sum("before").alias("before"))
        number, folder = (newest.load or 0) + 1, uuid.uuid4().hex
        (counts.where("copies <> before").select(*self.columns, "copies", F.lit(day).alias("valid_from"), F.lit(number).alias("load"))
         .write.parquet(f"{self.path}/changes/{folder}"))
        self.spark.createDataFrame([(day, number, folder)], LOADS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/loads")

    def rows(self) -> DataFrame:
        """Every row with ``copies``, how often the loads from ``valid_from`` up to ``valid_to`` hold it.

        ``valid_to`` is the day of the first load that holds it differently, null if none does.
        """
        fields = self.schema.fields + [T.StructField("copies", T.LongType()), T.StructField("valid_from", T.DateType()),
                                       T.StructField("load", T.IntegerType())]
        folders = [f"{self.path}/changes/{r.folder}" for r in self.loads().select("folder").collect()]  # one per load
        changes = self.spark.read.schema(T.StructType(fields)).parquet(*folders) if folders else \
            self.spark.createDataFrame([], T.StructType(fields))
        by_time = Window.partitionBy(*self.columns).orderBy("valid_from")
        return (changes.groupBy(*self.columns, "valid_from").agg(F.max_by("copies", "load").alias("copies"))
                .withColumn("before", F.coalesce(F.lag("copies").over(by_time), F.lit(0))).where("copies <> before")
                .withColumn("valid_to", F.lead("valid_from").over(by_time)).where("copies > 0")
                .select(*self.columns, "copies", "valid_from", "valid_to"))

    def as_of(self, day: date) -> DataFrame:
        """The dimension as the load in force on ``day`` held it, repeated rows included."""
        held = self.rows().where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
        return held.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*self.columns)
