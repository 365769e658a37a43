"""JDBC sinks and readers for published reports.

Credentials and driver come from the caller in ``JdbcTarget``. With a local
master and no configured target, :func:`default_target` uses an embedded
in-memory Derby database that only this process sees (no server, no port).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TARGET_URL_CONF = "spark.purchase_analytics.jdbc.url"
TARGET_DRIVER_CONF = "spark.purchase_analytics.jdbc.driver"
TARGET_SCHEMA_CONF = "spark.purchase_analytics.jdbc.schema"


@dataclass
class JdbcTarget:
    url: str
    schema: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}" if self.schema else name


def default_target(spark: SparkSession) -> JdbcTarget:
    """The database named in the session settings, else a fresh embedded Derby database locally."""
    url = spark.conf.get(TARGET_URL_CONF, None)
    if url:
        props = {}
        driver = spark.conf.get(TARGET_DRIVER_CONF, None)
        if driver:
            props["driver"] = driver
        return JdbcTarget(url, spark.conf.get(TARGET_SCHEMA_CONF, None), props)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{TARGET_URL_CONF} must name the database to publish to")
    return JdbcTarget(f"jdbc:derby:memory:purchases_{uuid.uuid4().hex[:12]};create=true", "REPORTS",
                      {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


# How common databases word a missing table in their errors.
MISSING_TABLE_MESSAGES = ("does not exist", "doesn't exist", "not found", "no such table", "unknown table",
                          "invalid object name", "undefined table")


def jdbc_table_exists(spark: SparkSession, target: JdbcTarget, table: str) -> bool:
    """Whether ``table`` exists: resolving its schema fails for a missing table."""
    try:
        spark.read.jdbc(target.url, target.table(table), properties=target.properties).schema
    except Exception as error:  # the JDBC error for a missing table surfaces as a generic Java error
        text = str(error).lower()
        if any(sign in text for sign in MISSING_TABLE_MESSAGES):
            return False
        raise
    return True


def write_jdbc_create(df: DataFrame, target: JdbcTarget, table: str) -> None:
    """Create ``table`` from the result schema and fill it; fails, writing nothing, if it exists."""
    df.write.jdbc(target.url, target.table(table), mode="errorifexists", properties=target.properties)


def write_jdbc_append(df: DataFrame, target: JdbcTarget, table: str, columns: list[str],
                      writers: int | None = None, batch_size: int = 1000) -> None:
    """Append rows by position to an existing table whose columns are ``columns``.

    ``writers`` bounds the number of parallel connections (one per partition).
    """
    out = df.toDF(*columns)
    if writers:
        out = out.coalesce(writers)
    props = {**target.properties, "batchsize": str(batch_size)}
    if writers:
        props["numPartitions"] = str(writers)
    out.write.jdbc(target.url, target.table(table), mode="append", properties=props)


def read_jdbc(spark: SparkSession, target: JdbcTarget, table: str, columns: list[str] | None = None,
              partition_column: str | None = None, lower: int = 0, upper: int = 0,
              partitions: int = 1) -> DataFrame:
    """Read a published table, optionally only some columns and in parallel ranges.

    Predicates are not pushed to the database: some stores keep strings as
    character large objects that cannot be compared in SQL.
    """
    props = {**target.properties, "pushDownPredicate": "false"}
    if partition_column:
        df = spark.read.jdbc(target.url, target.table(table), column=partition_column, lowerBound=lower,
                             upperBound=upper, numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(target.url, target.table(table), properties=props)
    return df.select(*columns) if columns else df


def export_csv_to_jdbc(spark: SparkSession, folder: str, schema, target: JdbcTarget, table: str,
                       writers: int = 1) -> int:
    """Append a report folder of comma-separated text to an existing table; returns lines appended."""
    from purchase_analytics.sources.files import read_report_csv

    rows = read_report_csv(spark, folder, schema).persist()
    try:
        count = rows.count()
        write_jdbc_append(rows, target, table, schema.fieldNames(), writers=writers)
    finally:
        rows.unpersist()
    return count
