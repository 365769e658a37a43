"""Forecasts of each country's daily spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.plans.reports import run_spend_per_country_per_day
from purchase_analytics.session import new_work_dir

# Simplest first: of methods that did equally well, the first is used.
METHODS = ["average", "weekday", "trend"]


def _calendar(countries: DataFrame, first: int, last: int) -> DataFrame:
    """Every country on every day from `first` to `last`, as days since 1970."""
    return countries.select("country", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def _predict(history: DataFrame, first: int, days: int, recent: int) -> DataFrame:
    """Spending by each method for `days` days from `first` on, learned from the days before: country, day, method, spend.

    `average` is the mean of the last `recent` days, `weekday` their mean on the same day of the week, `trend` a straight line
    through all days with the usual difference of the weekday.
    """
    before = history.where(F.col("day") < first)
    lately = F.when(F.col("day") >= first - recent, F.col("spend"))
    level = before.groupBy("country").agg(
        F.avg(lately).alias("average"), F.regr_slope("spend", "day").alias("slope"), F.avg("spend").alias("mean"), F.avg("day").alias("middle"))
    by_weekday = before.groupBy("country", (F.col("day") % 7).alias("weekday")).agg(F.avg(lately).alias("weekday_average"))
    line = F.col("mean") + F.coalesce("slope", F.lit(0.0)) * (F.col("day") - F.col("middle"))
    weekday = F.coalesce("weekday_average", "average")
    values = {"average": F.col("average"), "weekday": weekday, "trend": F.greatest(line + weekday - F.col("average"), F.lit(0.0))}
    return (_calendar(level, first, first + days - 1).withColumn("weekday", F.col("day") % 7)
            .join(level, "country").join(by_weekday, ["country", "weekday"], "left")
            .select("country", "day", F.explode(F.create_map(*[c for m in METHODS for c in (F.lit(m), values[m])])).alias("method", "spend")))


def forecast_spend(daily: DataFrame, *, days: int = 28, history_days: int = 364, recent: int = 56) -> DataFrame:
    """Expected spending per country for the `days` days from the last stored one on.

    Takes (purchase_date, country, sum_price), which is read several times. The last stored day counts as unfinished and is
    forecast too; the `history_days` before it are learned from, days without purchases as 0. Each country uses the
    method that was closest, on average, over the last `days` days of its history when learned from what came before
    them; `usual_error` is that mean distance, null if the history is too short to tell. Rows without a date or a country are left out.
    """
    known = daily.select("country", F.unix_date(F.col("purchase_date").try_cast("date")).alias("day"), F.col("sum_price").cast("double").alias("spend")) \
        .where("country is not null and day is not null")
    first, last = known.agg(F.min("day"), F.max("day")).first()
    first, last = (0, 0) if last is None else (max(first, last - history_days), last)
    stored = known.where(F.col("day").between(first, last - 1)).groupBy("country", "day").agg(F.sum("spend").alias("spend"))
    history = _calendar(stored.select("country").distinct(), first, max(first, last - 1)).join(stored, ["country", "day"], "left") \
        .select("country", "day", F.coalesce("spend", F.lit(0.0)).alias("spend"))

    tried = _predict(history, last - days, days, recent).withColumnRenamed("spend", "expected").join(history, ["country", "day"])
    errors = tried.groupBy("country", "method").agg(F.avg(F.abs(F.col("spend") - F.col("expected"))).alias("error"))
    place = F.array_position(F.array(*map(F.lit, METHODS)), F.col("method"))
    best = errors.groupBy("country").agg(F.min(F.struct("error", place.alias("place"), "method")).alias("best"))
    return (_predict(history, last, days, recent).join(best, "country", "left")
            .where(F.col("method") == F.coalesce("best.method", F.lit(METHODS[0])))
            .select("country", F.date_from_unix_date("day").alias("day"), "method", F.col("spend").alias("expected_spend"), F.col("best.error").alias("usual_error")))


def run_forecast_country_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's expected spending per day for the next four weeks."""
    path = new_work_dir(spark, "daily-spend")
    run_spend_per_country_per_day(spark, tables_dir).write.parquet(path)
    return forecast_spend(spark.read.parquet(path))
