"""Locating purchases: blocks joined to countries, then purchases to blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purchase_analytics.operators.broadcast import has_at_most
from purchase_analytics.operators.cidr_join import cidr_join, parse_blocks

COUNTRY_COLUMNS = ["country_iso_code", "country_name", "continent_code", "continent_name",
                   "is_in_european_union"]


def join_blocks_countries(blocks: DataFrame, countries: DataFrame,
                          max_broadcast_rows: int | None = None) -> DataFrame:
    """Inner equi-join on geoname_id: blocks with a null or unknown id drop out.

    There is no fallback to the registered country. The country side is broadcast
    when it passes the size check (the country dimension is a few hundred rows).
    """
    side = countries.select("geoname_id", *COUNTRY_COLUMNS)
    if has_at_most(side, max_broadcast_rows):
        side = F.broadcast(side)
    return blocks.join(side, "geoname_id")


def located_blocks(blocks: DataFrame, countries: DataFrame,
                   max_broadcast_rows: int | None = None) -> DataFrame:
    """Valid blocks with a known country: the block side of every located report.

    Both inputs are dimensions; the join between them is left to Spark's own
    statistics-based choice, and its result is profiled and size-checked as a
    whole before it is broadcast against the facts.
    """
    parsed = parse_blocks(blocks.select("network", "geoname_id", "is_anonymous_proxy",
                                        "is_satellite_provider"))
    return parsed.join(countries.select("geoname_id", *COUNTRY_COLUMNS), "geoname_id")


def geolocate(purchases: DataFrame, blocks: DataFrame, countries: DataFrame,
              max_broadcast_rows: int | None = None,
              keep_internal: bool = False) -> DataFrame:
    """Each purchase row with each covering block that has a known country.

    Returns the purchase columns plus network, geoname_id and the country columns.
    A purchase counts once per containing block; one in no block has no row.
    """
    located = located_blocks(blocks, countries, max_broadcast_rows)
    return cidr_join(purchases, located, parsed=True, max_broadcast_rows=max_broadcast_rows,
                     keep_internal=keep_internal)


def require_valid(df: DataFrame, text_col: str, parsed: Column) -> None:
    """Raise ValueError if a row has text that ``parsed`` could not read; null text is no error."""
    malformed = df.where(F.col(text_col).isNotNull() & parsed.isNull()).select(text_col).first()
    if malformed:
        raise ValueError(f"malformed {text_col}: {malformed[0]!r}")


def load_in_force(rows: DataFrame, loads: DataFrame, day_col: str, name: str) -> DataFrame:
    """Adds the start (``valid_from``) of the load that was in force on each row's day, null before the first.

    Days between the first and the last load are looked up in a broadcast table, whose size the calendar bounds.
    """
    starts = loads.select("valid_from").distinct()
    newest = F.lit(starts.agg(F.max("valid_from")).first()[0])
    following = F.lead("valid_from").over(Window.orderBy("valid_from"))
    days = starts.withColumn("_next", following).where(F.col("_next").isNotNull()).select(
        F.explode(F.sequence("valid_from", F.date_sub("_next", 1))).alias(day_col), F.col("valid_from").alias(name))
    return rows.join(F.broadcast(days), day_col, "left").withColumn(name, F.coalesce(name, F.when(F.col(day_col) >= newest, newest)))


def geolocate_as_of(purchases: DataFrame, history: DataFrame, loads: DataFrame, countries: DataFrame,
                    max_broadcast_rows: int | None = None) -> DataFrame:
    """Each purchase with each covering block of known country, by the block file in force on its day.

    ``history`` and ``loads`` come from a :class:`DimensionHistory` of the block files. A block that many
    files share is joined once; the day then decides between its versions. Returns the purchase columns,
    ``valid_from`` (the start of the file), network, geoname_id and country_name. A purchase whose
    purchase_date is no yyyy-MM-dd day, or lies before the first file, has no row.
    """
    blocks = history.select("network", "geoname_id", F.col("valid_from").alias("known_from"), F.col("valid_to").alias("known_to"),
                            F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy")).drop("_copy")
    located = parse_blocks(blocks).join(countries.select("geoname_id", "country_name"), "geoname_id")
    text = F.col("purchase_date").cast("string")
    dated = purchases.withColumn("_day", F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd")))
    pairs = cidr_join(dated, located, parsed=True, max_broadcast_rows=max_broadcast_rows).where(
        (F.col("known_from") <= F.col("_day")) & (F.col("known_to").isNull() | (F.col("_day") < F.col("known_to"))))
    return load_in_force(pairs, loads, "_day", "valid_from").select(*purchases.columns, "valid_from", "network", "geoname_id", "country_name")
