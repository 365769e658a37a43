"""Country spending as a cube for reporting tools, and in a strict mode that refuses malformed input."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.functions.ipv4 import address_number, duckdb_address_number, duckdb_network_prefix, network_prefix
from purchase_analytics.operators.cidr_join import ADDRESS_NUMBER
from purchase_analytics.operators.geolocate import geolocate, require_valid
from purchase_analytics.plans.oracle import LOCATED_CTE
from purchase_analytics.plans.reports import spend_per_country
from purchase_analytics.sources import tables

CUBE_COLUMNS = ["month", "country", "product_category"]


def buyers_by(chosen: Sequence[str]) -> str:
    """The name of the column that counts buyers once for each combination of the chosen columns."""
    return " ".join(["buyers by", *(c for c in CUBE_COLUMNS if c in chosen)])


def mark_buyers(per_buyer: DataFrame) -> DataFrame:
    """Adds a ``buyers_by`` column for every subset but the whole: 1 in the first of a buyer's rows with the same values there, else 0.

    A buyer's rows are sorted in three orders, each of which brings together the rows of its leading columns.
    """
    for start in range(len(CUBE_COLUMNS)):
        order = CUBE_COLUMNS[start:] + CUBE_COLUMNS[:start]
        rows = Window.partitionBy(ADDRESS_NUMBER).orderBy(*order)
        is_first, marks = F.row_number().over(rows) == 1, {}
        for k, column in enumerate(order):
            marks[buyers_by(order[:k])] = is_first.cast("bigint")
            is_first = is_first | ~F.lag(column).over(rows).eqNullSafe(F.col(column))
        per_buyer = per_buyer.withColumns(marks)
    return per_buyer


def spend_cube(located: DataFrame) -> DataFrame:
    """Purchases, spending and distinct buyers for every subset of month, country and category.

    Pairs are summed per buyer first. Then one row of each buyer is marked for every total that they belong to, so that
    sums over the finest groups are enough for all subtotals, and no task holds the buyers of every subset.
    """
    price = F.sum(F.col("product_price").cast("bigint"))
    per_buyer = located.groupBy(F.substring("purchase_date", 1, 7).alias("month"), F.col("country_name").alias("country"),
                                "product_category", ADDRESS_NUMBER) \
        .agg(F.count(F.lit(1)).alias("purchases"), price.alias("sum_price"))
    subsets = [chosen for n in range(4) for chosen in combinations(CUBE_COLUMNS, n)]
    totals = ["purchases", "sum_price", *map(buyers_by, subsets)]
    finest = mark_buyers(per_buyer).withColumn(buyers_by(CUBE_COLUMNS), F.lit(1)) \
        .groupBy(*CUBE_COLUMNS).agg(*[F.sum(t).alias(t) for t in totals])
    flags = {c: flag for c, flag in zip(CUBE_COLUMNS, ["by_month", "by_country", "by_category"])}
    cube = finest.cube(*CUBE_COLUMNS).agg(*[(F.grouping(c) == 0).alias(flag) for c, flag in flags.items()],
                                          *[F.sum(t).alias(t) for t in totals])
    buyers = F.coalesce(*[F.when(reduce(and_, [F.col(flag) == (c in chosen) for c, flag in flags.items()]), F.col(buyers_by(chosen)))
                          for chosen in subsets])
    return cube.select(*flags.values(), *CUBE_COLUMNS, "purchases", "sum_price", buyers.alias("buyers"))


def strict_spend_per_country(purchases: DataFrame, blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Spending per country; raises ValueError if any address or network is malformed (null is not)."""
    require_valid(purchases, "client_ip_address", address_number("client_ip_address"))
    require_valid(blocks, "network", network_prefix("network"))
    return spend_per_country(geolocate(purchases.select("product_price", "client_ip_address"), blocks, countries))


def run_spend_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    purchases = tables.purchase_events(spark, tables_dir).select(
        "purchase_date", "product_category", "product_price", "client_ip_address")
    return spend_cube(geolocate(purchases, tables.geo_blocks(spark, tables_dir), tables.geo_countries(spark, tables_dir),
                                keep_internal=True))


def run_strict_country_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of strict country spending over the tables as stored, and without their malformed rows."""
    purchases, blocks = tables.purchase_events(spark, tables_dir), tables.geo_blocks(spark, tables_dir)
    valid = (purchases.where(F.col("client_ip_address").isNull() | address_number("client_ip_address").isNotNull()),
             blocks.where(F.col("network").isNull() | network_prefix("network").isNotNull()))
    rows = []
    for run, inputs in (("stored", (purchases, blocks)), ("valid", valid)):
        try:
            spend = strict_spend_per_country(*inputs, tables.geo_countries(spark, tables_dir))
        except ValueError:
            rows.append((run, True, None, None, None))
        else:
            rows.append((run, False, *spend.agg(F.count(F.lit(1)), F.coalesce(F.sum("purchases"), F.lit(0)),
                                                F.coalesce(F.sum("sum_price"), F.lit(0))).first()))
    return spark.createDataFrame(rows, "run string, failed boolean, countries bigint, purchases bigint, sum_price bigint")


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same results, stated independently

SPEND_CUBE_SQL = "WITH " + LOCATED_CTE + """,
facts AS (SELECT substr(purchase_date, 1, 7) AS month, country_name AS country, product_category, product_price, ip_num FROM located)
SELECT grouping(month) = 0 AS by_month, grouping(country) = 0 AS by_country, grouping(product_category) = 0 AS by_category,
       month, country, product_category, count(*) AS purchases, CAST(sum(product_price) AS BIGINT) AS sum_price,
       count(DISTINCT ip_num) AS buyers
FROM facts GROUP BY CUBE (month, country, product_category)
"""

STRICT_COUNTRY_SPEND_SQL = "WITH " + LOCATED_CTE + f""",
totals AS (SELECT count(DISTINCT coalesce('n' || country_name, '')) AS countries, count(*) AS purchases,
                  CAST(coalesce(sum(product_price), 0) AS BIGINT) AS sum_price FROM located),
bad AS (SELECT (SELECT count(*) FROM purchase_events WHERE client_ip_address IS NOT NULL
                AND {duckdb_address_number("client_ip_address")} IS NULL)
             + (SELECT count(*) FROM geo_blocks WHERE network IS NOT NULL
                AND {duckdb_network_prefix("network")} IS NULL) > 0 AS failed)
SELECT 'stored' AS run, failed, CASE WHEN NOT failed THEN countries END AS countries,
       CASE WHEN NOT failed THEN purchases END AS purchases, CASE WHEN NOT failed THEN sum_price END AS sum_price
FROM totals, bad UNION ALL SELECT 'valid', false, countries, purchases, sum_price FROM totals
"""
