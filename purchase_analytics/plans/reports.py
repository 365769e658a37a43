"""Purchase reports: counts, rankings and spending, over the stored purchase facts.

The three headline reports are :func:`top_categories`, :func:`top_products_per_category`
and :func:`top_countries_by_spend`. The rest break the same facts down by day,
hour, buyer, block, country or continent. Text keys compare exactly as stored
(binary order, case and trailing spaces matter); a null key is one group and
sorts first among ties. Repeated purchase rows are real repeat purchases and
count every time.

Each report is a function of DataFrames; ``run_*`` functions read the tables of a
data set folder and call it. ``*_SQL`` constants state the same report in DuckDB
SQL over tables of the same names, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.operators.cidr_join import ADDRESS_NUMBER, cidr_join, parse_blocks
from purchase_analytics.operators.geolocate import geolocate
from purchase_analytics.operators.ranking import rank_within_group, top_k, top_k_per_group
from purchase_analytics.plans.oracle import LOCATED_CTE, PAIRS_CTE
from purchase_analytics.sources import tables



def _rows() -> Column:
    """Row count, repeated rows included."""
    return F.count(F.lit(1))


def _sum_price(col: str = "product_price") -> Column:
    return F.sum(F.col(col).cast("bigint"))


# ---------------------------------------------------------------------------
# Category and product counts


def purchases_per_category(purchases: DataFrame) -> DataFrame:
    """Rows per product_category; null and empty text are separate groups."""
    return purchases.groupBy("product_category").agg(_rows().alias("purchases"))


def purchases_per_category_product(purchases: DataFrame) -> DataFrame:
    """Rows per (product_category, product_name); a product counts separately in each category."""
    return purchases.groupBy("product_category", "product_name") \
        .agg(_rows().alias("purchases"))


def top_categories(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with most purchases; ties by category ascending, null first."""
    counts = purchases_per_category(purchases)
    return top_k(counts, [F.col("purchases").desc(), F.col("product_category").asc_nulls_first()], k)


def rank_products_within_category(purchases: DataFrame) -> DataFrame:
    """Every (category, product) numbered by count descending, then name ascending."""
    counts = purchases_per_category_product(purchases)
    return rank_within_group(counts, ["product_category"],
                             [F.col("purchases").desc(), F.col("product_name").asc()])


def top_products_per_category(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Per category (every one, not only the top ones), the k most purchased products."""
    counts = purchases_per_category_product(purchases)
    return top_k_per_group(counts, ["product_category"],
                           [F.col("purchases").desc(), F.col("product_name").asc()], k)


def category_revenue(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("product_category").agg(
        _rows().alias("purchases"), _sum_price().alias("revenue"))


def price_stats_per_category(purchases: DataFrame) -> DataFrame:
    """Count, priced count, min, max and exact mean price per category.

    The mean divides a BIGINT sum by the count, so it stays exact long after a
    double-precision running sum would lose digits.
    """
    price = F.col("product_price")
    return purchases.groupBy("product_category").agg(
        _rows().alias("purchases"),
        F.count(price).alias("priced"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        (_sum_price() / F.count(price)).cast("double").alias("avg_price"))


def monthly_top_categories(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Per month of purchase_date ('yyyy-MM'), the k most purchased categories."""
    counts = (purchases.where(F.col("purchase_date").isNotNull())
              .groupBy(F.substring("purchase_date", 1, 7).alias("month"), "product_category")
              .agg(_rows().alias("purchases")))
    return top_k_per_group(counts, ["month"],
                           [F.col("purchases").desc(), F.col("product_category").asc_nulls_first()], k)


def daily_purchase_counts(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("purchase_date").agg(
        _rows().alias("purchases"), _sum_price().alias("sum_price"))


# purchase_time as stored: 'HH:mm:ss', 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd:HH:mm:ss'.
TIME_OF_DAY_PATTERN = r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}[ :])?([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def hour_of_purchase(time_col: str = "purchase_time") -> Column:
    """Hour of day of a stored purchase time in any of its three forms, else null."""
    text = F.col(time_col)
    return F.when(text.rlike(TIME_OF_DAY_PATTERN),
                  F.regexp_extract(text, TIME_OF_DAY_PATTERN, 1).cast("int"))


def hourly_purchase_profile(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(hour_of_purchase().alias("hour")).agg(
        _rows().alias("purchases"), _sum_price().alias("sum_price"))


def top_buyers_by_spend(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k client addresses (text as stored) with the largest spend; null sums last."""
    spend = (purchases.where(F.col("client_ip_address").isNotNull())
             .groupBy("client_ip_address")
             .agg(_sum_price().alias("sum_price"), _rows().alias("purchases")))
    return top_k(spend, [F.col("sum_price").desc_nulls_last(), F.col("client_ip_address").asc()], k)


def approx_top_products(purchases: DataFrame, k: int = 10, buckets: int = 1 << 16, heaviest: int = 1000) -> DataFrame:
    """The k most purchased products, found with bounded memory however many products there are.

    Purchases are first counted per hash bucket of the product name; then only the products of the
    heaviest buckets are counted, exactly. At most ``heaviest`` buckets can hold a share of
    1/``heaviest`` of the purchases, so no product with that share is missed.
    """
    bucket = F.pmod(F.xxhash64("product_name"), F.lit(buckets)).alias("_bucket")
    named = purchases.where(F.col("product_name").isNotNull()).select("product_name", bucket)
    heavy = top_k(named.groupBy("_bucket").agg(_rows().alias("_n")), [F.col("_n").desc(), F.col("_bucket").asc()], heaviest)
    counts = (named.join(F.broadcast(heavy.select("_bucket")), "_bucket", "left_semi")
              .groupBy("product_name").agg(_rows().cast("double").alias("purchases_estimate")))
    return top_k(counts, [F.col("purchases_estimate").desc(), F.col("product_name").asc()], k)


def approx_price_quantiles_per_category(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile price per category (rank error 1/accuracy)."""
    q = F.percentile_approx("product_price", [0.5, 0.9, 0.99], accuracy)
    return (purchases.where(F.col("product_price").isNotNull())
            .groupBy("product_category").agg(q.alias("q"))
            .select("product_category",
                    F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


# ---------------------------------------------------------------------------
# Located reports: purchases placed in countries by their client address


def spend_per_country(located: DataFrame) -> DataFrame:
    """Spend and pair count per country name; ids sharing a name merge, null is one group."""
    return located.groupBy(F.col("country_name").alias("country")).agg(
        _sum_price().alias("sum_price"), _rows().alias("purchases"))


def top_countries_by_spend(purchases: DataFrame, blocks: DataFrame, countries: DataFrame,
                           k: int = 10) -> DataFrame:
    """The k countries whose buyers spent most; ties by name ascending, null first, null sums last."""
    located = geolocate(purchases.select("product_price", "client_ip_address"), blocks, countries)
    spend = spend_per_country(located).select("country", "sum_price")
    return top_k(spend, [F.col("sum_price").desc_nulls_last(), F.col("country").asc_nulls_first()], k)


def top_countries_by_purchase_count(located: DataFrame, k: int = 10) -> DataFrame:
    counts = located.groupBy(F.col("country_name").alias("country")) \
        .agg(_rows().alias("purchases"))
    return top_k(counts, [F.col("purchases").desc(), F.col("country").asc_nulls_first()], k)


def spend_per_continent(located: DataFrame) -> DataFrame:
    return located.groupBy("continent_name").agg(
        _rows().alias("purchases"), _sum_price().alias("sum_price"))


def spend_per_country_per_day(located: DataFrame) -> DataFrame:
    return located.groupBy("purchase_date", F.col("country_name").alias("country")).agg(
        _rows().alias("purchases"), _sum_price().alias("sum_price"))


def eu_spend_share(located: DataFrame) -> DataFrame:
    """One row: EU spend, total spend and their ratio (null when nothing was spent)."""
    price = F.col("product_price").cast("bigint")
    sums = located.agg(
        F.coalesce(F.sum(F.when(F.col("is_in_european_union") == 1, price)), F.lit(0).cast("bigint"))
        .alias("eu_spend"),
        F.coalesce(F.sum(price), F.lit(0).cast("bigint")).alias("total_spend"))
    return sums.withColumn(
        "eu_share",
        F.when(F.col("total_spend") != 0, F.col("eu_spend").cast("double") / F.col("total_spend")))


def top_products_per_country(located: DataFrame, k: int = 10) -> DataFrame:
    counts = located.groupBy(F.col("country_name").alias("country"), "product_name") \
        .agg(_rows().alias("purchases"))
    return top_k_per_group(counts, ["country"],
                           [F.col("purchases").desc(), F.col("product_name").asc()], k)


def top_categories_per_country(located: DataFrame, k: int = 10) -> DataFrame:
    counts = located.groupBy(F.col("country_name").alias("country"), "product_category") \
        .agg(_rows().alias("purchases"))
    return top_k_per_group(counts, ["country"],
                           [F.col("purchases").desc(), F.col("product_category").asc_nulls_first()], k)


def distinct_buyers_per_country(located: DataFrame) -> DataFrame:
    """Distinct address values per country; '10.1.2.3' and '010.001.002.003' are one buyer."""
    return located.groupBy(F.col("country_name").alias("country")) \
        .agg(F.countDistinct(ADDRESS_NUMBER).alias("buyers"))


def repeat_buyer_share_per_country(located: DataFrame) -> DataFrame:
    """Per country, the distinct buyers, those who bought on two or more stored days, and their share.

    Days are reduced to the first and the last of each buyer before anything else, so a buyer with
    many purchases is one row per task.
    """
    days = located.groupBy("country_name", ADDRESS_NUMBER).agg(
        F.min("purchase_date").alias("first_day"), F.max("purchase_date").alias("last_day"))
    repeats = F.coalesce(F.sum((F.col("first_day") < F.col("last_day")).cast("bigint")), F.lit(0))
    return days.groupBy(F.col("country_name").alias("country")) \
        .agg(_rows().alias("buyers"), repeats.alias("repeat_buyers")) \
        .withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))


def top_countries_by_distinct_buyers(located: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the most distinct buyer addresses; ties by name ascending, null first."""
    return top_k(distinct_buyers_per_country(located),
                 [F.col("buyers").desc(), F.col("country").asc_nulls_first()], k)


def approx_distinct_buyers_per_country(located: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of distinct buyer addresses per country.

    Sketches of 2^lg_config_k registers (about 0.8% relative error at 14) are
    built per task and merged, so memory per country is fixed; small counts stay
    in the sketch's exact list and set modes.
    """
    sketch = F.hll_sketch_agg(F.col(ADDRESS_NUMBER), lg_config_k)
    return located.groupBy(F.col("country_name").alias("country")) \
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias("buyers_estimate"))


def spend_per_block(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pairs and spend per network text as stored, whatever the block's country."""
    pairs = cidr_join(purchases.select("product_price", "client_ip_address"),
                      blocks.select("network"))
    return pairs.groupBy("network").agg(_rows().alias("purchases"), _sum_price().alias("sum_price"))


def proxy_and_satellite_spend(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pairs and spend through anonymous-proxy and satellite-provider blocks.

    Only flagged blocks take part in the join, so the block side stays small.
    """
    flagged = blocks.where((F.col("is_anonymous_proxy") == 1) | (F.col("is_satellite_provider") == 1)) \
        .select("network", "is_anonymous_proxy", "is_satellite_provider")
    pairs = cidr_join(purchases.select("product_price", "client_ip_address"), flagged)
    kinds = F.array(F.when(F.col("is_anonymous_proxy") == 1, F.lit("anonymous_proxy")),
                    F.when(F.col("is_satellite_provider") == 1, F.lit("satellite_provider")))
    return (pairs.select(F.explode(kinds).alias("kind"), "product_price")
            .where(F.col("kind").isNotNull())
            .groupBy("kind")
            .agg(_rows().alias("purchases"),
                 F.coalesce(_sum_price(), F.lit(0).cast("bigint")).alias("sum_price")))


def spend_per_registered_country(purchases: DataFrame, blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Pairs and spend per country the covering block is *registered* to (not located in).

    Set beside spend_per_country, it shows how much money the located-country rule
    moves between countries.
    """
    registered = blocks.select("network", F.col("registered_country_geoname_id").alias("geoname_id"))
    parsed = parse_blocks(registered).join(countries.select("geoname_id", "country_name"), "geoname_id")
    pairs = cidr_join(purchases.select("product_price", "client_ip_address"), parsed, parsed=True)
    return pairs.groupBy(F.col("country_name").alias("country")).agg(
        _rows().alias("purchases"), _sum_price().alias("sum_price"))


# ---------------------------------------------------------------------------
# Jobs over a data set folder


def _located(spark: SparkSession, tables_dir: str, columns: list[str],
             keep_internal: bool = False) -> DataFrame:
    purchases = tables.purchase_events(spark, tables_dir).select(*columns)
    return geolocate(purchases, tables.geo_blocks(spark, tables_dir),
                     tables.geo_countries(spark, tables_dir), keep_internal=keep_internal)


def run_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_categories(tables.purchase_events(spark, tables_dir))


def run_top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_per_category(tables.purchase_events(spark, tables_dir))


def run_rank_products_within_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_products_within_category(tables.purchase_events(spark, tables_dir))


def run_purchases_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases_per_category(tables.purchase_events(spark, tables_dir))


def run_purchases_per_category_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases_per_category_product(tables.purchase_events(spark, tables_dir))


def run_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_revenue(tables.purchase_events(spark, tables_dir))


def run_price_stats_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_stats_per_category(tables.purchase_events(spark, tables_dir))


def run_monthly_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_top_categories(tables.purchase_events(spark, tables_dir))


def run_daily_purchase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_purchase_counts(tables.purchase_events(spark, tables_dir))


def run_hourly_purchase_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_purchase_profile(tables.purchase_events(spark, tables_dir))


def run_top_buyers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_buyers_by_spend(tables.purchase_events(spark, tables_dir))


def run_approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_products(tables.purchase_events(spark, tables_dir))


def run_approx_price_quantiles_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_price_quantiles_per_category(tables.purchase_events(spark, tables_dir))


def run_top_countries_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_countries_by_spend(tables.purchase_events(spark, tables_dir),
                                  tables.geo_blocks(spark, tables_dir),
                                  tables.geo_countries(spark, tables_dir))


def run_top_countries_in_date_range(spark: SparkSession, tables_dir: str,
                                    start: str = "2019-06-01", end: str = "2019-06-30") -> DataFrame:
    """top_countries_by_spend over purchases whose stored day text lies in [start, end]."""
    purchases = tables.purchase_events(spark, tables_dir) \
        .where(F.col("purchase_date").between(start, end))
    return top_countries_by_spend(purchases, tables.geo_blocks(spark, tables_dir),
                                  tables.geo_countries(spark, tables_dir))


def run_spend_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_per_country(_located(spark, tables_dir, ["product_price", "client_ip_address"]))


def run_top_countries_by_purchase_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_countries_by_purchase_count(_located(spark, tables_dir, ["client_ip_address"]))


def run_spend_per_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_per_continent(_located(spark, tables_dir, ["product_price", "client_ip_address"]))


def run_spend_per_country_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_per_country_per_day(
        _located(spark, tables_dir, ["product_price", "client_ip_address", "purchase_date"]))


def run_eu_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eu_spend_share(_located(spark, tables_dir, ["product_price", "client_ip_address"]))


def run_top_products_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_per_country(_located(spark, tables_dir, ["product_name", "client_ip_address"]))


def run_top_categories_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_categories_per_country(
        _located(spark, tables_dir, ["product_category", "client_ip_address"]))


def run_distinct_buyers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_buyers_per_country(
        _located(spark, tables_dir, ["client_ip_address"], keep_internal=True))


def run_repeat_buyer_share_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_buyer_share_per_country(
        _located(spark, tables_dir, ["client_ip_address", "purchase_date"], keep_internal=True))


def run_top_countries_by_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_countries_by_distinct_buyers(
        _located(spark, tables_dir, ["client_ip_address"], keep_internal=True))


def run_approx_distinct_buyers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_buyers_per_country(
        _located(spark, tables_dir, ["client_ip_address"], keep_internal=True))


def run_spend_per_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_per_block(tables.purchase_events(spark, tables_dir), tables.geo_blocks(spark, tables_dir))


def run_spend_per_registered_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_per_registered_country(tables.purchase_events(spark, tables_dir),
                                        tables.geo_blocks(spark, tables_dir),
                                        tables.geo_countries(spark, tables_dir))


def run_proxy_and_satellite_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_and_satellite_spend(tables.purchase_events(spark, tables_dir),
                                     tables.geo_blocks(spark, tables_dir))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same results, stated independently

PURCHASES_PER_CATEGORY_SQL = """
SELECT product_category, count(*) AS purchases FROM purchase_events GROUP BY product_category
"""

PURCHASES_PER_CATEGORY_PRODUCT_SQL = """
SELECT product_category, product_name, count(*) AS purchases
FROM purchase_events GROUP BY product_category, product_name
"""

TOP_CATEGORIES_SQL = """
SELECT product_category, count(*) AS purchases FROM purchase_events
GROUP BY product_category ORDER BY purchases DESC, product_category ASC NULLS FIRST LIMIT 10
"""

RANK_PRODUCTS_WITHIN_CATEGORY_SQL = """
SELECT product_category, product_name, purchases,
       CAST(row_number() OVER (PARTITION BY product_category
                               ORDER BY purchases DESC, product_name ASC) AS INTEGER) AS rank
FROM (SELECT product_category, product_name, count(*) AS purchases
      FROM purchase_events GROUP BY product_category, product_name) t
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = (
    "SELECT * FROM (" + RANK_PRODUCTS_WITHIN_CATEGORY_SQL + ") r WHERE rank <= 10")

CATEGORY_REVENUE_SQL = """
SELECT product_category, count(*) AS purchases, CAST(sum(product_price) AS BIGINT) AS revenue
FROM purchase_events GROUP BY product_category
"""

PRICE_STATS_PER_CATEGORY_SQL = """
SELECT product_category, count(*) AS purchases, count(product_price) AS priced,
       min(product_price) AS min_price, max(product_price) AS max_price,
       CAST(avg(product_price) AS DOUBLE) AS avg_price
FROM purchase_events GROUP BY product_category
"""

MONTHLY_TOP_CATEGORIES_SQL = """
SELECT * FROM (
  SELECT month, product_category, purchases,
         CAST(row_number() OVER (PARTITION BY month
              ORDER BY purchases DESC, product_category ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT substr(purchase_date, 1, 7) AS month, product_category, count(*) AS purchases
        FROM purchase_events WHERE purchase_date IS NOT NULL GROUP BY 1, 2) t) r
WHERE rank <= 10
"""

DAILY_PURCHASE_COUNTS_SQL = """
SELECT purchase_date, count(*) AS purchases, CAST(sum(product_price) AS BIGINT) AS sum_price
FROM purchase_events GROUP BY purchase_date
"""

HOURLY_PURCHASE_PROFILE_SQL = r"""
SELECT CASE WHEN regexp_full_match(purchase_time,
            '([0-9]{4}-[0-9]{2}-[0-9]{2}[ :])?([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(substr(purchase_time, length(purchase_time) - 7, 2) AS INTEGER) END AS hour,
       count(*) AS purchases, CAST(sum(product_price) AS BIGINT) AS sum_price
FROM purchase_events GROUP BY 1
"""

TOP_BUYERS_BY_SPEND_SQL = """
SELECT client_ip_address, CAST(sum(product_price) AS BIGINT) AS sum_price, count(*) AS purchases
FROM purchase_events WHERE client_ip_address IS NOT NULL GROUP BY client_ip_address
ORDER BY sum_price DESC NULLS LAST, client_ip_address ASC LIMIT 10
"""

SPEND_PER_COUNTRY_SQL = "WITH " + LOCATED_CTE + """
SELECT country_name AS country, CAST(sum(product_price) AS BIGINT) AS sum_price, count(*) AS purchases
FROM located GROUP BY country_name
"""

TOP_COUNTRIES_BY_SPEND_SQL = "WITH " + LOCATED_CTE + """
SELECT country_name AS country, CAST(sum(product_price) AS BIGINT) AS sum_price
FROM located GROUP BY country_name
ORDER BY sum_price DESC NULLS LAST, country ASC NULLS FIRST LIMIT 10
"""

TOP_COUNTRIES_IN_DATE_RANGE_SQL = TOP_COUNTRIES_BY_SPEND_SQL.replace(
    "FROM purchase_events)",
    "FROM purchase_events WHERE purchase_date BETWEEN '2019-06-01' AND '2019-06-30')")

TOP_COUNTRIES_BY_PURCHASE_COUNT_SQL = "WITH " + LOCATED_CTE + """
SELECT country_name AS country, count(*) AS purchases
FROM located GROUP BY country_name ORDER BY purchases DESC, country ASC NULLS FIRST LIMIT 10
"""

SPEND_PER_CONTINENT_SQL = "WITH " + LOCATED_CTE + """
SELECT continent_name, count(*) AS purchases, CAST(sum(product_price) AS BIGINT) AS sum_price
FROM located GROUP BY continent_name
"""

SPEND_PER_COUNTRY_PER_DAY_SQL = "WITH " + LOCATED_CTE + """
SELECT purchase_date, country_name AS country, count(*) AS purchases,
       CAST(sum(product_price) AS BIGINT) AS sum_price
FROM located GROUP BY purchase_date, country_name
"""

EU_SPEND_SHARE_SQL = "WITH " + LOCATED_CTE + """
SELECT eu_spend, total_spend,
       CASE WHEN total_spend <> 0 THEN CAST(eu_spend AS DOUBLE) / total_spend END AS eu_share
FROM (SELECT CAST(coalesce(sum(CASE WHEN is_in_european_union = 1 THEN product_price END), 0) AS BIGINT)
               AS eu_spend,
             CAST(coalesce(sum(product_price), 0) AS BIGINT) AS total_spend
      FROM located) t
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = "WITH " + LOCATED_CTE + """
SELECT * FROM (
  SELECT country, product_name, purchases,
         CAST(row_number() OVER (PARTITION BY country ORDER BY purchases DESC, product_name ASC)
              AS INTEGER) AS rank
  FROM (SELECT country_name AS country, product_name, count(*) AS purchases
        FROM located GROUP BY 1, 2) t) r
WHERE rank <= 10
"""

TOP_CATEGORIES_PER_COUNTRY_SQL = "WITH " + LOCATED_CTE + """
SELECT * FROM (
  SELECT country, product_category, purchases,
         CAST(row_number() OVER (PARTITION BY country
              ORDER BY purchases DESC, product_category ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT country_name AS country, product_category, count(*) AS purchases
        FROM located GROUP BY 1, 2) t) r
WHERE rank <= 10
"""

DISTINCT_BUYERS_PER_COUNTRY_SQL = "WITH " + LOCATED_CTE + """
SELECT country_name AS country, count(DISTINCT ip_num) AS buyers FROM located GROUP BY country_name
"""

REPEAT_BUYER_SHARE_PER_COUNTRY_SQL = "WITH " + LOCATED_CTE + """,
buyers AS (SELECT country_name AS country, ip_num, count(DISTINCT purchase_date) AS days
           FROM located GROUP BY country_name, ip_num)
SELECT country, count(*) AS buyers, count(*) FILTER (days >= 2) AS repeat_buyers,
       count(*) FILTER (days >= 2) / count(*) AS repeat_share
FROM buyers GROUP BY country
"""

SPEND_PER_BLOCK_SQL = "WITH " + PAIRS_CTE + """
SELECT network, count(*) AS purchases, CAST(sum(product_price) AS BIGINT) AS sum_price
FROM pairs GROUP BY network
"""

PROXY_AND_SATELLITE_SPEND_SQL = "WITH " + PAIRS_CTE + """
SELECT kind, count(*) AS purchases, CAST(coalesce(sum(product_price), 0) AS BIGINT) AS sum_price
FROM (SELECT 'anonymous_proxy' AS kind, product_price FROM pairs WHERE is_anonymous_proxy = 1
      UNION ALL
      SELECT 'satellite_provider' AS kind, product_price FROM pairs WHERE is_satellite_provider = 1) k
GROUP BY kind
"""

SPEND_PER_REGISTERED_COUNTRY_SQL = "WITH " + PAIRS_CTE.replace(
    "b.network, b.geoname_id,", "b.network, b.registered_country_geoname_id AS geoname_id,") + """
SELECT c.country_name AS country, count(*) AS purchases, CAST(sum(product_price) AS BIGINT) AS sum_price
FROM pairs JOIN geo_countries c ON pairs.geoname_id = c.geoname_id
GROUP BY c.country_name
"""

TOP_COUNTRIES_BY_DISTINCT_BUYERS_SQL = "WITH " + LOCATED_CTE + """
SELECT country_name AS country, count(DISTINCT ip_num) AS buyers FROM located GROUP BY country_name
ORDER BY buyers DESC, country ASC NULLS FIRST LIMIT 10
"""
