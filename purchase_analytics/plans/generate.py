"""Reproducible random purchases drawn from the product catalog, and their raw lines.

Every random draw is a pure function of (seed, purchase id, purpose): a 64-bit
xxhash turned into a uniform number in [0, 1). So one seed gives the same rows
on any partitioning or cluster size, and a lost task recomputes the same rows.

Per purchase: a catalog row chosen uniformly; one of its prices and one of its
categories, each uniformly; a day ``from + k`` with k uniform in 0 .. days-2,
plus an offset of ``2 (g + D) / D`` days where g is a standard normal truncated
to |g| <= D (mean offset 48 hours), cut to whole seconds; four uniform octets.

Catalog rows are numbered 0..N-1 in product-name order without gathering the
catalog in one task: rows are range-partitioned by name, numbered inside each
partition, and shifted by the sizes of the partitions before them (one small row
per partition).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.operators.broadcast import has_at_most
from purchase_analytics.sources import tables

# The generator's defaults: 10,000 purchases between 2015-01-01 and 2019-01-01,
# Gaussian truncation D = 10.
DEFAULT_PURCHASES = 10_000
DEFAULT_FROM = "2015-01-01"
DEFAULT_TO = "2019-01-01"
DEFAULT_DEVIATIONS = 10
DEFAULT_SEED = 42

# Normal draws tried before clamping; with D = 10 the first one fits in practice.
GAUSSIAN_DRAWS = 4

_UNIT = float(1 << 53)


def uniform(seed: int, purpose: str, row_id: Column) -> Column:
    """Uniform double in [0, 1) determined by (seed, purpose, row id)."""
    bits = F.xxhash64(F.lit(seed), F.lit(purpose), row_id).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(_UNIT)


def pick_index(u: Column, n: Column) -> Column:
    """Index 0..n-1 from a uniform draw."""
    return F.least(F.floor(u * n), n - 1).cast("long")


def truncated_normal(seed: int, row_id: Column, limit: float) -> Column:
    """A standard normal draw, redrawn (up to a fixed number of times) until |g| <= limit."""
    draws = []
    for i in range(GAUSSIAN_DRAWS):
        u1 = 1.0 - uniform(seed, f"gauss-r{i}", row_id)  # in (0, 1]
        u2 = uniform(seed, f"gauss-t{i}", row_id)
        draws.append(F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2))
    chosen = F.when(F.abs(draws[-1]) <= limit, draws[-1]).otherwise(
        F.greatest(F.lit(-limit), F.least(F.lit(limit), draws[-1])))
    for g in reversed(draws[:-1]):
        chosen = F.when(F.abs(g) <= limit, g).otherwise(chosen)
    return chosen


# Characters of generated names: letters first (a name starts with one), then digits.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
NAME_CHARS = LETTERS + "0123456789"
# Name lengths of products (5-24) and categories (5-19); prices per product and
# categories per product range from 1 to 3.
PRODUCT_NAME_LENGTHS = (5, 24)
CATEGORY_NAME_LENGTHS = (5, 19)
MAX_CHOICES = 3
# Catalog defaults: 20,000 products, 100 categories, prices scaled from 1,000,000.
DEFAULT_PRODUCTS = 20_000
DEFAULT_CATEGORIES = 100
DEFAULT_MAX_PRICE = 1_000_000
# Width of the base-62 id suffix that makes product names unique.
NAME_ID_WIDTH = 4


def _uniform_at(seed: int, purpose: str, row_id: Column, position: Column) -> Column:
    bits = F.xxhash64(F.lit(seed), F.lit(purpose), row_id, position).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(_UNIT)


def _random_text(seed: int, purpose: str, row_id: Column, length: Column) -> Column:
    """Random text of ``length`` characters, the first a letter, the rest letters or digits."""
    def char(i):
        alphabet = F.when(i == 1, F.lit(LETTERS)).otherwise(F.lit(NAME_CHARS))
        size = F.when(i == 1, F.lit(len(LETTERS))).otherwise(F.lit(len(NAME_CHARS)))
        return F.substring(alphabet, (F.floor(_uniform_at(seed, purpose, row_id, i) * size) + 1).cast("int"),
                           1)
    return F.array_join(F.transform(F.sequence(F.lit(1), length), char), "")


def _base62(value: Column, width: int) -> Column:
    """Fixed-width base-62 text of a non-negative integer below 62**width."""
    digits = [F.substring(F.lit(NAME_CHARS), (F.floor(value / (62 ** k)) % 62 + 1).cast("int"), 1)
              for k in reversed(range(width))]
    return F.concat(*digits)


def _length(seed: int, purpose: str, row_id: Column, bounds: tuple[int, int]) -> Column:
    low, high = bounds
    return (F.lit(low) + pick_index(uniform(seed, purpose, row_id), F.lit(high - low + 1))).cast("int")


def generate_catalog(spark: SparkSession, n_products: int = DEFAULT_PRODUCTS,
                     n_categories: int = DEFAULT_CATEGORIES, max_price: int = DEFAULT_MAX_PRICE,
                     deviations: float = DEFAULT_DEVIATIONS, seed: int = DEFAULT_SEED,
                     wide_scale: bool = False) -> DataFrame:
    """A reproducible catalog: (product_name, categories, prices).

    Names are unique: a random head (first character a letter) plus a fixed-width
    base-62 id, 5 to 24 characters in all. Each product gets 1-3 distinct
    categories of ``n_categories`` (names of 5-19 characters) and 1-3 prices
    ``floor(scale * max_price)`` from a truncated normal g: ``scale = 2(g+D)/D``
    (mean 2) with ``wide_scale``, else ``(g+D)/(2D)`` (mean 1/2).
    """
    if n_products > 62 ** NAME_ID_WIDTH:
        raise ValueError(f"at most {62 ** NAME_ID_WIDTH} products")
    if not 1 <= n_categories:
        raise ValueError("need at least one category")
    rid = F.col("id")
    head = _random_text(seed, "name", rid,
                        _length(seed, "name-length", rid, PRODUCT_NAME_LENGTHS) - NAME_ID_WIDTH)
    name = F.concat(head, _base62(rid, NAME_ID_WIDTH))

    def category_name(cat_id: Column) -> Column:
        return _random_text(seed, "category", cat_id, _length(seed, "category-length", cat_id,
                                                              CATEGORY_NAME_LENGTHS))

    n_cats = F.least(F.lit(n_categories), F.lit(1) + pick_index(uniform(seed, "category-count", rid),
                                                                F.lit(MAX_CHOICES))).cast("int")
    # Distinct categories: all ids ordered by a per-product hash, first n_cats kept.
    ranked = F.array_sort(F.transform(
        F.sequence(F.lit(0), F.lit(n_categories - 1)),
        lambda c: F.struct(F.xxhash64(F.lit(seed), F.lit("category-pick"), rid, c).alias("h"),
                           c.cast("long").alias("c"))))
    categories = F.transform(F.slice(ranked, 1, n_cats), lambda s: category_name(s["c"]))

    n_prices = (F.lit(1) + pick_index(uniform(seed, "price-count", rid), F.lit(MAX_CHOICES))).cast("int")

    def price(i: Column) -> Column:
        g = truncated_normal(seed, rid * 8 + i, deviations)
        scale = 2.0 * (g + deviations) / deviations if wide_scale else (g + deviations) / (2.0 * deviations)
        return F.floor(scale * max_price).cast("int")

    prices = F.transform(F.sequence(F.lit(1), n_prices), price)
    return spark.range(n_products).select(name.alias("product_name"), categories.alias("categories"),
                                          prices.alias("prices"))


def number_catalog(catalog: DataFrame, buckets: int = 4096) -> DataFrame:
    """Catalog rows with ``_idx`` 0..N-1 that depends on the names alone, computed without one big task.

    A product's bucket comes from a hash of its name, its place in the bucket from the order of
    names, and a bucket's first number from the sizes of the buckets before it. However the rows
    are partitioned, and however often this runs, a product gets the same number.
    """
    placed = catalog.withColumn("_bucket", F.pmod(F.xxhash64("product_name"), F.lit(buckets)))
    local = placed.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy("product_name")) - 1)
    sizes = placed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return local.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket") \
        .withColumn("_idx", F.col("_offset") + F.col("_pos")).drop("_bucket", "_pos", "_offset")


def catalog_like(catalog: DataFrame, factor: int = 10, seed: int = DEFAULT_SEED,
                 max_broadcast_rows: int | None = None) -> DataFrame:
    """A catalog ``factor`` times as large with new products and the same mix of categories and prices.

    Every list of categories and every list of prices of the given catalog occurs ``factor`` times, so all their
    shares stay exactly as they are, those of combined categories included. Which prices meet which categories is
    drawn by the seed: in each of the ``factor`` passes over the catalog the prices are shifted against the categories.
    Names are random, of 5 to 24 characters, and end in their row's number, so none occurs twice.
    """
    numbered = number_catalog(catalog.select("product_name", "categories", "prices"))
    size = catalog.count()
    total, width = size * factor, 1
    while 62 ** width < total:
        width += 1
    row, number = F.col("id"), F.floor(F.col("id") / factor)
    shift = F.pmod(F.xxhash64(F.lit(seed), F.lit("shift"), row % factor), F.lit(max(size, 1)))
    head = F.greatest(F.lit(1), _length(seed, "name-length", row, PRODUCT_NAME_LENGTHS) - width)
    products = catalog.sparkSession.range(total).select(
        F.concat(_random_text(seed, "name", row, head), _base62(row, width)).alias("product_name"),
        number.alias("_categories_of"), ((number + shift) % F.lit(max(size, 1))).alias("_prices_of"))
    for column in ("categories", "prices"):
        side = numbered.select(F.col("_idx").alias(f"_{column}_of"), column)
        products = products.join(F.broadcast(side) if has_at_most(side, max_broadcast_rows) else side, f"_{column}_of")
    return products.select("product_name", "categories", "prices")


def generate_purchases(catalog: DataFrame, n: int = DEFAULT_PURCHASES, start: str = DEFAULT_FROM,
                       end: str = DEFAULT_TO, deviations: float = DEFAULT_DEVIATIONS,
                       seed: int = DEFAULT_SEED, partitions: int | None = None,
                       max_broadcast_rows: int | None = None) -> DataFrame:
    """``n`` purchases drawn from ``catalog`` (product_name, categories, prices)."""
    spark = catalog.sparkSession
    numbered = number_catalog(catalog.select("product_name", "categories", "prices"))
    size = catalog.count()
    if size == 0:
        raise ValueError("the catalog is empty")
    span = spark.range(1).select(F.datediff(F.to_date(F.lit(end)), F.to_date(F.lit(start)))).first()[0]
    if span < 2:
        raise ValueError("the date range must span at least two days")
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    rid = F.col("id")
    draws = ids.select(
        "id",
        pick_index(uniform(seed, "product", rid), F.lit(size)).alias("_idx"),
        uniform(seed, "price", rid).alias("_u_price"),
        uniform(seed, "category", rid).alias("_u_category"),
        pick_index(uniform(seed, "day", rid), F.lit(span - 1)).alias("_day"),
        truncated_normal(seed, rid, deviations).alias("_g"),
        *[pick_index(uniform(seed, f"octet{i}", rid), F.lit(256)).alias(f"_o{i}") for i in range(4)])
    side = F.broadcast(numbered) if has_at_most(numbered, max_broadcast_rows) else numbered
    joined = draws.join(side, "_idx")
    offset_seconds = F.floor((2.0 * (F.col("_g") + deviations) / deviations) * 86400.0)
    seconds = F.col("_day") * 86400 + offset_seconds
    base = F.lit(start).cast("date").cast("timestamp_ntz")
    return joined.select(
        "id",
        "product_name",
        F.element_at("prices", (pick_index(F.col("_u_price"), F.size("prices")) + 1).cast("int"))
        .alias("product_price"),
        F.timestamp_add("SECOND", seconds, base).alias("purchase_time"),
        F.element_at("categories", (pick_index(F.col("_u_category"), F.size("categories")) + 1).cast("int"))
        .alias("product_category"),
        F.concat_ws(".", *[F.col(f"_o{i}").cast("string") for i in range(4)]).alias("client_ip_address"),
    )


def render_purchase_lines(purchases: DataFrame) -> DataFrame:
    """The raw stream line of each purchase: name,price,yyyy-MM-dd HH:mm:ss,category,ip."""
    return purchases.select(F.concat_ws(
        ",", "product_name", F.col("product_price").cast("string"),
        F.date_format("purchase_time", "yyyy-MM-dd HH:mm:ss"), "product_category", "client_ip_address")
        .alias("line"))


def run_generate_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return generate_purchases(tables.product_catalog(spark, tables_dir)).drop("id")


def run_render_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render_purchase_lines(generate_purchases(tables.product_catalog(spark, tables_dir)))


def run_catalog_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten times as many products as the product_catalog table has, with the same mix of categories and prices."""
    return catalog_like(tables.product_catalog(spark, tables_dir))
