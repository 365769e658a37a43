"""K-means clustering with exact integers, by progressive search in the Walsh-Hadamard domain.

Vectors and centroids are transformed with the Walsh-Hadamard matrix, which keeps distances up to a constant
factor. Differences of coefficients are added up from the coarse ones, which hold most of what tells
centroids apart, to the fine ones. A centroid whose sum so far is already above the whole distance to a better
one is left out; the others are finished, so the nearest one is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from purchase_analytics.llm.components import written
from purchase_analytics.llm.texts import column

#: Components of a vector, and a unit in whole steps.
WIDTH, STEPS = 64, 64

#: Coefficients from coarse to fine: those of rows of the matrix with few changes of sign come first.
COARSE_FIRST = np.argsort([np.count_nonzero(np.diff(np.bitwise_count(np.arange(WIDTH) & row) % 2)) for row in range(WIDTH)])

#: Coefficients after which centroids are left out.
PAUSES = [8, 16, 32, WIDTH]

#: Distances of components below this fit into 64 bits. Larger ones are computed with Python's integers.
NARROW = 1 << 24
LONGEST = (1 << 63) - 1


def transformed(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of every row, coarse ones first."""
    half = 1
    while half < WIDTH:
        pairs = vectors.reshape(len(vectors), -1, 2, half)
        vectors = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
        half *= 2
    return vectors.reshape(-1, WIDTH)[:, COARSE_FIRST]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of every vector's nearest centroid (the smallest of equally near ones) and its squared distance."""
    kind = np.int64 if max(np.abs(vectors).max(), np.abs(centroids).max()) < NARROW else object
    points, centres = transformed(vectors.astype(kind)), transformed(centroids.astype(kind))
    sums = ((points[:, None, :PAUSES[0]] - centres[None, :, :PAUSES[0]]) ** 2).sum(axis=2)
    most = ((points - centres[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, number = np.nonzero(sums <= most[:, None])
    sums = sums[row, number]
    for begin, end in zip(PAUSES, PAUSES[1:]):
        sums = sums + ((points[row, begin:end] - centres[number, begin:end]) ** 2).sum(axis=1)
        left = sums <= most[row]
        row, number, sums = row[left], number[left], sums[left]
    each = np.arange(len(points))
    least = np.minimum.reduceat(sums, np.searchsorted(row, each))
    best = np.flatnonzero(sums == least[row])
    return number[best[np.searchsorted(row[best], each)]], least // WIDTH


def whole_points(embeddings: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, point) for every vector with 64 finite components, each component rounded down to whole steps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), WIDTH), False))
            values = pc.list_flatten(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.float64)
            with np.errstate(over="ignore", invalid="ignore"):
                points = np.floor(values * STEPS).reshape(-1, WIDTH)
            finite = np.isfinite(points).all(axis=1)
            bounds = pa.array(np.arange(finite.sum() + 1, dtype=np.int32) * WIDTH)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(finite)),
                                              pa.ListArray.from_arrays(bounds, pa.array(points[finite].ravel()))], ["key", "point"])

    chosen = embeddings.select(column(key).alias("key"), column(vector).alias("point"))
    return chosen.mapInArrow(run, StructType([chosen.schema["key"], StructField("point", ArrayType(DoubleType()))]))


def integers(points: pa.Array) -> np.ndarray:
    values = pc.list_flatten(points).to_numpy()
    small = np.abs(values).max(initial=0) < NARROW
    return (values.astype(np.int64) if small else np.array([int(v) for v in values], dtype=object)).reshape(-1, WIDTH)


def assigned(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(key, cluster, distance) for every point."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = nearest(integers(batch.column("point")), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(number.astype(np.int32)),
                                                  pa.array(np.minimum(distance, LONGEST).astype(np.int64))], ["key", "cluster", "distance"])

    return points.mapInArrow(run, StructType([points.schema["key"], StructField("cluster", IntegerType()), StructField("distance", LongType())]))


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after a round: the means of their points, rounded down; those without points stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros(centroids.shape, dtype=object), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                own = integers(batch.column("point"))
                number, _ = nearest(own, centroids)
                members += np.bincount(number, minlength=len(centroids))
                for cluster in np.unique(number):
                    totals[cluster] += own[number == cluster].sum(axis=0)
        for cluster in np.flatnonzero(members):
            yield pa.RecordBatch.from_pydict({"cluster": pa.array([cluster] * WIDTH, pa.int32()), "component": pa.array(range(WIDTH), pa.int32()),
                                              "total": pa.array([Decimal(int(t)) for t in totals[cluster]], pa.decimal128(38)),
                                              "members": pa.array([members[cluster]] * WIDTH, pa.int64())})

    sums = (points.select("point").mapInArrow(run, "cluster int, component int, total decimal(38,0), members long")
            .groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("members").alias("members")))
    means = centroids.copy()
    for r in sums.collect():
        means[r.cluster, r.component] = int(r.total) // r.members
    return means


def cluster_vectors(spark: SparkSession, embeddings: DataFrame, *, key: str = "vec_id", vector: str = "embedding", count: int = 16,
                    rounds: int = 3, seed: int = 1) -> DataFrame:
    """For every vector its key, `cluster`, squared `distance` in steps to the centroid, and of its cluster the sum
    of distances as `cluster_inertia` and the centroid's components as `centroid`; `inertia` is the sum over all.

    The first centroids are the `count` vectors with the smallest seeded digests of their keys, or all if there are
    fewer. Vectors that are null, have other than 64 components or hold null or infinite ones are left out. Distances
    and sums beyond 64 bits are given as the largest 64-bit number; sums of components may have up to 38 digits.
    """
    points = written(spark, whole_points(embeddings, key, vector), "points")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = points.orderBy(draw, "point").limit(count).collect()
    if not first:
        centroids = np.zeros((1, WIDTH), dtype=object)
    else:
        centroids = np.array([[int(x) for x in r.point] for r in first], dtype=object)
    for _ in range(rounds):
        centroids = moved(points, centroids)
    found = written(spark, assigned(points, centroids), "clusters")
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    rows = [(c, min(own, LONGEST), min(sum(inertia.values()), LONGEST), [str(x) for x in centroids[c]]) for c, own in inertia.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<string>")
    return found.join(F.broadcast(clusters), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def run_cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in 16 clusters, with a digest of each cluster's centroid."""
    found = cluster_vectors(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
