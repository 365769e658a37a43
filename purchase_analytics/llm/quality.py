"""Quality rules: simple text statistics and a likelihood ratio between trusted and raw text.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. One multinomial
over the buckets is counted from trusted texts, one from the whole corpus. A text is kept if its
n-grams are, on average, not clearly likelier in the raw corpus than in trusted text.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from purchase_analytics.llm.texts import as_bytes, compute_columns, intern, ranges, restore, set_aside, summarise_tasks, sums_between

SYMBOLS = b"#*$%&|<>"
BUCKET_BITS = 16

#: Deleting these from UTF-8 leaves one byte for each character that is not white space.
NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def ngram_buckets(distinct: list[bytes], ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every text's words and word pairs, one text after the other, and where each text begins."""
    with np.errstate(over="ignore"):
        digests = np.fromiter(map(zlib.crc32, distinct), np.uint64, len(distinct)) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        own = digests[ids]
        pairs = own[:-1] * np.uint64(0xD6E8FEB86659FD93) + own[1:]
        pairs = (pairs ^ pairs >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    shift = np.uint64(64 - BUCKET_BITS)
    lengths = np.diff(bounds)
    buckets = np.empty(2 * len(ids), np.int64)
    buckets[0::2] = own >> shift
    buckets[1:-1:2] = pairs >> shift
    inner = np.ones(len(buckets), bool)
    inner[2 * bounds[1:][lengths > 0] - 1] = False  # no pair reaches into the next text
    return buckets[inner], np.concatenate(([0], np.cumsum(np.maximum(2 * lengths - 1, 0))))


def count_ngrams(texts: DataFrame, text: str) -> np.ndarray:
    """How often each bucket occurs in all texts."""
    schema = StructType([StructField("bucket", LongType()), StructField("times", LongType())])

    def start():
        counts = np.zeros(1 << BUCKET_BITS, np.int64)

        def add(part: pa.Array) -> None:
            distinct, ids, bounds = intern(t.split() for t in as_bytes(part))
            if len(ids):
                counts[:] += np.bincount(ngram_buckets(distinct, ids, bounds)[0], minlength=len(counts))

        def finish():
            used = np.flatnonzero(counts)
            yield [used, counts[used]]
        return add, finish

    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for bucket, times in summarise_tasks(texts, [text], schema, start).groupBy("bucket").agg(F.sum("times")).collect():
        counts[bucket] = times
    return counts


def log_ratios(trusted: np.ndarray, raw: np.ndarray, smoothing: float = 10.0) -> tuple[np.ndarray, float]:
    """Logarithm of each bucket's probability in trusted text over that in the raw corpus, and the least it can be.

    The trusted counts are smoothed towards the raw distribution: buckets that trusted text is too
    small to tell about stay neutral. So the least ratio is near 0 for little trusted text.
    """
    share = (raw + 1) / (raw.sum() + len(raw))
    weight = smoothing * len(raw)
    return np.log((trusted + weight * share) / (trusted.sum() + weight)) - np.log(share), -np.log1p(trusted.sum() / weight)


def repeated_window_words(ids: np.ndarray, bounds: np.ndarray, size: int = 5) -> np.ndarray:
    """Per text, the words inside windows of `size` words that occur twice or more in it."""
    at = ranges(bounds[:-1], np.maximum(np.diff(bounds) - size + 1, 0))
    owner = np.searchsorted(bounds, at, side="right")
    key = owner.astype(np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            key = (key ^ key >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + ids[at + k].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    equal = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    one, other = order[equal], order[equal + 1]
    same = owner[one] == owner[other]
    for k in range(size):  # equal digests of different windows do not count
        same &= ids[at[one] + k] == ids[at[other] + k]
    inside = np.zeros(len(ids), np.int64)
    for k in range(size):
        inside[at[one[same]] + k] = inside[at[other[same]] + k] = 1
    return sums_between(inside, bounds)


def repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


FIELDS = [StructField(name, LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
FIELDS += [StructField("base_failed", BooleanType()), StructField("log_ratio", DoubleType()), StructField("kept", BooleanType())]


def judge_quality(docs: DataFrame, trusted: DataFrame, keep: list[str], *, text: str = "text", threshold: float = -0.1) -> DataFrame:
    """The `keep` columns of every document with its statistics, log_ratio, base_failed and kept.

    `trusted` holds texts of the wanted kind in column `text`. A document fails the base rules if it
    has under 10 words, or over a fifth of them in repeated 5-word windows. Of the others those are
    kept whose mean log ratio per n-gram is at least `threshold`, or with little trusted text at least two
    fifths of the least possible one. Null texts count as empty and fail. Without trusted texts every ratio is neutral.
    """
    ratios, lowest = log_ratios(count_ngrams(trusted, text), count_ngrams(docs, text))
    least = max(threshold, 0.4 * lowest - 1e-9)

    def start():
        def work(texts: pa.Array) -> list:
            raw = as_bytes(texts)
            distinct, ids, bounds = intern(t.split() for t in raw)
            n_words = np.diff(bounds)
            repeated = repeated_window_words(ids, bounds)
            score = np.zeros(len(raw))
            if len(ids):
                buckets, begins = ngram_buckets(distinct, ids, bounds)
                score = sums_between(ratios[buckets], begins) / np.maximum(np.diff(begins), 1)
            failed = (n_words < 10) | (100 * repeated > 20 * n_words)
            return [n_words, np.array([len(t.translate(None, NOT_COUNTED)) for t in raw], np.int64),
                    np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in raw], np.int64),
                    np.array([repeated_lines(t) for t in raw], np.int64), repeated, failed, score, ~failed & (score >= least)]
        return work

    return compute_columns(docs, [text], keep, FIELDS, start)


def trusted_texts(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Texts of documents labelled good, of at most `most` of them, picked by a hash of their ids."""
    good = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left_semi")


def run_judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality statistics and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_quality(docs, trusted_texts(docs, labels), ["doc_id"])


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are kept, columns and texts as they are."""
    own = set_aside(docs)
    return restore(judge_quality(own, trusted_texts(own, labels), own.columns).where("kept"), docs)
