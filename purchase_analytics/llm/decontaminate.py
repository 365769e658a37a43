"""Benchmark decontamination: find benchmark passages in training texts with an FM-index per shard.

Each task cuts its documents into shards of bounded size and builds a full-text index over the
words of a shard. All windows of the benchmark are searched backwards through it at once, their
occurrences are located from sampled suffix positions, and overlapping ones merge into spans.
Documents are never shuffled. A benchmark of any size is searched in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from purchase_analytics.llm.components import written
from purchase_analytics.llm.texts import as_bytes, column, compute_columns, ranges, restore, set_aside

#: A-Z in lower case; every other ASCII character but digits and letters separates words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit vector per bit of the alphabet."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (sequence >> bit) & 1 == 1
            zeros = np.concatenate(([0], np.cumsum(~ones)))
            self.levels.append((bit, zeros))
            sequence = np.concatenate((sequence[~ones], sequence[ones]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        starts = np.zeros_like(ends)
        for bit, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            starts = np.where(one, zeros[-1] + starts - zeros[starts], zeros[starts])
            ends = np.where(one, zeros[-1] + ends - zeros[ends], zeros[ends])
        return ends - starts


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the length they are compared on."""
    n, step = len(sequence), 1
    order = np.argsort(sequence, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.concatenate(([0], np.cumsum(np.diff(sequence[order]) != 0)))
    while rank[order[-1]] < n - 1:
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        step *= 2
    return order


class FMIndex:
    """Full-text index over a sequence of symbols from 1 to `largest`; 0 marks its end."""

    def __init__(self, sequence: np.ndarray, largest: int, sample: int = 8):
        sequence = np.append(sequence, 0)
        order = suffix_array(sequence)
        self.last = sequence[order - 1]
        self.counts = np.concatenate(([0], np.cumsum(np.bincount(sequence, minlength=largest + 1))))
        self.ranks = WaveletMatrix(self.last, max(1, largest.bit_length()))
        self.sampled = order % sample == 0
        self.before = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the patterns that occur, with the first row and the row after the last of each.

        `patterns` has one pattern per row, filled up with 0 on the left.
        """
        alive = np.arange(len(patterns))
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last))
        for place in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[alive, place]
            low, high = (np.where(symbol > 0, self.counts[symbol] + self.ranks.rank(symbol, x), x) for x in (low, high))
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        return alive, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: step back until a sampled position comes."""
        positions = np.empty(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            known = self.sampled[rows]
            positions[open_[known]] = self.samples[self.before[rows[known]]] + steps
            open_, rows = open_[~known], rows[~known]
            symbol = self.last[rows]
            rows = self.counts[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return positions


class Windows:
    """Distinct word windows of a block of benchmark items, and the items each belongs to."""

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, its_words in items:
            own = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in its_words]
            for i in range(max(1, len(own) - size + 1) if own else 0):
                owners.setdefault(tuple(own[i:i + size]), set()).add(item)
        self.owners = list(owners.values())
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.patterns = np.zeros((len(owners), size), np.int64)
        for row, window in zip(self.patterns, owners):
            row[size - len(window):] = window


def window_blocks(benchmark: DataFrame, item_id: str, text: str, size: int, block_words: int) -> Iterator[Windows]:
    """The benchmark's windows in blocks of about `block_words` words, one block in memory at a time."""
    block, held = [], 0
    rows = benchmark.select(F.coalesce(column(item_id).cast("string"), F.lit("null")), column(text)).where(column(text).isNotNull())
    for item, item_text in rows.toLocalIterator():
        block.append((item, words(item_text.encode())))
        held += len(block[-1][1])
        if held >= block_words:
            yield Windows(block, size)
            block, held = [], 0
    yield Windows(block, size)


def find_in_shard(texts: list[bytes], windows: Windows) -> tuple[np.ndarray, list[np.ndarray], list[set[str]]]:
    """Per text: number of words, the words inside a window (as positions) and the items found.

    Only runs of benchmark words that are long enough for the shortest window are indexed: no
    window can touch any other word.
    """
    number, parts_, counts = windows.numbers.get, [], []
    for t in texts:
        own = words(t)
        parts_ += [np.fromiter((number(w, 0) for w in own), np.int64, len(own)), np.zeros(1, np.int64)]
        counts.append(len(own))
    hits: list[np.ndarray] = [np.zeros(0, np.int64)] * len(texts)
    items: list[set[str]] = [set() for _ in texts]
    flat = np.concatenate(parts_)
    known = np.concatenate(([False], flat > 0, [False]))
    edges = np.flatnonzero(known[1:] != known[:-1])
    begins, lengths = edges[::2], edges[1::2] - edges[::2]
    if len(windows.lengths):
        long_enough = lengths >= windows.lengths.min()
        begins, lengths = begins[long_enough], lengths[long_enough]
    if not len(begins) or not len(windows.lengths):
        return np.array(counts), hits, items
    places = ranges(begins, lengths + 1)  # with the separator after each run
    separator = len(windows.numbers) + 1
    index = FMIndex(np.where(flat[places] > 0, flat[places], separator), separator)
    found, low, high = index.search(windows.patterns)
    occurrences = high - low
    which = np.repeat(found, occurrences)
    at = places[index.locate(ranges(low, occurrences))]
    starts = np.cumsum([0, *(c + 1 for c in counts)])
    document = np.searchsorted(starts, at, side="right") - 1
    for d, w in np.unique(np.stack((document, which)), axis=1).T.tolist():
        items[d] |= windows.owners[w]
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + windows.lengths[which], -1)
    inside = np.flatnonzero(np.cumsum(change) > 0)
    for d in np.unique(document).tolist():
        first, last = np.searchsorted(inside, starts[d:d + 2])
        hits[d] = inside[first:last] - starts[d]
    return np.array(counts), hits, items


def spans_of(positions: np.ndarray) -> list[list[int]]:
    """Positions in order as spans [first, after the last]."""
    if not len(positions):
        return []
    cuts = np.flatnonzero(np.diff(positions) > 1) + 1
    return [[int(x[0]), int(x[-1]) + 1] for x in np.split(positions, cuts)]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], *,
                            text: str = "text", item_id: str = "item_id", item_text: str = "text",
                            window: int = 13, block_words: int = 2_000_000) -> DataFrame:
    """The `keep` columns of every document with n_words, spans, items, n_hit and contaminated.

    A window is `window` consecutive words of an item, or the whole of a shorter item. `spans`
    holds merged passages as [first word, word after the last]; `items` the ids (as text) of the
    items with an occurring window; n_hit the words inside passages. A document is contaminated if
    at least a twentieth of its words are hit. Null texts have no words and are never contaminated;
    null or wordless items match nothing; repeated rows are judged one by one.
    """
    fields = [StructField("n_words", LongType()), StructField("spans", ArrayType(ArrayType(LongType()))),
              StructField("items", ArrayType(StringType()))]
    keep = [c for c in keep if c.lower() not in {"n_words", "spans", "items", "n_hit", "contaminated"}]
    found, more = docs, False
    for block in window_blocks(benchmark, item_id, item_text, window, block_words):
        if more:  # stored, so that a task holds one block of windows at a time
            found = written(docs.sparkSession, found, "benchmark-passages")

        def start(block=block, more=more):
            def work(texts: pa.Array, *earlier: pa.Array) -> list:
                counts, hits, items = find_in_shard(as_bytes(texts), block)
                if more:  # what the blocks before found
                    for d, (spans, ids) in enumerate(zip(*(x.to_pylist() for x in earlier))):
                        if spans:
                            own = [np.arange(a, b) for a, b in spans]
                            hits[d] = np.unique(np.concatenate([hits[d], *own]))
                        items[d] |= set(ids)
                return [pa.array(counts, pa.int64()), pa.array([spans_of(h) for h in hits], pa.list_(pa.list_(pa.int64()))),
                        pa.array([sorted(i) for i in items], pa.list_(pa.string()))]
            return work

        found = compute_columns(found, [text, *(["spans", "items"] if more else [])], list(dict.fromkeys([*keep, text])), fields, start)
        more = True
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return (found.select(*(column(c) for c in keep), "n_words", "spans", "items", n_hit.alias("n_hit"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def run_find_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words, its words inside benchmark passages and whether it is contaminated."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = find_benchmark_passages(docs, benchmark, ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), "contaminated", "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, columns and texts as they are."""
    own = set_aside(docs)
    return restore(find_benchmark_passages(own, benchmark, own.columns).where(~F.col("contaminated")), docs)
