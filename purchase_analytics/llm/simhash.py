"""Near-duplicate detection by SimHash fingerprints that differ in few bits.

Only distinct fingerprints are compared. With at most three differing bits, one of four 16-bit
segments is equal and one half of the other 48 bits has at most one error. The half is decoded with
the (23, 12) Golay code to the numbers of all codewords within distance four; two words with at most
one differing bit always share one of them. Segment and codeword number together form a key, so a
fingerprint has 8 to 48 keys of 28 bits, and only fingerprints with a common key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from purchase_analytics.llm.components import connected_components, written
from purchase_analytics.llm.texts import LOWER, as_bytes, column, compute_columns, ranges, restore, set_aside

MAX_DISTANCE = 3

#: For each byte, its eight bits as the eight bytes of a word.
SPREAD = np.packbits(np.kron(np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
                             np.array([[1, 0, 0, 0, 0, 0, 0, 0]], np.uint8)), axis=1, bitorder="little").view("<u8").ravel()

#: Generator of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_GENERATOR = 0b101011100011


def ones_per_bit(digests: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many of each text's digests have each of the 64 bits; no count is 0."""
    blocks = -(-counts // 255)  # as many as fit into a byte
    first = np.repeat(np.cumsum(counts) - counts, blocks) + 255 * ranges(np.zeros(len(counts), np.int64), blocks)
    text = np.cumsum(blocks) - blocks
    octets = digests.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.concatenate([np.add.reduceat(np.add.reduceat(SPREAD[octets[:, k]], first).view(np.uint8).reshape(-1, 8), text, dtype=np.int64)
                           for k in range(8)], axis=1)


def fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """64-bit fingerprints: a bit is 1 if more than half of a text's shingles have it in their digest."""
    digests, counts = [], []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        words = text.translate(LOWER).split()
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
        size = min(shingle, len(words))
        starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1] if words else ends
        digests += [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())] if words else []
        counts.append(len(starts))
    n = np.array(counts)
    out = np.zeros(len(texts), np.uint64)
    if digests:
        filled = np.flatnonzero(n)
        ones = ones_per_bit(np.array(digests, np.uint64), n[filled])
        out[filled] = np.packbits(2 * ones > n[filled, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


class GolayDecoder:
    """Numbers of the codewords near 23-bit words."""

    def __init__(self):
        remainder = [1]
        for _ in range(22):
            value = remainder[-1] << 1
            remainder.append(value ^ GOLAY_GENERATOR if value >> 11 else value)
        low, high = (np.array([np.bitwise_xor.reduce([r for i, r in enumerate(part) if x >> i & 1] or [0]) for x in range(4096)])
                     for part in (remainder[:12], remainder[12:]))
        self.low, self.high = low, high
        near: list[list[int]] = [[] for _ in range(2048)]
        for weight in range(5):
            for bits in combinations(range(23), weight):
                syndrome = np.bitwise_xor.reduce([remainder[b] for b in bits] or [0])
                near[syndrome].append(sum(1 << b for b in bits))
        self.errors = np.array([e + [-1] * (6 - len(e)) for e in near])

    def near(self, words: np.ndarray) -> np.ndarray:
        """For each word the numbers (12 bits) of up to six codewords within distance four, else -1."""
        errors = self.errors[self.low[words & 4095] ^ self.high[words >> 12]]
        return np.where(errors >= 0, (words[:, None] ^ errors) >> 11, -1)


def rotated(prints: np.ndarray, segment: int) -> tuple[np.ndarray, np.ndarray]:
    """One 16-bit segment of the fingerprints, and the other 48 bits."""
    turn = np.uint64(16 * segment)
    turned = prints >> turn | prints << (np.uint64(64) - turn) if segment else prints
    return (turned & np.uint64(0xFFFF)).astype(np.int64), (turned >> np.uint64(16)).astype(np.int64)


#: Six-bit blocks of the 48 bits of which three errors leave at least one combination clean.
CLEAN_BLOCKS = [sum(63 << 6 * b for b in blocks) for blocks in combinations(range(8), 5)]


def bucket_keys(prints: np.ndarray, decoder: GolayDecoder, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (key, position of the fingerprint) pairs. `crowded[segment, value]` marks segment values of so
    many fingerprints that longer keys are needed: then all combinations of five equal blocks out of the
    eight 6-bit blocks of the other bits, which leaves 18 bits free."""
    keys, owners = [], []
    for segment in range(4):
        value, rest = rotated(prints, segment)
        dense = crowded[segment, value]
        some = np.flatnonzero(~dense)
        for half in range(2):
            numbers = decoder.near(rest[some] >> 24 * half & 0x7FFFFF)
            row, place = np.nonzero(numbers >= 0)
            keys.append((segment * 2 + half) << 28 | value[some][row] << 12 | numbers[row, place])
            owners.append(some[row])
        some = np.flatnonzero(dense)
        for number, mask in enumerate(CLEAN_BLOCKS if len(some) else []):
            kept = np.zeros(len(some), np.int64)
            for block in range(8):
                if mask >> 6 * block & 1:
                    kept = kept << 6 | rest[some] >> 6 * block & 63
            keys.append(1 << 62 | segment << 52 | number << 46 | value[some] << 30 | kept)
            owners.append(some)
    return np.concatenate(keys), np.concatenate(owners)


def links_in_group(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, member) positions that connect what close fingerprints connect, without listing all pairs."""
    left = np.arange(len(prints))
    while len(left):
        first, frontier, left = left[0], [left[0]], left[1:]
        while frontier and len(left):
            close = np.bitwise_count(prints[left] ^ prints[frontier.pop()]) <= MAX_DISTANCE
            reached, left = left[close].tolist(), left[~close]
            frontier += reached
            yield from ((first, member) for member in reached)


def links_in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints with a common key; the rows (key, print) come sorted by key."""
    held_keys, held_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(keys)) + 1
        begins, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))
        two = begins[ends - begins == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= MAX_DISTANCE]
        more = [(a + i, a + j) for a, b in zip(begins[ends - begins > 2].tolist(), ends[ends - begins > 2].tolist())
                for i, j in links_in_group(prints[a:b])]
        pairs = np.concatenate((np.stack((two, two + 1), axis=1), np.array(more, np.int64).reshape(-1, 2)))
        pairs = np.unique(prints[pairs].view(np.int64), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    for batch in batches:
        keys = np.concatenate((held_keys, batch.column(0).to_numpy()))
        prints = np.concatenate((held_prints, batch.column(1).to_numpy().view(np.uint64)))
        if not len(keys):
            continue
        last = np.searchsorted(keys, keys[-1])  # its group may go on
        held_keys, held_prints = keys[last:], prints[last:]
        if last:
            yield links(keys[:last], prints[:last])
    if len(held_keys):
        yield links(held_keys, held_prints)


def link_fingerprints(spark: SparkSession, prints: DataFrame, most_in_bucket: int = 20_000) -> DataFrame:
    """(node, root) for the distinct fingerprints in column `print` that are linked to another one.

    No bucket holds more than `most_in_bucket` fingerprints, or 2^18 with the longer keys.
    """
    segments = F.explode(F.array(*(F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned("print", 16 * s).bitwiseAND(0xFFFF).alias("value"))
                                   for s in range(4)))).alias("part")
    full = prints.select(segments).groupBy("part").count().where(F.col("count") > most_in_bucket).select("part.*").collect()
    crowded = np.zeros((4, 1 << 16), bool)  # the table of all segment values bounds what is collected
    for segment, value in full:
        crowded[segment, value] = True

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = GolayDecoder()
        for batch in batches:
            own = batch.column(0).to_numpy()
            keys, owners = bucket_keys(own.view(np.uint64), decoder, crowded)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[owners])], ["key", "print"])

    buckets = prints.select("print").mapInArrow(keyed, "key long, print long").repartition("key").sortWithinPartitions("key")
    return connected_components(spark, buckets.mapInArrow(links_in_buckets, "src long, dst long"))


def with_fingerprints(docs: DataFrame, keep: list[str], text: str, shingle: int) -> DataFrame:
    """The `keep` columns plus the fingerprint as a long in `print`."""
    def start():
        return lambda texts: [fingerprints(as_bytes(texts), shingle).view(np.int64)]

    return compute_columns(docs, [text], keep, [StructField("print", LongType())], start)


def find_near_duplicates(spark: SparkSession, printed: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """(print, component_id) for every distinct fingerprint of `printed`.

    component_id is the smallest id of a document reached over links of at most three differing bits.
    Equal fingerprints, also those of wordless texts, are linked. Null ids count only if a group has no other.
    """
    prints = written(spark, printed.groupBy("print").agg(F.min(column(doc_id)).alias("first")), "prints")
    linked = written(spark, link_fingerprints(spark, prints).withColumnRenamed("node", "print"), "linked")
    smallest = prints.join(linked, "print").groupBy("root").agg(F.min("first").alias("lowest"))
    lowest = linked.join(smallest, "root").select("print", "lowest")
    return prints.join(lowest, "print", "left").select("print", F.coalesce("lowest", "first").alias("component_id"))


def run_find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint over 3-word shingles and its group of near-duplicates."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    printed = written(spark, with_fingerprints(docs, ["doc_id"], "text", 3), "printed")
    found = printed.join(find_near_duplicates(spark, printed), "print")
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id; columns and texts as they are."""
    row = "row of the whole table"
    stored = written(spark, with_fingerprints(set_aside(docs), set_aside(docs).columns, "text", 3).withColumn(row, F.monotonically_increasing_id()), "documents")
    rows = stored.select("print", "doc_id", row)
    first = (rows.join(find_near_duplicates(spark, rows), "print").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("best")).select(F.col("best")[row].alias(row)))
    return restore(stored.join(first, row, "left_semi"), docs)
