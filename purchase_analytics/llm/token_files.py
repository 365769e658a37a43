"""Token files: the ids of a corpus in document order, with compressed document boundaries.

A file is a Parquet file whose rows are blocks. A block has the ids of some consecutive documents as
one array of 16- or 32-bit numbers (`ids`), and the documents' ends in it as an Elias-Fano code
(`high`, `low`), which takes about two bits a document more than the logarithm of the mean length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.llm.texts import column, parts
from purchase_analytics.llm.tokens import text_encoder, tokenizer_file
from purchase_analytics.session import new_work_dir

BLOCKS = "part long, ids_before long, n_ids long, id_bytes int, ids binary, high binary, low binary, doc_ids array<long>"


class EliasFano:
    """Ascending numbers: low bits as they are, high bits as the gaps in a bit vector.

    A count of the ones before every 64 bytes of the bit vector leads to the place of any number.
    """

    SPAN = 64

    def __init__(self, high: bytes, low: bytes, count: int, last: int):
        self.count, self.low_bits = count, self.bits_for(count, last)
        self.high = np.frombuffer(high + bytes(-len(high) % self.SPAN), np.uint8).reshape(-1, self.SPAN)
        self.low = np.frombuffer(low, np.uint8)
        self.ones_before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.high).sum(axis=1, dtype=np.int64))))

    @staticmethod
    def bits_for(count: int, last: int) -> int:
        return max(0, (last // max(count, 1)).bit_length() - 1)

    @classmethod
    def encode(cls, numbers: np.ndarray) -> tuple[bytes, bytes]:
        bits = cls.bits_for(len(numbers), int(numbers[-1]))
        high = np.zeros((int(numbers[-1]) >> bits) + len(numbers), np.uint8)
        high[(numbers >> bits) + np.arange(len(numbers))] = 1
        low = numbers[:, None] >> np.arange(bits) & 1
        return np.packbits(high, bitorder="little").tobytes(), np.packbits(low.astype(np.uint8), bitorder="little").tobytes()

    def select(self, places: np.ndarray) -> np.ndarray:
        """The numbers at these places, without decoding the others."""
        span = np.searchsorted(self.ones_before, places, side="right") - 1
        ones = np.cumsum(np.bitwise_count(self.high[span]), axis=1, dtype=np.int64)
        rest = places - self.ones_before[span]
        octet = np.argmax(ones > rest[:, None], axis=1)
        each = np.arange(len(places))
        rest -= ones[each, octet] - np.bitwise_count(self.high[span, octet])
        bits = np.unpackbits(self.high[span, octet][:, None], axis=1, bitorder="little")
        inner = np.argmax(np.cumsum(bits, axis=1) > rest[:, None], axis=1)
        number = (8 * (self.SPAN * span + octet) + inner - places) << self.low_bits
        for bit in range(self.low_bits):
            at = places * self.low_bits + bit
            number |= (self.low[at >> 3].astype(np.int64) >> (at & 7) & 1) << bit
        return number


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, *, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all documents, `end_id` after each, in ascending order of doc_id.

    Null ids come first; documents of one id are ordered by their text's hash. Null texts are empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = text_encoder(tokenizer), 0
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        for part in (p for b in batches for p in parts(b, "text", 4 << 20)):
            ids, bounds = encoder.encode([t or "" for t in part.column("text").to_pylist()], end_id)
            high, low = EliasFano.encode(bounds[1:])
            values = [TaskContext.get().partitionId(), before, len(ids), width, ids.astype(f"<u{width}").tobytes(), high, low,
                      part.column("doc_id").to_pylist()]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                             ["part", "ids_before", "n_ids", "id_bytes", "ids", "high", "low", "doc_ids"])
            before += len(ids)

    rows = docs.select(column(doc_id).cast("long").alias("doc_id"), column(text).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document; start counts the ids of all documents before it.

    `ids` are little-endian 32-bit numbers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = dict(blocks.groupBy("part").agg(F.sum("n_ids")).collect())  # one number per task that wrote
    before, total = {}, 0
    for part in sorted(sizes):
        before[part] = total
        total += sizes[part]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            doc_ids = block["doc_ids"]
            ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}").astype("<u4").tobytes()
            ends = EliasFano(block["high"], block["low"], len(doc_ids), block["n_ids"]).select(np.arange(len(doc_ids)))
            starts = np.concatenate(([0], ends[:-1]))
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array(starts + before[block["part"]] + block["ids_before"]),
                pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())], ["doc_id", "start", "ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, ids binary")


def run_write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum, as read back from token files of all documents."""
    path = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
