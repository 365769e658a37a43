"""Packing of documents into training sequences of several lengths.

A document's full windows stand alone. What is left of each goes to the shortest context size that
holds it. Longer windows are filled first, their gaps with the longest documents that fit, and a
document is cut only where nothing fits; so all windows are full but the last of each portion.
Windows of one size are dealt to step groups of equal token counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from purchase_analytics.llm.texts import column, parts
from purchase_analytics.llm.tokens import text_encoder, tokenizer_file

WINDOW_SIZES = (256, 512, 1024, 2048)


def pack(lengths: list[int], sizes: tuple[int, ...] = WINDOW_SIZES) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(document, start, length, window, offset, window size) of every piece.

    `sizes` are powers of two in ascending order.
    """
    longest, window = sizes[-1], -1
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(longest)]  # (document, start) by tokens left
    lengths_waiting = 0  # its bits are the lengths that wait

    def put(document: int, start: int, length: int) -> None:
        nonlocal lengths_waiting
        waiting[length].append((document, start))
        lengths_waiting |= 1 << length

    def take(length: int) -> tuple[int, int]:
        nonlocal lengths_waiting
        piece = waiting[length].pop()
        if not waiting[length]:
            lengths_waiting ^= 1 << length
        return piece

    for document, length in enumerate(lengths):
        for start in range(0, length - longest + 1, longest):
            window += 1
            yield document, start, longest, window, 0, longest
        if length % longest:
            put(document, length - length % longest, length % longest)
    while lengths_waiting:
        window += 1
        size = next(s for s in sizes if s >= lengths_waiting.bit_length() - 1)
        offset = 0
        while offset < size and lengths_waiting:
            gap = size - offset
            length = (lengths_waiting & (2 << gap) - 1).bit_length() - 1
            if length > 0:
                document, start = take(length)
            else:  # nothing fits: cut the shortest that waits
                whole = (lengths_waiting & -lengths_waiting).bit_length() - 1
                document, start = take(whole)
                length = gap
                put(document, start + gap, whole - gap)
            yield document, start, length, window, offset, size
            offset += length


PIECE = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step_group"]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, *, doc_id: str = "doc_id", text: str = "text",
                   sizes: tuple[int, ...] = WINDOW_SIZES, step_tokens: int = 1 << 16) -> DataFrame:
    """One row per piece: doc_id, its place in the document (start, length), its ids as little-endian
    32-bit numbers, the document's doc_tokens, its place (sequence_id, offset), the sequence's window
    size and its step_group.

    Every document ends with `end_id`; null and empty texts consist of it alone. Tasks pack their own
    documents, a bounded portion at a time, and nothing is shuffled. Only the last window of a portion
    can lack tokens; it is to be padded to the longest size unless its length is a power of two.
    """
    schema = StructType([StructField(doc_id, docs.schema[doc_id].dataType), *(StructField(c, BinaryType() if c == "ids" else LongType()) for c in PIECE)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        first = TaskContext.get().partitionId() << 36  # sequences and groups of this task are numbered from here
        windows, tokens = first, dict.fromkeys(sizes, 0)
        for part in (p for b in batches for p in parts(b, text, 4 << 20)):
            ids, bounds = encoder.encode([t or "" for t in part.column(text).to_pylist()], end_id)
            pieces = np.array(list(pack(np.diff(bounds).tolist(), sizes)), np.int64)
            document, start, length, window, offset, size = pieces.T
            begins = (bounds[document] + start).tolist()
            group = np.zeros(len(pieces), np.int64)
            for number, s in enumerate(sizes):
                own, at = np.unique(window[size == s], return_inverse=True)
                group[size == s] = first + number + len(sizes) * ((tokens[s] + at * s) // step_tokens)
                tokens[s] += len(own) * s
            raw = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([
                part.column(doc_id).take(pa.array(document)), pa.array(start), pa.array(length),
                pa.array([raw[4 * a:4 * (a + n)] for a, n in zip(begins, length.tolist())], pa.binary()),
                pa.array(np.diff(bounds)[document]), pa.array(windows + window), pa.array(offset), pa.array(size), pa.array(group)], [doc_id, *PIECE])
            windows += int(window.max()) + 1

    return docs.select(*(column(c) for c in dict.fromkeys([doc_id, text]))).mapInArrow(run, schema)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of all documents, with a checksum in place of their ids."""
    packed = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *PIECE[3:])


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in pieces, packed into sequences of at most 2048 tokens."""
    return packed_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"))
