"""Helpers for operators that work through texts in Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Bytes of text worked on at once; bounds a Python worker's memory, whatever a batch holds.
PART_BYTES = 2 << 20

#: Lower-cases A-Z and leaves every other byte, so UTF-8 stays valid.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

def column(name: str) -> Column:
    """The column of exactly this name, also if it holds dots or back-quotes."""
    return F.col("`" + name.replace("`", "``") + "`")


def set_aside(docs: DataFrame) -> DataFrame:
    """The documents with neutral names for all columns but doc_id, text and lang, so that no computed
    column can take the place of one of theirs; `restore` gives the names back."""
    return docs.toDF(*(c if c in ("doc_id", "text", "lang") else f"column {i}" for i, c in enumerate(docs.columns)))


def restore(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*(column(c) for c in set_aside(docs).columns)).toDF(*docs.columns)


def parts(batch: pa.RecordBatch, name: str, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most `limit` bytes in column `name`, or one row if that is longer."""
    sizes = pc.fill_null(pc.binary_length(batch.column(name)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    start, done = 0, 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, end - start)
        start, done = end, int(ends[end - 1])


def compute_columns(df: DataFrame, inputs: list[str], keep: list[str], fields: list[StructField],
                    start: Callable[[], Callable[..., list]], limit: int = PART_BYTES) -> DataFrame:
    """The `keep` columns of every row plus computed `fields`.

    `start()` runs once per task and returns the function that turns the arrays of
    `inputs` (the first one holds the texts) into one array or list per field. A kept
    column with the name of a computed one gives way to it.
    """
    made = {f.name.lower() for f in fields}
    keep = [c for c in keep if c.lower() not in made]
    schema = StructType([*(df.schema[c] for c in keep), *fields])
    names = [*keep, *(f.name for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in parts(batch, inputs[0], limit):
                out = work(*(part.column(c) for c in inputs))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), *(a if isinstance(a, pa.Array) else pa.array(a) for a in out)], names)

    return df.select(*(column(c) for c in dict.fromkeys([*keep, *inputs]))).mapInArrow(run, schema)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 of every text; null counts as empty."""
    return pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()


class Numbering:
    """Numbers distinct words in the order they come, and starts anew once it holds over `limit`."""

    def __init__(self, limit: int = 400_000):
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.numbers: defaultdict = defaultdict(count().__next__)  # not its own length, or it would outlive its last use

    def look_up(self, word_lists: list[list]) -> tuple[np.ndarray, np.ndarray, list, bool]:
        """Each word's number, where each list begins (and the last ends), the words that are new, and
        whether all earlier numbers are void."""
        anew = len(self.numbers) > self.limit
        if anew:
            self.forget()
        known = len(self.numbers)
        bounds = np.concatenate(([0], np.cumsum([len(x) for x in word_lists], dtype=np.int64)))
        ids = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(word_lists)), np.int64, int(bounds[-1]))
        return ids, bounds, list(islice(self.numbers, known, None)), anew


def intern(word_lists: Iterable[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, each word's index among them, and where each list begins (and the last ends)."""
    ids, bounds, distinct, _ = Numbering().look_up(list(word_lists))
    return distinct, ids, bounds


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i + 1]] for every i; empty ranges give 0."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (lengths[0] of them), then the same for the next start."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)


def summarise_tasks(df: DataFrame, inputs: list[str], schema: StructType,
                    start: Callable[[], tuple[Callable[..., None], Callable[[], Iterator[list]]]]) -> DataFrame:
    """What each task gathers from all its texts: `start()` gives one function that takes the arrays of
    `inputs`, part by part, and one that then yields lists of columns for `schema`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        add, finish = start()
        for batch in batches:
            for part in parts(batch, inputs[0]):
                add(*(part.column(c) for c in inputs))
        for columns in finish():
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema.fieldNames())

    return df.select(*(column(c) for c in inputs)).mapInArrow(run, schema)
