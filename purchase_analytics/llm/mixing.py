"""Language-model scores by online logistic mixing of bit predictors.

Texts are predicted bit by bit along a Huffman code of their bytes. Each predictor looks up how often
a bit was 1 after a hashed context: the last one, two or three bytes of the word, or all of it so far.
Mixers add their log odds with weights that are gated by how much of the context is known and learned from the
errors of the predictions, block by block. A set of weights for known words, one for new words, the counts of
common words and the words of the document so far compete: the trust in each adapts to a document as it is read.
A block is predicted before anything is learned from it, so scores are probabilities. These contexts end with the word, so the sum over a word's bits is worked out once for each distinct word.

Longer contexts foretell whole words: at every place after two earlier words, the word that followed these two most often in
the training texts gets a share of the chances.

What is learned comes from two tables that grow with the training texts: all words with their counts, and the
contexts with what followed them. The commonest of both, which make up much of any text, are at hand in every task; texts
meet all others in joins. There are about as many contexts as words in all texts, so those left to join are looked up in
several parts, one after the other, and only one part's shuffle files are on disk at a time.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, FloatType, LongType, StructField, StructType

from purchase_analytics.llm.components import written
from purchase_analytics.llm.texts import LOWER, Numbering, as_bytes, column, compute_columns, parts, ranges, sums_between

TABLE_BITS = 18
CONTEXTS = 4
END = b""  # of a text, among the words


def count_words(texts: DataFrame, text: str, most_held: int = 400_000) -> DataFrame:
    """(word, times) over all texts, A-Z in lower case; each text also has an END."""
    schema = StructType([StructField("word", BinaryType()), StructField("times", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], schema.fieldNames())

        for part in (p for b in batches for p in parts(b, text)):
            for own in as_bytes(part.column(text)):
                held.update(own.translate(LOWER).split())
            held[END] += part.num_rows
            if len(held) > most_held:
                yield out()
                held.clear()
        yield out()

    return texts.select(column(text)).mapInArrow(run, schema).groupBy("word").agg(F.sum("times").alias("times"))


#: How often a context counts as followed by something unknown, besides what followed it.
DOUBT = 2


def contexts_met(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place in texts of numbered words whether two words of the text precede it, and these two as one number: its context."""
    context = np.zeros(len(codes), np.uint64)
    context[2:] = codes[:-2] << np.uint64(32) | codes[1:-1]
    return np.arange(len(codes)) - np.repeat(bounds[:-1], np.diff(bounds)) >= 2, context.view(np.int64)


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def count_followers(contexts: np.ndarray, followers: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each context with each of its followers once, in ascending order, and their times added up."""
    order = np.lexsort((followers, contexts))
    contexts, followers = contexts[order], followers[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(contexts) != 0) | (np.diff(followers) != 0)))[:len(order)])
    return contexts[first], followers[first], np.add.reduceat(times[order], first) if len(first) else times


#: How the columns of counted followers are kept as bytes.
COUNTED = {"contexts": np.int64, "followers": np.uint32, "times": np.int64}


def learn_followers(texts: DataFrame, text: str, most_held: int = 1 << 20, groups: int = 64) -> DataFrame:
    """(context, times, follower, share): how often a context was met, the word that followed it most often, and the share of the chances it gets.

    Tasks count what they hold before it is dealt out to `groups` of contexts, so a passage that many texts share adds little to any group.
    A group is counted at once; there should be one for every million words or so. Every group belongs to one lookup, and each task
    gives its groups in that order, so that a lookup can skip most of what is stored.
    """
    per_lookup = -(-groups // LOOKUPS)

    def deal(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        contexts, followers = map(np.concatenate, zip(*held))
        counted = count_followers(contexts, followers, np.ones(len(contexts), np.int64))
        mixed = counted[0].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        group = lookup_numbers(counted[0]) * per_lookup + ((mixed >> np.uint64(32)) % np.uint64(per_lookup)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(per_lookup * LOOKUPS + 1))
        return pa.RecordBatch.from_arrays([pa.array(np.arange(per_lookup * LOOKUPS)), *(packed(values[order].astype(kind), bounds) for values, kind in zip(counted, COUNTED.values()))],
                                          ["group", *COUNTED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, codes = Numbering(), np.zeros(0, np.uint64)
        held: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.uint32))]
        for part in (p for b in batches for p in parts(b, text, 1 << 20)):
            ids, bounds, fresh, anew = words.look_up([[*t.translate(LOWER).split(), END] for t in as_bytes(part.column(text))])
            codes = np.concatenate((codes[:0] if anew else codes, word_codes(fresh)))
            met, context = contexts_met(codes[ids], bounds)
            held.append((context[met], codes[ids[met]].astype(np.uint32)))
            if sum(len(c) for c, _ in held) > most_held:
                yield deal(held)
                del held[1:]
        yield deal(held)

    def choose(group: pa.Table) -> pa.Table:
        contexts, followers, times = count_followers(*(np.frombuffer(b"".join(group.column(name).to_pylist()), kind) for name, kind in COUNTED.items()))
        first = np.flatnonzero(np.concatenate(([True], np.diff(contexts) != 0))[:len(contexts)])
        if not len(first):
            return pa.table({"context": contexts, "times": times, "follower": times, "share": times.astype(np.float64)})
        most, total = np.maximum.reduceat(times << 32 | followers, first), np.add.reduceat(times, first)
        return pa.table({"context": contexts[first], "times": total, "follower": most & 0xFFFFFFFF, "share": (most >> 32) / (total + DOUBT)})

    return (texts.select(column(text)).mapInArrow(run, "group long, contexts binary, followers binary, times binary")
            .groupBy("group").applyInArrow(choose, "context long, times long, follower long, share double"))


def join_followers(met: DataFrame, followers: DataFrame, most_common: int = 10_000) -> DataFrame:
    """The contexts that texts meet with what followed them in training.

    Contexts with more than one in `most_common` of all training places, of which there are fewer than that, are broadcast, so that a
    passage which many texts share does not end up in one task. Without any, the texts' contexts are worked out only once.
    """
    places, most = followers.agg(F.coalesce(F.sum("times"), F.lit(0)), F.coalesce(F.max("times"), F.lit(0))).first()
    if most * most_common <= places:
        return met.join(followers, "context")
    is_common = F.col("times") * most_common > places
    common = F.broadcast(followers.where(is_common))
    return met.join(common, "context").unionByName(met.join(common, "context", "left_anti").join(followers.where(~is_common), "context"))


class BitCode:
    """A Huffman code of bytes: the nodes that a byte's code passes, and its bits there."""

    def __init__(self, frequencies: np.ndarray):
        heap = [(int(f), b, (b,)) for b, f in enumerate(frequencies)]
        heapq.heapify(heap)
        paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        for node in range(255):
            merged, total = (), 0
            for bit in (0, 1):
                frequency, _, members = heapq.heappop(heap)
                for b in members:
                    paths[b].append((node, bit))
                merged, total = merged + members, total + frequency
            heapq.heappush(heap, (total, 256 + node, merged))
        self.lengths = np.array([len(p) for p in paths])
        self.starts = np.cumsum(self.lengths) - self.lengths
        flat = np.array([step for p in paths for step in reversed(p)])
        self.nodes, self.bits = flat[:, 0], flat[:, 1]


def decisions(words: list[bytes], code: BitCode) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bits of all words one after the other: their predictors' slots, their values, and each word's number of bits."""
    spelled = [w + b" " if w else b"\n" for w in words]
    octets = np.frombuffer(b"".join(spelled), np.uint8)
    sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.arange(len(octets)) - starts
    with np.errstate(over="ignore"):
        factor = np.uint64(0x9E3779B97F4A7C15)
        power = np.cumprod(np.full(int(sizes.max(initial=1)), factor))[place]
        summed = np.concatenate((np.zeros(1, np.uint64), np.cumsum((octets + np.uint64(1)) * power)))
        contexts = [summed[:-1] - summed[starts]]  # of the whole word so far
        for order in (1, 2, 3):
            context = np.full(len(octets), order, np.uint64)
            for back in range(1, order + 1):
                before = np.concatenate((np.zeros(back, np.uint8), octets))[:len(octets)]
                context = context * np.uint64(257) + np.where(place >= back, before + np.uint64(1), np.uint64(0))
            contexts.append(context)
        bits = code.lengths[octets]
        steps = ranges(code.starts[octets], bits)
        mixed = code.nodes[steps].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        slots = np.empty((len(steps), CONTEXTS), np.int32)
        for k, context in enumerate(contexts):
            key = np.repeat(context * factor, bits) ^ mixed
            slots[:, k] = ((key ^ key >> np.uint64(32)) * factor >> np.uint64(64 - TABLE_BITS)).astype(np.int32) + (k << TABLE_BITS)
    return slots, code.bits[steps], np.add.reduceat(bits, np.cumsum(sizes) - sizes) if len(sizes) else sizes


def learn_counts(counts: DataFrame, code: BitCode) -> np.ndarray:
    """How often a bit was 0 and 1 in every slot, over all counted words."""
    schema = StructType([StructField(n, LongType()) for n in ("slot", "zeros", "ones")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, CONTEXTS << TABLE_BITS))
        for part in (p for b in batches for p in parts(b, "word", 1 << 18)):
            slots, bits, per_word = decisions(part.column("word").to_pylist(), code)
            times = np.repeat(part.column("times").to_numpy(), per_word)
            for bit in (0, 1):
                own = bits == bit
                seen[bit] += np.bincount(slots[own].ravel(), np.repeat(times[own], CONTEXTS), seen.shape[1])
        used = np.flatnonzero(seen.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(seen[bit][used].astype(np.int64)) for bit in (0, 1))], schema.fieldNames())

    seen = np.zeros((2, CONTEXTS << TABLE_BITS), np.float32)
    learned = counts.mapInArrow(run, schema).groupBy("slot").agg(F.sum("zeros").cast("float").alias("zeros"), F.sum("ones").cast("float").alias("ones")).toArrow()
    for bit, name in enumerate(("zeros", "ones")):
        seen[bit][learned.column("slot").to_numpy()] = learned.column(name).to_numpy()
    return seen


PRIOR = np.float32(0.4)

#: Gates tell apart how often the whole word so far, and its last three bytes, were seen: never, below 4, below 32 times, or more.
LEVELS = np.array([0.5, 3.5, 31.5], np.float32)
GATES = (len(LEVELS) + 1) ** 2
SETS = 2  # of weights: for words that were seen, and for new ones


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log odds of a 1."""
    return np.log((ones + PRIOR) / (zeros + PRIOR))


def levels(total: np.ndarray) -> np.ndarray:
    """How well odds are known."""
    return sum((total > level).astype(np.uint8) for level in LEVELS)


def gates(word_levels: np.ndarray, end_levels: np.ndarray) -> np.ndarray:
    """The gate of each bit, from the levels of the whole word so far and of its last three bytes: its first and its last context."""
    return word_levels * np.uint8(len(LEVELS) + 1) + end_levels


def learn_weights(counts: DataFrame, code: BitCode, seen: np.ndarray, block: int = 16384, rate: float = 0.1) -> np.ndarray:
    """Mixing weights by set, gate and context, moved block by block along the error of the predictions.

    Every task mixes the words it reads and corrects its weights after each block of bits; the tasks' weights are
    averaged. A word is predicted as if it had been seen once less (first set) or never (second set).
    """
    def without(left_out: np.ndarray, counted: list[np.ndarray], bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log odds and gates of bits that were counted `left_out` times less."""
        zeros, ones = (np.maximum(counted[bit] - (left_out * (bits == bit))[:, None], 0) for bit in (0, 1))
        return log_odds(zeros, ones), gates(*(levels(zeros[:, k] + ones[:, k]) for k in (0, -1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.full((SETS, GATES, CONTEXTS), 1 / CONTEXTS, np.float64)
        squares, steps = np.full(weights.shape, 1e-3), np.zeros((SETS, GATES))
        for part in (p for b in batches for p in parts(b, "word", 1 << 17)):
            slots, bits, per_word = decisions(part.column("word").to_pylist(), code)
            times = np.repeat(part.column("times").to_numpy(), per_word).astype(np.float32)
            counted = [seen[bit].take(slots) for bit in (0, 1)]
            for number, left_out in enumerate((np.float32(1), times)):
                inputs, gate = without(left_out, counted, bits)
                for at in range(0, len(bits), block):
                    x, g = inputs[at:at + block], gate[at:at + block]
                    error = bits[at:at + block] - 1 / (1 + np.exp(-np.einsum("ij,ij->i", x, weights[number].take(g, axis=0)).clip(-30, 30)))
                    rows = np.bincount(g, minlength=GATES)
                    slope = np.stack([np.bincount(g, error * x[:, k], GATES) for k in range(CONTEXTS)], axis=1) / np.maximum(rows, 1)[:, None]
                    squares[number] += slope ** 2
                    weights[number] += rate * slope / np.sqrt(squares[number])
                    steps[number] += rows
        number, gate, context = np.indices(weights.shape).reshape(3, -1)
        used = np.repeat(steps.ravel(), CONTEXTS)
        yield pa.RecordBatch.from_pydict({"place": pa.array((number * GATES + gate) * CONTEXTS + context), "weight": weights.ravel() * used, "steps": used})

    weights = np.full(SETS * GATES * CONTEXTS, 1 / CONTEXTS, np.float32)
    learned = counts.mapInArrow(run, "place long, weight double, steps double").groupBy("place").agg(F.sum("weight").alias("weight"), F.sum("steps").alias("steps"))
    for r in learned.where("steps > 0").collect():
        weights[r.place] = r.weight / r.steps
    return weights.reshape(SETS, GATES, CONTEXTS)


def repeated_so_far(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word of each text, the share of the text's earlier words that are the same."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    key = text * (int(ids.max(initial=0)) + 1) + ids
    order = np.argsort(key, kind="stable")
    first = np.concatenate(([True], np.diff(key[order]) != 0))
    at = np.arange(len(ids))
    earlier = np.empty(len(ids), np.int64)
    earlier[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return earlier / np.maximum(at - bounds[text], 1)


def log(chances: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(chances)


class Mixer:
    """Log probabilities of words under every set of mixing weights, and of texts under their adaptive mix."""

    def __init__(self, seen: np.ndarray, weights: np.ndarray, code: BitCode, block_words: int = 32, inertia: float = 24.0):
        self.odds, self.levels = log_odds(*seen), levels(seen[0] + seen[1])
        self.weights, self.code, self.block_words, self.inertia = weights, code, block_words, inertia

    def spell(self, words: list[bytes]) -> np.ndarray:
        """Natural log probability of each word by each set of weights, as the sum over its bits."""
        slots, bits, per_word = decisions(words, self.code)
        inputs, gate = self.odds.take(slots), gates(*(self.levels.take(slots[:, k]) for k in (0, -1)))
        sign = np.where(bits == 1, np.float32(-1), np.float32(1))
        begins = np.cumsum(per_word) - per_word
        out = np.empty((len(words), SETS))
        for number, weights in enumerate(self.weights):
            logits = np.einsum("ij,ij->i", inputs, weights.take(gate, axis=0))
            out[:, number] = -np.add.reduceat(np.log1p(np.exp(np.clip(logits * sign, -30, 30))), begins, dtype=np.float64)
        return out

    def score(self, logs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of every word, and the trust in word counts there, for its log probability by each model.

        A text starts with equal trust in all models; after every block of words it moves towards the
        share that each had in predicting the words so far.
        """
        texts, models = len(bounds) - 1, logs.shape[1]
        credit = np.full((texts, models), self.inertia / models)
        chances, counted = np.zeros((2, len(logs)))
        for at in range(0, int(np.diff(bounds).max(initial=0)), self.block_words):
            open_ = np.flatnonzero(np.diff(bounds) > at)
            size = np.minimum(bounds[open_ + 1] - bounds[open_] - at, self.block_words)
            begins = np.cumsum(size) - size
            trust = credit[open_] / credit[open_].sum(axis=1, keepdims=True)
            places = ranges(bounds[open_] + at, size)
            joint = logs[places] + np.repeat(np.log(trust), size, axis=0)
            both = np.logaddexp.reduce(joint, axis=1)
            chances[places], counted[places] = both, np.repeat(trust[:, SETS], size)
            credit[open_] += np.add.reduceat(np.exp(joint - both[:, None]), begins, axis=0)
        return chances, counted


def commonest(counted: DataFrame, most: int) -> pa.Table | None:
    """The rows with the highest `times`: as many whole size classes as `most` has room for."""
    size_class = F.floor(F.log2("times") * 16)
    held, least = 0, None
    for name, kinds in sorted(counted.groupBy(size_class).count().collect(), reverse=True):
        held += kinds
        if held > most:
            break
        least = name
    return None if least is None else counted.where(size_class >= least).toArrow()


def common_words(counts: DataFrame, most: int) -> dict[bytes, int]:
    """The words counted most often with their counts."""
    table = commonest(counts, most)
    return {} if table is None else dict(zip(table.column("word").to_pylist(), table.column("times").to_pylist()))


class CommonContexts:
    """The contexts met most often in training with what followed them, for use in every task."""

    def __init__(self, followers: DataFrame, most: int):
        table = commonest(followers, most)
        if table is None:
            table = pa.table({"context": [0], "times": [1 << 62], "follower": [0], "share": [0.0]})  # leaves every chance as it is
        table = table.sort_by("context")
        self.least_times = pc.min(table.column("times")).as_py()  # every context met as often is here
        self.contexts = table.column("context").to_numpy()
        self.followers, self.shares = table.column("follower").to_numpy().astype(np.uint32), table.column("share").to_numpy()

    def look_up(self, contexts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every place whether its context is known here, whether its word is the one foretold, and that word's share."""
        order = np.argsort(contexts)  # a search in ascending order finds its next place close by
        at = np.empty(len(contexts), np.int64)
        at[order] = np.minimum(np.searchsorted(self.contexts, contexts[order]), len(self.contexts) - 1)
        return self.contexts[at] == contexts, self.followers[at] == codes, self.shares[at]


#: Contexts are looked up in so many parts, a power of two. More parts take less disk, but read the scored words more often.
LOOKUPS = 8


def lookup_of(context: Column) -> Column:
    return context.bitwiseXOR(F.shiftright(context, 32)).bitwiseAND(F.lit(LOOKUPS - 1))


def lookup_numbers(contexts: np.ndarray) -> np.ndarray:
    """The same as `lookup_of`."""
    return (contexts ^ contexts >> 32) & (LOOKUPS - 1)


def places_met(scored: DataFrame, row: str, number: int) -> DataFrame:
    """(row, context, code, chance) for the places of scored texts whose chance is known and whose context is in this part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in parts(b, "codes", 1 << 22)):
            codes, chances = (np.frombuffer(b"".join(part.column(name).to_pylist()), kind) for name, kind in (("codes", np.uint32), ("chances", np.float32)))
            sizes = pc.binary_length(part.column("codes")).to_numpy() // 4
            met, context = contexts_met(codes.astype(np.uint64), np.concatenate(([0], np.cumsum(sizes))))
            at = np.flatnonzero(met & ~np.isnan(chances) & (lookup_numbers(context) == number))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part.column(row).to_numpy(), sizes)[at]), pa.array(context[at]),
                                              pa.array(codes[at].astype(np.int64)), pa.array(chances[at])], [row, "context", "code", "chance"])

    return scored.select(row, "codes", "chances").mapInArrow(run, StructType([StructField(row, LongType()), *MET]))


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this, Spark removes a query's shuffle files when it ends, instead of when the driver's memory is cleaned up."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """The written rows of df, without the shuffle files that led to them."""
    with shuffles_freed(spark):
        return written(spark, df, name, compression="zstd")


MET = [StructField("context", LongType()), StructField("code", LongType()), StructField("chance", FloatType())]
SCORES = [StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("known_log", DoubleType()),
          StructField("score", DoubleType()),
          StructField("codes", BinaryType()), StructField("chances", BinaryType()),  # of all words, 4 bytes each; NaN, and 0 for codes, where nothing is left to look up
          StructField("rare", ArrayType(StructType([StructField("word", BinaryType()), StructField("gain", FloatType()),
                                                    StructField("context", LongType()), StructField("chance", FloatType()),
                                                    StructField("share", DoubleType())])))]  # if the word is the one foretold by a common context


def listed(at: np.ndarray, bounds: np.ndarray, fields: dict[str, pa.Array]) -> pa.Array:
    """Structs that belong to places in texts, as one list for each text."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, bounds).astype(np.int32)), pa.StructArray.from_arrays(list(fields.values()), list(fields)))


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of values that belong to places in texts, as one string of bytes for each text."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def followed_log(is_foretold: Column) -> Column:
    """What a context adds to the logarithm of a word's `chance`, when the word that it foretells gets a `share` of the chances."""
    return F.log(1 - F.col("share") + F.when(is_foretold, F.col("share")).otherwise(0.0) * F.exp(F.least(-F.col("chance"), F.lit(700.0))))


def score_texts(spark: SparkSession, docs: DataFrame, training: DataFrame, keep: list[str], *, text: str = "text",
                frequent_words: int = 1 << 17, frequent_contexts: int = 1 << 20) -> DataFrame:
    """The `keep` columns of every document with n_tokens, n_known, train_tokens, base_score and score.

    Tokens are a text's words and its end. base_score is the log10 probability by smoothed word counts
    of the training texts, score that of the mixed predictors. The commonest words and contexts are looked up in
    every task; all others that a text meets are joined with what was learned. Null texts are empty and consist of their end.
    """
    row = "row of the whole table"
    counts = stored(spark, count_words(training, text), "words")
    tokens, kinds = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    followers = stored(spark, learn_followers(training, text, groups=16 + tokens // 1_000_000).withColumn("lookup", lookup_of(F.col("context"))), "followers")
    common_contexts = CommonContexts(followers.drop("lookup"), frequent_contexts)
    common = common_words(counts, frequent_words)
    octets = np.ones(256, np.int64)
    np.add.at(octets, np.frombuffer(b"".join(w + b" " for w in common), np.uint8), np.repeat(list(common.values()), [len(w) + 1 for w in common]))
    code = BitCode(octets)
    with shuffles_freed(spark):
        seen = learn_counts(counts, code)
        mixer = Mixer(seen, learn_weights(counts, code, seen), code)
    numbers = {w: i for i, w in enumerate(common)}
    common_times = np.array([*common.values(), 0], np.float64)  # the last is for all other words
    spelled = np.concatenate([*(mixer.spell(list(words)) for words in batched(common, 4096)), np.zeros((1, SETS))])

    def start():
        words, times, logs, codes = Numbering(), np.zeros(0), np.zeros((0, SETS + 1)), np.zeros(0, np.uint64)

        def work(texts: pa.Array) -> list:
            nonlocal times, logs, codes
            lists = [[*t.translate(LOWER).split(), END] for t in as_bytes(texts)]
            ids, bounds, fresh, anew = words.look_up(lists)
            if anew:
                times, logs, codes = times[:0], logs[:0], codes[:0]
            if fresh:
                number = np.array([numbers.get(w, -1) for w in fresh])
                counted, spelling = common_times[number], spelled[number]
                spelling[number < 0] = mixer.spell([w for w, n in zip(fresh, number) if n < 0])
                times = np.concatenate((times, counted))
                logs = np.concatenate((logs, np.column_stack((spelling, log(counted / (tokens + kinds + 1))))))
                codes = np.concatenate((codes, word_codes(fresh)))
            known = times[ids]
            chances, counted = mixer.score(np.column_stack((logs[ids], log(repeated_so_far(ids, bounds)))), bounds)
            code, chance = codes[ids].astype(np.uint32), chances.astype(np.float32)  # as precise as where they are joined
            has_context, context = contexts_met(codes[ids], bounds)
            found, foretold, share = common_contexts.look_up(context, code)
            found &= has_context
            # A rare word's chance is not known yet, but matters only where the word is the one foretold.
            settled, later = found & ((known > 0) | ~foretold), found & (known == 0) & foretold
            context_logs = np.where(settled, np.log(1 - share + np.where(settled & foretold, share * np.exp(np.minimum(-chance.astype(np.float64), 700)), 0)), 0)
            has_context &= ~found
            # By how much (as a logarithm) one count of a rare word would raise its chance.
            gain = log(counted / (tokens + kinds + 1)) - chances
            rare, flat = np.flatnonzero(known == 0), list(chain.from_iterable(lists))
            open_ = (known > 0) & has_context
            needed = open_.copy()
            for ahead in (1, 2):
                needed[:-ahead] |= open_[ahead:]

            return [np.diff(bounds), sums_between(known > 0, bounds), sums_between(np.log10(known + 1), bounds), sums_between(chances + context_logs, bounds) / np.log(10),
                    packed(np.where(needed, code, np.uint32(0)), bounds), packed(np.where(open_, chance, np.float32(np.nan)), bounds),
                    listed(rare, bounds, {"word": pa.array([flat[i] for i in rare], pa.binary()), "gain": pa.array(gain[rare].astype(np.float32)),
                                          "context": pa.array(context[rare], mask=~has_context[rare]), "chance": pa.array(chance[rare]),
                                          "share": pa.array(share[rare], mask=~later[rare])})]
        return work

    scored = stored(spark, compute_columns(docs, [text], keep, SCORES, start, 1 << 20).withColumn(row, F.monotonically_increasing_id()), "scored")
    gain = F.col("gain") + F.log("times")
    rise = F.coalesce(F.greatest(gain, F.lit(0.0)) + F.log1p(F.exp(-F.abs(gain))), F.lit(0.0))
    # The count of a rare word raises its chance before the context has its say, so that the chances of all words stay below 1.
    raised = (scored.select(row, F.inline("rare")).join(counts, "word", "left")
              .select(row, "context", F.crc32("word").alias("code"), "times", "share", rise.alias("rise"), (F.col("chance") + rise).alias("chance")))
    rare = stored(spark, raised.select(row, "context", "code", "times", F.col("chance").cast("float").alias("chance"),
                                       (F.col("rise") + F.coalesce(followed_log(F.lit(True)), F.lit(0.0))).cast("float").alias("gained")), "rare")
    known = rare.groupBy(row).agg(F.count("times").alias("more_known"), F.sum(F.log10(F.col("times") + 1)).alias("more_log"), F.sum("gained").alias("more_score"))
    uncommon = followers.where(F.col("times") < common_contexts.least_times)
    looked_up = []
    for number in range(LOOKUPS):
        met = places_met(scored, row, number).unionByName(rare.where(lookup_of(F.col("context")) == number).select(row, "context", "code", "chance"))
        looked_up.append(stored(spark, join_followers(met, uncommon.where(F.col("lookup") == number)).groupBy(row)
                                .agg(F.sum(followed_log(F.col("code") == F.col("follower"))).alias("context_score")), "followed"))
    followed = reduce(DataFrame.unionByName, looked_up).groupBy(row).agg(F.sum("context_score").alias("context_score"))

    def more(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    return scored.join(known, row, "left").join(followed, row, "left").select(
        *(column(c) for c in scored.columns if c not in {row, *(f.name for f in SCORES)}), "n_tokens",
        (F.col("n_known") + more("more_known")).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("known_log") + more("more_log") - F.col("n_tokens") * F.log10(F.lit(tokens + kinds + 1))).alias("base_score"),
        (F.col("score") + (more("more_score") + more("context_score")) / float(np.log(10))).alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """True for the seventh of the documents that the scores never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def run_score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its log10 probability by word counts and by the mixed predictors."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", is_held_out(F.col("doc_id")))
    return score_texts(spark, docs, docs.where(~F.col("held_out")), ["doc_id", "held_out"])
