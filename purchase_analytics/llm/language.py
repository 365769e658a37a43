"""Language identification by cross-parsing texts against labelled samples.

Per language a suffix automaton of sample text recognises every substring of the sample. A text is
read from left to right as few phrases as possible, each the longest stretch the sample contains.
A phrase costs the logarithms of the sample's length (what naming its place takes) and of the number of
symbols (what naming the one that ends it takes); the language in which the text costs least wins.

The commonest letters are symbols of their own. Every other letter is spelled with three symbols, so
all letters of all scripts stay apart.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from purchase_analytics.llm.texts import column, compute_columns, ranges, restore, set_aside

UNDETERMINED = "und"

#: Characters parsed by one lane; phrases end at a lane's end.
LANE = 256

#: Bytes of text parsed at once, which need about 40 times as much memory for four languages.
PART_BYTES = 1 << 19

#: Symbols: the gap between words, the commonest letters, the digits that spell other letters, and the filling behind a text.
COMMON, DIGITS = 62, 64
WIDTH = COMMON + DIGITS + 2
FILLING = WIDTH - 1
SPELLED = 255  # marks letters that are not common, until they are spelled


def labelled_sample(docs: DataFrame, text: str, lang: str, pieces: int, piece_chars: int) -> list:
    """(language, sample text) for every language, the most frequent first.

    A sample has at most `pieces` pieces of at most `piece_chars` characters. Texts and the places of the
    pieces in them are picked by hashes of the texts, so that copies, the order of rows and what many
    texts begin with do not matter.
    """
    labelled = docs.select(column(lang).alias("lang"), column(text).alias("text")).where("lang is not null and text is not null")
    digest = F.xxhash64("text")
    picked = (labelled.groupBy("lang", F.pmod(digest, F.lit(pieces)).alias("piece"))
              .agg(F.count("*").alias("rows"), F.min(digest).alias("digest")).collect())
    if not picked:
        return []
    rows: Counter = Counter()
    for r in picked:
        rows[r.lang] += r.rows
    chosen = docs.sparkSession.createDataFrame([(r.lang, r.digest) for r in picked], "lang string, digest long")
    place = F.pmod(F.xxhash64("text", F.lit("place")), F.greatest(F.length("text") - piece_chars, F.lit(0)) + 1) + 1
    texts = (labelled.withColumn("digest", digest).join(F.broadcast(chosen), ["lang", "digest"])
             .groupBy("lang", "digest").agg(F.min(F.substring("text", place.cast("int"), F.lit(piece_chars))).alias("text")).collect())
    held: dict[str, list[str]] = {name: [] for name in sorted(rows, key=lambda name: (-rows[name], name))}
    for r in sorted(texts, key=lambda r: (r.lang, r.digest)):
        held[r.lang].append(r.text)
    return [(name, "\n".join(own)) for name, own in held.items()]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of `symbols`; 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for symbol in symbols:
        state, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] > length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return moves


def symbol_table(common: list[int]) -> np.ndarray:
    """Symbol of every code point: 0 for what is no letter."""
    table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000) * np.uint8(SPELLED)
    table[common] = np.arange(1, len(common) + 1)
    return table


def as_symbols(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all lower-cased texts with one gap between words, and where each text begins (and the last ends)."""
    lowered = [t.lower() + "\n" for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = table[points]
    wanted = np.concatenate(([codes[0] > 0], (codes[1:] > 0) | (codes[:-1] > 0)))
    bounds = np.concatenate(([0], np.cumsum(wanted)[np.cumsum([len(t) for t in lowered]) - 1]))
    codes = codes[wanted]
    spelled = codes == SPELLED
    if spelled.any():
        sizes = np.where(spelled, 3, 1)
        ends = np.cumsum(sizes)
        letters, last = points[wanted][spelled], ends[spelled] - 1
        codes, bounds = np.repeat(codes, sizes), np.concatenate(([0], ends))[bounds]
        for back in range(3):
            codes[last - back] = COMMON + 1 + (letters >> 6 * back) % DIGITS
    return codes, bounds


def packed(moves: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An automaton's moves in rows that overlap: where each state's row begins, and of every cell the state that
    owns it and the one it leads to, both as beginnings of rows. A state's move with a symbol stands in that cell of its row.

    Most states have one move, so this takes little more than a cell for each move. Rows with many moves are laid first.
    """
    taken, used = bytearray(WIDTH), bytearray(WIDTH)
    begins, laid = [0] * len(moves), {}
    for state in sorted(range(len(moves)), key=lambda state: -len(moves[state])):
        symbols = sorted(moves[state]) or [0]
        cell = laid.get(len(symbols), 0)
        while True:
            if cell + WIDTH * 2 > len(taken):
                taken.extend(bytes(len(taken)))
                used.extend(bytes(len(used)))
            begin = cell - symbols[0]
            if begin >= 0 and not used[begin] and not any(taken[begin + s] for s in symbols):
                break
            cell = taken.find(0, cell + 1)
        begins[state], laid[len(symbols)], used[begin] = begin, cell, 1
        for s in moves[state]:
            taken[begin + s] = 1
    begins = np.array(begins, np.int32)
    owner, target = np.full((2, begins.max() + WIDTH), -1, np.int32)
    for begin, out in zip(begins.tolist(), moves):
        for symbol, other in out.items():
            owner[begin + symbol], target[begin + symbol] = begin, begins[other]
    return begins, owner, target


class LanguageModel:
    """The automata of all languages in one table, so that many texts are parsed in step against all of them."""

    def __init__(self, samples: list[tuple[str, str]]):
        points, times = np.unique(np.frombuffer("".join(s.lower() for _, s in samples).encode("utf-32-le"), np.uint32), return_counts=True)
        self.common = [int(c) for _, c in sorted(zip(-times, points)) if chr(c).isalpha()][:COMMON]
        table = symbol_table(self.common)
        self.names, phrase_bits, restarts, owners, targets, held = [], [], [], [], [], 0
        for name, sample in samples:
            symbols = as_symbols([sample], table)[0]
            if not symbols.any():
                continue
            moves = suffix_automaton(symbols.tolist())
            begins, owner, target = packed(moves)
            restart = np.full(WIDTH, begins[0] + held, np.int32)
            restart[list(moves[0])] = begins[list(moves[0].values())] + held
            self.names.append(name)
            phrase_bits.append(np.log2(max(2, len(symbols))) + np.log2(WIDTH))
            restarts.append(restart)
            owners.append(np.where(owner < 0, -1, owner + held))
            targets.append(target + held)
            held += len(owner)
        self.phrase_bits = np.array(phrase_bits)
        if self.names:
            self.restarts, self.owners, self.targets = np.stack(restarts), np.concatenate(owners).astype(np.int32), np.concatenate(targets).astype(np.int32)
            self.roots = np.array([restart[FILLING] for restart in restarts], np.int32)

    def parser(self) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
        """A function that gives the letters of each text, and bits by language and text."""
        symbols = symbol_table(self.common)

        def costs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            codes, bounds = as_symbols(texts, symbols)
            letters = np.diff(np.concatenate(([0], np.cumsum(codes > 0)))[bounds])
            lanes = -(-np.diff(bounds) // LANE)
            owner = np.repeat(np.arange(len(texts)), lanes)
            begin = bounds[owner] + ranges(np.zeros(len(texts), np.int64), lanes) * LANE
            at = begin[None, :] + np.arange(LANE)[:, None]
            steps = np.where(at < bounds[owner + 1], np.append(codes, 0)[np.minimum(at, len(codes))], FILLING).astype(np.int32)
            state = np.repeat(self.roots[:, None], len(owner), axis=1)
            phrases = np.ones(state.shape, np.int32)
            for step in steps:
                cell = state + step
                ends = self.owners[cell] != state
                state = np.where(ends, self.restarts[:, step], self.targets[cell])
                phrases += ends & (step != FILLING)
            return letters, np.stack([np.bincount(owner, p, len(texts)) for p in phrases]) * self.phrase_bits[:, None]
        return costs


def identify_languages(docs: DataFrame, training: DataFrame, keep: list[str], *, text: str = "text",
                       lang: str = "lang", pieces: int = 64, piece_chars: int = 400) -> DataFrame:
    """The `keep` columns of every document with lang_pred and score.

    The languages and their samples come from `training`, bounded by `pieces` times `piece_chars`
    characters for each language. Whole texts are parsed. Score is 1 less the cost in the
    best language over that in the next (0: no difference). Null texts, texts without a letter, and
    all texts if nothing is labelled get `und` with score 0; ties go to the more frequent language.
    """
    model = LanguageModel(labelled_sample(training, text, lang, pieces, piece_chars))

    def start():
        costs = model.parser()
        names = np.array([*model.names, UNDETERMINED], dtype=object)

        def work(texts: pa.Array) -> list:
            if not model.names:
                return [[UNDETERMINED] * len(texts), [0.0] * len(texts)]
            letters, bits = costs([t or "" for t in texts.to_pylist()])
            best = np.where(letters > 0, bits.argmin(axis=0), -1)
            low = np.sort(np.concatenate([bits, np.full((1, len(texts)), np.inf)]), axis=0)
            with np.errstate(invalid="ignore"):
                score = np.where(letters > 0, 1 - low[0] / low[1], 0.0)
            return [pa.array(names[best], pa.string()), score]
        return work

    return compute_columns(docs, [text], keep, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], start, PART_BYTES)


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its predicted language, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify_languages(docs, docs.where(~is_held_out(F.col("doc_id"))), ["doc_id"])
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def drop_misplaced(docs: DataFrame, *, least_score: float = 0.2, least_chars: int = 200) -> DataFrame:
    """The documents without those whose text has no language or clearly another one than their label says.

    A text of `least_chars` characters or more tells its language clearly if its score is at least `least_score`.
    Null and empty texts go, texts without a label stay, and repeated rows are all kept or all dropped.
    """
    own = set_aside(docs)
    found = identify_languages(own, own.where(~is_held_out(F.col("doc_id"))), own.columns)
    misplaced = (F.col("lang") != F.col("lang_pred")) & (F.col("score") >= least_score) & (F.length("text") >= least_chars)
    return restore(found.where((F.col("lang_pred") != UNDETERMINED) & ~F.coalesce(misplaced, F.lit(False))), docs)
