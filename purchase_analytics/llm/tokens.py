"""Token ids of whole texts by a tokenizer file of the tokenizers library."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

from purchase_analytics.llm.texts import Numbering, ranges

#: Pieces that byte-level and word tokenizers encode the same way alone as in their text: a line feed
#: between words, a plain word before a punctuation mark, else all up to the next space or line feed.
#: Other white space does not end a piece, as the libraries do not agree on which characters it has.
PIECE = re.compile(r"\n(?=\S)|\s*[A-Za-zß-öø-ÿ]++(?=[.,;:!?])|\s*\S+(?:[^\S \n]\s*\S*)*|\s+")

#: Pieces that can be tokenized many at a time, with line feeds between them.
WORD = re.compile(r" ?[A-Za-zß-öø-ÿ]+")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts piece by piece and remembers pieces, so that each distinct one is tokenized once.

    The ids are those of the library for whole texts: strings of the tokenizer's added tokens get the ids of
    these tokens, and what stands between them is encoded as a text of its own.
    """

    def __init__(self, path: str, most_pieces: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.pieces = Numbering(most_pieces)
        self.forget()
        # A word ends before the line feed's id, or, if line feeds have none, with an id that ends words.
        feed = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.feed_has_id = bool(feed)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[feed or [i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def forget(self) -> None:
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.array([len(e) for e in encoded], np.int64)

    def tokenize_words(self, words: list[str], at_once: int = 200) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = self.tokenize(["\n".join(words[i:i + at_once]) + "\n" for i in range(0, len(words), at_once)])
        last = self.ends_word[ids]
        lengths = np.diff(np.flatnonzero(last), prepend=-1)
        return (ids[~last], lengths - 1) if self.feed_has_id else (ids, lengths)

    def remember(self, pieces: list[str]) -> None:
        plain = np.array([WORD.fullmatch(p) is not None for p in pieces], bool)
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        words, others = self.tokenize_words([pieces[i] for i in order[:plain.sum()]]), self.tokenize([pieces[i] for i in order[plain.sum():]])
        lengths = np.concatenate((words[1], others[1]))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        back = np.argsort(order)
        self.ids = np.concatenate((self.ids, words[0], others[0]))
        self.starts, self.lengths = np.concatenate((self.starts, starts[back])), np.concatenate((self.lengths, lengths[back]))

    def split(self, text: str) -> list[str]:
        if self.added and self.added.search(text):
            sections = self.added.split(text)  # every other one is an added token
            return [piece for i, section in enumerate(sections) for piece in ([section] if i % 2 else PIECE.findall(section))]
        return PIECE.findall(text) or [""]

    def encode(self, texts: list[str], end_id: int, chars_at_once: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, `end_id` after each, and where each text begins (and the last ends)."""
        group = np.cumsum([0, *map(len, texts)])[:-1] // chars_at_once  # pieces take far more room than text and ids
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        found = [self.encode_group(texts[a:b], end_id) for a, b in zip(cuts, cuts[1:])]
        lengths = np.concatenate([np.diff(bounds) for _, bounds in found])
        return np.concatenate([ids for ids, _ in found]), np.concatenate(([0], np.cumsum(lengths)))

    def encode_group(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        pieces = [self.split(t) for t in texts]
        numbers, begins, fresh, anew = self.pieces.look_up(pieces)
        if anew:
            self.forget()
        self.remember(fresh)
        lengths = self.lengths[numbers]
        last = begins[1:] - 1
        lengths_with_end = lengths.copy()
        lengths_with_end[last] += 1
        bounds = np.concatenate(([0], np.cumsum(lengths_with_end)[last]))
        out = np.full(int(bounds[-1]), end_id, np.uint32)
        inside = np.ones(len(out), bool)
        inside[bounds[1:] - 1] = False
        out[inside] = self.ids[ranges(self.starts[numbers], lengths)]
        return out, bounds


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this process, so that later tasks of a worker find the pieces of earlier ones."""
    return TextEncoder(path)
