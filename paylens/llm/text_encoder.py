"""Turn whole texts into token ids by encoding each distinct piece of a word once.

A vocabulary with word ends never joins letters across white space, nor across
the edge between letters, digits and other signs. So the ids of a text are those
of its pieces in order, and what is common in a language is encoded once in a
while instead of once per text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from paylens.llm.arrays import gather, offsets_of, split_words

#: How the vocabulary's own rule splits words of these letters and signs, which no normaliser changes but in case.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
REMEMBERED = 150_000


class TextEncoder:
    """Encodes texts by the two methods that a vocabulary's encoder adds, which give ids as 32-bit integers.

    Words with ``special`` tokens, which hold signs between letters, and words with
    letters of other scripts are encoded whole.
    """

    def __init__(self, special: list[str]):
        self.special = special
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each of many lower-case pieces."""
        raise NotImplementedError

    def encode_whole(self, word: str) -> bytes:
        """Ids of any text without ASCII white space, as it stands between two such spaces."""
        raise NotImplementedError

    def parts(self, word: str) -> str | tuple[str, ...] | None:
        """The one piece or the pieces of a word, or None if it has to be encoded whole."""
        if not (word.isascii() or PLAIN.fullmatch(word)):
            return None
        low = word.lower()
        if low.isalpha():
            return low
        if low[:-1].isalpha():
            return low[:-1], low[-1]
        return None if any(s in word for s in self.special) else tuple(PIECE.findall(low))

    def remember(self, pieces: set[str]) -> None:
        """Make the ids of all ``pieces`` known; those not asked for in a while are forgotten."""
        if len(self.recent) > REMEMBERED:
            self.recent, self.older = {}, self.recent
        missing = pieces - self.recent.keys()
        again = missing & self.older.keys()
        self.recent.update((p, self.older[p]) for p in again)
        new = list(missing - again)
        self.recent.update(zip(new, self.encode_pieces(new)))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of every whole text."""
        ends, codes, words = split_words(texts)
        parts = list(map(self.parts, words))
        wanted = {p for p in parts if type(p) is str}
        wanted.update(chain.from_iterable(p for p in parts if type(p) is tuple))
        self.remember(wanted)
        known = self.recent
        ids = [
            known[p] if type(p) is str else self.encode_whole(w) if p is None else b"".join([known[x] for x in p])
            for w, p in zip(words, parts)
        ]
        offsets = offsets_of([len(x) // 4 for x in ids])
        flat = np.frombuffer(b"".join(ids), np.int32)
        for start, end in zip(ends[:-1], ends[1:]):
            yield gather(flat, offsets, codes[start:end])
