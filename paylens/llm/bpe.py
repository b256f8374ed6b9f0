"""Byte-pair encoding by backtracking over longest matches, and decoding by offset table.

A token sequence is the one that the merge rules give exactly when each pair of
neighbours is: applying the merges to the text of the two gives the same two
again. The encoder therefore walks a word with the longest token that starts at
each place (one Aho-Corasick pass finds all), checks each new neighbour pair in
a compatibility table, and steps back to a shorter token where a pair fails.
Positions known to lead nowhere are marked, so no word is walked twice.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from paylens.llm.arrays import gather, offsets_of, pieces
from paylens.llm.text_encoder import TextEncoder

WORD_END = "</w>"
END_MARK = "\n"  # stands for WORD_END inside the automaton: one character that no byte is written as
SPACE_LETTER = "Ġ"  # how a space is written in byte letters
MEMO_PAIRS = 500_000


class BacktrackingBpe(TextEncoder):
    """Encoder and decoder of a tokenizer file with byte letters and word ends.

    The file's own normaliser and splitter cut unusual words into pieces; finding
    the tokens of a piece and their order is done here.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.rank = {tuple(pair): i for i, pair in enumerate(spec["model"]["merges"])}
        self.special_ids = {t["content"]: t["id"] for t in spec["added_tokens"]}
        super().__init__(list(self.special_ids))
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        tokenizer = Tokenizer.from_file(path)
        self.normalise, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.byte_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        names = {i: t for t, i in (self.ids | self.special_ids).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.lengths = [len(t) - len(WORD_END) + 1 if t.endswith(WORD_END) else len(t) for t in self.names]
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if token not in self.special_ids:
                key = token.removesuffix(WORD_END) + END_MARK if token.endswith(WORD_END) else token
                self.automaton.add_word(key, (len(key) - 1, i))
        self.automaton.make_automaton()
        self.made_of = {a + b: (a, b) for a, b in reversed(self.rank)}
        self.edges: tuple[dict, dict] = {}, {}
        self.shorter: dict[int, int] = {}
        self.compatible: dict[int, bool] = {}
        spelled = [t.encode() + b" " if t else b"" for t in self.names]
        self.text_offsets = offsets_of([len(x) for x in spelled])
        self.text_bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def merged(self, text: str) -> list[str]:
        """The tokens that the merge rules give for a short text, rule by rule."""
        closed = text.endswith(WORD_END)
        parts = list(text.removesuffix(WORD_END) if closed else text)
        if closed:
            parts[-1] += WORD_END
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get((parts[i], parts[i + 1]), len(self.rank)))
            if (parts[best], parts[best + 1]) not in self.rank:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at the left (0) or right (1) end of a token while it is merged, and the rule that ends each."""
        known = self.edges[side].get(token)
        if known is None:
            part, known = token, [(token, math.inf)]
            while part in self.made_of:
                pair = self.made_of[part]
                part = pair[side]
                known.append((part, self.rank[pair]))
            known.reverse()
            self.edges[side][token] = known
        return known

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left`` ("" at the start of a word).

        It may if no rule joins the two across their border before they are
        complete. Rules apply in order, and one rule from left to right.
        """
        return self.merged(right) == [right] if not left else self.stay_apart(left, right)

    def stay_apart(self, left: str, right: str) -> bool:
        before, after = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            joins = self.rank.get((a, b), math.inf)
            if joins < a_ends and joins <= b_ends:
                return False
            if a_ends == b_ends == math.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def next_shorter(self, token: int) -> int:
        """The longest token that ``token`` begins with, itself apart, or -1."""
        found = self.shorter.get(token)
        if found is None:
            name = self.names[token].removesuffix(WORD_END)
            ends = range(len(name) - (name == self.names[token]), 0, -1)
            found = self.shorter[token] = next((self.ids[name[:i]] for i in ends if name[:i] in self.ids), -1)
        return found

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given in byte letters."""
        text = word + END_MARK
        longest = [-1] * len(text)
        for end, (back, token) in self.automaton.iter(text):
            longest[end - back] = token  # of the matches that start here, the longest comes last
        start, lengths, compatible = len(self.names), self.lengths, self.compatible
        tokens, places, place, token = [start], [], 0, longest[0]
        dead = {len(word)}  # only the end mark would be left there
        while place < len(text):
            while token >= 0:
                after = place + lengths[token]
                if after not in dead:
                    pair = tokens[-1] * (start + 1) + token
                    fit = compatible.get(pair)
                    if fit is None:
                        left = "" if tokens[-1] == start else self.names[tokens[-1]]
                        fit = compatible[pair] = self.fits(left, self.names[token])
                    if fit:
                        break
                token = self.next_shorter(token)
            if token >= 0:
                tokens.append(token)
                places.append(place)
                place = after
                token = longest[place] if place < len(text) else -1
            else:
                dead.add(place)
                place, token = places.pop(), self.next_shorter(tokens.pop())
        return tokens[1:]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        if len(self.compatible) > MEMO_PAIRS:
            self.compatible = {}
        other = [p for p in pieces if not p.isascii()]
        spelled = dict(zip(other, self.byte_letters(" ".join(other))[0][0].split(SPACE_LETTER))) if other else {}
        return [np.array(self.encode_word(spelled.get(p, p)), np.int32).tobytes() for p in pieces]

    def encode_whole(self, word: str) -> bytes:
        ids: list[int] = []
        for part in self.at_special.split(word) if self.special else [word]:
            if part in self.special_ids:
                ids.append(self.special_ids[part])
            else:
                for piece, _ in self.split(self.normalise(part)):
                    ids += self.encode_word(piece)
        return np.array(ids, np.int32).tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the ids: their vocabulary entries, joined by spaces."""
        return gather(self.text_bytes, self.text_offsets, ids)[:-1].tobytes()


def encode_texts(documents: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """``doc_id, ids array<int>`` of every whole text, and the ids' text as ``decoded`` if asked for.

    A null or empty text has no ids and decodes to the empty text. Repeated rows
    and ids are kept as they are; columns besides ``doc_id`` and ``text`` are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The tables end with the task: workers are used again, and other work needs their memory.
        bpe = BacktrackingBpe(tokenizer)
        for batch in batches:
            for rows, texts in pieces(batch):
                ids = list(bpe.encode(texts))
                flat = np.concatenate(ids)
                columns = {"doc_id": rows.column("doc_id")}
                columns["ids"] = pa.ListArray.from_arrays(offsets_of([len(x) for x in ids]).astype(np.int32), flat)
                if decode:
                    columns["decoded"] = pa.array([bpe.decode(x) for x in ids], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>" + ", decoded string" * decode)


def corpus_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document and return digests of both, to compare encoders."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = encode_texts(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
