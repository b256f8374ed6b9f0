"""Judge URLs by wildcard rules, all rules at once.

Rules are globs over the canonical form ``.host/path``: ``*`` stands for any run
of characters but ``/``, ``**`` for any run at all. A bit-parallel automaton has
one bit per place in a rule; each character of a URL shifts the bits of all
rules together (Shift-And), so the cost doesn't grow with the number of rules
until they fill another machine word. A whole batch of URLs moves in step.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


SITE_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
#: Pages that hold no prose, wherever they are: advertising and tracking hosts, programs and archives.
COMMON_BLOCKS = ("*.ads.**", "*.ads-**", "*.adserver.**", "*.tracker.**", "*.tracking.**", "**.exe", "**.zip", "**.apk", "**.iso")


class GlobAutomaton:
    """Matches whole strings against many globs at once."""

    def __init__(self, globs: Sequence[str]):
        parts = [re.findall(r"\*\*|\*|[^*]", glob) for glob in globs]
        self.letters = np.array(sorted({ord(p) for part in parts for p in part if "*" not in p} | {ord("/")}), np.uint32)
        places = sum(1 + sum("*" not in p for p in part) for part in parts)
        words, column = places // 64 + 1, {c: i for i, c in enumerate(self.letters.tolist())}
        others = len(self.letters)  # all characters that no rule names
        self.step = np.zeros((others + 1, words), np.uint64)
        self.stay = np.zeros((others + 1, words), np.uint64)
        self.start = np.zeros(words, np.uint64)
        self.ends: list[tuple[int, np.uint64]] = []
        place = 0
        bit = lambda: np.uint64(1 << place % 64)
        for part in parts:
            self.start[place // 64] |= bit()
            for p in part:
                if "*" in p:
                    stays = [i for i in range(others + 1) if p == "**" or i != column[ord("/")]]
                    self.stay[stays, place // 64] |= bit()
                else:
                    self.step[column[ord(p)], place // 64] |= bit()
                    place += 1
            self.ends.append((place // 64, bit()))
            place += 1

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """Which globs match which texts, one row per text."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        at = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        kinds = np.where(self.letters[at] == codes, at, len(self.letters))
        begins = (np.cumsum(lengths) - lengths)[order]
        active = np.tile(self.start, (len(texts), 1))
        still = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for i, n in enumerate(still):  # the n longest texts have a character i
            kind, now = kinds[begins[:n] + i], active[:n]
            moved = now & self.step[kind]
            carried = moved << np.uint64(1)
            carried[:, 1:] |= moved[:, :-1] >> np.uint64(63)
            active[:n] = carried | (now & self.stay[kind])
        found = np.empty((len(texts), len(self.ends)), bool)
        for k, (word, bit) in enumerate(self.ends):
            found[order, k] = active[:, word] & bit != 0
        return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES, blocks: Sequence[str] = COMMON_BLOCKS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``.

    Of the rules that fit, the longest decides, and the first of equally long
    ones. Where none fits, ``rule`` is null and the verdict is ``block`` if a glob
    in ``blocks`` matches, else ``allow``. A null URL, or one without ``://``, has an
    empty host and path. Repeated rows give repeated results; other columns are ignored.
    """
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    automaton = GlobAutomaton([*(r.glob for r in ranked), *blocks])
    names = [r.host + r.path for r in ranked] + [None, None]
    verdicts = [r.verdict for r in ranked] + ["block", "allow"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = automaton.matches([f".{host}{path}" for host, path in zip(*(batch.column(c).to_pylist() for c in ("host", "path")))])
            n = len(ranked)
            decides = np.column_stack([found[:, :n], found[:, n:].any(axis=1), np.ones(len(found), bool)]).argmax(axis=1)
            columns = [pa.array([x[i] for i in decides], pa.string()) for x in (names, verdicts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=["page_id", "host", "path", "rule", "verdict"])

    part = lambda i: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*+)([^?#]*+)", i), F.lit(""))
    split = pages.select("page_id", F.translate(part(1), ascii_uppercase, ascii_lowercase).alias("host"), part(2).alias("path"))
    return split.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")


def corpus_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the URL of every crawled page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
