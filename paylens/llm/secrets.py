"""Find secrets in text: known forms by pattern, unknown ones by how little they compress.

Three patterns find assignments, access keys and long hex strings. Beyond them,
a long string near a word such as "credential", before or after it, is a secret
if it is new to a compressor; so are the adjoining lines of a key block: zstandard is primed with common identifiers and the surrounding
text, and the string's marginal compressed bytes are measured. A path, a name
or a repeated word costs little; a random key costs nearly its own length.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.arrays import pieces

#: Kinds with known forms, in the order in which spans that start together are listed: pattern, group measured, least length.
PATTERNS = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
NOVEL = "novel"
SENSITIVE = r"(?ai)passw|pwd|secret|token|api[ _-]?key|credential|bearer|authorization|private[ _-]?key|signature|session[ _-]?id"
LEAST_NEW = 20
KEY_LETTER = "[A-Za-z0-9+/_=-]"
#: A whole string of such letters; the n of an escaped line end isn't part of it.
CANDIDATE = rf"(?:(?<!{KEY_LETTER})(?!(?<=\\)n)|(?<=\\n)){KEY_LETTER}{{{LEAST_NEW},}}"
#: Line ends, also escaped ones as in JSON, and the short line that may end a key block.
LINE_END = r"[\x20\t]*(?:\r|\\r)?(?:\n|\\n)[\x20\t]*"
LAST_LINE = rf"{LINE_END}{KEY_LETTER}{{1,{LEAST_NEW - 1}}}(?={LINE_END}-----END)"
#: What a text must contain for any of the patterns to match.
WORTH_READING = r"(?i)passw|pwd|secret|token|api[ _-]?key|credential|bearer|authorization|private[ _-]?key|signature|session[ _-]?id|akia|[0-9a-f]{16}"
#: Common words of source code and configuration that a key isn't made of.
IDENTIFIERS = (
    "abstract account address algorithm application argument authentication authorization boolean buffer callback "
    "certificate client collection column component config configuration connection container content context "
    "controller credential database default description destination development directory document element "
    "endpoint environment exception expression factory function generator handler identifier implementation import "
    "index instance integer interface iterator language length library listener localhost manager message method "
    "module namespace number object operation option organization output package parameter password path pattern "
    "permission platform pointer private process production property protocol provider public query reference "
    "register repository request resource response result return schema secret security sequence server service "
    "session signature source statement static storage string structure subscription system template test token "
    "transaction transform undefined update username utility validate value variable version void window"
)
NEAR = 60
AROUND = 200
NOVEL_SHARE = 0.6
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class SecretFinder:
    """Finds secret spans in whole texts."""

    def __init__(self, novel_share: float = NOVEL_SHARE):
        self.patterns = [(kind, re.compile(p), group, least) for kind, (p, group, least) in PATTERNS.items()]
        self.sensitive, self.candidate = re.compile(SENSITIVE), re.compile(CANDIDATE)
        self.line_end, self.last_line = re.compile(LINE_END), re.compile(LAST_LINE)
        primer = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=primer)
        self.novel_share = novel_share

    def novelty(self, text: str, start: int, end: int) -> float:
        """Marginal compressed bytes per character of a span, given the text around it.

        Random base-64 characters cost about 0.75 bytes, hex digits 0.5; known words a tenth or less.
        """
        around = text[max(0, start - AROUND) : start] + text[end : end + AROUND]
        size = lambda s: len(self.compressor.compress(s.encode("utf-8", "replace")))
        return (size(around + text[start:end]) - size(around)) / (end - start)

    def blocks(self, text: str) -> Iterator[list[tuple[int, int]]]:
        """Spans of all long strings; those that fill adjoining lines come together."""
        lines: list[tuple[int, int]] = []
        for m in self.candidate.finditer(text):
            if lines and not self.line_end.fullmatch(text, lines[-1][1], m.start()):
                yield lines
                lines = []
            lines.append(m.span())
        if lines:
            yield lines

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """``(kind, start, end)`` of every secret, in code points, by start and then kind."""
        found = [
            (m.start(), rank, m.end(), kind)
            for rank, (kind, pattern, group, least) in enumerate(self.patterns)
            for m in pattern.finditer(text)
            if len(m[group]) >= least
        ]
        known = sorted(found)
        starts, reached = [f[0] for f in known], list(accumulate((f[2] for f in known), max))
        words = [m.span() for m in self.sensitive.finditer(text)]
        word_starts, word_ends = [w[0] for w in words], [w[1] for w in words]
        for lines in self.blocks(text) if words else ():
            word = bisect_left(word_ends, lines[0][0] - NEAR)
            if word == len(words) or word_starts[word] > lines[-1][1] + NEAR:
                continue
            for start, end in lines:
                before = bisect_left(starts, end)
                if before and reached[before - 1] > start:
                    continue
                # A name that is joined to its key would make the key look familiar, so the rest is measured too.
                first, last = bisect_left(word_starts, start), bisect_left(word_starts, end) - 1
                tries = [start, word_starts[first], word_ends[last]] if first <= last else [start]
                new = next((t for t in tries if end - t >= LEAST_NEW and self.novelty(text, t, end) >= self.novel_share), None)
                if new is not None:
                    rest = self.last_line.match(text, end)
                    found.append((new, len(self.patterns), rest.end() if rest else end, NOVEL))
        return [(kind, start, end) for start, _, end, kind in sorted(found)]


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, secrets array<struct<kind, start, end>>`` for every row of ``documents(doc_id, text)``.

    ``start`` and ``end`` (exclusive) count code points. A null or empty text
    has no secrets; repeated rows give repeated results; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder()
        for batch in batches:
            for rows, texts in pieces(batch):
                worth = pc.match_substring_regex(texts, WORTH_READING)
                spans = [
                    [dict(zip(("kind", "start", "end"), s)) for s in finder.spans(text.as_py())] if read else []
                    for text, read in zip(texts, worth.to_pylist())
                ]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(spans, SPANS)], names=["doc_id", "secrets"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; ``n_chars``, if there, follows the new text.

    Overlapping secrets are replaced together. Texts without secrets stay as they are.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder()
        for batch in batches:
            at = batch.schema.get_field_index("text")
            new = batch.column(at).to_pylist()
            for i in pc.indices_nonzero(pc.match_substring_regex(batch.column(at), WORTH_READING).fill_null(False)).to_pylist():
                text, parts, done = new[i], [], 0
                for _, start, end in finder.spans(text):
                    if start >= done:
                        parts += [text[done:start], mark]
                    done = max(done, end)
                new[i] = "".join([*parts, text[done:]])
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))

    redacted = documents.mapInArrow(run, documents.schema)
    return redacted.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in documents.columns else redacted


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by known form, a digest of those spans, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in PATTERNS]
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    known = F.expr(listed.format(f"filter(secrets, s -> s.kind <> '{NOVEL}')"))
    return found.select("doc_id", *counts, F.sha2(known, 256).alias("base_sha256"), F.expr(listed.format("secrets")).alias("spans"))
