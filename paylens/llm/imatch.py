"""Document fingerprints that survive small edits (I-Match with random lexicons).

Only terms in a band of document frequency count: not the words that every
text has, nor those that hardly any has. Each of several random subsets of
that lexicon gives one hash of the document's distinct terms in it, sorted.
Subsets range from a quarter of the lexicon to a 512th, so that texts of any length
have some that an edit leaves alone. Likeness is the share of hashes that agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.arrays import pieces, split_words

RAREST, COMMONEST = 0.001, 0.2
SUBSETS = 32
NONE = "-" * 8
MIX = np.uint64(0x9E3779B97F4A7C15)


def term_hashes(words: list[str]) -> np.ndarray:
    """32-bit hashes: terms that share one count as one term."""
    return np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))


def lexicon(documents: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """Sorted hashes of the terms that occur in a share of all distinct texts between the two limits.

    Each of several equal texts counts for its part of one, so that no text is
    moved to find them. The limit ``rarest`` bounds the result: no more terms than the mean number
    of distinct terms in a document divided by it.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch):
                ends, codes, words = split_words(pc.ascii_lower(texts))
                df = np.zeros(len(words))
                for start, end, copies in zip(ends[:-1], ends[1:], rows.column("copies").to_pylist()):
                    df[np.unique(codes[start:end])] += 1 / copies
                yield pa.RecordBatch.from_arrays([pa.array(term_hashes(words).view(np.int32)), pa.array(df)], names=["term", "df"])

    keyed = documents.select("text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
    distinct = keyed.groupBy("key").agg(F.count("*").alias("copies"))
    total = distinct.count()
    weighed = keyed.join(F.broadcast(distinct.where("copies > 1")), "key", "left").select("text", F.coalesce("copies", F.lit(1)).alias("copies"))
    counts = weighed.mapInArrow(count, "term int, df double").groupBy("term").agg(F.round(F.sum("df")).alias("df"))
    terms = counts.where(F.col("df").between(rarest * total, commonest * total)).select("term").toArrow()
    return np.sort(terms.column("term").to_numpy().astype(np.int32).view(np.uint32))


def fingerprints(texts: pa.Array, terms: np.ndarray) -> list[str]:
    """The fingerprint of every whole text: ``SUBSETS`` hashes of 8 hex digits, dashes where no term is left.

    A text that would have dashes only is told by all of its own terms instead;
    the first hash and those without a term are then of all its words in order.
    """
    ends, codes, words = split_words(pc.ascii_lower(texts))
    hashes = term_hashes(words)
    kept = np.isin(hashes, terms)
    draws = [(hashes.astype(np.uint64) + np.uint64(i + 1)) * MIX for i in range(SUBSETS)]
    member = np.array([((d ^ (d >> np.uint64(31))) * MIX >> np.uint64(48)) < (1 << 14 >> i % 8) for i, d in enumerate(draws)])
    out = []
    for start, end in zip(ends[:-1], ends[1:]):
        every = np.unique(codes[start:end])
        own = every[kept[every]]
        own = own[np.argsort(hashes[own])]
        sorted_terms, chosen = hashes[own], member[:, own]
        if len(every) and not chosen.any():
            every = every[np.argsort(hashes[every])]
            sorted_terms, chosen = hashes[every], member[:, every]
            whole = " ".join(words[c] for c in codes[start:end]).encode()
            out.append("".join(xxhash.xxh32_hexdigest(sorted_terms[c].tobytes()) if i and c.any() else xxhash.xxh32_hexdigest(whole, seed=i) for i, c in enumerate(chosen)))
            continue
        out.append("".join(xxhash.xxh32_hexdigest(sorted_terms[c].tobytes()) if c.any() else NONE for c in chosen))
    return out


def likeness(a: str, b: str) -> float:
    """Share of equal hashes among those that either fingerprint has; 1 for equal fingerprints."""
    pairs = [(a[i : i + 8], b[i : i + 8]) for i in range(0, len(a), 8)]
    some = [x == y for x, y in pairs if x != NONE or y != NONE]
    return sum(some) / len(some) if some else 1.0


def fingerprint_documents(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id, fingerprint`` of every row of ``documents(doc_id, text)``.

    Equal texts have equal fingerprints. A text that is null or has no word has
    dashes only. Other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch):
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(fingerprints(texts, terms), pa.string())], names=["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def in_id_order(documents: DataFrame, parts: int) -> DataFrame:
    """``part, lead, doc_id, text`` in parts of consecutive ids, sorted, each led by the last document of the part before.

    The first part is led by the last document of all. The parts' limits are one
    number each; rows with ``lead`` true are there for their successor's sake only.
    """
    limits = sorted(set(documents.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    part = F.size(F.filter(F.array(*map(F.lit, limits)).cast("array<double>"), lambda x: x < F.col("doc_id"))) if limits else F.lit(0)
    last = {r["part"]: r["last"] for r in documents.select("doc_id", part.alias("part")).groupBy("part").agg(F.max("doc_id").alias("last")).collect()}
    order = sorted(last)
    leads = {last[a]: b for a, b in zip(order, order[1:] + order[:1])}
    to = F.create_map(*(F.lit(x) for pair in leads.items() for x in pair))[F.col("doc_id")] if leads else F.lit(None).cast("int")
    places = F.array_compact(F.array(F.struct(part.alias("part"), F.lit(False).alias("lead")), F.when(to.isNotNull(), F.struct(to.alias("part"), F.lit(True).alias("lead")))))
    return documents.select("doc_id", "text", F.explode(places).alias("at")).select("at.part", "at.lead", "doc_id", "text")


def compare_with_edited(documents: DataFrame, terms: np.ndarray, parts: int) -> DataFrame:
    """How fingerprints fare under an edit: each text against itself with its last third overwritten.

    The last third takes the first characters of the next document by descending
    id (the last is followed by the first), as many as it has or all. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = pa.array([press.compress((t.as_py() or "").encode()) for t in batch.column("text")], pa.binary())
            yield batch.set_column(3, "text", texts)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress, part, near = zstandard.ZstdDecompressor(), None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000).to_pylist()
                texts = [unpress.decompress(r["text"]).decode() for r in rows]
                own = fingerprints(pa.array(texts, pa.large_string()), terms)
                found, edited = [], []
                for row, text, print_ in zip(rows, texts, own):
                    if not row["lead"]:
                        third = len(text) // 3
                        edited.append(text[: len(text) - third] + near[0][:third])
                        found.append((row["doc_id"], len(text), print_, near[1]))
                    near = text, print_
                after = fingerprints(pa.array(edited, pa.large_string()), terms)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([f[0] for f in found], pa.int64()),
                    "n_chars": pa.array([f[1] for f in found], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    "fingerprint": pa.array([f[2] for f in found], pa.string()),
                    "edited_fingerprint": pa.array(after, pa.string()),
                    "near_edited": pa.array([likeness(f[2], a) for f, a in zip(found, after)], pa.float64()),
                    "near_next": pa.array([likeness(f[2], f[3]) for f in found], pa.float64()),
                })

    packed = in_id_order(documents, parts).mapInArrow(pack, "part int, lead boolean, doc_id long, text binary")
    ordered = packed.repartitionById(parts, F.col("part")).sortWithinPartitions("part", F.desc("lead"), "doc_id")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.mapInArrow(compare, schema)


def corpus_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how much of them an edit leaves."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return compare_with_edited(documents, lexicon(documents), parts)
