"""Token-id files: one wavelet matrix per shard of documents.

A shard holds the token ids of consecutive documents as a wavelet matrix: one
bit-plane per bit of the id, most significant first, where each plane lists the
ids with bit 0 before those with bit 1 for the next plane. With rank and select
on the planes a reader gets any token, counts an id or finds its occurrences
without unpacking the rest. Shards are rows of zstd-compressed Parquet files,
written by Spark's own committer, so a lost executor leaves no half file.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from paylens.llm.arrays import offsets_of, pieces
from paylens.llm.text_encoder import TextEncoder
from paylens.workspace import new_run_dir

END_ID = 2
SHARD_TOKENS = 1 << 21
JOINED_PIECES = 50
PIECE_BYTES = 16 << 20  # the more text at a time, the fewer distinct words to look up
SHARD_SCHEMA = (
    "part int, shard int, n_tokens long, width int, zeros array<long>, planes array<binary>, "
    "doc_ids array<long>, doc_tokens array<long>"
)


class WaveletMatrix:
    """Succinct sequence of non-negative integers with access, rank and select."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes]):
        self.n, self.zeros, self.planes = n, list(zeros), [np.frombuffer(p, np.uint8) for p in planes]
        self._ones: list[np.ndarray] | None = None

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        """The matrix of ``values``; its width is that of the largest value."""
        width, zeros, planes = int(np.max(values, initial=0)).bit_length(), [], []
        values = np.asarray(values, np.uint16 if width <= 16 else np.uint32)
        for bit in reversed(range(width)):
            ones = values & values.dtype.type(1 << bit) != 0
            planes.append(np.packbits(ones).tobytes())
            low = values.take(np.flatnonzero(~ones))
            zeros.append(len(low))
            values = np.concatenate([low, values.take(np.flatnonzero(ones))])
        return cls(len(values), zeros, planes)

    def to_array(self) -> np.ndarray:
        """All values, rebuilt from the last plane up."""
        values = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(plane, count=self.n).view(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~ones)] = values[:zeros]
            above[np.flatnonzero(ones)] = values[zeros:] | values.dtype.type(1 << bit)
            values = above
        return values

    def _rank(self, level: int, i: int) -> int:
        """Ones before position ``i`` of a plane, from counts kept per byte."""
        if self._ones is None:
            self._ones = [offsets_of(np.bitwise_count(p)) for p in self.planes]
        whole, rest = divmod(i, 8)
        tail = int(self.planes[level][whole]) >> (8 - rest) if rest else 0
        return int(self._ones[level][whole]) + tail.bit_count()

    def __getitem__(self, i: int) -> int:
        value = 0
        for level, zeros in enumerate(self.zeros):
            one, before = int(self.planes[level][i // 8]) >> (7 - i % 8) & 1, self._rank(level, i)
            value, i = value << 1 | one, zeros + before if one else i - before
        return value

    def _range(self, value: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``stop`` lie below the last plane."""
        if value >> len(self.planes):
            return 0, 0
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, start), self._rank(level, stop)
            one = value >> (len(self.planes) - 1 - level) & 1
            start, stop = (zeros + a, zeros + b) if one else (start - a, stop - b)
        return start, stop

    def count(self, value: int, stop: int | None = None) -> int:
        """Occurrences of ``value`` before position ``stop`` (the end unless given)."""
        start, end = self._range(value, self.n if stop is None else stop)
        return end - start

    def find(self, value: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of ``value``."""
        start, end = self._range(value, self.n)
        if not 0 <= k < end - start:
            raise IndexError(f"{value} has {end - start} occurrences")
        i = start + k
        for level in reversed(range(len(self.planes))):
            one = i >= self.zeros[level]
            want = i - self.zeros[level] if one else i
            low, high = 0, self.n
            while low < high:  # the smallest prefix with want + 1 such bits ends at the bit sought
                mid = (low + high) // 2
                ones = self._rank(level, mid + 1)
                low, high = (low, mid) if (ones if one else mid + 1 - ones) > want else (mid + 1, high)
            i = low
        return i


class LibraryEncoder(TextEncoder):
    """Token ids of whole texts by the tokenizers library, many new pieces in one call.

    A piece ends where its last token does, so the ids of joined pieces come apart by themselves.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole, self.by_piece = Tokenizer.from_file(path), Tokenizer.from_file(path)
        for tokenizer in (self.whole, self.by_piece):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        super().__init__([t.content for t in self.whole.get_added_tokens_decoder().values()])
        self.by_piece.normalizer = None
        byte_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.by_piece.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.CharDelimiterSplit(" "), byte_letters])
        vocabulary = self.whole.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        lines = [" ".join(pieces[i : i + JOINED_PIECES]) for i in range(0, len(pieces), JOINED_PIECES)]
        ids = np.array([i for line in self.by_piece.encode_batch_fast(lines, add_special_tokens=False) for i in line.ids], np.int32)
        held, ends = ids.tobytes(), (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
        return [held[start:end] for start, end in zip([0, *ends], ends)]

    def encode_whole(self, word: str) -> bytes:
        return np.array(self.whole.encode(word, add_special_tokens=False).ids, np.int32).tobytes()


@functools.cache
def shared_encoder(path: str) -> LibraryEncoder:
    """One encoder per Python worker, so that the pieces it remembers serve all tasks the worker runs."""
    return LibraryEncoder(path)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``doc_id, text`` and write the ids to token files under ``path``, by ascending ``doc_id``.

    Every document ends with ``END_ID``; a null or empty text has that id alone.
    Other columns are ignored. A shard holds ``shard_tokens`` ids, or one longer
    document. An empty table gives a folder without shards.
    """

    def shard_row(shard: int, docs: list[int], ids: list[np.ndarray]) -> dict:
        matrix = WaveletMatrix.build(np.concatenate(ids))
        return {
            "part": TaskContext.get().partitionId(), "shard": shard, "n_tokens": matrix.n,
            "width": len(matrix.planes), "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes],
            "doc_ids": docs, "doc_tokens": [len(x) for x in ids],
        }

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, docs, ids, held = shared_encoder(tokenizer), 0, [], [], 0
        for batch in batches:
            for rows, texts in pieces(batch, PIECE_BYTES):
                for doc, tokens in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts)):
                    if held and held + len(tokens) >= shard_tokens:
                        yield pa.RecordBatch.from_pylist([shard_row(shard, docs, ids)], schema=arrow)
                        shard, docs, ids, held = shard + 1, [], [], 0
                    docs.append(doc)
                    ids.append(np.append(tokens, np.int32(END_ID)))
                    held += len(tokens) + 1
        if docs:
            yield pa.RecordBatch.from_pylist([shard_row(shard, docs, ids)], schema=arrow)

    arrow = pa.schema([
        ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("width", pa.int32()),
        ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
        ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ])
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files: ``doc_id, start, n_tokens, ids_crc32, part, shard``.

    ``start`` is the position of the document's first id in the whole corpus.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"]).to_array().astype("<u4")
                ends = offsets_of(row["doc_tokens"])
                n = len(row["doc_ids"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(ends[:-1]),
                    "n_tokens": pa.array(row["doc_tokens"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64()),
                    "part": pa.array([row["part"]] * n, pa.int32()),
                    "shard": pa.array([row["shard"]] * n, pa.int32()),
                })

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    parts = parts.select("part", F.sum("tokens").over(earlier.orderBy("part")).alias("part_before"))
    starts = shards.select(
        "part", "shard", F.sum("n_tokens").over(earlier.partitionBy("part").orderBy("shard")).alias("shard_before")
    ).join(parts, "part")
    before = F.coalesce("part_before", F.lit(0)) + F.coalesce("shard_before", F.lit(0))
    documents = shards.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long, part int, shard int")
    placed = documents.join(starts.select("part", "shard", before.alias("before")), ["part", "shard"])
    return placed.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "part", "shard")


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report every document as read back from them."""
    path = new_run_dir(spark, "token_files")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path)
