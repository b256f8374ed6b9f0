"""Array helpers that the text operators use inside their tasks.

Text columns reach Python tasks as Arrow batches. ``split_words`` turns a batch
into one integer per word plus the list of distinct words, so that costly work
(hashing, tokenising, scoring) is done once per distinct word of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
SMALL_BYTES = 1 << 20  # for work that holds several numbers per letter


def pieces(batch: pa.RecordBatch, size: int = PIECE_BYTES, column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of ``batch`` with about ``size`` bytes of text each, and their texts (null: empty).

    A slice holds at least one row, so a longer text is processed alone and whole.
    """
    texts = batch.column(batch.schema.get_field_index(column)).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop
    # Workers outlive their tasks, so what Arrow keeps for later goes back to the machine.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Words of every text, split at ASCII white space.

    Returns ``(ends, codes, words)``: text ``i`` has the words
    ``words[c] for c in codes[ends[i]:ends[i + 1]]``.
    """
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    if not full.all():
        ends = np.concatenate([[0], np.cumsum(full)])[ends]
        flat = flat.filter(pa.array(full))
    coded = flat.dictionary_encode()
    return ends, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()


def gather(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The slices ``values[offsets[p]:offsets[p + 1]]`` of all ``picks``, one after the other."""
    starts = offsets[picks]
    lengths = offsets[picks + 1] - starts
    ends = np.cumsum(lengths)
    if not len(ends):
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)]


def offsets_of(lengths: list[int] | np.ndarray) -> np.ndarray:
    """Start of every slice of the given lengths, and the end of the last."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths, np.int64))]).astype(np.int64)
