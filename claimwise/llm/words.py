"""Whole-batch word hashing of UTF-8 text held in Arrow string arrays.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``, with
A-Z lower-cased. Every function works on whole arrays, so a task spends its
time in numpy rather than in a Python loop over documents, and takes texts in
pieces of about ``PIECE_BYTES`` so that its memory does not follow the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# One fixed random value per byte; upper- and lower-case letters share theirs.
_BYTE_VALUE = np.random.RandomState(20).randint(0, 2**63, 256, dtype=np.int64).astype(np.uint64)[_LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for integers, sorting is several times as fast as ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The array's UTF-8 bytes and the ``len + 1`` offsets of its texts; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``limit`` bytes of text each, one row at least."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and the ``len + 1`` offsets of each text's words."""
    raw, offsets = text_bytes(texts)
    inside = ~_SPACE[raw]
    if not inside.any():
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(raw)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first[inside])
    lengths = np.diff(np.append(starts, np.count_nonzero(inside)))
    power = np.full(int(lengths.max()), _STEP | np.uint64(1))
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    place = np.arange(int(lengths.sum())) - np.repeat(starts, lengths)
    hashes = np.add.reduceat(_BYTE_VALUE[raw[inside]] * power[place], starts)
    return mix(hashes), np.searchsorted(np.flatnonzero(first), offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of a text, and each text's offsets.

    A text with fewer words, but not none, has its whole word sequence as its
    one shingle.
    """
    counts = np.diff(offsets)
    each = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate(([0], np.cumsum(each)))
    start = np.arange(ends[-1]) - np.repeat(ends[:-1] - offsets[:-1], each)
    last = np.repeat(offsets[1:], each)
    out = np.zeros(len(start), np.uint64)
    for k in range(size):
        at = start + k
        have = at < last
        out = np.where(have, mix(out * _STEP + words[np.minimum(at, max(len(words) - 1, 0))]), out) if len(words) else out
    return out, ends
