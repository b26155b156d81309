"""Vectorised scanning of text columns inside Spark tasks.

The functions here work on the UTF-8 bytes of many texts at once with numpy, so a
task spends no Python time per word. A *word* is a run of characters other than
space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Bytes outside words when punctuation and digits part words too.
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[65:91] = NOT_LETTERS[97:123] = NOT_LETTERS[128:] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random 64-bit value for each byte value.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def pieces(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each; a
    longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the offset where each text begins, with the total
    at the end. A null text counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    return _LOWER[raw]


class RollingHash:
    """Hashes of any substrings of a byte array, each in constant time."""

    def __init__(self, raw: np.ndarray):
        values = _BYTE_VALUES[raw] * powers(_BASE, len(raw))
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(values, out=self._sums[1:])
        self._inverse = powers(_INVERSE, len(raw) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(found + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of several texts, in order: byte ranges, owning text and hash."""

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    first: np.ndarray  # index of each text's first word, with the total at the end
    hashes: np.ndarray
    rolling: RollingHash


def find_words(raw: np.ndarray, offsets: np.ndarray, between: np.ndarray = _WHITE) -> Words:
    """Words of all texts; ``between`` says for each byte value whether it parts words."""
    solid = ~between[raw]
    before = np.zeros(len(raw) + 1, bool)
    before[1:] = solid
    inner = offsets[1:-1]
    after = np.zeros(len(raw) + 1, bool)
    after[:-1] = solid
    before[inner] = False  # a text never continues a word of the one before it
    starts = np.flatnonzero(solid & ~before[:-1])
    after[inner] = False
    ends = np.flatnonzero(solid & ~after[1:]) + 1
    first = np.searchsorted(starts, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    rolling = RollingHash(raw)
    return Words(starts, ends, owner, first, rolling(starts, ends), rolling)


def after_wide_space(raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space beyond ASCII."""
    a, b, c = raw[ends - 1], raw[np.maximum(ends - 2, 0)], raw[np.maximum(ends - 3, 0)]
    general = (c == 0xE2) & (b == 0x80) & ((a <= 0x8A) | np.isin(a, (0xA8, 0xA9, 0xAF)))
    return (
        (b == 0xC2) & ((a == 0x85) | (a == 0xA0))
        | general
        | (c == 0xE2) & (b == 0x81) & (a == 0x9F)
        | (c == 0xE1) & (b == 0x9A) & (a == 0x80)
        | (c == 0xE3) & (b == 0x80) & (a == 0x80)
    )


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, the text that owns each, and the index
    of its first word. A text with fewer words has its whole sequence as the one
    run; a text without words has none."""
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), runs)
    begin = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + words.first[:-1][owner]
    stop = words.first[1:][owner]
    total = np.zeros(len(owner), np.uint64)
    for i in range(size):
        at = begin + i
        inside = at < stop
        value = words.hashes[np.where(inside, at, 0)] if len(words.hashes) else total
        total = total * np.uint64(_BASE) + np.where(inside, value, np.uint64(i + 1))
    return mix(total), owner, begin


def each_piece(column: str, work: Callable[[pa.RecordBatch], pa.RecordBatch | None]):
    """A ``mapInArrow`` function that applies ``work`` to pieces of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, column):
                out = work(piece)
                if out is not None and out.num_rows:
                    yield out

    return run
