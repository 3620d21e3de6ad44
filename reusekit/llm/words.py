"""Words of Arrow text columns as numpy arrays, without a Python object per word.

A word is a maximal run of bytes other than space and 0x09-0x0D. Every word gets a
64-bit hash of its bytes; equal words have equal hashes, and two different words
share one with a chance of about 2**-64. Texts are taken in blocks of a bounded
number of bytes, so memory does not grow with the batch that Spark sends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
# Rows of a batch that are made anew and handed on at once.
PART_ROWS = 500
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def hash_bytes(word: bytes) -> int:
    """The hash that `Block.hashes` gives a word with these bytes."""
    h = sum((b + 1) * pow(int(_BASE), i, 1 << 64) for i, b in enumerate(word)) % (1 << 64)
    return int(mix(np.array([h], np.uint64))[0])


_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least `n` of each, kept per process."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        base, inverse = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        base[0] = inverse[0] = 1
        _powers, _inverse_powers = np.multiply.accumulate(base), np.multiply.accumulate(inverse)
    return _powers, _inverse_powers


@dataclass
class Block:
    """Some whole texts: their bytes, and where each text and word begins."""

    first: int  # row of the first text within the batch
    data: np.ndarray  # bytes of the texts, one after the other
    text_starts: np.ndarray  # per text, and one more for the end
    starts: np.ndarray  # per word
    ends: np.ndarray  # per word, exclusive
    word_offsets: np.ndarray  # first word of each text, and one more for the end

    @property
    def texts(self) -> int:
        return len(self.text_starts) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), self.n_words)

    def hashes(self) -> np.ndarray:
        """64-bit hash per word."""
        power, inverse = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * power[: len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])


def in_parts(batch: pa.RecordBatch, keep: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """A batch in parts of few rows, so that a task does not hold all its texts twice.

    With `keep`, only the rows for which it is true.
    """
    for start in range(0, batch.num_rows, PART_ROWS):
        part = batch.slice(start, PART_ROWS)
        yield part if keep is None else part.filter(pa.array(keep[start : start + PART_ROWS]))


def blocks(
    texts: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES, separators: np.ndarray = IS_SPACE
) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; null counts as the empty text.

    A text longer than `block_bytes` gets a block of its own. With `lower`, A-Z
    become a-z first; other letters stay. `separators` says of each byte value whether
    it parts words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = data[offsets[first] : offsets[last]]
        part = LOWER[part] if lower else part
        yield _block(first, part, offsets[first : last + 1] - offsets[first], separators)
        first = last


def _block(first: int, data: np.ndarray, text_starts: np.ndarray, separators: np.ndarray) -> Block:
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins here, or the data ends
    edge[text_starts] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1] if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:] if len(data) else inside
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Block(first, data, text_starts, starts, ends, np.searchsorted(starts, text_starts))
