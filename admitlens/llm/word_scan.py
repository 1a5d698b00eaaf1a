"""Words of many texts at once, straight from the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text that are scanned at once; a longer text is scanned by itself.
PART_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the output."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class ScannedWords:
    """Words of a few texts: ``hashes``, ``starts`` and ``ends`` in ``data``.

    Text ``i`` has the words from ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def scan_words(texts: pa.Array, lower: bool = False) -> ScannedWords:
    """Split texts at blanks and hash each word; a null text has none.

    ``lower`` takes A-Z as a-z.  A word's hash is a polynomial of its bytes, got
    from running sums over all texts, so no word is handled by itself.
    """
    data, offsets = text_bytes(texts, lower)
    visible = np.zeros(len(data) + 2, dtype=bool)
    visible[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(visible[1:-1] & (edge[:-1] | ~visible[:-2]))
    ends = np.flatnonzero(visible[1:-1] & (edge[1:] | ~visible[2:])) + 1
    powers = np.cumprod(np.full(len(data) + 1, BASE, dtype=np.uint64))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[:-1], out=sums[1:])
    inverse = np.cumprod(np.full(len(data) + 1, pow(BASE, -1, 1 << 64), dtype=np.uint64))
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    return ScannedWords(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last one ends."""
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return LOWER_CASE[data] if lower else data, offsets - offsets[0]


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def batch_parts(batch: pa.RecordBatch, text_col: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``PART_BYTES`` of text."""
    if not batch.num_rows:
        return
    part = np.cumsum(np.diff(_offsets(batch.column(text_col)))) // PART_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges[:-1], edges[1:]):
        yield batch.slice(start, end - start)
