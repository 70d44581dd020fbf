"""Numpy views of Arrow text columns: bytes, words and 64-bit fingerprints.

A fingerprint of ``length`` symbols is a polynomial in an odd base modulo
2**64, computed from prefix sums, so any window costs one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Powers are products of two short tables, so that workers keep no long ones.
STEP = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = [mix(np.arange(1 + k * 256, 257 + k * 256, dtype=np.uint64)) | np.uint64(1) for k in range(2)]


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to STEP - 1 of a base, and every STEP-th one up to n."""
    tables = []
    for factor, size in ((base, STEP), (pow(base, STEP, 1 << 64), n // STEP + 1)):
        table = np.full(size, factor, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


class Fingerprints:
    """Fingerprints of windows of a symbol sequence, by one of two bases."""

    def __init__(self, values: np.ndarray, which: int = 0):
        near, far = powers(BASES[which], len(values))
        self.near, self.far = powers(pow(BASES[which], -1, 1 << 64), len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * (far[:, None] * near).ravel()[: len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.near[start % STEP] * self.far[start // STEP])


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and n + 1 text offsets; null is empty."""
    a = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(a, pa.ChunkedArray):
        a = pa.concat_arrays(a.chunks) if a.num_chunks else pa.array([], pa.string())
    a = a.fill_null("")
    _, offsets, data = a.buffers()
    wide = pa.types.is_large_string(a.type) or pa.types.is_large_binary(a.type)
    off = np.frombuffer(offsets, np.int64 if wide else np.int32)[a.offset : a.offset + len(a) + 1].astype(np.int64) if len(a) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[off[0] : off[-1]] if data is not None and off[-1] > off[0] else np.zeros(0, np.uint8)
    return raw, off - off[0]


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


#: ASCII letters in lower case; bytes that end a word of letters and digits; ASCII punctuation.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
NOT_PUNCTUATION = np.array([not (32 < b < 127) or chr(b).isalnum() for b in range(256)])


def row_slices(rows: pa.RecordBatch, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts take about ``limit`` bytes, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(sizes)]):
        yield rows.slice(a, b - a)


def word_spans(raw: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of runs of bytes not in ``between``, and n + 1 run offsets per text.

    The default gives the words ``[^\\x20\\x09-\\x0D]+``.
    """
    inside = ~between[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(raw))]
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_codes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """A 64-bit code of each word, line or other span of bytes.

    Every byte is scrambled together with its place in the span, so spans of any
    length that differ anywhere get different codes, up to chance. Polynomial
    fingerprints can't promise that from 1,024 bytes on.
    """
    codes = np.zeros(len(starts), np.uint64)
    sizes = ends - starts
    for some in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(np.cumsum(sizes) >> 18)) + 1):
        size = sizes[some]
        first = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(first, size)
        values = raw[place + np.repeat(starts[some], size)].astype(np.uint64) | (place << 8).astype(np.uint64)
        sums = np.cumsum(mix(values + np.uint64(BASES[which])))
        codes[some] = np.diff(np.append(np.uint64(0), sums[first + size - 1]))
    return mix(codes)
