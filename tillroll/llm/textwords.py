"""Words of many texts at once, on Arrow's buffers.

A word is a longest run of bytes other than space and the ASCII controls
``\\x09``-``\\x0D``.  All of these are single bytes in UTF-8, so words, their
64-bit fingerprints and counts per text come from whole-array NumPy steps over
the bytes of a batch, with no Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes (a longer text alone).
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


#: The C library's call that returns freed memory to the system, where it has one.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def free_unused() -> None:
    """Return memory that earlier rows took; a worker lives on after its task and would keep it."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_CODE_LOWER = _BYTE_CODE.copy()
_BYTE_CODE_LOWER[65:91] = _BYTE_CODE[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64; kept for later slices."""
    if len(_powers[base]) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base][:n]


@dataclass
class Texts:
    """The bytes of some texts: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def total(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


@dataclass
class Words:
    """Words in order: the text that holds each, its fingerprint and its byte range."""

    text: np.ndarray
    code: np.ndarray
    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Slices of a string column as (first row, texts); a null counts as empty."""
    column = column.fill_null("")
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, width, column.offset + len(column) + 1)[column.offset :].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + most, side="right")) - 1)
        yield low, Texts(whole[ends[low] : ends[high]], ends[low : high + 1] - ends[low])
        low = high
    free_unused()


def running_code(texts: Texts, lower: bool = False) -> np.ndarray:
    """Prefix sums from which ``range_code`` reads the fingerprint of any byte range."""
    codes = (_BYTE_CODE_LOWER if lower else _BYTE_CODE)[texts.data]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=sums[1:])
    return sums


def range_code(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte ranges: equal for equal bytes wherever they lie."""
    return mix((sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start])


def words_of(texts: Texts, lower: bool = False, sums: np.ndarray | None = None) -> Words:
    """All words of the texts; ``lower`` reads A-Z as a-z."""
    inside = _IS_WORD[texts.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(inside))]
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    bounds = np.searchsorted(start, texts.offsets)
    counts = np.diff(bounds)
    sums = running_code(texts, lower) if sums is None else sums
    return Words(np.repeat(np.arange(len(texts)), counts), range_code(sums, start, end), start, end, counts)


def shingle_codes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words within one text, and each run's first word."""
    n = len(words.code) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    code = words.code[:n].copy()
    for i in range(1, size):
        code ^= code >> np.uint64(29)
        code *= np.uint64(0xBF58476D1CE4E5B9)
        code += words.code[i : n + i]
    return mix(code[at]), at


def first_of_runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts in a sorted array."""
    if not len(ordered):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def binary_values(column: pa.ChunkedArray | pa.Array, dtype) -> np.ndarray:
    """The values packed in all rows of a binary column, one after the other."""
    parts = []
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if len(chunk):
            width = np.int64 if pa.types.is_large_binary(chunk.type) else np.int32
            ends = np.frombuffer(chunk.buffers()[1], width, chunk.offset + len(chunk) + 1)
            parts.append(np.frombuffer(chunk.buffers()[2] or b"", np.uint8)[ends[chunk.offset] : ends[-1]])
    return np.concatenate(parts).view(dtype) if parts else np.zeros(0, dtype)


def binary_sizes(column: pa.Array) -> np.ndarray:
    """Bytes in each row of a binary column, 0 for a null."""
    return pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def runs_of(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs (first, last + 1) whose sizes add up to ``most`` or which are a single row."""
    ends = np.cumsum(sizes)
    low = 0
    while low < len(sizes):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] - sizes[low] + most, side="right")))
        yield low, high
        low = high


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds ``values[bounds[i]:bounds[i + 1]]``."""
    values = np.ascontiguousarray(values)
    offsets = (np.asarray(bounds, np.int64) * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    )
