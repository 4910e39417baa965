"""Words of whole Arrow text columns, found and hashed a few megabytes at a time.

Both word definitions used here split only at ASCII characters, so they can be read off
the UTF-8 bytes: every byte of a longer character belongs to a word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewise.llm.vocabulary import number_spans

# Texts are handled in slices of about this many bytes; a longer text forms a slice of its own.
SLICE_BYTES = 2 << 20

_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Words are runs of anything but white space.
SPACED = ~SPACES
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.arange(256) >= 128
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = True

# For bytes.translate: lower-cases A-Z and turns every character outside words into a space.
ALPHANUMERIC_BYTES = bytes(int(_FOLD[b]) if ALPHANUMERIC[b] else 32 for b in range(256))


@dataclass
class TextSlice:
    """Consecutive rows of a column: row r holds data[bounds[r]:bounds[r + 1]]."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a slice: byte spans, 64-bit hashes, and where each row's words begin."""

    begin: np.ndarray
    end: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def give_back_memory() -> None:
    """Return freed memory to the system when a task ends.

    Spark keeps Python workers for later stages, and an idle one would hold on to what the busiest task took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of whole rows; null texts count as empty."""
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(bounds, bounds[row] + slice_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield TextSlice(row, data[bounds[row]:bounds[last]], bounds[row:last + 1] - bounds[row])
        row = last


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit codes over all their bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * _MIX
    codes = (codes ^ (codes >> np.uint64(29))) * _STEP
    return codes ^ (codes >> np.uint64(32))


def span_codes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hash byte spans to 64 bits, by default ignoring the case of A-Z.

    Each distinct span is hashed once with BLAKE2, for which nobody knows texts with equal hashes.
    """
    numbers, spans = number_spans(_FOLD[data] if fold else data, begin, end)
    hashes = b"".join(blake2b(s, digest_size=8).digest() for s in spans.cast(pa.large_binary()).to_pylist())
    return np.frombuffer(hashes, np.uint64)[numbers]


def find_words(part: TextSlice, kind: np.ndarray) -> Words:
    """Locate and hash the words of a slice; hashes ignore the case of A-Z."""
    data, bounds = part.data, part.bounds
    inside = np.zeros(len(data) + 1, bool)
    np.take(kind, data, out=inside[:-1])
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    starts[edges] = inside[edges]
    ends = inside[:-1] & ~inside[1:]
    edges = edges[edges > 0]
    ends[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(begin, end, span_codes(data, begin, end), np.searchsorted(begin, bounds))


def extend_windows(codes: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """From codes of all (length - 1)-word windows, the unmixed codes of all length-word windows."""
    if length == 1:
        return words.copy()
    return codes[:len(words) - length + 1] * _STEP + words[length - 1:]
