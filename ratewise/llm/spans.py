"""Tokenise texts by their distinct spans.

A tokenizer that never joins characters across certain boundaries gives a text the tokens of its
spans between them, one after the other.  Words repeat, so a task encodes each distinct span once
and copies the ids to every place where the span stands.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from ratewise.llm.texts import SPACES, TextSlice, give_back_memory, text_slices
from ratewise.llm.vocabulary import number_spans

# Spans that one worker process remembers, and the longest of them in bytes.
REMEMBERED_SPANS = 500_000
REMEMBERED_BYTES = 64

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = True
_MARKS = np.zeros(256, bool)
_MARKS[33:127] = True
_MARKS[48:58] = False
_MARKS[39] = False
_MARKS &= ~_LETTERS


def space_starts(part: TextSlice) -> np.ndarray:
    """Mask of bytes that begin a run of ASCII white space, or a row."""
    space = SPACES[part.data]
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    starts[part.bounds[:-1][part.bounds[:-1] < len(starts)]] = True
    return starts


def after_wide_space(data: np.ndarray) -> np.ndarray:
    """Mask of bytes that may follow white space beyond ASCII; some other characters count too."""
    wide = np.zeros(len(data), bool)
    wide[2:] = data[:-2] == 0xC2
    wide[3:] |= (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3)
    return wide


def mark_edges(data: np.ndarray) -> np.ndarray:
    """Mask of bytes between a Latin letter and a punctuation mark other than the apostrophe.

    Patterns that keep letters apart from other characters always split there.
    """
    after = np.zeros(len(data), bool)
    if len(data) < 2:
        return after
    letter, mark = _LETTERS[data], _MARKS[data]
    accented = np.zeros(len(data), bool)  # second byte of U+00C0 to U+00FF without the two signs
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    after[1:] = ((letter | accented)[:-1] & mark[1:]) | (mark[:-1] & (letter[1:] | (data[1:] == 0xC3)))
    if len(data) > 2:  # a mark before one of the two signs is no edge
        signs = np.flatnonzero((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))
        after[signs] = False
    return after


class SpanMemo:
    """Values of distinct spans: arrays of 32-bit integers made by ``encode`` and remembered."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], limit: int = REMEMBERED_SPANS):
        self.encode = encode
        self.limit = limit
        # When the newer half is full, it replaces the older one, from which spans in use come back.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def values(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All spans' values one after the other, and how many each span has."""
        if not len(begin):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        numbers, texts = number_spans(data, begin, end)
        used = np.zeros(len(texts), bool)
        used[numbers] = True
        inverse = (np.cumsum(used) - 1)[numbers]
        spans = texts.cast(pa.large_binary()).filter(pa.array(used)).to_pylist()
        known, older = self.known, self.older
        own = {s: older[s] for s in spans if s not in known and s in older}
        missing = [s for s in spans if s not in known and s not in own]
        if missing:
            own.update(zip(missing, (array("i", v).tobytes() for v in self.encode(missing)), strict=True))
        packed = [known[s] if s in known else own[s] for s in spans]
        if len(known) + len(own) > self.limit // 2:
            self.known, self.older = {}, known
        self.known.update((s, v) for s, v in own.items() if len(s) <= REMEMBERED_BYTES)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) >> 2
        flat, starts = np.frombuffer(b"".join(packed), np.int32), np.cumsum(sizes) - sizes
        counts = sizes[inverse]
        ends = np.cumsum(counts)
        return flat[np.arange(ends[-1]) + np.repeat(starts[inverse] - ends + counts, counts)], counts


def row_totals(values: np.ndarray, first_span: np.ndarray) -> np.ndarray:
    """Sums of the spans' values for each row; row r has the spans from first_span[r] on."""
    totals = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(totals[first_span])


def encoded_slices(column: pa.Array, memo: SpanMemo,
                   cut: Callable[[TextSlice], tuple[np.ndarray, np.ndarray]]
                   ) -> Iterator[tuple[TextSlice, np.ndarray, np.ndarray]]:
    """Yield each slice of a text column with all its ids and the number of ids of each row."""
    for part in text_slices(column):
        begin, end = cut(part)
        ids, counts = memo.values(part.data, begin, end)
        yield part, ids, row_totals(counts, np.searchsorted(begin, part.bounds))


def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on the batches of a task and give its memory back after the last; memos stay for the next task."""
    try:
        yield from batches
    finally:
        give_back_memory()
