"""Periodic runs: stretches of words that repeat themselves, as machine-made texts do.

A run is a stretch of at least 24 words and three periods whose words one period apart are equal, and
that no neighbouring word extends.  All runs of a text are found by internal pattern matching:

1. Prefix doubling sorts the suffixes of each text.  It also numbers all blocks of 2, 4, 8, ... words, so
   equal blocks have equal numbers, and stand together in the suffix array.
2. A run with a period from B to 2B - 1 words holds a block of B words that starts at a multiple of B and
   stands again one period later.  A wavelet tree over the suffix array finds the places of a block in
   that window by range successor queries.
3. Places of a block in so short a window form an arithmetic progression.  One or two places are
   candidate periods themselves; a longer progression means that the block has a short period of its
   own, and then the ends of the two stretches with that period give the candidates.
4. Block numbers tell how far a candidate reaches to both sides, and so whether it is a run.

Texts without an equal pair of 8-word blocks have no run and skip all steps but the first numbering.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.columns import kept_names
from ratewise.llm.texts import SPACED, TextSlice, give_back_memory, text_slices
from ratewise.llm.vocabulary import number_spans

MIN_WORDS = 24
MIN_PERIODS = 3
FIRST_LEVEL = 3  # blocks of 8 words: the largest that every run of 24 words holds with its next place


class SuffixArray:
    """Sorted suffixes of several sequences, kept apart, and numbers of their dyadic blocks.

    ``levels[k][i]`` is the place in the array of the first suffix that begins with the 2**k words from i.
    """

    def __init__(self, words: np.ndarray, row_ends: np.ndarray, rows: np.ndarray):
        n = len(words)
        self.ends = row_ends[rows]
        key = rows * (int(words.max(initial=0)) + 1) + words
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int32)
        rank[order] = self._firsts(key[order])
        self.levels = [rank]
        sizes = np.bincount(rank, minlength=n)
        open_ = np.flatnonzero(sizes[rank] > 1)
        step = 1
        while len(open_):
            after = np.zeros(len(open_), np.int64)  # 0: the sequence ends before the second half
            inside = open_ + step < self.ends[open_]
            after[inside] = rank[open_[inside] + step].astype(np.int64) + 1
            key = rank[open_].astype(np.int64) * (n + 1) + after
            order = np.argsort(key)
            key, old = key[order], rank[open_[order]]
            rank = rank.copy()
            rank[open_[order]] = old + self._firsts(key) - self._firsts(old)
            self.levels.append(rank)
            sizes = np.bincount(rank, minlength=n)
            open_ = open_[sizes[rank[open_]] > 1]
            step *= 2
        self.suffixes = np.empty(n, np.int32)
        self.suffixes[rank] = np.arange(n, dtype=np.int32)

    @staticmethod
    def _firsts(ordered: np.ndarray) -> np.ndarray:
        """For each place of an ordered array, the first place with the same value."""
        new = np.ones(len(ordered), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        return np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))

    def reach_right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from a and from b on; a and b differ."""
        n, total = len(self.suffixes), np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            left, right = a + total, b + total
            inside = np.flatnonzero((left < n) & (right < n))
            same = self.levels[level][left[inside]] == self.levels[level][right[inside]]
            total[inside[same]] += 1 << level
        return total

    def reach_left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words just before a and just before b."""
        total = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            left, right = a - total - (1 << level), b - total - (1 << level)
            inside = np.flatnonzero((left >= 0) & (right >= 0))
            same = self.levels[level][left[inside]] == self.levels[level][right[inside]]
            total[inside[same]] += 1 << level
        return total


class WaveletTree:
    """Counts and order statistics of the values in ranges of an array."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros = []  # per bit: how many values before each place have it unset
        for bit in range(self.bits - 1, -1, -1):
            unset = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(unset, dtype=np.int32)]).astype(np.int32))
            values = np.concatenate([values[unset], values[~unset]])

    def below(self, lo: np.ndarray, hi: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in places lo to hi - 1 are smaller than the limit."""
        lo, hi, count = lo.copy(), hi.copy(), np.zeros(len(lo), np.int64)
        for zeros, bit in zip(self.zeros, range(self.bits - 1, -1, -1), strict=True):
            low, high = zeros[lo], zeros[hi]
            one = (limit >> bit) & 1 == 1
            count += np.where(one, high - low, 0)
            lo = np.where(one, zeros[-1] + lo - low, low)
            hi = np.where(one, zeros[-1] + hi - high, high)
        return np.where(limit >> self.bits > 0, count + hi - lo, count) if self.bits < 63 else count

    def nth(self, lo: np.ndarray, hi: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value with k smaller ones in places lo to hi - 1."""
        lo, hi, k, value = lo.copy(), hi.copy(), k.copy(), np.zeros(len(lo), np.int64)
        for zeros, bit in zip(self.zeros, range(self.bits - 1, -1, -1), strict=True):
            low, high = zeros[lo], zeros[hi]
            one = k >= high - low
            value += np.where(one, 1 << bit, 0)
            k = np.where(one, k - (high - low), k)
            lo = np.where(one, zeros[-1] + lo - low, low)
            hi = np.where(one, zeros[-1] + hi - high, high)
        return value


def _candidates(array: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that every run covers at least once, and others that are none."""
    n = len(array.suffixes)
    tree = WaveletTree(array.suffixes)
    places, periods = [], []

    def add(place: np.ndarray, period: np.ndarray, low: int, high: int) -> None:
        fits = (period >= low) & (period <= high)
        places.append(place[fits])
        periods.append(period[fits])

    for level in range(FIRST_LEVEL, len(array.levels)):
        size, rank = 1 << level, array.levels[level]
        at = np.arange(0, n, size)
        at = at[at + size <= array.ends[at]]
        lo = rank[at].astype(np.int64)
        hi = lo + np.bincount(rank, minlength=n)[lo]
        again = hi - lo > 1
        at, lo, hi = at[again], lo[again], hi[again]
        if level == FIRST_LEVEL:  # a period of at most 8 words is the distance to the next place
            rest = tree.below(lo, hi, at + 1)
            has = rest < hi - lo
            add(at[has], tree.nth(lo[has], hi[has], rest[has]) - at[has], 1, size)
        before, until = tree.below(lo, hi, at + size), tree.below(lo, hi, at + 2 * size)
        found = until - before
        has = found > 0
        at, lo, hi, before, until, found = (x[has] for x in (at, lo, hi, before, until, found))
        first, last = tree.nth(lo, hi, before), tree.nth(lo, hi, until - 1)
        few = found <= 2
        add(at[few], first[few] - at[few], size, 2 * size - 1)
        add(at[few], last[few] - at[few], size, 2 * size - 1)
        at, lo, hi, before, first = (x[~few] for x in (at, lo, hi, before, first))
        step = tree.nth(lo, hi, before + 1) - first
        right = first + array.reach_right(first, first + step) - at - array.reach_right(at, at + step)
        left = first - array.reach_left(first, first + step) - at + array.reach_left(at, at + step)
        add(at, right, size, 2 * size - 1)
        add(at, left, size, 2 * size - 1)
    return (np.concatenate(places), np.concatenate(periods)) if places else (np.zeros(0, np.int64),) * 2


def sequence_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of several sequences of numbers; sequence r is words[bounds[r]:bounds[r + 1]].

    Returns rows of first place, place after the last, and period, by place.
    """
    none = np.zeros((0, 3), np.int64)
    if len(words) < MIN_WORDS:
        return none
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    blocks, size = words, 1
    while size < 1 << FIRST_LEVEL:  # equal numbers for equal blocks, in no order
        blocks = pd.factorize(blocks[:-size] * (int(blocks.max()) + 1) + blocks[size:])[0]
        size *= 2
    starts = np.flatnonzero(np.arange(len(blocks)) + size <= bounds[1:][rows[:len(blocks)]])
    if not len(starts):
        return none
    equal = pd.factorize(rows[starts] * (int(blocks.max()) + 1) + blocks[starts])[0]
    busy = np.unique(rows[starts[np.bincount(equal)[equal] > 1]])
    if not len(busy):
        return none
    chosen = np.zeros(len(bounds) - 1, bool)
    chosen[busy] = True
    places = np.flatnonzero(chosen[rows])
    sizes = np.diff(bounds)[busy]
    array = SuffixArray(words[places], np.cumsum(sizes), np.repeat(np.arange(len(busy)), sizes))
    at, period = _candidates(array)
    end = at + period + array.reach_right(at, at + period)
    begin = at - array.reach_left(at, at + period)
    runs = np.stack([begin, end, period], 1)[end - begin >= np.maximum(MIN_WORDS, MIN_PERIODS * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)  # multiples of a period cover the same stretch
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    runs[:, 1] = places[runs[:, 1] - 1] + 1
    runs[:, 0] = places[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _word_spans(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last."""
    inside = SPACED[part.data]
    starts, ends = inside.copy(), inside.copy()
    edges = part.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    starts[1:] &= ~inside[:-1]
    starts[edges] = inside[edges]
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def _join_words(part: TextSlice, begin: np.ndarray, end: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by single spaces."""
    row = np.searchsorted(bounds, np.arange(len(begin)), side="right") - 1
    begin, end, row = begin[kept], end[kept], row[kept]
    gaps = np.ones(len(begin), np.int64)  # a space after each word but a row's last
    gaps[:-1] = row[1:] == row[:-1]
    gaps[-1:] = 0
    sizes = end - begin + gaps
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    source = np.ones(total, np.int64)
    if total:
        source[0] = begin[0]
        source[ends[:-1]] = begin[1:] - begin[:-1] - sizes[:-1] + 1
        np.cumsum(source, out=source)
    joined = part.data[np.minimum(source, len(part.data) - 1)] if total else np.zeros(0, np.uint8)
    joined[ends[gaps == 1] - 1] = 32
    offsets = np.concatenate([[0], ends])[np.searchsorted(row, np.arange(part.rows + 1))]
    return pa.LargeStringArray.from_buffers(part.rows, pa.py_buffer(offsets), pa.py_buffer(joined))


def find_runs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns, ``n_words``, ``runs`` and the ``collapsed`` text of each document.

    Words are separated by ASCII white space and compared exactly.  A run has ``start`` (a word's number
    from 0), ``length`` and ``period``; runs are ordered by start, then period.  The collapsed text keeps
    only the first period of each run and joins its words by single spaces.  Null and empty texts have no
    words, no runs and an empty collapsed text.  Rows are judged by themselves, so repeated rows agree.
    Kept columns named like one of these get ``_input`` appended.  A
    text is handled whole; one that repeats itself everywhere takes about 300 bytes for each of its words.
    """
    names = [f"c{i}" for i in range(len(keep))]
    rows = docs.select(*keep, F.col(text)).toDF(*names, "text")
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def scan(batches):
        for batch in batches:
            for part in text_slices(batch.column(len(names))):
                begin, end = _word_spans(part)
                bounds = np.searchsorted(begin, part.bounds)
                words, _ = number_spans(part.data, begin, end)
                runs = sequence_runs(words, bounds)
                row = np.searchsorted(bounds, runs[:, 0], side="right") - 1
                dropped = np.zeros(len(begin) + 1, np.int64)
                np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
                np.add.at(dropped, runs[:, 1], -1)
                kept = np.cumsum(dropped)[:-1] == 0
                fields = [pa.array(x) for x in (runs[:, 0] - bounds[row], runs[:, 1] - runs[:, 0], runs[:, 2])]
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(part.rows + 1)).astype(np.int32)),
                                                 pa.StructArray.from_arrays(fields, fields=list(run)))
                own = [batch.column(i).slice(part.first_row, part.rows) for i in range(len(names))]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(np.diff(bounds)), lists,
                     _join_words(part, begin, end, bounds, kept).cast(pa.string())],
                    [*names, "n_words", "runs", "collapsed"])
        give_back_memory()

    own = "".join(f"{n} {rows.schema[n].dataType.simpleString()}, " for n in names)
    added = ("n_words", "runs", "collapsed")
    schema = f"{own}n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(scan, schema).toDF(*kept_names(keep, added), *added)
