"""Find benchmark passages in training documents and remove them.

The n-word windows of the benchmark items form a hash set that every task gets by broadcast.
A task hashes all windows of its documents, looks them up, compares the words behind each hit,
and marks the words covered.  Documents never leave their partition.

Benchmarks are small next to a corpus, but their size is checked all the same: the windows are
read in blocks of at most ``block_windows``, and a larger benchmark takes one pass per block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.columns import kept_names
from ratewise.llm.texts import (ALPHANUMERIC, ALPHANUMERIC_BYTES, extend_windows, find_words, give_back_memory, mix,
                                text_slices)

WINDOW_WORDS = 10
BLOCK_WINDOWS = 1_000_000

# Bits of a window's hash that address the table checked before the exact search.
_TABLE_BITS = 22

MATCH_COLUMNS = "n_words long, hit_spans array<long>, hit_items array<string>"


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text: runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(ALPHANUMERIC_BYTES).split()


def _window_blocks(benchmark: DataFrame, item: str, text: str, length: int,
                   block_windows: int) -> Iterator[dict[bytes, list[str]]]:
    """Distinct windows with the items that hold them, in blocks of bounded size."""
    block: dict[bytes, set[str]] = defaultdict(set)
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    for row in rows.toLocalIterator():
        words = normalised_words(row["text"])
        for at in range(max(len(words) - length, 0) + 1 if words else 0):
            block[b" ".join(words[at:at + length])].add(row["item"])
            if len(block) >= block_windows:
                yield {k: sorted(x for x in v if x is not None) for k, v in block.items()}
                block = defaultdict(set)
    yield {k: sorted(x for x in v if x is not None) for k, v in block.items()}


class WindowSet:
    """Hash lookup of windows of one to ``length`` words."""

    def __init__(self, windows: dict[bytes, list[str]]):
        self.windows = windows
        joined = pa.array([w.decode("utf-8", "surrogatepass") for w in windows], pa.large_string())
        by_length = defaultdict(list)
        for part in text_slices(joined):
            words = find_words(part, ALPHANUMERIC)
            codes, sizes, first = words.codes, words.counts(), words.bounds[:-1]
            for length in range(1, int(sizes.max()) + 1):
                codes = extend_windows(codes, words.codes, length)
                by_length[length].append(mix(codes[first[sizes == length]]))
        self.codes = {k: np.unique(np.concatenate(v)) for k, v in by_length.items() if any(map(len, v))}
        self.table = {k: np.zeros(1 << _TABLE_BITS, bool) for k in self.codes}
        for k, codes in self.codes.items():
            self.table[k][codes >> np.uint64(64 - _TABLE_BITS)] = True

    def find(self, part, words) -> Iterator[tuple[int, int, int, list[str]]]:
        """Yield (row, first word, word after the last, items) of each verified occurrence."""
        codes = words.codes
        row_end = words.bounds[1:]
        for length in range(1, max(self.codes, default=0) + 1):
            if len(words.codes) < length:
                return
            codes = extend_windows(codes, words.codes, length)
            if length not in self.codes:
                continue
            mixed = mix(codes)
            at = np.flatnonzero(self.table[length][mixed >> np.uint64(64 - _TABLE_BITS)])
            known = self.codes[length]
            near = np.minimum(np.searchsorted(known, mixed[at]), len(known) - 1)
            at = at[known[near] == mixed[at]]
            rows = np.searchsorted(row_end, at, side="right")
            for i, row in zip(at.tolist(), rows.tolist(), strict=True):
                if i + length > row_end[row]:
                    continue
                span = part.data[words.begin[i]:words.end[i + length - 1]].tobytes()
                items = self.windows.get(b" ".join(span.translate(ALPHANUMERIC_BYTES).split()))
                if items is not None:
                    yield row, i, i + length, items


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Union of half-open word spans as a flat list first, last, first, last, ..."""
    flat: list[int] = []
    for first, last in sorted(spans):
        if flat and first <= flat[-1]:
            flat[-1] = max(flat[-1], last)
        else:
            flat += [first, last]
    return flat


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: tuple[str, ...] = (),
                  item: str = "item_id", item_text: str = "text", window_words: int = WINDOW_WORDS,
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Mark the words of each document that lie in a benchmark passage.

    Returns one row per input row with the ``keep`` columns, the text, ``n_words``, ``hit_spans``
    (word positions first, last, first, last, ...; the last ones are exclusive) and ``hit_items``
    (sorted ids, as strings).  An item shorter than a window is one window; an item without words
    matches nothing.  Null and empty texts have no words.  Items without an id mark words, but are
    not listed.  Repeated rows are judged alike, each by itself.  Kept
    columns named like one of these get ``_input`` appended.
    """
    names = [f"k{i}" for i in range(len(keep))]
    found = docs.select(*[F.col(k).alias(n) for k, n in zip(keep, names, strict=True)], F.col(text).alias("text"))
    own = found.schema
    first_pass = True
    for windows in _window_blocks(benchmark, item, item_text, window_words, block_windows):
        shared = docs.sparkSession.sparkContext.broadcast(windows)

        def scan(batches, shared=shared):
            lookup = WindowSet(shared.value)
            for batch in batches:
                before = None if "hit_spans" not in batch.schema.names else batch
                counts = np.zeros(batch.num_rows, np.int64)
                spans, items = defaultdict(list), defaultdict(set)
                if before is not None:
                    for row, (flat, known) in enumerate(zip(before["hit_spans"].to_pylist(),
                                                            before["hit_items"].to_pylist(), strict=True)):
                        if flat:
                            spans[row] = list(zip(flat[::2], flat[1::2], strict=True))
                            items[row] = set(known)
                for part in text_slices(batch["text"]):
                    words = find_words(part, ALPHANUMERIC)
                    counts[part.first_row:part.first_row + part.rows] = words.counts()
                    for row, first, last, named in lookup.find(part, words):
                        start = int(words.bounds[row])
                        spans[part.first_row + row].append((first - start, last - start))
                        items[part.first_row + row].update(named)
                columns = [batch[name] for name in own.names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(counts),
                     pa.array([_merged(spans[r]) if r in spans else [] for r in range(batch.num_rows)],
                              pa.list_(pa.int64())),
                     pa.array([sorted(items[r]) if r in items else [] for r in range(batch.num_rows)],
                              pa.list_(pa.string()))],
                    [*own.names, "n_words", "hit_spans", "hit_items"])
            give_back_memory()

        if not first_pass:
            found = found.checkpoint()  # one block's windows in memory at a time
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own)
        found = found.mapInArrow(scan, f"{schema}, {MATCH_COLUMNS}")
        first_pass = False
    added = ("text", "n_words", "hit_spans", "hit_items")
    return found.toDF(*kept_names(keep, added), *added)


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", whole_documents: bool = True,
                    **options) -> DataFrame:
    """Remove contaminated documents, or only their benchmark passages.

    Returns the columns of ``docs``.  With ``whole_documents`` false, each passage is cut from its
    first to its last word and the rest of the text stays as it was.  Documents without a passage,
    null texts included, are returned unchanged.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    renamed = docs.toDF(*names)
    column = names[docs.columns.index(text)]
    found = find_passages(renamed, benchmark, column, tuple(names), **options)
    if whole_documents:
        return found.where(F.size("hit_spans") == 0).select(*names).toDF(*docs.columns)

    def cut(batches):
        for batch in batches:
            texts = batch[column].to_pylist()
            for row, spans in enumerate(batch["hit_spans"].to_pylist()):
                if spans:
                    texts[row] = _without(texts[row], spans)
            at = batch.schema.get_field_index(column)
            yield batch.select(names).set_column(at, column, pa.array(texts, pa.string()))

    return found.mapInArrow(cut, renamed.schema).toDF(*docs.columns)


def _without(text: str, spans: list[int]) -> str:
    """The text without the words of the given spans."""
    part = next(text_slices(pa.array([text], pa.large_string())))
    words = find_words(part, ALPHANUMERIC)
    kept, at, data = [], 0, part.data.tobytes()
    for first, last in zip(spans[::2], spans[1::2], strict=True):
        kept.append(data[at:words.begin[first]])
        at = words.end[last - 1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")
