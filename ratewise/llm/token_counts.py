"""Count the tokens of texts without building their ids.

Which vocabulary strings come out as one token when encoded alone is found once, before the scan.
A word that is such a string counts as one token; only the other words are merged.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewise.llm.spans import (SpanMemo, after_wide_space, encoded_slices, mark_edges, row_totals, space_starts,
                                tidied)

BATCH = 20_000


def load_tokenizer(definition: str):
    """A byte-pair tokenizer from its JSON text, for use in one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer) -> frozenset[bytes]:
    """Texts of the vocabulary that are encoded as exactly one token when they stand alone."""
    size = tokenizer.get_vocab_size()
    texts = [t for t in tokenizer.decode_batch([[i] for i in range(size)], skip_special_tokens=False) if t]
    return frozenset(text.encode() for text, found in
                     zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True)
                     if len(found) == 1)


def special_strings(tokenizer) -> list[bytes]:
    """Strings that the tokenizer turns into special tokens wherever they stand."""
    return [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]


def cut_before_spaces(part, special: list[bytes]):
    """Spans of white space with the word after it, cut further between letters and marks.

    A span has the same tokens alone as in its text, for tokenizers that split texts into runs of
    letters, of digits and of other characters, each with at most one space before it.
    """
    starts, data = space_starts(part), part.data
    edges = np.zeros(len(data), bool)
    rows = part.bounds[:-1][part.bounds[:-1] < len(data)]
    starts &= ~after_wide_space(data)
    raw = data.tobytes()
    if not any(s in raw for s in special):
        edges = mark_edges(data)
    starts |= edges
    starts[rows] = True
    begin = np.flatnonzero(starts)
    return begin, np.append(begin[1:], len(data))


@lru_cache(maxsize=1)
def _counter(definition: str, whole: frozenset[bytes]) -> tuple[SpanMemo, list[bytes]]:
    tokenizer = load_tokenizer(definition)

    def count(spans: list[bytes]) -> list[list[int]]:
        counts = [[1] if s in whole else None for s in spans]
        rest = [i for i, c in enumerate(counts) if c is None]
        for first in range(0, len(rest), BATCH):
            some = rest[first:first + BATCH]
            texts = [spans[i].decode("utf-8", "replace") for i in some]
            for i, found in zip(some, tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                counts[i] = [len(found)]
        return counts

    return SpanMemo(count), special_strings(tokenizer)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """Add the number of tokens that a byte-level tokenizer gives each text, without added tokens.

    Special strings inside a text count as the library handles them.  Null and empty texts have
    none.  Each row is counted by itself; ``n_tokens`` must be a new column name.
    """
    if n_tokens in docs.columns:
        raise ValueError(f"column {n_tokens} exists already")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    whole = whole_tokens(load_tokenizer(definition))
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole))
    names = [f"c{i}" for i in range(len(docs.columns))]
    renamed, at = docs.toDF(*names), docs.columns.index(text)

    def count(batches):
        memo, special = _counter(*shared.value)
        for batch in tidied(batches):
            sizes = [np.zeros(0, np.int64)]
            for part, counts, spans in encoded_slices(batch.column(at), memo, lambda p: cut_before_spaces(p, special)):
                sizes.append(row_totals(counts, np.concatenate([[0], np.cumsum(spans)])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(sizes))], [*names, "n"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in renamed.schema)
    return renamed.mapInArrow(count, f"{schema}, n long").toDF(*docs.columns, n_tokens)
