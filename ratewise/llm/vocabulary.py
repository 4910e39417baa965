"""Exact numbers for the words of a text, equal only for equal bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def number_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Number the spans data[begin:end], which follow each other; returns a number for each, and the numbered texts.

    The texts between two spans are numbered as well, so some numbers may not occur.
    """
    if not len(begin):
        return np.zeros(0, np.int64), pa.array([], pa.large_string())
    edges = np.empty(2 * len(begin), np.int64)
    edges[::2], edges[1::2] = begin, end
    pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data))
    found = pieces.dictionary_encode()
    return found.indices.to_numpy()[::2].astype(np.int64), found.dictionary
