"""Bootstrap totals: the sums that many draws with replacement would give, all in one pass over the rows.

A draw of as many rows as there are takes each row about once, following a Poisson distribution.  So every row
gets its own count in every draw, from a hash of the row's id and the draw's number.  No row is copied, and
the counts depend on nothing but the seed and the ids.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 2048
# Chances that a Poisson count with mean 1 is at most 0, 1, 2, ...; larger counts than 12 are never seen.
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(13)])
_LIMITS = (_AT_MOST * 2.0**32).astype(np.uint32)


def _counts(keys: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """How often each row, by its hash, is in each draw."""
    x = keys[:, None] + draws[None, :] * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x = (x >> np.uint64(32)).astype(np.uint32)
    counts = np.zeros(x.shape, np.float32)
    for limit in _LIMITS[:-1]:
        more = x > limit
        if not more.any():
            break
        counts += more
    return counts


def bootstrap_sums(rows: DataFrame, row_id: str, values: Sequence[str], draws: int = 1000, seed: int = 1) -> DataFrame:
    """``draw, n`` and the sum of each value over the rows of that draw, repeats included.

    Values must not be null.  Rows with equal ids are drawn together, so ids should be unique.
    """
    keyed = rows.select(F.xxhash64(F.lit(seed), F.col(row_id)).alias("key"), *[F.col(v).cast("double") for v in values])
    names = ["draw", "n", *values]

    def add_up(batches):
        numbers = np.arange(1, draws + 1, dtype=np.uint64)
        totals = np.zeros((draws, len(values) + 1))
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            columns = np.stack([np.ones(len(keys)), *(batch[v].to_numpy() for v in values)], 1)
            for at in range(0, len(keys), ROWS_AT_ONCE):
                some = slice(at, at + ROWS_AT_ONCE)
                totals += _counts(keys[some], numbers).T.astype(np.float64) @ columns[some]
        yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int64)), *map(pa.array, totals.T)], names)

    summed = keyed.mapInArrow(add_up, "draw long, n double, " + ", ".join(f"`{v}` double" for v in values))
    return summed.groupBy("draw").agg(*[F.sum(c).alias(c) for c in names[1:]])
