"""Exact quantiles of labels with any number of distinct values.

``percentile`` keeps every distinct value in memory, which a rating scale allows but a time or a score does
not.  Here the wanted order statistics are narrowed down: an approximate quantile just below and one just
above bound each of them, exact counts tell on which side it lies, and the next turn looks only at the
rows between the bounds.  Every turn leaves about a thousandth of the rows, and only counts and bounds
reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.split import QUANTILES, stratum_of

ACCURACY = 10_000


@dataclass
class _Search:
    """Rows strictly between two bounds that hold the row ``rank`` rows after the lower bound."""

    rank: int
    size: int
    low: Any = None
    high: Any = None

    def inside(self, x: Column) -> Column:
        return (F.lit(True) if self.low is None else x > F.lit(self.low)) & (
            F.lit(True) if self.high is None else x < F.lit(self.high))


def order_statistics(df: DataFrame, label: str, ranks: Sequence[int], size: int) -> dict[int, Any]:
    """The values with the given ranks, from 0, among the ``size`` non-null values of a column."""
    x = F.col(label)
    found: dict[int, Any] = {}
    open_ = {rank: _Search(rank, size) for rank in ranks}
    while open_:
        shared = defaultdict(list)  # searches between the same bounds use one sketch
        for rank, s in open_.items():
            shared[s.low, s.high].append(rank)
        sketches = []
        for i, group in enumerate(shared.values()):
            s = open_[group[0]]
            shares = [min(max((open_[r].rank + 0.5) / s.size + step / ACCURACY, 0.0), 1.0) for r in group for step in (-2, 2)]
            sketches.append(F.percentile_approx(F.when(s.inside(x), x), shares, ACCURACY).alias(f"q{i}"))
        row = df.agg(*sketches).first()
        bounds = {r: row[i][2 * j:2 * j + 2] for i, group in enumerate(shared.values()) for j, r in enumerate(group)}
        counts = []
        for r, (a, b) in bounds.items():
            inside = open_[r].inside(x)
            for name, part in (("below", x < F.lit(a)), ("at", x == F.lit(a)), ("between", (x > F.lit(a)) & (x < F.lit(b))),
                               ("end", (x == F.lit(b)) & (x > F.lit(a)))):
                counts.append(F.count_if(inside & part).alias(f"{name}_{r}"))
        n = df.agg(*counts).first()
        for r, (a, b) in bounds.items():
            s = open_[r]
            rank, below, at, between, end = s.rank, *(n[f"{c}_{r}"] for c in ("below", "at", "between", "end"))
            if rank < below:
                open_[r] = _Search(rank, below, s.low, a)
            elif rank < below + at:
                found[r] = a
            elif rank < below + at + between:
                open_[r] = _Search(rank - below - at, between, a, b)
            elif rank < below + at + between + end:
                found[r] = b
            else:
                skipped = below + at + between + end
                open_[r] = _Search(rank - skipped, s.size - skipped, b, s.high)
        open_ = {r: s for r, s in open_.items() if r not in found}
    return found


def exact_quantiles(df: DataFrame, label: str, shares: Sequence[float]) -> list[float]:
    """Quantiles of the non-null values with linear interpolation; an empty list if there are none."""
    size = df.agg(F.count(label)).first()[0]
    if not size:
        return []
    places = [Fraction(str(s)) * (size - 1) for s in shares]
    values = order_statistics(df, label, sorted({r for p in places for r in (math.floor(p), math.ceil(p))}), size)
    out = []
    for p in places:
        low, high = values[math.floor(p)], values[math.ceil(p)]
        weight = float(p - math.floor(p))
        out.append(float(low) if low == high else (1 - weight) * low + weight * high)
    return out


def strata(df: DataFrame, label: str, p: float) -> DataFrame:
    """``stratum, lower, upper, n, quota`` of a stratified draw of the fraction ``p``.

    Strata lie between the distinct quartile cuts and are closed on the right, the lowest on both sides.
    Only those that hold rows are listed, numbered from the lowest up.  Null labels are left out.
    """
    rows = df.where(F.col(label).isNotNull())
    cuts = sorted(set(exact_quantiles(rows, label, QUANTILES)))
    schema = "stratum int, lower double, upper double, n bigint, quota bigint"
    if not cuts:
        return df.sparkSession.createDataFrame([], schema)
    numbered = rows.select(stratum_of(F.col(label), cuts).alias("stratum"))
    counts = dict(numbered.groupBy("stratum").count().collect())
    table = [(i, cuts[s], cuts[min(s + 1, len(cuts) - 1)], n, math.ceil(Decimal(str(p)) * n))
             for i, (s, n) in enumerate(sorted(counts.items()), 1)]
    return df.sparkSession.createDataFrame(table, schema)
