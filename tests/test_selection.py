"""Exact quantiles, rankings, dense cores and snapshot comparison against plain versions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators.core import dense_core
from ratewise.operators.quantiles import exact_quantiles, strata
from ratewise.operators.ranking import first_unseen, number_rows

SHARES = [0, 0.25, 0.5, 0.75, 0.9, 1]


@pytest.mark.parametrize("values", [[], [2.5], [1.0, 2.0], [3.0] * 50 + [1.0], list(range(7)), [None, 1.0, None, 4.0]])
def test_quantiles_of_few_values(spark, values):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    known = [v for v in values if v is not None]
    want = np.quantile(known, SHARES).tolist() if known else []
    assert exact_quantiles(df, "x", SHARES) == pytest.approx(want)


def test_quantiles_and_strata_of_a_label_that_never_repeats(spark):
    df = spark.range(60_000).select((F.rand(5) * 1e6 * F.rand(6)).alias("x"), F.col("id"))
    values = np.sort([r.x for r in df.select("x").collect()])
    got = exact_quantiles(df, "x", SHARES)
    assert got == pytest.approx(np.quantile(values, SHARES).tolist(), rel=1e-12)
    rows = strata(df, "x", 0.1).collect()
    assert [r.n for r in rows] == [15_000] * 4 and [r.quota for r in rows] == [1500] * 4
    assert [r.lower for r in rows] == got[:1] + np.quantile(values, [0.25, 0.5, 0.75]).tolist()
    assert exact_quantiles(df, "id", [0.5]) == [29_999.5]


def test_strata_of_equal_labels(spark):
    rows = strata(spark.range(25).select(F.lit(3.5).alias("x")), "x", 0.1).collect()
    assert [tuple(r) for r in rows] == [(1, 3.5, 3.5, 25, 3)]


def test_first_unseen_items(spark):
    rng = np.random.default_rng(0)
    items = spark.range(40).withColumnRenamed("id", "movie_id")
    ranking = number_rows(items.repartition(5), [F.desc("movie_id")])
    assert {r.movie_id: r.place for r in ranking.collect()} == {m: 40 - m for m in range(40)}
    # Some users saw exactly the top of the ranking, others any items, some of them twice.
    seen = {u: set(range(40 - u, 40)) if u % 3 == 0 else {int(m) for m in rng.choice(45, rng.integers(0, 40))} for u in range(41)}
    pairs = [(u, m) for u, own in seen.items() for m in own for _ in range(1 + m % 2)]
    users = spark.range(41).withColumnRenamed("id", "user_id")
    got = first_unseen(ranking, spark.createDataFrame(pairs, "user_id long, movie_id long"), users, 5)
    want = {(u, i, m) for u, own in seen.items() for i, m in enumerate([m for m in range(39, -1, -1) if m not in own][:5], 1)}
    assert {(r.user_id, r["rank"], r.movie_id) for r in got.collect()} == want
    assert "CartesianProduct" not in got._jdf.queryExecution().toString()


def plain_core(rows, k):
    while True:
        users, movies = Counter(r[0] for r in rows), Counter(r[1] for r in rows)
        kept = [r for r in rows if users[r[0]] >= k and movies[r[1]] >= k]
        if len(kept) == len(rows):
            return rows
        rows = kept


def test_dense_core(spark):
    schema = "user_id long, movie_id long, rating double, rated_at long"
    # A chain in which each removal makes the next one necessary, beside a block that stays.
    chain = [(u, m, 3.0, 0) for u in range(20) for m in (100 + u, 101 + u)] + [(0, 100, 3.0, 0)]
    block = [(u, m, None if u == 50 else 1.0, None) for u in (50, 51) for m in (7, 8)]
    rng = np.random.default_rng(2)
    random = [(int(u), int(m), 2.0, 5) for u, m in zip(rng.zipf(1.3, 3000) % 200, rng.zipf(1.3, 3000) % 100, strict=True)]
    for rows, k in ((chain + block, 2), (random, 12), (random, 10_000), ([], 1)):
        got = dense_core(spark.createDataFrame(rows, schema), k)
        assert Counter(map(tuple, got.collect())) == Counter(plain_core(rows, k))
        assert dense_core(got, k).count() == got.count()
