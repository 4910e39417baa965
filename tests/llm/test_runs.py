"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Row

from ratewise.llm import queries, runs, texts


def plain_runs(words):
    """First place, place after the last, and smallest period of every run."""
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        same = [words[i] == words[i + period] for i in range(n - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_sequence(rng):
    """Few different words, with stretches that repeat themselves, also inside each other."""
    n = int(rng.integers(0, 250))
    if n > 60 and rng.random() < 0.3:
        unit = np.concatenate([np.zeros(rng.integers(1, 30), int), [1], np.zeros(rng.integers(0, 9), int)])
        return np.tile(unit, 12)[:n]
    words = rng.integers(0, rng.integers(1, 4), n)
    for _ in range(rng.integers(0, 4) if n > 30 else 0):
        period, start, end = int(rng.integers(1, n // 3)), int(rng.integers(0, n - 1)), n - int(rng.integers(0, 9))
        for i in range(start + period, end):
            words[i] = words[i - period]
    return words


def test_runs_of_made_up_sequences():
    rng = np.random.default_rng(1)
    for _ in range(400):
        own = [made_up_sequence(rng) for _ in range(rng.integers(1, 5))]
        bounds = np.concatenate([[0], np.cumsum([len(w) for w in own])])
        want = [(s + at, e + at, p) for w, at in zip(own, bounds, strict=False) for s, e, p in plain_runs(w.tolist())]
        got = runs.sequence_runs(np.concatenate(own).astype(np.int64), bounds)
        assert [tuple(r) for r in got.tolist()] == sorted(want, key=lambda r: (r[0], r[2]))


def test_texts_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 200)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "ö b\t" * 12), (4, "ö b\t" * 12), (5, "x " + "a b c " * 9 + "a b y"), (6, "a " * 23),
            (7, "A a " * 12 + "　 z")]
    docs = spark.createDataFrame(rows, "doc_id long, runs string")
    found = runs.find_runs(docs, "runs", keep=("doc_id", "runs")).toDF("doc_id", "text", "n_words", "runs", "collapsed").collect()
    assert [(r.doc_id, r.text) for r in found] == rows
    run = [Row(start=0, length=24, period=2)]
    assert [r.runs for r in found] == [[], [], [], run, run, [Row(start=1, length=29, period=3)], [], run]
    assert [r.collapsed for r in found] == ["", "", "", "ö b", "ö b", "x a b c y", " ".join("a" * 23), "A a 　 z"]
    assert runs.find_runs(docs.limit(0), "runs").count() == 0
    summary = queries.run_summary(docs.withColumnRenamed("runs", "text")).collect()
    assert [(r.n_runs, r.start, r.exponent_milli) for r in summary][2:6] == [(0, None, None), (1, 0, 12000), (1, 0, 12000), (1, 1, 9666)]
