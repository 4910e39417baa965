"""Mixes of sources: targets against a plain water-filling, and what documents give."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ratewise.llm import mixing, queries
from tests.conftest import folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes, share=1.5, epochs=2, turns=(3, 1, 2)):
    """Clamp the sources above their cap and share the rest anew until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: turns[i % len(turns)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        rest = total - sum(epochs * sizes[s] for s in full)
        weight = sum(w for s, w in weights.items() if s not in full)
        targets = {s: epochs * sizes[s] if s in full else rest * weights[s] / weight for s in names}
        above = {s for s in names if targets[s] > epochs * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_every_source_gets_its_target(spark, table):
    docs = spark.read.parquet(f"{folder(table)}/documents.parquet")
    rows = docs.select("doc_id", "source", "text").collect()
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + len(WORD.findall(r.text or ""))
    targets = plain_targets(sizes)
    plan = mixing.plan_mix(docs, mixing.repeating_weights(docs, (3, 1, 2)))
    marked = mixing.mark_mix(docs, plan, keep=("doc_id", "source", "text")).collect()
    assert len(marked) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for r in marked:
        assert r["size"] == len(WORD.findall(r.text or "")) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source]) and 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
    for s, target in targets.items():
        assert abs(taken[s] - target) <= 2
    again = queries.source_mix(spark, folder(table)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in marked)
    mixed = mixing.mix_texts(docs, plan)
    assert mixed.columns == docs.columns
    words = sum(len(WORD.findall(r.text)) for r in mixed.select("text").collect())
    assert words == sum(taken.values())


def test_odd_rows_and_clashing_names(spark):
    docs = spark.createDataFrame(
        [(1, "a b c", "x", 7), (1, "a b c", "x", 7), (None, "d", "x", 8), (3, None, "y", 9), (4, "", None, 1), (5, "e f", None, 2)],
        "doc_id long, text string, source string, size long")
    plan = mixing.plan_mix(docs, mixing.repeating_weights(docs, (1,)), share=1)
    marked = mixing.mark_mix(docs.withColumn("target", F.lit(0)), plan, keep=("doc_id",))
    assert {r.doc_id: r.taken for r in marked.collect()}[3] == 0
    assert mixing.mix_texts(docs, plan).columns == docs.columns
    unweighted = mixing.plan_mix(docs, spark.createDataFrame([("x", 1.0), ("y", 0.0)], "source string, weight double"), share=5)
    assert {r.source: r.target for r in unweighted.collect()} == {"x": 14.0, "y": 0.0, None: 0.0}
    none = docs.limit(0)
    assert mixing.mark_mix(none, mixing.plan_mix(none, mixing.repeating_weights(none, (3, 1)))).count() == 0
