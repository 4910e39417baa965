"""Input columns named like those that an operator adds, and empty tables."""

from __future__ import annotations

import pytest

from ratewise.llm import decontamination, licences, mixing, quality, queries, runs, urls
from ratewise.llm.columns import kept_names

CLASHING = ("n_words", "text", "host", "runs", "size")


def found_by(name, docs, keep):
    items = docs.sparkSession.createDataFrame([(1, "nothing of that")], "item_id long, text string")
    return {"passages": lambda: decontamination.find_passages(docs, items, keep=keep),
            "licences": lambda: licences.scan_licences(docs, keep=keep),
            "quality": lambda: quality.measure(docs, keep=keep),
            "runs": lambda: runs.find_runs(docs, keep=keep),
            "urls": lambda: urls.judge_urls(docs, queries.URL_RULES, "text", keep),
            "mix": lambda: mixing.mark_mix(docs, mixing.plan_mix(docs, mixing.repeating_weights(docs, (1,), "host"), source="host",
                                                                 doc_id="n_words"), source="host", doc_id="n_words", keep=keep)}[name]()


@pytest.mark.parametrize("name", ["passages", "licences", "quality", "runs", "urls", "mix"])
def test_clashing_names_and_empty_tables(spark, name):
    row = (7, "http://a.com/x some words", "h", "r", 3)
    docs = spark.createDataFrame([row, (None,) * 5], "n_words long, text string, host string, runs string, size long")
    found = found_by(name, docs, CLASHING)
    assert len(set(found.columns)) == len(found.columns)
    assert row in [tuple(r)[:5] for r in found.collect()]
    assert found.selectExpr(*[f"`{c}`" for c in found.columns]).count() == 2
    assert found_by(name, docs.limit(0), CLASHING).count() == 0


def test_kept_names():
    assert kept_names(("a", "b", "b_input"), ("b",)) == ["a", "b_input", "b_input_input"]
