"""Benchmark passages against a plain search over words."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from ratewise.llm import decontamination, queries
from tests.conftest import folder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    own, hit, named = words(text), set(), set()
    for item, wanted in items:
        wanted = words(wanted)
        size = min(10, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                named.add(str(item))
    return len(own), len(hit), len(named), hashlib.sha256(",".join(sorted(named)).encode()).hexdigest(), bool(hit)


def test_query_matches_plain_search(spark):
    for name in ("sf0.001", "odd"):
        tables = {t: spark.read.parquet(f"{folder(name)}/{t}.parquet").collect() for t in ("documents", "benchmark")}
        items = [(r.item_id, r.text) for r in tables["benchmark"]]
        want = sorted((r.doc_id, *plain(r.text, items)) for r in tables["documents"][:250])
        ids = {w[0] for w in want}
        got = sorted(tuple(r) for r in queries.benchmark_contamination(spark, folder(name)).collect()
                     if r.doc_id in ids)
        assert sorted(set(got)) == sorted(set(want))


ITEMS = [(1, "one two three four five six seven eight nine ten eleven"), (2, "Short ITEM"), (3, None), (4, "..."),
         (None, "lonely words"), (10, "short item")]
DOCS = [(1, "a ONE, two three four five six seven eight nine ten b", "x"), (2, None, None), (3, "", "x"),
        (4, "shortitem short items", "x"), (None, "the short item", "x"), (4, "lonely words twice lonely words", "y"),
        (5, "x " * 5000 + "one two three four five six seven eight nine ten eleven", "x"), (6, "two short", "x"),
        (7, "item one", "x")]


def small(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, n_words string").repartition(1)
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


def test_blocks_give_the_same_result(spark):
    docs, items = small(spark)
    whole = decontamination.find_passages(docs, items, keep=("doc_id",)).collect()
    blocks = decontamination.find_passages(docs, items, keep=("doc_id",), block_windows=1).collect()
    assert sorted(whole, key=str) == sorted(blocks, key=str)
    by_text = {r.text: r for r in whole}
    assert by_text["the short item"].hit_items == ["10", "2"]
    assert by_text[DOCS[5][1]].hit_spans == [0, 2, 3, 5] and by_text[DOCS[5][1]].hit_items == []
    assert by_text[DOCS[6][1]].hit_spans == [5000, 5011]
    assert by_text["two short"].hit_spans == by_text["item one"].hit_spans == []


def test_removal_keeps_columns_and_clean_rows(spark):
    docs, items = small(spark)
    kept = decontamination.remove_passages(docs, items)
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {None, "", "shortitem short items", "two short", "item one"}
    cut = decontamination.remove_passages(docs, items, whole_documents=False)
    assert cut.count() == len(DOCS)
    assert {r.text for r in cut.collect()} >= {"a  b", "the ", " twice ", "x " * 5000}


def test_empty_tables(spark):
    docs, items = small(spark)
    assert decontamination.remove_passages(docs.limit(0), items).count() == 0
    assert decontamination.remove_passages(docs, items.limit(0)).count() == len(DOCS)
    assert decontamination.find_passages(docs, items.limit(0)).where(F.size("hit_spans") > 0).count() == 0
