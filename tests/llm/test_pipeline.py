"""The corpus pipeline stage by stage, and over whole tables."""

from __future__ import annotations

import re

import pytest
import sentencepiece

import corpus_pipeline
from ratewise.llm import queries
from tests.conftest import folder

STAGES = dict(corpus_pipeline.STAGES)


def test_near_copies_and_passages_leave_one_clean_document(spark):
    # Invented texts: copies with one word changed, a benchmark passage, rows without text, and a repeated row.
    words = [f"word{i}" for i in range(80)]
    passage = spark.read.parquet(folder("sf0.001") + "/benchmark.parquet").where("length(text) > 200").first().text
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-1], "other"])), (3, " ".join(words)), (4, None), (5, ""),
            (6, f"something before {passage}"), (7, "a short text"), (7, "a short text")]
    docs = spark.createDataFrame([(i, t, "en", None, i) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = STAGES["near duplicates"](spark, docs, folder("sf0.001"))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7]
    clean = STAGES["benchmark decontamination"](spark, docs, folder("sf0.001"))
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [1, 2, 3, 4, 5, 7, 7]
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), folder("sf0.001")).count() == 0, name


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_pipeline_keeps_whole_clean_texts(spark, table):
    docs = {}
    for row in queries.read_table(spark, folder(table), "documents").collect():
        docs.setdefault(row.doc_id, set()).add(row.text)
    library = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    found = corpus_pipeline.run(spark, folder(table)).collect()
    assert 0.3 * len(docs) < len(found) <= len(docs)
    assert all(r.exact for r in found)
    for row in found[:100]:
        assert row.ids in [library.encode(t or "") for t in docs[row.doc_id]] and row.n_tokens == len(row.ids)
        assert max(len(re.findall(r"\S+", t or "")) for t in docs[row.doc_id]) >= 50
