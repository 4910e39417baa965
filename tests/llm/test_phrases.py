"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from ratewise.llm import phrases
from tests.conftest import folder


def plain_collocations(rows, top=2000, min_count=10):
    """Per language: rank, phrase, a, l, r, n, score."""
    counts, out = {}, []
    for text, lang in rows:
        f = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            f.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n = sum(v for k, v in f.items() if len(k) == 1)
        longer = Counter()
        for p, a in f.items():
            if len(p) == 3 and a >= min_count:
                longer[p[:2]], longer[p[1:]] = max(longer[p[:2]], a), max(longer[p[1:]], a)
        scored = []
        for p, a in f.items():
            if len(p) > 1 and a >= min_count and not 100 * longer[p] >= 50 * a:
                cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s)
                for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def found(docs, **options):
    return sorted(map(tuple, phrases.find_collocations(docs, **options).collect()))


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_collocations_match_a_plain_count(spark, table):
    docs = spark.read.parquet(f"{folder(table)}/documents.parquet")
    want = plain_collocations([(r.text, r.lang) for r in docs.select("text", "lang").collect()])
    assert found(docs) == want
    assert len(want) > 20


def test_heavy_prefixes_and_long_texts_change_nothing(spark, monkeypatch):
    rng = np.random.default_rng(3)  # invented words, some far more common than others
    vocabulary = ["a", "b", "of", "the", "é", "ÀB", "x" * 70, "\x01", "a\x01"]
    rows = [("".join(w + s for w, s in zip(rng.choice(vocabulary, 3000, p=[.3, .3] + [.4 / 7] * 7),
                                           rng.choice([" ", "\t ", ", ", "\n", " ."], 3000, p=[.8, .05, .05, .05, .05]))),
             lang) for lang in ("en", None, "und", "en")]
    rows += [(None, "en"), ("", "xx"), (" . ", "yy")]
    docs = spark.createDataFrame(rows, "body string, lang string")
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 700)
    assert found(docs, text="body", group_bytes=500) == plain_collocations(rows)
    assert found(docs, text="body", group_bytes=500, top=5) == plain_collocations(rows, top=5)


def test_no_documents_give_no_collocations(spark):
    docs = spark.createDataFrame([], "text string, lang string, phrase string, n long")
    assert found(docs) == []
