"""Filters, archives and the similarity join against plain versions over small and odd tables."""

from __future__ import annotations

import base64
import hashlib
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa

from ratewise.llm import archives, licences, near_duplicates, quality, queries, toxicity, urls
from tests.conftest import folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measures_match_a_plain_count(spark):
    docs = spark.read.parquet(folder("odd") + "/documents.parquet")
    want = Counter()
    for row in docs.collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
             len(lines) - len(set(lines)), len(repeated), failed] += 1
    got = queries.quality_verdicts(spark, folder("odd")).drop("kept")
    assert Counter(map(tuple, got.collect())) == want


def test_quality_filter_and_ablation_agree(spark):
    docs = spark.read.parquet(folder("sf0.001") + "/documents.parquet").withColumnRenamed("lang", "n_words")
    kept = quality.filter_documents(docs)
    ledger = quality.measure(docs, keep=("doc_id",))
    assert kept.columns == docs.columns
    assert kept.count() == ledger.where(quality.passes(quality.POLICIES["full"])).count() < docs.count()
    alone = {r.rule: r.n_alone for r in quality.ablation(ledger).collect()}
    assert set(alone) == set(quality.RULES) and quality.filter_documents(docs.limit(0)).count() == 0


def components(rows):
    """Classes of (doc_id, text) rows by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    ids = {}
    for (doc_id, _), x in zip(rows, label):
        ids[x] = min(ids.get(x, doc_id), doc_id)
    return Counter((r[0], len(s), ids[x]) for r, s, x in zip(rows, sets, label))


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "a b"), (904, "A b"), (904, "a b"), (905, "a b c")]
    for size in (5, 8, 9, 13, 24, 60, 150):  # invented texts, each with copies that have more and more words changed
        base = [f"w{x}" for x in rng.integers(0, 10_000, size)]
        for copy in range(12):
            words = list(base)
            for at in rng.integers(0, size, copy // 2):
                words[at] = f"v{rng.integers(0, 10_000)}"
            rows.append((len(rows), " ".join(words[copy % 3:] if copy % 4 else words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert Counter(map(tuple, near_duplicates.near_duplicate_groups(docs).collect())) == components(rows)
    kept = near_duplicates.remove_near_duplicates(docs).collect()
    assert len([r for r in kept if WORD.search(r.text or "")]) == len({k[2] for k in components(rows) if k[1]})
    assert {r.doc_id for r in kept} >= {900, 901, 902}


def test_archives_are_a_round_trip(spark):
    # Invented pages.
    rows = [(1, "http://a/1", "x" * 100), (2, None, "x" * 100), (3, "u", None), (4, "u", ""), (5, "é \n", "é\r\n\r\n"), (5, "v", "same id"),
            (None, "n", "x" * 100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    got = archives.read_archives(spark, archives.write_archives(pages)).collect()
    assert len(got) == len(rows)
    for row in got:
        texts = [(h or "").encode() for p, _, h in rows if p == row.page_id]
        assert (row.payload_bytes, row.payload_digest) in [
            (len(t), base64.b32encode(hashlib.sha1(t).digest()).decode()) for t in texts]
        assert row.refers_to == {2: 1, 4: 3}.get(row.page_id)
        assert row.payload in texts if row.record_type == "response" else row.payload is None
    assert archives.read_archives(spark, archives.write_archives(pages.limit(0))).count() == 0


def test_url_rules(spark):
    rows = [(1, "HTTP://News.Example.com/en/1?x"), (2, "http://www.example.com/en/2"), (3, "http://a.net/es/1#t"), (4, None), (5, "x"),
            (6, "http://b.com"), (7, "http://a.net/es"), (8, "http://example.org/en/1")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, queries.URL_RULES, keep=("page_id",)).collect()}
    assert got[1] == ("news.example.com", "/en/1", "example.com/en/", "block")
    assert got[2][2:] == ("www.example.com/en/", "allow") and got[3][2:] == ("net/es/", "block")
    assert got[4][:3] == got[5][:3] == ("", "", None) and got[6] == ("b.com", "", None, "allow")
    assert got[8][3] == "allow"


def test_licences(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License. CC-BY-NC"), (2, None), (3, "# SPDX-License-Identifier: (MIT OR GPL-2.0) AND Zlib")],
                                 "n_words long, text string")
    got = {r[0]: tuple(r)[1:] for r in licences.scan_licences(docs, keep=("n_words",)).collect()}
    assert got[1] == (8, 2, 1, 5, "cc-by-nc,mit", "cc-by-nc,mit", 0.1)
    assert got[2] == (0, 0, None, None, "", "", 0.5)
    assert got[3][4:] == ("", "gpl-2,mit,zlib", 0.5)
    assert licences.to_postfix("MIT OR Apache-2.0 AND GPL-2.0 WITH x") == ["MIT", "Apache-2.0", "GPL-2.0", "x", "WITH".lower(), "and", "or"]


def test_toxicity_is_learnt_from_words(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.3, 80) % 500) for _ in range(700)]
    labels = np.arange(700) % 3 == 0
    for i in np.flatnonzero(labels):  # an invented insult, spread over the text
        words = texts[i].split()
        words[i % 9::9] = ["blorgface"] * len(words[i % 9::9])
        texts[i] = " ".join(words)
    network = toxicity.train(texts[:500], labels[:500])
    found = toxicity.scores(network, pa.array([*texts[500:], "", None]))
    assert ((found[:200] >= 0.3) == labels[500:]).mean() > 0.95
    assert 0 <= found.min() and found.max() <= 1 and found[200] < 0.3 and found[201] < 0.3
    assert 0 <= toxicity.scores(toxicity.train([], np.array([])), pa.array(["a"]))[0] <= 1


def test_toxicity_reads_all_of_a_text_without_spaces():
    rng = np.random.default_rng(4)
    letters = [chr(0x4E00 + i) for i in range(300)]
    texts = ["".join(rng.choice(letters, 150)) for _ in range(600)]
    labels = np.arange(600) % 3 == 0
    for i in np.flatnonzero(labels):  # an invented insult, far behind the beginning
        at = 40 + i % 90
        texts[i] = texts[i][:at] + "龘靐齉爩" * 4 + texts[i][at:]
    network = toxicity.train(texts[:450], labels[:450])
    found = toxicity.scores(network, pa.array(texts[450:]))
    assert ((found >= 0.3) == labels[450:]).mean() > 0.95


def test_url_rules_leave_other_sections_of_large_hosts_alone(spark):
    names = [f"{a}{b}" for a in "kmnprt" for b in "aeiou"]
    urls_of = [f"http://big.net/{s}/{page}" for s in ["es", "fr", *names] for page in ("x", "y", "z")]
    urls_of += [f"http://thin.net/{s}/x" for s in ["es", "fr", *names]]
    pages = spark.createDataFrame([(u,) for u in urls_of], "url string")
    got = urls.judge_urls(pages, queries.URL_RULES, keep=("url",)).collect()
    assert len(got) == len(urls_of)
    assert {r.url for r in got if r.verdict == "block"} == {u for u in urls_of if "/es/" in u or "/fr/" in u}


def test_url_rules_on_deep_paths_leave_neighbours_alone(spark):
    pages = spark.createDataFrame([(f"http://deep.org/a/b/c/d/{s}/{page}",) for s in ("bad", "good") for page in "uvwxyz"], "url string")
    got = urls.judge_urls(pages, {"deep.org/a/b/c/d/bad/": "block"}, keep=("url",)).collect()
    assert {(r.url.split("/")[7], r.verdict) for r in got} == {("bad", "block"), ("good", "allow")}


def test_licences_match_a_plain_search(spark):
    docs = spark.read.parquet(folder("odd") + "/documents.parquet").select("doc_id", "text")
    # Notices made up for the test, some of them inside longer ones or cut off.
    notices = [" -- ".join([*licences.NOTICE_PHRASES, *licences.BASE_PHRASES, "Under the MIT licenses"]).upper(),
               "Creative Commons Attribution-NonCommercial. Under the MIT License, under the MIT License"]
    docs = docs.union(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(notices)], docs.schema))
    want, phrases = set(), {**licences.NOTICE_PHRASES, **licences.BASE_PHRASES}
    for row in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        line = f" {' '.join(words)} "
        base = {p: [i for i in range(len(words)) if words[i:i + len(p.split())] == p.split()] for p in licences.BASE_PHRASES}
        places = sum(base.values(), [])
        named = {label for p, label in phrases.items() if f" {p} " in line}
        want.add((row.doc_id, len(words), len(places), min(places, default=None), max(places, default=None),
                  ",".join(sorted({licences.BASE_PHRASES[p] for p, at in base.items() if at})), ",".join(sorted(named))))
    got = {tuple(r)[:7] for r in licences.scan_licences(docs.where("text IS NULL OR NOT lower(text) LIKE '%spdx%'"), keep=("doc_id",)).collect()}
    assert got <= want and len(got) > 900


def test_many_notices_take_linear_time():
    automaton = licences._automaton(licences.BASE_PHRASES, licences.NOTICE_PHRASES)
    text = "under the mit license, " * 40_000
    started = time.process_time()
    assert licences.scan_text(text, automaton)[:4] == (160_000, 40_000, 0, 159_996)
    assert time.process_time() - started < 5


def test_mostly_blocked_hosts_lose_their_other_sections(spark):
    sections = {"mostly.org": range(9), "hardly.org": range(2)}
    rules = {f"{host}/s{i}x/": "block" for host, own in sections.items() for i in own}
    pages = [f"http://{host}/{s}/{page}" for host in sections for s in (*(f"s{i}x" for i in range(9)), "other") for page in "uvw"]
    got = urls.judge_urls(spark.createDataFrame([(u,) for u in pages], "url string"), rules, keep=("url",)).collect()
    # Segments with a digit would vary within a host, but those that rules name stay; the others are one section.
    assert {r.verdict for r in got if r.host == "mostly.org" and r.rule is None} == {"block"}
    assert {r.verdict for r in got if r.host == "hardly.org" and r.rule is None} == {"allow"}
    assert all(abs(r.share - (9 + 0.2) / (10 + 2)) < 1e-9 for r in got if r.host == "mostly.org" and r.rule is None)


def test_labelled_urls_decide_where_no_rule_does(spark):
    # Invented URLs and labels.
    known = [(f"http://talk.org/{s}/{page}", s == "spam") for s in ("spam", "news") for page in "abcdefgh"]
    labelled = spark.createDataFrame([*known, (None, True), ("http://talk.org/news/i", None)], "url string, blocked boolean")
    pages = spark.createDataFrame([("http://talk.org/spam/new",), ("http://talk.org/news/new",), ("http://talk.org/other/new",)], "url string")
    got = urls.judge_urls(pages, queries.URL_RULES, keep=("url",), labelled=labelled).collect()
    assert sorted((r.url.split("/")[3], r.verdict) for r in got) == [("news", "allow"), ("other", "allow"), ("spam", "block")]
    assert {r.verdict for r in urls.judge_urls(pages, queries.URL_RULES).collect()} == {"allow"}


def test_copies_do_not_crowd_out_other_training_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: list(zip(texts, labels)))
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('text ', id % 20) AS text")
    chosen = toxicity.train_on(docs, spark.range(400).selectExpr("id AS doc_id", "id % 2 AS toxic"), texts=10)
    assert len(set(chosen)) == len(chosen) == 10 and all(int(t.split()[1]) % 2 == label for t, label in chosen)


def test_quality_tells_windows_of_long_texts_apart(spark):
    # The hashes of the last two "a b x..." windows differ only in their highest 18 bits.
    text = " ".join([*(f"w{i}" for i in range(1 << 17)), "a b x6906143 a b x22182422"])
    row = quality.measure(spark.createDataFrame([(text,)], "text string")).first()
    assert (row.n_words, row.n_repeat_words) == ((1 << 17) + 6, 0)
