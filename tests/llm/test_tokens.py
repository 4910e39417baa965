"""Token operators against the libraries they agree with, and number packing as a round trip."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ratewise.llm import near_duplicates, packed, pieces, queries, token_counts, token_files

# Invented rows: null, empty, odd spaces, special strings and characters outside the vocabularies.
TEXTS = [None, "", " ", "  a  b ", "one two,three. Don't", "x\n\n y\t", "<|endoftext|> a<|endoftext|>", "é ́ è ×÷ ①ﬁ ▁ ▁▁a",
         "  b　  c\x85d", "<s> </s> <0x0A>", "the " * 3000, "y" * 2000, "日本 語1234", "one two,three. Don't"]


@pytest.fixture
def docs(spark):
    rows = [(i if i != 3 else None, t, "n") for i, t in enumerate(TEXTS)] + [(1, "repeated id", "n")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("values", [[], [0] * 5000, list(range(3000)), [2**64 - 1, 2**60, 2**60 - 1, 0, 7] * 300])
def test_packing_is_a_round_trip(values):
    values = np.array(values, np.uint64)
    data = packed.pack(values)
    assert (packed.unpack(data) == values).all()
    assert (packed.unpack(data, 1, 2) == values[packed.BLOCK:2 * packed.BLOCK]).all()


def test_pieces_match_the_library(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    encoded = pieces.encode_texts(docs, path("piece_bpe_32k.model"))
    decoded = pieces.decode_ids(encoded, path("piece_bpe_32k.model"), text="decoded")
    assert decoded.columns == [*docs.columns, "ids", "decoded"]
    for row in decoded.collect():
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids) == (row.text or "").replace(pieces.SPACE, " ")


def test_counts_match_the_library(docs):
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as file:
        library = token_counts.load_tokenizer(file.read())
    for row in token_counts.count_tokens(docs, path("byte_bpe_50k.json")).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False))


def test_token_files_hold_all_documents_in_order(spark, docs):
    with open(path("word_bpe_49k.json"), encoding="utf-8") as file:
        library = token_counts.load_tokenizer(file.read())
    files = token_files.write_token_files(docs, path("word_bpe_49k.json"), end_id=1)
    rows = sorted(token_files.read_token_files(spark, files).collect(), key=lambda r: r.start)
    want = Counter((r.doc_id, *library.encode(r.text or "", add_special_tokens=False).ids, 1) for r in docs.collect())
    assert Counter((r.doc_id, *r.ids) for r in rows) == want
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    before = 0
    for row in rows:
        assert (row.start, row.n_tokens) == (before, len(row.ids))
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        before += row.n_tokens
    empty = token_files.write_token_files(docs.limit(0), path("word_bpe_49k.json"), end_id=1)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_piece_digests(spark):
    from tests.conftest import folder
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    want = Counter()
    for row in spark.read.parquet(folder("odd") + "/documents.parquet").collect():
        ids = library.encode(row.text or "")
        want[row.doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
             hashlib.sha256(library.decode(ids).encode()).hexdigest()] += 1
    assert Counter(map(tuple, queries.piece_round_trip(spark, folder("odd")).collect())) == want


def test_words_with_equal_simple_hashes_stay_apart(spark):
    """Thue-Morse words: sums of letters times powers of a number are equal for both, whatever the number."""
    turns = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = ("".join(letters[t] for t in turns) for letters in ("ab", "ba"))
    docs = spark.createDataFrame([(1, f"{one} {other}"), (2, f"x y z u {one}"), (3, f"x y z u {other}")], "doc_id long, text string")
    pieces_file, words_file, bytes_file = (path(n) for n in (
        "piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"))
    library = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in pieces.encode_texts(docs, pieces_file).collect():
        assert r.ids == library.encode(r.text)
    plain = Tokenizer.from_file(bytes_file)
    for r in token_counts.count_tokens(docs, bytes_file).collect():
        assert r.n_tokens == len(plain.encode(r.text, add_special_tokens=False).ids)
    plain = Tokenizer.from_file(words_file)
    for r in token_files.read_token_files(spark, token_files.write_token_files(docs, words_file, 1)).collect():
        assert r.ids == [*plain.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert [r.component_id for r in sorted(groups)] == [1, 2, 3]
