"""Jobs over the tables of a training corpus, one function of (spark, folder) each.

``folder`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
Each job applies one operator to a whole table and returns a digest of its result per row.
Tokenizer files are taken from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import (archives, decontamination, licences, mixing, near_duplicates, phrases, pieces, quality,
                          runs, token_counts, token_files, toxicity, urls)

#: Hosts and beginnings of paths that are allowed or blocked.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}
TOKEN_LIMIT = 1024
#: Weights of the sources of a mix, in turn.
SOURCE_WEIGHTS = (3, 1, 2)
TOXIC_SCORE = 0.3
END_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items found."""
    found = decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                                          keep=("doc_id",))
    n_hit = F.expr("aggregate(hit_spans, 0L, (n, x) -> x - n)")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"),
                        F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
                        (F.size("hit_spans") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its record in the web archives that the job writes and reads back."""
    written = archives.write_archives(read_table(spark, folder, "pages"))
    return archives.read_archives(spark, written).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                         "refers_to")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: digests of its SentencePiece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    return pieces.digests(pieces.decode_ids(encoded.drop("text"), model, text="decoded"), "doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: whether its URL is allowed, by a rule or by what rules say about similar URLs."""
    return urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES, keep=("page_id",))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: licence notices, and how freely the text may be used."""
    return licences.scan_licences(read_table(spark, folder, "documents"), keep=("doc_id",))


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its place in the packed token files that the job writes and reads back."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, files, with_ids=False)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, tokens, and whether the tokens exceed a context of 1024."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: measurements, whether the base policy rejects it, and whether the full one keeps it."""
    ledger = quality.measure(read_table(spark, folder, "documents"), keep=("doc_id",))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality.passes(quality.POLICIES["base"])).alias("base_failed"),
                         quality.passes(quality.POLICIES["full"]).alias("kept"))


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, chosen by id, whose labels are never learnt."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_network(spark: SparkSession, folder: str) -> toxicity.Network:
    """The network trained on the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.train_on(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity, and whether that is too high."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text")
    scored = toxicity.score_texts(docs, toxicity_network(spark, folder))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of five-word shingles and the smallest id among its near copies."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's target in a mix of 150% of all words, and how many of its own are taken."""
    docs = read_table(spark, folder, "documents")
    plan = mixing.plan_mix(docs, mixing.repeating_weights(docs, SOURCE_WEIGHTS), share=1.5, max_epochs=2)
    return mixing.mark_mix(docs, plan, keep=("doc_id",))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the one with most repetitions, and digests of all runs and of the rest.

    Of runs with equally many repetitions the first counts, then the one with the shorter period.
    """
    top = F.expr("""aggregate(runs, get(runs, 0), (best, x) ->
        CASE WHEN x.length * best.period > best.length * x.period THEN x ELSE best END)""")
    listed = F.expr("array_join(transform(runs, x -> concat(x.start, ',', x.length, ',', x.period, '\n')), '')")
    return runs.find_runs(docs, keep=("doc_id",)).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: the 2,000 phrases of two or three words that hold together best."""
    found = phrases.find_collocations(read_table(spark, folder, "documents"), max_words=3, min_count=10, top=2000)
    return found.withColumnRenamed("language", "lang")
