"""Prepare a training corpus: from raw documents to token ids.

Each stage takes what the one before kept.  ``run`` writes every stage's rows to the cluster's shared
folder and reads them back, so a lost executor costs one stage's tasks and never an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import decontamination, near_duplicates, pieces, quality, queries, toxicity
from ratewise.session import new_folder, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the limit, by a network trained on the labelled ones."""
    network = queries.toxicity_network(spark, sf_dir)
    names = [f"c{i}" for i in range(len(docs.columns))]
    scored = toxicity.score_texts(docs.toDF(*names), network, names[docs.columns.index("text")])
    return scored.where(F.col("score") < queries.TOXIC_SCORE).select(*names).toDF(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail no rule of the full quality policy."""
    return quality.filter_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.remove_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.remove_passages(docs, queries.read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they give back exactly its text."""
    model = queries.tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_texts(docs.select("doc_id", "source", "text"), model)
    decoded = pieces.decode_ids(encoded, model, text="decoded")
    return decoded.select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_folder(spark, name.replace(" ", "-")))
    return docs
