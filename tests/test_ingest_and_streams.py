"""Ingest laws, snapshots, and streams that resume after a stop without loss or repeats."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq
from ratewise.sources.tables import read_ratings
from tests.conftest import folder


def split_into_files(src: str, dest: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` Parquet files so a stream can take them one at a time."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_saved_model_predicts_as_before(spark):
    from ratewise.operators.effects import fit_additive_effects
    from ratewise.plans.common import attributes
    from ratewise.plans.modelling import predict_requests, predict_with_saved_model
    from ratewise.session import workspace

    rated = read_ratings(spark, folder("odd")).where("rating IS NOT NULL").select("user_id", "movie_id", "rating")
    fit_additive_effects(rated, attributes(spark, folder("odd")), workspace(spark), "saved-model")
    again = predict_with_saved_model(spark, folder("odd"), workspace(spark), "saved-model")
    assert multiset(again.selectExpr("request_id", "round(prediction, 9)")) == multiset(
        predict_requests(spark, folder("odd")).selectExpr("request_id", "round(prediction, 9)"))


APPLICATION = """
import sys
from pyspark.sql import SparkSession
from ratewise.plans import ingest, streams
folder, store = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.ratewise.store", store)
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())
saved, name = ingest.store(spark), ingest.input_name("ratings", folder)
first = not ingest.is_saved(spark, saved, name)
ratings = ingest.snapshot_ratings(spark, folder) if first else ingest.load_snapshot(saved, spark, name)
counts = streams.streaming_movie_rating_counts(spark, folder)
lines = streams.stream_ingest_rating_lines(spark, folder)
print("FOUND", first, ratings.count(), counts.selectExpr("sum(n)").first()[0], lines.count())
spark.stop()
"""
