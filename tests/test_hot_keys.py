"""Joins with key tables split the partition of a hot key when broadcasts are off."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ratewise.operators import enrich, profile
from ratewise.operators.split import approx_holdout_split, outer_membership, resample_membership
from ratewise.plans import requests

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def no_broadcasts(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture(scope="module")
def tables(spark):
    """Half of the ratings belong to user 1 and half to movie 1."""
    where = tempfile.mkdtemp(prefix="hot-keys-")
    ratings = spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 500 + 2).cast("long").alias("user_id"),
        F.when(F.col("id") % 4 < 2, 1).otherwise(F.col("id") % 700 + 2).cast("long").alias("movie_id"),
        (F.col("id") % 5 + 1).cast("double").alias("rating"), F.col("id").alias("rated_at"))
    ratings.write.parquet(os.path.join(where, "ratings.parquet"))
    asked = ratings.where("rated_at % 3 = 0").select(
        F.col("rated_at").alias("request_id"), "user_id", "movie_id", F.timestamp_seconds("rated_at").alias("requested_at"))
    asked.write.parquet(os.path.join(where, "rating_requests.parquet"))
    return where


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


JOBS = {
    "frequent users": lambda s, r, w: profile.rows_of_frequent_keys(r, "user_id", 100),
    "orphans": lambda s, r, w: enrich.orphans(r, r.where("movie_id > 1")),
    "known keys": lambda s, r, w: enrich.keep_known_keys(r, r, ["user_id"]),
    "requesting users": lambda s, r, w: requests.ratings_of_requesting_users(s, w),
    "holdout": lambda s, r, w: approx_holdout_split(r.withColumn("rating_id", F.col("rated_at").cast("string")), 0.9),
    "resamples": lambda s, r, w: resample_membership(r.withColumn("rating_id", F.col("rated_at").cast("string")), 2),
}


@pytest.mark.parametrize("job", JOBS)
def test_hot_keys_are_split(no_broadcasts, tables, job):
    ratings = no_broadcasts.read.parquet(os.path.join(tables, "ratings.parquet"))
    assert "skew=true" in final_plan(JOBS[job](no_broadcasts, ratings, tables))


def test_outer_resamples_equal_those_with_tuning_splits(spark, tables):
    ratings = spark.read.parquet(os.path.join(tables, "ratings.parquet")).where("rated_at < 3000")
    keyed = ratings.withColumn("rating_id", F.col("rated_at").cast("string"))
    tests = ["rating_id", "part_1 = 'test' AS a", "part_2 = 'test' AS b"]
    assert sorted(outer_membership(keyed, 2).selectExpr(*tests).collect()) == sorted(
        resample_membership(keyed, 2).selectExpr(*tests).collect())
