"""Jobs over prediction requests: which can be scored, which users they concern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.as_of import totals_before
from ratewise.operators.enrich import distinct_keys, keep_known_keys
from ratewise.session import new_folder, stored_keys, write_table
from ratewise.sources.tables import read_ratings, read_requests


def ratings_of_requesting_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating of a user who appears in the requests."""
    ratings = read_ratings(spark, folder)
    users = stored_keys(distinct_keys(read_requests(spark, folder), "user_id"))
    return ratings.join(users, "user_id", "left_semi").select(*ratings.columns)


def known_key_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose user and whose movie each have a rating (tested separately)."""
    requests = read_requests(spark, folder)
    return keep_known_keys(requests, read_ratings(spark, folder), ["user_id", "movie_id"]).select(
        *requests.columns)


def requests_without_prior_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for a user-movie pair nobody has rated yet (a null rating counts as rated)."""
    requests = read_requests(spark, folder)
    asked = stored_keys(requests.select("user_id", "movie_id").distinct())
    # Only rated pairs that were also requested matter.  When the requested
    # pairs are small the semi join broadcasts them and ratings are filtered
    # where they are read, without a shuffle of the ratings table.
    rated = stored_keys(read_ratings(spark, folder).select("user_id", "movie_id").join(
        asked, ["user_id", "movie_id"], "left_semi").distinct())
    return requests.join(rated, ["user_id", "movie_id"], "left_anti").select(*requests.columns)


def request_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each request with the number and mean of the ratings known of its user and of its movie at that moment.

    A rating is known from the moment after its second began, so one of the same instant is not.
    """
    events = read_ratings(spark, folder).where("rating IS NOT NULL AND rated_at IS NOT NULL").withColumnRenamed("rated_at", "second")
    second = F.ceil(F.unix_micros("requested_at") / 1_000_000).cast("long")  # of ratings, only earlier seconds are known
    requests = read_requests(spark, folder)
    asked = requests.withColumn("second", second)
    for key, name in (("user_id", "user"), ("movie_id", "movie")):
        known = write_table(totals_before(events.select(key, "second", "rating"), asked, key, "rating"),
                            new_folder(spark, f"known-per-{name}"))
        known = known.select(key, "second", F.col("n").alias(f"{name}_n"), (F.col("total") / F.col("n")).alias(f"{name}_mean"))
        asked = asked.join(known, [key, "second"])
    return asked.select(*requests.columns, "user_n", "user_mean", "movie_n", "movie_mean")
