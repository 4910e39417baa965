"""The dense core of a rating table: users and movies that still have enough rows once all others are gone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import new_folder, stored_keys, write_table


def dense_core(ratings: DataFrame, k: int, user: str = "user_id", movie: str = "movie_id") -> DataFrame:
    """The largest set of rows in which every user and every movie has at least ``k`` rows.

    Each turn removes the users with too few rows and then the movies that this leaves with too few, until a
    turn removes nothing.  Turns work on one row per user-movie pair with its count, and on ever fewer
    of them.  Rows of the result are unchanged, repeats included; rows without a user or movie are left out.
    """
    spark = ratings.sparkSession

    def often(pairs: DataFrame, key: str) -> DataFrame:
        return stored_keys(pairs.groupBy(key).agg(F.sum("n").alias("n")).where(F.col("n") >= k).select(key))

    pairs = write_table(ratings.groupBy(user, movie).agg(F.count(F.lit(1)).alias("n")), new_folder(spark, "core-pairs"))
    size = None
    while True:
        users = often(pairs, user)
        kept = pairs.join(users, user, "left_semi")
        movies = often(kept, movie)
        pairs = write_table(kept.join(movies, movie, "left_semi"), new_folder(spark, "core-pairs"))
        left = pairs.agg(F.sum("n")).first()[0] or 0
        if left == size or not left:
            return ratings.join(users, user, "left_semi").join(movies, movie, "left_semi").select(*ratings.columns)
        size = left
