"""Joins of ratings with the catalogue and with sets of known keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import release_year
from ratewise.session import stored_keys


def movie_attributes(movies: DataFrame) -> DataFrame:
    """``movie_id, title, genres, release_year`` of each catalogued movie."""
    return movies.select("movie_id", "title", "genres", release_year("title").alias("release_year"))


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings with their movie's title, genres and release year: the analysis table.

    A left join: a rating without a catalogue row stays, with null attributes.
    The planner broadcasts the catalogue when its file size is below the
    broadcast threshold; otherwise the shuffle join relies on adaptive
    execution to split the hot movie's partition.
    """
    attrs = movie_attributes(movies)
    return ratings.join(attrs, "movie_id", "left").select(
        *ratings.columns, "title", "genres", "release_year"
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of one key column."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def keep_known_keys(df: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose value of each key occurs in ``known``.

    The keys are tested one at a time, not as a combination: a user and a
    movie may each be known without ever occurring together.
    """
    out = df
    for key in keys:
        out = out.join(stored_keys(distinct_keys(known, key)), key, "left_semi")
    return out


def removed_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Rows of ``df`` with no equal row in ``other`` on all shared columns.

    Nulls compare equal and repeated rows of ``df`` stay repeated, unlike
    ``exceptAll`` or ``subtract``.
    """
    shared = [c for c in df.columns if c in other.columns]
    right = other.select(*shared).distinct()
    a, b = df.alias("_a"), right.alias("_b")
    cond = reduce(lambda x, y: x & y,
                  [F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")) for c in shared])
    return a.join(b, cond, "left_anti").select(*[F.col(f"_a.{c}") for c in df.columns])


def orphans(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings whose movie id matches no catalogue row."""
    ids = stored_keys(distinct_keys(movies, "movie_id"))
    return ratings.join(ids, "movie_id", "left_anti").select(*ratings.columns)
