"""Loaders shared by the jobs: the analysis table and its keyed, written form."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.enrich import enrich_ratings, movie_attributes
from ratewise.operators.identity import RATING_FIELDS, RATING_ID, number_copies
from ratewise.operators.split import Draw, with_key_starts
from ratewise.sources.tables import read_movies, read_ratings
from ratewise.session import Workspace, write_table


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings joined to their movie's title, genres and release year (all rows kept)."""
    return enrich_ratings(read_ratings(spark, folder), read_movies(spark, folder))


def attributes(spark: SparkSession, folder: str) -> DataFrame:
    """``movie_id, genres, release_year`` of the catalogue."""
    return movie_attributes(read_movies(spark, folder)).select("movie_id", "genres", "release_year")


def keyed_ratings(ratings: DataFrame, ws: Workspace, name: str, draws: Sequence[tuple[Draw, Sequence[int]]]) -> DataFrame:
    """Rated rows with their number among equal rows, written to the workspace.

    Splits rank rows by hashes of their ids.  Stored are the first bytes of the hashes that ``draws``, pairs of a
    draw and its reps, will need.  Few rows need more than that, and ``RATING_ID`` gives their ids again.
    """
    numbered = number_copies(ratings.where(F.col("rating").isNotNull()), RATING_FIELDS)
    keyed = numbered.withColumn("rating_id", F.expr(RATING_ID))
    return write_table(with_key_starts(keyed, draws).drop("rating_id"), ws.path(name, "keyed"))


def input_name(prefix: str, folder: str) -> str:
    """A stable name for what a job keeps about one input folder."""
    return f"{prefix}-{hashlib.sha1(folder.encode()).hexdigest()[:10]}"


def run_name(prefix: str, folder: str) -> str:
    """A new workspace subfolder for one call, so no job overwrites what another result still reads."""
    return f"{input_name(prefix, folder)}-{uuid.uuid4().hex[:12]}"
