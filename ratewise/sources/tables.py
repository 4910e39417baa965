"""Typed tables of the rating service and how to read them.

Tables live in one folder as ``<name>.parquet``.  Readers project only the
columns a job needs so that Parquet column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
MOVIES_COLUMNS = ["movie_id", "title", "genres"]
REQUESTS_COLUMNS = ["request_id", "user_id", "movie_id", "requested_at"]

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
REQUESTS_SCHEMA = "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp"
LINES_SCHEMA = "line string"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A path a file stream can watch for table ``name``.

    File streams watch folders or globs; a one-item glob names a single
    table file without matching its neighbours.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings").select(*RATINGS_COLUMNS)


def read_movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies").select(*MOVIES_COLUMNS)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_requests").select(*REQUESTS_COLUMNS)


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of raw export lines, one ``line`` string per row."""
    return read_table(spark, folder, name).select("line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Headerless text files as one ``line`` per row.

    Lines split on ``\\n`` only, so a carriage return before it stays in the
    line, where the parsers remove exactly one.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
