"""Parsing of the raw ``::`` separated exports.

Rating lines are ``user_id::movie_id::rating::rated_at``; catalogue lines are
``movie_id::title::genres`` where any surplus ``::`` belongs to the genres.
Malformed lines are kept apart with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import (
    decimal_or_null,
    drop_trailing_cr,
    integer_or_null,
    release_year,
    trim_space,
)
from ratewise.operators.identity import with_rating_ids

RATING_FIELDS = ["user_id", "movie_id", "rating", "rated_at"]

# Status of a parsed rating line.
VALID, BLANK, FIELD_COUNT, BAD_VALUE = "valid", "blank", "field_count", "bad_value"


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse every rating line and label it.

    Returns ``line`` (as read), the four typed fields (null unless valid) and
    ``status``: ``valid``, ``blank`` (empty or white space), ``field_count``
    (not exactly four fields) or ``bad_value`` (a field that does not parse).
    """
    body = drop_trailing_cr("line")
    fields = F.transform(F.split(body, "::"), trim_space)
    parsed = lines.select(
        "line",
        body.rlike(r"^\s*$").alias("_blank"),
        F.size(fields).alias("_n"),
        integer_or_null(F.get(fields, 0)).alias("_u"),
        integer_or_null(F.get(fields, 1)).alias("_m"),
        decimal_or_null(F.get(fields, 2)).alias("_r"),
        integer_or_null(F.get(fields, 3)).alias("_t"),
    )
    good = (F.col("_u").isNotNull() & F.col("_m").isNotNull()
            & F.col("_r").isNotNull() & F.col("_t").isNotNull())
    status = (F.when(F.col("_blank"), F.lit(BLANK))
              .when(F.col("_n") != 4, F.lit(FIELD_COUNT))
              .when(~good, F.lit(BAD_VALUE))
              .otherwise(F.lit(VALID)))
    valid = status == VALID
    return parsed.select(
        "line",
        F.when(valid, F.col("_u")).alias("user_id"),
        F.when(valid, F.col("_m")).alias("movie_id"),
        F.when(valid, F.col("_r")).alias("rating"),
        F.when(valid, F.col("_t")).alias("rated_at"),
        status.alias("status"),
    )


def parsed_ratings(classified: DataFrame) -> DataFrame:
    """Typed ratings of the valid lines, without row ids."""
    return classified.where(F.col("status") == VALID).select(*RATING_FIELDS)


def ratings_from_lines(lines: DataFrame) -> DataFrame:
    """Typed ratings with a stable ``rating_id`` for every valid line."""
    return with_rating_ids(parsed_ratings(classify_rating_lines(lines)))


def quarantined_ratings(classified: DataFrame) -> DataFrame:
    """The malformed lines, exactly as read, with the reason they were set aside."""
    return (classified.where(F.col("status").isin(FIELD_COUNT, BAD_VALUE))
            .select("line", F.col("status").alias("reason")))


def split_movie_lines(lines: DataFrame) -> DataFrame:
    """Split catalogue lines into ``line``, ``movie_id`` (null if not an integer), title, genres.

    Only the first two ``::`` separate fields; missing fields are empty text.
    Title and genres are kept exactly as written.
    """
    body = drop_trailing_cr("line")
    parts = F.split(body, "::", 3)
    return lines.select(
        "line",
        integer_or_null(trim_space(F.get(parts, 0))).alias("movie_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )


def parsed_movies(split: DataFrame) -> DataFrame:
    """Typed catalogue rows, with release year, of the split lines with an integer id."""
    return split.where(F.col("movie_id").isNotNull()).select(
        "movie_id", "title", "genres", release_year("title").alias("release_year")
    )


def unkeyed_movies(split: DataFrame) -> DataFrame:
    """The split lines whose first field is not an integer id, unchanged."""
    return split.where(F.col("movie_id").isNull()).select("line")


def movies_from_lines(lines: DataFrame) -> DataFrame:
    """Typed catalogue rows of every line with an integer id."""
    return parsed_movies(split_movie_lines(lines))


def quarantined_movies(lines: DataFrame) -> DataFrame:
    """Catalogue lines whose first field is not an integer id, unchanged."""
    return unkeyed_movies(split_movie_lines(lines))


def catalogue(movies: DataFrame) -> DataFrame:
    """One row per movie id from parsed catalogue lines.

    Repeated lines give repeated rows; joining those to ratings would repeat
    ratings, so the model's catalogue keeps one row per id (the smallest
    title and genres when an id is listed twice with different text).
    """
    return movies.groupBy("movie_id").agg(
        F.min(F.struct("title", "genres")).alias("_first")
    ).select("movie_id", "_first.title", "_first.genres")
