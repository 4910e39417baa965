"""Totals of the additive model, to which new ratings can be added without fitting it anew.

New ratings move the mean, and with it every effect.  But an effect depends on the mean in a straight line: a
movie's is ``a - mu * b``, where ``a`` and ``b`` change only with its own ratings.  So is a user's, and only
when the user or a movie that they rated got new ratings.  The totals therefore keep both parts of each sum,
and an update corrects them for what the new ratings touch.  Of the earlier ratings it reads those of the
movies and users that changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.effects import (
    DEFAULT_PENALTY,
    STAGES,
    AdditiveEffectsModel,
    join_nullable_key,
    save_parameters,
)
from ratewise.session import Workspace, write_table

# Number and sum of a key's ratings, and the two parts of what the other side's effects sum up to.
_SCHEMA = "{} bigint, n bigint, s double, fixed double, slope double"


@dataclass
class ModelTotals:
    """Per movie and per user: ``n, s, fixed, slope``; the other side's effects sum to ``fixed - mu * slope``."""

    movies: DataFrame
    users: DataFrame
    penalty: float = DEFAULT_PENALTY

    def mean(self) -> float:
        n, s = self.movies.agg(F.sum("n"), F.sum("s")).first()
        return float(s / n) if n else 0.0


def no_totals(spark: SparkSession, penalty: float = DEFAULT_PENALTY) -> ModelTotals:
    """The totals of a model without ratings, to start from."""
    return ModelTotals(*(spark.createDataFrame([], _SCHEMA.format(k)) for k in ("movie_id", "user_id")), penalty)


def load_totals(spark: SparkSession, ws: Workspace, name: str, penalty: float = DEFAULT_PENALTY) -> ModelTotals:
    """Totals that :func:`add_ratings` wrote."""
    return ModelTotals(*(spark.read.parquet(ws.path(name, t)) for t in ("movie-totals", "user-totals")), penalty)


def _added(totals: DataFrame, *parts: DataFrame, key: str) -> DataFrame:
    """Totals with the columns of other tables added up per key."""
    every = totals
    for part in parts:
        every = every.unionByName(part, allowMissingColumns=True)
    return every.groupBy(key).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (
        ("n", "bigint"), ("s", "double"), ("fixed", "double"), ("slope", "double"))])


def add_ratings(totals: ModelTotals, known: DataFrame, batch: DataFrame, ws: Workspace, name: str) -> ModelTotals:
    """Add ``batch`` to the totals of the ratings ``known``, and write the result below ``name``, a new name.

    Both have ``user_id, movie_id, rating`` without nulls; repeated rows count each time.
    """
    penalty = totals.penalty
    batch = write_table(batch.select("user_id", "movie_id", "rating"), ws.path(name, "batch"))

    def effect_parts(table: DataFrame, key: str, fixed: str, slope: str) -> DataFrame:
        return table.selectExpr(key, f"({fixed}) / (n + {penalty!r}D) AS fixed", f"({slope}) / (n + {penalty!r}D) AS slope")

    def passed_on(old: DataFrame, new: DataFrame, key: str, other: str) -> DataFrame:
        """What the changed effects of one side add to the sums of the other."""
        before = old.withColumnsRenamed({"fixed": "_fixed", "slope": "_slope"})
        changed = write_table(new.join(before, key, "left").selectExpr(
            key, "fixed", "slope", "fixed - coalesce(_fixed, 0) AS more_fixed", "slope - coalesce(_slope, 0) AS more_slope"),
            ws.path(name, f"changed-{key}"))
        corrected = known.join(changed.where("more_fixed != 0 OR more_slope != 0"), key).groupBy(other).agg(
            F.sum("more_fixed").alias("fixed"), F.sum("more_slope").alias("slope"))
        added = batch.join(changed, key).groupBy(other).agg(F.sum("fixed").alias("fixed"), F.sum("slope").alias("slope"))
        return corrected.unionByName(added)

    counts = {k: batch.groupBy(k).agg(F.count("*").alias("n"), F.sum("rating").alias("s")) for k in ("movie_id", "user_id")}
    movies = _added(totals.movies, counts["movie_id"], key="movie_id")
    parts = [effect_parts(t, "movie_id", "s", "n") for t in (totals.movies, movies)]
    users = _added(totals.users, counts["user_id"], passed_on(*parts, "movie_id", "user_id"), key="user_id")
    users = write_table(users, ws.path(name, "user-totals"))
    parts = [effect_parts(t, "user_id", "s - fixed", "n - slope") for t in (totals.users, users)]
    movies = _added(movies, passed_on(*parts, "user_id", "movie_id"), key="movie_id")
    return ModelTotals(write_table(movies, ws.path(name, "movie-totals")), users, penalty)


def model_of(totals: ModelTotals, attributes: DataFrame, ws: Workspace, name: str) -> AdditiveEffectsModel:
    """The additive model of the totals, written below ``name`` like a freshly fitted one."""
    mu, penalty = totals.mean(), totals.penalty
    movie = totals.movies.selectExpr("movie_id", "n", f"(s - n * {mu!r}D) / (n + {penalty!r}D) AS effect", "s", "fixed", "slope")
    rest = movie.selectExpr("movie_id", "n", f"s - n * ({mu!r}D + effect) - fixed + {mu!r}D * slope AS rest")
    user = totals.users.selectExpr("user_id", "n", f"(s - fixed - {mu!r}D * (n - slope)) / (n + {penalty!r}D) AS effect")
    effects = {"movie": write_table(movie.select("movie_id", "n", "effect"), ws.path(name, "movie")),
               "user": write_table(user, ws.path(name, "user"))}
    rest = write_table(rest.join(attributes.select("movie_id", "genres", "release_year"), "movie_id", "left"), ws.path(name, "per_movie"))

    def group(df: DataFrame, key: str, left: str) -> DataFrame:
        return df.groupBy(key).agg(F.sum("n").alias("n"), (F.sum(F.expr(left)) / (F.sum("n") + penalty)).alias("effect"))

    effects["genres"] = write_table(group(rest, "genres", "rest"), ws.path(name, "genres"))
    rest = join_nullable_key(rest, effects["genres"], "genres", "b_genres")
    effects["year"] = write_table(group(rest, "release_year", "rest - n * b_genres"), ws.path(name, "year"))
    penalties = dict.fromkeys(STAGES, penalty)
    save_parameters(attributes.sparkSession, ws, name, mu, penalties)
    return AdditiveEffectsModel(mu=mu, penalties=penalties, effects=effects, attributes=attributes)
