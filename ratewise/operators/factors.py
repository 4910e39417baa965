"""Latent factors: a short vector for each user and each movie whose inner product explains their ratings.

Vectors are fitted by alternating ridge regressions.  With the movies' vectors fixed, each user's vector
solves a small linear system, and the other way round.  The systems are plain sums over ratings, so Spark adds
them up before its shuffle: a movie with a large share of all ratings is summed in every task and never
gathered in one.  Tasks then solve the systems in batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import Workspace, write_table

RANK = 4
PENALTY = 25.0
TURNS = 6
START_SIZE = 0.5


def starting_vectors(keys: DataFrame, key: str, rank: int, seed: int) -> DataFrame:
    """``key, vector`` with small numbers drawn from a hash of the key, alike on any partitioning."""
    draws = [(F.pmod(F.xxhash64(F.lit(seed), F.lit(i), F.col(key)), F.lit(2001)) / 1000 - 1) * START_SIZE for i in range(rank)]
    return keys.select(key, F.array(*draws).alias("vector"))


def solve_vectors(rows: DataFrame, key: str, rank: int, penalty: float) -> DataFrame:
    """``key, vector``: the ridge regression of ``value`` on ``vector`` over each key's rows."""
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = rows.groupBy(key).agg(*[F.expr(f"sum(vector[{i}] * vector[{j}]) AS a{i}_{j}") for i, j in pairs],
                                 *[F.expr(f"sum(vector[{i}] * value) AS b{i}") for i in range(rank)])

    def solve(batches):
        for batch in batches:
            left = np.zeros((batch.num_rows, rank, rank))
            for i, j in pairs:
                left[:, i, j] = left[:, j, i] = batch[f"a{i}_{j}"].to_numpy()
            left += penalty * np.eye(rank)
            right = np.stack([batch[f"b{i}"].to_numpy() for i in range(rank)], 1)
            solved = np.linalg.solve(left, right[..., None]).ravel()
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * rank)
            yield pa.RecordBatch.from_arrays([batch[key], pa.ListArray.from_arrays(offsets, pa.array(solved))], [key, "vector"])

    return sums.mapInArrow(solve, f"{key} {rows.schema[key].dataType.simpleString()}, vector array<double>")


def fit_factors(rows: DataFrame, ws: Workspace, name: str, rank: int = RANK, penalty: float = PENALTY,
                turns: int = TURNS, seed: int = 1, user: str = "user_id", movie: str = "movie_id") -> tuple[DataFrame, DataFrame]:
    """Vectors of users and movies, written below ``name``, that explain ``value`` in ``rows``.

    Repeated rows count each time.  Rows without a value must be left out before.  More turns bring the
    vectors closer to a minimum of the squared error plus ``penalty`` times the squared vectors.
    """
    movies = starting_vectors(rows.select(movie).distinct(), movie, rank, seed)
    movies = write_table(movies, ws.path(name, "movies-0"))
    users = None
    for turn in range(1, turns + 1):
        users = write_table(solve_vectors(rows.join(movies, movie), user, rank, penalty), ws.path(name, f"users-{turn}"))
        movies = write_table(solve_vectors(rows.join(users, user), movie, rank, penalty), ws.path(name, f"movies-{turn}"))
    return users, movies


def with_inner_product(df: DataFrame, users: DataFrame, movies: DataFrame, out: str = "match", user: str = "user_id",
                       movie: str = "movie_id") -> DataFrame:
    """``df`` with the inner product of its user's and movie's vectors; 0 where either has none."""
    joined = df.join(users.withColumnRenamed("vector", "_u"), user, "left").join(
        movies.withColumnRenamed("vector", "_m"), movie, "left")
    product = F.expr("coalesce(aggregate(zip_with(_u, _m, (a, b) -> a * b), 0D, (s, x) -> s + x), 0D)")
    return joined.withColumn(out, product).drop("_u", "_m")
