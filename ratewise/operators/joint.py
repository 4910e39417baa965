"""The additive model with all effects fitted together, so that none takes credit for another's.

The effects minimize the squared error over all rows plus ``penalty`` times the squared effects, one linear
system with an unknown for every movie, user, genre string and release year.  It is solved by conjugate
gradients without being written down:

* Given the rest, a user's effect is a plain shrunken mean, so users are eliminated.  What remains are the
  movies' unknowns, and each turn reads the ratings twice: once to add up per user, once per movie.
* Each turn starts from a solution that is exact but for what users have in common.  It needs only sums
  per genre string and year.  Those are few, so they are solved on the driver, while movies stay in a table.

Turns are needed until nothing changes by more than ``TOLERANCE``, usually a few dozen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.effects import DEFAULT_PENALTY, AdditiveEffectsModel
from ratewise.session import Workspace, write_table

TOLERANCE = 1e-9
MAX_TURNS = 500


@dataclass
class _Groups:
    """Solves the part of the system that genre strings and years share, once movies are eliminated."""

    genre: np.ndarray  # of each pair of a genre string and a year that occurs
    year: np.ndarray
    left: np.ndarray  # per pair: what its movies leave unexplained of a change, summed
    penalty: float

    def __post_init__(self) -> None:
        self.n_genres, self.n_years = int(self.genre.max()) + 1, int(self.year.max()) + 1
        self.by_genre = self.penalty + self.sum(self.left)[0]
        self.by_year = self.penalty + self.sum(self.left)[1]
        self.table = np.zeros((self.n_genres, self.n_years))
        np.add.at(self.table, (self.genre, self.year), self.left)
        self.years_alone = np.diag(self.by_year) - self.table.T @ (self.table / self.by_genre[:, None])

    def sum(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.bincount(self.genre, values, self.n_genres), np.bincount(self.year, values, self.n_years)

    def solve(self, genres: np.ndarray, years: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = np.linalg.solve(self.years_alone, years - self.table.T @ (genres / self.by_genre))
        return (genres - self.table @ found) / self.by_genre, found


def _lookup(values: np.ndarray, index: str) -> str:
    """SQL that takes a number from a short list by a column."""
    return f"get(array({', '.join(f'{v!r}D' for v in values.tolist())}), {index})"


def fit_joint_effects(data: DataFrame, attributes: DataFrame, ws: Workspace, name: str,
                      penalty: float = DEFAULT_PENALTY) -> AdditiveEffectsModel:
    """Fit movie, user, genre and release-year effects together on ``user_id, movie_id, rating``.

    Ratings must not be null; repeated rows count each time.  Movies without ``attributes`` have null
    genres and year, and null keys form one group.  ``mu`` is the mean rating.  The penalty must be positive.
    """
    if penalty <= 0:
        raise ValueError("without a penalty the effects are not determined")
    mu = float(data.agg(F.avg("rating")).first()[0] or 0.0)
    rows = write_table(data.select("user_id", "movie_id", (F.col("rating") - mu).alias("e")), ws.path(name, "rows"))

    # The right-hand side: what movies have to explain once users took their shrunken means.
    users = write_table(rows.groupBy("user_id").agg(F.count("*").alias("n"), F.sum("e").alias("s")), ws.path(name, "user-sums"))
    means = users.select("user_id", (F.col("s") / (F.col("n") + penalty)).alias("t"))
    movies = rows.join(means, "user_id").groupBy("movie_id").agg(F.count("*").alias("n"), F.sum(F.col("e") - F.col("t")).alias("r"))
    movies = write_table(movies.join(attributes.select("movie_id", "genres", "release_year"), "movie_id", "left"), ws.path(name, "movie-sums"))

    share = F.col("n") / (F.col("n") + penalty)
    pairs = movies.groupBy("genres", "release_year").agg(
        F.sum(penalty * share).alias("left"), F.sum("r").alias("r"), F.sum(share * F.col("r")).alias("explained"),
        F.sum(F.col("r") ** 2 / (F.col("n") + penalty)).alias("own")).collect()
    genres, years = ({v: i for i, v in enumerate(dict.fromkeys(p[c] for p in pairs))} for c in (0, 1))
    place = {(p[0], p[1]): i for i, p in enumerate(pairs)}
    if not pairs:
        genres, years, pairs = {None: 0}, {None: 0}, []
    schema = "genres string, release_year int, pair int, g int, y int"
    numbered = data.sparkSession.createDataFrame([(*k, i, genres[k[0]], years[k[1]]) for k, i in place.items()], schema)
    groups = _Groups(np.array([genres[k[0]] for k in place] or [0]), np.array([years[k[1]] for k in place] or [0]),
                     np.array([p.left for p in pairs] or [0.0]), penalty)

    def column(name: str, rows) -> np.ndarray:
        return np.array([row[name] for row in rows] or [0.0], float)

    numbered = numbered.withColumnsRenamed({"genres": "_g", "release_year": "_y"})
    state = movies.join(numbered, movies["genres"].eqNullSafe(numbered["_g"]) & movies["release_year"].eqNullSafe(numbered["_y"])
                        ).selectExpr("movie_id", "n", "pair", "g", "y", "0D AS x", "r", "0D AS p")

    # Residual, solution and direction of genre strings (first) and years (second).
    r = groups.sum(column("r", pairs))
    x, p = [np.zeros_like(v) for v in r], [np.zeros_like(v) for v in r]
    explained, own, before = column("explained", pairs), column("own", pairs).sum(), None
    for turn in range(MAX_TURNS):
        z = groups.solve(*(a - b for a, b in zip(r, groups.sum(explained), strict=True)))
        product = own - sum(groups.sum(explained)[i] @ z[i] for i in (0, 1)) + sum(r[i] @ z[i] for i in (0, 1))
        keep = float(product / before) if before else 0.0
        p = [z[i] + keep * p[i] for i in (0, 1)]
        before = product
        group_z = f"({_lookup(z[0], 'g')} + {_lookup(z[1], 'y')})"
        state = state.selectExpr("movie_id", "n", "pair", "g", "y", "x", "r",
                                 f"(r - n * {group_z}) / (n + {penalty!r}D) AS z", "p").selectExpr(
            "movie_id", "n", "pair", "g", "y", "x", "r", "z", f"z + {keep!r}D * p AS p")
        change = state.selectExpr("*", f"p + {_lookup(p[0], 'g')} + {_lookup(p[1], 'y')} AS change")
        change = write_table(change, ws.path(name, f"direction-{turn}"))

        per_user = rows.join(change.select("movie_id", "change"), "movie_id").groupBy("user_id").agg(
            (F.sum("change") / (F.count("*") + penalty)).alias("t"))
        per_user = write_table(per_user, ws.path(name, f"users-{turn}"))
        taken = rows.join(per_user, "user_id").groupBy("movie_id").agg(F.sum("t").alias("t"))
        state = change.join(taken, "movie_id").selectExpr("* EXCEPT (t)", "n * change - t AS v").selectExpr(
            "*", f"v + {penalty!r}D * p AS q")
        state = write_table(state, ws.path(name, f"movies-{turn}"))
        a, d = f"n / (n + {penalty!r}D)", f"(n + {penalty!r}D)"
        sums = sorted(state.groupBy("pair").agg(*[F.expr(f"sum({e}) AS {n}") for n, e in {
            "v": "v", "gain": "change * v", "pp": "p * p", "ar": f"{a} * r", "aq": f"{a} * q", "rr": f"r * r / {d}",
            "rq": f"r * q / {d}", "qq": f"q * q / {d}"}.items()], F.max(F.abs("z")).alias("z")).collect())
        total = {c: column(c, sums) for c in ("v", "gain", "pp", "ar", "aq", "rr", "rq", "qq", "z")}
        curvature = total["gain"].sum() + penalty * (total["pp"].sum() + sum(v @ v for v in p))
        if not curvature:
            break
        step = float(before / curvature)
        q = [s + penalty * v for s, v in zip(groups.sum(total["v"]), p, strict=True)]
        x, r = [x[i] + step * p[i] for i in (0, 1)], [r[i] - step * q[i] for i in (0, 1)]
        explained = total["ar"] - step * total["aq"]
        own = (total["rr"] - 2 * step * total["rq"] + step * step * total["qq"]).sum()
        state = state.selectExpr("movie_id", "n", "pair", "g", "y", f"x + {step!r}D * p AS x", f"r - {step!r}D * q AS r", "p")
        if max(total["z"].max(), *(np.abs(v).max() for v in z)) < TOLERANCE:
            break

    state = write_table(state, ws.path(name, "movies"))
    level = state.selectExpr("movie_id", f"x + {_lookup(x[0], 'g')} + {_lookup(x[1], 'y')} AS level")
    sums = rows.join(level, "movie_id").groupBy("user_id").agg(
        F.count("*").alias("n"), (F.sum(F.col("e") - F.col("level")) / (F.count("*") + penalty)).alias("effect"))
    effects = {"movie": write_table(state.selectExpr("movie_id", "n", "x AS effect"), ws.path(name, "movie")),
               "user": write_table(sums, ws.path(name, "user"))}
    for stage, key, index, values in (("genres", "_g", "g", x[0]), ("year", "_y", "y", x[1])):
        counts = state.groupBy(index).agg(F.sum("n").alias("n")).join(numbered.select(index, key).distinct(), index)
        key_name = {"_g": "genres", "_y": "release_year"}[key]
        effects[stage] = write_table(counts.selectExpr(f"{key} AS {key_name}", "n", f"{_lookup(values, index)} AS effect"), ws.path(name, stage))
    return AdditiveEffectsModel(mu=mu, penalties=dict.fromkeys(effects, penalty), effects=effects, attributes=attributes)
