"""Yearly backtests: for each year, the additive model fitted on all earlier rows and scored on that year's.

Fitting one model per year would read the early rows once for every later year.  Instead all models are
fitted side by side in four passes.  A movie's totals per year add up to its totals before each year.  Then a
row adds to the sums of every later year at once, so users and movies get arrays with one effect per year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.effects import DEFAULT_PENALTY
from ratewise.session import Workspace, write_table

# Models fitted side by side; more years are taken in blocks, each with its own passes.
YEARS_AT_ONCE = 16

SCHEMA = "year int, n_train bigint, n_test bigint, n_scored bigint, mean_rmse double, rmse double"


def utc_year(seconds: Column) -> Column:
    """Calendar year of epoch seconds in UTC, whatever the session's time zone."""
    return F.year(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int")))


def _per_year(sums: Sequence[str], ns: Sequence[str], penalty: float) -> str:
    """SQL for one array of effects from the sums and counts of each year; null where a key has no rows."""
    return "array(" + ", ".join(f"CASE WHEN {n} > 0 THEN {s} / ({n} + {penalty!r}D) END" for s, n in zip(sums, ns, strict=True)) + ")"


def _backtest_block(rows: DataFrame, attributes: DataFrame, years: Sequence[int], mus: Sequence[float], ws: Workspace,
                    name: str, penalty: float) -> DataFrame:
    """``year, n_test, n_scored, mean_rmse, rmse`` of some years; ``rows`` has no later ones."""
    k = range(len(years))
    mu = [f"CAST('{float(m)!r}' AS DOUBLE)" for m in mus]
    ns, ss = [f"n{i}" for i in k], [f"s{i}" for i in k]

    def early(i: int, value: str, total: str = "sum") -> str:
        return f"coalesce({total}(CASE WHEN year < {years[i]} THEN {value} END), 0)"

    def grouped(df: DataFrame, key: str, value, count: str = "1", total: str = "count") -> DataFrame:
        return df.groupBy(key).agg(*[F.expr(f"{early(i, count, total)} AS n{i}") for i in k],
                                   *[F.expr(f"{early(i, value(i))} AS s{i}") for i in k])

    by_year = write_table(rows.groupBy("movie_id", "year").agg(F.count("*").alias("n"), F.sum("rating").alias("s")),
                          ws.path(name, "movie-years"))
    movie = grouped(by_year, "movie_id", lambda i: f"s - n * {mu[i]}", "n", "sum")
    totals = write_table(movie.selectExpr("movie_id", *ns, *ss, f"{_per_year(ss, ns, penalty)} AS bm"), ws.path(name, "movie-totals"))
    movie = write_table(totals.select("movie_id", "bm"), ws.path(name, "movie"))
    user = grouped(rows.join(movie, "movie_id"), "user_id", lambda i: f"rating - {mu[i]} - bm[{i}]")
    user = write_table(user.selectExpr("user_id", f"{_per_year(ss, ns, penalty)} AS bu"), ws.path(name, "user"))
    # What a movie's ratings leave after both effects follows from its totals and the sum of its users' effects,
    # so that no rating has to carry its movie's array through the join with the users.
    users = rows.select("user_id", "movie_id", "year").join(user, "user_id").groupBy("movie_id").agg(
        *[F.expr(f"{early(i, f'bu[{i}]')} AS u{i}") for i in k])
    rest = totals.join(users, "movie_id").selectExpr(
        "movie_id", *ns, *[f"s{i} - n{i} * coalesce(bm[{i}], 0D) - u{i} AS s{i}" for i in k])
    rest = write_table(rest.join(attributes.select("movie_id", "genres", "release_year"), "movie_id", "left"),
                       ws.path(name, "rest"))

    def roll_up(df: DataFrame, key: str, value, effect: str) -> DataFrame:
        sums = df.groupBy(key).agg(*[F.expr(f"sum(n{i}) AS n{i}") for i in k], *[F.expr(f"sum({value(i)}) AS s{i}") for i in k])
        return write_table(sums.selectExpr(f"{key} AS _{key}", f"{_per_year(ss, ns, penalty)} AS {effect}"), ws.path(name, key))

    genres = roll_up(rest, "genres", lambda i: f"s{i}", "bg")
    rest = rest.join(genres, rest["genres"].eqNullSafe(genres["_genres"]), "left")
    release = roll_up(rest, "release_year", lambda i: f"s{i} - n{i} * coalesce(bg[{i}], 0)", "by")
    rest = rest.join(release, rest["release_year"].eqNullSafe(release["_release_year"]), "left")
    movie = write_table(rest.select("movie_id", "bg", "by").join(movie, "movie_id"), ws.path(name, "movie-all"))

    # Each test row takes the effects of its own year's model, the movie's before it is sent on to its user's.
    place = "CASE year " + " ".join(f"WHEN {y} THEN {i}" for i, y in enumerate(years)) + " END"
    mean = f"element_at(array({', '.join(mu)}), place + 1)"
    test = rows.withColumn("place", F.expr(place)).where("place IS NOT NULL")
    test = test.join(movie, "movie_id", "left").selectExpr(
        "user_id", "year", "place", f"rating - {mean} AS rest", *[f"get({b}, place) AS {b}" for b in ("bm", "bg", "by")])
    scored = test.join(user, "user_id", "left").selectExpr(
        "year", "rest", "bm IS NOT NULL AND get(bu, place) IS NOT NULL AS known", "bm + get(bu, place) + bg + by AS effects")
    return scored.groupBy("year").agg(
        F.count("*").alias("n_test"), F.count_if("known").alias("n_scored"),
        F.sqrt(F.avg(F.expr("CASE WHEN known THEN rest * rest END"))).alias("mean_rmse"),
        F.sqrt(F.avg(F.expr("CASE WHEN known THEN (rest - effects) * (rest - effects) END"))).alias("rmse"))


def yearly_backtest(ratings: DataFrame, attributes: DataFrame, ws: Workspace, name: str,
                    penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """``year, n_train, n_test, n_scored, mean_rmse, rmse`` of each calendar year but the first.

    ``ratings`` has ``user_id, movie_id, rating, rated_at``; rows without a rating or a time are left out.
    A row is scored if its user and its movie both have earlier ratings.
    """
    rows = ratings.where("rating IS NOT NULL AND rated_at IS NOT NULL").select(
        "user_id", "movie_id", "rating", utc_year(F.col("rated_at")).alias("year"))
    totals = sorted(rows.groupBy("year").agg(F.count("*").alias("n"), F.sum("rating").alias("s")).collect())
    out, n, s = [], 0, 0.0
    for row in totals:
        out.append((row.year, n, s / n if n else None))
        n, s = n + row.n, s + row.s
    out = out[1:]
    found = ratings.sparkSession.createDataFrame([], SCHEMA)
    for at in range(0, len(out), YEARS_AT_ONCE):
        block = out[at:at + YEARS_AT_ONCE]
        years, sizes, mus = zip(*block, strict=True)
        tested = _backtest_block(rows.where(F.col("year") <= years[-1]), attributes, years, mus, ws, f"{name}/{years[0]}", penalty)
        n_train = F.element_at(F.array(*map(F.lit, sizes)), F.array_position(F.array(*map(F.lit, years)), F.col("year")).cast("int"))
        found = found.unionByName(tested.select("year", n_train.cast("bigint").alias("n_train"), "n_test", "n_scored", "mean_rmse", "rmse"))
    return found
