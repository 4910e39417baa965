"""Effects fitted together against a dense solution of the same system."""

from __future__ import annotations

import numpy as np
import pytest

from ratewise.operators.effects import STAGE_KEYS
from ratewise.operators.joint import fit_joint_effects
from ratewise.plans import modelling
from ratewise.session import workspace
from ratewise.sources.tables import read_ratings
from tests.conftest import folder


def dense_solution(rows, attributes, penalty=5.0):
    """``(stage, key) -> effect`` from the normal equations of all unknowns."""
    keys = [[("movie", m), ("user", u), ("genres", attributes.get(m, (None, None))[0]), ("year", attributes.get(m, (None, None))[1])]
            for u, m, _ in rows]
    index = {k: i for i, k in enumerate(dict.fromkeys(k for row in keys for k in row))}
    design = np.zeros((len(rows), len(index)))
    for i, row in enumerate(keys):
        design[i, [index[k] for k in row]] = 1
    e = np.array([r[2] for r in rows])
    solved = np.linalg.solve(design.T @ design + penalty * np.eye(len(index)), design.T @ (e - e.mean()))
    return {k: solved[i] for k, i in index.items()}


def fitted(model):
    return {(s, r[0]): r.effect for s, t in model.effects.items() for r in t.select(STAGE_KEYS[s], "effect").collect()}


@pytest.mark.parametrize("penalty", [5.0, 0.5])
def test_joint_effects_solve_the_whole_system(spark, penalty):
    rng = np.random.default_rng(4)
    users, movies = rng.zipf(1.5, 1500) % 60, rng.zipf(1.3, 1500) % 40
    rows = [(int(u), int(m), float(rng.integers(1, 11) / 2 + (m % 3) / 4)) for u, m in zip(users, movies, strict=True)]
    attributes = {m: (["Drama", "War|Drama", None][m % 3], [None, 1990, 1991, 2001][m % 4]) for m in range(35)}
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    catalogue = spark.createDataFrame([(m, *a) for m, a in attributes.items()], "movie_id long, genres string, release_year int")
    got = fitted(fit_joint_effects(df, catalogue, workspace(spark), f"joint-{penalty}", penalty))
    want = dense_solution(rows, attributes, penalty)
    assert set(got) == set(want)
    assert [got[k] for k in want] == pytest.approx(list(want.values()), rel=1e-4, abs=1e-6)


def test_joint_effects_of_the_rating_tables(spark):
    where = folder("odd")
    got = modelling.joint_effects(spark, where).collect()
    attributes = {r.movie_id: (r.genres, r.release_year) for r in modelling.attributes(spark, where).collect()}
    rated = read_ratings(spark, where).where("rating IS NOT NULL").groupBy("user_id", "movie_id").agg({"rating": "sum", "*": "count"}).collect()
    effects = {(r.stage, r[STAGE_KEYS[r.stage]]): r for r in got}
    mu = got[0].mu
    # At the minimum every effect is what the others leave, summed and shrunken.
    left = dict.fromkeys(effects, 0.0)
    for r in rated:
        n, s = r["count(1)"], r["sum(rating)"]
        own = [("movie", r.movie_id), ("user", r.user_id), *zip(("genres", "year"), attributes.get(r.movie_id, (None, None)), strict=True)]
        rest = s - n * (mu + sum(effects[k].effect for k in own))
        for k in own:
            left[k] += rest
    assert max(abs(left[k] - 5 * e.effect) / (e.n + 5) for k, e in effects.items()) < 1e-6


def test_no_ratings(spark):
    none = spark.createDataFrame([], "user_id long, movie_id long, rating double")
    catalogue = spark.createDataFrame([(1, "A", 1990)], "movie_id long, genres string, release_year int")
    assert fit_joint_effects(none, catalogue, workspace(spark), "joint-none").effect_table().count() == 0
