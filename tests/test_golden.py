"""A hand-computed example: four effects in exact fractions with mu = 3.5 and every penalty 1."""

from __future__ import annotations

import pytest

from ratewise.operators.effects import fit_additive_effects, stage_rmses
from ratewise.session import workspace

TRAIN = [(1, 1, 5.0), (1, 2, 3.0), (1, 3, 4.0), (2, 1, 4.0), (2, 2, 2.0), (3, 1, 4.5), (3, 3, 3.0), (3, 4, 2.5)]
TEST = [(2, 3, 3.5), (1, 4, 3.0), (3, 2, 2.0)]
ITEMS = [(1, "A|B", 1995), (2, "A", 1995), (3, "A|B", 2001), (4, "C", 2001)]


@pytest.fixture(scope="module")
def model(spark):
    data = spark.createDataFrame(TRAIN, "user_id bigint, movie_id bigint, rating double")
    attrs = spark.createDataFrame(ITEMS, "movie_id bigint, genres string, release_year int")
    return fit_additive_effects(data, attrs, workspace(spark), "golden", mu=3.5,
                                penalties={"movie": 1, "user": 1, "genres": 1, "year": 1})


def effects(model, stage, key):
    return {r[key]: r["effect"] for r in model.effects[stage].collect()}


def test_effects_are_exact(model):
    assert effects(model, "movie", "movie_id") == pytest.approx({1: 3 / 4, 2: -2 / 3, 3: 0.0, 4: -1 / 2})
    assert effects(model, "user", "user_id") == pytest.approx({1: 17 / 48, 2: -13 / 36, 3: -3 / 16})
    assert effects(model, "genres", "genres") == pytest.approx({"A|B": 7 / 54, "A": -95 / 432, "C": -5 / 32})
    assert effects(model, "year", "release_year") == pytest.approx({1995: 145 / 2592, 2001: -503 / 3456})


def test_stage_scores(spark, model):
    test = spark.createDataFrame(TEST, "user_id bigint, movie_id bigint, rating double")
    got = {r["model_name"]: r["rmse"] for r in stage_rmses(model.with_effects(test), model).collect()}
    assert got == pytest.approx({"mean": 0.912871, "+movie": 0.481125, "+user": 0.473616,
                                 "+genres": 0.302306, "+year": 0.354536}, abs=1e-6)


def test_predictions(spark, model):
    test = spark.createDataFrame(TEST, "user_id bigint, movie_id bigint, rating double")
    preds = {(r["user_id"], r["movie_id"]): r["prediction"] for r in model.transform(test).collect()}
    assert preds == pytest.approx({(2, 3): 3.122975, (1, 4): 3.052373, (3, 2): 2.481867}, abs=1e-6)
