"""A model that got new ratings equals one fitted on all of them."""

from __future__ import annotations

import pytest

from ratewise.operators.effects import STAGE_KEYS, fit_additive_effects, load_additive_effects
from ratewise.operators.totals import add_ratings, load_totals, model_of, no_totals
from ratewise.plans import modelling
from ratewise.plans.common import attributes
from ratewise.session import store, workspace
from ratewise.sources.lines import classify_rating_lines, parsed_ratings
from ratewise.sources.tables import read_lines, read_ratings
from tests.conftest import folder


def effects_of(model):
    return {(s, r[0]): (r.n, pytest.approx(r.effect, abs=1e-9))
            for s, t in model.effects.items() for r in t.select(STAGE_KEYS[s], "n", "effect").collect()}


def test_job_equals_a_full_fit(spark):
    where = folder("odd")
    lines = parsed_ratings(classify_rating_lines(read_lines(spark, where, "rating_lines"))).drop("rated_at")
    rows = read_ratings(spark, where).where("rating IS NOT NULL").drop("rated_at").unionByName(lines)
    want = fit_additive_effects(rows, attributes(spark, where), workspace(spark), "full-fit")
    got = modelling.update_model(spark, where).collect()
    assert {(r.stage, r[STAGE_KEYS[r.stage]]): (r.n, r.effect) for r in got} == effects_of(want)
    assert got[0].mu == pytest.approx(want.mu)


def test_small_batches_one_after_the_other(spark):
    schema, ws = "user_id long, movie_id long, rating double", store(spark)
    rows = [(u, m, float((u * m) % 5)) for u in range(12) for m in range(u % 4, 9)]
    batches = [rows[:50], [], [(99, 3, 4.5), (99, 3, 4.5)], rows[50:], [(1, 777, 0.5)]]
    catalogue = spark.createDataFrame([(m, "AB"[m % 2], 1990 + m % 3) for m in range(8)], "movie_id long, genres string, release_year int")
    totals, known = no_totals(spark), spark.createDataFrame([], schema)
    for i, batch in enumerate(batches):
        before = effects_of(model_of(totals, catalogue, ws, f"batches/{i}/before")) if not batch else None
        batch = spark.createDataFrame(batch, schema)
        add_ratings(totals, known, batch, ws, f"batches/{i}")
        totals, known = load_totals(spark, ws, f"batches/{i}"), known.unionByName(batch)
        model_of(totals, catalogue, ws, f"batches/{i}/model")
        saved = load_additive_effects(spark, ws, f"batches/{i}/model", catalogue)
        want = fit_additive_effects(known, catalogue, workspace(spark), f"batches-refit/{i}")
        assert effects_of(saved) == effects_of(want) and saved.mu == pytest.approx(want.mu)
        assert before is None or before == effects_of(saved)
