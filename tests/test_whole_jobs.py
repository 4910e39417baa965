"""Whole-analysis jobs agree with each other, with their round trips and on held-out rows.

These jobs have no literal SQL of their own.  Each is checked against jobs
that do (tuned penalties, stage scores, split sizes), against the same job
over a snapshot or over tables parsed from the raw exports, or by beating
the mean-only prediction on the validation rows.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ratewise.plans import modelling, tuning
from tests.conftest import folder

FOLDERS = ["sf0.001", "odd"]


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def _comparison(df):
    return {r["step"]: (r["model_name"], r["rmse"], r["evaluated_on"]) for r in df.collect()}


@pytest.mark.parametrize("where", FOLDERS)
def test_rep_winners_average_to_the_tuned_penalties(spark, where):
    path = folder(where)
    winners = tuning.penalty_winners_by_rep(spark, path)
    assert winners.columns == ["effect_name", "rep", "penalty", "rmse"]
    by_effect = {r["effect_name"]: (r["p"], r["k"]) for r in
                 winners.groupBy("effect_name").agg(F.avg("penalty").alias("p"),
                                                    F.count(F.lit(1)).alias("k")).collect()}
    tuned = {r["effect_name"]: r["penalty"] for r in tuning.tuned_penalties(spark, path).collect()}
    assert set(by_effect) == set(tuned)
    for name, (mean, reps) in by_effect.items():
        assert reps == tuning.TIMES
        assert _close(mean, tuned[name])


@pytest.mark.parametrize("where", FOLDERS)
def test_rep_scores_average_to_the_stage_scores(spark, where):
    path = folder(where)
    scores = tuning.resample_stage_scores(spark, path)
    assert scores.columns == ["step", "model_name", "rep", "rmse"]
    per_step = {r["step"]: (r["m"], r["k"], r["ok"]) for r in scores.groupBy("step").agg(
        F.avg("rmse").alias("m"), F.count(F.lit(1)).alias("k"), F.count("rmse").alias("ok")).collect()}
    assert sorted(per_step) == [0, 1, 2, 3, 4]
    stages = {r["step"]: r["rmse"] for r in tuning.stage_rmse(spark, path).collect()}
    baseline = tuning.baseline_rmse(spark, path).first()["rmse"]
    for step, (mean, reps, ok) in per_step.items():
        assert reps == tuning.TIMES
        want = baseline if step == 0 else stages[step]
        assert _close(mean if ok == reps else None, want)


def test_final_model_beats_the_mean_on_the_validation_rows(spark):
    path = folder("sf0.001")
    row = tuning.tune_fit_and_score_model(spark, path).first()
    validation = modelling.holdout_split_rows(spark, path).where(F.col("role") == "validation")
    mean_only = validation.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(row["mu"]), 2)))).first()[0]
    assert row["validation_rows"] == validation.count()
    assert row["validation_rmse"] < mean_only
