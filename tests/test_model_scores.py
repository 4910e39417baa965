"""Latent factors, bootstrap intervals, saved models and ingest steps."""

from __future__ import annotations

import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators.bootstrap import bootstrap_sums
from ratewise.operators.factors import fit_factors, with_inner_product
from ratewise.plans import modelling, tuning
from ratewise.session import workspace
from tests.conftest import folder


def test_factors_find_a_planted_structure(spark):
    rng = np.random.default_rng(1)
    taste, kind = rng.normal(0, 1, (120, 2)), rng.normal(0, 1, (60, 2))
    pairs = [(u, m) for u in range(120) for m in range(60) if rng.random() < 0.5 or m == 0]
    rows = [(u, m, float(taste[u] @ kind[m] + rng.normal(0, 0.1))) for u, m in pairs]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, value double")
    held_out = F.xxhash64("user_id", "movie_id") % 5 == 0
    users, movies = fit_factors(df.where(~held_out), workspace(spark), "planted-factors", rank=2, penalty=0.5)
    scored = with_inner_product(df.where(held_out), users, movies)
    left, whole = scored.agg(F.avg((F.col("value") - F.col("match")) ** 2), F.avg(F.col("value") ** 2)).first()
    assert left < 0.05 * whole
    unknown = spark.createDataFrame([(999, 1)], "user_id long, movie_id long")
    assert with_inner_product(unknown, users, movies).first().match == 0


def test_factor_comparison_beats_the_mean(spark):
    rows = {r.model_name: r for r in modelling.factor_model_comparison(spark, folder("sf0.001")).collect()}
    assert set(rows) == {"mean", "additive", "factors"} and len({r.n for r in rows.values()}) == 1
    assert rows["factors"].rmse < rows["mean"].rmse


def test_bootstrap_sums(spark):
    df = spark.range(3000).select("id", (F.rand(1) * 4).alias("x"))
    one = sorted(bootstrap_sums(df.repartition(3), "id", ["x"], 400).collect())
    other = sorted(bootstrap_sums(df.repartition(7), "id", ["x"], 400).collect())
    assert [r.draw for r in one] == list(range(1, 401))
    assert np.allclose([tuple(r) for r in one], [tuple(r) for r in other])
    values = np.array([r.x for r in df.collect()])
    rng = np.random.default_rng(0)
    means = [rng.choice(values, len(values)).mean() for _ in range(4000)]
    got = np.array([r.x / r.n for r in one])
    assert got.mean() == pytest.approx(values.mean(), abs=4 * np.std(means) / 20)
    assert got.std() == pytest.approx(np.std(means), rel=0.15)
    assert np.var([r.n for r in one]) == pytest.approx(3000, rel=0.3)


def test_rmse_intervals(spark):
    rows = modelling.rmse_intervals(spark, folder("sf0.001")).collect()
    assert [r.model_name for r in rows] == ["mean", "+movie", "+user", "+genres", "+year"]
    assert all(r.lower < r.rmse < r.upper for r in rows)
    assert rows[0].gain is None and all(r.gain_lower <= r.gain <= r.gain_upper for r in rows[1:])
    assert rows[1].gain == pytest.approx(rows[0].rmse - rows[1].rmse)
    want = modelling.fixed_penalty_stage_rmse(spark, folder("sf0.001")).collect()
    assert [r.rmse for r in rows] == pytest.approx([r.rmse for r in sorted(want)])


def test_averaged_effects_write_inner_splits(spark):
    tuning.averaged_movie_effects(spark, folder("sf0.001"))
    root = workspace(spark).root
    tables = glob.glob(f"{root.removeprefix('file:')}/fixed-movie-*/resamples")
    newest = spark.read.parquet(max(tables))
    assert {r[0] for r in newest.select("part_1").distinct().collect()} >= {"test", "inner_train", "inner_test"}


def test_backtest_rows_carry_one_effect_of_their_movie(spark):
    plan = modelling.yearly_backtest(spark, folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Join LeftOuter, (user_id"):]
    assert "bm#" in below and "[place" in below.split("Join LeftOuter, (movie_id")[0]


def test_removed_rows(spark):
    where = folder("odd")
    removed = modelling.removed_rows(spark, where)
    split = modelling.holdout_split_rows(spark, where)
    want = split.where("drawn AND role = 'train'").drop("drawn", "role")
    assert sorted(map(str, removed.collect())) == sorted(map(str, want.collect())) and removed.count() > 0
    kept = split.where("NOT drawn")
    for row in removed.limit(20).collect():
        assert not kept.where(F.col("user_id") == row.user_id).count() or not kept.where(F.col("movie_id") == row.movie_id).count()
