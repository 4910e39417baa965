"""Plan checks: pruned and filtered scans, no Python in the jobs, grid size independent of shuffles."""

from __future__ import annotations

import re

from ratewise.operators.tuning import grid, penalty_curve
from ratewise.plans import modelling, profiling
from tests.conftest import folder


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_scans_read_only_needed_columns(spark, capsys):
    text = plan_text(profiling.dataset_summary(spark, folder("sf0.001")), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas == ["struct<user_id:bigint,movie_id:bigint>"]


def test_null_rating_filter_reaches_the_scan(spark, capsys):
    text = plan_text(profiling.global_mean_rating(spark, folder("sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(rating)]" in text


def test_no_python_evaluation_in_jobs(spark, capsys):
    for job in (profiling.ratings_quality_check, profiling.genre_mean_intervals,
                modelling.predict_requests, modelling.holdout_split_rows):
        text = plan_text(job(spark, folder("sf0.001")), capsys)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_active_users_avoid_a_window_over_ratings(spark, capsys):
    text = plan_text(profiling.active_user_ratings(spark, folder("sf0.001")), capsys)
    assert "Window" not in text


def test_penalty_grid_does_not_add_shuffles(spark, capsys):
    cols = {f"{st}_{p}_{r}": 1.0 for r in range(1, 6) for p in ("in", "it", "tr", "sc") for st in ("n", "s", "q")}
    sums = spark.createDataFrame([dict(cols, movie_id=1)])
    small = plan_text(penalty_curve(sums, grid(1.0), 5), capsys)
    large = plan_text(penalty_curve(sums, grid(0.1), 5), capsys)
    assert small.count("Exchange") == large.count("Exchange")
    assert penalty_curve(sums, grid(0.1), 5).count() == 5 * 101
