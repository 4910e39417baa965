"""Resample-based jobs: splits, penalty curves, tuned penalties, averaged effects, model comparison.

The standalone jobs treat every rated row as the training table; the
whole modelling job first holds out 10% for validation, tunes on the rest,
refits there with the tuned penalties and resampled mean, and scores the
holdout once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.stats import null_safe_rmse
from ratewise.operators.effects import (
    EFFECT_NAMES,
    STAGE_KEYS,
    STAGE_TYPES,
    STAGES,
    AdditiveEffectsModel,
    fit_additive_effects,
)
from ratewise.operators.enrich import movie_attributes
from ratewise.operators.identity import RATING_ID
from ratewise.operators.split import (
    TEST,
    TRAIN,
    VALIDATION,
    Draw,
    explode_reps,
    holdout_split,
    mask_columns,
    outer_membership,
    part_col,
    resample_membership,
    start_columns,
)
from ratewise.operators.tuning import ResampleTuning, rep_effects
from ratewise.plans.common import attributes, keyed_ratings, run_name
from ratewise.session import Workspace, workspace, write_table
from ratewise.sources.tables import read_movies, read_ratings

TIMES = 5
SEED = 1
RESAMPLE_P = 0.2
HOLDOUT_P = 0.1
FIXED_PENALTY = 5.0
RATING_COLS = ["user_id", "movie_id", "rating", "rated_at"]


def tuning_columns(membership: DataFrame) -> DataFrame:
    """What tuning reads of a membership table."""
    return membership.select("user_id", "movie_id", "rating", *mask_columns())


def resample_draws(*salts: str) -> list[tuple[Draw, range]]:
    """The draws of the five resamples: ``outer`` for test parts, ``inner`` for tuning splits."""
    return [(Draw(RESAMPLE_P, SEED, salt), range(1, TIMES + 1)) for salt in salts]


def inner_resamples(ratings: DataFrame, ws: Workspace, run: str, times: int = TIMES) -> DataFrame:
    """Five stratified 80/20 resamples with inner tuning splits."""
    keyed = keyed_ratings(ratings, ws, run, resample_draws("outer", "inner"))
    return resample_membership(keyed, times, RESAMPLE_P, RESAMPLE_P, SEED, id_col=RATING_ID, keep=RATING_COLS)


def outer_resamples(ratings: DataFrame, ws: Workspace, run: str, times: int = TIMES) -> DataFrame:
    """The same five resamples without tuning splits and scored rows."""
    keyed = keyed_ratings(ratings, ws, run, resample_draws("outer"))
    return outer_membership(keyed, times, RESAMPLE_P, SEED, id_col=RATING_ID)


def written_resamples(membership: DataFrame, ws: Workspace, run: str, times: int = TIMES) -> DataFrame:
    """Resamples written to the workspace, for jobs that read them several times.

    The masks tell which rows are scored, so ``scored_r`` is not written beside them.
    """
    parts = [part_col(r) for r in range(1, times + 1)]
    return write_table(membership.select(*RATING_COLS, *parts, *mask_columns()), ws.path(run, "resamples"))


def _tuning(spark: SparkSession, folder: str, name: str, penalties=None, resamples=inner_resamples) -> ResampleTuning:
    ws = workspace(spark)
    run = run_name(name, folder)
    membership = written_resamples(resamples(read_ratings(spark, folder), ws, run), ws, run)
    return ResampleTuning(tuning_columns(membership),
                          attributes(spark, folder), ws, f"{run}/tuning", TIMES,
                          penalties=dict(penalties or {}))


def repeated_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Each rated row once per rep with ``is_test``; test parts of reps may overlap."""
    ws = workspace(spark)
    membership = outer_resamples(read_ratings(spark, folder), ws, run_name("resamples", folder))
    long = explode_reps(membership, TIMES, RATING_COLS)
    return long.select(*RATING_COLS, F.col("rep").cast("int").alias("rep"),
                       (F.col("part") == TEST).alias("is_test"))


def tuning_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Each rated row once per rep with its part: test, inner_train, inner_test or dropped."""
    ws = workspace(spark)
    membership = inner_resamples(read_ratings(spark, folder), ws, run_name("resamples", folder))
    long = explode_reps(membership, TIMES, RATING_COLS)
    return long.select(*RATING_COLS, F.col("rep").cast("int").alias("rep"), "part")


def resampled_mean(spark: SparkSession, folder: str) -> DataFrame:
    """``mu``: mean over the five reps of each training part's mean rating."""
    tuning = _tuning(spark, folder, "resampled-mean", resamples=outer_resamples)
    mu = tuning.resampled_mean()
    return tuning.raw_movie_sums().agg(F.count(F.lit(1)).alias("_k")).select(
        F.lit(mu).cast("double").alias("mu"), F.lit(TIMES).cast("int").alias("n_reps"))


def _scalar_row(source: DataFrame, **values) -> DataFrame:
    cols = []
    for name, (value, dtype) in values.items():
        cols.append(F.lit(value).cast(dtype).alias(name))
    return source.limit(1).select(*cols)


def baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Mean over reps of the RMSE of predicting ``mu`` on each rep's scored test rows."""
    tuning = _tuning(spark, folder, "baseline")
    return _scalar_row(tuning.raw_movie_sums(), rmse=(tuning.baseline_score(), "double"))


def movie_penalty_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Inner-test RMSE of the movie effect per rep and penalty 0, 0.25, ..., 10."""
    tuning = _tuning(spark, folder, "tuning-movie")
    return tuning.run_stage("movie").curve


def movie_tuned_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """The movie effect's penalty: the mean of the five per-rep winners."""
    tuning = _tuning(spark, folder, "tuning-movie")
    result = tuning.run_stage("movie")
    return _scalar_row(result.sums, effect_name=(EFFECT_NAMES["movie"], "string"),
                       penalty=(result.penalty, "double"))


def averaged_movie_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Movie effect with penalty 5 on each rep's training part, averaged over the reps holding it."""
    tuning = _tuning(spark, folder, "fixed-movie", {"movie": FIXED_PENALTY})
    return tuning.run_stage("movie").averaged.select("movie_id", "effect", "reps")


def movie_effects_by_rep(spark: SparkSession, folder: str) -> DataFrame:
    """The five reps' movie effects (penalty 5) side by side, and their mean where present."""
    tuning = _tuning(spark, folder, "effects-by-rep", {"movie": FIXED_PENALTY}, outer_resamples)
    result = tuning.run_stage("movie")
    wide = rep_effects(result.sums, "movie_id", FIXED_PENALTY, TIMES)
    return wide.join(result.averaged.select("movie_id", F.col("effect").alias("mean_effect")),
                     "movie_id").select("movie_id", *[f"effect_{r}" for r in range(1, TIMES + 1)],
                                        "mean_effect")


def _curves(tuning: ResampleTuning, stages) -> DataFrame:
    tuning.run(STAGES[: max(STAGES.index(s) for s in stages) + 1])
    parts = [tuning.results[s].curve.select(F.lit(s).alias("stage"), "rep", "penalty", "rmse")
             for s in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def user_penalty_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Inner-test RMSE of the user effect per rep and penalty, after the averaged movie effect."""
    tuning = _tuning(spark, folder, "tuning")
    return tuning.run(("movie", "user"))["user"].curve


def genre_and_year_penalty_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Inner-test RMSE of the genre and release-year effects per rep and penalty 0..10."""
    return _curves(_tuning(spark, folder, "tuning"), ("genres", "year"))


def penalty_curves_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Inner-test RMSE per stage, rep and penalty; each stage on earlier averaged effects."""
    return _curves(_tuning(spark, folder, "tuning"), STAGES)


def _penalty_rows(tuning: ResampleTuning, source: DataFrame) -> DataFrame:
    rows = [(EFFECT_NAMES[s], float(tuning.results[s].penalty)) for s in STAGES]
    items = F.array(*[F.struct(F.lit(n).alias("effect_name"), F.lit(p).cast("double").alias("penalty"))
                      for n, p in rows])
    return source.limit(1).select(F.explode(items).alias("x")).select("x.*")


def tuned_penalties(spark: SparkSession, folder: str) -> DataFrame:
    """Penalty per effect (movies, users, genres, year_of_release): mean of each stage's winners."""
    tuning = _tuning(spark, folder, "tuning")
    tuning.run()
    return _penalty_rows(tuning, tuning.results["year"].sums)


def averaged_effects_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """All four stages' averaged effects with tuned penalties, one long table."""
    tuning = _tuning(spark, folder, "tuning")
    tuning.run()
    parts = []
    for s in STAGES:
        cols = [F.lit(s).alias("stage")]
        for other in STAGES:
            k = STAGE_KEYS[other]
            cols.append((F.col(k) if other == s else F.lit(None)).cast(STAGE_TYPES[other]).alias(k))
        parts.append(tuning.results[s].averaged.select(*cols, "effect", "reps"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stage_rows(tuning: ResampleTuning, source: DataFrame, with_baseline: bool) -> DataFrame:
    rows = []
    if with_baseline:
        rows.append((0, "mean", tuning.baseline_score()))
    for i, s in enumerate(STAGES, start=1):
        rows.append((i, f"+{s}", tuning.results[s].score))
    items = F.array(*[F.struct(F.lit(i).cast("int").alias("step"), F.lit(n).alias("model_name"),
                               F.lit(v).cast("double").alias("rmse")) for i, n, v in rows])
    return source.limit(1).select(F.explode(items).alias("x")).select("x.*")


def stage_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Mean over reps of each incremental model's scored-test RMSE (steps 1 to 4)."""
    tuning = _tuning(spark, folder, "tuning")
    tuning.run()
    return _stage_rows(tuning, tuning.results["year"].sums, with_baseline=False)


@dataclass
class ModellingResult:
    tuning: ResampleTuning
    model: AdditiveEffectsModel
    validation_rmse: float | None
    validation_rows: int
    split: DataFrame


def tune_fit_and_score(ratings: DataFrame, movies: DataFrame, ws: Workspace, run: str) -> ModellingResult:
    """The whole modelling job on a ratings table and a catalogue.

    Holdout (10%, covered), five resamples of the training part, tuning of the
    four stages in order, refit on the training part with the tuned penalties
    and resampled mean, and one score on the validation part.
    """
    attrs = movie_attributes(movies).select("movie_id", "genres", "release_year")
    keyed = keyed_ratings(ratings, ws, run, [(Draw(HOLDOUT_P, SEED, "holdout"), [0]), *resample_draws("outer", "inner")])
    split = write_table(holdout_split(keyed, HOLDOUT_P, SEED, id_col=RATING_ID), ws.path(run, "split"),
                        partition_by=["role"])
    train = split.where(F.col("role") == TRAIN).select(*RATING_COLS, "occurrence", *start_columns(keyed))
    membership = resample_membership(train, TIMES, RESAMPLE_P, RESAMPLE_P, SEED, id_col=RATING_ID, keep=RATING_COLS)
    membership = written_resamples(membership, ws, run)
    tuning = ResampleTuning(tuning_columns(membership),
                            attrs, ws, f"{run}/tuning", TIMES)
    tuning.run()
    model = fit_additive_effects(train.select("user_id", "movie_id", "rating"), attrs, ws,
                                 f"{run}/final", mu=tuning.resampled_mean(),
                                 penalties=tuning.tuned_penalties())
    validation = split.where(F.col("role") == VALIDATION).select(*RATING_COLS)
    row = model.transform(validation).agg(
        null_safe_rmse(F.col("prediction") - F.col("rating")).alias("rmse"),
        F.count(F.lit(1)).alias("n")).first()
    return ModellingResult(tuning, model, row["rmse"], row["n"], split)


def comparison_table(result: ModellingResult) -> DataFrame:
    """Six rows: baseline, four incremental models (resample scores) and the final holdout score."""
    t = result.tuning
    rows = [(0, "mean", t.baseline_score(), "resamples")]
    for i, s in enumerate(STAGES, start=1):
        rows.append((i, f"+{s}", t.results[s].score, "resamples"))
    rows.append((5, "final", result.validation_rmse, "validation"))
    items = F.array(*[F.struct(F.lit(i).cast("int").alias("step"), F.lit(n).alias("model_name"),
                               F.lit(v).cast("double").alias("rmse"), F.lit(e).alias("evaluated_on"))
                      for i, n, v, e in rows])
    return result.split.limit(1).select(F.explode(items).alias("x")).select("x.*")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline, the four incremental models and the final tuned model, with where each was scored."""
    ws = workspace(spark)
    result = tune_fit_and_score(read_ratings(spark, folder), read_movies(spark, folder), ws,
                                run_name("modelling", folder))
    return comparison_table(result)


def tune_fit_and_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """One row: resampled mean, tuned penalties, and the final model's validation RMSE and rows."""
    ws = workspace(spark)
    result = tune_fit_and_score(read_ratings(spark, folder), read_movies(spark, folder), ws,
                                run_name("modelling", folder))
    p = result.tuning.tuned_penalties()
    return result.split.limit(1).select(
        F.lit(result.tuning.resampled_mean()).cast("double").alias("mu"),
        *[F.lit(p[s]).cast("double").alias(f"{EFFECT_NAMES[s]}_penalty") for s in STAGES],
        F.lit(result.validation_rmse).cast("double").alias("validation_rmse"),
        F.lit(result.validation_rows).cast("bigint").alias("validation_rows"))


def penalty_winners_by_rep(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage and rep: the winning penalty and its inner-test RMSE, before averaging."""
    tuning = _tuning(spark, folder, "tuning")
    tuning.run()
    parts = []
    for s in STAGES:
        curve = tuning.results[s].curve
        best = curve.where(F.col("rmse").isNotNull()).groupBy("rep").agg(
            F.min_by(F.struct("penalty", "rmse"), F.struct(F.round("rmse", 12), F.col("penalty"))).alias("b"))
        parts.append(best.select(F.lit(EFFECT_NAMES[s]).alias("effect_name"), "rep",
                                 F.col("b.penalty").alias("penalty"), F.col("b.rmse").alias("rmse")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resample_stage_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and rep: the scored-test RMSE behind each averaged stage score."""
    tuning = _tuning(spark, folder, "tuning")
    tuning.run()
    tuning.baseline_score()
    parts = [tuning.baseline_scores.select(F.lit(0).alias("step"), F.lit("mean").alias("model_name"),
                                           "rep", "rmse")]
    for i, s in enumerate(STAGES, start=1):
        parts.append(tuning.results[s].scores.select(F.lit(i).alias("step"), F.lit(f"+{s}").alias("model_name"),
                                                     "rep", "rmse"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("step").cast("int").alias("step"), "model_name", "rep", "rmse")
