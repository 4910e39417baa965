"""Model jobs with fixed penalties: effects, the fitted model, predictions, holdout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.stats import null_safe_rmse
from ratewise.operators import backtest, factors, profile
from ratewise.operators.bootstrap import bootstrap_sums
from ratewise.operators.effects import (
    DEFAULT_PENALTY,
    STAGE_KEYS,
    STAGES,
    AdditiveEffectsModel,
    fit_additive_effects,
    load_additive_effects,
    stage_rmses,
)
from ratewise.operators.identity import RATING_ID, with_rating_ids
from ratewise.operators.joint import fit_joint_effects
from ratewise.operators.quantiles import strata
from ratewise.operators.split import TRAIN, VALIDATION, Draw, approx_holdout_split, holdout_split, start_columns
from ratewise.operators.totals import add_ratings, load_totals, model_of, no_totals
from ratewise.plans.common import attributes, keyed_ratings, run_name
from ratewise.session import Workspace, store, workspace, write_table
from ratewise.sources.lines import classify_rating_lines, parsed_ratings
from ratewise.sources.tables import read_lines, read_ratings, read_requests

HOLDOUT_P = 0.1
SEED = 1


def fit_on_all_ratings(spark: SparkSession, folder: str, stages=STAGES,
                       penalties: dict[str, float] | None = None,
                       name: str = "model") -> AdditiveEffectsModel:
    """Fit the first ``stages`` on every rated row, ``mu`` the mean rating."""
    ws = workspace(spark)
    data = read_ratings(spark, folder).where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")
    return fit_additive_effects(data, attributes(spark, folder), ws, run_name(name, folder),
                                penalties=penalties, stages=stages)


def _effect(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    stages = STAGES[: STAGES.index(stage) + 1]
    model = fit_on_all_ratings(spark, folder, stages, name=f"effects-{stage}")
    key = STAGE_KEYS[stage]
    return model.effects[stage].select(key, F.col("n").cast("bigint").alias("n"), "effect")


def movie_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Shrunken mean of ``rating - mu`` per movie, penalty 5."""
    return _effect(spark, folder, "movie")


def user_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Shrunken mean per user of what the movie effect leaves."""
    return _effect(spark, folder, "user")


def genre_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Shrunken mean per exact genre string after the movie and user effects."""
    return _effect(spark, folder, "genres")


def year_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Shrunken mean per release year after the movie, user and genre effects."""
    return _effect(spark, folder, "year")


def fit_model(spark: SparkSession, folder: str) -> DataFrame:
    """All four effect tables of the model fitted on every rating, in one long table."""
    return fit_on_all_ratings(spark, folder).effect_table()


def joint_effects(spark: SparkSession, folder: str, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """All four kinds of effects, fitted together on every rating, in one long table."""
    data = read_ratings(spark, folder).where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")
    return fit_joint_effects(data, attributes(spark, folder), workspace(spark), run_name("joint-effects", folder), penalty).effect_table()


def predict_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction for each request; null when its user, movie, genres or year has no effect."""
    model = fit_on_all_ratings(spark, folder)
    requests = read_requests(spark, folder).select("request_id", "user_id", "movie_id")
    return model.transform(requests).select("request_id", "user_id", "movie_id", "prediction")


def predict_with_saved_model(spark: SparkSession, folder: str, saved: Workspace, name: str) -> DataFrame:
    """Prediction for each request by a model that an earlier run wrote as ``name`` below ``saved``."""
    model = load_additive_effects(spark, saved, name, attributes(spark, folder))
    requests = read_requests(spark, folder).select("request_id", "user_id", "movie_id")
    return model.transform(requests).select("request_id", "user_id", "movie_id", "prediction")


def score_new_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction and error for each newly exported rating, by a model that was saved and is read back."""
    saved, name = store(spark), run_name("rating-model", folder)
    rated = read_ratings(spark, folder).where(F.col("rating").isNotNull())
    fit_additive_effects(rated.select("user_id", "movie_id", "rating"), attributes(spark, folder), saved, name)
    return score_lines(spark, saved, name, read_lines(spark, folder, "rating_lines"), attributes(spark, folder))


def score_lines(spark: SparkSession, saved: Workspace, name: str, lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Score the valid rating lines with the model that an earlier run wrote as ``name`` below ``saved``."""
    model = load_additive_effects(spark, saved, name, catalogue)
    scored = model.transform(parsed_ratings(classify_rating_lines(lines)))
    return scored.select("user_id", "movie_id", "rating", "rated_at", "prediction",
                         (F.col("prediction") - F.col("rating")).alias("error"))


def update_model(spark: SparkSession, folder: str) -> DataFrame:
    """The effects of a saved model after the newly exported ratings were added to it."""
    saved, name = store(spark), run_name("updated-model", folder)
    catalogue = attributes(spark, folder)
    known = read_ratings(spark, folder).where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")
    first = add_ratings(no_totals(spark), known.limit(0), known, saved, f"{name}/first")
    model_of(first, catalogue, saved, f"{name}/first/model")
    batch = parsed_ratings(classify_rating_lines(read_lines(spark, folder, "rating_lines")))
    totals = add_ratings(load_totals(spark, saved, f"{name}/first"), known, batch, saved, f"{name}/second")
    return model_of(totals, catalogue, saved, f"{name}/second/model").effect_table()


def yearly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Each calendar year scored by the model of all earlier ratings, beside predicting their mean."""
    return backtest.yearly_backtest(read_ratings(spark, folder), attributes(spark, folder), workspace(spark),
                                    run_name("yearly-backtest", folder))


def effect_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of each stage's effects: 10 bins for movie and user, 100 for genres and year."""
    model = fit_on_all_ratings(spark, folder)
    bins = {"movie": 10, "user": 10, "genres": 100, "year": 100}
    parts = [profile.histogram_by_bins(model.effects[s], "effect", bins[s])
             .select(F.lit(s).alias("stage"), "bin", "lower", "upper", "n") for s in STAGES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def holdout_table(spark: SparkSession, folder: str, name: str = "holdout") -> tuple[Workspace, str, DataFrame]:
    """The stratified 10% holdout of rated rows, written partitioned by role."""
    ws = workspace(spark)
    run = run_name(name, folder)
    keyed = keyed_ratings(read_ratings(spark, folder), ws, run, [(Draw(HOLDOUT_P, SEED, "holdout"), [0])])
    split = holdout_split(keyed, HOLDOUT_P, SEED, id_col=RATING_ID).drop(*start_columns(keyed))
    return ws, run, write_table(split, ws.path(run, "split"), partition_by=["role"])


def holdout_split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every rated row with ``drawn`` and its ``role`` in the holdout."""
    _, _, split = holdout_table(spark, folder)
    return split.select("user_id", "movie_id", "rating", "rated_at", "drawn", "role")


def split_strata(spark: SparkSession, folder: str, p: float = HOLDOUT_P) -> DataFrame:
    """Cut points, sizes and quotas of the strata that the holdout draws from."""
    return strata(read_ratings(spark, folder), "rating", p)


def removed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drawn rows that go back to training because no undrawn row has their user, or none their movie."""
    _, _, split = holdout_table(spark, folder)
    return split.where(F.col("drawn") & (F.col("role") == TRAIN)).select("user_id", "movie_id", "rating", "rated_at")


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per role of the holdout; always one row for each of the two roles."""
    _, _, split = holdout_table(spark, folder)
    sizes = [F.struct(F.lit(r).alias("role"), F.count_if(F.col("role") == r).alias("n")) for r in (TRAIN, VALIDATION)]
    return split.agg(F.array(*sizes).alias("sizes")).select(F.inline("sizes"))


def approx_holdout_split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout drawing each rated row independently with probability 0.1."""
    ws = workspace(spark)
    run = run_name("approx-holdout", folder)
    rated = read_ratings(spark, folder).where(F.col("rating").isNotNull())
    keyed = write_table(with_rating_ids(rated), ws.path(run, "keyed"))
    split = approx_holdout_split(keyed, HOLDOUT_P, SEED)
    split = write_table(split, ws.path(run, "split"), partition_by=["role"])
    return split.select("user_id", "movie_id", "rating", "rated_at", "drawn", "role")


def _holdout_model(spark: SparkSession, folder: str) -> tuple[AdditiveEffectsModel, DataFrame]:
    ws, run, split = holdout_table(spark, folder, "holdout-model")
    train = split.where(F.col("role") == TRAIN).select("user_id", "movie_id", "rating")
    validation = split.where(F.col("role") == VALIDATION).select(
        "user_id", "movie_id", "rating", "rated_at")
    model = fit_additive_effects(train, attributes(spark, folder), ws, f"{run}/model")
    return model, validation


def fixed_penalty_stage_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE of the mean and of each incremental model, every penalty 5."""
    model, validation = _holdout_model(spark, folder)
    return stage_rmses(model.with_effects(validation), model)


def factor_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout RMSE of the mean, of the additive model, and of that model plus latent factors of what it leaves."""
    ws, run, split = holdout_table(spark, folder, "factor-models")
    part = split.select("user_id", "movie_id", "rating", "role")
    train, validation = (part.where(F.col("role") == role).drop("role") for role in (TRAIN, VALIDATION))
    model = fit_additive_effects(train, attributes(spark, folder), ws, f"{run}/additive")
    rest = model.transform(train).select("user_id", "movie_id", (F.col("rating") - F.col("prediction")).alias("value"))
    users, movies = factors.fit_factors(write_table(rest, ws.path(run, "rest")), ws, f"{run}/factors")
    scored = factors.with_inner_product(model.transform(validation), users, movies)
    guesses = {"mean": F.lit(model.mu), "additive": F.col("prediction"), "factors": F.col("prediction") + F.col("match")}
    row = scored.agg(F.count("*").alias("n"), *[null_safe_rmse(g - F.col("rating")).alias(name) for name, g in guesses.items()])
    models = F.array(*[F.struct(F.lit(name).alias("model_name"), F.col(name).alias("rmse"), "n") for name in guesses])
    return row.select(F.inline(models))


def rmse_intervals(spark: SparkSession, folder: str, draws: int = 1000) -> DataFrame:
    """Holdout RMSE of the mean and of each incremental model, and each step's gain, with 95% bootstrap intervals.

    All steps are scored on the same draws of validation rows, so a gain whose interval is above 0 is
    more than chance.
    """
    ws, run, split = holdout_table(spark, folder, "rmse-intervals")
    train = split.where(F.col("role") == TRAIN).select("user_id", "movie_id", "rating")
    model = fit_additive_effects(train, attributes(spark, folder), ws, f"{run}/model")
    guess, squares = F.lit(model.mu), {}
    for step in range(len(STAGES) + 1):
        guess = guess + F.col(f"b_{STAGES[step - 1]}") if step else guess
        squares[f"q{step}"] = (guess - F.col("rating")) ** 2
    scored = model.with_effects(split.where(F.col("role") == VALIDATION))
    errors = write_table(scored.select(F.expr(RATING_ID).alias("rating_id"), *[q.alias(name) for name, q in squares.items()]), ws.path(run, "errors"))
    draws_table = write_table(bootstrap_sums(errors, "rating_id", list(squares), draws, SEED), ws.path(run, "draws"))

    def steps(n: str, total: str) -> dict[str, str]:
        rmse = {f"r{i}": f"sqrt({total.format(i)} / {n})" for i in range(len(squares))}
        return rmse | {f"g{i}": f"{rmse[f'r{i - 1}']} - {rmse[f'r{i}']}" for i in range(1, len(squares))}

    exact = errors.selectExpr(*[f"{e} AS {name}" for name, e in steps("count(*)", "sum(q{})").items()]).first()
    bounds = draws_table.selectExpr(*[f"percentile({e}, array(0.025, 0.975)) AS {name}" for name, e in steps("n", "q{}").items()]).first()
    rows = []
    for step in range(len(squares)):
        r, g = f"r{step}", f"g{step}"
        gain = (exact[g], *(bounds[g] or (None, None))) if step else (None, None, None)
        rows.append((step, f"+{STAGES[step - 1]}" if step else "mean", exact[r], *(bounds[r] or (None, None)), *gain))
    return spark.createDataFrame(rows, "step int, model_name string, rmse double, lower double, upper double, gain double, "
                                       "gain_lower double, gain_upper double")


def validation_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the four-effect model on the validation part, and its row count."""
    model, validation = _holdout_model(spark, folder)
    scored = model.transform(validation)
    return scored.agg(null_safe_rmse(F.col("prediction") - F.col("rating")).alias("rmse"),
                      F.count(F.lit(1)).alias("n"))


def validation_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per validation row: prediction and error (prediction minus rating)."""
    model, validation = _holdout_model(spark, folder)
    scored = model.transform(validation)
    return scored.select("user_id", "movie_id", "rating", "prediction",
                         (F.col("prediction") - F.col("rating")).alias("error"))
