"""The additive rating model: ``rating ~ mu + b_movie + b_user + b_genres + b_year``.

Each effect is a shrunken group mean of what the earlier ones leave:
``b(k) = sum(residual) / (n_k + penalty)`` over the rows with key ``k``.
Stages are fitted in order; this is one sequential pass, not a joint ridge
regression or a matrix factorization.

Three passes over the ratings fit all four stages:

1. movie effect: aggregate ``rating - mu`` by movie;
2. user effect: join the movie effect (broadcast by the planner when its file is small), aggregate by user;
3. join both, aggregate what is left by movie.  Genres and release year are
   attributes of a movie, so the genre and year effects follow from that
   per-movie table (bounded by the catalogue) without touching ratings again.

Every effect table is written to the workspace and read back, which cuts
the lineage and lets later stages survive lost executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.stats import null_safe_rmse
from ratewise.session import Workspace, write_table

STAGES = ("movie", "user", "genres", "year")
STAGE_KEYS = {"movie": "movie_id", "user": "user_id", "genres": "genres", "year": "release_year"}
STAGE_TYPES = {"movie": "bigint", "user": "bigint", "genres": "string", "year": "int"}
# Names of the effects in the tuned-penalty table.
EFFECT_NAMES = {"movie": "movies", "user": "users", "genres": "genres", "year": "year_of_release"}
DEFAULT_PENALTY = 5.0


def shrunken_effect(sum_col: Column, n_col: Column, penalty: float) -> Column:
    """``sum / (n + penalty)``, null when the denominator is zero."""
    denom = n_col + F.lit(float(penalty))
    return F.when(denom > 0, sum_col / denom)


def group_effect(df: DataFrame, key: str, residual: Column, penalty: float) -> DataFrame:
    """``key, n, effect``: the shrunken mean of ``residual`` per key (null key is one group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(residual).alias("_s")).select(
        key, "n", shrunken_effect(F.col("_s"), F.col("n"), penalty).alias("effect"))


def lookup(table: DataFrame, key: str, name: str) -> DataFrame:
    """An effect table cut to its key and effect, renamed for joining."""
    return table.select(key, F.col("effect").alias(name))


def join_nullable_key(df: DataFrame, table: DataFrame, key: str, name: str) -> DataFrame:
    """Left join on a key where null matches null (null genres or year form one group)."""
    right = table.select(F.col(key).alias("_k"), F.col("effect").alias(name))
    return df.join(right, df[key].eqNullSafe(right["_k"]), "left").drop("_k")


@dataclass
class AdditiveEffectsModel:
    """A fitted model: ``mu``, penalties and one effect table per fitted stage."""

    mu: float
    penalties: dict[str, float]
    effects: dict[str, DataFrame]
    attributes: DataFrame
    stages: tuple[str, ...] = field(default=STAGES)

    def with_effects(self, df: DataFrame, stages: Sequence[str] | None = None) -> DataFrame:
        """``df`` plus ``b_<stage>`` for each stage; null where the key has no effect."""
        stages = list(stages or self.stages)
        out = df
        if "movie" in stages:
            out = out.join(lookup(self.effects["movie"], "movie_id", "b_movie"),
                           "movie_id", "left")
        if "user" in stages:
            out = out.join(lookup(self.effects["user"], "user_id", "b_user"),
                           "user_id", "left")
        if "genres" in stages or "year" in stages:
            if not {"genres", "release_year"} <= set(df.columns):
                attrs = self.attributes.select("movie_id", "genres", "release_year")
                out = out.join(attrs, "movie_id", "left")
            if "genres" in stages:
                out = join_nullable_key(out, self.effects["genres"], "genres", "b_genres")
            if "year" in stages:
                out = join_nullable_key(out, self.effects["year"], "release_year", "b_year")
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` plus ``prediction = mu + all effects``: null if any effect is missing, never clipped."""
        out = self.with_effects(df)
        pred = F.lit(self.mu)
        for s in self.stages:
            pred = pred + F.col(f"b_{s}")
        return out.withColumn("prediction", pred)

    def effect_table(self) -> DataFrame:
        """All effects in one long table: ``stage`` plus one filled key column per row."""
        parts = []
        for s in self.stages:
            t = self.effects[s]
            cols = [F.lit(s).alias("stage")]
            for other in STAGES:
                k = STAGE_KEYS[other]
                cols.append((F.col(k) if other == s else F.lit(None)).cast(STAGE_TYPES[other]).alias(k))
            cols += [F.col("n").cast("bigint").alias("n"), F.col("effect").cast("double").alias("effect"),
                     F.lit(float(self.mu)).alias("mu")]
            parts.append(t.select(*cols))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def fit_additive_effects(
    data: DataFrame,
    attributes: DataFrame,
    ws: Workspace,
    name: str,
    mu: float | None = None,
    penalties: Mapping[str, float] | None = None,
    stages: Sequence[str] = STAGES,
) -> AdditiveEffectsModel:
    """Fit the stages in order on ``data`` (``user_id, movie_id, rating``, ratings non-null).

    ``attributes`` gives each movie's ``genres`` and ``release_year``; movies
    missing from it have null attributes, which form one group.  ``mu``
    defaults to the mean rating of ``data``; penalties default to 5.  The
    model (parameters and effect tables) is written below ``name`` in the
    workspace.
    """
    stages = tuple(stages)
    if stages != STAGES[: len(stages)]:
        raise ValueError(f"stages must be a prefix of {STAGES}, got {stages}")
    if mu is None:
        mu = data.agg(F.avg("rating")).first()[0]
    mu = float(mu or 0.0)  # without ratings there is no mean, and no effect either
    pen = {s: DEFAULT_PENALTY for s in stages}
    pen.update({k: float(v) for k, v in (penalties or {}).items() if k in pen})
    rating = F.col("rating")
    effects: dict[str, DataFrame] = {}

    def save(stage: str, df: DataFrame) -> DataFrame:
        return write_table(df, ws.path(name, stage))

    effects["movie"] = save("movie", group_effect(data, "movie_id", rating - F.lit(mu), pen["movie"]))
    if "user" in stages:
        bm = lookup(effects["movie"], "movie_id", "_bm")
        with_m = data.join(bm, "movie_id")
        effects["user"] = save("user", group_effect(
            with_m, "user_id", rating - F.lit(mu) - F.col("_bm"), pen["user"]))
    if "genres" in stages:
        bm = lookup(effects["movie"], "movie_id", "_bm")
        bu = lookup(effects["user"], "user_id", "_bu")
        rest = data.join(bm, "movie_id").join(bu, "user_id")
        per_movie = rest.groupBy("movie_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(rating - F.lit(mu) - F.col("_bm") - F.col("_bu")).alias("s"))
        attrs = attributes.select("movie_id", "genres", "release_year")
        per_movie = save("per_movie", per_movie.join(attrs, "movie_id", "left"))
        by_genre = per_movie.groupBy("genres").agg(F.sum("n").alias("n"), F.sum("s").alias("_s"))
        effects["genres"] = save("genres", by_genre.select(
            "genres", "n", shrunken_effect(F.col("_s"), F.col("n"), pen["genres"]).alias("effect")))
        if "year" in stages:
            pm = join_nullable_key(per_movie, effects["genres"], "genres", "_bg")
            by_year = pm.groupBy("release_year").agg(
                F.sum("n").alias("n"), F.sum(F.col("s") - F.col("n") * F.col("_bg")).alias("_s"))
            effects["year"] = save("year", by_year.select(
                "release_year", "n", shrunken_effect(F.col("_s"), F.col("n"), pen["year"]).alias("effect")))
    save_parameters(data.sparkSession, ws, name, mu, pen, stages)
    return AdditiveEffectsModel(mu=mu, penalties=pen, effects=effects, attributes=attributes,
                                stages=stages)


def save_parameters(spark: SparkSession, ws: Workspace, name: str, mu: float, penalties: Mapping[str, float],
                    stages: Sequence[str] = STAGES) -> None:
    """Write what a model has beside its effect tables."""
    rows = F.array(*[F.struct(F.lit(s).alias("stage"), F.lit(penalties[s]).cast("double").alias("penalty"),
                              F.lit(mu).cast("double").alias("mu")) for s in stages])
    params = spark.range(1).select(F.explode(rows).alias("p")).select("p.*")
    write_table(params.coalesce(1), ws.path(name, "params"))


def load_additive_effects(spark, ws: Workspace, name: str, attributes: DataFrame) -> AdditiveEffectsModel:
    """Read back a model written by :func:`fit_additive_effects`."""
    params = spark.read.parquet(ws.path(name, "params")).collect()
    order = {s: i for i, s in enumerate(STAGES)}
    rows = sorted(params, key=lambda r: order[r["stage"]])
    stages = tuple(r["stage"] for r in rows)
    effects = {s: spark.read.parquet(ws.path(name, s)) for s in stages}
    return AdditiveEffectsModel(mu=rows[0]["mu"], penalties={r["stage"]: r["penalty"] for r in rows},
                                effects=effects, attributes=attributes, stages=stages)


def stage_rmses(scored: DataFrame, model: AdditiveEffectsModel) -> DataFrame:
    """RMSE of the mean-only model and each incremental model, in one pass.

    ``scored`` already carries ``b_<stage>`` columns from ``with_effects``.
    Rows: ``step`` 0..k, ``model_name`` (``mean``, ``+movie``, ...), ``rmse``;
    a model's RMSE is null if any of its predictions is null.
    """
    aggs, names = [], ["mean"]
    pred = F.lit(model.mu)
    aggs.append(null_safe_rmse(pred - F.col("rating")).alias("r0"))
    for i, s in enumerate(model.stages, start=1):
        pred = pred + F.col(f"b_{s}")
        aggs.append(null_safe_rmse(pred - F.col("rating")).alias(f"r{i}"))
        names.append(f"+{s}")
    row = scored.agg(*aggs)
    items = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(n).alias("model_name"),
                               F.col(f"r{i}").alias("rmse")) for i, n in enumerate(names)])
    return row.select(F.explode(items).alias("x")).select(
        F.col("x.step").cast("int").alias("step"), "x.model_name", "x.rmse")
