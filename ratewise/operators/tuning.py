"""Penalty tuning over repeated resamples, and the averaged effects it yields.

For each stage the residual ``e`` (rating minus ``mu`` and the averaged
effects of earlier stages) does not depend on the penalty.  One grouped pass
over the resample membership gives, per key and rep, count ``n``, sum ``s``
and sum of squares ``q`` of ``e`` on four parts: inner training (``in``),
inner test (``it``), the rep's training part (``tr``) and its scored test
rows (``sc``).  Everything else is arithmetic on that per-key table:

* the inner-test RMSE for every penalty ``l`` on the grid, with
  ``b = s_in / (n_in + l)``:
  ``sqrt(sum_k (q_it - 2 b s_it + n_it b^2) / sum_k n_it)``;
* each rep's winner (lowest RMSE, ties to the smaller penalty) and the
  stage's penalty, the mean of the winners (it may lie off the grid);
* the per-rep effect ``s_tr / (n_tr + l)`` and its mean over the reps
  where the key occurs;
* the stage score: each rep's RMSE on its scored rows, averaged over reps.

So the grid multiplies keys, not ratings.  Genres and release year are
movie attributes: their per-key tables are roll-ups of a per-movie table,
after shifting each movie's sums by its own offset
(``s' = s - n c``, ``q' = q - 2 c s + n c^2``).  The whole four-stage tuning
reads the ratings three times.

Stage scores are optimistic: ``mu`` and earlier effects are averaged over all
reps, so they have seen every rep's test rows.  Only the final holdout score
is clean.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.effects import EFFECT_NAMES, STAGE_KEYS, STAGES
from ratewise.operators.split import mask_col, with_masks
from ratewise.session import Workspace, write_table

PARTS = ("in", "it", "tr", "sc")
STATS = ("n", "s", "q")


def grid(step: float, top: float = 10.0) -> list[float]:
    """Penalties ``0, step, 2 step, ..., top``."""
    k = int(round(top / step))
    return [round(i * step, 10) for i in range(k + 1)]


# Penalty grids of the four stages: 0 to 10 by 0.25 for movies and users,
# by 1 for genres and release years.
DEFAULT_GRIDS = {"movie": grid(0.25), "user": grid(0.25), "genres": grid(1.0), "year": grid(1.0)}


def col_name(stat: str, part: str, rep: int) -> str:
    return f"{stat}_{part}_{rep}"


def sql_double(x: float) -> str:
    """A double literal for a SQL expression."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


# The expressions below are SQL text: one wide aggregate is parsed by Spark in
# a single call instead of being assembled from hundreds of Column objects.

def part_sums(df: DataFrame, keys: Sequence[str], residual: str, times: int) -> DataFrame:
    """Per key: ``n``, ``s`` and ``q`` of the SQL expression ``residual`` on each part of each rep.

    ``df`` has the columns of :func:`~ratewise.operators.split.mask_columns`: testing a bit costs far less
    than comparing part names some sixty times per row.
    """
    aggs = []
    for r in range(1, times + 1):
        for p in PARTS:
            cond = f"{mask_col(p)} & {1 << (r - 1)}L != 0"
            aggs += [f"count_if({cond}) AS {col_name('n', p, r)}",
                     f"sum(CASE WHEN {cond} THEN _e ELSE 0D END) AS {col_name('s', p, r)}",
                     f"sum(CASE WHEN {cond} THEN _e * _e ELSE 0D END) AS {col_name('q', p, r)}"]
    rows = df.selectExpr(*keys, f"{residual} AS _e", *map(mask_col, PARTS))
    return rows.groupBy(*keys).agg(*[F.expr(a) for a in aggs])


def sum_columns(times: int) -> list[str]:
    return [col_name(st, p, r) for r in range(1, times + 1) for p in PARTS for st in STATS]


def shift_sums(df: DataFrame, keys: Sequence[str], offset: str, times: int) -> DataFrame:
    """Sums of ``x - c`` from sums of ``x``, with the SQL expression ``c`` constant on each row."""
    inner = df.selectExpr(*keys, *sum_columns(times), f"coalesce({offset}, 0D) AS _c")
    cols = list(keys)
    for r in range(1, times + 1):
        for p in PARTS:
            n, sm, q = (col_name(st, p, r) for st in STATS)
            cols += [n, f"{sm} - {n} * _c AS {sm}", f"{q} - 2 * _c * {sm} + {n} * _c * _c AS {q}"]
    return inner.selectExpr(*cols)


def roll_up(df: DataFrame, keys: Sequence[str], times: int) -> DataFrame:
    """Add the sums of all rows with equal ``keys`` (null keys form one group)."""
    return df.groupBy(*keys).agg(*[F.expr(f"sum({c}) AS {c}") for c in sum_columns(times)])


def _effect(s: str, n: str, penalty: float) -> str:
    lam = sql_double(penalty)
    return f"CASE WHEN {n} > 0 AND {n} + {lam} > 0 THEN {s} / ({n} + {lam}) END"


def _long_by_rep(sums: DataFrame, train: str, test: str, times: int) -> DataFrame:
    """One row per key and rep: ``n, s`` of the fitting part, ``m, t, q`` of the scored part.

    A row of zeros for each rep keeps reps without any scored row in the result.
    """
    items = ", ".join(
        f"named_struct('rep', {r}, 'n', {col_name('n', train, r)}, 's', {col_name('s', train, r)}, "
        f"'m', {col_name('n', test, r)}, 't', {col_name('s', test, r)}, 'q', {col_name('q', test, r)})"
        for r in range(1, times + 1))
    long = sums.selectExpr(f"explode(array({items})) AS x").selectExpr("x.*").where("m > 0")
    none = sums.sparkSession.range(1, times + 1).selectExpr(
        "CAST(id AS INT) AS rep", "0L AS n", "0D AS s", "0L AS m", "0D AS t", "0D AS q")
    return long.unionByName(none)


def penalty_curve(sums: DataFrame, penalties: Sequence[float], times: int) -> DataFrame:
    """``rep, penalty, rmse``: inner-test RMSE of the stage's effect for each penalty.

    Keys with inner-test rows but no inner-training rows would have no
    effect; their presence makes the rep's RMSE null, as a missing prediction does.
    """
    long = _long_by_rep(sums, "in", "it", times)
    aggs = ["sum(m) AS den", "count_if(m > 0 AND n = 0) AS missing"]
    for i, lam in enumerate(penalties):
        b = f"({_effect('s', 'n', lam)})"
        aggs.append(f"sum(q - 2 * {b} * t + m * {b} * {b}) AS num_{i}")
    per_rep = long.groupBy("rep").agg(*[F.expr(a) for a in aggs])
    points = ", ".join(f"named_struct('penalty', {sql_double(lam)}, 'num', num_{i})"
                       for i, lam in enumerate(penalties))
    return per_rep.selectExpr("CAST(rep AS INT) AS rep", f"explode(array({points})) AS p",
                              "missing", "den").selectExpr(
        "rep", "p.penalty AS penalty",
        "CASE WHEN missing = 0 AND den > 0 THEN sqrt(greatest(p.num, 0D) / den) END AS rmse")


def best_penalties(curve: DataFrame) -> DataFrame:
    """``rep, penalty``: each rep's lowest RMSE (rounded to 12 places), ties to the smaller penalty.

    Null RMSEs are skipped.
    """
    scored = curve.where(F.col("rmse").isNotNull()).withColumn("_r", F.round("rmse", 12))
    return scored.groupBy("rep").agg(
        F.min_by("penalty", F.struct("_r", "penalty")).alias("penalty"))


def rep_effects(sums: DataFrame, key: str, penalty: float, times: int) -> DataFrame:
    """``key, effect_1 .. effect_times``: the effect fitted on each rep's training part."""
    return sums.selectExpr(key, *[
        f"{_effect(col_name('s', 'tr', r), col_name('n', 'tr', r), penalty)} AS effect_{r}"
        for r in range(1, times + 1)])


def averaged_effects(sums: DataFrame, key: str, penalty: float, times: int) -> DataFrame:
    """``key, effect, reps``: the per-rep effects averaged, unweighted, over the reps holding the key.

    A rep without the key is skipped, not counted as zero.
    """
    wide = rep_effects(sums, key, penalty, times)
    effects = [f"effect_{r}" for r in range(1, times + 1)]
    present = " + ".join(f"CASE WHEN {e} IS NULL THEN 0 ELSE 1 END" for e in effects)
    total = " + ".join(f"coalesce({e}, 0D)" for e in effects)
    return wide.selectExpr(key, f"CAST({present} AS INT) AS reps", f"{total} AS _total").selectExpr(
        key, "CASE WHEN reps > 0 THEN _total / reps END AS effect", "reps").where("reps > 0")


def rep_scores(sums: DataFrame, penalty: float | None, times: int) -> DataFrame:
    """``rep, rmse`` on each rep's scored rows; ``penalty=None`` scores no effect at all.

    A scored key without training rows has no effect, which makes that rep's RMSE null.
    """
    long = _long_by_rep(sums, "tr", "sc", times)
    b = "0D" if penalty is None else f"({_effect('s', 'n', penalty)})"
    per_rep = long.groupBy("rep").agg(
        F.expr("sum(m) AS den"), F.expr(f"count_if(m > 0 AND {b} IS NULL) AS missing"),
        F.expr(f"sum(q - 2 * {b} * t + m * {b} * {b}) AS num"))
    return per_rep.selectExpr(
        "CAST(rep AS INT) AS rep",
        "CASE WHEN missing = 0 AND den > 0 THEN sqrt(greatest(num, 0D) / den) END AS rmse")


def mean_score(scores: DataFrame) -> float | None:
    """Unweighted mean of the RMSEs of all reps; null if any rep's is null."""
    row = scores.agg(F.count(F.lit(1)).alias("k"), F.count("rmse").alias("ok"),
                     F.avg("rmse").alias("m")).first()
    if not row["k"] or row["ok"] != row["k"]:
        return None
    return row["m"]


@dataclass
class StageTuning:
    """What tuning one stage produced."""

    stage: str
    penalty: float
    winners: dict[int, float]
    curve: DataFrame | None
    sums: DataFrame
    averaged: DataFrame
    score: float | None
    scores: DataFrame


@dataclass
class ResampleTuning:
    """Tune, fit and score the stages in order over a resample membership table.

    ``membership`` is the output of :func:`~ratewise.operators.split.resample_membership`
    (``user_id, movie_id, rating, part_r, scored_r``); ``attributes`` gives
    each movie's ``genres`` and ``release_year``.  ``penalties`` fixes a
    stage's penalty and skips its curve.  Per-key sums are written below
    ``name`` in the workspace; everything else is a short plan over them.
    """

    membership: DataFrame
    attributes: DataFrame
    ws: Workspace
    name: str
    times: int = 5
    grids: Mapping[str, Sequence[float]] = field(default_factory=lambda: dict(DEFAULT_GRIDS))
    penalties: Mapping[str, float] = field(default_factory=dict)
    results: dict[str, StageTuning] = field(default_factory=dict)
    _raw: DataFrame | None = None
    _per_movie: DataFrame | None = None
    mu: float | None = None
    baseline: float | None = None
    baseline_scores: DataFrame | None = None

    def __post_init__(self):
        self.membership = with_masks(self.membership, self.times)

    def _save(self, df: DataFrame, part: str) -> DataFrame:
        return write_table(df, self.ws.path(self.name, part))

    def raw_movie_sums(self) -> DataFrame:
        """Pass 1: per-movie sums of the raw rating."""
        if self._raw is None:
            self._raw = self._save(
                part_sums(self.membership, ["movie_id"], "rating", self.times), "sums_raw")
        return self._raw

    def resampled_mean(self) -> float | None:
        """``mu``: the unweighted mean over reps of each training part's mean rating; null if one is empty."""
        if self.mu is None:
            raw = self.raw_movie_sums()
            row = raw.agg(*[F.expr(f"sum({col_name('s', 'tr', r)}) / sum({col_name('n', 'tr', r)}) AS m{r}")
                            for r in range(1, self.times + 1)]).first()
            means = [row[f"m{r}"] for r in range(1, self.times + 1)]
            self.mu = None if None in means else sum(means) / self.times
        return self.mu

    def baseline_score(self) -> float | None:
        """Mean over reps of the RMSE of predicting ``mu`` on each rep's scored rows."""
        if self.baseline is None:
            shifted = shift_sums(self.raw_movie_sums(), ["movie_id"], sql_double(self.resampled_mean() or 0.0), self.times)
            self.baseline_scores = rep_scores(shifted, None, self.times)
            self.baseline = mean_score(self.baseline_scores)
        return self.baseline

    def _tune(self, stage: str, sums: DataFrame) -> StageTuning:
        key = STAGE_KEYS[stage]
        sums = self._save(sums, f"sums_{stage}")
        curve, winners = None, {}
        if stage in self.penalties:
            penalty = float(self.penalties[stage])
        else:
            curve = penalty_curve(sums, self.grids[stage], self.times)
            winners = {r["rep"]: r["penalty"] for r in best_penalties(curve).collect()}
            # Reps that cannot be scored have no winner; with none at all, nothing speaks for a penalty.
            penalty = sum(winners.values()) / len(winners) if winners else float(min(self.grids[stage]))
        # Curve and averaged effects are short plans over the written per-key sums.
        averaged = averaged_effects(sums, key, penalty, self.times)
        scores = rep_scores(sums, penalty, self.times)
        result = StageTuning(stage, penalty, winners, curve, sums, averaged, mean_score(scores), scores)
        self.results[stage] = result
        return result

    def _per_movie_rest(self) -> DataFrame:
        """Pass 3: per-movie sums of ``rating - averaged user effect``, with movie attributes."""
        if self._per_movie is None:
            users = self.results["user"].averaged.select(
                "user_id", F.col("effect").alias("_au"))
            rest = self.membership.join(users, "user_id")
            sums = part_sums(rest, ["movie_id"], "rating - _au", self.times)
            attrs = self.attributes.select("movie_id", "genres", "release_year")
            self._per_movie = self._save(sums.join(attrs, "movie_id", "left"), "sums_movie_rest")
        return self._per_movie

    def _movie_offsets(self, with_genre: bool) -> DataFrame:
        pm = self._per_movie_rest()
        movies = self.results["movie"].averaged.select(
            "movie_id", F.col("effect").alias("_am"))
        out = pm.join(movies, "movie_id", "left")
        offset = f"{sql_double(self.resampled_mean() or 0.0)} + coalesce(_am, 0D)"
        if with_genre:
            genres = self.results["genres"].averaged.select(
                F.col("genres").alias("_g"), F.col("effect").alias("_ag"))
            out = out.join(genres, out["genres"].eqNullSafe(genres["_g"]), "left")
            offset = f"{offset} + coalesce(_ag, 0D)"
        return shift_sums(out, ["movie_id", "genres", "release_year"], offset, self.times)

    def run_stage(self, stage: str) -> StageTuning:
        if stage in self.results:
            return self.results[stage]
        for earlier in STAGES[: STAGES.index(stage)]:
            self.run_stage(earlier)
        mu = self.resampled_mean() or 0.0
        if stage == "movie":
            sums = shift_sums(self.raw_movie_sums(), ["movie_id"], sql_double(mu), self.times)
        elif stage == "user":
            movies = self.results["movie"].averaged.select(
                "movie_id", F.col("effect").alias("_am"))
            with_m = self.membership.join(movies, "movie_id")
            sums = part_sums(with_m, ["user_id"], f"rating - {sql_double(mu)} - _am", self.times)
        elif stage == "genres":
            sums = roll_up(self._movie_offsets(False), ["genres"], self.times)
        else:
            sums = roll_up(self._movie_offsets(True), ["release_year"], self.times)
        return self._tune(stage, sums)

    def run(self, stages: Sequence[str] = STAGES) -> dict[str, StageTuning]:
        for s in stages:
            self.run_stage(s)
        return self.results

    def tuned_penalties(self) -> dict[str, float]:
        return {s: r.penalty for s, r in self.results.items()}
