"""Hot keys: one user and one movie each hold a third of the rows, and one row is copied many times."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratewise.operators.effects import fit_additive_effects
from ratewise.operators.identity import with_rating_ids
from ratewise.operators.split import holdout_split, resample_membership
from ratewise.operators.tuning import ResampleTuning
from ratewise.session import workspace

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up ratings: user 1 and movie 1 are hot, and one row repeats 400 times.
    rows = []
    for i in range(1200):
        rows.append((1, 2 + i % 40, 0.5 + (i % 10) / 2, 1000 + i))
    for i in range(1200):
        rows.append((2 + i % 300, 1, 0.5 + (i * 7 % 10) / 2, 5000 + i))
    for i in range(1200):
        rows.append((2 + i % 300, 2 + (i * 13) % 60, 0.5 + (i * 3 % 10) / 2, 9000 + i))
    rows += [(7, 7, 4.0, 77)] * 400
    return with_rating_ids(spark.createDataFrame(rows, RATINGS).repartition(6)).cache()


def test_row_ids_are_unique_under_heavy_copies(skewed):
    assert skewed.select("rating_id").distinct().count() == skewed.count() == 4000


def test_holdout_quotas_and_coverage_with_hot_keys(spark, skewed):
    split = holdout_split(skewed, p=0.1).cache()
    assert split.count() == 4000
    drawn = split.where("drawn").count()
    q = skewed.agg(F.percentile("rating", [0.0, 0.25, 0.5, 0.75, 1.0])).first()[0]
    cuts = sorted(set(q))
    sizes = []
    for lo, hi, first in zip(cuts, cuts[1:], [True] + [False] * len(cuts)):
        cond = (F.col("rating") >= lo) if first else (F.col("rating") > lo)
        sizes.append(skewed.where(cond & (F.col("rating") <= hi)).count())
    assert drawn == sum(math.ceil(Decimal("0.1") * n) for n in sizes)
    val, train = split.where("role = 'validation'"), split.where("role = 'train'")
    assert val.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert val.join(train.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0


def test_tuning_and_fit_run_with_hot_keys(spark, skewed):
    ws = workspace(spark)
    membership = resample_membership(skewed, times=5)
    attrs = spark.createDataFrame([(m, "G" if m % 2 else "H", 1990 + m % 5) for m in range(1, 70)],
                                  "movie_id bigint, genres string, release_year int")
    tuning = ResampleTuning(membership, attrs, ws, "skew-tuning")
    results = tuning.run()
    assert all(r.score is not None for r in results.values())
    model = fit_additive_effects(skewed, attrs, ws, "skew-model", penalties=tuning.tuned_penalties())
    n_users = model.effects["user"].where("user_id = 1").first()["n"]
    assert n_users == 1200
