"""Properties of the stratified draws: exact quotas, no lost rows, partition invariance."""

from __future__ import annotations

import glob
import hashlib
import math
import re
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratewise.functions.columns import seeded_key
from ratewise.functions.digests import md5_first_bytes
from ratewise.operators import split as split_mod
from ratewise.operators.identity import with_rating_ids
from ratewise.operators.split import Draw, mask_columns, resample_membership, stratified_draw, stratum_of, with_key_starts, with_masks
from ratewise.plans import tuning
from ratewise.session import new_folder, workspace, write_table
from ratewise.sources.tables import read_ratings
from tests.conftest import folder


@pytest.fixture(scope="module")
def keyed(spark):
    ratings = read_ratings(spark, folder("sf0.001")).where("rating IS NOT NULL")
    return with_rating_ids(ratings).cache()


def literal_draw(df, draw, rep=0):
    """Rank each stratum by the seeded key with one window: the plain statement of the draw."""
    q = df.agg(F.percentile("rating", split_mod.QUANTILES)).first()[0]
    cuts = sorted(set(q))
    s = stratum_of(F.col("rating"), cuts)
    w = Window.partitionBy("_s").orderBy("_k", "rating_id")
    quota = F.ceil(F.lit(Decimal(str(draw.p))) * F.count(F.lit(1)).over(Window.partitionBy("_s")))
    return (df.withColumn("_s", s).withColumn("_k", seeded_key(draw.seed, draw.salt, rep, "rating_id"))
            .withColumn("_rn", F.row_number().over(w)).withColumn("_quota", quota)
            .where(F.col("_rn") <= F.col("_quota")).select("rating_id"))


@pytest.mark.parametrize("target", [4096, 16])
def test_bucketed_draw_equals_window_rank(spark, keyed, monkeypatch, target):
    monkeypatch.setattr(split_mod, "BUCKET_TARGET_ROWS", target)
    draw = Draw(0.1, 1, "holdout")
    flag = stratified_draw(keyed, draw, [0])[0]
    got = {r[0] for r in keyed.where(flag).select("rating_id").collect()}
    want = {r[0] for r in literal_draw(keyed, draw).collect()}
    assert got == want


def test_oversized_straddle_buckets_are_refined(spark, keyed, monkeypatch):
    monkeypatch.setattr(split_mod, "BUCKET_TARGET_ROWS", 10 ** 9)
    monkeypatch.setattr(split_mod, "RANK_LIMIT_ROWS", 40)
    draw = Draw(0.3, 2, "outer")
    flag = stratified_draw(keyed, draw, [4])[4]
    got = {r[0] for r in keyed.where(flag).select("rating_id").collect()}
    want = {r[0] for r in literal_draw(keyed, draw, rep=4).collect()}
    assert got == want


def test_straddle_buckets_of_mixed_widths(spark, keyed, monkeypatch):
    # The smallest stratum stays one bucket while the larger ones are refined,
    # so the cut-off ranking looks up buckets of two prefix widths at once.
    q = keyed.agg(F.percentile("rating", split_mod.QUANTILES)).first()[0]
    s = stratum_of(F.col("rating"), sorted(set(q)))
    sizes = sorted(r["count"] for r in keyed.groupBy(s.alias("s")).count().collect())
    assert len(sizes) > 1 and sizes[0] < sizes[-1]
    monkeypatch.setattr(split_mod, "BUCKET_TARGET_ROWS", 10 ** 9)
    monkeypatch.setattr(split_mod, "RANK_LIMIT_ROWS", sizes[0])
    draw = Draw(0.25, 5, "inner")
    flag = stratified_draw(keyed, draw, [2])[2]
    got = {r[0] for r in keyed.where(flag).select("rating_id").collect()}
    want = {r[0] for r in literal_draw(keyed, draw, rep=2).collect()}
    assert got == want


def test_md5_of_many_texts_equals_hashlib():
    texts = ["", "a", "é" * 30, *("x" * n for n in (44, 45, 46, 53, 54, 55, 109, 110, 300))]
    sliced = pa.array(["left out", *texts])[1:]
    prefixes = ["1:outer:1:", "1:outer:2:", "1:holdout:0:"]
    want = [[hashlib.md5((p + t).encode()).digest()[0] for t in texts] for p in prefixes]
    assert [found.tolist() for found in md5_first_bytes(sliced, prefixes)] == want


@pytest.mark.parametrize("limit", [1_000_000, 2])
def test_stored_starts_give_the_same_draws(keyed, monkeypatch, limit):
    monkeypatch.setattr(split_mod, "RANK_LIMIT_ROWS", limit)
    outer, inner = Draw(0.2, 1, "outer"), Draw(0.2, 1, "inner")
    stored = with_key_starts(keyed, [(outer, [1, 2]), (inner, [1, 2])]).cache()
    flag = stratified_draw(stored, outer, [1, 2])[2]
    got = {r[0] for r in stored.where(flag).select("rating_id").collect()}
    assert got == {r[0] for r in literal_draw(keyed, outer, rep=2).collect()}
    columns = ["rating_id", "part_1", "scored_1", "part_2", "scored_2"]
    found = resample_membership(stored, times=2, keep=["rating_id"])
    assert sorted(found.select(columns).collect()) == sorted(resample_membership(keyed, times=2).select(columns).collect())


def test_only_ids_are_passed_to_python_for_hashing(keyed):
    plan = with_key_starts(keyed, [(Draw(0.2, 1, "outer"), [1, 2])])._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and re.findall(r"ArrowEvalPython \[(.*?)\]", plan)[0].count("(rating_id#") == 1


def test_quota_per_stratum(spark, keyed):
    draw = Draw(0.2, 3, "outer")
    flag = stratified_draw(keyed, draw, [1])[1]
    q = keyed.agg(F.percentile("rating", split_mod.QUANTILES)).first()[0]
    s = stratum_of(F.col("rating"), sorted(set(q)))
    per = keyed.groupBy(s.alias("s")).agg(F.count(F.lit(1)).alias("n"),
                                          F.count_if(flag).alias("k")).collect()
    for row in per:
        assert row["k"] == math.ceil(Decimal("0.2") * row["n"])


def test_draw_ignores_partitioning(spark, keyed):
    draw = Draw(0.1, 1, "holdout")
    a = {r[0] for r in keyed.where(stratified_draw(keyed, draw, [0])[0]).select("rating_id").collect()}
    shuffled = keyed.repartition(7, "user_id")
    b = {r[0] for r in shuffled.where(stratified_draw(shuffled, draw, [0])[0]).select("rating_id").collect()}
    assert a == b


def test_resamples_lose_no_row_and_inner_test_is_covered(spark, keyed):
    m = resample_membership(keyed, times=3).cache()
    assert m.count() == keyed.count()
    for r in (1, 2, 3):
        part = F.col(f"part_{r}")
        inner_train = m.where(part == "inner_train")
        inner_test = m.where(part == "inner_test")
        assert inner_test.join(inner_train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
        assert inner_test.join(inner_train.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0
        scored = m.where(F.col(f"scored_{r}"))
        train = m.where(part != "test")
        assert scored.where(part != "test").count() == 0
        assert scored.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    reps_differ = m.where(F.col("part_1") != F.col("part_2")).count()
    assert reps_differ > 0


def test_masks_say_the_same_as_parts(keyed):
    found = resample_membership(keyed, times=3)
    masks = mask_columns()
    derived = with_masks(found.drop(*masks), 3)
    assert found.select("rating_id", *masks).exceptAll(derived.select("rating_id", *masks)).count() == 0


def test_stored_starts_of_nine_reps(spark, keyed):
    draws = [(Draw(0.2, 1, "outer"), range(1, 10)), (Draw(0.2, 1, "inner"), range(1, 10))]
    stored = with_key_starts(keyed, draws).cache()
    assert len(split_mod.start_columns(stored)) == 4  # seven reps in one number
    masks = ["rating_id", *mask_columns()]
    found = resample_membership(stored, times=9, keep=["rating_id"]).select(masks)
    assert sorted(found.collect()) == sorted(resample_membership(keyed, times=9, keep=["rating_id"]).select(masks).collect())


def test_code_of_two_draws_is_short_enough_to_be_compiled(spark, keyed):
    draws = [(Draw(0.2, 1, salt), range(1, 6)) for salt in ("outer", "inner")]
    marked = write_table(with_key_starts(keyed, draws), new_folder(spark, "starts"))
    for (draw, reps), out in zip(draws, ("0L", "outer"), strict=True):
        marked = split_mod.with_drawn(marked, draw.salt, draw, reps, out=out)
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    code = debug.codegenString(marked._jdf.queryExecution().executedPlan())
    # The Java machine only interprets methods of more than 8,000 bytes, which takes many times as long.
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 4000


def test_splits_that_are_read_once_are_not_written_first(spark):
    before = set(glob.glob(f"{workspace(spark).root.removeprefix('file:')}/resamples-*/resamples"))
    assert tuning.repeated_splits(spark, folder("sf0.001")).count() == 5 * tuning.tuning_splits(spark, folder("sf0.001")).where("rep = 1").count()
    assert set(glob.glob(f"{workspace(spark).root.removeprefix('file:')}/resamples-*/resamples")) == before
