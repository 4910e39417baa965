"""Edge cases of parsing, joins, profiling, splits and the model, on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewise.functions.columns import release_year
from ratewise.operators import profile
from ratewise.operators.effects import fit_additive_effects
from ratewise.operators.enrich import removed_rows
from ratewise.operators.identity import number_copies, with_rating_ids
from ratewise.operators.split import Draw, holdout_split, stratified_draw
from ratewise.operators.tuning import averaged_effects, best_penalties
from ratewise.session import workspace
from ratewise.sources import lines as parse

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"


def test_identical_lines_get_distinct_ids(spark):
    lines = spark.createDataFrame([("7::12::3.5::1000000060",)] * 2 + [("7::12::3.5::1000000061",)], "line string")
    out = parse.ratings_from_lines(lines).collect()
    assert len(out) == 3
    assert len({r["rating_id"] for r in out}) == 3


def test_copy_numbering_of_a_large_group_is_split_into_chunks(spark):
    rows = spark.createDataFrame([(1, 2, 3.0, 4)] * 25 + [(5, 6, 7.0, 8)], RATINGS)
    numbered = number_copies(rows, ["user_id", "movie_id", "rating", "rated_at"], chunk=4)
    occ = sorted(r["occurrence"] for r in numbered.where("user_id = 1").collect())
    assert occ == list(range(1, 26))
    assert with_rating_ids(rows).select("rating_id").distinct().count() == 26


def test_movie_lines_keep_quotes_and_surplus_separators(spark):
    lines = spark.createDataFrame(
        [('1::"Q" x: y (1999)::A',), ("2::a::b::c",), ("3::a",), (" 4 ::t (2001)::G\r",), ("x::bad::A",), ("",)],
        "line string")
    got = {r["movie_id"]: (r["title"], r["genres"], r["release_year"])
           for r in parse.movies_from_lines(lines).collect()}
    assert got == {1: ('"Q" x: y (1999)', "A", 1999), 2: ("a", "b::c", None), 3: ("a", "", None),
                   4: ("t (2001)", "G", 2001)}
    assert sorted(r["line"] for r in parse.quarantined_movies(lines).collect()) == ["", "x::bad::A"]


def test_rating_line_reasons(spark):
    # Made-up malformed export lines, one per kind of damage.
    lines = ["1::2::3.5::100", " 1 :: 2 :: 4 :: 100 \r", "1::2::NA::100", "1::2::3,5::100", "1::2::3::",
             "1::2::3", "1::2::3::4::5", "   ", "", "a::2::3::4"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    classified = parse.classify_rating_lines(df)
    status = {r["line"]: r["status"] for r in classified.collect()}
    assert status["1::2::3.5::100"] == "valid"
    assert status[" 1 :: 2 :: 4 :: 100 \r"] == "valid"
    assert status["1::2::NA::100"] == "bad_value"
    assert status["1::2::3,5::100"] == "bad_value"
    assert status["1::2::3::"] == "bad_value"
    assert status["1::2::3"] == "field_count"
    assert status["1::2::3::4::5"] == "field_count"
    assert status["   "] == "blank" and status[""] == "blank"
    assert status["a::2::3::4"] == "bad_value"
    quarantined = parse.quarantined_ratings(classified).count()
    assert parse.parsed_ratings(classified).count() + quarantined + 2 == len(lines)


def test_release_year_takes_the_first_parenthesized_four_digits(spark):
    titles = [("A (1984) (1956)",), ("2001 Nights (1968)",), ("Untitled",), ("Short (84)",), ("  Spaced (1990)  ",)]
    got = [r[0] for r in spark.createDataFrame(titles, "title string").select(release_year("title")).collect()]
    assert got == [1984, 1968, None, None, 1990]


def test_frequent_user_threshold_is_inclusive(spark):
    rows = [(u, m, 3.0, m) for u, k in [(1, 99), (2, 100), (3, 101)] for m in range(k)]
    df = spark.createDataFrame(rows, RATINGS)
    kept = {r[0] for r in profile.rows_of_frequent_keys(df, "user_id", 100).select("user_id").distinct().collect()}
    assert kept == {2, 3}


def test_removed_rows_keeps_repeats_and_matches_nulls(spark):
    left = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (3, "y"), (3, "y")], "a int, b string")
    right = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    assert sorted(tuple(r) for r in removed_rows(left, right).collect()) == [(3, "y"), (3, "y")]


def test_one_row_group_has_no_interval(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 2.0), ("b", 4.0)], "genres string, rating double")
    got = {r["genres"]: r for r in profile.mean_intervals(df, "genres").collect()}
    assert got["a"]["se"] is None and got["a"]["lower"] is None and got["a"]["upper"] is None
    assert got["b"]["se"] == pytest.approx(1.0)


def test_histogram_bins_are_right_closed(spark):
    df = spark.createDataFrame([(2.5,), (2.6,), (3.5,)], "x double")
    got = {r["bin"]: r["n"] for r in profile.histogram_by_width(df, "x", 1.0).collect()}
    assert got == {2: 1, 3: 2}


def test_histogram_of_equal_values_is_one_bin(spark):
    df = spark.createDataFrame([(1.5,), (1.5,)], "x double")
    rows = profile.histogram_by_bins(df, "x", 10).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["n"]) for r in rows] == [(0, 1.5, 1.5, 2)]


def test_presence_collapses_repeats(spark):
    df = spark.createDataFrame([(1, 10, 3.0, 1), (1, 10, 4.0, 2), (2, 11, None, 3)], RATINGS)
    grid = {(r["user_id"], r["movie_id"]): r["present"] for r in profile.presence_grid(df, 50, 50, 1).collect()}
    assert grid == {(1, 10): 1, (1, 11): None, (2, 10): None, (2, 11): 1}


def test_best_penalty_skips_null_and_breaks_ties_low(spark):
    curve = spark.createDataFrame([(1, 1.0, 0.9), (1, 2.0, 0.9), (1, 3.0, None)], "rep int, penalty double, rmse double")
    assert best_penalties(curve).collect()[0]["penalty"] == 1.0


def test_averaged_effect_skips_missing_reps(spark):
    cols = {}
    for r in range(1, 6):
        for p in ("in", "it", "tr", "sc"):
            for st in ("n", "s", "q"):
                cols[f"{st}_{p}_{r}"] = 0
    row = dict(cols, movie_id=1, n_tr_1=1, s_tr_1=0.2, n_tr_2=1, s_tr_2=0.4)
    df = spark.createDataFrame([row])
    got = averaged_effects(df, "movie_id", 0.0, 5).collect()[0]
    assert got["effect"] == pytest.approx(0.3) and got["reps"] == 2


def test_single_label_value_is_one_stratum(spark):
    rows = [(f"r{i}", 4.0) for i in range(11)]
    df = spark.createDataFrame(rows, "rating_id string, rating double")
    flag = stratified_draw(df, Draw(0.1, 1, "x"), [0])[0]
    assert df.where(flag).count() == 2


def test_quota_is_computed_in_decimal(spark):
    rows = [(f"r{i}", 1.0) for i in range(100)]
    df = spark.createDataFrame(rows, "rating_id string, rating double")
    flag = stratified_draw(df, Draw(0.07, 1, "x"), [0])[0]
    assert df.where(flag).count() == 7


def test_holdout_returns_uncovered_rows_to_training(spark):
    rows = [(f"a{i}", 1, 10 + i, 4.0, i) for i in range(10)] + [("b0", 2, 10, 4.0, 0)]
    df = spark.createDataFrame(rows, "rating_id string, user_id bigint, movie_id bigint, rating double, rated_at bigint")
    split = holdout_split(df, p=0.5)
    got = {r["rating_id"]: (r["drawn"], r["role"]) for r in split.collect()}
    assert len(got) == 11
    # A user whose every rating is drawn has no training row, so none of them validates.
    for rid, (drawn, role) in got.items():
        if role == "validation":
            assert drawn
    val = split.where("role = 'validation'")
    train = split.where("role = 'train'")
    assert val.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert val.join(train.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0


def test_unseen_movie_gets_no_prediction_and_no_clipping(spark):
    data = spark.createDataFrame([(1, 1, 5.0), (1, 1, 5.0), (2, 2, 5.0)], "user_id bigint, movie_id bigint, rating double")
    attrs = spark.createDataFrame([(1, "A", 2000), (2, "A", 2000)], "movie_id bigint, genres string, release_year int")
    model = fit_additive_effects(data, attrs, workspace(spark), "edge-unseen", mu=4.5,
                                 penalties={"movie": 0, "user": 0, "genres": 0, "year": 0})
    req = spark.createDataFrame([(1, 1), (1, 3)], "user_id bigint, movie_id bigint")
    preds = {r["movie_id"]: r["prediction"] for r in model.transform(req).collect()}
    assert preds[3] is None
    assert preds[1] == pytest.approx(5.0)
    big = fit_additive_effects(data, attrs, workspace(spark), "edge-clip", mu=4.5,
                               penalties={"movie": 0, "user": 0, "genres": 0, "year": 0})
    shifted = big.effects["movie"].withColumn("effect", F.lit(0.8))
    big.effects["movie"] = shifted
    one = spark.createDataFrame([(1, 1)], "user_id bigint, movie_id bigint")
    row = big.with_effects(one, ["movie"]).collect()[0]
    assert big.mu + row["b_movie"] == pytest.approx(5.3)


def test_orphan_ratings_share_one_null_group(spark):
    data = spark.createDataFrame([(1, 1, 4.0), (1, 8, 2.0), (2, 9, 3.0)], "user_id bigint, movie_id bigint, rating double")
    attrs = spark.createDataFrame([(1, "A", 2000)], "movie_id bigint, genres string, release_year int")
    model = fit_additive_effects(data, attrs, workspace(spark), "edge-orphans")
    genres = {r["genres"]: r["n"] for r in model.effects["genres"].collect()}
    years = {r["release_year"]: r["n"] for r in model.effects["year"].collect()}
    assert genres == {"A": 1, None: 2} and years == {2000: 1, None: 2}
