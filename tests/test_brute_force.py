"""Jobs without an SQL statement, checked against plain Python versions of the same rules."""

from __future__ import annotations

import math
import os
import re

import pyarrow.parquet as pq
import pytest

from ratewise.plans import modelling, profiling
from tests.conftest import folder

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")
WS = re.compile(r"^\s+|\s+$")
YEAR = re.compile(r"[(]([0-9]{4})[)]")


def lines_of(where: str, name: str) -> list[str]:
    return pq.read_table(os.path.join(folder(where), f"{name}.parquet")).column("line").to_pylist()


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def parse_rating(line: str):
    body = strip_cr(line)
    if re.fullmatch(r"\s*", body):
        return "blank", None
    fields = [WS.sub("", f) for f in body.split("::")]
    if len(fields) != 4:
        return "field_count", None
    u, m, r, t = fields
    if not (INT.match(u) and INT.match(m) and DEC.match(r) and INT.match(t)):
        return "bad_value", None
    vals = (int(u), int(m), float(r), int(t))
    if any(abs(v) >= 2 ** 63 for v in (vals[0], vals[1], vals[3])):
        return "bad_value", None
    return "valid", vals


def exact_ratings(where):
    return pq.read_table(os.path.join(folder(where), "ratings.parquet")).to_pylist()


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_approximate_summary_is_within_five_percent(spark, where):
    rows = exact_ratings(where)
    got = profiling.approx_dataset_summary(spark, folder(where)).collect()[0]
    users, movies = len({r["user_id"] for r in rows}), len({r["movie_id"] for r in rows})
    assert abs(got.users - users) <= 0.05 * users
    assert abs(got.movies - movies) <= 0.05 * movies
    assert got.ratings == len(rows)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_approximate_quartiles_are_within_one_percent_of_rank(spark, where):
    values = sorted(r["rating"] for r in exact_ratings(where) if r["rating"] is not None)
    n = len(values)
    got = {r.q: r.value for r in profiling.approx_rating_quartiles(spark, folder(where)).collect()}
    assert got[0.0] == values[0] and got[1.0] == values[-1]
    for q in (0.25, 0.5, 0.75):
        lo = next(i for i, v in enumerate(values) if v == got[q])
        hi = max(i for i, v in enumerate(values) if v == got[q])
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_approximate_holdout_size_and_coverage(spark):
    where = "sf0.01"
    split = modelling.approx_holdout_split_rows(spark, folder(where)).cache()
    n = split.count()
    drawn = split.where("drawn").count()
    assert abs(drawn - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    val, train = split.where("role = 'validation'"), split.where("role = 'train'")
    assert val.where("NOT drawn").count() == 0
    assert val.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    again = modelling.approx_holdout_split_rows(spark, folder(where))
    assert again.where("drawn").count() == drawn


def test_presence_matrix_holds_the_grid(spark):
    from ratewise.operators import profile
    from ratewise.sources.tables import read_ratings

    grid = profile.presence_grid(read_ratings(spark, folder("sf0.001")), 50, 50, 1)
    matrix = profiling.presence_matrix(spark, folder("sf0.001"))
    cells = sum(1 for row in matrix.collect() for k, v in row.asDict().items() if k != "user_id" and v == 1)
    assert matrix.count() == grid.select("user_id").distinct().count()
    assert cells == grid.where("present = 1").count()
