"""Shared fixtures: a local Spark session, the test table folders, DuckDB views and comparisons."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["ratings", "movies", "movie_lines", "rating_lines", "rating_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("ratewise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratewise-tests-"))
    yield session
    session.stop()


def duck(folder_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder_path}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, places) + 0.0)
    if hasattr(v, "isoformat"):
        return (3, v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat())
    if isinstance(v, bool):
        return (4, int(v))
    if isinstance(v, int):
        return (2, float(v))
    return (5, str(v))


def rows_of_spark(df, places: int = 6):
    cols = df.columns
    return cols, sorted(tuple(_norm(r[c], places) for c in cols) for r in df.collect())


def rows_of_duck(con, sql: str, cols, places: int = 6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    return sorted(tuple(_norm(row[i], places) for i in idx) for row in data)


def assert_same_rows(df, con, sql: str, places: int = 6):
    cols, got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, cols, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
