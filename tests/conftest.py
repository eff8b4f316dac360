"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB runner."""

from __future__ import annotations

import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "user_fetches",
    "joke_fetches",
    "users_registration",
    "users_mart",
    "users_count",
    "jokes_every_day",
    "run_log",
    "reload_requests",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidemark-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tidemark-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tidemark-case-", dir="/tmp")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(sql)
    return [c[0] for c in cur.description], [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same_rows(df, sql: str, folder: str) -> None:
    """The DataFrame and the DuckDB query return the same columns and the same multiset of rows."""
    cols, expected = duck_rows(sql, folder)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    assert df.columns == cols
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
