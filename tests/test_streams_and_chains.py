"""Streams survive restarts and replays; ordered chunked loads resume; one-pass forms equal the loops."""

from __future__ import annotations

import glob
import os
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import body, fetch_row, user
from tests.builders import fetches as landed_fetches
from tests.conftest import data_dir, duck_rows
from tidemark import runs
from tidemark.functions.calendar import interval_labels
from tidemark.plans import chains, refresh, users
from tidemark.schemas import USER_FETCHES
from tidemark.store import Workspace


def _land_in_parts(spark, folder: str, target: str, parts: int) -> list[str]:
    """Split the landing table by landing time into ``parts`` files, oldest first."""
    df = spark.read.schema(USER_FETCHES).parquet(f"{folder}/user_fetches.parquet")
    bounds = df.select(F.percentile_approx(F.unix_micros(F.col("fetched_at").cast("timestamp")), [i / parts for i in range(1, parts)]).alias("q")).first().q
    edges = [None, *bounds, None]
    files = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.unix_micros(F.col("fetched_at").cast("timestamp")) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.unix_micros(F.col("fetched_at").cast("timestamp")) <= edges[i + 1])
        out = f"{target}/tmp_part_{i}"
        part.coalesce(1).write.parquet(out)
        files.append(glob.glob(f"{out}/part-*.parquet")[0])
    return files


def _one_day(spark, folder: str):
    df = spark.read.schema(USER_FETCHES).parquet(f"{folder}/user_fetches.parquet")
    return df.where((F.col("logical_ts") >= F.lit("2025-12-05 00:00:00").cast("timestamp_ntz"))
                    & (F.col("logical_ts") < F.lit("2025-12-06 00:00:00").cast("timestamp_ntz")))


def test_hourly_replay_equals_one_batch_load(spark, scratch):
    folder = data_dir("sf0.001")
    day = _one_day(spark, folder)
    stored = spark.read.parquet(f"{folder}/users_registration.parquet")
    ws = Workspace(spark, f"{scratch}/ws")
    hourly = chains.catch_up(day, ws, "r1", timedelta(hours=1), stored=stored)
    batch = refresh.upsert_latest(stored, users.flatten_users(day))
    assert sorted(map(tuple, hourly.collect())) == sorted(map(tuple, batch.collect()))
    # Running the replay again changes nothing.
    again = chains.catch_up(day, ws, "r1", timedelta(hours=1), stored=stored)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, batch.collect()))


def test_hourly_chain_loop_equals_one_pass_counts(spark, scratch):
    folder = data_dir("sf0.001")
    day = _one_day(spark, folder)
    stored = spark.read.parquet(f"{folder}/users_registration.parquet")
    counts = spark.read.parquet(f"{folder}/users_count.parquet")
    mart = spark.read.parquet(f"{folder}/users_mart.parquet")
    ws = Workspace(spark, f"{scratch}/ws")
    looped = chains.run_hourly_chain(day, ws, "r1", stored, counts, mart)["counts"].read()
    one_pass = chains.hourly_chain_counts(users.flatten_users(day), stored, counts)
    assert sorted(map(tuple, looped.collect())) == sorted(map(tuple, one_pass.collect()))


def test_run_one_interval_rejects_a_bad_hour(spark, scratch):
    import pytest

    folder = data_dir("sf0.001")
    ws = Workspace(spark, f"{scratch}/ws")
    for bad in [None, "2025-12-15 10:30", "yesterday"]:
        with pytest.raises(ValueError):
            chains.run_one_interval(spark.createDataFrame([], USER_FETCHES), bad, ws, None, None, None)
    assert not ws.table("stg/users_registration").exists()
    del folder


def test_land_fetches_once_is_idempotent(spark, scratch):
    from tidemark.sources.landing import land_once
    from tidemark.store import AppendTable

    folder = data_dir("odd")
    df = spark.read.schema(USER_FETCHES).parquet(f"{folder}/user_fetches.parquet")
    landing = AppendTable(spark, f"{scratch}/raw", USER_FETCHES)
    first = land_once(df, landing).count()
    again = land_once(df.limit(50), landing).count()
    assert first == again == df.select("request_id").distinct().count()
    _, expected = duck_rows("SELECT count(DISTINCT request_id) FROM user_fetches", folder)
    assert first == expected[0][0]


def test_signups_end_to_end_counts_each_user_once(spark):
    folder = data_dir("sf0.01")
    got = runs.signups_per_day_end_to_end(spark, folder)
    total = got.agg(F.sum("cnt")).first()[0]
    distinct_users = users.flatten_users(spark.read.parquet(f"{folder}/user_fetches.parquet")).select("login_uuid").distinct().count()
    assert total == distinct_users


def test_earlier_and_newly_landed_hours_are_loaded_later(spark, scratch):
    """The users are made up: one fetch for each hour, landed out of order under one run key."""
    ws = Workspace(spark, f"{scratch}/ws")
    first, second, third = (datetime(2025, 12, d, 5) for d in (2, 3, 3))
    rows = [fetch_row(1, second, body(user("00000001-0000-4000-8000-000000000000"))), fetch_row(2, first, body(user("00000002-0000-4000-8000-000000000000"))), fetch_row(3, third, body(user("00000003-0000-4000-8000-000000000000")))]
    for upto in ([0], [0, 1], [0, 1, 2]):
        landed = landed_fetches(spark, [rows[i] for i in upto])
        staging = chains.catch_up(landed, ws, "r1", timedelta(hours=1))
        assert staging.count() == len(upto)
    assert chains.finished_hours(ws, "r1") == [first, second]


def test_interval_labels_are_the_stored_digits_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ '2026-03-08 02:30:00' AS t").select(*interval_labels("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2026-03-08", "202603082", "20260308023000")
