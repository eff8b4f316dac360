"""Keyed merges, key checks and day-scoped refreshes on hand-made tables."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tidemark.functions.calendar import interval_labels
from tidemark.functions.messages import joke_line, reload_date
from tidemark.operators import (
    KeyViolation,
    assert_unique_keys,
    daily_counts,
    delete_by_keys,
    latest_per_key,
    refresh_counts,
    replace_by_keys,
    upsert,
    upsert_newer,
)
from tidemark.plans import marts, schedule

KV = "k int, v string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r))


def test_basic_merge(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    s = spark.createDataFrame([(2, "B"), (3, "C")], KV)
    assert _rows(upsert(t, s, "k")) == [(1, "a"), (2, "B"), (3, "C")]
    assert _rows(replace_by_keys(t, s, "k")) == [(1, "a"), (2, "B"), (3, "C")]


def test_source_always_wins_even_with_null(spark):
    t = spark.createDataFrame([(1, "new")], KV)
    s = spark.createDataFrame([(1, None)], KV)
    assert _rows(upsert(t, s, "k")) == [(1, None)]


def test_empty_sides(spark):
    t = spark.createDataFrame([(1, "a")], KV)
    e = spark.createDataFrame([], KV)
    assert _rows(upsert(t, e, "k")) == [(1, "a")]
    assert _rows(upsert(e, t, "k")) == [(1, "a")]


def test_bad_keys_are_refused(spark):
    with pytest.raises(KeyViolation):
        assert_unique_keys(spark.createDataFrame([(1, "a"), (1, "b")], KV), "k")
    with pytest.raises(KeyViolation):
        assert_unique_keys(spark.createDataFrame([(None, "a")], KV), "k")
    assert_unique_keys(spark.createDataFrame([(1, "a"), (2, "b")], KV), "k")


def test_null_in_delete_list_matches_nothing(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], KV)
    keys = spark.createDataFrame([(None, "x"), (1, "y")], KV)
    assert _rows(delete_by_keys(t, keys, "k")) == [(2, "b"), (None, "c")]


def test_latest_per_key_matches_serial_upserts(spark):
    rows = [(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 1, "x")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    serial = {}
    for k, t, v in sorted(rows, key=lambda r: r[1]):
        serial[k] = (k, t, v)
    assert _rows(latest_per_key(df, "k", ["t"])) == sorted(serial.values())


def test_upsert_newer_never_moves_back(spark):
    schema = "k int, t int, v string, rid long"
    stored = spark.createDataFrame([(1, 9, "stored", None), (2, 5, "applied", 50)], schema)
    late = spark.createDataFrame([(1, 1, "older fetch wins over stored", 10), (2, 4, "late", 40)], schema)
    out = _rows(upsert_newer(stored, late, "k", ["t", "rid"], "rid"))
    assert out == [(1, 1, "older fetch wins over stored", 10), (2, 5, "applied", 50)]
    assert _rows(upsert_newer(spark.createDataFrame(out, schema), late, "k", ["t", "rid"], "rid")) == out


def test_midnight_boundary(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 12, 1, 23, 59, 59, 999999),), (datetime(2025, 12, 2, 0, 0),)], "login_registration_ts timestamp_ntz"
    )
    assert _rows(daily_counts(df)) == [(date(2025, 12, 1), 1), (date(2025, 12, 2), 1)]
    assert marts.filter_staging_days(df, [date(2025, 12, 2)]).count() == 1


def test_empty_day_keeps_old_count_unless_dropped(spark):
    stored = spark.createDataFrame([(date(2025, 12, 1), 5)], "registration_date date, cnt int")
    staging = spark.createDataFrame([(datetime(2025, 12, 2, 1),)], "login_registration_ts timestamp_ntz")
    days = spark.createDataFrame([(date(2025, 12, 1),)], "registration_date date")
    assert _rows(refresh_counts(stored, staging, days)) == [(date(2025, 12, 1), 5)]
    assert _rows(refresh_counts(stored, staging, days, drop_empty_days=True)) == []


def test_labels_and_joke_line(spark):
    df = spark.createDataFrame([(datetime(2025, 12, 1, 5, 4, 3),)], "ts timestamp_ntz")
    r = df.select(*interval_labels("ts")).first()
    assert (r.ds, r.run_key, r.stamp) == ("2025-12-01", "202512015", "20251201050403")
    j = spark.createDataFrame([(" a ", "b"), (None, "b")], "setup string, punchline string")
    assert [x[0] for x in j.select(joke_line()).collect()] == ["Here is the joke:  a ...b", None]


def test_reload_dates(spark):
    texts = [" 2025-12-17 ", "2025-12-5", "2025/12/17", "15.12.2025", "2026-02-30", "yesterday", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "reload_date string")
    got = [r[0] for r in df.select(reload_date()).collect()]
    assert got == [date(2025, 12, 17), date(2025, 12, 5), None, None, None, None, None, None]


def test_daily_interval_from_ten_moscow(spark):
    df = spark.createDataFrame(
        [(1, datetime(2025, 12, 1, 6, 59)), (2, datetime(2025, 12, 1, 7, 0))], "request_id long, logical_ts timestamp_ntz"
    )
    out = {r.request_id: r for r in schedule.assign_daily_intervals(df, schedule.timedelta(hours=10), schedule.timedelta(hours=3)).collect()}
    assert out[1].interval_start == datetime(2025, 11, 30, 7) and out[1].local_date == date(2025, 11, 30)
    assert out[2].interval_start == datetime(2025, 12, 1, 7) and out[2].local_date == date(2025, 12, 1)


def test_not_ready_hours_are_held_back(spark):
    run_log = spark.createDataFrame(
        [(1, "users_ingest", datetime(2025, 12, 1, 5), 1, "success", None, None),
         (2, "users_ingest", datetime(2025, 12, 1, 6), 1, "success", None, None),
         (3, "users_ingest", datetime(2025, 12, 1, 6), 2, "failed", None, None)],
        "run_id long, job string, logical_ts timestamp_ntz, try_number int, state string, started_at timestamp_ntz, ended_at timestamp_ntz",
    )
    staging = spark.createDataFrame(
        [("a", datetime(2025, 12, 1, 5), "u", "p", 1, "e"), ("b", datetime(2025, 12, 1, 6), "u", "p", 1, "e"),
         ("c", datetime(2025, 12, 1, 7), "u", "p", 1, "e")],
        "login_uuid string, login_registration_ts timestamp_ntz, login_username string, login_password string, age int, email string",
    )
    ready = schedule.ready_rows(staging, schedule.completed_hours(run_log))
    assert [r.login_uuid for r in ready.collect()] == ["a"]
