"""Hour loads, catch-ups and chains that stop at any write, and run again, end as if nothing had happened.

All fetches and stored rows are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.builders import body, fetch_row, fetches, user
from tidemark.plans import chains, change_feed
from tidemark.schemas import STAGING_COLUMNS, USERS_COUNT, USERS_MART, USERS_REGISTRATION
from tidemark.store import AppendTable, KeyedTable, Table, Workspace

DAY1, DAY2, DAY3 = (datetime(2025, 12, d, 5) for d in (1, 2, 3))


def uuid(n: int) -> str:
    return f"0000000{n}-0000-4000-8000-000000000000"


def stored_row(n: int, ts: datetime) -> tuple:
    values = {"login_uuid": uuid(n), "login_registration_ts": ts, "login_username": f"stored{n}"}
    return tuple(values.get(name) for name in STAGING_COLUMNS)


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def one_user(spark):
    """One user fetched on three days, among others; the middle day lands last."""
    at = lambda request, ts, n, name: fetch_row(request, ts, body(user(uuid(n), login__username=name)))
    return [at(1, DAY1, 1, "first"), at(2, DAY3, 1, "third"), at(3, DAY3, 2, "other"), at(4, DAY2, 1, "second"), at(5, DAY2, 3, "late")]


def test_an_older_hour_that_lands_later_never_replaces_a_newer_fetch(spark, scratch):
    rows, ws = one_user(spark), Workspace(spark, scratch)
    stored = spark.createDataFrame([stored_row(1, datetime(2026, 1, 1)), stored_row(9, DAY1)], USERS_REGISTRATION)
    for landed in (2, 3, 5):
        after = chains.catch_up(fetches(spark, rows[:landed]), ws, "r", timedelta(days=1), stored=stored)
    assert {(r.login_uuid[7], r.login_username) for r in after.collect()} == {("1", "third"), ("2", "other"), ("3", "late"), ("9", "stored9")}


class Stop(Exception):
    """The job dies at this write."""


def stop_at(monkeypatch, nth: int) -> None:
    """Let the ``nth`` write of any table fail before it commits."""
    writes = iter(range(10_000))
    for kind, name in ((Table, "_commit"), (KeyedTable, "_commit_parts")):
        def failing(self, *args, _write=getattr(kind, name)):
            if next(writes) == nth:
                raise Stop
            return _write(self, *args)

        monkeypatch.setattr(kind, name, failing)


def _stored(spark):
    staging = [stored_row(1, DAY2), stored_row(4, DAY1), stored_row(5, DAY3), stored_row(2, DAY1)]
    mart = [(uuid(n), day, f"mart{n}", None, None, None) for n, day in ((1, date(2025, 12, 2)), (4, date(2025, 11, 1)), (8, date(2025, 12, 3)))]
    counts = [(date(2025, 12, 1), 99), (date(2025, 11, 1), 7)]
    return spark.createDataFrame(staging, USERS_REGISTRATION), spark.createDataFrame(counts, USERS_COUNT), spark.createDataFrame(mart, USERS_MART)


def _tables(out) -> list:
    read = lambda t: t if hasattr(t, "collect") else t.read()
    return [rows_of(read(out["staging"]).select(*STAGING_COLUMNS)), rows_of(read(out["counts"])), rows_of(read(out["mart"]))]


def test_the_chain_in_one_pass_survives_a_stop_at_every_write(spark, scratch, monkeypatch):
    landed = fetches(spark, one_user(spark))
    hourly = _tables(chains.run_hourly_chain(landed, Workspace(spark, f"{scratch}/hourly"), "r", *_stored(spark)))
    for nth in range(3, 30):  # the first three writes only copy the stored tables
        ws = Workspace(spark, f"{scratch}/{nth}")
        with monkeypatch.context() as patched:
            stop_at(patched, nth)
            try:
                out, stopped = chains.run_chain(landed, ws, "r", *_stored(spark)), False
            except Stop:
                stopped = True
        if stopped:
            out = chains.run_chain(landed, ws, "r", *_stored(spark))
        assert _tables(out) == hourly
        if not stopped:
            break
    assert nth > 8
    assert {r.logical_ts for r in chains.completed_intervals(ws).read().collect()} == {DAY1, DAY2, DAY3}
    # Nothing is left to do, so running again changes nothing.
    assert _tables(chains.run_chain(landed, ws, "r", *_stored(spark))) == hourly


def test_a_backfill_survives_a_stop_at_every_write(spark, scratch, monkeypatch):
    landed = fetches(spark, one_user(spark))
    missing = spark.createDataFrame([(DAY2, "failed"), (DAY1 + timedelta(hours=1), "never_run")], "logical_ts timestamp_ntz, reason string")
    expected = None
    for nth in reversed(range(3, 12)):
        ws = Workspace(spark, f"{scratch}/{nth}")
        with monkeypatch.context() as patched:
            stop_at(patched, nth)
            try:
                out = chains.backfill_hours(landed, missing, ws, "r", *_stored(spark))
            except Stop:
                out = chains.backfill_hours(landed, missing, ws, "r", *_stored(spark))
        expected = expected or _tables(out)
        assert _tables(out) == expected
        assert [r.logical_ts for r in chains.completed_intervals(ws).read().collect()] == [DAY2]
    staging, counts, mart = expected
    assert {(r[0][7], r[2]) for r in staging} == {("1", "second"), ("3", "late"), ("4", "stored4"), ("5", "stored5"), ("2", "stored2")}
    assert counts == [(date(2025, 11, 1), 7), (date(2025, 12, 1), 99), (date(2025, 12, 2), 2)]
    assert {(r[0][7], r[2]) for r in mart} == {("1", "second"), ("3", "late"), ("4", "mart4"), ("8", "mart8")}


def test_one_interval_is_recorded_after_its_marts(spark, scratch):
    ws = Workspace(spark, scratch)
    out = chains.run_one_interval(fetches(spark, one_user(spark)), DAY2, ws, *_stored(spark))
    assert [tuple(r) for r in chains.completed_intervals(ws).read().collect()] == [(DAY2, 2)]
    assert dict(map(tuple, out["counts"].collect()))[DAY2.date()] == 2
    assert {(r.login_uuid[7], r.login_username) for r in out["mart"].collect()} == {("1", "second"), ("3", "late"), ("4", "mart4"), ("8", "mart8")}


def test_hours_are_appended_as_they_are(spark, scratch):
    progress = AppendTable(spark, scratch, chains.COMPLETED_INTERVALS)
    progress.append(chains.hours_frame(spark, [(DAY1, 3), (DAY2, 0)]))
    assert rows_of(progress.read()) == [(DAY1, 3), (DAY2, 0)]


def test_each_change_is_published_once_whatever_write_stops(spark, scratch, monkeypatch):
    rows, stored = one_user(spark), _stored(spark)[0]
    first, everything = fetches(spark, rows[:2]), fetches(spark, rows)
    for nth in range(2, 12):
        ws = Workspace(spark, f"{scratch}/{nth}")
        with monkeypatch.context() as patched:
            stop_at(patched, nth)
            try:
                change_feed.load_and_publish(first, ws, "r", stored)
                stopped = False
            except Stop:
                stopped = True
        for _ in range(2):  # the second time there is nothing to publish
            feed = change_feed.load_and_publish(everything, ws, "r", stored).read()
        published = {(r.login_uuid[7], r.op, r.login_username) for r in feed.collect()}
        assert published == {("1", "update", "third"), ("2", "update", "other"), ("3", "insert", "late")} and feed.count() == 3
        if not stopped:
            break
    assert nth > 4 and not stopped
    assert feed.where("op = 'insert'").first().changed_columns is None
    assert feed.where("login_username = 'other'").first().changed_columns[:2] == ["login_registration_ts", "login_username"]
