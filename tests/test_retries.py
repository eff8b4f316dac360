"""Loads that stopped half way and ran again leave the same tables as one undisturbed run."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.builders import body, fetch_row, fetches, user
from tidemark.plans import refresh, schedule
from tidemark.schemas import QUARANTINE, TABLE_SCHEMAS, USERS_COUNT, USERS_MART, USERS_REGISTRATION
from tidemark.store import AppendTable, Workspace

FIRST, SECOND = datetime(2025, 12, 1, 5), datetime(2025, 12, 2, 5)
OTHER = "00000000-0000-4000-8000-000000000002"


def test_a_retry_after_staging_was_replaced_still_recounts_the_day_users_left(spark, scratch, monkeypatch):
    ws = Workspace(spark, scratch)
    staging, counts = ws.table("stg/users", USERS_REGISTRATION), ws.table("dm/counts", USERS_COUNT)
    quarantine = AppendTable(spark, f"{scratch}/quarantine", QUARANTINE)

    def load(rows, key):
        refresh.load_and_refresh(fetches(spark, rows), ws, key, staging, counts, quarantine=quarantine)

    load([fetch_row(1, FIRST, body(user())), fetch_row(2, FIRST, body(user(OTHER)))], "first")
    moved = [fetch_row(3, SECOND, body(user())), fetch_row(4, SECOND, "not json")]
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "refresh_counts_for_days", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load(moved, "second")
    load(moved, "second")
    assert sorted(tuple(r) for r in counts.read().collect()) == [(date(2025, 12, 1), 1), (date(2025, 12, 2), 1)]
    assert [r.request_id for r in quarantine.read().collect()] == [4]


def test_users_mart_follows_only_hours_whose_ingest_succeeded(spark, scratch):
    def stored(uuid, ts):
        values = {"login_uuid": uuid, "login_registration_ts": ts, "login_username": f"new-{uuid}"}
        return tuple(values.get(name) for name in USERS_REGISTRATION.fieldNames())

    def tried(run_id, hour, number, state):
        values = {"run_id": run_id, "job": schedule.USERS_INGEST, "logical_ts": hour, "try_number": number, "state": state}
        return tuple(values.get(name) for name in log.fieldNames())

    log = TABLE_SCHEMAS["run_log"]
    ready, failed, missing = datetime(2025, 12, 1, 5), datetime(2025, 12, 2, 5), datetime(2025, 12, 3, 5)
    runs = [tried(1, ready, 1, "failed"), tried(2, ready, 2, "success"), tried(3, failed, 1, "success"), tried(4, failed, 2, "failed")]
    staging = [stored("a", ready), stored("b", ready.replace(hour=9)), stored("c", failed), stored("d", missing)]
    mart = [("a", date(2025, 11, 1), "old-a", None, None, None), ("c", date(2025, 12, 2), "old-c", None, None, None), ("x", date(2025, 12, 1), "old-x", None, None, None)]
    after = schedule.users_mart_for_ready_hours(
        spark.createDataFrame(runs, log),
        spark.createDataFrame(staging, USERS_REGISTRATION),
        Workspace(spark, scratch).table("dm/users", USERS_MART),
        stored=spark.createDataFrame(mart, USERS_MART),
    )
    assert sorted((r.login_uuid, r.registration_date.day, r.login_username) for r in after.collect()) == [
        ("a", 1, "new-a"),
        ("b", 1, "new-b"),
        ("c", 2, "old-c"),
        ("x", 1, "old-x"),
    ]
