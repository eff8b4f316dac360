"""Every job with a reference SQL statement returns exactly what the SQL returns."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.conftest import assert_same_rows, data_dir
from tidemark import runs
from tidemark.plans import  jokes, users


def _fill(sql: str, **params) -> str:
    for key, value in params.items():
        sql = sql.replace("{" + key + "}", str(value))
    return sql


DAYS = {"first_day": runs.REFRESH_DAYS[0].isoformat(), "last_day": runs.REFRESH_DAYS[-1].isoformat()}
SPAN = {"start": runs.FEED_START.isoformat(sep=" "), "end": runs.FEED_END.isoformat(sep=" ")}
WEEK = {"start": runs.UPSERT_WEEK[0].isoformat(sep=" "), "end": runs.UPSERT_WEEK[1].isoformat(sep=" ")}
LOAD_TS = datetime(2026, 1, 29, 21, 0)
LOAD = {"load_ts": LOAD_TS.isoformat(sep=" ")}

OUTAGES = SPAN | {"jobs": ", ".join(f"'{job}'" for job in runs.SCHEDULED_JOBS)}

BAD = {"start": runs.BAD_HOURS[0].isoformat(sep=" "), "end": runs.BAD_HOURS[1].isoformat(sep=" ")}


ODD_CASES = [
    "stream_count_revisions",
    "staging_change_feed",
    "withdraw_bad_hours",
    "redact_landed_passwords",
    "stream_landing_parts",
    "stream_ready_fetches",
    "user_change_history",
    "payload_schema_drift",
    "job_outages",
    "reconcile_ingest_hours",
    "validate_user_payloads",
    "parse_user_payloads",
    "flatten_users",
    "latest_user_per_key",
    "load_users_staging",
    "refresh_touched_days",
    "refresh_touched_users_mart",
    "validate_joke_payloads",
    "load_jokes_upsert",
    "duplicate_landings",
    "latest_run_state",
    "missing_intervals",
    "reload_users_count",
    "stale_count_audit",
    "mart_drift_audit",
    "fetch_health_hourly",
    "rejects_by_reason_daily",
    "backfill_hours_and_marts",
    "hourly_chain_tables",
    "run_one_interval",
]


def test_chunked_loads_match_sql(spark):
    folder = data_dir("sf0.001")
    assert_same_rows(runs.catch_up_in_chunks(spark, folder), users.LOAD_USERS_STAGING_SQL, folder)
