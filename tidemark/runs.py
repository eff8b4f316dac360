"""Runnable jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet table per name (``user_fetches.parquet``,
``users_registration.parquet``, ...). Read-only queries return their result
directly. Jobs that write (loads, refreshes, rebuilds) run in a fresh workspace
under the cluster's ``spark.checkpoint.dir`` and return the table they wrote,
read back. Input tables are only read, never modified.

The schedule parameters below describe the deployment: the hourly feeds start
at 2025-12-01 00:00 in the scheduler's zone (Europe/Moscow, UTC+3), which is
2025-11-30 21:00 UTC, and cover 1,440 hours.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.calendar import date_range
from tidemark.plans import chains, change_feed, feed, history, jokes, marts, redaction, refresh, schedule, sketches, users, withdrawal
from tidemark.plans.staging import load_latest
from tidemark.schemas import JOKES_COLUMNS, STAGING_COLUMNS, QUARANTINE, TABLE_SCHEMAS, USER_FETCHES, USERS_COUNT, USERS_MART, USERS_REGISTRATION
from tidemark.sources.landing import land_once
from tidemark.store import AppendTable, Workspace, new_workspace
from tidemark.streaming.health import run_fetch_health_stream, run_reject_stream
from tidemark.streaming.jokes import read_joke_stream, run_joke_stream
from tidemark.streaming.landing import collect_stream, read_days_stream, split_by_landing_day
from tidemark.streaming.ready import read_log_stream, run_ready_stream
from tidemark.streaming.revisions import run_revision_stream
from tidemark.streaming.users import read_landing_stream, run_user_stream

FEED_START = datetime(2025, 11, 30, 21, 0)
FEED_HOURS = 1440
FEED_END = FEED_START + timedelta(hours=FEED_HOURS)
SCHEDULER_ZONE_OFFSET = timedelta(hours=3)
DAILY_RUN_AT = timedelta(hours=10)

# The refresh window of the day-scoped mart jobs and the week of the sample upsert.
REFRESH_DAYS = date_range(date(2025, 12, 10), date(2025, 12, 16))
UPSERT_WEEK = (datetime(2026, 1, 5), datetime(2026, 1, 12))
ONE_HOUR = datetime(2025, 12, 15, 10, 0)
# The user API sent wrong data in these hours.
BAD_HOURS = (datetime(2025, 12, 24), datetime(2025, 12, 26))

SCHEDULED_JOBS = ["users_ingest", "jokes_ingest", "users_mart_refresh", "users_count_refresh"]

HEAVY_SHARE = 0.01
HEAVY_TOLERANCE = 0.001
TOP_USERS = 20


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of ``tables_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def load_time() -> datetime:
    """The clock as tables store it: UTC without a zone. A run reads it once."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _workspace(spark: SparkSession, job: str) -> Workspace:
    return Workspace(spark, new_workspace(spark, job))


def _run_key(ts: datetime = FEED_END) -> str:
    return ts.strftime("%Y%m%d") + str(ts.hour)


# -- user payloads -------------------------------------------------------------

def validate_user_payloads(spark, tables_dir):
    return users.validate_user_payloads(read(spark, tables_dir, "user_fetches"))


def parse_user_payloads(spark, tables_dir):
    return users.parse_user_payloads(read(spark, tables_dir, "user_fetches"))


def unwrap_all_results(spark, tables_dir):
    return users.unwrap_all_results(read(spark, tables_dir, "user_fetches"))


def flatten_users(spark, tables_dir):
    return users.flatten_users(read(spark, tables_dir, "user_fetches"))


def latest_user_per_key(spark, tables_dir):
    return users.latest_user_per_key(users.flatten_users(read(spark, tables_dir, "user_fetches")))


def check_batch_keys(spark, tables_dir):
    return users.check_batch_keys(users.flatten_users(read(spark, tables_dir, "user_fetches")))


def upsert_change_summary(spark, tables_dir):
    return users.upsert_change_summary(read(spark, tables_dir, "user_fetches"), read(spark, tables_dir, "users_registration"))


def upsert_staging(spark, tables_dir):
    return refresh.upsert_window(read(spark, tables_dir, "user_fetches"), read(spark, tables_dir, "users_registration"), *UPSERT_WEEK)


def moved_keys(spark, tables_dir):
    latest = users.latest_user_per_key(users.flatten_users(read(spark, tables_dir, "user_fetches")))
    return marts.moved_keys(latest, read(spark, tables_dir, "users_registration"))


def touched_days(spark, tables_dir):
    flat = users.flatten_users(read(spark, tables_dir, "user_fetches"))
    return marts.touched_days(flat, read(spark, tables_dir, "users_registration"))


# -- user loads (write staging) --------------------------------------------------

def load_users_staging(spark, tables_dir):
    ws = _workspace(spark, "load_users_staging")
    return users.load_users(
        read(spark, tables_dir, "user_fetches"),
        ws.table("stg/users_registration", USERS_REGISTRATION),
        ws,
        _run_key(),
        target=read(spark, tables_dir, "users_registration"),
        quarantine=AppendTable(spark, f"{ws.root}/quarantine/user_fetches", QUARANTINE),
    )


def _load_and_refresh(spark, tables_dir, job):
    ws = _workspace(spark, job)
    return refresh.load_and_refresh(
        read(spark, tables_dir, "user_fetches"),
        ws,
        _run_key(),
        staging=ws.table("stg/users_registration", USERS_REGISTRATION),
        counts=ws.table("dm/users_count", USERS_COUNT),
        mart=ws.table("dm/users", USERS_MART),
        staging_before=read(spark, tables_dir, "users_registration"),
        counts_before=read(spark, tables_dir, "users_count"),
        mart_before=read(spark, tables_dir, "users_mart"),
        quarantine=AppendTable(spark, f"{ws.root}/quarantine/user_fetches", QUARANTINE),
    )


def refresh_touched_days(spark, tables_dir):
    return _load_and_refresh(spark, tables_dir, "refresh_touched_days")["counts"]


def refresh_touched_users_mart(spark, tables_dir):
    return _load_and_refresh(spark, tables_dir, "refresh_touched_users_mart")["mart"]


def signups_per_day_end_to_end(spark, tables_dir):
    ws = _workspace(spark, "signups_per_day")
    return refresh.signups_per_day(read(spark, tables_dir, "user_fetches"), ws, _run_key())


def land_fetches_once(spark, tables_dir):
    ws = _workspace(spark, "land_fetches_once")
    landing = AppendTable(spark, f"{ws.root}/raw/user_fetches", USER_FETCHES)
    return land_once(read(spark, tables_dir, "user_fetches"), landing)


# -- marts -------------------------------------------------------------------------

def filter_staging_days(spark, tables_dir):
    return marts.filter_staging_days(read(spark, tables_dir, "users_registration"), REFRESH_DAYS)


def project_users_mart(spark, tables_dir):
    return marts.project_users_mart(read(spark, tables_dir, "users_registration"))


def _refresh_batch(spark, tables_dir):
    return marts.project_users_mart(marts.filter_staging_days(read(spark, tables_dir, "users_registration"), REFRESH_DAYS))


def delete_mart_keys(spark, tables_dir):
    return marts.delete_mart_keys(read(spark, tables_dir, "users_mart"), _refresh_batch(spark, tables_dir))


def replace_mart_keys(spark, tables_dir):
    return marts.replace_mart_keys(read(spark, tables_dir, "users_mart"), _refresh_batch(spark, tables_dir))


def build_users_mart(spark, tables_dir):
    ws = _workspace(spark, "build_users_mart")
    return marts.build_users_mart(
        read(spark, tables_dir, "users_registration"),
        ws.table("dm/users", USERS_MART),
        REFRESH_DAYS,
        ws,
        _run_key(),
        stored=read(spark, tables_dir, "users_mart"),
    )


def daily_user_counts(spark, tables_dir):
    return marts.daily_user_counts(read(spark, tables_dir, "users_registration"))


def hourly_signup_counts(spark, tables_dir):
    return marts.hourly_signup_counts(read(spark, tables_dir, "users_registration"))


def build_users_count(spark, tables_dir):
    ws = _workspace(spark, "build_users_count")
    return marts.build_users_count(
        read(spark, tables_dir, "users_registration"),
        ws.table("dm/users_count", USERS_COUNT),
        REFRESH_DAYS,
        ws,
        _run_key(),
        stored=read(spark, tables_dir, "users_count"),
    )


def reload_users_count(spark, tables_dir):
    ws = _workspace(spark, "reload_users_count")
    return marts.reload_users_count(
        read(spark, tables_dir, "reload_requests"),
        read(spark, tables_dir, "users_registration"),
        ws.table("dm/users_count", USERS_COUNT),
        stored=read(spark, tables_dir, "users_count"),
        rejected=ws.table("quarantine/reload_requests"),
    )


def users_count_full_rebuild(spark, tables_dir):
    ws = _workspace(spark, "users_count_full_rebuild")
    return marts.users_count_full_rebuild(read(spark, tables_dir, "users_registration"), ws.table("dm/users_count", USERS_COUNT))


def users_mart_full_rebuild(spark, tables_dir):
    ws = _workspace(spark, "users_mart_full_rebuild")
    return marts.users_mart_full_rebuild(read(spark, tables_dir, "users_registration"), ws.table("dm/users", USERS_MART))


def stale_count_audit(spark, tables_dir):
    return marts.stale_count_audit(read(spark, tables_dir, "users_count"), read(spark, tables_dir, "users_registration"))


def mart_drift_audit(spark, tables_dir):
    return marts.mart_drift_audit(read(spark, tables_dir, "users_mart"), read(spark, tables_dir, "users_registration"))


def staging_null_markers(spark, tables_dir):
    return marts.staging_null_markers(read(spark, tables_dir, "users_registration"))


# -- jokes ---------------------------------------------------------------------------

def validate_joke_payloads(spark, tables_dir):
    return jokes.validate_joke_payloads(read(spark, tables_dir, "joke_fetches"))


def project_jokes(spark, tables_dir, load_ts=None):
    return jokes.project_jokes(read(spark, tables_dir, "joke_fetches"), load_ts or load_time())


def latest_joke_per_id(spark, tables_dir, load_ts=None):
    return jokes.latest_joke_per_id(project_jokes(spark, tables_dir, load_ts))


def _load_jokes(spark, tables_dir, strategy, load_ts):
    load_ts = load_ts or load_time()
    ws = _workspace(spark, f"load_jokes_{strategy}")
    return jokes.load_jokes(
        read(spark, tables_dir, "joke_fetches"),
        ws.table("public/jokes_every_day"),
        ws,
        _run_key(load_ts),
        load_ts,
        strategy=strategy,
        target=read(spark, tables_dir, "jokes_every_day"),
        quarantine=AppendTable(spark, f"{ws.root}/quarantine/joke_fetches", QUARANTINE),
    )


def load_jokes_upsert(spark, tables_dir, load_ts=None):
    return _load_jokes(spark, tables_dir, "upsert", load_ts)


def load_jokes_staged(spark, tables_dir, load_ts=None):
    return _load_jokes(spark, tables_dir, "staged", load_ts)


def render_jokes(spark, tables_dir):
    return jokes.render_jokes(read(spark, tables_dir, "jokes_every_day"))


def joke_version_history(spark, tables_dir):
    return jokes.joke_version_history(project_jokes(spark, tables_dir))


# -- schedule ----------------------------------------------------------------------------

def latest_run_state(spark, tables_dir):
    return schedule.latest_run_state(read(spark, tables_dir, "run_log"))


def missing_intervals(spark, tables_dir):
    return schedule.missing_intervals(spark, read(spark, tables_dir, "run_log"), FEED_START, FEED_END)


def ready_rows(spark, tables_dir):
    return schedule.ready_rows(
        read(spark, tables_dir, "users_registration"), schedule.completed_hours(read(spark, tables_dir, "run_log"))
    )


def interval_completeness_daily(spark, tables_dir):
    return schedule.interval_completeness_daily(spark, read(spark, tables_dir, "run_log"), FEED_START, FEED_END)


def job_outages(spark, tables_dir):
    return schedule.job_outages(spark, read(spark, tables_dir, "run_log"), FEED_START, FEED_END, SCHEDULED_JOBS)


def reconcile_ingest_hours(spark, tables_dir):
    return schedule.reconcile_ingest_hours(spark, read(spark, tables_dir, "run_log"), fetch_health_hourly(spark, tables_dir), FEED_START, FEED_END)


def marts_for_ready_hours(spark, tables_dir):
    ws = _workspace(spark, "marts_for_ready_hours")
    return schedule.marts_for_ready_hours(
        read(spark, tables_dir, "run_log"),
        read(spark, tables_dir, "users_registration"),
        ws.table("dm/users_count", USERS_COUNT),
        stored=read(spark, tables_dir, "users_count"),
    )


def users_mart_for_ready_hours(spark, tables_dir):
    ws = _workspace(spark, "users_mart_for_ready_hours")
    return schedule.users_mart_for_ready_hours(
        read(spark, tables_dir, "run_log"),
        read(spark, tables_dir, "users_registration"),
        ws.table("dm/users", USERS_MART),
        stored=read(spark, tables_dir, "users_mart"),
    )


def interval_labels(spark, tables_dir):
    return schedule.label_hours(read(spark, tables_dir, "user_fetches"))


def calendar_columns(spark, tables_dir):
    return schedule.calendar_of_hours(read(spark, tables_dir, "run_log"))


def assign_hourly_intervals(spark, tables_dir):
    return schedule.assign_hourly_intervals(read(spark, tables_dir, "user_fetches"))


def assign_daily_intervals_from_ten(spark, tables_dir):
    return schedule.assign_daily_intervals(read(spark, tables_dir, "user_fetches"), DAILY_RUN_AT, SCHEDULER_ZONE_OFFSET)


# -- changes over time ---------------------------------------------------------------------

def user_change_history(spark, tables_dir):
    return history.user_change_history(users.flatten_users(read(spark, tables_dir, "user_fetches")))


def payload_schema_drift(spark, tables_dir):
    return history.payload_schema_drift(read(spark, tables_dir, "user_fetches"), _workspace(spark, "payload_schema_drift"), _run_key())


def staging_change_feed(spark, tables_dir):
    """What a load of all fetches changes in staging, published as it is loaded."""
    ws = _workspace(spark, "staging_change_feed")
    return change_feed.load_and_publish(read(spark, tables_dir, "user_fetches"), ws, _run_key(), read(spark, tables_dir, "users_registration")).read()


# -- corrections after the fact --------------------------------------------------------------

def withdraw_bad_hours(spark, tables_dir):
    """Staging after all fetches were loaded and those of the bad hours withdrawn again; both marts follow."""
    ws = _workspace(spark, "withdraw_bad_hours")
    fetches, stored = read(spark, tables_dir, "user_fetches"), read(spark, tables_dir, "users_registration")
    load_latest(fetches, ws, _run_key(), stored)
    return withdrawal.withdraw_hours(
        fetches, *BAD_HOURS, ws, _run_key(), stored, read(spark, tables_dir, "users_count"), read(spark, tables_dir, "users_mart")
    )["staging"]


def redact_landed_passwords(spark, tables_dir):
    """The landed user responses without passwords; staging and the per-user mart lose theirs too."""
    tables = [read(spark, tables_dir, name) for name in ("user_fetches", "users_registration", "users_mart")]
    return redaction.redact_passwords(*tables, _workspace(spark, "redact_landed_passwords"))["landing"]


# -- feed monitoring and sketches -----------------------------------------------------------

def fetch_health_hourly(spark, tables_dir):
    return feed.fetch_health_hourly(read(spark, tables_dir, "user_fetches"))


def late_fetches(spark, tables_dir):
    return feed.late_fetches(read(spark, tables_dir, "user_fetches"))


def duplicate_landings(spark, tables_dir):
    return feed.duplicate_landings(
        {"user_fetches": read(spark, tables_dir, "user_fetches"), "joke_fetches": read(spark, tables_dir, "joke_fetches")}
    )


def top_refetched_users(spark, tables_dir):
    return feed.top_refetched_users(users.flatten_users(read(spark, tables_dir, "user_fetches")), TOP_USERS)


def rejects_by_reason_daily(spark, tables_dir):
    return feed.rejects_by_reason_daily(read(spark, tables_dir, "user_fetches"))


def approx_distinct_users_daily(spark, tables_dir):
    return sketches.approx_distinct_users_daily(users.flatten_users(read(spark, tables_dir, "user_fetches")))


def approx_fetch_lag_quantiles(spark, tables_dir):
    return sketches.approx_fetch_lag_quantiles(feed.fetch_lags(read(spark, tables_dir, "user_fetches")))


def approx_top_refetched_users(spark, tables_dir):
    flat = users.flatten_users(read(spark, tables_dir, "user_fetches"))
    return sketches.heavy_hitters(flat.select("login_uuid"), HEAVY_SHARE, HEAVY_TOLERANCE)


# -- streams over the landing tables ------------------------------------------------------------
# Each reads its landing table as a file stream (``availableNow``) and keeps its
# state in a fresh workspace; the returned DataFrame is the table it maintains.

def _user_stream(spark, tables_dir, job, stored_staging=True, counts=False, mart=False):
    ws = _workspace(spark, job)
    source = read_landing_stream(spark, tables_dir, glob="user_fetches.parquet")
    return run_user_stream(
        spark,
        source,
        ws,
        stored_staging=read(spark, tables_dir, "users_registration") if stored_staging else None,
        stored_counts=read(spark, tables_dir, "users_count") if counts and stored_staging else None,
        stored_mart=read(spark, tables_dir, "users_mart") if mart else None,
        with_counts=counts,
        with_mart=mart,
    )


def stream_load_users(spark, tables_dir):
    return _user_stream(spark, tables_dir, "stream_load_users")["staging"].read().select(*STAGING_COLUMNS)


def stream_users_count(spark, tables_dir):
    return _user_stream(spark, tables_dir, "stream_users_count", stored_staging=False, counts=True)["counts"].read()


def stream_refresh_marts(spark, tables_dir):
    return _user_stream(spark, tables_dir, "stream_refresh_marts", counts=True)["counts"].read()


def stream_users_mart(spark, tables_dir):
    return _user_stream(spark, tables_dir, "stream_users_mart", mart=True)["mart"].read()


def stream_count_revisions(spark, tables_dir):
    source = read_landing_stream(spark, tables_dir, glob="user_fetches.parquet")
    return run_revision_stream(source, _workspace(spark, "stream_count_revisions"))["revisions"]


def stream_load_jokes(spark, tables_dir, load_ts=None):
    ws = _workspace(spark, "stream_load_jokes")
    source = read_joke_stream(spark, tables_dir, glob="joke_fetches.parquet")
    jokes_table = run_joke_stream(
        spark, source, ws, stored=read(spark, tables_dir, "jokes_every_day"), load_time=lambda _: load_ts or load_time()
    )
    return jokes_table.read().select(*JOKES_COLUMNS)


def stream_fetch_health(spark, tables_dir):
    ws = _workspace(spark, "stream_fetch_health")
    return run_fetch_health_stream(spark, read_landing_stream(spark, tables_dir, glob="user_fetches.parquet"), ws).read()


def stream_user_rejects(spark, tables_dir):
    ws = _workspace(spark, "stream_user_rejects")
    return run_reject_stream(spark, read_landing_stream(spark, tables_dir, glob="user_fetches.parquet"), ws)


def stream_landing_parts(spark, tables_dir):
    ws = _workspace(spark, "stream_landing_parts")
    landing = split_by_landing_day(read(spark, tables_dir, "user_fetches"), ws, _run_key())
    return collect_stream(read_days_stream(spark, landing), ws, "fetches_by_landing_day")


def stream_ready_fetches(spark, tables_dir):
    return run_ready_stream(
        read_landing_stream(spark, tables_dir, glob="user_fetches.parquet"), read_log_stream(spark, tables_dir, glob="run_log.parquet"),
        _workspace(spark, "stream_ready_fetches"),
    )


# -- ordered, resumable loads ---------------------------------------------------------------------

def catch_up_in_chunks(spark, tables_dir):
    ws = _workspace(spark, "catch_up_in_chunks")
    return chains.catch_up(
        read(spark, tables_dir, "user_fetches"), ws, _run_key(), timedelta(days=1),
        stored=read(spark, tables_dir, "users_registration"),
    )


def serial_replay_users(spark, tables_dir):
    ws = _workspace(spark, "serial_replay_users")
    return chains.catch_up(
        read(spark, tables_dir, "user_fetches"), ws, _run_key(), timedelta(hours=1),
        stored=read(spark, tables_dir, "users_registration"),
    )


def serial_replay_users_by_day(spark, tables_dir):
    """The hour-by-hour replay, saved once per day: later fetches win, so a day's hours can share one write."""
    ws = _workspace(spark, "serial_replay_users_by_day")
    return chains.catch_up(
        read(spark, tables_dir, "user_fetches"), ws, _run_key(), timedelta(days=1),
        stored=read(spark, tables_dir, "users_registration"),
    )


def _backfill(spark, tables_dir, job, with_marts):
    return chains.backfill_hours(
        read(spark, tables_dir, "user_fetches"), missing_intervals(spark, tables_dir), _workspace(spark, job), _run_key(),
        read(spark, tables_dir, "users_registration"), read(spark, tables_dir, "users_count"), read(spark, tables_dir, "users_mart"),
        with_marts,
    )


def backfill_missing_user_hours(spark, tables_dir):
    return _backfill(spark, tables_dir, "backfill_missing_user_hours", with_marts=False)["staging"]


def backfill_hours_and_marts(spark, tables_dir):
    return _backfill(spark, tables_dir, "backfill_hours_and_marts", with_marts=True)["counts"]


def hourly_chain_tables(spark, tables_dir):
    """The per-user mart after the scheduled chain ran over the whole feed; writes staging and both marts."""
    return chains.run_chain(
        read(spark, tables_dir, "user_fetches"), _workspace(spark, "hourly_chain_tables"), _run_key(),
        read(spark, tables_dir, "users_registration"), read(spark, tables_dir, "users_count"), read(spark, tables_dir, "users_mart"),
    )["mart"]


def hourly_chain_counts(spark, tables_dir):
    flat = users.flatten_users(read(spark, tables_dir, "user_fetches"))
    return chains.hourly_chain_counts(flat, read(spark, tables_dir, "users_registration"), read(spark, tables_dir, "users_count"))


def run_one_interval(spark, tables_dir):
    ws = _workspace(spark, "run_one_interval")
    return chains.run_one_interval(
        read(spark, tables_dir, "user_fetches"), ONE_HOUR, ws,
        read(spark, tables_dir, "users_registration"), read(spark, tables_dir, "users_count"),
        read(spark, tables_dir, "users_mart"),
    )["counts"]
