"""Schedule-derived views: intervals, labels, run history, readiness and back-fill lists.

The scheduler itself is not rebuilt. What its schedules do to the data is: every
logical hour is an interval, an ingest for an hour either succeeded or not, a
mart may only read hours whose ingest succeeded, and a back-fill requests the
hours still missing.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import (
    add_hours,
    calendar_columns,
    calendar_date,
    hour_start,
    interval_labels,
    interval_start,
    ntz,
    whole_hours_between,
)
from tidemark.operators.counts import days_frame, refresh_counts, rows_on_days
from tidemark.operators.keys import latest_per_key
from tidemark.plans.marts import project_users_mart, replace_mart_keys
from tidemark.plans.users import CHECKED_USER_FETCHES_SQL
from tidemark.schemas import USERS_COUNT, USERS_MART
from tidemark.store import Table

USERS_INGEST = "users_ingest"


def hourly_intervals(spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
    """Every hour start in [start, end) as ``logical_ts``, generated on the executors."""
    n = int((end - start).total_seconds() // 3600)
    return spark.range(n).select(F.timestamp_add("HOUR", F.col("id"), ntz(start)).alias("logical_ts"))


def latest_run_state(run_log: DataFrame) -> DataFrame:
    """Current state of every (job, logical hour): the try with the greatest try_number."""
    tries = run_log.dropDuplicates(["run_id"])
    latest = latest_per_key(
        tries.select("job", "logical_ts", "try_number", "state", "ended_at", "run_id"),
        ["job", "logical_ts"],
        ["try_number", "run_id"],
    )
    n_tries = tries.groupBy("job", "logical_ts").agg(F.count_distinct("try_number").alias("tries"))
    return latest.join(n_tries, on=["job", "logical_ts"]).select("job", "logical_ts", "state", "ended_at", "tries")


def interval_states(spark: SparkSession, run_log: DataFrame, start: datetime, end: datetime, job: str = USERS_INGEST) -> DataFrame:
    """Expected hours of ``job`` in [start, end) with their latest state (NULL = never ran)."""
    states = latest_run_state(run_log.where(F.col("job") == job)).select("logical_ts", "state")
    return hourly_intervals(spark, start, end).join(states, on="logical_ts", how="left")


def missing_intervals(spark: SparkSession, run_log: DataFrame, start: datetime, end: datetime, job: str = USERS_INGEST) -> DataFrame:
    """Expected hours not successfully loaded, with why: 'never_run' or the stored state."""
    return (
        interval_states(spark, run_log, start, end, job)
        .where(F.col("state").isNull() | (F.col("state") != "success"))
        .select("logical_ts", F.coalesce("state", F.lit("never_run")).alias("reason"))
    )


def completed_hours(run_log: DataFrame, job: str = USERS_INGEST) -> DataFrame:
    """Logical hours whose latest try of ``job`` succeeded."""
    return (
        latest_run_state(run_log.where(F.col("job") == job))
        .where(F.col("state") == "success")
        .select("logical_ts")
    )


def ready_rows(staging: DataFrame, completed: DataFrame) -> DataFrame:
    """Staging rows whose registration hour has a completed upstream ingest, as a sensor would wait."""
    return (
        staging.withColumn("_h", hour_start("login_registration_ts"))
        .join(completed.select(F.col("logical_ts").alias("_h")), on="_h", how="left_semi")
        .select("login_uuid", "login_registration_ts", "login_username", "login_password", "age", "email")
    )


def interval_completeness_daily(spark: SparkSession, run_log: DataFrame, start: datetime, end: datetime, job: str = USERS_INGEST) -> DataFrame:
    """Per day: expected ingest hours and how many succeeded, failed, are running or never ran."""
    states = interval_states(spark, run_log, start, end, job)
    return states.groupBy(calendar_date("logical_ts").alias("run_date")).agg(
        F.count(F.lit(1)).alias("n_expected"),
        F.count_if(F.col("state") == "success").alias("n_success"),
        F.count_if(F.col("state") == "failed").alias("n_failed"),
        F.count_if(F.col("state") == "running").alias("n_running"),
        F.count_if(F.col("state").isNull()).alias("n_never"),
    )


def job_outages(spark: SparkSession, run_log: DataFrame, start: datetime, end: datetime, jobs: list[str]) -> DataFrame:
    """The periods in which hours of a job are missing: never run, or without success in the latest try.

    Missing hours that follow each other are one outage, which ends where its last hour
    ends; one good hour between them makes two. Hours outside [start, end) don't count.
    """
    states = latest_run_state(run_log.where(F.col("job").isin(jobs))).select("job", "logical_ts", "state")
    expected = hourly_intervals(spark, start, end).select(F.explode(F.array(*map(F.lit, jobs))).alias("job"), "logical_ts")
    missing = expected.join(states, ["job", "logical_ts"], "left").where("state IS NULL OR state <> 'success'")
    # A session goes on while the next missing hour starts where the one before ends.
    outages = missing.groupBy("job", F.session_window("logical_ts", "1 hour").alias("outage")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.count_if(F.col("state").isNull()).alias("n_never_run")
    )
    return outages.select("job", F.col("outage.start").alias("outage_start"), F.col("outage.end").alias("outage_end"), "n_hours", "n_never_run")


def reconcile_ingest_hours(spark: SparkSession, run_log: DataFrame, valid: DataFrame, start: datetime, end: datetime, job: str = USERS_INGEST) -> DataFrame:
    """Expected hours where the log and the landed data disagree.

    ``no_data``: logged as successful, but no valid fetch landed; ``not_recorded``: valid
    fetches landed, but no success is logged. ``valid`` has ``n_valid`` per ``logical_ts``.
    """
    hours = interval_states(spark, run_log, start, end, job).join(valid.select("logical_ts", "n_valid"), "logical_ts", "left")
    hours = hours.select("logical_ts", F.coalesce("state", F.lit("never_run")).alias("state"), F.coalesce("n_valid", F.lit(0).cast("long")).alias("n_valid"))
    issue = F.when((F.col("state") == "success") & (F.col("n_valid") == 0), "no_data").when((F.col("state") != "success") & (F.col("n_valid") > 0), "not_recorded")
    return hours.select("logical_ts", issue.alias("issue"), "state", "n_valid").where("issue IS NOT NULL")


def marts_for_ready_hours(
    run_log: DataFrame, staging: DataFrame, counts: Table, stored: DataFrame | None = None, job: str = USERS_INGEST
) -> DataFrame:
    """Recount the whole day of every hour whose ingest succeeded, and upsert it (written once)."""
    if stored is None:
        counts.ensure(USERS_COUNT)
        stored = counts.read()
    days = completed_hours(run_log, job).select(calendar_date("logical_ts").alias("registration_date"))
    return counts.write(refresh_counts(stored.select("registration_date", "cnt"), staging, days_frame(days)))


def users_mart_for_ready_hours(
    run_log: DataFrame, staging: DataFrame, mart: Table, stored: DataFrame | None = None, job: str = USERS_INGEST
) -> DataFrame:
    """Reload the users of the whole day of every hour whose ingest succeeded (written once).

    Users of those days replace their mart rows, wherever those stood; other mart
    rows stay, also on reloaded days.
    """
    if stored is None:
        mart.ensure(USERS_MART)
        stored = mart.read()
    days = completed_hours(run_log, job).select(calendar_date("logical_ts").alias("registration_date"))
    return mart.write(replace_mart_keys(stored, project_users_mart(rows_on_days(staging, days_frame(days)))))


def label_hours(df: DataFrame, ts_col: str = "logical_ts") -> DataFrame:
    return df.select(ts_col).distinct().select(ts_col, *interval_labels(ts_col))


def calendar_of_hours(df: DataFrame, ts_col: str = "logical_ts") -> DataFrame:
    return df.select(ts_col).distinct().select(ts_col, *calendar_columns(ts_col))


def assign_hourly_intervals(fetches: DataFrame) -> DataFrame:
    """The half-open landing hour of each request and how many whole hours late it landed."""
    landed = hour_start("fetched_at")
    return (
        fetches.select("request_id", "logical_ts", "fetched_at")
        .dropDuplicates(["request_id"])
        .select(
            "request_id",
            "logical_ts",
            landed.alias("landed_start"),
            add_hours(landed, 1).alias("landed_end"),
            whole_hours_between(add_hours("logical_ts", 1), landed).alias("hours_late"),
        )
    )


def assign_daily_intervals(fetches: DataFrame, offset: timedelta, zone_offset: timedelta) -> DataFrame:
    """Daily schedule intervals starting at ``offset`` after midnight in a fixed-offset zone.

    Times stay UTC wall clock; ``local_date`` is the zone's calendar date of the
    interval start. 10:00 at UTC+3 is ``offset=10h, zone_offset=3h`` (07:00 UTC).
    """
    utc_phase = offset - zone_offset
    start = interval_start("logical_ts", timedelta(days=1), utc_phase)
    return (
        fetches.select("request_id", "logical_ts")
        .dropDuplicates(["request_id"])
        .withColumn("interval_start", start)
        .select(
            "request_id",
            "logical_ts",
            "interval_start",
            F.timestamp_add("HOUR", F.lit(24), F.col("interval_start")).alias("interval_end"),
            calendar_date(F.timestamp_add("SECOND", F.lit(int(zone_offset.total_seconds())), F.col("interval_start"))).alias(
                "local_date"
            ),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). ``{start}`` / ``{end}`` bound the expected hours.

_STATES = """
WITH tries AS (SELECT DISTINCT * FROM run_log WHERE job = 'users_ingest'),
latest AS (SELECT logical_ts, state FROM (
  SELECT *, row_number() OVER (PARTITION BY logical_ts ORDER BY try_number DESC, run_id DESC) AS rn FROM tries) WHERE rn = 1),
hours AS (SELECT unnest(range(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 HOUR)) AS logical_ts),
states AS (SELECT h.logical_ts, l.state FROM hours h LEFT JOIN latest l USING (logical_ts))"""

LATEST_RUN_STATE_SQL = """
WITH tries AS (SELECT DISTINCT * FROM run_log),
r AS (SELECT *, row_number() OVER (PARTITION BY job, logical_ts ORDER BY try_number DESC, run_id DESC) AS rn,
             count(DISTINCT try_number) OVER (PARTITION BY job, logical_ts) AS tries FROM tries)
SELECT job, logical_ts, state, ended_at, tries FROM r WHERE rn = 1
"""

MISSING_INTERVALS_SQL = f"""{_STATES}
SELECT logical_ts, coalesce(state, 'never_run') AS reason FROM states WHERE state IS NULL OR state <> 'success'
"""

# ``{jobs}`` is a list of quoted job names.
JOB_OUTAGES_SQL = """
WITH latest AS (SELECT job, logical_ts, state FROM (
  SELECT *, row_number() OVER (PARTITION BY job, logical_ts ORDER BY try_number DESC, run_id DESC) AS rn FROM run_log) WHERE rn = 1),
hours AS (SELECT job, unnest(range(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 HOUR)) AS logical_ts FROM unnest([{jobs}]) AS j(job)),
missing AS (
  SELECT job, logical_ts, state, logical_ts - to_hours(row_number() OVER (PARTITION BY job ORDER BY logical_ts)) AS island
  FROM hours LEFT JOIN latest USING (job, logical_ts) WHERE state IS NULL OR state <> 'success')
SELECT job, min(logical_ts) AS outage_start, max(logical_ts) + INTERVAL 1 HOUR AS outage_end, count(*) AS n_hours,
  count(*) FILTER (WHERE state IS NULL) AS n_never_run
FROM missing GROUP BY job, island
"""

RECONCILE_INGEST_HOURS_SQL = f"""{_STATES},
{CHECKED_USER_FETCHES_SQL.strip()},
valid AS (SELECT logical_ts, count(DISTINCT request_id) AS n_valid FROM checked_user_fetches WHERE reason IS NULL GROUP BY 1),
both_sides AS (SELECT logical_ts, coalesce(state, 'never_run') AS state, coalesce(n_valid, 0) AS n_valid FROM states LEFT JOIN valid USING (logical_ts))
SELECT logical_ts, CASE WHEN state = 'success' THEN 'no_data' ELSE 'not_recorded' END AS issue, state, n_valid
FROM both_sides WHERE (state = 'success') = (n_valid = 0)
"""

INTERVAL_COMPLETENESS_DAILY_SQL = f"""{_STATES}
SELECT CAST(logical_ts AS DATE) AS run_date, count(*) AS n_expected,
  count(*) FILTER (WHERE state = 'success') AS n_success, count(*) FILTER (WHERE state = 'failed') AS n_failed,
  count(*) FILTER (WHERE state = 'running') AS n_running, count(*) FILTER (WHERE state IS NULL) AS n_never
FROM states GROUP BY 1
"""

READY_ROWS_SQL = """
WITH tries AS (SELECT DISTINCT * FROM run_log WHERE job = 'users_ingest'),
latest AS (SELECT logical_ts, state FROM (
  SELECT *, row_number() OVER (PARTITION BY logical_ts ORDER BY try_number DESC, run_id DESC) AS rn FROM tries) WHERE rn = 1)
SELECT login_uuid, login_registration_ts, login_username, login_password, age, email FROM users_registration
WHERE date_trunc('hour', login_registration_ts) IN (SELECT logical_ts FROM latest WHERE state = 'success')
"""

MARTS_FOR_READY_HOURS_SQL = """
WITH tries AS (SELECT DISTINCT * FROM run_log WHERE job = 'users_ingest'),
latest AS (SELECT logical_ts, state FROM (
  SELECT *, row_number() OVER (PARTITION BY logical_ts ORDER BY try_number DESC, run_id DESC) AS rn FROM tries) WHERE rn = 1),
days AS (SELECT DISTINCT CAST(logical_ts AS DATE) AS d FROM latest WHERE state = 'success'),
fresh AS (SELECT CAST(login_registration_ts AS DATE) AS registration_date, CAST(count(*) AS INTEGER) AS cnt
          FROM users_registration WHERE CAST(login_registration_ts AS DATE) IN (SELECT d FROM days) GROUP BY 1)
SELECT * FROM users_count WHERE registration_date NOT IN (SELECT registration_date FROM fresh)
UNION ALL SELECT * FROM fresh
"""

USERS_MART_FOR_READY_HOURS_SQL = """
WITH tries AS (SELECT DISTINCT * FROM run_log WHERE job = 'users_ingest'),
latest AS (SELECT logical_ts, state FROM (
  SELECT *, row_number() OVER (PARTITION BY logical_ts ORDER BY try_number DESC, run_id DESC) AS rn FROM tries) WHERE rn = 1),
batch AS (SELECT login_uuid, CAST(login_registration_ts AS DATE) AS registration_date, login_username, login_password, age, email
          FROM users_registration
          WHERE CAST(login_registration_ts AS DATE) IN (SELECT CAST(logical_ts AS DATE) FROM latest WHERE state = 'success'))
SELECT * FROM users_mart m WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.login_uuid = m.login_uuid)
UNION ALL SELECT * FROM batch
"""

INTERVAL_LABELS_SQL = """
SELECT DISTINCT logical_ts, strftime(logical_ts, '%Y-%m-%d') AS ds,
  strftime(logical_ts, '%Y%m%d') || CAST(hour(logical_ts) AS VARCHAR) AS run_key,
  strftime(logical_ts, '%Y%m%d%H%M%S') AS stamp
FROM user_fetches
"""

CALENDAR_COLUMNS_SQL = """
SELECT DISTINCT logical_ts, CAST(year(logical_ts) AS INTEGER) AS year, CAST(month(logical_ts) AS INTEGER) AS month,
  CAST(day(logical_ts) AS INTEGER) AS day_of_month, CAST(hour(logical_ts) AS INTEGER) AS hour,
  CAST(logical_ts AS DATE) AS run_date, CAST(logical_ts AS DATE) + 1 AS next_date, CAST(logical_ts AS DATE) - 1 AS prev_date
FROM run_log
"""

ASSIGN_HOURLY_INTERVALS_SQL = """
SELECT DISTINCT ON (request_id) request_id, logical_ts, date_trunc('hour', fetched_at) AS landed_start,
  date_trunc('hour', fetched_at) + INTERVAL 1 HOUR AS landed_end,
  CAST(date_diff('hour', logical_ts + INTERVAL 1 HOUR, date_trunc('hour', fetched_at)) AS BIGINT) AS hours_late
FROM user_fetches
"""

ASSIGN_DAILY_INTERVALS_FROM_TEN_SQL = """
WITH f AS (SELECT DISTINCT ON (request_id) request_id, logical_ts FROM user_fetches),
s AS (SELECT *, CASE WHEN hour(logical_ts) >= 7 THEN date_trunc('day', logical_ts) + INTERVAL 7 HOUR
                     ELSE date_trunc('day', logical_ts) - INTERVAL 17 HOUR END AS interval_start FROM f)
SELECT request_id, logical_ts, interval_start, interval_start + INTERVAL 24 HOUR AS interval_end,
  CAST(interval_start + INTERVAL 3 HOUR AS DATE) AS local_date FROM s
"""
