"""The per-user mart and the daily count mart, refreshed from staging.

A refresh recomputes whole days from what staging holds now; counts are replaced,
never incremented. The scheduled refresh of a day that has no staging rows
writes nothing, so an old count for it survives; the touched-days refresh and the
full rebuild remove such days instead.

A user re-loaded on another day moves: the per-user mart drops the key wherever
it sat, and the touched-days refresh recounts both the day the user left and the
day it joined.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import calendar_date, hour_start, on_days
from tidemark.functions.messages import reload_date
from tidemark.operators.counts import daily_counts, days_frame, refresh_counts, rows_on_days
from tidemark.operators.keys import assert_unique_keys
from tidemark.operators.merge import delete_by_keys, replace_by_keys, upsert
from tidemark.schemas import STAGING_COLUMNS, USERS_COUNT, USERS_MART, USERS_MART_COLUMNS
from tidemark.store import Table, Workspace

log = logging.getLogger(__name__)

NULL_MARKER_COLUMNS = ["login_username", "login_password", "location_postcode", "phone", "cell"]


def filter_staging_days(staging: DataFrame, days: list[date]) -> DataFrame:
    """Staging rows registered on ``days``; the predicate is a time range pushed to the scan."""
    return staging.where(on_days("login_registration_ts", days))


def project_users_mart(staging: DataFrame) -> DataFrame:
    """The six per-user mart columns; the date is the calendar date of the registration time."""
    return staging.select(
        "login_uuid",
        calendar_date("login_registration_ts").alias("registration_date"),
        "login_username",
        "login_password",
        "age",
        "email",
    )


def delete_mart_keys(mart: DataFrame, key_rows: DataFrame) -> DataFrame:
    """Mart rows whose login_uuid is not among ``key_rows``' keys; NULL keys match nothing."""
    return delete_by_keys(mart, key_rows, "login_uuid")


def replace_mart_keys(mart: DataFrame, batch: DataFrame) -> DataFrame:
    """Delete every batch key from the mart, wherever its date was, then insert the batch."""
    return replace_by_keys(mart.select(*USERS_MART_COLUMNS), batch.select(*USERS_MART_COLUMNS), "login_uuid")


def daily_user_counts(staging: DataFrame) -> DataFrame:
    return daily_counts(staging)


def hourly_signup_counts(staging: DataFrame) -> DataFrame:
    """Staging users per half-open registration hour."""
    return staging.groupBy(hour_start("login_registration_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def _days_df(spark, days: list[date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in sorted(set(days))], "registration_date date")


def build_users_mart(
    staging: DataFrame,
    mart: Table,
    days: list[date],
    workspace: Workspace,
    run_key: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Refresh the per-user mart for ``days``: replace by login_uuid with the days' staging users.

    Creates the mart when missing, stages the batch in a run-scoped table,
    writes the mart once and drops the stage.
    """
    if stored is None:
        mart.ensure(USERS_MART)
        stored = mart.read()
    stage = workspace.stage("users", run_key, project_users_mart(filter_staging_days(staging, days)))
    try:
        batch = stage.read()
        assert_unique_keys(batch, "login_uuid", "mart batch")
        return mart.write(replace_mart_keys(stored, batch))
    finally:
        stage.drop()


def build_users_count(
    staging: DataFrame,
    counts: Table,
    days: list[date],
    workspace: Workspace,
    run_key: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Recount ``days`` from staging and upsert by date; an empty day writes nothing."""
    if stored is None:
        counts.ensure(USERS_COUNT)
        stored = counts.read()
    stage = workspace.stage("user_count", run_key, daily_counts(filter_staging_days(staging, days)))
    try:
        return counts.write(upsert(stored.select("registration_date", "cnt"), stage.read(), "registration_date"))
    finally:
        stage.drop()


def valid_reload_dates(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split manual reload requests into (well-formed, malformed) with the parsed date."""
    parsed = requests.withColumn("reload_day", reload_date("reload_date"))
    return parsed.where(F.col("reload_day").isNotNull()), parsed.where(F.col("reload_day").isNull())


def reload_users_count(
    requests: DataFrame,
    staging: DataFrame,
    counts: Table,
    stored: DataFrame | None = None,
    rejected: Table | None = None,
) -> DataFrame:
    """Apply manual recount requests: recount each well-formed date and upsert it.

    Requests with malformed dates are written to ``rejected`` when given, and
    their number is logged. A well-formed date without staging rows changes
    nothing. The count table is written once.
    """
    if stored is None:
        counts.ensure(USERS_COUNT)
        stored = counts.read()
    good, bad = valid_reload_dates(requests)
    if rejected is not None:
        bad = rejected.write(bad.select("request_id", "requested_at", "reload_date", "requested_by"))
    if n_bad := bad.count():
        log.warning("%d reload requests with malformed dates%s", n_bad, f", kept in {rejected.path}" if rejected is not None else "")
    days = good.select(F.col("reload_day").alias("registration_date"))
    return counts.write(refresh_counts(stored.select("registration_date", "cnt"), staging, days_frame(days)))


def users_count_full_rebuild(staging: DataFrame, counts: Table) -> DataFrame:
    """Rebuild the whole count mart from staging in one overwrite; empty days disappear."""
    return counts.write(daily_counts(staging))


def users_mart_full_rebuild(staging: DataFrame, mart: Table) -> DataFrame:
    """Rebuild the whole per-user mart from staging in one overwrite; orphans disappear."""
    return mart.write(project_users_mart(staging))


def touched_days(flat: DataFrame, staging_before: DataFrame) -> DataFrame:
    """Registration days a load touches: days its valid fetches land users on (``new_day``)
    and days those users sat on in staging before the load (``old_day``).

    ``flat`` holds the load's valid flattened fetches (any number per user).
    """
    landed = flat.select("login_uuid", calendar_date("login_registration_ts").alias("new")).distinct()
    stored = staging_before.select("login_uuid", calendar_date("login_registration_ts").alias("old"))
    days = landed.join(stored, on="login_uuid", how="left").select(
        F.inline(
            F.array(
                F.struct(F.col("new").alias("registration_date"), F.lit(True).alias("new_day"), F.lit(False).alias("old_day")),
                F.struct(F.col("old").alias("registration_date"), F.lit(False).alias("new_day"), F.lit(True).alias("old_day")),
            )
        )
    )
    return (
        days.where(F.col("registration_date").isNotNull())
        .groupBy("registration_date")
        .agg(F.bool_or("new_day").alias("new_day"), F.bool_or("old_day").alias("old_day"))
    )


def refresh_counts_for_days(stored: DataFrame, staging_after: DataFrame, days: DataFrame) -> DataFrame:
    """Full recount of ``days`` from ``staging_after``; touched days left empty lose their row."""
    return refresh_counts(stored.select("registration_date", "cnt"), staging_after, days, drop_empty_days=True)


def refresh_mart_for_days(stored: DataFrame, staging_after: DataFrame, days: DataFrame) -> DataFrame:
    """Per-user mart after refreshing ``days``: no moved or stale row stays on those days.

    Keeps stored rows that are neither on a refreshed day nor a key of the
    refreshed staging rows, and adds one row per staging row on those days.
    """
    fresh = project_users_mart(rows_on_days(staging_after, days))
    kept = delete_by_keys(stored.select(*USERS_MART_COLUMNS), days, "registration_date")
    return replace_by_keys(kept, fresh, "login_uuid")


def moved_keys(latest: DataFrame, staging: DataFrame) -> DataFrame:
    """Stored users whose day changes when their latest valid fetch is loaded."""
    return (
        staging.select("login_uuid", calendar_date("login_registration_ts").alias("old_date"))
        .join(
            latest.select("login_uuid", calendar_date("login_registration_ts").alias("new_date")),
            on="login_uuid",
        )
        .where(F.col("old_date") != F.col("new_date"))
    )


def stale_count_audit(counts: DataFrame, staging: DataFrame) -> DataFrame:
    """Days where the stored count disagrees with a recount of staging (missing rows included)."""
    actual = daily_counts(staging).select("registration_date", F.col("cnt").cast("bigint").alias("actual_cnt"))
    stored = counts.select("registration_date", F.col("cnt").alias("stored_cnt"))
    both = stored.join(actual, on="registration_date", how="full_outer")
    return both.select(
        "registration_date", "stored_cnt", F.coalesce("actual_cnt", F.lit(0).cast("bigint")).alias("actual_cnt")
    ).where(F.col("stored_cnt").isNull() | (F.col("stored_cnt") != F.col("actual_cnt")))


def mart_drift_audit(mart: DataFrame, staging: DataFrame) -> DataFrame:
    """Per-user mart rows that disagree with a projection of staging, with the kind of drift."""
    expected = project_users_mart(staging).select(
        "login_uuid", *[F.col(c).alias(f"e_{c}") for c in USERS_MART_COLUMNS[1:]], F.lit(True).alias("_e")
    )
    stored = mart.select(
        "login_uuid", *[F.col(c).alias(f"s_{c}") for c in USERS_MART_COLUMNS[1:]], F.lit(True).alias("_s")
    )
    both = stored.join(expected, on="login_uuid", how="full_outer")
    differs = None
    for c in ["login_username", "login_password", "age", "email"]:
        cond = ~F.col(f"s_{c}").eqNullSafe(F.col(f"e_{c}"))
        differs = cond if differs is None else (differs | cond)
    issue = (
        F.when(F.col("_s").isNull(), F.lit("missing"))
        .when(F.col("_e").isNull(), F.lit("orphan"))
        .when(F.col("s_registration_date") != F.col("e_registration_date"), F.lit("moved"))
        .when(differs, F.lit("stale"))
    )
    return both.select(
        "login_uuid",
        issue.alias("issue"),
        F.col("s_registration_date").alias("stored_date"),
        F.col("e_registration_date").alias("expected_date"),
    ).where(F.col("issue").isNotNull())


def staging_null_markers(staging: DataFrame) -> DataFrame:
    """(login_uuid, column) pairs where an old loader stored the text 'None' for a missing value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in NULL_MARKER_COLUMNS])
    return (
        staging.select("login_uuid", F.explode(pairs).alias("p"))
        .where(F.col("p.value") == F.lit("None"))
        .select("login_uuid", F.col("p.column_name").alias("column_name"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). ``{first_day}`` and ``{last_day}`` are ISO dates.

_MART_PROJECTION = (
    "login_uuid, CAST(login_registration_ts AS DATE) AS registration_date, login_username, login_password, age, email"
)
_ON_DAYS = "CAST(login_registration_ts AS DATE) BETWEEN DATE '{first_day}' AND DATE '{last_day}'"

FILTER_STAGING_DAYS_SQL = f"SELECT * FROM users_registration WHERE {_ON_DAYS}"

PROJECT_USERS_MART_SQL = f"SELECT {_MART_PROJECTION} FROM users_registration"

DELETE_MART_KEYS_SQL = f"""
SELECT * FROM users_mart WHERE login_uuid NOT IN (
  SELECT login_uuid FROM users_registration WHERE {_ON_DAYS} AND login_uuid IS NOT NULL)
"""

BUILD_USERS_MART_SQL = f"""
WITH batch AS (SELECT {_MART_PROJECTION} FROM users_registration WHERE {_ON_DAYS})
SELECT * FROM users_mart WHERE login_uuid NOT IN (SELECT login_uuid FROM batch)
UNION ALL SELECT * FROM batch
"""

REPLACE_MART_KEYS_SQL = BUILD_USERS_MART_SQL

DAILY_USER_COUNTS_SQL = """
SELECT CAST(login_registration_ts AS DATE) AS registration_date, CAST(count(*) AS INTEGER) AS cnt
FROM users_registration GROUP BY 1
"""

HOURLY_SIGNUP_COUNTS_SQL = """
SELECT date_trunc('hour', login_registration_ts) AS hour_start, count(*) AS cnt FROM users_registration GROUP BY 1
"""

BUILD_USERS_COUNT_SQL = f"""
WITH fresh AS (
  SELECT CAST(login_registration_ts AS DATE) AS registration_date, CAST(count(*) AS INTEGER) AS cnt
  FROM users_registration WHERE {_ON_DAYS} GROUP BY 1)
SELECT * FROM users_count WHERE registration_date NOT IN (SELECT registration_date FROM fresh)
UNION ALL SELECT * FROM fresh
"""

RELOAD_USERS_COUNT_SQL = """
WITH t AS (SELECT trim(reload_date) AS s FROM reload_requests),
days AS (
  SELECT DISTINCT TRY_CAST(TRY_STRPTIME(s, '%Y-%m-%d') AS DATE) AS d FROM t
  WHERE regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND TRY_CAST(TRY_STRPTIME(s, '%Y-%m-%d') AS DATE) IS NOT NULL
    AND day(TRY_CAST(TRY_STRPTIME(s, '%Y-%m-%d') AS DATE)) = CAST(split_part(s, '-', 3) AS INTEGER)
),
fresh AS (
  SELECT CAST(login_registration_ts AS DATE) AS registration_date, CAST(count(*) AS INTEGER) AS cnt
  FROM users_registration WHERE CAST(login_registration_ts AS DATE) IN (SELECT d FROM days) GROUP BY 1)
SELECT * FROM users_count WHERE registration_date NOT IN (SELECT registration_date FROM fresh)
UNION ALL SELECT * FROM fresh
"""

USERS_COUNT_FULL_REBUILD_SQL = DAILY_USER_COUNTS_SQL

USERS_MART_FULL_REBUILD_SQL = PROJECT_USERS_MART_SQL

STALE_COUNT_AUDIT_SQL = """
WITH a AS (SELECT CAST(login_registration_ts AS DATE) AS registration_date, count(*) AS actual_cnt
           FROM users_registration GROUP BY 1)
SELECT coalesce(c.registration_date, a.registration_date) AS registration_date, c.cnt AS stored_cnt,
       coalesce(a.actual_cnt, 0) AS actual_cnt
FROM users_count c FULL OUTER JOIN a ON c.registration_date = a.registration_date
WHERE c.cnt IS NULL OR c.cnt <> coalesce(a.actual_cnt, 0)
"""

MART_DRIFT_AUDIT_SQL = f"""
WITH e AS (SELECT {_MART_PROJECTION} FROM users_registration),
j AS (
  SELECT coalesce(s.login_uuid, e.login_uuid) AS login_uuid,
    CASE WHEN s.login_uuid IS NULL THEN 'missing'
         WHEN e.login_uuid IS NULL THEN 'orphan'
         WHEN s.registration_date <> e.registration_date THEN 'moved'
         WHEN s.login_username IS DISTINCT FROM e.login_username OR s.login_password IS DISTINCT FROM e.login_password
           OR s.age IS DISTINCT FROM e.age OR s.email IS DISTINCT FROM e.email THEN 'stale' END AS issue,
    s.registration_date AS stored_date, e.registration_date AS expected_date
  FROM users_mart s FULL OUTER JOIN e ON s.login_uuid = e.login_uuid)
SELECT * FROM j WHERE issue IS NOT NULL
"""

STAGING_NULL_MARKERS_SQL = " UNION ALL ".join(
    f"SELECT login_uuid, '{c}' AS column_name FROM users_registration WHERE {c} = 'None'" for c in NULL_MARKER_COLUMNS
)

_STAGING_LIST = ", ".join(STAGING_COLUMNS)
