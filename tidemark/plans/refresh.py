"""User loads followed by the mart refreshes they make necessary.

After a load, only the days it touched can change: the days its fetches land
users on, and the days those users sat on before. Those days are saved before
staging is rewritten (afterwards the old days are gone) and both marts are then
recomputed for exactly those days from the new staging.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import ntz
from tidemark.operators.counts import daily_counts, days_frame
from tidemark.operators.merge import upsert
from tidemark.plans.marts import refresh_counts_for_days, refresh_mart_for_days, touched_days
from tidemark.plans.users import (
    LATEST_USERS_SQL,
    FLAT_USERS_SQL,
    flatten_users,
    flatten_valid,
    latest_user_per_key,
    rejects,
    stage_checked,
    stage_latest,
)
from tidemark.schemas import STAGING_COLUMNS, USERS_COUNT, USERS_MART, USERS_REGISTRATION
from tidemark.store import AppendTable, Table, Workspace


def upsert_latest(target: DataFrame, flat: DataFrame) -> DataFrame:
    """``target`` after upserting the latest valid fetch per user from ``flat``."""
    batch = latest_user_per_key(flat).select(*STAGING_COLUMNS)
    return upsert(target.select(*STAGING_COLUMNS), batch, "login_uuid")


def upsert_window(fetches: DataFrame, target: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Upsert the latest fetch per user among fetches with logical_ts in [start, end); only those are parsed."""
    window = fetches.where((F.col("logical_ts") >= ntz(start)) & (F.col("logical_ts") < ntz(end)))
    return upsert_latest(target, flatten_users(window))


def load_and_refresh(
    fetches: DataFrame,
    workspace: Workspace,
    run_key: str,
    staging: Table,
    counts: Table | None = None,
    mart: Table | None = None,
    staging_before: DataFrame | None = None,
    counts_before: DataFrame | None = None,
    mart_before: DataFrame | None = None,
    quarantine: AppendTable | None = None,
) -> dict[str, DataFrame]:
    """Load user fetches into staging, then refresh the marts for just the touched days.

    Returns the tables after the run: ``staging``, ``touched``, and ``counts`` /
    ``mart`` when those tables are given. Touched days are written to a
    run-scoped table before staging is replaced; a retry under the same run key
    adds to them, as it can no longer see which days users left.
    """
    if staging_before is None:
        staging.ensure(USERS_REGISTRATION)
        staging_before = staging.read()
    scratch = [stage_checked(workspace, fetches, run_key)]
    touched_table = workspace.table(f"tmp/touched_days_{run_key}")
    try:
        checked = scratch[0].read()
        if quarantine is not None:
            quarantine.append_new(rejects(checked), "request_id")
        flat = flatten_valid(checked)
        touched = touched_days(flat, staging_before)
        if touched_table.exists():
            both = touched.unionByName(touched_table.read())
            touched = both.groupBy("registration_date").agg(F.bool_or("new_day").alias("new_day"), F.bool_or("old_day").alias("old_day"))
        touched = touched_table.write(touched)
        scratch.append(stage_latest(workspace, flat, run_key))
        after = staging.write(upsert(staging_before.select(*STAGING_COLUMNS), scratch[1].read(), "login_uuid"))
        out = {"staging": after, "touched": touched}
        days = days_frame(touched)
        if counts is not None:
            if counts_before is None:
                counts.ensure(USERS_COUNT)
                counts_before = counts.read()
            out["counts"] = counts.write(refresh_counts_for_days(counts_before, after, days))
        if mart is not None:
            if mart_before is None:
                mart.ensure(USERS_MART)
                mart_before = mart.read()
            out["mart"] = mart.write(refresh_mart_for_days(mart_before, after, days))
        return out
    finally:
        for table in scratch:
            table.drop()


def signups_per_day(fetches: DataFrame, workspace: Workspace, run_key: str) -> DataFrame:
    """Ingest all fetches into an empty staging table, then write and return the daily counts."""
    staging = workspace.table("stg/users_registration", USERS_REGISTRATION)
    stage = stage_checked(workspace, fetches, run_key)
    try:
        staging.ensure(USERS_REGISTRATION)
        after = staging.write(upsert_latest(staging.read(), flatten_valid(stage.read())))
    finally:
        stage.drop()
    counts = workspace.table("dm/users_count", USERS_COUNT)
    return counts.write(daily_counts(after))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_STAGING_LIST = ", ".join(STAGING_COLUMNS)
_MART = "login_uuid, CAST(login_registration_ts AS DATE) AS registration_date, login_username, login_password, age, email"

_AFTER_AND_TOUCHED = f"""{LATEST_USERS_SQL},
after AS (
  SELECT {_STAGING_LIST} FROM users_registration WHERE login_uuid NOT IN (SELECT login_uuid FROM latest_users)
  UNION ALL SELECT {_STAGING_LIST} FROM latest_users),
new_days AS (SELECT DISTINCT CAST(login_registration_ts AS DATE) AS d FROM flat_users),
old_days AS (SELECT DISTINCT CAST(login_registration_ts AS DATE) AS d FROM users_registration
             WHERE login_uuid IN (SELECT login_uuid FROM flat_users)),
touched AS (
  SELECT coalesce(n.d, o.d) AS registration_date, n.d IS NOT NULL AS new_day, o.d IS NOT NULL AS old_day
  FROM new_days n FULL OUTER JOIN old_days o ON n.d = o.d)"""

TOUCHED_DAYS_SQL = f"""{_AFTER_AND_TOUCHED}
SELECT * FROM touched
"""

REFRESH_TOUCHED_DAYS_SQL = f"""{_AFTER_AND_TOUCHED},
fresh AS (
  SELECT CAST(login_registration_ts AS DATE) AS registration_date, CAST(count(*) AS INTEGER) AS cnt FROM after
  WHERE CAST(login_registration_ts AS DATE) IN (SELECT registration_date FROM touched) GROUP BY 1)
SELECT * FROM users_count WHERE registration_date NOT IN (SELECT registration_date FROM touched)
UNION ALL SELECT * FROM fresh
"""

REFRESH_TOUCHED_USERS_MART_SQL = f"""{_AFTER_AND_TOUCHED},
s_t AS (SELECT {_MART} FROM after WHERE CAST(login_registration_ts AS DATE) IN (SELECT registration_date FROM touched))
SELECT * FROM users_mart
WHERE registration_date NOT IN (SELECT registration_date FROM touched) AND login_uuid NOT IN (SELECT login_uuid FROM s_t)
UNION ALL SELECT * FROM s_t
"""

MOVED_KEYS_SQL = f"""{LATEST_USERS_SQL}
SELECT s.login_uuid, CAST(s.login_registration_ts AS DATE) AS old_date, CAST(l.login_registration_ts AS DATE) AS new_date
FROM users_registration s JOIN latest_users l ON s.login_uuid = l.login_uuid
WHERE CAST(s.login_registration_ts AS DATE) <> CAST(l.login_registration_ts AS DATE)
"""

SIGNUPS_PER_DAY_SQL = f"""{LATEST_USERS_SQL}
SELECT CAST(login_registration_ts AS DATE) AS registration_date, CAST(count(*) AS INTEGER) AS cnt
FROM latest_users GROUP BY 1
"""

# ``{start}`` and ``{end}`` are 'YYYY-MM-DD HH:MM:SS' bounds of a half-open window.
UPSERT_WINDOW_SQL = f"""{FLAT_USERS_SQL},
w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY login_uuid ORDER BY login_registration_ts DESC, request_id DESC) AS rn
    FROM flat_users
    WHERE login_registration_ts >= TIMESTAMP '{{start}}' AND login_registration_ts < TIMESTAMP '{{end}}')
  WHERE rn = 1)
SELECT {_STAGING_LIST} FROM users_registration WHERE login_uuid NOT IN (SELECT login_uuid FROM w)
UNION ALL SELECT {_STAGING_LIST} FROM w
"""
