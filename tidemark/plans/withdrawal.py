"""Undo a bad stretch of the user API: its hours leave staging and both marts as if they had never been fetched."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import calendar_date, ntz
from tidemark.operators.merge import delete_by_keys, deleted_rows
from tidemark.plans.chains import workspace_marts
from tidemark.plans.marts import project_users_mart, refresh_counts_for_days
from tidemark.plans.staging import APPLIED, VERSIONED_USERS, versioned_staging
from tidemark.plans.users import LOAD_USERS_STAGING_SQL, accepted_fetches, flatten_users, latest_user_per_key, withdrawn_hours
from tidemark.schemas import STAGING_COLUMNS
from tidemark.store import Workspace


def withdraw_hours(
    fetches: DataFrame,
    start: datetime,
    end: datetime,
    workspace: Workspace,
    run_key: str,
    before_loads: DataFrame,
    stored_counts: DataFrame | None = None,
    stored_mart: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Take the fetches with logical_ts in [start, end) back out of the workspace's tables.

    A user whose row came from such a fetch gets the row of its latest other fetch; without
    one, its row in ``before_loads`` (staging as it was before any fetch was loaded); without
    that, none. ``fetches`` are all landed ones. The period is recorded first, and all
    loads of the workspace leave it out from then on.

    The users concerned are saved before staging is written, as it no longer shows them
    afterwards. A run that stopped goes on with them under the same ``run_key``; withdrawing
    the same hours again changes nothing.
    """
    staging = versioned_staging(workspace, before_loads)
    counts, mart = workspace_marts(workspace, stored_counts, stored_mart)
    withdrawn_hours(workspace).append(workspace.spark.range(1).select(ntz(start).alias("start"), ntz(end).alias("end")))

    saved = workspace.table(f"tmp/withdrawn_users_{run_key}")
    if not saved.exists():
        loaded = staging.read().where(F.col(APPLIED).isNotNull())
        bad = loaded.where((F.col("login_registration_ts") >= ntz(start)) & (F.col("login_registration_ts") < ntz(end)))
        saved.write(bad.select("login_uuid", calendar_date("login_registration_ts").alias("registration_date")))
    concerned = saved.read()

    # Reduced to one row per user before the join, so that a user with very many fetches is no hot key.
    latest = latest_user_per_key(flatten_users(accepted_fetches(workspace, fetches))).select(*VERSIONED_USERS.fieldNames())
    other = workspace.stage("users_other_fetch", run_key, deleted_rows(latest, concerned, "login_uuid"))
    try:
        stored = before_loads.select(*STAGING_COLUMNS, F.lit(None).cast("long").alias(APPLIED))
        earlier = delete_by_keys(deleted_rows(stored, concerned, "login_uuid"), other.read(), "login_uuid")
        kept = delete_by_keys(staging.read(), concerned, "login_uuid").select(*VERSIONED_USERS.fieldNames())
        after = staging.write(kept.unionByName(other.read()).unionByName(earlier)).select(*STAGING_COLUMNS)
    finally:
        other.drop()

    fresh = project_users_mart(deleted_rows(after, concerned, "login_uuid"))
    mart_after = mart.write(delete_by_keys(mart.read(), concerned, "login_uuid").unionByName(fresh))
    days = concerned.select("registration_date").union(fresh.select("registration_date")).distinct()
    counts_after = counts.write(refresh_counts_for_days(counts.read(), after, days))
    saved.drop()
    return {"staging": after, "mart": mart_after, "counts": counts_after}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the whole load over the other fetches. ``{start}`` and
# ``{end}`` are 'YYYY-MM-DD HH:MM:SS' bounds of the withdrawn hours.

WITHDRAW_HOURS_SQL = LOAD_USERS_STAGING_SQL.replace(
    "FROM user_fetches",
    "FROM (SELECT * FROM user_fetches WHERE logical_ts < TIMESTAMP '{start}' OR logical_ts >= TIMESTAMP '{end}')",
)
