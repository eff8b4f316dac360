"""Ordered, resumable loads: replay by hour or day, back-fill of missing hours, and the scheduled chain.

The scheduler loads one logical hour at a time, in order, and then refreshes the
marts of that hour's day. Because a later fetch of a user always replaces an
earlier one, applying the latest fetch per user of many hours at once leaves the
same staging table as applying those hours one by one. The loads below use that,
and differ in what they write in between: :func:`catch_up` writes staging after
every chunk (an hour or a day), :func:`backfill_hours` and :func:`run_chain` write
each table once.

All record an hour last, when everything that hangs on it is written. So a stop
anywhere repeats unfinished hours and nothing else, and ends in the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import calendar_date, ntz
from tidemark.operators.counts import days_frame, refresh_counts, rows_on_days
from tidemark.operators.merge import replace_by_keys, upsert
from tidemark.plans.marts import project_users_mart, refresh_counts_for_days, refresh_mart_for_days, touched_days
from tidemark.plans.staging import add_newer, merge_always, stage_latest_versioned, versioned_staging
from tidemark.plans.users import FLAT_USERS_SQL, LATEST_USERS_SQL, accepted_fetches, checked_rows, flatten_users, flatten_valid
from tidemark.schemas import COMPLETED_INTERVALS, STAGING_COLUMNS, USERS_COUNT, USERS_MART
from tidemark.store import AppendTable, KeyedTable, Table, Workspace


def stage_flat_by_day(workspace: Workspace, fetches: DataFrame, run_key: str) -> Table:
    """Valid flattened fetches of the whole run, staged once and partitioned by logical date."""
    flat = flatten_valid(checked_rows(accepted_fetches(workspace, fetches))).withColumn("logical_date", calendar_date("login_registration_ts"))
    table = Table(workspace.spark, f"{workspace.root}/tmp/flat_users_{run_key}")
    table.write(flat, partition_by=["logical_date"])
    return table


def loaded_hours(flat: DataFrame) -> DataFrame:
    """The hours of ``flat`` with their number of fetches, as they are recorded when done."""
    return flat.groupBy(F.col("login_registration_ts").alias("logical_ts")).agg(F.count(F.lit(1)).alias("fetches"))


def hours_frame(spark: SparkSession, hours: list[tuple[datetime, int]]) -> DataFrame:
    """A few hours with their fetches as rows."""
    values = ", ".join(f"(timestamp_ntz'{ts}', {n}L)" for ts, n in hours)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(logical_ts, fetches)")


def chunk_progress(workspace: Workspace, run_key: str) -> AppendTable:
    """The hours that the run has finished, with the fetches each held."""
    return AppendTable(workspace.spark, f"{workspace.root}/progress/{run_key}", COMPLETED_INTERVALS)


def finished_hours(workspace: Workspace, run_key: str) -> list[datetime]:
    return sorted({r["logical_ts"] for r in chunk_progress(workspace, run_key).read().collect()})


def completed_intervals(workspace: Workspace) -> AppendTable:
    """The hours whose load and marts are done, whichever job did them."""
    return AppendTable(workspace.spark, f"{workspace.root}/state/completed_intervals", COMPLETED_INTERVALS)


def load_in_chunks(
    flat: DataFrame,
    staging: KeyedTable,
    progress: AppendTable,
    every: timedelta,
    after_chunk: Callable[[datetime, DataFrame], None] | None = None,
) -> DataFrame:
    """Merge ``flat`` into ``staging`` chunk by chunk (hours or days), leaving out the hours ``progress`` has.

    An hour counts as done with the number of fetches it had: if more of them land
    later, it is merged again. Per user the greatest (logical_ts, request_id) stays,
    so the order in which hours are loaded makes no difference. Hours are recorded
    after staging and ``after_chunk(start, staging)``. Only the hours of the feed's
    span reach the driver.
    """
    if every not in (timedelta(hours=1), timedelta(days=1)):
        raise ValueError("chunks are hours or days")
    done = {(r["logical_ts"], r["fetches"]) for r in progress.read().collect()}
    waiting = sorted(pair for r in loaded_hours(flat).collect() if (pair := (r["logical_ts"], r["fetches"])) not in done)
    for start, hours in groupby(waiting, key=lambda pair: pair[0] if every == timedelta(hours=1) else pair[0].replace(hour=0)):
        hours = list(hours)
        of_hours = ", ".join(f"timestamp_ntz'{ts}'" for ts, _ in hours)
        add_newer(staging, flat.where(f"logical_date = date'{start:%Y-%m-%d}' AND login_registration_ts IN ({of_hours})"))
        if after_chunk is not None:
            after_chunk(start, staging.read())
        progress.append(hours_frame(staging.spark, hours))
    return staging.read()


def catch_up(fetches: DataFrame, workspace: Workspace, run_key: str, every: timedelta, stored: DataFrame | None = None) -> DataFrame:
    """Resumable load of ``fetches`` into the workspace's staging in ordered chunks.

    Staging starts from ``stored`` on the first run; the progress record lives in
    the workspace, so calling again with the same workspace and run key continues
    where a stopped run ended, and also loads fetches that landed since.
    """
    staging = versioned_staging(workspace, stored)
    flat = stage_flat_by_day(workspace, fetches, run_key).read()
    return load_in_chunks(flat, staging, chunk_progress(workspace, run_key), every).select(*STAGING_COLUMNS)


def workspace_marts(workspace: Workspace, stored_counts: DataFrame | None, stored_mart: DataFrame | None) -> tuple[Table, Table]:
    """Both marts of the workspace; missing ones start from what is given, or empty."""
    counts = workspace.table("dm/users_count", USERS_COUNT)
    if stored_counts is not None and not counts.exists():
        counts.write(stored_counts.select("registration_date", "cnt"))
    mart = workspace.table("dm/users", USERS_MART)
    if stored_mart is not None and not mart.exists():
        mart.write(stored_mart.select(*USERS_MART.fieldNames()))
    return counts.ensure(), mart.ensure()


def backfill_hours(
    fetches: DataFrame,
    missing: DataFrame,
    workspace: Workspace,
    run_key: str,
    stored_staging: DataFrame | None = None,
    stored_counts: DataFrame | None = None,
    stored_mart: DataFrame | None = None,
    with_marts: bool = True,
) -> dict[str, DataFrame]:
    """Recover from an outage: load the fetches of the ``missing`` hours, then refresh the marts of every day this touches.

    The latest fetch per user among these hours wins, even over a newer stored row.
    All hours are merged in one write. The touched days are saved before that, as
    staging no longer shows afterwards which days users left; a retry adds to them.
    Hours are recorded last, and recorded ones are left out of the next call; a
    missing hour without a valid fetch stays missing.
    """
    staging = versioned_staging(workspace, stored_staging)
    record = completed_intervals(workspace)
    # Written down, so that Spark knows how few hours there are: it then filters the fetches in place, before parsing.
    waiting = workspace.stage("hours", run_key, missing.select("logical_ts").join(record.read().select("logical_ts"), "logical_ts", "left_anti"))
    rows = accepted_fetches(workspace, fetches).join(waiting.read(), "logical_ts", "left_semi").select(fetches.columns)
    flat = workspace.stage("users_flat", run_key, flatten_users(rows))
    waiting.drop()
    latest = stage_latest_versioned(workspace, flat.read(), run_key)
    touched_table = workspace.table(f"tmp/touched_days_{run_key}")
    out = {}
    try:
        if with_marts:
            counts, mart = workspace_marts(workspace, stored_counts, stored_mart)
            touched = days_frame(touched_days(flat.read(), staging.read()))
            if touched_table.exists():
                touched = touched.union(touched_table.read()).distinct()
            days = touched_table.write(touched)
        after = merge_always(staging, latest.read()).select(*STAGING_COLUMNS)
        if with_marts:
            out["mart"] = mart.write(refresh_mart_for_days(mart.read(), after, days))
            out["counts"] = counts.write(refresh_counts_for_days(counts.read(), after, days))
        record.append(loaded_hours(flat.read()))
        touched_table.drop()
    finally:
        latest.drop()
        flat.drop()
    return out | {"staging": after}


def run_hourly_chain(
    fetches: DataFrame,
    workspace: Workspace,
    run_key: str,
    stored_staging: DataFrame,
    stored_counts: DataFrame,
    stored_mart: DataFrame,
) -> dict[str, Table]:
    """The scheduled chain, hour by hour: load the hour, then refresh both marts for its day.

    After each hour: staging is written, the per-user mart is replaced for
    date(H) and date(H) is recounted into the count mart when staging holds a
    row on it (stale counts of days users left are kept, as scheduled runs do).
    Each finished hour is recorded, so a restart resumes after it.
    """
    staging = versioned_staging(workspace, stored_staging)
    counts, mart = workspace_marts(workspace, stored_counts, stored_mart)

    def refresh_day(start: datetime, staging_after: DataFrame) -> None:
        day = workspace.spark.createDataFrame([(start.date(),)], "registration_date date")
        on_day = staging_after.where(calendar_date("login_registration_ts") == F.lit(start.date()))
        mart.write(replace_by_keys(mart.read(), project_users_mart(on_day), "login_uuid"))
        counts.write(refresh_counts(counts.read(), staging_after, day))

    flat = stage_flat_by_day(workspace, fetches, run_key).read()
    load_in_chunks(flat, staging, chunk_progress(workspace, run_key), timedelta(hours=1), after_chunk=refresh_day)
    return {"staging": staging, "counts": counts, "mart": mart}


def chain_day_counts(flat: DataFrame, stored_staging: DataFrame) -> DataFrame:
    """The count of each day of ``flat`` as the hour-by-hour chain leaves it, from staging as it was before.

    For a processed day D let H be its last hour with a valid fetch. After H,
    staging holds on D every user with a fetch dated D, plus every stored user
    dated D whose first fetch comes after H (or never).
    """
    dated = flat.select("login_uuid", "login_registration_ts", calendar_date("login_registration_ts").alias("d"))
    last_hour = dated.groupBy("d").agg(F.max("login_registration_ts").alias("h_last"))
    fetched = dated.select("login_uuid", "d").distinct().groupBy("d").agg(F.count(F.lit(1)).alias("n_fetched"))
    first = dated.groupBy("login_uuid").agg(F.min("login_registration_ts").alias("first_ts"))
    kept = (
        stored_staging.select("login_uuid", calendar_date("login_registration_ts").alias("d"))
        .join(first, "login_uuid", "left")
        .join(last_hour, "d")
        .where(F.col("first_ts").isNull() | (F.col("first_ts") > F.col("h_last")))
        .groupBy("d")
        .agg(F.count(F.lit(1)).alias("n_kept"))
    )
    return fetched.join(kept, "d", "left").select(
        F.col("d").alias("registration_date"),
        (F.col("n_fetched") + F.coalesce("n_kept", F.lit(0))).cast("int").alias("cnt"),
    )


def hourly_chain_counts(flat: DataFrame, stored_staging: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """The count mart the hour-by-hour chain leaves, computed in one pass; days never processed keep their count."""
    return upsert(stored_counts.select("registration_date", "cnt"), chain_day_counts(flat, stored_staging), "registration_date")


def run_chain(
    fetches: DataFrame,
    workspace: Workspace,
    run_key: str,
    stored_staging: DataFrame | None = None,
    stored_counts: DataFrame | None = None,
    stored_mart: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The three tables that :func:`run_hourly_chain` leaves, with one write of each instead of one per hour.

    The last hour of a day replaces the mart rows of all users who then stand on it.
    Who is fetched again later moves on to another processed day, so in the end the
    users whose final day was processed have that day's row, and all other rows
    stay. The counts keep what each day held after its own last hour, which final
    staging no longer shows; they are worked out and saved before staging is written.

    A run works on the fetches that were there when it started: it keeps them with
    the saved counts until its hours are recorded, and a restart goes on with both.
    Fetches that land later are for the next call.
    """
    staging = versioned_staging(workspace, stored_staging)
    counts, mart = workspace_marts(workspace, stored_counts, stored_mart)
    record = completed_intervals(workspace)
    flat_table, day_counts = (workspace.table(f"tmp/{name}_{run_key}") for name in ("chain_fetches", "chain_counts"))
    done = record.read().select("logical_ts")
    if flat_table.exists():
        hours = flat_table.read().select(F.col("login_registration_ts").alias("logical_ts"))
        if hours.join(done, "logical_ts", "left_anti").isEmpty():  # stopped after its hours were recorded
            day_counts.drop()
            flat_table.drop()
    if not flat_table.exists():
        flat_table.write(flatten_users(accepted_fetches(workspace, fetches).join(done, "logical_ts", "left_anti").select(fetches.columns)))
    flat = flat_table.read()
    if not day_counts.exists():
        day_counts.write(chain_day_counts(flat, staging.read()))
    latest = stage_latest_versioned(workspace, flat, run_key)
    try:
        after = merge_always(staging, latest.read()).select(*STAGING_COLUMNS)
    finally:
        latest.drop()
    fresh = day_counts.read()
    mart_after = mart.write(replace_by_keys(mart.read(), project_users_mart(rows_on_days(after, fresh)), "login_uuid"))
    counts_after = counts.write(upsert(counts.read(), fresh, "registration_date"))
    record.append(loaded_hours(flat))
    day_counts.drop()
    flat_table.drop()
    return {"staging": after, "counts": counts_after, "mart": mart_after}


def run_one_interval(
    fetches: DataFrame,
    hour: datetime | str | None,
    workspace: Workspace,
    stored_staging: DataFrame | None = None,
    stored_counts: DataFrame | None = None,
    stored_mart: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Load one caller-given logical hour, then refresh both marts for its day.

    ``hour`` must be on the hour; anything else raises before a table is written.
    The hour's fetches win over whatever is stored. Writes staging, replaces the
    mart rows of the batch's users for that day, recounts the day, and records the
    hour as completed with its number of valid fetches.
    """
    hour = parse_hour(hour)
    staging = versioned_staging(workspace, stored_staging)
    counts, mart = workspace_marts(workspace, stored_counts, stored_mart)
    run_key = hour.strftime("%Y%m%d") + str(hour.hour)
    flat = workspace.stage("users_flat", run_key, flatten_users(accepted_fetches(workspace, fetches).where(F.col("logical_ts") == ntz(hour))))
    latest = stage_latest_versioned(workspace, flat.read(), run_key)
    try:
        batch, n_fetches = latest.read(), flat.read().count()
        after = merge_always(staging, batch).select(*STAGING_COLUMNS)
        # Every row of the batch now stands on the hour's day.
        mart_after = mart.write(replace_by_keys(mart.read(), project_users_mart(batch), "login_uuid"))
        day = workspace.spark.createDataFrame([(hour.date(),)], "registration_date date")
        counts_after = counts.write(refresh_counts(counts.read(), after, day))
    finally:
        latest.drop()
        flat.drop()
    completed_intervals(workspace).append(hours_frame(workspace.spark, [(hour, n_fetches)]))
    return {"staging": after, "counts": counts_after, "mart": mart_after}


def parse_hour(value: datetime | str | None) -> datetime:
    """A logical hour from a datetime or 'YYYY-MM-DD HH:00[:00]' text; errors name the problem."""
    if value is None:
        raise ValueError("a logical hour is required")
    if isinstance(value, str):
        text = value.strip().replace("T", " ")
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"):
            try:
                value = datetime.strptime(text, fmt)
                break
            except ValueError:
                continue
        else:
            raise ValueError(f"logical hour {text!r} is not 'YYYY-MM-DD HH:MM[:SS]'")
    if not isinstance(value, datetime):
        raise ValueError(f"logical hour {value!r} is not a datetime")
    if value.minute or value.second or value.microsecond:
        raise ValueError(f"logical hour {value} is not on the hour")
    return value


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the chained loads.

_STAGING_LIST = ", ".join(STAGING_COLUMNS)

# ``{hour}`` is the logical hour 'YYYY-MM-DD HH:MM:SS'.
RUN_ONE_INTERVAL_SQL = f"""{FLAT_USERS_SQL},
batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY login_uuid ORDER BY request_id DESC) AS rn
    FROM flat_users WHERE login_registration_ts = TIMESTAMP '{{hour}}') WHERE rn = 1),
after AS (
  SELECT {_STAGING_LIST} FROM users_registration WHERE login_uuid NOT IN (SELECT login_uuid FROM batch)
  UNION ALL SELECT {_STAGING_LIST} FROM batch),
fresh AS (
  SELECT CAST(login_registration_ts AS DATE) AS registration_date, CAST(count(*) AS INTEGER) AS cnt FROM after
  WHERE CAST(login_registration_ts AS DATE) = CAST(TIMESTAMP '{{hour}}' AS DATE) GROUP BY 1)
SELECT * FROM users_count WHERE registration_date NOT IN (SELECT registration_date FROM fresh)
UNION ALL SELECT * FROM fresh
"""

HOURLY_USERS_CHAIN_SQL = f"""{FLAT_USERS_SQL},
dated AS (SELECT login_uuid, login_registration_ts AS ts, CAST(login_registration_ts AS DATE) AS d FROM flat_users),
last_hour AS (SELECT d, max(ts) AS h_last FROM dated GROUP BY d),
first_fetch AS (SELECT login_uuid, min(ts) AS first_ts FROM dated GROUP BY login_uuid),
fetched AS (SELECT d, count(DISTINCT login_uuid) AS n FROM dated GROUP BY d),
kept AS (
  SELECT CAST(s.login_registration_ts AS DATE) AS d, count(*) AS n
  FROM users_registration s LEFT JOIN first_fetch f USING (login_uuid)
  JOIN last_hour l ON l.d = CAST(s.login_registration_ts AS DATE)
  WHERE f.first_ts IS NULL OR f.first_ts > l.h_last GROUP BY 1),
fresh AS (SELECT f.d AS registration_date, CAST(f.n + coalesce(k.n, 0) AS INTEGER) AS cnt
          FROM fetched f LEFT JOIN kept k USING (d))
SELECT * FROM users_count WHERE registration_date NOT IN (SELECT registration_date FROM fresh)
UNION ALL SELECT * FROM fresh
"""

# ``{start}`` / ``{end}`` bound the expected hours of the user ingest.
_BACKFILL = f"""{FLAT_USERS_SQL},
tries AS (SELECT DISTINCT * FROM run_log WHERE job = 'users_ingest'),
latest_try AS (SELECT logical_ts, state FROM (
  SELECT *, row_number() OVER (PARTITION BY logical_ts ORDER BY try_number DESC, run_id DESC) AS rn FROM tries) WHERE rn = 1),
hours AS (SELECT unnest(range(TIMESTAMP '{{start}}', TIMESTAMP '{{end}}', INTERVAL 1 HOUR)) AS logical_ts),
missing AS (SELECT h.logical_ts FROM hours h LEFT JOIN latest_try l USING (logical_ts)
            WHERE l.state IS NULL OR l.state <> 'success'),
src_all AS (SELECT * FROM flat_users WHERE login_registration_ts IN (SELECT logical_ts FROM missing)),
src AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY login_uuid ORDER BY login_registration_ts DESC, request_id DESC) AS rn
    FROM src_all) WHERE rn = 1),
after AS (
  SELECT {_STAGING_LIST} FROM users_registration WHERE login_uuid NOT IN (SELECT login_uuid FROM src)
  UNION ALL SELECT {_STAGING_LIST} FROM src)"""

BACKFILL_MISSING_USER_HOURS_SQL = f"""{_BACKFILL}
SELECT * FROM after
"""

BACKFILL_HOURS_AND_MARTS_SQL = f"""{_BACKFILL},
touched AS (
  SELECT CAST(login_registration_ts AS DATE) AS d FROM src_all
  UNION SELECT CAST(login_registration_ts AS DATE) FROM users_registration WHERE login_uuid IN (SELECT login_uuid FROM src))
SELECT * FROM users_count WHERE registration_date NOT IN (SELECT d FROM touched)
UNION ALL
SELECT CAST(login_registration_ts AS DATE) AS registration_date, CAST(count(*) AS INTEGER) AS cnt FROM after
WHERE CAST(login_registration_ts AS DATE) IN (SELECT d FROM touched) GROUP BY 1
"""

# The per-user mart after the chain: users whose final day was processed have that day's row.
HOURLY_CHAIN_MART_SQL = f"""{LATEST_USERS_SQL},
after AS (
  SELECT {_STAGING_LIST} FROM users_registration WHERE login_uuid NOT IN (SELECT login_uuid FROM latest_users)
  UNION ALL SELECT {_STAGING_LIST} FROM latest_users),
fresh AS (
  SELECT login_uuid, CAST(login_registration_ts AS DATE) AS registration_date, login_username, login_password, age, email FROM after
  WHERE CAST(login_registration_ts AS DATE) IN (SELECT CAST(login_registration_ts AS DATE) FROM flat_users))
SELECT * FROM users_mart WHERE login_uuid NOT IN (SELECT login_uuid FROM fresh)
UNION ALL SELECT * FROM fresh
"""
