"""Joke ingest: check landed joke-API responses and merge the latest text per id.

Two strategies give the same table: a direct upsert by id, or staging the batch
in a run-scoped table, deleting its ids from the joke table and inserting it.
Both write the joke table once. Every written row carries the run's single load
time, which is a parameter so reruns and tests are reproducible.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import ntz
from tidemark.functions.messages import joke_line
from tidemark.functions.payloads import joke_columns, joke_reject_reason, with_parsed_body
from tidemark.operators.keys import assert_unique_keys, latest_per_key
from tidemark.operators.merge import delete_by_keys, upsert
from tidemark.schemas import JOKES_COLUMNS, JOKES_EVERY_DAY, QUARANTINE
from tidemark.store import AppendTable, Table, Workspace


def check_joke_fetches(fetches: DataFrame) -> DataFrame:
    return with_parsed_body(fetches).withColumn("reason", joke_reject_reason())


def validate_joke_payloads(fetches: DataFrame) -> DataFrame:
    """One row per landed row, copies included: valid flag and first failing check."""
    return check_joke_fetches(fetches).select(
        "request_id", "logical_ts", F.col("reason").isNull().alias("valid"), "reason"
    )


def checked_joke_rows(fetches: DataFrame) -> DataFrame:
    """One row per distinct request: reason, raw text of rejects, typed joke of valid ones."""
    checked = check_joke_fetches(fetches)
    valid = F.col("reason").isNull()
    cols = [
        "request_id",
        "logical_ts",
        "reason",
        F.when(~valid, F.col("body")).alias("body"),
        F.when(~valid, F.col("error")).alias("error"),
    ]
    cols += [F.when(valid, c).alias(n) for c, n in zip(joke_columns(), ["id", "type", "setup", "punchline"])]
    return checked.select(*cols).dropDuplicates(["request_id"])


def project_jokes(fetches: DataFrame, load_ts: datetime) -> DataFrame:
    """Every valid joke fetch as a joke-table row stamped with the run's load time."""
    return project_checked(checked_joke_rows(fetches), load_ts)


def project_checked(checked: DataFrame, load_ts: datetime) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(
        "request_id", "id", "logical_ts", ntz(load_ts).alias("load_ts"), "type", "setup", "punchline"
    )


def latest_joke_per_id(projected: DataFrame) -> DataFrame:
    """Per id, the fetch with the greatest (logical_ts, request_id), plus its number of fetches."""
    latest = latest_per_key(
        projected.select("id", "request_id", "logical_ts", "type", "setup", "punchline"),
        "id",
        ["logical_ts", "request_id"],
        count_as="n_fetches",
    )
    return latest.select("id", "request_id", "logical_ts", "type", "setup", "punchline", "n_fetches")


def joke_rejects(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(*QUARANTINE.fieldNames())


def load_jokes(
    fetches: DataFrame,
    jokes: Table,
    workspace: Workspace,
    run_key: str,
    load_ts: datetime,
    strategy: str = "upsert",
    target: DataFrame | None = None,
    quarantine: AppendTable | None = None,
) -> DataFrame:
    """Whole joke ingest; ``strategy`` is ``"upsert"`` or ``"staged"`` (same result).

    ``upsert`` merges the latest fetch per id straight into the table;
    ``staged`` puts the batch in a table named by the run, deletes its ids from
    the joke table, inserts the batch and drops the stage. Either way the joke
    table is written once and a batch with repeated ids is refused.
    """
    if strategy not in ("upsert", "staged"):
        raise ValueError(f"unknown strategy {strategy!r}")
    if target is None:
        jokes.ensure(JOKES_EVERY_DAY)
        target = jokes.read()
    checked_stage = workspace.stage("joke_fetches_checked", run_key, checked_joke_rows(fetches))
    batch_stage = None
    try:
        checked = checked_stage.read()
        if quarantine is not None:
            quarantine.append_new(joke_rejects(checked), "request_id")
        latest = latest_joke_per_id(project_checked(checked, load_ts))
        batch = latest.select("id", ntz(load_ts).alias("load_ts"), "type", "setup", "punchline")
        target = target.select(*JOKES_COLUMNS)
        if strategy == "upsert":
            assert_unique_keys(batch, "id", "joke batch")
            return jokes.write(upsert(target, batch, "id"))
        batch_stage = workspace.stage("jokes_every_day_tmp", run_key, batch)
        staged = batch_stage.read()
        assert_unique_keys(staged, "id", "joke batch")
        return jokes.write(delete_by_keys(target, staged, "id").unionByName(staged))
    finally:
        checked_stage.drop()
        if batch_stage is not None:
            batch_stage.drop()


def render_jokes(jokes: DataFrame) -> DataFrame:
    """Each stored joke as its printed one-line message."""
    return jokes.select("id", joke_line().alias("line"))


def joke_version_history(projected: DataFrame) -> DataFrame:
    """One row per distinct text version of each joke, first/last seen and whether it is current."""
    version = ["id", "type", "setup", "punchline"]
    versions = projected.groupBy(*version).agg(
        F.min("logical_ts").alias("first_seen"),
        F.max("logical_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("n_fetches"),
    )
    current = latest_per_key(projected.select(*version, "logical_ts", "request_id"), "id", ["logical_ts", "request_id"])
    current = current.select(*version, F.lit(True).alias("_cur"))
    joined = versions.join(
        current,
        on=[versions[c].eqNullSafe(current[c]) for c in version],
        how="left",
    ).select(*[versions[c] for c in version], "first_seen", "last_seen", "n_fetches", "_cur")
    return joined.select(*version, "first_seen", "last_seen", "n_fetches", F.coalesce("_cur", F.lit(False)).alias("is_current"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). ``{load_ts}`` is the run's load time 'YYYY-MM-DD HH:MM:SS'.

CHECKED_JOKE_FETCHES_SQL = """
checked_joke_fetches AS (
  SELECT *,
    CASE
      WHEN status IS NULL OR body IS NULL OR error IS NOT NULL THEN 'transport'
      WHEN status <> 200 THEN 'status'
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'json'
      WHEN json_extract_string(j, '$.id') IS NULL OR json_extract_string(j, '$.type') IS NULL
        OR json_extract_string(j, '$.setup') IS NULL OR json_extract_string(j, '$.punchline') IS NULL THEN 'missing_field'
      WHEN NOT (regexp_full_match(json_extract_string(j, '$.id'), '[+-]?[0-9]+')
                AND TRY_CAST(json_extract_string(j, '$.id') AS INTEGER) IS NOT NULL) THEN 'bad_number'
    END AS reason
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM joke_fetches)
)"""

PROJECTED_JOKES_SQL = f"""
WITH {CHECKED_JOKE_FETCHES_SQL.strip()},
projected AS (
  SELECT DISTINCT ON (request_id) request_id, CAST(json_extract_string(j, '$.id') AS INTEGER) AS id, logical_ts,
    TIMESTAMP '{{load_ts}}' AS load_ts, json_extract_string(j, '$.type') AS type,
    json_extract_string(j, '$.setup') AS setup, json_extract_string(j, '$.punchline') AS punchline
  FROM checked_joke_fetches WHERE reason IS NULL),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY id) AS n_fetches,
      row_number() OVER (PARTITION BY id ORDER BY logical_ts DESC, request_id DESC) AS rn FROM projected)
  WHERE rn = 1)"""

VALIDATE_JOKE_PAYLOADS_SQL = f"""
WITH {CHECKED_JOKE_FETCHES_SQL.strip()}
SELECT request_id, logical_ts, reason IS NULL AS valid, reason FROM checked_joke_fetches
"""

PROJECT_JOKES_SQL = f"""{PROJECTED_JOKES_SQL}
SELECT * FROM projected
"""

LATEST_JOKE_PER_ID_SQL = f"""{PROJECTED_JOKES_SQL}
SELECT id, request_id, logical_ts, type, setup, punchline, n_fetches FROM latest
"""

LOAD_JOKES_SQL = f"""{PROJECTED_JOKES_SQL}
SELECT id, load_ts, type, setup, punchline FROM jokes_every_day WHERE id NOT IN (SELECT id FROM latest)
UNION ALL SELECT id, TIMESTAMP '{{load_ts}}', type, setup, punchline FROM latest
"""

RENDER_JOKES_SQL = """
SELECT id, 'Here is the joke: ' || setup || '...' || punchline AS line FROM jokes_every_day
"""

JOKE_VERSION_HISTORY_SQL = f"""{PROJECTED_JOKES_SQL},
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY logical_ts DESC, request_id DESC) AS rn
                 FROM projected) WHERE rn = 1)
SELECT p.id, p.type, p.setup, p.punchline, min(p.logical_ts) AS first_seen, max(p.logical_ts) AS last_seen,
  count(*) AS n_fetches,
  bool_or(c.id IS NOT NULL) AS is_current
FROM projected p LEFT JOIN cur c ON p.request_id = c.request_id
GROUP BY p.id, p.type, p.setup, p.punchline
"""
