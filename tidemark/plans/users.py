"""User ingest: check landed user-API responses, flatten them and merge them into staging.

The flow of one load is::

    landed fetches ─► parse + check once (staged, lineage cut) ─► rejects ─► quarantine
                                        └─► valid rows ─► one per request ─► latest per user
                                                                    ─► key check ─► upsert ─► staging

Only the first element of ``results`` is a user; its registration time is the
fetch's logical hour. Per user, the fetch with the greatest (logical_ts,
request_id) wins, which is the state hourly one-row upserts would leave, and the
fetch always wins over the stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import ntz
from tidemark.functions.payloads import (
    is_object,
    leaf_text,
    results_array,
    user_columns,
    user_reject_reason,
    with_parsed_body,
    with_user_leaves,
)
from tidemark.operators.keys import assert_unique_keys, latest_per_key
from tidemark.operators.merge import change_summary, upsert
from tidemark.schemas import QUARANTINE, STAGING_COLUMNS, USERS_REGISTRATION, WITHDRAWN_HOURS
from tidemark.store import AppendTable, Table, Workspace

LATEST_ORDER = ["login_registration_ts", "request_id"]


def check_user_fetches(fetches: DataFrame) -> DataFrame:
    """Every landed row with its parsed body (``_json``) and reject ``reason`` (NULL when valid)."""
    parsed = with_user_leaves(with_parsed_body(fetches))
    return parsed.withColumn("reason", user_reject_reason())


def validate_user_payloads(fetches: DataFrame) -> DataFrame:
    """One row per landed row, copies included: valid flag and first failing check."""
    checked = check_user_fetches(fetches)
    return checked.select("request_id", "logical_ts", F.col("reason").isNull().alias("valid"), "reason")


def parse_user_payloads(fetches: DataFrame) -> DataFrame:
    """Whether each body parses as a JSON object, its number of results and first UUID as sent."""
    is_obj, results = is_object(), results_array()
    return with_parsed_body(fetches).select(
        "request_id",
        "logical_ts",
        "status",
        is_obj.alias("parsed"),
        F.when(is_obj & results.isNotNull(), F.size(results)).cast("int").alias("n_results"),
        F.when(is_obj, leaf_text("results[0].login.uuid")).alias("first_uuid"),
    )


def checked_rows(fetches: DataFrame) -> DataFrame:
    """One row per distinct request: reject reason, the raw text of rejects, the flat user of valid ones.

    This is the single pass over the raw bodies; everything downstream reads its
    compact output. Copies of a request are identical, so they are removed after
    parsing, when rows are small.
    """
    checked = check_user_fetches(fetches)
    valid = F.col("reason").isNull()
    cols = [
        "request_id",
        "logical_ts",
        "reason",
        F.when(~valid, F.col("body")).alias("body"),
        F.when(~valid, F.col("error")).alias("error"),
    ]
    for column, expr in zip(STAGING_COLUMNS, user_columns()):
        cols.append(F.when(valid, expr).alias(column))
    return checked.select(*cols).dropDuplicates(["request_id"])


def flatten_valid(checked: DataFrame) -> DataFrame:
    """Valid rows of :func:`checked_rows` as ``request_id`` + the 19 staging columns."""
    return checked.where(F.col("reason").isNull()).select("request_id", *STAGING_COLUMNS)


def rejects(checked: DataFrame) -> DataFrame:
    """Rejected rows of :func:`checked_rows` in the quarantine layout."""
    return checked.where(F.col("reason").isNotNull()).select(*QUARANTINE.fieldNames())


def flatten_users(fetches: DataFrame) -> DataFrame:
    """The first user of every valid fetch as 19 typed staging columns, one row per request."""
    return flatten_valid(checked_rows(fetches))


def latest_user_per_key(flat: DataFrame) -> DataFrame:
    """One row per user: the valid fetch with the greatest (logical_ts, request_id).

    ``flat`` is :func:`flatten_users` output (one row per request). Adds
    ``n_fetches``, the user's number of valid requests.
    """
    latest = latest_per_key(flat, "login_uuid", LATEST_ORDER, count_as="n_fetches")
    return latest.select("login_uuid", "request_id", "n_fetches", *STAGING_COLUMNS[1:])


def unwrap_all_results(fetches: DataFrame) -> DataFrame:
    """Every element of the results array of parsed 200 responses, with its position.

    Copies of a request are removed last, when its elements are small rows.
    """
    parsed = with_parsed_body(fetches.where(F.col("status") == 200))
    # Outer, and filtered afterwards: a filter on the array itself would parse every body again.
    elements = F.posexplode_outer(F.when(is_object(), results_array())).alias("position", "element")
    exploded = parsed.select("request_id", "logical_ts", elements).where("position is not null")
    uuid_type = F.schema_of_variant(F.try_variant_get("element", "$.login.uuid", "variant"))
    return exploded.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        "logical_ts",
        F.when(uuid_type == "STRING", F.lower(F.try_variant_get("element", "$.login.uuid", "string"))).alias("login_uuid"),
        F.try_variant_get("element", "$.login.username", "string").alias("username"),
    ).dropDuplicates(["request_id", "position"])


def check_batch_keys(flat: DataFrame) -> DataFrame:
    """Hourly batches in which one user has more than one valid request."""
    return (
        flat.groupBy(F.col("login_registration_ts").alias("logical_ts"), "login_uuid")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def upsert_change_summary(fetches: DataFrame, target: DataFrame) -> DataFrame:
    """How many stored users a full load updates, inserts and leaves untouched."""
    source = latest_user_per_key(flatten_users(fetches))
    return change_summary(target, source, "login_uuid")


def withdrawn_hours(workspace: Workspace) -> AppendTable:
    """The periods whose fetches were withdrawn from the workspace's tables, each from ``start`` up to ``end``."""
    return AppendTable(workspace.spark, f"{workspace.root}/state/withdrawn_hours", WITHDRAWN_HOURS)


def accepted_fetches(workspace: Workspace, fetches: DataFrame) -> DataFrame:
    """``fetches`` but for those of withdrawn hours; the few periods become filters on the scan."""
    for period in withdrawn_hours(workspace).read().distinct().collect():
        fetches = fetches.where((F.col("logical_ts") < ntz(period["start"])) | (F.col("logical_ts") >= ntz(period["end"])))
    return fetches


def stage_checked(workspace: Workspace, fetches: DataFrame, run_key: str) -> Table:
    """Parse and check the batch once into a run-scoped table (cuts the lineage to the bodies)."""
    return workspace.stage("user_fetches_checked", run_key, checked_rows(accepted_fetches(workspace, fetches)))


def stage_latest(workspace: Workspace, flat: DataFrame, run_key: str) -> Table:
    """The load's batch, one row per user, computed once for the key check and the merge.

    A batch with NULL or repeated keys is refused.
    """
    table = workspace.stage("users_latest", run_key, latest_user_per_key(flat).select(*STAGING_COLUMNS))
    try:
        assert_unique_keys(table.read(), "login_uuid", "user batch")
    except Exception:
        table.drop()
        raise
    return table


def load_users(
    fetches: DataFrame,
    staging: Table,
    workspace: Workspace,
    run_key: str,
    target: DataFrame | None = None,
    quarantine: AppendTable | None = None,
) -> DataFrame:
    """Whole user ingest into ``staging``; returns the staging table after the load.

    ``target`` is the stored state to merge into; by default the staging table's
    own current state (created empty when missing). Rejected fetches go to
    ``quarantine`` with their reason; a batch with NULL or repeated keys is
    refused before anything is written to staging. The merged table is written
    once.
    """
    if target is None:
        staging.ensure(USERS_REGISTRATION)
        target = staging.read()
    scratch = [stage_checked(workspace, fetches, run_key)]
    try:
        checked = scratch[0].read()
        if quarantine is not None:
            quarantine.append_new(rejects(checked), "request_id")
        scratch.append(stage_latest(workspace, flatten_valid(checked), run_key))
        return staging.write(upsert(target.select(*STAGING_COLUMNS), scratch[1].read(), "login_uuid"))
    finally:
        for table in scratch:
            table.drop()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the pure user queries, over views named like the
# tables. It restates the checks independently of the Spark code above.

_REQUIRED_PATHS = [
    "login.uuid", "login.username", "login.password", "name.title", "name.first", "name.last",
    "location.street.number", "location.street.name", "location.city", "location.state",
    "location.country", "location.postcode", "location.coordinates.latitude",
    "location.coordinates.longitude", "email", "registered.age", "phone", "cell",
]


def _leaf(path: str) -> str:
    return f"json_extract_string(u, '$.{path}')"


_MISSING = " OR ".join(f"{_leaf(p)} IS NULL" for p in _REQUIRED_PATHS)
_INT_OK = "(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"
_DEC_OK = (
    "(regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    " AND TRY_CAST({x} AS DECIMAL(18,3)) IS NOT NULL)"
)

CHECKED_USER_FETCHES_SQL = f"""
checked_user_fetches AS (
  SELECT *,
    CASE
      WHEN status IS NULL OR body IS NULL OR error IS NOT NULL THEN 'transport'
      WHEN status <> 200 THEN 'status'
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'json'
      WHEN json_type(j, '$.results') IS DISTINCT FROM 'ARRAY' OR json_array_length(j, '$.results') = 0 THEN 'no_results'
      WHEN {_MISSING} THEN 'missing_field'
      WHEN NOT regexp_full_match({_leaf('login.uuid')},
           '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}') THEN 'bad_uuid'
      WHEN NOT {_INT_OK.format(x=_leaf('location.street.number'))}
        OR NOT {_INT_OK.format(x=_leaf('registered.age'))}
        OR NOT {_DEC_OK.format(x=_leaf('location.coordinates.latitude'))}
        OR NOT {_DEC_OK.format(x=_leaf('location.coordinates.longitude'))} THEN 'bad_number'
    END AS reason
  FROM (
    SELECT *, json_extract(j, '$.results[0]') AS u
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM user_fetches)
  )
)"""

FLAT_USERS_SQL = f"""
WITH {CHECKED_USER_FETCHES_SQL.strip()},
flat_users AS (
  SELECT DISTINCT ON (request_id)
    request_id,
    lower({_leaf('login.uuid')}) AS login_uuid,
    logical_ts AS login_registration_ts,
    {_leaf('login.username')} AS login_username,
    {_leaf('login.password')} AS login_password,
    {_leaf('name.title')} AS name_title,
    {_leaf('name.first')} AS name_first,
    {_leaf('name.last')} AS name_last,
    CAST({_leaf('location.street.number')} AS INTEGER) AS location_street_number,
    {_leaf('location.street.name')} AS location_street_name,
    {_leaf('location.city')} AS location_city,
    {_leaf('location.state')} AS location_state,
    {_leaf('location.country')} AS location_country,
    {_leaf('location.postcode')} AS location_postcode,
    CAST({_leaf('location.coordinates.latitude')} AS DECIMAL(18,3)) AS location_coordinates_latitude,
    CAST({_leaf('location.coordinates.longitude')} AS DECIMAL(18,3)) AS location_coordinates_longitude,
    {_leaf('email')} AS email,
    CAST({_leaf('registered.age')} AS INTEGER) AS age,
    {_leaf('phone')} AS phone,
    {_leaf('cell')} AS cell
  FROM checked_user_fetches
  WHERE reason IS NULL
)"""

_STAGING_LIST = ", ".join(STAGING_COLUMNS)

LATEST_USERS_SQL = f"""{FLAT_USERS_SQL},
latest_users AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY login_uuid) AS n_fetches,
      row_number() OVER (PARTITION BY login_uuid ORDER BY login_registration_ts DESC, request_id DESC) AS rn
    FROM flat_users
  ) WHERE rn = 1
)"""

VALIDATE_USER_PAYLOADS_SQL = f"""
WITH {CHECKED_USER_FETCHES_SQL.strip()}
SELECT request_id, logical_ts, reason IS NULL AS valid, reason FROM checked_user_fetches
"""

FLATTEN_USERS_SQL = f"""{FLAT_USERS_SQL}
SELECT request_id, {_STAGING_LIST} FROM flat_users
"""

LATEST_USER_PER_KEY_SQL = f"""{LATEST_USERS_SQL}
SELECT login_uuid, request_id, n_fetches, {", ".join(STAGING_COLUMNS[1:])} FROM latest_users
"""

LOAD_USERS_STAGING_SQL = f"""{LATEST_USERS_SQL}
SELECT {_STAGING_LIST} FROM users_registration
WHERE login_uuid NOT IN (SELECT login_uuid FROM latest_users)
UNION ALL
SELECT {_STAGING_LIST} FROM latest_users
"""

PARSE_USER_PAYLOADS_SQL = """
SELECT request_id, logical_ts, status,
  coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT', false) AS parsed,
  CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.results') = 'ARRAY'
       THEN CAST(json_array_length(j, '$.results') AS INTEGER) END AS n_results,
  CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.results[0].login.uuid') END AS first_uuid
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM user_fetches)
"""

UNWRAP_ALL_RESULTS_SQL = """
WITH ok AS (
  SELECT DISTINCT ON (request_id) request_id, logical_ts, body::JSON AS j
  FROM user_fetches WHERE status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
), arr AS (
  SELECT request_id, logical_ts, j FROM ok WHERE json_type(j, '$.results') = 'ARRAY'
)
SELECT request_id, CAST(pos - 1 AS INTEGER) AS position, logical_ts,
  lower(json_extract_string(e, '$.login.uuid')) AS login_uuid,
  json_extract_string(e, '$.login.username') AS username
FROM arr, unnest(CAST(json_extract(j, '$.results') AS JSON[])) WITH ORDINALITY AS t(e, pos)
"""

CHECK_BATCH_KEYS_SQL = f"""{FLAT_USERS_SQL}
SELECT login_registration_ts AS logical_ts, login_uuid, count(*) AS n_rows
FROM flat_users GROUP BY ALL HAVING count(*) > 1
"""

UPSERT_CHANGE_SUMMARY_SQL = f"""{LATEST_USERS_SQL},
s AS (
  SELECT
    (SELECT count(*) FROM latest_users WHERE login_uuid IN (SELECT login_uuid FROM users_registration)) AS n_updated,
    (SELECT count(*) FROM latest_users WHERE login_uuid NOT IN (SELECT login_uuid FROM users_registration)) AS n_inserted,
    (SELECT count(*) FROM users_registration WHERE login_uuid NOT IN (SELECT login_uuid FROM latest_users)) AS n_untouched
)
SELECT n_updated, n_inserted, n_untouched, n_updated + n_inserted + n_untouched AS n_after FROM s
"""
