"""What changes over time: users' profiles between fetches, and the fields the API sends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.payloads import USER_LEAVES, first_result, with_parsed_body
from tidemark.operators.keys import latest_per_key
from tidemark.plans.users import CHECKED_USER_FETCHES_SQL, FLAT_USERS_SQL
from tidemark.schemas import STAGING_COLUMNS
from tidemark.store import Workspace

PROFILE = STAGING_COLUMNS[2:]
# Objects within objects that one pass over a body follows. Deeper ones cost another pass over just the bodies that have them.
LEVELS = 4


def user_change_history(flat: DataFrame) -> DataFrame:
    """The successive states of each user's profile, and from when to when each was valid.

    Of several fetches of a user in one hour the greatest request_id counts. Hours in a
    row with an equal profile are one period; it ends where the next one starts, and the
    last has no end. A state that returns is a new period.

    First each task reduces its rows to one per user and hour. So even a user who makes
    up much of the feed has at most 24 rows a day to be put in order.
    """
    hourly = latest_per_key(flat.select("request_id", *STAGING_COLUMNS), ["login_uuid", "login_registration_ts"], ["request_id"])
    in_order = Window.partitionBy("login_uuid").orderBy("login_registration_ts")
    of_user = Window.partitionBy("login_uuid")
    profile = F.struct(*PROFILE)
    numbered = hourly.select(
        "*",
        F.row_number().over(in_order).alias("place"),
        F.count(F.lit(1)).over(of_user).alias("places"),
        F.lag(F.struct(profile.alias("profile"))).over(in_order).alias("before"),
    )
    starts = numbered.where(F.col("before").isNull() | ~F.col("before.profile").eqNullSafe(profile))
    next_place = F.coalesce(F.lead("place").over(in_order), F.col("places") + 1)
    return starts.select(
        "login_uuid",
        F.col("login_registration_ts").alias("valid_from"),
        F.lead("login_registration_ts").over(in_order).alias("valid_to"),
        *PROFILE,
        (next_place - F.col("place")).cast("long").alias("n_hours"),
    )


def _json_type(value: Column) -> Column:
    name = F.schema_of_variant(value)
    return (
        F.when(name.startswith("OBJECT"), "object")
        .when(name.startswith("ARRAY"), "array")
        .when(name == "STRING", "string")
        .when(name == "BOOLEAN", "boolean")
        .when(name == "VOID", "null")
        .otherwise("number")
    )


def _members(node: Column) -> Column:
    """The members of an object, each with its path and type."""
    entries = F.map_entries(F.try_variant_get(node["value"], "$", "map<string,variant>"))
    path = lambda name: F.concat(F.when(node["path"] == "", "").otherwise(F.concat(node["path"], F.lit("."))), name)
    return F.transform(entries, lambda e: F.struct(path(e["key"]).alias("path"), _json_type(e["value"]).alias("json_type"), e["value"].alias("value")))


def _one_level(rows: DataFrame) -> DataFrame:
    """Replace the objects in ``objects`` by those inside them, and add all their other members to ``fields``."""
    opened = rows.withColumn("members", F.flatten(F.transform("objects", _members)))
    plain = F.transform(F.filter("members", lambda m: m["json_type"] != "object"), lambda m: F.struct(m["path"].alias("path"), m["json_type"].alias("json_type")))
    inner = F.transform(F.filter("members", lambda m: m["json_type"] == "object"), lambda m: F.struct(m["path"].alias("path"), m["value"].alias("value")))
    return opened.select("request_id", "logical_ts", F.concat("fields", plain).alias("fields"), inner.alias("objects"))


def payload_schema_drift(fetches: DataFrame, workspace: Workspace, run_key: str) -> DataFrame:
    """Every field of the first result that the user API sent, with its JSON types, and when each was first and last seen.

    Objects are entered to any depth, arrays are not. ``loaded`` tells whether the load
    requires the field. Fetches whose body holds no result add nothing; re-delivered
    ones count once.

    Most responses have the same fields. So each request is reduced to a hash of its
    list of fields, and only the few different lists are taken apart.
    """
    start = F.struct(F.lit("").alias("path"), first_result().alias("value"))
    rows = with_parsed_body(fetches).select(
        "request_id", "logical_ts", F.expr("cast(array() AS array<struct<path: string, json_type: string>>)").alias("fields"), F.array(start).alias("objects")
    )
    scratch, done = [], []
    while True:
        for _ in range(LEVELS):
            rows = _one_level(rows)
        scratch.append(workspace.stage("payload_fields", run_key, rows))
        done.append(scratch[-1].read().where("size(objects) = 0").select("request_id", "logical_ts", "fields"))
        rows = scratch[-1].read().where("size(objects) > 0")
        if rows.isEmpty():
            break
    lists = done[0]
    for more in done[1:]:
        lists = lists.unionByName(more)
    # Names may hold dots, so that two fields of one response can have the same path.
    lists = lists.withColumn("fields", F.array_sort(F.array_distinct("fields"))).withColumn("shape", F.xxhash64("fields"))
    seen = lists.select("request_id", "logical_ts", "shape").dropDuplicates(["request_id"]).groupBy("shape")
    seen = seen.agg(F.count(F.lit(1)).alias("n"), F.min("logical_ts").alias("first"), F.max("logical_ts").alias("last"))
    fields = lists.select("shape", "fields").distinct().join(seen, "shape").select(F.inline("fields"), "n", "first", "last")
    report = fields.groupBy("path", "json_type").agg(F.sum("n").alias("n_fetches"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    return report.withColumn("loaded", F.col("path").isin(list(USER_LEAVES.values())))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_PROFILE_LIST = ", ".join(PROFILE)

USER_CHANGE_HISTORY_SQL = f"""{FLAT_USERS_SQL},
hourly AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY login_uuid, login_registration_ts ORDER BY request_id DESC) AS rn FROM flat_users) WHERE rn = 1),
marked AS (
  SELECT *, CASE WHEN row({_PROFILE_LIST}) IS NOT DISTINCT FROM lag(row({_PROFILE_LIST})) OVER u THEN 0 ELSE 1 END AS starts
  FROM hourly WINDOW u AS (PARTITION BY login_uuid ORDER BY login_registration_ts)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY login_uuid ORDER BY login_registration_ts) AS period FROM marked),
periods AS (
  SELECT login_uuid, period, min(login_registration_ts) AS valid_from, {_PROFILE_LIST}, count(*) AS n_hours
  FROM numbered GROUP BY login_uuid, period, {_PROFILE_LIST})
SELECT login_uuid, valid_from, lead(valid_from) OVER (PARTITION BY login_uuid ORDER BY valid_from) AS valid_to, {_PROFILE_LIST}, n_hours
FROM periods
"""

_LOADED = ", ".join(f"'{path}'" for path in USER_LEAVES.values())

PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {CHECKED_USER_FETCHES_SQL.strip()},
first_results AS (
  SELECT DISTINCT ON (request_id) request_id, logical_ts, u FROM checked_user_fetches
  WHERE (reason IS NULL OR reason NOT IN ('transport', 'status', 'json', 'no_results')) AND json_type(u) = 'OBJECT'),
fields AS (
  SELECT DISTINCT request_id, logical_ts, substr(replace(t.fullkey, '"', ''), 3) AS path,
    CASE t.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM first_results, json_tree(u) AS t
  WHERE t.type <> 'OBJECT' AND t.fullkey NOT LIKE '%[%')
SELECT path, json_type, count(*) AS n_fetches, min(logical_ts) AS first_seen, max(logical_ts) AS last_seen, path IN ({_LOADED}) AS loaded
FROM fields GROUP BY path, json_type
"""
