"""What a load really changes in staging, published for systems that keep a copy of the table.

A load writes three tables, each under the load's number: its batch, the published
changes, and staging. A load that stopped goes on with the batch it had saved, and
skips what already carries its number. So each change is published once, and the
published rows are always the ones that staging gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.staging import APPLIED, VERSION, VERSIONED_USERS, merge_newer, stage_latest_versioned, versioned_staging
from tidemark.plans.users import LATEST_USERS_SQL, accepted_fetches, flatten_users
from tidemark.schemas import STAGING_COLUMNS, USERS_REGISTRATION
from tidemark.store import AppendTable, Workspace

VALUES = STAGING_COLUMNS[1:]
OP = [T.StructField("op", T.StringType()), T.StructField("changed_columns", T.ArrayType(T.StringType()))]
CHANGES = T.StructType([USERS_REGISTRATION["login_uuid"], *OP, *USERS_REGISTRATION.fields[1:]])
BATCH = T.StructType([*VERSIONED_USERS.fields, *OP])


def row_changes(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``latest`` that staging takes over, each with what it does there.

    ``op`` is 'insert' for a new user, 'update' where a column differs (they are listed in
    ``changed_columns``), and NULL where the row is as it was. NULL equals NULL. Fetches
    that lose to a newer stored one are left out.
    """
    both = latest.join(stored.select("login_uuid", F.struct(APPLIED, *VALUES).alias("old")), "login_uuid", "left")
    old_version = F.struct(*[F.col(f"old.{c}") for c in VERSION])
    loses = F.col(f"old.{APPLIED}").isNotNull() & (old_version > F.struct(*VERSION))
    differs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in VALUES])
    columns = F.when(F.col("old").isNotNull(), F.array_compact(differs))
    op = F.when(F.col("old").isNull(), "insert").when(F.size(columns) > 0, "update")
    return both.where(~loses).select(*VERSIONED_USERS.fieldNames(), op.alias("op"), columns.alias("changed_columns"))


def load_and_publish(fetches: DataFrame, workspace: Workspace, run_key: str, stored: DataFrame | None = None) -> AppendTable:
    """Load ``fetches`` into the workspace's staging and append the changes to its feed, which is returned.

    A missing staging table starts from ``stored``. Applying the feed's parts in order,
    each row in place of the one with its ``login_uuid``, gives staging.
    """
    staging = versioned_staging(workspace, stored)
    batch = workspace.table("state/change_batch", BATCH)
    feed = AppendTable(workspace.spark, f"{workspace.root}/feed/users_registration", CHANGES)

    def finish(number: int) -> None:
        if number not in feed.tags():
            feed.append(batch.read().where("op is not null"), tag=number)
        if staging.current_tag() != number:
            merge_newer(staging, batch.read(), tag=number)

    number = batch.current_tag() if batch.exists() else -1
    if number >= 0:
        finish(number)
    latest = stage_latest_versioned(workspace, flatten_users(accepted_fetches(workspace, fetches)), run_key)
    try:
        batch.write(row_changes(latest.read(), staging.read(staging.parts_of(latest.read()))), tag=number + 1)
    finally:
        latest.drop()
    finish(number + 1)
    return feed


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_DIFFERS = ", ".join(f"CASE WHEN l.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in VALUES)

STAGING_CHANGE_FEED_SQL = f"""{LATEST_USERS_SQL},
compared AS (
  SELECT l.*, s.login_uuid IS NULL AS is_new, list_filter([{_DIFFERS}], lambda c: c IS NOT NULL) AS names
  FROM latest_users l LEFT JOIN users_registration s ON l.login_uuid = s.login_uuid)
SELECT login_uuid, CASE WHEN is_new THEN 'insert' ELSE 'update' END AS op, CASE WHEN NOT is_new THEN names END AS changed_columns,
  {", ".join(VALUES)}
FROM compared WHERE is_new OR len(names) > 0
"""
