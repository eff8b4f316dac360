"""Fetches released to the marts as soon as their hour's ingest has succeeded, with both arriving as streams.

A join of two streams: valid fetches on one side, hours with a successful try on the other.
Either may come first. Whatever still waits for its counterpart is kept in the checkpointed
state, on disk and without a time limit, as fetches land days late and hours are retried
days later. Each side drops its copies before the join, so a fetch is released once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.schedule import USERS_INGEST
from tidemark.plans.users import FLAT_USERS_SQL, checked_rows, flatten_valid
from tidemark.schemas import TABLE_SCHEMAS
from tidemark.store import Workspace
from tidemark.streaming.health import state_on_disk
from tidemark.streaming.landing import collect_stream

RELEASED = ["request_id", "login_uuid", "login_registration_ts", "login_username", "login_password", "age", "email"]


def read_log_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The scheduler's log as a stream, read with the declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["run_log"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_ready_stream(fetches: DataFrame, run_log: DataFrame, workspace: Workspace, job: str = USERS_INGEST) -> DataFrame:
    """Valid fetches of hours in which any try of ``job`` succeeded; no other try takes that back.

    Processes what has landed on both sides and stops; calling again with the same
    workspace goes on, with all that still waited.
    """
    waiting = flatten_valid(checked_rows(fetches)).select(RELEASED)
    ready = run_log.where((F.col("job") == job) & (F.col("state") == "success")).select(F.col("logical_ts").alias("ready_ts")).dropDuplicates(["ready_ts"])
    released = waiting.join(ready, F.col("login_registration_ts") == F.col("ready_ts")).select(RELEASED)
    with state_on_disk(workspace.spark):
        return collect_stream(released, workspace, "ready_fetches")



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

READY_FETCHES_SQL = f"""{FLAT_USERS_SQL}
SELECT {", ".join(RELEASED)} FROM flat_users
WHERE login_registration_ts IN (SELECT logical_ts FROM run_log WHERE job = 'users_ingest' AND state = 'success')
"""
