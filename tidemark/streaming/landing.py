"""Landed fetches as files of one landing day each, and streams that take those days in order.

A file stream takes files by their time, oldest first. So the days are written one after
the other: every file of a day is older than those of the next. A stream over the landing
folder then runs in several micro-batches and never sees a later day before an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.functions.calendar import calendar_date
from tidemark.schemas import USER_FETCHES
from tidemark.store import Workspace, publish_once

LANDED_BY_DAY = T.StructType([*USER_FETCHES.fields, T.StructField("landing_date", T.DateType())])
FILES_PER_BATCH = 16


def split_by_landing_day(fetches: DataFrame, workspace: Workspace, run_key: str) -> str:
    """Write the fetches, copies included, to one folder per landing day; returns the landing folder.

    The fetches are dealt out by day once; then each day is copied from its own files.
    A day that is there is complete and stays as it is, so repeating the split, also after
    a stop, adds nothing. Bodies are not touched.
    """
    spark, landing = workspace.spark, f"{workspace.root}/raw/user_fetches_by_day"
    dealt = workspace.table(f"tmp/user_fetches_{run_key}", LANDED_BY_DAY)
    by_day = fetches.withColumn("landing_date", calendar_date("fetched_at")).hint("rebalance", "landing_date")
    rows = dealt.write(by_day, partition_by=["landing_date"])
    try:
        for day in sorted(r.landing_date for r in rows.select("landing_date").distinct().collect()):
            of_day = rows.where(f"landing_date = date'{day}'").drop("landing_date")
            publish_once(spark, of_day, f"{workspace.root}/tmp/landing", f"{landing}/landing_date={day}")
    finally:
        dealt.drop()
    return landing


def read_days_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The folder of :func:`split_by_landing_day` as a stream, day by day."""
    return spark.readStream.schema(LANDED_BY_DAY).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def collect_stream(stream: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Append what the stream returns to a table, each micro-batch once; a further call goes on from the checkpoint."""
    path = f"{workspace.root}/{name}"
    query = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", f"{workspace.root}/checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return workspace.spark.read.schema(stream.schema).parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

LANDED_BY_DAY_SQL = "SELECT *, CAST(fetched_at AS DATE) AS landing_date FROM user_fetches"
