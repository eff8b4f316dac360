"""Feed monitoring as streams: the hourly fetch-health report and the reject quarantine.

Both drop re-delivered copies with Spark's streaming deduplication on
``request_id`` (its keys live in the checkpointed state store), so a copy, a
replayed micro-batch or a restart never counts a request twice. There is no
watermark: a fetch landing days late still updates its own logical hour. As the
ids therefore only grow in number, the state store is RocksDB, which keeps them
on disk and not in the executors' memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import upsert
from tidemark.plans.feed import health_counts
from tidemark.plans.users import check_user_fetches, checked_rows
from tidemark.schemas import QUARANTINE
from tidemark.store import Table, Workspace

HEALTH_COLUMNS = ["logical_ts", "n_fetches", "n_ok", "n_http_error", "n_transport", "n_valid"]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's own setting comes back after."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _outcomes(stream: DataFrame) -> DataFrame:
    return (
        check_user_fetches(stream)
        .select("request_id", "logical_ts", "status", F.col("reason").isNull().alias("valid"))
        .dropDuplicates(["request_id"])
    )


def run_fetch_health_stream(spark: SparkSession, source: DataFrame, workspace: Workspace) -> Table:
    """Keep the hourly fetch-health report current; each micro-batch upserts the hours it changed.

    The running counts are a streaming aggregation in update mode: each
    micro-batch emits the new totals of the hours it touched, which replace the
    stored rows of those hours.
    """
    report = workspace.table("dm/fetch_health_hourly")
    if not report.exists():
        report.write(spark.createDataFrame([], "logical_ts timestamp_ntz, n_fetches bigint, n_ok bigint, n_http_error bigint, n_transport bigint, n_valid bigint"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        tag = report.current_tag()
        if tag is not None and tag >= batch_id:
            return
        report.write(upsert(report.read(), batch.select(*HEALTH_COLUMNS), "logical_ts"), tag=batch_id)

    stream = (
        health_counts(_outcomes(source))
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{workspace.root}/checkpoints/fetch_health")
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        query = stream.start()
    query.awaitTermination()
    return report


def run_reject_stream(spark: SparkSession, source: DataFrame, workspace: Workspace) -> DataFrame:
    """Append every rejected fetch once, with its reason and raw text, to a Parquet quarantine.

    The file sink commits each micro-batch through its own log, so a replayed
    batch adds nothing; the state store remembers request ids across restarts. Valid
    fetches leave only after the copies, as a filter right on the reason would parse
    every body again for each part of the checks.
    """
    path = f"{workspace.root}/quarantine/user_fetches_stream"
    rejected = checked_rows(source).where(F.col("reason").isNotNull()).select(*QUARANTINE.fieldNames())
    stream = (
        rejected.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", f"{workspace.root}/checkpoints/user_rejects")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        query = stream.start()
    query.awaitTermination()
    return spark.read.schema(QUARANTINE).parquet(path)
