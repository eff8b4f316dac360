"""Joke ingest as a restartable stream over the landed joke responses.

Per id the joke table keeps the valid fetch with the greatest (logical_ts,
request_id) seen so far, so a late-landing older fetch never replaces a newer
one. Rows written by a micro-batch carry that micro-batch's load time; the
applied fetch's ``request_id`` and ``logical_ts`` are kept beside them for the
comparison (rows stored before the stream started have none and lose to any
fetch). Snapshots are tagged with the batch id, so a replayed micro-batch
writes nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import ntz
from tidemark.operators.merge import upsert_newer
from tidemark.plans.jokes import checked_joke_rows, joke_rejects, latest_joke_per_id, project_checked
from tidemark.schemas import JOKE_FETCHES, JOKES_COLUMNS, JOKES_EVERY_DAY, QUARANTINE
from tidemark.store import AppendTable, Table, Workspace
from tidemark.streaming.users import tag_at_least, run_available

STREAM_JOKE_COLUMNS = [*JOKES_COLUMNS, "request_id", "logical_ts"]


def _wall_clock(_: int) -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def read_joke_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(JOKE_FETCHES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class JokeStreamSink:
    """``foreachBatch`` handler merging each micro-batch into the joke table."""

    def __init__(
        self,
        workspace: Workspace,
        jokes: Table,
        quarantine: AppendTable | None = None,
        load_time: Callable[[int], datetime] = _wall_clock,
    ):
        self.workspace = workspace
        self.jokes = jokes
        self.quarantine = quarantine
        self.load_time = load_time

    @staticmethod
    def seed(jokes: Table, stored: DataFrame | None, spark: SparkSession) -> None:
        if jokes.exists():
            return
        if stored is None:
            stored = spark.createDataFrame([], JOKES_EVERY_DAY)
        jokes.write(
            stored.select(*JOKES_COLUMNS, F.lit(None).cast("bigint").alias("request_id"), F.lit(None).cast("timestamp_ntz").alias("logical_ts"))
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if tag_at_least(self.jokes, batch_id):
            return
        load_ts = self.load_time(batch_id)
        stage = self.workspace.stage("joke_fetches_checked", f"b{batch_id}", checked_joke_rows(batch))
        try:
            checked = stage.read()
            if self.quarantine is not None and batch_id not in self.quarantine.tags():
                self.quarantine.append(joke_rejects(checked), tag=batch_id)
            latest = latest_joke_per_id(project_checked(checked, load_ts)).select(
                "id", ntz(load_ts).alias("load_ts"), "type", "setup", "punchline", "request_id", "logical_ts"
            )
            merged = upsert_newer(self.jokes.read(), latest, "id", ["logical_ts", "request_id"], "request_id")
            self.jokes.write(merged, tag=batch_id)
        finally:
            stage.drop()


def run_joke_stream(
    spark: SparkSession,
    source: DataFrame,
    workspace: Workspace,
    stored: DataFrame | None = None,
    load_time: Callable[[int], datetime] = _wall_clock,
) -> Table:
    """Run the joke stream over everything landed so far; resumable from ``workspace``."""
    jokes = workspace.table("public/jokes_every_day")
    JokeStreamSink.seed(jokes, stored, spark)
    quarantine = AppendTable(spark, f"{workspace.root}/quarantine/joke_fetches", QUARANTINE)
    run_available(source, JokeStreamSink(workspace, jokes, quarantine, load_time), f"{workspace.root}/checkpoints/jokes")
    return jokes
