"""Fixity of web archives: hash trees over records and offset ranges find damage in a replica.

A record's hash stands for its bytes. Records that begin within the same range of an archive's offsets
are hashed together, sixteen ranges make the next larger one, and so on to the archive's root. Two
replicas compare their roots and then only the branches that differ, so a sound archive costs one
comparison and a damaged record leads to its place.

Ranges are fixed parts of the offsets, so one enormous archive is as many groups as many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging

RANGE_BITS = 18  # the smallest range: 256 kB
BRANCH_BITS = 4
LEVELS = 8  # the largest covers 2**(18 + 4 * 7) bytes, 64 TB


def warc_record(url: Column, payload: Column) -> Column:
    """A resource record in WARC format; a null payload is empty."""
    body = F.coalesce(payload, F.lit(""))
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")), F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head, body, F.lit("\r\n\r\n"))


def archive_records(pages: DataFrame, pages_per_archive: int = 1000) -> DataFrame:
    """archive, offset, length, hash and page_id of the records of ``pages`` (page_id, url, html), in order of page_id.

    Pages without id share archive -1. Pages that repeat an id follow each other, ordered by hash.
    """
    record = warc_record(F.col("url").cast("string"), F.col("html").cast("string"))
    rows = pages.select(F.col("page_id").cast("long"), F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("hash"))
    rows = rows.withColumn("archive", F.coalesce(F.floor(F.col("page_id") / pages_per_archive), F.lit(-1)))
    upto = Window.partitionBy("archive").orderBy("page_id", "hash").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("archive", (F.sum("length").over(upto) - F.col("length")).alias("offset"), "length", "hash", "page_id")


def _node_hash(order: str) -> Column:
    ordered = F.array_sort(F.collect_list(F.struct(order, "hash")))
    return F.sha2(F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x[order].cast("string"), x["hash"])), ","), 256).alias("hash")


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Levels (archive, node, hash) over records (archive, offset, hash), from the smallest ranges to the roots."""
    levels = [records.groupBy("archive", F.shiftright("offset", RANGE_BITS).alias("node")).agg(_node_hash("offset"))]
    while len(levels) < LEVELS:
        levels.append(levels[-1].withColumnRenamed("node", "part").groupBy("archive", F.shiftright("part", BRANCH_BITS).alias("node")).agg(_node_hash("part")))
    return levels


def _differing(ours: DataFrame, theirs: DataFrame, on: list[str]) -> DataFrame:
    """Keys whose hash differs or that one side lacks."""
    both = ours.select(*on, F.col("hash").alias("ours")).join(theirs.select(*on, F.col("hash").alias("theirs")), on, "full")
    return both.where(~F.col("ours").eqNullSafe(F.col("theirs")))


def find_damage(spark: SparkSession, master: DataFrame, replica: DataFrame) -> DataFrame:
    """Records (archive, offset) of which the replica has other bytes (changed), none (missing) or one too many (extra).

    Both sides have archive, offset and hash. Equal replicas, empty ones too, give no rows.
    """
    staging = Staging(spark, "fixity")
    sides = [staging.save(side.select("archive", "offset", "hash")) for side in (master, replica)]
    trees = [[staging.save(level) for level in hash_tree(side)] for side in sides]
    found = _differing(trees[0][-1], trees[1][-1], ["archive", "node"])
    for ours, theirs in list(zip(*trees, strict=True))[-2::-1]:
        parents = found.select("archive", F.col("node").alias("parent"))
        below = [side.withColumn("parent", F.shiftright("node", BRANCH_BITS)).join(parents, ["archive", "parent"], "left_semi") for side in (ours, theirs)]
        found = staging.save(_differing(*below, ["archive", "node"]))
    ranges = found.select("archive", "node")
    records = [side.withColumn("node", F.shiftright("offset", RANGE_BITS)).join(ranges, ["archive", "node"], "left_semi") for side in sides]
    status = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return _differing(*records, ["archive", "offset"]).select("archive", "offset", status.alias("status"))
