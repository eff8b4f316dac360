"""Best-fit packing of documents into training sequences by minimum bin slack.

A sequence starts with the longest piece left; a subset-sum table over the lengths still available
(one bit for each sum) then shows the fullest way to complete it, and those pieces leave the pool.

Only the number of pieces of each length matters for that, so the search runs over at most
``capacity`` counts whatever the size of the corpus, and a combination is used as often as its lengths
last. Spark numbers the pieces of each length; the number tells a piece its sequence and place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging
from tidemark.llm.tokens import encoder, tokenizer_path

CAPACITY = 4096


class Share(NamedTuple):
    """Pieces ``first`` and later of one length: ``each`` to a sequence, in ``times`` sequences from ``sequence`` on."""

    length: int
    first: int
    each: int
    times: int
    sequence: int
    offset: int


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The available lengths (with repetitions) whose sum comes closest to ``room`` without passing it."""
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= (reach << (length * copies)) & mask
            left -= copies
            copies *= 2
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + copies
            total -= length * copies
    return taken


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[Share]:
    """Who goes where, for ``counts[length]`` pieces of each length."""
    counts, used, shares, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while counts:
        longest = max(counts)
        rest = {**counts, longest: counts[longest] - 1}
        bin_ = fullest({k: v for k, v in rest.items() if v}, capacity - longest)
        bin_[longest] = bin_.get(longest, 0) + 1
        times, offset = min(counts[k] // v for k, v in bin_.items()), 0
        for length, each in sorted(bin_.items(), reverse=True):
            shares.append(Share(length, used[length], each, times, sequence, offset))
            offset += length * each
            used[length] += each * times
            counts[length] -= each * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return shares


def _pieces(tokenizer: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encode, close = TaskContext.get().partitionId(), encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for name, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = encode(text.as_py() or "") + close
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((name.as_py(), piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    return run


def _placed(shares: list[Share]):
    table = np.array(sorted(shares), np.int64).reshape(-1, 6)
    key = (table[:, 0] << 48) + table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            _, first, _, times, sequence, offset = table[np.searchsorted(key, (length << 48) + number, "right") - 1].T
            copy, where = np.divmod(number - first, times)
            keep = [c for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(sequence + where), pa.array(offset + copy * length)], [*keep, "sequence_id", "offset"])

    return run


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Place of every piece of every document (doc_id, text) in sequences of at most ``capacity`` tokens.

    A document is its text's ids and ``end_id``; only a longer one is cut, and its last piece may be
    shorter. A null text is empty, so its piece is the end id alone. Repeated rows are packed each.
    """
    staging = Staging(spark, "packing")
    pieces = staging.save(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _pieces(tokenizer, end_id, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"
        )
    )
    by_task = staging.save(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    totals = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row for each length
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    numbered = pieces.join(by_task.select("length", "task", before.alias("before")), ["length", "task"])
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("number")).mapInArrow(
        _placed(pack_lengths(totals, capacity)), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole corpus packed into sequences of 4,096 tokens."""
    return pack_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
