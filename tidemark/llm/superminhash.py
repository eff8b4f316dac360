"""Near copies by SuperMinHash signatures, banding, exact verification and union-find.

Every text is the set of its four-word shingles. In a SuperMinHash, each shingle draws a random order
of the signature's places and gives the i-th of them a value between i and i + 1; a place keeps the
least value it got. As one shingle never gives two places the same rank, signatures vary less than
with independent hashes. Once every place of a text is below i, ranks from i on can't change anything,
so most texts are done after the first rank or two.

Three places in a row are a band. Of 32 bands, two sets with a similarity of 0.8 share at least one but
for one pair in ten thousand million. Equal sets count once. Sets that share a band come into one
group, and within a group only pairs that share a band and lie in different components so far are
compared, on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.near_copies import link_groups, shingle_sets
from tidemark.llm.staging import Staging
from tidemark.llm.words import mix, slices

SHINGLE = 4
PERCENT = 80
BANDS = 32
ROWS = 3
PLACES = BANDS * ROWS
# Signatures of sets at the wanted similarity agree in more places than this much below it: five standard deviations.
MARGIN = 0.2
_STEP = 0x9E3779B97F4A7C15


def signatures(row: np.ndarray, key: np.ndarray, rows: int, places: int = PLACES) -> np.ndarray:
    """SuperMinHash of each of ``rows`` sets, given as the row and key of every element; an empty set has the greatest values."""
    out = np.full(rows * places, np.iinfo(np.uint64).max, np.uint64)
    order = None  # the random order of each element still at work, as far as it is drawn
    for i in range(places):
        draw = mix(key + np.uint64((i + 1) * _STEP % (1 << 64)))
        chosen = i + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(places - i)).astype(np.int64)
        if i == 0:
            place = chosen
        else:
            at = np.arange(len(order))
            place = order[at, chosen].astype(np.int64)
            order[at, chosen] = order[:, i]
        np.minimum.at(out, row * places + place, np.uint64(i) << np.uint64(32) | draw >> np.uint64(32))
        open_ = (out.reshape(rows, places) >= np.uint64(i + 1) << np.uint64(32)).any(axis=1)
        stay = open_[row]
        if i == 0:
            row, key, first = row[stay], key[stay], chosen[stay]
            order = np.tile(np.arange(places, dtype=np.uint8 if places <= 256 else np.int32), (len(row), 1))
            order[np.arange(len(row)), first] = 0
        else:
            row, key, order = row[stay], key[stay], order[stay]
        if not len(row):
            break
    return out.reshape(rows, places)


def band_keys(signature: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One key for each band of each signature; different bands never share keys, but for chance."""
    parts = signature.reshape(len(signature), -1, rows)
    total = np.arange(parts.shape[1], dtype=np.uint64)[None, :] + np.uint64(1)
    for i in range(rows):
        total = mix(total * np.uint64(_STEP) + parts[:, :, i])
    return total


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, two digests and the band keys of each text's set."""
    for batch in batches:
        for texts in slices(batch.column("text")):
            rows = len(texts.offsets) - 1
            row, key = shingle_sets(texts, SHINGLE)
            n = np.bincount(row, minlength=rows)
            ends = np.cumsum(n)
            marks = []
            for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(key ^ np.uint64(salt)))))
                marks.append((total[ends] - total[ends - n]).view(np.int64))
            keys = band_keys(signatures(row, key, rows)).view(np.int64)
            bands = pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * keys.shape[1], pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first, rows), pa.array(n), pa.array(marks[0]), pa.array(marks[1]), bands], ["doc_id", "n_shingles", "mark", "mark2", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            rows = len(texts.offsets) - 1
            row, key = shingle_sets(texts, SHINGLE)
            sets = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32), pa.array(key.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(texts.first, rows) for c in ("doc_id", "part")), sets], ["doc_id", "part", "shingles"])


class UnionFind:
    def __init__(self, n: int):
        self.top = np.arange(n)

    def find(self, i: int) -> int:
        while self.top[i] != i:
            self.top[i] = self.top[self.top[i]]
            i = self.top[i]
        return int(i)

    def tops(self, of: np.ndarray) -> np.ndarray:
        """The component of each of many members."""
        while (self.top[self.top] != self.top).any():
            self.top = self.top[self.top]
        return self.top[of]


def link_blocks(sets: list[np.ndarray], stored: np.ndarray, asking: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect every similar pair of a stored and an asking set that share a band (truth values say who is which)."""
    sizes = np.array([len(s) for s in sets])
    signature = signatures(np.repeat(np.arange(len(sets)), sizes), np.concatenate([*sets, np.zeros(0, np.int64)]).view(np.uint64), len(sets))
    joined, compared, links = UnionFind(len(sets)), set(), []
    for band in band_keys(signature).T:
        order = np.argsort(band, kind="stable")
        for run in np.split(order, np.flatnonzero(np.diff(band[order])) + 1):
            if len(run) < 2 or len(set(joined.tops(run).tolist())) == 1:
                continue
            for at, x in enumerate(run[1:].tolist(), 1):
                others = run[:at]
                others = others[(stored[x] & asking[others]) | (asking[x] & stored[others])]
                others = others[joined.tops(others) != joined.find(x)]
                if not len(others):
                    continue
                # Sets that differ too much in size, or whose signatures agree too little, can't be similar.
                fits = (100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x])) & (
                    (signature[others] == signature[x]).mean(axis=1) >= percent / 100 - MARGIN
                )
                for y in others[fits].tolist():
                    if (y, x) in compared or (x, y) in compared or joined.find(x) == joined.find(y):
                        continue
                    compared.add((x, y))
                    both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                    if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                        joined.top[joined.find(x)] = joined.find(y)
                        links.append((x, y))
    return links


def _meeting(percent: int):
    def run(table: pa.Table) -> pa.Table:
        left, right = table.column("left")[0].as_py(), table.column("right")[0].as_py()
        ids, blocks = table.column("doc_id").to_numpy(), table.column("block").to_numpy()
        lists = table.column("shingles").combine_chunks()
        values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        sets = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        a, b = np.array(link_blocks(sets, blocks == left, blocks == right, percent), np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})

    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Two texts link when 100 * shared >= percent * united shingles; component_id is the smallest doc_id
    reachable by links. A text of fewer than four words is one shingle. Texts without words and null
    texts have none and stay alone. Rows that repeat a doc_id are one document with several texts. Rows
    without doc_id get no component.
    """
    staging = Staging(spark, "superminhash")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = staging.save(docs.mapInArrow(_summaries, "doc_id long, n_shingles long, mark long, mark2 long, bands array<long>"))
    same = ["n_shingles", "mark", "mark2"]
    classes = staging.save(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same, "bands").agg(F.min("doc_id").alias("first_id")))

    # Sets that share a band with any other one, linked to the least of them.
    bands = classes.select("mark", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("mark").alias("b"), F.max("mark").alias("high")).where("b <> high").select("band", "b")
    groups = components(staging.save(bands.join(shared, "band").select(F.col("mark").alias("a"), "b").distinct()), staging)
    members = staging.save(classes.join(groups.withColumnRenamed("node", "mark"), "mark").select("first_id", "n_shingles", F.col("component").alias("part")))

    # Both sides are large in a large corpus, so they meet by sorting at any size.
    full = docs.join(members.hint("merge").select(F.col("first_id").alias("doc_id"), "part"), "doc_id").mapInArrow(_full_sets, "doc_id long, part long, shingles array<long>")
    found = components(link_groups(staging.save(full), members, _meeting(percent), staging), staging)
    first = classes.join(found.withColumnRenamed("node", "first_id"), "first_id", "left").select(*same, F.coalesce("component", "first_id").alias("component_id"))
    return sets.select("doc_id", *same).join(first, same, "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def documents_to_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy groups of the corpus, and which document of each is kept: the one with the smallest id."""
    found = near_duplicates(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
