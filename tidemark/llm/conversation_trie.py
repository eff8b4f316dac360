"""Prefix trie of conversations: how many share each opening, and what storing it once would save.

Every conversation is a path of turns from the textless root. Equal paths are one, with a count, so a
conversation that very many repeat costs as much as any other. The distinct paths are sorted and cut
into shards of bounded size, each a task of its own.

A shard writes its part of the trie as balanced parentheses: a node opens, its subtree follows, it
closes. The running excess of opening over closing parentheses is kept with the least value of every
block, in a tree of such minima. ``find_close`` uses it to jump to the end of a subtree. Everything
about a subtree is then a difference of cumulative arrays between its two ends: members, leaves ("()"
pairs) and savings.

Openings that go on in the next shard (the spine) appear in several shards. Each shard knows the last
path before it and the first one after it, and so counts just what is new in it. Partial values of
spine nodes therefore add up, and only those nodes are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging
from tidemark.llm.words import mix

SHARD_TURNS = 200_000
IDS_IN_A_PIECE = 100_000
BLOCK = 64
WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_PARTIAL = f"{NODE}, spine boolean, parent_on_spine boolean, id1 long, id2 long, parent1 long, parent2 long"


class Parentheses:
    """Balanced parentheses (1 opens, -1 closes) with the least excess of every block and of runs of blocks."""

    def __init__(self, signs: np.ndarray):
        self.excess = np.cumsum(signs, dtype=np.int32)
        blocks = 1 << max(0, (-(-len(signs) // BLOCK) - 1).bit_length())
        self.padded = np.full(blocks * BLOCK, np.iinfo(np.int32).max, np.int32)
        self.padded[: len(signs)] = self.excess
        self.least = [self.padded.reshape(-1, BLOCK).min(axis=1)]
        while len(self.least[-1]) > 1:
            self.least.append(self.least[-1].reshape(-1, 2).min(axis=1))

    def _within(self, block: np.ndarray, after: np.ndarray, below: np.ndarray) -> np.ndarray:
        """First place of each block, beyond ``after``, where the excess is under ``below``; -1 without one."""
        places = block[:, None] * BLOCK + np.arange(BLOCK)
        fits = (places > after[:, None]) & (self.padded[places] < below[:, None])
        return np.where(fits.any(axis=1), places[:, 0] + fits.argmax(axis=1), -1)

    def find_close(self, opened: np.ndarray) -> np.ndarray:
        """Where each of the parentheses opened at these places closes."""
        closed = np.empty(len(opened), np.int64)
        for at in range(0, len(opened), 1 << 14):
            part = opened[at : at + (1 << 14)]
            found = self._within(part // BLOCK, part, self.excess[part])
            far = np.flatnonzero(found < 0)
            node, level, below = part[far] // BLOCK, np.zeros(len(far), np.int64), self.excess[part[far]]
            climbing = np.ones(len(far), bool)
            for i in range(len(self.least) - 1):  # up, until the run to the right holds a lower excess
                here = np.flatnonzero(climbing)
                right = (node[here] % 2 == 0) & (self.least[i][node[here] | 1] < below[here])
                node[here] = np.where(right, node[here] | 1, node[here] >> 1)
                level[here[right]] = i
                climbing[here[right]] = False
            for i in range(len(self.least) - 2, 0, -1):  # and down to its first such block
                here = np.flatnonzero(level >= i)
                left = node[here] * 2
                node[here] = np.where(self.least[i - 1][left] < below[here], left, left + 1)
            found[far] = self._within(node, np.full(len(far), -1), below)
            closed[at : at + (1 << 14)] = found
        return closed


def _least_of(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least value of each range, from the minima of runs of 1, 2, 4, ... values."""
    runs = [values]
    while 2 << (len(runs) - 1) <= len(values):
        half = 1 << (len(runs) - 1)
        runs.append(np.minimum(runs[-1][:-half], runs[-1][half:]))
    size = end - start
    level = np.frexp(size)[1] - 1
    out = np.empty(len(start), values.dtype)
    for i in np.unique(level):
        of = np.flatnonzero(level == i)
        out[of] = np.minimum(runs[i][start[of]], runs[i][end[of] - (1 << i)])
    return out


def _shared(a: list, b: list) -> int:
    """How many turns two paths begin with alike."""
    n = 0
    for x, y in zip(a, b):
        if x["key"] != y["key"]:
            break
        n += 1
    return n


def shard_nodes(paths: pa.Table, before: list | None, after: list | None) -> pa.Table:
    """The trie's nodes on the sorted distinct ``paths`` of one shard; ``before`` and ``after`` are the neighbouring paths."""
    column = paths.column("path").combine_chunks()
    offsets = column.offsets.to_numpy().astype(np.int64)
    offsets, turns = offsets - offsets[0], column.flatten()
    lengths, n = np.diff(offsets), len(paths)
    keys = np.frombuffer(b"".join(turns.field("key").to_pylist()), np.uint64).reshape(-1, 2)
    words = turns.field("words").to_numpy().astype(np.int64)

    # Turns that a path shares with the one before it in this shard.
    owner = np.repeat(np.arange(n), lengths)
    place = np.arange(len(owner)) - offsets[owner]
    earlier = np.where(owner > 0, offsets[owner - 1] + place, 0)
    same = (owner > 0) & (place < lengths[owner - 1])
    same[same] = (keys[same.nonzero()[0]] == keys[earlier[same]]).all(axis=1)
    differs = np.where(same, np.iinfo(np.int64).max, place)
    shared = np.zeros(n, np.int64)
    filled = np.flatnonzero(lengths)
    if len(filled):
        shared[filled] = np.minimum(np.minimum.reduceat(differs, offsets[:-1][filled]), lengths[filled])

    # Nodes in the order they open; node 0 is the root.
    new = place >= shared[owner]
    depth = np.concatenate(([0], place[new] + 1))
    word = np.concatenate(([0], words[new]))
    opens = lengths - shared
    last = np.cumsum(opens)  # the node where each path ends
    closes = np.concatenate((np.concatenate(([0], lengths[:-1])) - shared, [lengths[-1] + 1]))
    signs = np.ones(2 * len(depth), np.int8)
    runs = np.stack((closes[:-1], opens), axis=1).ravel()
    signs[1 : 1 + runs.sum()] = np.repeat(np.tile(np.array([-1, 1], np.int8), n), runs)
    signs[1 + runs.sum() :] = -1

    tree = Parentheses(signs)
    opened = np.flatnonzero(signs > 0)
    end = np.searchsorted(opened, tree.find_close(opened))  # nodes start .. end - 1 are the subtree
    start = np.arange(len(opened))
    by_depth = np.lexsort((start, depth))
    rank = depth[by_depth] * len(depth) + by_depth
    parent = by_depth[np.maximum(np.searchsorted(rank, (depth - 1) * len(depth) + start) - 1, 0)]

    # What the shard before has already counted isn't new here.
    known = _shared(before, paths.column("path")[0].as_py()) if before is not None else -1
    goes_on = _shared(paths.column("path")[n - 1].as_py(), after) if after is not None else -1
    fresh = np.ones(len(depth), bool)
    fresh[: known + 1] = False
    spine = ~fresh
    on_last = last[-1]
    while goes_on >= 0:
        if depth[on_last] <= goes_on:
            spine[on_last] = True
        if on_last == 0:
            break
        on_last = parent[on_last]

    total = lambda values: np.concatenate(([0], np.cumsum(values)))
    members = np.zeros(len(depth), np.int64)
    members[last] = paths.column("n").to_numpy()
    held = total(members)
    n_convs = held[end] - held[start]
    leaves = total((signs[opened + 1] < 0) & ~(spine & (start == last[-1]) & (goes_on == lengths[-1]) & (after is not None and len(after) > lengths[-1])))
    saved = total(n_convs * word - np.where(fresh, word, 0))
    children = np.bincount(parent[1:][fresh[1:]], minlength=len(depth))
    first = np.full(len(depth), np.iinfo(np.int64).max)
    first[last] = paths.column("conv_id").to_numpy()
    first = _least_of(first, start, end)
    ends = np.full(len(depth), None, object)
    ends[last] = paths.column("ends_sha256").to_numpy()

    # A node is known by its turns: sums over the path of what each turn is at its place.
    salted = np.concatenate((np.zeros((1, 2), np.uint64), np.cumsum(mix(keys + mix(place.astype(np.uint64))[:, None]), axis=0)))
    at = np.flatnonzero(new)
    ids = np.concatenate((np.zeros((1, 2), np.uint64), salted[at + 1] - salted[offsets[owner[at]]])).view(np.int64)
    return pa.table(
        {
            "conv_id": first,
            "depth": depth,
            "parent_conv_id": pa.array(first[parent], mask=spine[parent] | (start == 0)),
            "n_convs": n_convs,
            "n_children": children,
            "n_leaves": leaves[end] - leaves[start],
            "saved_tokens": saved[end] - saved[start],
            "ends_sha256": pa.array(ends, pa.string()),
            "spine": spine,
            "parent_on_spine": spine[parent] & (start > 0),
            "id1": ids[:, 0],
            "id2": ids[:, 1],
            "parent1": ids[parent, 0],
            "parent2": ids[parent, 1],
        }
    )


def _shard(paths: pa.Table, bounds: pa.Table) -> pa.Table:
    order = pc.sort_indices(paths.select(["place"]), [("place", "ascending")])
    return shard_nodes(paths.take(order), bounds.column("before")[0].as_py(), bounds.column("after")[0].as_py())


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (p1, p2, conv_id) as pieces of comma-joined ids, each of one path."""
    for batch in batches:
        path = np.stack([batch.column(c).to_numpy() for c in ("p1", "p2")])
        ids = batch.column("conv_id").cast(pa.string()).to_pylist()
        cuts = np.union1d(np.flatnonzero((path[:, 1:] != path[:, :-1]).any(axis=0)) + 1, np.arange(0, len(ids) + 1, IDS_IN_A_PIECE))
        cuts = np.union1d(cuts, [0, len(ids)])
        starts = cuts[:-1]
        joined = [",".join(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(path[0][starts]), pa.array(path[1][starts]), batch.column("conv_id").take(pa.array(starts)), pa.array(joined, pa.string())], ["p1", "p2", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's pieces, which come in order; one digest is open at a time."""
    path, digest = None, None
    for batch in batches:
        done = []
        for p1, p2, ids in zip(*(batch.column(c).to_pylist() for c in ("p1", "p2", "ids"))):
            if (p1, p2) != path:
                done += [(*path, digest.hexdigest())] if path else []
                path, digest = (p1, p2), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digest_rows(done)
    yield _digest_rows([(*path, digest.hexdigest())] if path else [])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["p1", "p2", "ends_sha256"])


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, key, words) of every turn, places from 1 by turn, null first; equal turns by role and text.

    Null roles and texts are empty. The key is a 128-bit digest of role and text. Rows without conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    key = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    return rows.select("conv_id", place.alias("place"), key.alias("key"), F.regexp_count("text", F.lit(WORD)).alias("words"))


def build_trie(spark: SparkSession, turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``turns`` (conv_id, place, key, words), as ``NODE`` lists them.

    ``members`` (conv_id) are all conversations, also those without turns, which end at the root. Without
    members there are no nodes. conv_id is a node's smallest member; a member belongs to every node on its
    path. saved_tokens is what storing each turn of the subtree once saves. ends_sha256 is the digest of
    the ids, ascending and comma-joined, of the members that end at the node.
    """
    staging = Staging(spark, "conversations")
    path = F.transform(F.array_sort(F.collect_list(F.struct("place", "key", "words"))), lambda t: F.struct(t["key"].alias("key"), t["words"].alias("words")))
    with_turns = members.join(turns, "conv_id", "left").groupBy("conv_id").agg(F.filter(path, lambda t: t["key"].isNotNull()).alias("path"))
    known = staging.save(with_turns.select("conv_id", "path", F.xxhash64("path").alias("p1"), F.xxhash64(F.lit(1), "path").alias("p2")))

    # Ids in order: joined piece by piece wherever they lie, and only then brought together.
    pieces = known.select("p1", "p2", "conv_id").repartitionByRange("p1", "p2", "conv_id").sortWithinPartitions("p1", "p2", "conv_id")
    pieces = pieces.mapInArrow(_pieces, "p1 long, p2 long, first long, ids string").repartition("p1", "p2").sortWithinPartitions("p1", "p2", "first")
    ends = pieces.mapInArrow(_digests, "p1 long, p2 long, ends_sha256 string")
    distinct = staging.save(known.groupBy("p1", "p2", "path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).join(ends, ["p1", "p2"]))

    size = distinct.agg(F.sum(F.size("path") + 1)).first()[0]
    if size is None:
        return spark.createDataFrame([], NODE)
    ranged = distinct.repartitionByRange(-(-size // SHARD_TURNS), "path").sortWithinPartitions("path")
    shards = staging.save(ranged.select("path", "conv_id", "n", "ends_sha256", F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("place")))
    # One row for each shard.
    order = Window.orderBy("shard")
    bounds = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    bounds = bounds.select("shard", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    nodes = staging.save(shards.groupBy("shard").cogroup(bounds.groupBy("shard")).applyInArrow(_shard, _PARTIAL))

    named = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spine = nodes.where("spine").groupBy("id1", "id2", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent1").alias("parent1"), F.max("parent2").alias("parent2"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    spine = staging.save(spine)
    parents = spine.select(F.col("id1").alias("parent1"), F.col("id2").alias("parent2"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    own = [c for c in nodes.columns if c not in ("parent_conv_id", "spine", "parent_on_spine")]
    below = nodes.where("not spine and parent_on_spine").select(own).unionByName(spine.select(own)).join(parents, ["parent1", "parent2", "depth"], "left")
    return nodes.where("not spine and not parent_on_spine").select(named).unionByName(below.select(named))


def shared_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of conversations that are recombined: each begins with up to three turns of the first of its twenty.

    Conversation c takes the first h turns of conversation c - c % 20, where h follows from a checksum
    of c, and goes on with its own turns after its first h. So many conversations share openings.
    """
    staging = Staging(spark, "turns")
    turns = staging.save(conversation_turns(spark.read.parquet(f"{tables_dir}/conversations.parquet")))
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4
    members = turns.where("place = 1").select("conv_id")
    openings = turns.where("conv_id % 20 = 0 and place <= 3").withColumnRenamed("conv_id", "opening")
    taken = members.withColumns({"opening": F.col("conv_id") - F.col("conv_id") % 20, "head": head}).join(openings, "opening").where("place <= head")
    return build_trie(spark, turns.where(F.col("place") > head).unionByName(taken.select(turns.columns)), members)
