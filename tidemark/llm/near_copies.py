"""Near copies: a Jaccard join of word-shingle sets over prefix trees.

Every text becomes the set of its five-word shingles. Equal sets are one class, which stands in the
join once. Three steps follow:

1. *Who can have a partner at all?* Of two similar sets, the smallest hashes overlap: each set shows
   only that part of its shingles, and sets that share too few of them are out. Most texts are.
2. *Who could be whose partner?* Sets that share one of their rarer shown shingles come into one group.
3. *Who is it?* In a group the sets are stored in a prefix tree, frequent shingles first, so that
   copies share long paths. Each set walks the tree and counts its overlap along shared paths once;
   subtrees whose remaining length can't reach the similarity, and those already linked to the set,
   are skipped.

Large groups are cut into blocks, each a task of its own, with a few sets of the whole group as guests
in every block. Near copies become one component that way. Only sets outside the group's largest
component then meet the other blocks, as two sets inside it are connected already.

No link is lost, and a group of k copies costs k links, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.staging import Staging
from tidemark.llm.words import Texts, mix, shingles, slices, words

SHINGLE = 5
PERCENT = 80
SHOWN_OVERLAP = 32
BLOCK_SETS = 2000
BLOCK_SHINGLES = 2_000_000
GUEST_SHARE = 32  # one in so many sets of a block, taken from the whole group
BUCKET_SHINGLES = 1_000_000
ID_WORDS = 1 << 19  # of 64 bits each


def shingle_sets(texts: Texts, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, by row and hash; a shorter text is one shingle."""
    found = words(texts, lower=True)
    key, first = shingles(found, size)
    row = found.row[first]
    short = np.flatnonzero(np.bincount(found.row, minlength=len(texts.offsets) - 1)[found.row] < size)
    if len(short):
        starts = short[np.flatnonzero(np.diff(found.row[short], prepend=-1))]
        place = np.arange(len(found.row)) - np.searchsorted(found.row, found.row)
        parts = mix(found.hash[short] + place[short].astype(np.uint64))
        whole = np.add.reduceat(parts, np.searchsorted(short, starts))
        key, row = np.concatenate((key, mix(whole))), np.concatenate((row, found.row[starts]))
    order = np.lexsort((key, row))
    key, row = key[order], row[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    return row[new], key[new]


def _lists(row: np.ndarray, key: np.ndarray, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32), pa.array(key.view(np.int64)))


def least_overlap(n, percent: int):
    """Shingles that a set of ``n`` shares with any similar set, at least."""
    return -(-percent * n // 100)


def shown_overlap(n, percent: int):
    """Shown shingles that two similar sets share at least, if the smaller one has ``n``.

    It never falls with ``n``. Short sets show most of their shingles, or all, as texts that have just a
    common phrase together would otherwise link up to ever larger groups.
    """
    return np.minimum(least_overlap(n, percent), np.maximum(n // 16, SHOWN_OVERLAP))


def _summaries(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                rows = len(texts.offsets) - 1
                row, key = shingle_sets(texts)
                n = np.bincount(row, minlength=rows)
                marks = []
                for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
                    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(key ^ np.uint64(salt)))))
                    ends = np.cumsum(n)
                    marks.append((total[ends] - total[ends - n]).view(np.int64))
                place = np.arange(len(row)) - np.searchsorted(row, row)
                shown = place < (n - least_overlap(n, percent) + shown_overlap(n, percent))[row]
                ids = batch.column("doc_id").slice(texts.first, rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n), pa.array(marks[0]), pa.array(marks[1]), _lists(row[shown], key[shown], rows)], ["doc_id", "n_shingles", "mark", "mark2", "shown"]
                )

    return run


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            rows = len(texts.offsets) - 1
            ids, group = (batch.column(c).slice(texts.first, rows) for c in ("doc_id", "part"))
            yield pa.RecordBatch.from_arrays([ids, group, _lists(*shingle_sets(texts), rows)], ["doc_id", "part", "shingles"])


def _deal(buckets: int):
    """Shown shingles dealt out by their hash: a row for each bucket and batch, with the sets and how many shingles each has there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, first = np.unique(batch.column("mark").to_numpy(), return_index=True)  # copies show the same
            sets = batch.take(pa.array(first))
            shown = sets.column("shown")
            shingle, owner = shown.flatten().to_numpy(), np.repeat(np.arange(len(first)), np.diff(shown.offsets.to_numpy()))
            bucket = (mix(shingle.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            shingle, owner, bucket = shingle[order], owner[order], bucket[order]
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(bucket, prepend=-1) != 0))
            cuts = np.append(np.searchsorted(new, starts), len(new)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(cuts, pa.array(v)) for v in (marks[owner[new]], sets.column("n_shingles").to_numpy()[owner[new]].astype(np.int32), np.diff(new, append=len(owner)).astype(np.int32))]
            shingles = pa.ListArray.from_arrays(np.append(starts, len(bucket)).astype(np.int32), pa.array(shingle))
            yield pa.RecordBatch.from_arrays([pa.array(bucket[starts]), *lists, shingles], ["bucket", "marks", "n", "times", "shingles"])

    return run


def _shared_shingles(table: pa.Table) -> pa.Table:
    """Of one bucket: the shingles that different sets show, with each set and the number of rows that hold them."""
    flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy()
    times, shingle = flat("times"), flat("shingles")
    mark, n = np.repeat(flat("marks"), times), np.repeat(flat("n"), times)
    order = np.lexsort((mark, shingle))
    shingle, mark, n = shingle[order], mark[order], n[order]
    starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1])[: len(shingle)])
    held = np.diff(starts, append=len(shingle))
    shared = np.repeat(mark[starts] != mark[starts + held - 1], held)
    shared[1:] &= (shingle[1:] != shingle[:-1]) | (mark[1:] != mark[:-1])
    return pa.table({"mark": mark[shared], "n": n[shared], "shingle": shingle[shared], "held": np.repeat(held, held)[shared].astype(np.int32)})


def may_be_among(docs: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """``docs`` with ``flag``: false only if the value of ``column`` isn't in the same column of ``ids``.

    One bit for each hash of an id makes a small table that every task gets, so texts that a join with
    ``ids`` can't find needn't be shuffled. Its size is fixed; with very many ids more rows are flagged.
    """
    longest = max([*docs.columns, flag], key=len)
    word, bit, bits = (f"{longest}_{name}" for name in ("word", "bit", "bits"))  # names that no column has
    hashed = F.xxhash64(column)
    place = {word: F.pmod(hashed, F.lit(ID_WORDS)).cast("int"), bit: F.pmod(F.shiftrightunsigned(hashed, 32), F.lit(64)).cast("int")}
    known = ids.select(column).withColumns(place).groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col(bit))).alias(bits))
    found = docs.withColumns(place).join(F.broadcast(known), word, "left")
    return found.select(*docs.columns, F.coalesce(F.getbit(bits, bit) == 1, F.lit(False)).alias(flag))


class PrefixTree:
    """Sets of ranks in ascending order as a tree whose edges hold runs of ranks."""

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.edge: list[np.ndarray] = [np.zeros(0, np.int64)]
        self.depth, self.below, self.leaves = [0], [[]], [[]]
        path = [0]
        last = np.zeros(0, np.int64)
        for i in order:
            s = sets[i]
            m = min(len(s), len(last))
            differ = np.flatnonzero(s[:m] != last[:m])
            shared = int(differ[0]) if len(differ) else m
            child = None
            while self.depth[path[-1]] > shared:
                child = path.pop()
            if self.depth[path[-1]] < shared:  # the path parts within an edge
                cut = shared - self.depth[path[-1]]
                middle = self._node(path[-1], self.edge[child][:cut], shared)
                self.below[path[-1]].remove(child)
                self.below[middle].append(child)
                self.edge[child] = self.edge[child][cut:]
                path.append(middle)
            if len(s) > shared:
                path.append(self._node(path[-1], s[shared:], len(s)))
            self.leaves[path[-1]].append(i)
            last = s
        self.least, self.most, self.one = [0] * len(self.edge), [0] * len(self.edge), [-1] * len(self.edge)
        for node in self._bottom_up():
            sizes = [self.depth[node]] * bool(self.leaves[node])
            self.least[node] = min(sizes + [self.least[c] for c in self.below[node]], default=0)
            self.most[node] = max(sizes + [self.most[c] for c in self.below[node]], default=0)

    def _node(self, parent: int, edge: np.ndarray, depth: int) -> int:
        self.edge.append(edge)
        self.depth.append(depth)
        self.below.append([])
        self.leaves.append([])
        self.below[parent].append(len(self.edge) - 1)
        return len(self.edge) - 1

    def _bottom_up(self) -> list[int]:
        order = [0]
        for node in order:
            order.extend(self.below[node])
        return order[::-1]


def _find(top: list[int], i: int) -> int:
    while top[i] != i:
        top[i] = top[top[i]]
        i = top[i]
    return i


def _groups(ranked: list[np.ndarray], count: np.ndarray, percent: int) -> list[list[int]]:
    """Sets that can be similar: two of them share one of their rarest shingles, as many as either may lack and one more."""
    rarest = [s[least_overlap(len(s), percent) - 1 :] if len(s) else s for s in ranked]
    shingle, owner = np.concatenate([*rarest, np.zeros(0, np.int64)]), np.repeat(np.arange(len(ranked)), [len(s) for s in rarest])
    held = count[shingle] > 1
    order = np.lexsort((owner[held], shingle[held]))
    shingle, owner = shingle[held][order], owner[held][order]
    same = shingle[1:] == shingle[:-1]
    top = list(range(len(ranked)))
    for a, b in np.unique(np.stack((owner[:-1][same], owner[1:][same])), axis=1).T.tolist():
        top[_find(top, a)] = _find(top, b)
    groups: dict[int, list[int]] = {}
    for i in range(len(ranked)):
        groups.setdefault(_find(top, i), []).append(i)
    return [g for g in groups.values() if len(g) > 1]


def link_sets(sets: list[np.ndarray], stored: list[int], asking: list[int], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect every similar pair of an asking and a stored set, with no more links than sets."""
    values, rank, count = np.unique(np.concatenate([*sets, np.zeros(0, np.int64)]), return_inverse=True, return_counts=True)
    place = np.empty(len(values), np.int64)
    place[np.argsort(-count, kind="stable")] = np.arange(len(values))
    rank = place[rank]
    ends = np.cumsum([len(s) for s in sets])
    ranked = [np.sort(rank[e - len(s) : e]) for s, e in zip(sets, ends, strict=True)]
    top, has, links = list(range(len(sets))), np.zeros(len(values), bool), []
    stores, asks = set(stored), set(asking)
    for group in _groups(ranked, -np.sort(-count), percent):
        kept = [i for i in group if i in stores]
        tree = PrefixTree([ranked[i] for i in kept])
        for x in group:
            if x in asks:
                has[ranked[x]] = True
                links += _walk(tree, kept, x, len(ranked[x]), has, top, percent)
                has[ranked[x]] = False
    return links


def _walk(tree: PrefixTree, stored: list[int], x: int, size: int, has: np.ndarray, top: list[int], percent: int) -> list[tuple[int, int]]:
    """New links of set ``x``, whose ranks ``has`` marks, with sets of the tree; ``top`` knows who is linked already."""
    links, walk, seen, room = [], [(0, 0)], [], 100 + percent
    while walk:
        node, overlap = walk.pop()
        if tree.one[node] >= 0 and _find(top, tree.one[node]) == _find(top, x):
            continue  # all sets below are linked with this one already
        overlap += int(np.count_nonzero(has[tree.edge[node]]))
        least, most, depth = tree.least[node], tree.most[node], tree.depth[node]
        if room * (overlap + most - depth) < percent * (size + most) or 100 * size < percent * least or 100 * most < percent * size:
            continue
        seen.append(node)
        if tree.leaves[node] and room * overlap >= percent * (size + depth):
            for y in tree.leaves[node]:
                a, b = _find(top, x), _find(top, stored[y])
                if a != b:
                    top[a] = b
                    links.append((x, stored[y]))
        walk.extend((c, overlap) for c in tree.below[node])
    for node in reversed(seen):  # subtrees that have become one component are known by one member
        if tree.one[node] < 0:
            inside = [stored[y] for y in tree.leaves[node]] + [tree.one[c] for c in tree.below[node]]
            if inside and min(inside) >= 0 and len({_find(top, y) for y in inside}) == 1:
                tree.one[node] = inside[0]
    return links


def _meeting(percent: int):
    def run(table: pa.Table) -> pa.Table:
        left, right = table.column("left")[0].as_py(), table.column("right")[0].as_py()
        ids, blocks = table.column("doc_id").to_numpy(), table.column("block").to_numpy()
        lists = table.column("shingles").combine_chunks()
        values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        sets = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        links = link_sets(sets, np.flatnonzero(blocks == left).tolist(), np.flatnonzero(blocks == right).tolist(), percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})

    return run


def _blocks(which: Column) -> Column:
    """Into how many blocks the sets of a group for which ``which`` holds are cut."""
    size = F.greatest(F.count_if(which) / BLOCK_SETS, F.sum(F.when(which, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES)
    return F.ceil(size).cast("int")


def _meet(cells: DataFrame, meeting: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links (a, b) between the blocks ``left`` and ``right`` of each cell."""
    return cells.select("part", "left", "right", "block", "doc_id", "shingles").groupBy("part", "left", "right").applyInArrow(meeting, "a long, b long")


def link_groups(full: DataFrame, members: DataFrame, meeting: Callable[[pa.Table], pa.Table], staging: Staging) -> DataFrame:
    """Links (a, b) that connect all similar sets of ``full`` (doc_id, part, shingles) within their groups.

    ``meeting`` finds them between two blocks of a group, as :func:`_meeting` does.
    """
    number = F.xxhash64("doc_id")
    # Few groups have several blocks, however large the corpus, so every task gets the list of them.
    sizes = staging.save(members.groupBy("part").agg(_blocks(F.lit(True)).alias("blocks")).where("blocks > 1"))
    guest = F.pmod(F.xxhash64("doc_id", F.lit("guest")), F.col("blocks") * GUEST_SHARE) == 0
    at = F.when(guest, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(number, F.col("blocks")).cast("int")))
    dealt = full.join(F.broadcast(sizes), "part", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    alone = dealt.withColumn("block", F.explode(at)).withColumns({"left": F.col("block"), "right": F.col("block")})
    near = staging.save(components(staging.save(_meet(alone, meeting)), staging).select(F.col("node").alias("a"), F.col("component").alias("b")))

    # Of the groups with several blocks: which sets are outside the largest component?
    large = members.join(F.broadcast(sizes.select("part")), "part").withColumnRenamed("first_id", "doc_id")
    state = staging.save(large.join(near.withColumnRenamed("a", "doc_id"), "doc_id", "left").select("part", "doc_id", "n_shingles", F.coalesce("b", "doc_id").alias("component")))
    largest = state.groupBy("part", "component").count().groupBy("part").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    known = state.join(largest, "part").withColumn("outside", F.col("component") != F.col("largest"))
    rooms = known.groupBy("part").agg(_blocks(F.col("outside")).alias("outer"), _blocks(~F.col("outside")).alias("inner")).where("outer > 0")
    # Outer blocks come first and meet all blocks; inner ones meet the outer ones.
    block = F.when(F.col("outside"), F.pmod(number, F.col("outer"))).otherwise(F.col("outer") + F.pmod(number, F.col("inner"))).cast("int")
    met = F.when(F.col("outside"), F.col("outer") + F.col("inner")).otherwise(F.col("outer"))
    placed = known.join(rooms, "part").select("part", "doc_id", block.alias("block"), met.alias("met")).distinct()
    pairs = full.join(F.broadcast(sizes.select("part")), "part", "left_semi").join(placed, ["part", "doc_id"]).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("met") - 1)))
    across = pairs.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
    return near.union(staging.save(_meet(across, meeting)))


def near_copy_components(spark: SparkSession, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Two texts link when 100 * shared >= percent * united shingles; component_id is the smallest doc_id
    reachable by links. Texts without words and null texts have no shingles and stay alone. Rows that
    repeat a doc_id are one document with several texts. Rows without doc_id get no component.
    """
    staging = Staging(spark, "near-copies")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = staging.save(docs.mapInArrow(_summaries(percent), "doc_id long, n_shingles long, mark long, mark2 long, shown array<long>"))
    same = ["n_shingles", "mark", "mark2"]
    # Shown shingles that different sets share, with the number of (set, batch) pairs as their frequency.
    shown = sets.where("n_shingles > 0 and doc_id is not null").select("mark", "n_shingles", "shown")
    buckets = -(-(shown.agg(F.sum(F.size("shown"))).first()[0] or 1) // BUCKET_SHINGLES)
    dealt = shown.mapInArrow(_deal(buckets), "bucket int, marks array<long>, n array<int>, times array<int>, shingles array<long>")
    shared = dealt.groupBy("bucket").applyInArrow(_shared_shingles, "mark long, n int, shingle long, held int")
    kept = shared.groupBy("mark", "n").agg(F.array_sort(F.collect_set(F.struct("held", "shingle"))).alias("by_rarity"))
    # Partners have at least percent of n shingles and share `least` of those shown, so one of the rarer is common to both.
    smaller = f"cast(ceil(n * {percent} / 100) as int)"  # the least size of a partner
    least = F.expr(f"least(cast(ceil({smaller} * {percent} / 100) as int), greatest({smaller} div 16, {SHOWN_OVERLAP}))").cast("int")
    rarer = F.slice("by_rarity", F.lit(1), F.size("by_rarity") - least + 1)
    candidates = staging.save(kept.where(F.size("by_rarity") >= least).select("mark", F.explode(rarer.getField("shingle")).alias("shingle")))
    # From here on the shown shingles only take room.
    every, sets = sets, staging.save(sets.drop("shown"))
    staging.drop(every)
    classes = sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    meets = candidates.groupBy("shingle").agg(F.min("mark").alias("b"))
    groups = components(candidates.join(meets, "shingle").select(F.col("mark").alias("a"), "b"), staging)

    members = staging.save(classes.join(groups.withColumnRenamed("node", "mark"), "mark").select("first_id", "n_shingles", F.col("component").alias("part")))
    # Both sides are large in a large corpus, so they meet by sorting at any size.
    wanted = members.select(F.col("first_id").alias("doc_id"), "part")
    full = may_be_among(docs, "doc_id", wanted, "wanted").where("wanted").select("doc_id", "text").join(wanted.hint("merge"), "doc_id").mapInArrow(_full_sets, "doc_id long, part long, shingles array<long>")
    found = components(link_groups(staging.save(full), members, _meeting(percent), staging), staging)
    first = classes.join(found.withColumnRenamed("node", "first_id"), "first_id", "left").select(*same, F.coalesce("component", "first_id").alias("component_id"))
    return sets.select("doc_id", *same).join(first, same, "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents of the corpus are copies or near copies of each other."""
    return near_copy_components(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
