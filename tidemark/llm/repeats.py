"""Repeated passages: every byte of a 100-byte string that also starts earlier in the corpus is removed.

Sorting the suffixes of a whole corpus would move each byte a hundred times. Two equal strings, however,
hold the same 24-byte gram of smallest hash, their anchor. So only anchors are compared over the whole
corpus, and only strings around an anchor that occurs twice are sorted, anchor by anchor.

The sort is a deep-shallow one. A multikey sort orders the strings by their first 16 bytes. Where many
begin alike, a blind trie orders the rest: it looks at the next eight bytes, branches where the strings
of a group differ there, and passes over them where they agree.

A passage that much of the corpus holds would bring all its strings to one sort. The strings of such an
anchor are therefore dealt out one by one, by their own bytes, and each task first reduces equal ones
to the earliest, so that any number of copies meets as one string for each task.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging
from tidemark.llm.words import SLICE_BYTES, mix, slices

LENGTH = 100
GRAM = 24
PLACE_BITS = 24
LARGEST = (1 << PLACE_BITS) - LENGTH
GROUP_ROWS = 40_000
SORTED_STRINGS = 1_500_000
# An anchor is common with more rows than this, and more than one in MOST_COMMON of all rows, so there are fewer than MOST_COMMON.
COMMON_ROWS = 40_000
MOST_COMMON = 1_000_000
HELD_STRINGS = 200_000
DEALS = 1021
# A document's place in the corpus: its id and a negative hash; without id two hashes, the second not negative.
KEY = ["key", "mark"]


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one big-endian number."""
    return np.ndarray(max(len(data) - 7, 0), ">u8", data, strides=(1,))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    low, have = values, 1
    while 2 * have <= width:
        low, have = np.minimum(low[:-have], low[have:]), 2 * have
    return low if have == width else np.minimum(low[: len(values) - width + 1], low[width - have :])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of strings that share an anchor: its hash, the first string's place, the number of strings."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    eight = _eights(data).astype(np.uint64)
    n = len(data) - GRAM + 1
    gram = mix(eight[:n] * np.uint64(0x9E3779B97F4A7C15) ^ mix(eight[8 : n + 8] + mix(eight[16 : n + 16])))
    place = np.uint64((1 << PLACE_BITS) - 1)
    owner = (_least(gram & ~place | np.arange(n, dtype=np.uint64), LENGTH - GRAM + 1) & place).astype(np.int64)
    row = np.searchsorted(offsets, np.arange(len(owner)), "right") - 1
    whole = np.arange(len(owner)) + LENGTH <= offsets[row + 1]
    start = np.flatnonzero(whole)
    new = np.flatnonzero(np.diff(owner[start], prepend=-1) | np.diff(row[start], prepend=-1))
    return gram[owner[start[new]]], start[new], np.diff(np.append(new, len(start)))


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text"), SLICE_BYTES):
            # A text too long for the place numbers is read in parts that overlap by all but one byte of a string.
            for begin in range(0, max(len(texts.data), 1), LARGEST):
                data = texts.data[begin : begin + LARGEST + LENGTH - 1]
                offsets = texts.offsets if len(texts.data) <= LARGEST else np.array([0, len(data)])
                gram, start, count = anchors(data, offsets)
                row = np.searchsorted(offsets, start, "right") - 1
                keys = [batch.column(c).take(pa.array(texts.first + row)) for c in KEY]
                strings = (start - offsets[row] + begin) * 128 + count
                # An anchor found twice here needs no other witness; only its first row has to meet the rest of the corpus.
                _, first, which, times = np.unique(gram, return_index=True, return_inverse=True, return_counts=True)
                spread = mix(keys[0].to_numpy().view(np.uint64) ^ mix(strings.view(np.uint64))) % np.uint64(DEALS) + np.uint64(2)
                deal = np.where(times[which] > 1, spread.astype(np.int32), np.int32(0))
                deal[first[times > 1]] = 1
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), *keys, pa.array(strings), pa.array(deal)], ["anchor", *KEY, "strings", "deal"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdCompressor()
    for batch in batches:
        texts = pa.array([press.compress((t.as_py() or "").encode()) for t in batch.column("text")], pa.binary())
        yield pa.RecordBatch.from_arrays([*(texts if c == "text" else batch.column(c) for c in batch.schema.names)], batch.schema.names)


def _strings(anchor: ArrayLike, key: ArrayLike, mark: ArrayLike, start: ArrayLike, end: ArrayLike, cuts: list[bytes | None]) -> pa.RecordBatch:
    numbers = [pa.array(np.asarray(c, np.int64)) for c in (anchor, key, mark, start, end)]
    return pa.RecordBatch.from_arrays([*numbers, pa.array(cuts, pa.binary())], ["anchor", *KEY, "start", "end", "bytes"])


class _Common:
    """Single strings of common anchors: the earliest of equal ones, and the places of all later ones."""

    def __init__(self) -> None:
        self.first: dict[bytes, tuple[bool, int, int, int]] = {}
        self.later: list[tuple[bool, int, int, int]] = []

    def add(self, text: bytes, key: int, mark: int, start: int, count: int) -> None:
        for at in range(start, start + count):
            place, string = (mark >= 0, key, mark, at), text[at : at + LENGTH]
            held = self.first.setdefault(string, place)
            if held is not place:
                self.first[string] = min(held, place)
                self.later.append(max(held, place))

    def take(self) -> Iterator[pa.RecordBatch]:
        """Strings to be compared with other tasks', and ranges without bytes that are known as repeated."""
        if self.first:
            _, key, mark, start = zip(*self.first.values(), strict=True)
            yield _strings([zlib.crc32(s) for s in self.first], key, mark, start, [at + LENGTH for at in start], list(self.first))
        ranges: list[list[int]] = []
        for _, key, mark, at in sorted(self.later):
            if ranges and ranges[-1][:2] == [key, mark] and at <= ranges[-1][3]:
                ranges[-1][3] = at + LENGTH
            else:
                ranges.append([key, mark, at, at + LENGTH])
        if ranges:
            key, mark, start, end = zip(*ranges, strict=True)
            yield _strings(key, key, mark, start, end, [None] * len(ranges))
        self.__init__()


def _around(common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, held = zstandard.ZstdDecompressor(), _Common()
        for batch in batches:
            places = batch.column("places")
            doc = pc.list_parent_indices(places).to_numpy()
            anchor, strings = (places.flatten().field(c).to_numpy() for c in ("anchor", "strings"))
            # A row that the table repeats may bring a place twice.
            order = np.lexsort((strings, doc))
            order = order[(np.diff(doc[order], prepend=-1) != 0) | (np.diff(strings[order], prepend=-1) != 0)]
            doc, anchor = doc[order], anchor[order]
            start, count = np.divmod(strings[order], 128)
            end, dealt = start + count + LENGTH - 1, np.isin(anchor, common)
            key, mark = (batch.column(c).to_numpy()[doc] for c in KEY)
            edges = np.searchsorted(doc, np.arange(len(batch) + 1)).tolist()
            cuts: list[bytes] = []
            rows, size = [], 0
            for packed, first, last in zip(batch.column("text"), edges[:-1], edges[1:], strict=True):
                text = unpack.decompress(packed.as_py())
                for i in first + np.flatnonzero(dealt[first:last]):
                    held.add(text, int(key[i]), int(mark[i]), int(start[i]), int(count[i]))
                    if len(held.first) + len(held.later) > HELD_STRINGS:
                        yield from held.take()
                whole = first + np.flatnonzero(~dealt[first:last])
                rows.append(whole)
                cuts += [text[a:b] for a, b in zip(start[whole].tolist(), end[whole].tolist(), strict=True)]
                size += len(text)
                if size > SLICE_BYTES or last == len(doc):
                    at = np.concatenate(rows)
                    yield _strings(anchor[at], key[at], mark[at], start[at], end[at], cuts)
                    cuts, rows, size = [], [], 0
        yield from held.take()

    return cut


def sort_strings(data: np.ndarray, start: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the 100-byte strings at ``start`` within each group, and a number that equal ones share."""
    eight = _eights(data)
    # Shallow: by group and the first two keys of eight bytes.
    first, second = eight[start].astype(np.uint64), eight[start + 8].astype(np.uint64)
    order = np.lexsort((second, first, group))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in (group, first, second)], axis=0)
    # Deep: a blind trie over the strings that begin alike, branching only where they differ.
    for depth in [*range(16, LENGTH - 8, 8), LENGTH - 8]:
        node = np.cumsum(new) - 1
        alike = np.bincount(node)[node] > 1
        if not alike.any():
            break
        at = np.flatnonzero(alike)
        key = eight[start[order[at]] + depth].astype(np.uint64)
        head = np.flatnonzero(new[at])
        differs = np.logical_or.reduceat(key != np.repeat(key[head], np.diff(np.append(head, len(at)))), head)
        branch = np.repeat(differs, np.diff(np.append(head, len(at))))
        at, key = at[branch], key[branch]
        if len(at):
            turn = np.lexsort((key, node[at]))
            order[at], key = order[at[turn]], key[turn]
            new[at[1:]] |= key[1:] != key[:-1]
    return order, np.cumsum(new) - 1


def _repeated(table: pa.Table) -> pa.Table:
    """Byte ranges (key, mark, start, end) of strings that an earlier place has too."""
    known = table.filter(pc.is_null(table["bytes"])).select([*KEY, "start", "end"])
    table = table.filter(pc.is_valid(table["bytes"])).combine_chunks()
    if not len(table):
        return known
    texts = table.column("bytes").combine_chunks().cast(pa.large_binary())
    anchor, key, mark, place = (table.column(c).to_numpy() for c in ("anchor", *KEY, "start"))
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    count = np.diff(ends) - LENGTH + 1
    age = np.empty(len(key), np.int64)
    age[np.lexsort((place, mark, key, mark >= 0))] = np.arange(len(key))
    # Equal strings begin alike, so an anchor with very many strings is sorted part by part.
    parts = int(count.sum()) // SORTED_STRINGS + 1
    dealt: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(parts)]
    for block in range(0, len(count), GROUP_ROWS):
        own = count[block : block + GROUP_ROWS]
        row = np.repeat(np.arange(block, block + len(own), dtype=np.int32), own)
        step = (np.arange(len(row)) - np.repeat(np.cumsum(own) - own, own)).astype(np.int32)
        part = mix(_eights(data)[ends[row] + step].astype(np.uint64)) % np.uint64(parts)
        for i in range(parts):
            dealt[i].append((row[part == i], step[part == i]))
    hits = [np.zeros(0, np.int64)]
    while dealt:
        row, step = (np.concatenate(x) for x in zip(*dealt.pop(), strict=True))
        if len(row):
            order, same = sort_strings(data, ends[row] + step, anchor[row])
            # Among equal strings the earliest stays.
            when = (age[row] * 128 + step)[order]
            later = order[when > np.minimum.reduceat(when, np.flatnonzero(np.diff(same, prepend=-1)))[same]]
            hits.append(row[later].astype(np.int64) * 128 + step[later])
    hit = np.sort(np.concatenate(hits))
    row, step = np.divmod(hit, 128)
    begin = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
    last = np.append(begin[1:], len(hit))[: len(begin)] - 1
    at = place[row[begin]] + step[begin]
    return pa.concat_tables([known, pa.table({"key": key[row[begin]], "mark": mark[row[begin]], "start": at, "end": at + last - begin + LENGTH})])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        rows = []
        for name, packed, whole, ranges in zip(*(batch.column(c) for c in ("doc_id", "text", "copy", "ranges")), strict=True):
            text = unpack.decompress(packed.as_py())
            spans: list[list[int]] = []
            for r in [{"start": 0, "end": len(text)}] if whole.as_py() else sorted(ranges.as_py() or [], key=lambda r: r["start"]):
                if spans and r["start"] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], r["end"])
                else:
                    spans.append([r["start"], r["end"]])
            edges = [0, *(x for s in spans for x in s), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((name.as_py(), len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        columns = list(zip(*rows, strict=True)) or [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept bytes of every row of ``docs`` (doc_id, text).

    Earlier means in a document with smaller doc_id, or further ahead in the same one. Documents without
    id come last. Rows that repeat a doc_id are one document if their texts are equal; else the order of
    their hashes decides. Null texts are empty. A task that runs again must find its rows in the same
    order, as it does in a table read from files.
    """
    staging = Staging(spark, "repeats")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("hash", F.md5("text"))
    half = lambda at: F.conv(F.substring("hash", at, 15), 16, 10).cast("long")
    keyed = docs.withColumn("key", F.coalesce("doc_id", half(16))).withColumn("mark", F.when(F.col("doc_id").isNull(), half(1)).otherwise(F.bitwise_not(half(1))))
    # Equal texts after the first are copies as a whole. Their marks differ only between those with and without id.
    marks = staging.save(keyed.select(*KEY, "hash", F.octet_length("text").alias("size")).distinct())
    first = marks.groupBy("hash").agg(F.min(F.struct("mark", "key")).alias("first"))
    copies = staging.save(marks.join(first, "hash").where((F.struct("mark", "key") > F.col("first")) & (F.col("size") >= LENGTH)).select(*KEY, F.lit(True).alias("copy")))

    near = Window.partitionBy("anchor", F.greatest("deal", F.lit(1))).orderBy(*KEY, "strings")
    found = keyed.select(*KEY, "text").mapInArrow(_anchored, "anchor long, key long, mark long, strings long, deal int")
    twice = (F.col("deal") > 0) | F.lag("key").over(near).isNotNull() | F.lead("key").over(near).isNotNull()
    # A row that the table repeats is searched once.
    place = F.struct(*KEY, "strings")
    shared = found.withColumn("twice", twice & ~F.lag(place).over(near).eqNullSafe(place)).where("twice").drop("twice").join(copies.select(*KEY), KEY, "left_anti")
    by_doc = staging.save(shared.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "strings")).alias("places")))

    packed = keyed.select("doc_id", *KEY, "text").mapInArrow(_packed, "doc_id long, key long, mark long, text binary")
    once = packed.select(*KEY, "text", F.lag("key").over(Window.partitionBy(*KEY).orderBy(*KEY)).isNull().alias("once")).where("once").drop("once")
    rows = by_doc.agg(F.sum(F.size("places"))).first()[0] or 0
    each = by_doc.select(F.explode("places").alias("place")).groupBy("place.anchor").agg(F.count("*").alias("n"), F.sum(F.col("place.strings") % 128).alias("strings"))
    common = each.where(F.col("n") > max(COMMON_ROWS, rows // MOST_COMMON)).toPandas()
    around = once.join(by_doc.hint("merge"), KEY).select(*KEY, "text", "places").mapInArrow(
        _around(common["anchor"].to_numpy(np.int64)), "anchor long, key long, mark long, start long, end long, bytes binary"
    )
    groups = 1 + (rows + int(common["strings"].sum())) // GROUP_ROWS
    ranges = around.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups))).applyInArrow(_repeated, "key long, mark long, start long, end long")
    removed = staging.save(ranges.groupBy(*KEY).agg(F.collect_list(F.struct("start", "end")).alias("ranges")))
    judged = packed.join(removed.hint("merge"), KEY, "left").join(copies, KEY, "left")
    return judged.select("doc_id", "text", F.coalesce("copy", F.lit(False)).alias("copy"), "ranges").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that the corpus has earlier."""
    return remove_repeats(spark, spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
