"""Token ids in files that give any token without decoding its neighbours (directly addressable codes).

An id is cut into 8-bit chunks. Level 0 holds the lowest chunk of every id, level 1 the next chunk of
those ids that have one, and so on. A bitmap beside each level says which ids go on, and a directory
of running counts gives an id's place in the next level. Small ids take one byte, and reading token i
costs one step for each of its chunks.

A table of segments is such a file: documents in ascending order of doc_id, each segment with its
documents' ids and ends and one block of codes. It is written uncompressed, as the codes are small
already and must be readable at any place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging
from tidemark.llm.tokens import encoder, tokenizer_path

SEGMENT_TOKENS = 1 << 18
STEP = 512  # bits between two entries of a rank directory
SEGMENTS = "part int, segment int, first_token long, n_tokens long, doc_ids array<long>, doc_ends array<long>, codes binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """Codes of unsigned 32-bit ids: for each level its size, chunks, bitmap and rank directory."""
    out, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        ranks = np.concatenate(([0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), STEP), dtype=np.int64)))) if len(more) else np.zeros(1)
        out += [np.array([len(rest)], "<u4").tobytes(), rest.astype(np.uint8).tobytes(), bits.tobytes(), ranks.astype("<u4").tobytes()]
        if not more.any():
            return b"".join(out)
        rest = rest[more] >> np.uint32(8)


class Codes:
    """Random access to the ids that ``encode_ids`` wrote."""

    def __init__(self, data: bytes):
        self.levels, at = [], 0
        while at < len(data):
            n = int.from_bytes(data[at : at + 4], "little")
            sizes = [(n, np.uint8), (-(-n // 8), np.uint8), (-(-n // STEP) + 1, np.dtype("<u4"))]
            at += 4
            level = []
            for size, kind in sizes:
                level.append(np.frombuffer(data, kind, size, at))
                at += size * np.dtype(kind).itemsize
            self.levels.append(level)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def _rank(self, level: int, i: int) -> int:
        """How many of the level's first i ids go on."""
        _, bits, ranks = self.levels[level]
        block = i // STEP
        return int(ranks[block]) + int(np.unpackbits(bits[block * STEP // 8 : -(-i // 8)], count=i - block * STEP, bitorder="little").sum())

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, i + 1)[0])

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end - 1``."""
        ids, here = np.zeros(end - start, np.uint32), np.arange(end - start)
        for level, (chunks, bits, _) in enumerate(self.levels):
            if start >= end:
                break
            ids[here] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            more = np.unpackbits(bits[start // 8 : -(-end // 8)], bitorder="little")[start % 8 : start % 8 + end - start].astype(bool)
            here = here[more]
            start = self._rank(level, start)
            end = start + len(here)
        return ids


def _segments(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, first = TaskContext.get().partitionId(), 0, 0
        encode, close = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        names, texts, size = [], [], 0

        def written() -> pa.RecordBatch:
            ends = np.cumsum([len(t) // 4 for t in texts])
            codes = encode_ids(np.frombuffer(b"".join(texts), "<u4"))
            row = {"part": part, "segment": segment, "first_token": first, "n_tokens": int(ends[-1]), "doc_ids": names, "doc_ends": ends.tolist(), "codes": codes}
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), kinds, strict=True)], list(row))

        for batch in batches:
            for name, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                names.append(name.as_py())
                texts.append(encode(text.as_py() or "") + close)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield written()
                    first, segment, names, texts, size = first + size, segment + 1, [], [], 0
        if names:
            yield written()

    return run


def token_segments(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """The segments of a token file: every whole text (null: empty) followed by ``end_id``, by doc_id.

    Rows without doc_id come first; rows that repeat one follow each other, ordered by text.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(_segments(tokenizer, end_id), SEGMENTS)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            start, ids, ends, codes = (batch.column(c)[row].as_py() for c in ("start", "doc_ids", "doc_ends", "codes"))
            codes, begins = Codes(codes), [0, *ends[:-1]]
            sums = [zlib.crc32(codes.read(a, b).astype("<u4").tobytes()) for a, b in zip(begins, ends, strict=True)]
            begins = np.array(begins, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(start + begins), pa.array(np.array(ends) - begins), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(segments: DataFrame) -> DataFrame:
    """Each document's place in the whole file (start, n_tokens) and the checksum of its ids, read from the codes."""
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    placed = segments.join(parts.select("part", before.alias("before")), "part")
    return placed.select((F.col("before") + F.col("first_token")).alias("start"), "doc_ids", "doc_ends", "codes").mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as a token file and read every document back from it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return read_documents(Staging(spark, "token-file").save(token_segments(docs, tokenizer_path("byte_bpe_50k.json")), compression="none"))
