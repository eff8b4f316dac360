"""Benchmark passages in corpus texts, found also when edited.

Edit distance over words is turned into Hamming distance: a random walk reads a passage, staying on a
word or moving on as a coin tossed for (step, word) says, and writes one word for each step. Walks
over two similar passages meet again soon after each edit, so most of what they write agrees. A few
steps sampled from such a walk are a hash key that edited copies share with fair probability;
repeated samples from several walks bring the recall to its target. Passages that agree with an item
in a key are verified by their exact edit distance.

Windows of an item's size are laid wherever three words in a row stand in the item. No passage within
the allowed edits can do without such a run (the edits are fewer than its gaps), so this loses none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging
from tidemark.llm.words import Texts, hashes, mix, slices, spans

SEED = 3
SHORTEST = 5  # items up to this size must be there word for word
BLOCK_BYTES = 16 << 20  # of items that a task holds at a time, about
PERCENT = 80
WALKS = 4
SAMPLES = 10  # keys from each walk
SAMPLED = 2  # steps in a key

APART = np.array([not (chr(b).isalnum() or b >= 0x80) for b in range(256)])
APART[0x80:] = False


# Scripts without blanks, of which each sign counts as a word: Thai and Lao, and kana and Chinese signs.
_SIGNS = [(0xE0B880, 0xE0BBBF), (0xE38180, 0xE9BFBF), (0xEFA480, 0xEFAFBF)]


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte and byte after of each word."""
    row, start, end = spans(texts, APART)
    lead = np.flatnonzero(texts.data[:-2] >= 0xE0) if len(texts.data) > 2 else np.zeros(0, np.int64)
    sign = texts.data[lead].astype(np.int64) << 16 | texts.data[np.minimum(lead + 1, len(texts.data) - 1)].astype(np.int64) << 8 | texts.data[np.minimum(lead + 2, len(texts.data) - 1)]
    alone = lead[np.any([(sign >= low) & (sign <= high) for low, high in _SIGNS], axis=0)]
    if not len(alone):
        return row, start, end
    cuts = np.unique(np.concatenate((alone, alone + 3)))
    start, end = np.union1d(start, np.setdiff1d(cuts, end)), np.union1d(end, np.setdiff1d(cuts, start))
    return np.searchsorted(texts.offsets, start, "right") - 1, start, end


def allowed_edits(n_words: int, percent: int = PERCENT) -> int:
    """Words that may be changed, added or left out; short items must be there as they are."""
    return n_words * (100 - percent) // 100 if n_words > SHORTEST else 0


def passage_distance(item: list[int], words: list[int]) -> tuple[int, int]:
    """Least edit distance of ``item`` to any run within ``words``, and where the first best run ends."""
    masks: dict[int, int] = {}
    for i, w in enumerate(item):
        masks[w] = masks.get(w, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score, best = full, 0, len(item), (len(item), 0)
    for at, w in enumerate(words):
        match = masks.get(w, 0)
        x = match | down
        d = (((match & up) + up) ^ up) | match | down
        more, less = down | ~(d | up) & full, up & d
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        up, down = (less | ~(x | more)) & full, more & x
        best = min(best, (score, at + 1))
    return best


class Benchmark:
    """Items as word numbers with their runs and walk keys; its size is that of the benchmark."""

    def __init__(self, items: list[tuple[object, str]], percent: int = PERCENT, seed: int = 7):
        found = []
        for name, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            _, start, end = _words(Texts(0, data, np.array([0, len(data)])))
            if len(start) >= SEED:
                found.append((name, hashes(data, start, end, lower=True)))
        self.names = [name for name, _ in found]
        self.vocabulary = np.unique(np.concatenate([h for _, h in found] or [np.zeros(0, np.uint64)]))
        self.words = [self.numbers(h) for _, h in found]
        self.size = np.array([len(w) for w in self.words], np.int64)
        self.edits = np.array([allowed_edits(len(w), percent) for w in self.words], np.int64)
        runs = [(c, i, q) for i, w in enumerate(self.words) for q, c in enumerate(self.runs(w))]
        table = np.array(sorted(runs), np.int64).reshape(-1, 3)
        self.run, self.run_item, self.run_at = table.T
        chance = np.random.default_rng(seed)
        self.coins = chance.integers(0, 1 << 63, (WALKS, 2 * max(self.size, default=1)), dtype=np.uint64)
        self.sampled = chance.random((WALKS, SAMPLES, SAMPLED))
        self.laid = np.concatenate([*self.words, np.zeros(1, np.int64)])
        starts = np.cumsum(self.size) - self.size
        self.keys = self.walk_keys(self.laid, starts, starts + self.size, np.arange(len(self.words)))

    def numbers(self, hashed: np.ndarray) -> np.ndarray:
        """Number of each word, from 1; 0 for words that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashed), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashed), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashed, at + 1, 0)

    def runs(self, numbers: np.ndarray) -> np.ndarray:
        """A code for each three words in a row; -1 if an item has not all of them."""
        a, b, c = (numbers[i : len(numbers) - SEED + 1 + i] for i in range(SEED))
        base = len(self.vocabulary) + 1
        return np.where((a > 0) & (b > 0) & (c > 0), (a * base + b) * base + c, -1)

    def walk_keys(self, words: np.ndarray, start: np.ndarray, end: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Keys (window, walk and sample) of the windows ``start`` to ``end``, sampled as for ``item``."""
        steps = 2 * self.size[item]
        out = np.zeros((len(start), WALKS, SAMPLES), np.uint64)
        for walk in range(WALKS):
            at, written = start.copy(), np.zeros((int(steps.max(initial=0)), len(start)), np.int32)
            for step in range(len(written)):
                word = np.where(at < end, words[np.minimum(at, len(words) - 1)], 0)
                written[step] = word
                at += (mix(word.astype(np.uint64) ^ self.coins[walk, step]) & np.uint64(1)).astype(np.int64)
            for sample in range(SAMPLES):
                for share in self.sampled[walk, sample]:
                    chosen = written[(share * steps).astype(np.int64), np.arange(len(start))]
                    out[:, walk, sample] = out[:, walk, sample] * np.uint64(1_000_003) + chosen.astype(np.uint64)
        return out.reshape(len(start), WALKS * SAMPLES)

    def passages(self, texts: Texts) -> list[tuple[int, int, int, int, int]]:
        """(row, item, first byte, byte after, distance) of every passage in a slice of texts."""
        row, first, last = _words(texts)
        if not len(row) or not self.names:
            return []
        words = self.numbers(hashes(texts.data, first, last, lower=True))
        codes = self.runs(words)
        here = np.flatnonzero(codes >= 0)
        low, high = np.searchsorted(self.run, codes[here]), np.searchsorted(self.run, codes[here], "right")
        times = high - low
        which = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        here = np.repeat(here, times)
        begin, end = np.searchsorted(row, row[here]), np.searchsorted(row, row[here], "right")
        item, start = self.run_item[which], np.maximum(here - self.run_at[which], begin)
        windows = np.unique(np.stack((item, start, np.minimum(start + self.size[item], end)), 1), axis=0) if len(here) else np.zeros((0, 3), np.int64)
        found, done = [], {}
        for block in range(0, len(windows), 1 << 14):
            item, start, end = windows[block : block + (1 << 14)].T
            alike = (self.walk_keys(words, start, end, item) == self.keys[item]).any(1)
            for i, s in zip(item[alike].tolist(), start[alike].tolist(), strict=True):
                if s < done.get((row[s], i), 0):
                    continue
                slack = int(self.edits[i])
                low, high = max(s - slack, int(np.searchsorted(row, row[s]))), min(s + int(self.size[i]) + slack, int(np.searchsorted(row, row[s], "right")))
                own, near = self.words[i].tolist(), words[low:high].tolist()
                distance, stop = passage_distance(own, near)
                if distance <= slack:
                    length = passage_distance(own[::-1], near[:stop][::-1])[1]
                    found.append((int(row[s]), i, int(first[low + stop - length]), int(last[low + stop - 1]), distance))
                    done[row[s], i] = low + stop
        return found


def _searched(benchmark: Benchmark):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                found = benchmark.passages(texts)
                row, item, start, end, distance = np.array(found, np.int64).reshape(-1, 5).T
                offsets = texts.offsets[row]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(texts.first + row)), pa.array([benchmark.names[i] for i in item], pa.int64()), *(pa.array(x) for x in (start - offsets, end - offsets, distance))],
                    ["doc_id", "item_id", "start_byte", "end_byte", "distance"],
                )

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Where texts of ``docs`` (doc_id, text) hold an item of ``benchmark`` (item_id, text), one row for each place.

    Words are runs of letters and digits in any case; in scripts without blanks, single signs. A passage
    may differ from its item in up to 100 - ``percent`` of 100 words; items of up to five words must be
    there as they are. One or two words are no sign of a leak and not looked for. Null texts hold none.
    A large benchmark is searched in blocks of items, one after the other, so that no task holds it all.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // BLOCK_BYTES)
    found, staging = [], Staging(docs.sparkSession, "passages")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        part = docs.mapInArrow(_searched(Benchmark(list(map(tuple, rows)), percent)), "doc_id long, item_id long, start_byte long, end_byte long, distance long")
        found.append(staging.save(part) if blocks > 1 else part)
    return reduce(DataFrame.union, found)


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that the corpus gives away, with the documents and places."""
    return find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
