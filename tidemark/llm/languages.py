"""Languages of multilingual texts: a mixture of language models, fitted to each document by EM.

Letter trigrams are counted by language on labelled documents. Every word of a text then has a
likelihood in each language, and expectation-maximisation finds the share of words that each
language wrote. A language stays in a document's mixture only if it raises the log likelihood by more
than half the log of the number of words (the Bayesian information criterion).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import Texts, slices

BUCKETS = 1 << 16
SMOOTHING = 0.05
UNKNOWN = "und"
NO_LETTERS = 0x34000  # from here on Unicode has no letters
DOCS_PER_LANGUAGE = 5000
ROUNDS = 8


class LanguageModel(NamedTuple):
    """``log_share[bucket, language]``: log probability of a trigram bucket in each language."""

    languages: list[str]
    log_share: np.ndarray


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Lower-case code point of each letter, 0 for everything else."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(NO_LETTERS + 1)], np.uint32)


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every letter: its text's row, whether it begins a word, and the bucket of it and its neighbours."""
    points = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))[texts.offsets]
    letters = np.zeros(len(points) + len(ends) + 1, np.uint32)  # a gap before each text, so that words end there
    rows = np.searchsorted(ends, np.arange(len(points)), "right") - 1
    at = np.arange(len(points)) + rows + 1
    letters[at] = _folded()[np.minimum(points, NO_LETTERS)]
    here = at[letters[at] > 0]
    before, letter, after = letters[here - 1], letters[here], letters[here + 1]
    code = (before * np.uint32(0x9E3779B1) ^ letter * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return rows[letters[at] > 0], before == 0, code >> np.uint32(16)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        for texts in slices(batch.column("text")):
            rows, _, code = _trigrams(texts)
            spoken = languages[texts.first + rows]
            for language in set(languages[texts.first : texts.first + len(texts.offsets) - 1]):
                counts[language] = counts.get(language, 0) + np.bincount(code[spoken == language], minlength=BUCKETS)
    for language, count in counts.items():
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(some), pa.string()), pa.array(some, pa.int64()), pa.array(count[some], pa.int64())], ["lang", "bucket", "n"])


def learn_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Trigram shares by language from labelled documents (doc_id, text, lang).

    At most about ``docs_per_language`` documents of each language are read, chosen by a hash of doc_id.
    The model takes 256 kB for each language. Rows without text or label are ignored.
    """
    labelled = labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    share = (F.xxhash64("doc_id") % 1_000_000 + 1_000_000) % 1_000_000 * F.col("n") < docs_per_language * 1_000_000
    # One row a language, far less than the model below holds of each, so the texts stay where they are.
    counts = labelled.join(F.broadcast(sizes), "lang").where(share).select("text", "lang").mapInArrow(_counted, "lang string, bucket long, n long")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(rows.column("lang").to_pylist(), object)
    languages = sorted(set(names))
    seen = np.zeros((BUCKETS, max(len(languages), 1)))
    for i, language in enumerate(languages):
        own = names == language
        seen[rows.column("bucket").to_numpy()[own], i] = rows.column("n").to_numpy()[own]
    return LanguageModel(languages, np.log((seen + SMOOTHING) / (seen + SMOOTHING).sum(0)).astype(np.float32))


def mixtures(model: LanguageModel, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language shares (they sum to 1) and whether it has letters."""
    n, k = len(texts.offsets) - 1, len(model.languages)
    rows, begins, code = _trigrams(texts)
    shares, lettered = np.zeros((n, max(k, 1)), np.float32), np.bincount(rows, minlength=n) > 0
    if not len(rows) or not k:
        return shares, lettered
    first = np.flatnonzero(begins)
    fits = np.add.reduceat(model.log_share[code], first)
    top = fits.max(1, keepdims=True)
    fits = np.exp(np.maximum(fits - top, -60))
    word_row = rows[first]
    bounds = np.flatnonzero(np.diff(word_row, prepend=-1))
    here, size = word_row[bounds], np.diff(np.append(bounds, len(word_row)))
    text_of = np.repeat(np.arange(len(here)), size)

    def fitted(start: np.ndarray, rounds: int) -> np.ndarray:
        for _ in range(rounds):
            part = fits * start[text_of]
            part /= part.sum(1, keepdims=True) + 1e-38
            start = np.add.reduceat(part, bounds) / size[:, None]
        return start

    found = fitted(np.full((len(here), k), 1 / k, np.float32), ROUNDS)
    # Log likelihood with the 1, 2, ... largest languages alone.
    order = np.argsort(-found, 1, kind="stable")
    sizes = np.take_along_axis(found, order, 1)
    reached = np.cumsum(np.take_along_axis(fits, order[text_of], 1) * sizes[text_of], 1)
    gain = np.add.reduceat(np.log(reached + 1e-38), bounds) - size[:, None] * np.log(np.cumsum(sizes, 1))
    best = np.argmax(gain - 0.5 * np.log(size + 1)[:, None] * np.arange(1, k + 1), 1)
    chosen = np.zeros_like(found)
    np.put_along_axis(chosen, order, np.where(np.arange(k) <= best[:, None], sizes, 0), 1)
    chosen = fitted(chosen / chosen.sum(1, keepdims=True), 2)
    shares[here] = chosen / chosen.sum(1, keepdims=True)
    return shares, lettered


def _identified(model: LanguageModel):
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                shares, lettered = mixtures(model, texts)
                known = lettered & bool(model.languages)
                best = np.where(known, shares.argmax(1), len(names) - 1)
                score = np.where(known, np.minimum(shares.max(1), 1), 0).astype(float)
                mixed = [{names[i]: float(s[i]) for i in np.flatnonzero(s > 0)} for s in shares]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(texts.first, len(best)) for c in batch.schema.names), pa.array(names[best], pa.string()), pa.array(score), pa.array([list(m.items()) for m in mixed], pa.map_(pa.string(), pa.float64()))],
                    [*batch.schema.names, "lang_pred", "score", "mixture"],
                )

    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred (the largest language), score (its share of the words) and mixture (all shares).

    Texts that are null or have no letter are ``und`` with score 0, as is everything if no language
    was learned. Only the column text is read; columns named like the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "mixture").withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(_identified(model), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", lang_pred string, score double, mixture map<string, double>")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")
