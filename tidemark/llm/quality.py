"""Quality rules with host verdicts: text rules by document, failure rates by host, verdicts back to documents.

Each document is measured and judged by two rules. Failures are then counted by host. A host with few
documents says little, so its rate is drawn towards the corpus with a beta prior whose two parameters
are fitted to the hosts themselves (by moments). A host whose shrunk rate reaches ``host_limit``
takes its remaining documents with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging
from tidemark.llm.words import Texts, hashes, shingles, slices, spans, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_LEAD = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a code point
_LINE_END = np.zeros(256, bool)
_LINE_END[ord("\n")] = True


def _within(marks: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(marks)))
    return total[end] - total[start]


def _repeated(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (earlier, later) of neighbours among a text's equal keys."""
    order = np.lexsort((key, row))
    same = (row[order][1:] == row[order][:-1]) & (key[order][1:] == key[order][:-1])
    return order[:-1][same], order[1:][same]


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The measures of each text of a slice."""
    rows = len(texts.offsets) - 1
    found = words(texts)
    count = lambda row, weights=None: np.bincount(row, weights, rows).astype(np.int64)
    out = {"n_words": count(found.row), "word_chars": count(found.row, _within(_LEAD[texts.data], found.start, found.end))}
    out["n_symbols"] = _within(_SYMBOL[texts.data], texts.offsets[:-1], texts.offsets[1:]).astype(np.int64)

    # Lines that hold a word: equal lines of a text have equal hashes of all their bytes.
    row, start, end = spans(texts, _LINE_END)
    filled = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    row, key = row[filled], hashes(texts.data, start[filled], end[filled])
    out["n_dup_lines"] = count(row[_repeated(row, key)[1]])

    # Words in windows that the text holds twice or more, each counted once.
    key, first = shingles(found, WINDOW)
    twice = np.zeros(len(key), bool)
    for copies in _repeated(found.row[first], key):
        twice[copies] = True
    covered = np.zeros(len(found.row) + 1, np.int64)
    np.add.at(covered, first[twice], 1)
    np.add.at(covered, first[twice] + WINDOW, -1)
    out["n_repeat_words"] = count(found.row[np.cumsum(covered)[:-1] > 0])
    return out


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [measure(texts) for texts in slices(batch.column("text"))]
        columns = [pa.array(np.concatenate([p[m] for p in parts]) if parts else [], pa.int64()) for m in MEASURES]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("host"), *columns], ["doc_id", "host", *MEASURES])


def document_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host and the measures of every whole text; a null text has no words."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col(host).cast("string").alias("host")).mapInArrow(
        _measured, "doc_id long, host string, " + ", ".join(f"{m} long" for m in MEASURES)
    )


def breaks_rules(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Too short, or too much of the text repeats itself."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def host_rates(judged: DataFrame) -> DataFrame:
    """host, n_docs, n_failed and the rate shrunk by the beta prior that the hosts' own rates fit.

    The prior's mean is the corpus rate; its weight (in documents) follows from how far the hosts'
    rates spread beyond what chance gives. Hosts that differ by chance alone all get the corpus rate.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    n, x = F.col("n_docs").cast("double"), F.col("n_failed").cast("double")
    # Sums over hosts with p = sum x / sum n: the between-host variance by moments.
    total = hosts.agg(
        F.sum(n).alias("n"), F.sum(x).alias("x"), F.count("*").alias("k"), F.sum(n * n).alias("nn"), F.sum(x * x / n).alias("xx")
    )
    p = F.col("x") / F.col("n")
    between = (F.col("xx") - p * F.col("x") - (F.col("k") - 1) * p * (1 - p)) / F.greatest(F.col("n") - F.col("nn") / F.col("n"), F.lit(1e-9))
    prior = total.select(p.alias("rate"), F.when(between > 0, F.greatest(p * (1 - p) / F.greatest(between, F.lit(1e-12)) - 1, F.lit(0.0))).otherwise(F.lit(1e12)).alias("weight")).first()
    rate, weight = (prior["rate"] or 0.0, prior["weight"]) if prior["weight"] is not None else (0.0, 1.0)
    return hosts.withColumn("fail_rate", (x + rate * weight) / (n + weight))


def judge_documents(spark: SparkSession, docs: DataFrame, host: str = "source", host_limit: float = 0.5) -> DataFrame:
    """Measures, own verdict, the host's shrunk failure rate and the final verdict for every document.

    ``docs`` needs doc_id, text and the host's column; others are ignored. Documents without a host are
    judged by their own text alone. Repeated rows are judged each; a null text has no words and fails.
    """
    # The measures feed both the host counts and the result: they are written once.
    judged = Staging(spark, "quality").save(document_measures(docs, host).withColumn("base_failed", breaks_rules()))
    rates = host_rates(judged.where(F.col("host").isNotNull())).select("host", "fail_rate")
    return judged.join(rates, "host", "left").select(
        "doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & (F.coalesce("fail_rate", F.lit(0.0)) < host_limit)).alias("kept"), "host", "fail_rate"
    )


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents of the corpus pass the text rules and come from a host that mostly does."""
    return judge_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
