"""Near copies by signatures, the conversation trie and vector clusters against brute-force versions.

All texts, chat turns and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import subprocess
import sys
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_corpus_operators import SCHEMA, made_up_texts
from tidemark.llm import clustering, conversation_trie, superminhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# -- near copies -------------------------------------------------------------------


def shingle_set(text: str | None) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def linked(texts: dict[int, str | None]) -> dict[int, int]:
    """Smallest id reachable from each, by comparing all pairs."""
    sets, top = {i: shingle_set(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and top[a] != top[b]:
                low, high = sorted((top[a], top[b]))
                top = {i: low if t == high else t for i, t in top.items()}
    return top


def test_components_equal_those_of_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    texts = made_up_texts()
    # Long chains of edits: neighbours are near copies, the ends are not.
    words = [f"w{i}" for i in range(60)]
    for i in range(30):
        words[rng.randrange(60)] = f"x{i}"
        texts.append(" ".join(words))
    texts.append(" ".join(f"long{i}" for i in range(180_000)))  # over a megabyte
    texts.append(texts[-1] + " more")
    rows = [(i * 3, t, "en", None, 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    odd = docs.union(docs.limit(5)).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    expected = linked({r[0]: r[1] for r in rows})
    for blocks in (2000, 7):  # the second cuts groups into many blocks
        monkeypatch.setattr("tidemark.llm.near_copies.BLOCK_SETS", blocks)
        found = superminhash.near_duplicates(spark, odd).collect()
        assert len(found) == len(rows) + 6
        assert {r.doc_id: r.component_id for r in found} == expected | {None: None}
        assert all(r.n_shingles == len(shingle_set(rows[r.doc_id // 3][1])) for r in found if r.doc_id is not None)
    assert superminhash.near_duplicates(spark, docs.limit(0)).count() == 0


def test_signatures_estimate_similarity_better_than_independent_hashes():
    rng, errors = np.random.default_rng(2), []
    for _ in range(300):
        keys = rng.integers(0, 1 << 63, 60, dtype=np.uint64)  # 40 of the 60 are in both sets
        a, b = superminhash.signatures(np.repeat([0, 1], 50), np.concatenate((keys[:50], keys[10:])), 2)
        errors.append((a == b).mean() - 40 / 60)
    independent = math.sqrt(40 / 60 * 20 / 60 / superminhash.PLACES)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.85 * independent


# -- conversations -------------------------------------------------------------------


def trie(sequences: dict[int, tuple]) -> set[tuple]:
    """Every node with its measures, by walking all members' prefixes."""
    members, below = defaultdict(list), defaultdict(set)
    for c, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                below[turns[: d - 1]].add(turns[:d])
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        leaves[node] = sum(leaves[n] for n in below[node]) if below[node] else 1
        saved[node] = own + sum(saved[n] for n in below[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if sequences[c] == node)
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_conversations() -> list[tuple]:
    rng, rows = random.Random(7), []
    for c in range(120):
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            rows.append((c, turn, rng.choice(["user", None]), rng.choice(["yes please", "no", "", None, "a b c"])))
    rows += [(c, t, "user", "the same words") for c in range(200, 260) for t in range(4)]  # one very common conversation
    rows += [(300, None, "user", "before all others"), (300, 0, "user", "x"), (300, 0, "user", "x"), (None, 0, "user", "lost")]
    return rows + [(301, t, "user", f"turn {t}") for t in range(300)]


def rebuilt(rows: list[tuple]) -> dict[int, tuple]:
    own = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            own[c].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    head = {c: zlib.crc32(str(c).encode()) % 4 for c in own}
    return {c: tuple(own.get(c - c % 20, [])[: head[c]] + own[c][head[c] :]) for c in own}


@pytest.mark.parametrize("shard", [200_000, 40, 7])
def test_trie_equals_walking_all_prefixes(spark, scratch, monkeypatch, shard):
    """Small shards cut the trie within openings, and within one conversation."""
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard)
    rows = made_up_conversations()
    spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("path", F.lit("other")).write.parquet(f"{scratch}/conversations.parquet")
    nodes = list(map(tuple, conversation_trie.shared_openings(spark, scratch).collect()))
    assert len(nodes) == len(set(nodes)) and set(nodes) == trie(rebuilt(rows))


@pytest.mark.parametrize("module", ["conversation_trie", "clustering"])
def test_tasks_need_no_module_that_another_task_loaded(module):
    """An executor's first task may be one of these: pyarrow's functions must be there in a new interpreter."""
    subprocess.run([sys.executable, "-c", f"import pyarrow, tidemark.llm.{module}\npyarrow.compute.equal"], check=True)


def test_no_conversations_have_no_trie(spark, scratch):
    spark.createDataFrame([], "conv_id long, turn int, role string, text string").write.parquet(f"{scratch}/conversations.parquet")
    assert conversation_trie.shared_openings(spark, scratch).count() == 0


def test_parentheses_close_where_a_stack_says():
    rng = random.Random(1)
    for n in (1, 40, 3000):
        signs, depth, left = [], 0, n
        while left or depth:
            opens = left and (not depth or rng.random() < 0.55)
            signs.append(1 if opens else -1)
            left, depth = left - bool(opens), depth + signs[-1]
        stack, closes = [], {}
        for i, sign in enumerate(signs):
            if sign > 0:
                stack.append(i)
            else:
                closes[stack.pop()] = i
        opened = np.array(sorted(closes))
        found = conversation_trie.Parentheses(np.array(signs, np.int8)).find_close(opened)
        assert found.tolist() == [closes[i] for i in opened.tolist()]


# -- vectors ---------------------------------------------------------------------------


def plain_clusters(rows: list[tuple]) -> list[tuple]:
    """The same rounds with all distances computed."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    vectors = np.array([v for _, v in kept], np.int64)
    digest = lambda i: hashlib.sha256(f"1:{kept[i][0]}".encode()).hexdigest()
    centroids = vectors[sorted(range(len(kept)), key=digest)[:16]]
    for last in (False, False, False, True):
        distance = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if not last:
            for c in set(nearest.tolist()):
                centroids[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    return sorted((i, int(c), int(d)) for (i, _), c, d in zip(kept, nearest, distance.min(axis=1)))


def test_clusters_equal_those_of_all_distances(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 64))
    rows = [(i, (centres[i % 9] + rng.normal(size=64) * (0.1 if i % 3 else 1)).tolist()) for i in range(700)]
    rows += [(1000 + i, [0.5] * 64) for i in range(300)]  # one very common vector
    rows += [(2000, None), (2001, []), (2002, [0.1] * 63), (2003, [None] + [0.1] * 63), (2004, [math.nan] + [0.1] * 63), (2005, [math.inf] + [0.1] * 63), (2006, [1000.0] * 64)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("other"))
    found, centroids = clustering.cluster_vectors(spark, frame.repartition(5))
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows) and centroids.shape == (16, 64)
    few, centroids = clustering.cluster_vectors(spark, frame.where("vec_id < 3"))
    assert few.count() == 3 and len(centroids) == 3
    assert clustering.cluster_vectors(spark, frame.where("vec_id in (2000, 2001)"))[0].count() == 0


def test_most_vectors_are_decided_by_their_cells():
    rng = np.random.default_rng(6)
    centroids = rng.integers(-300, 300, (16, 64))
    vectors = (centroids[rng.integers(0, 16, 5000)] + rng.integers(-60, 60, (5000, 64))).astype(np.int32)
    edges = np.quantile(vectors, np.linspace(0, 1, 17), axis=0, method="lower").T.astype(np.int64)
    edges[:, -1] += 1
    cells = clustering.Cells(edges)
    found, full = clustering.nearest(vectors, cells.approximate(vectors), cells, centroids)
    assert (found == ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)).all() and full < 500
