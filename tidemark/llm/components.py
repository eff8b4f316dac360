"""Connected components of links between rows, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging


def _towards(links: DataFrame) -> DataFrame:
    """Each ``a`` with its smallest neighbour, itself included."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def components(links: DataFrame, staging: Staging) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest node reachable.

    Links are moved to ever smaller neighbours until each component is a star around its smallest
    node (the alternating large-star and small-star steps). A round only aggregates and joins, so
    that a node with very many links is split like any other skewed join key.
    """
    at = staging.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = at.union(at.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large step: larger neighbours move to the smallest one.
        large = both.join(_towards(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = staging.save(large.where("a <> b").distinct())
        # Small step: a node and its smaller neighbours move to the smallest of them.
        least = _towards(large)
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = staging.save(small.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        now = small.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        for done in (at, large):
            staging.drop(done)
        at = small
        if now == state:
            break
        state = now
    return at.select(F.col("a").alias("node"), F.col("b").alias("component")).union(at.select("b", "b").distinct())
