"""Primary-key checks and latest-row-per-key reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """A batch holds NULL or repeated keys and would break the table's primary key."""


def key_violations(df: DataFrame, keys: str | list[str]) -> DataFrame:
    """Keys that are NULL or occur more than once, with their number of rows."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where(any_null | (F.col("n_rows") > 1))


def assert_unique_keys(df: DataFrame, keys: str | list[str], what: str = "batch") -> None:
    """Refuse ``df`` when a key is NULL or repeated; only a few offenders reach the driver."""
    bad = key_violations(df, keys).take(5)
    if bad:
        shown = ", ".join(str(tuple(r)) for r in bad)
        raise KeyViolation(f"{what} has NULL or repeated keys {keys}: {shown}")


def latest_per_key(
    df: DataFrame,
    keys: str | list[str],
    order_by: list[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    The state a series of one-row upserts leaves, computed in one pass. It is an
    aggregate (``max_by`` over a struct), so each task reduces its own rows before
    the shuffle and a key holding a third of the input costs one row per task,
    not one giant sorted group. ``order_by`` must be unique within a key (include
    a tie-breaker such as the request id). ``count_as`` adds the number of input
    rows per key; deduplicate the input first when copies must count once.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    values = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in values])
    order = F.struct(*[F.col(c) for c in order_by])
    aggs = [F.max_by(packed, order).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in values], *([count_as] if count_as else [])
    )
