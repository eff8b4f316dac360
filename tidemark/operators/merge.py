"""Keyed merges on immutable tables, expressed as joins and aggregates.

Plain Parquet has no MERGE, DELETE or primary key, so a keyed write is computed as
the table's next state and committed in one write (see :mod:`tidemark.store`).

* :func:`upsert` inserts new keys and overwrites every non-key column of existing
  ones; the source always wins, even with NULLs or an older timestamp.
* :func:`delete_by_keys` removes rows whose key appears in another table; NULL
  keys never match (``left_anti`` on equality, unlike ``NOT IN``).
* :func:`replace_by_keys` deletes the batch's keys, then inserts every batch row.
  With unique batch keys it is the same operation as :func:`upsert`.
* :func:`upsert_newer` lets a source row replace a stored one only when it is
  newer by a version key, so late or replayed input never moves a key backwards.

Every join here is an equi-join on the key. Both sides are unique by key, so no
key is hot; AQE turns the join into a broadcast when the source turns out small
at run time, and into a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_list(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def delete_by_keys(target: DataFrame, key_rows: DataFrame, keys: str | list[str]) -> DataFrame:
    """Rows of ``target`` whose key is not among ``key_rows``' keys."""
    keys = _key_list(keys)
    return target.join(key_rows.select(*keys), on=keys, how="left_anti")


def deleted_rows(target: DataFrame, key_rows: DataFrame, keys: str | list[str]) -> DataFrame:
    """Rows of ``target`` that :func:`delete_by_keys` would remove."""
    keys = _key_list(keys)
    return target.join(key_rows.select(*keys), on=keys, how="left_semi")


def replace_by_keys(target: DataFrame, source: DataFrame, keys: str | list[str]) -> DataFrame:
    """Delete every key of ``source`` from ``target``, then insert every ``source`` row."""
    return delete_by_keys(target, source, keys).unionByName(source.select(*target.columns))


def upsert(target: DataFrame, source: DataFrame, keys: str | list[str]) -> DataFrame:
    """Insert new keys and overwrite all non-key columns of existing keys.

    ``source`` must be unique by key (see :func:`tidemark.operators.keys.assert_unique_keys`).
    """
    return replace_by_keys(target, source, keys)


def upsert_newer(
    target: DataFrame,
    source: DataFrame,
    keys: str | list[str],
    version: list[str],
    applied: str,
) -> DataFrame:
    """Upsert where, per key, the row with the greatest ``version`` wins; ``source`` may hold several rows per key.

    Rows whose ``applied`` column is NULL (rows stored before versions were
    tracked) rank below every versioned row, whatever their version columns say;
    on a tie the source wins, so replaying a batch changes nothing. One shuffle by
    key with a partial aggregate; ``source`` needs the columns of ``target``.
    """
    keys = _key_list(keys)
    cols = target.columns
    tagged = target.select(*cols, F.lit(0).alias("_side")).unionByName(
        source.select(*cols, F.lit(1).alias("_side"))
    )
    rank = F.struct(F.col(applied).isNotNull(), *[F.col(v) for v in version], F.col("_side"))
    values = [c for c in cols if c not in keys]
    packed = F.struct(*[F.col(c) for c in values])
    return (
        tagged.groupBy(*keys)
        .agg(F.max_by(packed, rank).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
        .select(*cols)
    )


def change_summary(target: DataFrame, source: DataFrame, keys: str | list[str]) -> DataFrame:
    """One row: keys the upsert updates, inserts and leaves untouched, and the size after.

    A single full outer join of the two key sets, counted in one aggregate.
    """
    keys = _key_list(keys)
    t = target.select(*keys).withColumn("_t", F.lit(True))
    s = source.select(*keys).withColumn("_s", F.lit(True))
    both = t.join(s, on=keys, how="full_outer")
    return both.agg(
        F.count_if(F.col("_t") & F.col("_s")).alias("n_updated"),
        F.count_if(F.col("_t").isNull() & F.col("_s")).alias("n_inserted"),
        F.count_if(F.col("_t") & F.col("_s").isNull()).alias("n_untouched"),
    ).select(
        "n_updated",
        "n_inserted",
        "n_untouched",
        (F.col("n_updated") + F.col("n_inserted") + F.col("n_untouched")).alias("n_after"),
    )
