"""Staging and mart tables kept in an external relational database, read and written over JDBC.

Reads are split into parallel slices on a numeric column (or a list of
predicates), so every row comes back exactly once. Writes go through a scratch
table: Spark writes the batch in parallel with ``df.write.jdbc``, then one
set-based statement merges it into the target by key inside the database, and
the scratch table is dropped. Values travel as bound values, never pasted into
statement text, so apostrophes and Unicode round-trip unchanged, and a failed
merge leaves the target as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

REQUIRED_OPTIONS = ("url", "user", "password", "driver")


class MissingConnectionOptions(ValueError):
    """Connection options are missing or empty; the message names every one of them."""


def check_options(options: dict[str, str | None]) -> dict[str, str]:
    missing = [k for k in REQUIRED_OPTIONS if not (options.get(k) or "").strip()]
    if missing:
        raise MissingConnectionOptions(f"missing or empty connection options: {', '.join(missing)}")
    return {k: v for k, v in options.items() if v is not None}


def read_jdbc(
    spark: SparkSession,
    options: dict[str, str | None],
    table: str,
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read ``table`` in parallel slices; options are checked before any connection is made.

    Give ``column``/``lower``/``upper`` for range slices on a numeric column, or
    ``predicates`` (mutually exclusive conditions covering every row, e.g. on a
    hash of the key) for any other key.
    """
    opts = check_options(options)
    props = {k: v for k, v in opts.items() if k != "url"}
    if predicates:
        return spark.read.jdbc(opts["url"], table, predicates=predicates, properties=props)
    if column is not None:
        return spark.read.jdbc(
            opts["url"], table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=props
        )
    return spark.read.jdbc(opts["url"], table, properties=props)


def merge_statement(target: str, scratch: str, keys: list[str], columns: list[str]) -> str:
    """ANSI ``MERGE`` of the scratch table into the target: the batch always wins."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    cols = ", ".join(columns)
    values = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {target} t USING {scratch} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"
    )


def _execute(spark: SparkSession, options: dict[str, str], statements: list[str]) -> None:
    """Run statements on one JDBC connection in one transaction (on the Spark driver)."""
    jvm = spark._jvm
    jvm.java.lang.Class.forName(options["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(options["url"], options["user"], options["password"])
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def write_jdbc(
    df: DataFrame,
    options: dict[str, str | None],
    table: str,
    keys: list[str],
    mode: str = "upsert",
    column_types: str | None = None,
) -> None:
    """Append to, upsert into, or replace ``table`` in the database.

    ``upsert`` writes ``df`` to a scratch table in parallel, merges it into
    ``table`` in one statement and drops the scratch table.
    """
    opts = check_options(options)
    props = {k: v for k, v in opts.items() if k != "url"}
    if mode in ("append", "overwrite"):
        df.write.jdbc(opts["url"], table, mode=mode, properties=props)
        return
    if mode != "upsert":
        raise ValueError(f"unknown mode {mode!r}")
    scratch = f"{table}_batch_{uuid.uuid4().hex[:8]}"
    writer = df.write
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(opts["url"], scratch, mode="overwrite", properties=props)
    try:
        _execute(df.sparkSession, opts, [merge_statement(table, scratch, keys, df.columns)])
    finally:
        _execute(df.sparkSession, opts, [f"DROP TABLE {scratch}"])
