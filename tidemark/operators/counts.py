"""Daily counts and the day-scoped refresh of the count and per-user marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import calendar_date
from tidemark.operators.merge import delete_by_keys, upsert


def daily_counts(df: DataFrame, ts_col: str = "login_registration_ts", date_col: str = "registration_date") -> DataFrame:
    """``count(*)`` per calendar date of ``ts_col``; days without rows give no row.

    Partial + final hash aggregate: each task sends one row per day it saw.
    """
    return df.groupBy(calendar_date(ts_col).alias(date_col)).agg(F.count(F.lit(1)).cast("int").alias("cnt"))


def days_frame(days: DataFrame, date_col: str = "registration_date") -> DataFrame:
    """Distinct days; Spark picks the join from their size."""
    return days.select(date_col).where(F.col(date_col).isNotNull()).distinct()


def rows_on_days(df: DataFrame, days: DataFrame, ts_col: str = "login_registration_ts", date_col: str = "registration_date") -> DataFrame:
    """Rows of ``df`` whose ``ts_col`` falls on one of ``days`` (a semi-join on the date)."""
    return df.withColumn("_d", calendar_date(ts_col)).join(
        days.select(F.col(date_col).alias("_d")), on="_d", how="left_semi"
    ).drop("_d")


def recount_days(staging: DataFrame, days: DataFrame, date_col: str = "registration_date") -> DataFrame:
    """Counts of the given days from ``staging``; a day without rows gives no row."""
    return daily_counts(rows_on_days(staging, days, date_col=date_col), date_col=date_col)


def refresh_counts(
    stored: DataFrame,
    staging: DataFrame,
    days: DataFrame,
    drop_empty_days: bool = False,
    date_col: str = "registration_date",
) -> DataFrame:
    """Recount ``days`` from ``staging`` into the stored counts, replacing, never adding.

    By default a requested day without staging rows keeps any stored count (the
    scheduled refresh writes nothing for an empty day). With ``drop_empty_days``
    such a day's stored row is removed, so the result equals a full recount of
    every requested day.
    """
    fresh = recount_days(staging, days, date_col)
    if drop_empty_days:
        kept = delete_by_keys(stored, days, date_col)
        return kept.unionByName(fresh.select(*stored.columns))
    return upsert(stored, fresh, date_col)
