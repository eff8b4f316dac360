"""Bounded-error, bounded-memory summaries of the user feed.

* distinct users per day: HyperLogLog++ (``approx_count_distinct``), mergeable
  across tasks, so a day with a hot user costs no more than any other;
* landing-lag quantiles per day: Spark's ``percentile_approx`` (a mergeable
  quantile summary) with rank error ``1 / accuracy``;
* heavy hitters: Spark's ``approx_top_k`` (a mergeable frequent-items sketch).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import calendar_date

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_daily(flat: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day of logical_ts: estimated distinct users and the exact number of valid requests."""
    return flat.groupBy(calendar_date("login_registration_ts").alias("run_date")).agg(
        F.approx_count_distinct("login_uuid", rsd=rsd).cast("double").alias("approx_users"),
        F.count(F.lit(1)).alias("n_fetches"),
    )


def approx_fetch_lag_quantiles(lags: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day of logical_ts: approximate p50, p90 and p99 of the landing lag, and the exact count."""
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (
        lags.groupBy(calendar_date("logical_ts").alias("run_date"))
        .agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
        .select("run_date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "n")
    )


def heavy_hitters(keys: DataFrame, share: float, tolerance: float, key: str = "login_uuid") -> DataFrame:
    """Keys holding at least ``share`` of the rows of ``keys``, with estimated counts.

    Every key with at least ``share``·N rows is returned and none with fewer than
    (``share`` - ``tolerance``)·N; estimates are within ``tolerance``·N of the true
    count. Returns ``key, est_fetches, share`` where share is est_fetches / N.
    """
    least = share - tolerance / 2
    # The sketch errs by at most 3.5 / (counters kept), well below half the tolerance.
    top = F.expr(f"approx_top_k(`{key}`, {math.ceil(1 / least) + 1}, {math.ceil(8 / tolerance)})")
    found = keys.where(F.col(key).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    return (
        found.select("n", F.inline("top").alias("item", "count"))
        .where(F.col("count") >= F.col("n") * least)
        .select(F.col("item").alias(key), F.col("count").cast("double").alias("est_fetches"), (F.col("count") / F.col("n")).alias("share"))
    )
