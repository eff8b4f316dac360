"""Approximate answers stay within their stated error of brute-force exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.functions.calendar import calendar_date
from tidemark.plans import feed, sketches, users


def test_approx_distinct_users_within_five_percent(spark):
    flat = users.flatten_users(spark.read.parquet(f"{data_dir('sf0.01')}/user_fetches.parquet"))
    approx = {r.run_date: r for r in sketches.approx_distinct_users_daily(flat).collect()}
    exact = flat.groupBy(calendar_date("login_registration_ts").alias("d")).agg(
        F.count_distinct("login_uuid").alias("u"), F.count(F.lit(1)).alias("n")
    )
    errors = []
    for r in exact.collect():
        a = approx[r.d]
        assert a.n_fetches == r.n
        errors.append(abs(a.approx_users - r.u) / r.u)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_lag_quantiles_have_the_right_rank(spark):
    lags = feed.fetch_lags(spark.read.parquet(f"{data_dir('sf0.01')}/user_fetches.parquet"))
    by_day: dict = {}
    for r in lags.select(calendar_date("logical_ts").alias("d"), "lag").collect():
        by_day.setdefault(r.d, []).append(r.lag)
    for r in sketches.approx_fetch_lag_quantiles(lags).collect():
        values = sorted(by_day[r.run_date])
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(x < v for x in values) / len(values)
            hi = sum(x <= v for x in values) / len(values)
            assert lo - 0.01 <= q <= hi + 0.01


def test_heavy_hitters_against_exact_counts(spark):
    flat = users.flatten_users(spark.read.parquet(f"{data_dir('sf0.01')}/user_fetches.parquet"))
    exact = {r.login_uuid: r.n for r in flat.groupBy("login_uuid").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    got = {r.login_uuid: r for r in sketches.heavy_hitters(flat.select("login_uuid").repartition(7), 0.01, 0.001).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.009 * n:
            assert key not in got
    for key, r in got.items():
        assert abs(r.est_fetches - exact[key]) <= 0.001 * n
        assert abs(r.share - r.est_fetches / n) < 1e-9


def test_heavy_hitters_with_a_skewed_key(spark):
    # One key holds a third of all rows; many small keys fill the rest.
    rows = [("hot",)] * 3000 + [(f"k{i % 4000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "login_uuid string").repartition(5)
    got = {r.login_uuid: r.est_fetches for r in sketches.heavy_hitters(df, 0.01, 0.001).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 9
