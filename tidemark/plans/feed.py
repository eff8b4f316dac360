"""Monitoring of the landed feeds: fetch health, lateness, re-deliveries, rejects and heavy users.

Each report parses bodies at most once and drops re-delivered copies only after
projecting rows down to a few small columns, so the shuffle never carries bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import add_hours, calendar_date, micros_between, seconds_between
from tidemark.plans.users import FLAT_USERS_SQL, CHECKED_USER_FETCHES_SQL, check_user_fetches


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """One row per distinct request: logical hour, status and whether the payload is valid."""
    return (
        check_user_fetches(fetches)
        .select("request_id", "logical_ts", "status", F.col("reason").isNull().alias("valid"))
        .dropDuplicates(["request_id"])
    )


def health_counts(outcomes: DataFrame) -> DataFrame:
    """Per logical hour: fetches, 200s, HTTP errors, transport failures and valid payloads."""
    return outcomes.groupBy("logical_ts").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(F.col("status") == 200).alias("n_ok"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("n_http_error"),
        F.count_if(F.col("status").isNull()).alias("n_transport"),
        F.count_if(F.col("valid")).alias("n_valid"),
    )


def fetch_health_hourly(fetches: DataFrame) -> DataFrame:
    return health_counts(fetch_outcomes(fetches))


def late_fetches(fetches: DataFrame) -> DataFrame:
    """Requests that landed at or after the end of the hour following their interval."""
    closes = add_hours("logical_ts", 1)
    return (
        fetches.select("request_id", "logical_ts", "fetched_at")
        .where(F.col("fetched_at") >= add_hours("logical_ts", 2))
        .dropDuplicates(["request_id"])
        .select(
            "request_id",
            "logical_ts",
            "fetched_at",
            F.floor(micros_between(closes, F.col("fetched_at")) / 1_000_000).cast("bigint").alias("lag_seconds"),
        )
    )


def duplicate_landings(tables: dict[str, DataFrame], key: str = "request_id") -> DataFrame:
    """Requests landed more than once, per source table, and whether all copies are identical.

    Rows are compared by a hash of all their columns (NULL equal to NULL), so one
    aggregate does it and no body is shuffled.
    """
    out = None
    for source, df in tables.items():
        row = F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns])), 256)
        part = (
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_copies"), (F.min(row) == F.max(row)).alias("identical"))
            .where(F.col("n_copies") > 1)
            .select(F.lit(source).alias("source"), key, "n_copies", "identical")
        )
        out = part if out is None else out.unionByName(part)
    return out


def rejects_by_reason_daily(fetches: DataFrame) -> DataFrame:
    """Rejected requests per day and reason.

    Copies go first: a filter right on the reason would be computed apart from it,
    and parse every body again for each part of the checks.
    """
    checked = check_user_fetches(fetches).select("request_id", "logical_ts", "reason").dropDuplicates(["request_id"])
    rejected = checked.where(F.col("reason").isNotNull())
    return rejected.groupBy(calendar_date("logical_ts").alias("run_date"), "reason").agg(
        F.count(F.lit(1)).alias("n_rejects")
    )


def fetches_per_user(flat: DataFrame) -> DataFrame:
    """Valid requests per lower-cased user key (``flat`` has one row per request)."""
    return flat.groupBy("login_uuid").agg(F.count(F.lit(1)).alias("n_fetches"))


def top_refetched_users(flat: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users fetched most often; ties ranked by login_uuid.

    The top-k is taken per partition and merged (no global sort of all users).
    """
    top = fetches_per_user(flat).orderBy(F.desc("n_fetches"), F.asc("login_uuid")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n_fetches"), F.asc("login_uuid")))
    return top.select(rank.cast("int").alias("rank"), "login_uuid", "n_fetches")


def fetch_lags(fetches: DataFrame) -> DataFrame:
    """Seconds from the close of each request's interval to its landing, one row per request."""
    return (
        fetches.select("request_id", "logical_ts", "fetched_at")
        .dropDuplicates(["request_id"])
        .select("request_id", "logical_ts", seconds_between(add_hours("logical_ts", 1), F.col("fetched_at")).alias("lag"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

FETCH_HEALTH_HOURLY_SQL = f"""
WITH {CHECKED_USER_FETCHES_SQL.strip()},
o AS (SELECT DISTINCT ON (request_id) request_id, logical_ts, status, reason IS NULL AS valid FROM checked_user_fetches)
SELECT logical_ts, count(*) AS n_fetches, count(*) FILTER (WHERE status = 200) AS n_ok,
  count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS n_http_error,
  count(*) FILTER (WHERE status IS NULL) AS n_transport, count(*) FILTER (WHERE valid) AS n_valid
FROM o GROUP BY 1
"""

LATE_FETCHES_SQL = """
SELECT DISTINCT ON (request_id) request_id, logical_ts, fetched_at,
  CAST(floor(epoch_us(fetched_at - (logical_ts + INTERVAL 1 HOUR)) / 1000000) AS BIGINT) AS lag_seconds
FROM user_fetches WHERE fetched_at >= logical_ts + INTERVAL 2 HOUR
"""

DUPLICATE_LANDINGS_SQL = """
SELECT 'user_fetches' AS source, request_id, count(*) AS n_copies,
  count(DISTINCT (request_id, request_url, logical_ts, fetched_at, status, body, error)) = 1 AS identical
FROM user_fetches GROUP BY request_id HAVING count(*) > 1
UNION ALL
SELECT 'joke_fetches', request_id, count(*),
  count(DISTINCT (request_id, logical_ts, fetched_at, status, body, error)) = 1
FROM joke_fetches GROUP BY request_id HAVING count(*) > 1
"""

REJECTS_BY_REASON_DAILY_SQL = f"""
WITH {CHECKED_USER_FETCHES_SQL.strip()},
r AS (SELECT DISTINCT ON (request_id) request_id, logical_ts, reason FROM checked_user_fetches WHERE reason IS NOT NULL)
SELECT CAST(logical_ts AS DATE) AS run_date, reason, count(*) AS n_rejects FROM r GROUP BY 1, 2
"""

TOP_REFETCHED_USERS_SQL = f"""{FLAT_USERS_SQL},
c AS (SELECT login_uuid, count(*) AS n_fetches FROM flat_users GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_fetches DESC, login_uuid ASC) AS INTEGER) AS rank, login_uuid, n_fetches
FROM c ORDER BY n_fetches DESC, login_uuid ASC LIMIT 20
"""

USER_REJECTS_SQL = f"""
WITH {CHECKED_USER_FETCHES_SQL.strip()}
SELECT DISTINCT ON (request_id) request_id, logical_ts, reason, body, error
FROM checked_user_fetches WHERE reason IS NOT NULL
"""
