"""Fetching JSON documents from an API on the executors, one request row at a time.

A table of requests (``request_id``, ``logical_ts``, ``url``) is fetched with
``mapInPandas``: the number of partitions bounds the number of concurrent
connections. The result has the landing layout (status, body, error) and must
be landed (:func:`tidemark.sources.landing.land_once`) before anything reads it,
because a re-executed task would fetch again and the API returns a new random
user on every call. The transport is a parameter so tests need no server.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame

# (status, body, error) for one URL; status and body are None on a transport failure.
Transport = Callable[[str, float], tuple[int | None, str | None, str | None]]

FETCH_SCHEMA = (
    "request_id long, request_url string, logical_ts timestamp_ntz, fetched_at timestamp_ntz, "
    "status int, body string, error string"
)


def urllib_transport(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace"), None
    except Exception as exc:
        return None, None, f"{type(exc).__name__}: {exc}"


def fetch_json(
    requests: DataFrame,
    timeout: float = 5.0,
    retries: int = 1,
    retry_wait: float = 0.0,
    transport: Transport = urllib_transport,
    concurrency: int | None = None,
) -> DataFrame:
    """GET every request's URL on the executors; failures become rows, not errors.

    A transport failure or a 5xx/429 status is retried ``retries`` times; the
    last outcome is kept. ``concurrency`` repartitions the requests to bound
    parallel connections.
    """
    if concurrency:
        requests = requests.repartition(concurrency)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for rid, url, logical_ts in zip(batch["request_id"], batch["url"], batch["logical_ts"]):
                status = body = error = None
                for attempt in range(retries + 1):
                    status, body, error = transport(url, timeout)
                    if status is not None and status < 500 and status != 429:
                        break
                    if attempt < retries and retry_wait:
                        time.sleep(retry_wait)
                landed = datetime.now(timezone.utc).replace(tzinfo=None)
                out.append((rid, url, logical_ts, landed, status, body, error))
            yield pd.DataFrame(
                out, columns=["request_id", "request_url", "logical_ts", "fetched_at", "status", "body", "error"]
            ).astype({"status": "Int32"})

    return requests.select("request_id", "url", "logical_ts").mapInPandas(fetch, FETCH_SCHEMA)
