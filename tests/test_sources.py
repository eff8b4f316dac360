"""Connection-option checks, the MERGE text and the fetcher with a fake transport (no server)."""

from __future__ import annotations

from datetime import datetime

import pytest

from tidemark.sources.http import fetch_json
from tidemark.sources.jdbc import MissingConnectionOptions, check_options, merge_statement, read_jdbc


def test_missing_options_are_all_named(spark):
    with pytest.raises(MissingConnectionOptions) as err:
        read_jdbc(spark, {"url": "jdbc:x", "user": " ", "password": None}, "stg.users_registration")
    assert "user" in str(err.value) and "password" in str(err.value) and "driver" in str(err.value)
    assert check_options({"url": "u", "user": "a", "password": "b", "driver": "d"})["url"] == "u"


def test_merge_statement_binds_no_values():
    sql = merge_statement("dm.users_count", "dm.users_count_batch", ["registration_date"], ["registration_date", "cnt"])
    assert sql.startswith("MERGE INTO dm.users_count t USING dm.users_count_batch s ON t.registration_date = s.registration_date")
    assert "UPDATE SET cnt = s.cnt" in sql and "'" not in sql


def test_fetch_json_with_a_fake_transport(spark):
    calls = {}

    # A made-up API: the first call to /flaky fails, everything else answers.
    def transport(url, timeout):
        calls[url] = calls.get(url, 0) + 1
        if url.endswith("flaky") and calls[url] == 1:
            return None, None, "ConnectionError: reset"
        if url.endswith("down"):
            return 503, "<html>down</html>", None
        return 200, '{"results": []}', None

    t = datetime(2025, 12, 1, 5)
    reqs = spark.createDataFrame([(1, "http://api/ok", t), (2, "http://api/flaky", t), (3, "http://api/down", t)],
                                 "request_id long, url string, logical_ts timestamp_ntz")
    out = {r.request_id: r for r in fetch_json(reqs, retries=1, transport=transport, concurrency=1).collect()}
    assert out[1].status == 200 and out[1].body == '{"results": []}'
    assert out[2].status == 200 and out[2].error is None
    assert out[3].status == 503
