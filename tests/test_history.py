"""Change histories, payload fields and outages on small rows made up for the tests."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from tests.builders import body, fetch_row, fetches, user
from tidemark.plans import feed, history, schedule, users
from tidemark.schemas import TABLE_SCHEMAS
from tidemark.store import Workspace

START = datetime(2025, 12, 1)


def uuid(n: int) -> str:
    return f"0000000{n}-0000-4000-8000-000000000000"


def periods(rows: list[tuple[int, datetime, int, str]]) -> list[tuple]:
    """(request, hour, user, password) as periods, by walking each user's hours."""
    latest = {(u, hour): password for request, hour, u, password in sorted(rows)}
    out = []
    for u, hours in groupby(sorted(latest), key=lambda k: k[0]):
        runs = [(password, [hour for _, hour in run]) for password, run in groupby(hours, key=latest.get)]
        ends = [run[0] for _, run in runs[1:]] + [None]
        out += [(uuid(u), run[0], end, password, len(run)) for (password, run), end in zip(runs, ends)]
    return out


def test_history_equals_walking_the_hours(spark):
    rng = random.Random(2)
    # User 1 makes up most of the feed; hours repeat, states return, and rows land in any order.
    rows = [(i, START + timedelta(hours=rng.randrange(80)), rng.choice([1, 1, 1, 1, 2, 3]), rng.choice(["a", "A", "a "])) for i in range(600)]
    rng.shuffle(rows)
    landed = fetches(spark, [fetch_row(i, hour, body(user(uuid(u), login__password=p))) for i, hour, u, p in rows + rows[:50]])
    found = history.user_change_history(users.flatten_users(landed))
    got = found.select("login_uuid", "valid_from", "valid_to", "login_password", "n_hours").collect()
    assert sorted(map(tuple, got), key=str) == sorted(periods(rows), key=str)


def drift(spark, scratch, bodies: list[str]) -> dict[tuple, tuple]:
    landed = fetches(spark, [fetch_row(i, START + timedelta(hours=i), text) for i, text in enumerate(bodies)])
    found = history.payload_schema_drift(landed.union(landed), Workspace(spark, scratch), "r").collect()
    return {(r.path, r.json_type): (r.n_fetches, r.first_seen.hour, r.last_seen.hour, r.loaded) for r in found}


def test_fields_of_any_depth_are_found(spark, scratch):
    deep = "leaf"
    for level in reversed(range(11)):
        deep = {f"l{level}": deep, "n": level} if level % 3 == 0 else {f"l{level}": deep}
    bodies = [
        body({"email": "x", "age": 1, "a.b": True, "a": {"b": False, "e": {}}, "list": [{"not": "entered"}]}),
        body({"email": None, "age": 1.5, "Email": "case counts"}),
        '{"results": [{"email": 1, "email": "the last counts", "a": {"b": 1e3}}]}',
        body({"deep": deep}),
        '{"results": ["no object"]}',
        '{"results": []}',
        "cut {",
    ]
    found = drift(spark, scratch, bodies)
    path = ".".join(["deep", *(f"l{i}" for i in range(11))])
    assert found.pop((path, "string")) == (1, 3, 3, False)
    assert {found.pop((".".join(["deep", *(f"l{i}" for i in range(level)), "n"]), "number")) for level in (0, 3, 6, 9)} == {(1, 3, 3, False)}
    assert found == {
        ("email", "string"): (2, 0, 2, True),
        ("email", "null"): (1, 1, 1, True),
        ("Email", "string"): (1, 1, 1, False),
        ("age", "number"): (2, 0, 1, False),
        ("a.b", "boolean"): (1, 0, 0, False),
        ("a.b", "number"): (1, 2, 2, False),
        ("list", "array"): (1, 0, 0, False),
    }
    assert json.loads(bodies[0])["results"][0]["a.b"] is True


def test_one_good_hour_parts_two_outages(spark):
    log = TABLE_SCHEMAS["run_log"]
    tried = lambda n, hour, state, number=1: tuple({"run_id": n, "job": "a", "logical_ts": START + timedelta(hours=hour), "try_number": number, "state": state}.get(f) for f in log.fieldNames())
    runs = [tried(1, 1, "success"), tried(2, 3, "failed"), tried(3, 4, "success"), tried(3, 4, "success"), tried(4, 5, "success"), tried(5, 5, "running", 2), tried(6, 99, "failed")]
    found = schedule.job_outages(spark, spark.createDataFrame(runs, log), START, START + timedelta(hours=6), ["a", "b"])
    hours = lambda r: (r.job, *((t - START) // timedelta(hours=1) for t in (r.outage_start, r.outage_end)), r.n_hours, r.n_never_run)
    assert sorted(map(hours, found.collect())) == [("a", 0, 1, 1, 1), ("a", 2, 4, 2, 1), ("a", 5, 6, 1, 0), ("b", 0, 6, 6, 6)]


@pytest.mark.parametrize("report", [feed.rejects_by_reason_daily, feed.fetch_health_hourly, users.unwrap_all_results, users.flatten_users])
def test_each_body_is_parsed_once(spark, report):
    plan = report(fetches(spark, [fetch_row(1, START, body(user()))]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
