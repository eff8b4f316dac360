"""Streams whose input lands in several files, with a restart between: late fetches, copies and rejects.

All fetches are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

from tests.builders import DROP, body, fetch_row, fetches, joke_rows, user
from tidemark.schemas import USER_FETCHES
from tidemark.sources.landing import land_once
from tidemark.store import AppendTable, Table, Workspace
from tidemark.streaming.jokes import read_joke_stream, run_joke_stream

EARLY, LATE = datetime(2025, 12, 1, 5), datetime(2025, 12, 2, 5)
OTHER = "00000000-0000-4000-8000-000000000002"

# Each inner list lands as one file; the stream runs after every second one.
USER_FILES = [
    [fetch_row(1, LATE, body(user())), fetch_row(2, EARLY, body(user(OTHER))), fetch_row(3, EARLY, "cut {")],
    [fetch_row(1, LATE, body(user())), fetch_row(4, EARLY, None, None, "reset")],
    [fetch_row(5, EARLY, body(user(login__password="older"))), fetch_row(3, EARLY, "cut {")],
    [fetch_row(6, LATE, body(user(OTHER, login__password="newer"))), fetch_row(7, LATE, body(user(email=DROP)))],
]


def _run_between_landings(files, frame, folder, run):
    for i, rows in enumerate(files):
        frame(rows).coalesce(1).write.mode("append").parquet(folder)
        if i % 2:
            result = run()
    return result


def test_joke_stream(spark, scratch):
    joke = lambda request, hour, id_, end: (request, hour, hour, 200, f'{{"type": "t", "setup": "s", "punchline": "{end}", "id": {id_}}}', None)
    files = [[joke(1, LATE, 1, "new")], [joke(2, EARLY, 2, "two")], [joke(3, EARLY, 1, "old")], [joke(4, LATE, 2, "two!")]]
    times = iter([datetime(2026, 1, day) for day in range(1, 9)])
    run = lambda: run_joke_stream(
        spark, read_joke_stream(spark, f"{scratch}/landing", max_files_per_trigger=1), Workspace(spark, f"{scratch}/ws"), load_time=lambda _: next(times)
    )
    jokes = _run_between_landings(files, lambda rows: joke_rows(spark, rows), f"{scratch}/landing", run)
    got = {r.id: (r.punchline, r.load_ts) for r in jokes.read().collect()}
    assert {i: text for i, (text, _) in got.items()} == {1: "new", 2: "two!"}
    assert got[1][1] < datetime(2026, 1, 3) and got[2][1] > datetime(2026, 1, 2)


def test_landing_adds_only_new_responses(spark, scratch):
    landing = AppendTable(spark, f"{scratch}/raw", USER_FETCHES)
    for rows in USER_FILES:
        land_once(fetches(spark, [*rows, (None, *rows[0][1:])]), landing)
    assert sorted(r.request_id or 0 for r in landing.read().collect()) == [0, 1, 2, 3, 4, 5, 6, 7]


def test_a_run_keeps_its_last_two_snapshots(spark, scratch):
    earlier = Table(spark, f"{scratch}/t")
    earlier.write(spark.range(1))
    table = Table(spark, f"{scratch}/t")
    for n in range(2, 6):
        table.write(table.read().union(spark.range(1)))
    assert table.read().count() == 5 and [version for version, _ in table._committed()] == [0, 3, 4]
