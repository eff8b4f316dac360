"""Checking and flattening single user and joke responses."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from tests.builders import DROP, body, fetch_row, fetches, joke_rows, user
from tidemark.plans import jokes, users

H = datetime(2025, 12, 1, 5, 0)


def _reasons(spark, rows):
    out = users.validate_user_payloads(fetches(spark, rows)).collect()
    return {r.request_id: r.reason for r in out}


def test_sample_user_flattens_exactly(spark):
    flat = users.flatten_users(fetches(spark, [fetch_row(1, H, body(user()))])).collect()
    assert len(flat) == 1
    r = flat[0]
    assert r.age == 10  # registered.age, not dob.age
    assert r.location_postcode == "10001"
    assert r.location_coordinates_latitude == Decimal("-69.825")
    assert r.name_last == "O'Neil" and r.name_first == "Zoë"
    assert r.login_registration_ts == H  # the logical hour, not a payload date


def test_text_postcodes_and_numeric_text_are_kept(spark):
    rows = [
        fetch_row(1, H, body(user(location__postcode="0123"))),
        fetch_row(2, H, body(user("00000000-0000-4000-8000-000000000002", location__postcode="AB1 2CD"))),
        fetch_row(3, H, body(user("00000000-0000-4000-8000-000000000003", registered__age="12", location__street__number="7"))),
    ]
    flat = {r.request_id: r for r in users.flatten_users(fetches(spark, rows)).collect()}
    assert flat[1].location_postcode == "0123"
    assert flat[2].location_postcode == "AB1 2CD"
    assert flat[3].age == 12 and flat[3].location_street_number == 7


def test_bad_payloads_get_their_first_failing_reason(spark):
    # Deliberately broken responses, made up for the test.
    rows = [
        fetch_row(1, H, None, status=None, error="ConnectionError: reset"),
        fetch_row(2, H, '{"error":"x"}', status=500),
        fetch_row(3, H, body(user())[:40]),
        fetch_row(4, H, "<html>bad gateway</html>"),
        fetch_row(5, H, json.dumps({"results": []})),
        fetch_row(6, H, json.dumps({"results": {"a": 1}})),
        fetch_row(7, H, body(user(name__first=None))),
        fetch_row(8, H, body(user(location__coordinates=DROP))),
        fetch_row(9, H, body(user("00000000-0000-4000-8000-00000000001"))),
        fetch_row(10, H, body(user(registered__age="ten"))),
        fetch_row(11, H, body(user(location__coordinates__latitude="n/a"))),
        fetch_row(12, H, body(user(location__street__number="12a"))),
        fetch_row(13, H, body(user(registered__age="12\n"))),
        fetch_row(14, H, body(user(registered__age=12.5))),
        fetch_row(15, H, body(user(), user("00000000-0000-4000-8000-000000000009"))),
        fetch_row(16, H, json.dumps([1, 2])),
        fetch_row(17, H, body(user(registered__age=99999999999))),
    ]
    assert _reasons(spark, rows) == {
        1: "transport",
        2: "status",
        3: "json",
        4: "json",
        5: "no_results",
        6: "no_results",
        7: "missing_field",
        8: "missing_field",
        9: "bad_uuid",
        10: "bad_number",
        11: "bad_number",
        12: "bad_number",
        13: "bad_number",
        14: "bad_number",
        15: None,
        16: "json",
        17: "bad_number",
    }


def test_two_results_keep_the_first_unless_all_are_unwrapped(spark):
    df = fetches(spark, [fetch_row(1, H, body(user(), user("00000000-0000-4000-8000-0000000000AB")))])
    assert [r.login_uuid for r in users.flatten_users(df).collect()] == ["00000000-0000-4000-8000-000000000001"]
    allr = sorted((r.position, r.login_uuid) for r in users.unwrap_all_results(df).collect())
    assert allr == [(0, "00000000-0000-4000-8000-000000000001"), (1, "00000000-0000-4000-8000-0000000000ab")]


def test_uuid_case_is_one_key(spark):
    rows = [
        fetch_row(1, H, body(user("AAAAAAAA-0000-4000-8000-000000000001"))),
        fetch_row(2, datetime(2025, 12, 1, 6), body(user("aaaaaaaa-0000-4000-8000-000000000001"))),
    ]
    latest = users.latest_user_per_key(users.flatten_users(fetches(spark, rows))).collect()
    assert len(latest) == 1 and latest[0].request_id == 2 and latest[0].n_fetches == 2


def test_redelivered_copies_count_once(spark):
    row = fetch_row(1, H, body(user()))
    latest = users.latest_user_per_key(users.flatten_users(fetches(spark, [row, row]))).collect()
    assert latest[0].n_fetches == 1


def test_joke_checks_and_projection(spark):
    # Made-up joke responses.
    t = datetime(2025, 12, 1, 5)
    rows = [
        (1, t, t, 200, '{"id": "12", "type": "general", "setup": " Why?", "punchline": "Because."}', None),
        (2, t, t, 200, '{"id": "x", "type": "general", "setup": "a", "punchline": "b"}', None),
        (3, t, t, 200, '{"id": 5, "type": null, "setup": "a", "punchline": "b"}', None),
        (4, t, t, 200, '{"id": 5, "type": "t", "setup": "a"}', None),
        (5, t, t, 503, "<html>unavailable</html>", None),
        (6, t, t, 200, '{"id": 7, "type": "t", "setup": "", "punchline": "It\'s"}', None),
    ]
    df = joke_rows(spark, rows)
    reasons = {r.request_id: r.reason for r in jokes.validate_joke_payloads(df).collect()}
    assert reasons == {1: None, 2: "bad_number", 3: "missing_field", 4: "missing_field", 5: "status", 6: None}
    projected = {r.request_id: r for r in jokes.project_jokes(df, datetime(2026, 1, 1)).collect()}
    assert projected[1].id == 12 and projected[1].setup == " Why?"
    assert projected[6].setup == "" and projected[6].punchline == "It's"


def test_only_a_whole_json_object_passes(spark):
    # Deliberately malformed responses, made up for the test.
    good = body(user())
    rows = [
        fetch_row(1, H, good + " trailing"),
        fetch_row(2, H, good + "] x"),
        fetch_row(3, H, f"{good}, {good}"),
        fetch_row(4, H, f"{good}, 5] x"),
        fetch_row(5, H, f" \n{good}\n "),
        fetch_row(6, H, good.replace('"results"', '"results": 1, "results"', 1)),
        fetch_row(7, H, ""),
    ]
    assert _reasons(spark, rows) == {1: "json", 2: "json", 3: "json", 4: "json", 5: None, 6: None, 7: "json"}
    parsed = {r.request_id: (r.parsed, r.n_results) for r in users.parse_user_payloads(fetches(spark, rows)).collect()}
    assert parsed == {1: (False, None), 2: (False, None), 3: (False, None), 4: (False, None), 5: (True, 1), 6: (True, 1), 7: (False, None)}


def test_whole_numbers_are_json_integers_or_text_of_digits(spark):
    rows = [fetch_row(i, H, body(user(registered__age=age))) for i, age in enumerate([12, "12", "+12", 12.0, "12.0", True])]
    assert _reasons(spark, rows) == {0: None, 1: None, 2: None, 3: "bad_number", 4: "bad_number", 5: "bad_number"}


def test_unwrapped_uuid_is_null_unless_it_is_text(spark):
    df = fetches(spark, [fetch_row(1, H, body(user(12345), user("AB"), user(login__uuid=DROP)))] * 2)
    assert sorted((r.position, r.login_uuid) for r in users.unwrap_all_results(df).collect()) == [(0, None), (1, "ab"), (2, None)]
