"""Password values leave landed responses, and nothing else changes. All texts and passwords are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.builders import body, fetch_row, fetches, user
from tidemark.plans.redaction import redact_bodies
from tidemark.plans.users import flatten_users

BODIES = [
    ('{"password" : "a\\"b\\\\", "n":1}', '{"password" : "***", "n":1}'),
    ('{"password":null,"a":{"password":12.5e3},"password":true}', '{"password":null,"a":{"password":"***"},"password":"***"}'),
    ('{"password": {"password": [1, "}"]}, "b": [{"password":["x"]}, {"password":null}]}', '{"password": "***", "b": [{"password":"***"}, {"password":null}]}'),
    ('{"p\\u0061ssw\\u006Frd":"x"}', '{"p\\u0061ssw\\u006Frd":"***"}'),
    ('{"Password":"x","my password":"y","\\"password":"z","t":"\\"password\\":\\"q\\""}', None),
    ('{"results": [{"login": {"passWORD": "cut', ""),
    ("<html>no secrets</html>", None),
    ('["password"]', ""),
    ('{"password":"' + "x\\\\" * 50_000 + '"}', '{"password":"***"}'),
    ("", None),
    (None, None),
]


def test_only_password_values_change(spark):
    rows = fetches(spark, [fetch_row(i, datetime(2025, 12, 1), text) for i, (text, _) in enumerate(BODIES)])
    once = redact_bodies(rows)
    for redacted in (once, redact_bodies(once)):
        found = {r.request_id: r.body for r in redacted.collect()}
        for i, (text, expected) in enumerate(BODIES):
            assert found[i] == (text if expected is None else expected)


@pytest.mark.parametrize("password", ["pw", 12, {"a": "b"}, ""])
def test_loads_accept_the_same_fetches(spark, password):
    rows = fetches(spark, [fetch_row(1, datetime(2025, 12, 1), body(user(login__password=password)))])
    before, after = flatten_users(rows).first().asDict(), flatten_users(redact_bodies(rows)).first().asDict()
    assert after == before | {"login_password": "***"}
