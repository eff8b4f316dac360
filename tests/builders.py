"""Small hand-built inputs for unit tests.

All people, addresses and passwords here are made up for the tests.
"""

from __future__ import annotations

import copy
import json
from datetime import datetime

from tidemark.schemas import JOKE_FETCHES, USER_FETCHES, USERS_REGISTRATION

SAMPLE_USER = {
    "login": {"uuid": "00000000-0000-4000-8000-000000000001", "username": "user1", "password": "pw1"},
    "name": {"title": "Ms", "first": "Zoë", "last": "O'Neil"},
    "location": {
        "street": {"number": 12, "name": "King's Road"},
        "city": "Exampleton",
        "state": "North",
        "country": "Nowhere",
        "postcode": 10001,
        "coordinates": {"latitude": "-69.8245", "longitude": "134.8719"},
    },
    "email": "user1@example.com",
    "phone": "555-0100",
    "cell": "555-0101",
    "registered": {"date": "2015-03-01T00:00:00Z", "age": 10},
    "dob": {"age": 44},
}


def user(uuid: str | None = None, **changes) -> dict:
    u = copy.deepcopy(SAMPLE_USER)
    if uuid is not None:
        u["login"]["uuid"] = uuid
    for path, value in changes.items():
        node = u
        parts = path.split("__")
        for p in parts[:-1]:
            node = node[p]
        if value is _DROP:
            node.pop(parts[-1], None)
        else:
            node[parts[-1]] = value
    return u


_DROP = object()
DROP = _DROP


def body(*users: dict) -> str:
    return json.dumps({"results": list(users), "info": {"results": len(users)}}, ensure_ascii=False)


def fetch_row(request_id: int, logical_ts: datetime, text: str | None, status: int | None = 200, error=None, fetched_at=None):
    return (
        request_id,
        "https://users.example.net/api/?format=json",
        logical_ts,
        fetched_at or logical_ts.replace(minute=0) ,
        status,
        text,
        error,
    )


def fetches(spark, rows):
    return spark.createDataFrame(rows, USER_FETCHES)


def joke_rows(spark, rows):
    return spark.createDataFrame(rows, JOKE_FETCHES)


def staging(spark, rows):
    return spark.createDataFrame(rows, USERS_REGISTRATION)
