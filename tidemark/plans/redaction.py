"""Take clear-text passwords out of landed responses, staging and the per-user mart.

A response stays as it was sent but for its password values, so every load accepts the
same fetches as before and gives the same rows with ``***`` for the password.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.payloads import is_object, with_parsed_body
from tidemark.schemas import USER_FETCHES, USERS_MART, USERS_REGISTRATION
from tidemark.store import Workspace

HIDDEN = "***"
# The name of a password member up to its value. JSON may write any letter as \u00xx. A quote
# that opens a name never follows a backslash, so text inside another value can't match.
_LETTERS = "".join(rf"(?:{c}|\\u00{ord(c) >> 4:x}[{ord(c) & 15:x}{ord(c) & 15:X}])" for c in "password")
MEMBER = rf'(?<!\\)"{_LETTERS}"[ \t\r\n]*:[ \t\r\n]*'
# Text, or a number, true or false. The possessive loops keep very long texts off the stack.
PLAIN_VALUE = r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[-+.0-9A-Za-z]++(?<!null))'


def hide_members(text: str) -> str:
    """``text``, a JSON object, with every password value but null hidden, objects and arrays included."""
    decoder = json.JSONDecoder(strict=False, parse_int=str, parse_float=str)
    out, done = [], 0
    while name := re.compile(MEMBER).search(text, done):
        value, end = decoder.raw_decode(text, name.end())
        out += [text[done : name.end()], text[name.end() : end] if value is None else f'"{HIDDEN}"']
        done = end
    return "".join(out) + text[done:]


@F.pandas_udf(T.StringType())
def _hide_members(bodies: pd.Series) -> pd.Series:
    return bodies.map(hide_members, na_action="ignore")


def redact_bodies(fetches: DataFrame) -> DataFrame:
    """``fetches``, row by row, without passwords in ``body``.

    In a JSON object the value of each member named ``password``, at any depth, becomes
    ``"***"``; null stays. A body that is no JSON object but mentions a password becomes
    empty, as a cut-off response may hold one. Values that are objects or arrays need a
    JSON reader to find their end; only bodies with such values go through Python.
    """
    body, is_json = F.col("body"), F.col("_is_object")
    nested = is_json & body.rlike(MEMBER + r"[\[{]")
    redacted = (
        F.when(nested, _hide_members(F.when(nested, body)))
        .when(is_json, F.regexp_replace("body", f"({MEMBER}){PLAIN_VALUE}", f'$1"{HIDDEN}"'))
        .when(F.lower("body").contains("password"), "")
        .otherwise(body)
    )
    checked = with_parsed_body(fetches).select(*fetches.columns, is_object().alias("_is_object"))
    return checked.withColumn("body", redacted).select(*fetches.columns)


def redact_column(rows: DataFrame) -> DataFrame:
    """``rows`` with every ``login_password`` but NULL hidden."""
    return rows.withColumn("login_password", F.when(F.col("login_password").isNotNull(), HIDDEN))


def redact_passwords(fetches: DataFrame, staging: DataFrame, mart: DataFrame, workspace: Workspace) -> dict[str, DataFrame]:
    """Write the three tables without passwords into ``workspace``; repeating it, or going on after a stop, changes nothing.

    The tables given are only read: remove them, and old snapshots, when the new ones are in use.
    """
    return {
        "mart": workspace.table("dm/users", USERS_MART).write(redact_column(mart)),
        "staging": workspace.table("stg/users_registration", USERS_REGISTRATION).write(redact_column(staging)),
        "landing": workspace.table("raw/user_fetches", USER_FETCHES).write(redact_bodies(fetches)),
    }


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), for passwords that are text.

REDACT_LANDED_PASSWORDS_SQL = r"""
SELECT request_id, request_url, logical_ts, fetched_at, status,
  CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body::JSON END) = 'OBJECT'
       THEN regexp_replace(body, '("password"\s*:\s*)"(?:[^"\\]|\\.)*"', '\1"***"', 'g')
       WHEN body ILIKE '%password%' THEN '' ELSE body END AS body,
  error
FROM user_fetches
"""
