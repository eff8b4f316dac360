"""Schemas of the landing, staging and mart tables.

Every table is read and written with an explicit schema; nothing is inferred.
Times are UTC wall-clock values stored without zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Scale of the coordinate columns. Bare NUMERIC in the original DDL resolves to
# DECIMAL(18,3) in the engine that created the tables.
COORDINATE_TYPE = T.DecimalType(18, 3)

USER_FETCHES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("logical_ts", T.TimestampNTZType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

JOKE_FETCHES = T.StructType([f for f in USER_FETCHES.fields if f.name != "request_url"])

STAGING_COLUMNS = [
    "login_uuid",
    "login_registration_ts",
    "login_username",
    "login_password",
    "name_title",
    "name_first",
    "name_last",
    "location_street_number",
    "location_street_name",
    "location_city",
    "location_state",
    "location_country",
    "location_postcode",
    "location_coordinates_latitude",
    "location_coordinates_longitude",
    "email",
    "age",
    "phone",
    "cell",
]

_INT_STAGING = {"location_street_number", "age"}
_DEC_STAGING = {"location_coordinates_latitude", "location_coordinates_longitude"}


def _staging_type(name: str) -> T.DataType:
    if name == "login_registration_ts":
        return T.TimestampNTZType()
    if name in _INT_STAGING:
        return T.IntegerType()
    if name in _DEC_STAGING:
        return COORDINATE_TYPE
    return T.StringType()


USERS_REGISTRATION = T.StructType([T.StructField(c, _staging_type(c)) for c in STAGING_COLUMNS])

USERS_MART_COLUMNS = ["login_uuid", "registration_date", "login_username", "login_password", "age", "email"]

USERS_MART = T.StructType(
    [
        T.StructField("login_uuid", T.StringType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("login_username", T.StringType()),
        T.StructField("login_password", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("email", T.StringType()),
    ]
)

USERS_COUNT = T.StructType(
    [T.StructField("registration_date", T.DateType()), T.StructField("cnt", T.IntegerType())]
)

JOKES_COLUMNS = ["id", "load_ts", "type", "setup", "punchline"]

JOKES_EVERY_DAY = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("load_ts", T.TimestampNTZType()),
        T.StructField("type", T.StringType()),
        T.StructField("setup", T.StringType()),
        T.StructField("punchline", T.StringType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("logical_ts", T.TimestampNTZType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
    ]
)

RELOAD_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("reload_date", T.StringType()),
        T.StructField("requested_by", T.StringType()),
    ]
)

# Rejected fetches kept aside with the first failing check.
QUARANTINE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("logical_ts", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Hourly intervals that finished loading, for sensors and resumable back-fills.
COMPLETED_INTERVALS = T.StructType([T.StructField("logical_ts", T.TimestampNTZType()), T.StructField("fetches", T.LongType())])

# Periods of logical hours, half-open, that loads leave out.
WITHDRAWN_HOURS = T.StructType([T.StructField("start", T.TimestampNTZType()), T.StructField("end", T.TimestampNTZType())])

TABLE_SCHEMAS = {
    "user_fetches": USER_FETCHES,
    "joke_fetches": JOKE_FETCHES,
    "users_registration": USERS_REGISTRATION,
    "users_mart": USERS_MART,
    "users_count": USERS_COUNT,
    "jokes_every_day": JOKES_EVERY_DAY,
    "run_log": RUN_LOG,
    "reload_requests": RELOAD_REQUESTS,
}
