"""Column expressions that parse, check and flatten landed API responses.

A body is parsed once into a VARIANT (``try_parse_json``): truncated text, HTML
error pages and other non-JSON give NULL. The parser stops after the first value,
so a body is parsed as the first element of an array whose second is the body's
hash; text after the object either breaks the array or displaces the hash. Every
leaf is then read as text and cast afterwards, so a number sent as text (``"12"``)
and the same number sent bare (``12``) give the same value, and a decimal sent as
a JSON number keeps its exact digits before it is rounded.

The checks run in a fixed order and the first failure names the reject reason:

``transport`` status or body missing, or a transport error recorded;
``status`` HTTP status other than 200; ``json`` body is not a JSON object;
``no_results`` (users) the results envelope is missing, not an array, or empty;
``missing_field`` a required leaf is absent or JSON null; ``bad_uuid`` (users)
login.uuid is not 8-4-4-4-12 hex; ``bad_number`` a number leaf is not a whole
number fitting ``int`` or a coordinate is not a decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import COORDINATE_TYPE

# Anchors are \A and \z: Java's $ would also accept a trailing newline.
INT_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
UUID_TEXT = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Staging column -> JSON path inside the first element of ``results``.
# registered.age is the account age; dob and registered.date are not read.
USER_LEAVES = {
    "login_uuid": "login.uuid",
    "login_username": "login.username",
    "login_password": "login.password",
    "name_title": "name.title",
    "name_first": "name.first",
    "name_last": "name.last",
    "location_street_number": "location.street.number",
    "location_street_name": "location.street.name",
    "location_city": "location.city",
    "location_state": "location.state",
    "location_country": "location.country",
    "location_postcode": "location.postcode",
    "location_coordinates_latitude": "location.coordinates.latitude",
    "location_coordinates_longitude": "location.coordinates.longitude",
    "email": "email",
    "age": "registered.age",
    "phone": "phone",
    "cell": "cell",
}

JOKE_LEAVES = ["id", "type", "setup", "punchline"]

WHOLE_NUMBER_COLUMNS = ["location_street_number", "age"]

PARSED = "_json"


def with_parsed_body(fetches: DataFrame) -> DataFrame:
    """Adds the parsed ``body``, which :func:`leaf_text` and the others read.

    An object may repeat a key, and its last value counts; Spark refuses such
    objects unless the session allows them, so this switches that setting on.
    """
    fetches.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    closed = F.concat(F.lit("["), F.col("body"), F.lit(","), F.xxhash64("body").cast("string"), F.lit("]"))
    return fetches.withColumn(PARSED, F.try_parse_json(closed))


def leaf_text(path: str) -> Column:
    """Text of the JSON value at ``path``: strings as sent, numbers as their digits.

    NULL when the path is absent or holds JSON null.
    """
    return F.try_variant_get(F.col(PARSED), f"$[0].{path}", "string")


def leaf_type(path: str) -> Column:
    """SQL type of the JSON value at ``path``: STRING, BIGINT for integers, DECIMAL(p,s) for ``12.0``."""
    return F.schema_of_variant(F.try_variant_get(F.col(PARSED), f"$[0].{path}", "variant"))


def is_object() -> Column:
    """Whether the whole body is one JSON object; never NULL."""
    ends = F.try_variant_get(F.col(PARSED), "$[1]", "bigint") == F.xxhash64("body")
    return F.coalesce(ends & F.try_variant_get(F.col(PARSED), "$[0]", "struct<>").isNotNull(), F.lit(False))


def results_array() -> Column:
    """The ``results`` envelope as an array, NULL when missing or not an array."""
    return F.try_variant_get(F.col(PARSED), "$[0].results", "array<variant>")


def first_result() -> Column:
    """The first element of ``results``, of any JSON type; NULL for failed fetches and empty or missing results."""
    fetched = ~_transport_reason() & (F.col("status") == 200) & is_object()
    return F.when(fetched, F.get(results_array(), F.lit(0)))


def int_ok(text: Column, json_type: Column) -> Column:
    """A JSON integer, or text of digits, that fits ``int``."""
    return json_type.isin("STRING", "BIGINT") & text.rlike(INT_TEXT) & text.try_cast("int").isNotNull()


def decimal_text_ok(text: Column) -> Column:
    return text.rlike(DECIMAL_TEXT) & text.try_cast(COORDINATE_TYPE).isNotNull()


def _transport_reason() -> Column:
    return F.col("status").isNull() | F.col("body").isNull() | F.col("error").isNotNull()


LEAF_PREFIX = "_leaf_"
TYPE_PREFIX = "_type_"


def user_leaf(column: str) -> Column:
    """Text of a user leaf, read from the column :func:`with_user_leaves` adds."""
    return F.col(f"{LEAF_PREFIX}{column}")


def with_user_leaves(df):
    """Adds each leaf of ``results[0]`` as its own text column, extracted once per row.

    The checks and the casts reference every leaf several times; as separate
    columns the extraction runs once, instead of once per reference inside the
    conditional branches.
    """
    leaves = [leaf_text(f"results[0].{path}").alias(f"{LEAF_PREFIX}{col}") for col, path in USER_LEAVES.items()]
    types = [leaf_type(f"results[0].{USER_LEAVES[col]}").alias(f"{TYPE_PREFIX}{col}") for col in WHOLE_NUMBER_COLUMNS]
    return df.select("*", *leaves, *types, results_array().alias("_results"))


def user_reject_reason() -> Column:
    """First failing check of a user-API response, NULL when the fetch is valid.

    Needs the columns ``status``, ``body``, ``error``, the parsed body ``_json``
    and the leaf columns of :func:`with_user_leaves`.
    """
    missing = None
    for column in USER_LEAVES:
        cond = user_leaf(column).isNull()
        missing = cond if missing is None else (missing | cond)
    bad_number = (
        ~int_ok(user_leaf("location_street_number"), F.col(f"{TYPE_PREFIX}location_street_number"))
        | ~int_ok(user_leaf("age"), F.col(f"{TYPE_PREFIX}age"))
        | ~decimal_text_ok(user_leaf("location_coordinates_latitude"))
        | ~decimal_text_ok(user_leaf("location_coordinates_longitude"))
    )
    results = F.col("_results")
    return (
        F.when(_transport_reason(), F.lit("transport"))
        .when(F.col("status") != 200, F.lit("status"))
        .when(~is_object(), F.lit("json"))
        .when(results.isNull() | (F.size(results) == 0), F.lit("no_results"))
        .when(missing, F.lit("missing_field"))
        .when(~user_leaf("login_uuid").rlike(UUID_TEXT), F.lit("bad_uuid"))
        .when(bad_number, F.lit("bad_number"))
    )


def joke_reject_reason() -> Column:
    """First failing check of a joke-API response, NULL when the fetch is valid."""
    missing = None
    for leaf in JOKE_LEAVES:
        cond = leaf_text(leaf).isNull()
        missing = cond if missing is None else (missing | cond)
    return (
        F.when(_transport_reason(), F.lit("transport"))
        .when(F.col("status") != 200, F.lit("status"))
        .when(~is_object(), F.lit("json"))
        .when(missing, F.lit("missing_field"))
        .when(~int_ok(leaf_text("id"), leaf_type("id")), F.lit("bad_number"))
    )


def user_columns(logical_ts: str = "logical_ts") -> list[Column]:
    """The 19 typed staging columns of the first result of a valid user fetch.

    The UUID is lower-cased so case never splits a user; the registration time is
    the fetch's logical hour, not a payload date; coordinates round half away
    from zero to the staging scale; all other text is kept exactly as sent.
    """
    out = []
    for column in ("login_uuid", "login_registration_ts", *list(USER_LEAVES)[1:]):
        if column == "login_uuid":
            value = F.lower(user_leaf(column))
        elif column == "login_registration_ts":
            value = F.col(logical_ts)
        elif column in WHOLE_NUMBER_COLUMNS:
            value = user_leaf(column).try_cast("int")
        elif column in ("location_coordinates_latitude", "location_coordinates_longitude"):
            value = user_leaf(column).try_cast(COORDINATE_TYPE)
        else:
            value = user_leaf(column)
        out.append(value.alias(column))
    return out


def joke_columns() -> list[Column]:
    """Typed joke columns of a valid joke fetch; texts exactly as sent."""
    return [
        leaf_text("id").try_cast("int").alias("id"),
        leaf_text("type").alias("type"),
        leaf_text("setup").alias("setup"),
        leaf_text("punchline").alias("punchline"),
    ]
