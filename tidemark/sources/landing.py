"""The raw landing tables: one row per API response as it arrived.

Responses are landed once, byte for byte, before anything parses them, so a
re-run works from the same input instead of fetching again (every fetch of the
user API returns a random user).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.store import AppendTable, Table


def land_once(incoming: DataFrame, landing: AppendTable, key: str = "request_id") -> DataFrame:
    """Append responses whose ``key`` is not landed yet; returns the landing table.

    Re-delivered copies share their request id and are identical, so one copy per
    id is kept. Running again with the same input, or any part of it, appends
    nothing. Earlier parts are never rewritten. What is new is found from the key
    columns alone and written down, so Spark knows its size before it touches a
    body. A response without ``key`` can't be told from another one; one is landed.
    """
    key_of = incoming.select(key).distinct()
    landed = landing.read().select(F.col(key).alias("landed"))
    new_keys = Table(landing.spark, f"{landing.path}_new_{uuid.uuid4().hex[:8]}")
    try:
        new = new_keys.write(key_of.join(landed, F.col(key).eqNullSafe(F.col("landed")), "left_anti").withColumnRenamed(key, "new"))
        fresh = incoming.join(new, F.col(key).eqNullSafe(F.col("new")), "left_semi")
        landing.append(fresh.dropDuplicates([key]))
    finally:
        new_keys.drop()
    return landing.read()
