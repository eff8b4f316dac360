"""Keyed merges, key checks, latest-row reductions and day counts."""

from tidemark.operators.counts import daily_counts, recount_days, refresh_counts, rows_on_days
from tidemark.operators.keys import KeyViolation, assert_unique_keys, key_violations, latest_per_key
from tidemark.operators.merge import (
    change_summary,
    delete_by_keys,
    deleted_rows,
    replace_by_keys,
    upsert,
    upsert_newer,
)

__all__ = [
    "KeyViolation",
    "assert_unique_keys",
    "change_summary",
    "daily_counts",
    "delete_by_keys",
    "deleted_rows",
    "key_violations",
    "latest_per_key",
    "recount_days",
    "refresh_counts",
    "replace_by_keys",
    "rows_on_days",
    "upsert",
    "upsert_newer",
]
