"""Reusable table operators built from DataFrame primitives."""

from caredock.operators.dedup import first_per_key, last_per_key
from caredock.operators.merge import insert_if_absent, upsert_last_wins
from caredock.operators.checks import check_foreign_key, check_max_length, check_unique

__all__ = [
    "check_foreign_key",
    "check_max_length",
    "check_unique",
    "first_per_key",
    "insert_if_absent",
    "last_per_key",
    "upsert_last_wins",
]
