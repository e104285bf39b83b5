"""Ordered deduplication: keep the first or last whole row per key.

Written as an aggregation of ``min``/``max`` over a struct that leads with the
ordering column, rather than ``row_number`` over a window. The aggregation
combines map-side, so a key holding a large share of the rows (the walk-in
placeholder patient, say) reaches the shuffle as one row per map task instead
of all its rows landing in one task. Null keys form one group, as in a
``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: str, agg) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    picked = df.groupBy(*keys).agg(agg(F.struct(order, *rest)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def first_per_key(df: DataFrame, keys: Sequence[str], order: str = "_seq") -> DataFrame:
    """One row per key: the whole row with the smallest ``order``."""
    return _pick(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: str = "_seq") -> DataFrame:
    """One row per key: the whole row with the largest ``order``."""
    return _pick(df, keys, order, F.max)
