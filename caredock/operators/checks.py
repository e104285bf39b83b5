"""Integrity checks. Each returns the violating rows; empty means it passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, keys: Sequence[str], allow_null: bool = False) -> DataFrame:
    """Keys that repeat, and (unless allowed) null keys, with their row counts."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    repeated = F.col("row_count") > 1
    if not allow_null:
        for k in keys:
            repeated = repeated | F.col(k).isNull()
    return counted.filter(repeated)


def check_foreign_key(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose non-null key matches no dimension row."""
    dim_key = dim_key or key
    keys = dim.select(F.col(dim_key).alias(key)).filter(F.col(key).isNotNull())
    return fact.filter(F.col(key).isNotNull()).join(keys, key, "left_anti").select(*fact.columns)


def check_max_length(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Rows whose text is longer than its column allows."""
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | (F.length(F.col(c)) > n)
    return df.filter(cond)
