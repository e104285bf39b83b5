"""Keyed merges into an existing table (Type 1 dimensions).

Parquet tables have no MERGE, so a merge produces the new table as a
DataFrame; the caller writes it to a new folder and then publishes it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_ROWS_SENT = 100_000
ROWS_PER_TASK = 500_000
BYTES_PER_TASK = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def upsert_last_wins(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and overwrite existing ones with the batch's values.

    ``batch`` must already hold one row per key. Both sides are hash
    partitioned on the key by the anti join, so the union needs no further
    shuffle.
    """
    batch = batch.select(*target.columns)
    kept = target.join(batch.select(*keys), list(keys), "left_anti").select(*target.columns)
    return kept.unionByName(batch)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep every target row unchanged and add batch rows with unseen keys.

    ``batch`` must already hold one row per key.
    """
    batch = batch.select(*target.columns)
    return target.unionByName(batch.join(target.select(*keys), list(keys), "left_anti"))


def row_changes(current: DataFrame, arrived: DataFrame, keys: list[str], replaced: Column, order: list[str]) -> DataFrame:
    """Rows that go from a table (``_gone``) and rows that come, per key.

    ``current`` holds the table's rows of the touched keys. Rows that are
    ``replaced`` no longer count; of the others and the arrived rows, the first
    by ``order`` is the key's row. One pass compares both states.
    """
    columns = [*order, *[c for c in arrived.columns if c not in order]]
    row = F.struct(*columns)
    both = current.select(*columns, F.lit(True).alias("_old")).unionByName(arrived.select(*columns, F.lit(False).alias("_old")))
    states = both.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(
        F.max(F.when(F.col("_old"), row)).alias("was"), F.min(F.when(~(F.col("_old") & replaced), row)).alias("now")
    )
    moves = F.array(F.struct(F.lit(True).alias("_gone"), F.col("was").alias("row")), F.struct(F.lit(False).alias("_gone"), F.col("now").alias("row")))
    changed = states.filter(~F.col("was").eqNullSafe(F.col("now"))).select(F.explode(moves).alias("m")).filter("m.row IS NOT NULL")
    return changed.select("m._gone", *[F.col(f"m.row.{c}").alias(c) for c in arrived.columns])


def sized_side(side: DataFrame, rows: int) -> DataFrame:
    """``side`` of a join, which has about this many rows, shuffled if they are many.

    Spark judges stored rows by their compressed files. Keys compress so well that it
    would collect millions of them on its driver and send them to every executor.
    """
    return side.hint("merge") if rows > MOST_ROWS_SENT else side


def dealt_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about this many rows, dealt out by ``keys`` over more tasks the more rows there are.

    A session's number of shuffle partitions is fixed, so a task that sorts whole rows would
    need memory in step with the table. A table that one task can hold is left as it is.
    """
    return df.repartition(-(-rows // ROWS_PER_TASK), *keys) if rows > ROWS_PER_TASK else df


@contextmanager
def sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Let what runs within use more tasks the more rows its largest table has.

    The first row of a key is found by sorting whole rows: those that a task reads, then
    those that it gets from a shuffle. Feeds compress well, so Spark's usual task sizes in
    bytes stand for millions of rows. The session's settings are put back at the end, and
    task sizes that it sets itself are kept. Tables that one task can hold change nothing.
    """
    partitions = "spark.sql.shuffle.partitions"
    settings = {}
    if rows > ROWS_PER_TASK:
        settings = {k: v for k, v in BYTES_PER_TASK.items() if spark.conf.get(k, None) is None}
        settings[partitions] = str(max(int(spark.conf.get(partitions)), -(-rows // ROWS_PER_TASK)))
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def rows_with_keys(df: DataFrame, touched: DataFrame, key: str, rows: int = 0) -> DataFrame:
    """Rows of ``df`` whose key is among the touched ones; null is a key too.

    ``rows`` tells how many rows ``touched`` has about, where they may be many.
    """
    keys = sized_side(touched.select(F.col(key).alias("_touched")).distinct(), rows)
    return df.join(keys, df[key].eqNullSafe(keys["_touched"]), "left_semi")
