"""Reading the input tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.session import new_work_dir

# White space that separates words: space and the ASCII controls 9 to 13.
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage, so later steps survive lost executors without
    recomputing it, and gives Spark the true size for choosing joins.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The text's words as an array; empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def held_out(doc_id: Column) -> Column:
    """Documents kept out of training: crc32 of the id's text leaves remainder 2 by 4."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
