"""Headered CSV feeds and report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caredock.session import materialize
from caredock.sources.feeds import conform_to_schema

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",  # quoted fields may hold line breaks
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "FAILFAST",
}


# A quoted field that ends in the line where it begins.
CLOSED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|$)'


def one_line_per_row(spark: SparkSession, path: str) -> bool:
    """Whether every row ends where its line ends, so that several tasks can read parts of one file.

    False if a quoted field stays open at a line's end, and also for carriage
    returns, stray quotes and blank lines of spaces, which only a reader of whole files takes as they are.
    """
    line = F.col("value")
    opened = F.contains(line, F.lit('"')) & F.contains(F.regexp_replace(line, CLOSED_FIELD, "$1"), F.lit('"'))
    odd = opened | F.contains(line, F.lit("\r")) | line.rlike(r"^[\x00-\x20]+$")
    return not spark.read.option("lineSep", "\n").text(path).agg(F.bool_or(odd)).first()[0]


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, named by the header; files that order them differently stop the read."""
    reader = spark.read.options(**CSV_OPTIONS)
    header = reader.option("inferSchema", "false").csv(path).schema
    if one_line_per_row(spark, path):
        reader = reader.option("multiLine", "false").option("lineSep", "\n")
    return reader.schema(header).option("enforceSchema", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headered CSV files by column name and cast to the declared types.

    The header decides which column is which. All files of a folder must order
    their columns alike; one that doesn't stops the read instead of having its
    columns swapped. Empty fields come back null; every other text,
    including surrounding spaces and accents, is kept byte for byte.
    """
    raw = _read_text(spark, path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    typed = raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return conform_to_schema(typed, schema)


def read_numbered_csv(
    spark: SparkSession, path: str, schema: StructType, unknown: tuple[str, ...] = (), number: str = "_seq"
) -> DataFrame:
    """As :func:`read_csv`, with ``number`` counting the rows by file name, then by place in the file.

    Columns in ``unknown`` may be missing and are then null. A task reads the rows
    of a file, or of a part of it, in order, and its row ids grow with them; they are
    stored once, and each part's rows are numbered on from those of the parts before it.
    """
    raw = _read_text(spark, path)
    part = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start")]
    rows = materialize(raw.select("*", *part, F.monotonically_increasing_id().alias("_id")))
    parts = rows.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = rows.join(F.broadcast(parts), ["_file", "_start"]).withColumn(number, F.col("_before") + F.col("_id") - F.col("_first") + 1)
    numbered = numbered.withColumns({c: F.lit(None).cast("string") for c in unknown if c not in raw.columns})
    missing = [f.name for f in schema.fields if f.name not in numbered.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return conform_to_schema(numbered, schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of UTF-8 CSV files with a header and no index column.

    Nulls are written as empty fields; decimals keep their scale.
    """
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
