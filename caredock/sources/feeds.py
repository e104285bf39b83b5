"""Reading the raw feeds by column name with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caredock.schemas import FEED_SCHEMAS


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw feed stored as Parquet at ``{root}/{name}.parquet``.

    Only the declared columns are selected, so the scan's ReadSchema holds
    just what later projections keep.
    """
    return conform_to_schema(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), FEED_SCHEMAS[name])


class Feeds:
    """The raw feeds under one folder, read lazily and once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.root, name)
        return self._cache[name]

    @property
    def visits(self) -> DataFrame:
        return self["visit_records"]

    @property
    def bills(self) -> DataFrame:
        return self["billing_records"]

    @property
    def pharmacy(self) -> DataFrame:
        return self["pharmacy_counts"]

    @property
    def health(self) -> DataFrame:
        return self["health_reports"]

    @property
    def addresses(self) -> DataFrame:
        return self["address_changes"]
