"""Work on the stored warehouse: reports and column profiles by table name, and loads from plain CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.operators.merge import sized_for
from caredock.plans import reports
from caredock.plans.warehouse import LOAD_FEEDS, load_warehouse
from caredock.schemas import DIMENSIONS, FACTS, FEED_SCHEMAS
from caredock.session import materialize, new_work_dir
from caredock.sources.catalog import create_tables, create_warehouse, drop_warehouse
from caredock.sources.csv import read_numbered_csv
from caredock.sources.feeds import Feeds
from caredock.sources.tables import TableStore


def answer_reports(spark: SparkSession, database: str) -> DataFrame:
    """The treatment-cost, replenishment and outbreak reports from a catalog's tables, as one result.

    ``report`` names the report of a row; columns that its report lacks are null.
    """

    def table(name: str) -> DataFrame:
        return spark.table(f"`{database}`.`{name}`")

    answers = {
        "report_treatment_cost": reports.report_treatment_cost(
            table("fact_treatment_costs"), table("dim_diagnosis"), table("dim_patient")
        ),
        "report_replenishment": reports.report_replenishment(table("fact_medication_demand"), table("dim_supplier")),
        "report_outbreak_visits": reports.report_outbreak_visits(
            table("fact_outbreak"), table("dim_zip_code"), table("dim_diagnosis")
        ),
    }
    result = None
    for name, answer in answers.items():
        named = answer.select(F.lit(name).alias("report"), "*")
        result = named if result is None else result.unionByName(named, allowMissingColumns=True)
    return result.select(
        "report", "diagnosis_code", "age", "gender", "avg_treatment_cost", "medication_name", "supplier_name", "stock_level",
        "dispensed", "alert_status", "zip_code", "total_visits", "total_flu_cases", "total_covid_cases",
    )


def profile_table(table: DataFrame, name: str) -> DataFrame:
    """Rows, nulls and distinct values of every column.

    Values are counted as (column, value) pairs, which combines before the
    shuffle and spreads the values of one column over all tasks.
    """
    pairs = table.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns])).alias("p")
    ).select("p.*")
    counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values")
    )
    columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    zero = F.lit(0).cast("bigint")
    return columns.join(found, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", *[F.coalesce(c, zero).alias(c) for c in ("rows", "nulls", "distinct_values")]
    )


def load_plain_csv(spark: SparkSession, paths: dict[str, str], store_root: str) -> TableStore:
    """Load the warehouse from one CSV file or folder per feed, without position columns.

    A row's place decides which row comes first: earlier file names, then
    earlier rows. Arrival batches and count dates are unknown and stay null.
    """
    unknown = ("batch_id", "count_date")
    feeds = {}
    for name in LOAD_FEEDS:
        feeds[name] = read_numbered_csv(spark, paths[name], FEED_SCHEMAS[name], unknown)
    load_warehouse(spark, feeds, store_root)
    return TableStore(spark, store_root)


# --- jobs -------------------------------------------------------------------

def _loaded(spark: SparkSession, root: str, purpose: str) -> TableStore:
    feeds, path = Feeds(spark, root), new_work_dir(spark, purpose)
    load_warehouse(spark, {name: feeds[name] for name in LOAD_FEEDS}, path)
    return TableStore(spark, path)


def warehouse_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse, name its tables in a catalog and answer the three reports from them."""
    database = f"caredock_{uuid.uuid4().hex[:12]}"
    store = _loaded(spark, root, "reports")
    create_warehouse(spark, database, store)
    with sized_for(spark, max(store.counts(FACTS).values())):
        answers = materialize(answer_reports(spark, database))
    drop_warehouse(spark, database)
    return answers


def warehouse_catalog_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Create typed catalog tables, load them, profile every column, then drop tables and database."""
    database = f"caredock_{uuid.uuid4().hex[:12]}"
    store = _loaded(spark, root, "profile")
    create_tables(spark, database)
    result = None
    for name in DIMENSIONS + FACTS:
        store.read(name).write.insertInto(f"`{database}`.`{name}`")
        profile = profile_table(spark.table(f"`{database}`.`{name}`"), name)
        result = profile if result is None else result.unionByName(profile)
    result = materialize(result)
    drop_warehouse(spark, database, "fact_outbreak")
    drop_warehouse(spark, database)
    return result
