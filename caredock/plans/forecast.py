"""Next month's dispensed units per medicine, from its monthly count history.

Method: each medicine's counts are reduced to one per month (the last
received count of a month). The trend is the median of the changes from month
to month; every count is moved along it to the next month, and the forecast is
the median of these. All months count, and an entry error barely moves a
median, so none is cut out. One month alone is its own forecast. Forecasts are
floored at zero. Groups are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caredock.functions import parse_valid_date
from caredock.operators import last_per_key
from caredock.sources.feeds import Feeds


def monthly_dispensed(pharmacy: DataFrame) -> DataFrame:
    """One dispensed figure per medicine and count month (the last received)."""
    d = parse_valid_date("count_date")
    rows = pharmacy.select(
        "_seq",
        "medicine_name",
        (F.year(d) * 12 + F.month(d) - 1).alias("month_index"),
        "dispensed",
    ).filter(F.col("medicine_name").isNotNull() & F.col("month_index").isNotNull() & F.col("dispensed").isNotNull())
    return last_per_key(rows, ["medicine_name", "month_index"])


def forecast_medication_demand(pharmacy: DataFrame) -> DataFrame:
    """Per medicine: months counted, last month's figure and next month's forecast."""
    history = Window.partitionBy("medicine_name").orderBy("month_index")  # one row per month
    change = (F.col("dispensed").cast("double") - F.lag("dispensed").over(history)) / (
        F.col("month_index") - F.lag("month_index").over(history)
    )
    monthly = monthly_dispensed(pharmacy).withColumn("change", change)
    trends = monthly.groupBy("medicine_name").agg(
        F.max("month_index").alias("last_index"),
        F.count(F.lit(1)).alias("months"),
        F.max_by("dispensed", "month_index").alias("last_dispensed"),
        F.coalesce(F.median("change"), F.lit(0.0)).alias("trend"),
        F.collect_list(F.struct("month_index", "dispensed")).alias("counts"),
    )
    next_index = F.col("last_index") + 1
    moved = trends.select("*", F.explode("counts").alias("c")).withColumn(
        "level", F.col("c.dispensed") + F.col("trend") * (next_index - F.col("c.month_index"))
    )
    return moved.groupBy("medicine_name", "last_index", "months", "last_dispensed", "trend").agg(F.median("level").alias("level")).select(
        "medicine_name",
        F.make_date((F.col("last_index") / 12).cast("int"), (F.col("last_index") % 12 + 1).cast("int"), F.lit(1)).alias("last_month"),
        F.make_date((next_index / 12).cast("int"), (next_index % 12 + 1).cast("int"), F.lit(1)).alias("forecast_month"),
        "months",
        "last_dispensed",
        F.col("trend").alias("trend_per_month"),
        F.greatest("level", F.lit(0.0)).alias("forecast_dispensed"),
    )


def forecast_medication_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_medication_demand(Feeds(spark, root).pharmacy)
