"""Facts by hospital: shards, comparisons, forecasts, and patients who return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caredock.functions import weekday_name
from caredock.functions.dates import date_from_id
from caredock.plans import cleaning
from caredock.plans.facts import fact_patient_visits, fact_treatment_costs
from caredock.plans.reports import avg_treatment_cost
from caredock.session import new_work_dir
from caredock.sources.feeds import Feeds
from caredock.sources.tables import write_partitioned


def read_visit_hospitals(spark: SparkSession, root: str) -> DataFrame:
    """The hospital of each visit record, by the record's ``_seq``."""
    return spark.read.parquet(f"{root.rstrip('/')}/visit_hospitals.parquet").select(
        F.col("_seq").cast("bigint"), F.col("hospital_id").cast("bigint")
    )


def read_hospitals(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/hospitals.parquet").select(
        F.col("hospital_id").cast("bigint"), "hospital_name", "region"
    )


# --- shards -----------------------------------------------------------------

def visits_by_hospital(fact_visits: DataFrame, visit_hospitals: DataFrame) -> DataFrame:
    """Visit facts with their record's hospital; null where none is known."""
    return fact_visits.join(visit_hospitals, "_seq", "left")


def treatments_by_hospital(fact_tc: DataFrame, clean_visits: DataFrame, visit_hospitals: DataFrame) -> DataFrame:
    """Treatment facts with the hospital of the patient's kept visit record."""
    kept = clean_visits.filter(F.col("patient_id").isNotNull()).select("_seq", "patient_id")
    return fact_tc.join(kept.join(visit_hospitals, "_seq", "left").drop("_seq"), "patient_id")


def write_shards(facts: DataFrame, path: str, order: str) -> None:
    """Store one folder per hospital; only the hospitals in ``facts`` are replaced."""
    write_partitioned(facts, path, "hospital_id", order)


def read_shards(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """All shards under ``path``. A filter on ``hospital_id`` reads only that hospital's folder."""
    return spark.read.schema(like.schema).parquet(path)


def compare_hospitals(visits: DataFrame, treatments: DataFrame) -> DataFrame:
    """Visits, patients, treatments and their average cost per hospital; null is a hospital of its own."""
    seen = visits.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("patient_id").alias("patients")
    )
    treated = treatments.groupBy(F.col("hospital_id").alias("_id")).agg(F.count(F.lit(1)).alias("treatments"), avg_treatment_cost())
    return seen.join(treated, F.col("hospital_id").eqNullSafe(F.col("_id")), "left").select(
        "hospital_id", "visits", "patients", F.coalesce("treatments", F.lit(0)).cast("bigint").alias("treatments"), "avg_treatment_cost"
    )


# --- visits over time ---------------------------------------------------------

def patient_visit_intervals(fact_visits: DataFrame) -> DataFrame:
    """The days between each patient's consecutive visit days, and their mean.

    Records are reduced to one row per patient and day before the window, so
    the group of a patient with very many records is bounded by the calendar.
    """
    days = (
        fact_visits.filter(F.col("patient_id").isNotNull())
        .select("patient_id", "date_id")
        .distinct()
        .select("patient_id", date_from_id("date_id").alias("visit_date"))
    )
    patient = Window.partitionBy("patient_id")
    return (
        days.withColumn("previous_visit", F.lag("visit_date").over(patient.orderBy("visit_date")))
        .withColumn("interval_days", F.datediff("visit_date", "previous_visit"))
        .withColumn("avg_interval_days", F.avg("interval_days").over(patient))
        .filter(F.col("previous_visit").isNotNull())
        .select("patient_id", "visit_date", "previous_visit", "interval_days", "avg_interval_days")
    )


def forecast_hospital_visits(
    visits: DataFrame, visit_hospitals: DataFrame, horizon_days: int = 28, half_life_days: float = 56.0
) -> DataFrame:
    """Expected visits of each hospital on each of the next ``horizon_days`` days.

    A weekday's forecast is the mean of that weekday's counts since the
    hospital's first visit, days without visits included, where a day weighs
    half as much for every ``half_life_days`` that it lies back. Records dated
    after they arrived are entry errors and don't count. ``past_days`` says on
    how many days of that weekday a forecast rests.
    """
    arrived = date_from_id("batch_id")
    dated = cleaning.valid_visits(visits).filter(F.col("visit_date") <= arrived).select("_seq", "visit_date")
    daily = dated.join(visit_hospitals.filter(F.col("hospital_id").isNotNull()), "_seq").groupBy(
        "hospital_id", F.col("visit_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("visits"))
    # one row per hospital and day from here on
    spans = daily.groupBy("hospital_id").agg(F.min("day").alias("first"), F.collect_list(F.struct("day", "visits")).alias("counts"))
    spans = spans.withColumn("last", F.max(F.array_max("counts.day")).over(Window.partitionBy(F.lit(1))))
    by_day = spans.select(
        "hospital_id", "last", F.map_from_entries("counts").alias("counts"), F.explode(F.sequence("first", "last")).alias("day")
    )
    weight = F.pow(F.lit(0.5), F.datediff("last", "day") / F.lit(half_life_days))
    count = F.coalesce(F.try_element_at("counts", F.col("day")), F.lit(0))
    levels = by_day.groupBy("hospital_id", "last", F.weekday("day").alias("weekday")).agg(
        (F.sum(weight * count) / F.sum(weight)).alias("expected_visits"), F.count(F.lit(1)).alias("past_days")
    )
    ahead = F.sequence(F.date_add("last", 1), F.date_add("last", horizon_days))
    return (
        levels.select("*", F.explode(F.filter(ahead, lambda d: F.weekday(d) == F.col("weekday"))).alias("day"))
        .select("hospital_id", "day", weekday_name("day").alias("day_of_week"), "expected_visits", "past_days")
    )


# --- jobs -------------------------------------------------------------------

def shard_facts_by_hospital_job(spark: SparkSession, root: str) -> DataFrame:
    """Store both facts in one shard per hospital and compare hospitals from the shards."""
    feeds, of_visit = Feeds(spark, root), read_visit_hospitals(spark, root)
    kept = cleaning.clean_visit_records(feeds.visits, ["diagnosis"])
    visits = visits_by_hospital(fact_patient_visits(feeds.visits), of_visit)
    treatments = treatments_by_hospital(fact_treatment_costs(cleaning.clean_billing(feeds.bills), kept), kept, of_visit)
    path = new_work_dir(spark, "hospital-shards")
    write_shards(visits, f"{path}/visits", "_seq")
    write_shards(treatments, f"{path}/treatments", "patient_id")
    return compare_hospitals(
        read_shards(spark, f"{path}/visits", visits), read_shards(spark, f"{path}/treatments", treatments)
    )


def patient_visit_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_visit_intervals(fact_patient_visits(Feeds(spark, root).visits))


def forecast_hospital_visits_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_hospital_visits(Feeds(spark, root).visits, read_visit_hospitals(spark, root))
