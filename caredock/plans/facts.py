"""The facts: treatment costs, medication demand, outbreaks, visits, bills.

Joins are written as plain equi-joins; Spark picks the strategy. With AQE a
side is broadcast only when its measured shuffle output is under the
threshold, and skewed join partitions (the walk-in placeholder id) are split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.functions import date_id
from caredock.functions.dates import date_from_id
from caredock.plans import cleaning
from caredock.plans.dimensions import calendar, dim_date_from_clean
from caredock.plans.sql_snippets import (
    DATE_ID,
    clean_bills_cte,
    clean_health_cte,
    clean_pharmacy_cte,
    clean_visits_cte,
    f,
    typed_bills_cte,
    visits_fact_cte,
)
from caredock.session import new_work_dir
from caredock.sources.feeds import Feeds
from caredock.sources.tables import TableStore

DEFAULT_SNAPSHOT_DATE = dt.date(2025, 1, 1)


def fact_treatment_costs(clean_bills: DataFrame, clean_visits: DataFrame) -> DataFrame:
    """Each surviving bill with its patient's diagnosis and visit date.

    Both inputs hold one row per patient id, so the join has no skew and
    reuses the partitioning the two deduplications produced.
    """
    visits = clean_visits.select("patient_id", F.col("diagnosis").alias("diagnosis_code"), "visit_date")
    return (
        clean_bills.filter(F.col("patient_id").isNotNull())
        .join(visits, "patient_id")
        .select(
            "patient_id",
            "diagnosis_code",
            date_id("visit_date").alias("date_id"),
            "procedure_cost",
            "medication_cost",
            "insurance_claim",
        )
    )


def fact_medication_demand(
    clean_pharm: DataFrame, dim_dates: DataFrame, snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE
) -> DataFrame:
    """Stock and dispensed units per medicine stamped with the snapshot date.

    Empty when the snapshot date is not in the date dimension. The check is
    a scalar subquery evaluated once; no join is needed.
    """
    snapshot_present = dim_dates.filter(F.col("full_date") == F.lit(snapshot_date)).select(F.count(F.lit(1))).scalar()
    snapshot_id = snapshot_date.year * 10000 + snapshot_date.month * 100 + snapshot_date.day
    return clean_pharm.filter(snapshot_present > 0).select(
        F.col("medicine_name").alias("medication_name"),
        "supplier_id",
        F.lit(snapshot_id).cast("int").alias("date_id"),
        "dispensed",
        "stock_level",
    )


def daily_visit_groups(clean_visits: DataFrame) -> DataFrame:
    """Visit counts per (diagnosis, visit date); bounded by codes times days."""
    return (
        clean_visits.filter(F.col("diagnosis").isNotNull())
        .groupBy(F.col("diagnosis").alias("diagnosis_code"), "visit_date")
        .agg(F.count(F.lit(1)).alias("visit_count"))
    )


def fact_outbreak(clean_health: DataFrame, clean_visits: DataFrame) -> DataFrame:
    """Each report with a zip paired with that day's visit count per diagnosis.

    The visit side is aggregated before the join, so it holds one row per
    code and day. A zip reporting twice on a day gives both reports' rows.
    """
    groups = daily_visit_groups(clean_visits)
    reports = clean_health.filter(F.col("zip_code").isNotNull())
    return reports.join(groups, reports["report_date"] == groups["visit_date"]).select(
        F.col("_seq").alias("report_seq"),
        "zip_code",
        "diagnosis_code",
        date_id("report_date").alias("date_id"),
        "visit_count",
        "flu_cases",
        "covid_cases",
    )


def fact_patient_visits(visits: DataFrame) -> DataFrame:
    """Every received visit record with a valid date; repeats included."""
    return cleaning.valid_visits(visits).select(
        "_seq", "patient_id", F.col("diagnosis").alias("diagnosis_code"), date_id("visit_date").alias("date_id")
    )


def fact_billing(bills: DataFrame, dim_patients: DataFrame) -> DataFrame:
    """Every distinct, validly dated bill of a known patient, dated by billing."""
    typed = cleaning.type_bills(bills).filter(F.col("billing_date").isNotNull() & F.col("patient_id").isNotNull())
    return typed.join(dim_patients.select("patient_id"), "patient_id", "left_semi").select(
        "_seq",
        "patient_id",
        date_id("billing_date").alias("date_id"),
        "procedure_cost",
        "medication_cost",
        "insurance_claim",
    )


def store_dated_fact(store: TableStore, name: str, fact: DataFrame) -> DataFrame:
    """Publish a fact and add its dates to the store's date dimension; returns the stored fact.

    The dimension is published first, so no reader meets a fact with an unknown date.
    """
    path = store.write_version(name, fact)
    dates = calendar(store.written(path).select("date_id").distinct().select(date_from_id("date_id").alias("full_date")))
    if store.has("dim_date"):
        new = dates.join(store.read("dim_date").select("date_id"), "date_id", "left_anti").select(*dates.columns)
        added = store.write_changes("dim_date", new.withColumn("_gone", F.lit(False)), ["date_id"])
    else:
        added = store.write_version("dim_date", dates)
    store.publish({"dim_date": added}, f"{name}:dimensions")
    store.publish({name: path}, name)
    return store.read(name)


# --- jobs -------------------------------------------------------------------

def fact_treatment_costs_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return fact_treatment_costs(cleaning.clean_billing(feeds.bills), cleaning.clean_visit_records(feeds.visits, ["diagnosis"]))


def fact_medication_demand_job(
    spark: SparkSession, root: str, snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE
) -> DataFrame:
    feeds = Feeds(spark, root)
    dates = dim_date_from_clean(
        cleaning.clean_visit_records(feeds.visits, []),
        cleaning.clean_billing(feeds.bills),
        cleaning.clean_health_reports(feeds.health),
    )
    return fact_medication_demand(cleaning.clean_pharmacy(feeds.pharmacy), dates, snapshot_date)


def fact_outbreak_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return fact_outbreak(cleaning.clean_health_reports(feeds.health), cleaning.clean_visit_records(feeds.visits, ["diagnosis"]))


def fact_patient_visits_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the visits fact and its dates under ``out``."""
    store = TableStore(spark, out or new_work_dir(spark, "visits-fact"))
    return store_dated_fact(store, "fact_patient_visits", fact_patient_visits(Feeds(spark, root).visits))


def fact_billing_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the billing fact and its dates under ``out``."""
    feeds = Feeds(spark, root)
    store = TableStore(spark, out or new_work_dir(spark, "billing-fact"))
    return store_dated_fact(store, "fact_billing", fact_billing(feeds.bills, cleaning.known_patients(feeds.visits)))


# --- expected-result SQL ----------------------------------------------------------

FACT_TREATMENT_COSTS_SQL = f"""WITH {clean_visits_cte()}, {typed_bills_cte()}, {clean_bills_cte()}
SELECT b.patient_id, v.diagnosis AS diagnosis_code, {f(DATE_ID, 'v.visit_date')} AS date_id,
       b.procedure_cost, b.medication_cost, b.insurance_claim
FROM clean_bills b JOIN clean_visits v ON b.patient_id = v.patient_id"""

FACT_MEDICATION_DEMAND_SQL = f"""WITH {clean_visits_cte()}, {typed_bills_cte()}, {clean_bills_cte()},
{clean_health_cte()}, {clean_pharmacy_cte()},
d AS (SELECT visit_date AS full_date FROM clean_visits UNION SELECT billing_date FROM clean_bills
      UNION SELECT report_date FROM clean_health)
SELECT medicine_name AS medication_name, supplier_id, 20250101 AS date_id, dispensed, stock_level
FROM clean_pharmacy WHERE EXISTS (SELECT 1 FROM d WHERE full_date = DATE '2025-01-01')"""

FACT_OUTBREAK_SQL = f"""WITH {clean_visits_cte()}, {clean_health_cte()},
g AS (SELECT diagnosis, visit_date, count(*) AS visit_count FROM clean_visits WHERE diagnosis IS NOT NULL
      GROUP BY diagnosis, visit_date)
SELECT h._seq AS report_seq, h.zip_code, g.diagnosis AS diagnosis_code, {f(DATE_ID, 'h.report_date')} AS date_id,
       CAST(g.visit_count AS BIGINT) AS visit_count, h.flu_cases, h.covid_cases
FROM clean_health h JOIN g ON h.report_date = g.visit_date WHERE h.zip_code IS NOT NULL"""

FACT_PATIENT_VISITS_SQL = f"""WITH {visits_fact_cte()}
SELECT _seq, patient_id, diagnosis_code, {f(DATE_ID, 'visit_date')} AS date_id FROM visits_fact"""

FACT_BILLING_SQL = f"""WITH {clean_visits_cte()}, {typed_bills_cte()}
SELECT _seq, patient_id, {f(DATE_ID, 'billing_date')} AS date_id, procedure_cost, medication_cost, insurance_claim
FROM typed_bills WHERE billing_date IS NOT NULL
  AND patient_id IN (SELECT patient_id FROM clean_visits WHERE patient_id IS NOT NULL)"""
