"""The six dimensions, built from the cleaned feeds on a first load.

Merges into an existing dimension use :mod:`caredock.operators.merge`:
patients, diagnoses and zips follow "last wins", suppliers and medicines
"first wins".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.functions import date_id, weekday_name, year_month
from caredock.operators import (
    assign_sequential_ids,
    check_max_length,
    first_per_key,
    insert_if_absent,
    last_per_key,
    upsert_last_wins,
)
from caredock.plans import cleaning
from caredock.plans.sql_snippets import (
    DATE_ID,
    YEAR_MONTH,
    clean_bills_cte,
    clean_health_cte,
    clean_pharmacy_cte,
    clean_visits_cte,
    f,
    typed_bills_cte,
)
from caredock.schemas import WAREHOUSE
from caredock.sources.feeds import Feeds

MEDICATION_BATCH_START = "2025-01-01"
PATIENT_BATCH_START = 20250101


def dim_patient(clean_visits: DataFrame) -> DataFrame:
    """One row per cleaned patient id with name, age and gender as sent."""
    return clean_visits.filter(F.col("patient_id").isNotNull()).select("patient_id", "name", "age", "gender")


def dim_diagnosis(clean_visits: DataFrame) -> DataFrame:
    """One description per code: the surviving record with the largest ``_seq``."""
    rows = clean_visits.filter(F.col("diagnosis").isNotNull()).select(
        "_seq", F.col("diagnosis").alias("diagnosis_code"), "diagnosis_description"
    )
    return last_per_key(rows, ["diagnosis_code"]).select("diagnosis_code", "diagnosis_description")


def calendar(dates: DataFrame, column: str = "full_date") -> DataFrame:
    """Calendar parts of each date in ``dates``."""
    d = F.col(column)
    return dates.select(
        date_id(d).alias("date_id"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        weekday_name(d).alias("day_of_week"),
        year_month(d).alias("year_month"),
    )


def dim_date(*date_columns: DataFrame) -> DataFrame:
    """One row per distinct date of the given one-column frames; gaps stay."""
    dates = None
    for df in date_columns:
        one = df.select(F.col(df.columns[0]).alias("full_date"))
        dates = one if dates is None else dates.unionByName(one)
    return calendar(dates.filter(F.col("full_date").isNotNull()).distinct())


def dim_date_from_clean(clean_visits: DataFrame, clean_bills: DataFrame, clean_health: DataFrame) -> DataFrame:
    return dim_date(
        clean_visits.select("visit_date"), clean_bills.select("billing_date"), clean_health.select("report_date")
    )


def dim_supplier(clean_pharm: DataFrame) -> DataFrame:
    """The first name sent per supplier id among surviving pharmacy rows."""
    return first_per_key(clean_pharm.select("_seq", "supplier_id", "supplier_name"), ["supplier_id"]).select(
        "supplier_id", "supplier_name"
    )


def dim_medication(clean_pharm: DataFrame) -> DataFrame:
    """Ids 1..n for the cleaned medicine names, in order of their kept row."""
    names = clean_pharm.select("_seq", F.col("medicine_name").alias("medication_name"))
    return assign_sequential_ids(names, "_seq", "medication_id").select("medication_id", "medication_name")


def dim_zip_code(clean_health: DataFrame) -> DataFrame:
    """The last reported city and region per normalised zip text."""
    rows = clean_health.filter(F.col("zip_code").isNotNull()).select("_seq", "zip_code", "city", "region")
    return last_per_key(rows, ["zip_code"]).select("zip_code", "city", "region")


# --- merges into existing dimensions ------------------------------------------

def merge_patients(target: DataFrame, batch_visits: DataFrame) -> DataFrame:
    """Upsert a batch of raw visit records (cleaned alone) into ``dim_patient``."""
    batch = dim_patient(cleaning.clean_visit_records(batch_visits, ["name", "age", "gender"]))
    return upsert_last_wins(target, batch, ["patient_id"])


def merge_suppliers(target: DataFrame, batch_pharmacy: DataFrame) -> DataFrame:
    """Insert the unseen suppliers of a batch of raw pharmacy rows."""
    batch = dim_supplier(cleaning.clean_pharmacy(batch_pharmacy))
    return insert_if_absent(target, batch, ["supplier_id"])


def merge_medications(existing: DataFrame, batch_clean_pharm: DataFrame) -> DataFrame:
    """Give the batch's new names ids after the existing maximum id."""
    new = batch_clean_pharm.select("_seq", F.col("medicine_name").alias("medication_name")).join(
        existing.select("medication_name"), "medication_name", "left_anti"
    )
    start = existing.select(F.max("medication_id").alias("m"))
    added = assign_sequential_ids(new, "_seq", "medication_id", start=start).select("medication_id", "medication_name")
    return existing.select("medication_id", "medication_name").unionByName(added)


# --- declared lengths ---------------------------------------------------------

def overlong_values(dimensions: dict[str, DataFrame]) -> DataFrame:
    """Text values longer than their warehouse column declares, in characters."""
    result = None
    for name, df in dimensions.items():
        spec = WAREHOUSE[name]
        values = [
            F.struct(F.lit(c).alias("column_name"), F.length(c).alias("text_length"), F.lit(n).alias("max_length"))
            for c, n in spec.max_lengths.items()
        ]
        found = (
            check_max_length(df, spec.max_lengths)
            .select(F.lit(name).alias("table_name"), F.col(spec.key[0]).cast("string").alias("key_value"), F.explode(F.array(*values)).alias("v"))
            .filter("v.text_length > v.max_length")
            .select("table_name", "v.column_name", "key_value", "v.text_length", "v.max_length")
        )
        result = found if result is None else result.unionByName(found)
    return result


# --- jobs -------------------------------------------------------------------

def check_declared_lengths_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    visits, counts = cleaning.clean_visit_records(feeds.visits), cleaning.clean_pharmacy(feeds.pharmacy)
    return overlong_values(
        {
            "dim_patient": dim_patient(visits),
            "dim_diagnosis": dim_diagnosis(visits),
            "dim_medication": counts.select(F.col("medicine_name").alias("medication_name")),
            "dim_supplier": dim_supplier(counts),
            "dim_zip_code": dim_zip_code(cleaning.clean_health_reports(feeds.health)),
        }
    )


def dim_patient_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_patient(cleaning.clean_visit_records(Feeds(spark, root).visits, ["name", "age", "gender"]))


def dim_diagnosis_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_diagnosis(cleaning.clean_visit_records(Feeds(spark, root).visits, ["diagnosis", "diagnosis_description"]))


def dim_date_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return dim_date_from_clean(
        cleaning.clean_visit_records(feeds.visits, []),
        cleaning.clean_billing(feeds.bills),
        cleaning.clean_health_reports(feeds.health),
    )


def dim_supplier_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_supplier(cleaning.clean_pharmacy(Feeds(spark, root).pharmacy))


def dim_medication_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_medication(cleaning.clean_pharmacy(Feeds(spark, root).pharmacy))


def dim_zip_code_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_zip_code(cleaning.clean_health_reports(Feeds(spark, root).health))


def upsert_patients_last_wins_job(spark: SparkSession, root: str) -> DataFrame:
    """Patients of batches before 2025-01-01 as the target, later ones as the batch."""
    visits = Feeds(spark, root).visits
    target = dim_patient(cleaning.clean_visit_records(visits.filter(F.col("batch_id") < PATIENT_BATCH_START)))
    return merge_patients(target, visits.filter(F.col("batch_id") >= PATIENT_BATCH_START))


def _split_pharmacy(pharmacy: DataFrame) -> tuple[DataFrame, DataFrame]:
    before = F.col("count_date") < F.lit(MEDICATION_BATCH_START)
    return pharmacy.filter(before), pharmacy.filter(~before | F.col("count_date").isNull())


def insert_suppliers_if_absent_job(spark: SparkSession, root: str) -> DataFrame:
    existing, batch = _split_pharmacy(Feeds(spark, root).pharmacy)
    return merge_suppliers(dim_supplier(cleaning.clean_pharmacy(existing)), batch)


def assign_medication_ids_job(spark: SparkSession, root: str) -> DataFrame:
    existing, batch = _split_pharmacy(Feeds(spark, root).pharmacy)
    current = dim_medication(cleaning.clean_pharmacy(existing))
    return merge_medications(current, cleaning.clean_pharmacy(batch))


# --- expected-result SQL ----------------------------------------------------------

DIM_PATIENT_SQL = f"WITH {clean_visits_cte()} SELECT patient_id, name, age, gender FROM clean_visits WHERE patient_id IS NOT NULL"
# arg_max skips rows whose value is null, so the description is taken by a join instead.
DIM_DIAGNOSIS_SQL = f"""WITH {clean_visits_cte()},
last AS (SELECT diagnosis, max(_seq) AS s FROM clean_visits WHERE diagnosis IS NOT NULL GROUP BY diagnosis)
SELECT c.diagnosis AS diagnosis_code, c.diagnosis_description
FROM clean_visits c JOIN last l ON c._seq = l.s"""
DIM_DATE_SQL = f"""WITH {clean_visits_cte()}, {typed_bills_cte()}, {clean_bills_cte()}, {clean_health_cte()},
d AS (SELECT visit_date AS full_date FROM clean_visits UNION SELECT billing_date FROM clean_bills
      UNION SELECT report_date FROM clean_health)
SELECT {f(DATE_ID, 'full_date')} AS date_id, full_date, CAST(day(full_date) AS INTEGER) AS day,
       CAST(month(full_date) AS INTEGER) AS month, CAST(year(full_date) AS INTEGER) AS year,
       dayname(full_date) AS day_of_week, {f(YEAR_MONTH, 'full_date')} AS year_month
FROM d WHERE full_date IS NOT NULL"""
DIM_SUPPLIER_SQL = f"""WITH {clean_pharmacy_cte()},
first AS (SELECT supplier_id, min(_seq) AS s FROM clean_pharmacy GROUP BY supplier_id)
SELECT c.supplier_id, c.supplier_name FROM clean_pharmacy c JOIN first f ON c._seq = f.s"""
DIM_ZIP_CODE_SQL = f"""WITH {clean_health_cte()},
last AS (SELECT zip_code, max(_seq) AS s FROM clean_health WHERE zip_code IS NOT NULL GROUP BY zip_code)
SELECT c.zip_code, c.city, c.region FROM clean_health c JOIN last l ON c._seq = l.s"""
UPSERT_PATIENTS_LAST_WINS_SQL = f"""
WITH target AS ({DIM_PATIENT_SQL.replace('FROM visit_records v WHERE', 'FROM visit_records v WHERE batch_id < 20250101 AND')}),
batch AS ({DIM_PATIENT_SQL.replace('FROM visit_records v WHERE', 'FROM visit_records v WHERE batch_id >= 20250101 AND')})
SELECT * FROM batch UNION ALL SELECT * FROM target WHERE patient_id NOT IN (SELECT patient_id FROM batch)"""
ASSIGN_MEDICATION_IDS_SQL = """
WITH complete AS (SELECT * FROM pharmacy_counts WHERE medicine_name IS NOT NULL AND stock_level IS NOT NULL
       AND supplier_id IS NOT NULL AND dispensed IS NOT NULL AND supplier_name IS NOT NULL),
old AS (SELECT medicine_name, min(_seq) AS s FROM complete WHERE count_date < '2025-01-01' GROUP BY medicine_name),
new AS (SELECT medicine_name, min(_seq) AS s FROM complete WHERE count_date >= '2025-01-01' OR count_date IS NULL
        GROUP BY medicine_name),
old_ids AS (SELECT row_number() OVER (ORDER BY s) AS medication_id, medicine_name FROM old),
new_ids AS (SELECT (SELECT count(*) FROM old) + row_number() OVER (ORDER BY s) AS medication_id, medicine_name
            FROM new WHERE medicine_name NOT IN (SELECT medicine_name FROM old))
SELECT CAST(medication_id AS BIGINT) AS medication_id, medicine_name AS medication_name FROM old_ids
UNION ALL SELECT CAST(medication_id AS BIGINT), medicine_name FROM new_ids"""
INSERT_SUPPLIERS_IF_ABSENT_SQL = """
WITH complete AS (SELECT * FROM pharmacy_counts WHERE medicine_name IS NOT NULL AND stock_level IS NOT NULL
       AND supplier_id IS NOT NULL AND dispensed IS NOT NULL AND supplier_name IS NOT NULL),
old_c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY medicine_name ORDER BY _seq) rn
          FROM complete WHERE count_date < '2025-01-01') WHERE rn = 1),
new_c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY medicine_name ORDER BY _seq) rn
          FROM complete WHERE count_date >= '2025-01-01' OR count_date IS NULL) WHERE rn = 1),
old AS (SELECT supplier_id, supplier_name FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY _seq) r2 FROM old_c) WHERE r2 = 1),
new AS (SELECT supplier_id, supplier_name FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY _seq) r2 FROM new_c) WHERE r2 = 1)
SELECT * FROM old UNION ALL SELECT * FROM new WHERE supplier_id NOT IN (SELECT supplier_id FROM old)"""
