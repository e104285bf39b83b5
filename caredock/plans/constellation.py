"""The fact constellation: three facts that share their dimensions, with Type 2 patients.

The patient dimension keeps every version of a patient's address. A visit or
bill names the version that was valid on its day by the version's first day.
Natural keys make the load repeatable: the same feeds give the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.functions.dates import date_from_id
from caredock.operators import check_unique, last_per_key
from caredock.operators.history import asof_lookup
from caredock.plans import cleaning
from caredock.plans.dimensions import calendar, dim_diagnosis, dim_patient
from caredock.plans.dispensing import FACT_PHARMACY_DISPENSING_SQL, fact_pharmacy_dispensing
from caredock.plans.facts import FACT_BILLING_SQL, FACT_PATIENT_VISITS_SQL, fact_billing, fact_patient_visits
from caredock.plans.history import SCD2_PATIENT_ADDRESSES_SQL, scd2_patient_addresses
from caredock.session import new_work_dir
from caredock.sources.feeds import Feeds
from caredock.sources.tables import TableStore

VERSION = ["patient_id", "address_from"]
KEYS = {"dim_patient": VERSION, "dim_diagnosis": ["diagnosis_code"], "dim_medication": ["medication_name"], "dim_date": ["date_id"]}
REFERENCES = {  # of each fact: the columns that name a row of a dimension
    "fact_patient_visits": [("dim_patient", ["patient_id"]), ("dim_patient", VERSION), ("dim_diagnosis", ["diagnosis_code"]), ("dim_date", ["date_id"])],
    "fact_billing": [("dim_patient", ["patient_id"]), ("dim_patient", VERSION), ("dim_date", ["date_id"])],
    "fact_pharmacy_dispensing": [("dim_medication", ["medication_name"]), ("dim_date", ["date_id"])],
}


def with_address_version(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """The fact with ``address_from``: the first day of its patient's address version valid on its date, if any."""
    dated = fact.withColumn("_day", date_from_id("date_id"))
    return asof_lookup(dated, versions, "patient_id", "_day", "valid_from").select(*fact.columns, F.col("valid_from").alias("address_from"))


def versioned_patients(patients: DataFrame, versions: DataFrame, seen: list[DataFrame]) -> DataFrame:
    """Every address version, and one row without address for each other patient in ``seen``; known details beside."""
    ids = reduce(DataFrame.unionByName, [s.select("patient_id") for s in (*seen, versions)])
    ids = ids.filter(F.col("patient_id").isNotNull()).distinct()
    history = versions.withColumnRenamed("valid_from", "address_from").withColumnRenamed("valid_to", "address_to")
    rows = ids.join(history, "patient_id", "left").join(patients, "patient_id", "left")
    return rows.select(*VERSION, "address_to", "address", F.coalesce("is_current", F.lit(True)).alias("is_current"), "name", "age", "gender")


def validate(tables: dict[str, DataFrame]) -> None:
    """Raise an error if a dimension's key repeats or a fact refers to a missing row."""
    for name, keys in KEYS.items():
        if not check_unique(tables[name], keys, allow_null=True).isEmpty():
            raise ValueError(f"{name}: repeated keys")
    for fact, references in REFERENCES.items():
        for dimension, keys in references:
            used = tables[fact].select(*keys).dropna().distinct()
            if not used.join(tables[dimension], keys, "left_anti").isEmpty():
                raise ValueError(f"{fact}: {', '.join(keys)} not in {dimension}")


def load_constellation(store: TableStore, feeds: Feeds) -> None:
    """Write the three facts and four dimensions, check them as written, and publish them together."""
    paths: dict[str, str] = {}
    tables: dict[str, DataFrame] = {}

    def write(name: str, table: DataFrame) -> None:
        paths[name] = store.write_version(name, table)
        tables[name] = store.written(paths[name])

    versions = scd2_patient_addresses(feeds.addresses)
    patients = dim_patient(cleaning.clean_visit_records(feeds.visits, ["name", "age", "gender"]))
    write("fact_patient_visits", with_address_version(fact_patient_visits(feeds.visits), versions))
    write("fact_billing", with_address_version(fact_billing(feeds.bills, patients), versions))
    write("fact_pharmacy_dispensing", fact_pharmacy_dispensing(feeds.pharmacy))
    facts = [tables[name] for name in REFERENCES]
    write("dim_patient", versioned_patients(patients, versions, facts[:2]))
    write("dim_diagnosis", dim_diagnosis(cleaning.valid_visits(feeds.visits)))
    write("dim_medication", last_per_key(cleaning.complete_pharmacy(feeds.pharmacy), ["medicine_name"]).select(F.col("medicine_name").alias("medication_name"), "supplier_id", "supplier_name"))
    days = reduce(DataFrame.unionByName, [fact.select("date_id").distinct() for fact in facts]).distinct()
    write("dim_date", calendar(days.select(date_from_id("date_id").alias("full_date"))))
    validate(tables)
    store.publish(paths, "constellation")


def monthly_overview(store: TableStore) -> DataFrame:
    """One row per month with rows in any of the three stored facts."""
    month = (F.col("date_id") / 100).cast("int").alias("year_month")
    addressed = store.read("dim_patient").filter(F.col("address").isNotNull()).select(*VERSION, F.lit(True).alias("addressed"))

    def dated(name: str, count: str, **sums: F.Column) -> DataFrame:
        """Counts and sums per month, the rows with a known address apart; per version before the join, so none is hot."""
        per_version = store.read(name).groupBy(month, *VERSION).agg(F.count("*").alias(count), *[s.alias(c) for c, s in sums.items()])
        at = per_version.join(addressed, VERSION, "left")
        return at.groupBy("year_month").agg(
            F.sum(count).alias(count), F.sum(F.when(F.col("addressed"), F.col(count)).otherwise(0)).alias(f"{count}_with_address"), *[F.sum(c).alias(c) for c in sums]
        )

    costs = F.coalesce(F.col("procedure_cost") + F.col("medication_cost"), "procedure_cost", "medication_cost")
    counts = store.read("fact_pharmacy_dispensing").groupBy(month).agg(F.count("*").alias("stock_counts"), F.sum("dispensed").alias("dispensed_total"))
    parts = [dated("fact_patient_visits", "visits"), dated("fact_billing", "bills", billed_total=F.sum(costs)), counts]
    months = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("year_month")
    number = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return months.agg(
        *map(number, ["visits", "visits_with_address", "bills", "bills_with_address"]),
        F.sum("billed_total").cast("decimal(20,2)").alias("billed_total"),
        number("stock_counts"),
        F.sum("dispensed_total").cast("bigint").alias("dispensed_total"),
    )


def load_constellation_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the constellation under ``out`` and count its months from the stored tables."""
    store = TableStore(spark, out or new_work_dir(spark, "constellation"))
    load_constellation(store, Feeds(spark, root))
    return monthly_overview(store)


# --- expected-result SQL ----------------------------------------------------------

LOAD_CONSTELLATION_SQL = f"""
WITH h AS ({SCD2_PATIENT_ADDRESSES_SQL}), v AS ({FACT_PATIENT_VISITS_SQL}), b AS ({FACT_BILLING_SQL}), p AS ({FACT_PHARMACY_DISPENSING_SQL}),
a AS (SELECT date_id // 100 AS m, 1 AS visits, 0 AS bills, 0 AS counts, patient_id, date_id, NULL::DECIMAL(20,2) AS billed, NULL::BIGINT AS dispensed FROM v
      UNION ALL SELECT date_id // 100, 0, 1, 0, patient_id, date_id,
                       CASE WHEN procedure_cost IS NOT NULL OR medication_cost IS NOT NULL THEN coalesce(procedure_cost, 0) + coalesce(medication_cost, 0) END, NULL FROM b
      UNION ALL SELECT date_id // 100, 0, 0, 1, NULL, date_id, NULL, dispensed FROM p),
r AS (SELECT a.*, CASE WHEN h.address IS NOT NULL THEN 1 ELSE 0 END AS known
      FROM a LEFT JOIN h ON a.patient_id = h.patient_id AND strptime(a.date_id::VARCHAR, '%Y%m%d')::DATE >= h.valid_from
                        AND (h.valid_to IS NULL OR strptime(a.date_id::VARCHAR, '%Y%m%d')::DATE < h.valid_to))
SELECT m AS year_month, sum(visits)::BIGINT AS visits, sum(visits * known)::BIGINT AS visits_with_address, sum(bills)::BIGINT AS bills,
       sum(bills * known)::BIGINT AS bills_with_address, sum(billed) AS billed_total, sum(counts)::BIGINT AS stock_counts,
       sum(dispensed)::BIGINT AS dispensed_total
FROM r GROUP BY m"""
