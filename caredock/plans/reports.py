"""Reports over the warehouse: treatment cost, replenishment and outbreaks.

Each report takes warehouse tables (facts and dimensions) as DataFrames, so
it runs the same over freshly built frames or over stored tables. The
``*_job`` functions build what a report needs from the raw feeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.functions import age_band, alert_status, fold_case_accents, year_month, zip_as_number
from caredock.plans import cleaning
from caredock.plans.dimensions import dim_date_from_clean, dim_supplier, dim_zip_code
from caredock.plans.facts import (
    DEFAULT_SNAPSHOT_DATE,
    fact_medication_demand,
    fact_outbreak,
    fact_treatment_costs,
)
from caredock.plans.sql_snippets import (
    YEAR_MONTH,
    clean_bills_cte,
    clean_health_cte,
    clean_pharmacy_cte,
    clean_visits_cte,
    f,
    typed_bills_cte,
)
from caredock.session import materialize
from caredock.sources.feeds import Feeds


def treatment_cost(procedure: str = "procedure_cost", medication: str = "medication_cost") -> F.Column:
    """Procedure plus medication cost; null when either is null."""
    return F.col(procedure) + F.col(medication)


def avg_treatment_cost() -> F.Column:
    """Mean treatment cost as decimal(15,6), rounded half up."""
    return F.avg(treatment_cost()).cast("decimal(15,6)").alias("avg_treatment_cost")


def _costs_with_patients(fact_tc: DataFrame, dim_diag: DataFrame, dim_pat: DataFrame) -> DataFrame:
    """Treatment facts with a known diagnosis, carrying the patient's age and gender."""
    return fact_tc.join(dim_diag.select("diagnosis_code"), "diagnosis_code", "left_semi").join(
        dim_pat.select("patient_id", "age", "gender"), "patient_id"
    )


def report_treatment_cost(fact_tc: DataFrame, dim_diag: DataFrame, dim_pat: DataFrame) -> DataFrame:
    """Average treatment cost per diagnosis, exact age and gender."""
    return (
        _costs_with_patients(fact_tc, dim_diag, dim_pat)
        .groupBy("diagnosis_code", "age", "gender")
        .agg(avg_treatment_cost())
    )


def report_treatment_cost_ci(fact_tc: DataFrame, dim_diag: DataFrame, dim_pat: DataFrame) -> DataFrame:
    """As :func:`report_treatment_cost`, grouping codes and genders ignoring
    case and accents, and reporting them folded to upper case."""
    rows = _costs_with_patients(fact_tc, dim_diag, dim_pat)
    return rows.groupBy(
        fold_case_accents("diagnosis_code").alias("diagnosis_code"),
        "age",
        fold_case_accents("gender").alias("gender"),
    ).agg(avg_treatment_cost())


def report_cost_by_age_band(fact_tc: DataFrame, dim_diag: DataFrame, dim_pat: DataFrame) -> DataFrame:
    """Average treatment cost per diagnosis, age band and gender."""
    return (
        _costs_with_patients(fact_tc, dim_diag, dim_pat)
        .groupBy("diagnosis_code", age_band("age").alias("age_band"), "gender")
        .agg(avg_treatment_cost())
    )


def monthly_treatment_cost(fact_tc: DataFrame, dim_diag: DataFrame) -> DataFrame:
    """Treatments and their average cost per diagnosis and visit month."""
    return (
        fact_tc.join(dim_diag.select("diagnosis_code"), "diagnosis_code", "left_semi")
        .groupBy("diagnosis_code", (F.col("date_id") / 100).cast("int").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("treatments"), avg_treatment_cost())
    )


def claim_rate_by_diagnosis(fact_tc: DataFrame) -> DataFrame:
    """Claimed, unclaimed and unknown claim flags per diagnosis, and the rate."""
    claim = F.col("insurance_claim")
    out = fact_tc.groupBy("diagnosis_code").agg(
        F.count(F.lit(1)).alias("treatments"),
        F.count(F.when(claim, 1)).alias("claimed"),
        F.count(F.when(~claim, 1)).alias("unclaimed"),
        F.count(F.when(claim.isNull(), 1)).alias("claim_unknown"),
    )
    decided = F.col("claimed") + F.col("unclaimed")
    return out.withColumn("claim_rate", F.when(decided > 0, F.col("claimed") / decided))


def report_replenishment(fact_md: DataFrame, dim_sup: DataFrame, factor: int = 2) -> DataFrame:
    """Each medicine's stock, dispensed units and supplier, with an alert."""
    return fact_md.join(dim_sup, "supplier_id", "left").select(
        "medication_name",
        "supplier_name",
        "stock_level",
        "dispensed",
        alert_status("stock_level", "dispensed", factor).alias("alert_status"),
    )


def supplier_replenishment_summary(replenishment: DataFrame) -> DataFrame:
    """Medicines and replenishment alerts per supplier name."""
    return replenishment.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("medicines"),
        F.count(F.when(F.col("alert_status") == "REPLENISH", 1)).alias("replenish"),
    )


def _outbreak_sums() -> list[F.Column]:
    return [
        F.sum("visit_count").cast("bigint").alias("total_visits"),
        F.sum("flu_cases").cast("bigint").alias("total_flu_cases"),
        F.sum("covid_cases").cast("bigint").alias("total_covid_cases"),
    ]


def _known_outbreak_rows(fact_ob: DataFrame, dim_zip: DataFrame, dim_diag: DataFrame) -> DataFrame:
    return fact_ob.join(dim_zip.select("zip_code"), "zip_code", "left_semi").join(
        dim_diag.select("diagnosis_code"), "diagnosis_code", "left_semi"
    )


def report_outbreak_visits(fact_ob: DataFrame, dim_zip: DataFrame, dim_diag: DataFrame) -> DataFrame:
    """Visits and reported cases per zip and diagnosis (the fact's double
    counting is kept: a report's cases count once per diagnosis that day)."""
    return _known_outbreak_rows(fact_ob, dim_zip, dim_diag).groupBy("zip_code", "diagnosis_code").agg(*_outbreak_sums())


def outbreak_visits_by_month(fact_ob: DataFrame, dim_zip: DataFrame, dim_diag: DataFrame) -> DataFrame:
    """:func:`report_outbreak_visits` per month of the fact row's date."""
    return (
        _known_outbreak_rows(fact_ob, dim_zip, dim_diag)
        .groupBy("zip_code", "diagnosis_code", (F.col("date_id") / 100).cast("int").alias("year_month"))
        .agg(*_outbreak_sums())
    )


def report_outbreak_by_region(fact_ob: DataFrame, dim_zip: DataFrame, dim_diag: DataFrame) -> DataFrame:
    """Outbreak totals rolled up from zips to their region (null is a group)."""
    rows = fact_ob.join(dim_zip.select("zip_code", "region"), "zip_code").join(
        dim_diag.select("diagnosis_code"), "diagnosis_code", "left_semi"
    )
    return rows.groupBy("region", "diagnosis_code").agg(*_outbreak_sums())


def _known_codes(clean_visits: DataFrame) -> DataFrame:
    """The codes of the diagnosis dimension, without reading their descriptions."""
    return clean_visits.select(F.col("diagnosis").alias("diagnosis_code")).filter(F.col("diagnosis_code").isNotNull()).distinct()


def report_outbreak_visits_numeric_zip(clean_health: DataFrame, clean_visits: DataFrame) -> DataFrame:
    """Outbreak totals with zips keyed as integers, as a numeric column stores them.

    '01200' and '1200' become one zip; non-numeric zips are left out. The
    zip dimension is keyed the same way, the last report winning.
    """
    numeric = clean_health.withColumn("zip_code", zip_as_number("zip_code"))
    fact = fact_outbreak(numeric, clean_visits)
    return report_outbreak_visits(fact, dim_zip_code(numeric), _known_codes(clean_visits))


# --- jobs -------------------------------------------------------------------

PATIENT_GROUPS = ("age", "gender", "diagnosis")


class _Built:
    """Warehouse frames built from raw feeds, each defined once per job, with the columns that reports use."""

    def __init__(self, spark: SparkSession, root: str, share_visits: bool = False, details: tuple[str, ...] = ("diagnosis",)):
        self.feeds = Feeds(spark, root)
        self.details = list(details)
        self.share_visits = share_visits
        self._visits = None
        self._bills = None
        self._health = None

    @property
    def clean_visits(self) -> DataFrame:
        # When it feeds a fact and dimensions of one report, it is computed once.
        if self._visits is None:
            visits = cleaning.clean_visit_records(self.feeds.visits, self.details)
            self._visits = materialize(visits) if self.share_visits else visits
        return self._visits

    @property
    def clean_bills(self) -> DataFrame:
        if self._bills is None:
            self._bills = cleaning.clean_billing(self.feeds.bills)
        return self._bills

    @property
    def fact_tc(self) -> DataFrame:
        return fact_treatment_costs(self.clean_bills, self.clean_visits)

    @property
    def dim_diag(self) -> DataFrame:
        return _known_codes(self.clean_visits)

    @property
    def dim_pat(self) -> DataFrame:
        return self.clean_visits.filter(F.col("patient_id").isNotNull()).select("patient_id", "age", "gender")

    @property
    def clean_health(self) -> DataFrame:
        if self._health is None:
            self._health = cleaning.clean_health_reports(self.feeds.health)
        return self._health

    @property
    def fact_ob(self) -> DataFrame:
        return fact_outbreak(self.clean_health, self.clean_visits)

    @property
    def dim_zip(self) -> DataFrame:
        return dim_zip_code(self.clean_health)

    def fact_md(self, snapshot_date: dt.date) -> DataFrame:
        dates = dim_date_from_clean(self.clean_visits, self.clean_bills, self.clean_health)
        return fact_medication_demand(cleaning.clean_pharmacy(self.feeds.pharmacy), dates, snapshot_date)

    @property
    def dim_sup(self) -> DataFrame:
        return dim_supplier(cleaning.clean_pharmacy(self.feeds.pharmacy))


def report_treatment_cost_job(spark: SparkSession, root: str) -> DataFrame:
    b = _Built(spark, root, share_visits=True, details=PATIENT_GROUPS)
    return report_treatment_cost(b.fact_tc, b.dim_diag, b.dim_pat)


def report_treatment_cost_ci_job(spark: SparkSession, root: str) -> DataFrame:
    b = _Built(spark, root, share_visits=True, details=PATIENT_GROUPS)
    return report_treatment_cost_ci(b.fact_tc, b.dim_diag, b.dim_pat)


def report_cost_by_age_band_job(spark: SparkSession, root: str) -> DataFrame:
    b = _Built(spark, root, share_visits=True, details=PATIENT_GROUPS)
    return report_cost_by_age_band(b.fact_tc, b.dim_diag, b.dim_pat)


def monthly_treatment_cost_job(spark: SparkSession, root: str) -> DataFrame:
    b = _Built(spark, root, share_visits=True)
    return monthly_treatment_cost(b.fact_tc, b.dim_diag)


def claim_rate_by_diagnosis_job(spark: SparkSession, root: str) -> DataFrame:
    return claim_rate_by_diagnosis(_Built(spark, root).fact_tc)


def report_replenishment_job(
    spark: SparkSession, root: str, snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE
) -> DataFrame:
    b = _Built(spark, root)
    return report_replenishment(b.fact_md(snapshot_date), b.dim_sup)


def supplier_replenishment_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_replenishment_summary(report_replenishment_job(spark, root))


def report_outbreak_visits_job(spark: SparkSession, root: str) -> DataFrame:
    b = _Built(spark, root, share_visits=True)
    return report_outbreak_visits(b.fact_ob, b.dim_zip, b.dim_diag)


def outbreak_visits_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    b = _Built(spark, root, share_visits=True)
    return outbreak_visits_by_month(b.fact_ob, b.dim_zip, b.dim_diag)


def report_outbreak_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    b = _Built(spark, root, share_visits=True)
    return report_outbreak_by_region(b.fact_ob, b.dim_zip, b.dim_diag)


def report_outbreak_visits_numeric_zip_job(spark: SparkSession, root: str) -> DataFrame:
    b = _Built(spark, root, share_visits=True)
    return report_outbreak_visits_numeric_zip(b.clean_health, b.clean_visits)


# --- expected-result SQL ----------------------------------------------------------

_TC_BASE = f"""WITH {clean_visits_cte()}, {typed_bills_cte()}, {clean_bills_cte()},
fact AS (SELECT b.patient_id, v.diagnosis AS diagnosis_code, v.visit_date, b.procedure_cost, b.medication_cost,
                b.insurance_claim
         FROM clean_bills b JOIN clean_visits v ON b.patient_id = v.patient_id),
rows AS (SELECT f.*, p.age, p.gender FROM fact f JOIN clean_visits p ON f.patient_id = p.patient_id
         WHERE f.diagnosis_code IN (SELECT diagnosis FROM clean_visits WHERE diagnosis IS NOT NULL))"""

# avg of decimals is a double in DuckDB; sum and count round half up exactly in integers.
_EXACT_AVG = (
    "CAST(CASE WHEN count(procedure_cost + medication_cost) > 0 THEN "
    "(2 * CAST(sum(procedure_cost + medication_cost) * 1000000 AS HUGEINT) "
    "+ sign(sum(procedure_cost + medication_cost)) * count(procedure_cost + medication_cost)) "
    "// (2 * count(procedure_cost + medication_cost)) END AS DECIMAL(38,0)) / 1000000"
)

REPORT_TREATMENT_COST_SQL = f"""{_TC_BASE}
SELECT diagnosis_code, age, gender, CAST({_EXACT_AVG} AS DECIMAL(15,6)) AS avg_treatment_cost
FROM rows GROUP BY diagnosis_code, age, gender"""

REPORT_COST_BY_AGE_BAND_SQL = f"""{_TC_BASE}
SELECT diagnosis_code,
  CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 34 THEN '18-34'
       WHEN age BETWEEN 35 AND 49 THEN '35-49' WHEN age BETWEEN 50 AND 64 THEN '50-64'
       WHEN age BETWEEN 65 AND 129 THEN '65+' ELSE 'unknown' END AS age_band,
  gender, CAST({_EXACT_AVG} AS DECIMAL(15,6)) AS avg_treatment_cost
FROM rows GROUP BY ALL"""

REPORT_TREATMENT_COST_CI_SQL = f"""{_TC_BASE}
SELECT upper(strip_accents(diagnosis_code)) AS diagnosis_code, age, upper(strip_accents(gender)) AS gender,
       CAST({_EXACT_AVG} AS DECIMAL(15,6)) AS avg_treatment_cost
FROM rows GROUP BY ALL"""

MONTHLY_TREATMENT_COST_SQL = f"""{_TC_BASE}
SELECT diagnosis_code, {f(YEAR_MONTH, 'visit_date')} AS year_month, count(*) AS treatments,
       CAST({_EXACT_AVG} AS DECIMAL(15,6)) AS avg_treatment_cost
FROM rows GROUP BY ALL"""

CLAIM_RATE_BY_DIAGNOSIS_SQL = f"""{_TC_BASE}
SELECT diagnosis_code, count(*) AS treatments, count(*) FILTER (WHERE insurance_claim) AS claimed,
       count(*) FILTER (WHERE NOT insurance_claim) AS unclaimed,
       count(*) FILTER (WHERE insurance_claim IS NULL) AS claim_unknown,
       CAST(count(*) FILTER (WHERE insurance_claim) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE insurance_claim IS NOT NULL), 0) AS claim_rate
FROM fact GROUP BY diagnosis_code"""

_REPLENISHMENT_BASE = f"""WITH {clean_visits_cte()}, {typed_bills_cte()}, {clean_bills_cte()},
{clean_health_cte()}, {clean_pharmacy_cte()},
d AS (SELECT visit_date AS full_date FROM clean_visits UNION SELECT billing_date FROM clean_bills
      UNION SELECT report_date FROM clean_health),
sup AS (SELECT c.supplier_id, c.supplier_name FROM clean_pharmacy c
        JOIN (SELECT supplier_id, min(_seq) s FROM clean_pharmacy GROUP BY ALL) m ON c._seq = m.s),
rep AS (SELECT p.medicine_name AS medication_name, s.supplier_name, p.stock_level, p.dispensed,
               CASE WHEN p.stock_level < CAST(p.dispensed AS BIGINT) * 2 THEN 'REPLENISH' ELSE 'OK' END AS alert_status
        FROM clean_pharmacy p LEFT JOIN sup s ON p.supplier_id = s.supplier_id
        WHERE EXISTS (SELECT 1 FROM d WHERE full_date = DATE '2025-01-01'))"""

REPORT_REPLENISHMENT_SQL = f"{_REPLENISHMENT_BASE} SELECT * FROM rep"
SUPPLIER_REPLENISHMENT_SUMMARY_SQL = f"""{_REPLENISHMENT_BASE}
SELECT supplier_name, count(*) AS medicines, count(*) FILTER (WHERE alert_status = 'REPLENISH') AS replenish
FROM rep GROUP BY supplier_name"""

_OUTBREAK_BASE = f"""WITH {clean_visits_cte()}, {clean_health_cte()},
g AS (SELECT diagnosis, visit_date, count(*) AS visit_count FROM clean_visits WHERE diagnosis IS NOT NULL
      GROUP BY diagnosis, visit_date),
zips AS (SELECT c.zip_code, c.region FROM clean_health c
         JOIN (SELECT zip_code, max(_seq) s FROM clean_health WHERE zip_code IS NOT NULL GROUP BY ALL) m ON c._seq = m.s),
fact AS (SELECT h._seq, h.zip_code, g.diagnosis AS diagnosis_code, h.report_date, g.visit_count, h.flu_cases,
                h.covid_cases
         FROM clean_health h JOIN g ON h.report_date = g.visit_date WHERE h.zip_code IS NOT NULL)"""
_OUTBREAK_SUMS = """CAST(sum(visit_count) AS BIGINT) AS total_visits, CAST(sum(flu_cases) AS BIGINT) AS total_flu_cases,
       CAST(sum(covid_cases) AS BIGINT) AS total_covid_cases"""

REPORT_OUTBREAK_VISITS_SQL = f"""{_OUTBREAK_BASE}
SELECT zip_code, diagnosis_code, {_OUTBREAK_SUMS} FROM fact GROUP BY zip_code, diagnosis_code"""
OUTBREAK_VISITS_BY_MONTH_SQL = f"""{_OUTBREAK_BASE}
SELECT zip_code, diagnosis_code, {f(YEAR_MONTH, 'report_date')} AS year_month, {_OUTBREAK_SUMS}
FROM fact GROUP BY ALL"""
REPORT_OUTBREAK_BY_REGION_SQL = f"""{_OUTBREAK_BASE}
SELECT z.region, f.diagnosis_code, {_OUTBREAK_SUMS} FROM fact f JOIN zips z USING (zip_code) GROUP BY ALL"""
REPORT_OUTBREAK_VISITS_NUMERIC_ZIP_SQL = (
    REPORT_OUTBREAK_VISITS_SQL.replace(
        "SELECT _seq, CASE WHEN zip_code IS NOT NULL THEN regexp_replace(trim(zip_code), '\\.0$', '') END AS zip_code",
        "SELECT _seq, CASE WHEN regexp_full_match(regexp_replace(trim(zip_code), '\\.0$', ''), '[0-9]+') THEN "
        "CAST(CAST(regexp_replace(trim(zip_code), '\\.0$', '') AS HUGEINT) AS VARCHAR) END AS zip_code",
    )
)
