"""Cleaning of the raw feeds.

Invalid rows are dropped before deduplicating, so the first *valid* row of a
key wins whatever its date. Text is copied byte for byte: case and padding
variants stay distinct values. Every row the cleaning rejects can be listed
with its reason (:func:`rejected_rows`), so nothing disappears silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.functions import (
    normalize_zip,
    parse_any_date,
    parse_claim,
    parse_money,
    parse_patient_id,
    parse_valid_date,
)
from caredock.operators import first_per_key
from caredock.operators.merge import dealt_out, sized_side
from caredock.plans.sql_snippets import (
    VALID_DATE,
    clean_bills_cte,
    clean_health_cte,
    clean_pharmacy_cte,
    clean_visits_cte,
    f,
    typed_bills_cte,
)
from caredock.session import new_work_dir
from caredock.sources.feeds import Feeds
from caredock.sources.tables import TableStore

PHARMACY_REQUIRED = ["medicine_name", "stock_level", "supplier_id", "dispensed", "supplier_name"]
BILL_FIELDS = ["patient_id", "procedure_cost", "medication_cost", "insurance_claim", "billing_date"]


# --- visits -----------------------------------------------------------------

def valid_visits(visits: DataFrame) -> DataFrame:
    """Visit records with a valid visit date, the date parsed."""
    return visits.withColumn("visit_date", parse_valid_date("visit_date")).filter(F.col("visit_date").isNotNull())


VISIT_DETAILS = ["name", "age", "gender", "diagnosis", "diagnosis_description"]


def clean_visit_records(visits: DataFrame, details: list[str] = VISIT_DETAILS) -> DataFrame:
    """The first valid visit record per patient (null ids are one key).

    ``details`` names the columns the caller needs besides ``_seq``,
    ``patient_id`` and ``visit_date``. Only these are read, sorted and shuffled.
    """
    return first_per_key(valid_visits(visits).select("_seq", "patient_id", *details, "visit_date"), ["patient_id"])


def known_patients(visits: DataFrame) -> DataFrame:
    """The ids that the patient dimension holds: those with a valid visit."""
    return valid_visits(visits).filter(F.col("patient_id").isNotNull()).select("patient_id").distinct()


def standardize_visit_dates(visits: DataFrame) -> DataFrame:
    """Every visit record's date parsed from any of the three known formats."""
    return visits.select("_seq", F.col("visit_date").alias("visit_date_raw"), parse_any_date("visit_date").alias("visit_date"))


# --- billing ----------------------------------------------------------------

def type_bills(bills: DataFrame, distinct: bool = True, extra: list[str] | None = None) -> DataFrame:
    """Bill lines typed to warehouse types; one row per ``_seq`` when ``distinct``.

    Rows stored twice are identical in every column, so any copy serves.
    """
    if distinct:
        bills = bills.dropDuplicates(["_seq"])
    return bills.select(
        "_seq",
        "batch_id",
        parse_patient_id("patient_id").alias("patient_id"),
        parse_money("procedure_cost").alias("procedure_cost"),
        parse_money("medication_cost").alias("medication_cost"),
        parse_claim("insurance_claim").alias("insurance_claim"),
        parse_valid_date("billing_date").alias("billing_date"),
        *(extra or []),
    )


def clean_billing(bills: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The first validly dated bill per typed patient id (null ids are one key).

    Copies of a row share its ``_seq``, so taking the smallest ``_seq`` per
    patient needs no separate duplicate removal. ``extra`` names further input
    columns to carry along unchanged.
    """
    typed = type_bills(bills, distinct=False, extra=extra).filter(F.col("billing_date").isNotNull())
    return first_per_key(typed.drop("batch_id"), ["patient_id"])


def conform_billing_types(bills: DataFrame) -> DataFrame:
    """Every distinct bill line typed, with the first field that failed typing.

    A field fails when its raw text is non-blank but types to null (out of
    range money and impossible dates included). Blank or null text is not a
    failure.
    """
    raw = bills.dropDuplicates(["_seq"])
    typed = {
        "patient_id": parse_patient_id("patient_id"),
        "procedure_cost": parse_money("procedure_cost"),
        "medication_cost": parse_money("medication_cost"),
        "insurance_claim": parse_claim("insurance_claim"),
        "billing_date": parse_valid_date("billing_date"),
    }
    reason = None
    for name in BILL_FIELDS:
        failed = F.col(name).isNotNull() & (F.trim(F.col(name)) != "") & typed[name].isNull()
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return raw.select(
        "_seq",
        *[typed[n].alias(n) for n in BILL_FIELDS],
        reason.alias("reject_reason"),
    )


# --- pharmacy ---------------------------------------------------------------

def complete_row() -> F.Column:
    """Whether a pharmacy count has every required field (blank text counts)."""
    cond = F.lit(True)
    for c in PHARMACY_REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_pharmacy(pharmacy: DataFrame) -> DataFrame:
    return pharmacy.filter(complete_row())


def clean_pharmacy(pharmacy: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The first complete count per medicine name (byte comparison).

    ``extra`` names further input columns to carry along unchanged.
    """
    cols = ["_seq", "medicine_name", "stock_level", "supplier_id", "dispensed", "supplier_name", "count_date", *(extra or [])]
    return first_per_key(complete_pharmacy(pharmacy).select(*cols), ["medicine_name"])


# --- public health ----------------------------------------------------------

def clean_health_reports(health: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Reports with a valid date and normalised zip; repeats are kept.

    ``extra`` names further input columns to carry along unchanged.
    """
    return health.select(
        "_seq",
        normalize_zip("zip_code").alias("zip_code"),
        "flu_cases",
        "covid_cases",
        parse_valid_date("report_date").alias("report_date"),
        "city",
        "region",
        *(extra or []),
    ).filter(F.col("report_date").isNotNull())


def rejected_health_reports(health: DataFrame) -> DataFrame:
    """Reports dropped for an invalid report date, with their raw values."""
    return health.filter(parse_valid_date("report_date").isNull())


# --- rejected rows ----------------------------------------------------------

def _raw_json(df: DataFrame) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def rejected_rows(
    visits: DataFrame,
    bills: DataFrame,
    pharmacy: DataFrame,
    health: DataFrame,
    kept: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Every feed row the cleaning rejects: ``feed, _seq, reason, raw``.

    ``invalid_date`` for an invalid visit, billing or report date;
    ``incomplete`` for a pharmacy row missing a required field;
    ``duplicate_key`` for a row that passed those tests but is not the kept
    row of its key. Kept rows are found by an anti join on ``_seq``, which is
    unique, so a hot patient id never skews this join. ``kept`` may hand in
    already computed cleaned feeds (keys ``visit_records``,
    ``billing_records``, ``pharmacy_counts``) instead of recomputing them.
    Where a join shuffles whole rows, they follow the kept keys, which are dealt
    out over as many tasks as the feed's number of rows asks for.
    """
    kept = kept or {}
    n_visits, n_bills, n_counts = visits.count(), bills.count(), pharmacy.count()

    def tag(df: DataFrame, feed: str, reason: F.Column) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), "_seq", reason.alias("reason"), _raw_json(df).alias("raw"))

    out = []
    v_date = parse_valid_date("visit_date")
    v_kept = kept.get("visit_records", None)
    v_kept = (v_kept if v_kept is not None else clean_visit_records(visits, [])).select("_seq")
    v_kept = sized_side(dealt_out(v_kept, n_visits, "_seq"), n_visits)
    out.append(tag(visits.filter(v_date.isNull()), "visit_records", F.lit("invalid_date")))
    out.append(tag(visits.filter(v_date.isNotNull()).join(v_kept, "_seq", "left_anti"), "visit_records", F.lit("duplicate_key")))

    distinct_bills = dealt_out(bills, n_bills, "_seq").dropDuplicates(["_seq"])
    b_date = parse_valid_date("billing_date")
    b_kept = kept.get("billing_records", None)
    b_kept = (b_kept if b_kept is not None else clean_billing(bills)).select("_seq")
    out.append(tag(distinct_bills.filter(b_date.isNull()), "billing_records", F.lit("invalid_date")))
    b_kept = sized_side(dealt_out(b_kept, n_bills, "_seq"), n_bills)  # the bills lie by _seq already
    out.append(tag(distinct_bills.filter(b_date.isNotNull()).join(b_kept, "_seq", "left_anti"), "billing_records", F.lit("duplicate_key")))

    complete = complete_pharmacy(pharmacy)
    p_kept = kept.get("pharmacy_counts", None)
    p_kept = (p_kept if p_kept is not None else clean_pharmacy(pharmacy)).select("_seq")
    out.append(tag(pharmacy.filter(~complete_row()), "pharmacy_counts", F.lit("incomplete")))
    out.append(tag(complete.join(dealt_out(p_kept, n_counts, "_seq"), "_seq", "left_anti"), "pharmacy_counts", F.lit("duplicate_key")))

    out.append(tag(rejected_health_reports(health), "health_reports", F.lit("invalid_date")))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


# --- imputation -------------------------------------------------------------

IMPUTE_OUTPUT = ["patient_id", "procedure_cost", "medication_cost", "insurance_claim", "billing_date"]


def default_fill_rules() -> dict[str, F.Column]:
    """Missing medication cost is 0.00 and a missing claim flag is false."""
    return {"medication_cost": F.lit(0).cast("decimal(10,2)"), "insurance_claim": F.lit(False)}


def impute_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill each column's nulls with its mean over ``df``, rounded half up to
    two places. All means come from one scalar subquery, computed once.

    A decimal average is itself rounded to six places, so the mean is taken in
    whole cents from the sum and the count, and rounded once.
    """

    def mean(c: str) -> F.Column:
        cents, n = F.sum(F.col(c) * 100).cast("decimal(38,0)"), F.count(c)
        half_up = F.call_function("div", 2 * F.abs(cents) + n, F.nullif(2 * n, F.lit(0)))
        return (F.signum(cents).cast("int") * half_up / F.lit(100).cast("decimal(3,0)")).cast(df.schema[c].dataType)

    means = df.select(F.struct(*[mean(c).alias(c) for c in columns]).alias("m")).scalar()
    bound = df.withColumn("_means", means)
    return bound.withColumns({c: F.coalesce(F.col(c), F.col("_means").getField(c)) for c in columns}).drop("_means")


def impute_rules(df: DataFrame, rules: dict[str, F.Column] | None = None) -> DataFrame:
    """Fill nulls by one fixed expression per column; other columns untouched."""
    rules = default_fill_rules() if rules is None else rules
    return df.withColumns({c: F.coalesce(F.col(c), expr) for c, expr in rules.items()})


# --- key checks on the raw feeds ---------------------------------------------

def check_unique_keys(visits: DataFrame, bills: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Null or repeated natural keys of the raw feeds, with their row counts."""
    from caredock.operators import check_unique

    def one(df: DataFrame, feed: str, key: F.Column) -> DataFrame:
        keyed = df.select(key.alias("key"))
        return check_unique(keyed, ["key"]).select(
            F.lit(feed).alias("feed"), F.col("key").cast("string").alias("key_value"), "row_count"
        )

    return (
        one(visits, "visit_records", F.col("patient_id"))
        .unionByName(one(type_bills(bills), "billing_records", F.col("patient_id")))
        .unionByName(one(pharmacy, "pharmacy_counts", F.col("medicine_name")))
    )


def check_foreign_keys(bills: DataFrame, visits: DataFrame) -> DataFrame:
    """Distinct bills whose typed patient id matches no visit record's id."""
    from caredock.operators import check_foreign_key

    known = visits.select("patient_id").filter(F.col("patient_id").isNotNull()).distinct()
    return check_foreign_key(type_bills(bills).select("_seq", "patient_id"), known, "patient_id")


# --- jobs -------------------------------------------------------------------

def clean_visit_records_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_visit_records(Feeds(spark, root).visits)


def clean_billing_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_billing(Feeds(spark, root).bills)


def clean_pharmacy_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_pharmacy(Feeds(spark, root).pharmacy)


def clean_health_reports_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The kept reports; those rejected for their date are stored with raw values as ``rejected_health_reports`` under ``out``."""
    health = Feeds(spark, root).health
    store = TableStore(spark, out or new_work_dir(spark, "health-reports"))
    store.publish({"rejected_health_reports": store.write_version("rejected_health_reports", rejected_health_reports(health))}, "rejected")
    return clean_health_reports(health)


def conform_billing_types_job(spark: SparkSession, root: str) -> DataFrame:
    return conform_billing_types(Feeds(spark, root).bills)


def standardize_visit_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return standardize_visit_dates(Feeds(spark, root).visits)


def quarantine_rejected_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the rejected rows with their raw values in a quarantine table; list them from it."""
    feeds = Feeds(spark, root)
    store = TableStore(spark, new_work_dir(spark, "quarantine"))
    rejected = rejected_rows(feeds.visits, feeds.bills, feeds.pharmacy, feeds.health)
    store.publish({"quarantine": store.write_version("quarantine", rejected)}, "quarantine")
    return store.read("quarantine").drop("raw")


def impute_billing_mean_job(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_billing(Feeds(spark, root).bills).select(*IMPUTE_OUTPUT)
    return impute_mean(clean, ["procedure_cost", "medication_cost"])


def impute_billing_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return impute_rules(clean_billing(Feeds(spark, root).bills).select(*IMPUTE_OUTPUT))


def check_unique_keys_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return check_unique_keys(feeds.visits, feeds.bills, feeds.pharmacy)


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return check_foreign_keys(feeds.bills, feeds.visits)


# --- expected-result SQL (DuckDB, over the raw feeds) -----------------------------

CLEAN_VISIT_RECORDS_SQL = f"WITH {clean_visits_cte()} SELECT * FROM clean_visits"
CLEAN_BILLING_SQL = f"WITH {typed_bills_cte()}, {clean_bills_cte()} SELECT * FROM clean_bills"
CLEAN_PHARMACY_SQL = f"WITH {clean_pharmacy_cte()} SELECT * FROM clean_pharmacy"
CLEAN_HEALTH_REPORTS_SQL = f"WITH {clean_health_cte()} SELECT * FROM clean_health"

STANDARDIZE_VISIT_DATES_SQL = f"""
SELECT _seq, visit_date AS visit_date_raw,
  CASE WHEN {f(VALID_DATE, 'visit_date')} IS NOT NULL THEN {f(VALID_DATE, 'visit_date')}
       WHEN regexp_full_match(trim(visit_date), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(trim(visit_date), '%m/%d/%Y')::DATE
       WHEN regexp_full_match(trim(visit_date), '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN try_strptime(trim(visit_date), '%d-%m-%Y')::DATE
  END AS visit_date
FROM visit_records"""

CONFORM_BILLING_TYPES_SQL = f"""
WITH raw AS (SELECT DISTINCT * FROM billing_records), {typed_bills_cte()}
SELECT t._seq, t.patient_id, t.procedure_cost, t.medication_cost, t.insurance_claim, t.billing_date,
  CASE WHEN nullif(trim(r.patient_id), '') IS NOT NULL AND t.patient_id IS NULL THEN 'patient_id'
       WHEN nullif(trim(r.procedure_cost), '') IS NOT NULL AND t.procedure_cost IS NULL THEN 'procedure_cost'
       WHEN nullif(trim(r.medication_cost), '') IS NOT NULL AND t.medication_cost IS NULL THEN 'medication_cost'
       WHEN nullif(trim(r.insurance_claim), '') IS NOT NULL AND t.insurance_claim IS NULL THEN 'insurance_claim'
       WHEN nullif(trim(r.billing_date), '') IS NOT NULL AND t.billing_date IS NULL THEN 'billing_date'
  END AS reject_reason
FROM typed_bills t JOIN raw r USING (_seq)"""

QUARANTINE_REJECTED_ROWS_SQL = f"""
WITH {clean_visits_cte()}, {typed_bills_cte()}, {clean_bills_cte()}, {clean_pharmacy_cte()}
SELECT 'visit_records' AS feed, _seq,
       CASE WHEN {f(VALID_DATE, 'visit_date')} IS NULL THEN 'invalid_date' ELSE 'duplicate_key' END AS reason
FROM visit_records WHERE _seq NOT IN (SELECT _seq FROM clean_visits)
UNION ALL
SELECT 'billing_records', _seq, CASE WHEN billing_date IS NULL THEN 'invalid_date' ELSE 'duplicate_key' END
FROM typed_bills WHERE _seq NOT IN (SELECT _seq FROM clean_bills)
UNION ALL
SELECT 'pharmacy_counts', _seq,
       CASE WHEN medicine_name IS NULL OR stock_level IS NULL OR supplier_id IS NULL OR dispensed IS NULL
                 OR supplier_name IS NULL THEN 'incomplete' ELSE 'duplicate_key' END
FROM pharmacy_counts WHERE _seq NOT IN (SELECT _seq FROM clean_pharmacy)
UNION ALL
SELECT 'health_reports', _seq, 'invalid_date' FROM health_reports WHERE {f(VALID_DATE, 'report_date')} IS NULL"""

IMPUTE_BILLING_MEAN_SQL = f"""WITH {typed_bills_cte()}, {clean_bills_cte()},
m AS (SELECT CAST(round(avg(procedure_cost), 2) AS DECIMAL(10,2)) AS p,
             CAST(round(avg(medication_cost), 2) AS DECIMAL(10,2)) AS mc FROM clean_bills)
SELECT patient_id, coalesce(procedure_cost, m.p) AS procedure_cost, coalesce(medication_cost, m.mc) AS medication_cost,
       insurance_claim, billing_date
FROM clean_bills, m"""

IMPUTE_BILLING_RULES_SQL = f"""WITH {typed_bills_cte()}, {clean_bills_cte()}
SELECT patient_id, procedure_cost, coalesce(medication_cost, 0.00::DECIMAL(10,2)) AS medication_cost,
       coalesce(insurance_claim, false) AS insurance_claim, billing_date
FROM clean_bills"""

CHECK_UNIQUE_KEYS_SQL = f"""WITH {typed_bills_cte()}
SELECT 'visit_records' AS feed, CAST(patient_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM visit_records GROUP BY patient_id HAVING count(*) > 1 OR patient_id IS NULL
UNION ALL
SELECT 'billing_records', CAST(patient_id AS VARCHAR), count(*) FROM typed_bills
GROUP BY patient_id HAVING count(*) > 1 OR patient_id IS NULL
UNION ALL
SELECT 'pharmacy_counts', medicine_name, count(*) FROM pharmacy_counts
GROUP BY medicine_name HAVING count(*) > 1 OR medicine_name IS NULL"""

CHECK_FOREIGN_KEYS_SQL = f"""WITH {typed_bills_cte()}
SELECT _seq, patient_id FROM typed_bills
WHERE patient_id IS NOT NULL
  AND patient_id NOT IN (SELECT patient_id FROM visit_records WHERE patient_id IS NOT NULL)"""
