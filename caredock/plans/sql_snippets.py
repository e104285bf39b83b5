"""Shared DuckDB SQL fragments for the expected-result SQL constants."""

# A valid feed date: trimmed ISO day with an optional time, naming a real day.
VALID_DATE = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)?') "
    "THEN try_cast(substr(trim({c}), 1, 10) AS DATE) END"
)
PATIENT_ID = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]+(\\.0+)?') "
    "THEN try_cast(regexp_extract(trim({c}), '^([0-9]+)', 1) AS BIGINT) END"
)
MONEY = (
    "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?') "
    "AND abs(try_cast(trim({c}) AS DECIMAL(38,2))) < 100000000 "
    "THEN CAST(try_cast(trim({c}) AS DECIMAL(38,2)) AS DECIMAL(10,2)) END"
)
CLAIM = (
    "CASE WHEN lower(trim({c})) IN ('true','1') THEN true "
    "WHEN lower(trim({c})) IN ('false','0') THEN false END"
)
ZIP = "CASE WHEN {c} IS NOT NULL THEN regexp_replace(trim({c}), '\\.0$', '') END"
DATE_ID = "CAST(year({c})*10000 + month({c})*100 + day({c}) AS INTEGER)"
YEAR_MONTH = "CAST(year({c})*100 + month({c}) AS INTEGER)"


def f(template: str, c: str) -> str:
    return template.format(c=c)


def clean_visits_cte() -> str:
    return f"""clean_visits AS (
    SELECT _seq, patient_id, name, age, gender, diagnosis, diagnosis_description, visit_date FROM (
        SELECT v.* EXCLUDE (visit_date, batch_id), {f(VALID_DATE, 'visit_date')} AS visit_date,
               row_number() OVER (PARTITION BY patient_id ORDER BY _seq) AS rn
        FROM visit_records v WHERE {f(VALID_DATE, 'visit_date')} IS NOT NULL) WHERE rn = 1)"""


def typed_bills_cte() -> str:
    return f"""typed_bills AS (
    SELECT DISTINCT _seq, batch_id, {f(PATIENT_ID, 'patient_id')} AS patient_id,
           {f(MONEY, 'procedure_cost')} AS procedure_cost, {f(MONEY, 'medication_cost')} AS medication_cost,
           {f(CLAIM, 'insurance_claim')} AS insurance_claim, {f(VALID_DATE, 'billing_date')} AS billing_date
    FROM billing_records)"""


def clean_bills_cte() -> str:
    return """clean_bills AS (
    SELECT _seq, patient_id, procedure_cost, medication_cost, insurance_claim, billing_date FROM (
        SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY _seq) AS rn
        FROM typed_bills WHERE billing_date IS NOT NULL) WHERE rn = 1)"""


def clean_pharmacy_cte() -> str:
    return """clean_pharmacy AS (
    SELECT _seq, medicine_name, stock_level, supplier_id, dispensed, supplier_name, count_date FROM (
        SELECT *, row_number() OVER (PARTITION BY medicine_name ORDER BY _seq) AS rn
        FROM pharmacy_counts
        WHERE medicine_name IS NOT NULL AND stock_level IS NOT NULL AND supplier_id IS NOT NULL
          AND dispensed IS NOT NULL AND supplier_name IS NOT NULL) WHERE rn = 1)"""


def clean_health_cte() -> str:
    return f"""clean_health AS (
    SELECT _seq, {f(ZIP, 'zip_code')} AS zip_code, flu_cases, covid_cases,
           {f(VALID_DATE, 'report_date')} AS report_date, city, region
    FROM health_reports WHERE {f(VALID_DATE, 'report_date')} IS NOT NULL)"""


def visits_fact_cte() -> str:
    return f"""visits_fact AS (
    SELECT _seq, patient_id, diagnosis AS diagnosis_code, {f(VALID_DATE, 'visit_date')} AS visit_date
    FROM visit_records WHERE {f(VALID_DATE, 'visit_date')} IS NOT NULL)"""
