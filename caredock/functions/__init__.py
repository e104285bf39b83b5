"""Column expressions shared by every job; all are built-in Spark functions."""

from caredock.functions.dates import (
    date_id,
    parse_any_date,
    parse_valid_date,
    weekday_name,
    year_month,
)
from caredock.functions.labels import age_band, alert_status, fold_case_accents
from caredock.functions.typing import (
    parse_claim,
    parse_money,
    parse_patient_id,
    normalize_zip,
    zip_as_number,
)

__all__ = [
    "age_band",
    "alert_status",
    "date_id",
    "fold_case_accents",
    "normalize_zip",
    "parse_any_date",
    "parse_claim",
    "parse_money",
    "parse_patient_id",
    "parse_valid_date",
    "weekday_name",
    "year_month",
    "zip_as_number",
]
