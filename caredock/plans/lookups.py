"""Parameterised SQL lookups for analysts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from caredock.plans.facts import fact_patient_visits
from caredock.sources.feeds import Feeds

# Values are bound as named parameters, never spliced into the text, so a
# parameter holding quotes or SQL matches nothing and runs nothing.
VISITS_ON_DAY_SQL = """
SELECT _seq, patient_id, diagnosis_code, date_id
FROM {visits}
WHERE diagnosis_code = :diagnosis
  AND date_id = year(:day) * 10000 + month(:day) * 100 + day(:day)
"""


def sql_query(spark: SparkSession, text: str, params: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames with named parameters bound as values.

    ``{name}`` in the text refers to the DataFrame passed as ``name``;
    ``:param`` markers take their values from ``params``.
    """
    return spark.sql(text, args=params or {}, **frames)


def visits_on_day(spark: SparkSession, fact_visits: DataFrame, diagnosis: str, day: dt.date) -> DataFrame:
    """Visits with one diagnosis code (byte for byte) on one day."""
    return sql_query(spark, VISITS_ON_DAY_SQL, {"diagnosis": diagnosis, "day": day}, visits=fact_visits)


def visits_on_day_sql_job(
    spark: SparkSession, root: str, diagnosis: str = "FLU", day: dt.date = dt.date(2025, 1, 15)
) -> DataFrame:
    return visits_on_day(spark, fact_patient_visits(Feeds(spark, root).visits), diagnosis, day)


VISITS_ON_DAY_REFERENCE_SQL = """
SELECT _seq, patient_id, diagnosis AS diagnosis_code, 20250115 AS date_id
FROM visit_records
WHERE diagnosis = 'FLU'
  AND regexp_full_match(trim(visit_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?)?')
  AND try_cast(substr(trim(visit_date), 1, 10) AS DATE) = DATE '2025-01-15'"""
