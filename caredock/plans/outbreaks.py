"""How hospital visits follow reported cases: days later, and within a region.

The reports need only sums for their coefficients. Visits are reduced to one
row per series and day first, and a day without visits adds nothing to the
sums that involve visits, so no grid of diagnoses and days is built.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caredock.functions.dates import date_from_id
from caredock.plans import cleaning
from caredock.plans.analytics import daily_cases, pearson, region_daily_cases
from caredock.plans.facts import fact_patient_visits
from caredock.plans.hospitals import read_hospitals, read_visit_hospitals
from caredock.session import materialize
from caredock.sources.feeds import Feeds

EXACT = "decimal(38,0)"
CASES = ("flu_cases", "covid_cases")
SAME_R = 1e-9  # coefficients closer than this are equal


def _correlate(visits: DataFrame, cases: DataFrame, series: str, how: str) -> DataFrame:
    """Correlations per diagnosis and ``series``, a column that visits and cases share.

    ``visits`` has one row per series, diagnosis and day with its count ``x``;
    ``cases`` one per series and day. ``how`` joins series that have no cases.
    """
    totals = cases.groupBy(series).agg(
        F.count(F.lit(1)).alias("days"),
        *[F.count(c).alias(f"n_{c}") for c in CASES],
        *[F.sum(F.col(c).cast(EXACT)).alias(f"sy_{c}") for c in CASES],
        *[F.sum(F.col(c).cast(EXACT) * F.col(c)).alias(f"syy_{c}") for c in CASES],
    )

    def known(value: F.Column, c: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(c).isNotNull(), value)), F.lit(0).cast(EXACT))

    x = F.col("x").cast(EXACT)
    sums = visits.join(cases, [series, "day"], "left").groupBy(series, "diagnosis_code").agg(
        F.sum("x").alias("visits"),
        *[known(x, c).alias(f"sx_{c}") for c in CASES],
        *[known(x * F.col("x"), c).alias(f"sxx_{c}") for c in CASES],
        *[known(x * F.col(c), c).alias(f"sxy_{c}") for c in CASES],
    )
    r = {c: pearson(*[F.col(f"{s}_{c}") for s in ("n", "sx", "sy", "sxx", "syy", "sxy")]) for c in CASES}
    return sums.join(totals, series, how).select(
        series,
        "diagnosis_code",
        "visits",
        F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        r["flu_cases"].alias("r_flu"),
        r["covid_cases"].alias("r_covid"),
    )


def report_outbreak_correlation_lagged(fact_visits: DataFrame, clean_health: DataFrame, max_lag: int = 14) -> DataFrame:
    """Correlation of daily visits with the cases reported 1 to ``max_lag`` days earlier.

    Visit days outside the span of the visits fact are unknown, not zero, and
    pair with nothing.
    """
    lags = F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag_days")
    daily = materialize(
        fact_visits.groupBy("diagnosis_code", date_from_id("date_id").alias("day")).agg(F.count(F.lit(1)).alias("x"))
    )
    first, last = daily.select(F.min("day")).scalar(), daily.select(F.max("day")).scalar()
    earlier = (
        daily_cases(clean_health)
        .select("*", lags)
        .withColumn("day", F.date_add("day", F.col("lag_days")))
        .filter((F.col("day") >= first) & (F.col("day") <= last))
    )
    visits = daily.filter(F.col("diagnosis_code").isNotNull()).select("*", lags)
    return _correlate(visits, earlier, "lag_days", "left").select("diagnosis_code", "lag_days", "days", "r_flu", "r_covid")


def _local_series(
    fact_visits: DataFrame, visit_hospitals: DataFrame, hospitals: DataFrame, clean_health: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Daily visits ``x`` per region and diagnosis at the region's hospitals, and the region's daily cases."""
    regions = hospitals.filter(F.col("region").isNotNull()).select("hospital_id", "region")
    visits = (
        fact_visits.filter(F.col("diagnosis_code").isNotNull())
        .join(visit_hospitals, "_seq")
        .groupBy("hospital_id", "diagnosis_code", date_from_id("date_id").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(regions, "hospital_id")
        .groupBy("region", "diagnosis_code", "day")
        .agg(F.sum("n").alias("x"))
    )
    cases = (
        region_daily_cases(clean_health)
        .filter(F.col("region").isNotNull())
        .select("region", F.col("report_date").alias("day"), *CASES)
    )
    return visits, cases


def report_local_outbreaks(
    fact_visits: DataFrame, visit_hospitals: DataFrame, hospitals: DataFrame, clean_health: DataFrame
) -> DataFrame:
    """Correlation of a region's daily cases with visits to that region's own hospitals."""
    return _correlate(*_local_series(fact_visits, visit_hospitals, hospitals, clean_health), "region", "inner")


def shifts_as_strong(visits: np.ndarray, cases: np.ndarray, r: float) -> int:
    """For how many shifts of the cases, from the end back to the start, the absolute r is at least that of ``r``.

    One Fourier transform gives the products of all shifts at once.
    """
    x, y = visits - visits.mean(), cases - cases.mean()
    together = np.fft.irfft(np.fft.rfft(x) * np.conj(np.fft.rfft(y)), len(x))
    shifted = np.abs(together[1:]) / np.sqrt((x @ x) * (y @ y))
    return int((shifted > abs(r) - SAME_R).sum())


def _with_chance(link: pd.DataFrame) -> pd.DataFrame:
    """One link with the number of shifts, its own place included, at which the series agree as well."""
    row = link.iloc[0]
    order = np.argsort(row["reported"])
    days, cases = row["reported"][order], row["cases"][order].astype(float)
    counted = dict(zip(row["visited"], row["visits"]))
    visits = np.array([counted.get(day, 0) for day in days], dtype=float)
    names = ["region", "diagnosis_code", "disease", "r"]
    return link[names].assign(days=len(days), as_strong=1 + shifts_as_strong(visits, cases, row["r"]))


def outbreak_link_significance(
    fact_visits: DataFrame, visit_hospitals: DataFrame, hospitals: DataFrame, clean_health: DataFrame, rate: str = "0.05"
) -> DataFrame:
    """Which local correlations are more than chance, with at most a share of ``rate`` false ones among them.

    Both series follow the seasons, so days are no independent samples. Chance is therefore
    measured by moving the cases against the visits by every possible number of days, which keeps the
    course of each series. The rate is held over all links by the procedure of Benjamini and Hochberg.
    A task handles one link at a time, two arrays that are as long as there are days.
    """
    visits, cases = map(materialize, _local_series(fact_visits, visit_hospitals, hospitals, clean_health))
    r_of = F.explode(F.create_map(F.lit("flu"), F.col("r_flu"), F.lit("covid"), F.col("r_covid"))).alias("disease", "r")
    links = _correlate(visits, cases, "region", "inner").select("region", "diagnosis_code", r_of).filter(F.col("r").isNotNull())

    number = F.unix_date("day").alias("day")
    cases_of = F.explode(F.create_map(F.lit("flu"), F.col("flu_cases"), F.lit("covid"), F.col("covid_cases"))).alias("disease", "y")
    reported = cases.select("region", number, cases_of).filter(F.col("y").isNotNull()).groupBy("region", "disease").agg(
        F.collect_list(F.struct("day", "y")).alias("reported")
    )
    visited = visits.select("region", "diagnosis_code", number, "x").groupBy("region", "diagnosis_code").agg(
        F.collect_list(F.struct("day", "x")).alias("visited")
    )
    series = links.join(reported, ["region", "disease"]).join(visited, ["region", "diagnosis_code"])
    arrays = {"reported": "reported.day", "cases": "reported.y", "visited": "visited.day", "visits": "visited.x"}
    tested = materialize(
        series.select("region", "diagnosis_code", "disease", "r", *[F.col(c).alias(name) for name, c in arrays.items()])
        .groupBy("region", "diagnosis_code", "disease")
        .applyInPandas(_with_chance, "region string, diagnosis_code string, disease string, r double, days long, as_strong long")
        .withColumn("p_value", F.col("as_strong") / F.col("days"))
    )
    # The largest p-value that its rank allows. P-values are fractions of days, so there are few different ones.
    up_to = Window.orderBy("p_value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = tested.groupBy("p_value").agg(F.count("*").alias("n"), F.min(F.struct("days", "as_strong")).alias("p")).select(
        "p_value", "p.*", F.sum("n").over(up_to).cast("decimal(15,0)").alias("rank")
    )
    links_in_all = tested.agg(F.count("*").cast("decimal(15,0)")).scalar()
    allowed = F.col("as_strong") * links_in_all <= F.lit(Decimal(rate)) * F.col("rank") * F.col("days").cast("decimal(9,0)")
    limit = ranked.filter(allowed).agg(F.max("p_value")).scalar()
    significant = F.coalesce(F.col("p_value") <= limit, F.lit(False))
    return tested.select("region", "diagnosis_code", "disease", "days", "r", "p_value", significant.alias("is_significant"))


# --- jobs -------------------------------------------------------------------

def report_outbreak_correlation_lagged_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return report_outbreak_correlation_lagged(fact_patient_visits(feeds.visits), cleaning.clean_health_reports(feeds.health))


def report_local_outbreaks_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return report_local_outbreaks(
        fact_patient_visits(feeds.visits),
        read_visit_hospitals(spark, root),
        read_hospitals(spark, root),
        cleaning.clean_health_reports(feeds.health),
    )


def outbreak_link_significance_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return outbreak_link_significance(
        fact_patient_visits(feeds.visits),
        read_visit_hospitals(spark, root),
        read_hospitals(spark, root),
        cleaning.clean_health_reports(feeds.health),
    )
