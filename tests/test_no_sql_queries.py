"""Queries without expected-result SQL, against brute-force or exact versions."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caredock.plans import analytics, cleaning, dimensions, facts, forecast
from caredock.sources.feeds import Feeds
from tests.feeds import frame


def test_forecast_matches_numpy_fit(spark):
    rows = []
    seq = 0
    # Made-up monthly counts: a clean trend, a short history and an entry error.
    for i, month in enumerate(range(1, 13)):
        seq += 1
        rows.append((seq, f"2024-{month:02d}-28", "Trend", 100, 1, 10 + 3 * i, "S"))
    for month in (1, 2):
        seq += 1
        rows.append((seq, f"2024-{month:02d}-28", "Short", 100, 1, 40 + month, "S"))
    for i, month in enumerate(range(1, 7)):
        seq += 1
        rows.append((seq, f"2024-{month:02d}-28", "Spiky", 100, 1, 2_000_000_000 if month == 4 else 50 + i, "S"))
    seq += 1
    rows.append((seq, "2024-03-28", "Trend", 100, 1, 25, "S"))  # later count of a month replaces the earlier one
    pharmacy = frame(spark, "pharmacy_counts", rows)
    got = {r["medicine_name"]: r for r in forecast.forecast_medication_demand(pharmacy).collect()}

    assert got["Trend"]["forecast_dispensed"] == pytest.approx(46) and str(got["Trend"]["forecast_month"]) == "2025-01-01"
    assert got["Short"]["forecast_dispensed"] == pytest.approx(43)
    assert got["Spiky"]["forecast_dispensed"] == pytest.approx(56)


def test_approx_distinct_within_five_percent(spark, root_mid):
    fv = facts.fact_patient_visits(Feeds(spark, root_mid).visits)
    exact = {(r[0], r[1]): r[2] for r in analytics.monthly_visit_trend(fv).select("diagnosis_code", "year_month", "patients").collect()}
    est = {(r[0], r[1]): r[2] for r in analytics.approx_distinct_patients_by_month(fv).collect()}
    nonnull = fv.filter(F.col("patient_id").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in analytics.monthly_visit_trend(nonnull).select("diagnosis_code", "year_month", "patients").collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


def test_cost_quantiles_rank_within_one_percent(spark, root_mid):
    feeds = Feeds(spark, root_mid)
    cv = cleaning.clean_visit_records(feeds.visits)
    fb = facts.fact_billing(feeds.bills, dimensions.dim_patient(cv))
    got = analytics.approx_cost_quantiles_by_diagnosis(fb, cv).toPandas()
    diag = cv.filter(F.col("diagnosis").isNotNull() & F.col("patient_id").isNotNull()).select("patient_id", "diagnosis").toPandas()
    costs = fb.filter(F.col("procedure_cost").isNotNull() & F.col("medication_cost").isNotNull()).select(
        "patient_id", (F.col("procedure_cost") + F.col("medication_cost")).cast("double").alias("cost")
    ).toPandas()
    merged = costs.merge(diag, on="patient_id")
    for _, row in got.iterrows():
        values = np.sort(merged.loc[merged.diagnosis == row.diagnosis_code, "cost"].to_numpy())
        n = len(values)
        assert row.bills == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = np.searchsorted(values, v, "left")
            hi = np.searchsorted(values, v, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_null_profile_matches_pandas(spark, root_mid):
    feeds = Feeds(spark, root_mid)
    got = {(r["feed"], r["column_name"]): (r["rows"], r["nulls"], r["blanks"]) for r in analytics.feed_null_profile(feeds).collect()}
    for feed in ["visit_records", "billing_records", "pharmacy_counts", "health_reports", "address_changes"]:
        pdf = pd.read_parquet(os.path.join(root_mid, f"{feed}.parquet"))
        for col in pdf.columns:
            s = pdf[col]
            nulls = int(s.isna().sum())
            blanks = int(s.dropna().map(lambda v: isinstance(v, str) and v.strip(" ") == "").sum())
            assert got[(feed, col)] == (len(pdf), nulls, blanks), (feed, col)


def test_correlation_null_for_constant_series(spark):
    visits = frame(spark, "visit_records", [
        (1, 1, 1, "a", 1, "F", "FLU", "x", "2025-01-01"),
        (2, 1, 2, "b", 1, "F", "FLU", "x", "2025-01-02"),
        (3, 1, 3, "c", 1, "F", "COV", "x", "2025-01-01"),
        (4, 1, 4, "d", 1, "F", "COV", "x", "2025-01-02"),
        (5, 1, 5, "e", 1, "F", "COV", "x", "2025-01-02"),
    ])
    health = frame(spark, "health_reports", [
        (1, 1, "1", 10, 5, "2025-01-01", "c", "r"),
        (2, 1, "1", 20, 5, "2025-01-02", "c", "r"),
        (3, 1, "1", 30, 5, "2025-01-03", "c", "r"),
    ])
    got = {r["diagnosis_code"]: r for r in analytics.report_outbreak_correlation(
        facts.fact_patient_visits(visits), cleaning.clean_health_reports(health)).collect()}
    # FLU visits 1,1,0 against flu 10,20,30: r = -0.866; COVID is constant, so null.
    assert got["FLU"]["days"] == 3
    assert got["FLU"]["r_flu"] == pytest.approx(np.corrcoef([1, 1, 0], [10, 20, 30])[0, 1])
    assert got["FLU"]["r_covid"] is None
    assert got["COV"]["r_flu"] == pytest.approx(np.corrcoef([1, 2, 0], [10, 20, 30])[0, 1])
