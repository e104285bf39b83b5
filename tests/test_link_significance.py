"""Chance correlations between local outbreaks and visits, against shifting the series one by one."""

import os

import numpy as np
import pytest

from caredock.plans import outbreaks


def as_strong_by_hand(visits, cases, r):
    shifted = [np.corrcoef(visits, np.roll(cases, k))[0, 1] for k in range(1, len(cases))]
    return sum(abs(s) > abs(r) - 1e-9 for s in shifted)


def test_all_shifts_at_once_equal_single_shifts():
    rng = np.random.default_rng(5)
    for days in (2, 3, 10, 101):
        visits, cases = rng.integers(0, 4, days).astype(float), rng.integers(0, 90, days).astype(float)
        visits[0], cases[0] = 9, 200
        r = np.corrcoef(visits, cases)[0, 1]
        assert outbreaks.shifts_as_strong(visits, cases, r) == as_strong_by_hand(visits, cases, r)
    weekly = np.tile([1.0, 2, 3, 4, 5, 6, 9], 4)  # every seventh shift gives the same series
    assert outbreaks.shifts_as_strong(weekly, weekly, 1.0) == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_links_are_those_of_the_report(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = outbreaks.outbreak_link_significance_job(spark, root).toPandas()
    report = outbreaks.report_local_outbreaks_job(spark, root).toPandas()
    want = {(r.region, r.diagnosis_code, d): v for r in report.itertuples() for d, v in (("flu", r.r_flu), ("covid", r.r_covid)) if v == v}
    assert {(g.region, g.diagnosis_code, g.disease): g.r for g in got.itertuples()} == want
    p = np.sort(got.p_value.to_numpy())
    passing = p[p <= 0.05 * np.arange(1, len(p) + 1) / len(p) + 1e-15]
    assert (got.is_significant == (got.p_value <= (passing.max() if len(passing) else -1))).all()
    assert got.p_value.between(0, 1, inclusive="right").all()


def test_only_the_linked_series_is_significant(spark):
    # made-up series: visits for A follow the flu cases, those for the other codes don't
    rng = np.random.default_rng(6)
    days = [int(d.replace("-", "")) for d in np.datetime_as_string(np.arange("2024-01-01", "2024-07-19", dtype="datetime64[D]"))]
    cases = rng.integers(1, 9, len(days))
    codes = {"A": cases, **{f"B{i}": rng.integers(0, 5, len(days)) for i in range(9)}}
    rows = [(code, day) for code, counts in codes.items() for day, n in zip(days, counts) for _ in range(n)]
    visits = spark.createDataFrame([(i, i, c, d) for i, (c, d) in enumerate(rows)], "_seq long, patient_id long, diagnosis_code string, date_id int")
    at = visits.selectExpr("_seq", "1L AS hospital_id")
    hospitals = spark.createDataFrame([(1, "North")], "hospital_id long, region string")
    health = spark.createDataFrame(
        [(i, "1", int(n), None, str(d), "c", "North") for i, (d, n) in enumerate(zip(days, cases))],
        "_seq long, zip_code string, flu_cases int, covid_cases int, d string, city string, region string",
    ).selectExpr("*", "to_date(d, 'yyyyMMdd') AS report_date")
    got = outbreaks.outbreak_link_significance(visits, at, hospitals, health).collect()
    assert len(got) == 10 and {r["diagnosis_code"] for r in got if r["is_significant"]} == {"A"}
    assert all(r["days"] == 200 and r["disease"] == "flu" for r in got)
