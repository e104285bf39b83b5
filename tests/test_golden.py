"""The 25-row golden fixture through cleaning, the warehouse and the reports."""

import datetime as dt
from decimal import Decimal

import pytest

from caredock.plans import cleaning, dimensions, facts, reports
from tests.feeds import golden


@pytest.fixture(scope="module")
def built(spark):
    f = golden(spark)
    cv = cleaning.clean_visit_records(f["visit_records"])
    cb = cleaning.clean_billing(f["billing_records"])
    cp = cleaning.clean_pharmacy(f["pharmacy_counts"])
    ch = cleaning.clean_health_reports(f["health_reports"])
    dates = dimensions.dim_date_from_clean(cv, cb, ch)
    t = {
        "dim_patient": dimensions.dim_patient(cv),
        "dim_diagnosis": dimensions.dim_diagnosis(cv),
        "dim_date": dates,
        "dim_supplier": dimensions.dim_supplier(cp),
        "dim_medication": dimensions.dim_medication(cp),
        "dim_zip_code": dimensions.dim_zip_code(ch),
        "fact_treatment_costs": facts.fact_treatment_costs(cb, cv),
        "fact_medication_demand": facts.fact_medication_demand(cp, dates),
        "fact_outbreak": facts.fact_outbreak(ch, cv),
    }
    t["report_treatment_cost"] = reports.report_treatment_cost(t["fact_treatment_costs"], t["dim_diagnosis"], t["dim_patient"])
    t["report_replenishment"] = reports.report_replenishment(t["fact_medication_demand"], t["dim_supplier"])
    t["report_outbreak_visits"] = reports.report_outbreak_visits(t["fact_outbreak"], t["dim_zip_code"], t["dim_diagnosis"])
    return t


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_row_counts(built):
    expected = {
        "dim_patient": 5, "dim_diagnosis": 2, "dim_date": 6, "dim_supplier": 2, "dim_medication": 3,
        "dim_zip_code": 3, "fact_treatment_costs": 4, "fact_medication_demand": 3, "fact_outbreak": 7,
        "report_treatment_cost": 3, "report_replenishment": 3, "report_outbreak_visits": 4,
    }
    assert {k: built[k].count() for k in expected} == expected


def test_first_valid_record_wins(built):
    pat = {r["patient_id"]: r for r in built["dim_patient"].collect()}
    assert pat[1]["age"] == 30 and pat[2]["name"] == "Pat_2"


def test_dimensions(built):
    assert rows(built["dim_diagnosis"], "diagnosis_code", "diagnosis_description") == [("COV", "Covid-19"), ("FLU", "Seasonal flu")]
    assert [r[0] for r in rows(built["dim_date"], "full_date")] == [
        dt.date(2025, 1, 1), dt.date(2025, 4, 1), dt.date(2025, 4, 2), dt.date(2025, 4, 3), dt.date(2025, 4, 5), dt.date(2025, 4, 9)
    ]
    assert rows(built["dim_supplier"], "supplier_id", "supplier_name") == [(1, "Sup_1"), (2, "Sup_2")]
    assert rows(built["dim_zip_code"], "zip_code", "city", "region") == [("10001", "New", "Reg_2"), ("10002", "B", "Reg_1"), ("10004", "D", "Reg_3")]
    assert rows(built["dim_medication"], "medication_id", "medication_name") == [(1, "Med_A"), (2, "Med_B"), (3, "Med_C")]


def test_reports(built):
    assert rows(built["report_treatment_cost"], "diagnosis_code", "age", "gender", "avg_treatment_cost") == [
        ("COV", 67, "M", Decimal("440.000000")),
        ("FLU", 30, "F", Decimal("165.005000")),
        ("FLU", 34, "F", Decimal("550.000000")),
    ]
    assert rows(built["report_replenishment"], "medication_name", "supplier_name", "stock_level", "dispensed", "alert_status") == [
        ("Med_A", "Sup_1", 19, 10, "REPLENISH"), ("Med_B", "Sup_1", 20, 10, "OK"), ("Med_C", "Sup_2", 0, 0, "OK")
    ]
    assert rows(built["report_outbreak_visits"], "zip_code", "diagnosis_code", "total_visits", "total_flu_cases", "total_covid_cases") == [
        ("10001", "COV", 2, 30, 300), ("10001", "FLU", 5, 35, 350), ("10002", "COV", 1, 7, 70), ("10002", "FLU", 2, 7, 70)
    ]


def test_snapshot_absent_gives_empty_fact(spark):
    f = golden(spark)
    cp = cleaning.clean_pharmacy(f["pharmacy_counts"])
    dates = dimensions.dim_date_from_clean(
        cleaning.clean_visit_records(f["visit_records"]),
        cleaning.clean_billing(f["billing_records"]),
        cleaning.clean_health_reports(f["health_reports"]),
    )
    assert facts.fact_medication_demand(cp, dates, dt.date(2030, 1, 1)).count() == 0
