"""Each job against its expected-result SQL, run by DuckDB over the same feeds."""

import os

import pytest

from caredock.plans import analytics, cleaning, constellation, dimensions, dispensing, event_dates, facts, history, lookups, reports
from tests.oracle import assert_same, duck

CASES = {
    "clean_visit_records": (cleaning.clean_visit_records_job, cleaning.CLEAN_VISIT_RECORDS_SQL),
    "clean_billing": (cleaning.clean_billing_job, cleaning.CLEAN_BILLING_SQL),
    "clean_pharmacy": (cleaning.clean_pharmacy_job, cleaning.CLEAN_PHARMACY_SQL),
    "clean_health_reports": (cleaning.clean_health_reports_job, cleaning.CLEAN_HEALTH_REPORTS_SQL),
    "standardize_visit_dates": (cleaning.standardize_visit_dates_job, cleaning.STANDARDIZE_VISIT_DATES_SQL),
    "conform_billing_types": (cleaning.conform_billing_types_job, cleaning.CONFORM_BILLING_TYPES_SQL),
    "quarantine_rejected_rows": (cleaning.quarantine_rejected_rows_job, cleaning.QUARANTINE_REJECTED_ROWS_SQL),
    "impute_billing_mean": (cleaning.impute_billing_mean_job, cleaning.IMPUTE_BILLING_MEAN_SQL),
    "impute_billing_rules": (cleaning.impute_billing_rules_job, cleaning.IMPUTE_BILLING_RULES_SQL),
    "check_unique_keys": (cleaning.check_unique_keys_job, cleaning.CHECK_UNIQUE_KEYS_SQL),
    "check_foreign_keys": (cleaning.check_foreign_keys_job, cleaning.CHECK_FOREIGN_KEYS_SQL),
    "dim_patient": (dimensions.dim_patient_job, dimensions.DIM_PATIENT_SQL),
    "dim_diagnosis": (dimensions.dim_diagnosis_job, dimensions.DIM_DIAGNOSIS_SQL),
    "dim_date": (dimensions.dim_date_job, dimensions.DIM_DATE_SQL),
    "dim_supplier": (dimensions.dim_supplier_job, dimensions.DIM_SUPPLIER_SQL),
    "dim_zip_code": (dimensions.dim_zip_code_job, dimensions.DIM_ZIP_CODE_SQL),
    "upsert_patients_last_wins": (dimensions.upsert_patients_last_wins_job, dimensions.UPSERT_PATIENTS_LAST_WINS_SQL),
    "insert_suppliers_if_absent": (dimensions.insert_suppliers_if_absent_job, dimensions.INSERT_SUPPLIERS_IF_ABSENT_SQL),
    "assign_medication_ids": (dimensions.assign_medication_ids_job, dimensions.ASSIGN_MEDICATION_IDS_SQL),
    "fact_treatment_costs": (facts.fact_treatment_costs_job, facts.FACT_TREATMENT_COSTS_SQL),
    "fact_medication_demand": (facts.fact_medication_demand_job, facts.FACT_MEDICATION_DEMAND_SQL),
    "fact_outbreak": (facts.fact_outbreak_job, facts.FACT_OUTBREAK_SQL),
    "fact_patient_visits": (facts.fact_patient_visits_job, facts.FACT_PATIENT_VISITS_SQL),
    "fact_billing": (facts.fact_billing_job, facts.FACT_BILLING_SQL),
    "report_treatment_cost": (reports.report_treatment_cost_job, reports.REPORT_TREATMENT_COST_SQL),
    "report_treatment_cost_ci": (reports.report_treatment_cost_ci_job, reports.REPORT_TREATMENT_COST_CI_SQL),
    "report_cost_by_age_band": (reports.report_cost_by_age_band_job, reports.REPORT_COST_BY_AGE_BAND_SQL),
    "monthly_treatment_cost": (reports.monthly_treatment_cost_job, reports.MONTHLY_TREATMENT_COST_SQL),
    "claim_rate_by_diagnosis": (reports.claim_rate_by_diagnosis_job, reports.CLAIM_RATE_BY_DIAGNOSIS_SQL),
    "report_replenishment": (reports.report_replenishment_job, reports.REPORT_REPLENISHMENT_SQL),
    "supplier_replenishment_summary": (
        reports.supplier_replenishment_summary_job,
        reports.SUPPLIER_REPLENISHMENT_SUMMARY_SQL,
    ),
    "report_outbreak_visits": (reports.report_outbreak_visits_job, reports.REPORT_OUTBREAK_VISITS_SQL),
    "outbreak_visits_by_month": (reports.outbreak_visits_by_month_job, reports.OUTBREAK_VISITS_BY_MONTH_SQL),
    "report_outbreak_by_region": (reports.report_outbreak_by_region_job, reports.REPORT_OUTBREAK_BY_REGION_SQL),
    "report_outbreak_visits_numeric_zip": (
        reports.report_outbreak_visits_numeric_zip_job,
        reports.REPORT_OUTBREAK_VISITS_NUMERIC_ZIP_SQL,
    ),
    "monthly_visit_trend": (analytics.monthly_visit_trend_job, analytics.MONTHLY_VISIT_TREND_SQL),
    "weekday_visit_profile": (analytics.weekday_visit_profile_job, analytics.WEEKDAY_VISIT_PROFILE_SQL),
    "monthly_billing_totals": (analytics.monthly_billing_totals_job, analytics.MONTHLY_BILLING_TOTALS_SQL),
    "patient_cost_totals": (analytics.patient_cost_totals_job, analytics.PATIENT_COST_TOTALS_SQL),
    "visit_billing_reconciliation": (
        analytics.visit_billing_reconciliation_job,
        analytics.VISIT_BILLING_RECONCILIATION_SQL,
    ),
    "region_daily_cases": (analytics.region_daily_cases_job, analytics.REGION_DAILY_CASES_SQL),
    "report_visit_spikes": (analytics.report_visit_spikes_job, analytics.REPORT_VISIT_SPIKES_SQL),
    "report_outbreak_correlation": (
        analytics.report_outbreak_correlation_job,
        analytics.REPORT_OUTBREAK_CORRELATION_SQL,
    ),
    "diagnosis_description_conflicts": (
        analytics.diagnosis_description_conflicts_job,
        analytics.DIAGNOSIS_DESCRIPTION_CONFLICTS_SQL,
    ),
    "supplier_name_conflicts": (analytics.supplier_name_conflicts_job, analytics.SUPPLIER_NAME_CONFLICTS_SQL),
    "zip_city_changes": (analytics.zip_city_changes_job, analytics.ZIP_CITY_CHANGES_SQL),
    "repeated_visit_records": (analytics.repeated_visit_records_job, analytics.REPEATED_VISIT_RECORDS_SQL),
    "late_arrival_profile": (analytics.late_arrival_profile_job, analytics.LATE_ARRIVAL_PROFILE_SQL),
    "report_demand_trend": (analytics.report_demand_trend_job, analytics.REPORT_DEMAND_TREND_SQL),
    "feed_null_profile": (analytics.feed_null_profile_job, analytics.FEED_NULL_PROFILE_SQL),
    "visits_on_day_sql": (lookups.visits_on_day_sql_job, lookups.VISITS_ON_DAY_REFERENCE_SQL),
    "scd2_patient_addresses": (history.scd2_patient_addresses_job, history.SCD2_PATIENT_ADDRESSES_SQL),
    "fact_pharmacy_dispensing": (dispensing.fact_pharmacy_dispensing_job, dispensing.FACT_PHARMACY_DISPENSING_SQL),
    "report_demand_drivers": (dispensing.report_demand_drivers_job, dispensing.REPORT_DEMAND_DRIVERS_SQL),
    "load_constellation": (constellation.load_constellation_job, constellation.LOAD_CONSTELLATION_SQL),
    "standardize_feed_dates": (event_dates.standardize_feed_dates_job, event_dates.STANDARDIZE_FEED_DATES_SQL),
    "visits_with_address_asof": (history.visits_with_address_asof_job, history.VISITS_WITH_ADDRESS_ASOF_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql)
