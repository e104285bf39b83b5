"""Catalog tables over published versions, SQL parameters, and plan checks."""

import dataclasses
import datetime as dt
import tempfile

import pytest

from caredock.operators import check_unique
from caredock.plans import analytics, cleaning, dispensing, facts, history, lookups, reports, warehouse
from caredock.sources.catalog import create_warehouse, drop_warehouse, refresh_warehouse
from caredock.sources.feeds import Feeds
from caredock.sources.tables import TableStore
from tests.feeds import golden


def test_catalog_follows_published_versions(spark):
    feeds = golden(spark)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse.load_warehouse(spark, {n: feeds[n] for n in warehouse.LOAD_FEEDS}, root)
    store = TableStore(spark, root)
    made = create_warehouse(spark, "wh_test", store, location=f"{root}/_catalog")
    assert set(made) == {"dim_patient", "dim_diagnosis", "dim_date", "dim_supplier", "dim_medication",
                         "dim_zip_code", "fact_treatment_costs", "fact_medication_demand", "fact_outbreak"}
    assert spark.table("wh_test.fact_outbreak").count() == 7
    old_path = store.current()["dim_patient"]["path"]
    warehouse.load_warehouse(spark, {n: feeds[n] for n in warehouse.LOAD_FEEDS}, root)  # a rerun publishes new versions
    refresh_warehouse(spark, "wh_test", store)
    assert spark.table("wh_test.dim_patient").count() == 5
    assert spark.table("wh_test.dim_patient").inputFiles()[0].find(old_path.split("/")[-1]) == -1
    drop_warehouse(spark, "wh_test", "dim_patient")
    assert "dim_patient" not in {t.name for t in spark.catalog.listTables("wh_test")}
    drop_warehouse(spark, "wh_test")
    assert not spark.catalog.databaseExists("wh_test")
    assert spark.read.parquet(old_path).count() == 5  # data folders stay


def test_sql_parameters_are_values(spark):
    feeds = golden(spark)
    fv = facts.fact_patient_visits(feeds["visit_records"])
    assert lookups.visits_on_day(spark, fv, "FLU", dt.date(2025, 4, 1)).count() == 2
    # Made-up hostile parameter text: it matches nothing and runs nothing.
    assert lookups.visits_on_day(spark, fv, "FLU' OR '1'='1", dt.date(2025, 4, 1)).count() == 0
    assert lookups.visits_on_day(spark, fv, "x'; DROP TABLE t; --", dt.date(2025, 4, 1)).count() == 0


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_visit_records_job,
        cleaning.clean_billing_job,
        cleaning.quarantine_rejected_rows_job,
        reports.report_treatment_cost_job,
        reports.report_outbreak_visits_job,
        analytics.report_outbreak_correlation_job,
        analytics.monthly_visit_trend_job,
        history.visits_with_address_asof_job,
    ],
)
def test_plans_stay_in_the_jvm(spark, root_small, job):
    plan = job(spark, root_small)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_dedup_combines_before_the_shuffle(spark, root_small):
    plan = cleaning.clean_visit_records_job(spark, root_small)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "hashpartitioning(patient_id" in plan


def test_scans_read_only_needed_columns(spark, root_small):
    plan = facts.fact_patient_visits(Feeds(spark, root_small).visits)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<_seq:bigint,patient_id:bigint,diagnosis:string,visit_date:string>" in plan
    built = reports._Built(spark, root_small, details=reports.PATIENT_GROUPS)
    plan = reports.report_treatment_cost(built.fact_tc, built.dim_diag, built.dim_pat)._jdf.queryExecution().executedPlan().toString()
    assert "name:string" not in plan and "diagnosis_description" not in plan


def test_medicines_and_diagnoses_are_summed_where_they_meet(spark, root_small):
    plan = dispensing.report_demand_drivers_job(spark, root_small)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(medication_name" in line]
    assert exchanges and not any("diagnosis_code" in line for line in exchanges)


def test_stored_keys_are_dealt_out_before_they_are_counted(spark, monkeypatch):
    plans = []

    def check(df, keys, *rest):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return check_unique(df, keys, *rest)

    monkeypatch.setattr(warehouse, "check_unique", check)
    fact = spark.createDataFrame([(1, "FLU"), (1, "FLU")], "report_seq long, diagnosis_code string")
    monkeypatch.setitem(warehouse.WAREHOUSE, "fact_outbreak", dataclasses.replace(warehouse.WAREHOUSE["fact_outbreak"], foreign_keys={}))
    assert len(warehouse.validate({"fact_outbreak": fact})) == 1
    assert all("REPARTITION_BY_COL" in plan for plan in plans)
