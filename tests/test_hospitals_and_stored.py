"""Hospital, outbreak and stored-warehouse jobs on small made-up rows with results worked out by hand."""

import datetime as dt

import pytest

from caredock.plans import cleaning, dimensions, facts, hospitals, outbreaks, stored, warehouse
from caredock.schemas import FEED_SCHEMAS
from caredock.session import new_work_dir
from caredock.sources.catalog import create_tables, create_warehouse, drop_warehouse
from caredock.sources.csv import read_numbered_csv, write_csv
from caredock.sources.tables import TableStore
from tests.feeds import frame, golden

VISIT_FACT = "_seq bigint, patient_id bigint, diagnosis_code string, date_id int"


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols or df.columns).collect()), key=str)


def test_intervals_ignore_repeats_and_arrival_order(spark):
    fact = spark.createDataFrame(
        [(1, 7, "A", 20240311), (2, 7, "A", 20240301), (3, 7, None, 20240301), (4, 7, "B", 20240305), (5, 8, "A", 20240301), (6, None, "A", 20240301)],
        VISIT_FACT,
    )
    assert rows(hospitals.patient_visit_intervals(fact)) == [
        (7, dt.date(2024, 3, 11), dt.date(2024, 3, 5), 6, 5.0),
        (7, dt.date(2024, 3, 5), dt.date(2024, 3, 1), 4, 5.0),
    ]


def test_visits_that_follow_cases_by_two_days(spark):
    cases = {1: 5, 2: 1, 3: 9, 4: 2}
    health = spark.createDataFrame(
        [(d, "1", n, None, dt.date(2024, 1, d), "C", "North") for d, n in cases.items()],
        "_seq bigint, zip_code string, flu_cases int, covid_cases int, report_date date, city string, region string",
    )
    visits = [(d + 2, n) for d, n in cases.items()]
    fact = spark.createDataFrame([(d * 100 + k, k, "FLU", 20240100 + d) for d, n in visits for k in range(n)], VISIT_FACT)
    got = {r["lag_days"]: r for r in outbreaks.report_outbreak_correlation_lagged(fact, health).collect()}
    assert sorted(got) == list(range(1, 15))
    assert got[2]["r_flu"] == pytest.approx(1) and got[2]["days"] == 4 and got[2]["r_covid"] is None
    assert got[1]["days"] == 3  # the visit day of the first report lies before the first visit
    assert got[14]["days"] == 0 and got[14]["r_flu"] is None


def test_local_outbreaks_count_only_the_regions_own_hospitals(spark):
    health = spark.createDataFrame(
        [(d, "1", n, 1, dt.date(2024, 1, d), "C", "North") for d, n in [(1, 1), (2, 2), (3, 0)]],
        "_seq bigint, zip_code string, flu_cases int, covid_cases int, report_date date, city string, region string",
    )
    fact = spark.createDataFrame(
        [(1, 1, "FLU", 20240101), (2, 2, "FLU", 20240102), (3, 3, "FLU", 20240102), (4, 4, "FLU", 20240103), (5, 5, "FLU", 20240109)], VISIT_FACT
    )
    at = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (4, 20), (5, 10)], "_seq bigint, hospital_id bigint")
    places = spark.createDataFrame([(10, "H", "North"), (20, "I", "South")], "hospital_id bigint, hospital_name string, region string")
    (only,) = outbreaks.report_local_outbreaks(fact, at, places, health).collect()
    assert (only["region"], only["diagnosis_code"], only["visits"], only["days"]) == ("North", "FLU", 4, 3)
    assert only["r_flu"] == pytest.approx(1) and only["r_covid"] is None


def test_shards_hold_every_row_and_one_can_be_replaced(spark):
    fact = spark.createDataFrame([(1, 1, "A", 20240101), (2, 1, "A", 20240102), (3, 2, "A", 20240101), (4, None, "A", 20240101)], VISIT_FACT)
    at = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "_seq bigint, hospital_id bigint")
    visits = hospitals.visits_by_hospital(fact, at)
    path = new_work_dir(spark, "shards")
    hospitals.write_shards(visits, path, "_seq")
    hospitals.write_shards(visits.filter("hospital_id = 10 AND _seq = 1"), path, "_seq")
    back = hospitals.read_shards(spark, path, visits)
    assert rows(back, "_seq", "hospital_id") == [(1, 10), (3, 20), (4, None)]
    treatments = spark.createDataFrame([(10, 1.0, None), (10, 1.0, 2.0)], "hospital_id bigint, procedure_cost double, medication_cost double")
    treatments = treatments.selectExpr("hospital_id", "CAST(procedure_cost AS decimal(10,2)) procedure_cost", "CAST(medication_cost AS decimal(10,2)) medication_cost")
    got = {r["hospital_id"]: r for r in hospitals.compare_hospitals(back, treatments).collect()}
    assert (got[10]["treatments"], float(got[10]["avg_treatment_cost"])) == (2, 3.0)
    assert (got[None]["visits"], got[None]["patients"], got[None]["treatments"]) == (1, 0, 0)


def test_forecast_repeats_a_steady_week(spark):
    first = dt.date(2024, 1, 1)  # a Monday
    visits, n = [], 0
    for day in range(70):
        date = first + dt.timedelta(day)
        for _ in range(0 if day % 7 == 6 else day % 7 + 1):  # none on Sundays
            n += 1
            visits.append((n, int(f"{date:%Y%m%d}"), n, "P", 1, "F", "A", "a", str(date)))
    visits.append((n + 1, 20240301, 1, "P", 1, "F", "A", "a", "2099-01-01"))  # dated after it arrived
    at = spark.createDataFrame([(k + 1, 10) for k in range(n + 1)], "_seq bigint, hospital_id bigint")
    got = hospitals.forecast_hospital_visits(frame(spark, "visit_records", visits), at, horizon_days=14).collect()
    expected = {"Monday": 1, "Tuesday": 2, "Wednesday": 3, "Thursday": 4, "Friday": 5, "Saturday": 6, "Sunday": 0}
    assert min(r["day"] for r in got) == dt.date(2024, 3, 10) and len(got) == 14
    assert all(r["expected_visits"] == pytest.approx(expected[r["day_of_week"]]) for r in got)


def test_overlong_values_count_characters(spark):
    names = spark.createDataFrame([(1, "é" * 100), (2, "é" * 101), (3, None)], "patient_id bigint, name string").selectExpr(
        "*", "1 AS age", "'F' AS gender"
    )
    assert rows(dimensions.overlong_values({"dim_patient": names})) == [("dim_patient", "name", "2", 101, 100)]


def test_reports_from_catalog_equal_those_from_feeds(spark):
    feeds = golden(spark)
    root = new_work_dir(spark, "stored")
    warehouse.load_warehouse(spark, feeds, root)
    create_warehouse(spark, "reports_test", TableStore(spark, root), new_work_dir(spark, "database"))
    try:
        found = stored.answer_reports(spark, "reports_test")
        kept = cleaning.clean_visit_records(feeds["visit_records"])
        costs = facts.fact_treatment_costs(cleaning.clean_billing(feeds["billing_records"]), kept)
        direct = stored.reports.report_treatment_cost(costs, dimensions.dim_diagnosis(kept), dimensions.dim_patient(kept))
        assert rows(found.filter("report = 'report_treatment_cost'"), *direct.columns) == rows(direct)
        assert found.filter("report = 'report_replenishment'").count() == 3
        assert found.filter("report = 'report_outbreak_visits' AND total_visits IS NULL").count() == 0
    finally:
        drop_warehouse(spark, "reports_test")


def test_profile_counts_values_and_keeps_empty_tables(spark):
    table = spark.createDataFrame([("a", 1), ("a", None), ("A", None)], "t string, n int")
    assert rows(stored.profile_table(table, "x")) == [("x", "n", 3, 2, 1), ("x", "t", 3, 0, 2)]
    assert rows(stored.profile_table(table.limit(0), "x")) == [("x", "n", 0, 0, 0), ("x", "t", 0, 0, 0)]


def test_created_tables_are_typed_and_dropped_one_by_one(spark):
    create_tables(spark, "typed_test")
    try:
        assert dict(spark.table("typed_test.fact_treatment_costs").dtypes)["procedure_cost"] == "decimal(10,2)"
        drop_warehouse(spark, "typed_test", "fact_outbreak")
        assert len(spark.catalog.listTables("typed_test")) == 8
    finally:
        drop_warehouse(spark, "typed_test")
    assert not spark.catalog.databaseExists("typed_test")


@pytest.mark.parametrize("files", [1, 3])
def test_plain_csv_rows_are_numbered_in_file_order(spark, files):
    # made-up names with quotes, line breaks, spaces and accents
    visits = [(k + 1, 20240101, k, f'N "{k}",\n é ', 1, "F", "A", None, "2024-01-01") for k in range(50)]
    feed = frame(spark, "visit_records", visits)
    path = new_work_dir(spark, "plain")
    write_csv(feed.repartitionByRange(files, "_seq").sortWithinPartitions("_seq").drop("_seq", "batch_id"), path)
    back = read_numbered_csv(spark, path, FEED_SCHEMAS["visit_records"], ("batch_id",))
    assert rows(back.drop("batch_id")) == rows(feed.drop("batch_id"))
    assert back.filter("batch_id IS NOT NULL").isEmpty()


def test_plain_csv_load_equals_load_of_feeds(spark):
    feeds, paths = golden(spark), {}
    for name in warehouse.LOAD_FEEDS:
        paths[name] = new_work_dir(spark, "plain")
        write_csv(feeds[name].coalesce(1).sortWithinPartitions("_seq").drop("_seq", "batch_id", "count_date"), paths[name])
    store = stored.load_plain_csv(spark, paths, new_work_dir(spark, "plain-store"))
    kept = cleaning.clean_visit_records(feeds["visit_records"])
    assert rows(store.read("fact_treatment_costs")) == rows(facts.fact_treatment_costs(cleaning.clean_billing(feeds["billing_records"]), kept))
