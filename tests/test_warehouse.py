"""Full and incremental loads on small made-up feeds spanning three months."""

import datetime as dt
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from caredock.operators import merge
from caredock.plans import cleaning, warehouse
from caredock.schemas import DIMENSIONS, FACTS
from caredock.sources.feeds import Feeds
from caredock.sources.tables import TableStore
from tests.feeds import frame

# Made-up feeds. Patient 1's earliest record arrives late (batch in March,
# smaller _seq); patient 2's first record has an impossible date.
VISITS = [
    (10, 20250105, 1, "Ann", 30, "F", "FLU", "Flu", "2025-01-05"),
    (11, 20250105, 2, "Bob", 40, "M", "COV", "Covid", "2025-02-30"),
    (12, 20250110, 2, "Bob", 40, "M", "COV", "Covid-19", "2025-01-10"),
    (13, 20250203, 3, "Cy", 8, "U", "flu", "flu", "2025-02-03"),
    (14, 20250204, None, "Walk-in", 50, "F", "FLU", "Flu", "2025-02-04"),
    (3, 20250301, 1, "Ann early", 29, "F", "COV", "Covid", "2025-01-02"),
    (15, 20250302, 4, "Di", 70, "F", "FLU", "Influenza", "2025-03-02"),
]
BILLS = [
    (20, 20250106, "1", "100.00", "10.00", "True", "2025-01-06 10:00:00.000000"),
    (20, 20250106, "1", "100.00", "10.00", "True", "2025-01-06 10:00:00.000000"),
    (21, 20250111, "2.0", "200.00", "n/a", "false", "2025-01-11"),
    (22, 20250205, "3", "300.00", "30.00", "", "2025-02-05 09:00:00"),
    (23, 20250303, "4", "1,250.00", "40.00", "1", "2025-03-03 08:00:00.1"),
    (24, 20250303, "99", "50.00", "5.00", "0", "2025-01-01 00:00:00"),
]
PHARMACY = [
    (30, "2025-01-31", "Med A", 10, 1, 10, "Sup 1"),
    (31, "2025-02-28", "Med B", 100, 2, 10, "Sup 2"),
    (32, "2025-03-31", "Med A", 5, 1, 50, "Sup 1 new"),
    (33, None, "Med C", 1, 3, 1, "Sup 3"),
]
HEALTH = [
    (40, 20250201, "01200", 5, 7, "2025-01-05", "X", "R1"),
    (41, 20250201, "1200.0", 3, None, "2025-01-10", "Y", "R1"),
    (42, 20250301, "01200", 2, 2, "2025-02-03", "Z", "R2"),
    (43, 20250401, "00100", 1, 1, "2025-03-02", "W", "R2"),
    (44, 20250401, "00100", 1, 1, "2025-03-32", "W", "R2"),
]


@pytest.fixture(scope="module")
def feeds(spark):
    return {
        "visit_records": frame(spark, "visit_records", VISITS),
        "billing_records": frame(spark, "billing_records", BILLS),
        "pharmacy_counts": frame(spark, "pharmacy_counts", PHARMACY),
        "health_reports": frame(spark, "health_reports", HEALTH),
    }


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def same_tables(a: TableStore, b: TableStore) -> None:
    for name in DIMENSIONS + FACTS:
        x, y = a.read(name), b.read(name)
        if name == "dim_medication":
            x, y = x.select("medication_name"), y.select("medication_name")
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name


@pytest.fixture(scope="module")
def full_store(spark, feeds):
    root = scratch()
    counts = {r[0]: r[1] for r in warehouse.load_warehouse(spark, feeds, root).collect()}
    return root, counts


def test_full_load_counts(full_store):
    _, counts = full_store
    assert counts["dim_patient"] == 4
    assert counts["fact_treatment_costs"] == 4
    assert counts["fact_medication_demand"] == 3  # 2025-01-01 comes from patient 99's bill


def test_rerun_replaces(spark, feeds, full_store):
    root, counts = full_store
    again = {r[0]: r[1] for r in warehouse.load_warehouse(spark, feeds, root).collect()}
    assert again == counts


def test_quarantine_written(spark, full_store):
    root, _ = full_store
    q = TableStore(spark, root).read("quarantine")
    reasons = {(r["feed"], r["_seq"]): r["reason"] for r in q.collect()}
    assert reasons[("visit_records", 11)] == "invalid_date"
    assert reasons[("visit_records", 10)] == "duplicate_key"
    assert reasons[("pharmacy_counts", 32)] == "duplicate_key"
    assert reasons[("health_reports", 44)] == "invalid_date"


def test_large_feeds_are_rejected_by_more_tasks(spark, feeds, monkeypatch):
    received = [feeds[n] for n in warehouse.LOAD_FEEDS]
    expected = sorted(cleaning.rejected_rows(*received).collect())
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 1)
    rejected = cleaning.rejected_rows(*received)
    plan = rejected._jdf.queryExecution().executedPlan().toString()
    assert "6), REPARTITION_BY_NUM" in plan  # the six bills
    assert sorted(rejected.collect()) == expected


def test_large_loads_use_more_tasks(spark, feeds, monkeypatch):
    expected = sorted(warehouse.load_warehouse(spark, feeds, scratch()).collect())
    original, during = warehouse.build_tables, []
    partitions, read = "spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"

    def seen(*args, **kwargs):
        during.append((spark.conf.get(partitions), spark.conf.get(read)))
        return original(*args, **kwargs)

    monkeypatch.setattr(warehouse, "build_tables", seen)
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 1)
    before = spark.conf.get(partitions), spark.conf.get(read)
    spark.conf.set(partitions, "2")
    try:
        assert sorted(warehouse.load_warehouse(spark, feeds, scratch()).collect()) == expected
        assert during == [(str(max(df.count() for df in feeds.values())), "16m")]
        assert (spark.conf.get(partitions), spark.conf.get(read)) == ("2", before[1])
    finally:
        spark.conf.set(partitions, before[0])


def test_validation_failure_publishes_nothing(spark, feeds, monkeypatch):
    original = warehouse.build_tables

    def broken(*args, **kwargs):
        tables = original(*args, **kwargs)
        tables["dim_patient"] = tables["dim_patient"].unionByName(tables["dim_patient"])
        return tables

    monkeypatch.setattr(warehouse, "build_tables", broken)
    root = scratch()
    with pytest.raises(warehouse.LoadValidationError):
        warehouse.load_warehouse(spark, feeds, root)
    assert TableStore(spark, root).current(refresh=True) == {}


def test_incremental_equals_full(spark, feeds, full_store):
    root = scratch()
    counts = {r[0]: r[1] for r in warehouse.incremental_load(spark, feeds, root).collect()}
    assert counts == full_store[1]
    same_tables(TableStore(spark, full_store[0]), TableStore(spark, root))


def test_restart_and_rerun(spark, feeds, full_store):
    root = scratch()
    months = warehouse.monthly_steps(feeds)
    warehouse.incremental_load(spark, feeds, root, months=months[:1])
    store = TableStore(spark, root)
    # A stop: the next step is written but never published.
    warehouse.prepare_step(store, warehouse.step_rows(feeds, months[1]), f"month={months[1]}")
    assert months[1] not in TableStore(spark, root).batches_done()
    warehouse.incremental_load(spark, feeds, root)
    warehouse.apply_batch(spark, feeds, root, 20250105)  # rerun a finished batch
    same_tables(TableStore(spark, full_store[0]), TableStore(spark, root))


def test_a_batch_sent_again_replaces_what_it_brought(spark, feeds):
    root = scratch()
    warehouse.incremental_load(spark, feeds, root)
    # Sent again: patient 1's early record is gone, patient 4's bill costs more, and a day has no rows left.
    visits, bills = feeds["visit_records"], feeds["billing_records"]
    cost = F.when(F.col("_seq") == 23, "9.00").otherwise(F.col("procedure_cost"))
    corrected = feeds | {
        "visit_records": visits.filter(~F.col("_seq").isin(3, 12)),
        "billing_records": bills.withColumn("procedure_cost", cost),
        "pharmacy_counts": feeds["pharmacy_counts"].filter("_seq <> 31"),
    }
    for batch in (20250301, 20250110, 20250303, 202502):
        warehouse.apply_batch(spark, corrected, root, batch)
    whole = scratch()
    warehouse.load_warehouse(spark, corrected, whole)
    same_tables(TableStore(spark, whole), TableStore(spark, root))


def test_validate_reports_key_problems(spark):
    dim = spark.createDataFrame([(1, "a", 1, "F"), (1, "b", 2, "M")], "patient_id long, name string, age int, gender string")
    fact = spark.createDataFrame([(2, None, None, None, None, None)],
                                 "patient_id long, diagnosis_code string, date_id int, procedure_cost decimal(10,2), "
                                 "medication_cost decimal(10,2), insurance_claim boolean")
    problems = warehouse.validate({"dim_patient": dim, "fact_treatment_costs": fact})
    assert any("dim_patient" in p for p in problems)
    assert any("fact_treatment_costs.patient_id" in p for p in problems)


def _first_days(spark, root, batches):
    """The feeds cut down to a few arrival batches (pharmacy counts left out)."""
    feeds = Feeds(spark, root)
    kept = {n: feeds[n].filter(F.col("batch_id").isin(batches)) for n in ("visit_records", "billing_records", "health_reports")}
    return kept | {"pharmacy_counts": feeds["pharmacy_counts"].filter(F.lit(False))}


def test_a_stop_between_publishes_and_late_batches_lose_nothing(spark, root_small, tmp_path):
    days = [r[0] for r in Feeds(spark, root_small).visits.select("batch_id").distinct().orderBy("batch_id").limit(6).collect()]
    root = str(tmp_path / "store")
    store = warehouse.TableStore(spark, root)
    first = _first_days(spark, root_small, days[:3])
    step = warehouse.prepare_step(store, first, "batches=" + ",".join(map(str, days[:3])))
    store.publish({n: p for n, p in step.versions.items() if n in warehouse.DIMENSIONS}, step.step + ":dimensions", None)
    # the load stopped here, before the facts; it restarts, and three more batches of the month arrive after it
    warehouse.incremental_load(spark, first, root)
    every = _first_days(spark, root_small, days)
    counts = {r[0]: r[1] for r in warehouse.incremental_load(spark, every, root).collect()}
    whole = {r[0]: r[1] for r in warehouse.load_warehouse(spark, every, str(tmp_path / "full")).collect()}
    assert counts == whole


def _files(root):
    return {p: p.stat().st_mtime_ns for p in pathlib.Path(root).rglob("*.parquet") if "_manifest" not in str(p)}


def test_a_batch_leaves_earlier_files_as_they_are(spark, feeds):
    root = scratch()
    warehouse.incremental_load(spark, feeds, root, months=[202501, 202502])
    before = _files(root)
    late = {n: df.filter(warehouse.batch_key(n) == 20250301) for n, df in feeds.items()}
    store = TableStore(spark, root)
    warehouse.apply_step(store, late, "batch=20250301")
    after = _files(root)
    assert before.items() <= after.items()
    # Patient 1's earlier record arrives: one patient, fact and diagnosis move, the medicines don't.
    patient = store.current()["dim_patient"]["changes"]
    assert [(r["patient_id"], r["_gone"]) for r in store.written(patient[-1]["path"]).orderBy(F.desc("_gone")).collect()] == [(1, True), (1, False)]
    assert store.written(store.current()["fact_treatment_costs"]["changes"][-1]["path"]).count() == 2
    assert not store.current()["dim_medication"]["changes"]
    full = {r["patient_id"]: r["name"] for r in store.read("dim_patient").collect()}
    store.compact()
    assert not any(e["changes"] for e in TableStore(spark, root).current().values())
    assert {r["patient_id"]: r["name"] for r in store.read("dim_patient").collect()} == full and full[1] == "Ann early"


def test_a_stop_between_two_table_writes(spark, feeds, full_store, monkeypatch):
    root = scratch()
    warehouse.incremental_load(spark, feeds, root, months=[202501])
    written = TableStore.write_changes

    def stops(self, name, changes, keys):
        if name == "fact_treatment_costs":
            raise InterruptedError("stopped")
        return written(self, name, changes, keys)

    with monkeypatch.context() as m:
        m.setattr(TableStore, "write_changes", stops)
        with pytest.raises(InterruptedError):
            warehouse.apply_batch(spark, feeds, root, 20250203)
    assert TableStore(spark, root).read("dim_patient").count() == 2  # nothing of the stopped batch is visible
    warehouse.incremental_load(spark, feeds, root)
    same_tables(TableStore(spark, full_store[0]), TableStore(spark, root))
