"""Streaming jobs over files landing in two waves, with a restart between."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from caredock.plans import cleaning, facts
from caredock.plans.history import scd2_patient_addresses
from caredock.streaming import jobs
from tests.feeds import frame
from tests.test_warehouse import BILLS, HEALTH, VISITS

ADDRESSES = [
    (1, 20250101, 1, "A", None),
    (2, 20250102, 1, "A", None),
    (3, 20250201, 1, "B", None),
    (4, 20250301, 1, "A", None),  # late: effective before the B change
]


def land(df, landing, waves):
    month = (F.col("batch_id") / 100).cast("int")
    for i, months in enumerate(waves):
        df.filter(month.isin(months)).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{i}")
        yield f"{landing}/*"


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_visit_ingest_and_counts(spark, root):
    visits = frame(spark, "visit_records", VISITS)
    for src in land(visits, f"{root}/landing", [[202501], [202502, 202503]]):
        jobs.stream_visit_records(spark, src, f"{root}/out", files_per_trigger=1)
        jobs.stream_daily_visit_counts(spark, src, f"{root}/out", files_per_trigger=1)
    fact = facts.fact_patient_visits(visits)
    same(jobs.read_visits_fact(spark, f"{root}/out"), fact)
    expected = (
        fact.filter(F.col("diagnosis_code").isNotNull())
        .groupBy("diagnosis_code", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("visit_date"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    same(jobs.read_daily_visit_counts(spark, f"{root}/out"), expected)


def test_first_bill(spark, root):
    bills = frame(spark, "billing_records", BILLS)
    for src in land(bills, f"{root}/landing", [[202501], [202502, 202503]]):
        jobs.stream_first_bill_per_patient(spark, src, f"{root}/out", files_per_trigger=1)
    same(jobs.read_first_bills(spark, f"{root}/out"), cleaning.clean_billing(bills))


def test_address_history_places_late_change(spark, root):
    import datetime as dt

    rows = [(s, b, p, a, dt.date(2025, 1, 1) + dt.timedelta(days=d)) for (s, b, p, a, _), d in zip(ADDRESSES, [0, 5, 20, 10])]
    changes = frame(spark, "address_changes", rows)
    for src in land(changes, f"{root}/landing", [[202501], [202502, 202503]]):
        jobs.stream_address_history(spark, src, f"{root}/out", files_per_trigger=1)
    same(jobs.read_address_history(spark, f"{root}/out"), scd2_patient_addresses(changes))


def test_outbreak_fact_survives_a_stop(spark, root, monkeypatch):
    visits, health = frame(spark, "visit_records", VISITS), frame(spark, "health_reports", HEALTH)
    health.write.parquet(f"{root}/h/0")
    visits.filter("batch_id < 20250301").write.parquet(f"{root}/v/0")
    jobs.stream_outbreak_reports(spark, f"{root}/h/*", f"{root}/out")
    jobs.stream_outbreak_visits(spark, f"{root}/v/*", f"{root}/out")
    visits.filter("batch_id >= 20250301").write.parquet(f"{root}/v/1")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "fact_outbreak", stop)  # after the cleaned visits are written
        with pytest.raises(Exception, match="stopped"):
            jobs.stream_outbreak_visits(spark, f"{root}/v/*", f"{root}/out")
    jobs.stream_outbreak_visits(spark, f"{root}/v/*", f"{root}/out")
    expected = facts.fact_outbreak(cleaning.clean_health_reports(health), cleaning.clean_visit_records(visits))
    same(jobs.read_outbreak_fact(spark, f"{root}/out"), expected)


def test_outbreak_fact(spark, root):
    visits = frame(spark, "visit_records", VISITS)
    health = frame(spark, "health_reports", HEALTH)
    month = (F.col("batch_id") / 100).cast("int")
    for i, months in enumerate([[202501, 202502], [202503, 202504]]):
        visits.filter(month.isin(months)).coalesce(1).write.parquet(f"{root}/v/{i}")
        health.filter(month.isin(months)).coalesce(1).write.parquet(f"{root}/h/{i}")
        jobs.stream_outbreak_visits(spark, f"{root}/v/*", f"{root}/out")
        jobs.stream_outbreak_reports(spark, f"{root}/h/*", f"{root}/out")
    expected = facts.fact_outbreak(cleaning.clean_health_reports(health), cleaning.clean_visit_records(visits))
    same(jobs.read_outbreak_fact(spark, f"{root}/out"), expected)


def test_many_small_files_are_one_micro_batch(spark, root):
    visits = frame(spark, "visit_records", VISITS)
    for i in range(9):
        visits.filter(F.col("_seq") % 9 == i).coalesce(1).write.parquet(f"{root}/landing/{i}")
    jobs.stream_daily_visit_counts(spark, f"{root}/landing/*", f"{root}/out")
    assert len(glob.glob(f"{root}/out/daily_visit_updates/_epoch=*")) == 1
    assert sum(r["visits"] for r in jobs.read_daily_visit_counts(spark, f"{root}/out").collect()) == 6


def test_first_bills_of_many_small_files_are_one_micro_batch(spark, root):
    bills = frame(spark, "billing_records", BILLS)
    for i in range(9):
        bills.filter(F.col("_seq") % 9 == i).coalesce(1).write.parquet(f"{root}/landing/{i}")
    jobs.stream_first_bill_per_patient(spark, f"{root}/landing/*", f"{root}/out")
    assert len(glob.glob(f"{root}/out/first_bill_updates/_epoch=*")) == 1
    same(jobs.read_first_bills(spark, f"{root}/out"), cleaning.clean_billing(bills))
