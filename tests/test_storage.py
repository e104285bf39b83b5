"""Stored layouts, CSV round trips and JDBC, on small made-up or feed data."""

import glob
import os
import pathlib
import tempfile
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caredock.operators.merge import rows_with_keys
from caredock.plans import cleaning, facts
from caredock.plans.facts import fact_patient_visits
from caredock.schemas import FEED_SCHEMAS
from caredock.sources.csv import read_csv, read_numbered_csv, write_csv
from caredock.sources.feeds import Feeds
from caredock.sources.tables import TableStore, stage_batches


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_text(spark):
    # Made-up text with commas, quotes, line breaks, accents and padding.
    rows = [
        (1, 20250101, 7, 'Ana, "Nita"', 30, " F ", "FLU", "line one\nline two", "2025-01-01"),
        (2, 20250101, None, "Zoë  ", None, None, "cov", "", None),
        (3, 20250102, 9, "  lead", -1, "m", None, "ü ñ", " 2025-01-02 "),
    ]
    df = spark.createDataFrame(rows, FEED_SCHEMAS["visit_records"])
    path = os.path.join(scratch(), "csv")
    shuffled = df.select("visit_date", "name", "_seq", "age", "diagnosis_description", "patient_id", "gender", "batch_id", "diagnosis")
    write_csv(shuffled.repartition(2), path)
    back = read_csv(spark, path, FEED_SCHEMAS["visit_records"])
    expected = df.withColumn("diagnosis_description", F.when(F.col("diagnosis_description") != "", F.col("diagnosis_description")))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))


def test_store_publishes_only_finished_versions(spark):
    store = TableStore(spark, scratch())
    df = spark.createDataFrame([(1,)], "x int")
    path = store.write_version("t", df)
    assert not store.has("t")
    store.publish({"t": path}, "one")
    assert store.read("t").count() == 1
    assert TableStore(spark, store.root).current()["t"]["path"] == path


def _files_that_may_hold(path, column, value):
    """Share of the files whose recorded minimum and maximum admit the value."""
    held = []
    for file in pathlib.Path(path).glob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.names.index(column)
        stats = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
        held.append(any(s.has_min_max and s.min <= value <= s.max for s in stats))
    return sum(held) / len(held)


def test_stored_facts_bring_their_dates(spark, root_small):
    root = scratch()
    visits, bills = facts.fact_patient_visits_job(spark, root_small, root), facts.fact_billing_job(spark, root_small, root)
    dates = TableStore(spark, root).read("dim_date")
    both = visits.select("date_id").union(bills.select("date_id")).distinct()
    assert dates.select("date_id").exceptAll(both).count() == 0 and both.exceptAll(dates.select("date_id")).count() == 0


def test_rejected_health_reports_are_delivered(spark, root_small):
    root = scratch()
    kept = cleaning.clean_health_reports_job(spark, root_small, root)
    rejected, raw = TableStore(spark, root).read("rejected_health_reports"), Feeds(spark, root_small).health
    assert rejected.count() > 0 and rejected.exceptAll(raw).count() == 0
    assert kept.select("_seq").union(rejected.select("_seq")).exceptAll(raw.select("_seq")).count() == 0
    assert kept.count() + rejected.count() == raw.count()


def test_parts_of_a_csv_file_are_read_by_several_tasks(spark):
    schema = "_seq long, name string"
    rows = spark.range(1, 2001).selectExpr("id AS _seq", "concat('a, \"', id, '\"') AS name").coalesce(1)
    path = os.path.join(scratch(), "csv")
    write_csv(rows, path)
    broken = os.path.join(scratch(), "csv")
    write_csv(rows.withColumn("name", F.concat("name", F.lit("\n,end"))), broken)  # made-up line breaks inside fields
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        back = read_csv(spark, path, rows.schema)
        assert back.rdd.getNumPartitions() > 4
        assert sorted(map(tuple, back.collect())) == [(i, f'a, "{i}"') for i in range(1, 2001)]
        numbered = read_numbered_csv(spark, path, StructType.fromDDL("place long, " + schema), number="place")
        assert numbered.count() == 2000 and numbered.filter("place <> _seq").isEmpty()
        assert sorted(map(tuple, read_csv(spark, broken, rows.schema).collect())) == [(i, f'a, "{i}"\n,end') for i in range(1, 2001)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_staged_batch_is_one_file(spark):
    path = scratch()
    stage_batches(spark.range(0, 4000, 1, 16).selectExpr("id", "CAST(id % 5 AS int) AS _batch"), path, "_batch")
    assert len(glob.glob(f"{path}/_batch=*/*.parquet")) == 5
    assert spark.read.parquet(path).count() == 4000


def test_many_changed_keys_do_not_pass_through_the_driver(spark):
    store = TableStore(spark, scratch())
    store.publish({"numbers": store.write_version("numbers", spark.range(400_000).selectExpr("id", "id % 7 AS n"))}, "all")
    gone = spark.range(150_000).selectExpr("id", "id % 7 AS n", "true AS _gone")
    store.publish({"numbers": store.write_changes("numbers", gone, ["id"])}, "fewer")
    left = store.read("numbers")
    kept = rows_with_keys(left, spark.read.parquet(store.current()["numbers"]["path"]), "id", 400_000)
    for rows in (left, kept):
        assert rows.count() == 250_000
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
