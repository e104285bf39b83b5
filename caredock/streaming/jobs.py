"""Streaming ingest, running counts, first bills, address history, outbreaks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from caredock.functions.dates import date_from_id
from caredock.functions import date_id, parse_valid_date
from caredock.operators import first_per_key, last_per_key
from caredock.plans import cleaning
from caredock.plans.facts import fact_outbreak, fact_patient_visits
from caredock.plans.history import scd2_patient_addresses
from caredock.schemas import FEED_SCHEMAS
from caredock.sources.tables import TableStore

EPOCH = "_epoch"
BYTES_PER_TRIGGER = 256 * 1024 * 1024


def read_feed_stream(spark: SparkSession, landing: str, feed: str, files_per_trigger: int | None = None) -> DataFrame:
    """A feed's landing folder as a stream, oldest files first.

    A micro-batch takes up to ``BYTES_PER_TRIGGER`` of new files, however many they are,
    or up to ``files_per_trigger`` files where that is given.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return (
        spark.readStream.schema(FEED_SCHEMAS[feed])
        .option(*limit)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def write_epoch(df: DataFrame, base: str, epoch_id: int) -> None:
    """Write one micro-batch's rows into its own epoch folder (replaced on replay)."""
    df.write.mode("overwrite").parquet(f"{base}/{EPOCH}={epoch_id}")


def read_epochs(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """All epoch folders under ``base`` with their epoch id."""
    full = StructType([*schema.fields, StructField(EPOCH, IntegerType(), True)])
    try:
        return spark.read.schema(full).parquet(base)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def _run(query_writer, checkpoint: str) -> StreamingQuery:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# --- visits ingest --------------------------------------------------------------

VISIT_FACT_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "_seq", "type": "long", "nullable": True, "metadata": {}},
            {"name": "patient_id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "diagnosis_code", "type": "string", "nullable": True, "metadata": {}},
            {"name": "date_id", "type": "integer", "nullable": True, "metadata": {}},
        ],
    }
)


def stream_visit_records(spark: SparkSession, landing: str, store: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Append valid visit records to the visits fact; invalid ones to quarantine."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(fact_patient_visits(batch), f"{store}/fact_patient_visits", epoch_id)
        bad = batch.filter(parse_valid_date("visit_date").isNull())
        write_epoch(
            bad.select(F.lit("visit_records").alias("feed"), "_seq", F.lit("invalid_date").alias("reason"),
                       F.to_json(F.struct(*batch.columns)).alias("raw")),
            f"{store}/quarantine",
            epoch_id,
        )

    src = read_feed_stream(spark, landing, "visit_records", files_per_trigger)
    return _run(src.writeStream.foreachBatch(sink), f"{store}/_checkpoints/visits")


def read_visits_fact(spark: SparkSession, store: str) -> DataFrame:
    return read_epochs(spark, f"{store}/fact_patient_visits", VISIT_FACT_SCHEMA).drop(EPOCH)


# --- running counts -----------------------------------------------------------

def stream_daily_visit_counts(spark: SparkSession, landing: str, store: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Running visits per (diagnosis, day) kept in the state store.

    No watermark: a record hundreds of days late still updates its day.
    The state holds one row per code and day, bounded by the calendar.
    Each micro-batch writes the groups it updated.
    """
    src = read_feed_stream(spark, landing, "visit_records", files_per_trigger)
    counts = (
        fact_patient_visits(src)
        .filter(F.col("diagnosis_code").isNotNull())
        .groupBy("diagnosis_code", date_from_id("date_id").alias("visit_date"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{store}/daily_visit_updates", epoch_id)

    return _run(counts.writeStream.outputMode("update").foreachBatch(sink), f"{store}/_checkpoints/daily_counts")


def read_daily_visit_counts(spark: SparkSession, store: str) -> DataFrame:
    """The latest count per (diagnosis, day) across the written updates."""
    schema = StructType.fromDDL("diagnosis_code string, visit_date date, visits bigint")
    updates = read_epochs(spark, f"{store}/daily_visit_updates", schema)
    return last_per_key(updates, ["diagnosis_code", "visit_date"], EPOCH).drop(EPOCH)


# --- first bill per patient -----------------------------------------------------

def stream_first_bill_per_patient(spark: SparkSession, landing: str, store: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each patient's validly dated bill with the smallest ``_seq``.

    The state store remembers every patient's kept bill across micro-batches;
    a re-landed copy carries the same ``_seq`` and changes nothing, and a
    later bill never replaces an earlier one.
    """
    src = read_feed_stream(spark, landing, "billing_records", files_per_trigger)
    typed = cleaning.type_bills(src, distinct=False).filter(F.col("billing_date").isNotNull()).drop("batch_id")
    rest = [c for c in typed.columns if c not in ("patient_id", "_seq")]
    first = typed.groupBy("patient_id").agg(F.min(F.struct("_seq", *rest)).alias("_row"))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.select("patient_id", "_row.*"), f"{store}/first_bill_updates", epoch_id)

    return _run(first.writeStream.outputMode("update").foreachBatch(sink), f"{store}/_checkpoints/first_bills")


def read_first_bills(spark: SparkSession, store: str) -> DataFrame:
    schema = StructType.fromDDL(
        "patient_id bigint, _seq bigint, procedure_cost decimal(10,2), medication_cost decimal(10,2), "
        "insurance_claim boolean, billing_date date"
    )
    updates = read_epochs(spark, f"{store}/first_bill_updates", schema)
    return first_per_key(updates.drop(EPOCH), ["patient_id"]).select(
        "_seq", "patient_id", "procedure_cost", "medication_cost", "insurance_claim", "billing_date"
    )


# --- address history ------------------------------------------------------------

def stream_address_history(spark: SparkSession, landing: str, store: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Type 2 address history, rewritten only for patients in each micro-batch.

    The change log keeps every received row, so a late change is placed by
    its effective date when its patient's versions are rebuilt.
    """
    tables = TableStore(spark, store)
    log_base = f"{store}/address_log"
    log_schema = FEED_SCHEMAS["address_changes"]

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, log_base, epoch_id)
        touched = batch.select("patient_id").distinct()
        log = read_epochs(spark, log_base, log_schema).drop(EPOCH)
        rebuilt = scd2_patient_addresses(log.join(touched, "patient_id", "left_semi"))
        if tables.has("address_history"):
            current = tables.read("address_history")
            merged = current.join(touched, "patient_id", "left_anti").select(*current.columns).unionByName(rebuilt)
        else:
            merged = rebuilt
        path = tables.write_version("address_history", merged)
        tables.publish({"address_history": path}, f"epoch={epoch_id}")

    src = read_feed_stream(spark, landing, "address_changes", files_per_trigger)
    return _run(src.writeStream.foreachBatch(sink), f"{store}/_checkpoints/address_history")


def read_address_history(spark: SparkSession, store: str) -> DataFrame:
    return TableStore(spark, store).read("address_history")


# --- outbreak fact ------------------------------------------------------------------

def _publish_with_outbreaks(tables: TableStore, feed: str, path: str, touched_days: DataFrame, step: str) -> None:
    """Publish a cleaned feed together with the outbreak rows of the touched days.

    Both become visible at once, so a stream that stops before this point
    finds its micro-batch still new when it restarts.
    """
    current = {n: tables.read(n) for n in ("clean_visits", "clean_health") if tables.has(n)}
    current[feed] = tables.spark.read.parquet(path)
    if len(current) < 2:
        tables.publish({feed: path}, step)
        return
    visits, health = current["clean_visits"], current["clean_health"]
    days = touched_days.select(F.col("day")).distinct()
    rebuilt = fact_outbreak(
        health.join(days, health["report_date"] == days["day"], "left_semi"),
        visits.join(days, visits["visit_date"] == days["day"], "left_semi"),
    )
    ids = days.select(date_id("day").alias("date_id"))
    if tables.has("fact_outbreak"):
        current = tables.read("fact_outbreak")
        fact = current.join(ids, "date_id", "left_anti").select(*current.columns).unionByName(rebuilt)
    else:
        fact = rebuilt
    tables.publish({feed: path, "fact_outbreak": tables.write_version("fact_outbreak", fact)}, step)


def stream_outbreak_visits(spark: SparkSession, landing: str, store: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Visit side of the outbreak fact: merge first valid records, redo their days.

    A record can replace a patient's kept record only with a smaller
    ``_seq``; the days of both the replaced and the new record are redone.
    Run the visit and the report side in turn: both write the one fact.
    """
    tables = TableStore(spark, store)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        new = cleaning.clean_visit_records(batch)
        if tables.has("clean_visits"):
            old = tables.read("clean_visits")
            merged = first_per_key(old.unionByName(new), ["patient_id"])
        else:
            old, merged = None, new
        path = tables.write_version("clean_visits", merged)
        written = spark.read.parquet(path)
        if old is None:
            changed = written
        else:
            changed = written.join(old.select("_seq"), "_seq", "left_anti").unionByName(
                old.join(written.select("_seq"), "_seq", "left_anti")
            )
        _publish_with_outbreaks(
            tables, "clean_visits", path, changed.select(F.col("visit_date").alias("day")), f"visits-epoch={epoch_id}"
        )

    src = read_feed_stream(spark, landing, "visit_records", files_per_trigger)
    return _run(src.writeStream.foreachBatch(sink), f"{store}/_checkpoints/outbreak_visits")


def stream_outbreak_reports(spark: SparkSession, landing: str, store: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Report side of the outbreak fact: keep valid reports, redo their days."""
    tables = TableStore(spark, store)
    base = f"{store}/health_log"

    def sink(batch: DataFrame, epoch_id: int) -> None:
        clean = cleaning.clean_health_reports(batch)
        write_epoch(clean, base, epoch_id)
        schema = clean.schema
        all_reports = read_epochs(spark, base, schema)
        path = tables.write_version("clean_health", all_reports.drop(EPOCH))
        _publish_with_outbreaks(
            tables, "clean_health", path, clean.select(F.col("report_date").alias("day")), f"reports-epoch={epoch_id}"
        )

    src = read_feed_stream(spark, landing, "health_reports", files_per_trigger)
    return _run(src.writeStream.foreachBatch(sink), f"{store}/_checkpoints/outbreak_reports")


def read_outbreak_fact(spark: SparkSession, store: str) -> DataFrame:
    return TableStore(spark, store).read("fact_outbreak")
