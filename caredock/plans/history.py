"""Patient address history (Type 2) and as-of lookups of visits against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.functions.dates import date_from_id
from caredock.operators.history import asof_lookup, scd2_versions
from caredock.operators.merge import row_changes, rows_with_keys
from caredock.plans.facts import fact_patient_visits
from caredock.schemas import FEED_SCHEMAS
from caredock.sources.feeds import Feeds
from caredock.sources.tables import COMPACT_AFTER, TableStore, stage_batches


def scd2_patient_addresses(addresses: DataFrame) -> DataFrame:
    """Address versions per patient from the change log.

    Late arrivals are placed by effective date, not by arrival.
    """
    return scd2_versions(addresses, "patient_id", "address", "effective_date", "_seq")


def visits_with_address_asof(fact_visits: DataFrame, history: DataFrame) -> DataFrame:
    """Every visit with the address its patient had on the visit date."""
    events = fact_visits.select("_seq", "patient_id", "date_id", date_from_id("date_id").alias("_day"))
    return asof_lookup(events, history, "patient_id", "_day", "address").select("_seq", "patient_id", "date_id", "address")


def scd2_patient_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    return scd2_patient_addresses(Feeds(spark, root).addresses)


def visits_with_address_asof_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return visits_with_address_asof(fact_patient_visits(feeds.visits), scd2_patient_addresses(feeds.addresses))


SCD2_PATIENT_ADDRESSES_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id, effective_date ORDER BY _seq DESC) rn
           FROM address_changes WHERE effective_date IS NOT NULL) WHERE rn = 1),
s AS (SELECT *, lag(address) OVER (PARTITION BY patient_id ORDER BY effective_date) AS prev,
             row_number() OVER (PARTITION BY patient_id ORDER BY effective_date) AS k FROM d),
v AS (SELECT patient_id, address, effective_date AS valid_from FROM s
      WHERE k = 1 OR address IS DISTINCT FROM prev)
SELECT patient_id, address, valid_from,
       lead(valid_from) OVER (PARTITION BY patient_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY patient_id ORDER BY valid_from) IS NULL AS is_current
FROM v"""

VISITS_WITH_ADDRESS_ASOF_SQL = f"""
WITH h AS ({SCD2_PATIENT_ADDRESSES_SQL}),
vf AS (SELECT _seq, patient_id, CAST(year(d)*10000 + month(d)*100 + day(d) AS INTEGER) AS date_id, d FROM (
  SELECT *, CASE WHEN regexp_full_match(trim(visit_date),
       '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)?')
       THEN try_cast(substr(trim(visit_date), 1, 10) AS DATE) END AS d FROM visit_records) WHERE d IS NOT NULL)
SELECT vf._seq, vf.patient_id, vf.date_id, h.address
FROM vf LEFT JOIN h ON vf.patient_id = h.patient_id AND h.valid_from <= vf.d
                    AND (h.valid_to IS NULL OR h.valid_to > vf.d)"""


# --- batch-by-batch merge into a stored history ---------------------------------

HISTORY_KEYS = ["patient_id", "valid_from"]


def merge_address_batch(store: TableStore, batch: DataFrame, step: str) -> None:
    """Merge address changes into the stored Type 2 history.

    The rows are kept in the change log under their batch ids (a rerun
    replaces them). Only the patients present in them are rebuilt, from
    their whole logged history, so late changes land in the right place.
    Only versions that differ are written.
    """
    spark = store.spark
    log_path = f"{store.root}/_address_log"
    stage_batches(batch, log_path, "batch_id")
    touched, rows = batch.select("patient_id"), batch.count()
    log = spark.read.schema(FEED_SCHEMAS["address_changes"]).parquet(log_path)
    rebuilt = scd2_patient_addresses(rows_with_keys(log, touched, "patient_id", rows))
    if store.has("address_history"):
        before = rows_with_keys(store.read("address_history"), touched, "patient_id", rows)
        changes = row_changes(before, rebuilt, HISTORY_KEYS, F.lit(True), HISTORY_KEYS)
        path = store.write_changes("address_history", changes, HISTORY_KEYS)
    else:
        path = store.write_version("address_history", rebuilt)
    store.publish({"address_history": path}, step)
    store.compact(COMPACT_AFTER)


def scd2_incremental(spark: SparkSession, addresses: DataFrame, store_root: str, per: str = "month") -> DataFrame:
    """Apply address batches in ascending arrival order; returns the final history.

    ``per="batch"`` applies one arrival batch per step, ``per="month"`` the
    batches of one arrival month; both leave the same history after each month.
    Loaded batches are recorded by id, so a restart, or a batch that arrives in
    a month already loaded, applies just what is missing.
    """
    store = TableStore(spark, store_root)
    done = store.batches_done()
    steps: dict[int, list[int]] = {}
    for (batch,) in addresses.select("batch_id").distinct().orderBy("batch_id").collect():
        if batch not in done:
            steps.setdefault(batch if per == "batch" else batch // 100, []).append(batch)
    for batches in steps.values():
        merge_address_batch(store, addresses.filter(F.col("batch_id").isin(batches)), "batches=" + ",".join(map(str, batches)))
    return store.read("address_history")
