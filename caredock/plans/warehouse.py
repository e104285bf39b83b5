"""Loading the warehouse: a full load, and incremental loads batch by batch.

Full load: the four feeds are cleaned, the nine tables built and written to
unpublished version folders, the written tables validated (primary keys
unique, foreign keys resolved), and only then published: dimensions first,
then facts. A rerun writes new versions and republishes, so it replaces and
never appends.

Incremental load: each step stages its raw rows under their batch id (a
rerun of a batch replaces its staged rows), merges the new rows into the
cleaned feeds, and rebuilds only the keys and dates the step touched:
patients for the patient dimension and the treatment fact, codes for the
diagnosis dimension, zips for the zip dimension and report or visit dates
for the outbreak fact. "First row" rules are min-merges on ``_seq``, so
applying batches one by one or several at once gives the same tables, and
rerunning a batch changes nothing. A batch sent again with other rows replaces
what it brought before: the keys it had decided are rebuilt from the staged
batches. A step writes only the rows that go and come, so a day's batch leaves
all earlier files as they are. Its changes are written before they
are published, and the last published batch is recorded, so a stopped load
restarts after its last completed batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.operators import check_foreign_key, check_unique
from caredock.operators.merge import dealt_out, row_changes, rows_with_keys, sized_for, sized_side
from caredock.plans import cleaning
from caredock.plans.dimensions import (
    dim_date_from_clean,
    dim_diagnosis,
    dim_medication,
    dim_patient,
    dim_supplier,
    dim_zip_code,
    merge_medications,
)
from caredock.plans.facts import (
    DEFAULT_SNAPSHOT_DATE,
    fact_medication_demand,
    fact_outbreak,
    fact_treatment_costs,
)
from caredock.functions import date_id, parse_valid_date
from caredock.schemas import DIMENSION_KEYS, DIMENSIONS, FACTS, FEED_SCHEMAS, WAREHOUSE
from caredock.sources.tables import COMPACT_AFTER, TableStore, stage_batches

LOAD_FEEDS = ["visit_records", "billing_records", "pharmacy_counts", "health_reports"]
CLEAN_TABLES = ["_clean_visits", "_clean_bills", "_clean_pharmacy", "_clean_health"]
NULL_MONTH_BATCH = 999999  # pharmacy rows without a count month load last


class LoadValidationError(RuntimeError):
    """A built table broke a key rule; nothing was published."""


# --- building ----------------------------------------------------------------

def build_tables(
    clean_visits: DataFrame,
    clean_bills: DataFrame,
    clean_pharm: DataFrame,
    clean_health: DataFrame,
    snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE,
) -> dict[str, DataFrame]:
    """The nine warehouse tables from the four cleaned feeds."""
    dates = dim_date_from_clean(clean_visits, clean_bills, clean_health)
    return {
        "dim_patient": dim_patient(clean_visits),
        "dim_diagnosis": dim_diagnosis(clean_visits),
        "dim_date": dates,
        "dim_supplier": dim_supplier(clean_pharm),
        "dim_medication": dim_medication(clean_pharm),
        "dim_zip_code": dim_zip_code(clean_health),
        "fact_treatment_costs": fact_treatment_costs(clean_bills, sized_side(clean_visits, clean_visits.count())),
        "fact_medication_demand": fact_medication_demand(clean_pharm, dates, snapshot_date),
        "fact_outbreak": fact_outbreak(clean_health, clean_visits),
    }


def conform(name: str, df: DataFrame) -> DataFrame:
    """Columns in declared order and types; raises if a column is missing."""
    schema = WAREHOUSE[name].schema
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise LoadValidationError(f"{name} lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def validate(tables: dict[str, DataFrame]) -> list[str]:
    """Key rule violations of the written tables, as readable messages.

    All checks run as one Spark job: each contributes its violation count.
    Stored keys hardly repeat, so rows are dealt out by key before they are
    counted, over more tasks the more there are; a task that counted a whole
    file's keys would hold them all.
    """
    checks: list[tuple[str, DataFrame]] = []
    rows = _in_parallel({name: df.count for name, df in tables.items()})

    def by_key(name: str, *keys: str) -> DataFrame:
        return dealt_out(tables[name].repartition(*keys), rows[name], *keys)

    for name, df in tables.items():
        spec = WAREHOUSE[name]
        checks.append((f"{name}: key {','.join(spec.key)} null or repeated", check_unique(by_key(name, *spec.key), list(spec.key))))
        for column, dim in spec.foreign_keys.items():
            if dim in tables:
                checks.append(
                    (f"{name}.{column}: values missing from {dim}", check_foreign_key(df, tables[dim], column, DIMENSION_KEYS[dim]))
                )
    if "dim_medication" in tables:
        checks.append(("dim_medication: medication_id repeated", check_unique(by_key("dim_medication", "medication_id"), ["medication_id"])))
    union = None
    for i, (_, violations) in enumerate(checks):
        part = violations.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        union = part if union is None else union.unionByName(part)
    counts = {r["i"]: r["n"] for r in union.collect()}
    return [checks[i][0] for i, n in sorted(counts.items()) if n]


def row_counts(store: TableStore, names: Iterable[str]) -> DataFrame:
    """One row per table with its published row count."""
    names = list(names)
    counts = store.counts(names)
    return store.spark.createDataFrame([(n, int(counts[n])) for n in names], "table_name string, row_count bigint")


def _in_parallel(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark writes as concurrent jobs; returns their results.

    The writes share nothing, so submitting them together lets the cluster
    schedule their tasks side by side instead of one job after another.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(8, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _write_versions(store: TableStore, frames: dict[str, DataFrame], conform_names: bool = False) -> dict[str, str]:
    def task(name: str, df: DataFrame) -> Callable[[], str]:
        return lambda: store.write_version(name, conform(name, df) if conform_names else df)

    return _in_parallel({name: task(name, df) for name, df in frames.items()})


def _publish_in_order(store: TableStore, versions: dict[str, str], step: str, last_batch: int | None) -> None:
    """Publish dimensions before facts.

    The cleaned feeds (internal tables) go with the facts: a load that stops in
    between still finds the step's rows new when it restarts, and builds their facts.
    """
    first = {n: p for n, p in versions.items() if n in DIMENSIONS}
    then = {n: p for n, p in versions.items() if n not in DIMENSIONS}
    if first:
        store.publish(first, step + ":dimensions", last_batch)
    store.publish(then, step, last_batch)  # also records a step that changed nothing


# --- full load ---------------------------------------------------------------

def load_warehouse(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    store_root: str,
    snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE,
) -> DataFrame:
    """Clean, build, validate and publish the nine tables; returns row counts.

    Rejected feed rows go to the ``quarantine`` table with their raw values.
    Raises :class:`LoadValidationError`, publishing nothing, if a written
    table breaks a key rule.
    """
    with sized_for(spark, max(df.count() for df in feeds.values())):
        return _load_whole_feeds(TableStore(spark, store_root), feeds, snapshot_date)


def _load_whole_feeds(store: TableStore, feeds: dict[str, DataFrame], snapshot_date: dt.date) -> DataFrame:
    spark = store.spark
    # A full load stages no batches, so its first rows per key belong to none.
    clean = {n: df if n == "_clean_health" else df.withColumn("_batch", F.lit(None).cast("int")) for n, df in clean_feeds(feeds).items()}
    versions = _write_versions(store, clean)
    staged = {n: spark.read.parquet(versions[n]).drop("_batch") for n in CLEAN_TABLES}
    built = build_tables(
        staged["_clean_visits"],
        staged["_clean_bills"],
        staged["_clean_pharmacy"],
        staged["_clean_health"],
        snapshot_date,
    )
    first = {n: built[n] for n in DIMENSIONS + ["fact_treatment_costs", "fact_outbreak"]}
    versions.update(_write_versions(store, first, conform_names=True))
    written = {name: spark.read.parquet(versions[name]) for name in first}
    demand = fact_medication_demand(staged["_clean_pharmacy"], written["dim_date"], snapshot_date)
    versions["fact_medication_demand"] = store.write_version("fact_medication_demand", conform("fact_medication_demand", demand))
    written["fact_medication_demand"] = spark.read.parquet(versions["fact_medication_demand"])
    quarantine = cleaning.rejected_rows(
        feeds["visit_records"],
        feeds["billing_records"],
        feeds["pharmacy_counts"],
        feeds["health_reports"],
        kept={
            "visit_records": staged["_clean_visits"],
            "billing_records": staged["_clean_bills"],
            "pharmacy_counts": staged["_clean_pharmacy"],
        },
    )
    # The quarantine is written (unpublished) while the tables are validated.
    results = _in_parallel(
        {"problems": lambda: validate(written), "quarantine": lambda: store.write_version("quarantine", quarantine)}
    )
    if results["problems"]:
        raise LoadValidationError("; ".join(results["problems"]))
    versions["quarantine"] = results["quarantine"]
    _publish_in_order(store, versions, "full", None)
    return row_counts(store, DIMENSIONS + FACTS)


# --- incremental load ----------------------------------------------------------

def batch_key(feed: str) -> F.Column:
    """The arrival batch of a feed row: ``batch_id``, or the count month for
    pharmacy rows (``yyyyMM``; rows without a month come last)."""
    if feed == "pharmacy_counts":
        d = parse_valid_date("count_date")
        return F.coalesce((F.year(d) * 100 + F.month(d)).cast("int"), F.lit(NULL_MONTH_BATCH))
    return F.col("batch_id")


def batch_month(feed: str) -> F.Column:
    """The arrival month (``yyyyMM``) a row's batch belongs to."""
    k = batch_key(feed)
    return k if feed == "pharmacy_counts" else (k / 100).cast("int")


def clean_feed(feed: str, rows: DataFrame) -> DataFrame:
    """One cleaned feed, each row with the batch it came in as ``_batch``."""
    rows = rows.withColumn("_batch", batch_key(feed))
    if feed == "visit_records":
        return cleaning.clean_visit_records(rows, [*cleaning.VISIT_DETAILS, "_batch"])
    clean = {
        "billing_records": cleaning.clean_billing,
        "pharmacy_counts": cleaning.clean_pharmacy,
        "health_reports": cleaning.clean_health_reports,
    }
    return clean[feed](rows, ["_batch"])


def clean_feeds(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four cleaned feeds by their table names."""
    return {table: clean_feed(feed, feeds[feed]) for table, feed in zip(CLEAN_TABLES, LOAD_FEEDS)}


@dataclass
class StepResult:
    step: str
    versions: dict[str, str]
    last_batch: int | None


FIRST_ROW_KEYS = {"_clean_visits": "patient_id", "_clean_bills": "patient_id", "_clean_pharmacy": "medicine_name"}
DAYS = {"_clean_visits": "visit_date", "_clean_bills": "billing_date", "_clean_health": "report_date"}


def _feed_change(store: TableStore, name: str, rows: DataFrame, resent: list[int]) -> DataFrame:
    """What the step's rows of one feed change in its cleaned table."""
    feed, old = LOAD_FEEDS[CLEAN_TABLES.index(name)], store.read(name)
    coming = clean_feed(feed, rows)
    if name == "_clean_health":  # all valid reports stay; a batch replaces its own
        batches = rows.select(batch_key(feed).alias("_batch"))
        if resent:
            batches = batches.unionByName(store.spark.createDataFrame([(b,) for b in resent], "_batch int"))
        return row_changes(rows_with_keys(old, batches, "_batch"), coming, ["_seq"], F.lit(True), ["_seq"])
    key = FIRST_ROW_KEYS[name]
    touched, again, arrived = coming.select(key), F.lit(False), rows.count()
    if resent:
        # Keys whose row came in a batch that is sent again are decided anew from all staged batches.
        again = F.coalesce(F.col("_batch").isin(resent), F.lit(False))
        undecided = old.filter(again).select(key)
        staged = store.spark.read.schema(FEED_SCHEMAS[feed]).parquet(f"{store.root}/_staged/{feed}")
        anew = undecided.count()
        coming = coming.unionByName(rows_with_keys(clean_feed(feed, staged), undecided, key, anew))
        touched, arrived = touched.unionByName(undecided), arrived + anew
    return row_changes(rows_with_keys(old, touched, key, arrived), coming, [key], again, ["_seq"])


class _Rebuild:
    """The warehouse rows that a step's changed feed rows reach, built anew from the cleaned feeds.

    ``moved`` holds the rows that went and came in each feed that changed. Only touched
    patients, codes, zips and days are read, and only tables that a changed feed reaches are built.
    """

    def __init__(self, store: TableStore, written: dict[str, str], moved: dict[str, DataFrame]):
        self.store, self.written, self.moved = store, written, moved
        reached = {
            "dim_patient": ["_clean_visits"],
            "dim_diagnosis": ["_clean_visits"],
            "dim_date": list(DAYS),
            "dim_zip_code": ["_clean_health"],
            "fact_treatment_costs": ["_clean_visits", "_clean_bills"],
            "fact_outbreak": ["_clean_visits", "_clean_health"],
        }
        self.sources = {name: [f for f in feeds if f in moved] for name, feeds in reached.items()}

    def now(self, feed: str) -> DataFrame:
        return self.store.read(feed, self.written.get(feed))

    def _touched(self, table: str, column: str) -> DataFrame:
        parts = [self.moved[f].select(F.col(DAYS[f] if column == "day" else column).alias(column)) for f in self.sources[table]]
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        return union.filter(F.col(column).isNotNull()).distinct()

    def _on(self, feed: str, days: DataFrame) -> DataFrame:
        return rows_with_keys(self.now(feed), days.withColumnRenamed("day", DAYS[feed]), DAYS[feed])

    def change(self, table: str) -> DataFrame:
        """Rows of ``table`` that go and come."""
        count = 0  # of touched keys, where they may be many
        if table == "dim_patient":
            return self.moved["_clean_visits"].filter("patient_id IS NOT NULL").select("_gone", "patient_id", "name", "age", "gender")
        if table == "dim_diagnosis":
            column, touched = "diagnosis_code", self._touched(table, "diagnosis").withColumnRenamed("diagnosis", "diagnosis_code")
            rows = dim_diagnosis(rows_with_keys(self.now("_clean_visits"), self._touched(table, "diagnosis"), "diagnosis"))
        elif table == "dim_zip_code":
            column, touched = "zip_code", self._touched(table, "zip_code")
            rows = dim_zip_code(rows_with_keys(self.now("_clean_health"), touched, "zip_code"))
        elif table == "fact_treatment_costs":
            column, touched = "patient_id", self._touched(table, "patient_id")
            count = sum(self.moved[f].count() for f in self.sources[table])
            bills, visits = [rows_with_keys(self.now(f), touched, "patient_id", count) for f in ("_clean_bills", "_clean_visits")]
            rows = fact_treatment_costs(bills, sized_side(visits, count))
        else:
            days = self._touched(table, "day")
            column, touched = "date_id", days.select(date_id("day").alias("date_id"))
            if table == "dim_date":
                rows = dim_date_from_clean(*[self._on(f, days) for f in DAYS])
            else:
                rows = fact_outbreak(self._on("_clean_health", days), self._on("_clean_visits", days))
        keys = list(WAREHOUSE[table].key)
        return row_changes(rows_with_keys(self.store.read(table), touched, column, count), conform(table, rows), keys, F.lit(True), keys)


def _stage(store: TableStore, new_rows: dict[str, DataFrame], resent: list[int]) -> None:
    """Keep the step's raw rows under their batch ids."""

    def task(feed: str, rows: DataFrame) -> Callable[[], None]:
        rows = rows.withColumn("_batch", batch_key(feed))
        if resent:  # an empty row, which cleaning rejects, lets a batch without rows replace its folder
            marks = store.spark.createDataFrame([(b,) for b in resent], "_batch int")
            rows = rows.unionByName(marks, allowMissingColumns=True)
        return lambda: stage_batches(rows, f"{store.root}/_staged/{feed}", "_batch")

    _in_parallel({feed: task(feed, rows) for feed, rows in new_rows.items()})


def _last_batch(new_rows: dict[str, DataFrame]) -> int | None:
    keys = [rows.select(batch_key(feed).alias("k")) for feed, rows in new_rows.items() if feed != "pharmacy_counts"]
    union = keys[0]
    for k in keys[1:]:
        union = union.unionByName(k)
    return union.agg(F.max("k")).collect()[0][0]


def prepare_step(
    store: TableStore,
    new_rows: dict[str, DataFrame],
    step: str,
    snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE,
    resent: list[int] | None = None,
) -> StepResult:
    """Stage a step's rows and write what they change, unpublished.

    The first step writes whole tables; later ones write the rows that go and
    come, and leave every earlier file as it is. ``resent`` names batches whose
    rows replace all that they brought before, even if none are left.
    """
    spark, resent = store.spark, resent or []
    _stage(store, new_rows, resent)
    if not all(store.has(name) for name in [*CLEAN_TABLES, *DIMENSIONS, *FACTS]):
        versions = _write_versions(store, clean_feeds(new_rows))
        clean = {n: store.written(versions[n]).drop("_batch") for n in CLEAN_TABLES}
        versions |= _write_versions(store, build_tables(*clean.values(), snapshot_date), conform_names=True)
        return StepResult(step, versions, _last_batch(new_rows))

    feeds = {
        name: (lambda name=name, feed=feed: store.write_changes(name, _feed_change(store, name, new_rows[feed], resent), ["_seq"]))
        for name, feed in zip(CLEAN_TABLES, LOAD_FEEDS)
    }
    written = _in_parallel(feeds | {"last": lambda: _last_batch(new_rows)})
    last = written.pop("last")
    moved = _not_empty({name: store.written(path) for name, path in written.items()})
    versions = {name: written[name] for name in moved}
    rebuild = _Rebuild(store, versions, moved)
    changed = [name for name, sources in rebuild.sources.items() if sources]
    tasks = {name: (lambda name=name: store.write_changes(name, rebuild.change(name), WAREHOUSE[name].key)) for name in changed}
    if "_clean_pharmacy" in moved:  # one row per medicine or supplier: these are written whole
        stock = rebuild.now("_clean_pharmacy").drop("_batch")
        names = stock.select(F.col("medicine_name").alias("medication_name"))
        medicines = merge_medications(store.read("dim_medication"), stock).join(names, "medication_name", "left_semi")
        tasks["dim_supplier"] = lambda: store.write_version("dim_supplier", conform("dim_supplier", dim_supplier(stock)))
        tasks["dim_medication"] = lambda: store.write_version("dim_medication", conform("dim_medication", medicines))
    tables = _in_parallel(tasks)
    kept = _not_empty({name: store.written(tables[name]) for name in changed})
    versions |= {name: path for name, path in tables.items() if name in kept or name not in changed}

    day = F.col("full_date") == F.lit(snapshot_date)
    if "_clean_pharmacy" in moved or ("dim_date" in kept and not kept["dim_date"].filter(day).isEmpty()):
        dates = store.read("dim_date", versions.get("dim_date"))
        stock = store.read("_clean_pharmacy", versions.get("_clean_pharmacy")).drop("_batch")
        demand = fact_medication_demand(stock, dates, snapshot_date)
        versions["fact_medication_demand"] = store.write_version("fact_medication_demand", conform("fact_medication_demand", demand))
    return StepResult(step, versions, last)


def _not_empty(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The frames that have rows, found in one job."""
    if not frames:
        return {}
    counts = None
    for name, df in frames.items():
        one = df.select(F.lit(name).alias("name"))
        counts = one if counts is None else counts.unionByName(one)
    found = {r["name"] for r in counts.distinct().collect()}
    return {name: df for name, df in frames.items() if name in found}


def publish_step(store: TableStore, result: StepResult) -> None:
    """Publish a prepared step: dimensions, then facts and internal tables."""
    _publish_in_order(store, result.versions, result.step, result.last_batch)
    store.compact(COMPACT_AFTER)


def apply_step(
    store: TableStore,
    new_rows: dict[str, DataFrame],
    step: str,
    snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE,
    resent: list[int] | None = None,
) -> None:
    """Stage, merge, rebuild and publish one step."""
    publish_step(store, prepare_step(store, new_rows, step, snapshot_date, resent))


def quarter_of(month: int) -> int:
    """The quarter (``yyyyQ``) of a ``yyyyMM`` month; rows without a month last."""
    if month == NULL_MONTH_BATCH:
        return NULL_MONTH_BATCH
    return (month // 100) * 10 + (month % 100 - 1) // 3 + 1


def monthly_steps(feeds: dict[str, DataFrame]) -> list[int]:
    """The arrival months present in the feeds, in order (null months last)."""
    months = None
    for feed in LOAD_FEEDS:
        m = feeds[feed].select(batch_month(feed).alias("m"))
        months = m if months is None else months.unionByName(m)
    return [r["m"] for r in months.distinct().orderBy("m").collect()]


def step_rows(feeds: dict[str, DataFrame], month: int) -> dict[str, DataFrame]:
    """The rows of every feed whose arrival batch falls in ``month``."""
    return {feed: feeds[feed].filter(batch_month(feed) == month) for feed in LOAD_FEEDS}


def batch_rows(feeds: dict[str, DataFrame], batch: int) -> dict[str, DataFrame]:
    """The rows of one arrival batch: a day's (``yyyyMMdd``), or a month's (``yyyyMM``) pharmacy counts."""
    return {feed: feeds[feed].filter(batch_key(feed) == batch) for feed in LOAD_FEEDS}


def arrivals(feeds: dict[str, DataFrame]) -> dict[int, list[int]]:
    """The batches that arrived in each month, both in order."""
    every = None
    for feed in LOAD_FEEDS:
        b = feeds[feed].select(batch_month(feed).alias("m"), batch_key(feed).alias("b"))
        every = b if every is None else every.unionByName(b)
    found: dict[int, list[int]] = {}
    for r in every.distinct().orderBy("m", "b").collect():
        found.setdefault(r["m"], []).append(r["b"])
    return found


def incremental_load(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    store_root: str,
    snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE,
    months: list[int] | None = None,
    per: str = "month",
) -> DataFrame:
    """Apply the feeds in arrival order, one step per month (or quarter).

    Each step merges the batches that aren't in the warehouse yet. Completed
    batches are recorded by id, so a stopped load resumes after its last
    completed step, and batches that arrive later in a month already loaded are
    picked up by the next run. Returns the nine tables' row counts.
    """
    store = TableStore(spark, store_root)
    done = store.batches_done()
    groups: dict[int, list[int]] = {}
    for month, batches in arrivals(feeds).items():
        if months is None or month in months:
            groups.setdefault(month if per == "month" else quarter_of(month), []).extend(b for b in batches if b not in done)
    for batches in groups.values():
        if batches:
            rows = {feed: feeds[feed].filter(batch_key(feed).isin(batches)) for feed in LOAD_FEEDS}
            apply_step(store, rows, "batches=" + ",".join(map(str, batches)), snapshot_date)
    return row_counts(store, DIMENSIONS + FACTS)


def apply_batch(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    store_root: str,
    batch: int,
    snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE,
) -> None:
    """Apply one arrival batch, or apply it again.

    The same rows change nothing; other rows replace what the batch brought
    before. Rows that a full load brought belong to no batch and stay.
    """
    store = TableStore(spark, store_root)
    apply_step(store, batch_rows(feeds, batch), f"batch={batch}", snapshot_date, resent=[batch])


# --- expected-result SQL ----------------------------------------------------------

def _load_counts_sql() -> str:
    from caredock.plans import dimensions, facts

    tables = {
        "dim_patient": dimensions.DIM_PATIENT_SQL,
        "dim_diagnosis": dimensions.DIM_DIAGNOSIS_SQL,
        "dim_date": dimensions.DIM_DATE_SQL,
        "dim_supplier": dimensions.DIM_SUPPLIER_SQL,
        "dim_medication": CLEAN_PHARMACY_NAMES_SQL,
        "dim_zip_code": dimensions.DIM_ZIP_CODE_SQL,
        "fact_treatment_costs": facts.FACT_TREATMENT_COSTS_SQL,
        "fact_medication_demand": facts.FACT_MEDICATION_DEMAND_SQL,
        "fact_outbreak": facts.FACT_OUTBREAK_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})" for name, sql in tables.items()
    )


CLEAN_PHARMACY_NAMES_SQL = """SELECT DISTINCT medicine_name FROM pharmacy_counts
WHERE medicine_name IS NOT NULL AND stock_level IS NOT NULL AND supplier_id IS NOT NULL
  AND dispensed IS NOT NULL AND supplier_name IS NOT NULL"""

# Row counts of the nine tables a load writes, from their expected-result SQL.
LOAD_WAREHOUSE_SQL = _load_counts_sql()
