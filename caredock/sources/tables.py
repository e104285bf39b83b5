"""Stored warehouse tables: versioned writes and an atomic publish.

Parquet has no transactions, so every write goes to a fresh version folder
that no reader knows about. A version becomes visible only when a row naming
it is appended to the store's manifest, a small append-only table. One
manifest append can publish several tables at once (dimensions and facts of
one load), so readers see either the whole previous load or the whole new
one, never a half-written table. Old versions stay until a user removes
them, which also leaves earlier loads readable.

A small load need not write a table anew. It can publish the rows it removed and
added as a change on top of the current version, which leaves all earlier files
as they are. Readers take the last state of every changed key; after
``COMPACT_AFTER`` changes, :meth:`TableStore.compact` folds them into a new version.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from caredock.operators.merge import sized_side

MANIFEST_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("path", StringType(), False),
        StructField("row_count", LongType(), True),
        StructField("step", StringType(), True),
        StructField("last_batch", IntegerType(), True),
        StructField("published_at", TimestampType(), False),
        StructField("change_keys", StringType(), True),  # of a change: the table's key columns
        StructField("table_schema", StringType(), True),  # saves readers from inferring it
    ]
)
COMPACT_AFTER = 12
STEP_ONLY = "_step"  # stands in the manifest for a step that published no table


class TableStore:
    """A folder of versioned tables with a manifest naming the current ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[str, dict] | None = None
        self._written: dict[str, tuple[str | None, str]] = {}  # path -> change keys, schema
        self._row_counts: dict[str, int] = {}  # of changes, by path

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> DataFrame:
        """All published versions; empty before the first publish."""
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except Exception as exc:  # the folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], MANIFEST_SCHEMA)
            raise

    def current(self, refresh: bool = False) -> dict[str, dict]:
        """The latest published entry per table (metadata only, a few rows).

        Read once and kept; this store's own publishes update it, and
        ``refresh`` re-reads what other writers published.
        """
        if self._current is not None and not refresh:
            return self._current
        self._current = {}
        for row in sorted(self.manifest().collect(), key=lambda r: r["published_at"]):
            self._note(row.asDict())
        return self._current

    def _note(self, entry: dict) -> None:
        name = entry["table_name"]
        if entry["change_keys"]:
            self._current[name]["changes"].append(entry)
        else:
            self._current[name] = entry | {"changes": []}

    def has(self, name: str) -> bool:
        return name in self.current()

    def _scan(self, entries: list[dict]) -> DataFrame:
        known = entries[0]["table_schema"]
        reader = self.spark.read.schema(StructType.fromJson(json.loads(known))) if known else self.spark.read
        return reader.parquet(*[e["path"] for e in entries])

    def read(self, name: str, change: str | None = None) -> DataFrame:
        """A published table as it stands, or as it will once the written ``change`` is published."""
        entry = self.current().get(name)
        if entry is None:
            raise KeyError(f"table {name} has not been published in {self.root}")
        changes = list(entry["changes"])
        if change:
            keys, schema = self._written[change]
            changes.append({"path": change, "change_keys": keys, "table_schema": schema})
        table = self._scan([entry])
        if not changes:
            return table
        keys = changes[0]["change_keys"].split(",")
        rest = [c for c in table.columns if c not in keys]
        # Of one change's two rows for a key, the added one is its last state.
        state = F.max_by(F.struct("_gone", *rest), F.struct("_change", ~F.col("_gone")))
        last = self._scan(changes).groupBy(*keys).agg(state.alias("_last"))
        added = last.filter(~F.col("_last._gone")).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest])
        changed = sized_side(last.select(*keys), self._rows(changes))
        return table.join(changed, keys, "left_anti").select(*table.columns).unionByName(added)

    def _rows(self, entries: list[dict]) -> int:
        """Rows of the given versions; Parquet keeps their number, so none is read."""
        for entry in entries:
            if entry["path"] not in self._row_counts:
                self._row_counts[entry["path"]] = self._scan([entry]).count()
        return sum(self._row_counts[entry["path"]] for entry in entries)

    def written(self, path: str) -> DataFrame:
        """What this store wrote to ``path``, published or not."""
        return self._scan([{"path": path, "table_schema": self._written[path][1]}])

    def write_changes(self, name: str, changes: DataFrame, keys: Sequence[str]) -> str:
        """Write removed and added rows, told apart by ``_gone``, as an unpublished change; returns its path.

        ``keys`` identify a row of the table and are never null.
        """
        numbered = changes.withColumn("_change", F.lit(len(self.current()[name]["changes"])))
        path = self.write_version(name, numbered)
        self._written[path] = (",".join(keys), self._written[path][1])
        return path

    def compact(self, least: int = 1) -> None:
        """Fold the changes of tables that have at least ``least`` of them into new versions."""
        full = [n for n, e in self.current().items() if len(e["changes"]) >= least]
        if full:
            self.publish({n: self.write_version(n, self.read(n)) for n in full}, "compacted")

    def write_version(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a new, unpublished version folder; returns its path."""
        path = f"{self.root}/{name}/v={dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if not partition_by:
            self._written[path] = (None, df.schema.json())
        return path

    def publish(
        self,
        versions: dict[str, str],
        step: str,
        last_batch: int | None = None,
        counts: dict[str, int] | None = None,
    ) -> None:
        """Make the given versions current with one manifest append."""
        counts = counts or {}
        self.current()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [
            (name, path, counts.get(name), step, last_batch, now, *self._written.get(path, (None, None)))
            for name, path in (versions or {STEP_ONLY: ""}).items()
        ]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)
        for row in rows:
            self._note(dict(zip(MANIFEST_SCHEMA.names, row)))

    def counts(self, names: list[str]) -> dict[str, int]:
        """Row counts of the current versions, computed in one job."""
        parts = [self.read(n).agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("t"), "n") for n in names]
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        return {r["t"]: r["n"] for r in union.collect()}

    def steps_done(self) -> list[str]:
        """Steps that completed a publish, in the order they published."""
        rows = self.manifest().select("step", "published_at").distinct().orderBy("published_at").collect()
        return [r["step"] for r in rows]

    def batches_done(self) -> set[int]:
        """Batches whose step was published in full; a step's name ends in its batches."""
        full = [s for s in self.steps_done() if "=" in s and not s.endswith(":dimensions")]
        return {int(b) for step in full for b in step.partition("=")[2].split(",")}


# --- layouts that let scans skip data ----------------------------------------

def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str = "year_month",
    order: str = "_seq",
    max_records_per_file: int = 5_000_000,
    files: int | None = None,
) -> None:
    """Write ``df`` with one folder per value of ``partition_col``.

    Rows are range partitioned on (partition column, order) before the
    write, so each task holds a contiguous slice of few months and writes
    few files, while one large month is still spread over several tasks.
    In dynamic overwrite mode only the months present in ``df`` are
    replaced; the others are not touched.
    """
    count = [files] if files else []  # else adaptive execution sizes the files by the data
    laid_out = df.repartitionByRange(*count, partition_col, order).sortWithinPartitions(partition_col, order)
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_clustered(
    df: DataFrame,
    path: str,
    keys: list[str],
    tiebreak: str = "_seq",
    files: int | None = None,
    max_records_per_file: int = 1_000_000,
    bloom_filter_columns: list[str] | None = None,
) -> None:
    """Write ``df`` range clustered and sorted by ``keys``.

    The range partitioning includes ``tiebreak``, so a key holding a large
    share of the rows is split over several files instead of filling one.
    Parquet keeps min/max statistics per row group and, for the listed
    columns, bloom filters, so lookups on the keys skip most files.
    """
    n = files or file_count(df)
    cols = [*keys, tiebreak]
    writer = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
    )
    for c in bloom_filter_columns if bloom_filter_columns is not None else keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def file_count(df: DataFrame, rows_per_file: int = 1_000_000, least: int = 64) -> int:
    """Files for a table of this many rows; always enough for lookups to skip most."""
    return max(least, -(-df.count() // rows_per_file))


def write_curve_ordered(
    df: DataFrame, path: str, keys: list[str], tiebreak: str = "_seq", files: int | None = None, bits: int = 4, sample_rows: int = 20_000
) -> None:
    """Write ``df`` once so that a lookup on any one of ``keys`` skips most files.

    Every key is cut into up to ``2 ** bits`` ranges of like size, with bounds taken
    from about ``sample_rows`` rows chosen by hash. The ranges' numbers, bit by bit
    in turn, give each row its place on a Z-shaped curve through all keys. A file
    holds a piece of the curve, and so a narrow span of every key, which Parquet
    records as minimum and maximum. Bloom filters rule out further files. A value
    that holds many rows has a range of its own and still spreads over the
    curve by its other keys. Null comes first.
    """
    rows = df.count()
    chosen = F.pmod(F.xxhash64(tiebreak), F.lit(1_000_000)) < F.lit(1e6 * sample_rows / max(rows, 1))
    sample = df.filter(chosen).select(*keys).limit(2 * sample_rows).collect()
    place = F.lit(0)
    for k, key in enumerate(keys):
        values = sorted(r[k] for r in sample if r[k] is not None)
        bounds = sorted({values[i * len(values) >> bits] for i in range(1, 1 << bits)}) if values else []
        number = F.lit(0)
        for bound in bounds:
            number = number + F.coalesce((F.col(key) >= F.lit(bound)).cast("int"), F.lit(0))
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(keys) + k)
    n = files or max(64, -(-rows // 1_000_000))
    order = ["_place", *keys, tiebreak]
    writer = df.withColumn("_place", place).repartitionByRange(n, *order).sortWithinPartitions(*order).drop("_place").write.mode("errorifexists")
    for key in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
    writer.parquet(path)


def append_batch(df: DataFrame, path: str, batch_col: str, batch_value: int) -> None:
    """Add one load batch to a stored table without rewriting the others.

    The batch lands in its own partition folder; writing the same batch
    again replaces that folder only, so a retried append never doubles rows.
    """
    (
        df.withColumn(batch_col, F.lit(batch_value).cast("int"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col)
        .parquet(path)
    )


def stage_batches(df: DataFrame, path: str, batch_col: str) -> None:
    """Keep raw feed rows under their batch id; rewriting a batch replaces it.

    A batch's rows meet before they are written, so a batch has a file or a few, not one
    from every task: Spark's driver keeps track of each file. A large batch is still split.
    """
    (
        df.hint("rebalance", batch_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col)
        .parquet(path)
    )
