"""Type 2 history and as-of lookups against it.

Both start by reducing the input to one row per (key, day), so every window
below works on groups bounded by the number of calendar days, however many
raw rows a single key carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caredock.operators.dedup import last_per_key


def scd2_versions(
    changes: DataFrame,
    key: str = "patient_id",
    value: str = "address",
    effective: str = "effective_date",
    order: str = "_seq",
) -> DataFrame:
    """Type 2 versions of ``value`` per ``key`` from a change log.

    Rows with a null effective date are ignored; per key and day only the
    row with the largest ``order`` counts. A row starts a version when its
    value differs from the previous day's (null equals null). Versions are
    half open: ``valid_to`` is the next version's ``valid_from``, null on
    the current one.
    """
    daily = last_per_key(
        changes.filter(F.col(effective).isNotNull()).select(key, effective, value, order),
        [key, effective],
        order,
    )
    by_day = Window.partitionBy(key).orderBy(effective)
    starts = daily.withColumn("_prev", F.lag(value).over(by_day)).withColumn(
        "_first", F.row_number().over(by_day) == 1
    )
    versions = starts.filter(F.col("_first") | ~F.col(value).eqNullSafe(F.col("_prev")))
    by_start = Window.partitionBy(key).orderBy(effective)
    return versions.select(
        F.col(key),
        F.col(value),
        F.col(effective).alias("valid_from"),
        F.lead(effective).over(by_start).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def asof_lookup(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_date: str,
    value: str,
) -> DataFrame:
    """Attach to each event the ``value`` of the version valid on its date.

    Distinct (key, date) pairs of the events are resolved against the
    versions by a union and a per-key scan (``last`` ignoring nulls), so the
    scan handles at most one row per key and day. The result joins back to
    the events on (key, date), which spreads a hot key over its dates.
    """
    probes = events.select(key, event_date).filter(F.col(key).isNotNull() & F.col(event_date).isNotNull()).distinct()
    marks = versions.select(
        F.col(key),
        F.col("valid_from").alias("_d"),
        F.lit(0).alias("_kind"),
        F.col(value).alias("_v"),
        F.lit(True).alias("_is_version"),
    )
    asks = probes.select(
        F.col(key),
        F.col(event_date).alias("_d"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(versions.schema[value].dataType).alias("_v"),
        F.lit(False).alias("_is_version"),
    )
    scan = Window.partitionBy(key).orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    # The struct keeps a version's own null value distinct from "no version yet".
    resolved = (
        marks.unionByName(asks)
        .withColumn(
            "_last",
            F.last(F.when(F.col("_is_version"), F.struct(F.col("_v").alias("v"))), ignorenulls=True).over(scan),
        )
        .filter(~F.col("_is_version"))
        .select(F.col(key), F.col("_d").alias(event_date), F.col("_last.v").alias(value))
    )
    return events.join(resolved, [key, event_date], "left")
