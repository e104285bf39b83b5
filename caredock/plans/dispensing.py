"""Dispensing of every medicine in every month, and the diagnoses whose visits move with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.functions import date_id, parse_valid_date
from caredock.plans import cleaning
from caredock.plans.facts import fact_patient_visits, store_dated_fact
from caredock.plans.sql_snippets import DATE_ID, VALID_DATE, f, visits_fact_cte
from caredock.session import new_work_dir
from caredock.sources.feeds import Feeds
from caredock.sources.tables import TableStore

EXACT = "decimal(18,0)"  # sums of squares of misentered counts exceed a long


def fact_pharmacy_dispensing(pharmacy: DataFrame) -> DataFrame:
    """The last complete count of each medicine for each count date, and how many were received for it."""
    counts = cleaning.complete_pharmacy(pharmacy).withColumn("date_id", date_id(parse_valid_date("count_date")))
    last = F.max_by(F.struct("supplier_id", "dispensed", "stock_level"), "_seq").alias("last")
    return (
        counts.filter(F.col("date_id").isNotNull())
        .groupBy(F.col("medicine_name").alias("medication_name"), "date_id")
        .agg(last, F.count("*").alias("counts_received"))
        .select("medication_name", "date_id", "last.*", "counts_received")
    )


def _pearson(n: Column, x: str, y: str) -> Column:
    """Pearson's r from sums, null for a constant side."""
    spread = {c: (n * F.col(f"{c}{c}") - F.col(c) * F.col(c)).cast("double") for c in (x, y)}
    together = (n * F.col(f"{x}{y}") - F.col(x) * F.col(y)).cast("double")
    return F.when((spread[x] > 0) & (spread[y] > 0), together / F.sqrt(spread[x]) / F.sqrt(spread[y]))


def report_demand_drivers(dispensing: DataFrame, visits: DataFrame) -> DataFrame:
    """For every medicine and diagnosis, how monthly dispensing and visits move together.

    Only months in which the medicine was counted take part; a diagnosis
    without visits in such a month has 0. Both sides are monthly sums before
    they meet, so the join grows with medicines, codes and months only. A medicine
    stays in one task, which sums its pairs there; a fixed number of tasks
    share the medicines, as each small row becomes one per diagnosis.
    """
    month = (F.col("date_id") / 100).cast("int").alias("month")
    x = dispensing.groupBy("medication_name", month).agg(F.sum("dispensed").cast(EXACT).alias("x"))
    seen = visits.filter(F.col("diagnosis_code").isNotNull()).groupBy("diagnosis_code", month).agg(F.count("*").alias("y"))
    by_code = seen.groupBy("diagnosis_code").agg(F.map_from_entries(F.collect_list(F.struct("month", "y"))).alias("counts"))
    months = x.agg(F.collect_set("month")).scalar()
    y = by_code.withColumn("month", F.explode(months)).select(
        "diagnosis_code", "month", F.coalesce(F.col("counts")[F.col("month")], F.lit(0)).cast(EXACT).alias("y")
    )
    products = {"x": F.col("x"), "y": F.col("y"), "xx": F.col("x") * F.col("x"), "yy": F.col("y") * F.col("y"), "xy": F.col("x") * F.col("y")}
    tasks = int(x.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = x.repartition(tasks, "medication_name").join(F.broadcast(y), "month").groupBy("medication_name", "diagnosis_code").agg(
        F.count("*").alias("months"), *[F.sum(c).alias(name) for name, c in products.items()]
    )
    return sums.select("medication_name", "diagnosis_code", "months", _pearson(F.col("months"), "x", "y").alias("r"))


def fact_pharmacy_dispensing_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the dispensing fact and its dates under ``out``."""
    store = TableStore(spark, out or new_work_dir(spark, "dispensing-fact"))
    return store_dated_fact(store, "fact_pharmacy_dispensing", fact_pharmacy_dispensing(Feeds(spark, root).pharmacy))


def report_demand_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return report_demand_drivers(fact_pharmacy_dispensing(feeds.pharmacy), fact_patient_visits(feeds.visits))


# --- expected-result SQL ----------------------------------------------------------

FACT_PHARMACY_DISPENSING_SQL = f"""
SELECT medicine_name AS medication_name, {f(DATE_ID, 'd')} AS date_id, arg_max(supplier_id, _seq) AS supplier_id,
       arg_max(dispensed, _seq) AS dispensed, arg_max(stock_level, _seq) AS stock_level, count(*) AS counts_received
FROM (SELECT *, {f(VALID_DATE, 'count_date')} AS d FROM pharmacy_counts) WHERE d IS NOT NULL
  AND medicine_name IS NOT NULL AND stock_level IS NOT NULL AND supplier_id IS NOT NULL
  AND dispensed IS NOT NULL AND supplier_name IS NOT NULL
GROUP BY medicine_name, d"""

REPORT_DEMAND_DRIVERS_SQL = f"""WITH {visits_fact_cte()}, counts AS ({FACT_PHARMACY_DISPENSING_SQL}),
x AS (SELECT medication_name, date_id // 100 AS m, sum(dispensed)::HUGEINT AS x FROM counts GROUP BY ALL),
v AS (SELECT diagnosis_code, year(visit_date) * 100 + month(visit_date) AS m, count(*) AS y FROM visits_fact
      WHERE diagnosis_code IS NOT NULL GROUP BY ALL),
p AS (SELECT x.medication_name, c.diagnosis_code, x.x, coalesce(v.y, 0)::HUGEINT AS y
      FROM x CROSS JOIN (SELECT DISTINCT diagnosis_code FROM v) c
      LEFT JOIN v ON v.diagnosis_code = c.diagnosis_code AND v.m = x.m),
s AS (SELECT medication_name, diagnosis_code, count(*) AS n, sum(x)::HUGEINT AS x, sum(y)::HUGEINT AS y, sum(x * x)::HUGEINT AS xx,
             sum(y * y)::HUGEINT AS yy, sum(x * y)::HUGEINT AS xy FROM p GROUP BY ALL)
SELECT medication_name, diagnosis_code, n AS months,
       CASE WHEN n * xx > x * x AND n * yy > y * y
            THEN (n * xy - x * y)::DOUBLE / sqrt((n * xx - x * x)::DOUBLE) / sqrt((n * yy - y * y)::DOUBLE) END AS r
FROM s"""
