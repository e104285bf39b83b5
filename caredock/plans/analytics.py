"""Operational analytics over the feeds and the warehouse.

Trends, profiles, data-quality findings and outbreak analytics. Windows
only run over series already reduced to one row per key and day (or month),
so their groups are bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caredock.functions import alert_status, date_id, parse_valid_date, weekday_name, year_month
from caredock.functions.dates import date_from_id
from caredock.operators import first_per_key, last_per_key
from caredock.plans import cleaning
from caredock.plans.cleaning import type_bills
from caredock.plans.facts import fact_patient_visits
from caredock.schemas import FEED_SCHEMAS
from caredock.plans.sql_snippets import (
    DATE_ID,
    VALID_DATE,
    YEAR_MONTH,
    clean_bills_cte,
    clean_health_cte,
    clean_visits_cte,
    f,
    typed_bills_cte,
    visits_fact_cte,
)
from caredock.sources.feeds import Feeds

LATE_AFTER_DAYS = 7


def _visit_month(fact_visits: DataFrame) -> F.Column:
    return (F.col("date_id") / 100).cast("int")


# --- visit trends -----------------------------------------------------------

def monthly_visit_trend(fact_visits: DataFrame) -> DataFrame:
    """Visits (copies included) and distinct patients per diagnosis and month."""
    return (
        fact_visits.filter(F.col("diagnosis_code").isNotNull())
        .groupBy("diagnosis_code", _visit_month(fact_visits).alias("year_month"))
        .agg(F.count(F.lit(1)).alias("visits"), F.countDistinct("patient_id").alias("patients"))
    )


def approx_distinct_patients_by_month(fact_visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct patients per diagnosis and month, estimated by HyperLogLog++.

    Each group keeps a fixed-size sketch, so the cost does not grow with the
    number of patients; ``rsd`` is the relative standard deviation.
    """
    return (
        fact_visits.filter(F.col("diagnosis_code").isNotNull() & F.col("patient_id").isNotNull())
        .groupBy("diagnosis_code", _visit_month(fact_visits).alias("year_month"))
        .agg(F.approx_count_distinct("patient_id", rsd).alias("patients_est"))
    )


def weekday_visit_profile(fact_visits: DataFrame) -> DataFrame:
    """Visits, distinct days and average visits per day, by weekday."""
    day = date_from_id("date_id")
    return (
        fact_visits.select(weekday_name(day).alias("day_of_week"), F.col("date_id"))
        .groupBy("day_of_week")
        .agg(F.count(F.lit(1)).alias("visits"), F.countDistinct("date_id").alias("days"))
        .withColumn("avg_visits", F.col("visits") / F.col("days"))
    )


# --- billing ----------------------------------------------------------------

def _claim_counts() -> list[F.Column]:
    claim = F.col("insurance_claim")
    return [
        F.count(F.when(claim, 1)).alias("claimed"),
        F.count(F.when(~claim, 1)).alias("unclaimed"),
        F.count(F.when(claim.isNull(), 1)).alias("claim_unknown"),
    ]


def monthly_billing_totals(bills: DataFrame) -> DataFrame:
    """Bills, cost totals and claim counts per billing month over every bill."""
    typed = cleaning.type_bills(bills).filter(F.col("billing_date").isNotNull())
    return typed.groupBy(year_month("billing_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("procedure_cost").cast("decimal(20,2)").alias("procedure_total"),
        F.sum("medication_cost").cast("decimal(20,2)").alias("medication_total"),
        *_claim_counts(),
    )


def patient_cost_totals(bills: DataFrame, patients: DataFrame) -> DataFrame:
    """Bills, cost totals and billing span per known patient.

    Bills are totalled before unknown patients are dropped, so a patient with
    a large share of the bills reaches the shuffle as one row per task.
    """
    day = F.col("billing_date")
    dated = type_bills(bills).filter(day.isNotNull() & F.col("patient_id").isNotNull())
    totals = dated.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("procedure_cost").cast("decimal(20,2)").alias("procedure_total"),
        F.sum("medication_cost").cast("decimal(20,2)").alias("medication_total"),
        F.min(day).alias("first_billing"),
        F.max(day).alias("last_billing"),
    )
    return totals.join(patients.select("patient_id"), "patient_id", "left_semi")


def approx_cost_quantiles_by_diagnosis(
    fact_bills: DataFrame, clean_visits: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Exact bill counts and approximate median and 90th percentile of cost.

    The inner join alone keeps the bills of known patients, so Spark can split
    the partition of a patient with very many bills.

    ``percentile_approx`` keeps a bounded summary per group; its rank error
    is at most 1/accuracy of the group size.
    """
    diag = clean_visits.filter(F.col("patient_id").isNotNull() & F.col("diagnosis").isNotNull()).select(
        "patient_id", F.col("diagnosis").alias("diagnosis_code")
    )
    costs = fact_bills.filter(F.col("procedure_cost").isNotNull() & F.col("medication_cost").isNotNull()).select(
        "patient_id", (F.col("procedure_cost") + F.col("medication_cost")).cast("double").alias("cost")
    )
    q = F.percentile_approx("cost", [0.5, 0.9], accuracy)
    return (
        costs.join(diag, "patient_id")
        .groupBy("diagnosis_code")
        .agg(F.count(F.lit(1)).alias("bills"), q.alias("_q"))
        .select("diagnosis_code", "bills", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def visit_billing_reconciliation(clean_visits: DataFrame, clean_bills: DataFrame) -> DataFrame:
    """Cleaned patients per diagnosis, split by whether a bill survived.

    Both sides hold one row per patient id, so the join is skew free.
    """
    billed_ids = clean_bills.filter(F.col("patient_id").isNotNull()).select("patient_id", F.lit(True).alias("_billed"))
    patients = clean_visits.filter(F.col("patient_id").isNotNull()).select(
        "patient_id", F.col("diagnosis").alias("diagnosis_code")
    )
    return (
        patients.join(billed_ids, "patient_id", "left")
        .groupBy("diagnosis_code")
        .agg(F.count(F.lit(1)).alias("patients"), F.count("_billed").alias("billed"))
        .withColumn("unbilled", F.col("patients") - F.col("billed"))
    )


# --- public health ----------------------------------------------------------

def region_daily_cases(clean_health: DataFrame) -> DataFrame:
    """Cases per region and day, a zip's repeated report counted once (the last)."""
    latest = last_per_key(
        clean_health.filter(F.col("zip_code").isNotNull()).select(
            "_seq", "zip_code", "report_date", "region", "flu_cases", "covid_cases"
        ),
        ["zip_code", "report_date"],
    )
    return latest.groupBy("region", "report_date").agg(
        F.count(F.lit(1)).alias("zips"),
        F.sum("flu_cases").cast("bigint").alias("flu_cases"),
        F.sum("covid_cases").cast("bigint").alias("covid_cases"),
    )


def daily_cases(clean_health: DataFrame) -> DataFrame:
    """Flu and COVID sums per report day (nulls skipped, null if all null)."""
    return clean_health.groupBy(F.col("report_date").alias("day")).agg(
        F.sum("flu_cases").cast("bigint").alias("flu_cases"),
        F.sum("covid_cases").cast("bigint").alias("covid_cases"),
    )


def report_visit_spikes(fact_visits: DataFrame, clean_health: DataFrame, factor: float = 2.0) -> DataFrame:
    """Daily visits beside daily cases, with a spike flag over time.

    The calendar runs from the first to the last day with visits or reports.
    The trailing window runs over that daily series: one row per calendar
    day, so its single partition is bounded by the date range.
    """
    visits = fact_visits.groupBy(date_from_id("date_id").alias("day")).agg(F.count(F.lit(1)).alias("visits"))
    cases = daily_cases(clean_health)
    days = visits.select("day").unionByName(cases.select("day"))
    calendar = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    series = (
        calendar.join(visits, "day", "left")
        .join(cases, "day", "left")
        .select("day", F.coalesce("visits", F.lit(0)).alias("visits"), "flu_cases", "covid_cases")
    )
    n = F.datediff("day", F.lit("1970-01-01").cast("date"))
    prev7 = Window.orderBy(n).rangeBetween(-7, -1)
    out = series.withColumn("_n", F.count(F.lit(1)).over(prev7)).withColumn(
        "prev7_avg", F.when(F.col("_n") == 7, F.sum("visits").over(prev7) / 7.0)
    )
    return out.select(
        "day",
        "visits",
        "flu_cases",
        "covid_cases",
        "prev7_avg",
        F.coalesce(F.col("visits") > F.lit(factor) * F.col("prev7_avg"), F.lit(False)).alias("is_spike"),
    )


def pearson(n, sx, sy, sxx, syy, sxy) -> F.Column:
    """Pearson r from exact sums; null for a constant series or fewer than two points."""
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    ok = (n >= 2) & (vx > 0) & (vy > 0)
    return F.when(ok, cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double")))


def report_outbreak_correlation(fact_visits: DataFrame, clean_health: DataFrame) -> DataFrame:
    """Pearson r per diagnosis between daily visits and daily flu and COVID cases.

    Over the reported days, with visits 0 on days a diagnosis had none. The
    coefficient needs only sums, and a zero visit day adds nothing to the
    sums involving visits, so only days with visits are joined to the case
    series: no diagnosis-by-day grid is built.
    """
    dec = "decimal(38,0)"
    cases = daily_cases(clean_health)
    totals = cases.agg(
        F.count(F.lit(1)).alias("days"),
        F.count("flu_cases").alias("n_f"),
        F.sum(F.col("flu_cases").cast(dec)).alias("sy_f"),
        F.sum(F.col("flu_cases").cast(dec) * F.col("flu_cases")).alias("syy_f"),
        F.count("covid_cases").alias("n_c"),
        F.sum(F.col("covid_cases").cast(dec)).alias("sy_c"),
        F.sum(F.col("covid_cases").cast(dec) * F.col("covid_cases")).alias("syy_c"),
    )
    daily = (
        fact_visits.filter(F.col("diagnosis_code").isNotNull())
        .groupBy("diagnosis_code", date_from_id("date_id").alias("day"))
        .agg(F.count(F.lit(1)).cast(dec).alias("x"))
    )
    on_reported = daily.join(cases, "day", "left")  # keeps diagnoses never seen on a reported day
    f_ok, c_ok = F.col("flu_cases").isNotNull(), F.col("covid_cases").isNotNull()
    sums = on_reported.groupBy("diagnosis_code").agg(
        F.sum(F.when(f_ok, F.col("x"))).alias("sx_f"),
        F.sum(F.when(f_ok, F.col("x") * F.col("x"))).alias("sxx_f"),
        F.sum(F.when(f_ok, F.col("x") * F.col("flu_cases"))).alias("sxy_f"),
        F.sum(F.when(c_ok, F.col("x"))).alias("sx_c"),
        F.sum(F.when(c_ok, F.col("x") * F.col("x"))).alias("sxx_c"),
        F.sum(F.when(c_ok, F.col("x") * F.col("covid_cases"))).alias("sxy_c"),
    )
    # totals is a single aggregate row, bound once as one struct-valued scalar
    # subquery so it is computed once.
    packed = totals.select(F.struct(*totals.columns).alias("t")).scalar()
    t = {c: F.col("_t").getField(c) for c in totals.columns}
    z = F.lit(0).cast(dec)

    def g(c: str) -> F.Column:
        return F.coalesce(F.col(c), z)

    return sums.withColumn("_t", packed).select(
        "diagnosis_code",
        t["days"].alias("days"),
        pearson(t["n_f"].cast(dec), g("sx_f"), F.coalesce(t["sy_f"], z), g("sxx_f"), F.coalesce(t["syy_f"], z), g("sxy_f")).alias("r_flu"),
        pearson(t["n_c"].cast(dec), g("sx_c"), F.coalesce(t["sy_c"], z), g("sxx_c"), F.coalesce(t["syy_c"], z), g("sxy_c")).alias("r_covid"),
    )


# --- data quality -----------------------------------------------------------

def diagnosis_description_conflicts(visits: DataFrame) -> DataFrame:
    """Codes sent with two or more descriptions, and the most frequent one."""
    pairs = (
        visits.filter(F.col("diagnosis").isNotNull() & F.col("diagnosis_description").isNotNull())
        .groupBy(F.col("diagnosis").alias("diagnosis_code"), "diagnosis_description")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Smallest (-count, text) is the most frequent text, ties to the smallest.
    return (
        pairs.groupBy("diagnosis_code")
        .agg(
            F.count(F.lit(1)).alias("descriptions"),
            F.sum("n").alias("rows"),
            F.min(F.struct((-F.col("n")).alias("k"), F.col("diagnosis_description").alias("d"))).alias("_top"),
        )
        .filter(F.col("descriptions") >= 2)
        .select("diagnosis_code", "descriptions", "rows", F.col("_top.d").alias("top_description"))
    )


def supplier_name_conflicts(pharmacy: DataFrame) -> DataFrame:
    """Supplier ids sent with two or more names; first and last name by ``_seq``."""
    rows = pharmacy.filter(F.col("supplier_id").isNotNull() & F.col("supplier_name").isNotNull())
    per_name = rows.groupBy("supplier_id", "supplier_name").agg(F.min("_seq").alias("lo"), F.max("_seq").alias("hi"))
    return (
        per_name.groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.min(F.struct("lo", "supplier_name")).alias("_first"),
            F.max(F.struct("hi", "supplier_name")).alias("_last"),
        )
        .filter(F.col("names") >= 2)
        .select("supplier_id", "names", F.col("_first.supplier_name").alias("first_name"), F.col("_last.supplier_name").alias("last_name"))
    )


def zip_city_changes(clean_health: DataFrame) -> DataFrame:
    """Zips reported with two or more (city, region) pairs, first and latest."""
    rows = clean_health.filter(F.col("zip_code").isNotNull())
    pair_ok = F.col("city").isNotNull() & F.col("region").isNotNull()
    return (
        rows.groupBy("zip_code")
        .agg(
            F.count_distinct(F.when(pair_ok, F.struct("city", "region"))).alias("pairs"),
            F.min(F.struct("report_date", "_seq", "city", "region")).alias("_first"),
            F.max(F.struct("report_date", "_seq", "city", "region")).alias("_latest"),
        )
        .filter(F.col("pairs") >= 2)
        .select(
            "zip_code",
            "pairs",
            F.col("_first.city").alias("first_city"),
            F.col("_first.region").alias("first_region"),
            F.col("_latest.city").alias("latest_city"),
            F.col("_latest.region").alias("latest_region"),
        )
    )


def repeated_visit_records(visits: DataFrame) -> DataFrame:
    """Visit contents received on two or more rows (null equals null)."""
    content = [c for c in visits.columns if c not in ("_seq", "batch_id")]
    return (
        visits.groupBy(*content)
        .agg(
            F.min("_seq").alias("first_seq"),
            F.count(F.lit(1)).alias("copies"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .filter(F.col("copies") >= 2)
        .select("first_seq", "patient_id", F.col("visit_date").alias("visit_date_raw"), "copies", "first_batch", "last_batch")
    )


def late_arrival_profile(visits: DataFrame, bills: DataFrame, addresses: DataFrame) -> DataFrame:
    """Rows, late rows (over seven days) and the largest lag per feed and batch."""
    def events(df: DataFrame, feed: str, day: F.Column) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), "batch_id", day.alias("_event")).filter(F.col("_event").isNotNull())

    arrived = F.to_date(F.col("batch_id").cast("string"), "yyyyMMdd")
    all_events = (
        events(visits, "visit_records", parse_valid_date("visit_date"))
        .unionByName(events(bills.dropDuplicates(["_seq"]), "billing_records", parse_valid_date("billing_date")))
        .unionByName(events(addresses, "address_changes", F.col("effective_date")))
        .withColumn("lag", F.datediff(arrived, F.col("_event")))
    )
    return all_events.groupBy("feed", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > LATE_AFTER_DAYS, 1)).alias("late"),
        F.max("lag").cast("int").alias("max_lag"),
    )


def null_profile(df: DataFrame, feed: str) -> DataFrame:
    """Nulls and blank texts per column of one table, in a single scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        aggs.append(F.count(F.when(F.col(field.name).isNull(), 1)).alias(f"n_{field.name}"))
        if field.dataType.typeName() == "string":
            aggs.append(F.count(F.when(F.trim(F.col(field.name)) == "", 1)).alias(f"b_{field.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b_{field.name}"))
    counted = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `n_{c}`, `b_{c}`" for c in df.columns)
    long = counted.selectExpr("_rows", f"stack({len(df.columns)}, {stack}) AS (column_name, nulls, blanks)")
    return long.select(
        F.lit(feed).alias("feed"),
        "column_name",
        F.col("_rows").alias("rows"),
        "nulls",
        "blanks",
        ((F.col("nulls") + F.col("blanks")) / F.col("_rows")).alias("missing_share"),
    )


def feed_null_profile(feeds: Feeds) -> DataFrame:
    """:func:`null_profile` over all five raw feeds as stored."""
    out = None
    for name in FEED_SCHEMAS:
        one = null_profile(feeds[name], name)
        out = one if out is None else out.unionByName(one)
    return out


# --- pharmacy trend ---------------------------------------------------------

def monthly_counts(pharmacy: DataFrame) -> DataFrame:
    """One stock count per medicine and valid count date (the last received)."""
    rows = pharmacy.select(
        "_seq",
        "medicine_name",
        parse_valid_date("count_date").alias("count_date"),
        "stock_level",
        "dispensed",
    ).filter(
        F.col("count_date").isNotNull()
        & F.col("medicine_name").isNotNull()
        & F.col("stock_level").isNotNull()
        & F.col("dispensed").isNotNull()
    )
    return last_per_key(rows, ["medicine_name", "count_date"])


def report_demand_trend(pharmacy: DataFrame, periods: int = 3, factor: int = 2) -> DataFrame:
    """Replenishment alerts against the mean dispensed over recent counts.

    The window per medicine runs over one row per count date, so a group is
    bounded by the number of months counted.
    """
    counts = monthly_counts(pharmacy)
    recent = Window.partitionBy("medicine_name").orderBy("count_date").rowsBetween(-(periods - 1), 0)
    out = counts.withColumn("avg_dispensed_3", F.avg(F.col("dispensed").cast("double")).over(recent))
    return out.select(
        "medicine_name",
        "count_date",
        "stock_level",
        "dispensed",
        "avg_dispensed_3",
        F.when(F.col("stock_level") < F.lit(float(factor)) * F.col("avg_dispensed_3"), F.lit("REPLENISH"))
        .otherwise(F.lit("OK"))
        .alias("alert_status"),
    )


# --- jobs -------------------------------------------------------------------

def _fact_visits(spark: SparkSession, root: str) -> DataFrame:
    return fact_patient_visits(Feeds(spark, root).visits)


def monthly_visit_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_visit_trend(_fact_visits(spark, root))


def approx_distinct_patients_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_patients_by_month(_fact_visits(spark, root))


def weekday_visit_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_visit_profile(_fact_visits(spark, root))


def monthly_billing_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_billing_totals(Feeds(spark, root).bills)


def patient_cost_totals_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return patient_cost_totals(feeds.bills, cleaning.known_patients(feeds.visits))


def approx_cost_quantiles_by_diagnosis_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    dated = type_bills(feeds.bills).filter(F.col("billing_date").isNotNull())
    return approx_cost_quantiles_by_diagnosis(dated, cleaning.clean_visit_records(feeds.visits, ["diagnosis"]))


def visit_billing_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return visit_billing_reconciliation(cleaning.clean_visit_records(feeds.visits, ["diagnosis"]), cleaning.clean_billing(feeds.bills))


def region_daily_cases_job(spark: SparkSession, root: str) -> DataFrame:
    return region_daily_cases(cleaning.clean_health_reports(Feeds(spark, root).health))


def report_visit_spikes_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return report_visit_spikes(fact_patient_visits(feeds.visits), cleaning.clean_health_reports(feeds.health))


def report_outbreak_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return report_outbreak_correlation(fact_patient_visits(feeds.visits), cleaning.clean_health_reports(feeds.health))


def diagnosis_description_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return diagnosis_description_conflicts(Feeds(spark, root).visits)


def supplier_name_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_name_conflicts(Feeds(spark, root).pharmacy)


def zip_city_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return zip_city_changes(cleaning.clean_health_reports(Feeds(spark, root).health))


def repeated_visit_records_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_visit_records(Feeds(spark, root).visits)


def late_arrival_profile_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return late_arrival_profile(feeds.visits, feeds.bills, feeds.addresses)


def feed_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_null_profile(Feeds(spark, root))


def report_demand_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return report_demand_trend(Feeds(spark, root).pharmacy)


# --- expected-result SQL ----------------------------------------------------------

MONTHLY_VISIT_TREND_SQL = f"""WITH {visits_fact_cte()}
SELECT diagnosis_code, {f(YEAR_MONTH, 'visit_date')} AS year_month, count(*) AS visits,
       count(DISTINCT patient_id) AS patients
FROM visits_fact WHERE diagnosis_code IS NOT NULL GROUP BY ALL"""

WEEKDAY_VISIT_PROFILE_SQL = f"""WITH {visits_fact_cte()}
SELECT dayname(visit_date) AS day_of_week, count(*) AS visits, count(DISTINCT visit_date) AS days,
       count(*) / count(DISTINCT visit_date) AS avg_visits
FROM visits_fact GROUP BY ALL"""

MONTHLY_BILLING_TOTALS_SQL = f"""WITH {typed_bills_cte()}
SELECT {f(YEAR_MONTH, 'billing_date')} AS year_month, count(*) AS bills,
       CAST(sum(procedure_cost) AS DECIMAL(20,2)) AS procedure_total,
       CAST(sum(medication_cost) AS DECIMAL(20,2)) AS medication_total,
       count(*) FILTER (WHERE insurance_claim) AS claimed, count(*) FILTER (WHERE NOT insurance_claim) AS unclaimed,
       count(*) FILTER (WHERE insurance_claim IS NULL) AS claim_unknown
FROM typed_bills WHERE billing_date IS NOT NULL GROUP BY ALL"""

PATIENT_COST_TOTALS_SQL = f"""WITH {clean_visits_cte()}, {typed_bills_cte()}
SELECT patient_id, count(*) AS bills, CAST(sum(procedure_cost) AS DECIMAL(20,2)) AS procedure_total,
       CAST(sum(medication_cost) AS DECIMAL(20,2)) AS medication_total,
       min(billing_date) AS first_billing, max(billing_date) AS last_billing
FROM typed_bills WHERE billing_date IS NOT NULL
  AND patient_id IN (SELECT patient_id FROM clean_visits WHERE patient_id IS NOT NULL)
GROUP BY patient_id"""

VISIT_BILLING_RECONCILIATION_SQL = f"""WITH {clean_visits_cte()}, {typed_bills_cte()}, {clean_bills_cte()}
SELECT v.diagnosis AS diagnosis_code, count(*) AS patients, count(b.patient_id) AS billed,
       count(*) - count(b.patient_id) AS unbilled
FROM clean_visits v LEFT JOIN clean_bills b ON v.patient_id = b.patient_id
WHERE v.patient_id IS NOT NULL GROUP BY ALL"""

REGION_DAILY_CASES_SQL = f"""WITH {clean_health_cte()},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zip_code, report_date ORDER BY _seq DESC) rn
           FROM clean_health WHERE zip_code IS NOT NULL) WHERE rn = 1)
SELECT region, report_date, count(*) AS zips, CAST(sum(flu_cases) AS BIGINT) AS flu_cases,
       CAST(sum(covid_cases) AS BIGINT) AS covid_cases
FROM latest GROUP BY ALL"""

REPORT_VISIT_SPIKES_SQL = f"""WITH {visits_fact_cte()}, {clean_health_cte()},
v AS (SELECT visit_date AS day, count(*) AS visits FROM visits_fact GROUP BY ALL),
c AS (SELECT report_date AS day, CAST(sum(flu_cases) AS BIGINT) AS flu_cases,
             CAST(sum(covid_cases) AS BIGINT) AS covid_cases FROM clean_health GROUP BY ALL),
bounds AS (SELECT min(day) lo, max(day) hi FROM (SELECT day FROM v UNION ALL SELECT day FROM c)),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
s AS (SELECT cal.day, coalesce(v.visits, 0) AS visits, c.flu_cases, c.covid_cases
      FROM cal LEFT JOIN v USING (day) LEFT JOIN c USING (day)),
w AS (SELECT *, count(*) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS n,
             sum(visits) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS s7 FROM s)
SELECT day, visits, flu_cases, covid_cases, CASE WHEN n = 7 THEN s7 / 7.0 END AS prev7_avg,
       coalesce(visits > 2 * CASE WHEN n = 7 THEN s7 / 7.0 END, false) AS is_spike
FROM w"""

REPORT_OUTBREAK_CORRELATION_SQL = f"""WITH {visits_fact_cte()}, {clean_health_cte()},
c AS (SELECT report_date AS day, sum(flu_cases) AS flu, sum(covid_cases) AS covid FROM clean_health GROUP BY ALL),
d AS (SELECT DISTINCT diagnosis_code FROM visits_fact WHERE diagnosis_code IS NOT NULL),
v AS (SELECT diagnosis_code, visit_date AS day, count(*) AS visits FROM visits_fact
      WHERE diagnosis_code IS NOT NULL GROUP BY ALL),
grid AS (SELECT d.diagnosis_code, c.day, coalesce(v.visits, 0) AS x, c.flu, c.covid
         FROM d CROSS JOIN c LEFT JOIN v ON v.diagnosis_code = d.diagnosis_code AND v.day = c.day)
SELECT diagnosis_code, count(*) AS days,
  CASE WHEN count(flu) >= 2 AND var_pop(x) FILTER (WHERE flu IS NOT NULL) > 0 AND var_pop(flu) > 0
       THEN corr(x, flu) END AS r_flu,
  CASE WHEN count(covid) >= 2 AND var_pop(x) FILTER (WHERE covid IS NOT NULL) > 0 AND var_pop(covid) > 0
       THEN corr(x, covid) END AS r_covid
FROM grid GROUP BY diagnosis_code"""

DIAGNOSIS_DESCRIPTION_CONFLICTS_SQL = """
WITH p AS (SELECT diagnosis, diagnosis_description, count(*) AS n FROM visit_records
           WHERE diagnosis IS NOT NULL AND diagnosis_description IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY diagnosis ORDER BY n DESC, diagnosis_description COLLATE "C") AS rn FROM p)
SELECT diagnosis AS diagnosis_code, count(*) AS descriptions, CAST(sum(n) AS BIGINT) AS rows,
       max(diagnosis_description) FILTER (WHERE rn = 1) AS top_description
FROM r GROUP BY diagnosis HAVING count(*) >= 2"""

SUPPLIER_NAME_CONFLICTS_SQL = """
WITH r AS (SELECT * FROM pharmacy_counts WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL)
SELECT supplier_id, count(DISTINCT supplier_name) AS names, arg_min(supplier_name, _seq) AS first_name,
       arg_max(supplier_name, _seq) AS last_name
FROM r GROUP BY supplier_id HAVING count(DISTINCT supplier_name) >= 2"""

ZIP_CITY_CHANGES_SQL = f"""WITH {clean_health_cte()},
r AS (SELECT * FROM clean_health WHERE zip_code IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY zip_code ORDER BY report_date, _seq) AS a,
             row_number() OVER (PARTITION BY zip_code ORDER BY report_date DESC, _seq DESC) AS b FROM r)
SELECT zip_code, count(DISTINCT (city, region)) FILTER (WHERE city IS NOT NULL AND region IS NOT NULL) AS pairs,
       max(city) FILTER (WHERE a = 1) AS first_city, max(region) FILTER (WHERE a = 1) AS first_region,
       max(city) FILTER (WHERE b = 1) AS latest_city, max(region) FILTER (WHERE b = 1) AS latest_region
FROM o GROUP BY zip_code
HAVING count(DISTINCT (city, region)) FILTER (WHERE city IS NOT NULL AND region IS NOT NULL) >= 2"""

REPEATED_VISIT_RECORDS_SQL = """
SELECT min(_seq) AS first_seq, patient_id, visit_date AS visit_date_raw, count(*) AS copies,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM visit_records
GROUP BY patient_id, name, age, gender, diagnosis, diagnosis_description, visit_date HAVING count(*) >= 2"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH e AS (
  SELECT 'visit_records' AS feed, batch_id, {f(VALID_DATE, 'visit_date')} AS d FROM visit_records
  UNION ALL SELECT 'billing_records', batch_id, {f(VALID_DATE, 'billing_date')}
            FROM (SELECT DISTINCT * FROM billing_records)
  UNION ALL SELECT 'address_changes', batch_id, effective_date FROM address_changes),
l AS (SELECT feed, batch_id, strptime(CAST(batch_id AS VARCHAR), '%Y%m%d')::DATE - d AS lag FROM e WHERE d IS NOT NULL)
SELECT feed, batch_id, count(*) AS rows, count(*) FILTER (WHERE lag > 7) AS late, CAST(max(lag) AS INTEGER) AS max_lag
FROM l GROUP BY ALL"""

REPORT_DEMAND_TREND_SQL = f"""
WITH r AS (SELECT _seq, medicine_name, {f(VALID_DATE, 'count_date')} AS count_date, stock_level, dispensed
           FROM pharmacy_counts),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY medicine_name, count_date ORDER BY _seq DESC) rn
      FROM r WHERE count_date IS NOT NULL AND medicine_name IS NOT NULL AND stock_level IS NOT NULL
        AND dispensed IS NOT NULL) WHERE rn = 1),
a AS (SELECT *, avg(CAST(dispensed AS DOUBLE)) OVER (PARTITION BY medicine_name ORDER BY count_date
      ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_dispensed_3 FROM k)
SELECT medicine_name, count_date, stock_level, dispensed, avg_dispensed_3,
       CASE WHEN stock_level < 2 * avg_dispensed_3 THEN 'REPLENISH' ELSE 'OK' END AS alert_status
FROM a"""


def _null_profile_sql() -> str:
    parts = []
    for feed, schema in FEED_SCHEMAS.items():
        for field in schema.fields:
            blank = (
                f"count(*) FILTER (WHERE trim({field.name}) = '')"
                if field.dataType.typeName() == "string"
                else "CAST(0 AS BIGINT)"
            )
            parts.append(
                f"SELECT '{feed}' AS feed, '{field.name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {field.name} IS NULL) AS nulls, {blank} AS blanks, "
                f"(count(*) FILTER (WHERE {field.name} IS NULL) + {blank}) / count(*) AS missing_share FROM {feed}"
            )
    return "\nUNION ALL\n".join(parts)


FEED_NULL_PROFILE_SQL = _null_profile_sql()

DAILY_VISIT_COUNTS_SQL = f"""WITH {visits_fact_cte()}
SELECT diagnosis_code, visit_date, count(*) AS visits FROM visits_fact
WHERE diagnosis_code IS NOT NULL GROUP BY ALL"""
