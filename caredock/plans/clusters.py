"""Where and when an outbreak was strongest: a scan over zip codes and days.

Every set of one region's zip codes and every window of up to four weeks is a
candidate. Its score is the log likelihood ratio of a Poisson count that runs
above its expectation. For a given window the best set always consists of the
zips with the highest ratios of cases to expected cases, so ordering the zips
finds it without trying all sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.operators import last_per_key
from caredock.plans import cleaning
from caredock.session import materialize
from caredock.sources.feeds import Feeds

LONGEST = 28
LEAST_SCORE = 1e-6
SAME = 1e-9  # scores closer than this, relative to the larger, are equal
BEST = "region string, disease string, score double, days int, first_day date, zips int, members array<struct<zip_code:string,cases:bigint,expected_cases:double>>"


def scores(cases: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """``c ln(c / e) - c + e`` where cases run above expectation, else 0."""
    above = cases > expected
    c, e = np.where(above, cases, 1.0), np.where(above, expected, 1.0)
    return np.where(above, c * np.log(c / e) - c + e, 0.0)


def best_cluster(cases: np.ndarray, expected: np.ndarray, starts: int, longest: int = LONGEST) -> tuple[float, int, int, np.ndarray]:
    """``score, days, first, zips`` of the best cluster that begins on one of the first ``starts`` days.

    Both inputs hold a row per zip and a column per day. Of equal scores the shorter window
    wins, then the earlier, then the smaller set.
    """
    def summed(x: np.ndarray) -> np.ndarray:
        return np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0)))

    c_until, e_until = summed(cases), summed(expected)
    found = (0.0, 0, 0, np.zeros(0, int))
    for days in range(1, longest + 1):
        firsts = np.arange(min(starts, cases.shape[1] - days + 1))
        if not len(firsts):
            break
        c, e = c_until[:, firsts + days] - c_until[:, firsts], e_until[:, firsts + days] - e_until[:, firsts]
        order = np.argsort(-np.where(c > 0, c / np.maximum(e, 1e-300), 0.0), axis=0, kind="stable")
        reached = scores(np.cumsum(np.take_along_axis(c, order, 0), axis=0), np.cumsum(np.take_along_axis(e, order, 0), axis=0))
        top = reached.max()
        if top > found[0] * (1 + SAME):
            same = reached >= top * (1 - SAME)
            first = int(np.argmax(same.any(axis=0)))
            size = int(np.argmax(same[:, first])) + 1
            found = (float(top), days, first, np.sort(order[:size, first]))
    return found


def _scan(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    region, disease, month = key
    zips, z = np.unique(rows["zip_code"].to_numpy(str), return_inverse=True)
    day = (pd.to_datetime(rows["report_date"]) - pd.Timestamp(month)).dt.days.to_numpy()
    in_month = pd.Timestamp(month).days_in_month
    cases, expected = np.zeros((2, len(zips), in_month + LONGEST - 1))
    cases[z, day], expected[z, day] = rows["cases"], rows["expected"]
    score, days, first, chosen = best_cluster(cases, expected, in_month)
    window = slice(first, first + days)
    members = [
        {"zip_code": str(zips[i]), "cases": int(cases[i, window].sum()), "expected_cases": float(expected[i, window].sum())} for i in chosen
    ]
    first_day = (pd.Timestamp(month) + pd.Timedelta(days=first)).date()
    row = (region, disease, score, days, first_day, len(members), members)
    return pd.DataFrame([row], columns=["region", "disease", "score", "days", "first_day", "zips", "members"])


def find_outbreak_clusters(clean_health: DataFrame) -> DataFrame:
    """One row per zip code of each region's strongest flu and COVID cluster.

    Expected cases are the disease's mean report of the calendar month. A task scans the windows that begin in
    one month for one region and disease, and so holds at most two months of a region's zips.
    """
    latest = last_per_key(
        clean_health.filter(F.col("zip_code").isNotNull()).select("_seq", "zip_code", "report_date", "region", "flu_cases", "covid_cases"),
        ["zip_code", "report_date"],
    )
    by_disease = F.explode(F.create_map(F.lit("flu"), F.col("flu_cases"), F.lit("covid"), F.col("covid_cases"))).alias("disease", "cases")
    reports = materialize(latest.filter(F.col("region").isNotNull()).select("region", "zip_code", "report_date", by_disease).filter(F.col("cases") >= 0))
    month = F.trunc("report_date", "month").alias("month")
    usual = reports.groupBy("disease", month).agg(F.avg("cases").alias("expected"))
    # A report counts in windows that begin up to 27 days before it, so perhaps in the month before.
    begins = F.array_distinct(F.array(F.trunc(F.date_sub("report_date", LONGEST - 1), "month"), F.col("month")))
    expected = reports.select("*", month).join(F.broadcast(usual), ["disease", "month"])  # two rows per calendar month
    best = (
        expected.withColumn("month", F.explode(begins))
        .groupBy("region", "disease", "month")
        .applyInPandas(_scan, BEST)
        .filter(F.col("score") > LEAST_SCORE)
    )
    best = materialize(best)
    top = best.groupBy("region", "disease").agg(F.max("score").alias("top"))
    strongest = (
        best.join(top, ["region", "disease"])
        .filter(F.col("score") >= F.col("top") * (1 - SAME))
        .groupBy("region", "disease")
        .agg(F.min(F.struct("days", "first_day", "zips", "score", "members")).alias("c"))
    )
    return strongest.select("region", "disease", "c.*").select(
        "region", "disease", F.explode("members").alias("m"), "first_day", "days", "score"
    ).select(
        "region", "disease", "m.zip_code", "first_day", F.date_add("first_day", F.col("days") - 1).alias("last_day"),
        "m.cases", "m.expected_cases", "score",
    )


def find_outbreak_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return find_outbreak_clusters(cleaning.clean_health_reports(Feeds(spark, root).health))
