"""Event dates of all dated feeds, with the order of day and month read from the senders' habit.

``01/02/2025`` may be 1 February or 2 January. Dates such as ``25/02/2025`` that
can be read in one way only show how the same delivery writes its dates, and
settle the others. Where they don't, the date stays null with a reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.functions import parse_valid_date
from caredock.plans.sql_snippets import VALID_DATE, f
from caredock.sources.feeds import Feeds

DATE_COLUMNS = {"visit_records": "visit_date", "billing_records": "billing_date", "health_reports": "report_date"}
EITHER_ORDER = r"^[0-9]{2}([/-])[0-9]{2}\1[0-9]{4}\z"


def _readings(text: Column) -> list[Column]:
    """The separator of an ``xx/xx/yyyy`` or ``xx-xx-yyyy`` text, and its day read day first and month first."""
    first, second, year = F.substring(text, 1, 2), F.substring(text, 4, 2), F.substring(text, 7, 4)
    shaped = text.rlike(EITHER_ORDER)
    return [
        F.when(shaped, F.substring(text, 3, 1)).alias("separator"),
        F.when(shaped, F.concat_ws("-", year, second, first).try_cast("date")).alias("day_first"),
        F.when(shaped, F.concat_ws("-", year, first, second).try_cast("date")).alias("month_first"),
    ]


def _habit(day_first: str, month_first: str) -> Column:
    """Both flags of a group's unambiguous dates: does any put the day first, does any put the month first."""
    return F.struct(F.bool_or(day_first).alias("day_first"), F.bool_or(month_first).alias("month_first"))


def standardize_feed_dates(feeds: dict[str, DataFrame]) -> DataFrame:
    """``feed, _seq, event_date, reason`` for every distinct row of the given feeds.

    ``feeds`` maps a feed's name to its rows. An ambiguous date takes the order that all unambiguous dates of
    its feed, separator and batch share, or those of all batches where its batch has none.
    """
    def dated(name: str, feed: DataFrame) -> DataFrame:
        return feed.select(F.lit(name).alias("feed"), "_seq", "batch_id", F.trim(DATE_COLUMNS[name]).alias("text"))

    rows = reduce(DataFrame.unionByName, [dated(name, feed) for name, feed in feeds.items()])
    read = rows.select("feed", "_seq", "batch_id", "text", parse_valid_date("text").alias("valid"), *_readings(F.col("text")))
    one_order = F.col("day_first").isNull() != F.col("month_first").isNull()
    by_batch = (
        read.filter(one_order)
        .select("feed", "separator", "batch_id", F.col("day_first").isNotNull().alias("d"), F.col("month_first").isNotNull().alias("m"))
        .groupBy("feed", "separator", "batch_id")
        .agg(_habit("d", "m").alias("of_batch"))
    )
    by_feed = by_batch.groupBy("feed", "separator").agg(_habit("of_batch.day_first", "of_batch.month_first").alias("of_feed"))
    # One row per feed, separator and batch, and a handful per feed: Spark measures them and sends them to the rows.
    known = read.dropDuplicates(["feed", "_seq"]).join(by_batch, ["feed", "separator", "batch_id"], "left").join(
        F.broadcast(by_feed), ["feed", "separator"], "left"
    )
    habit = F.coalesce("of_batch", "of_feed")
    ambiguous = F.col("day_first") != F.col("month_first")
    settled = F.when(habit["day_first"] & ~habit["month_first"], F.col("day_first")).when(
        habit["month_first"] & ~habit["day_first"], F.col("month_first")
    )
    day = F.coalesce("valid", F.when(ambiguous, settled).otherwise(F.coalesce("day_first", "month_first")))
    reason = F.when(F.coalesce("text", F.lit("")) == "", "missing").when(ambiguous, "ambiguous").otherwise("invalid")
    return known.select("feed", "_seq", day.alias("event_date"), F.when(day.isNull(), reason).alias("reason"))


def standardize_feed_dates_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return standardize_feed_dates({name: feeds[name] for name in DATE_COLUMNS})


# --- expected-result SQL ----------------------------------------------------------

STANDARDIZE_FEED_DATES_SQL = f"""
WITH t AS (SELECT 'visit_records' AS feed, _seq, batch_id, trim(visit_date) AS t FROM visit_records
     UNION SELECT 'billing_records', _seq, batch_id, trim(billing_date) FROM billing_records
     UNION SELECT 'health_reports', _seq, batch_id, trim(report_date) FROM health_reports),
p AS (SELECT *, {f(VALID_DATE, 't')} AS v,
             CASE WHEN regexp_full_match(t, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}|[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN t[3] END AS s FROM t),
r AS (SELECT *, CASE WHEN s IS NOT NULL THEN try_cast(t[7:10] || '-' || t[4:5] || '-' || t[1:2] AS DATE) END AS dm,
             CASE WHEN s IS NOT NULL THEN try_cast(t[7:10] || '-' || t[1:2] || '-' || t[4:5] AS DATE) END AS md FROM p),
e AS (SELECT *, count(*) FILTER (dm IS NOT NULL AND md IS NULL) OVER b AS bd, count(*) FILTER (md IS NOT NULL AND dm IS NULL) OVER b AS bm,
             count(*) FILTER (dm IS NOT NULL AND md IS NULL) OVER w AS fd, count(*) FILTER (md IS NOT NULL AND dm IS NULL) OVER w AS fm
      FROM r WINDOW b AS (PARTITION BY feed, s, batch_id), w AS (PARTITION BY feed, s)),
h AS (SELECT *, CASE WHEN bd + bm > 0 THEN bd ELSE fd END AS d, CASE WHEN bd + bm > 0 THEN bm ELSE fm END AS m FROM e),
o AS (SELECT *, CASE WHEN v IS NOT NULL THEN v WHEN dm <> md THEN CASE WHEN d > 0 AND m = 0 THEN dm WHEN m > 0 AND d = 0 THEN md END
                ELSE coalesce(dm, md) END AS event_date FROM h)
SELECT feed, _seq, event_date, CASE WHEN event_date IS NOT NULL THEN NULL WHEN coalesce(t, '') = '' THEN 'missing'
       WHEN dm <> md THEN 'ambiguous' ELSE 'invalid' END AS reason FROM o"""
