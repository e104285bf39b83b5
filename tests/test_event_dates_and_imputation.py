"""Dates read by their senders' habit, and costs estimated from similar bills; all rows are made up."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from caredock.plans import event_dates, imputation

BILLS = "_seq long, patient_id long, procedure_cost decimal(10,2), medication_cost decimal(10,2)"
VISITS = "patient_id long, diagnosis string, age int, gender string"


def test_ambiguous_dates_follow_their_batch_then_their_feed(spark):
    rows = [
        (1, 1, "01/02/2025"), (2, 1, "25/02/2025"),  # the batch puts the day first
        (3, 2, "01/02/2025"), (4, 2, "02/25/2025"),  # the month first
        (5, 3, "01/02/2025"), (6, 3, "25/02/2025"), (7, 3, "02/25/2025"),  # both
        (8, 4, "01/02/2025"),  # no habit of its own, and the feed has both
        (9, 1, "01-02-2025"), (10, 5, "13-02-2025"), (11, 6, "01-02-2025"),  # with dashes the feed puts the day first
        (12, 4, "03/03/2025"), (13, 4, " 2025-02-01 10:00:00 "), (14, 4, "31/02/2025"), (15, 4, "01/02-2025"),
        (16, 4, " "), (17, 4, None), (18, 4, "1/2/2025"),
    ]
    feed = spark.createDataFrame([*rows, rows[0]], "_seq long, batch_id int, visit_date string")
    got = {r["_seq"]: r["event_date"] or r["reason"] for r in event_dates.standardize_feed_dates({"visit_records": feed}).collect()}
    feb, jan = dt.date(2025, 2, 1), dt.date(2025, 1, 2)
    assert got == {
        1: feb, 2: dt.date(2025, 2, 25), 3: jan, 4: dt.date(2025, 2, 25), 5: "ambiguous", 6: dt.date(2025, 2, 25), 7: dt.date(2025, 2, 25),
        8: "ambiguous", 9: feb, 10: dt.date(2025, 2, 13), 11: feb, 12: dt.date(2025, 3, 3), 13: feb, 14: "invalid", 15: "invalid",
        16: "missing", 17: "missing", 18: "invalid",
    }


def made_up_bills(spark, patient_spread, group_spread):
    rng = np.random.default_rng(8)
    traits = [(p, f"D{p % 4}", 20 + p % 3 * 20, "FM"[p % 2]) for p in range(400)]
    usual = 1000 + group_spread * rng.normal(size=4)[np.arange(400) % 4] + patient_spread * rng.normal(size=400)
    patients = np.concatenate([np.zeros(2500, int), rng.integers(0, 400, 5000)])  # one patient has a third of all bills
    costs = np.round(usual[patients] + 100 * rng.normal(size=7500), 2)
    costs[::500] = 90_000_000  # mistyped
    rows = [(i, int(p), Decimal(str(c)), None) for i, (p, c) in enumerate(zip(patients, costs))]
    return spark.createDataFrame(rows, BILLS), spark.createDataFrame(traits, VISITS)


@pytest.mark.parametrize("patients, groups", [(200, 0), (0, 200), (0, 0)])
def test_errors_of_hidden_costs_are_near_the_scatter_of_single_bills(spark, patients, groups):
    bills, visits = made_up_bills(spark, patients, groups)
    hidden = F.pmod(F.xxhash64("_seq"), F.lit(5)) == 0
    left = bills.withColumn("procedure_cost", F.when(~hidden, F.col("procedure_cost")))
    got = imputation.impute_similar(left, visits).select("_seq", F.col("procedure_cost").alias("estimate"), "procedure_estimated", "medication_estimated")
    both = bills.join(got, "_seq").select("*", hidden.alias("hidden")).toPandas().astype({"procedure_cost": float, "estimate": float})
    assert len(both) == 7500 and (both.procedure_estimated == both.hidden).all() and not both.medication_estimated.any()
    known = both[~both.hidden]
    assert (known.estimate == known.procedure_cost).all()
    tried = both[both.hidden & (both.procedure_cost < 1e6)]
    error, plain = abs(tried.estimate - tried.procedure_cost).mean(), abs(known.procedure_cost.median() - tried.procedure_cost).mean()
    least = 100 * np.sqrt(2 / np.pi)  # the mean absolute deviation of a bill from its patient's true usual cost
    assert error <= 1.1 * least and error <= 1.01 * plain


def test_few_bills_equal_costs_and_row_order(spark):
    visits = spark.createDataFrame([(1, "A", 30, "F"), (2, None, None, None)], VISITS)
    rows = [(1, 1, Decimal("5.00"), None), (2, 1, None, None), (3, 2, None, Decimal("7.50")), (4, 2, None, Decimal("-9.10"))]
    got = [sorted(map(tuple, imputation.impute_similar(spark.createDataFrame(r, BILLS), visits).collect())) for r in (rows, rows[::-1])]
    assert got[0] == got[1] and [r[2] for r in got[0]] == [Decimal("5.00")] * 4
    assert all(Decimal("-9.10") <= r[3] <= Decimal("7.50") for r in got[0]) and [r[5] for r in got[0]] == [True, True, False, False]
    assert imputation.impute_similar(spark.createDataFrame([], BILLS), visits).count() == 0
