"""Missing costs estimated from similar bills.

A bill is like the other bills of its patient, and like those of patients with
the same diagnosis, age band and gender. Means of few bills say little, so a
patient's mean is drawn towards that of the alike patients, and theirs towards
the whole column's. How far follows from the known costs: the less patients
differ beyond the scatter of single bills, the less their own means count.

Costs are compared by their place in the column's distribution. A mistyped
amount of millions is then just a high one, and the centre is the median.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import add

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from caredock.functions.labels import age_band
from caredock.plans import cleaning
from caredock.plans.facts import fact_billing
from caredock.session import materialize
from caredock.sources.feeds import Feeds

COSTS = {"procedure_cost": "procedure_estimated", "medication_cost": "medication_estimated"}
ALIKE = ["diagnosis", "ages", "gender"]
CELLS = 50
UNIT = 1000  # places are summed as whole thousandths of a cell, so that the order of rows can't change a sum
MOST_PRIOR_BILLS = 100.0  # the wider mean counts for no more bills than this, so similar bills always have a say


def _bounds(bills: DataFrame, cost: str) -> list[float] | None:
    """Exact quantiles that cut the known costs into cells of like size; None without known costs."""
    amounts = bills.filter(F.col(cost).isNotNull()).groupBy(cost).agg(F.count("*").alias("n"))
    return amounts.agg(F.percentile(cost, [i / CELLS for i in range(CELLS + 1)], F.col("n"))).first()[0]


def _within(x: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), x))


def _place(cost: Column, bounds: list[float]) -> Column:
    """How many cells lie below a cost; the middle of the cells that consist of this amount alone."""
    x = cost.cast("double")
    half = lambda b: F.when(x > b, 1.0).when(x == b, 0.5).otherwise(0.0)
    cells = [_within((x - low) / (high - low)) if high > low else half(low) for low, high in pairwise(bounds)]
    return F.when(x.isNotNull(), F.round(reduce(add, cells) * UNIT).cast("long"))


def _amount(place: Column, bounds: list[float]) -> Column:
    """The cost at a place: the inverse of ``_place``."""
    steps = [(high - low) * _within(place / UNIT - i) for i, (low, high) in enumerate(pairwise(bounds)) if high > low]
    return reduce(add, steps, F.lit(bounds[0]))


def _group(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sums over groups of bills, and of ``own = total ** 2 / bills`` and ``bills ** 2`` over the groups within."""
    n, total = F.col("bills").cast("double"), F.col("total").cast("double")
    return rows.groupBy(*keys).agg(
        F.sum("bills").alias("bills"),
        F.sum("total").alias("total"),
        F.sum("squares").alias("squares"),
        F.count(F.when(n > 0, 1)).alias("patients"),
        F.sum(F.when(n > 0, total * total / n)).alias("own"),
        F.sum(n * n).alias("sizes"),
    )


def prior_bills(alike: DataFrame) -> tuple[float, float, float]:
    """The column's mean place, and for how many bills a wider mean counts: the alike patients' and the column's.

    Both are ratios of variances, estimated from sums of squares within patients, between
    patients of a group, and between groups.
    """
    n, total = F.col("bills").cast("double"), F.col("total").cast("double")
    s: Row = alike.filter(n > 0).agg(
        F.sum(n).alias("n"), F.sum(total).alias("total"), F.sum("squares").cast("double").alias("squares"),
        F.sum("patients").alias("patients"), F.count("*").alias("groups"), F.sum("own").alias("own"),
        F.sum(total * total / n).alias("between"), F.sum(F.col("sizes") / n).alias("shares"),
        F.sum("sizes").alias("sizes"), F.sum(n * n).alias("group_sizes"),
    ).first()
    if not s["n"]:
        return 0.0, MOST_PRIOR_BILLS, MOST_PRIOR_BILLS

    def variance(squares: float, weight: float) -> float:
        return max(squares, 0.0) / weight if weight > 1e-9 else 0.0

    scatter = variance(s["squares"] - s["own"], s["n"] - s["patients"])
    of_patients = variance(s["own"] - s["between"] - (s["patients"] - s["groups"]) * scatter, s["n"] - s["shares"])
    beside = (s["groups"] - 1) * scatter + of_patients * (s["shares"] - s["sizes"] / s["n"])
    of_groups = variance(s["between"] - s["total"] ** 2 / s["n"] - beside, s["n"] - s["group_sizes"] / s["n"])
    ratio = lambda noise, signal: min(noise / signal, MOST_PRIOR_BILLS) if signal > 0 else MOST_PRIOR_BILLS
    return s["total"] / s["n"], ratio(scatter, of_patients), ratio(scatter + of_patients, of_groups)


def impute_similar(bills: DataFrame, clean_visits: DataFrame) -> DataFrame:
    """Every bill with its missing costs estimated, and whether they were.

    ``bills`` are rows of the billing fact, ``clean_visits`` one visit per patient. The bills of a patient are summed
    up before anything is joined, so a patient with very many of them is one row like any other.
    """
    traits = clean_visits.select(
        "patient_id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("diagnosis", "gender")], age_band("age").alias("ages")
    )
    out = bills
    for cost, flag in COSTS.items():
        bounds = _bounds(bills, cost)
        if bounds is None:
            out = out.withColumn(flag, F.lit(False))
            continue
        place = F.col("place").cast("decimal(20,0)")
        per_patient = (
            bills.select("patient_id", _place(F.col(cost), bounds).alias("place"))
            .groupBy("patient_id")
            .agg(F.count("place").alias("bills"), F.coalesce(F.sum("place"), F.lit(0)).alias("total"), F.sum(place * place).alias("squares"))
        )
        patients = materialize(per_patient.join(traits, "patient_id"))
        alike = materialize(_group(patients, ALIKE))
        centre, patient_prior, group_prior = prior_bills(alike)
        of_group = (F.col("all_total") + group_prior * centre) / (F.col("all_bills") + group_prior)
        of_patient = (F.col("total") + patient_prior * of_group) / (F.col("bills") + patient_prior)
        groups = alike.select(*ALIKE, F.col("bills").alias("all_bills"), F.col("total").alias("all_total"))
        estimate = F.round(_amount(of_patient, bounds), 2).cast(bills.schema[cost].dataType)
        estimates = materialize(patients.join(groups, ALIKE).select("patient_id", estimate.alias("_estimate")))
        out = (
            out.join(estimates, "patient_id", "left")
            .withColumn(flag, F.col(cost).isNull() & F.col("_estimate").isNotNull())
            .withColumn(cost, F.coalesce(cost, "_estimate"))
            .drop("_estimate")
        )
    return out.select("_seq", "patient_id", *COSTS, *COSTS.values())


def impute_billing_similar_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    bills = materialize(fact_billing(feeds.bills, cleaning.known_patients(feeds.visits)))
    return impute_similar(bills, cleaning.clean_visit_records(feeds.visits, ["age", "gender", "diagnosis"]))
