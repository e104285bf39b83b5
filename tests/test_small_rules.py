"""Small inputs with results worked out by hand."""

import pytest

from caredock.plans import cleaning, dimensions, forecast
from caredock.schemas import FEED_SCHEMAS
from caredock.session import new_work_dir
from caredock.sources.csv import read_csv


def test_mean_is_rounded_once(spark):
    # made-up costs: their mean is 0.0049995, which is nearer to 0.00 than to 0.01
    rows = [("0.01",)] * 9999 + [("0.00",)] * 10001 + [(None,)]
    df = spark.createDataFrame(rows, "c string").selectExpr("CAST(c AS decimal(10,2)) AS c")
    filled = cleaning.impute_mean(df.withColumn("missing", df.c.isNull()), ["c"]).where("missing").first()["c"]
    assert str(filled) == "0.00"


def test_mean_halves_go_up(spark):
    df = spark.createDataFrame([("0.01",), ("0.02",), (None,)], "c string").selectExpr("CAST(c AS decimal(10,2)) AS c")
    assert sorted(str(r["c"]) for r in cleaning.impute_mean(df, ["c"]).collect()) == ["0.01", "0.02", "0.02"]


def test_forecast_uses_every_month_whatever_its_size(spark):
    # made-up counts: a steady trend at very large numbers, one single month, and one entry error
    rows = [(i, f"2024-{i:02d}-28", "large", 20_000_000 + 1_000 * i) for i in range(1, 6)]
    rows += [(10, "2024-03-31", "single", 7)]
    rows += [(20 + i, f"2024-{i:02d}-28", "error", 2_000_000_000 if i == 4 else 100) for i in range(1, 9)]
    df = spark.createDataFrame(rows, "_seq long, count_date string, medicine_name string, dispensed int")
    got = {r["medicine_name"]: r for r in forecast.forecast_medication_demand(df).collect()}
    assert got["large"]["forecast_dispensed"] == 20_006_000 and got["large"]["months"] == 5
    assert got["single"]["forecast_dispensed"] == 7
    assert got["error"]["forecast_dispensed"] == 100


def test_csv_files_with_differing_headers_are_refused(spark):
    path = new_work_dir(spark, "csv")
    schema = FEED_SCHEMAS["address_changes"]
    names = schema.names
    row = {n: "1" for n in names} | {"address": "x", "effective_date": "2024-01-01"}
    for order in (names, names[::-1]):
        spark.createDataFrame([tuple(row[n] for n in order)], order).write.mode("append").option("header", True).csv(path)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, path, schema).collect()


def test_dimensions_read_only_the_columns_they_need(spark, root_small):
    plan = dimensions.dim_date_job(spark, root_small)._jdf.queryExecution().executedPlan().toString()
    visits = next(line for line in plan.splitlines() if "FileScan" in line and "visit_date" in line)
    assert "diagnosis" not in visits and "name:" not in visits
