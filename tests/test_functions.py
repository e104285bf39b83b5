"""Column functions on small made-up values, odd ones included."""

import datetime as dt
from decimal import Decimal

from caredock.functions import (
    age_band,
    alert_status,
    fold_case_accents,
    normalize_zip,
    parse_any_date,
    parse_claim,
    parse_money,
    parse_patient_id,
    parse_valid_date,
    weekday_name,
    zip_as_number,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_valid_date(spark):
    values = ["2024-02-29", " 2024-03-01 ", "2024-04-31", "2023-02-29", "2024-01-05 10:11:12", "2024-01-05 10:11:12.5",
              "2024-01-05\n", "2024-01-05 junk", "01/05/2024", "", None, "2024", "2024-1-05", "0000-00-00"]
    assert one_col(spark, values, parse_valid_date) == [
        dt.date(2024, 2, 29), dt.date(2024, 3, 1), None, None, dt.date(2024, 1, 5), dt.date(2024, 1, 5),
        None, None, None, None, None, None, None, None,
    ]


def test_any_date(spark):
    values = ["2024-03-01", "03/04/2024", "04-03-2024", "02/30/2024", "3/4/2024", "2024/03/01", None]
    assert one_col(spark, values, parse_any_date) == [
        dt.date(2024, 3, 1), dt.date(2024, 3, 4), dt.date(2024, 3, 4), None, None, None, None
    ]


def test_patient_id(spark):
    values = ["123", " 123.0 ", "123.00", "12.5", "N/A", "", None, "-5", "99999999999999999999999"]
    assert one_col(spark, values, parse_patient_id) == [123, 123, 123, None, None, None, None, None, None]


def test_money(spark):
    values = ["1.005", "-1.005", "12", " 3.4 ", "1,250.00", "n/a", "TBD", "-", "", None, "99999999.99",
              "100000000", "99999999.995", "2.12345", ".5", "5."]
    assert one_col(spark, values, parse_money) == [
        Decimal("1.01"), Decimal("-1.01"), Decimal("12.00"), Decimal("3.40"), None, None, None, None, None, None,
        Decimal("99999999.99"), None, None, Decimal("2.12"), None, None,
    ]


def test_money_is_cast_once(spark):
    plan = spark.createDataFrame([], "v string").select(parse_money("v"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("cast(") == 1


def test_claim(spark):
    values = ["True", "true", "FALSE", "1", "0", " yes ", "", None, " True "]
    assert one_col(spark, values, parse_claim) == [True, True, False, True, False, None, None, None, True]


def test_zip(spark):
    values = ["01200", "1200", "01200.0", " 01200", "01200.00", None, "AB12"]
    assert one_col(spark, values, normalize_zip) == ["01200", "1200", "01200", "01200", "01200.00", None, "AB12"]
    assert one_col(spark, ["01200", "1200", "AB12", None], zip_as_number) == ["1200", "1200", None, None]


def test_age_band(spark):
    values = [0, 17, 18, 34, 35, 49, 50, 64, 65, 129, 130, -1, None]
    assert one_col(spark, values, age_band, "int") == [
        "0-17", "0-17", "18-34", "18-34", "35-49", "35-49", "50-64", "50-64", "65+", "65+", "unknown", "unknown", "unknown"
    ]


def test_alert_status_without_overflow(spark):
    df = spark.createDataFrame([(10, 6), (10, 5), (5, None), (None, 1), (1, 2_000_000_000)], "s int, d int")
    assert [r[0] for r in df.select(alert_status("s", "d")).collect()] == ["REPLENISH", "OK", "OK", "OK", "REPLENISH"]


def test_fold_and_weekday(spark):
    assert one_col(spark, [" flü ", "Ñ", None], fold_case_accents) == [" FLU ", "N", None]
    assert one_col(spark, [dt.date(2025, 1, 1), dt.date(2025, 1, 5)], weekday_name, "date") == ["Wednesday", "Sunday"]


def test_folding_covers_rare_letters_and_separate_marks(spark):
    assert one_col(spark, ["ā", "ő", "é", "ṩ"], fold_case_accents) == ["A", "O", "E", "S"]


def test_dates_before_the_year_1000(spark):
    from caredock.functions.dates import date_from_id

    day = spark.createDataFrame([(2030105,)], "d int").select(date_from_id("d").cast("string")).first()[0]
    assert day == "0203-01-05"
