"""Small made-up feeds for the tests, built with the declared feed schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from caredock.schemas import FEED_SCHEMAS

# Golden fixture: made-up rows; _seq is line order.
GOLDEN_VISITS = [
    (1, 20250401, 1, "Pat_1", 30, "F", "FLU", "Flu", "2025-04-01"),
    (2, 20250402, 1, "Pat_1 again", 31, "F", "COV", "Covid", "2025-04-02"),
    (3, 20250401, 2, "Pat_2", 30, "F", "COV", "Covid", "2025-04-31"),
    (4, 20250401, 2, "Pat_2", 30, "F", "FLU", "Influenza", "2025-04-01"),
    (5, 20250401, 3, "Pat_3", 67, "M", "COV", "Covid-19", "2025-04-01"),
    (6, 20250402, 4, "Pat_4", 34, "F", "FLU", "Flu", "2025-04-02"),
    (7, 20250403, 5, "Pat_5", 8, "M", "FLU", "Seasonal flu", "2025-04-03"),
]
GOLDEN_BILLS = [
    (1, 20250405, "1", "100.00", "10.00", "True", "2025-04-05 10:46:15.158281"),
    (2, 20250406, "1", "900.00", "90.00", "True", "2025-04-06 10:46:15.158281"),
    (3, 20250405, "2", "200.00", "20.01", "False", "2025-04-05 10:46:15.158281"),
    (4, 20250405, "3", "300.00", "30.00", "True", None),
    (5, 20250405, "3", "400.00", "40.00", "True", "2025-04-05 10:46:15.158281"),
    (6, 20250405, "4", "500.00", "50.00", "True", "2025-04-05 10:46:15.158281"),
    (7, 20250101, "9", "600.00", "60.00", "True", "2025-01-01 10:46:15.158281"),
]
GOLDEN_PHARMACY = [
    (1, "2025-03-31", "Med_A", 19, 1, 10, "Sup_1"),
    (2, "2025-03-31", "Med_A", 500, 3, 10, "Sup_3"),
    (3, "2025-03-31", "Med_B", None, 2, 5, "Sup_2"),
    (4, "2025-03-31", "Med_B", 20, 1, 10, "Sup_1 renamed"),
    (5, "2025-03-31", "Med_C", 0, 2, 0, "Sup_2"),
]
GOLDEN_HEALTH = [
    (1, 20250501, "10001", 10, 100, "2025-04-01", "Old", "Reg_1"),
    (2, 20250501, "10001", 20, 200, "2025-04-01", "Mid", "Reg_1"),
    (3, 20250501, "10001", 5, 50, "2025-04-02", "New", "Reg_2"),
    (4, 20250501, "10002", 7, 70, "2025-04-01", "B", "Reg_1"),
    (5, 20250501, "10003", 9, 90, "2025-04-31", "C", "Reg_3"),
    (6, 20250501, "10004", 1, 2, "2025-04-09", "D", "Reg_3"),
]
GOLDEN_ADDRESSES = [
    (1, 20250101, 1, "1 Elm St", dt.date(2025, 1, 1)),
    (2, 20250301, 1, "2 Oak St", dt.date(2025, 3, 1)),
]


def frame(spark: SparkSession, feed: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FEED_SCHEMAS[feed])


def golden(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "visit_records": frame(spark, "visit_records", GOLDEN_VISITS),
        "billing_records": frame(spark, "billing_records", GOLDEN_BILLS),
        "pharmacy_counts": frame(spark, "pharmacy_counts", GOLDEN_PHARMACY),
        "health_reports": frame(spark, "health_reports", GOLDEN_HEALTH),
        "address_changes": frame(spark, "address_changes", GOLDEN_ADDRESSES),
    }
