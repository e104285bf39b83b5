"""Declared schemas of the five raw feeds and the nine warehouse tables.

The feeds are read by column name and cast to these types, so a feed that
arrives with columns in another order, or with extra columns, reads the same.
Warehouse tables carry their natural key, used by the integrity checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


FEED_SCHEMAS: dict[str, StructType] = {
    "visit_records": _schema(
        ("_seq", LongType()),
        ("batch_id", IntegerType()),
        ("patient_id", LongType()),
        ("name", StringType()),
        ("age", IntegerType()),
        ("gender", StringType()),
        ("diagnosis", StringType()),
        ("diagnosis_description", StringType()),
        ("visit_date", StringType()),
    ),
    "billing_records": _schema(
        ("_seq", LongType()),
        ("batch_id", IntegerType()),
        ("patient_id", StringType()),
        ("procedure_cost", StringType()),
        ("medication_cost", StringType()),
        ("insurance_claim", StringType()),
        ("billing_date", StringType()),
    ),
    "pharmacy_counts": _schema(
        ("_seq", LongType()),
        ("count_date", StringType()),
        ("medicine_name", StringType()),
        ("stock_level", IntegerType()),
        ("supplier_id", LongType()),
        ("dispensed", IntegerType()),
        ("supplier_name", StringType()),
    ),
    "health_reports": _schema(
        ("_seq", LongType()),
        ("batch_id", IntegerType()),
        ("zip_code", StringType()),
        ("flu_cases", IntegerType()),
        ("covid_cases", IntegerType()),
        ("report_date", StringType()),
        ("city", StringType()),
        ("region", StringType()),
    ),
    "address_changes": _schema(
        ("_seq", LongType()),
        ("batch_id", IntegerType()),
        ("patient_id", LongType()),
        ("address", StringType()),
        ("effective_date", DateType()),
    ),
}

MONEY = DecimalType(10, 2)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its columns, natural key and foreign keys."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    foreign_keys: dict[str, str] = field(default_factory=dict)  # column -> dimension
    max_lengths: dict[str, int] = field(default_factory=dict)


WAREHOUSE: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "dim_patient",
            _schema(("patient_id", LongType()), ("name", StringType()), ("age", IntegerType()), ("gender", StringType())),
            ("patient_id",),
            max_lengths={"name": 100, "gender": 10},
        ),
        TableSpec(
            "dim_diagnosis",
            _schema(("diagnosis_code", StringType()), ("diagnosis_description", StringType())),
            ("diagnosis_code",),
            max_lengths={"diagnosis_code": 10, "diagnosis_description": 255},
        ),
        TableSpec(
            "dim_date",
            _schema(
                ("date_id", IntegerType()),
                ("full_date", DateType()),
                ("day", IntegerType()),
                ("month", IntegerType()),
                ("year", IntegerType()),
                ("day_of_week", StringType()),
                ("year_month", IntegerType()),
            ),
            ("date_id",),
        ),
        TableSpec(
            "dim_supplier",
            _schema(("supplier_id", LongType()), ("supplier_name", StringType())),
            ("supplier_id",),
            max_lengths={"supplier_name": 100},
        ),
        TableSpec(
            "dim_medication",
            _schema(("medication_id", LongType()), ("medication_name", StringType())),
            ("medication_name",),
            max_lengths={"medication_name": 100},
        ),
        TableSpec(
            "dim_zip_code",
            _schema(("zip_code", StringType()), ("city", StringType()), ("region", StringType())),
            ("zip_code",),
            max_lengths={"zip_code": 10, "city": 100, "region": 100},
        ),
        TableSpec(
            "fact_treatment_costs",
            _schema(
                ("patient_id", LongType()),
                ("diagnosis_code", StringType()),
                ("date_id", IntegerType()),
                ("procedure_cost", MONEY),
                ("medication_cost", MONEY),
                ("insurance_claim", BooleanType()),
            ),
            ("patient_id",),
            {"patient_id": "dim_patient", "diagnosis_code": "dim_diagnosis", "date_id": "dim_date"},
        ),
        TableSpec(
            "fact_medication_demand",
            _schema(
                ("medication_name", StringType()),
                ("supplier_id", LongType()),
                ("date_id", IntegerType()),
                ("dispensed", IntegerType()),
                ("stock_level", IntegerType()),
            ),
            ("medication_name",),
            {"medication_name": "dim_medication", "supplier_id": "dim_supplier", "date_id": "dim_date"},
        ),
        TableSpec(
            "fact_outbreak",
            _schema(
                ("report_seq", LongType()),
                ("zip_code", StringType()),
                ("diagnosis_code", StringType()),
                ("date_id", IntegerType()),
                ("visit_count", LongType()),
                ("flu_cases", IntegerType()),
                ("covid_cases", IntegerType()),
            ),
            ("report_seq", "diagnosis_code"),
            {"zip_code": "dim_zip_code", "diagnosis_code": "dim_diagnosis", "date_id": "dim_date"},
        ),
    ]
}

DIMENSIONS = [n for n in WAREHOUSE if n.startswith("dim_")]
FACTS = [n for n in WAREHOUSE if n.startswith("fact_")]

# The natural key column of each dimension, as facts refer to it.
DIMENSION_KEYS = {
    "dim_patient": "patient_id",
    "dim_diagnosis": "diagnosis_code",
    "dim_date": "date_id",
    "dim_supplier": "supplier_id",
    "dim_medication": "medication_name",
    "dim_zip_code": "zip_code",
}
