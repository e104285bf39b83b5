"""The constellation's tables, loads that repeat, and the checks before a publish."""

import pytest
from pyspark.sql import functions as F

from caredock.plans import constellation
from caredock.session import new_work_dir
from caredock.sources.tables import TableStore
from tests.feeds import golden


class MadeUpFeeds:
    """The made-up feeds under the names that a folder of feeds has."""

    def __init__(self, tables):
        self.visits, self.bills, self.pharmacy = tables["visit_records"], tables["billing_records"], tables["pharmacy_counts"]
        self.addresses = tables["address_changes"]


def test_facts_refer_to_address_versions_and_loads_repeat(spark):
    store = TableStore(spark, new_work_dir(spark, "constellation-test"))
    feeds = MadeUpFeeds(golden(spark))
    states = []
    for _ in range(2):
        constellation.load_constellation(store, feeds)
        states.append({name: sorted(map(str, store.read(name).collect())) for name in (*constellation.KEYS, *constellation.REFERENCES)})
    assert states[0] == states[1]
    versions = {(r["patient_id"], str(r["address_from"]), r["address"]) for r in store.read("dim_patient").collect()}
    assert versions == {(1, "2025-01-01", "1 Elm St"), (1, "2025-03-01", "2 Oak St"), *[(p, "None", None) for p in (2, 3, 4, 5)]}
    bills = {r["_seq"]: str(r["address_from"]) for r in store.read("fact_billing").collect()}
    assert bills == {1: "2025-03-01", 2: "2025-03-01", 3: "None", 5: "None", 6: "None"}
    total = constellation.monthly_overview(store).agg(F.sum("visits"), F.sum("visits_with_address"), F.sum("bills_with_address")).first()
    assert tuple(total) == (6, 2, 2)


def test_unresolved_references_and_repeated_keys_are_refused(spark):
    store = TableStore(spark, new_work_dir(spark, "constellation-test"))
    constellation.load_constellation(store, MadeUpFeeds(golden(spark)))
    tables = {name: store.read(name) for name in (*constellation.KEYS, *constellation.REFERENCES)}
    constellation.validate(tables)
    with pytest.raises(ValueError, match="diagnosis_code not in dim_diagnosis"):
        constellation.validate(tables | {"dim_diagnosis": tables["dim_diagnosis"].filter("diagnosis_code <> 'FLU'")})
    with pytest.raises(ValueError, match="dim_date: repeated keys"):
        constellation.validate(tables | {"dim_date": tables["dim_date"].union(tables["dim_date"])})
