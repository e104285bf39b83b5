"""Operators against brute-force versions on small made-up rows."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caredock.operators import (
    check_foreign_key,
    check_unique,
    first_per_key,
    insert_if_absent,
    last_per_key,
    upsert_last_wins,
)
from caredock.operators.history import asof_lookup, scd2_versions


def test_first_and_last_per_key_with_null_key_and_hot_key(spark):
    # A hot key holds most rows; a null key is one group.
    rows = [(i, 7 if i % 3 else (None if i % 5 == 0 else i % 4), f"v{i}") for i in range(1, 200)]
    df = spark.createDataFrame(rows, "_seq long, k long, v string").repartition(7)
    brute_first, brute_last = {}, {}
    for s, k, v in rows:
        if k not in brute_first or s < brute_first[k][0]:
            brute_first[k] = (s, v)
        if k not in brute_last or s > brute_last[k][0]:
            brute_last[k] = (s, v)
    got_first = {r["k"]: (r["_seq"], r["v"]) for r in first_per_key(df, ["k"]).collect()}
    got_last = {r["k"]: (r["_seq"], r["v"]) for r in last_per_key(df, ["k"]).collect()}
    assert got_first == brute_first and got_last == brute_last


def test_merges(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "k long, v string")
    batch = spark.createDataFrame([(1, "new"), (3, "added")], "k long, v string")
    assert sorted(map(tuple, upsert_last_wins(target, batch, ["k"]).collect())) == [(1, "new"), (2, "keep"), (3, "added")]
    assert sorted(map(tuple, insert_if_absent(target, batch, ["k"]).collect())) == [(1, "old"), (2, "keep"), (3, "added")]


def test_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    got = {(r["k"], r["row_count"]) for r in check_unique(df, ["k"]).collect()}
    assert got == {(1, 2), (None, 1)}
    dim = spark.createDataFrame([(1,)], "k long")
    assert [r["k"] for r in check_foreign_key(df, dim, "k").collect()] == [2]


def _brute_scd2(rows):
    by_key = {}
    for seq, k, addr, day in rows:
        if day is None:
            continue
        cur = by_key.setdefault(k, {})
        if day not in cur or seq > cur[day][0]:
            cur[day] = (seq, addr)
    out = set()
    for k, days in by_key.items():
        ordered = sorted(days.items())
        starts = [(d, a) for i, (d, (_, a)) in enumerate(ordered) if i == 0 or a != ordered[i - 1][1][1]]
        for i, (d, a) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            out.add((k, a, d, nxt, nxt is None))
    return out


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["A", "a", "B", None]), st.integers(0, 12)), min_size=1, max_size=40))
def test_scd2_matches_brute_force(spark, items):
    base = dt.date(2025, 1, 1)
    rows = [(i, k, a, base + dt.timedelta(days=d)) for i, (k, a, d) in enumerate(items)]
    random.Random(1).shuffle(rows)  # arrival order differs from effective order
    df = spark.createDataFrame(rows, "_seq long, patient_id long, address string, effective_date date")
    got = {tuple(r) for r in scd2_versions(df).select("patient_id", "address", "valid_from", "valid_to", "is_current").collect()}
    assert got == _brute_scd2(rows)
    # Intervals never overlap and leave no gaps.
    per = {}
    for k, _, lo, hi, _ in got:
        per.setdefault(k, []).append((lo, hi))
    for spans in per.values():
        spans.sort()
        for (lo1, hi1), (lo2, _) in zip(spans, spans[1:]):
            assert hi1 == lo2


def test_asof_lookup_matches_brute_force(spark):
    d = dt.date
    versions = spark.createDataFrame(
        [(1, "A", d(2025, 1, 1), d(2025, 2, 1)), (1, None, d(2025, 2, 1), d(2025, 3, 1)), (1, "C", d(2025, 3, 1), None)],
        "patient_id long, address string, valid_from date, valid_to date",
    )
    events = spark.createDataFrame(
        [(1, 1, d(2024, 12, 31)), (2, 1, d(2025, 1, 1)), (3, 1, d(2025, 2, 15)), (4, 1, d(2025, 3, 1)),
         (5, 1, d(2026, 1, 1)), (6, None, d(2025, 1, 5)), (7, 2, d(2025, 1, 5))],
        "_seq long, patient_id long, day date",
    )
    got = {r["_seq"]: r["address"] for r in asof_lookup(events, versions, "patient_id", "day", "address").collect()}
    assert got == {1: None, 2: "A", 3: None, 4: "C", 5: "C", 6: None, 7: None}


def test_results_do_not_depend_on_partitioning(spark, root_mid):
    from caredock.plans import cleaning
    from caredock.sources.feeds import Feeds

    visits = Feeds(spark, root_mid).visits
    a = cleaning.clean_visit_records(visits)
    b = cleaning.clean_visit_records(visits.repartition(13, "name"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
