"""The outbreak scan against all sets of zips and all windows, on made-up reports."""

import datetime as dt
import math
from itertools import combinations

import numpy as np

from caredock.plans.clusters import best_cluster, find_outbreak_clusters

SCHEMA = "_seq long, zip_code string, flu_cases int, covid_cases int, report_date date, city string, region string"


def brute_force(cases, expected, starts, longest):
    """Every set and window; of equal scores the shorter window, then the earlier, then the fewer zips."""
    found = []
    for days in range(1, longest + 1):
        for first in range(min(starts, cases.shape[1] - days + 1)):
            for size in range(1, len(cases) + 1):
                for zips in combinations(range(len(cases)), size):
                    c, e = (x[list(zips), first : first + days].sum() for x in (cases, expected))
                    found.append((c * math.log(c / e) - c + e if c > e else 0.0, days, first, zips))
    top = max(s for s, *_ in found)
    return min((days, first, len(zips), zips, top) for s, days, first, zips in found if s >= top * (1 - 1e-9))


def test_best_cluster_equals_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(60):
        reported = rng.random((4, 9)) < 0.7
        cases, expected = rng.integers(0, 9, (4, 9)) * reported, np.full((4, 9), 3.5) * reported
        score, days, first, zips = best_cluster(cases.astype(float), expected, 6, 4)
        want = brute_force(cases, expected, 6, 4)
        assert (days, first, len(zips), tuple(zips)) == want[:4] and math.isclose(score, want[4])


def test_a_planted_outbreak_across_two_months_is_found(spark):
    start, rows = dt.date(2024, 1, 1), []
    for day in range(120):
        for z in range(5):
            strong = z in (1, 3) and 25 <= day < 40  # 26 January to 9 February
            rows.append((len(rows), f"1000{z}", 60 if strong else 10, 10, start + dt.timedelta(day), "c", "North"))
    rows += [(10_000, "10001", 10_000, None, start, "c", None), (10_001, None, 10_000, 1, start, "c", "North"), (10_002, "2", -5, None, start, "c", "West")]
    rows.append((-1, "10002", 9_999, 9_999, start, "c", "North"))  # replaced by a later report of the day
    got = find_outbreak_clusters(spark.createDataFrame(rows, SCHEMA)).filter("disease = 'flu'").collect()
    assert {(r["region"], r["zip_code"], r["first_day"], r["last_day"], r["cases"]) for r in got} == {
        ("North", z, dt.date(2024, 1, 26), dt.date(2024, 2, 9), 900) for z in ("10001", "10003")
    }
    assert find_outbreak_clusters(spark.createDataFrame([], SCHEMA)).count() == 0
