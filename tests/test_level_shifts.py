"""Levels of daily ticket numbers against an exhaustive search, and on rows made up for the test."""

import datetime as dt
import math
import os
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from citewise.functions.levels import level_starts
from citewise.operators.levels import bureau_level_shifts
from citewise.plans import inputs, jobs


def search_all(counts, min_days):
    n = len(counts)
    v = Fraction(sum((b - a) ** 2 for a, b in zip(counts, counts[1:])), 2 * (n - 1)) if n > 1 else 0
    best = None
    for k in range(n // min_days):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if k and min(b - a for a, b in zip(edges, edges[1:])) < min_days:
                continue
            parts = [counts[a:b] for a, b in zip(edges, edges[1:])]
            spread = sum(sum(c * c for c in p) - Fraction(sum(p) ** 2, len(p)) for p in parts)
            key = (round(float(spread) + float(2 * v) * math.log(n) * (k + 1), 9), k, cuts)
            best = key if best is None or key < best else best
    return [0, *best[2]] if best else [0]


@pytest.mark.parametrize("seed", range(60))
def test_short_series_equal_an_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    min_days = int(rng.integers(1, 4))
    steps = np.repeat(rng.integers(0, 30, 4), rng.integers(1, 5, 4))
    counts = [int(c) for c in steps + rng.integers(0, 1 + seed % 4, len(steps))]
    assert level_starts(np.array(counts), min_days) == search_all(counts, min_days)


def test_months_without_tickets_are_left_out_and_blank_bureaus_only_mark_days(spark):
    day = lambda m, d: dt.date(2025, m, d)
    rows = [(b, day(1, d)) for d in range(1, 32) for b in ["patrol "] * 2 + ["TRAFFIC"]]
    rows += [("PATROL", day(3, d)) for d in range(1, 31) for _ in range(6)] + [(" ", day(3, 31)), (None, day(3, 5)), ("PATROL", None)]
    found = [tuple(r) for r in bureau_level_shifts(spark.createDataFrame(rows, "wg2 string, issue_date date")).orderBy("bureau", "level_no").collect()]
    assert found == [
        ("PATROL", 1, day(1, 1), day(1, 31), 62, 2.0, None),
        ("PATROL", 2, day(3, 1), day(3, 31), 180, 180 / 31, pytest.approx(100 * (180 / 62 - 1))),
        ("TRAFFIC", 1, day(1, 1), day(1, 31), 31, 1.0, None),
        ("TRAFFIC", 2, day(3, 1), day(3, 31), 0, 0.0, -100.0),
    ]


def test_no_dated_tickets_give_no_levels(spark):
    for rows in ([], [("PATROL", None)]):
        assert bureau_level_shifts(spark.createDataFrame(rows, "wg2 string, issue_date date")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_levels_cover_each_day_and_ticket_once(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip("no such table set")
    levels = jobs.bureau_level_shifts(spark, folder).orderBy("bureau", "level_no").collect()
    dated = inputs.dated(spark, folder).where("issue_date is not null")
    days = dated.selectExpr("min(issue_date)", "max(issue_date)", "collect_set(year_month_key)").first()
    calendar = [days[0] + dt.timedelta(i) for i in range((days[1] - days[0]).days + 1)]
    calendar = [d for d in calendar if d.year * 100 + d.month in days[2]]
    assert sum(r.tickets for r in levels) == dated.where("trim(wg2) <> ''").count()
    for bureau in {r.bureau for r in levels}:
        own = [r for r in levels if r.bureau == bureau]
        assert [d for r in own for d in calendar if r.first_day <= d <= r.last_day] == calendar
        assert [r.level_no for r in own] == list(range(1, len(own) + 1))
