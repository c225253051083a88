"""Persons per badge, on rows made up for the test and against a plain recount."""

import datetime as dt
import os

import pytest

from citewise.functions.similarity import alike_groups, ratio
from citewise.operators.conform import tickets
from citewise.operators.holders import badge_holders
from citewise.operators.roster import load_roster
from citewise.plans import inputs, jobs
from tests.rows import export_row, exports, roster, roster_row


def holders(spark, names, lines=()):
    rows = [export_row(file_row=i, officer_id=b, officer_last_name=n, violation_date=d) for i, (b, n, d) in enumerate(names, 2)]
    found = badge_holders(tickets(exports(spark, rows)), load_roster(roster(spark, list(lines))))
    return [tuple(r) for r in found.orderBy("badge", "person_no").collect()]


def test_spellings_join_and_other_names_stay_apart(spark):
    found = holders(spark, [
        ("12", "Van Horn", "12/05/2025"), ("12", "VANHORN", "12/01/2025"), ("0012", "VANHORM", None), ("12", "Ruiz", "11/02/2025"),
        ("12", "Okafor", None), ("13", "Smith", "12/01/2025"), ("13", " ", "12/01/2025"), ("13", None, None), (None, "Smith", None),
    ], [roster_row(1, "12", last="Van Horn "), roster_row(2, "14", last="Smith")])
    assert found == [
        ("0012", 1, "RUIZ", 1, 1, dt.date(2025, 11, 2), dt.date(2025, 11, 2), False),
        ("0012", 2, "VANHORN", 2, 3, dt.date(2025, 12, 1), dt.date(2025, 12, 5), True),
        ("0012", 3, "OKAFOR", 1, 1, None, None, False),
        ("0013", 1, "SMITH", 1, 1, dt.date(2025, 12, 1), dt.date(2025, 12, 1), None),
    ]


def test_names_join_through_a_chain():
    # ABCDEF and EFGHIJ are joined by names between them only.
    chain = ["ABCDEF", "CDEFGH", "EFGHIJ"]
    assert ratio(chain[0], chain[2]) < 60 <= min(ratio(chain[0], chain[1]), ratio(chain[1], chain[2]))
    assert len(set(alike_groups([chain[0], chain[2]], 60))) == 2
    for names in (chain, [chain[0], chain[2], chain[1]]):
        assert len(set(alike_groups(names, 60))) == 1


def test_no_tickets_give_no_holders(spark):
    assert holders(spark, []) == []


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_tables_equal_a_plain_recount(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip("no such table set")
    counts = {}
    for r in inputs.tickets(spark, folder).select("badge", "officer_last_name").collect():
        form = "".join((r.officer_last_name or "").upper().split())
        if r.badge and form:
            own = counts.setdefault(r.badge, {})
            own[form] = own.get(form, 0) + 1
    want = set()
    for badge, own in counts.items():
        left = set(own)
        while left:
            person, reached = set(), {min(left)}
            while reached:
                person |= reached
                reached = {b for b in left - person if any(ratio(a, b) >= 70 for a in person)}
            left -= person
            want.add((badge, min(person, key=lambda f: (-own[f], f)), len(person), sum(own[f] for f in person)))
    found = jobs.badge_holders(spark, folder).collect()
    assert len(found) == len(want) and {(r.badge, r.last_name, r.name_forms, r.tickets) for r in found} == want
