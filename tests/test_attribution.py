"""Roster joins, overrides and the role rule on hand-built rows."""

import datetime as dt

from citewise.operators import classify, conform, overrides, roster
from tests.rows import export_row, exports
from tests.rows import roster as roster_df
from tests.rows import roster_row


def _tickets(spark):
    return conform.tickets(exports(spark, [
        export_row(file_row=1, ticket_number="E1", officer_id="417", violation_date="12/01/2025", case_type_code="M",
                   violation_description="Parking in fire lane"),
        export_row(file_row=2, ticket_number="E2", officer_id="0417", violation_date="12/20/2025", case_type_code="M"),
        export_row(file_row=3, ticket_number="E3", officer_id="83", violation_date="12/21/2025", case_type_code="M"),
        export_row(file_row=4, ticket_number="E4", officer_id="", violation_date="12/21/2025", case_type_code="P"),
        export_row(file_row=5, ticket_number="E5", officer_id="555", violation_date="12/21/2025", case_type_code="C"),
    ]))


def _roster(spark):
    return roster_df(spark, [
        roster_row(1, " 0417", last="DOE", display="J. DOE #0417"),
        roster_row(2, "417.0", last="OTHER"),  # same badge again: the smaller ref_number wins
        roster_row(3, "83", last="ROE", wg3="peo ", wg2="SAFE STREETS OPERATIONS CONTROL CENTER"),
        roster_row(4, None, last="NOBADGE"),
    ])


def test_roster_is_unique_by_badge_and_join_keeps_rows(spark):
    dim = roster.load_roster(_roster(spark))
    assert sorted(r.badge for r in dim.collect()) == ["0083", "0417"]
    e = roster.enrich(_tickets(spark), dim).orderBy("file_row").collect()
    assert len(e) == 5
    assert [r.officer_display_name for r in e] == ["J. DOE #0417", "J. DOE #0417", "P.O. J. ROE", "UNKNOWN - ", "UNKNOWN - 0555"]
    assert [r.officer_match_quality for r in e] == ["DIRECT_BADGE", "DIRECT_BADGE", "DIRECT_BADGE", "NO_MATCH", "NO_MATCH"]
    assert e[2].wg2 == "SSOCC"


def test_role_rule_flips_only_moving_tickets_of_parking_staff(spark):
    e = roster.enrich(_tickets(spark), roster.load_roster(_roster(spark)))
    got = {r.file_row: (r.type_before, r.type, r.peo_rule_applied) for r in classify.role_rule(e).collect()}
    assert got[3] == ("M", "P", True)
    assert got[1] == ("M", "M", False)
    assert got[5] == ("C", "C", False)


def test_static_and_dated_overrides_resolve_per_column(spark):
    e = roster.enrich(_tickets(spark), roster.load_roster(_roster(spark)))
    static = spark.createDataFrame(
        [
            (1, "417", None, None, "STATIC NAME", "STATIC BUREAU", 1),
            (2, "0417", "violation_description", "FIRE LANE", None, "FIRE BUREAU", 5),
            (3, "0417", "violation_description", "nothing", "NEVER", None, 9),
        ],
        "rule_id bigint, badge string, condition_column string, condition_contains string, display_name string, wg2 string, priority int",
    )
    s = overrides.apply_static_overrides(e, static)
    got = {r.file_row: (r.officer_display_name, r.wg2, r.static_rule_applied) for r in s.collect()}
    # Rule 2 wins the bureau on the ticket whose description matches; rule 1 still names it.
    assert got[1] == ("STATIC NAME", "FIRE BUREAU", True)
    assert got[2] == ("STATIC NAME", "STATIC BUREAU", True)
    assert got[3][2] is False
    windows = spark.createDataFrame(
        [
            (1, "417", dt.date(2025, 12, 15), None, "OPEN BUREAU", None, "x", 1),
            (2, "0417", dt.date(2025, 12, 1), dt.date(2025, 12, 20), None, "WINDOW NAME", "y", 2),
            (3, "0417", dt.date(2026, 6, 1), None, "FUTURE", "FUTURE", "z", 9),
        ],
        "rule_id bigint, badge string, date_start date, date_end date, wg2 string, display_name string, reason string, priority int",
    )
    d = overrides.apply_dated_overrides(s, windows)
    got = {r.file_row: (r.officer_display_name, r.wg2, r.dated_rule_applied) for r in d.collect()}
    assert d.count() == 5
    assert got[1] == ("WINDOW NAME", "FIRE BUREAU", True)  # end date inclusive, open window not yet started
    assert got[2] == ("WINDOW NAME", "OPEN BUREAU", True)
    assert got[5][2] is False


def test_windows_split_by_month(spark):
    windows = spark.createDataFrame(
        [(1, "0417", dt.date(2025, 2, 15), dt.date(2025, 5, 10), "B", "N")],
        "rule_id bigint, badge string, date_start date, date_end date, wg2 string, display_name string",
    )
    parts = overrides.split_windows_by_month(windows).orderBy("month_start").collect()
    assert [(p.part_start, p.part_end) for p in parts] == [
        (dt.date(2025, 2, 15), dt.date(2025, 2, 28)), (dt.date(2025, 3, 1), dt.date(2025, 3, 31)),
        (dt.date(2025, 4, 1), dt.date(2025, 4, 30)), (dt.date(2025, 5, 1), dt.date(2025, 5, 10)),
    ]
    # The months tile the window: their days add up to its length.
    assert sum((p.part_end - p.part_start).days + 1 for p in parts) == (dt.date(2025, 5, 10) - dt.date(2025, 2, 15)).days + 1


def test_window_ending_before_start_fails(spark):
    import pytest

    bad = spark.createDataFrame(
        [(1, "1", dt.date(2025, 3, 1), dt.date(2025, 2, 1), None, None)],
        "rule_id bigint, badge string, date_start date, date_end date, wg2 string, display_name string",
    )
    with pytest.raises(Exception, match="ends before it starts"):
        overrides.split_windows_by_month(bad).collect()


def test_key_variants_take_first_form_found(spark):
    ros = roster_df(spark, [roster_row(7, "0083"), roster_row(8, "42"), roster_row(9, "0042")])
    ex = exports(spark, [export_row(file_row=i, officer_id=v) for i, v in enumerate(["83", "0083", "83.0", "042", None])])
    got = {r.file_row: (r.matched_ref_number, r.matched_form) for r in roster.join_on_key_variants(ex, ros).collect()}
    assert got[0] == (7, "RAW")  # '83' is the roster line's integer form
    assert got[1] == (7, "RAW")
    assert got[2] == (7, "INTEGER")
    assert got[3] == (9, "STRIPPED")  # '42' is indexed by lines 8 and 9 (as integer text); the larger ref wins
    assert got[4] == (None, None)


def test_zero_badges_match_as_integers_and_blank_ones_never(spark):
    people = roster_df(spark, [roster_row(1, "00"), roster_row(2, " "), roster_row(3, "0417")])
    rows = exports(spark, [export_row(file_row=k, officer_id=x) for k, x in enumerate(["0", "00.0", "", None, "417.0"], start=1)])
    got = {r.file_row: (r.matched_ref_number, r.matched_form) for r in roster.join_on_key_variants(rows, people).collect()}
    assert got == {1: (1, "RAW"), 2: (1, "INTEGER"), 3: (None, None), 4: (None, None), 5: (3, "INTEGER")}


def test_a_rule_may_test_any_conformed_column(spark):
    from citewise import tables as t

    conditions = [("issue_date", "2025-12-01"), ("fine_amount", "50."), ("file_row", "1"), ("year_month_key", "202512"), ("ticket_count", "1")]
    tix = conform.tickets(exports(spark, [export_row(file_row=1, officer_id="417", violation_date="12/01/2025", penalty="50")]))
    for column, phrase in conditions:
        rules = spark.createDataFrame([(1, "417", column, phrase, "RULED", None, 1)], t.TABLE_SCHEMAS[t.STATIC_OVERRIDES])
        got = overrides.apply_static_overrides(roster.enrich(tix, roster.load_roster(_roster(spark))), rules).first()
        assert got.officer_display_name == "RULED", column
