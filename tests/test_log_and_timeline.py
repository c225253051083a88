"""Refreshing the patrol log, assignment periods, report history and streamed ticket status on made-up rows."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from citewise import tables as t
from citewise.operators import conform, dfr, history, overrides, roster, timeline
from citewise.streaming.ticket_status import read_ticket_status, start_status_stream
from tests.rows import export_row, exports
from tests.rows import roster as roster_df
from tests.rows import roster_row


def _log(spark, rows):
    """Entries of (log_id, log_date, number, status, fine); other columns hold a marker that must stay."""
    full = [(k, date, "0900", number, "MAIN ST", None, None, None, status, "U1", None, f"note {k}", None, fine) for k, date, number, status, fine in rows]
    return spark.createDataFrame(full, t.TABLE_SCHEMAS[t.PATROL_LOG])


def test_log_entries_follow_their_ticket(spark):
    day = "12/01/2025"
    tix = conform.tickets(exports(spark, [
        export_row(file_row=2, ticket_number="E25000111111", violation_date=day, case_status_code="ACTI", penalty="50"),
        export_row(file_row=3, ticket_number="E25000111111", violation_date=day, case_status_code="PAID", penalty="60.5"),
        export_row(file_row=4, ticket_number="E25000222222", violation_date=day, case_status_code="VOID"),
        export_row(file_row=5, ticket_number="X25000222222", violation_date=day, case_status_code="PAID"),
        export_row(file_row=6, ticket_number="E25000333333", violation_date=day, case_status_code="FTA"),
        export_row(file_row=7, ticket_number="444444", violation_date="12/09/2025"),
        export_row(file_row=8, ticket_number="E25000444444", violation_date=day, case_status_code="PAID"),
    ]))
    date, fine = dt.date(2025, 12, 1), Decimal("50.00")
    log = _log(spark, [
        (1, date, "111111", "Active", fine), (2, date, "222222", "Active", None), (3, dt.date(2025, 12, 2), "333333", "Active", fine),
        (4, None, " E25000333333", None, fine), (5, date, "444444", "Open", None), (6, date, "", None, None),
    ])
    once = dfr.refresh_log(log, tix)
    rows = {r.log_id: r for r in once.collect()}
    got = {k: (r.match, r.ticket_number, r.logged_status, r.fine_amount and float(r.fine_amount), r.changed) for k, r in rows.items()}
    assert got == {
        1: ("FOUND", "E25000111111", "Paid", 60.5, True), 2: ("SEVERAL", None, "Active", None, False), 3: ("NONE", None, "Active", 50.0, False),
        4: ("FOUND", "E25000333333", "FTA", 50.0, True), 5: ("FOUND", "444444", "Open", None, False), 6: ("NONE", None, None, None, False),
    }
    assert all(r.notes == f"note {k}" for k, r in rows.items())
    assert dfr.refresh_log(once.select(*log.columns), tix).where("changed").count() == 0


def test_every_day_lies_in_one_period_with_the_values_of_the_overrides(spark):
    people = roster.load_roster(roster_df(spark, [roster_row(1, "417", display="J. DOE #0417"), roster_row(2, "83")]))
    rules = spark.createDataFrame(
        [(1, "83", None, None, "R. ROE", None, 1), (2, "83", "type", "M", "NOT FOR ALL", "X", 9)], t.TABLE_SCHEMAS[t.STATIC_OVERRIDES]
    )
    day = lambda n: dt.date(2025, 1, n)
    windows = spark.createDataFrame([
        (1, "417", day(5), day(10), "TRAFFIC", None, None, 1), (2, "0417", day(8), day(12), None, "J. DOE (DFR)", None, 2),
        (3, "417", day(11), day(14), "TRAFFIC", None, None, 1), (4, "417", day(20), day(18), "NEVER", None, None, 9),
        (5, "83", day(15), None, "PATROL", None, None, 1), (6, "999", day(3), day(3), None, None, None, 1),
    ], t.TABLE_SCHEMAS[t.DATED_OVERRIDES])
    periods = timeline.assignment_timeline(people, rules, windows).collect()
    assert [(r.period_no, r.valid_from, r.valid_to, r.officer_display_name, r.wg2) for r in sorted(periods) if r.badge == "0417"] == [
        (1, None, day(4), "J. DOE #0417", "PATROL BUREAU"), (2, day(5), day(7), "J. DOE #0417", "TRAFFIC"), (3, day(8), day(12), "J. DOE (DFR)", "TRAFFIC"),
        (4, day(13), day(14), "J. DOE #0417", "TRAFFIC"), (5, day(15), None, "J. DOE #0417", "PATROL BUREAU"),
    ]
    assert [(r.period_no, r.valid_from, r.valid_to, r.officer_display_name) for r in periods if r.badge == "0999"] == [(1, None, None, "UNKNOWN - 0999")]

    rows = [export_row(file_row=n, officer_id=badge, violation_date=f"01/{n:02d}/2025", ticket_number="E1") for badge in ("417", "83", "999") for n in range(1, 31)]
    attributed = overrides.apply_static_overrides(roster.enrich(conform.tickets(exports(spark, rows)), people), rules.where("condition_column is null"))
    for r in overrides.apply_dated_overrides(attributed, windows).collect():
        held = [p for p in periods if p.badge == r.badge and (not p.valid_from or p.valid_from <= r.issue_date) and (not p.valid_to or r.issue_date <= p.valid_to)]
        assert [(p.officer_display_name, p.wg2) for p in held] == [(r.officer_display_name, r.wg2)]


def test_report_totals_add_up_and_never_fall(spark, small):
    rows = history.restatement_history(conform.tickets(t.read_table(spark, small, t.TICKET_EXPORTS))).orderBy("report_date").collect()
    last, reports = {}, {}
    for r in rows:
        assert r.tickets == (r.previous_tickets or 0) + r.new_tickets + r.repeated_tickets
        assert r.previous_tickets == last.get(r.year_month_key)
        last[r.year_month_key] = r.tickets
        reports[r.report_date] = reports.get(r.report_date, 0) + 1
    assert set(reports.values()) == {13}


def test_status_is_the_same_for_any_arrival_and_after_a_stop(spark, out_dir):
    loaded = lambda day: dt.datetime(2026, 1, day, 8)
    table = exports(spark, [
        export_row(file_row=k, ticket_number=number, case_status_code=status, penalty=fine, loaded_at=loaded(day))
        for k, (number, day, status, fine) in enumerate([
            ("E1", 1, "ACTI", "50"), ("E1", 2, "PAID", None), ("E1", 3, "ACTI", None), ("E1", 4, None, "70"), ("E1", 5, "ACTI", None), ("E1", 5, "ACTI", None),
            ("E2", 3, None, None), ("E3", 1, "PAID", "5"), ("E3", 1, "ACTI", None), ("E3", 1, "PAID", None), (None, 1, "PAID", "5"),
        ], start=2)
    ]).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    want = {
        "E1": ("ACTI", "ACTI", loaded(3), 70, loaded(1), loaded(5), 6), "E2": (None, None, None, None, loaded(3), loaded(3), 1),
        "E3": ("PAID", "PAID", loaded(1), 5, loaded(1), loaded(1), 3),
    }
    for name, order in (("forward", "file_row"), ("backward", "-file_row"), ("mixed", "file_row % 4")):
        landing, store = os.path.join(out_dir, name, "landing"), os.path.join(out_dir, name, "store")
        parts = table.withColumn("part", F.ntile(4).over(Window.orderBy(F.expr(order))))
        for stops in ((1, 2), (3, 4)):  # the stream ends after two files and is started again for the others
            for part in stops:
                parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(landing)
            start_status_stream(spark, landing, store, files_per_batch=1).awaitTermination()
        found = read_ticket_status(spark, store)
        assert {r[0]: tuple(r[1:]) for r in found.collect()} == want, name
        # A batch that was stored twice, as after a stop in between, counts once.
        state = spark.read.parquet(f"{store}/state")
        state.where("batch_id = 0").write.parquet(f"{store}/again")
        spark.read.parquet(f"{store}/again").write.mode("append").parquet(f"{store}/state")
        assert {r[0]: tuple(r[1:]) for r in read_ticket_status(spark, store).collect()} == want
