"""Streamed monthly totals equal a recount of everything that has arrived, on rows made up for the test."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from citewise.operators import conform
from citewise.streaming.month_totals import changed_tickets, month_changes, month_totals, read_month_totals, start_totals_stream
from tests.rows import export_row, exports


def row(number, day, n, status="A", date="12/01/2025", penalty="$10.00"):
    return export_row(file_row=n, ticket_number=number, violation_date=date, case_type_code="P", case_status_code=status, penalty=penalty,
                      loaded_at=dt.datetime(2026, 1, day))


BATCHES = [
    [row("T1", 1, 2), row("T2", 1, 3), row(None, 1, 4), row(None, 1, 5, penalty=None), row(" ", 1, 6, status=None, date=None)],
    # T1 is paid and moves; an older row of T2 changes nothing; T3 has two rows.
    [row("T1", 3, 12, status="P", date="11/30/2025", penalty="$7.50"), row("T2", 1, 1, status="V"), row("T3", 2, 13), row("T3", 2, 14, status="V")],
    # The last ticket leaves its group.
    [row("T3", 5, 21, status="A", penalty="$1"), row("T1", 2, 22, status="X"), row("T1", 4, 23, status=None)],
]


def recount(spark, rows):
    found = {}
    tickets = {}
    for i, r in enumerate(conform.tickets(exports(spark, rows)).collect()):
        key = r.ticket_number or i
        tickets[key] = max(tickets.get(key, ()), ((r.loaded_at, r.source_file, r.file_row), (r.year_month_key, r.type, r.status), r.fine_amount or 0))
    for _, group, fine in tickets.values():
        n, total = found.get(group, (0, 0))
        found[group] = (n + 1, total + fine)
    return found


def as_dict(df):
    rows = df.collect()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_each_arrival_gives_a_full_recount(spark, tmp_path, order):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    arrived = []
    for i in order:
        exports(spark, BATCHES[i]).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(landing)
        arrived += BATCHES[i]
        start_totals_stream(spark, landing, store).awaitTermination()
        assert as_dict(read_month_totals(spark, store)) == recount(spark, arrived)
    start_totals_stream(spark, landing, store).awaitTermination()
    assert as_dict(read_month_totals(spark, store)) == recount(spark, arrived)


def test_a_batch_stored_twice_counts_once(spark):
    rows = exports(spark, BATCHES[0]).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    none = spark.createDataFrame([], "ticket_number string, now struct<loaded_at: timestamp_ntz, source_file: string, file_row: int, "
                                 "year_month_key: int, type: string, status: string, fines: decimal(28,2)>")
    changes = month_changes(changed_tickets(rows, none)).withColumn("batch_id", F.lit(0))
    assert as_dict(month_totals(changes.union(changes))) == recount(spark, BATCHES[0])


def test_no_rows_give_no_totals(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    exports(spark, []).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz")).write.parquet(landing)
    start_totals_stream(spark, landing, store).awaitTermination()
    assert read_month_totals(spark, store).count() == 0
