"""Distinct counts over spans of months against exact counts."""

import os

import pytest
from pyspark.sql import functions as F

from citewise.functions import dates
from citewise.plans import inputs, jobs
from citewise.streaming.monthly_distinct import distinct_over_spans, month_sketches, read_sketches, start_sketch_stream
from tests.rows import export_row, exports


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_span_is_within_five_percent(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip("no such table set")
    rows = inputs.tickets(spark, folder).where("issue_date is not null").select(
        "year_month_key", "badge", F.upper(F.trim("plate")).alias("plate"), F.upper(F.trim(F.coalesce("plate_state", F.lit("")))).alias("state")
    ).distinct().collect()
    found = jobs.distinct_over_spans(spark, folder).collect()
    keys = dates.window_month_keys("2026-01-15")
    assert {(r.from_month, r.to_month) for r in found} == {(a, b) for a in keys for b in keys if a <= b} and len(found) == 91
    for r in found:
        inside = [x for x in rows if r.from_month <= x.year_month_key <= r.to_month]
        officers, vehicles = {x.badge for x in inside} - {None}, {(x.plate, x.state) for x in inside if x.plate}
        assert abs(r.officers - len(officers)) <= 0.05 * len(officers), r
        assert abs(r.vehicles - len(vehicles)) <= 0.05 * len(vehicles), r


def test_new_files_are_added_and_repeated_rows_change_nothing(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    first = exports(spark, [
        export_row(file_row=2, officer_id="12", violation_date="12/01/2025", plate=" abc1 ", plate_state="NJ"),
        export_row(file_row=3, officer_id="0012", violation_date="12/02/2025", plate="ABC1", plate_state="nj"),
        export_row(file_row=4, officer_id="13", violation_date="11/02/2025", plate=" ", plate_state="NJ"),
        export_row(file_row=5, officer_id="14", violation_date=None, plate="X", plate_state=None),
    ])
    second = exports(spark, [export_row(file_row=6, officer_id="15", violation_date="11/05/2025", plate="ABC1", plate_state=None)])
    for rows, want in ((first, (2, 1)), (second, (3, 2)), (first, (3, 2))):
        rows.coalesce(1).write.mode("append").parquet(landing)
        start_sketch_stream(spark, landing, store).awaitTermination()
        whole = distinct_over_spans(read_sketches(spark, store)).where("from_month = 202511 and to_month = 202512").first()
        assert (whole.officers, whole.vehicles) == want
    stored = read_sketches(spark, store).count()
    start_sketch_stream(spark, landing, store).awaitTermination()
    assert read_sketches(spark, store).count() == stored


def test_no_tickets_give_zeros(spark):
    found = distinct_over_spans(month_sketches(exports(spark, []))).collect()
    assert len(found) == 91 and {(r.officers, r.vehicles) for r in found} == {(0.0, 0.0)}
