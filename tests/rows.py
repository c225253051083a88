"""Small hand-built input tables. All names, badges and numbers are made up for the tests."""

from __future__ import annotations

import datetime as dt

EXPORT_COLUMNS = [
    "source_file", "file_row", "ticket_number", "officer_id", "officer_last_name", "officer_first_name",
    "officer_middle_initial", "violation_date", "charge_time", "statute", "violation_description", "case_type_code",
    "case_status_code", "offense_street_name", "warning_flag", "penalty", "court_date", "make_description",
    "model_year", "plate", "plate_state", "parking_note", "jurisdiction_code", "loaded_at",
]
EXPORT_SCHEMA = ", ".join(f"{c} {'int' if c == 'file_row' else 'timestamp' if c == 'loaded_at' else 'string'}" for c in EXPORT_COLUMNS)

ROSTER_SCHEMA = (
    "ref_number bigint, title string, first_name string, last_name string, badge_number string, "
    "padded_badge_number string, team string, wg1 string, wg2 string, wg3 string, wg4 string, wg5 string, "
    "poss_contract_type string, standard_name string, proposed_display string, conflict_resolution string, "
    "special_notes string, rank string, status string, inactive_reason string"
)


def export_row(source_file="exports/2025/2025_12_eticket_export.csv", file_row=2, **kw):
    base = {c: None for c in EXPORT_COLUMNS}
    base.update(source_file=source_file, file_row=file_row, loaded_at=dt.datetime(2026, 1, 5, 8, 0))
    base.update(kw)
    return tuple(base[c] for c in EXPORT_COLUMNS)


def exports(spark, rows):
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def roster_row(ref, badge, last="DOE", first="JANE", wg2="PATROL BUREAU", wg3="PLATOON A", status="ACTIVE",
               standard=None, display=None, title="P.O."):
    return (ref, title, first, last, badge, badge, "ALPHA", "OPERATIONS DIVISION", wg2, wg3, None, None, "PBA",
            standard or f"{title} {first[0]}. {last}", display, None, None, None, status, None)


def roster(spark, rows):
    return spark.createDataFrame(rows, ROSTER_SCHEMA)
