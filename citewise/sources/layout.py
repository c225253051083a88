"""Routing files to the reader of their layout by the header they carry.

Input is rows of cells per file (``file, row_no, cells``), as sheet readers or
a text split of CSV lines give them. A file is a monthly summary when a header
row holds 'Count of TICKET_NUMBER' and 'Month_Year', an e-ticket export when
it holds 'Ticket Number', and court data otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.functions import text
from citewise.operators import conform, court, history
from citewise.tables import small_side

SUMMARY, ETICKET, COURT = "SUMMARY", "ETICKET", "COURT"

# Export header names and the table columns they fill.
EXPORT_HEADERS = {
    "Ticket Number": "ticket_number", "Officer Id": "officer_id", "Officer Last Name": "officer_last_name",
    "Officer First Name": "officer_first_name", "Officer Middle Initial": "officer_middle_initial",
    "Violation Date": "violation_date", "Charge Time": "charge_time", "Statute": "statute",
    "Violation Description": "violation_description", "Case Type Code": "case_type_code",
    "Case Status Code": "case_status_code", "Offense Street Name": "offense_street_name", "Warning": "warning_flag",
    "Penalty": "penalty", "Court Date": "court_date", "Make Description": "make_description",
    "Model Year": "model_year", "License Plate Number": "plate", "License Plate State Code": "plate_state",
    "Parking Note": "parking_note", "Jurisdiction Code": "jurisdiction_code",
}
SUMMARY_HEADERS = {"TYPE": "type_label", "Count of TICKET_NUMBER": "ticket_count", "Month_Year": "month_label"}


def _has(cells: F.Column, name: str) -> F.Column:
    return F.exists(cells, lambda c: text.strip(c) == name)


def route_by_layout(raw: DataFrame) -> DataFrame:
    """Per file: its layout, header row (the first row that names one, however far down) and number of rows."""
    summary = _has(F.col("cells"), "Count of TICKET_NUMBER") & _has(F.col("cells"), "Month_Year")
    eticket = _has(F.col("cells"), "Ticket Number")
    marked = raw.select("file", "row_no", F.when(summary, F.lit(1)).when(eticket, F.lit(2)).alias("_kind"))
    header = F.when(F.col("_kind").isNotNull(), F.struct("row_no", "_kind"))
    files = marked.groupBy("file").agg(F.min(header).alias("h"), F.count(F.lit(1)).alias("rows"))
    return files.select(
        "file",
        F.when(F.col("h._kind") == 1, SUMMARY).when(F.col("h._kind") == 2, ETICKET).otherwise(COURT).alias("layout"),
        F.col("h.row_no").alias("header_row"),
        "rows",
    )


def _files(raw: DataFrame) -> DataFrame:
    """Distinct file names: at least as many rows as any per-file summary, and one narrow column to count."""
    return raw.select("file").distinct()


def _named_rows(raw: DataFrame, manifest: DataFrame, layout: str, headers: dict[str, str]) -> DataFrame:
    m = small_side(manifest.where(F.col("layout") == layout).select("file", "header_row"), proved_by=_files(raw))
    rows = raw.join(m, "file")
    header = rows.where(F.col("row_no") == F.col("header_row")).select("file", F.col("cells").alias("_header"))
    body = rows.where(F.col("row_no") > F.col("header_row")).join(small_side(header, proved_by=_files(raw)), "file")
    cols = [
        F.try_element_at("cells", F.array_position("_header", F.lit(h)).cast("int")).alias(c)
        for h, c in headers.items()
    ]
    return body.select("file", "row_no", *cols)


def read_routed(raw: DataFrame, manifest: DataFrame) -> dict[str, DataFrame]:
    """Each layout's rows read by its own reader: conformed tickets, court rows, aggregates."""
    et = _named_rows(raw, manifest, ETICKET, EXPORT_HEADERS).select(
        F.col("file").alias("source_file"), (F.col("row_no") + 1).alias("file_row"), *EXPORT_HEADERS.values()
    ).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    sm = _named_rows(raw, manifest, SUMMARY, SUMMARY_HEADERS).select(
        F.col("file").alias("summary_file"), "row_no", "type_label",
        F.col("ticket_count").try_cast("bigint").alias("ticket_count"), "month_label",
    )
    cm = small_side(manifest.where(F.col("layout") == COURT).select("file"), proved_by=_files(raw))
    ct = raw.join(cm, "file").select(F.col("file").alias("report_file"), "row_no", "cells")
    return {
        ETICKET: conform.conform_eticket(et),
        COURT: court.read_court_report(ct),
        SUMMARY: history.load_monthly_aggregates(sm),
    }
