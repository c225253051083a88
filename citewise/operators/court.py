"""Court (ATS) monthly report sheets turned into typed ticket rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.functions import badges, text
from citewise.functions.amounts import court_amount
from citewise.tables import small_side

# Positional layout of a data row (1-based cell positions).
COURT_TEXT = [
    "badge_raw", "officer_name_raw", "ori", "ticket_number", "issue_date", "violation_number", "type",
    "status", "disposition_date", "find_cd", "payment_date",
]
COURT_AMOUNTS = [
    "assessed_amount", "fine_amount", "cost_amount", "misc_amount", "total_paid_amount", "city_cost_amount",
]
COURT_COLUMNS = COURT_TEXT + COURT_AMOUNTS
COURT_DATES = {"issue_date", "disposition_date", "payment_date"}
HEADER_STARTS = ["OFFICER", "TICKET", "ISSUE DATE"]


def _header_like(cell: F.Column) -> F.Column:
    """A cell starting OFFICER, TICKET or ISSUE DATE, line breaks read as spaces.

    Cheap prefix tests run first; the line-break rewrite only touches cells that
    already start with the first word of a multi-word header.
    """
    t = F.upper(text.strip(cell))
    out = F.lit(False)
    for s in HEADER_STARTS:
        head = s.split(" ")[0]
        if head == s:
            out = out | t.startswith(s)
        else:
            out = out | (t.startswith(head) & F.regexp_replace(t, r"\r\n|\r|\n", " ").startswith(s))
    return F.coalesce(out, F.lit(False))


def header_rows(cells: DataFrame) -> DataFrame:
    """Per report file: the first row that looks like the column header, and its cells."""
    marked = cells.where(F.exists("cells", _header_like))
    return marked.groupBy("report_file").agg(
        F.min_by("row_no", "row_no").alias("header_row"),
        F.min_by("cells", "row_no").alias("header_cells"),
    )


def _data_rows(cells: DataFrame) -> DataFrame:
    # One header row per report file, so the distinct file names bound it (one narrow column to count).
    head = small_side(header_rows(cells), proved_by=cells.select("report_file").distinct())
    j = cells.join(head, "report_file")
    first = F.try_element_at("cells", F.lit(1))
    second = F.try_element_at("cells", F.lit(2))
    footer = (
        F.coalesce(first.contains("TOTAL"), F.lit(False))
        | F.coalesce(first.contains("Run Date") | first.contains("PROG"), F.lit(False))
        | F.coalesce(second.contains("Run Date") | second.contains("PROG"), F.lit(False))
    )
    return j.where((F.col("row_no") > F.col("header_row")) & ~(F.col("cells") == F.col("header_cells")) & ~footer)


def read_court_report(cells: DataFrame) -> DataFrame:
    """One typed row per data row of the court sheets.

    The header is the first row with a cell starting OFFICER, TICKET or ISSUE
    DATE; rows at or above it, repeated headers and TOTAL / Run Date / PROG
    footers are dropped. Cells are taken by position; missing ones are null.
    """
    rows = _data_rows(cells)
    out = [F.col("report_file"), F.col("row_no")]
    for i, name in enumerate(COURT_COLUMNS, start=1):
        cell = text.clean(F.try_element_at("cells", F.lit(i)))
        if name in COURT_DATES:
            cell = F.try_to_date(cell, "MM/dd/yyyy")
        elif name in COURT_AMOUNTS:
            cell = court_amount(cell)
        out.append(cell.alias(name))
    return rows.select(*out)


def short_row_report(cells: DataFrame, expected: int = len(COURT_COLUMNS)) -> DataFrame:
    """Data rows with fewer cells than the layout needs, counted per report file."""
    return (
        _data_rows(cells)
        .where(F.size("cells") < expected)
        .groupBy("report_file")
        .agg(F.count(F.lit(1)).alias("short_rows"), F.min(F.size("cells")).alias("fewest_cells"))
    )


# Ordered patterns that find a badge inside an officer name.
NAME_BADGE_PATTERNS = [
    ("PATTERN1", r"#([0-9]{3,4})"),
    ("PATTERN2", r"\s([0-9]{3,4})$"),
    ("PATTERN3", r"([0-9]{4})"),
]


def extract_badges(court: DataFrame) -> DataFrame:
    """Badge from the badge column, else from the first name pattern that matches."""
    col_badge = text.clean("badge_raw")
    name = F.col("officer_name_raw")
    found = [(m, F.nullif(F.regexp_extract(name, p, 1), F.lit(""))) for m, p in NAME_BADGE_PATTERNS]
    badge = F.coalesce(col_badge, *[v for _, v in found])
    method = F.when(col_badge.isNotNull(), "COLUMN")
    for m, v in found:
        method = method.when(v.isNotNull(), m)
    return court.select("report_file", "row_no", badges.pad_to(badge).alias("badge"), method.otherwise("NONE").alias("method"))


RANK_PREFIX = r"^(P\.O\.|PO|SGT\.|SGT|LT\.|LT|DET\.|DET|CAPT\.|CAPT|PEO|SPO)(\s+|$)"


def officer_name_parts(raw) -> F.Column:
    """Struct (initial, last_name) of a court officer name without rank prefix and badge."""
    v = F.upper(text.strip(raw))
    v = F.regexp_replace(v, RANK_PREFIX, "")
    v = text.strip(F.regexp_replace(v, r"\s*#[0-9]+$", ""))
    toks = F.split(v, r"\s+")
    ok = v.isNotNull() & (v != "") & (F.size(toks) >= 2)
    return F.struct(
        F.when(ok, F.substring(F.get(toks, 0), 1, 1)).alias("initial"),
        F.when(ok, F.regexp_replace(F.get(toks, 1), r"\.+$", "")).alias("last_name"),
    )


def split_officer_names(court: DataFrame) -> DataFrame:
    return court.select("report_file", "row_no", officer_name_parts("officer_name_raw").alias("n")).select(
        "report_file", "row_no", "n.initial", "n.last_name"
    )
