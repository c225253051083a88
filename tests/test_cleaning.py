"""Golden cases for badge, date, amount and name cleaning."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from citewise.functions.badges import normalize_badge
from citewise.operators import conform, court
from tests.rows import export_row, exports


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("trim", ["0083", "83.0", "0#83", "12345", None]),
        ("digits", ["0083", "0830", "0083", "12345", None]),
        ("cut", ["0083", "0083", "0083", "12345", None]),
        ("first_run", ["0083", "0083", "0083", "12345", None]),
        ("numeric", ["0083", "0083", None, "12345", None]),
    ],
)
def test_badge_modes(spark, mode, expected):
    df = spark.createDataFrame([(v,) for v in ["83", "83.0", "#83", "12345", "  "]], "v string")
    got = [r[0] for r in df.select(normalize_badge("v", mode)).collect()]
    assert got == expected


def test_conformed_badge_keeps_digits_only_and_pads(spark):
    ids = ["417", " 417 ", "0417", "417.0", "A12", "0", "0000", "9999", "", None, "12345"]
    df = exports(spark, [export_row(file_row=i, officer_id=v) for i, v in enumerate(ids)])
    got = [r.badge for r in conform.conform_eticket(df).orderBy("file_row").collect()]
    assert got == ["0417", "0417", "0417", None, None, None, "0000", "9999", None, None, "12345"]


def test_dates_try_formats_in_order(spark):
    vals = ["03/02/2026", "2026-03-02", "03-02-2026", "03/02/26", "13/01/2025", "00/00/0000", "N/A", " ", None, "02/30/2025"]
    df = exports(spark, [export_row(file_row=i, violation_date=v) for i, v in enumerate(vals)])
    got = [(r.issue_date, r.parsed_format) for r in conform.parse_dates(df).orderBy("file_row").collect()]
    d = dt.date(2026, 3, 2)
    assert got == [
        (d, "MM/dd/yyyy"), (d, "yyyy-MM-dd"), (d, "MM-dd-yyyy"), (d, "MM/dd/yy"),
        (None, None), (None, None), (None, None), (None, None), (None, None), (None, None),
    ]


def test_fine_and_amount_parsing(spark):
    vals = ["$1,250.50", "85.00", "85.00 USD", "n/a", None, "-12.5", ""]
    df = exports(spark, [export_row(file_row=i, penalty=v) for i, v in enumerate(vals)])
    fines = [r.fine_amount for r in conform.conform_eticket(df).orderBy("file_row").collect()]
    amounts = [r.amount for r in conform.parse_amounts(df).orderBy("file_row").collect()]
    assert fines == [Decimal("1250.50"), Decimal("85.00"), Decimal("85.00"), None, None, Decimal("-12.50"), None]
    assert amounts == [Decimal("1250.50"), Decimal("85.00"), Decimal("85.00"), Decimal("0.00"), Decimal("0.00"),
                       Decimal("-12.50"), Decimal("0.00")]


def test_officer_name_is_joined_parts_without_blanks(spark):
    df = exports(spark, [
        export_row(file_row=1, officer_last_name=" DOE ", officer_first_name="JANE", officer_middle_initial=" "),
        export_row(file_row=2),
    ])
    got = [r.officer_name_raw for r in conform.conform_eticket(df).orderBy("file_row").collect()]
    assert got == ["DOE JANE", None]


def test_split_officer_names_strips_rank_and_badge(spark):
    names = ["P.O. JOHN SMITH", "SGT. A. DOE #0417", "DET JANE ROE", "PO X. NAME #123", "SMITH", None, "PEOPLES JOE"]
    df = spark.createDataFrame([("f", i, n) for i, n in enumerate(names)], "report_file string, row_no int, officer_name_raw string")
    got = [(r.initial, r.last_name) for r in court.split_officer_names(df).orderBy("row_no").collect()]
    assert got == [("J", "SMITH"), ("A", "DOE"), ("J", "ROE"), ("X", "NAME"), (None, None), (None, None), ("P", "JOE")]


def test_calendar_fiscal_year_starts_in_july(spark):
    df = exports(spark, [export_row(file_row=1, violation_date="2025-06-30"), export_row(file_row=2, violation_date="2025-07-01")])
    rows = conform.add_calendar_attributes(conform.tickets(df)).orderBy("file_row").collect()
    assert [(r.fiscal_year, r.fiscal_quarter, r.weekday, r.day_name) for r in rows] == [
        (2024, 4, 1, "Monday"), (2025, 1, 2, "Tuesday"),
    ]


def test_trim_removes_tabs_and_newlines(spark):
    df = exports(spark, [export_row(file_row=1, ticket_number="\tE1\n", officer_id="\t417\r\n")])
    r = conform.conform_eticket(df).first()
    assert (r.ticket_number, r.badge) == ("E1", "0417")


def test_court_report_skips_banners_headers_and_footers(spark):
    header = ["", "OFFICER\nNAME", "", "TICKET\nNUMBER", "ISSUE\nDATE"] + ["H"] * 12
    data = ["417.0", "P.O. A. DOE #0417", "0001", "A1", "03/02/2025", "39:4-98", "M", "PAID", "04/01/2025", "G",
            "04/02/2025", "$1,000.00", "85.00", "33.00", "0", "118.00", "5"]
    rows = [
        ("court/2025_03_ATS.xlsx", 0, ["CITY COURT"]),
        ("court/2025_03_ATS.xlsx", 1, ["ATS SUMMONS REPORT"]),
        ("court/2025_03_ATS.xlsx", 4, header),
        ("court/2025_03_ATS.xlsx", 5, data),
        ("court/2025_03_ATS.xlsx", 6, header),
        ("court/2025_03_ATS.xlsx", 7, data[:12]),
        ("court/2025_03_ATS.xlsx", 8, ["TOTAL", "", "", "99"]),
        ("court/2025_03_ATS.xlsx", 9, ["", "Run Date: 04/05/2025"]),
    ]
    cells = spark.createDataFrame(rows, "report_file string, row_no int, cells array<string>")
    got = court.read_court_report(cells).orderBy("row_no").collect()
    assert [r.row_no for r in got] == [5, 7]
    full = [r for r in got if r.row_no == 5][0]
    assert full.badge_raw == "417.0" and full.issue_date == dt.date(2025, 3, 2)
    assert full.assessed_amount == Decimal("1000.00") and full.city_cost_amount == Decimal("5.00")
    short = [r for r in got if r.row_no == 7][0]
    assert short.assessed_amount == Decimal("1000.00") and short.fine_amount is None
    report = court.short_row_report(cells).collect()
    assert [(r.report_file, r.short_rows) for r in report] == [("court/2025_03_ATS.xlsx", 1)]


def _date_texts():
    # Made-up date texts: every layout with valid and invalid calendar parts, signs, marks and junk.
    import itertools

    years, months, days = ["0000", "1999", "2024", "2025", "2100"], ["00", "01", "02", "12", "13", "+1", "1 "], ["00", "01", "29", "30", "31", "-1"]
    out = set()
    for y, m, d in itertools.product(years, months, days):
        out.update([f"{m}/{d}/{y}", f"{y}-{m}-{d}", f"{m}-{d}-{y}", f"{m}/{d}/{y[2:]}", f" {m}/{d}/{y}\t"])
    out.update(["-2025-01-01", "12025-01-01", "#01/01/2025", "01/01/2025#", "1/2/2025", "2025-1-2", "N/A", "", None])
    return sorted(out, key=str)


def test_date_rewrite_equals_trying_each_format(spark):
    """The one-parse rewrite gives what trying each format behind its shape test gives."""
    from citewise.functions import dates
    from citewise.functions.text import clean

    df = spark.createDataFrame([(v,) for v in _date_texts()], "v string")
    each = F.coalesce(*[d for _, d in dates._attempts(clean(F.col("v")), dates.TICKET_DATE_FORMATS)])
    assert df.where(~each.eqNullSafe(dates.parse_date(F.col("v")))).count() == 0
    assert df.where(dates.parse_date(F.col("v")).isNotNull()).count() > 100
