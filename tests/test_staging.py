"""Generic staging steps on hand-built frames and on the court sheets."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from citewise.operators import court, staging
from citewise.plans import inputs


def test_resolve_columns_by_alias_then_keyword(spark):
    df = spark.createDataFrame([(1, "a", "b")], "`Ticket Number` int, `Officer Id` string, `Written Warning Flag` string")
    out = staging.resolve_columns(
        df, {"ticket_number": ["ticket number"], "badge": ["officer id"]}, {"warning_flag": ["warning"]}
    )
    assert out.columns == ["ticket_number", "badge", "warning_flag"]


def test_align_to_schema_orders_casts_and_defaults(spark):
    df = spark.createDataFrame([("7", "x")], "n string, extra string")
    schema = T.StructType([T.StructField("flag", T.BooleanType()), T.StructField("n", T.LongType()),
                           T.StructField("amt", T.DecimalType(18, 2))])
    r = staging.align_to_schema(df, schema, typed_defaults=True).first()
    assert (r.flag, r.n, float(r.amt)) == (False, 7, 0.0)
    assert staging.align_to_schema(df, schema).first().flag is None


def test_sanitize_types(spark):
    df = spark.createDataFrame([("$1,2x3.5", "03/02/2026", "nan"), (None, "junk", "None"), ("inf", None, "ok")],
                               "amt string, d string, t string")
    rows = staging.sanitize_types(df, ["amt"], ["d"], ["t"]).collect()
    assert [(r.amt, r.d, r.t) for r in rows] == [(123.5, dt.date(2026, 3, 2), None), (0.0, None, None), (0.0, None, "ok")]


def test_previous_month_period(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 11, 30), 202511), (dt.date(2025, 12, 1), 202512), (dt.date(2025, 12, 31), 202512), (dt.date(2026, 1, 1), 202601)],
        "issue_date date, year_month_key int",
    )
    got = [r.issue_date for r in staging.filter_period(df, as_of="2026-01-15").orderBy("issue_date").collect()]
    assert got == [dt.date(2025, 12, 1), dt.date(2025, 12, 31)]


def test_footers_are_dropped_null_safely(spark):
    df = spark.createDataFrame(
        [("0417", "A. DOE", "A1"), ("TOTAL", None, None), (None, "Run Date: x", None), ("12345678901", None, None),
         (None, None, "acs1"), (None, None, None)],
        "badge_raw string, officer_name_raw string, ticket_number string",
    )
    assert staging.drop_report_footers(df).count() == 2


def test_header_named_court_rows_match_positional_reading(spark, small):
    cells = inputs.court_cells(spark, small)
    by_name = staging.drop_report_footers(staging.conform_court(staging.promote_header(cells)))
    positional = court.read_court_report(cells)
    cols = positional.columns
    kept = by_name.join(positional.select("report_file", "row_no"), ["report_file", "row_no"], "left_semi").select(*cols)
    assert sorted(kept.collect()) == sorted(positional.collect())


def test_clean_officer_names(spark):
    df = spark.createDataFrame([("p.o. jane o'neil-smith #0417",), ("SGT. JOHN DOE 1234",), ("  ",)], "n string")
    rows = df.select(staging.clean_officer_name(F.col("n")).alias("u"),
                     staging.clean_officer_name(F.col("n"), title_case=True).alias("t")).collect()
    assert [(r.u, r.t) for r in rows] == [("JANE O'NEIL-SMITH", "Jane O'Neil-Smith"), ("JOHN DOE", "John Doe"), (None, None)]


def test_reset_historical_attribution(spark):
    fact = spark.createDataFrame(
        [("H1", True, "AGG", "MULTIPLE OFFICERS", "s", 1), ("E1", False, "PATROL", "J. DOE", "e", 1),
         ("E1", False, "PATROL", "J. DOE", "e", 2), ("C1", False, "X", "Y", "c", 1)],
        "ticket_number string, is_aggregate boolean, wg2 string, officer_display_name string, source_file string, file_row int",
    )
    hist = F.col("is_aggregate")
    out = staging.reset_historical_attribution(fact, hist, ~hist & (F.col("source_file") == "e")).orderBy("ticket_number").collect()
    assert [(r.ticket_number, r.wg2, r.officer_display_name) for r in out] == [
        ("E1", "PATROL", "J. DOE"), ("H1", None, "Historical Data (No Officer Info)"),
    ]


HEADER_SETS = [
    ["Ticket Number", "Officer Id", "Written Warning Flag"],
    [" ticket number ", "TICKET", "Officer Badge Id"],
    ["Warning", "Officer", "Officer Id", "Ticket Number"],
    ["Misc", "Nothing"],
    [],
]


def test_header_names_resolve_per_file_like_frame_columns(spark):
    """Each file's header resolves as a frame with those column names would."""
    aliases = {"ticket_number": ["ticket number", "ticket"], "badge": ["officer id"]}
    words = {"badge": ["badge"], "warning_flag": ["warning"]}
    heads = spark.createDataFrame([(f"f{i}", h) for i, h in enumerate(HEADER_SETS)], "report_file string, _names array<string>")
    got = {}
    for r in staging.resolve_header_names(heads, aliases, words).collect():
        if r.position is not None:
            got.setdefault(r.report_file, {})[r.header] = r.column
    for i, h in enumerate(HEADER_SETS):
        if not h:
            continue
        frame = spark.createDataFrame([tuple(range(len(h)))], ", ".join(f"`c{j}` int" for j in range(len(h)))).toDF(*h)
        renamed = staging.resolve_columns(frame, aliases, words).columns
        want = {old: new for old, new in zip(h, renamed) if old != new}
        assert got.get(f"f{i}", {}) == want, h


def test_header_resolution_reports_method_and_position(spark):
    heads = spark.createDataFrame([("f", ["TICKET", "Badge No.", ""])], "report_file string, _names array<string>")
    rows = {r.column: (r.position, r.header, r.method) for r in staging.resolve_header_names(
        heads, {"ticket_number": ["ticket number", "ticket"], "badge": ["badge number"], "ori": ["ori"]},
        {"badge": ["badge"]},
    ).collect()}
    assert rows == {"ticket_number": (1, "TICKET", "alias"), "badge": (2, "Badge No.", "keyword"), "ori": (None, None, None)}


def test_header_row_falls_back_to_first_row(spark):
    # Made-up sheet rows: file a has a wrapped header on row 2, file b none at all.
    cells = spark.createDataFrame(
        [("a", 0, ["Report"]), ("a", 1, ["x"]), ("a", 2, ["", "OFFICER\nNAME", "", "TICKET"]), ("a", 3, ["1", "J", "0001", "T1"]),
         ("b", 0, ["H1", "H1"]), ("b", 1, ["v1", "v2"])],
        "report_file string, row_no int, cells array<string>",
    )
    heads = {r.report_file: (r._h, r._names) for r in staging.file_headers(cells).collect()}
    assert heads == {"a": (2, ["BADGE", "OFFICER NAME", "ORI", "TICKET"]), "b": (0, ["H1", "H1"])}
    records = {(r.report_file, r.row_no): r.record for r in staging.promote_header(cells).collect()}
    assert records == {("a", 3): {"BADGE": "1", "OFFICER NAME": "J", "ORI": "0001", "TICKET": "T1"}, ("b", 1): {"H1": "v1"}}


def test_court_columns_resolve_by_name_on_every_file(spark, small):
    from citewise.plans import jobs

    src = jobs.resolve_columns(spark, small)
    files = inputs.court_cells(spark, small).select("report_file").distinct().count()
    assert src.count() == files * len(staging.COURT_HEADER_NAMES)
    assert src.where(F.col("position").isNull()).count() == 0


def test_footer_job_drops_footers_and_repeated_headers(spark, small):
    from citewise.plans import jobs

    rows = jobs.drop_report_footers(spark, small)
    assert rows.where(F.col("ticket_number") == "TICKET NUMBER").count() == 0
    assert rows.where(F.col("badge_raw").contains("TOTAL") | F.col("officer_name_raw").contains("Run Date")).count() == 0
    positional = court.read_court_report(inputs.court_cells(spark, small))
    assert rows.count() == positional.count()
