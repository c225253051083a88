"""Validation and reconciliation reports, returned as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citewise.functions import amounts, dates, text
from citewise.operators.history import FILE_MONTH
from citewise.tables import small_side


def drop_sentinel_badges(exports: DataFrame) -> DataFrame:
    """Rows per badge reason (KEPT, CIVILIAN, INVALID) and distinct tickets among them."""
    t = text.strip("officer_id")
    reason = (
        F.when(t == "9999", "CIVILIAN")
        .when(t.isNull() | (t == "") | (F.lower(t) == "nan") | t.isin("0", "0000") | (F.length(t) > 6), "INVALID")
        .otherwise("KEPT")
    )
    return exports.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(text.clean("ticket_number")).alias("ticket_count")
    )


def drop_incomplete_rows(tix: DataFrame) -> DataFrame:
    n = text.strip("ticket_number")
    keep = n.isNotNull() & (n != "") & (F.lower(n) != "nan") & (n != "0") & F.col("issue_date").isNotNull()
    return tix.where(keep).select("source_file", "file_row", "ticket_number", "issue_date")


def duplicate_report(tix: DataFrame) -> DataFrame:
    return (
        tix.where(F.col("ticket_number").isNotNull())
        .groupBy("ticket_number")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("source_file")).alias("files"),
            F.count_distinct("issue_date").alias("distinct_dates"),
        )
        .where(F.col("rows") > 1)
        .select("ticket_number", "rows", (F.col("rows") - 1).alias("surplus"), "files", "distinct_dates")
    )


def validate_date_bounds(tix: DataFrame, as_of: str = "2026-01-15") -> DataFrame:
    """Per file: date range, null dates, dates outside the window and outside the file's month."""
    d = F.col("issue_date")
    name = text.file_name("source_file")
    file_ym = F.concat(F.regexp_extract(name, FILE_MONTH, 1), F.lit("_"), F.regexp_extract(name, FILE_MONTH, 2))
    file_ym = F.when(name.rlike(FILE_MONTH), file_ym)
    return tix.groupBy("source_file").agg(
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count_if(d.isNull()).alias("null_dates"),
        F.count_if(d.isNotNull() & ~dates.in_window(d, as_of)).alias("outside_window"),
        F.count_if(d.isNotNull() & ~F.coalesce(F.date_format(d, "yyyy_MM") == file_ym, F.lit(False))).alias("outside_file_month"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: non-null count, null share, distinct values, and whether values look like badges.

    Columns are unpivoted to (column, value) and counted per distinct value, with
    a partial aggregate in each task, so a very common value is combined early.
    """
    cols = df.columns
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])).alias("p")
    ).select("p.*")
    per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("v").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("non_null"),
        F.sum("n").alias("_rows"),
        F.count("v").alias("distinct_values"),
        F.bool_and(F.when(F.col("v").isNotNull(), text.strip("v").rlike(r"^[0-9]{1,4}$"))).alias("_badgey"),
    ).select(
        "column_name", "non_null",
        F.when(F.col("_rows") > 0, 100.0 * (F.col("_rows") - F.col("non_null")) / F.col("_rows")).alias("null_pct"),
        "distinct_values",
        (F.coalesce(F.col("_badgey"), F.lit(False)) & (F.col("non_null") > 0)).alias("looks_like_badge"),
    )


def filter_funnel(rows: DataFrame, year_month_key: int = 202512, bureau: str = "PATROL BUREAU", ticket_type: str = "M") -> DataFrame:
    """How many rows pass each dashboard predicate alone and all together."""
    in_month = F.col("year_month_key") == year_month_key
    in_bureau = F.coalesce(F.upper(text.strip("wg2")) == F.upper(F.lit(bureau.strip())), F.lit(False))
    of_type = F.coalesce(F.col("type") == ticket_type, F.lit(False))
    matched = F.coalesce(F.col("assignment_found"), F.lit(False))
    return rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(in_month).alias("in_month"),
        F.count_if(in_bureau).alias("in_bureau"),
        F.count_if(of_type).alias("of_type"),
        F.count_if(matched).alias("matched"),
        F.count_if(in_month & in_bureau & of_type & matched).alias("all_four"),
    )


def source_overlap(court: DataFrame, tix: DataFrame) -> DataFrame:
    """E-ticket rows whose number also appears in court reports, per file and month."""
    court_numbers = court.select(text.clean("ticket_number").alias("ticket_number")).where(
        F.col("ticket_number").isNotNull()
    ).distinct()
    hits = tix.where(F.col("ticket_number").isNotNull()).join(court_numbers, "ticket_number", "left_semi")
    return hits.groupBy("source_file", "year_month_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ticket_number").alias("distinct_numbers")
    )


def reconcile_raw_vs_staged(raw: DataFrame, staged: DataFrame, roster_dim: DataFrame, year_month_key: int) -> DataFrame:
    """Per badge for one month: raw and staged rows, named staged rows, inactive status.

    ``raw`` holds conformed export rows, ``staged`` the staged fact with display
    names. A badge fails only when the roster marks it INACTIVE, it appears in the
    raw rows, and no staged row of it carries a real name; a count difference is
    reported but does not fail.
    """
    r = raw.where((F.col("year_month_key") == year_month_key) & F.col("badge").isNotNull()).groupBy("badge").agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    named = ~F.coalesce(F.col("officer_display_name").startswith("UNKNOWN"), F.lit(True))
    s = staged.where((F.col("year_month_key") == year_month_key) & F.col("badge").isNotNull()).groupBy("badge").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(named).alias("named_staged_rows"),
        F.count_if(~named).alias("unknown_staged_rows"),
    )
    inactive = roster_dim.where(F.col("roster_status") == "INACTIVE").select("badge", F.lit(True).alias("inactive"))
    j = r.join(s, "badge", "full").join(small_side(inactive), "badge", "left")
    out = j.select(
        F.lit(year_month_key).alias("year_month_key"),
        "badge",
        F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
        F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"),
        F.coalesce("named_staged_rows", F.lit(0)).alias("named_staged_rows"),
        F.coalesce("unknown_staged_rows", F.lit(0)).alias("unknown_staged_rows"),
        F.coalesce("inactive", F.lit(False)).alias("inactive"),
    )
    failed = F.col("inactive") & (F.col("raw_rows") > 0) & (F.col("named_staged_rows") == 0)
    return out.withColumns(
        {
            "row_difference": F.col("staged_rows") - F.col("raw_rows"),
            "status": F.when(failed, "FAIL").when(F.col("staged_rows") != F.col("raw_rows"), "COUNT_DIFFERS").otherwise("OK"),
        }
    )


def _converted(column: str, given: T.DataType, want: T.DataType) -> F.Column:
    """A value as the library itself would read it: text dates in any accepted form, amounts with signs and commas."""
    if isinstance(given, T.StringType) and isinstance(want, T.DateType):
        return dates.parse_date(column)
    if isinstance(given, T.StringType) and isinstance(want, T.DecimalType):
        return amounts.first_number(column)
    return F.col(column).try_cast(want)


def check_schema_conformance(staged: DataFrame, gold: T.StructType) -> DataFrame:
    """Compare a staged table's columns with a gold schema.

    One row per column of either: its status (OK, MISSING, EXTRA, REORDERED,
    RETYPED), both positions and types, and how many values that are not blank fail
    conversion to the gold type. The conversion counts come from one aggregate.
    """
    spark = staged.sparkSession
    actual = {f.name: (i, f.dataType) for i, f in enumerate(staged.schema.fields)}
    expected = {f.name: (i, f.dataType) for i, f in enumerate(gold.fields)}
    shared = [c for c in expected if c in actual]
    fails = {}
    if shared:
        checks = []
        for c in shared:
            want = expected[c][1]
            if want == actual[c][1]:
                checks.append(F.lit(0).cast("bigint").alias(c))
            else:
                checks.append(F.count_if(~text.is_blank(c) & _converted(c, actual[c][1], want).isNull()).alias(c))
        fails = staged.agg(*checks).first().asDict()
    shared_actual_order = [c for c in actual if c in expected]
    rows = []
    for c, (pos, typ) in expected.items():
        if c not in actual:
            rows.append((c, "MISSING", pos, None, typ.simpleString(), None, None))
            continue
        apos, atyp = actual[c]
        if atyp != typ:
            status = "RETYPED"
        elif shared_actual_order.index(c) != shared.index(c):
            status = "REORDERED"
        else:
            status = "OK"
        rows.append((c, status, pos, apos, typ.simpleString(), atyp.simpleString(), int(fails.get(c, 0))))
    for c, (apos, atyp) in actual.items():
        if c not in expected:
            rows.append((c, "EXTRA", None, apos, None, atyp.simpleString(), None))
    schema = (
        "column_name string, status string, expected_position int, actual_position int, "
        "expected_type string, actual_type string, failed_conversions bigint"
    )
    return spark.createDataFrame(rows, schema)


# The export table's columns with the types its text should convert to.
EXPORT_GOLD_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("file_row", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in [
        "ticket_number", "officer_id", "officer_last_name", "officer_first_name", "officer_middle_initial",
    ]]
    + [T.StructField("violation_date", T.DateType()), T.StructField("charge_time", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in [
        "statute", "violation_description", "case_type_code", "case_status_code", "offense_street_name", "warning_flag",
    ]]
    + [T.StructField("penalty", T.DecimalType(18, 2)), T.StructField("court_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in ["make_description"]]
    + [T.StructField("model_year", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ["plate", "plate_state", "parking_note", "jurisdiction_code"]]
    + [T.StructField("loaded_at", T.TimestampType())]
)
