"""Mixed-grain history: aggregate rows from monthly summaries, gap filling,
windowing, de-duplication, numbering and source unions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citewise.functions import dates, text
from citewise.functions.badges import pad_to
from citewise.functions.sequence import with_sequence

# Statute stamped on aggregate rows, per type.
AGGREGATE_STATUTE = {"M": "39:4-85", "P": "175-10", "C": "MUNICIPAL"}
AGGREGATE_NAME = "MULTIPLE OFFICERS"
AGGREGATE_ORG = "AGGREGATE"

# The staged fact's columns as the dashboards read them, in order.
STAGED_FACT_SCHEMA = T.StructType([
    T.StructField("ticket_number", T.StringType()), T.StructField("ticket_count", T.LongType()),
    T.StructField("is_aggregate", T.BooleanType()), T.StructField("badge", T.StringType()),
    T.StructField("officer_display_name", T.StringType()), T.StructField("officer_name_raw", T.StringType()),
    T.StructField("issue_date", T.DateType()), T.StructField("violation_number", T.StringType()),
    T.StructField("violation_description", T.StringType()), T.StructField("violation_type", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("warning_flag", T.StringType()),
    T.StructField("source_file", T.StringType()), T.StructField("etl_version", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("year_month_key", T.IntegerType()), T.StructField("month_year", T.StringType()),
    T.StructField("team", T.StringType()), T.StructField("wg1", T.StringType()), T.StructField("wg2", T.StringType()),
    T.StructField("wg3", T.StringType()), T.StructField("wg4", T.StringType()), T.StructField("wg5", T.StringType()),
    T.StructField("poss_contract_type", T.StringType()), T.StructField("assignment_found", T.BooleanType()),
    T.StructField("data_quality_score", T.IntegerType()), T.StructField("data_quality_tier", T.StringType()),
    T.StructField("total_paid_amount", T.DecimalType(18, 2)), T.StructField("fine_amount", T.DecimalType(18, 2)),
    T.StructField("cost_amount", T.DecimalType(18, 2)), T.StructField("misc_amount", T.DecimalType(18, 2)),
    T.StructField("processing_timestamp", T.TimestampType()),
])

FACT_COLUMNS = [
    "ticket_number", "issue_date", "year_month_key", "type", "ticket_count", "is_aggregate", "badge", "source_file",
]


def load_monthly_aggregates(summary: DataFrame) -> DataFrame:
    """One weighted aggregate row per valid (type, 'MM-yy' month, positive count) summary line."""
    t = F.upper(text.strip("type_label"))
    start = dates.month_label_start("month_label")
    ok = t.isin("M", "P", "C") & start.isNotNull() & (F.col("ticket_count") > 0)
    ym = dates.month_key(start)
    statute = F.when(t == "M", AGGREGATE_STATUTE["M"]).when(t == "P", AGGREGATE_STATUTE["P"]).otherwise(AGGREGATE_STATUTE["C"])
    return summary.where(ok).select(
        F.concat(F.lit("HIST_AGG_"), ym.cast("string"), F.lit("_"), t, F.lit("_"), F.col("row_no").cast("string")).alias("ticket_number"),
        start.alias("issue_date"),
        ym.alias("year_month_key"),
        t.alias("type"),
        F.col("ticket_count").cast("bigint").alias("ticket_count"),
        F.lit(True).alias("is_aggregate"),
        F.lit(AGGREGATE_ORG).alias("team"),
        F.lit(AGGREGATE_ORG).alias("wg2"),
        F.lit(AGGREGATE_NAME).alias("officer_display_name"),
        F.lit("HISTORICAL_SUMMARY").alias("etl_version"),
        statute.alias("violation_number"),
        F.col("summary_file").alias("source_file"),
        F.col("row_no"),
    )


def one_line_per_month_type(aggregates: DataFrame) -> DataFrame:
    """Where several summary lines count one (month, type), keep the line with the largest row_no."""
    best = aggregates.groupBy("year_month_key", "type").agg(F.max("row_no").alias("row_no"))
    return aggregates.join(best, ["year_month_key", "type", "row_no"], "left_semi")


def detail_rows(tix: DataFrame) -> DataFrame:
    return tix.where(F.col("issue_date").isNotNull()).withColumn("is_aggregate", F.lit(False))


def fill_missing_months(tix: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Ticket detail plus one weighted aggregate row per type for months without detail.

    Detail beats aggregate: a month with any dated ticket takes no aggregate rows,
    so no month is counted twice. The month list is a small distinct aggregate, bounded by the calendar.
    """
    detail = detail_rows(tix)
    # Month keys are yyyymm of parsed dates: at most 12 per calendar year, a bound that needs no
    # counting (a count would scan the fact once more).
    months = F.broadcast(detail.select("year_month_key").distinct())
    fill = one_line_per_month_type(aggregates).join(months, "year_month_key", "left_anti")
    return detail.select(*FACT_COLUMNS).unionByName(
        fill.select(*[c if c != "badge" else F.lit(None).cast("string").alias("badge") for c in FACT_COLUMNS])
    )


def filter_rolling_window(tix: DataFrame, as_of: str = "2026-01-15") -> DataFrame:
    """Tickets dated in the 13 whole months before as_of's month (half-open range).

    The test is one predicate on ``year_month_key``, which every frame here
    derives from ``issue_date`` (0 when it is null), so it equals the date
    range. A table partitioned by month prunes partitions with it, and the
    optimizer copies the date parse into the scan filter only where the key
    refers to it.
    """
    return tix.where(F.col("year_month_key").isin(*dates.window_month_keys(as_of)))


FILE_MONTH = r"^([0-9]{4})_([0-9]{2})_eticket_export"


def file_month_key(source_file="source_file") -> F.Column:
    """yyyymm named by an export file, from the part of its path after the last '/'."""
    name = text.file_name(source_file)
    y = F.regexp_extract(name, FILE_MONTH, 1)
    m = F.regexp_extract(name, FILE_MONTH, 2)
    return F.when(y != "", (F.concat(y, m)).cast("int"))


def scan_window_files(exports: DataFrame, as_of: str = "2026-01-15") -> DataFrame:
    """Rows of the export files named for the 13 window months, whatever their dates.

    A pushable substring test on the path narrows the scan before the exact
    file-name check.
    """
    keys = dates.window_month_keys(as_of)
    pre = F.lit(False)
    for k in keys:
        pre = pre | F.col("source_file").contains(f"{k // 100:04d}_{k % 100:02d}_eticket_export")
    return exports.where(pre).withColumn("year_month_key", file_month_key()).where(
        F.col("year_month_key").isin(*keys)
    )


def month_coverage(tix: DataFrame, aggregates: DataFrame, as_of: str = "2026-01-15") -> DataFrame:
    """Which window months have ticket detail or aggregate counts, and whether all do."""
    spark = tix.sparkSession
    keys = dates.window_month_keys(as_of)
    spine = spark.createDataFrame([(k,) for k in keys], "year_month_key int")
    d = tix.where(F.col("year_month_key").isin(*keys)).groupBy("year_month_key").agg(F.count(F.lit(1)).alias("detail_rows"))
    a = aggregates.where(F.col("year_month_key").isin(*keys)).groupBy("year_month_key").agg(
        F.sum("ticket_count").alias("aggregate_tickets")
    )
    out = spine.join(d, "year_month_key", "left").join(a, "year_month_key", "left").select(
        "year_month_key",
        F.coalesce("detail_rows", F.lit(0)).cast("bigint").alias("detail_rows"),
        F.coalesce("aggregate_tickets", F.lit(0)).cast("bigint").alias("aggregate_tickets"),
    ).withColumn("has_data", (F.col("detail_rows") > 0) | (F.col("aggregate_tickets") > 0))
    # Thirteen rows: the all-months flag is a window over the spine.
    from pyspark.sql import Window

    return out.withColumn("all_present", F.bool_and("has_data").over(Window.partitionBy(F.lit(1))))


EXPAND_CHUNK = 100_000


def expand_counts_to_rows(aggregates: DataFrame, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn each summary count n into n synthetic ticket rows (opt-in).

    Large counts are first cut into chunks that are spread over tasks, so one
    huge count never makes all its rows in a single task.
    """
    base = aggregates.where(F.col("ticket_count") > 0).select(
        "year_month_key", "type", "row_no", F.col("ticket_count").alias("n")
    )
    chunks = base.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / chunk).cast("int"))).alias("chunk")
    ).repartition("year_month_key", "type", "row_no", "chunk")
    rows = chunks.select(
        "*",
        F.explode(
            F.sequence(F.col("chunk") * chunk + 1, F.least(F.col("n"), (F.col("chunk") + 1) * chunk).cast("int"))
        ).alias("i"),
    )
    y = (F.col("year_month_key") / 100).cast("int")
    m = F.col("year_month_key") % 100
    return rows.select(
        F.concat(
            F.lit("HIST_"), F.col("year_month_key").cast("string"), F.lit("_"), F.col("type"), F.lit("_"),
            pad_to(F.col("i").cast("string"), 6), F.lit("_"), F.col("row_no").cast("string"),
        ).alias("ticket_number"),
        F.make_date(y, m, F.lit(15)).alias("issue_date"),
        "type",
        F.lit(1).cast("bigint").alias("ticket_count"),
        F.lit("HISTORICAL_BACKFILL").alias("etl_version"),
    )


def renumber_synthetic_ids(aggregates: DataFrame) -> DataFrame:
    """Reissue aggregate ids from one counter in (month, type, line) order."""
    seq = with_sequence(
        aggregates.select("ticket_number", "year_month_key", "type", "row_no"),
        [F.col("year_month_key"), F.col("type"), F.col("row_no")],
        "position",
    )
    return seq.select("ticket_number", F.concat(F.lit("HIST_"), pad_to(F.col("position").cast("string"), 6)).alias("new_ticket_number"))


def add_record_sequence(exports: DataFrame) -> DataFrame:
    """Gap-free 1..n over all export rows in (source_file, file_row) order."""
    return with_sequence(
        exports.select("source_file", "file_row"), [F.col("source_file"), F.col("file_row")], "record_sequence"
    )


DEDUPE_ORDER = ["loaded_at", "source_file", "file_row"]


def dedupe_tickets(tix: DataFrame, order: list[str] = DEDUPE_ORDER) -> DataFrame:
    """One row per non-null ticket number (the first by ``order``); null numbers all stay.

    The choice is a min over a struct whose leading fields are the ordering keys,
    an aggregate with a partial step per task, so a number repeated many times is
    reduced before the shuffle.
    """
    rest = [c for c in tix.columns if c not in order]
    numbered = tix.where(F.col("ticket_number").isNotNull())
    firsts = numbered.groupBy(F.col("ticket_number").alias("_tn")).agg(
        F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_first")
    ).select("_first.*")
    return firsts.select(*tix.columns).unionByName(tix.where(F.col("ticket_number").isNull()))


def restatement_history(tix: DataFrame) -> DataFrame:
    """How each month's ticket total grew from one monthly report to the next.

    Reports are dated the first of every month from the first one after the
    earliest load to the first one after the latest, and cover the 13 months before
    them. A ticket row is counted from the first report that is dated after its
    load and covers its month, as new if it is the row that ``dedupe_tickets`` keeps
    and as repeated otherwise. Undated rows are left out.

    Rows are reduced to counts per month and first report before anything is
    joined, so every later step works on a few hundred rows.
    """
    rows = tix.select("ticket_number", "issue_date", *DEDUPE_ORDER)
    after_load = lambda c: F.add_months(F.trunc(c, "MM"), 1)
    loads = rows.agg(after_load(F.min("loaded_at")).alias("first"), after_load(F.max("loaded_at")).alias("last")).where("first is not null")
    reports = loads.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("report_date"))
    back = F.sequence(F.add_months("report_date", -13), F.add_months("report_date", -1), F.expr("interval 1 month"))
    covered = reports.select("report_date", F.explode(back).alias("month"))

    def counted(frame: DataFrame, name: str) -> DataFrame:
        dated = frame.where(F.col("issue_date").isNotNull())
        first_report = F.greatest(after_load("loaded_at"), F.add_months(F.trunc("issue_date", "MM"), 1))
        return dated.groupBy(F.trunc("issue_date", "MM").alias("month"), first_report.alias("report_date")).agg(F.count("*").alias(name))

    counts = covered.join(counted(rows, "_all"), ["month", "report_date"], "left").join(counted(dedupe_tickets(rows), "_kept"), ["month", "report_date"], "left")
    so_far = Window.partitionBy("month").orderBy("report_date")
    added, new = F.coalesce("_all", F.lit(0)), F.coalesce("_kept", F.lit(0))
    total = F.sum(added).over(so_far)
    return counts.select(
        "report_date", dates.month_key("month").alias("year_month_key"), total.alias("tickets"),
        F.when(F.row_number().over(so_far) > 1, total - added).alias("previous_tickets"),
        new.alias("new_tickets"), (added - new).alias("repeated_tickets"),
    )


def cutover_union(court: DataFrame, tix: DataFrame, as_of: str = "2026-01-15", cutover: str = "2025-03-01") -> DataFrame:
    """Court tickets before the cutover and e-tickets from it on, inside the window."""
    cut = F.lit(cutover).cast("date")
    from citewise.functions.badges import badge_key

    c = court.where(dates.in_window("issue_date", as_of) & (F.col("issue_date") < cut)).select(
        F.lit("COURT").alias("source"), F.col("report_file").alias("origin"), F.col("row_no").alias("origin_row"),
        text.clean("ticket_number").alias("ticket_number"), badge_key("badge_raw").alias("badge"),
        "issue_date", F.upper(text.strip("type")).alias("type"),
    )
    e = tix.where(dates.in_window("issue_date", as_of) & (F.col("issue_date") >= cut)).select(
        F.lit("ETICKET").alias("source"), F.col("source_file").alias("origin"), F.col("file_row").alias("origin_row"),
        "ticket_number", "badge", "issue_date", "type",
    )
    return c.unionByName(e)


def union_sources(tix: DataFrame, court: DataFrame, aggregates: DataFrame) -> DataFrame:
    """E-ticket, court and aggregate rows stacked by column name; absent columns are null."""
    e = tix.select(
        F.lit("ETICKET").alias("data_source"), "ticket_number", "badge", "issue_date", "type",
        "ticket_count", "fine_amount",
    )
    c = court.select(
        F.lit("COURT").alias("data_source"), "ticket_number", F.col("badge_raw").alias("badge"), "issue_date", "type",
        F.lit(1).cast("bigint").alias("ticket_count"), "fine_amount", "total_paid_amount",
    )
    a = aggregates.select(F.lit("AGGREGATE").alias("data_source"), "ticket_number", "issue_date", "type", "ticket_count")
    return e.unionByName(c, allowMissingColumns=True).unionByName(a, allowMissingColumns=True).select(
        "data_source", "ticket_number", "badge", "issue_date", "type", "ticket_count", "fine_amount", "total_paid_amount"
    )
