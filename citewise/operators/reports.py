"""Report tables: weighted measures, trends, pivots, revenue and leaderboards.

Totals sum ``ticket_count`` (one fact row may stand for many tickets); audits
that count rows say so.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citewise.functions import dates, text
from citewise.functions.amounts import MONEY
from citewise.functions.sequence import with_sequence
from citewise.operators.history import filter_rolling_window
from citewise.tables import stable

TYPES = ("M", "P", "C")


def _one_group() -> Window:
    """A window over an already-aggregated, small result (months, types or files)."""
    return Window.partitionBy(F.lit(1))


def _weighted(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("ticket_count"))), F.lit(0)).cast("bigint")


def monthly_trend(fact: DataFrame, ticket_type: str = "M", as_of: str = "2026-01-15") -> DataFrame:
    """Weighted total per window month and grain for one ticket type."""
    rows = filter_rolling_window(fact.where(F.col("type") == ticket_type), as_of)
    g = rows.groupBy("year_month_key", "is_aggregate").agg(F.sum("ticket_count").cast("bigint").alias("total"))
    start = F.make_date((F.col("year_month_key") / 100).cast("int"), F.col("year_month_key") % 100, F.lit(1))
    return g.withColumn("period_label", F.date_format(start, "MMM yyyy"))


def ticket_measures(fact: DataFrame) -> DataFrame:
    return fact.groupBy("year_month_key").agg(
        F.sum("ticket_count").cast("bigint").alias("total_tickets"),
        _weighted(F.col("type") == "M").alias("moving"),
        _weighted(F.col("type") == "P").alias("parking"),
        _weighted(F.col("type") == "C").alias("special_complaints"),
    )


def period_measures(fact: DataFrame, as_of: str = "2025-12-20") -> DataFrame:
    """Month-to-date weighted tickets per type and the same span one month earlier."""
    a = F.lit(as_of).cast("date")
    cur_start = F.trunc(a, "MM")
    prev_start = F.add_months(cur_start, -1)
    prev_end = F.add_months(a, -1)
    d = F.col("issue_date")
    spark = fact.sparkSession
    types = spark.createDataFrame([(t,) for t in TYPES], "type string")
    g = fact.where(d.between(prev_start, a)).groupBy("type").agg(
        _weighted(d.between(cur_start, a)).alias("current_month"),
        _weighted(d.between(prev_start, prev_end)).alias("previous_month"),
    )
    return types.join(g, "type", "left").select(
        "type",
        F.coalesce("current_month", F.lit(0)).cast("bigint").alias("current_month"),
        F.coalesce("previous_month", F.lit(0)).cast("bigint").alias("previous_month"),
    )


def same_text(c, value: str) -> F.Column:
    """Case- and padding-insensitive text comparison (bureau names vary in case)."""
    return F.upper(text.strip(c)) == F.upper(F.lit(value.strip()))


def bureau_type_counts(rows: DataFrame, bureau: str = "PATROL BUREAU", year_month_key: int = 202512) -> DataFrame:
    """Moving, parking and combined rows for one bureau in one month; always one row."""
    sel = rows.where((F.col("year_month_key") == year_month_key) & same_text("wg2", bureau))
    g = sel.agg(F.count_if(F.col("type") == "M").alias("moving"), F.count_if(F.col("type") == "P").alias("parking"))
    return g.select(
        F.lit(bureau).alias("bureau"), F.lit(year_month_key).alias("year_month_key"),
        "moving", "parking", (F.col("moving") + F.col("parking")).alias("combined"),
    )


def officer_type_pivot(rows: DataFrame) -> DataFrame:
    """Per officer and unit: non-null ticket numbers of type M and P, zero-filled."""
    return (
        rows.where(F.col("badge").isNotNull())
        .groupBy("badge", "officer_display_name", "wg2", "wg3")
        .agg(
            F.count(F.when(F.col("type") == "M", F.col("ticket_number"))).alias("m"),
            F.count(F.when(F.col("type") == "P", F.col("ticket_number"))).alias("p"),
        )
    )


def badge_type_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("badge", "officer_display_name", "type").agg(F.count(F.lit(1)).alias("row_count"))


def _round_money(c) -> F.Column:
    return F.round(c, 2).cast(MONEY)


def officer_performance(court_rows: DataFrame) -> DataFrame:
    """Per court officer: tickets, paid revenue, moving and parking counts and ratios."""
    t = F.upper(text.strip("type"))
    g = court_rows.where(F.col("badge").isNotNull()).groupBy("badge").agg(
        F.min("officer_display_name").alias("officer_display_name"),
        F.count(F.lit(1)).alias("tickets"),
        F.coalesce(F.sum("total_paid_amount"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count_if(t == "M").alias("moving"),
        F.count_if(t == "P").alias("parking"),
    )
    return g.select(
        "badge", "officer_display_name", "tickets", "revenue", "moving", "parking",
        _round_money(F.col("revenue") / F.col("tickets")).alias("revenue_per_ticket"),
        F.round(F.col("moving").cast("decimal(20,0)") * 100 / F.col("tickets"), 1).cast("double").alias("moving_pct"),
    )


def top_officer_revenue(performance: DataFrame) -> DataFrame:
    """Revenue of the officer with the most court tickets (ties: smaller badge)."""
    top = performance.orderBy(F.col("tickets").desc(), F.col("badge").asc()).limit(1)
    return top.select("badge", "tickets", "revenue")


def revenue_by_org(court_rows: DataFrame) -> DataFrame:
    """Paid revenue and actions by division, bureau, unit and sub-unit, with subtotals."""
    g = court_rows.rollup("wg1", "wg2", "wg3", "wg4").agg(
        F.coalesce(F.sum("total_paid_amount"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("actions"),
        F.grouping_id().alias("_gid"),
    )
    level = F.lit(4) - F.bit_count(F.col("_gid"))
    return g.select(
        level.cast("int").alias("level"), "wg1", "wg2", "wg3", "wg4", "revenue", "actions",
        F.when(F.col("actions") == 0, F.lit(0).cast(MONEY))
        .otherwise(_round_money(F.col("revenue") / F.col("actions"))).alias("revenue_per_action"),
    )


def bureau_fine_stats(court_rows: DataFrame, bureau: str = "TRAFFIC BUREAU") -> DataFrame:
    """Per ticket type within one bureau: actions, officers, fines, and bureau totals."""
    sel = court_rows.where(same_text("wg2", bureau)).withColumn("_type", F.upper(text.strip("type")))
    g = sel.groupBy(F.col("_type").alias("type")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("badge").alias("officers"),
        F.coalesce(F.sum("fine_amount"), F.lit(0)).cast(MONEY).alias("total_fine"),
    )
    w = _one_group()
    return g.select(
        "type", "actions", "officers", "total_fine",
        (F.col("total_fine").cast("double") / F.col("actions")).alias("avg_fine"),
        F.when(F.col("officers") > 0, F.col("total_fine").cast("double") / F.col("officers")).alias("fine_per_officer"),
        F.sum("actions").over(w).alias("bureau_actions"),
        F.sum("total_fine").over(w).cast(MONEY).alias("bureau_total_fine"),
    )


VALUE_DIMENSIONS = ("type", "source_file", "is_aggregate")


def value_distribution(fact: DataFrame, dimension: str = "type") -> DataFrame:
    if dimension not in VALUE_DIMENSIONS:
        raise ValueError(f"dimension must be one of {VALUE_DIMENSIONS}")
    g = fact.groupBy(F.col(dimension).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("ticket_count").cast("bigint").alias("tickets")
    )
    return g.withColumn("share_pct", 100.0 * F.col("tickets") / F.sum("tickets").over(_one_group()))


def source_coverage(tix: DataFrame) -> DataFrame:
    """Per export file: rows, distinct tickets, surplus repeats, date range, months covered."""
    return tix.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticket_number").alias("distinct_tickets"),
        (F.count("ticket_number") - F.count_distinct("ticket_number")).alias("duplicates"),
        F.min("issue_date").alias("first_date"),
        F.max("issue_date").alias("last_date"),
        F.array_sort(F.collect_set(F.when(F.col("year_month_key") != 0, F.col("year_month_key")))).alias("months"),
    )


def activity_by_period(tix: DataFrame, grain: str = "month") -> DataFrame:
    if grain not in ("month", "day"):
        raise ValueError("grain must be 'month' or 'day'")
    d = F.col("issue_date")
    start = F.trunc(d, "MM") if grain == "month" else d
    return tix.where(d.isNotNull()).groupBy(start.alias("period_start")).agg(F.count(F.lit(1)).alias("rows"))


def run_summary(rows: DataFrame) -> DataFrame:
    """One record describing a staging run."""
    return rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("issue_date").alias("first_date"),
        F.max("issue_date").alias("last_date"),
        F.count_distinct("badge").alias("distinct_officers"),
        F.count_if(F.col("officer_match_quality") == "DIRECT_BADGE").alias("matched_rows"),
        F.count_if(F.col("officer_match_quality") == "NO_MATCH").alias("unmatched_rows"),
        F.count_if(F.col("type") == "M").alias("moving_rows"),
        F.count_if(F.col("type") == "P").alias("parking_rows"),
        F.count_if(F.col("type") == "C").alias("complaint_rows"),
        F.count_if(F.col("name_format_anomaly")).alias("name_anomalies"),
        F.avg("data_quality_score").alias("mean_quality_score"),
    )


def revenue_summary(court: DataFrame) -> DataFrame:
    """Court revenue report in one row.

    One aggregate per badge (null badge included) carries every partial sum
    and count, with a partial step per task; the one-row report is a second,
    global aggregate over those per-badge rows. The court rows are read once.
    """
    paid = F.col("total_paid_amount")
    per_badge = court.groupBy("badge_raw").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(paid).alias("_paid_sum"),
        F.count(paid).alias("_paid_n"),
        F.max(paid).alias("_paid_max"),
        F.sum(F.when(F.col("status") == "ACTI", paid)).alias("_active"),
        F.count_if(F.col("ticket_number").isNull()).alias("_no_ticket"),
        F.count_if(F.col("issue_date").isNull()).alias("_no_date"),
        F.count_if(paid.isNull()).alias("_no_amount"),
    )
    badged = F.col("badge_raw").isNotNull()
    with_badge = F.sum(F.when(badged, F.col("n")))
    badges = F.count_if(badged)
    paid_n = F.sum("_paid_n")
    return per_badge.agg(
        F.min_by(F.when(badged, F.col("badge_raw")), F.when(badged, F.struct(-F.col("n"), F.col("badge_raw"))))
        .alias("most_active_badge"),
        F.when(badges > 0, with_badge / badges).alias("mean_tickets_per_officer"),
        F.when(paid_n > 0, F.sum("_paid_sum").cast("double") / paid_n).alias("mean_revenue_per_ticket"),
        F.max("_paid_max").alias("max_revenue_per_ticket"),
        F.sum("_active").cast(MONEY).alias("active_revenue"),
        F.coalesce(F.sum("_no_ticket"), F.lit(0)).alias("missing_ticket_numbers"),
        F.coalesce(F.sum("_no_date"), F.lit(0)).alias("missing_dates"),
        F.coalesce(F.sum("_no_amount"), F.lit(0)).alias("missing_amounts"),
    )


def growth_and_seasonality(fact: DataFrame) -> DataFrame:
    """Year-over-year growth per month, three peak calendar months, quarter averages."""
    d = F.col("issue_date")
    m = fact.where(d.isNotNull()).groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.sum("ticket_count").cast("bigint").alias("total")
    )
    prior = m.select((F.col("year") + 1).alias("year"), "month", F.col("total").alias("prior_year_total"))
    peaks = m.groupBy("month").agg(F.sum("total").alias("_all")).select(
        "month", F.row_number().over(Window.orderBy(F.col("_all").desc(), F.col("month"))).alias("_r")
    ).where(F.col("_r") <= 3).select("month", F.col("_r").cast("int").alias("peak_rank"))
    j = m.join(prior, ["year", "month"], "left").join(peaks, "month", "left")
    q = F.ceil(F.col("month") / 3)
    return j.select(
        "year", "month", "total", "prior_year_total",
        F.when(F.col("prior_year_total") > 0, 100.0 * (F.col("total") - F.col("prior_year_total")) / F.col("prior_year_total")).alias("growth_pct"),
        "peak_rank",
        F.avg("total").over(Window.partitionBy("year", q)).alias("quarter_avg"),
    )


def code_prefix_profile(exports: DataFrame, samples: int = 5) -> DataFrame:
    """Count, share and the smallest sample codes per first character of the statute.

    Samples come from a ranked window limited to ``samples`` per prefix, which
    Spark trims before the shuffle, so a common prefix never gathers all its codes.
    """
    s = text.clean("statute")
    codes = exports.where(s.isNotNull()).select(F.substring(s, 1, 1).alias("prefix"), s.alias("code"))
    counts = codes.groupBy("prefix").agg(F.count(F.lit(1)).alias("rows"))
    distinct = codes.distinct()
    top = distinct.withColumn("_r", F.row_number().over(Window.partitionBy("prefix").orderBy("code"))).where(
        F.col("_r") <= samples
    )
    picked = top.groupBy("prefix").agg(F.array_sort(F.collect_list("code")).alias("samples"))
    return counts.join(picked, "prefix").select(
        "prefix", "rows", (100.0 * F.col("rows") / F.sum("rows").over(_one_group())).alias("share_pct"), "samples"
    )


def period_captions(fact: DataFrame) -> DataFrame:
    """Caption of each type's latest month: 'MMMM yyyy: total'."""
    per_month = fact.where(F.col("type").isin(*TYPES)).groupBy("type", "year_month_key").agg(
        F.sum("ticket_count").cast("bigint").alias("total")
    )
    latest = per_month.groupBy("type").agg(F.max_by(F.struct("year_month_key", "total"), "year_month_key").alias("l"))
    start = F.make_date((F.col("l.year_month_key") / 100).cast("int"), F.col("l.year_month_key") % 100, F.lit(1))
    return latest.select(
        "type",
        F.col("l.year_month_key").alias("latest_month_key"),
        F.col("l.total").alias("total"),
        F.concat(F.date_format(start, "MMMM yyyy"), F.lit(": "), F.format_number(F.col("l.total"), 0)).alias("caption"),
    )


def attributable(df: DataFrame, bureau: str | None = None) -> DataFrame:
    """Ticket-level rows with a real officer (not aggregate, not unknown), optionally one bureau."""
    name = F.col("officer_display_name")
    wg2 = F.col("wg2")
    keep = (
        ~text.is_blank(name) & ~name.startswith("UNKNOWN") & (name != "MULTIPLE OFFICERS")
        & ~text.is_blank(wg2) & (F.upper(text.strip(wg2)) != "AGGREGATE")
    )
    if "is_aggregate" in df.columns:
        keep = keep & ~F.coalesce(F.col("is_aggregate"), F.lit(False))
    if bureau is not None:
        keep = keep & same_text(wg2, bureau)
    return df.where(keep)


def top_officers_latest_month(rows: DataFrame, ticket_type: str = "M", k: int = 5) -> DataFrame:
    """The k officers with most tickets of a type in the latest month that has any.

    Tickets are counted per (officer, month) in one pass; the latest month is then
    found on that small grouped result, so the fact is scanned once.
    """
    sel = attributable(rows.where((F.col("type") == ticket_type) & F.col("issue_date").isNotNull()))
    g = sel.groupBy("badge", "officer_display_name", "wg2", "year_month_key").agg(F.count(F.lit(1)).alias("tickets"))
    in_month = g.join(F.broadcast(g.agg(F.max("year_month_key").alias("year_month_key"))), "year_month_key")
    order = [F.col("tickets").desc(), "badge", "officer_display_name", "wg2"]
    top = in_month.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "badge", "officer_display_name", "wg2", "year_month_key", "tickets",
    )


def top_officers_by_type(rows: DataFrame, bureau: str = "PATROL BUREAU", as_of: str = "2026-01-15", k: int = 10) -> DataFrame:
    """Top k officers for each of moving and parking in one bureau over the window.

    The per-type rank filter lets Spark keep only k rows per type before the final sort.
    """
    sel = filter_rolling_window(rows, as_of).where(
        same_text("wg2", bureau) & F.col("badge").isNotNull() & F.col("type").isin("M", "P")
    )
    g = sel.groupBy("type", "badge").agg(F.count(F.lit(1)).alias("tickets"))
    r = F.row_number().over(Window.partitionBy("type").orderBy(F.col("tickets").desc(), "badge"))
    return g.select("type", r.cast("int").alias("rank"), "badge", "tickets").where(F.col("rank") <= k)


def leaderboard_text(rows: DataFrame, ticket_type: str = "M", k: int = 5) -> DataFrame:
    """Department-wide top k matched officers, ties at k kept, as 'name (bureau): n' lines."""
    sel = rows.where((F.col("officer_match_quality") == "DIRECT_BADGE") & (F.col("type") == ticket_type))
    g = sel.groupBy("badge").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("officer_display_name").alias("_name"),
        F.min("wg2").alias("bureau"),
    )
    name = text.strip(F.regexp_replace("_name", r" #[0-9]+|\([0-9]+\)", ""))
    ranked = g.select(
        "badge", "n", "bureau", name.alias("name"),
        F.rank().over(Window.orderBy(F.col("n").desc())).alias("_rank"),
    ).where(F.col("_rank") <= k)
    line = F.concat(F.col("name"), F.lit(" ("), F.coalesce("bureau", F.lit("")), F.lit("): "), F.col("n").cast("string"))
    items = ranked.select(F.struct((-F.col("n")).alias("o1"), F.col("name").alias("o2"), F.col("badge").alias("o3"), line.alias("line")).alias("s"))
    return items.agg(F.array_sort(F.collect_list("s")).alias("a")).select(
        F.array_join(F.transform("a", lambda s: s["line"]), "\n").alias("leaderboard"),
        F.size("a").cast("int").alias("officers"),
    )


def busiest_periods_and_files(fact: DataFrame, exports: DataFrame, k: int = 5) -> DataFrame:
    months = fact.groupBy("year_month_key").agg(F.sum("ticket_count").cast("bigint").alias("value"))
    top = months.orderBy(F.col("value").desc(), "year_month_key").limit(k).select(
        F.lit("MONTH").alias("kind"),
        F.row_number().over(Window.orderBy(F.col("value").desc(), "year_month_key")).cast("int").alias("rank"),
        F.col("year_month_key").cast("string").alias("label"), "value",
    )
    files = exports.groupBy("source_file").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("FILE").alias("kind"),
        F.row_number().over(Window.orderBy(F.col("value").desc(), "source_file")).cast("int").alias("rank"),
        F.col("source_file").alias("label"), "value",
    )
    return top.unionByName(files)


def audit_listings(flipped: DataFrame) -> DataFrame:
    """Role-rule flips numbered by date (nulls last), officer, ticket, then source position."""
    order = [
        F.col("issue_date").asc_nulls_last(), F.col("officer_display_name").asc_nulls_first(),
        F.col("ticket_number").asc_nulls_first(), F.col("source_file"), F.col("file_row"),
    ]
    seq = with_sequence(flipped, order, "position")
    return seq.select("position", "issue_date", "officer_display_name", "ticket_number", "badge", "type_before", "type")


def window_months(spark, as_of: str) -> DataFrame:
    return spark.createDataFrame([(k,) for k in dates.window_month_keys(as_of)], "year_month_key int")


def baseline_variance(fact: DataFrame, as_of: str = "2026-01-15") -> DataFrame:
    """Window months' weighted totals against a flat baseline (their mean, truncated)."""
    spine = window_months(fact.sparkSession, as_of)
    keys = dates.window_month_keys(as_of)
    g = fact.where(F.col("year_month_key").isin(*keys)).groupBy("year_month_key").agg(
        F.sum("ticket_count").alias("actual")
    )
    j = spine.join(g, "year_month_key", "left").select(
        "year_month_key", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual")
    )
    j = j.withColumn("baseline", F.floor(F.sum("actual").over(_one_group()) / 13).cast("bigint"))
    diff = F.col("actual") - F.col("baseline")
    j = j.withColumn("diff", diff)
    dcol = F.col("diff")
    return j.select(
        "year_month_key", "actual", "baseline", "diff",
        F.when(F.col("baseline") != 0, 100.0 * dcol / F.col("baseline")).alias("diff_pct"),
        F.when(dcol > 1000, "+++").when(dcol > 500, "++").when(dcol > 0, "+").when(dcol < 0, "-").otherwise("=").alias("marker"),
        F.when(F.abs(dcol) <= 200, "OK").when(dcol > 0, "HIGH").otherwise("LOW").alias("status"),
        F.when(dcol > 500, dcol - 500).otherwise(0).cast("bigint").alias("excess"),
    )


def explain_month_difference(tickets: DataFrame, month: int = 202512, base_month: int = 202412, share: float = 0.01) -> DataFrame:
    """Which bureaus, types and officers account for the difference between two months' tickets.

    From officers up to all tickets, a group is listed if what it adds to the difference,
    without the groups listed inside it, is at least ``share`` of the base month's tickets.
    What stays below that counts for the group around it, so the parts (own_part) add up
    to the whole difference. The row of all tickets (level 0) is always there.
    """
    keys = ["wg2", "type", "badge"]
    in_month, in_base = (F.count_if(F.col("year_month_key") == key) for key in (month, base_month))
    groups = tickets.where(F.col("year_month_key").isin(month, base_month)).groupBy(*keys).agg(
        in_month.alias("tickets"), in_base.alias("base_tickets")
    )
    groups = stable(groups.withColumn("own_part", F.col("tickets") - F.col("base_tickets")))
    least = groups.agg(F.coalesce(F.sum("base_tickets"), F.lit(0)) * F.lit(Decimal(str(share)))).scalar()
    levels = []
    for level in (3, 2, 1, 0):
        listed = F.abs("own_part") >= least if level else F.lit(True)
        unused = [F.lit(None).cast("string").alias(k) for k in keys[level:]]
        levels.append(groups.where(listed).select(
            F.lit(level).alias("level"), *keys[:level], *unused, "tickets", "base_tickets",
            (F.col("tickets") - F.col("base_tickets")).alias("difference"), "own_part",
        ))
        if level:
            left = F.when(listed, 0).otherwise(F.col("own_part"))
            sums = {"tickets": F.col("tickets"), "base_tickets": F.col("base_tickets"), "own_part": left}
            groups = groups.groupBy(*keys[: level - 1]).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for n, c in sums.items()))
    return reduce(DataFrame.unionByName, levels)


DEFAULT_CONTROL_TOTALS = {"M": 565, "P": 3000, "C": 40}


def control_totals(fact: DataFrame, expected: dict[str, int] | None = None) -> DataFrame:
    exp = expected or DEFAULT_CONTROL_TOTALS
    spark = fact.sparkSession
    want = spark.createDataFrame(list(exp.items()), "type string, expected bigint")
    got = fact.groupBy("type").agg(F.sum("ticket_count").alias("actual"))
    j = want.join(got, "type", "left").select(
        "type", "expected", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual")
    )
    return j.select("*", (F.col("actual") - F.col("expected")).alias("difference")).withColumn(
        "passed", F.col("difference") == 0
    )
