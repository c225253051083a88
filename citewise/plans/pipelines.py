"""End-to-end staging jobs. Each is one lazy DataFrame chain; step order is
part of the result, so each pipeline is checked as a whole."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewise import tables as t
from citewise.functions import dates, text
from citewise.functions.amounts import MONEY
from citewise.functions.badges import badge_key
from citewise.operators import classify, conform, court, dfr, history, overrides, quality, roster
from citewise.plans import publish
from citewise.plans.inputs import aggregates, exports, roster_dim
from citewise.plans.names import score_name_agreement
from citewise.tables import stable

ETL_VERSION = "CITEWISE_ETICKET_1"


def staged_tickets(
    spark: SparkSession, path: str, as_of: str = "2026-01-15", run_ts: str = "2026-03-01 06:00:00",
    months: list[int] | None = None, window_dates: bool = False, dedupe: bool = False, gather_months: bool = False,
) -> DataFrame:
    """The production staging chain as one lazy plan.

    Window export files (by file name), keep usable officer ids, conform, join
    the roster, apply static overrides, score last-name agreement, classify,
    score, flag, apply dated overrides, stamp lineage, apply the role rule, and
    add aggregate rows for window months without detail. ``months`` narrows the
    file months; ``window_dates`` also filters rows by date and ``dedupe`` keeps
    one row per ticket number (both off in production). ``gather_months`` brings
    each month's rows together before they are classified, for a partitioned write.
    """
    rdim = roster_dim(spark, path)
    files = history.scan_window_files(exports(spark, path), as_of)
    if months is not None:
        files = files.where(F.col("year_month_key").isin(*months))
    files = files.drop("year_month_key")
    valid_id = text.strip("officer_id")
    usable = files.where(valid_id.rlike(r"^[0-9]+$") & (valid_id != "0"))
    tix = conform.tickets(usable)
    if window_dates:
        tix = history.filter_rolling_window(tix, as_of)
    if dedupe:
        tix = history.dedupe_tickets(tix)
    attributed = overrides.apply_static_overrides(roster.enrich(tix, rdim), t.read_table(spark, path, t.STATIC_OVERRIDES))
    audited = score_name_agreement(attributed)
    if gather_months:
        audited = audited.hint("rebalance", "year_month_key")
    scored = quality.completeness(audited).withColumns(
        {
            "violation_category": classify.statute_category("statute"),
            "name_format_anomaly": F.coalesce(F.col("officer_last_name").rlike(r"\s"), F.lit(False)),
            "year": F.year("issue_date"),
            "month": F.month("issue_date"),
            "month_year": F.date_format("issue_date", "MM-yy"),
        }
    )
    windows = overrides.apply_dated_overrides(scored, t.read_table(spark, path, t.DATED_OVERRIDES))
    stamped = windows.withColumns(
        {
            "data_source": F.concat(F.lit("ETICKET_"), F.upper(F.regexp_replace(text.file_name("source_file"), r"\.[^.]*$", ""))),
            "etl_version": F.lit(ETL_VERSION),
            "processing_timestamp": F.lit(run_ts).cast("timestamp"),
            "is_aggregate": F.lit(False),
        }
    )
    ruled = classify.role_rule(stamped)
    window_keys = months or dates.window_month_keys(as_of)
    agg = history.one_line_per_month_type(aggregates(spark, path)).where(F.col("year_month_key").isin(*window_keys))
    # Attribution changes neither rows nor dates, so the exported dates tell the months with detail. Each different
    # text is parsed once; written first, as the optimizer would otherwise move the parsing back to every row.
    detail = tix
    if not (window_dates or dedupe):
        exported = stable(usable.select("violation_date").distinct())
        detail = exported.select(dates.parse_date("violation_date").alias("issue_date")).withColumn("year_month_key", dates.month_key("issue_date"))
    # Month keys are yyyymm of a parsed date: at most 12 per calendar year (under 120,000 in all), so the
    # broadcast is bounded by the calendar, and counting them first would cost a second scan of the fact.
    detail_months = F.broadcast(detail.where(F.col("issue_date").isNotNull()).select("year_month_key").distinct())
    gaps = agg.join(detail_months, "year_month_key", "left_anti").drop("row_no").withColumns(
        {"etl_version": F.lit("HISTORICAL_SUMMARY"), "processing_timestamp": F.lit(run_ts).cast("timestamp"),
         "data_source": F.lit("MONTHLY_SUMMARY")}
    )
    return ruled.unionByName(gaps, allowMissingColumns=True)


# Checks that a published mixed-grain fact must pass. Missing and repeated ticket numbers occur in production and are only reported.
PUBLISHING_CHECKS = ("not_empty", "future_dates", "bad_badge_length", "negative_fines")


def failed_checks(run_ts: str) -> Callable[[DataFrame], list[str]]:
    """The publishing checks that a staged table fails, given the time of the run."""

    def failing(staged: DataFrame) -> list[str]:
        gates = quality.quality_gates(staged, as_of=run_ts[:10])
        return [r["check"] for r in gates.where(~F.col("passed") & F.col("check").isin(*PUBLISHING_CHECKS)).collect()]

    return failing


def stage_tickets(
    spark: SparkSession, path: str, as_of: str = "2026-01-15", run_ts: str = "2026-03-01 06:00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Stage, publish as a new version, append new drone-patrol log rows; returns the published fact."""
    out = out_dir or publish.output_root(spark)
    fact = staged_tickets(spark, path, as_of, run_ts, gather_months=True)
    table_dir = f"{out}/staged_tickets"
    vpath = publish.publish_snapshot(fact, table_dir, publish.version_name(run_ts), checks=failed_checks(run_ts), gathered=True)
    published = spark.read.parquet(vpath)
    log_dir = f"{out}/patrol_log"
    publish.seed_once(t.read_table(spark, path, t.PATROL_LOG), log_dir)
    log_rows = dfr.project_dfr_log(published.where(dfr.is_dfr_row(published)))
    publish.append_new_log_rows(log_rows, log_dir)
    return published


def court_fact(court_rows: DataFrame) -> DataFrame:
    """Court rows in the fact's canonical columns."""
    return court_rows.select(
        F.lit("COURT").alias("data_source"),
        F.col("report_file").alias("source_file"), F.col("row_no").alias("file_row"),
        "ticket_number", badge_key("badge_raw").alias("badge"), "officer_name_raw", "issue_date",
        "violation_number", F.lit(None).cast("string").alias("violation_description"),
        F.upper(text.strip("type")).alias("type"), "status", "fine_amount", "total_paid_amount",
        dates.month_key("issue_date").alias("year_month_key"),
        F.lit(1).cast("bigint").alias("ticket_count"), F.lit(False).alias("is_aggregate"),
        F.lit(0).alias("_source_rank"),
    )


def stage_with_cutover(
    spark: SparkSession, path: str, as_of: str = "2026-01-15", cutover: str = "2025-03-01",
    out_dir: str | None = None, run_ts: str = "2026-03-01 06:00:00",
) -> DataFrame:
    """Court data before the cutover, e-tickets from it on; de-duplicated, attributed,
    rule-classified, named, role-ruled, and pivoted into report tables.

    Aggregate rows fill window months before the cutover that have no court detail;
    their type is never reclassified. Returns the final fact; the report tables are
    written beside it.
    """
    cut = F.lit(cutover).cast("date")
    rdim = roster_dim(spark, path)
    crows = court.read_court_report(t.read_table(spark, path, t.COURT_REPORT_CELLS))
    old = court_fact(crows).where(dates.in_window("issue_date", as_of) & (F.col("issue_date") < cut))
    tix = conform.tickets(exports(spark, path))
    new = tix.where(dates.in_window("issue_date", as_of) & (F.col("issue_date") >= cut)).select(
        F.lit("ETICKET").alias("data_source"), "source_file", "file_row", "ticket_number", "badge", "officer_name_raw",
        "issue_date", "violation_number", "violation_description", "type", "status", "fine_amount",
        F.lit(None).cast(MONEY).alias("total_paid_amount"), "year_month_key", "ticket_count",
        F.lit(False).alias("is_aggregate"), F.lit(1).alias("_source_rank"),
    )
    detail = history.dedupe_tickets(old.unionByName(new), order=["_source_rank", "source_file", "file_row"])
    # Dimension first, then the rule classifier on statute and description.
    dim = rdim.select(F.col("badge").alias("_b"), F.col("display_name").alias("_name"), "wg1", "wg2", "wg3", "wg4",
                      F.lit(True).alias("assignment_found"))
    from citewise.tables import small_side

    j = detail.join(small_side(dim), detail["badge"] == dim["_b"], "left").drop("_b")
    c = classify.rule_classification("violation_number", "violation_description")
    base = F.coalesce(F.col("_name"), text.clean("officer_name_raw"), F.lit("UNKNOWN OFFICER"))
    name = F.when(F.col("badge").isNotNull() & ~base.rlike(r"\([0-9]{4}\)|#[0-9]{4}"),
                  F.concat(base, F.lit(" ("), F.col("badge"), F.lit(")"))).otherwise(base)
    classified = j.withColumns(
        {"type": c["type"], "classify_reason": c["classify_reason"], "officer_display_name": name,
         "assignment_found": F.coalesce("assignment_found", F.lit(False))}
    ).drop("_name")
    scored = quality.penalties(classified)
    ruled = classify.role_rule(scored)
    pre_months = [k for k in dates.window_month_keys(as_of) if k < int(cutover[:4]) * 100 + int(cutover[5:7])]
    agg = history.one_line_per_month_type(aggregates(spark, path)).where(F.col("year_month_key").isin(*pre_months))
    # Bounded by the calendar, as in staged_tickets.
    court_months = F.broadcast(old.select("year_month_key").distinct())
    gaps = agg.join(court_months, "year_month_key", "left_anti").drop("row_no").withColumn("data_source", F.lit("AGGREGATE"))
    result = ruled.drop("_source_rank").unionByName(gaps, allowMissingColumns=True)
    out = out_dir or publish.output_root(spark)
    table_dir = f"{out}/cutover_fact"
    vpath = publish.publish_snapshot(result, table_dir, publish.version_name(run_ts), checks=failed_checks(run_ts))
    published = spark.read.parquet(vpath)
    detail_pub = published.where(~F.col("is_aggregate"))
    pivot = detail_pub.where(F.col("badge").isNotNull()).groupBy(
        "year_month_key", "badge", "officer_display_name", "wg2", "wg3"
    ).agg(
        F.count(F.when(F.col("type") == "M", F.col("ticket_number"))).alias("m"),
        F.count(F.when(F.col("type") == "P", F.col("ticket_number"))).alias("p"),
    )
    pivot.write.mode("overwrite").parquet(f"{table_dir}/reports/{publish.version_name(run_ts)}/officer_month_pivot")
    bureau = published.groupBy("year_month_key", "wg2").agg(
        F.sum(F.when(F.col("type") == "M", F.col("ticket_count"))).alias("moving"),
        F.sum(F.when(F.col("type") == "P", F.col("ticket_count"))).alias("parking"),
    )
    bureau.write.mode("overwrite").parquet(f"{table_dir}/reports/{publish.version_name(run_ts)}/bureau_month_counts")
    return published


def stage_hybrid(spark: SparkSession, path: str, as_of: str = "2026-01-15") -> DataFrame:
    """Aggregates for the first twelve window months and ticket detail for the last.

    Detail rows are attributed through the roster and static overrides and then
    role-ruled; aggregate rows keep their own type and organisation labels.
    """
    keys = dates.window_month_keys(as_of)
    agg = history.one_line_per_month_type(aggregates(spark, path)).where(F.col("year_month_key").isin(*keys[:-1]))
    tix = conform.tickets(exports(spark, path)).where(F.col("year_month_key") == keys[-1])
    attributed = overrides.apply_static_overrides(roster.enrich(tix, roster_dim(spark, path)), t.read_table(spark, path, t.STATIC_OVERRIDES))
    detail = classify.role_rule(attributed).withColumn("is_aggregate", F.lit(False))
    cols = ["ticket_number", "issue_date", "year_month_key", "type", "ticket_count", "is_aggregate", "badge",
            "officer_display_name", "wg2", "wg3", "peo_rule_applied", "source_file"]
    agg_rows = agg.withColumns({"badge": F.lit(None).cast("string"), "wg3": F.lit(None).cast("string"),
                                "peo_rule_applied": F.lit(False)})
    return detail.select(*cols).unionByName(agg_rows.select(*cols))


# Score deductions of the court-era staging job.
COURT_PENALTIES = {"missing_ticket": 30, "sentinel_badge": 20, "missing_date": 25, "unknown_type": 10}


def stage_court_reports(
    spark: SparkSession, path: str, as_of: str = "2026-01-15", run_ts: str = "2026-03-01 06:00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Court-era staging: parse reports, window, add calendar and scores, attribute,
    stamp lineage, and publish only when every quality gate passes.

    Returns the staged rows with the gate verdict in ``published``; the gate
    table and a short-row report are written beside the table either way.
    """
    cells = t.read_table(spark, path, t.COURT_REPORT_CELLS)
    rows = court.read_court_report(cells)
    windowed = rows.where(dates.in_window("issue_date", as_of))
    n = text.strip("ticket_number")
    clean = windowed.where(n.isNotNull() & (n != "") & (F.lower(n) != "nan") & (n != "0"))
    filled = roster.fill_from_roster(clean, roster_dim(spark, path))
    d = F.col("issue_date")
    fiscal = F.add_months(d, -6)
    typ = F.upper(text.strip("type"))
    score = F.greatest(
        F.lit(0),
        F.lit(100)
        - F.when(F.col("ticket_number").isNull(), COURT_PENALTIES["missing_ticket"]).otherwise(0)
        - F.when(F.col("badge").isNull() | F.col("badge").isin("0000", "9999"), COURT_PENALTIES["sentinel_badge"]).otherwise(0)
        - F.when(d.isNull(), COURT_PENALTIES["missing_date"]).otherwise(0)
        - F.when(~F.coalesce(typ.isin("M", "P", "C"), F.lit(False)), COURT_PENALTIES["unknown_type"]).otherwise(0),
    )
    staged = filled.withColumns(
        {
            "type": typ,
            "year_month_key": dates.month_key(d),
            "quarter": F.quarter(d), "month_name": F.date_format(d, "MMMM"), "day_name": F.date_format(d, "EEEE"),
            "fiscal_year": F.year(fiscal), "fiscal_quarter": F.quarter(fiscal),
            "data_quality_score": score.cast("int"),
            "data_quality_tier": F.when(score <= 50, "Poor").when(score <= 75, "Fair").when(score <= 90, "Good").otherwise("Excellent"),
            "data_source": F.concat(F.lit("COURT_"), F.upper(F.regexp_replace(text.file_name("report_file"), r"\.[^.]*$", ""))),
            "processing_timestamp": F.lit(run_ts).cast("timestamp"),
            "ticket_count": F.lit(1).cast("bigint"),
        }
    )
    gates = quality.quality_gates(staged, as_of=run_ts[:10])
    out = out_dir or publish.output_root(spark)
    table_dir = f"{out}/staged_court"
    version = publish.version_name(run_ts)
    gates.write.mode("overwrite").parquet(f"{table_dir}/gates/{version}")
    court.short_row_report(cells).write.mode("overwrite").parquet(f"{table_dir}/short_rows/{version}")
    ok = quality.gates_pass(spark.read.parquet(f"{table_dir}/gates/{version}"))
    if ok:
        vpath = publish.publish_snapshot(staged, table_dir, version)
        return spark.read.parquet(vpath).withColumn("published", F.lit(True))
    return staged.withColumn("published", F.lit(False))


def rebuild_history(
    spark: SparkSession, path: str, as_of: str = "2026-01-15", run_ts: str = "2026-03-01 07:00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Reprocess the twelve older window months from raw exports and replace them in
    the staged table, keeping its current (latest) month; publishes a new version.

    A row belongs to the month of the file it came from, so late and undated
    tickets of the newest file stay; monthly totals have no file and go by their own month.
    """
    out = out_dir or publish.output_root(spark)
    table_dir = f"{out}/staged_tickets"
    if publish.latest_pointer(spark, table_dir) is None:
        stage_tickets(spark, path, as_of, out_dir=out)
    current = publish.read_latest(spark, table_dir)
    keys = dates.window_month_keys(as_of)
    rebuilt = staged_tickets(spark, path, as_of, run_ts, months=keys[:-1])
    from_file = ~F.coalesce(F.col("is_aggregate"), F.lit(False))
    kept = current.where(F.when(from_file, history.file_month_key()).otherwise(F.col("year_month_key")) == keys[-1])
    # A month without tickets in the older files may have some in the newest; its totals then don't count again.
    detailed = F.broadcast(kept.where(from_file & F.col("year_month_key").isNotNull()).select("year_month_key").distinct())
    totals = rebuilt.where(~from_file).join(detailed, "year_month_key", "left_anti")
    merged = rebuilt.where(from_file).unionByName(totals).unionByName(kept, allowMissingColumns=True)
    vpath = publish.publish_snapshot(
        merged, table_dir, publish.version_name(run_ts) + "_rebuild", checks=failed_checks(run_ts)
    )
    return spark.read.parquet(vpath)
