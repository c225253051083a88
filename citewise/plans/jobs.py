"""One job per query: each takes a SparkSession and the folder holding the
input tables, and returns the query's DataFrame with its documented columns.

Parameters default to the reporting conventions (as-of dates, bureau names,
ticket types); pass others as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewise import tables as t
from citewise.functions import text
from citewise.operators import (
    classify, conform, court, history, metrics, overrides, quality, reconcile, reports, roster, roster_updates,
)
from citewise.plans import inputs

# Nominal run time stamped by jobs that record one (no job reads the clock).
DEFAULT_RUN_TS = "2026-03-01 06:00:00"


# Conforming and cleaning -----------------------------------------------------------------

def conform_eticket(spark: SparkSession, path: str) -> DataFrame:
    return conform.conform_eticket(inputs.exports(spark, path))


def filter_valid_officer_id(spark: SparkSession, path: str) -> DataFrame:
    return conform.filter_valid_officer_id(inputs.exports(spark, path))


def drop_sentinel_badges(spark: SparkSession, path: str) -> DataFrame:
    return reconcile.drop_sentinel_badges(inputs.exports(spark, path))


def drop_incomplete_rows(spark: SparkSession, path: str) -> DataFrame:
    return reconcile.drop_incomplete_rows(inputs.tickets(spark, path))


def filter_rolling_window(spark: SparkSession, path: str, as_of: str = "2026-01-15") -> DataFrame:
    return history.filter_rolling_window(inputs.tickets(spark, path), as_of).select(
        "source_file", "file_row", "ticket_number", "issue_date"
    )


def scan_window_files(spark: SparkSession, path: str, as_of: str = "2026-01-15") -> DataFrame:
    return history.scan_window_files(inputs.exports(spark, path), as_of).select(
        "year_month_key", "source_file", "file_row", "ticket_number"
    )


def read_court_report(spark: SparkSession, path: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Typed court ticket rows. How many rows of each file had too few cells is published under the output root."""
    from citewise.plans import publish

    short = court.short_row_report(inputs.court_cells(spark, path))
    publish.publish_snapshot(short, f"{publish.output_root(spark)}/court_short_rows", publish.version_name(run_ts))
    return inputs.court_rows(spark, path)


def load_roster(spark: SparkSession, path: str) -> DataFrame:
    return inputs.roster_dim(spark, path).select(*roster.ROSTER_COLUMNS)


def load_monthly_aggregates(spark: SparkSession, path: str) -> DataFrame:
    return inputs.aggregates(spark, path).drop("row_no")


def read_metric_sheet(spark: SparkSession, path: str) -> DataFrame:
    return metrics.read_metric_sheet(t.read_table(spark, path, t.METRIC_CELLS))


def normalize_badges(spark: SparkSession, path: str, mode: str = "trim") -> DataFrame:
    return conform.normalize_badges(inputs.exports(spark, path), mode)


def extract_badges(spark: SparkSession, path: str) -> DataFrame:
    return court.extract_badges(inputs.court_rows(spark, path))


def split_officer_names(spark: SparkSession, path: str) -> DataFrame:
    return court.split_officer_names(inputs.court_rows(spark, path))


def build_display_names(spark: SparkSession, path: str) -> DataFrame:
    e = inputs.enriched(spark, path)
    base = F.coalesce(
        F.when(F.col("assignment_found"), F.col("roster_display_name")), F.col("officer_name_raw"), F.lit("UNKNOWN OFFICER")
    )
    has_badge = base.rlike(r"\([0-9]{4}\)|#[0-9]{4}")
    name = F.when(F.col("badge").isNotNull() & ~has_badge, F.concat(base, F.lit(" ("), F.col("badge"), F.lit(")"))).otherwise(base)
    return e.select("source_file", "file_row", name.alias("display_name"))


def parse_dates(spark: SparkSession, path: str) -> DataFrame:
    return conform.parse_dates(inputs.exports(spark, path))


def add_month_keys(spark: SparkSession, path: str) -> DataFrame:
    return conform.add_month_keys(inputs.tickets(spark, path))


def add_calendar_attributes(spark: SparkSession, path: str) -> DataFrame:
    return conform.add_calendar_attributes(inputs.tickets(spark, path))


def parse_amounts(spark: SparkSession, path: str) -> DataFrame:
    return conform.parse_amounts(inputs.exports(spark, path))


def add_lineage(spark: SparkSession, path: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return conform.add_lineage(inputs.tickets(spark, path), run_ts)


def eticket_to_court_layout(spark: SparkSession, path: str) -> DataFrame:
    return conform.eticket_to_court_layout(inputs.exports(spark, path))


# Classification and scoring ------------------------------------------------------------

def type_from_case_code(spark: SparkSession, path: str) -> DataFrame:
    return conform.type_from_case_code(inputs.exports(spark, path))


def classify_by_rules(spark: SparkSession, path: str) -> DataFrame:
    return classify.classify_by_rules(inputs.exports(spark, path))


def classify_by_keywords(spark: SparkSession, path: str, preset: str = "b") -> DataFrame:
    return classify.classify_by_keywords(inputs.exports(spark, path), preset)


def categorize_statute(spark: SparkSession, path: str) -> DataFrame:
    return classify.categorize_statute(inputs.exports(spark, path))


def type_from_code_prefix(spark: SparkSession, path: str) -> DataFrame:
    return classify.type_from_code_prefix(inputs.exports(spark, path))


def _role_ruled(spark: SparkSession, path: str) -> DataFrame:
    return classify.role_rule(inputs.enriched(spark, path))


def apply_role_rule(spark: SparkSession, path: str) -> DataFrame:
    return _role_ruled(spark, path).select("source_file", "file_row", "badge", "wg3", "type_before", "type", "peo_rule_applied")


def score_completeness(spark: SparkSession, path: str) -> DataFrame:
    return quality.completeness(inputs.enriched(spark, path)).select(
        "source_file", "file_row", "data_quality_score", "data_quality_issues"
    )


def score_penalties(spark: SparkSession, path: str) -> DataFrame:
    return quality.penalties(inputs.enriched(spark, path)).select(
        "source_file", "file_row", "data_quality_score", "data_quality_tier"
    )


def flag_name_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return conform.flag_name_anomalies(inputs.exports(spark, path))


def label_categories(spark: SparkSession, path: str) -> DataFrame:
    return classify.label_categories(inputs.tickets(spark, path))


def label_source_and_era(spark: SparkSession, path: str, cutover: str = "2025-03-01") -> DataFrame:
    return classify.label_source_and_era(inputs.fact(spark, path), cutover)


# Joins and attribution -----------------------------------------------------------------

def enrich_with_roster(spark: SparkSession, path: str) -> DataFrame:
    return inputs.enriched(spark, path).select(*roster.ENRICH_COLUMNS)


def fill_from_roster(spark: SparkSession, path: str) -> DataFrame:
    return inputs.court_filled(spark, path).select(
        "report_file", "row_no", "badge", "officer_display_name", "wg1", "wg2", "wg3", "assignment_found"
    )


def join_on_key_variants(spark: SparkSession, path: str) -> DataFrame:
    return roster.join_on_key_variants(inputs.exports(spark, path), inputs.roster_table(spark, path))


def choose_join_key(spark: SparkSession, path: str) -> DataFrame:
    return roster.choose_join_key(inputs.exports(spark, path), inputs.roster_table(spark, path))


def apply_static_overrides(spark: SparkSession, path: str) -> DataFrame:
    return inputs.overridden(spark, path).select(
        "source_file", "file_row", "badge", "officer_display_name", "wg2", "static_rule_applied"
    )


def apply_dated_overrides(spark: SparkSession, path: str) -> DataFrame:
    return inputs.dated(spark, path).select(
        "source_file", "file_row", "badge", "issue_date", "officer_display_name", "wg2", "dated_rule_applied"
    )


def unmatched_badges(spark: SparkSession, path: str) -> DataFrame:
    return roster.unmatched_badges(inputs.tickets(spark, path), inputs.roster_dim(spark, path))


def inactive_staff_tickets(spark: SparkSession, path: str) -> DataFrame:
    return roster.inactive_staff_tickets(inputs.tickets(spark, path), inputs.roster_dim(spark, path))


def restate_assignments(spark: SparkSession, path: str, year_month_key: int = 202512) -> DataFrame:
    return roster_updates.restate_assignments(inputs.overridden(spark, path), inputs.roster_dim(spark, path), year_month_key)


def _merged_roster(spark: SparkSession, path: str) -> DataFrame:
    return roster_updates.merge_roster_updates(
        inputs.roster_table(spark, path),
        t.read_table(spark, path, t.ROSTER_SUBMISSIONS),
        t.read_table(spark, path, t.ROSTER_CONFLICTS),
    )


def roster_change_log(spark: SparkSession, path: str) -> DataFrame:
    return roster_updates.roster_change_log(inputs.roster_table(spark, path), _merged_roster(spark, path))


# Validation ------------------------------------------------------------------------------

def badge_name_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return roster.badge_name_conflicts(inputs.roster_table(spark, path))


def validate_roster(spark: SparkSession, path: str) -> DataFrame:
    return roster.validate_roster(inputs.roster_table(spark, path))


def grade_match_quality(spark: SparkSession, path: str) -> DataFrame:
    return quality.grade_match_quality(inputs.enriched(spark, path))


def month_coverage(spark: SparkSession, path: str, as_of: str = "2026-01-15") -> DataFrame:
    return history.month_coverage(inputs.tickets(spark, path), inputs.aggregates(spark, path), as_of)


def validate_date_bounds(spark: SparkSession, path: str, as_of: str = "2026-01-15") -> DataFrame:
    return reconcile.validate_date_bounds(inputs.tickets(spark, path), as_of)


def duplicate_report(spark: SparkSession, path: str) -> DataFrame:
    return reconcile.duplicate_report(inputs.tickets(spark, path))


def baseline_variance(spark: SparkSession, path: str, as_of: str = "2026-01-15") -> DataFrame:
    return reports.baseline_variance(inputs.fact(spark, path), as_of)


def explain_month_difference(spark: SparkSession, path: str, month: int = 202512, base_month: int = 202412, share: float = 0.01) -> DataFrame:
    """Bureaus, types and officers that account for the difference between two months' ticket totals."""
    return reports.explain_month_difference(classify.role_rule(inputs.dated(spark, path)), month, base_month, share)


def control_totals(spark: SparkSession, path: str, expected: dict[str, int] | None = None) -> DataFrame:
    return reports.control_totals(inputs.fact(spark, path), expected)


def profile_columns(spark: SparkSession, path: str) -> DataFrame:
    return reconcile.profile_columns(inputs.exports(spark, path))


def filter_funnel(
    spark: SparkSession, path: str, year_month_key: int = 202512, bureau: str = "PATROL BUREAU", ticket_type: str = "M"
) -> DataFrame:
    return reconcile.filter_funnel(inputs.enriched(spark, path), year_month_key, bureau, ticket_type)


def source_overlap(spark: SparkSession, path: str) -> DataFrame:
    return reconcile.source_overlap(inputs.court_rows(spark, path), inputs.tickets(spark, path))


def quality_gates(spark: SparkSession, path: str, as_of: str = "2026-03-01") -> DataFrame:
    return quality.quality_gates(_deduped_enriched(spark, path), as_of)


def _deduped_enriched(spark: SparkSession, path: str) -> DataFrame:
    return roster.enrich(history.dedupe_tickets(inputs.tickets(spark, path)), inputs.roster_dim(spark, path))


# History ---------------------------------------------------------------------------------

def fill_missing_months(spark: SparkSession, path: str) -> DataFrame:
    return inputs.fact(spark, path)


def expand_counts_to_rows(spark: SparkSession, path: str) -> DataFrame:
    return history.expand_counts_to_rows(inputs.aggregates(spark, path))


def dedupe_tickets(spark: SparkSession, path: str) -> DataFrame:
    return history.dedupe_tickets(inputs.tickets(spark, path).select("source_file", "file_row", "ticket_number", "loaded_at"))


def add_record_sequence(spark: SparkSession, path: str) -> DataFrame:
    return history.add_record_sequence(inputs.exports(spark, path))


def renumber_synthetic_ids(spark: SparkSession, path: str) -> DataFrame:
    return history.renumber_synthetic_ids(inputs.aggregates(spark, path))


def cutover_union(spark: SparkSession, path: str, as_of: str = "2026-01-15", cutover: str = "2025-03-01") -> DataFrame:
    return history.cutover_union(inputs.court_rows(spark, path), inputs.tickets(spark, path), as_of, cutover)


def union_sources(spark: SparkSession, path: str) -> DataFrame:
    return history.union_sources(inputs.tickets(spark, path), inputs.court_rows(spark, path), inputs.aggregates(spark, path))


# Reports -----------------------------------------------------------------------------------

def monthly_trend(spark: SparkSession, path: str, ticket_type: str = "M", as_of: str = "2026-01-15") -> DataFrame:
    return reports.monthly_trend(inputs.fact(spark, path), ticket_type, as_of)


def ticket_measures(spark: SparkSession, path: str) -> DataFrame:
    return reports.ticket_measures(inputs.fact(spark, path))


def period_measures(spark: SparkSession, path: str, as_of: str = "2025-12-20") -> DataFrame:
    return reports.period_measures(inputs.fact(spark, path), as_of)


def _dated_role_ruled(spark: SparkSession, path: str) -> DataFrame:
    """Tickets after static and dated overrides, with the role rule on the roster unit."""
    return classify.role_rule(inputs.dated(spark, path))


def bureau_type_counts(spark: SparkSession, path: str, bureau: str = "PATROL BUREAU", year_month_key: int = 202512) -> DataFrame:
    return reports.bureau_type_counts(_dated_role_ruled(spark, path), bureau, year_month_key)


def officer_type_pivot(spark: SparkSession, path: str) -> DataFrame:
    return reports.officer_type_pivot(_role_ruled(spark, path))


def badge_type_counts(spark: SparkSession, path: str) -> DataFrame:
    return reports.badge_type_counts(inputs.enriched(spark, path))


def officer_performance(spark: SparkSession, path: str) -> DataFrame:
    return reports.officer_performance(inputs.court_filled(spark, path))


def revenue_by_org(spark: SparkSession, path: str) -> DataFrame:
    return reports.revenue_by_org(inputs.court_filled(spark, path))


def bureau_fine_stats(spark: SparkSession, path: str, bureau: str = "TRAFFIC BUREAU") -> DataFrame:
    return reports.bureau_fine_stats(inputs.court_filled(spark, path), bureau)


def value_distribution(spark: SparkSession, path: str, dimension: str = "type") -> DataFrame:
    return reports.value_distribution(inputs.fact(spark, path), dimension)


def source_coverage(spark: SparkSession, path: str) -> DataFrame:
    return reports.source_coverage(inputs.tickets(spark, path))


def activity_by_period(spark: SparkSession, path: str, grain: str = "month") -> DataFrame:
    return reports.activity_by_period(inputs.tickets(spark, path), grain)


def run_summary(spark: SparkSession, path: str) -> DataFrame:
    rows = quality.completeness(inputs.enriched(spark, path)).withColumn(
        "name_format_anomaly", F.coalesce(F.col("officer_last_name").rlike(r"\s"), F.lit(False))
    )
    return reports.run_summary(rows)


def revenue_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.revenue_summary(inputs.court_rows(spark, path))


def growth_and_seasonality(spark: SparkSession, path: str) -> DataFrame:
    return reports.growth_and_seasonality(inputs.fact(spark, path))


def code_prefix_profile(spark: SparkSession, path: str) -> DataFrame:
    return reports.code_prefix_profile(inputs.exports(spark, path))


def period_captions(spark: SparkSession, path: str) -> DataFrame:
    return reports.period_captions(inputs.fact(spark, path))


def kpi_bands(spark: SparkSession, path: str, month_start: str = "2025-12-01") -> DataFrame:
    return metrics.kpi_bands(read_metric_sheet(spark, path), month_start)


def top_officers_latest_month(spark: SparkSession, path: str, ticket_type: str = "M") -> DataFrame:
    return reports.top_officers_latest_month(_dated_role_ruled(spark, path), ticket_type)


def top_officers_by_type(spark: SparkSession, path: str, bureau: str = "PATROL BUREAU", as_of: str = "2026-01-15") -> DataFrame:
    return reports.top_officers_by_type(_role_ruled(spark, path), bureau, as_of)


def leaderboard_text(spark: SparkSession, path: str, ticket_type: str = "M") -> DataFrame:
    return reports.leaderboard_text(_role_ruled(spark, path), ticket_type)


def top_officer_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_officer_revenue(officer_performance(spark, path))


def busiest_periods_and_files(spark: SparkSession, path: str) -> DataFrame:
    return reports.busiest_periods_and_files(inputs.fact(spark, path), inputs.exports(spark, path))


def audit_listings(spark: SparkSession, path: str) -> DataFrame:
    return reports.audit_listings(_role_ruled(spark, path).where(F.col("peo_rule_applied")))


def filter_attributable(spark: SparkSession, path: str, bureau: str | None = None) -> DataFrame:
    return reports.attributable(inputs.enriched(spark, path), bureau).select(
        "source_file", "file_row", "badge", "officer_display_name", "wg2"
    )


def split_windows_by_month(spark: SparkSession, path: str) -> DataFrame:
    return overrides.split_windows_by_month(t.read_table(spark, path, t.DATED_OVERRIDES))


# Name audits --------------------------------------------------------------------------------

def score_name_agreement(spark: SparkSession, path: str) -> DataFrame:
    from citewise.plans.names import name_agreement_report

    return name_agreement_report(spark, path)


def fuzzy_fallback_join(spark: SparkSession, path: str) -> DataFrame:
    from citewise.plans.names import fuzzy_fallback_join as join

    e = inputs.enriched(spark, path)
    return join(e, inputs.roster_table(spark, path)).select(
        "source_file", "file_row", "badge", "officer_name_raw", "assignment_found",
        "fuzzy_ref_number", "fuzzy_display_name", "fuzzy_score",
    )


# Pipelines and publishing ------------------------------------------------------------------

def stage_tickets(spark: SparkSession, path: str, as_of: str = "2026-01-15", run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    from citewise.plans import pipelines

    return pipelines.stage_tickets(spark, path, as_of, run_ts)


def stage_with_cutover(spark: SparkSession, path: str, as_of: str = "2026-01-15", cutover: str = "2025-03-01") -> DataFrame:
    from citewise.plans import pipelines

    return pipelines.stage_with_cutover(spark, path, as_of, cutover)


def stage_hybrid(spark: SparkSession, path: str, as_of: str = "2026-01-15") -> DataFrame:
    from citewise.plans import pipelines

    return pipelines.stage_hybrid(spark, path, as_of)


def stage_court_reports(spark: SparkSession, path: str, as_of: str = "2026-01-15") -> DataFrame:
    from citewise.plans import pipelines

    return pipelines.stage_court_reports(spark, path, as_of)


def rebuild_history(spark: SparkSession, path: str, as_of: str = "2026-01-15") -> DataFrame:
    from citewise.plans import pipelines

    return pipelines.rebuild_history(spark, path, as_of)


def reconcile_raw_vs_staged(spark: SparkSession, path: str, year_month_key: int = 202512) -> DataFrame:
    from citewise.plans import pipelines

    staged = pipelines.staged_tickets(spark, path)
    return reconcile.reconcile_raw_vs_staged(inputs.tickets(spark, path), staged, inputs.roster_dim(spark, path), year_month_key)


def check_schema_conformance(spark: SparkSession, path: str) -> DataFrame:
    """The raw export table as staged (all text) against the typed export schema."""
    return reconcile.check_schema_conformance(inputs.exports(spark, path), reconcile.EXPORT_GOLD_SCHEMA)


def merge_roster_updates(spark: SparkSession, path: str) -> DataFrame:
    """Merge the updates, write the updated roster and the change log, return the updated roster."""
    from citewise.plans import publish

    out = publish.output_root(spark)
    merged = _merged_roster(spark, path)
    changes = roster_updates.roster_change_log(inputs.roster_table(spark, path), merged)
    merged.write.mode("overwrite").parquet(f"{out}/roster_updates/roster")
    changes.write.mode("overwrite").parquet(f"{out}/roster_updates/change_log")
    return spark.read.parquet(f"{out}/roster_updates/roster")


def publish_snapshot(spark: SparkSession, path: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Publish the staged fact as a new version and return what the latest pointer now names."""
    from citewise.plans import pipelines, publish

    table_dir = f"{publish.output_root(spark)}/snapshots/staged_tickets"
    staged = pipelines.staged_tickets(spark, path, run_ts=run_ts)
    publish.publish_snapshot(staged, table_dir, publish.version_name(run_ts), checks=pipelines.failed_checks(run_ts))
    return publish.read_latest(spark, table_dir)


def publish_month(spark: SparkSession, path: str, year_month_key: int = 202512, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Restage the window from the raw exports and publish only one month's rows anew; returns that month.

    All window files are read, because a month's late tickets are in later files.
    The first run publishes the whole window, and takes the month from those rows.
    """
    from citewise.plans import pipelines, publish

    table_dir = f"{publish.output_root(spark)}/monthly/staged_tickets"
    checks = pipelines.failed_checks(run_ts)
    first = publish.latest_pointer(spark, table_dir) is None
    fresh = pipelines.staged_tickets(spark, path, run_ts=run_ts, gather_months=first)
    if first:
        fresh = spark.read.parquet(publish.publish_snapshot(fresh, table_dir, publish.version_name(run_ts), checks=checks, gathered=True))
    publish.publish_month(fresh, table_dir, year_month_key, checks)
    return publish.read_latest(spark, table_dir).where(F.col("year_month_key") == year_month_key)


def publish_report_bundle(spark: SparkSession, path: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    from citewise.plans import bundle

    return bundle.publish_report_bundle(spark, path, run_ts)


# Generic staging steps ------------------------------------------------------------------------

def filter_period(spark: SparkSession, path: str, as_of: str = "2026-01-15") -> DataFrame:
    from citewise.operators import staging

    return staging.filter_period(inputs.tickets(spark, path), as_of=as_of).select(
        "source_file", "file_row", "ticket_number", "issue_date"
    )


def sanitize_types(spark: SparkSession, path: str) -> DataFrame:
    from citewise.operators import staging

    return staging.sanitize_types(
        inputs.exports(spark, path), numeric=["penalty", "model_year", "charge_time"],
        date_cols=["violation_date", "court_date"],
        text_cols=["ticket_number", "officer_last_name", "statute", "violation_description", "plate"],
    )


def align_to_schema(spark: SparkSession, path: str) -> DataFrame:
    """Conformed tickets in the staged fact's column order and types, absent columns typed defaults."""
    from citewise.operators import staging

    e = inputs.enriched(spark, path).withColumns({
        "location": F.col("offense_street_name"),
        "year": F.year("issue_date"), "month": F.month("issue_date"),
        "month_year": F.date_format("issue_date", "MM-yy"),
        "violation_type": classify.code_prefix_type("violation_number"),
        "is_aggregate": F.lit(False),
    })
    return staging.align_to_schema(e, history.STAGED_FACT_SCHEMA, typed_defaults=True)


def conform_court(spark: SparkSession, path: str) -> DataFrame:
    """Court rows read by header name (primary, then fallback) instead of by position."""
    from citewise.operators import staging

    records = staging.promote_header(inputs.court_cells(spark, path))
    rows = staging.conform_court(records)
    return staging.drop_report_footers(rows).where(~F.col("ticket_number").eqNullSafe("TICKET NUMBER"))


def clean_officer_names(spark: SparkSession, path: str) -> DataFrame:
    from citewise.operators import staging

    c = inputs.court_rows(spark, path)
    return c.select(
        "report_file", "row_no", "officer_name_raw",
        staging.clean_officer_name(F.col("officer_name_raw")).alias("clean_name"),
        staging.clean_officer_name(F.col("officer_name_raw"), title_case=True).alias("title_name"),
    )


def reset_historical_attribution(spark: SparkSession, path: str) -> DataFrame:
    from citewise.operators import staging
    from citewise.plans import pipelines

    fact = pipelines.staged_tickets(spark, path)
    columns = ["ticket_number", "year_month_key", "type", "ticket_count", "is_aggregate", "badge", "officer_display_name", "wg2"]
    # Of rows that share a ticket number and a place one is chosen by all exported columns; what is derived from those needn't be worked out for it.
    exported = {*inputs.exports(spark, path).columns, "raw_ticket_number", "raw_violation_description"}
    fact = fact.select(*(c for c in fact.columns if c in exported or c in columns))
    agg = F.coalesce(F.col("is_aggregate"), F.lit(False))
    return staging.reset_historical_attribution(fact, agg, ~agg).select(*columns)


def project_dfr_log(spark: SparkSession, path: str) -> DataFrame:
    """Drone-patrol tickets of the staged window in the patrol log's layout."""
    from citewise.operators import dfr
    from citewise.plans import pipelines

    staged = pipelines.staged_tickets(spark, path)
    return dfr.project_dfr_log(staged.where(dfr.is_dfr_row(staged)))


def promote_header(spark: SparkSession, path: str) -> DataFrame:
    """Court sheet rows below each file's header, as maps from header name to cell."""
    from citewise.operators import staging

    return staging.promote_header(inputs.court_cells(spark, path))


def resolve_columns(spark: SparkSession, path: str) -> DataFrame:
    """Which header of each court file fills each canonical column: by name first, else by a word it contains."""
    from citewise.operators import staging

    return staging.court_column_sources(inputs.court_cells(spark, path))


def drop_report_footers(spark: SparkSession, path: str) -> DataFrame:
    """Court rows below the header, read by position, without footer rows or repeated headers.

    A footer has TOTAL or over 10 characters in the badge cell, 'Run Date' or
    'PROG' in the name cell, or 'acs' in the ticket cell; null cells never make
    a footer.
    """
    from citewise.operators import staging

    cells = inputs.court_cells(spark, path)
    heads = staging.file_headers(cells).select("report_file", "_h", F.col("_names").alias("_header"))
    bound = cells.select("report_file").distinct()
    body = cells.join(t.small_side(heads, proved_by=bound), "report_file").where(F.col("row_no") > F.col("_h"))
    cleaned = F.transform("cells", lambda c: text.strip(F.regexp_replace(c, r"\r\n|\r|\n", " ")))
    repeated = F.coalesce(F.get(cleaned, 3) == F.get(F.col("_header"), 3), F.lit(False))
    rows = body.where(~repeated).select(
        "report_file", "row_no",
        F.try_element_at("cells", F.lit(1)).alias("badge_raw"),
        F.try_element_at("cells", F.lit(2)).alias("officer_name_raw"),
        F.try_element_at("cells", F.lit(4)).alias("ticket_number"),
    )
    return staging.drop_report_footers(rows)


def append_new_log_rows(spark: SparkSession, path: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Append the staged window's drone-patrol tickets to the patrol log; returns the rows appended.

    The log is kept under the output root and starts as a copy of the given
    patrol log. A ticket whose trimmed logged number is logged already is not
    appended again, so a rerun appends nothing.
    """
    from citewise.operators import dfr
    from citewise.plans import pipelines, publish

    out = publish.output_root(spark)
    log_dir = f"{out}/dfr_log"
    publish.seed_once(t.read_table(spark, path, t.PATROL_LOG), log_dir)
    staged = pipelines.staged_tickets(spark, path, run_ts=run_ts)
    return publish.append_new_log_rows(dfr.project_dfr_log(staged.where(dfr.is_dfr_row(staged))), log_dir)


def refresh_patrol_log(spark: SparkSession, path: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Status and fine of every patrol log entry from its ticket's latest export, and how each entry matched.

    Publishes the refreshed log and the entries without one clear ticket under the output root.
    """
    from citewise.operators import dfr
    from citewise.plans import publish

    log = t.read_table(spark, path, t.PATROL_LOG)
    refreshed = t.stable(dfr.refresh_log(log, inputs.tickets(spark, path)))
    out, version = publish.output_root(spark), publish.version_name(run_ts)
    publish.publish_snapshot(refreshed.select(*log.columns), f"{out}/refreshed_patrol_log", version)
    publish.publish_snapshot(refreshed.where("match != 'FOUND'").select(*log.columns, "match"), f"{out}/unmatched_patrol_log", version)
    return refreshed.select("log_id", "ticket_number", "match", F.col("logged_status").alias("status"), "fine_amount", "changed")


def assignment_timeline(spark: SparkSession, path: str) -> DataFrame:
    """Each officer's display name and bureau over time, without gaps."""
    from citewise.operators import timeline

    rules, windows = t.read_table(spark, path, t.STATIC_OVERRIDES), t.read_table(spark, path, t.DATED_OVERRIDES)
    return timeline.assignment_timeline(inputs.roster_dim(spark, path), rules, windows)


def restatement_history(spark: SparkSession, path: str) -> DataFrame:
    """Why a month's total differs between monthly reports: tickets and repeats that arrived since the one before."""
    return history.restatement_history(inputs.tickets(spark, path))


def track_ticket_status(spark: SparkSession, path: str) -> DataFrame:
    """Current status and fine of every ticket, from the export table read as a stream.

    State is kept under the output root, per input folder, so a rerun reads only files that are new.
    """
    import zlib

    from citewise.plans import publish
    from citewise.streaming import ticket_status

    store = f"{publish.output_root(spark)}/ticket_status/{zlib.crc32(path.rstrip('/').encode()):08x}"
    # A table may be one file. Streams take a single file only as a pattern, hence the braces.
    exports = f"{path.rstrip('/')}/{{{t.TICKET_EXPORTS}}}.parquet"
    ticket_status.start_status_stream(spark, exports, store).awaitTermination()
    return ticket_status.read_ticket_status(spark, store)


def distinct_over_spans(spark: SparkSession, path: str, as_of: str = "2026-01-15") -> DataFrame:
    """Different officers and ticketed vehicles in every span of window months, from summaries stored per month.

    The summaries are kept under the output root, per input folder, so a rerun reads only export files that are new.
    """
    import zlib

    from citewise.plans import publish
    from citewise.streaming import monthly_distinct

    store = f"{publish.output_root(spark)}/monthly_distinct/{zlib.crc32(path.rstrip('/').encode()):08x}"
    exports = f"{path.rstrip('/')}/{{{t.TICKET_EXPORTS}}}.parquet"
    monthly_distinct.start_sketch_stream(spark, exports, store).awaitTermination()
    return monthly_distinct.distinct_over_spans(monthly_distinct.read_sketches(spark, store), as_of)


def live_month_totals(spark: SparkSession, path: str) -> DataFrame:
    """Tickets and fines per month, type and status, each ticket in its latest state, from the export table read as a stream.

    Totals are kept under the output root, per input folder, so a rerun reads only export files that are new.
    """
    import zlib

    from citewise.plans import publish
    from citewise.streaming import month_totals

    store = f"{publish.output_root(spark)}/month_totals/{zlib.crc32(path.rstrip('/').encode()):08x}"
    exports = f"{path.rstrip('/')}/{{{t.TICKET_EXPORTS}}}.parquet"
    month_totals.start_totals_stream(spark, exports, store).awaitTermination()
    return month_totals.read_month_totals(spark, store)


def bureau_level_shifts(spark: SparkSession, path: str, min_days: int = 14) -> DataFrame:
    """Stretches of steady daily ticket numbers per bureau, and how much each differs from the one before."""
    from citewise.operators import levels

    return levels.bureau_level_shifts(inputs.dated(spark, path), min_days)


def badge_holders(spark: SparkSession, path: str, threshold: int = 70) -> DataFrame:
    """The persons whose last names the tickets of each badge carry, and when."""
    from citewise.operators import holders

    return holders.badge_holders(inputs.tickets(spark, path), inputs.roster_dim(spark, path), threshold)
