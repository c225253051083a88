"""Reading the input tables and sizing joins.

Input tables are Parquet folders named after the table under one root path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The tables this library reads.
TICKET_EXPORTS = "ticket_exports"
COURT_REPORT_CELLS = "court_report_cells"
MONTHLY_TOTALS = "monthly_totals"
ROSTER = "roster"
STATIC_OVERRIDES = "static_overrides"
DATED_OVERRIDES = "dated_overrides"
ROSTER_SUBMISSIONS = "roster_submissions"
ROSTER_CONFLICTS = "roster_conflicts"
PATROL_LOG = "patrol_log"
METRIC_CELLS = "metric_cells"

# Session setting: the largest row count a join side may have to be broadcast.
BROADCAST_ROWS_CONF = "spark.citewise.broadcastMaxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


# Column names and types of the input tables. Reading with a declared schema skips
# the footer-reading job of schema inference, and a file whose types drifted
# fails at the scan instead of somewhere downstream.
TABLE_SCHEMAS = {
    TICKET_EXPORTS: (
        "source_file string, file_row int, ticket_number string, officer_id string, officer_last_name string, "
        "officer_first_name string, officer_middle_initial string, violation_date string, charge_time string, "
        "statute string, violation_description string, case_type_code string, case_status_code string, "
        "offense_street_name string, warning_flag string, penalty string, court_date string, make_description string, "
        "model_year string, plate string, plate_state string, parking_note string, jurisdiction_code string, "
        "loaded_at timestamp_ntz"
    ),
    COURT_REPORT_CELLS: "report_file string, row_no int, cells array<string>",
    MONTHLY_TOTALS: "summary_file string, row_no int, type_label string, ticket_count bigint, month_label string",
    ROSTER: (
        "ref_number bigint, title string, first_name string, last_name string, badge_number string, "
        "padded_badge_number string, team string, wg1 string, wg2 string, wg3 string, wg4 string, wg5 string, "
        "poss_contract_type string, standard_name string, proposed_display string, conflict_resolution string, "
        "special_notes string, rank string, status string, inactive_reason string"
    ),
    STATIC_OVERRIDES: (
        "rule_id bigint, badge string, condition_column string, condition_contains string, display_name string, "
        "wg2 string, priority int"
    ),
    DATED_OVERRIDES: (
        "rule_id bigint, badge string, date_start date, date_end date, wg2 string, display_name string, "
        "reason string, priority int"
    ),
    ROSTER_SUBMISSIONS: (
        "submission_id bigint, current_badge string, proposed_standard_name string, proposed_display string, "
        "conflict_resolution string, special_notes string"
    ),
    ROSTER_CONFLICTS: (
        "conflict_id bigint, badge string, proposed_resolution string, resolution_method string, "
        "conflict_family string, personnel_count int"
    ),
    PATROL_LOG: (
        "log_id bigint, log_date date, log_time string, logged_number string, location string, statute string, "
        "dfr_operator string, issuing_officer string, logged_status string, dfr_unit_id string, oca string, "
        "notes string, violation_type string, fine_amount decimal(18,2)"
    ),
    METRIC_CELLS: "cell_id bigint, sheet string, tracked_item string, month_label string, value_text string",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``, with its declared schema when it has one.

    The patrol log's columns are taken by position, as logs name them differently.
    """
    reader = spark.read
    if name == PATROL_LOG:
        return reader.parquet(f"{root.rstrip('/')}/{name}.parquet").toDF(*StructType.fromDDL(TABLE_SCHEMAS[name]).names)
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def small_side(df: DataFrame, max_rows: int | None = None, proved_by: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven to be within the limit.

    Dimension tables (roster, rules, per-file or per-month summaries) are small
    but their size is data, not a promise, so it is checked: counting stops one
    row past the limit. Beyond the limit the plain frame is returned and Spark
    plans a shuffle join, with adaptive skew handling for hot keys. ``proved_by``
    may name a cheaper frame with at least as many rows (say, the distinct keys
    of a per-key summary), which is counted instead. Each call counts anew, so a
    side that has grown since is not broadcast on an old count.
    """
    limit = broadcast_limit(df.sparkSession) if max_rows is None else max_rows
    proof = df if proved_by is None else proved_by
    return F.broadcast(df) if proof.limit(limit + 1).count() <= limit else df


def bounded_side(df: DataFrame, row_bound: int) -> DataFrame:
    """Broadcast ``df`` when ``row_bound``, an upper bound on its rows known without reading it
    (file counts, split counts, partition counts), is within the limit; else leave the join to Spark."""
    return F.broadcast(df) if row_bound <= broadcast_limit(df.sparkSession) else df


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, from ``spark.checkpoint.dir``; none is invented here."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder to run this job")
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def stable(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the cluster's shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
