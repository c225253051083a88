"""Conforming e-ticket export rows to the ticket fact's canonical columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.functions import badges, dates, text
from citewise.functions.amounts import MONEY, fine_amount, money_or_zero

TICKET_TYPES = ("M", "P", "C")

CONFORMED_COLUMNS = [
    "source_file", "file_row", "ticket_number", "badge", "officer_name_raw", "issue_date",
    "violation_number", "violation_description", "type", "status", "fine_amount",
    "year_month_key", "ticket_count",
]


def case_code_type(code) -> F.Column:
    """Production type rule: the trimmed, upper-cased code if M, P or C, else 'P'."""
    c = text.upper_clean(code)
    return F.when(c.isin(*TICKET_TYPES), c).otherwise(F.lit("P"))


def tickets(exports: DataFrame) -> DataFrame:
    """Every export row with canonical columns added; the raw columns stay alongside.

    Downstream operators read the canonical names; raw ones (``violation_date``,
    ``statute``, ``officer_last_name`` ...) remain for checks that look at the text
    as exported. Catalyst prunes whatever a query does not use.
    """
    name = F.concat_ws(
        " ",
        text.clean("officer_last_name"),
        text.clean("officer_first_name"),
        text.clean("officer_middle_initial"),
    )
    issue = dates.parse_date("violation_date")
    parsed = exports.select("*", issue.alias("issue_date"))
    # The month key reads the parsed column, so the text is parsed once per row.
    return parsed.select(
        "*",
        text.clean("ticket_number").alias("_ticket_number"),
        badges.export_badge("officer_id").alias("badge"),
        F.nullif(name, F.lit("")).alias("officer_name_raw"),
        text.clean("statute").alias("violation_number"),
        text.clean("violation_description").alias("_violation_description"),
        case_code_type("case_type_code").alias("type"),
        text.upper_clean("case_status_code").alias("status"),
        fine_amount("penalty").alias("fine_amount"),
        dates.month_key("issue_date").alias("year_month_key"),
        F.lit(1).cast("bigint").alias("ticket_count"),
    ).withColumnsRenamed(
        {"ticket_number": "raw_ticket_number", "violation_description": "raw_violation_description"}
    ).withColumnsRenamed(
        {"_ticket_number": "ticket_number", "_violation_description": "violation_description"}
    )


def conform_eticket(exports: DataFrame) -> DataFrame:
    """One canonical ticket row per export row, repeats kept."""
    return tickets(exports).select(*CONFORMED_COLUMNS)


def filter_valid_officer_id(exports: DataFrame) -> DataFrame:
    """Export rows whose trimmed officer id is non-empty ASCII digits and not exactly '0'."""
    t = text.strip("officer_id")
    return exports.where(t.rlike(badges.DIGITS) & (t != "0")).select(
        "source_file", "file_row", "ticket_number", "officer_id"
    )


def type_from_case_code(exports: DataFrame) -> DataFrame:
    return exports.select("source_file", "file_row", "case_type_code", case_code_type("case_type_code").alias("type"))


def flag_name_anomalies(exports: DataFrame) -> DataFrame:
    """True when the untrimmed last name holds any white space; null names are false."""
    return exports.select(
        "source_file", "file_row", "officer_last_name",
        F.coalesce(F.col("officer_last_name").rlike(r"\s"), F.lit(False)).alias("name_format_anomaly"),
    )


def normalize_badges(exports: DataFrame, mode: str = "trim") -> DataFrame:
    return exports.select("source_file", "file_row", "officer_id", badges.normalize_badge("officer_id", mode).alias("badge"))


def parse_dates(exports: DataFrame) -> DataFrame:
    return exports.select(
        "source_file", "file_row", "violation_date",
        dates.parse_date("violation_date").alias("issue_date"),
        dates.matched_format("violation_date").alias("parsed_format"),
    )


def parse_amounts(exports: DataFrame) -> DataFrame:
    return exports.select("source_file", "file_row", "penalty", money_or_zero("penalty").alias("amount"))


def add_month_keys(tix: DataFrame) -> DataFrame:
    d = F.col("issue_date")
    return tix.select(
        "source_file", "file_row",
        F.year(d).alias("year"), F.month(d).alias("month"),
        dates.month_key(d).alias("year_month_key"),
        F.date_format(d, "MM-yy").alias("month_year"),
    )


def add_calendar_attributes(tix: DataFrame) -> DataFrame:
    """Calendar and July-start fiscal attributes of each dated ticket."""
    d = F.col("issue_date")
    fiscal = F.add_months(d, -6)
    wd = F.weekday(d) + 1
    return tix.where(d.isNotNull()).select(
        "source_file", "file_row",
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("iso_week"),
        wd.alias("weekday"),
        (wd >= 6).alias("is_weekend"),
        F.year(fiscal).alias("fiscal_year"),
        F.quarter(fiscal).alias("fiscal_quarter"),
    )


def add_lineage(tix: DataFrame, run_ts: str, etl_version: str = "CITEWISE_1") -> DataFrame:
    """Stamp source file name, data source label, version and run time."""
    name = text.file_name("source_file")
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    ts = F.lit(run_ts).cast("timestamp")
    return tix.select(
        "source_file", "file_row",
        name.alias("source_file_name"),
        F.concat(F.lit("ETICKET_"), F.upper(stem)).alias("data_source"),
        F.lit(etl_version).alias("etl_version"),
        ts.alias("processing_timestamp"),
        F.to_date(ts).alias("processing_date"),
    )


def eticket_to_court_layout(exports: DataFrame) -> DataFrame:
    """E-tickets in the wide court layout, so both sources share one schema."""
    zero = F.lit(0).cast(MONEY)
    return tickets(exports).select(
        "source_file", "file_row", "ticket_number", "badge", "officer_name_raw", "issue_date",
        "violation_number", "type", "status",
        F.coalesce("fine_amount", zero).alias("fine_amount"),
        F.try_to_date(text.clean("court_date"), "MM/dd/yyyy").alias("disposition_date"),
        zero.alias("assessed_amount"), zero.alias("cost_amount"), zero.alias("misc_amount"),
        zero.alias("total_paid_amount"),
        text.strip("make_description").alias("vehicle_make"),
        text.strip("plate").alias("plate"),
        F.upper(text.strip("plate_state")).alias("state"),
        F.col("parking_note").alias("comments"),
        text.strip("jurisdiction_code").alias("ori"),
    )
