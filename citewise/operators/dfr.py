"""The drone-patrol (DFR) citation log: mapping staged tickets to log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.functions import text
from citewise.functions.badges import pad_to
from citewise.tables import small_side, stable

# Case status codes and the words the log uses for them; other codes pass through.
STATUS_WORDS = {"ACTI": "Active", "VOID": "Void", "DISM": "Dismissed", "PAID": "Paid", "GUIL": "Guilty", "SUSP": "Suspended"}
TYPE_WORDS = {"M": "Moving", "P": "Parking", "C": "Special Complaint"}


def spelled_out(code: F.Column, words: dict[str, str]) -> F.Column:
    """The word for a code, null for other codes."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in words.items() for x in pair]), code)


def log_key(ticket_number) -> F.Column:
    """Log key of a ticket: letters removed, last six characters, zero-padded to six."""
    digits = F.regexp_replace(text.strip(ticket_number), r"^[A-Za-z]+", "")
    return pad_to(F.substring(digits, -6, 6), 6)


def project_dfr_log(staged: DataFrame) -> DataFrame:
    """Log rows for drone-patrol tickets, in the log's column layout.

    A missing fine stays null rather than 0. The patrolling officer is both
    operator and issuer, and notes name the run that staged the ticket.
    """
    run = F.date_format("processing_timestamp", "yyyy-MM-dd HH:mm") if "processing_timestamp" in staged.columns else F.lit(None)
    batch = F.concat(F.lit("ETL "), run).cast("string")
    status = F.col("status")
    mapped = spelled_out(status, STATUS_WORDS)
    vtype = spelled_out(F.col("type"), TYPE_WORDS)
    return staged.select(
        F.col("issue_date").alias("log_date"),
        pad_to(text.strip("charge_time"), 4).alias("log_time"),
        log_key("ticket_number").alias("logged_number"),
        F.col("offense_street_name").alias("location"),
        F.col("violation_number").alias("statute"),
        F.col("officer_display_name").alias("dfr_operator"),
        F.col("officer_display_name").alias("issuing_officer"),
        F.coalesce(mapped, status).alias("logged_status"),
        F.col("wg2").alias("dfr_unit_id"),
        F.lit(None).cast("string").alias("oca"),
        batch.alias("notes"),
        vtype.alias("violation_type"),
        F.col("fine_amount"),
    )


def is_dfr_row(staged: DataFrame) -> F.Column:
    """Tickets attributed to a drone-patrol assignment window."""
    return F.coalesce(F.col("dated_rule_applied") & F.col("officer_display_name").contains("(DFR)"), F.lit(False))


def latest_exports(tix: DataFrame) -> DataFrame:
    """Per non-null ticket number the row that was loaded last (then the largest source_file and file_row)."""
    order = ["loaded_at", "source_file", "file_row"]
    fields = ["issue_date", "status", "fine_amount"]
    numbered = tix.where(F.col("ticket_number").isNotNull())
    last = numbered.groupBy("ticket_number").agg(F.max(F.struct(*order, *fields)).alias("last"))
    return last.select("ticket_number", *[F.col(f"last.{c}") for c in fields])


def refresh_log(log: DataFrame, tix: DataFrame) -> DataFrame:
    """The patrol log with status and fine of each entry taken from its ticket's latest export row.

    An entry's ticket has the logged number, trimmed, as its number. Without such
    a ticket it is the one that ends in those characters (the last six) and was
    issued on the log date; if several do, none is taken. A value that the ticket
    lacks stays as logged. Adds ``ticket_number``, ``match`` (FOUND, SEVERAL or
    NONE) and ``changed``. Refreshing the result again changes nothing.

    Only tickets whose last six characters are in the log are reduced to their
    latest rows, and both ways of matching are equality joins on narrow keys.
    """
    last_six = lambda number: F.substring(number, -6, 6)
    entries = log.select("log_id", "log_date", text.strip("logged_number").alias("number"))
    endings = entries.select(last_six("number").alias("ending")).distinct()
    known = tix.join(small_side(endings), last_six(tix["ticket_number"]) == endings["ending"], "left_semi")
    latest = stable(latest_exports(known))
    ticket = F.struct("ticket_number", "status", "fine_amount")
    exact = entries.join(latest, F.col("number") == F.col("ticket_number")).select("log_id", ticket.alias("exact"))
    same_day = (F.col("number") == last_six("ticket_number")) & (F.col("log_date") == F.col("issue_date"))
    ending = entries.join(latest, same_day).groupBy("log_id").agg(F.count("*").alias("fits"), F.min(ticket).alias("ending"))

    joined = log.join(exact, "log_id", "left").join(ending, "log_id", "left")
    found = F.coalesce("exact", F.when(F.col("fits") == 1, F.col("ending")))
    status = F.coalesce(spelled_out(F.col("_found.status"), STATUS_WORDS), F.col("_found.status"), F.col("logged_status"))
    fine = F.coalesce(F.col("_found.fine_amount"), F.col("fine_amount"))
    match = F.when(F.col("_found").isNotNull(), "FOUND").when(F.col("fits") > 1, "SEVERAL").otherwise("NONE")
    new = joined.withColumn("_found", found).withColumns({"_status": status, "_fine": fine, "match": match})
    changed = ~(F.col("_status").eqNullSafe(F.col("logged_status")) & F.col("_fine").eqNullSafe(F.col("fine_amount")))
    values = {"logged_status": F.col("_status"), "fine_amount": F.col("_fine")}
    kept = [values.get(c, F.col(c)).alias(c) for c in log.columns]
    return new.select(*kept, F.col("_found.ticket_number").alias("ticket_number"), "match", changed.alias("changed"))
