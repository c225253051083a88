"""Row-level quality scores and table-level quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.functions import text


def completeness(tix_enriched: DataFrame) -> DataFrame:
    """25 points per present field (badge, roster match, raw date, statute) and the missing list."""
    checks = [
        (F.col("badge").isNotNull(), "MISSING_BADGE"),
        (F.col("badge").isNotNull() & F.col("assignment_found"), "NO_OFFICER_MATCH"),
        (~text.is_blank("violation_date"), "MISSING_DATE"),
        (~text.is_blank("statute"), "MISSING_STATUTE"),
    ]
    score = sum((F.when(ok, 25).otherwise(0) for ok, _ in checks), F.lit(0))
    issues = F.concat_ws("; ", *[F.when(~ok, F.lit(name)) for ok, name in checks])
    return tix_enriched.withColumns(
        {"data_quality_score": score.cast("int"), "data_quality_issues": issues}
    )


def penalties(tix_enriched: DataFrame) -> DataFrame:
    """100 less 30 for a missing ticket number and 20 for an unassigned officer; tiered."""
    score = F.greatest(
        F.lit(0),
        F.lit(100)
        - F.when(F.col("ticket_number").isNull(), 30).otherwise(0)
        - F.when(~F.coalesce(F.col("assignment_found"), F.lit(False)), 20).otherwise(0),
    ).cast("int")
    tier = F.when(score >= 80, "High").when(score < 60, "Low").otherwise("Medium")
    return tix_enriched.withColumns({"data_quality_score": score, "data_quality_tier": tier})


def grade_match_quality(rows: DataFrame) -> DataFrame:
    """Match rate, badge rate and key-field completeness, graded EXCELLENT to POOR."""
    present = (
        F.col("ticket_number").isNotNull().cast("int")
        + F.col("issue_date").isNotNull().cast("int")
        + F.col("violation_number").isNotNull().cast("int")
    )
    g = rows.agg(
        (100.0 * F.avg(F.col("assignment_found").cast("int"))).alias("match_rate"),
        (100.0 * F.avg(F.col("badge").isNotNull().cast("int"))).alias("badge_rate"),
        (100.0 * F.avg(present / 3.0)).alias("completeness"),
    )
    m, c = F.col("match_rate"), F.col("completeness")
    return g.withColumn(
        "grade",
        F.when((m >= 80) & (c >= 70), "EXCELLENT").when((m >= 60) & (c >= 50), "GOOD")
        .when((m >= 40) & (c >= 30), "FAIR").otherwise("POOR"),
    )


def quality_gates(staged: DataFrame, as_of: str = "2026-03-01", min_match_rate: float = 85.0) -> DataFrame:
    """Pass or fail checks deciding whether a staged ticket table may be published.

    One aggregate pass computes every check's value; the result has one row per check.
    """
    a = staged.agg(
        F.count(F.lit(1)).cast("double").alias("not_empty"),
        F.count_if(F.col("ticket_number").isNull()).cast("double").alias("null_tickets"),
        (F.count("ticket_number") - F.count_distinct("ticket_number")).cast("double").alias("duplicate_tickets"),
        F.count_if(F.col("issue_date").isNull()).cast("double").alias("null_dates"),
        F.count_if(F.col("issue_date") > F.lit(as_of).cast("date")).cast("double").alias("future_dates"),
        F.count_if(F.col("badge").isNotNull() & (F.length("badge") != 4)).cast("double").alias("bad_badge_length"),
        F.coalesce(100.0 * F.avg(F.col("assignment_found").cast("int")), F.lit(0.0)).alias("match_rate"),
        F.count_if(F.col("fine_amount") < 0).cast("double").alias("negative_fines"),
    )
    checks = [
        ("not_empty", lambda v: v > 0),
        ("null_tickets", lambda v: v == 0),
        ("duplicate_tickets", lambda v: v == 0),
        ("null_dates", lambda v: v == 0),
        ("future_dates", lambda v: v == 0),
        ("bad_badge_length", lambda v: v == 0),
        ("match_rate", lambda v: v > min_match_rate),
        ("negative_fines", lambda v: v == 0),
    ]
    return a.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(n).alias("check"), F.col(n).alias("value"), test(F.col(n)).alias("passed"))
                for n, test in checks
            ])
        ).alias("g")
    ).select("g.*")


def gates_pass(gates: DataFrame) -> bool:
    """True when every check passed (a one-row aggregate brought to the driver)."""
    return bool(gates.agg(F.bool_and("passed").alias("ok")).first()["ok"])
