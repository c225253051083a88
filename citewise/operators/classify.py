"""Ticket classification, labels and the role rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.functions import text

# Parking ordinances that are parking whatever the description says (spaces ignored).
PARKING_ORDINANCES = ["175-10G", "175-10.2(G)", "175-13.1(C)(1)"]
# Whole-word keyword lists of the rule classifier.
PARKING_WORDS = [
    "park", "meter", "handicap", "loading", "fire lane", "no parking", "stopping", "standing",
    "resident permit", "residential permit", "commercial vehicle",
]
COMPLAINT_WORDS = [
    "garbage", "trash", "dog", "animal", "housing", "urinat", "noise", "property maint", "litter",
    "code enforcement", "zoning",
]
MOVING_WORDS = [
    "speed", "signal", "stop sign", "lane use", "cell phone", "seat belt", "fail to yield",
    "failure to yield", "red light",
]
TITLE39 = r"^\s*39:\s*[0-9]"

# Substring keyword lists of the older classifier (preset b).
KEYWORD_PARKING = ["PARK", "METER", "HANDICAP", "LOADING", "FIRE LANE", "STOPPING", "STANDING"]
KEYWORD_COMPLAINT = ["GARBAGE", "TRASH", "DOG", "ANIMAL", "HOUSING", "URINAT", "NOISE", "LITTER", "ZONING"]

# The roster units whose staff enforce parking only.
PARKING_ROLES = ["PEO", "CLASS I"]


def rule_classification(statute="statute", description="violation_description") -> F.Column:
    """Struct (type, classify_reason) of the first matching rule."""
    s = F.col(statute) if isinstance(statute, str) else statute
    d = F.coalesce(F.col(description) if isinstance(description, str) else description, F.lit(""))
    compact = F.upper(F.regexp_replace(s, r"\s", ""))
    rules = [
        (compact.isin(*PARKING_ORDINANCES), "P", "ORD:PARKING_LIST"),
        (d.rlike(text.word_pattern(PARKING_WORDS)), "P", "DESC:PARKING"),
        (d.rlike(text.word_pattern(COMPLAINT_WORDS)), "C", "DESC:SPECIAL"),
        (F.coalesce(s.rlike(TITLE39), F.lit(False)), "M", "CODE:TITLE39"),
        (d.rlike(text.word_pattern(MOVING_WORDS)), "M", "DESC:MOVING"),
    ]
    out = F.struct(F.lit("P").alias("type"), F.lit("FALLBACK:PARKING").alias("classify_reason"))
    for cond, t, why in reversed(rules):
        out = F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(t).alias("type"), F.lit(why).alias("classify_reason"))).otherwise(out)
    return out


def classify_by_rules(exports: DataFrame) -> DataFrame:
    return exports.select("source_file", "file_row", rule_classification().alias("c")).select(
        "source_file", "file_row", "c.type", "c.classify_reason"
    )


def _contains_any(c: F.Column, words: list[str]) -> F.Column:
    out = F.lit(False)
    for w in words:
        out = out | c.contains(w)
    return out


def keyword_type(preset: str = "b") -> F.Column:
    s = F.coalesce(F.upper(text.strip("statute")), F.lit(""))
    d = F.coalesce(F.upper(F.col("violation_description")), F.lit(""))
    if preset == "b":
        return (
            F.when(s.startswith("39:"), "M")
            .when(_contains_any(d, KEYWORD_PARKING), "P")
            .when(_contains_any(d, KEYWORD_COMPLAINT), "C")
            .otherwise("P")
        )
    if preset == "c":
        return F.when(s.contains("39:"), "M").otherwise("P")
    if preset == "d":
        return F.when(s.contains("39:"), "M").when(d.contains("PARK"), "P").otherwise("C")
    raise ValueError(f"unknown keyword preset {preset!r}")


def classify_by_keywords(exports: DataFrame, preset: str = "b") -> DataFrame:
    return exports.select("source_file", "file_row", keyword_type(preset).alias("type"))


def statute_category(statute="statute") -> F.Column:
    s = F.upper(text.strip(statute))
    return (
        F.when(s.isNull() | (s == ""), "UNKNOWN")
        .when(s.contains("39:") | s.contains("TITLE 39"), "TRAFFIC_TITLE39")
        .when(s.contains("ORD") | s.contains("MUNICIPAL"), "MUNICIPAL_ORDINANCE")
        .otherwise("OTHER")
    )


def categorize_statute(exports: DataFrame) -> DataFrame:
    return exports.select("source_file", "file_row", "statute", statute_category().alias("violation_category"))


def code_prefix_type(statute="statute") -> F.Column:
    """'Parking' for a code starting P, 'Moving' for M, else 'Unknown'."""
    c = F.substring(F.upper(text.strip(statute)), 1, 1)
    return F.when(c == "P", "Parking").when(c == "M", "Moving").otherwise("Unknown")


def type_from_code_prefix(exports: DataFrame) -> DataFrame:
    return exports.select("source_file", "file_row", code_prefix_type().alias("violation_type"))


def role_rule(df: DataFrame, unit_col: str = "wg3") -> DataFrame:
    """Parking-enforcement staff cannot write moving tickets: their M becomes P.

    Both columns are set in one projection, so the flag sees the type before the flip.
    """
    is_role = F.upper(text.strip(unit_col)).isin(*PARKING_ROLES)
    flip = F.coalesce(is_role & (F.col("type") == "M"), F.lit(False))
    return df.withColumns(
        {
            "type_before": F.col("type"),
            "type": F.when(flip, F.lit("P")).otherwise(F.col("type")),
            "peo_rule_applied": flip,
        }
    )


def label_categories(tix: DataFrame) -> DataFrame:
    t = F.col("type")
    fine = F.col("fine_amount")
    s = F.col("status")
    return tix.select(
        "source_file", "file_row",
        F.when(t == "M", "Moving").when(t == "P", "Parking").when(t == "C", "Complaints").otherwise("Other").alias("type_label"),
        F.when(fine.isNull(), F.lit(None)).when(fine == 0, "None").when(fine <= 50, "Low")
        .when(fine <= 200, "Medium").otherwise("High").alias("payment_band"),
        F.when(s == "ACTI", "Active").when(s == "FTA", "Failure to Appear").when(s == "PAID", "Paid")
        .when(s == "DISM", "Dismissed").otherwise("Other").alias("status_label"),
    )


def label_source_and_era(fact: DataFrame, cutover: str = "2025-03-01") -> DataFrame:
    agg = F.col("is_aggregate")
    return fact.select(
        "ticket_number",
        F.when(agg, "Historical Summary").otherwise("E-Ticket").alias("source_label"),
        F.when(F.col("issue_date") < F.lit(cutover).cast("date"), "Pre-Cutover").otherwise("Post-Cutover").alias("era"),
        (~agg & F.col("badge").isNotNull()).alias("has_officer_detail"),
    )
