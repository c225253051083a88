"""Hand-kept corrections: static per-badge overrides and dated assignment windows.

Rules are grouped per badge into one array, sorted so the strongest rule comes
first, and joined to tickets on badge. Each column then takes its value from the
first applicable rule that sets it. A ticket therefore stays one row however
many rules overlap, and a column only one earlier rule sets is not lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.functions import badges, text
from citewise.tables import small_side

# Ticket columns a static rule may test, by the name the rule uses.
CONDITION_COLUMNS = [
    "ticket_number", "badge", "officer_name_raw", "violation_number", "violation_description",
    "type", "status", "source_file", "issue_date", "fine_amount", "file_row", "year_month_key", "ticket_count",
]


def _rules_by_badge(rules: DataFrame, fields: list[str]) -> DataFrame:
    keyed = rules.select(
        badges.pad_to(text.strip("badge")).alias("_rule_badge"),
        F.struct(
            (-F.col("priority")).alias("_p"), (-F.col("rule_id")).alias("_r"),
            *[F.col(f) for f in fields],
        ).alias("rule"),
    )
    return keyed.groupBy("_rule_badge").agg(F.array_sort(F.collect_list("rule")).alias("_rules"))


def _first_values(rules: F.Column, applies, fields: list[str]) -> F.Column:
    """Struct of, per field, the value of the first applicable rule that sets it.

    One pass over the badge's sorted rules; rows of badges without rules skip it.
    """
    init = F.struct(*[F.lit(None).cast("string").alias(f) for f in fields])

    def take(acc, r):
        return F.when(applies(r), F.struct(*[F.coalesce(acc[f], r[f]).alias(f) for f in fields])).otherwise(acc)

    return F.when(rules.isNotNull(), F.aggregate(rules, init, take))


def _condition_value(name: F.Column) -> F.Column:
    """Upper-cased value of the ticket column a rule names; an unknown name fails the job."""
    out = F.when(name.isNull(), F.lit(None).cast("string"))
    for c in CONDITION_COLUMNS:
        out = out.when(name == c, F.upper(F.col(c).cast("string")))
    return out.otherwise(F.raise_error(F.concat(F.lit("override rule names an unknown column: "), name)))


def apply_static_overrides(attributed: DataFrame, rules: DataFrame) -> DataFrame:
    """Overwrite display name and bureau per badge, optionally where a column contains a phrase.

    The phrase test ignores case; a null column value never matches. For each of
    display name and bureau the highest-priority (then highest rule_id) rule that
    sets a value wins. Adds ``static_rule_applied``.
    """
    per_badge = _rules_by_badge(rules, ["condition_column", "condition_contains", "display_name", "wg2"])
    j = attributed.join(small_side(per_badge), attributed["badge"] == per_badge["_rule_badge"], "left")

    def applies(r):
        value = _condition_value(F.lower(text.strip(r["condition_column"])))
        return r["condition_column"].isNull() | F.coalesce(
            value.contains(F.upper(r["condition_contains"])), F.lit(False)
        )

    hit = j.withColumn("_hit", _first_values(F.col("_rules"), applies, ["display_name", "wg2"]))
    return hit.withColumns(
        {
            "static_rule_applied": F.coalesce(
                F.col("_hit.display_name").isNotNull() | F.col("_hit.wg2").isNotNull(), F.lit(False)
            ),
            "officer_display_name": F.coalesce(F.col("_hit.display_name"), F.col("officer_display_name")),
            "wg2": F.coalesce(F.col("_hit.wg2"), F.col("wg2")),
        }
    ).drop("_rule_badge", "_rules", "_hit")


def apply_dated_overrides(tix: DataFrame, windows: DataFrame) -> DataFrame:
    """Dated assignment windows overwrite display name and bureau inside the window.

    A window applies when its badge matches and date_start <= issue_date <=
    date_end (whole days, inclusive; a null end is open). Per column the
    highest-priority (then highest rule_id) window that sets a value wins, and it
    beats static overrides. Row count is unchanged. Adds ``dated_rule_applied``.
    """
    per_badge = _rules_by_badge(windows, ["date_start", "date_end", "display_name", "wg2", "reason"])
    j = tix.join(small_side(per_badge), tix["badge"] == per_badge["_rule_badge"], "left")
    d = F.col("issue_date")

    def applies(r):
        return F.coalesce(d.isNotNull() & (r["date_start"] <= d) & (r["date_end"].isNull() | (d <= r["date_end"])), F.lit(False))

    hit = j.withColumn("_hit", _first_values(F.col("_rules"), applies, ["display_name", "wg2"]))
    return hit.withColumns(
        {
            "dated_rule_applied": F.coalesce(
                F.col("_hit.display_name").isNotNull() | F.col("_hit.wg2").isNotNull(), F.lit(False)
            ),
            "officer_display_name": F.coalesce(F.col("_hit.display_name"), F.col("officer_display_name")),
            "wg2": F.coalesce(F.col("_hit.wg2"), F.col("wg2")),
        }
    ).drop("_rule_badge", "_rules", "_hit")


OPEN_END = "2099-12-31"


def split_windows_by_month(windows: DataFrame) -> DataFrame:
    """One row per (window, calendar month it touches), clipped to that month.

    A null end runs to 2099-12-31. A window ending before it starts fails the job.
    """
    end = F.coalesce(F.col("date_end"), F.lit(OPEN_END).cast("date"))
    checked = windows.withColumn(
        "_end",
        F.when(end < F.col("date_start"), F.raise_error(F.concat(
            F.lit("dated override ends before it starts: rule "), F.col("rule_id").cast("string")
        ))).otherwise(end),
    )
    months = checked.select(
        "*",
        F.explode(
            F.sequence(F.trunc("date_start", "MM"), F.trunc("_end", "MM"), F.expr("interval 1 month"))
        ).alias("month_start"),
    )
    return months.select(
        "rule_id", "badge", "month_start",
        F.greatest("date_start", "month_start").alias("part_start"),
        F.least("_end", F.last_day("month_start")).alias("part_end"),
        "wg2", "display_name",
    )
