"""Officers' display name and bureau over time, from the roster, standing corrections and dated windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citewise.functions import badges, text
from citewise.operators.overrides import CONDITION_COLUMNS, apply_dated_overrides, apply_static_overrides
from citewise.operators.roster import enrich

# A day that stands for all days before a badge's first window.
BEFORE_ALL = "1900-01-01"


def assignment_timeline(roster_dim: DataFrame, rules: DataFrame, windows: DataFrame) -> DataFrame:
    """One row per badge and period of unchanged name and bureau; each day lies in exactly one period.

    Name and bureau only change where a window starts or on the day after one
    ends. The overrides are therefore applied to one day of each stretch between
    such borders, by the same operators that attribute tickets, and neighbouring
    stretches with equal values are joined. Corrections with a condition are left
    out, as they hold for single tickets. The first period has no start, the last
    no end.
    """
    known = roster_dim.select("badge")
    for table in (rules, windows):
        known = known.union(table.select(badges.pad_to(text.strip("badge"))))
    known = known.where(F.col("badge").isNotNull()).distinct()
    tested = {c: F.lit(None).cast("string") for c in CONDITION_COLUMNS if c != "badge"}
    baseline = apply_static_overrides(enrich(known.withColumns(tested), roster_dim), rules.where(F.col("condition_column").isNull()))
    baseline = baseline.select("badge", "officer_display_name", "wg2")

    real = windows.where(F.col("date_end").isNull() | (F.col("date_end") >= F.col("date_start")))
    borders = real.select(
        badges.pad_to(text.strip("badge")).alias("badge"), F.explode(F.array("date_start", F.date_add("date_end", 1))).alias("issue_date")
    )
    first = known.withColumn("issue_date", F.lit(None).cast("date"))
    stretches = borders.where(F.col("issue_date").isNotNull()).union(first).distinct()
    earliest = F.least(F.date_sub(F.min("issue_date").over(Window.partitionBy("badge")), 1), F.lit(BEFORE_ALL).cast("date"))
    stretches = stretches.withColumn("valid_from", F.col("issue_date")).withColumn("issue_date", F.coalesce("issue_date", earliest))
    days = apply_dated_overrides(stretches.join(baseline, "badge"), windows)

    # A badge has two borders per window at most, so these groups stay small.
    in_order = Window.partitionBy("badge").orderBy("issue_date")
    value = F.struct("officer_display_name", "wg2")
    starts = days.withColumn("_before", F.lag(value).over(in_order)).where(F.col("valid_from").isNull() | ~F.col("_before").eqNullSafe(value))
    return starts.select(
        "badge", F.row_number().over(in_order).alias("period_no"), "valid_from",
        F.date_sub(F.lead("valid_from").over(in_order), 1).alias("valid_to"), "officer_display_name", "wg2",
    )
