"""Roster upkeep: merging unit submissions and conflict resolutions, the change
log, and restating tickets against a corrected roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.functions.badges import badge_key
from citewise.tables import small_side

NAME_COLUMNS = ["standard_name", "proposed_display", "conflict_resolution", "special_notes"]


def _latest_per_badge(df: DataFrame, badge_col: str, id_col: str, fields: list[str]) -> DataFrame:
    keyed = df.select(badge_key(badge_col).alias("badge"), F.struct(F.col(id_col), *[F.col(f) for f in fields]).alias("s"))
    return keyed.where(F.col("badge").isNotNull()).groupBy("badge").agg(F.max("s").alias("s")).select("badge", "s.*")


def merge_roster_updates(roster: DataFrame, submissions: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Name and note columns updated: a conflict beats a submission, which beats the master.

    The winning source replaces all four columns, nulls included. Roster rows
    without a valid badge are dropped; the rest all stay.
    """
    base = roster.select("ref_number", badge_key("badge_number").alias("badge"), *NAME_COLUMNS).where(
        F.col("badge").isNotNull()
    )
    sub = _latest_per_badge(submissions, "current_badge", "submission_id", [
        "proposed_standard_name", "proposed_display", "conflict_resolution", "special_notes",
    ]).select("badge", F.lit(True).alias("_sub"), *[F.col(c).alias(f"sub_{c}") for c in [
        "proposed_standard_name", "proposed_display", "conflict_resolution", "special_notes"]])
    con = _latest_per_badge(conflicts, "badge", "conflict_id", ["proposed_resolution", "resolution_method"]).select(
        "badge", F.lit(True).alias("_con"), "proposed_resolution", "resolution_method"
    )
    j = base.join(small_side(sub), "badge", "left").join(small_side(con), "badge", "left")
    is_con = F.coalesce(F.col("_con"), F.lit(False))
    is_sub = F.coalesce(F.col("_sub"), F.lit(False))
    return j.select(
        "ref_number", "badge",
        F.when(is_con, F.col("standard_name")).when(is_sub, F.col("sub_proposed_standard_name")).otherwise(F.col("standard_name")).alias("standard_name"),
        F.when(is_con, F.col("proposed_resolution")).when(is_sub, F.col("sub_proposed_display")).otherwise(F.col("proposed_display")).alias("proposed_display"),
        F.when(is_con, F.lit("Yes")).when(is_sub, F.col("sub_conflict_resolution")).otherwise(F.col("conflict_resolution")).alias("conflict_resolution"),
        F.when(is_con, F.concat(F.lit("Conflict: "), F.col("resolution_method"))).when(is_sub, F.col("sub_special_notes")).otherwise(F.col("special_notes")).alias("special_notes"),
        F.when(is_con, "CONFLICT").when(is_sub, "SUBMISSION").otherwise("MASTER").alias("update_source"),
    )


def roster_change_log(roster: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per roster line whose name or note columns really changed, before and after."""
    before = roster.select("ref_number", *[F.col(c).alias(f"before_{c}") for c in NAME_COLUMNS])
    after = merged.select("ref_number", "badge", "update_source", *[F.col(c).alias(f"after_{c}") for c in NAME_COLUMNS])
    j = after.join(before, "ref_number")
    same = F.lit(True)
    for c in NAME_COLUMNS:
        same = same & F.col(f"before_{c}").eqNullSafe(F.col(f"after_{c}"))
    cols = ["ref_number", "badge", "update_source"] + [x for c in NAME_COLUMNS for x in (f"before_{c}", f"after_{c}")]
    return j.where(~same).select(*cols)


def change_counts(changes: DataFrame) -> DataFrame:
    """Changed lines per update source (the log's summary)."""
    return changes.groupBy("update_source").agg(F.count(F.lit(1)).alias("changed_rows"))


def restate_assignments(overridden: DataFrame, roster_dim: DataFrame, year_month_key: int = 202512) -> DataFrame:
    """Re-join one month's tickets to a corrected roster, counting changed bureaus.

    ``overridden`` holds attributed tickets after static overrides. Matched rows
    take the roster's display name and bureau; unmatched rows keep theirs.
    """
    month = overridden.where(F.col("year_month_key") == year_month_key)
    dim = roster_dim.select(F.col("badge").alias("_b"), F.col("display_name").alias("_name"), F.col("wg2").alias("_wg2"), F.lit(True).alias("_hit"))
    j = month.join(small_side(dim), month["badge"] == dim["_b"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(
        "source_file", "file_row", "badge",
        F.when(hit, F.col("_name")).otherwise(F.col("officer_display_name")).alias("officer_display_name"),
        F.when(hit, F.col("_wg2")).otherwise(F.col("wg2")).alias("wg2"),
        (hit & ~F.col("wg2").eqNullSafe(F.col("_wg2"))).alias("corrected"),
    )
