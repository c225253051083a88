"""Roster loading and joining tickets to officers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citewise.functions import badges, text
from citewise.tables import small_side

ORG_COLUMNS = ["team", "wg1", "wg2", "wg3", "wg4", "wg5"]
# The one bureau name that reports shorten.
LONG_BUREAU = "SAFE STREETS OPERATIONS CONTROL CENTER"
SHORT_BUREAU = "SSOCC"


def roster_display_name() -> F.Column:
    return text.strip(F.coalesce(text.clean("proposed_display"), F.col("standard_name")))


def load_roster(roster: DataFrame) -> DataFrame:
    """One row per canonical badge: the roster line with the smallest ref_number.

    Lines without a usable badge are dropped; INACTIVE staff stay. The per-badge
    choice is an aggregate (partial per task, then final), so a badge repeated on
    many lines never becomes one large group.
    """
    keyed = roster.select(
        badges.badge_key("badge_number").alias("badge"),
        F.struct(
            F.col("ref_number"),
            roster_display_name().alias("display_name"),
            F.col("title"), F.col("first_name"), text.strip("last_name").alias("last_name"),
            *[F.col(c) for c in ORG_COLUMNS],
            F.col("poss_contract_type"),
            F.upper(text.strip("status")).alias("roster_status"),
            F.col("inactive_reason"),
        ).alias("r"),
    ).where(F.col("badge").isNotNull())
    return keyed.groupBy("badge").agg(F.min("r").alias("r")).select("badge", "r.*")


ROSTER_COLUMNS = [
    "badge", "ref_number", "display_name", "title", "first_name", "last_name", *ORG_COLUMNS,
    "poss_contract_type", "roster_status",
]


def enrich(tix: DataFrame, roster_dim: DataFrame) -> DataFrame:
    """Tickets left-joined to the loaded roster on badge, with display and match columns.

    The roster is unique by badge, so the ticket count never grows; a null badge
    never matches. Roster columns are prefixed ``roster_`` where they would
    collide with ticket columns.
    """
    dim = roster_dim.select(
        F.col("badge").alias("_rbadge"),
        F.lit(True).alias("assignment_found"),
        F.col("display_name").alias("roster_display_name"),
        F.col("ref_number").alias("roster_ref_number"),
        "title", F.col("first_name").alias("roster_first_name"), F.col("last_name").alias("roster_last_name"),
        *ORG_COLUMNS, "poss_contract_type", "roster_status", "inactive_reason",
    )
    j = tix.join(small_side(dim), tix["badge"] == dim["_rbadge"], "left").drop("_rbadge")
    display = F.coalesce(
        F.col("roster_display_name"), F.concat(F.lit("UNKNOWN - "), F.coalesce(F.col("badge"), F.lit("")))
    )
    return j.withColumns(
        {
            "officer_display_name": display,
            "wg2": F.when(F.col("wg2") == LONG_BUREAU, F.lit(SHORT_BUREAU)).otherwise(F.col("wg2")),
            "assignment_found": F.coalesce(F.col("assignment_found"), F.lit(False)),
        }
    ).withColumn(
        "officer_match_quality",
        F.when(F.col("officer_display_name").startswith("UNKNOWN"), F.lit("NO_MATCH")).otherwise(F.lit("DIRECT_BADGE")),
    )


ENRICH_COLUMNS = [
    "source_file", "file_row", "badge", "officer_display_name", "title", *ORG_COLUMNS,
    "roster_status", "officer_match_quality", "assignment_found",
]


def enrich_with_roster(tix: DataFrame, roster_dim: DataFrame) -> DataFrame:
    return enrich(tix, roster_dim).select(*ENRICH_COLUMNS)


def court_badge_key(raw) -> F.Column:
    return badges.badge_key(raw)


def fill_from_roster(court: DataFrame, roster_dim: DataFrame) -> DataFrame:
    """Court rows with org columns filled from the roster; the row's own name wins.

    Row count is unchanged. Unmatched rows that have a badge get 'UNKNOWN' org
    values; rows with no badge keep nulls.
    """
    dim = roster_dim.select(
        F.col("badge").alias("_rbadge"), F.col("display_name").alias("_rname"),
        F.col("wg1").alias("_wg1"), F.col("wg2").alias("_wg2"), F.col("wg3").alias("_wg3"),
        F.col("wg4").alias("_wg4"), F.lit(True).alias("_found"),
    )
    keyed = court.withColumn("badge", court_badge_key("badge_raw"))
    j = keyed.join(small_side(dim), keyed["badge"] == dim["_rbadge"], "left")
    found = F.coalesce(F.col("_found"), F.lit(False))

    def fill(c):
        return F.when(found, F.col(c)).when(F.col("badge").isNotNull(), F.lit("UNKNOWN"))

    return j.select(
        keyed["*"],
        F.coalesce(text.clean("officer_name_raw"), F.col("_rname")).alias("officer_display_name"),
        fill("_wg1").alias("wg1"), fill("_wg2").alias("wg2"), fill("_wg3").alias("wg3"),
        F.when(found, F.col("_wg4")).alias("wg4"),
        found.alias("assignment_found"),
    )


def join_on_key_variants(exports: DataFrame, roster: DataFrame) -> DataFrame:
    """Match each export row to a roster line trying several badge forms in order.

    The roster is indexed under its raw, padded and integer forms (largest
    ref_number wins a collision); each ticket tries raw, zero-stripped, padded,
    integer and padded integer, and the first form found wins. Each try is a
    broadcast lookup on the small index, so tickets are never shuffled. Blank
    badges have no forms.
    """
    raw = text.clean("badge_number")
    integer = badges.integer_text(raw)
    forms = roster.where(F.col("badge_number").isNotNull()).select(
        "ref_number", F.explode(F.array(raw, badges.pad_to(raw), integer)).alias("key")
    ).where(F.col("key").isNotNull())
    index = small_side(forms.groupBy("key").agg(F.max("ref_number").alias("ref")))

    t = text.clean("officer_id")
    t_int = badges.integer_text(t)
    tries = [
        ("RAW", t),
        ("STRIPPED", badges.strip_zeros(t)),
        ("PADDED", badges.pad_to(t)),
        ("INTEGER", t_int),
        ("PADDED_INTEGER", badges.pad_to(t_int)),
    ]
    out = exports.select("source_file", "file_row", *[k.alias(f"_k_{n}") for n, k in tries])
    for n, _ in tries:
        idx = index.select(F.col("key").alias(f"_i_{n}"), F.col("ref").alias(f"_r_{n}"))
        out = out.join(idx, out[f"_k_{n}"] == idx[f"_i_{n}"], "left")
    ref = F.coalesce(*[F.col(f"_r_{n}") for n, _ in tries])
    form = F.coalesce(*[F.when(F.col(f"_r_{n}").isNotNull(), F.lit(n)) for n, _ in tries])
    return out.select("source_file", "file_row", ref.alias("matched_ref_number"), form.alias("matched_form"))


def choose_join_key(exports: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster match rate of the RAW, NUMERIC and PADDED badge keys, and the one to use."""
    def numeric(c):
        v = badges.strip_zeros(badges.cut_at_dot(text.strip(c)))
        return F.when(v.rlike(badges.DIGITS), v)

    strategies = {
        "RAW": (text.strip("officer_id"), text.strip("badge_number")),
        "NUMERIC": (numeric("officer_id"), numeric("badge_number")),
        "PADDED": (badges.pad_to(numeric("officer_id")), badges.pad_to(numeric("badge_number"))),
    }
    t = exports.select(*[k.alias(f"_t_{n}") for n, (k, _) in strategies.items()])
    for n, (_, rk) in strategies.items():
        keys = roster.select(rk.alias(f"_r_{n}")).where(F.col(f"_r_{n}").isNotNull()).distinct()
        keys = keys.withColumn(f"_hit_{n}", F.lit(True))
        t = t.join(small_side(keys), t[f"_t_{n}"] == keys[f"_r_{n}"], "left")
    agg = t.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(F.col(f"_hit_{n}")).alias(n) for n in strategies])
    tie_order = {"PADDED": 0, "NUMERIC": 1, "RAW": 2}
    rows = agg.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(n).alias("strategy"), F.col(n).alias("matched_rows"), F.col("total").alias("total_rows"),
                         F.lit(tie_order[n]).alias("_tie"))
                for n in strategies
            ])
        ).alias("s")
    ).select("s.*").withColumn(
        "match_rate", F.when(F.col("total_rows") > 0, F.col("matched_rows") / F.col("total_rows")).otherwise(F.lit(0.0))
    )
    # Three rows only: a window over the whole result is cheap here.
    best = F.max(F.struct(F.col("match_rate"), -F.col("_tie"))).over(Window.partitionBy(F.lit(1)))
    return rows.select(
        "strategy", "matched_rows", "total_rows", "match_rate",
        (F.struct(F.col("match_rate"), -F.col("_tie")) == best).alias("chosen"),
    )


def unmatched_badges(tix: DataFrame, roster_dim: DataFrame) -> DataFrame:
    """Badges on tickets that the roster does not know, with rows and a sample raw name."""
    known = small_side(roster_dim.select("badge"))
    return (
        tix.where(F.col("badge").isNotNull())
        .join(known, "badge", "left_anti")
        .groupBy("badge")
        .agg(F.count(F.lit(1)).alias("ticket_rows"), F.min("officer_name_raw").alias("sample_name"))
    )


def inactive_staff_tickets(tix: DataFrame, roster_dim: DataFrame) -> DataFrame:
    """Tickets written under badges that the roster marks INACTIVE, per badge."""
    inactive = roster_dim.where(F.upper(text.strip("roster_status")) == "INACTIVE").select(
        "badge", "display_name", "inactive_reason"
    )
    per_badge = tix.groupBy("badge").agg(
        F.count(F.lit(1)).alias("ticket_rows"),
        F.min("issue_date").alias("first_issue_date"),
        F.max("issue_date").alias("last_issue_date"),
    )
    return per_badge.join(small_side(inactive), "badge").select(
        "badge", "display_name", "inactive_reason", "ticket_rows", "first_issue_date", "last_issue_date"
    )


def badge_name_conflicts(roster: DataFrame) -> DataFrame:
    """Badges whose roster lines carry more than one distinct display name."""
    lines = roster.select(badges.badge_key("badge_number").alias("badge"), roster_display_name().alias("name"))
    pairs = lines.where(F.col("badge").isNotNull() & F.col("name").isNotNull()).distinct()
    return (
        pairs.groupBy("badge")
        .agg(F.sort_array(F.collect_list("name")).alias("names"))
        .withColumn("name_count", F.size("names"))
        .where(F.col("name_count") > 1)
    )


def validate_roster(roster: DataFrame, min_rows: int = 50, max_null_pct: float = 10.0) -> DataFrame:
    """Roster checks: required columns, enough rows, few null badges."""
    has_cols = all(c in roster.columns for c in ("badge_number", "standard_name"))
    return roster.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(text.clean("badge_number").isNull()).alias("null_badges"),
    ).select(
        "rows", "null_badges",
        F.when(F.col("rows") > 0, 100.0 * F.col("null_badges") / F.col("rows")).alias("null_badge_pct"),
        (F.col("rows") < min_rows).alias("too_few_rows"),
    ).select(
        "*",
        F.coalesce(F.col("null_badge_pct") > max_null_pct, F.lit(False)).alias("too_many_null_badges"),
        F.lit(has_cols).alias("has_required_columns"),
    )
