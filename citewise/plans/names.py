"""Name agreement audit and the name-based fallback join."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from citewise.functions import text
from citewise.functions.similarity import name_grams, shared_grams_needed, token_set_score
from citewise.tables import small_side, stable

LOW_SCORE = 70
MATCH_SCORE = 80


def scored_pairs(rows: DataFrame) -> DataFrame:
    """The similarity of each distinct pair of an exported (_xn) and a roster last name (_rn)."""
    pairs = rows.where(F.col("_xn").isNotNull() & F.col("_rn").isNotNull()).select("_xn", "_rn").distinct()
    return pairs.withColumn("last_name_fuzzy_score", token_set_score("_xn", "_rn"))


def score_name_agreement(attributed: DataFrame) -> DataFrame:
    """Add ``last_name_fuzzy_score``: how well the exported last name agrees with the roster's.

    Only matched rows are scored, and only distinct (export, roster) name pairs
    reach the Python scorer; scores join back on the pair. It never changes the
    match.
    """
    exported = text.clean("officer_last_name")
    rostered = text.clean("roster_last_name")
    rows = attributed.withColumns({"_xn": F.when(F.col("assignment_found"), exported), "_rn": F.when(F.col("assignment_found"), rostered)})
    # Written once, so that checking its size does not read the tickets and score all names a second time.
    return rows.join(small_side(stable(scored_pairs(rows))), ["_xn", "_rn"], "left").drop("_xn", "_rn")


def name_agreement_report(spark, path: str) -> DataFrame:
    """Per matched ticket: both last names, the score, and whether it is low."""
    from citewise.plans import inputs

    scored = score_name_agreement(inputs.enriched(spark, path))
    return scored.where(F.col("assignment_found")).select(
        "source_file", "file_row", "badge",
        text.clean("officer_last_name").alias("export_last_name"),
        F.col("roster_last_name"),
        "last_name_fuzzy_score",
        F.coalesce(F.col("last_name_fuzzy_score") < LOW_SCORE, F.lit(False)).alias("low_score"),
    )


@F.pandas_udf(ArrayType(StringType()))
def _grams(names: pd.Series) -> pd.Series:
    return names.map(name_grams)


def _initial_last(first, last) -> F.Column:
    f = text.clean(first)
    lst = text.clean(last)
    return F.when(f.isNotNull() & lst.isNotNull(), F.upper(F.concat(F.substring(f, 1, 1), F.lit(" "), lst)))


def candidate_pairs(names: DataFrame, others: DataFrame, min_score: int = MATCH_SCORE) -> DataFrame:
    """Pairs of ``names`` and ``others`` (columns _name and _rname, no repeats) that may score ``min_score``; none that does is missing.

    Names that similar share a number of character pairs that follows from their
    lengths. So they meet when only each name's rarest pairs are joined, leaving
    out one fewer than it must share, and are kept when they share enough in all.
    """
    size = F.size("_grams") - 1
    # Names over twice as long can only match through whole words, whose number of pairs does not depend on the longer name.
    least = F.array_min(F.transform(F.sequence(F.lit(1), 2 * size), lambda other: shared_grams_needed(size, other, min_score)))
    grams = others.select("_rname", _grams("_rname").alias("_grams"))
    frequency = grams.select(F.explode("_grams").alias("_gram")).groupBy("_gram").agg(F.count("*").alias("_n"))

    def rarest(side: DataFrame, name: str) -> DataFrame:
        keyed = side.select(name, "_grams", least.alias("_least"), F.explode("_grams").alias("_gram")).join(small_side(frequency), "_gram", "left")
        place = F.row_number().over(Window.partitionBy(name).orderBy(F.coalesce("_n", F.lit(0)), "_gram"))
        return keyed.withColumn("_place", place).where(F.col("_place") <= F.size("_grams") - F.col("_least") + 1).select("_gram", name, "_grams")

    met = rarest(names.select("_name", _grams("_name").alias("_grams")), "_name").join(
        small_side(rarest(grams, "_rname").withColumnRenamed("_grams", "_rgrams")), "_gram"
    )
    enough = shared_grams_needed(size, F.size("_rgrams") - 1, min_score)
    return met.where(F.size(F.array_intersect("_grams", "_rgrams")) >= enough).select("_name", "_rname").distinct()


def fuzzy_fallback_join(tickets: DataFrame, roster_lines: DataFrame, min_score: int = MATCH_SCORE) -> DataFrame:
    """Tickets that miss on badge take the best roster line by 'initial last-name' similarity.

    Only distinct names that share enough rare character pairs are scored (see
    ``candidate_pairs``), so no match is missed and no cross product is formed.
    The best line per name (highest score, then smallest ref_number) joins back.
    Adds ``fuzzy_ref_number``, ``fuzzy_display_name`` and ``fuzzy_score`` (null
    when nothing reaches the threshold).
    """
    misses = tickets.where(~F.col("assignment_found")).select(
        _initial_last("officer_first_name", "officer_last_name").alias("_name")
    ).where(F.col("_name").isNotNull()).distinct()
    lines = roster_lines.select(
        "ref_number", _initial_last("first_name", "last_name").alias("_rname"),
        F.coalesce(text.clean("proposed_display"), F.col("standard_name")).alias("_rdisplay"),
    ).where(F.col("_rname").isNotNull())
    pairs = candidate_pairs(misses, lines.select("_rname").distinct(), min_score)
    scores = pairs.withColumn("_score", token_set_score("_name", "_rname")).where(F.col("_score") >= min_score)
    best_line = scores.join(lines, "_rname")
    best = best_line.groupBy("_name").agg(
        F.max_by(F.struct("ref_number", "_rdisplay", "_score"), F.struct(F.col("_score"), -F.col("ref_number"))).alias("b")
    ).select("_name", F.col("b.ref_number").alias("fuzzy_ref_number"), F.col("b._rdisplay").alias("fuzzy_display_name"),
             F.col("b._score").alias("fuzzy_score"))
    keyed = tickets.withColumn(
        "_name", F.when(~F.col("assignment_found"), _initial_last("officer_first_name", "officer_last_name"))
    )
    # Written once, so that checking its size does not score all pairs a second time.
    return keyed.join(small_side(stable(best)), "_name", "left").drop("_name")
