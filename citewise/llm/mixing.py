"""Mixing document sources to target weights by capped water-filling, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citewise.tables import small_side, stable

WORD = r"[^\x20\x09-\x0D]+"
# Draws are 62-bit integers; their first 12 bits name one of 4096 bins.
BIN_SHIFT = 50


def word_count(text: str = "text") -> Column:
    """Number of runs without ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw_number(seed: int) -> Column:
    """The row's place in its source's random order; equal rows draw alike."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 2)


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn. One row per source enters the window."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's target to (source, source_size, weight).

    All targets sum to ``share`` of all sizes. A source stops at ``max_epochs`` times
    its size and the rest is shared again by weight until none is above. Each
    round reads one row of sums; the level rises until no further source is full.
    """
    cap = F.col("source_size") * max_epochs
    level = -1.0
    while True:
        full = cap <= F.col("weight") * level
        total, capped, weight = sources.agg(
            F.sum("source_size") * share, F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not weight:
            return sources.withColumn("target", cap.cast("double"))
        risen = max(0.0, (total - capped) / weight)
        if risen <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level).cast("double"))
        level = risen


def _extra_limits(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source, the draw below which rows are taken once more, so that their words come nearest the fractional part.

    Sums per source and bin find the bin in which the part ends; only the rows of that bin are sorted.
    """
    parts = sources.select("source", F.col("target") - F.col("epochs") * F.col("source_size")).toDF("source", "part")
    bins = sized.groupBy("source", F.shiftright("draw", BIN_SHIFT).alias("bin")).agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bin")) - F.col("words")
    bins = bins.withColumn("before", before).alias("b").join(parts.alias("p"), F.expr("b.source <=> p.source"))
    last = bins.where("before < part and part <= before + words").select("b.source", "bin", "before", "part")
    rows = sized.alias("s").join(
        small_side(last).alias("l"), F.expr(f"s.source <=> l.source and shiftright(s.draw, {BIN_SHIFT}) = l.bin")
    ).select("l.*", "size", "draw")
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("is_over", F.col("before") + upto - F.col("size") / 2 > F.col("part"))
    return rows.groupBy("source").agg(
        F.coalesce(F.min(F.when(F.col("is_over"), F.col("draw"))), F.shiftleft(F.first("bin") + 1, BIN_SHIFT)).alias("limit")
    )


def plan_mix(
    sized: DataFrame, weights: tuple[float, ...], share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """One row per source of ``sized`` (source, size, draw): source_size, weight, target, epochs and limit.

    A row is taken ``epochs`` times, and once more if its draw is below ``limit``.
    """
    sources = stable(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = fill_targets(stable(cycled_weights(sources, weights)), share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = stable(sources.withColumn("epochs", epochs.cast("long")))
    limits = stable(_extra_limits(sized, sources))
    joined = sources.alias("s").join(limits.alias("l"), F.expr("s.source <=> l.source"), "left")
    return stable(joined.select("s.*", F.coalesce("limit", F.lit(0)).cast("long").alias("limit")))


def with_repeats(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and repeats, the times each row (source, draw) is taken."""
    plan = small_side(plan.select(F.col("source").alias("plan_source"), "source_size", "target", "epochs", "limit"))
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    repeats = F.col("epochs") + (F.col("draw") < F.col("limit")).cast("long")
    return joined.withColumn("repeats", repeats).drop("plan_source", "epochs", "limit")


def size_documents(documents: DataFrame, seed: int = 1) -> DataFrame:
    """The light table that a mix is planned on: doc_id, source, size in words and draw."""
    return documents.select("doc_id", "source", word_count().alias("size"), draw_number(seed).alias("draw"))


def mix_report(documents: DataFrame, weights: tuple[float, ...], share: float = 1.5, max_epochs: float = 2.0, seed: int = 1) -> DataFrame:
    """Per row of ``documents`` (doc_id, source, text): size, source_size, target of its source, repeats and taken words.

    A null source is a source of its own. Sources without words have target 0.
    The same rows and seed give the same mix, however they are partitioned.
    """
    sized = stable(size_documents(documents, seed))
    mixed = with_repeats(sized, plan_mix(sized, weights, share, max_epochs))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken"))


def mix_documents(documents: DataFrame, weights: tuple[float, ...], share: float = 1.5, max_epochs: float = 2.0, seed: int = 1) -> DataFrame:
    """The mixed ``documents``: each row as often as the mix takes it, with its own columns."""
    plan = plan_mix(stable(size_documents(documents, seed)), weights, share, max_epochs)
    row = documents.select("source", draw_number(seed).alias("draw"), F.struct(*documents.columns).alias("row"))
    copies = F.explode(F.array_repeat("row", F.col("repeats").cast("int"))).alias("row")
    return with_repeats(row, plan).where("repeats > 0").select(copies).select("row.*")
