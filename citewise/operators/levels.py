"""When each bureau's daily ticket level shifted, and by how much."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.functions import text
from citewise.functions.levels import level_starts
from citewise.tables import stable

LEVELS = "bureau string, level_no int, first_day date, last_day date, tickets bigint, daily_mean double, change_pct double"


def bureau_level_shifts(tix: DataFrame, min_days: int = 14) -> DataFrame:
    """One row per bureau and level: a stretch of at least ``min_days`` days with a steady number of tickets a day.

    Counted are all days from the first to the last ticket of any bureau, but for
    calendar months without any ticket, whose exports are missing. Tickets are
    counted per bureau and day first, so what one task searches is a bureau's
    days, however many tickets it has. Without dated tickets there are no rows.
    """
    if min_days < 1:
        raise ValueError("a level needs at least one day")
    dated = tix.where(F.col("issue_date").isNotNull())
    counts = stable(dated.groupBy(text.upper_clean("wg2").alias("bureau"), "issue_date").agg(F.count("*").alias("tickets")))
    span = counts.agg(F.min("issue_date").alias("first"), F.max("issue_date").alias("last"))
    months = counts.select(F.trunc("issue_date", "month").alias("month")).distinct()
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day")).withColumn("month", F.trunc("day", "month"))
    days = calendar.join(months, "month", "left_semi").agg(F.sort_array(F.collect_list("day")).alias("days"))
    bureaus = counts.where(F.col("bureau").isNotNull()).groupBy("bureau").agg(
        F.map_from_entries(F.collect_list(F.struct("issue_date", "tickets"))).alias("found")
    )
    filled = bureaus.withColumn("days", days.scalar()).select(
        "bureau", "days", F.transform("days", lambda d: F.coalesce(F.col("found")[d], F.lit(0))).alias("tickets")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for bureau, days_, tickets in zip(batch["bureau"], batch["days"], batch["tickets"]):
                starts = level_starts(np.asarray(tickets), min_days)
                before = None
                for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(tickets)]), 1):
                    total = int(np.sum(tickets[start:end]))
                    mean = total / (end - start)
                    rows.append((bureau, i, days_[start], days_[end - 1], total, mean, 100 * (mean - before) / before if before else None))
                    before = mean
            yield pd.DataFrame(rows, columns=["bureau", "level_no", "first_day", "last_day", "tickets", "daily_mean", "change_pct"])

    return filled.mapInPandas(cut, LEVELS)
