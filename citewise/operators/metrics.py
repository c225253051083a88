"""Department metric sheets in long form and their KPI bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.functions import dates, text

# Percentage thresholds of the KPI bands, best first.
BANDS = [("A", 50), ("B", 45), ("C", 40), ("D", 35)]


def read_metric_sheet(cells: DataFrame) -> DataFrame:
    """Typed monthly values per sheet and item, without Grand Total rows."""
    item = text.strip("tracked_item")
    return cells.where(F.coalesce(F.lower(item) != "grand total", F.lit(True))).select(
        "cell_id", "sheet", item.alias("tracked_item"),
        dates.month_label_start("month_label").alias("month_start"),
        text.clean("value_text").try_cast("double").alias("value"),
    )


def kpi_bands(metrics: DataFrame, month_start: str = "2025-12-01") -> DataFrame:
    """Per tracked item the month's largest value; percentage items are banded."""
    g = metrics.where((F.col("month_start") == F.lit(month_start).cast("date")) & F.col("value").isNotNull()).groupBy(
        "tracked_item"
    ).agg(F.max("value").alias("value"))
    pct = F.col("tracked_item").endswith("%")
    band = F.lit("E")
    for name, floor in reversed(BANDS):
        band = F.when(F.col("value") >= floor, F.lit(name)).otherwise(band)
    return g.select(
        "tracked_item", "value",
        F.when(pct, band).alias("band"),
        F.when(pct, F.concat(F.format_string("%.1f", F.col("value")), F.lit("%"))).otherwise(
            F.col("value").cast("bigint").cast("string")
        ).alias("display"),
    )
