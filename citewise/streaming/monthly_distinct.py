"""Distinct officers and ticketed vehicles of any span of months, from sketches stored per month.

Each micro-batch of export files adds one pair of HyperLogLog sketches per month.
Sketches merge in any order and repeated rows don't change them, so a batch that
is stored twice after a stop does no harm, and no ticket is ever read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citewise import tables as t
from citewise.functions import dates, text
from citewise.operators import conform

# 2 ** SKETCH_BITS registers: a standard error below 1%, and some 16 KB for a month at most.
SKETCH_BITS = 14
STORED = "year_month_key int, officers binary, vehicles binary"


def month_sketches(exports: DataFrame) -> DataFrame:
    """One row per month with the sketches of its badges and of its plates with their states; undated rows don't count."""
    plate, state = (F.upper(text.strip(F.col(c))) for c in ("plate", "plate_state"))
    vehicle = F.when(plate != "", F.concat_ws("\n", plate, F.coalesce(state, F.lit(""))))
    rows = conform.tickets(exports).where(F.col("issue_date").isNotNull())
    return rows.groupBy("year_month_key").agg(
        F.hll_sketch_agg("badge", SKETCH_BITS).alias("officers"), F.hll_sketch_agg(vehicle, SKETCH_BITS).alias("vehicles")
    )


def distinct_over_spans(sketches: DataFrame, as_of: str = "2026-01-15") -> DataFrame:
    """Estimated distinct officers and vehicles for each span of consecutive months in the reporting window; 0 without tickets."""
    keys = dates.window_month_keys(as_of)
    spans = [(start, end, key) for i, start in enumerate(keys) for end in keys[i:] for key in keys if start <= key <= end]
    months = sketches.where(F.col("year_month_key").isin(*keys)).groupBy("year_month_key").agg(
        F.hll_union_agg("officers").alias("officers"), F.hll_union_agg("vehicles").alias("vehicles")
    )
    spanned = sketches.sparkSession.createDataFrame(spans, "from_month int, to_month int, year_month_key int")

    def count(sketch: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0)).cast("double").alias(sketch)

    # At most one row for each month of the window.
    joined = spanned.join(F.broadcast(months), "year_month_key", "left")
    return joined.groupBy("from_month", "to_month").agg(count("officers"), count("vehicles"))


def start_sketch_stream(spark: SparkSession, exports_path: str, store: str, files_per_batch: int = 1000) -> StreamingQuery:
    """Add the export files under ``exports_path`` that are new to the sketches under ``store``, then stop."""
    def process(batch: DataFrame, batch_id: int) -> None:
        month_sketches(batch).write.mode("append").parquet(f"{store}/months")

    rows = spark.readStream.schema(t.TABLE_SCHEMAS[t.TICKET_EXPORTS]).option("maxFilesPerTrigger", files_per_batch).parquet(exports_path)
    return rows.writeStream.foreachBatch(process).option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).start()


def read_sketches(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(f"{store}/months")
