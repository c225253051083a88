"""Appending newly arrived drone-patrol tickets to the patrol log as exports land.

Export rows dropped into a landing folder are read with Structured Streaming.
Each micro-batch is attributed exactly as the staging job does (roster, static
overrides, dated windows) and its drone-patrol tickets are appended to the log
unless their logged number is already there. A retried batch therefore adds
nothing twice, and the stream's checkpoint records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citewise import tables as t
from citewise.operators import conform, dfr, overrides, roster
from citewise.plans.publish import append_new_log_rows


def attribute(batch: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed, roster-joined and override-adjusted tickets of one batch of export rows."""
    tix = conform.tickets(batch)
    e = roster.enrich(tix, roster.load_roster(t.read_table(spark, tables_dir, t.ROSTER)))
    s = overrides.apply_static_overrides(e, t.read_table(spark, tables_dir, t.STATIC_OVERRIDES))
    return overrides.apply_dated_overrides(s, t.read_table(spark, tables_dir, t.DATED_OVERRIDES))


def start_log_stream(
    spark: SparkSession, landing_dir: str, tables_dir: str, log_dir: str, checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed and stops."""
    schema = t.read_table(spark, tables_dir, t.TICKET_EXPORTS).schema

    def process(batch: DataFrame, batch_id: int) -> None:
        staged = attribute(batch, spark, tables_dir)
        append_new_log_rows(dfr.project_dfr_log(staged.where(dfr.is_dfr_row(staged))), log_dir)

    writer = (
        spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing_dir)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
