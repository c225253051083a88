"""Current status and fine of every ticket, kept up to date while export rows stream in.

Each micro-batch is reduced to one row per ticket, load time and status, and
these rows are stored with the batch's number. They merge by sums, minima and
maxima, so the order of arrival doesn't matter, and a batch that is written
again after a stop counts once. A ticket number that stands on very many rows
is reduced in every task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citewise import tables as t
from citewise.operators import conform

STATE = (
    "batch_id long, ticket_number string, loaded_at timestamp_ntz, status string, n long, "
    "first_place struct<source_file: string, file_row: int>, last_place struct<source_file: string, file_row: int>, "
    "fine struct<source_file: string, file_row: int, amount: decimal(18,2)>"
)
KEYS = ["ticket_number", "loaded_at", "status"]


def batch_state(exports: DataFrame, batch_id: int) -> DataFrame:
    """One row per ticket number, load time and status of a batch of export rows."""
    place = F.struct("source_file", "file_row")
    fine = F.when(F.col("fine_amount").isNotNull(), F.struct("source_file", "file_row", F.col("fine_amount").alias("amount")))
    rows = conform.tickets(exports).where(F.col("ticket_number").isNotNull())
    state = rows.groupBy(*KEYS).agg(F.count("*").alias("n"), F.min(place).alias("first_place"), F.max(place).alias("last_place"), F.max(fine).alias("fine"))
    return state.select(F.lit(batch_id).cast("long").alias("batch_id"), *KEYS, "n", "first_place", "last_place", "fine")


def ticket_status(state: DataFrame) -> DataFrame:
    """Per ticket number: first and current status, since when it has held, the last known fine, and when and how often it was exported.

    Rows are ordered by load time, source_file and file_row; those without a
    status don't interrupt it. The current status began with the first load that
    has it after the last row with another one.
    """
    merge = lambda keys, n: state_rows(keys).agg(
        n, F.min("first_place").alias("first_place"), F.max("last_place").alias("last_place"), F.max("fine").alias("fine")
    )
    state_rows = lambda keys: (state if "batch_id" in keys else once).groupBy(*keys)
    once = merge(["batch_id", *KEYS], F.max("n").alias("n"))
    loads = merge(KEYS, F.sum("n").alias("n"))
    known = F.col("status").isNotNull()
    last = F.struct("loaded_at", "last_place", "status")
    tickets = loads.groupBy("ticket_number").agg(
        F.min(F.when(known, F.struct("loaded_at", "first_place", "status"))).alias("first"),
        F.max(F.when(known, last)).alias("last"),
        F.collect_list(F.when(known, last)).alias("loads"),
        F.max(F.when(F.col("fine").isNotNull(), F.struct("loaded_at", "fine"))).alias("fined"),
        F.min("loaded_at").alias("first_seen"), F.max("loaded_at").alias("last_seen"), F.sum("n").alias("rows_seen"),
    )
    current = F.col("last.status")
    other = F.array_max(F.filter("loads", lambda x: x["status"] != current))
    place = lambda x: F.struct(x["loaded_at"], x["last_place"])
    run = F.filter("loads", lambda x: (x["status"] == current) & (F.col("other").isNull() | (place(x) > place(F.col("other")))))
    return tickets.withColumn("other", other).select(
        "ticket_number", F.col("first.status").alias("first_status"), current.alias("status"),
        F.array_min(F.transform(run, lambda x: x["loaded_at"])).cast("timestamp").alias("status_since"),
        F.col("fined.fine.amount").alias("fine_amount"), F.col("first_seen").cast("timestamp").alias("first_seen"),
        F.col("last_seen").cast("timestamp").alias("last_seen"), "rows_seen",
    )


def start_status_stream(spark: SparkSession, exports_path: str, store: str, available_now: bool = True, files_per_batch: int = 100) -> StreamingQuery:
    """Start reading export files under ``exports_path``; state and checkpoint are kept under ``store``.

    Started again, it goes on with files that are new. With ``available_now`` it
    stops when all files have been read.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch_state(batch, batch_id).write.mode("append").parquet(f"{store}/state")

    rows = spark.readStream.schema(t.TABLE_SCHEMAS[t.TICKET_EXPORTS]).option("maxFilesPerTrigger", files_per_batch).parquet(exports_path)
    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", f"{store}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_ticket_status(spark: SparkSession, store: str) -> DataFrame:
    """The result as of the last finished batch."""
    return ticket_status(spark.read.schema(STATE).parquet(f"{store}/state"))
