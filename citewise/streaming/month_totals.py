"""Monthly ticket counts and fines by type and status, kept current while export files arrive.

Each micro-batch stores one row per ticket whose latest state it changed, with the
state that this replaces, and one small row per month, type and status with what
the batch added and withdrew. The result is the sum of those small rows, so no
ticket is read again to show it. Both carry the batch's number: a batch that is
stored twice after a stop compares with the same earlier states and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citewise import tables as t
from citewise.operators import conform

GROUP = ["year_month_key", "type", "status"]
STATE = (
    "struct<loaded_at: timestamp_ntz, source_file: string, file_row: int, year_month_key: int, type: string, status: string, "
    "fines: decimal(28,2)>"
)
LATEST = f"ticket_number string, tickets long, now {STATE}, before {STATE}, batch_id long"
CHANGES = "batch_id long, year_month_key int, type string, status string, tickets long, fines decimal(28,2)"


def changed_tickets(exports: DataFrame, stored: DataFrame) -> DataFrame:
    """Latest state of every ticket in ``exports`` that is newer than its ``stored`` one, beside the one it replaces.

    The latest row has the largest load time, then source_file, then file_row.
    Rows without a ticket number each count, so they are summed per month, type
    and status. A number that stands on very many rows is reduced in every task
    before the shuffle.
    """
    fine = F.coalesce("fine_amount", F.lit(0)).cast("decimal(28,2)")
    state = F.struct("loaded_at", "source_file", "file_row", *GROUP, fine.alias("fines"))
    loose = F.when(F.col("ticket_number").isNull(), F.struct(*GROUP))
    latest = conform.tickets(exports).groupBy("ticket_number", loose.alias("loose")).agg(
        F.max(state).alias("now"), F.count("*").alias("n"), F.sum(fine).cast("decimal(28,2)").alias("sum")
    )
    numbered = F.col("loose").isNull()
    latest = latest.select(
        "ticket_number", F.when(numbered, 1).otherwise(F.col("n")).cast("long").alias("tickets"),
        F.when(numbered, F.col("now")).otherwise(F.col("now").withField("fines", F.col("sum"))).alias("now"),
    )
    before = stored.where(F.col("ticket_number").isNotNull()).groupBy("ticket_number").agg(F.max("now").alias("before"))
    joined = latest.join(before, "ticket_number", "left")
    return joined.where(F.col("before").isNull() | (F.col("now") > F.col("before")))


def month_changes(changed: DataFrame) -> DataFrame:
    """What changed tickets add to and withdraw from each month, type and status."""
    entry = lambda state, sign: F.struct(
        *[F.col(state)[c].alias(c) for c in GROUP], (sign * F.col("tickets")).alias("tickets"), (sign * F.col(state)["fines"]).alias("fines")
    )
    withdrawn = F.when(F.col("before").isNotNull(), entry("before", F.lit(-1)))
    moves = changed.select(F.explode(F.array(entry("now", F.lit(1)), withdrawn)).alias("m")).where(F.col("m").isNotNull()).select("m.*")
    return moves.groupBy(*GROUP).agg(F.sum("tickets").alias("tickets"), F.sum("fines").cast("decimal(28,2)").alias("fines"))


def month_totals(changes: DataFrame) -> DataFrame:
    """Tickets and fines per month, type and status; groups that every ticket has left are gone."""
    # A repeated batch stored the same rows again.
    totals = changes.distinct().groupBy(*GROUP).agg(F.sum("tickets").alias("tickets"), F.sum("fines").cast("decimal(18,2)").alias("fines"))
    return totals.where(F.col("tickets") != 0)


def start_totals_stream(spark: SparkSession, exports_path: str, store: str, files_per_batch: int = 1000) -> StreamingQuery:
    """Add the export files under ``exports_path`` that are new to the totals under ``store``, then stop."""
    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        latest = f"{store}/latest"
        stored = session.createDataFrame([], LATEST)
        if batch_id > 0:
            stored = session.read.schema(LATEST).parquet(latest).where(F.col("batch_id") < batch_id)
        number = F.lit(batch_id).cast("long").alias("batch_id")
        changed_tickets(batch, stored).select("ticket_number", "tickets", "now", "before", number).write.mode("append").partitionBy("batch_id").parquet(latest)
        changed = session.read.schema(LATEST).parquet(latest).where(F.col("batch_id") == batch_id).distinct()
        month_changes(changed).select(number, *GROUP, "tickets", "fines").write.mode("append").parquet(f"{store}/changes")

    rows = spark.readStream.schema(t.TABLE_SCHEMAS[t.TICKET_EXPORTS]).option("maxFilesPerTrigger", files_per_batch).parquet(exports_path)
    return rows.writeStream.foreachBatch(process).option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).start()


def read_month_totals(spark: SparkSession, store: str) -> DataFrame:
    """The totals as of the last finished batch."""
    return month_totals(spark.read.schema(CHANGES).parquet(f"{store}/changes"))
