"""Gap-free row numbering without an unpartitioned window.

Rows are range-partitioned and sorted on the ordering keys; each partition's
row count gives a cumulative offset (a tiny table, one row per partition), and
a row's number is its partition offset plus its position inside the partition.
The data is shuffled once and never gathered into a single task. Partitions and
positions are fixed in a checkpoint first: counts and rows taken from two runs of
the same plan could fall into different ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citewise.tables import stable

_LOW_BITS = (1 << 33) - 1


def with_sequence(df: DataFrame, order: list[Column], name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (the ordering must be total for a stable result)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        # The id's low 33 bits count rows in partition order.
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )
    ranged = stable(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    # One row per range partition: at most n rows, a bound set here, so no count is needed to broadcast it.
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_pos") + 1).cast("bigint")
    )
    return out.drop("_pid", "_pos", "_off")
