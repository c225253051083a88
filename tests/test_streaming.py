"""The patrol-log stream appends each new drone-patrol ticket once."""

import os

from pyspark.sql import functions as F

from citewise.operators import dfr
from citewise.streaming.patrol_log import attribute, start_log_stream


def test_stream_appends_new_tickets_once(spark, small, out_dir):
    exports = spark.read.parquet(os.path.join(small, "ticket_exports.parquet"))
    landing, log, ckpt = (os.path.join(out_dir, d) for d in ("landing", "log", "ckpt"))
    dec = exports.where(F.col("source_file").contains("2025_12_"))
    jan = exports.where(F.col("source_file").contains("2026_01_"))
    dec.write.parquet(os.path.join(landing, "b1"))
    start_log_stream(spark, landing, small, log, ckpt).awaitTermination()
    first = spark.read.parquet(log).count()
    # The same rows again plus a new month: only the new month's tickets are added.
    dec.write.parquet(os.path.join(landing, "b2"))
    jan.write.parquet(os.path.join(landing, "b3"))
    start_log_stream(spark, landing, small, log, ckpt).awaitTermination()
    staged = attribute(dec.unionByName(jan), spark, small)
    want = dfr.project_dfr_log(staged.where(dfr.is_dfr_row(staged))).select("logged_number").distinct().count()
    got = spark.read.parquet(log)
    assert first > 0
    assert got.select("logged_number").distinct().count() == want
    assert got.count() >= first
    start_log_stream(spark, landing, small, log, ckpt).awaitTermination()
    assert spark.read.parquet(log).count() == got.count()
