"""Publishing the staged fact once together with the tables derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewise.operators import reports
from citewise.plans import pipelines, publish


def derived_tables(fact: DataFrame) -> dict[str, DataFrame]:
    """The report tables computed from a published fact."""
    detail = fact.where(~F.col("is_aggregate"))
    return {
        "overall": reports.ticket_measures(fact),
        "by_officer": detail.groupBy("badge", "officer_display_name", "wg2").agg(
            F.sum("ticket_count").cast("bigint").alias("tickets"),
            F.count_if(F.col("type") == "M").alias("moving"),
            F.count_if(F.col("type") == "P").alias("parking"),
        ),
        "by_officer_month": detail.groupBy("badge", "officer_display_name", "year_month_key").agg(
            F.sum("ticket_count").cast("bigint").alias("tickets")
        ),
        "role_rule_audit": detail.where(F.col("peo_rule_applied")).select(
            "source_file", "file_row", "ticket_number", "badge", "officer_display_name", "issue_date", "type_before", "type"
        ),
        "historical_totals": fact.where(F.col("is_aggregate")).groupBy("year_month_key", "type").agg(
            F.sum("ticket_count").cast("bigint").alias("tickets")
        ),
    }


def publish_report_bundle(spark: SparkSession, path: str, run_ts: str = "2026-03-01 06:00:00", out_dir: str | None = None) -> DataFrame:
    """Write the fact once, derive every report table from the written copy, and
    return a manifest (table, rows, path)."""
    out = out_dir or publish.output_root(spark)
    version = publish.version_name(run_ts)
    bundle_dir = f"{out}/report_bundle/{version}"
    fact_path = f"{bundle_dir}/fact"
    pipelines.staged_tickets(spark, path, run_ts=run_ts).write.mode("overwrite").partitionBy("year_month_key").parquet(fact_path)
    fact = spark.read.parquet(fact_path)
    manifest = [("fact", fact_path)]
    for name, df in derived_tables(fact).items():
        p = f"{bundle_dir}/{name}"
        df.write.mode("overwrite").parquet(p)
        manifest.append((name, p))
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows", F.lit(p).alias("path"))
             for n, p in manifest]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df
