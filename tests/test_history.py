"""History operators: gap filling, expansion, numbering and de-duplication."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from citewise.functions.sequence import with_sequence
from citewise.operators import conform, history
from citewise.plans import publish
from tests.rows import export_row, exports

SUMMARY_SCHEMA = "summary_file string, row_no int, type_label string, ticket_count bigint, month_label string"


def _summary(spark):
    return spark.createDataFrame(
        [
            ("s1.csv", 1, "M", 10, "01-25"),
            ("s1.csv", 2, "P", 20, "01-25"),
            ("s2.csv", 3, "m ", 12, "01-25"),  # a second summary of the same month: the later line wins
            ("s2.csv", 4, "P", 5, "02-25"),
            ("s2.csv", 5, "X", 5, "02-25"),
            ("s2.csv", 6, "P", 0, "03-25"),
            ("s2.csv", 7, "P", 7, "13-25"),
            ("s2.csv", 8, "C", 3, "03-25"),
        ],
        SUMMARY_SCHEMA,
    )


def test_aggregates_skip_bad_lines(spark):
    agg = history.load_monthly_aggregates(_summary(spark)).collect()
    assert sorted(r.ticket_number for r in agg) == [
        "HIST_AGG_202501_M_1", "HIST_AGG_202501_M_3", "HIST_AGG_202501_P_2", "HIST_AGG_202502_P_4", "HIST_AGG_202503_C_8",
    ]


def test_detail_beats_aggregate_and_no_month_counts_twice(spark):
    tix = conform.tickets(exports(spark, [export_row(file_row=1, violation_date="03/05/2025")]))
    fact = history.fill_missing_months(tix, history.load_monthly_aggregates(_summary(spark)))
    per_month = {r.year_month_key: (r.n_detail, r.n_agg) for r in fact.groupBy("year_month_key").agg(
        F.count_if(~F.col("is_aggregate")).alias("n_detail"), F.count_if(F.col("is_aggregate")).alias("n_agg")).collect()}
    assert per_month == {202501: (0, 2), 202502: (0, 1), 202503: (1, 0)}
    jan = fact.where("year_month_key = 202501 and type = 'M'").first()
    assert jan.ticket_count == 12


def test_expanding_counts_keeps_totals(spark):
    agg = history.load_monthly_aggregates(_summary(spark))
    rows = history.expand_counts_to_rows(agg, chunk=4)
    assert rows.count() == 10 + 20 + 12 + 5 + 3
    assert rows.select("ticket_number").distinct().count() == rows.count()
    assert rows.where("ticket_number = 'HIST_202501_P_000020_2'").count() == 1
    assert rows.agg(F.min("issue_date")).first()[0] == dt.date(2025, 1, 15)


def test_sequence_is_gap_free_and_survives_repartition(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(13)
    seq = with_sequence(df, [F.col("k")], "n", partitions=5)
    got = sorted((r.k, r.n) for r in seq.collect())
    assert got == [(k, k + 1) for k in range(1000)]


def test_dedupe_keeps_first_loaded_and_all_null_numbers(spark):
    t0 = dt.datetime(2026, 1, 1)
    df = exports(spark, [
        export_row(source_file="b.csv", file_row=2, ticket_number="E1", loaded_at=t0),
        export_row(source_file="a.csv", file_row=9, ticket_number="E1 ", loaded_at=t0),
        export_row(source_file="a.csv", file_row=3, ticket_number="E1", loaded_at=dt.datetime(2026, 2, 1)),
        export_row(source_file="a.csv", file_row=4, ticket_number=None),
        export_row(source_file="a.csv", file_row=5, ticket_number=" "),
    ])
    out = history.dedupe_tickets(conform.tickets(df).select("source_file", "file_row", "ticket_number", "loaded_at"))
    assert sorted((r.source_file, r.file_row) for r in out.collect()) == [("a.csv", 4), ("a.csv", 5), ("a.csv", 9)]
    again = history.dedupe_tickets(out)
    assert sorted(again.collect()) == sorted(out.collect())


def test_snapshot_round_trip_and_rerun(spark, out_dir):
    df = spark.createDataFrame([(1, 202501), (2, 202502)], "id int, year_month_key int")
    table = f"{out_dir}/t"
    p1 = publish.publish_snapshot(df, table, "v1")
    assert sorted(r.id for r in publish.read_latest(spark, table).collect()) == [1, 2]
    changed = spark.createDataFrame([(1, 202501), (5, 202501), (2, 202502)], "id int, year_month_key int")
    assert publish.publish_snapshot(changed, table, "v1") != p1
    assert sorted(r.id for r in publish.read_latest(spark, table).collect()) == [1, 2, 5]
    assert sorted(r.id for r in spark.read.parquet(p1).collect()) == [1, 2]
    df2 = spark.createDataFrame([(3, 202502)], "id int, year_month_key int")
    assert publish.publish_month(df2, table, 202502)
    assert not publish.publish_month(df2, table, 202512)
    assert sorted(r.id for r in publish.read_latest(spark, table).collect()) == [1, 3, 5]


def test_failed_checks_leave_the_latest_version(spark, out_dir):
    df = spark.createDataFrame([(1, 202501)], "id int, year_month_key int")
    table = f"{out_dir}/t"
    publish.publish_snapshot(df, table, "v1")
    with pytest.raises(publish.ChecksFailed):
        publish.publish_snapshot(df.withColumn("id", F.lit(9)), table, "v2", checks=lambda rows: ["bad"])
    with pytest.raises(publish.ChecksFailed):
        publish.publish_month(df.withColumn("id", F.lit(9)), table, 202501, lambda rows: ["bad"])
    assert [r.id for r in publish.read_latest(spark, table).collect()] == [1]


def test_a_stopped_run_leaves_the_latest_version_and_the_next_goes_on(spark, out_dir, monkeypatch):
    df = spark.createDataFrame([(1, 202501)], "id int, year_month_key int")
    table = f"{out_dir}/t"
    publish.publish_snapshot(df, table, "v1")
    pointers = set(os.listdir(f"{table}/_latest"))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(publish, "_switch", stop)
        with pytest.raises(KeyboardInterrupt):
            publish.publish_snapshot(df.withColumn("id", F.lit(2)), table, "v2")
    assert [r.id for r in publish.read_latest(spark, table).collect()] == [1]
    publish.publish_snapshot(df.withColumn("id", F.lit(3)), table, "v3")
    assert [r.id for r in publish.read_latest(spark, table).collect()] == [3]
    # The earlier pointer stays while the new one is written, so a reader finds one at any time.
    assert {p for p in pointers if p.startswith("part-")} < set(os.listdir(f"{table}/_latest"))


def test_numbers_have_no_gaps_over_a_million_wide_rows(spark):
    rows = spark.range(1_200_000, numPartitions=16).select(
        F.xxhash64("id").alias("k"), F.concat(F.lit("row "), "id").alias("note"), (F.col("id") % 7).alias("part")
    )
    seq = with_sequence(rows, [F.col("k")], "n", partitions=24)
    wrong = seq.withColumn("due", F.row_number().over(Window.orderBy("k"))).where("n != due")
    assert wrong.count() == 0
    assert seq.agg(F.max("n"), F.count_distinct("n")).first()[:] == (1_200_000, 1_200_000)


def test_rebuild_and_month_keep_late_and_undated_tickets(spark, small, out_dir):
    from citewise.plans import jobs, pipelines

    staged = pipelines.stage_tickets(spark, small, out_dir=out_dir)
    key = ["source_file", "file_row", "year_month_key", "type", "ticket_count"]
    rebuilt = pipelines.rebuild_history(spark, small, out_dir=out_dir)
    assert rebuilt.count() == staged.count()
    assert rebuilt.select(*key).exceptAll(staged.select(*key)).count() == 0
    before = spark.conf.get("spark.citewise.outputRoot")
    spark.conf.set("spark.citewise.outputRoot", out_dir)
    try:
        month = jobs.publish_month(spark, small, 202511)
        assert month.count() == staged.where("year_month_key = 202511").count()
    finally:
        spark.conf.set("spark.citewise.outputRoot", before)


def test_first_run_of_a_month_stages_the_exports_once(spark, out_dir, monkeypatch):
    from citewise.plans import jobs, pipelines

    spark.createDataFrame([(1, 202501), (2, 202512), (3, None)], "id int, year_month_key int").write.parquet(f"{out_dir}/raw")
    read, publish_month = [], publish.publish_month
    monkeypatch.setattr(pipelines, "staged_tickets", lambda *args, **kwargs: spark.read.parquet(f"{out_dir}/raw"))
    monkeypatch.setattr(pipelines, "failed_checks", lambda run_ts: None)
    monkeypatch.setattr(publish, "output_root", lambda spark: f"{out_dir}/out")
    monkeypatch.setattr(publish, "publish_month", lambda df, *args: read.extend(df.inputFiles()) or publish_month(df, *args))
    assert [r.id for r in jobs.publish_month(spark, "unused", 202512).collect()] == [2]
    assert read and not any("/raw/" in file for file in read)


def test_log_append_adds_nothing_on_rerun(spark, out_dir):
    rows = spark.createDataFrame([("000001", 1), ("000002", 2), ("000002", 3)], "logged_number string, v int")
    log = f"{out_dir}/log"
    assert publish.append_new_log_rows(rows, log).count() == 3
    again = spark.createDataFrame([(" 000001", 4), ("000003", 5)], "logged_number string, v int")
    assert publish.append_new_log_rows(again, log).count() == 1
    assert publish.append_new_log_rows(again, log).count() == 0
    assert spark.read.parquet(log).count() == 4


def test_log_append_keeps_one_row_without_key(spark, out_dir):
    rows = spark.createDataFrame([(None, 1), ("000001", 2)], "logged_number string, v int")
    log = f"{out_dir}/log"
    assert publish.append_new_log_rows(rows, log).count() == 2
    assert publish.append_new_log_rows(rows, log).count() == 0


def test_log_job_appends_once(spark, small, out_dir):
    from citewise.plans import jobs

    before = spark.conf.get("spark.citewise.outputRoot")
    spark.conf.set("spark.citewise.outputRoot", out_dir)
    try:
        first = jobs.append_new_log_rows(spark, small).count()
        assert first > 0
        assert jobs.append_new_log_rows(spark, small).count() == 0
        logged = spark.read.parquet(f"{out_dir}/dfr_log").count()
        assert logged == spark.read.parquet(f"{small}/patrol_log.parquet").count() + first
    finally:
        spark.conf.set("spark.citewise.outputRoot", before)
