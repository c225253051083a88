"""Plan checks: roster joins broadcast, scans prune columns, filters reach the scan,
and Python runs only where names are scored."""

from pyspark.sql import functions as F

from citewise.plans import inputs, jobs, names


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_roster_join_is_broadcast(spark, small):
    plan = _plan(jobs.enrich_with_roster(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.type_from_case_code(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "case_type_code" in scan and "penalty" not in scan and "parking_note" not in scan


def test_window_filter_reaches_the_scan(spark, small):
    plan = _plan(jobs.scan_window_files(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "StringContains(source_file" in scan


def test_no_python_in_plain_operators(spark, small):
    for name in ["conform_eticket", "apply_dated_overrides", "top_officers_latest_month", "fill_missing_months"]:
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_name_scoring_uses_arrow_batches(spark, small):
    rows = inputs.enriched(spark, small).withColumns({"_xn": F.col("officer_last_name"), "_rn": F.col("roster_last_name")})
    plan = _plan(names.scored_pairs(rows))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
    # The tickets themselves only join the finished scores.
    assert "EvalPython" not in _plan(jobs.score_name_agreement(spark, small))


def test_enrichment_keeps_row_count(spark, small):
    assert inputs.enriched(spark, small).count() == inputs.exports(spark, small).count()


def _path_to_scan(df, table: str) -> list[str]:
    """Operator names from the root of the physical plan down to the scan of ``table``."""
    node = df._jdf.queryExecution().executedPlan()
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan()

    def walk(n, above):
        names = above + [n.nodeName()]
        kids = n.children()
        if kids.size() == 0:
            return names if table in n.simpleString(10000) else None
        for i in range(kids.size()):
            found = walk(kids.apply(i), names)
            if found:
                return found
        return None

    return walk(node, [])


def test_attribution_never_shuffles_the_fact(spark, small):
    """A badge holding a third of all tickets cannot pile up in one task: rules and roster are broadcast,
    so nothing between the ticket scan and the result moves the tickets."""
    for name in ["apply_static_overrides", "apply_dated_overrides", "enrich_with_roster"]:
        path = _path_to_scan(getattr(jobs, name)(spark, small), "ticket_exports.parquet")
        assert path and path[-1].startswith("Scan"), (name, path)
        assert "BroadcastHashJoin" in path, (name, path)
        assert not [op for op in path if op.startswith(("Exchange", "SortMergeJoin", "Window"))], (name, path)


def test_per_badge_counts_combine_before_the_shuffle(spark, small):
    plan = _plan(jobs.badge_type_counts(spark, small))
    assert "partial_count" in plan


def test_date_parse_stays_cheap_in_pushed_filters(spark, small):
    """The scan filter of the rolling window holds no pattern-parser calls for the violation date."""
    plan = _plan(jobs.filter_rolling_window(spark, small))
    assert "try_to_date" not in plan and "gettimestamp" not in plan


def test_hot_badge_keeps_every_ticket(spark):
    from pyspark.sql import functions as F

    from citewise.operators import conform, overrides, roster
    from tests.rows import export_row, exports, roster as roster_frame, roster_row

    # Made-up rows: badge 0417 holds 1,200 of 3,000 tickets.
    rows = [export_row(file_row=i + 2, ticket_number=f"E{i:05d}", officer_id="417" if i % 5 < 2 else str(100 + i % 40),
                       violation_date="12/15/2025", case_type_code="M") for i in range(3000)]
    tix = conform.tickets(exports(spark, rows))
    dim = roster.load_roster(roster_frame(spark, [roster_row(1, "0417", last="HOT"), roster_row(2, "0101", last="COLD")]))
    windows = spark.createDataFrame(
        [(1, "0417", None, None, "TRAFFIC BUREAU", None, "detail", 1)],
        "rule_id bigint, badge string, date_start date, date_end date, wg2 string, display_name string, reason string, priority int",
    ).withColumn("date_start", F.lit("2025-12-01").cast("date"))
    out = overrides.apply_dated_overrides(roster.enrich(tix, dim), windows)
    assert out.count() == 3000
    assert out.where((F.col("badge") == "0417") & (F.col("wg2") == "TRAFFIC BUREAU")).count() == 1200


def test_size_proof_decides_broadcast(spark):
    from citewise import tables as t

    keep = {k: spark.conf.get(k, None) for k in ["spark.sql.autoBroadcastJoinThreshold", t.BROADCAST_ROWS_CONF]}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(t.BROADCAST_ROWS_CONF, "50")
    try:
        fact, side = spark.range(1000).withColumnRenamed("id", "k"), spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(fact.join(t.small_side(side, proved_by=spark.range(20)), "k"))
        assert "BroadcastHashJoin" not in _plan(fact.join(t.small_side(side, proved_by=spark.range(100)), "k"))
        assert "BroadcastHashJoin" in _plan(fact.join(t.bounded_side(side, 50), "k"))
        assert "BroadcastHashJoin" not in _plan(fact.join(t.bounded_side(side, 51), "k"))
    finally:
        for k, v in keep.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_staging_reads_the_tickets_once_to_find_months_with_detail(spark, small):
    from citewise.plans.pipelines import staged_tickets

    plan = staged_tickets(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [source_file") == 1


def test_resetting_attribution_derives_only_what_it_returns(spark, small):
    plan = jobs.reset_historical_attribution(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "badge" in plan
    assert not [c for c in ("data_quality_issues", "violation_category", "month_year", "data_source") if c in plan]
