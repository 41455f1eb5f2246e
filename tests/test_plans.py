"""Plan shape and invariants of the flagship report."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from log_tables import spark_rows, tables_dir
from logtally import tables
from logtally.operators import approx, counts, ranking, records
from logtally.plans import warehouse


def physical_plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_flagship_plan_is_jvm_only_with_partial_limits(spark):
    plan = physical_plan(warehouse.top_pairs_per_day(spark, tables_dir("sf0.01")))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan
    assert plan.count("WindowGroupLimit") >= 2 and "Partial" in plan and "Final" in plan
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_approx_stays_in_the_jvm_and_shuffles_sketches(spark):
    lines = tables.access_log(spark, tables_dir("sf0.01"))
    plan = physical_plan(approx.approx_top_n_per_day(records.clean_records(lines), 5, counts.PAIR_KEYS))
    assert "partial_approx_top_k" in plan and "Python" not in plan and "MapInArrow" not in plan


def test_result_ignores_partitioning_and_session_time_zone(spark):
    folder = tables_dir("odd")
    base = sorted(spark_rows(warehouse.top_pairs_per_day(spark, folder)), key=str)
    lines = spark.read.parquet(tables.table_path(folder, tables.ACCESS_LOG)).select("line")
    for parts in (1, 7):
        shuffled = lines.repartition(parts)
        again = ranking.top_n_per_day(counts.daily_counts(records.clean_records(shuffled)), 5)
        assert sorted(spark_rows(again), key=str) == base
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert sorted(spark_rows(warehouse.top_pairs_per_day(spark, folder)), key=str) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_lines_are_matched_once(spark):
    plan = physical_plan(warehouse.clean_access_records(spark, tables_dir("sf0.01")), "simple")
    assert plan.count("regexp_extract") == 1 and "RLIKE" not in plan and "Exchange" not in plan


def test_single_split_scan_is_spread_before_parsing_if_asked(spark):
    lines = tables.access_log(spark, tables_dir("sf0.01"), spread=True)
    plan = physical_plan(records.rejected_lines(lines), "simple")
    spread = plan.index("REPARTITION_BY_NUM")
    assert "CollectMetrics" in plan
    # the simple plan lists operators top-down: the line filter must sit above the spreading exchange
    assert "+- Filter " in plan[:spread] and "+- Filter " not in plan[spread:]


def test_result_is_the_same_without_ansi_mode(spark):
    folder = tables_dir("odd")
    base = sorted(spark_rows(warehouse.top_pairs_per_day(spark, folder)), key=str)
    totals = spark_rows(warehouse.parse_totals(spark, folder))
    runs_rows = sorted(spark_rows(warehouse.validate_run_arguments(spark, folder)), key=str)
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert sorted(spark_rows(warehouse.top_pairs_per_day(spark, folder)), key=str) == base
        assert spark_rows(warehouse.parse_totals(spark, folder)) == totals
        assert sorted(spark_rows(warehouse.validate_run_arguments(spark, folder)), key=str) == runs_rows
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
