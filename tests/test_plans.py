"""Physical plans: single JSON parse, bucketed join keys, no cartesian products, Python only where intended."""

from __future__ import annotations

from haulstream.plans import telemetry, workloads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_cartesian_or_python(spark, small_dir):
    plan = _plan(telemetry.abnormal_driving_alerts(spark, small_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The join keys include the time bucket besides driver and truck.
    assert "_bucket" in plan


def test_decode_parses_each_record_once(spark, small_dir):
    plan = _plan(telemetry.abnormal_geo_events(spark, small_dir))
    assert plan.count("from_json") == 1


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(telemetry.route_speed_stats(spark, small_dir))
    assert "ReadSchema: struct<value:binary>" in plan or "struct<value:binary>" in plan


def test_window_workload_aggregates_panes_before_expanding(spark, small_dir):
    # Append mode keeps the pane aggregates (checkpointed); the windows are built by expanding those.
    plan = _plan(workloads.window_stats_normal(spark, small_dir))
    assert "Expand" not in plan and "Scan ExistingRDD" in plan and "_pane" in plan
    assert plan.index("HashAggregate") < plan.index("Generate") < plan.index("Scan ExistingRDD")
    # Without the append rule the panes are aggregated in the same plan: two aggregations around the explode.
    plan = _plan(workloads.window_stats_normal_complete(spark, small_dir))
    assert "Expand" not in plan and "Generate" in plan and plan.count("HashAggregate") >= 4
    assert plan.index("Generate") < plan.rindex("HashAggregate")
