"""Physical plan checks: broadcast lookups, no Python in the batch traffic path, pushdown, one parse."""

from __future__ import annotations

from tests.conftest import data_dir
from tidepool.plans import reports as rp
from tidepool.plans import traffic as tp

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_minute_stats_plan(spark):
    plan = _plan(tp.subscriber_window_stats_query(spark, data_dir("sf0.01")))
    assert plan.count("BroadcastHashJoin") == 2
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<arrival_ts:timestamp,value:string>" in plan


def test_anomaly_plan_has_no_python(spark):
    plan = _plan(tp.detect_anomalies_query(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Window" in plan


def test_report_filters_reach_the_scan(spark):
    plan = _plan(rp.subscriber_summary_query(spark, data_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in scan
    assert "ReadSchema: struct<timestamp:timestamp,subscriber:string,second_party:string,bytes:bigint>" in scan


def test_leaderboard_reads_only_its_day(spark):
    plan = _plan(tp.subscriber_bytes_leaderboard_query(spark, data_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "arrival_ts" in line][0]
    assert "GreaterThanOrEqual(arrival_ts" in scan and "LessThan(arrival_ts" in scan


def test_evidence_reads_the_topic_once(spark):
    evidence = tp.anomaly_evidence_query(spark, data_dir("sf0.01"))
    evidence.collect()
    plan = _plan(evidence).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan
    assert len([line for line in plan.splitlines() if "FileScan parquet" in line and "arrival_ts" in line]) == 1


def test_running_totals_shuffle_packets_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(tp.running_global_protocol_query(spark, data_dir("odd")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "from_json(" not in plan  # the topic was parsed when the packets were staged
    # packets by (key, bucket), their totals by the same, by key, and back; the join adds none
    assert plan.count("Exchange hashpartitioning") == 4 and plan.count("SortMergeJoin") == 1
