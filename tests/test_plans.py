"""Plan shape: Python runs only in the gate and the feed decoder; no cross joins; pruned scans."""

from __future__ import annotations

import pytest

from headway.plans import queries as q

PYTHON_NODES = ("FlatMapGroupsInPandas", "MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandasWithState")
GATE_QUERIES = {"movement_gate", "track_summary", "live_fleet_state", "vehicle_trails", "latest_bearing",
                "latest_assignment", "active_vehicles", "live_fleet_view", "fleet_count", "fleet_count_timeline"}
NAMES = [n for n in q.__all__ if callable(getattr(q, n))]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, sf001, name):
    plan = _plan(getattr(q, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in GATE_QUERIES:
        assert not any(node in plan for node in PYTHON_NODES), name


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(q.stop_delay_facts(spark, sf001))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary>" in plan or \
        "struct<topic:string,partition:int,offset:bigint,value:binary>" in plan
    assert "timestampType" not in plan.split("FileScan parquet")[1].split("\n")[0]
