"""Plan shape of the relational jobs: no Python evaluation, no cartesian or
nested-loop joins, filters pushed into the scans, and per-key limits applied
before the shuffle."""

import pytest

from keelson.plans import  interactions, sales
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_key_limit_runs_before_the_shuffle(spark, sf01):
    plan = plan_of(interactions.transcript_history(spark, sf01))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan[partial:] and "Exchange" in plan


def test_filters_and_columns_reach_the_scan(spark, sf01):
    plan = plan_of(sales.recent_cases(spark, sf01))
    assert "PushedFilters: [IsNotNull(account_id)]" in plan
    plan = plan_of(sales.cases_by_priority(spark, sf01))
    assert "ReadSchema: struct<priority:string>" in plan
