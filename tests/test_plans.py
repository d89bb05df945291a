"""Physical-plan checks: no Python in the hot path, no Cartesian products,
filters reach the scans, and results do not depend on partitioning."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from wagerlake.plans import experiments, lake, monitoring, support

PLANS = {
    "daily_kpi": lake.daily_kpi,
    "hourly_kpi": lake.hourly_kpi,
    "same_hour_baseline": lake.same_hour_baseline,
    "player_features": lake.player_features,
    "player_footprint": lake.player_footprint,
    "tenant_rows": lake.tenant_rows,
    "linked_accounts": monitoring.linked_accounts,
    "risk_review_queue": monitoring.risk_review_queue,
    "game_breakdown": monitoring.game_breakdown,
    "scope_usage": monitoring.scope_usage,
    "answer_metric_requests": support.answer_metric_requests,
    "lexical_relevance": support.lexical_relevance,
    "exposure_decisions": experiments.exposure_decisions,
    "experiment_effect": experiments.experiment_effect,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_and_no_cartesian(spark, sf_dir, name):
    text = _plan(PLANS[name](spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} uses {bad}"


def test_scan_prunes_columns(spark, sf_dir):
    text = _plan(lake.daily_kpi(spark, sf_dir))
    assert "ReadSchema" in text and "device_id" not in text.split("ReadSchema")[1].split("\n")[0]


def test_daily_kpi_independent_of_partitioning(spark, sf_dir):
    a = lake.daily_kpi(spark, sf_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = lake.daily_kpi(spark, sf_dir)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a.where(F.col("dau") < 0).count() == 0


def test_audit_counts_sites_before_principals(spark, small_dir):
    plan = lake.tenant_isolation_audit(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[client_site_id#\d+\], \[client_site_id#\d+, count\(1\)", plan)
