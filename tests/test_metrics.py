"""Governed metric requests: request rules on hand-made rows, and the values
against plain Python over the daily KPI table."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from wagerlake.operators import metrics
from wagerlake.plans import inputs
from wagerlake.plans import support as support_plans

REQUESTS = ("request_id long, requested_at timestamp, principal string, category string, "
            "metric string, client_site_id string, game_id string, start_date string, end_date string")


def test_request_statuses(spark):
    t = dt.datetime(2026, 7, 1)
    rows = [(1, t, "pa", "metric", "ggr", "site_a", None, "2026-05-01", "2026-05-07"),
            (2, t, "pa", "metric", "revenue", "site_a", None, "2026-05-01", "2026-05-07"),
            (3, t, "pa", "metric", "ggr", "site_a", None, "2026-02-30", "2026-05-07"),
            (4, t, "pa", "metric", "ggr", "site_a", None, "2026-05-01", "2026-09-07"),
            (5, t, "pa", "metric", "retention_d7", "site_a", "game_01", "2026-05-01", "2026-05-07"),
            (6, t, "pa", "metric", "ggr", "site_b", None, "2026-05-01", "2026-05-07"),
            (7, t, "pa", "metric", "dau", "site_a", None, "2026-05-20", "2026-05-21"),
            (8, t, "pa", "metric", "ggr", "site_a", None, "2026-05-07", "2026-05-01"),
            (9, t, "pa", "diagnose", "ggr", None, None, None, "2026-05-03"),
            (10, t, "pa", "metric", "ggr", "Site_A", None, "2026-05-01", "2026-05-07")]
    requests = spark.createDataFrame(rows, REQUESTS)
    daily = spark.createDataFrame(
        [(dt.date(2026, 5, d), "site_a", 10 + d, 100.0 + d, 5.0) for d in range(1, 8)],
        "dt date, client_site_id string, dau long, ggr_usd double, arpu_usd double")
    cohorts = spark.createDataFrame([], "registration_date date, client_site_id string, "
                                        "d1_retention_rate double, d7_retention_rate double")
    events = spark.createDataFrame([], "client_site_id string, game_id string, dt date, "
                                       "event_type string, player_id string, bet_amount_usd double, "
                                       "win_amount_usd double")
    pubs = spark.createDataFrame([("gold_daily_kpi", dt.date(2026, 5, 1), dt.date(2026, 6, 29)),
                                  ("gold_cohort_retention", dt.date(2026, 5, 1), dt.date(2026, 6, 29)),
                                  ("silver_events", dt.date(2026, 5, 1), dt.date(2026, 6, 29))],
                                 "table_name string, published_from date, published_through date")
    grants = spark.createDataFrame([("pa", "analyst", "site_a")],
                                   "principal string, role string, client_site_id string")
    out = {r.request_id: r for r in metrics.answer_metric_requests(
        requests, daily, cohorts, events, pubs, grants).collect()}
    assert out[1].status == "answerable" and out[1].value == pytest.approx(sum(100.0 + d for d in range(1, 8)))
    assert out[1].unit == "USD" and out[1].source_table == "gold_daily_kpi"
    for i in (2, 3, 4, 5, 8, 10):
        assert out[i].status == "needs_clarification", i
    assert out[6].status == "scope_blocked"
    assert out[7].status == "no_template_match" and out[7].value is None
    assert out[9].status == "routed" and out[9].route == "scope_usage"


def test_site_metrics_against_python(spark, sf_dir):
    daily = {(r.client_site_id, r.dt): r for r in inputs.daily(spark, sf_dir).collect()}
    reqs = spark.read.parquet(os.path.join(sf_dir, "metric_requests.parquet")).collect()
    got = {r.request_id: r for r in support_plans.site_metrics(spark, sf_dir).collect()}
    for r in reqs:
        if r.request_id not in got:
            continue
        g = got[r.request_id]
        rows = [v for (site, day), v in daily.items()
                if site == r.client_site_id and g.start_date <= day <= g.end_date]
        assert g.days_matched == len(rows)
        if not rows:
            assert g.value is None
            continue
        if r.metric == "ggr":
            want = sum(v.ggr_usd for v in rows)
        elif r.metric == "dau":
            want = sum(v.dau for v in rows) / len(rows)
        else:
            want = sum(v.arpu_usd for v in rows) / len(rows)
        assert g.value == pytest.approx(round(want, 4), abs=1e-4)
