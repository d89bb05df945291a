"""Anomaly, incident, risk and diagnostic jobs: hand-made cases and plain
Python versions of the rules over the test tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wagerlake.operators import anomaly
from wagerlake.plans import lake as lake_plans
from wagerlake.plans import monitoring as monitoring_plans


def test_incident_transitions(spark):
    h = dt.datetime(2026, 6, 10, 13)
    alerts = spark.createDataFrame([("site_b", h, "site_b#2026-06-10T13"),
                                    ("site_b", h, "site_b#2026-06-10T13"),
                                    ("site_a", h, "site_a#2026-06-10T13")],
                                   "client_site_id string, event_hour timestamp, incident_id string")
    t = dt.datetime(2026, 6, 11)
    reqs = spark.createDataFrame([
        (1, t, "p", "site_b#2026-06-10T13", "RESOLVED"),
        (2, t + dt.timedelta(hours=1), "p", "site_b#2026-06-10T13", "INVESTIGATING"),
        (3, t + dt.timedelta(hours=2), "q", "site_b#2026-06-10T13", "INVESTIGATING"),
        (4, t + dt.timedelta(hours=3), "q", "site_b#2026-06-10T13", "RESOLVED"),
        (5, t, "p", "SITE_B#2026-06-10T13", "INVESTIGATING"),
        (6, t, "p", "site_a#2026-06-10T13", "investigating")],
        "request_id long, requested_at timestamp, principal string, incident_id string, "
        "requested_status string")
    out = {r.incident_id: r for r in anomaly.incident_ledger(alerts, reqs).collect()}
    b = out["site_b#2026-06-10T13"]
    assert (b.status, b.alert_count, b.applied_requests, b.rejected_requests) == ("RESOLVED", 2, 2, 2)
    assert b.updated_by == "q" and b.updated_at == t + dt.timedelta(hours=3)
    a = out["site_a#2026-06-10T13"]
    assert (a.status, a.applied_requests, a.rejected_requests, a.updated_at) == ("DETECTED", 0, 1, h)
    log = {r.request_id: (r.outcome, r.status_after)
           for r in anomaly.incident_request_log(alerts, reqs).collect()}
    assert log == {1: ("not_next_status", None), 2: ("applied", "INVESTIGATING"),
                   3: ("not_next_status", None), 4: ("applied", "RESOLVED"),
                   5: ("unknown_incident", None), 6: ("not_next_status", None)}


def test_latest_incidents_true_top_k(spark):
    base = dt.datetime(2026, 6, 1)
    incidents = spark.createDataFrame(
        [(f"site_a#{i}", "site_a", base + dt.timedelta(hours=i), "DETECTED") for i in range(150)],
        "incident_id string, client_site_id string, event_hour timestamp, status string")
    grants = spark.createDataFrame([("p", "analyst", "site_a"), ("q", "analyst", "site_b")],
                                   "principal string, role string, client_site_id string")
    out = anomaly.latest_incidents(incidents, grants, n=100).collect()
    assert len(out) == 100
    assert min(r.event_hour for r in out) == base + dt.timedelta(hours=50)
    assert [r.rank for r in sorted(out, key=lambda r: r.event_hour, reverse=True)][:3] == [1, 2, 3]


def test_ewma_flat_history_never_alerts(spark):
    rows = [("s", dt.date(2026, 5, 1) + dt.timedelta(days=i), 10 if i < 15 else 50, 5.0)
            for i in range(16)]
    daily = spark.createDataFrame(rows, "client_site_id string, dt date, dau long, ggr_usd double")
    out = anomaly.ewma_anomalies(daily).where(F.col("is_anomaly")).count()
    assert out == 0


def test_shared_devices_against_python(spark, sf_dir):
    raw = spark.read.parquet(os.path.join(sf_dir, "raw_events.parquet"))
    players = defaultdict(set)
    for r in raw.select("device_id", "player_id").where(F.col("device_id").isNotNull()).collect():
        players[r.device_id].add(r.player_id)
    want = {d: sorted(p) for d, p in players.items() if len(p) >= 2}
    got = {r.device_id: r.players for r in monitoring_plans.shared_devices(spark, sf_dir).collect()}
    assert got == want


def test_linked_accounts_against_python(spark, sf_dir):
    raw = spark.read.parquet(os.path.join(sf_dir, "raw_events.parquet"))
    rows = raw.select("client_site_id", "device_id", "player_id", "dt").collect()
    end = max(r.dt for r in rows)
    start = end - dt.timedelta(days=29)
    dev = defaultdict(set)
    for r in rows:
        if r.device_id is not None and start <= r.dt <= end:
            dev[(r.client_site_id, r.device_id)].add(r.player_id)
    dev = {k: v for k, v in dev.items() if len(v) >= 3}
    want = defaultdict(lambda: [set(), set(), 0])
    for (site, d), ps in dev.items():
        for p in ps:
            w = want[(site, p)]
            w[0].add(d)
            w[1] |= ps - {p}
            w[2] = max(w[2], len(ps))
    got = {(r.client_site_id, r.player_id): r for r in monitoring_plans.linked_accounts(spark, sf_dir).collect()}
    assert set(got) == set(want)
    for k, (devices, linked, fan) in want.items():
        assert got[k].shared_devices == sorted(devices)
        assert got[k].linked_players == sorted(linked)
        assert got[k].max_fanout == fan and got[k].window_start == start


def test_intraday_laws(spark, sf_dir):
    cum = lake_plans.intraday_cumulative(spark, sf_dir)
    hourly = lake_plans.hourly_kpi(spark, sf_dir).where(F.col("event_hour").isNotNull())
    last = (cum.groupBy("client_site_id", "dt").agg(F.max_by("active_users", "event_hour").alias("u")))
    day = (hourly.groupBy("client_site_id", F.to_date("event_hour").alias("dt"))
           .agg(F.count_distinct("player_id").alias("u")))
    assert last.exceptAll(day).count() == 0


def test_game_breakdown_against_python(spark, small_dir):
    events = spark.read.parquet(os.path.join(small_dir, "raw_events.parquet"))
    from wagerlake.operators.events import normalize_events
    ev = normalize_events(events).where((F.col("event_type") == "bet_settled")
                                        & F.col("game_id").isNotNull()).collect()
    ggr = defaultdict(float)
    for r in ev:
        ggr[(r.client_site_id, r.game_id, r.dt)] += (r.bet_amount_usd or 0.0) - (r.win_amount_usd or 0.0)
    got = monitoring_plans.game_breakdown(spark, small_dir).collect()
    for r in got:
        actual = ggr.get((r.client_site_id, r.game_id, r.dt), 0.0)
        base = sum(ggr.get((r.client_site_id, r.game_id, r.dt - dt.timedelta(days=k)), 0.0)
                   for k in range(1, 8)) / 7
        assert r.actual_ggr == pytest.approx(actual, abs=0.006)
        assert r.baseline_ggr == pytest.approx(base, abs=0.006)
