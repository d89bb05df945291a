"""Worked examples with known answers for the numeric rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wagerlake.functions.hashing import md5_mod
from wagerlake.functions.numeric import erfc
from wagerlake.functions.series import ewma_fold
from wagerlake.operators import anomaly
from wagerlake.operators.experiments.assignment import bucket_of, chi_square_test


def test_bucket_and_seed(spark):
    df = spark.createDataFrame([("exp_a", 7, "u1")], "e string, s long, p string")
    row = df.select(bucket_of(F.col("e"), F.col("s"), F.col("p")).alias("b"),
                    (md5_mod(F.col("e"), 2147483647) + 1).alias("seed")).first()
    assert (row.b, row.seed) == (846, 297294067)


def test_md5_remainder_matches_python(spark):
    import hashlib
    ids = [f"player-{i}" for i in range(50)] + ["", "ünïcödé", "x" * 300]
    df = spark.createDataFrame([(i,) for i in ids], "k string")
    got = {r.k: r.m for r in df.select("k", md5_mod(F.col("k"), 10000).alias("m")).collect()}
    for k in ids:
        assert got[k] == int(hashlib.md5(k.encode()).hexdigest(), 16) % 10000


def test_erfc_matches_math(spark):
    xs = [-3.0, -1.0, -0.2, 0.0, 0.1, 0.5, 1.0, 2.0, 3.5, 5.9, 6.5]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for r in df.select("x", erfc(F.col("x")).alias("e")).collect():
        assert math.isclose(r.e, math.erfc(r.x), abs_tol=1e-13)


def test_chi_square_example(spark):
    c = spark.createDataFrame([(104, 42, 0.5, 0.5)], "control_n long, treatment_n long, "
                              "control_weight double, treatment_weight double")
    row = chi_square_test(c).first()
    assert row.chi2 == 26.3288 and row.p_value == 0.0


def test_ewma_fold(spark):
    h = spark.createDataFrame([([10.0, 20.0, 30.0],)], "h array<double>")
    assert h.select(ewma_fold(F.col("h"), 0.3).alias("e")).first().e == pytest.approx(18.1)


def _weeks(spark, sizes):
    rows = [("s", dt.date(2026, 5, 4) + dt.timedelta(days=7 * i), a, b, c)
            for i, (a, b, c) in enumerate(sizes)]
    return spark.createDataFrame(rows, "client_site_id string, cohort_week_start date, "
                                 "cohort_size long, d1_retained long, d7_retained long")


def test_retention_drop_fires(spark):
    out = {r.metric: r for r in anomaly.retention_anomalies(_weeks(spark, [
        (100, 60, 40), (200, 120, 80), (100, 60, 40), (200, 120, 80), (140, 42, 21)])).collect()}
    assert out["d1_retention_rate"].z == -6.4166 and out["d7_retention_rate"].z == -5.5745
    assert out["d1_retention_rate"].baseline_n == 600
    assert all(r.fired and r.site_verdict == "REVIEW_REQUIRED" for r in out.values())


def test_retention_small_cohort_skips(spark):
    out = anomaly.retention_anomalies(_weeks(spark, [(100, 60, 40)] * 4 + [(20, 1, 1)])).collect()
    assert {r.skip_reason for r in out} == {"insufficient_cohort_size"}
    assert all(r.site_verdict == "NO_ALERT" and not r.fired for r in out)


def test_retention_short_history_skips(spark):
    out = anomaly.retention_anomalies(_weeks(spark, [(100, 60, 40)] * 3 + [(100, 10, 5)])).collect()
    assert {r.skip_reason for r in out} == {"insufficient_history"}


def test_mature_week(spark):
    cohorts = spark.createDataFrame(
        [("s", dt.date(2026, 6, 15) + dt.timedelta(days=i), 10, 5, 2) for i in range(14)],
        "client_site_id string, registration_date date, cohort_size long, d1_retained long, "
        "d7_retained long")
    weeks = anomaly.mature_cohort_weeks(cohorts, "2026-06-29").collect()
    assert [(w.cohort_week_start, w.cohort_size) for w in weeks] == [(dt.date(2026, 6, 15), 70)]


def _monitor_row(spark, points):
    return spark.createDataFrame([(
        dt.datetime(2026, 6, 10, 13), "site_b", 2, 8, 19, points,
        9.3, 5.0, 14.0, 8.1, 5.0, 12.0, 81.6, 40.0, 123.0)],
        "event_hour timestamp, client_site_id string, active_users long, sessions long, "
        "processed_events long, baseline_points long, active_users_baseline double, "
        "active_users_lower_bound double, active_users_upper_bound double, "
        "sessions_baseline double, sessions_lower_bound double, sessions_upper_bound double, "
        "processed_events_baseline double, processed_events_lower_bound double, "
        "processed_events_upper_bound double")


def test_hourly_band_alerts(spark):
    alerts = anomaly.hourly_anomalies(_monitor_row(spark, 30)).collect()
    assert sorted(a.metric for a in alerts) == ["active_users", "processed_events"]
    assert {a.incident_id for a in alerts} == {"site_b#2026-06-10T13"}
    assert anomaly.hourly_anomalies(_monitor_row(spark, 29)).count() == 0
