"""Replayed publications against one run of each check per cut-off day."""

from __future__ import annotations

import datetime as dt

import pytest
from wagerlake.operators.features import player_day_activity, player_features
from wagerlake.plans import monitoring

DAYS = [dt.date(2026, 6, 20), dt.date(2026, 6, 29)]


def test_scheduled_job_runs_once_with_kept_marks(spark, small_dir, scratch):
    runs = [monitoring.weekly_retention_detection_job(spark, small_dir, f"{scratch}/marks").count() for _ in range(2)]
    assert runs[0] > 0 and runs[1] == 0
