"""Scheduled jobs follow the publication rules: skip what the consumer already
handled, fail on an incomplete publication, otherwise run and record it."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest

from wagerlake.plans import monitoring
from wagerlake.session import checkpoint_folder


def _folder(spark, small_dir, publications, marks):
    """A copy of the smallest tables with made-up publication state."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for path in glob.glob(os.path.join(small_dir, "*.parquet")):
        name = os.path.basename(path)
        if name not in ("publications.parquet", "consumer_marks.parquet"):
            shutil.copy(path, folder)
    spark.createDataFrame(publications, "table_name string, published_from date, "
                          "published_through date, published_at timestamp") \
        .write.parquet(os.path.join(folder, "publications.parquet"))
    spark.createDataFrame(marks, "consumer string, table_name string, published_at timestamp") \
        .write.parquet(os.path.join(folder, "consumer_marks.parquet"))
    return folder


T = dt.datetime(2026, 7, 2, 1)
PUBS = [("gold_hourly_monitoring", dt.date(2026, 5, 1), dt.date(2026, 6, 29), T),
        ("gold_cohort_retention", dt.date(2026, 5, 1), dt.date(2026, 6, 29), T)]


def test_consumed_publication_is_skipped(spark, small_dir):
    marks = [("hourly_detector", "gold_hourly_monitoring", T),
             ("retention_detector", "gold_cohort_retention", T)]
    folder = _folder(spark, small_dir, PUBS, marks)
    assert monitoring.hourly_detection_job(spark, folder).count() == 0
    assert monitoring.weekly_retention_detection_job(spark, folder).count() == 0


def test_pending_publication_runs_and_is_recorded(spark, small_dir):
    folder = _folder(spark, small_dir, PUBS, [("other", "gold_cohort_retention", T)])
    out = monitoring.weekly_retention_detection_job(spark, folder)
    assert out.count() == 2 * out.select("client_site_id").distinct().count() > 0
    base = checkpoint_folder(spark).replace("file:", "")
    marks = glob.glob(os.path.join(base, "retention-detection-*", "consumer_marks"))
    assert marks
    recorded = spark.read.parquet(max(marks, key=os.path.getmtime)).collect()
    assert [(r.consumer, r.table_name, r.published_at) for r in recorded] == [
        ("retention_detector", "gold_cohort_retention", T)]
