"""Landing, lake build, publications and evidence documents."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from wagerlake.plans import lake as lake_plans
from wagerlake.sources.day_versions import LAKE_TABLES, LakeVersion, differing_days


LANDING = """
import sys
from wagerlake.session import build_session
from wagerlake.sources.lake import land_raw_events
from wagerlake.sources.tables import RAW_EVENT_SCHEMA

spark = build_session("local[1]")
days = spark.range(3000).selectExpr("to_json(struct(cast(id as string) event_id, date_add(date'2026-05-01', int(id % 9)) dt)) j")
land_raw_events(days.selectExpr(f"from_json(j, '{RAW_EVENT_SCHEMA.simpleString()}') r").select("r.*"), sys.argv[1])
spark.stop()
"""


def test_landing_does_not_gather_records_in_memory(scratch):
    settings = f"--conf spark.eventLog.enabled=true --conf spark.eventLog.dir=file://{scratch} --conf spark.eventLog.compress=false " \
               "--conf spark.eventLog.rolling.enabled=false pyspark-shell"
    root = str(Path(__file__).resolve().parent.parent)
    subprocess.run([sys.executable, "-c", LANDING, f"{scratch}/raw"], check=True, cwd=root,
                   env=os.environ | {"PYSPARK_SUBMIT_ARGS": settings, "PYTHONPATH": root})
    events = [json.loads(line) for log in Path(scratch).iterdir() if log.is_file() for line in log.open()]
    tasks = [e["Task Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
    assert sum(t["Output Metrics"]["Records Written"] for t in tasks) == 3000
    assert {t["Peak Execution Memory"] for t in tasks} == {0}


def test_lake_build_rerun_is_identical(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "raw_events.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lake")
    first = {r.table_name: r for r in lake_plans.build_lake(spark, raw, path).collect()}
    daily_first = lake_plans.lake_table(spark, path, "gold_daily_kpi")
    before = daily_first.collect()
    again = {r.table_name: r for r in lake_plans.build_lake(spark, raw, path).collect()}
    assert first == again and len(first) == 6
    assert first["silver_events"].row_count == raw.count()
    daily = lake_plans.lake_table(spark, path, "gold_daily_kpi")
    assert daily.exceptAll(lake_plans.daily_kpi(spark, small_dir)).count() == 0
    assert sorted(daily.collect()) == sorted(before)
    assert spark.read.parquet(f"{path}/publications").count() == 12


def same_rows(one, other):
    columns = sorted(one.columns)
    return one.select(columns).exceptAll(other.select(columns)).count() == 0 and one.count() == other.count()


def test_refresh_equals_a_full_build(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "raw_events.parquet"))
    path, full = (os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lake") for _ in range(2))
    late = F.crc32("event_id") % 50 == 0  # some records of every day arrive after it was built
    cut = F.col("dt") <= F.lit("2026-06-14").cast("date")
    lake_plans.build_lake(spark, raw.where(cut & ~late), path)
    before = LakeVersion.newest(spark, path)
    lake_plans.refresh_lake(spark, raw.where(F.col("dt") > F.lit("2026-06-20").cast("date")), path)
    middle = LakeVersion.newest(spark, path)
    hourly = "gold_hourly_kpi"
    assert all(middle.days[hourly][d] == v for d, v in before.days[hourly].items())
    assert len(middle.days[hourly]) > len(before.days[hourly])
    rest = raw.where((cut & late) | F.col("dt").between("2026-06-15", "2026-06-20"))
    report = lake_plans.refresh_lake(spark, rest, path).collect()
    lake_plans.build_lake(spark, raw, full)
    for name in LAKE_TABLES:
        now, built = lake_plans.lake_table(spark, path, name), lake_plans.lake_table(spark, full, name)
        assert same_rows(now, built), name
        assert not same_rows(now, middle.read(name)), name  # readers of the earlier state still have it
        counts = {r[0]: r[1] for r in built.groupBy(LAKE_TABLES[name][1]).count().collect()}
        assert {r.day: r.row_count for r in report if r.table_name == name} == counts
        changed = set(differing_days(middle.read(name), now, LAKE_TABLES[name][1]))
        assert {r.day for r in report if r.table_name == name and r.changed} == changed
    again = lake_plans.refresh_lake(spark, raw.limit(0), path).collect()
    assert not any(r.changed for r in again) and len(again) == len(report)
    assert spark.read.parquet(f"{path}/publications").count() == 18
