"""Event ingestion and support sessions: any split, order and restart of the
input gives the result of one batch. Rows are made up where none are read."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from wagerlake.operators.events import normalize_events
from wagerlake.operators.text.screening import daily_quota, support_sessions
from wagerlake.streaming import ingest, support


def in_parts(spark, table, scratch, run, parts=3, order=None):
    """Feed ``table`` to ``run`` in several files, half of them after a restart."""
    source, schema = f"{scratch}/input", table.schema
    dealt = table.withColumn("part", F.pmod(F.xxhash64(order or F.rand(3)), F.lit(parts)))
    for part in range(parts):
        dealt.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(source)
        if part != 0:
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
            run(stream, f"{scratch}/out", f"{scratch}/checkpoint")


def test_ingest_counts_every_record_once(spark, small_dir, scratch):
    raw = spark.read.parquet(os.path.join(small_dir, "raw_events.parquet"))
    again = raw.where("crc32(event_id) % 40 = 0").withColumn("dt", F.date_add("dt", 9))  # very late repeats
    raw = raw.unionByName(again)
    in_parts(spark, raw, scratch, ingest.run_event_ingest)
    told = [c for c in raw.columns if c != "dt"]
    expected: Counter = Counter()
    seen = set()
    for r in raw.select(F.to_json(F.struct(*told), {"ignoreNullFields": "false"}).alias("all"), "client_site_id",
                        "event_type", "event_ts", "payload").collect():
        p, usd = r.payload, r.payload.currency in ("USD", "BRL", "EUR")
        missing = {"bet_settled": (p.bet_amount, p.win_amount), "deposit": (p.amount,), "withdrawal": (p.amount,)}
        if r["all"] in seen:
            outcome = "repeated"
        elif not r.event_ts:
            outcome = "no_event_time"
        elif r.event_type in missing and (not usd or None in missing[r.event_type]):
            outcome = "no_usd_amount"
        else:
            outcome = "accepted"
        seen.add(r["all"])
        expected[r.client_site_id, r.event_type, outcome] += 1
    found = {tuple(r)[:3]: r.events for r in ingest.ingest_outcomes(spark, f"{scratch}/out").collect()}
    assert found == expected and {o for _, _, o in found} == {"repeated", "no_event_time", "no_usd_amount", "accepted"}
    events = ingest.read_ingested_events(spark, f"{scratch}/out")
    normal = normalize_events(raw).drop("dt").distinct()
    assert events.select(normal.columns).exceptAll(normal).count() == 0
    assert ingest.read_quarantine(spark, f"{scratch}/out").select(told).exceptAll(raw.select(told)).count() == 0


def test_ingest_reads_times_strictly(spark, scratch):
    times = ["2026-05-01T10:00:00Z", "2026-05-01T10:00:00.123+02:00", "2026-05-01T10:00:00", "2026-05-01", "", None,
             "noon", "2026-13-01T10:00:00Z"]
    schema = spark.createDataFrame([], ingest.RAW_EVENT_SCHEMA)
    rows = [(f"e{i}", "session_start", t, "p", "s") for i, t in enumerate(times)]
    table = schema.unionByName(spark.createDataFrame(
        rows, "event_id string, event_type string, event_ts string, player_id string, client_site_id string"),
        allowMissingColumns=True)
    reasons = {r.event_id: r.reason for r in table.select("event_id", ingest.rejection().alias("reason")).collect()}
    assert [i for i in range(len(times)) if reasons[f"e{i}"] is None] == [0, 1]


def test_sessions_equal_the_batch_form(spark, sf_dir, scratch):
    asked = spark.read.parquet(os.path.join(sf_dir, "support_questions.parquet"))
    in_parts(spark, asked, scratch, lambda *a: support.run_support_turns(*a, limit=5))
    found = support.read_support_sessions(spark, f"{scratch}/out", limit=5).collect()
    turns = support_sessions(asked, daily_quota(asked, 5)).join(asked.select("request_id", "asked_at"), "request_id")
    sessions: dict = {}
    for r in turns.collect():
        sessions.setdefault((r.audience, r.session_id, r.session_seq), []).append(r.asked_at)
    expected = sorted((a, s, min(t), max(t), max(t) + dt.timedelta(hours=24), len(t))
                      for (a, s, _), t in sessions.items())
    assert sorted(tuple(r) for r in found) == expected


def test_session_gap_is_inclusive(spark):
    start = dt.datetime(2026, 5, 1)
    day, tick = dt.timedelta(hours=24), dt.timedelta(microseconds=1)
    at = [start, start, start + day, start + 2 * day + tick]
    rows = [("site_a", "s", t) for t in at] + [("site_a", None, start), ("site_b", "s", start)]
    found = support.session_windows(spark.createDataFrame(rows, "audience string, session_id string, asked_at timestamp"))
    assert sorted((r.audience, r.session_start, r.turns) for r in found.collect()) == [
        ("site_a", start, 3), ("site_a", at[3], 1), ("site_b", start, 1)]
