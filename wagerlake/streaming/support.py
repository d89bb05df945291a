"""Support sessions over the request stream.

Which requests a daily quota accepts can change when an earlier one arrives
late, so sessions can't be closed batch by batch. Only the first requests of an
audience and day can ever be accepted, though: each micro-batch appends at most
a quota's worth of its own per audience and day, and sessions are formed from
the first of all of them. What a batch keeps is bounded by the quota, whatever its
number of requests, and any order of arrival ends in the same sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.operators.text.screening import daily_quota
from wagerlake.streaming.payouts import append_batch, committed

TURN_SCHEMA = ("request_id BIGINT, audience STRING, session_id STRING, asked_at TIMESTAMP, question STRING, "
               "batch_id BIGINT, attempt STRING")


def accepted_turns(requests: DataFrame, limit: int) -> DataFrame:
    """The requests that ``daily_quota`` accepts among these."""
    accepted = daily_quota(requests, limit).where("quota_status = 'accepted'").select("request_id")
    return requests.join(accepted, "request_id", "left_semi")


def run_support_turns(stream: DataFrame, path: str, checkpoint: str, limit: int = 50) -> None:
    """Append what each micro-batch of the available input may add to the
    accepted requests. A restart goes on where the last run stopped."""
    turns = stream.select("request_id", "audience", "session_id", "asked_at",
                          F.substring(F.trim("question"), 1, 1).alias("question"))  # blank or not is all that counts
    query = (turns.writeStream.foreachBatch(lambda rows, batch: append_batch(accepted_turns(rows, limit), path, batch))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def session_windows(turns: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Event-time session windows over accepted requests: a turn at most
    ``gap_hours`` after the one before it continues the session."""
    hours = F.expr(f"INTERVAL {gap_hours} HOURS")
    return (turns.where("session_id IS NOT NULL")
            .groupBy("audience", "session_id", F.session_window("asked_at", f"{gap_hours} hours"))
            .agg(F.min("asked_at").alias("session_start"), F.max("asked_at").alias("last_turn_at"),
                 F.count(F.lit(1)).alias("turns"))
            .select("audience", "session_id", "session_start", "last_turn_at",
                    (F.col("last_turn_at") + hours).alias("session_end"), "turns"))


def read_support_sessions(spark: SparkSession, path: str, limit: int = 50) -> DataFrame:
    """The sessions of all requests so far, open ones included."""
    return session_windows(accepted_turns(committed(spark.read.schema(TURN_SCHEMA).parquet(path)), limit))
