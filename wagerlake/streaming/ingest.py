"""Continuous ingestion of raw events: each event once, bad records set aside.

Deliveries of one event are told by a digest of everything but their landing
day. Digests seen so far are keyed stream state without a time limit, so a
repeat is found however late it comes; the state is kept on the executors'
disks and in the checkpoint, not in memory. Accepted events, quarantined
records and the numbers of deliveries are appended per micro-batch attempt,
and readers keep one attempt of each batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagerlake.operators.events import fx_rate, normalize_events, parse_event_time
from wagerlake.operators.text.screening import ZONED_TIMESTAMP
from wagerlake.sources.tables import RAW_EVENT_SCHEMA
from wagerlake.streaming.payouts import append_batch, committed

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_BATCH = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
_DELIVERIES = "client_site_id STRING, event_type STRING, deliveries BIGINT, batch_id BIGINT, attempt STRING"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in a store on disk."""
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before) if before else spark.conf.unset(_STATE_STORE)


def event_digest() -> Column:
    """16 bytes that tell a raw record by every column but its landing day."""
    told = [f.name for f in RAW_EVENT_SCHEMA.fields if f.name != "dt"]
    return F.unhex(F.md5(F.to_json(F.struct(*told), {"ignoreNullFields": "false"})))


def rejection() -> Column:
    """Why a raw record can't be used, or NULL: its time is no ISO-8601 time
    with a zone, or a bet or payment has no dollar amount."""
    time, kind, paid = F.col("event_ts"), F.col("event_type"), F.col("payload")
    timed = F.coalesce(time.rlike(ZONED_TIMESTAMP), F.lit(False)) & parse_event_time(time).isNotNull()
    rate = fx_rate(paid.currency)
    no_bet = (kind == "bet_settled") & (paid.bet_amount * paid.win_amount * rate).isNull()
    no_payment = kind.isin("deposit", "withdrawal") & (paid.amount * rate).isNull()
    return F.when(~timed, F.lit("no_event_time")).when(no_bet | no_payment, F.lit("no_usd_amount"))


def run_event_ingest(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Ingest the available input into three tables under ``path``:
    ``events`` (accepted, normalised, by landing day), ``quarantine`` (raw
    records as they came, with a ``reason``) and ``deliveries`` (counts).

    A restart with the same checkpoint goes on where the last run stopped."""
    raw = stream.select(*[f.name for f in RAW_EVENT_SCHEMA.fields])
    # One row per delivery to count, and one per event that was never seen before.
    seen_first = raw.withColumn("digest", event_digest()).dropDuplicates(["digest"]).select(
        F.struct(*raw.columns).alias("record"))
    batch = raw.select("client_site_id", "event_type").unionByName(seen_first, allowMissingColumns=True)

    def write(rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        records = rows.where("record IS NOT NULL").select("record.*").withColumn("reason", rejection())
        append_batch(normalize_events(records.where("reason IS NULL")), f"{path}/events", batch_id, "dt")
        append_batch(records.where("reason IS NOT NULL"), f"{path}/quarantine", batch_id)
        append_batch(rows.where("record IS NULL").groupBy("client_site_id", "event_type")
                     .agg(F.count(F.lit(1)).alias("deliveries")), f"{path}/deliveries", batch_id)
        rows.unpersist()

    with state_on_disk(stream.sparkSession):
        query = (batch.writeStream.outputMode("append").foreachBatch(write)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_ingested_events(spark: SparkSession, path: str) -> DataFrame:
    """The accepted events so far, each once, normalised."""
    normal = normalize_events(spark.createDataFrame([], RAW_EVENT_SCHEMA)).schema
    return committed(spark.read.schema(T.StructType([*normal, *_BATCH])).parquet(f"{path}/events")).drop("batch_id")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined records so far, as they came, with the reason."""
    schema = T.StructType([*RAW_EVENT_SCHEMA, T.StructField("reason", T.StringType()), *_BATCH])
    return committed(spark.read.schema(schema).parquet(f"{path}/quarantine")).drop("batch_id")


def ingest_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Raw records per site, event type and outcome: ``accepted``, the reason
    of a quarantined one, or ``repeated`` for a further delivery of either."""
    key = ["client_site_id", "event_type"]
    once = read_ingested_events(spark, path).select(*key, F.lit("accepted").alias("outcome")).unionByName(
        read_quarantine(spark, path).select(*key, F.col("reason").alias("outcome"))
    ).groupBy(*key, "outcome").agg(F.count(F.lit(1)).alias("events"))
    delivered = committed(spark.read.schema(_DELIVERIES).parquet(f"{path}/deliveries"))
    repeated = (delivered.select(*key, F.col("deliveries").alias("events"))
                .unionByName(once.select(*key, (-F.col("events")).alias("events")))
                .groupBy(*key).agg(F.sum("events").alias("events")).where("events > 0"))
    return once.unionByName(repeated.select(*key, F.lit("repeated").alias("outcome"), "events"))
