"""Reading the input tables.

Input tables are Parquet files or folders named ``<folder>/<name>.parquet``.
The raw event schema is declared here once and applied wherever raw records
are read from text (JSON Lines), so nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("auth_method", T.StringType()),
    T.StructField("fail_reason", T.StringType()),
    T.StructField("game_round_id", T.StringType()),
    T.StructField("bet_amount", T.DoubleType()),
    T.StructField("win_amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("bonus_id", T.StringType()),
    T.StructField("bonus_amount", T.DoubleType()),
    T.StructField("duration_sec", T.IntegerType()),
])

RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.StringType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("client_site_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ip_hash", T.StringType()),
    T.StructField("payload", PAYLOAD_SCHEMA),
    T.StructField("dt", T.DateType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
