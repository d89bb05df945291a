"""Jobs for partner sites over a data folder: settlement and channel value.
Each public function takes ``(spark, folder)`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerlake.operators import acquisition, settlement
from wagerlake.plans import inputs
from wagerlake.session import work_folder


def settlement_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """List what the partners' delivery files and our own bets do not agree on.

    The discrepancies are written in one folder per client site, so that a
    site can be given its own alone; bets and lines without a record id are
    written beside them."""
    own = settlement.own_bets(inputs.raw_events(spark, folder))
    filed = settlement.file_bets(inputs.table(spark, folder, "settlement_records"))
    root = work_folder(spark, "settlement")
    found = settlement.settlement_discrepancies(own, filed)
    found.write.partitionBy("client_site_id").parquet(f"{root}/discrepancies")
    settlement.without_record_id(own, filed).write.parquet(f"{root}/without_record_id")
    return spark.read.schema(found.schema).parquet(f"{root}/discrepancies").select(found.columns)


def game_day_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and players of every site, game and day."""
    return acquisition.game_day_metrics(inputs.events(spark, folder), inputs.table(spark, folder, "game_launches"))


def channel_value(spark: SparkSession, folder: str) -> DataFrame:
    """What the players of each acquisition channel are worth."""
    return acquisition.channel_value(inputs.events(spark, folder))
