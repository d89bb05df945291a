"""Reconciliation of partners' settlement files with our own bets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["client_site_id", "record_id"]


def own_bets(events: DataFrame) -> DataFrame:
    """Our settled bets as (client_site_id, record_id, bet, win, currency)."""
    return events.where("event_type = 'bet_settled'").select(
        "client_site_id", F.col("payload.game_round_id").alias("record_id"), F.col("payload.bet_amount").alias("bet"),
        F.col("payload.win_amount").alias("win"), F.col("payload.currency").alias("currency"))


def file_bets(records: DataFrame) -> DataFrame:
    """The lines of delivery files in the same columns."""
    return records.select("client_site_id", "record_id", F.col("bet_amount").alias("bet"),
                          F.col("win_amount").alias("win"), "currency")


def without_record_id(own: DataFrame, filed: DataFrame) -> DataFrame:
    """Bets and file lines that can't be matched, with the ``side`` they are from."""
    return own.where("record_id IS NULL").select(F.lit("own").alias("side"), "*").unionByName(
        filed.where("record_id IS NULL").select(F.lit("file").alias("side"), "*"))


def _versions(rows: DataFrame, side: str) -> DataFrame:
    """One row per record: a version of it, and whether there are others.
    Repeats, whatever the case of their currency, are one version. Adding 0.0
    makes both zeros one value."""
    version = F.struct((F.col("bet") + 0.0).alias("bet"), (F.col("win") + 0.0).alias("win"),
                       F.upper("currency").alias("currency"))
    return rows.where("record_id IS NOT NULL").groupBy(*KEY).agg(
        F.min(version).alias(side), (F.min(version) != F.max(version)).alias(f"{side}_conflict"))


def _differs(one: Column, other: Column, tolerance: float) -> Column:
    return F.coalesce(F.round(F.abs(one - other), 6) >= tolerance, one.isNull() != other.isNull())


def settlement_discrepancies(own: DataFrame, filed: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Every record that our bets and the partner's file do not agree on, with
    the first status that applies: ``conflicting`` (one side holds several
    different versions), ``missing_in_file``, ``unknown_record``, ``currency``
    or ``amount`` (bet or win differ by ``tolerance`` or more, or only one is
    known). Amounts are those compared; a conflict has none.

    Each side is pre-aggregated to one row per record before the join, so
    repeats of a record never multiply."""
    joined = _versions(own, "own").join(_versions(filed, "file"), KEY, "full")
    one, other = F.col("own"), F.col("file")
    status = (F.when(F.coalesce("own_conflict", F.lit(False)) | F.coalesce("file_conflict", F.lit(False)), "conflicting")
              .when(other.isNull(), "missing_in_file").when(one.isNull(), "unknown_record")
              .when(~one.currency.eqNullSafe(other.currency), "currency")
              .when(_differs(one.bet, other.bet, tolerance) | _differs(one.win, other.win, tolerance), "amount"))
    shown = lambda side, name: F.when(F.col("status") != "conflicting", F.col(side)[name]).alias(f"{side}_{name}")
    return joined.withColumn("status", status).where("status IS NOT NULL").select(
        *KEY, "status", shown("own", "bet"), shown("file", "bet"), shown("own", "win"), shown("file", "win"))
