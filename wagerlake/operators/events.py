"""Normalised events: typed event time and US-dollar amounts.

This is the one fact table every KPI and feature reads. It keeps the raw grain:
no rounding, filtering or de-duplication. The currency rate is a ``CASE``
expression over a small parameter dictionary, so conversion costs no join and
stays inside whole-stage code generation. An unknown (or differently cased)
currency code gives a NULL rate and NULL dollar amounts, which sums ignore.
Bonus amounts are not converted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Static conversion rates to US dollars used by the lake.
FX_TO_USD = {"USD": 1.0, "BRL": 0.18, "EUR": 1.08}

RAW_COLUMNS = ("event_id", "event_type", "event_ts", "player_id", "session_id", "game_id",
               "client_site_id", "region", "platform", "device_id", "ip_hash", "payload", "dt")


def fx_rate(currency: Column, fx: Mapping[str, float] = FX_TO_USD) -> Column:
    """Rate to USD for an exact currency code, NULL when unknown."""
    expr = None
    for code, rate in fx.items():
        expr = (F.when(currency == code, F.lit(float(rate))) if expr is None
                else expr.when(currency == code, F.lit(float(rate))))
    return expr.cast("double") if expr is not None else F.lit(None).cast("double")


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text (``Z`` or offset, with or without fraction) to a timestamp.

    Empty or unparseable text gives NULL rather than failing the job."""
    return F.try_to_timestamp(text)


def normalize_events(raw: DataFrame, fx: Mapping[str, float] = FX_TO_USD) -> DataFrame:
    """Raw events with ``event_ts`` parsed and ``fx_rate``, ``bet_amount_usd``,
    ``win_amount_usd`` and ``amount_usd`` added."""
    rate = fx_rate(F.col("payload.currency"), fx)
    return raw.select(
        "event_id", "event_type",
        parse_event_time(F.col("event_ts")).alias("event_ts"),
        "player_id", "session_id", "game_id", "client_site_id", "region", "platform",
        "device_id", "ip_hash", "payload",
        rate.alias("fx_rate"),
        (F.col("payload.bet_amount") * rate).alias("bet_amount_usd"),
        (F.col("payload.win_amount") * rate).alias("win_amount_usd"),
        (F.col("payload.amount") * rate).alias("amount_usd"),
        "dt",
    )
