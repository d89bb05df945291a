"""What games and acquisition channels bring: players and revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.functions.numeric import money, money_value, round_money


def _revenue() -> Column:
    """Bets less wins of settled bets, summed exactly; a missing part counts as 0."""
    zero = money(F.lit(0))
    part = F.coalesce(money(F.col("bet_amount_usd")), zero) - F.coalesce(money(F.col("win_amount_usd")), zero)
    return F.coalesce(F.sum(F.when(F.col("event_type") == "bet_settled", part)), zero)


def _per(total: Column, count: Column) -> Column:
    """A money total per head to 4 places, 0 without heads."""
    share = F.round(F.try_divide(money_value(total), count), 4).cast("double")
    return F.when(count > 0, share).otherwise(F.lit(0.0))


def game_day_metrics(events: DataFrame, launches: DataFrame) -> DataFrame:
    """Per site, game and landing day of a bet or a launch: gross gaming
    revenue, distinct players who opened the game, and revenue per player."""
    key = ["client_site_id", "game_id", "dt"]
    revenue = events.where("event_type = 'bet_settled' AND game_id IS NOT NULL").groupBy(*key).agg(
        _revenue().alias("ggr"))
    players = launches.where("game_id IS NOT NULL").groupBy(*key).agg(F.count_distinct("player_id").alias("dau"))
    ggr, dau = F.coalesce("ggr", money(F.lit(0))), F.coalesce("dau", F.lit(0))
    return revenue.join(players, key, "full").select(
        *key, round_money(ggr).alias("ggr_usd"), dau.alias("dau"), _per(ggr, dau).alias("arpu_usd"))


def channel_value(events: DataFrame) -> DataFrame:
    """Per site and acquisition channel of a player's first registration:
    players, those who ever bet, those who ever completed a deposit, and their
    revenue on any day and site. No channel is a group of its own.

    Events are first summed per player, so the join meets each player once."""
    kind, paid = F.col("event_type"), F.col("payload.status") == "completed"
    first = F.min(F.when(kind == "player_registered", F.struct(
        "dt", "event_ts", "event_id", "client_site_id", "region", F.col("payload.acquisition_channel").alias("channel"))))
    players = events.groupBy("player_id").agg(
        first.alias("first"), _revenue().alias("ggr"), F.max((kind == "bet_settled").cast("int")).alias("bet"),
        F.max(F.coalesce((kind == "deposit") & paid, F.lit(False)).cast("int")).alias("paid")).where("first IS NOT NULL")
    groups = players.groupBy("first.client_site_id", F.col("first.channel").alias("acquisition_channel")).agg(
        F.count(F.lit(1)).alias("registered"), F.sum("bet").alias("bettors"), F.sum("paid").alias("depositors"),
        F.sum("ggr").alias("ggr"))
    return groups.select("client_site_id", "acquisition_channel", "registered", "bettors", "depositors",
                         round_money(F.col("ggr")).alias("ggr_usd"),
                         _per(F.col("ggr"), F.col("registered")).alias("ggr_per_player"))
