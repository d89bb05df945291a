"""Player-day activity and the daily player feature snapshot.

The dense player-day spine (every registered player on every day from
registration on) is generated with ``explode(sequence(...))`` and joined once
to a single conditional daily aggregate. Because the spine has exactly one row
per calendar day, trailing n-day sums are plain row frames over a window
partitioned by player, and rolling distinct counts flatten the daily id sets of
the frame. Partitioning by player is safe against a hot account: its raw rows
are pre-aggregated map-side to one row per day before any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.functions.numeric import money, money_value, round_money


def first_registrations(events: DataFrame) -> DataFrame:
    """Each player's first ``player_registered`` row (earliest landing day, then
    event time, then event id): site, region and registration date."""
    first = (events.where(F.col("event_type") == "player_registered")
             .groupBy("player_id")
             .agg(F.min(F.struct("dt", "event_ts", "event_id", "client_site_id", "region"))
                  .alias("r")))
    return first.select("player_id", F.col("r.client_site_id").alias("client_site_id"),
                        F.col("r.region").alias("region"),
                        F.col("r.dt").alias("registration_date"))


def daily_activity(events: DataFrame) -> DataFrame:
    """One row per player and landing day that has any event."""
    t = F.col("event_type")
    done = F.col("payload.status") == "completed"
    return events.groupBy("player_id", "dt").agg(
        F.count_if(t == "session_start").alias("sessions"),
        F.sum(F.when(t == "bet_settled", money(F.col("bet_amount_usd")))).alias("bet_amount_usd"),
        F.sum(F.when(t == "bet_settled", money(F.col("win_amount_usd")))).alias("win_amount_usd"),
        F.sum(F.when((t == "deposit") & done, money(F.col("amount_usd")))).alias("deposit_amount_usd"),
        F.sum(F.when((t == "withdrawal") & done, money(F.col("amount_usd"))))
        .alias("withdrawal_amount_usd"),
        F.count_if(t == "bonus_claimed").alias("bonus_claims"),
        F.array_sort(F.collect_set("device_id")).alias("device_ids"),
        F.array_sort(F.collect_set("ip_hash")).alias("ip_hashes"),
    )


def player_day_activity(events: DataFrame, end: _dt.date | str | None = None,
                        start: _dt.date | None = None) -> DataFrame:
    """Every registered player on every day from registration (or ``start``, if
    later) through ``end`` (default: the last landing day present), with that
    day's activity. Idle days have 0 and empty arrays; money sums are unrounded
    with NULLs ignored."""
    regs = first_registrations(events)
    last = (events.select(F.max("dt")).scalar() if end is None
            else F.lit(end).cast("date"))
    first = (F.col("registration_date") if start is None
             else F.greatest("registration_date", F.lit(start)))
    spine = (regs.withColumn("_end", last)
             .where(first <= F.col("_end"))
             .select("player_id", "client_site_id", "region", "registration_date",
                     F.explode(F.sequence(first, F.col("_end"))).alias("dt")))
    act = daily_activity(events)
    joined = spine.join(act, ["player_id", "dt"], "left")
    empty = F.array().cast("array<string>")
    return joined.select(
        "player_id", "dt", "client_site_id", "region", "registration_date",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(money_value(F.col("bet_amount_usd")).cast("double"), F.lit(0.0)).alias("bet_amount_usd"),
        F.coalesce(money_value(F.col("win_amount_usd")).cast("double"), F.lit(0.0)).alias("win_amount_usd"),
        F.coalesce(money_value(F.col("deposit_amount_usd")).cast("double"), F.lit(0.0))
        .alias("deposit_amount_usd"),
        F.coalesce(money_value(F.col("withdrawal_amount_usd")).cast("double"), F.lit(0.0))
        .alias("withdrawal_amount_usd"),
        F.coalesce("bonus_claims", F.lit(0)).cast("long").alias("bonus_claims"),
        F.coalesce("device_ids", empty).alias("device_ids"),
        F.coalesce("ip_hashes", empty).alias("ip_hashes"),
    )


def _trail(n: int):
    return Window.partitionBy("player_id").orderBy("dt").rowsBetween(1 - n, 0)


FEATURE_ORDER = (
    "snapshot_date", "player_id", "client_site_id", "region", "days_since_registration",
    "sessions_1d", "sessions_7d", "sessions_30d",
    "bet_amount_usd_1d", "bet_amount_usd_7d", "bet_amount_usd_30d",
    "deposit_amount_usd_1d", "deposit_amount_usd_7d", "deposit_amount_usd_30d",
    "withdrawal_amount_usd_1d", "withdrawal_amount_usd_7d", "withdrawal_amount_usd_30d",
    "win_amount_usd_7d", "ggr_usd_7d", "bonus_claims_30d", "net_deposit_lifetime_usd",
    "withdrawal_to_deposit_ratio_7d")


def _feature_columns(opening: Column | None = None) -> list[Column]:
    """The feature columns, in table order, as window expressions over a
    player-day table. ``opening`` is a player's net deposits before its first
    day in the table, in money units."""
    life = (Window.partitionBy("player_id").orderBy("dt")
            .rowsBetween(Window.unboundedPreceding, 0))
    cols = {
        "snapshot_date": F.col("dt"),
        "player_id": F.col("player_id"),
        "client_site_id": F.col("client_site_id"),
        "region": F.col("region"),
        "days_since_registration": F.datediff("dt", "registration_date").cast("long"),
    }
    for n in (1, 7, 30):
        cols[f"sessions_{n}d"] = F.sum("sessions").over(_trail(n)).cast("long")
    sums = {}
    for name in ("bet_amount_usd", "deposit_amount_usd", "withdrawal_amount_usd"):
        for n in (1, 7, 30):
            sums[(name, n)] = F.sum(money(F.col(name))).over(_trail(n))
            cols[f"{name}_{n}d"] = round_money(sums[(name, n)])
    win7 = F.sum(money(F.col("win_amount_usd"))).over(_trail(7))
    dep7, wd7 = sums[("deposit_amount_usd", 7)], sums[("withdrawal_amount_usd", 7)]
    net = F.sum(money(F.col("deposit_amount_usd")) - money(F.col("withdrawal_amount_usd"))).over(life)
    net = net if opening is None else net + opening
    cols["win_amount_usd_7d"] = round_money(win7)
    cols["ggr_usd_7d"] = round_money(sums[("bet_amount_usd", 7)] - win7)
    cols["bonus_claims_30d"] = F.sum("bonus_claims").over(_trail(30)).cast("long")
    cols["net_deposit_lifetime_usd"] = round_money(net)
    cols["withdrawal_to_deposit_ratio_7d"] = F.when(
        dep7 > money(F.lit(0.01)), F.round(F.try_divide(wd7.cast("double"), dep7.cast("double")), 4))
    return [cols[name].alias(name) for name in FEATURE_ORDER]


def _footprint_columns() -> list[Column]:
    def distinct_over(col: str, n: int) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(col).over(_trail(n))))).cast("long")
    return [distinct_over("device_ids", 30).alias("distinct_devices_30d"),
            distinct_over("ip_hashes", 7).alias("distinct_ip_7d")]


def player_features(player_days: DataFrame) -> DataFrame:
    """Daily feature snapshot: trailing 1/7/30-day sums including the snapshot
    day, tenure, lifetime net deposits and the 7-day cash-out ratio.

    Money has 2 places; the ratio has 4 and is NULL unless 7-day deposits > 0.01.
    All window columns share one partitioning and order, so Spark evaluates
    them in a single sort of the player-day table."""
    return player_days.select(*_feature_columns())


def player_features_on(player_days: DataFrame, days: DataFrame) -> DataFrame:
    """Feature snapshots on the days listed in ``days`` (a ``snapshot_date``
    column) only, without the lifetime net-deposit column.

    Trailing windows reach at most 29 days back and the player-day table has
    exactly one row per player and calendar day, so only the rows of the 30
    days ending on a requested day are needed. Those days (at most 30 per
    requested day) are a small broadcast set; the player-day rows are cut to
    them with a semi-join before the window, and the values on the requested
    days are the same as in the full table."""
    wanted = days.select("snapshot_date").distinct()
    needed = (wanted.select(F.explode(F.sequence(F.date_sub("snapshot_date", 29), F.col("snapshot_date")))
                            .alias("dt")).distinct())
    cut = player_days.join(F.broadcast(needed), "dt", "left_semi")
    feats = player_features(cut).drop("net_deposit_lifetime_usd")
    return feats.join(F.broadcast(wanted), "snapshot_date", "left_semi")


def player_footprint(player_days: DataFrame) -> DataFrame:
    """Exact rolling distinct counts: devices over 30 days and IP hashes over 7,
    including the snapshot day, from registration on."""
    return player_days.select(F.col("dt").alias("snapshot_date"), "player_id", *_footprint_columns())


def player_feature_table(player_days: DataFrame) -> DataFrame:
    """Features and footprint as one table, computed in one window pass (no
    join between the two)."""
    return player_days.select(*_feature_columns(), *_footprint_columns())


def player_feature_table_since(events: DataFrame, start: _dt.date) -> DataFrame:
    """The rows of ``player_feature_table`` from snapshot day ``start`` on.

    Windows run over the days from 29 before ``start``; what lifetime net
    deposits need from before that is one sum per player."""
    first = start - _dt.timedelta(days=29)
    earlier = daily_activity(events.where((F.col("dt") < F.lit(first))
                                          & F.col("event_type").isin("deposit", "withdrawal")))
    zero = money(F.lit(0))
    opening = (earlier.join(first_registrations(events).select("player_id", "registration_date"), "player_id")
               .where(F.col("dt") >= F.col("registration_date")).groupBy("player_id")
               .agg(F.sum(F.coalesce("deposit_amount_usd", zero) - F.coalesce("withdrawal_amount_usd", zero))
                    .alias("opening")))
    days = player_day_activity(events, start=first).join(opening, "player_id", "left")
    return days.select(*_feature_columns(F.coalesce("opening", zero)), *_footprint_columns()).where(
        F.col("snapshot_date") >= F.lit(start))


def player_feature_history(features: DataFrame, as_of: _dt.date | str | None = None,
                           n: int = 10) -> DataFrame:
    """The ``n`` latest snapshots of each player up to ``as_of`` (default: the
    latest snapshot date, so no filter), rank 1 for the latest. Spark plans the
    rank filter as a per-partition group limit before the window."""
    feats = features
    if as_of is not None:
        feats = feats.where(F.col("snapshot_date") <= F.lit(as_of).cast("date"))
    w = Window.partitionBy("player_id").orderBy(F.col("snapshot_date").desc())
    ranked = feats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("player_id", "snapshot_date", "rank", "sessions_7d",
                         "deposit_amount_usd_7d", "withdrawal_amount_usd_7d",
                         "withdrawal_to_deposit_ratio_7d", "bonus_claims_30d")
