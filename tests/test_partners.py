"""Settlement reconciliation, game days and channel value on made-up rows and
against plain Python over the small tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from wagerlake.operators import acquisition, settlement
from wagerlake.plans import inputs, partners

SIDE = "client_site_id string, record_id string, bet double, win double, currency string"


def test_every_settlement_status(spark):
    own = [("a", "same", 1.0, 2.0, "EUR"), ("a", "same", 1.0, 2.0, "eur"), ("a", "case", 1.0, None, "EUR"),
           ("a", "absent", 3.0, 0.0, "EUR"), ("a", "coin", 1.0, 1.0, "EUR"), ("a", "near", 1.0, 1.0, "EUR"),
           ("a", "off", 1.0, 1.0, "EUR"), ("a", "half", 1.0, None, "EUR"), ("a", "two", 1.0, 1.0, "EUR"),
           ("a", "two", 1.0, 1.5, "EUR"), ("a", None, 9.0, 9.0, "EUR"), ("b", "other", 1.0, 1.0, None),
           ("a", "zero", 0.0, -0.0, "EUR"), ("a", "zero", -0.0, 0.0, "EUR"), ("a", "gap", None, 1.0, "EUR"),
           ("a", "gap", 2.0, 1.0, "EUR")]
    filed = [("a", "same", 1.0, 2.0, "EUR"), ("a", "case", 1.0, None, "eur"), ("a", "coin", 1.0, 1.0, "USD"),
             ("a", "near", 1.0, 1.004, "EUR"), ("a", "off", 1.0, 1.005, "EUR"), ("a", "half", 1.0, 0.0, "EUR"),
             ("a", "two ", 1.0, 1.0, "EUR"), ("a", None, 9.0, 9.0, "EUR"), ("a", "other", 1.0, 1.0, None),
             ("a", "zero", 0.0, 0.0, "EUR")]
    own, filed = spark.createDataFrame(own, SIDE), spark.createDataFrame(filed, SIDE)
    found = {(r.client_site_id, r.record_id): tuple(r)[2:] for r in
             settlement.settlement_discrepancies(own, filed).collect()}
    assert found == {
        ("a", "absent"): ("missing_in_file", 3.0, None, 0.0, None), ("a", "coin"): ("currency", 1.0, 1.0, 1.0, 1.0),
        ("a", "off"): ("amount", 1.0, 1.0, 1.0, 1.005), ("a", "half"): ("amount", 1.0, 1.0, None, 0.0),
        ("a", "two"): ("conflicting", None, None, None, None), ("a", "two "): ("unknown_record", None, 1.0, None, 1.0),
        ("a", "other"): ("unknown_record", None, 1.0, None, 1.0), ("a", "gap"): ("conflicting", None, None, None, None),
        ("b", "other"): ("missing_in_file", 1.0, None, 1.0, None)}
    assert settlement.without_record_id(own, filed).count() == 2


def test_reconciliation_of_the_tables(spark, small_dir):
    sides = []
    for table, columns in ((inputs.raw_events(spark, small_dir).where("event_type = 'bet_settled'"), "payload.game_round_id, "
                            "payload.bet_amount, payload.win_amount, payload.currency"),
                           (inputs.table(spark, small_dir, "settlement_records"), "record_id, bet_amount, win_amount, currency")):
        side = defaultdict(set)
        for site, record, bet, win, currency in table.selectExpr("client_site_id", *columns.split(", ")).collect():
            if record is not None:
                side[site, record].add((bet, win, currency and currency.upper()))
        sides.append(side)
    own, filed = sides
    apart = lambda x, y: (x is None) != (y is None) or x is not None and round(abs(x - y), 6) >= 0.005
    expected = {}
    for key in own.keys() | filed.keys():
        a, b = own.get(key, set()), filed.get(key, set())
        if len(a) > 1 or len(b) > 1:
            expected[key] = "conflicting"
        elif not a or not b:
            expected[key] = "missing_in_file" if a else "unknown_record"
        else:
            (bet, win, coin), (bet2, win2, coin2) = *a, *b
            if coin != coin2:
                expected[key] = "currency"
            elif apart(bet, bet2) or apart(win, win2):
                expected[key] = "amount"
    found = partners.settlement_reconciliation_job(spark, small_dir).collect()
    assert {(r.client_site_id, r.record_id): r.status for r in found} == expected and len(found) == len(expected)


def rounded(value, places):
    return float(Decimal(value).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def dollars(event):
    return sum((Decimal(str(round(x, 6))) * s for x, s in ((event.bet_amount_usd, 1), (event.win_amount_usd, -1))
                if x is not None), Decimal(0))


def test_game_days_and_channels_of_the_tables(spark, small_dir):
    events = inputs.events(spark, small_dir).collect()
    revenue, players = defaultdict(Decimal), defaultdict(set)
    first, worth = {}, defaultdict(lambda: [Decimal(0), 0, 0])
    for e in events:
        if e.event_type == "bet_settled":
            worth[e.player_id][0] += dollars(e)
            worth[e.player_id][1] = 1
            if e.game_id is not None:
                revenue[e.client_site_id, e.game_id, e.dt] += dollars(e)
        if e.event_type == "deposit" and e.payload.status == "completed":
            worth[e.player_id][2] = 1
        if e.event_type == "player_registered":
            row = (e.dt, e.event_ts is not None, e.event_ts, e.event_id, e.client_site_id, e.payload.acquisition_channel)
            first[e.player_id] = min(first.get(e.player_id, row), row)
    for r in inputs.table(spark, small_dir, "game_launches").where("game_id IS NOT NULL").collect():
        players[r.client_site_id, r.game_id, r.dt].add(r.player_id)
    expected = {k: (rounded(revenue[k], 2), len(players[k]), rounded(revenue[k] / len(players[k]), 4) if players[k] else 0.0)
                for k in list(revenue.keys() | players.keys())}
    found = partners.game_day_metrics(spark, small_dir).collect()
    assert {(r.client_site_id, r.game_id, r.dt): tuple(r)[3:] for r in found} == expected

    channels = defaultdict(lambda: [0, 0, 0, Decimal(0)])
    for player, row in first.items():
        ggr, bet, paid = worth[player]
        group = channels[row[4], row[5]]
        for i, more in enumerate((1, bet, paid, ggr)):
            group[i] += more
    expected = {k: (n, b, p, rounded(g, 2), rounded(g / n, 4)) for k, (n, b, p, g) in channels.items()}
    found = partners.channel_value(spark, small_dir).collect()
    assert {(r.client_site_id, r.acquisition_channel): tuple(r)[2:] for r in found} == expected


def test_games_without_players_or_bets(spark):
    events = spark.createDataFrame([("bet_settled", "a", "g", 1.0, None), ("bet_settled", "a", None, 1.0, 0.0)],
                                   "event_type string, client_site_id string, game_id string, bet_amount_usd double, "
                                   "win_amount_usd double").withColumn("dt", F.lit("2026-05-01").cast("date"))
    launches = spark.createDataFrame([("a", "h", "p"), ("a", "h", "p"), ("a", None, "p")],
                                     "client_site_id string, game_id string, player_id string").withColumn(
        "dt", F.lit("2026-05-01").cast("date"))
    found = acquisition.game_day_metrics(events, launches).collect()
    assert sorted((r.game_id, r.ggr_usd, r.dau, r.arpu_usd) for r in found) == [("g", 1.0, 0, 0.0), ("h", 0.0, 1, 0.0)]
