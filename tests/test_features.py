"""Player days, features and footprint against plain Python over the small tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from wagerlake.operators.features import player_feature_table, player_feature_table_since
from wagerlake.plans import inputs, lake

SUMS = {"bet_settled": (("bet", "bet_amount_usd"), ("win", "win_amount_usd")), "deposit": (("deposit", "amount_usd"),),
        "withdrawal": (("withdrawal", "amount_usd"),)}


def rounded(value, places=2):
    return float(value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


@pytest.fixture(scope="module")
def history(spark, data_root):
    """Per folder: each registered player's first registration and, per day, what they did."""
    def read(name):
        first, days, last = {}, defaultdict(lambda: defaultdict(Decimal)), dt.date.min
        for e in inputs.events(spark, os.path.join(data_root, name)).collect():
            last, day = max(last, e.dt), days[e.player_id, e.dt]
            if e.event_type == "player_registered":
                row = (e.dt, e.event_ts is not None, e.event_ts, e.event_id, e.client_site_id, e.region)
                first[e.player_id] = min(first.get(e.player_id, row), row)
            if e.event_type in ("session_start", "bonus_claimed"):
                day[e.event_type] += 1
            if e.event_type == "bet_settled" or e.payload.status == "completed":
                for name_, column in SUMS.get(e.event_type, ()):
                    day[name_] += Decimal(str(round(e[column] or 0, 6)))
            for kind in ("device_id", "ip_hash"):
                if e[kind] is not None:
                    day.setdefault((kind, e[kind]), Decimal(1))
        return first, days, last
    return read


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_features_of_every_player_and_day(spark, data_root, history, name):
    first, days, last = history(name)
    folder = os.path.join(data_root, name)
    activity = {(r.player_id, r.dt): r for r in lake.player_day_activity(spark, folder).collect()}
    rows = {(r.player_id, r.snapshot_date): r for r in player_feature_table(inputs.player_days(spark, folder)).collect()}
    expected = {(p, r[0] + dt.timedelta(days=n)) for p, r in first.items() for n in range((last - r[0]).days + 1)}
    assert rows.keys() == activity.keys() == expected
    for player, (registered, *_, site, region) in first.items():
        past, net = [], Decimal(0)
        for n in range((last - registered).days + 1):
            today = registered + dt.timedelta(days=n)
            past.append(days.get((player, today), {}))
            total = lambda what, width: sum((d.get(what, Decimal(0)) for d in past[-width:]), Decimal(0))
            distinct = lambda kind, width: {k[1] for d in past[-width:] for k in d if k[0] == kind}
            r, a = rows[player, today], activity[player, today]
            assert (a.client_site_id, a.region, a.registration_date, r.days_since_registration) == (site, region, registered, n)
            assert (a.sessions, a.bonus_claims) == (total("session_start", 1), total("bonus_claimed", 1))
            assert a.device_ids == sorted(distinct("device_id", 1)) and a.ip_hashes == sorted(distinct("ip_hash", 1))
            assert a.bet_amount_usd == pytest.approx(float(total("bet", 1)), abs=1e-6)
            net += total("deposit", 1) - total("withdrawal", 1)
            for width in (1, 7, 30):
                assert r[f"sessions_{width}d"] == total("session_start", width)
                for what in ("bet", "deposit", "withdrawal"):
                    assert r[f"{what}_amount_usd_{width}d"] == rounded(total(what, width))
            paid, out = total("deposit", 7), total("withdrawal", 7)
            assert r.withdrawal_to_deposit_ratio_7d == (
                pytest.approx(float(out / paid), abs=6e-5) if paid > Decimal("0.01") else None)
            assert (r.win_amount_usd_7d, r.ggr_usd_7d) == (rounded(total("win", 7)), rounded(total("bet", 7) - total("win", 7)))
            assert (r.bonus_claims_30d, r.net_deposit_lifetime_usd) == (total("bonus_claimed", 30), rounded(net))
            assert (r.distinct_devices_30d, r.distinct_ip_7d) == (len(distinct("device_id", 30)), len(distinct("ip_hash", 7)))


def test_parts_and_history_of_the_feature_table(spark, small_dir):
    table = player_feature_table(inputs.player_days(spark, small_dir))
    for part in (lake.player_features(spark, small_dir), lake.player_footprint(spark, small_dir)):
        assert part.exceptAll(table.select(part.columns)).count() == 0 and part.count() == table.count()
    start = dt.date(2026, 6, 20)
    late = table.where(table.snapshot_date >= start)
    since = player_feature_table_since(inputs.events(spark, small_dir), start)
    assert since.exceptAll(late).count() == 0 and since.count() == late.count()
    newest = defaultdict(list)
    for r in table.select("player_id", "snapshot_date").collect():
        newest[r.player_id].append(r.snapshot_date)
    expected = {(p, d, i + 1) for p, all_ in newest.items() for i, d in enumerate(sorted(all_, reverse=True)[:10])}
    found = lake.player_feature_history(spark, small_dir).collect()
    assert {(r.player_id, r.snapshot_date, r["rank"]) for r in found} == expected and len(found) == len(expected)
