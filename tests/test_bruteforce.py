"""Jobs without reference SQL against plain-Python versions of their rules,
run over the test tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import statistics
from collections import defaultdict

import pytest

from wagerlake.plans import experiments as experiment_plans
from wagerlake.plans import inputs
from wagerlake.plans import monitoring as monitoring_plans

SAFE = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.:-]{0,127}")


def _md5_mod(text: str, m: int) -> int:
    return int(hashlib.md5(text.encode()).hexdigest(), 16) % m


def _variant(eid, seed, player, variants):
    bucket = _md5_mod(f"{eid}:{seed}:{player}", 10000)
    cum = 0.0
    for v in variants:
        cum += v["weight"] * 10000
        if bucket < cum:
            return v["name"]
    return variants[-1]["name"]


def test_exposure_decisions_against_python(spark, sf_dir):
    changes = spark.read.parquet(os.path.join(sf_dir, "registry_changes.parquet")).collect()
    grants = spark.read.parquet(os.path.join(sf_dir, "site_grants.parquet")).collect()
    requests = spark.read.parquet(os.path.join(sf_dir, "exposure_requests.parquet")).collect()
    eff = {}
    for c in changes:
        if c.image is not None or c.op == "REMOVE":
            eff[(c.experiment_id, c.sequence)] = c
    per_exp = defaultdict(list)
    for (eid, _), c in eff.items():
        per_exp[eid].append(c)
    for eid in per_exp:
        per_exp[eid].sort(key=lambda c: c.sequence)
    current = {eid: cs[-1] for eid, cs in per_exp.items() if cs[-1].op != "REMOVE"}
    analysts = {(g.principal, g.client_site_id) for g in grants if g.role == "analyst" and g.client_site_id}
    operators = {g.principal for g in grants if g.role == "operator"}

    def in_force(eid, ts):
        cs = per_exp[eid]
        for i, c in enumerate(cs):
            end = cs[i + 1].changed_at if i + 1 < len(cs) else None
            if c.changed_at <= ts and (end is None or ts < end):
                return c
        return None

    want, first = {}, {}
    for r in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        if not (r.event_id and SAFE.fullmatch(r.event_id) and r.player_id and SAFE.fullmatch(r.player_id)):
            want[r.request_id] = ("invalid_request", None, None, False)
            continue
        if r.experiment_id not in current:
            want[r.request_id] = ("unknown_experiment", None, None, False)
            continue
        site = current[r.experiment_id].image.client_site_id
        if not (r.principal in operators or (r.principal, site) in analysts):
            want[r.request_id] = ("forbidden", None, None, False)
            continue
        key = (r.experiment_id, r.event_id)
        if key in first:
            player, decision, variant = first[key]
            if player == r.player_id:
                want[r.request_id] = ("replay", decision, variant, False)
            else:
                want[r.request_id] = ("conflict", None, None, False)
            continue
        c = in_force(r.experiment_id, r.requested_at)
        img = c.image if c is not None else None
        if img is not None and img.state == "running" and img.allocation_enabled:
            seed = img.assignment_seed if img.assignment_seed is not None else \
                _md5_mod(r.experiment_id, 2147483647) + 1
            decision, variant = "EXPOSE", _variant(r.experiment_id, seed, r.player_id,
                                                   [v.asDict() for v in img.variants])
        else:
            decision, variant = "DO_NOT_EXPOSE", "control"
        first[key] = (r.player_id, decision, variant)
        want[r.request_id] = ("accepted", decision, variant, decision == "EXPOSE")
    got = {r.request_id: (r.outcome, r.decision, r.variant, r.recorded)
           for r in experiment_plans.exposure_decisions(spark, sf_dir).collect()}
    assert got == want


def test_ewma_against_python(spark, sf_dir):
    daily = sorted(inputs.daily(spark, sf_dir).collect(), key=lambda r: (r.client_site_id, r.dt))
    got = {(r.client_site_id, r.dt, r.metric): r for r in monitoring_plans.ewma_anomalies(spark, sf_dir).collect()}
    series = defaultdict(list)
    for r in daily:
        series[r.client_site_id].append(r)
    checked = 0
    for site, rows in series.items():
        for metric in ("dau", "ggr_usd"):
            values = [float(getattr(r, metric)) for r in rows]
            for i, r in enumerate(rows):
                hist = values[max(0, i - 20):i]
                key = (site, r.dt, metric)
                if len(hist) < 10:
                    assert key not in got
                    continue
                e = hist[0]
                for x in hist[1:]:
                    e = 0.3 * x + 0.7 * e
                sigma = statistics.pstdev(hist)
                g = got[key]
                assert g.baseline == pytest.approx(round(e, 4), abs=1e-4)
                assert g.sigma == pytest.approx(round(sigma, 4), abs=1e-4)
                assert g.is_anomaly == (sigma > 0 and abs(values[i] - e) > 3 * sigma)
                checked += 1
    assert checked > 0


def test_effect_against_python(spark, sf_dir):
    feats = {(r.player_id, r.snapshot_date): r for r in inputs.features(spark, sf_dir).collect()}
    exps = {r.experiment_id: r for r in inputs.experiments(spark, sf_dir).collect()}
    assignments = experiment_plans.assign_variants(spark, sf_dir).collect()
    exposures = [r for r in experiment_plans.exposure_decisions(spark, sf_dir).collect() if r.recorded]
    cohort = defaultdict(set)
    for a in assignments:
        if exps[a.experiment_id].execution_mode == "replay":
            cohort[a.experiment_id].add((a.variant, a.player_id))
    for x in exposures:
        if x.experiment_id in exps and exps[x.experiment_id].execution_mode == "live":
            cohort[x.experiment_id].add((x.variant, x.player_id))
    got = {r.experiment_id: r for r in experiment_plans.experiment_effect(spark, sf_dir).collect()}
    import datetime as dt
    checked = 0
    for eid, members in cohort.items():
        e = exps[eid]
        day = (e.planned_end_at.date() if e.execution_mode == "live"
               else e.start_date + dt.timedelta(days=e.duration_days))
        arms = {"control": [], "treatment": []}
        for variant, player in members:
            f = feats.get((player, day))
            if f is not None:
                arms[variant].append(getattr(f, e.oec_metric))
        if not arms["control"] and not arms["treatment"]:
            assert eid not in got
            continue
        g = got[eid]
        assert (g.n_control, g.n_treatment) == (len(arms["control"]), len(arms["treatment"]))
        vals = {k: [float(v) for v in vs if v is not None] for k, vs in arms.items()}
        if vals["control"] and vals["treatment"]:
            mc, mt = statistics.fmean(vals["control"]), statistics.fmean(vals["treatment"])
            vc = statistics.variance(vals["control"]) if len(vals["control"]) > 1 else 0.0
            vt = statistics.variance(vals["treatment"]) if len(vals["treatment"]) > 1 else 0.0
            se = math.sqrt(vt / len(arms["treatment"]) + vc / len(arms["control"]))
            z = (mt - mc) / se if se > 0 else 0.0
            assert g.mean_control == pytest.approx(round(mc, 4), abs=1e-4)
            assert g.mean_treatment == pytest.approx(round(mt, 4), abs=1e-4)
            assert g.se == pytest.approx(se, rel=1e-9, abs=1e-12)
            assert g.z == pytest.approx(round(z, 4), abs=1e-4)
            assert g.p_value == pytest.approx(round(math.erfc(abs(z) / math.sqrt(2)), 6), abs=1e-6)
            checked += 1
    assert checked > 0


def test_replay_guardrails_against_python(spark, sf_dir):
    import datetime as dt
    feats = {(r.player_id, r.snapshot_date): r for r in inputs.features(spark, sf_dir).collect()}
    exps = {r.experiment_id: r for r in inputs.experiments(spark, sf_dir).collect()}
    treated = defaultdict(set)
    for a in experiment_plans.assign_variants(spark, sf_dir).collect():
        treated[a.experiment_id]  # experiments with any assignment
        if a.variant == "treatment":
            treated[a.experiment_id].add(a.player_id)
    want = {}
    for eid, players in treated.items():
        e = exps[eid]
        if e.execution_mode != "replay":
            continue
        for k in range(1, e.duration_days + 1):
            day = e.start_date + dt.timedelta(days=k)
            for g in e.guardrail_metrics:
                vals = [getattr(feats[(p, day)], g.metric) for p in players if (p, day) in feats]
                vals = [float(v) for v in vals if v is not None]
                value = statistics.fmean(vals) if vals else None
                breach = value is not None and ((g.direction == "min" and value < g.threshold)
                                                or (g.direction == "max" and value > g.threshold))
                want[(eid, day, g.metric)] = (value, breach)
    got = {(r.experiment_id, r.check_date, r.metric): (r.value, r.breached)
           for r in experiment_plans.replay_guardrails(spark, sf_dir).collect()}
    assert set(got) == set(want)
    for k, (value, breach) in want.items():
        assert got[k][1] == breach
        assert (got[k][0] is None) == (value is None)
        if value is not None:
            assert got[k][0] == pytest.approx(value, rel=1e-9)


def test_redaction_against_python(spark, sf_dir):
    from wagerlake.plans import support as support_plans
    value = re.compile(r"""(partner_id|client_secret)(["']?\s*[:=]\s*)("[^"]*"|'[^']*'|[^\s&,}]+)""", re.I)

    def redacted(text):
        masked = value.sub(lambda found: f"{found[1]}{found[2]}[REDACTED]", text)
        return re.sub(r"\bpartner_id\b", "partner_ref", masked, flags=re.I)

    questions = spark.read.parquet(os.path.join(sf_dir, "support_questions.parquet")).collect()
    got = {r.request_id: r.redacted for r in support_plans.redact_credentials(spark, sf_dir).collect()}
    for q in questions:
        assert got[q.request_id] == redacted(q.question)


def test_isolation_audit_against_python(spark, sf_dir):
    from wagerlake.plans import lake as lake_plans
    grants = spark.read.parquet(os.path.join(sf_dir, "site_grants.parquet")).collect()
    sites = [r.client_site_id for r in
             spark.read.parquet(os.path.join(sf_dir, "raw_events.parquet")).select("client_site_id").collect()]
    present = sorted({s for s in sites if s is not None})
    want = {}
    for principal in {g.principal for g in grants}:
        roles = {g.role for g in grants if g.principal == principal}
        granted = sorted({g.client_site_id for g in grants if g.principal == principal
                          and g.role == "analyst" and g.client_site_id})
        if "operator" in roles:
            seen_rows = len(sites)
            granted = present
            seen = present
        else:
            seen_rows = sum(1 for s in sites if s in granted)
            seen = sorted({s for s in sites if s in granted})
        want[principal] = (seen, seen_rows, granted, set(seen) == set(granted))
    got = {r.principal: (r.sites_seen, r.rows_seen, r.sites_granted, r.passed)
           for r in lake_plans.tenant_isolation_audit(spark, sf_dir).collect()}
    assert got == want


def test_unconsumed_publications_against_python(spark, sf_dir):
    from wagerlake.plans import lake as lake_plans
    pubs = spark.read.parquet(os.path.join(sf_dir, "publications.parquet")).collect()
    marks = spark.read.parquet(os.path.join(sf_dir, "consumer_marks.parquet")).collect()
    seen = {(m.consumer, m.table_name, m.published_at) for m in marks}
    want = {}
    for table in {p.table_name for p in pubs}:
        rows = [p for p in pubs if p.table_name == table]
        through = max(p.published_through for p in rows)
        tied = [p for p in rows if p.published_through == through]
        done = [p for p in tied if p.published_at is not None]
        latest = max(done, key=lambda p: p.published_at) if done else tied[0]
        for consumer in {m.consumer for m in marks}:
            if latest.published_at is None:
                status = "incomplete"
            elif (consumer, table, latest.published_at) in seen:
                status = "already_consumed"
            else:
                status = "pending"
            want[(consumer, table)] = (status, latest.published_through, latest.published_at)
    got = {(r.consumer, r.table_name): (r.status, r.published_through, r.published_at)
           for r in lake_plans.unconsumed_publications(spark, sf_dir).collect()}
    assert got == want


def test_support_sessions_against_python(spark, sf_dir):
    import datetime as dt

    from wagerlake.plans import support as support_plans
    questions = {q.request_id: q for q in
                 spark.read.parquet(os.path.join(sf_dir, "support_questions.parquet")).collect()}
    accepted = [questions[r.request_id] for r in support_plans.daily_quota(spark, sf_dir).collect()
                if r.quota_status == "accepted" and questions[r.request_id].session_id is not None]
    by_key = defaultdict(list)
    for q in accepted:
        by_key[(q.audience, q.session_id)].append(q)
    want = {}
    for turns in by_key.values():
        turns.sort(key=lambda q: (q.asked_at, q.request_id))
        seq, prev = 0, None
        for q in turns:
            first = prev is None or q.asked_at - prev > dt.timedelta(hours=24)
            seq += int(first)
            want[q.request_id] = (seq, first)
            prev = q.asked_at
    got = {r.request_id: (r.session_seq, r.first_turn)
           for r in support_plans.support_sessions(spark, sf_dir).collect()}
    assert got == want and len(got) > 0


def test_route_notices_against_python(spark, sf_dir):
    from wagerlake.operators.text.screening import SECRET_PATTERNS, ZONED_TIMESTAMP
    from wagerlake.plans import support as support_plans
    sites = {"site_a", "site_b", "site_c"}
    games = {f"game_0{i}" for i in range(1, 9)}
    secrets = [re.compile(p[4:], re.IGNORECASE | re.ASCII) if p.startswith("(?i)") else re.compile(p)
               for p in SECRET_PATTERNS.values()]
    zoned = re.compile(ZONED_TIMESTAMP)
    want = {}
    for n in spark.read.parquet(os.path.join(sf_dir, "notices.parquet")).collect():
        text = f"{n.title}\n{n.message}"
        if n.notification_type not in ("NEW_GAME", "MAINTENANCE"):
            reason = "invalid_notification_type"
        elif not n.title.strip() or len(n.title) > 120:
            reason = "invalid_title"
        elif not n.message.strip() or len(n.message) > 2000:
            reason = "invalid_message"
        elif not zoned.match(n.effective_at):
            reason = "invalid_effective_at"
        elif not n.client_site_ids or not set(n.client_site_ids) <= sites:
            reason = "invalid_client_site_ids"
        elif not set(n.affected_games) <= games:
            reason = "invalid_affected_games"
        elif n.notification_type == "NEW_GAME" and not n.affected_games:
            reason = "new_game_without_games"
        elif any(p.search(text) for p in secrets):
            reason = "credential_material"
        else:
            reason = None
        targets = sorted(set(n.client_site_ids)) if reason is None else [None]
        for site in targets:
            want[(n.notice_id, site)] = reason
    got = {(r.notice_id, r.client_site_id): r.reason
           for r in support_plans.route_notices(spark, sf_dir).collect()}
    assert got == want
