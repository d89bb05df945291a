"""Experiment operators on hand-made registry and request rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wagerlake.operators.experiments import exposure, registry
from wagerlake.operators.experiments.assignment import arm_counts, chi_square_test
from wagerlake.plans import experiments as experiment_plans

IMAGE = ("struct<experiment_id:string,name:string,owner:string,created_by:string,updated_by:string,"
         "state:string,game_id:string,client_site_id:string,oec_metric:string,"
         "related_experiment_id:string,stop_reason:string,audience:map<string,string>,"
         "variants:array<struct<name:string,weight:double>>,"
         "guardrail_metrics:array<struct<metric:string,direction:string,threshold:double>>,"
         "assignment_seed:bigint,created_at:timestamp,updated_at:timestamp,started_at:timestamp,"
         "stopped_at:timestamp,execution_mode:string,as_of_date:date,duration_days:int,"
         "allocation_enabled:boolean,planned_end_at:timestamp>")
CHANGES = f"sequence long, experiment_id string, op string, changed_at timestamp, image {IMAGE}"


def image(eid, state="running", alloc=True, related=None, weights=(0.5, 0.5), site="site_a"):
    return (eid, eid + " name", "owner", "a", "a", state, None, site, "sessions_7d", related, None,
            {"client_site_id": site}, [("control", weights[0]), ("treatment", weights[1])],
            [("sessions_7d", "min", 0.5)], 7, None, None, dt.datetime(2026, 5, 10), None, "live",
            None, 14, alloc, dt.datetime(2026, 5, 24))


def changes(spark, rows):
    return spark.createDataFrame(rows, CHANGES)


def test_snapshot_ignores_order_copies_and_late_changes(spark):
    t = dt.datetime(2026, 5, 1)
    rows = [(1, "e1", "INSERT", t, image("e1", "draft")),
            (2, "e1", "MODIFY", t, image("e1", "running")),
            (3, "e1", "MODIFY", t, None),
            (4, "e2", "INSERT", t, image("e2")),
            (5, "e2", "REMOVE", t, None),
            (2, "e1", "MODIFY", t, image("e1", "running"))]
    snap = registry.experiment_snapshot(changes(spark, rows))
    rev = registry.experiment_snapshot(changes(spark, list(reversed(rows))).repartition(3))
    got = [(r.experiment_id, r.state, r.last_sequence) for r in snap.collect()]
    assert got == [("e1", "running", 2)]
    assert sorted(got) == sorted((r.experiment_id, r.state, r.last_sequence) for r in rev.collect())


def test_validation_rules(spark):
    t = dt.datetime(2026, 5, 1)
    rows = [(1, "ok", "INSERT", t, image("ok")),
            (2, "heavy", "INSERT", t, image("heavy", weights=(0.9, 0.9))),
            (3, "site", "INSERT", t, image("site", site="site_z")),
            (4, "tenth", "INSERT", t, image("tenth", weights=(0.1, 0.9)))]
    out = {r.experiment_id: r.violation
           for r in registry.validate_experiments(registry.registry_snapshot(changes(spark, rows))).collect()}
    assert out == {"ok": None, "heavy": "invalid_variants", "site": "unknown_site", "tenth": None}


def test_lineage_of_a_long_chain(spark):
    rows = [(f"e{i}", f"e{i + 1}") for i in range(150)] + [("e150", "gone"), ("self", "self"), ("none", None)]
    out = registry.experiment_lineage(spark.createDataFrame(rows, "experiment_id string, related_experiment_id string"))
    found = {(r.root_experiment_id, r.ancestor_experiment_id): (r.depth, r.cycle) for r in out.collect()}
    expected = {(f"e{i}", f"e{j}"): (j - i, False) for i in range(151) for j in range(i, 151)}
    assert found == expected | {("self", "self"): (0, True), ("none", "none"): (0, False)}


def test_lineage_with_cycle(spark):
    t = dt.datetime(2026, 5, 1)
    rows = [(1, "a", "INSERT", t, image("a", related="b")),
            (2, "b", "INSERT", t, image("b", related="c")),
            (3, "c", "INSERT", t, image("c", related="a")),
            (4, "d", "INSERT", t, image("d", related="missing"))]
    out = registry.experiment_lineage(registry.registry_snapshot(changes(spark, rows))).collect()
    chain = sorted((r.ancestor_experiment_id, r.depth, r.cycle) for r in out
                   if r.root_experiment_id == "a")
    assert chain == [("a", 0, False), ("b", 1, False), ("c", 2, True)]
    assert [(r.ancestor_experiment_id, r.depth) for r in out if r.root_experiment_id == "d"] == [("d", 0)]


def test_exposure_decisions(spark):
    t0 = dt.datetime(2026, 5, 1)
    rows = [(1, "e1", "INSERT", t0, image("e1", "running", alloc=True)),
            (2, "e1", "MODIFY", t0 + dt.timedelta(days=5), image("e1", "running", alloc=False))]
    ch = changes(spark, rows)
    snap = registry.registry_snapshot(ch)
    hist = registry.state_history(ch)
    grants = spark.createDataFrame([("pa", "analyst", "site_a"), ("pb", "analyst", "site_b")],
                                   "principal string, role string, client_site_id string")
    t = dt.datetime(2026, 5, 2)
    reqs = spark.createDataFrame([
        (1, t, "pa", "e1", "ev1", "u1"),
        (2, t + dt.timedelta(hours=1), "pa", "e1", "ev1", "u1"),
        (3, t + dt.timedelta(hours=2), "pa", "e1", "ev1", "u2"),
        (4, t, "pa", "e1", "../x", "u1"),
        (5, t, "pa", "nope", "ev2", "u1"),
        (6, t, "pb", "e1", "ev3", "u1"),
        (7, t + dt.timedelta(days=6), "pa", "e1", "ev4", "u3"),
        (8, t, "pa", "e1", "ev5", "u4 ")],
        "request_id long, requested_at timestamp, principal string, experiment_id string, "
        "event_id string, player_id string")
    out = {r.request_id: r for r in exposure.exposure_decisions(reqs, snap, hist, grants).collect()}
    assert out[1].outcome == "accepted" and out[1].decision == "EXPOSE" and out[1].recorded
    assert out[2].outcome == "replay" and out[2].variant == out[1].variant and not out[2].recorded
    assert out[3].outcome == "conflict" and out[3].decision is None
    assert out[4].outcome == "invalid_request" and out[8].outcome == "invalid_request"
    assert out[5].outcome == "unknown_experiment"
    assert out[6].outcome == "forbidden"
    assert (out[7].decision, out[7].variant, out[7].recorded) == ("DO_NOT_EXPOSE", "control", False)


def _exposures(spark, control, treatment, both=0, repeats=0):
    rows = [("e", f"c{i}", "control") for i in range(control)]
    rows += [("e", f"t{i}", "treatment") for i in range(treatment)]
    rows += [("e", f"c{i}", "treatment") for i in range(both)]
    rows += [("e", f"c{i}", "control") for i in range(repeats)]
    return spark.createDataFrame(rows, "experiment_id string, player_id string, variant string")


def test_exposure_srm_cases(spark):
    exps = spark.createDataFrame([("e", "live", [("control", 0.5), ("treatment", 0.5)])],
                                 "experiment_id string, execution_mode string, "
                                 "variants array<struct<name:string,weight:double>>")

    def status(*args, **kw):
        return exposure.exposure_srm(_exposures(spark, *args, **kw), exps).first()

    assert status(49, 50).status == "insufficient_sample"
    r = status(50, 50)
    assert r.status == "passed" and r.p_value == 1.0
    assert status(99, 1).status == "breached"
    assert status(50, 50, repeats=20).control_n == 50
    assert status(50, 50, both=1).status == "inconsistent"


def test_empty_arm_counts_zero(spark):
    exps = spark.createDataFrame([("e", [("control", 0.5), ("treatment", 0.5)])],
                                 "experiment_id string, variants array<struct<name:string,weight:double>>")
    members = spark.createDataFrame([("e", "p1", "control")],
                                    "experiment_id string, player_id string, variant string")
    r = chi_square_test(arm_counts(exps, members)).first()
    assert (r.control_n, r.treatment_n) == (1, 0) and r.chi2 == 1.0


def test_assignment_reproducible_and_complete(spark, sf_dir):
    a = experiment_plans.assign_variants(spark, sf_dir)
    b = experiment_plans.assign_variants(spark, sf_dir).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.groupBy("experiment_id", "player_id").count().where(F.col("count") > 1).count() == 0
    assert a.where(~F.col("bucket").between(0, 9999)).count() == 0


def test_features_on_days_equal_full_table(spark, sf_dir):
    import datetime as dt

    from wagerlake.operators.features import player_features_on
    from wagerlake.plans import inputs
    days = spark.createDataFrame([(dt.date(2026, 5, 3),), (dt.date(2026, 6, 10),), (dt.date(2026, 6, 30),)],
                                 "snapshot_date date")
    part = player_features_on(inputs.player_days(spark, sf_dir), days)
    full = (inputs.features(spark, sf_dir).drop("net_deposit_lifetime_usd")
            .join(days, "snapshot_date", "left_semi"))
    assert part.count() > 0
    assert part.exceptAll(full).count() == 0 and full.exceptAll(part).count() == 0
