"""Live exposure: deciding exposure requests and testing the exposed split.

The request log is processed as one job. Each request is matched to the
experiment record in force when it was made (an interval join against the
registry's state history, which is small and broadcast), and the first
accepted request per (experiment, event id) decides every later one, found
with a window partitioned by that pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.functions.hashing import md5_mod
from wagerlake.operators.tenancy import with_visibility
from wagerlake.operators.experiments.assignment import (arm_counts, bucket_of, chi_square_test,
                                                         variant_for)

# Client idempotency keys and player ids: a letter or digit, then up to 127
# letters, digits or _ . : - characters.
SAFE_KEY = r"^[A-Za-z0-9][A-Za-z0-9_.:-]{0,127}\z"


def exposure_decisions(requests: DataFrame, snapshot: DataFrame, history: DataFrame,
                       grants: DataFrame) -> DataFrame:
    """Decide every exposure request.

    Outcomes: ``invalid_request`` (unsafe event or player id),
    ``unknown_experiment`` (absent from the current registry), ``forbidden``
    (the principal may not see the experiment's site), else ``accepted`` for
    the first accepted request of an (experiment, event id), ``replay`` for a
    later one by the same player (same decision and variant) and ``conflict``
    for another player. A first request gets ``DO_NOT_EXPOSE`` with variant
    ``control`` when the record in force at ``requested_at`` is not running
    or has allocation off, else ``EXPOSE`` with its assigned variant. Only
    accepted ``EXPOSE`` decisions are recorded.

    ``history`` is ``state_history`` of the change log; ``grants`` decide
    which sites a principal may see (as in ``tenant_rows``)."""
    exps = snapshot.select("experiment_id", F.col("client_site_id").alias("_site"))
    r = requests.join(F.broadcast(exps), "experiment_id", "left")
    r = with_visibility(r, grants, site="_site")
    safe = (F.coalesce(F.col("event_id").rlike(SAFE_KEY), F.lit(False))
            & F.coalesce(F.col("player_id").rlike(SAFE_KEY), F.lit(False)))
    gate = (F.when(~safe, F.lit("invalid_request"))
            .when(F.col("_site").isNull(), F.lit("unknown_experiment"))
            .when(~F.col("_visible"), F.lit("forbidden")))
    r = r.withColumn("_gate", gate).drop("_visible", "_site")

    state = history.select(
        F.col("experiment_id").alias("_h_exp"), "valid_from", "valid_to",
        F.col("image.state").alias("_state"),
        F.col("image.allocation_enabled").alias("_alloc"),
        F.col("image.variants").alias("_variants"),
        F.coalesce(F.col("image.assignment_seed"),
                   md5_mod(F.col("experiment_id"), 2147483647) + 1).alias("_seed"))
    in_force = ((F.col("experiment_id") == F.col("_h_exp"))
                & (F.col("valid_from") <= F.col("requested_at"))
                & (F.col("valid_to").isNull() | (F.col("requested_at") < F.col("valid_to"))))
    r = r.join(F.broadcast(state), in_force & F.col("_gate").isNull(), "left")

    running = (F.col("_state") == "running") & F.coalesce(F.col("_alloc"), F.lit(False))
    variant = variant_for(bucket_of(F.col("experiment_id"), F.col("_seed"), F.col("player_id")),
                          F.col("_variants"))
    r = r.withColumns({
        "_decision": F.when(running, F.lit("EXPOSE")).otherwise(F.lit("DO_NOT_EXPOSE")),
        "_variant": F.when(running, variant).otherwise(F.lit("control"))})

    # A rejected request is alone in its window: many may share an empty event id.
    asked = F.when(F.col("_gate").isNull(), F.col("event_id")).otherwise(F.col("request_id").cast("string"))
    w = Window.partitionBy("experiment_id", asked, F.col("_gate").isNull()).orderBy(
        "requested_at", "request_id")
    first = F.first(F.struct(F.col("request_id").alias("id"), F.col("player_id").alias("player"),
                             F.col("_decision").alias("decision"),
                             F.col("_variant").alias("variant"))).over(w)
    r = r.withColumn("_first", F.when(F.col("_gate").isNull(), first))
    is_first = F.col("_first.id") == F.col("request_id")
    same_player = F.col("_first.player") == F.col("player_id")
    outcome = F.coalesce(F.col("_gate"), F.when(is_first, F.lit("accepted"))
                         .when(same_player, F.lit("replay")).otherwise(F.lit("conflict")))
    decided = F.col("_gate").isNull() & (is_first | same_player)
    return r.select(
        "request_id", "experiment_id", "event_id", "player_id",
        outcome.alias("outcome"),
        F.when(decided, F.col("_first.decision")).alias("decision"),
        F.when(decided, F.col("_first.variant")).alias("variant"),
        F.coalesce(F.col("_gate").isNull() & is_first & (F.col("_decision") == "EXPOSE"),
                   F.lit(False)).alias("recorded"),
        "requested_at")


def recorded_exposures(decisions: DataFrame) -> DataFrame:
    """The exposures a decision log records: accepted ``EXPOSE`` decisions,
    with the exposure time and its UTC day."""
    return decisions.where(F.col("recorded")).select(
        "experiment_id", "event_id", "player_id", "variant",
        F.col("requested_at").cast("timestamp").alias("exposed_at"),
        F.to_date(F.col("requested_at")).alias("dt"))


def exposure_srm(exposures: DataFrame, experiments: DataFrame, min_n: int = 100,
                 alpha: float = 0.01) -> DataFrame:
    """Sample-ratio test on distinct exposed players per live experiment.

    A player exposed in both arms makes the experiment ``inconsistent``;
    fewer than ``min_n`` distinct players give ``insufficient_sample``; else
    ``passed`` at ``p >= alpha`` or ``breached``."""
    live = experiments.where(F.col("execution_mode") == "live")
    members = exposures.select("experiment_id", "player_id", "variant").distinct()
    both = (members.groupBy("experiment_id", "player_id").agg(F.count(F.lit(1)).alias("_arms"))
            .groupBy("experiment_id").agg(F.max("_arms").alias("_max_arms")))
    tested = chi_square_test(arm_counts(live, members)).join(both, "experiment_id", "left")
    total = F.col("control_n") + F.col("treatment_n")
    incons = F.coalesce(F.col("_max_arms") > 1, F.lit(False))
    status = (F.when(incons, F.lit("inconsistent"))
              .when(total < min_n, F.lit("insufficient_sample"))
              .when(F.col("p_value") >= alpha, F.lit("passed"))
              .otherwise(F.lit("breached")))
    testable = ~incons & (total >= min_n)
    return tested.select(
        "experiment_id", "control_n", "treatment_n",
        F.when(testable, F.col("chi2")).alias("chi2"),
        F.when(testable, F.col("p_value")).alias("p_value"),
        status.alias("status"))


def exposure_srm_by_day(exposures: DataFrame, experiments: DataFrame, min_n: int = 100,
                        alpha: float = 0.01) -> DataFrame:
    """The exposure sample-ratio test as of the end of every day of each live
    experiment's run (start + 1 to start + duration), over exposures so far.

    Each player's first exposure day per arm is found once and counted per
    day; each check day then sums the (few) daily counts up to it, so the
    exposure log itself is read once whatever the length of the run."""
    live = experiments.where(F.col("execution_mode") == "live")
    days = live.select("experiment_id", F.explode(F.sequence(
        F.date_add("start_date", 1), F.date_add("start_date", F.col("duration_days")))).alias("check_date"))
    firsts = (exposures.groupBy("experiment_id", "player_id", "variant")
              .agg(F.min("dt").alias("_day")))
    second_arm = (firsts.groupBy("experiment_id", "player_id")
                  .agg(F.count(F.lit(1)).alias("_arms"), F.max("_day").alias("_when"))
                  .where(F.col("_arms") > 1)
                  .groupBy("experiment_id").agg(F.min("_when").alias("_inconsistent_from")))
    new = (firsts.groupBy("experiment_id", "_day")
           .agg(F.count_if(F.col("variant") == "control").alias("_c"),
                F.count_if(F.col("variant") == "treatment").alias("_t")))
    # Days before the run fold into the first check day through the cumulative sum.
    per_day = days.join(new, (days["experiment_id"] == new["experiment_id"])
                        & (new["_day"] <= days["check_date"]), "left") \
        .groupBy(days["experiment_id"], "check_date") \
        .agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("control_n"),
             F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("treatment_n"))
    weights = live.select("experiment_id",
                          F.try_element_at(F.col("variants"), F.lit(1))["weight"].alias("control_weight"),
                          F.try_element_at(F.col("variants"), F.lit(2))["weight"].alias("treatment_weight"))
    tested = chi_square_test(per_day.join(weights, "experiment_id")).join(
        second_arm, "experiment_id", "left")
    total = F.col("control_n") + F.col("treatment_n")
    incons = F.coalesce(F.col("_inconsistent_from") <= F.col("check_date"), F.lit(False))
    status = (F.when(incons, F.lit("inconsistent"))
              .when(total < min_n, F.lit("insufficient_sample"))
              .when(F.col("p_value") >= alpha, F.lit("passed"))
              .otherwise(F.lit("breached")))
    return tested.select("experiment_id", "check_date", "control_n", "treatment_n", "chi2",
                         "p_value", status.alias("status"))
