"""Deterministic variant assignment and the sample-ratio test.

Assignment is a column expression evaluated on the executors: the bucket of a
player is the 128-bit MD5 of ``experiment_id:seed:player_id`` modulo 10000,
and the variant is the first whose cumulative weight x 10000 exceeds it. The
same expression serves batch eligibility snapshots and live exposure calls.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.functions.hashing import md5_mod
from wagerlake.functions.numeric import erfc


def bucket_of(experiment_id: Column, seed: Column, player_id: Column) -> Column:
    """Assignment bucket in [0, 10000)."""
    key = F.concat_ws(":", experiment_id.cast("string"), seed.cast("string"), player_id)
    return md5_mod(key, 10000).cast("int")


def variant_for(bucket: Column, variants: Column) -> Column:
    """First variant whose cumulative weight x 10000 exceeds the bucket, else the last."""
    picked = F.aggregate(
        variants,
        F.struct(F.lit(0.0).alias("cum"), F.lit(None).cast("string").alias("name")),
        lambda acc, v: F.struct(
            (acc["cum"] + v["weight"] * 10000).alias("cum"),
            F.coalesce(acc["name"],
                       F.when(bucket < acc["cum"] + v["weight"] * 10000, v["name"])).alias("name")),
        lambda acc: acc["name"])
    return F.coalesce(picked, F.try_element_at(variants, F.lit(-1))["name"])


def assign_variants(features: DataFrame, experiments: DataFrame) -> DataFrame:
    """One row per started experiment and eligible player: players of the
    audience site with ``sessions_7d > 0`` in the snapshot of the start date.

    ``experiments`` is the output of ``started_experiments``. The join is on
    (snapshot day, site): shuffling on those keys would put every player of a
    site and day into one task, so the registry side, bounded by the number
    of experiments, is broadcast and the feature rows stay where they are."""
    exps = experiments.select("experiment_id", "start_date", "audience_site", "seed", "variants")
    eligible = features.where(F.col("sessions_7d") > 0).select(
        "player_id", F.col("snapshot_date").alias("start_date"),
        F.col("client_site_id").alias("audience_site"))
    joined = eligible.join(F.broadcast(exps), ["start_date", "audience_site"], "inner")
    bucket = bucket_of(F.col("experiment_id"), F.col("seed"), F.col("player_id"))
    return joined.select(
        "experiment_id", "player_id", bucket.alias("bucket"),
        variant_for(bucket, F.col("variants")).alias("variant"),
        F.col("start_date").alias("assigned_on"))


def chi_square_test(counts: DataFrame) -> DataFrame:
    """From per-experiment ``control_n``, ``treatment_n``, ``control_weight`` and
    ``treatment_weight``: ``chi2`` (4 places) and ``p_value`` (6 places), NULL
    when there are no observations. ``p = erfc(sqrt(chi2 / 2))``."""
    total = F.col("control_n") + F.col("treatment_n")
    exp_c = total * F.col("control_weight")
    exp_t = total * F.col("treatment_weight")
    chi2 = (F.try_divide(F.pow(F.col("control_n") - exp_c, 2), exp_c)
            + F.try_divide(F.pow(F.col("treatment_n") - exp_t, 2), exp_t))
    chi2 = F.when(total > 0, chi2)
    return counts.withColumn("_chi2", chi2).withColumns({
        "chi2": F.round("_chi2", 4),
        "p_value": F.round(erfc(F.sqrt(F.col("_chi2") / 2)), 6),
    }).drop("_chi2")


def arm_counts(experiments: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct players per arm for each experiment, 0 for an empty arm, with
    the configured weights. ``members`` has experiment_id, player_id, variant."""
    per_arm = (members.select("experiment_id", "variant", "player_id").distinct()
               .groupBy("experiment_id")
               .agg(F.count_if(F.col("variant") == "control").alias("control_n"),
                    F.count_if(F.col("variant") == "treatment").alias("treatment_n")))
    weights = experiments.select(
        "experiment_id",
        F.try_element_at(F.col("variants"), F.lit(1))["weight"].alias("control_weight"),
        F.try_element_at(F.col("variants"), F.lit(2))["weight"].alias("treatment_weight"))
    return weights.join(per_arm, "experiment_id", "left").select(
        "experiment_id", "control_weight", "treatment_weight",
        F.coalesce("control_n", F.lit(0)).cast("long").alias("control_n"),
        F.coalesce("treatment_n", F.lit(0)).cast("long").alias("treatment_n"))


def assignment_srm(assignments: DataFrame, experiments: DataFrame,
                   alpha: float = 0.01) -> DataFrame:
    """Chi-square test of assignment counts against the weights per started
    experiment; passes at ``p >= alpha``. No assignments fails with NULL stats."""
    tested = chi_square_test(arm_counts(experiments, assignments))
    return tested.select(
        "experiment_id", "control_n", "treatment_n", "chi2", "p_value",
        F.coalesce(F.col("p_value") >= alpha, F.lit(False)).alias("passed"))


def two_sided_p(z: Column) -> Column:
    """Two-sided normal p-value: erfc(|z| / sqrt(2))."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))
