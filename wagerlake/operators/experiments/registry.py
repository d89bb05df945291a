"""The experiment registry as a change log: snapshot, state history, rules, lineage.

The registry is an append-only log of whole-record images keyed by a global
``sequence``. The current record of an experiment is its last surviving
change; its state at any instant is the image whose validity interval
(``changed_at`` up to the next change) contains that instant. Both are plain
aggregates or window functions over the log, so redelivered or out-of-order
changes do not alter the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.operators.domain import EXPERIMENT_METRICS, KNOWN_SITES

SAFE_IDENTIFIER = r"^[A-Za-z0-9][A-Za-z0-9_-]{0,63}\z"

IMAGE_FIELDS = ("name", "owner", "created_by", "updated_by", "state", "game_id", "client_site_id",
                "oec_metric", "related_experiment_id", "stop_reason", "audience", "variants",
                "guardrail_metrics", "assignment_seed", "created_at", "updated_at", "started_at",
                "stopped_at", "execution_mode", "as_of_date", "duration_days",
                "allocation_enabled", "planned_end_at")


def effective_changes(changes: DataFrame) -> DataFrame:
    """Changes that carry meaning, each once: images and removals.

    Redelivered rows share a ``sequence`` and count once; a change without an
    image that is not a removal is ignored."""
    return (changes.dropDuplicates(["experiment_id", "sequence"])
            .where(F.col("image").isNotNull() | (F.col("op") == "REMOVE")))


def registry_snapshot(changes: DataFrame) -> DataFrame:
    """Current record per experiment with every image field flattened; removed
    experiments are absent. ``last_sequence`` is the deciding change."""
    last = (effective_changes(changes)
            .groupBy("experiment_id")
            .agg(F.max_by(F.struct("op", "image"), "sequence").alias("c"),
                 F.max("sequence").alias("last_sequence")))
    return last.where(F.col("c.op") != "REMOVE").select(
        "experiment_id", *[F.col(f"c.image.{f}").alias(f) for f in IMAGE_FIELDS], "last_sequence")


def experiment_snapshot(changes: DataFrame) -> DataFrame:
    """The headline columns of the current registry."""
    return registry_snapshot(changes).select(
        "experiment_id", "name", "state", "client_site_id", "game_id", "oec_metric",
        "execution_mode", "duration_days", "allocation_enabled",
        F.col("started_at").cast("timestamp").alias("started_at"),
        "assignment_seed", "last_sequence")


def state_history(changes: DataFrame) -> DataFrame:
    """Each effective change with the interval ``[valid_from, valid_to)`` during
    which it was the experiment's record (``valid_to`` NULL for the latest)."""
    w = Window.partitionBy("experiment_id").orderBy("sequence")
    eff = effective_changes(changes)
    return eff.select(
        "experiment_id", "sequence", "op", "image",
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(w).alias("valid_to"))


def _blank_or_long(c: Column) -> Column:
    return c.isNull() | (F.length(F.trim(c)) == 0) | (F.length(c) > 120)


def _unsafe_id(c: Column) -> Column:
    return c.isNotNull() & ~c.rlike(SAFE_IDENTIFIER)


def _variants_bad(v: Column) -> Column:
    weights_sum = F.aggregate(
        v, F.lit(0).cast("decimal(30,15)"),
        lambda acc, x: (acc + x["weight"].cast("string").cast("decimal(30,15)")).cast("decimal(30,15)"))
    return (v.isNull() | (F.size(v) != 2)
            | (F.try_element_at(v, F.lit(1))["name"] != "control")
            | (F.try_element_at(v, F.lit(2))["name"] != "treatment")
            | ~F.forall(v, lambda x: x["weight"].isNotNull() & (x["weight"] > 0)
                        & ~F.isnan(x["weight"]) & (F.abs(x["weight"]) != float("inf")))
            | (weights_sum != F.lit(1).cast("decimal(30,15)")))


def _guardrails_bad(g: Column) -> Column:
    metrics = F.array(*[F.lit(m) for m in EXPERIMENT_METRICS])
    return F.coalesce(~F.forall(g, lambda x: F.array_contains(metrics, x["metric"])
                                & x["direction"].isin("min", "max")
                                & x["threshold"].isNotNull() & ~F.isnan(x["threshold"])
                                & (F.abs(x["threshold"]) != float("inf"))), F.lit(False))


# Rules in the order they are checked, each with its name.
def _rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("invalid_name", _blank_or_long(c("name"))),
        ("invalid_owner", _blank_or_long(c("owner"))),
        ("unknown_site", ~F.coalesce(c("client_site_id").isin(*KNOWN_SITES), F.lit(False))),
        ("unsafe_game_id", _unsafe_id(c("game_id"))),
        ("unsafe_related_experiment_id", _unsafe_id(c("related_experiment_id"))),
        ("unknown_metric", ~F.coalesce(c("oec_metric").isin(*EXPERIMENT_METRICS), F.lit(False))),
        ("invalid_variants", F.coalesce(_variants_bad(c("variants")), F.lit(True))),
        ("invalid_guardrails", _guardrails_bad(c("guardrail_metrics"))),
        ("audience_site_mismatch",
         F.coalesce(F.try_element_at(c("audience"), F.lit("client_site_id")) != c("client_site_id"),
                    F.lit(False))),
        ("invalid_mode", ~F.coalesce(c("execution_mode").isin("live", "replay"), F.lit(False))),
        ("invalid_duration", ~F.coalesce(c("duration_days").between(1, 90), F.lit(False))),
    ]


def violation(snapshot_cols: None = None) -> Column:
    """The first broken rule's name, NULL when the definition is valid."""
    expr = None
    for name, bad in _rules():
        expr = F.when(bad, F.lit(name)) if expr is None else expr.when(bad, F.lit(name))
    return expr


def validate_experiments(snapshot: DataFrame) -> DataFrame:
    """The first registry rule each current definition breaks, or valid."""
    out = snapshot.select("experiment_id", violation().alias("violation"))
    return out.select("experiment_id", F.col("violation").isNull().alias("valid"), "violation")


def valid_experiments(snapshot: DataFrame) -> DataFrame:
    """Current definitions that pass every rule."""
    return snapshot.where(violation().isNull())


def started_experiments(snapshot: DataFrame) -> DataFrame:
    """Valid definitions that were started, with their start date, audience
    site and effective seed (the stored seed, else one derived from the id)."""
    from wagerlake.functions.hashing import md5_mod
    return valid_experiments(snapshot).where(F.col("started_at").isNotNull()).select(
        "*",
        F.to_date("started_at").alias("start_date"),
        F.coalesce(F.try_element_at("audience", F.lit("client_site_id")),
                   F.col("client_site_id")).alias("audience_site"),
        F.coalesce(F.col("assignment_seed"),
                   md5_mod(F.col("experiment_id"), 2147483647) + 1).alias("seed"))


def experiment_lineage(snapshot: DataFrame) -> DataFrame:
    """For every experiment, the chain of earlier rounds through
    ``related_experiment_id``, depth 0 at the experiment itself, with a cycle
    guard, for chains of any length.

    The registry is small: its links are one map value, and each chain is
    walked by a fold over as many steps as there are experiments."""
    linked = snapshot.where("experiment_id IS NOT NULL").agg(
        F.map_from_entries(F.collect_list(F.struct("experiment_id", "related_experiment_id"))).alias("next"),
        F.count("experiment_id").cast("int").alias("rounds"))
    starts = snapshot.select("experiment_id").withColumn("_links", linked.select(F.struct("next", "rounds")).scalar())
    links = F.col("_links")
    following = lambda path: F.try_element_at(links["next"], F.element_at(path, -1))

    def step(path: Column, _: Column) -> Column:
        after = following(path)
        goes_on = F.map_contains_key(links["next"], F.coalesce(after, F.lit(""))) & ~F.array_contains(path, F.coalesce(after, F.lit("")))
        return F.when(after.isNotNull() & goes_on, F.concat(path, F.array(after))).otherwise(path)

    walked = starts.withColumn("_path", F.aggregate(F.sequence(F.lit(1), links["rounds"]), F.array("experiment_id"), step))
    returns = F.coalesce(F.array_contains("_path", following(F.col("_path"))), F.lit(False))
    return (walked.select("experiment_id", F.size("_path").alias("_length"), returns.alias("_returns"),
                          F.posexplode("_path").alias("depth", "ancestor_experiment_id"))
            .select(F.col("experiment_id").alias("root_experiment_id"), "ancestor_experiment_id", "depth",
                    (F.col("_returns") & (F.col("depth") == F.col("_length") - 1)).alias("cycle")))


# Reference SQL (DuckDB): the last effective change per experiment, found by
# ranking rather than by an arg-max aggregate; removed experiments are dropped.
EXPERIMENT_SNAPSHOT_SQL = """
WITH eff AS (SELECT DISTINCT ON (experiment_id, sequence) * FROM registry_changes
             WHERE image IS NOT NULL OR op = 'REMOVE'),
last AS (SELECT * FROM eff
         QUALIFY ROW_NUMBER() OVER (PARTITION BY experiment_id ORDER BY sequence DESC) = 1)
SELECT experiment_id, image.name AS name, image.state AS state,
       image.client_site_id AS client_site_id, image.game_id AS game_id,
       image.oec_metric AS oec_metric, image.execution_mode AS execution_mode,
       image.duration_days AS duration_days, image.allocation_enabled AS allocation_enabled,
       image.started_at AS started_at, image.assignment_seed AS assignment_seed,
       sequence AS last_sequence
FROM last WHERE op <> 'REMOVE'
"""
