"""Registry change capture and exposure export as Structured Streaming jobs.

Both keep their state in small tables they append per micro-batch, as a new
attempt of that batch (see ``payouts.append_batch``). Replaying a batch after
a restart writes an identical attempt; readers keep one attempt per batch, so
nothing is counted twice and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.operators.experiments.exposure import exposure_decisions
from wagerlake.operators.experiments.registry import IMAGE_FIELDS, effective_changes

SNAPSHOT_STATE_SCHEMA = ("experiment_id STRING, op STRING, last_sequence BIGINT, image_json STRING, "
                         "batch_id BIGINT, attempt STRING")


def merge_registry_changes(state: DataFrame, batch: DataFrame) -> DataFrame:
    """New snapshot state: per experiment the change with the largest sequence
    among the current state and the batch. Removals stay in the state as
    tombstones, so an older change arriving later cannot revive an experiment;
    changes without an image that are not removals are ignored."""
    incoming = effective_changes(batch).select(
        "experiment_id", "op", F.col("sequence").alias("last_sequence"),
        F.to_json("image").alias("image_json"))
    both = state.select("experiment_id", "op", "last_sequence", "image_json").unionByName(incoming)
    return both.groupBy("experiment_id").agg(
        F.max_by(F.struct("op", "image_json"), "last_sequence").alias("c"),
        F.max("last_sequence").alias("last_sequence")).select(
        "experiment_id", F.col("c.op").alias("op"), "last_sequence",
        F.col("c.image_json").alias("image_json"))


EXPORT_DECIDED_SCHEMA = ("experiment_id STRING, event_id STRING, player_id STRING, variant STRING, "
                         "decision STRING, exposed_at TIMESTAMP, dt DATE, batch_id BIGINT, "
                         "attempt STRING")
