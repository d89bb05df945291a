"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.session import work_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its
    lineage and survives lost executors."""
    path = work_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component),
    for links (a, b).

    Each round, a node takes the smallest label among its neighbours, then the
    label of that label. Label chains halve, so the rounds grow with the
    logarithm of the longest path.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        nearer = staged(labels.join(near, "node").select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("old")), "labels")
        target = nearer.select(F.col("node").alias("component"), F.col("component").alias("further"))
        jumped = staged(nearer.join(target, "component").select(
            "node", F.least("component", "further").alias("component"), "old"), "labels")
        changed = jumped.where("component <> old").limit(1).count()
        labels = jumped.drop("old")
        if not changed:
            return labels
