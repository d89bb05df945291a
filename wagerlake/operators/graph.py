"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.sources.staging import staged


def connected_components(links: DataFrame, within: list[str]) -> DataFrame:
    """The component of every linked node: (*within, node, root), where root
    is the component's smallest node, for links (*within, a, b).

    Columns ``within`` (a site, for example) keep graphs apart: equal nodes of
    different graphs are different nodes, and no link crosses over.

    Two steps alternate until nothing changes. First every node points its
    larger neighbours at its smallest one, then every node points its smaller
    neighbours and itself at the smallest of them. Links end as stars around
    the roots, after a number of rounds that grows with the logarithm of the
    longest chain. Each step is an aggregate and an equi-join, so a node with
    very many links is pre-aggregated and never gathered in one place."""
    key = [*within, "u"]
    both = lambda e: e.select(*within, F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(*within, F.col("b").alias("u"), F.col("a").alias("v")))
    pointed = lambda node, root: [*within, F.greatest(node, root).alias("a"), F.least(node, root).alias("b")]
    mark = lambda e: e.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*within, "a", "b").cast("decimal(38,0)"))).first()

    edges = staged(links.where("a IS NOT NULL AND b IS NOT NULL").select(*pointed(F.col("a"), F.col("b"))).distinct(),
                   "graph")
    alone = edges.where("a = b")
    edges, before = edges.where("a <> b"), None
    while (now := mark(edges)) != before:
        before = now
        around = both(edges)
        smallest = around.groupBy(*key).agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = (around.where("v > u").join(smallest, key).select(*pointed(F.col("v"), F.col("m")))
                 .where("a <> b").distinct())
        smallest = edges.groupBy(*within, "a").agg(F.min("b").alias("m"))
        # Links run from the larger node a to the smaller b.
        lower = edges.join(smallest, [*within, "a"])
        edges = staged(lower.select(*pointed(F.col("b"), F.col("m"))).where("a <> b").unionByName(
            smallest.select(*within, "a", F.col("m").alias("b"))).distinct(), "graph")
    members = edges.select(*within, F.col("a").alias("node"), F.col("b").alias("root"))
    roots = edges.select(*within, F.col("b").alias("node"), F.col("b").alias("root"))
    single = alone.select(*within, F.col("a").alias("node"), F.col("a").alias("root"))
    linked = members.unionByName(roots.distinct())
    return linked.unionByName(single.join(linked, [*within, "node"], "left_anti"))
