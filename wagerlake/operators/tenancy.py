"""Tenant scope: which principal may see which site's rows.

A principal with role exactly ``analyst`` sees the sites granted to it, one
with role exactly ``operator`` sees every site (rows without a site included),
and any other role sees nothing. Names and sites compare exactly. This is a
data filter, not a security boundary: analyst rows come from an equi-join on
the site against the (small, broadcast) analyst grants, operator rows from
attaching the operator names to every row, and a visibility check from two
left joins against the grants. None of them needs the list of all sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _analyst_pairs(grants: DataFrame) -> DataFrame:
    return (grants.where((F.col("role") == "analyst") & F.col("client_site_id").isNotNull())
            .select("principal", "client_site_id").distinct())


def _operator_names(grants: DataFrame):
    """Sorted operator principals as one array value (a scalar subquery over
    the small grants table)."""
    return (grants.where(F.col("role") == "operator")
            .select(F.array_sort(F.collect_set("principal"))).scalar())


def visible_sites(grants: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct (principal, client_site_id) pairs a principal may see: an
    analyst's granted sites, and for an operator every non-NULL site present
    in ``sites``."""
    all_sites = sites.select("client_site_id").where(F.col("client_site_id").isNotNull()).distinct()
    ops = all_sites.select(F.explode(_operator_names(grants)).alias("principal"), "client_site_id")
    return _analyst_pairs(grants).unionByName(ops).distinct()


def tenant_rows(df: DataFrame, grants: DataFrame) -> DataFrame:
    """Every (principal, row) pair where the principal may see the row's site.

    Analyst rows come from an equi-join on the site against the analyst
    grants, which are bounded by the number of principals and broadcast, so a
    site holding most rows is never a shuffle hot spot. Operator rows attach
    the operator names to every row without a join. Repeated grants do not
    repeat rows; repeated data rows stay repeated; a NULL site is visible to
    operators only."""
    pairs = _analyst_pairs(grants).withColumnRenamed("client_site_id", "_site")
    analysts = df.join(F.broadcast(pairs), df["client_site_id"] == F.col("_site"), "inner").drop("_site")
    operators = df.select(F.explode(_operator_names(grants)).alias("principal"), *df.columns)
    return analysts.select("principal", *df.columns).unionByName(operators)


def with_visibility(df: DataFrame, grants: DataFrame, principal: str = "principal",
                    site: str = "client_site_id", name: str = "_visible") -> DataFrame:
    """``df`` with a boolean column ``name``: whether the row's principal may
    see the row's site. Two left joins against the (small, broadcast) analyst
    pairs and operator names; no list of all sites is needed, so the fact
    table is never scanned for one."""
    pairs = _analyst_pairs(grants).select(F.col("principal").alias("_ap"), F.col("client_site_id").alias("_as"))
    ops = (grants.where(F.col("role") == "operator").select(F.col("principal").alias("_op")).distinct())
    out = (df.join(F.broadcast(pairs), (df[principal] == F.col("_ap")) & (df[site] == F.col("_as")), "left")
           .join(F.broadcast(ops), F.col(principal) == F.col("_op"), "left"))
    return out.withColumn(name, F.col("_ap").isNotNull() | F.col("_op").isNotNull()).drop("_ap", "_as", "_op")


def granted_sites(grants: DataFrame, sites: DataFrame) -> DataFrame:
    """Per principal in ``grants``: the sorted sites it is entitled to (non-NULL
    granted sites for an analyst, every non-NULL data site for the operator,
    nothing otherwise)."""
    pairs = visible_sites(grants, sites).where(F.col("client_site_id").isNotNull())
    principals = grants.select("principal").distinct()
    per = pairs.groupBy("principal").agg(F.array_sort(F.collect_set("client_site_id")).alias("s"))
    return principals.join(per, "principal", "left").select(
        "principal", F.coalesce("s", F.array().cast("array<string>")).alias("sites_granted"))


def tenant_isolation_audit(events: DataFrame, grants: DataFrame) -> DataFrame:
    """Per principal: sites seen and rows seen through ``tenant_rows``, the
    sites granted, and whether the two site sets are equal."""
    # Rows are counted per site first, so that principals meet sites and not events.
    per_site = events.groupBy("client_site_id").agg(F.count(F.lit(1)).alias("rows"))
    seen = tenant_rows(per_site, grants).groupBy("principal").agg(
        F.array_sort(F.collect_set("client_site_id")).alias("sites_seen"), F.sum("rows").alias("rows_seen"))
    granted = granted_sites(grants, per_site)
    out = granted.join(seen, "principal", "left")
    empty = F.array().cast("array<string>")
    sites_seen = F.coalesce("sites_seen", empty)
    same = ((F.size(F.array_except(sites_seen, F.col("sites_granted"))) == 0)
            & (F.size(F.array_except(F.col("sites_granted"), sites_seen)) == 0))
    return out.select(
        "principal", sites_seen.alias("sites_seen"),
        F.coalesce("rows_seen", F.lit(0)).cast("long").alias("rows_seen"),
        "sites_granted", same.alias("passed"))


TENANT_ROWS_SQL = """
WITH g AS (SELECT DISTINCT principal, role, client_site_id FROM site_grants)
SELECT g.principal, r.event_id, r.client_site_id, r.dt
FROM raw_events r JOIN g ON g.role = 'analyst' AND g.client_site_id = r.client_site_id
UNION ALL
SELECT o.principal, r.event_id, r.client_site_id, r.dt
FROM raw_events r, (SELECT DISTINCT principal FROM site_grants WHERE role = 'operator') o
"""
