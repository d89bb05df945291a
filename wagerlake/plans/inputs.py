"""Input tables of a data folder and the derived tables most jobs share.

Every function is lazy: it returns a DataFrame whose plan starts at the
Parquet scans of ``folder``, so Spark prunes columns and pushes filters down
into each scan of every job built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.operators.cohorts import cohort_retention
from wagerlake.operators.events import normalize_events
from wagerlake.operators.experiments.registry import (registry_snapshot, started_experiments,
                                                      state_history)
from wagerlake.operators.features import player_day_activity, player_feature_table, player_features
from wagerlake.operators.kpi import daily_kpi, hourly_kpi, intraday_cumulative, same_hour_baseline
from wagerlake.session import use_utc
from wagerlake.sources.tables import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table. Day and hour arithmetic throughout is in UTC, so
    the session time zone is pinned to UTC first."""
    use_utc(spark)
    return read_table(spark, folder, name)


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "raw_events")


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised events (typed time, US-dollar amounts)."""
    return normalize_events(raw_events(spark, folder))


def daily(spark: SparkSession, folder: str) -> DataFrame:
    return daily_kpi(events(spark, folder))


def cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(events(spark, folder))


def hourly(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_kpi(events(spark, folder))


def monitoring(spark: SparkSession, folder: str) -> DataFrame:
    return same_hour_baseline(intraday_cumulative(hourly(spark, folder)))


def player_days(spark: SparkSession, folder: str) -> DataFrame:
    return player_day_activity(events(spark, folder))


def features(spark: SparkSession, folder: str) -> DataFrame:
    """Player feature snapshots (trailing sums, tenure, cash-out ratio). Jobs
    that need the rolling footprint too use ``feature_table``."""
    return player_features(player_days(spark, folder))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The full player feature table: features and the rolling footprint."""
    return player_feature_table(player_days(spark, folder))


def grants(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "site_grants")


def changes(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "registry_changes")


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return registry_snapshot(changes(spark, folder))


def history(spark: SparkSession, folder: str) -> DataFrame:
    return state_history(changes(spark, folder))


def experiments(spark: SparkSession, folder: str) -> DataFrame:
    """Started, valid experiment definitions with start date and seed."""
    return started_experiments(snapshot(spark, folder))


def latest_complete(publications: DataFrame) -> DataFrame:
    """Per table, the complete publication with the greatest ``published_through``."""
    done = publications.where(F.col("published_at").isNotNull())
    return done.groupBy("table_name").agg(
        F.max_by(F.struct("published_from", "published_through", "published_at"),
                 F.struct("published_through", "published_at")).alias("p")).select(
        "table_name", "p.published_from", "p.published_through", "p.published_at")
