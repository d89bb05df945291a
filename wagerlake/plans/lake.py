"""Lake and KPI jobs over a data folder: each takes ``(spark, folder)`` and
returns the result DataFrame of one table or job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.operators import cohorts as cohort_ops
from wagerlake.operators import features as feature_ops
from wagerlake.operators import kpi as kpi_ops
from wagerlake.operators import tenancy as tenancy_ops
from wagerlake.operators.events import normalize_events
from wagerlake.operators.features import player_features as player_features_op
from wagerlake.operators.features import player_footprint as player_footprint_op
from wagerlake.operators.kpi import intraday_cumulative as intraday_op
from wagerlake.operators.kpi import same_hour_baseline as baseline_op
from wagerlake.plans import inputs
from wagerlake.session import work_folder
from wagerlake.sources import lake as lake_io
from wagerlake.sources.day_versions import LAKE_TABLES, LakeVersion, differing_days
from wagerlake.sources.staging import staged
from wagerlake.sources.versions import new_version


def daily_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.daily(spark, folder)


def recent_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_ops.recent_kpis(inputs.daily(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.cohorts(spark, folder)


def site_retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_ops.site_retention_curve(inputs.cohorts(spark, folder))


def hourly_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.hourly(spark, folder)


def intraday_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    return intraday_op(inputs.hourly(spark, folder))


def same_hour_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return baseline_op(intraday_op(inputs.hourly(spark, folder)))


def player_day_activity(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.player_days(spark, folder)


def player_features(spark: SparkSession, folder: str) -> DataFrame:
    return player_features_op(inputs.player_days(spark, folder))


def player_footprint(spark: SparkSession, folder: str) -> DataFrame:
    return player_footprint_op(inputs.player_days(spark, folder))


def player_feature_history(spark: SparkSession, folder: str) -> DataFrame:
    return feature_ops.player_feature_history(player_features_op(inputs.player_days(spark, folder)))


def tenant_rows(spark: SparkSession, folder: str) -> DataFrame:
    raw = inputs.raw_events(spark, folder).select("event_id", "client_site_id", "dt")
    return tenancy_ops.tenant_rows(raw, inputs.grants(spark, folder)).select(
        "principal", "event_id", "client_site_id", "dt")


def tenant_isolation_audit(spark: SparkSession, folder: str) -> DataFrame:
    return tenancy_ops.tenant_isolation_audit(inputs.raw_events(spark, folder),
                                              inputs.grants(spark, folder))


def unconsumed_publications(spark: SparkSession, folder: str) -> DataFrame:
    return lake_io.unconsumed_publications(inputs.table(spark, folder, "publications"),
                                           inputs.table(spark, folder, "consumer_marks"))


def raw_event_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw events as gzip JSON Lines in a new lake folder and report
    what each landing day holds, read back from storage."""
    path = work_folder(spark, "raw-landing")
    lake_io.land_raw_events(inputs.raw_events(spark, folder), path)
    return lake_io.landing_summary(lake_io.read_raw_events(spark, path))


def build_lake(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Build the normalised events and the five aggregate tables as a new
    build under ``path``, read each table back, and only then append their
    publication rows. A rerun makes a newer build that supersedes the earlier
    one for readers (``lake_table``); nothing is overwritten, so a failed
    build publishes nothing and leaves the published one intact. Returns this
    build's row count and day range per table."""
    lake = LakeVersion(spark, path.rstrip("/"), new_version())
    lake.write("silver_events", normalize_events(raw))
    events = lake.read("silver_events")
    lake.write("gold_daily_kpi", kpi_ops.daily_kpi(events))
    lake.write("gold_cohort_retention", cohort_ops.cohort_retention(events))
    lake.write("gold_hourly_kpi", kpi_ops.hourly_kpi(events))
    lake.write("gold_hourly_monitoring", baseline_op(intraday_op(lake.read("gold_hourly_kpi"))))
    lake.write("gold_player_features", feature_ops.player_feature_table(feature_ops.player_day_activity(events)))
    return lake.publish().drop("published_at", "build")


def refresh_lake(spark: SparkSession, arrivals: DataFrame, path: str) -> DataFrame:
    """Bring the lake under ``path`` up to date with newly landed raw events.

    Each table is computed anew only for the days that the arrivals can touch,
    and only those of them whose rows differ are written; every table then
    equals a full build over all events. Readers see the old tables until the
    new publication is appended. Without arrivals nothing is written.

    Returns one row per table and day: table_name, day, row_count, changed."""
    before = LakeVersion.newest(spark, path)
    lake = before.following(new_version())
    new = staged(normalize_events(arrivals), "arrivals")
    landed, happened = new.agg(F.collect_set("dt"), F.collect_set(F.to_date("event_ts"))).first()
    changed: dict[str, set] = {}

    def update(name: str, rows: DataFrame, touched: Column) -> None:
        """Replace the days of ``touched`` whose rows are not as they were."""
        partition, day = LAKE_TABLES[name]
        old, rows = before.read(name), staged(rows, name)
        changed[name] = set(differing_days(old.where(touched), rows, day))
        if changed[name]:
            differs = F.col(day).isin(list(changed[name]))
            lake.write(name, rows.where(differs) if partition else old.where(~differs).unionByName(rows.where(differs)),
                       changed[name])

    if landed:
        silver = before.read("silver_events")
        lake.write("silver_events", silver.where(F.col("dt").isin(landed)).unionByName(new), landed)
        changed["silver_events"] = set(landed)
        events = lake.read("silver_events")
        on_landing_days = F.col("dt").isin(landed)
        update("gold_daily_kpi", kpi_ops.daily_kpi(events.where(on_landing_days)), on_landing_days)
        update("gold_hourly_kpi", kpi_ops.hourly_kpi(events.where(on_landing_days)), on_landing_days)

        # A cohort looks at sessions one and seven days after registration.
        back = lambda days, *steps: sorted({d + dt.timedelta(days=n) for d in days for n in steps})
        cohorts = back(landed, 0, -1, -7)
        update("gold_cohort_retention",
               cohort_ops.cohort_retention(events.where(F.col("dt").isin(back(cohorts, 0, 1, 7))))
               .where(F.col("registration_date").isin(cohorts)), F.col("registration_date").isin(cohorts))

        # Bands reach forward from every hour that changes; hours of other days are as stored.
        if happened:
            hours = lake.read("gold_hourly_kpi").where(F.to_date("event_hour").isin(happened))
            kept = before.read("gold_hourly_monitoring").where(~F.col("dt").isin(happened))
            cumulative = intraday_op(hours)
            since = F.col("dt") >= F.lit(min(happened))
            update("gold_hourly_monitoring",
                   baseline_op(cumulative.unionByName(kept.select(cumulative.columns))).where(since), since)

        # Every player gets a row for every day up to the newest one, so a gap in landing days counts as well.
        last = max(before.days["gold_player_features"], default=None)
        first = min(landed) if last is None else min(min(landed), last + dt.timedelta(days=1))
        update("gold_player_features", feature_ops.player_feature_table_since(events, first),
               F.col("snapshot_date") >= F.lit(first))
        lake.publish()
    return spark.createDataFrame(
        [(name, day, count, day in changed.get(name, ())) for name, days in lake.days.items()
         for day, (_, count) in days.items()], "table_name string, day date, row_count long, changed boolean")


def lake_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The table ``name`` as last published under ``path``."""
    return LakeVersion.newest(spark, path).read(name)


def lake_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the whole lake from the raw events into a new folder and return
    its publication rows, recorded only after every table was written and
    read back."""
    return build_lake(spark, inputs.raw_events(spark, folder), work_folder(spark, "lake"))


def lake_refresh_job(spark: SparkSession, folder: str, base_through: str = "2026-06-14") -> DataFrame:
    """A lake built from the events landed through ``base_through``, brought up
    to date with all that landed later."""
    raw, path = inputs.raw_events(spark, folder), work_folder(spark, "lake")
    landed_before = F.col("dt") <= F.lit(base_through).cast("date")
    build_lake(spark, raw.where(landed_before), path)
    return refresh_lake(spark, raw.where(~landed_before), path)
