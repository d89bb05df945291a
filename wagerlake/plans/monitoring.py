"""Monitoring jobs over a data folder: anomalies, incidents, multi-account
risk, diagnostics and the scheduled detection jobs. Each public function
takes ``(spark, folder)`` and returns its result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.operators import anomaly as anomaly_ops
from wagerlake.operators import diagnostics as diag_ops
from wagerlake.operators import risk as risk_ops
from wagerlake.operators.features import player_features_on
from wagerlake.plans import inputs
from wagerlake.session import work_folder
from wagerlake.sources import lake as lake_io
from wagerlake.sources.staging import staged


def ewma_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_ops.ewma_anomalies(inputs.daily(spark, folder))


def hourly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_ops.hourly_anomalies(inputs.monitoring(spark, folder))


def _cohort_through(spark: SparkSession, folder: str):
    """Published-through day of the latest complete cohort publication."""
    pubs = inputs.latest_complete(inputs.table(spark, folder, "publications"))
    return (pubs.where(F.col("table_name") == "gold_cohort_retention")
            .select(F.max("published_through")).scalar())


def mature_cohort_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_ops.mature_cohort_weeks(inputs.cohorts(spark, folder),
                                           _cohort_through(spark, folder))


def retention_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_ops.retention_anomalies(mature_cohort_weeks(spark, folder))


def _all_hour_alerts(spark: SparkSession, folder: str, min_points: int = 30) -> DataFrame:
    return anomaly_ops.band_breaches(inputs.monitoring(spark, folder), min_points)


def incident_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_ops.incident_ledger(_all_hour_alerts(spark, folder),
                                       inputs.table(spark, folder, "incident_requests"))


def incident_request_log(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_ops.incident_request_log(_all_hour_alerts(spark, folder),
                                            inputs.table(spark, folder, "incident_requests"))


def latest_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_ops.latest_incidents(incident_ledger(spark, folder), inputs.grants(spark, folder))


def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    return risk_ops.shared_devices(inputs.raw_events(spark, folder))


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return risk_ops.linked_accounts(inputs.raw_events(spark, folder)).select(
        "client_site_id", "player_id", "shared_devices", "linked_players", "max_fanout",
        "window_start", "as_of")


def account_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Every ring of players that any chain of shared devices joins."""
    return risk_ops.account_rings(inputs.raw_events(spark, folder))


def peer_baselines(spark: SparkSession, folder: str) -> DataFrame:
    return risk_ops.peer_baselines(inputs.features(spark, folder))


REVIEW_COLUMNS = ("client_site_id", "player_id", "as_of", "reasons", "review_score", "max_fanout",
                  "linked_player_count", "withdrawal_to_deposit_ratio_7d", "bonus_claims_30d",
                  "status", "rank")


def risk_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The review queue. Feature windows are per player, so they are computed
    only for the linked players (a semi-join on the player before the window,
    which shares the window's partitioning), and only over the 30 days ending
    on the ``as_of`` day, not for every player and day."""
    links = risk_ops.linked_accounts(inputs.raw_events(spark, folder))
    days = inputs.player_days(spark, folder).join(links.select("player_id"), "player_id", "left_semi")
    feats = player_features_on(days, links.select(F.col("as_of").alias("snapshot_date")))
    return risk_ops.risk_review_queue(links, feats).select(*REVIEW_COLUMNS)


def site_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return diag_ops.site_vs_baseline(inputs.daily(spark, folder))


def game_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return diag_ops.game_breakdown(inputs.events(spark, folder), inputs.daily(spark, folder))


def co_movement(spark: SparkSession, folder: str) -> DataFrame:
    return diag_ops.co_movement(diag_ops.site_vs_baseline(inputs.daily(spark, folder)))


def hour_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return diag_ops.hour_vs_baseline(inputs.monitoring(spark, folder))


def scope_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Usage over each principal's sites; the monitoring series is built once
    and feeds both the sums and the incident ledger behind the newest incident."""
    mon = inputs.monitoring(spark, folder)
    grants = inputs.grants(spark, folder)
    ledger = anomaly_ops.incident_ledger(anomaly_ops.band_breaches(mon, 30),
                                         inputs.table(spark, folder, "incident_requests"))
    newest = anomaly_ops.latest_incidents(ledger, grants).where(F.col("rank") == 1)
    return diag_ops.scope_usage(mon, grants, newest)


def first_look_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Drill-down reports for every daily, hourly and retention alert. The
    daily and hourly series feed several parts each, so both are stored once."""
    daily = staged(inputs.daily(spark, folder), "daily")
    comparison = diag_ops.site_vs_baseline(daily)
    daily_alerts = anomaly_ops.ewma_anomalies(daily).where(F.col("is_anomaly"))
    mon = staged(inputs.monitoring(spark, folder), "monitoring")
    return diag_ops.first_look_reports(
        daily_alerts, comparison, diag_ops.game_breakdown(inputs.events(spark, folder), daily),
        diag_ops.co_movement(comparison), anomaly_ops.hourly_anomalies(mon),
        diag_ops.hour_vs_baseline(mon), retention_anomalies(spark, folder))


def consumption_marks(spark: SparkSession, folder: str, kept: str) -> DataFrame:
    """Marks given as input and marks that earlier runs kept."""
    return inputs.table(spark, folder, "consumer_marks").unionByName(lake_io.kept_marks(spark, kept))


def pending_publication(spark: SparkSession, folder: str, consumer: str, table_name: str, kept: str):
    """The latest publication of ``table_name`` if ``consumer`` still has to
    handle it (a one-row DataFrame), ``None`` if it already did, by the marks
    in the folder or those ``kept``. Raises ``IncompletePublication`` when the
    latest publication never completed."""
    state = lake_io.publication_state(inputs.table(spark, folder, "publications"),
                                      consumption_marks(spark, folder, kept), consumer, table_name)
    found = state.select("status").limit(1).collect()
    if not found or found[0]["status"] == "already_consumed":
        return None
    if found[0]["status"] == "incomplete":
        raise lake_io.IncompletePublication(f"{table_name}: latest publication is incomplete")
    return staged(state, "publication")


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result of a job to its run folder and read it
    back: later steps reuse it instead of recomputing it, and the lineage is
    cut there."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


HOURLY_JOB_COLUMNS = ("client_site_id", "event_hour", "metric", "actual", "baseline",
                      "deviation_pct", "incident_id", "status")


def hourly_detection_job(spark: SparkSession, folder: str, min_points: int = 30, kept_marks: str | None = None) -> DataFrame:
    """For a new monitoring publication: each site's latest hour within it is
    checked, incidents are updated, one evidence document per alerted
    site-hour is written and the consumption is recorded, in the folder
    ``kept_marks`` if later runs are to know of it."""
    root = work_folder(spark, "hourly-detection")
    kept = kept_marks or f"{root}/consumer_marks"
    pub = pending_publication(spark, folder, "hourly_detector", "gold_hourly_monitoring", kept)
    empty_schema = ("client_site_id STRING, event_hour TIMESTAMP, metric STRING, actual DOUBLE, "
                    "baseline DOUBLE, deviation_pct DOUBLE, incident_id STRING, status STRING")
    if pub is None:
        return spark.createDataFrame([], empty_schema)
    within = stage(lake_io.unconsumed_rows(
        inputs.monitoring(spark, folder), "dt", "gold_hourly_monitoring",
        inputs.table(spark, folder, "publications"), consumption_marks(spark, folder, kept),
        "hourly_detector"), f"{root}/monitoring")
    alerts = anomaly_ops.hourly_anomalies(within, min_points=min_points)
    ledger = anomaly_ops.incident_ledger(
        anomaly_ops.band_breaches(within, min_points),
        inputs.table(spark, folder, "incident_requests"))
    out = stage(alerts.join(ledger.select("incident_id", "status"), "incident_id", "left").select(
        *HOURLY_JOB_COLUMNS), f"{root}/alerts")
    lake_io.export_evidence(out.drop("status"), ["client_site_id", "event_hour"], ["metric"],
                            f"{root}/evidence")
    lake_io.record_consumption(pub, "hourly_detector", kept)
    return out


def weekly_retention_detection_job(spark: SparkSession, folder: str, kept_marks: str | None = None) -> DataFrame:
    """For a new cohort publication: test each site's latest mature week and
    write one finding document per site that needs review."""
    root = work_folder(spark, "retention-detection")
    kept = kept_marks or f"{root}/consumer_marks"
    pub = pending_publication(spark, folder, "retention_detector", "gold_cohort_retention", kept)
    schema = ("client_site_id STRING, cohort_week_start DATE, metric STRING, z DOUBLE, "
              "fired BOOLEAN, skip_reason STRING, site_verdict STRING")
    if pub is None:
        return spark.createDataFrame([], schema)
    through = pub.select(F.max("published_through")).scalar()
    weeks = anomaly_ops.mature_cohort_weeks(inputs.cohorts(spark, folder), through)
    result = stage(anomaly_ops.retention_anomalies(weeks), f"{root}/result")
    lake_io.export_evidence(result.where(F.col("site_verdict") == "REVIEW_REQUIRED"),
                            ["client_site_id"], ["metric"], f"{root}/findings")
    lake_io.record_consumption(pub, "retention_detector", kept)
    return result.select("client_site_id", "cohort_week_start", "metric", "z", "fired",
                         "skip_reason", "site_verdict")


def ring_detection_job(spark: SparkSession, folder: str, kept_marks: str | None = None) -> DataFrame:
    """For a new feature publication: the review queue as of its last day,
    with each site's peer figures as evidence, and one document per site."""
    root = work_folder(spark, "ring-detection")
    kept = kept_marks or f"{root}/consumer_marks"
    pub = pending_publication(spark, folder, "ring_detector", "gold_player_features", kept)
    schema = ("client_site_id STRING, player_id STRING, as_of DATE, reasons ARRAY<STRING>, "
              "review_score DOUBLE, rank INT")
    if pub is None:
        return spark.createDataFrame([], schema)
    through = pub.select(F.max("published_through")).scalar()
    as_of = spark.range(1).select(through.alias("snapshot_date"))
    feats = stage(player_features_on(inputs.player_days(spark, folder), as_of), f"{root}/features")
    links = risk_ops.linked_accounts(inputs.raw_events(spark, folder), as_of=through)
    queue = stage(risk_ops.risk_review_queue(links, feats), f"{root}/queue")
    peers = risk_ops.peer_baselines(feats).withColumnRenamed("snapshot_date", "as_of")
    evidence = queue.join(peers, ["client_site_id", "as_of"], "left")
    lake_io.export_evidence(evidence, ["client_site_id"], ["rank"], f"{root}/evidence")
    lake_io.record_consumption(pub, "ring_detector", kept)
    return queue.select("client_site_id", "player_id", "as_of", "reasons", "review_score", "rank")
