"""Experiment jobs over a data folder: registry views, assignment, exposure,
monitoring, analysis and the end-to-end run. Each public function takes
``(spark, folder)`` and returns its result DataFrame."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.operators.experiments import analysis as analysis_ops
from wagerlake.operators.experiments import assignment as assign_ops
from wagerlake.operators.experiments import exposure as exposure_ops
from wagerlake.operators.experiments import monitoring as monitor_ops
from wagerlake.operators.experiments import registry as registry_ops
from wagerlake.operators.text.screening import audit_narratives as audit_narratives_op
from wagerlake.operators.features import player_features_on
from wagerlake.plans import inputs
from wagerlake.session import work_folder


def experiment_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return registry_ops.experiment_snapshot(inputs.changes(spark, folder))


def validate_experiments(spark: SparkSession, folder: str) -> DataFrame:
    return registry_ops.validate_experiments(inputs.snapshot(spark, folder))


def experiment_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return registry_ops.experiment_lineage(inputs.snapshot(spark, folder))


class _Inputs:
    """The shared inputs of one experiment job. With ``stored``, each is written
    to the work folder once and read back. Jobs that use an input several times
    need that: Spark repeats the plan of a DataFrame at every use."""

    def __init__(self, spark: SparkSession, folder: str, features: DataFrame | None = None,
                 experiments: DataFrame | None = None, stored: bool = False):
        self.spark, self.folder = spark, folder
        self._root = work_folder(spark, "experiment-inputs") if stored else None
        changes = inputs.changes(spark, folder)
        self.snapshot = registry_ops.registry_snapshot(changes)
        self.history = registry_ops.state_history(changes)
        self.experiments = (registry_ops.started_experiments(self.snapshot) if experiments is None
                            else experiments)
        self.grants = inputs.grants(spark, folder)
        self._features = features

    def _kept(self, name: str, rows: DataFrame) -> DataFrame:
        if self._root is None:
            return rows
        rows.write.mode("errorifexists").parquet(f"{self._root}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self._root}/{name}")

    @cached_property
    def features(self) -> DataFrame:
        """Feature snapshots on the days the experiments read: start days (for
        eligibility), run days (replay guardrails) and analysis days."""
        if self._features is not None:
            return self._features
        exps = self.experiments
        run = exps.select(F.explode(F.sequence(
            "start_date", F.date_add("start_date", F.col("duration_days")))).alias("snapshot_date"))
        ends = exps.select(F.to_date("planned_end_at").alias("snapshot_date")).where(
            F.col("snapshot_date").isNotNull())
        return self._kept("features", self.features_on(run.unionByName(ends).distinct()))

    def features_on(self, days: DataFrame) -> DataFrame:
        """Feature snapshots of the given days (snapshot_date)."""
        return player_features_on(inputs.player_days(self.spark, self.folder), days)

    @cached_property
    def assignments(self) -> DataFrame:
        return self._kept("assignments", assign_ops.assign_variants(self.features, self.experiments))

    @cached_property
    def decisions(self) -> DataFrame:
        return exposure_ops.exposure_decisions(
            inputs.table(self.spark, self.folder, "exposure_requests"), self.snapshot,
            self.history, self.grants)

    @cached_property
    def exposures(self) -> DataFrame:
        return self._kept("exposures", exposure_ops.recorded_exposures(self.decisions))

    @cached_property
    def cohort(self) -> DataFrame:
        return self._kept("cohort", analysis_ops.analysis_cohort(self.experiments, self.assignments, self.exposures))

    @cached_property
    def effects(self) -> DataFrame:
        return self._kept("effects", analysis_ops.experiment_effect(self.features, self.cohort, self.experiments))

    @cached_property
    def final_guardrails(self) -> DataFrame:
        return self._kept("final-guardrails", analysis_ops.final_guardrails(self.features, self.cohort))

    @cached_property
    def caveats(self) -> DataFrame:
        return self._kept("caveats", analysis_ops.experiment_caveats(self.effects, self.final_guardrails))

    def replay_guardrails(self) -> DataFrame:
        return monitor_ops.replay_guardrails(self.features, self.assignments, self.experiments)

    def live_guardrails(self) -> DataFrame:
        return monitor_ops.live_guardrails(inputs.hourly(self.spark, self.folder), self.exposures,
                                           self.experiments)

    def outcomes(self) -> DataFrame:
        cols = ["experiment_id", "check_date", "metric", "breached"]
        checks = self.replay_guardrails().select(*cols).unionByName(self.live_guardrails().select(*cols))
        srm = assign_ops.assignment_srm(self.assignments, self.experiments)
        srm_days = exposure_ops.exposure_srm_by_day(self.exposures, self.experiments)
        return monitor_ops.experiment_outcomes(self.experiments, srm, srm_days, checks)


def _assignment_inputs(spark: SparkSession, folder: str) -> _Inputs:
    """Inputs with the features of start days only, which is all that
    assignment reads."""
    job = _Inputs(spark, folder)
    job.features = job.features_on(job.experiments.select(F.col("start_date").alias("snapshot_date")).distinct())
    return job


def assign_variants(spark: SparkSession, folder: str) -> DataFrame:
    return _assignment_inputs(spark, folder).assignments


def assignment_srm(spark: SparkSession, folder: str) -> DataFrame:
    job = _assignment_inputs(spark, folder)
    return assign_ops.assignment_srm(job.assignments, job.experiments)


def exposure_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return _Inputs(spark, folder).decisions.drop("requested_at")


def exposure_srm(spark: SparkSession, folder: str) -> DataFrame:
    job = _Inputs(spark, folder)
    return exposure_ops.exposure_srm(job.exposures, job.experiments)


def exposure_srm_daily(spark: SparkSession, folder: str) -> DataFrame:
    job = _Inputs(spark, folder)
    return exposure_ops.exposure_srm_by_day(job.exposures, job.experiments)


def replay_guardrails(spark: SparkSession, folder: str) -> DataFrame:
    return _Inputs(spark, folder).replay_guardrails()


def live_guardrails(spark: SparkSession, folder: str) -> DataFrame:
    return _Inputs(spark, folder).live_guardrails()


def experiment_effect(spark: SparkSession, folder: str) -> DataFrame:
    return _Inputs(spark, folder, stored=True).effects


def final_guardrails(spark: SparkSession, folder: str) -> DataFrame:
    return _Inputs(spark, folder, stored=True).final_guardrails


def experiment_caveats(spark: SparkSession, folder: str) -> DataFrame:
    return _Inputs(spark, folder, stored=True).caveats


def experiment_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return _Inputs(spark, folder, stored=True).outcomes()


def audit_narratives(spark: SparkSession, folder: str) -> DataFrame:
    return audit_narratives_op(inputs.table(spark, folder, "readout_drafts"),
                               _Inputs(spark, folder, stored=True).caveats).select(
        "experiment_id", "accepted", "reason", "conclusion_words", "min_words")


def experiment_readouts(spark: SparkSession, folder: str) -> DataFrame:
    """One readout per analysed experiment."""
    job = _Inputs(spark, folder, stored=True)
    analysed = job._kept("outcomes", job.outcomes()).where(F.col("analysed")).select("experiment_id")
    effects = job.effects.join(analysed, "experiment_id", "left_semi")
    caveats = job.caveats.join(analysed, "experiment_id", "left_semi")
    narratives = audit_narratives_op(inputs.table(spark, folder, "readout_drafts"), caveats)
    return analysis_ops.experiment_readouts(effects, job.final_guardrails, caveats, narratives)


def experiment_health(spark: SparkSession, folder: str) -> DataFrame:
    job = _Inputs(spark, folder)
    return analysis_ops.experiment_health(job.snapshot,
                                          exposure_ops.exposure_srm(job.exposures, job.experiments))


def experiment_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run every started experiment end to end. Assignments are written as
    JSON Lines per experiment, recorded exposures by exposure day, and the
    analysis results of analysed experiments as a table; stopped experiments
    get no analysis. Returns one row per experiment.

    Each stage's output (features, experiments, assignments, exposures, end
    states) is written to the run folder and read back before the next stage,
    which keeps every plan short and lets a failed run resume from storage
    rather than from the raw events."""
    root = work_folder(spark, "experiment-run")
    # The feature table feeds assignment, monitoring and analysis: it is
    # written once and read back, which also cuts the lineage of every later step.
    _Inputs(spark, folder).features.write.mode("errorifexists").partitionBy("snapshot_date") \
        .parquet(f"{root}/features")
    feats = spark.read.parquet(f"{root}/features")
    inputs.experiments(spark, folder).write.mode("errorifexists").parquet(f"{root}/experiments")
    exps = spark.read.parquet(f"{root}/experiments")
    job = _Inputs(spark, folder, features=feats, experiments=exps, stored=True)
    (assign_ops.assign_variants(feats, exps).write.mode("errorifexists").partitionBy("experiment_id")
     .json(f"{root}/assignments"))
    job.assignments = spark.read.schema(
        "player_id STRING, bucket INT, variant STRING, assigned_on DATE, experiment_id STRING"
    ).json(f"{root}/assignments")
    exposures = exposure_ops.recorded_exposures(job.decisions)
    exposures.write.mode("errorifexists").partitionBy("dt").parquet(f"{root}/exposures")
    job.exposures = spark.read.schema(exposures.schema).parquet(f"{root}/exposures")
    job.outcomes().write.mode("errorifexists").parquet(f"{root}/outcomes")
    outcomes = spark.read.parquet(f"{root}/outcomes")
    analysed = outcomes.where(F.col("analysed")).select("experiment_id")
    job.experiments = exps.join(analysed, "experiment_id", "left_semi")
    codes = job.caveats.groupBy("experiment_id").agg(
        F.array_sort(F.collect_list("code")).alias("caveats"))
    results = (job.effects.join(codes, "experiment_id", "left")
               .withColumn("caveats", F.coalesce("caveats", F.array().cast("array<string>"))))
    results.write.mode("errorifexists").parquet(f"{root}/analysis")
    results = spark.read.parquet(f"{root}/analysis")
    return outcomes.join(results.select("experiment_id", "lift_pct", "p_value", "significant",
                                        "caveats"), "experiment_id", "left").select(
        "experiment_id", "state", "stop_reason", "lift_pct", "p_value", "significant",
        F.when(F.col("analysed"), F.coalesce("caveats", F.array().cast("array<string>")))
        .alias("caveats"))
