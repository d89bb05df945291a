"""Support and governed-question jobs over a data folder. Each public
function takes ``(spark, folder)`` and returns its result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.operators import diagnostics as diag_ops
from wagerlake.operators import metrics as metric_ops
from wagerlake.operators.text import relevance as rel_ops
from wagerlake.operators.text import replies as reply_ops
from wagerlake.operators.text import screening as screen_ops
from wagerlake.operators.text import triage as triage_ops
from wagerlake.operators.text import usage as usage_ops
from wagerlake.plans import inputs
from wagerlake.plans import monitoring as monitoring_plans


def _questions(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.table(spark, folder, "support_questions")


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.table(spark, folder, "help_articles")


def corpus_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return rel_ops.corpus_vocabulary(_articles(spark, folder))


def _relevance(spark: SparkSession, folder: str, questions: DataFrame | None = None) -> DataFrame:
    articles = _articles(spark, folder)
    questions = _questions(spark, folder) if questions is None else questions
    return rel_ops.lexical_relevance(questions, rel_ops.corpus_vocabulary(articles),
                                     rel_ops.visible_articles(articles))


def lexical_relevance(spark: SparkSession, folder: str) -> DataFrame:
    return _relevance(spark, folder).drop("anchor_terms")


def _triage(spark: SparkSession, folder: str, questions: DataFrame) -> DataFrame:
    explained = triage_ops.explained_errors(rel_ops.visible_articles(_articles(spark, folder)))
    return triage_ops.triage_questions(questions, _relevance(spark, folder, questions), explained)


def triage_questions(spark: SparkSession, folder: str) -> DataFrame:
    return _triage(spark, folder, _questions(spark, folder))


def tag_question_intent(spark: SparkSession, folder: str) -> DataFrame:
    return triage_ops.tag_question_intent(_questions(spark, folder))


def redact_credentials(spark: SparkSession, folder: str) -> DataFrame:
    return triage_ops.redact_credentials(_questions(spark, folder))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in help-article bodies and in notice titles and messages."""
    articles = _articles(spark, folder).select(F.lit("help_articles").alias("source"),
                                               F.col("name").alias("id"), F.col("body").alias("text"))
    notices = inputs.table(spark, folder, "notices").select(
        F.lit("notices").alias("source"), F.col("notice_id").cast("string").alias("id"),
        F.concat_ws("\n", "title", "message").alias("text"))
    return screen_ops.scan_secrets(articles.unionByName(notices))


def audit_answers(spark: SparkSession, folder: str) -> DataFrame:
    questions = _questions(spark, folder)
    triage = _triage(spark, folder, questions)
    return triage_ops.audit_answers(questions, triage)


def audit_reply_copy(spark: SparkSession, folder: str) -> DataFrame:
    return reply_ops.audit_reply_copy(inputs.table(spark, folder, "support_replies"))


def route_notices(spark: SparkSession, folder: str) -> DataFrame:
    return screen_ops.route_notices(inputs.table(spark, folder, "notices"))


def daily_quota(spark: SparkSession, folder: str) -> DataFrame:
    return screen_ops.daily_quota(_questions(spark, folder))


def support_sessions(spark: SparkSession, folder: str) -> DataFrame:
    questions = _questions(spark, folder)
    return screen_ops.support_sessions(questions, screen_ops.daily_quota(questions))


def outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    questions = _questions(spark, folder)
    triage = _triage(spark, folder, questions)
    return triage_ops.outcome_rates(triage_ops.audit_answers(questions, triage), questions)


def support_triage_job(spark: SparkSession, folder: str) -> DataFrame:
    """The support log end to end: quota, sessions, credential redaction,
    relevance and triage of accepted requests, answer audit and the ticket
    queue. One row per request; requests over quota or invalid are not
    triaged."""
    questions = _questions(spark, folder)
    quota = screen_ops.daily_quota(questions)
    sessions = screen_ops.support_sessions(questions, quota)
    accepted = questions.join(quota.where(F.col("quota_status") == "accepted")
                              .select("request_id"), "request_id", "left_semi")
    redacted = triage_ops.redact_credentials(accepted)
    triage = _triage(spark, folder, accepted)
    audited = triage_ops.audit_answers(accepted, triage)
    return (quota.join(sessions.select("request_id", "session_seq", "first_turn"), "request_id", "left")
            .join(redacted.select("request_id", F.col("redacted").alias("question_redacted"),
                                  F.col("changed").alias("credentials_redacted")), "request_id", "left")
            .join(triage.select("request_id", "category", "trigger", "problem_report", "cjk",
                                "overall_score"), "request_id", "left")
            .join(audited.select("request_id", "final_category", "problems", "requires_human"), "request_id", "left")
            .withColumn("ticket", F.coalesce(F.col("requires_human"), F.lit(False))))


def _publication_windows(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.latest_complete(inputs.table(spark, folder, "publications"))


def site_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metric_ops.site_metrics(inputs.daily(spark, folder),
                                   inputs.table(spark, folder, "metric_requests"))


def retention_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metric_ops.retention_metrics(inputs.cohorts(spark, folder),
                                        inputs.table(spark, folder, "metric_requests"))


def game_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metric_ops.game_metrics(inputs.events(spark, folder),
                                   inputs.table(spark, folder, "metric_requests"))


def answer_metric_requests(spark: SparkSession, folder: str) -> DataFrame:
    return metric_ops.answer_metric_requests(
        inputs.table(spark, folder, "metric_requests"), inputs.daily(spark, folder),
        inputs.cohorts(spark, folder), inputs.events(spark, folder),
        _publication_windows(spark, folder), inputs.grants(spark, folder))


def governed_question_job(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every governed question: validate, scope to the tenant, compute
    the metric, or for a diagnosis attach the site-day's DAU and GGR change
    and their co-movement pattern (with a site), or the principal's active
    users across its sites against their baseline at the latest hour
    (without one); say whether a person is needed."""
    answers = answer_metric_requests(spark, folder)
    movement = diag_ops.co_movement(diag_ops.site_vs_baseline(inputs.daily(spark, folder)))
    requests = inputs.table(spark, folder, "metric_requests").select(
        "request_id", metric_ops.strict_date(F.col("end_date")).alias("_day"))
    usage = (monitoring_plans.scope_usage(spark, folder)
             .where(F.col("metric") == "active_users")
             .select("principal", F.col("actual").alias("scope_active_users"),
                     F.col("pct_change").alias("scope_active_users_pct"),
                     F.col("status").alias("scope_status")))
    j = (answers.join(requests, "request_id")
         .join(movement.withColumnRenamed("dt", "_day"), ["client_site_id", "_day"], "left")
         .join(usage, "principal", "left"))
    routed = F.col("status") == "routed"
    return j.select(
        "request_id", "principal", "category", "metric", "client_site_id", "game_id", "status",
        "value", "unit", "source_table", "definition_version", "route",
        F.when(routed, F.col("dau_pct")).alias("dau_pct"),
        F.when(routed, F.col("ggr_pct")).alias("ggr_pct"),
        F.when(routed, F.col("pattern")).alias("pattern"),
        *[F.when(routed & F.col("client_site_id").isNull(), F.col(c)).alias(c)
          for c in ("scope_active_users", "scope_active_users_pct", "scope_status")],
        (F.col("status") == "no_template_match").alias("requires_human"))


def answer_usage_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Answer analysts who ask why user numbers fell."""
    return usage_ops.answer_usage_questions(inputs.table(spark, folder, "analyst_questions"),
                                        monitoring_plans.scope_usage(spark, folder))
