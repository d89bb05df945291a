"""Secret scanning, notice routing, request quota, support sessions and the
audit of generated experiment narratives.

All of these are row-wise rules (``rlike``, ``from_json``, array functions)
or windows over per-key partitions: a session, or an audience-day numbered in
minute pieces so that one busy audience is not one task. None needs a global
sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.functions.ranking import split_position
from wagerlake.operators.domain import KNOWN_GAMES, KNOWN_SITES

# Kinds of secret and the patterns that find them: an assignment to a word
# ending in key, secret, token or password; a bearer token; a private-key
# header; a JSON web token (three base64url runs, the first two JSON objects).
SECRET_PATTERNS = {
    "key_assignment": r"(?i)(?<![a-z0-9_-])[a-z0-9_-]*(key|secret|token|password)[ \t]*[=:][ \t]*[^\s]{8,}",
    "bearer_token": r"Bearer [A-Za-z0-9._~+/=-]{20,}",
    "private_key": r"-----BEGIN[A-Z ]*PRIVATE KEY-----",
    "jwt": r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
}
NOTICE_TYPES = ("NEW_GAME", "MAINTENANCE")
# An ISO-8601 time of day with a zone: Z or a numeric offset.
ZONED_TIMESTAMP = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                   r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")


def secret_kinds(text: Column) -> Column:
    """Sorted kinds of secret found in the text (empty when none)."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(text.rlike(p), F.lit(False)), F.lit(kind))
        for kind, p in SECRET_PATTERNS.items()]))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """One row per (source, id, kind of secret) found at least once in a
    ``(source, id, text)`` table."""
    return documents.select("source", "id", F.explode(secret_kinds(F.col("text"))).alias("kind"))


def route_notices(notices: DataFrame) -> DataFrame:
    """Validate partner notices; each valid one is routed to its distinct
    target sites (one row per site), an invalid one gives a single row with
    the first failed rule as ``reason`` and no site."""
    title, message = F.col("title"), F.col("message")
    sites, games = F.col("client_site_ids"), F.col("affected_games")
    zoned = F.coalesce(F.col("effective_at").rlike(ZONED_TIMESTAMP), F.lit(False))
    parsed = F.try_to_timestamp(F.col("effective_at"))
    known_sites = F.array(*[F.lit(s) for s in KNOWN_SITES])
    known_games = F.array(*[F.lit(g) for g in KNOWN_GAMES])
    text = F.concat_ws("\n", title, message)
    reason = (
        F.when(~F.coalesce(F.col("notification_type").isin(*NOTICE_TYPES), F.lit(False)),
               F.lit("invalid_notification_type"))
        .when(title.isNull() | (F.trim(title) == "") | (F.length(title) > 120), F.lit("invalid_title"))
        .when(message.isNull() | (F.trim(message) == "") | (F.length(message) > 2000),
              F.lit("invalid_message"))
        .when(~zoned | parsed.isNull(), F.lit("invalid_effective_at"))
        .when(sites.isNull() | (F.size(sites) == 0) | (F.size(F.array_except(sites, known_sites)) > 0),
              F.lit("invalid_client_site_ids"))
        .when(games.isNull() | (F.size(F.array_except(games, known_games)) > 0),
              F.lit("invalid_affected_games"))
        .when((F.col("notification_type") == "NEW_GAME") & (F.size(games) == 0),
              F.lit("new_game_without_games"))
        .when(F.size(secret_kinds(text)) > 0, F.lit("credential_material")))
    checked = notices.select("notice_id", reason.alias("reason"), sites.alias("_sites"),
                             parsed.alias("_at"))
    valid = F.col("reason").isNull()
    targets = F.when(valid, F.array_sort(F.array_distinct("_sites"))).otherwise(
        F.array(F.lit(None).cast("string")))
    return checked.select(
        "notice_id", valid.alias("valid"), "reason",
        F.explode(targets).alias("client_site_id"),
        F.when(valid, F.col("_at")).alias("effective_at"))


# Audiences that hold a request quota, and the daily allowance.
QUOTA_AUDIENCES = ("site_a", "site_b", "site_c", "operator")


def daily_quota(requests: DataFrame, limit: int = 50) -> DataFrame:
    """The first ``limit`` valid requests per audience and UTC day are
    ``accepted``, later ones ``over_quota``; invalid ones (unknown audience or
    blank question) are ``invalid`` and use no quota.

    Positions are numbered per (audience, day) in minute pieces with offsets
    (``split_position``), so one audience sending most of a day's traffic is
    still numbered by many tasks."""
    valid = (F.coalesce(F.col("audience").isin(*QUOTA_AUDIENCES), F.lit(False))
             & F.coalesce(F.trim(F.col("question")) != "", F.lit(False)))
    r = requests.select("request_id", "audience", "asked_at",
                        F.to_date("asked_at").alias("day"), valid.alias("_valid"))
    ok = split_position(r.where(F.col("_valid")), ["audience", "day"],
                        [F.col("asked_at"), F.col("request_id")], F.date_trunc("minute", "asked_at"))
    bad = r.where(~F.col("_valid")).withColumn("position", F.lit(None).cast("int"))
    r = ok.unionByName(bad)
    status = (F.when(~F.col("_valid"), F.lit("invalid"))
              .when(F.col("position") <= limit, F.lit("accepted")).otherwise(F.lit("over_quota")))
    return r.select("request_id", "audience", "day", "position", status.alias("quota_status"))


def support_sessions(requests: DataFrame, quota: DataFrame, gap_hours: int = 24) -> DataFrame:
    """First turns of support sessions over accepted requests with a session
    id: per (audience, session id) in time order, a turn opens a new session
    when it is the first or comes more than ``gap_hours`` after the previous
    turn (each turn renews the session's lifetime)."""
    acc = (quota.where(F.col("quota_status") == "accepted").select("request_id")
           .join(requests.select("request_id", "audience", "session_id", "asked_at"), "request_id")
           .where(F.col("session_id").isNotNull()))
    w = Window.partitionBy("audience", "session_id").orderBy("asked_at", "request_id")
    prev = F.lag("asked_at").over(w)
    starts = acc.withColumn("first_turn", prev.isNull() | (
        F.col("asked_at") > prev + F.expr(f"INTERVAL {gap_hours} HOURS")))
    seq = F.sum(F.col("first_turn").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return starts.select("request_id", "audience", "session_id", seq.cast("int").alias("session_seq"),
                         "first_turn")


# Numeric tokens, scientific notation included, that generated prose may not hold.
NUMBER_TOKEN = r"-?\b\d+\.?\d*([eE][+-]?\d+)?\b"
NARRATIVE_SCHEMA = "conclusion STRING, recommendation STRING"


def audit_narratives(drafts: DataFrame, caveats: DataFrame, base_words: int = 12,
                     words_per_caveat: int = 10) -> DataFrame:
    """Accept a generated narrative only if it parses as a JSON object (an
    outer code fence and a ``json`` tag removed) with a non-blank conclusion
    and recommendation, holds no numeric token, its prompt named every caveat
    of the experiment, and the conclusion has at least ``base_words +
    words_per_caveat x caveats`` words. The first failure is the reason."""
    trimmed = lambda column: F.regexp_replace(column, r"^\s+|\s+$", "")
    t = trimmed(F.col("draft_text"))
    fenced = F.startswith(t, F.lit("```"))
    unfenced = F.regexp_replace(t, r"^`+|`+$", "")
    unfenced = F.when(F.lower(unfenced).startswith("json"), F.substring(unfenced, 5, 1 << 30)).otherwise(unfenced)
    text = F.when(fenced, trimmed(unfenced)).otherwise(t)
    per_exp = caveats.groupBy("experiment_id").agg(
        F.collect_set("code").alias("_codes"), F.count(F.lit(1)).alias("_flags"))
    j = drafts.join(per_exp, "experiment_id", "left")
    j = j.withColumns({"_text": text})
    # As the only element of an array, an object followed by other text does not parse.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("_text"), F.lit("]"))) == 1
    is_object = F.json_object_keys(F.col("_text")).isNotNull() & F.coalesce(alone, F.lit(False))
    doc = F.from_json(F.col("_text"), NARRATIVE_SCHEMA)
    j = j.withColumns({"_obj": is_object, "_doc": doc})
    conclusion = trimmed(F.col("_doc.conclusion"))
    recommendation = trimmed(F.col("_doc.recommendation"))
    words = F.when(F.coalesce(conclusion, F.lit("")) == "", F.lit(0)).otherwise(
        F.size(F.split(conclusion, r"\s+")))
    flags = F.coalesce(F.col("_flags"), F.lit(0))
    min_words = F.lit(base_words) + F.lit(words_per_caveat) * flags
    missing = F.coalesce(F.size(F.array_except(F.coalesce("_codes", F.array().cast("array<string>")),
                                               F.col("prompt_caveats"))), F.lit(0)) > 0
    numeric = (F.coalesce(conclusion.rlike(NUMBER_TOKEN), F.lit(False))
               | F.coalesce(recommendation.rlike(NUMBER_TOKEN), F.lit(False)))
    reason = (F.when(~F.col("_obj"), F.lit("unparseable"))
              .when((F.coalesce(conclusion, F.lit("")) == "") | (F.coalesce(recommendation, F.lit("")) == ""),
                    F.lit("missing_field"))
              .when(numeric, F.lit("numeric_token"))
              .when(missing, F.lit("caveat_not_prompted"))
              .when(words < min_words, F.lit("conclusion_too_short")))
    return j.select(
        "experiment_id", reason.isNull().alias("accepted"), reason.alias("reason"),
        words.cast("int").alias("conclusion_words"), min_words.cast("int").alias("min_words"),
        conclusion.alias("conclusion"), recommendation.alias("recommendation"))
