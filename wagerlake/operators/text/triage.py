"""Support request triage, answer audit, intent tags and outcome rates.

Every rule is a column expression (``rlike``, array set operations and a
``when`` chain) over the request row joined to its relevance figures, so the
whole log is triaged in one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum share of question terms found in the corpus for a question to be in scope.
RELEVANCE_MIN = 0.34
# Minimum number of matched terms for an in-scope question to be specific enough.
SPECIFIC_TERMS_MIN = 2
# Settings that have one value per environment, and the names of environments.
ENVIRONMENT_SETTING = r"(?i)\b(?:endpoint|url|host ?name|api key|signing key)s?\b"
ENVIRONMENT_NAME = r"(?i)\b(?:sandbox|staging|production|(?:live|test) (?:site|system|environment))\b|沙盒|沙箱|生产|生產"
# Something does not work, as against a request for information.
PROBLEM_REPORT = (r"(?i)\b(?:fail(?:s|ed|ing|ures?)?|errors?|time(?:d )?outs?|reject(?:s|ed)|refused|stuck|crash(?:es|ed)?|broken|"
                  r"cannot|\w+n['’]t|not (?:work|arriv|respond|load|match)\w*)\b|失败|失敗|错误|錯誤|延迟|延遲|超时|逾時")
# An error that a help article explains: its code and a colon, as in "E436: ...".
EXPLAINED_ERROR = r"\b([A-Z]{1,6}[-_]?\d{3,5}):"
ERROR_CODE = r"\b([A-Z]{1,6}[-_]?\d{3,5})\b"
# References that mean something only inside the company, by kind.
INTERNAL_REFERENCES = {
    "ticket_number": r"\b(?:INC|CHG|REQ|PRB|TASK)-\d+\b",
    "internal_host": r"(?i)\b[\w-]+(?:\.[\w-]+)*\.(?:corp|internal|intranet|lan)\b",
    "private_address": r"\b(?:10\.\d{1,3}|192\.168|172\.(?:1[6-9]|2\d|3[01]))\.\d{1,3}\.\d{1,3}\b",
}
# An answer that talks about the texts its writer was shown; the partner never saw them.
_SHOWN_TEXT = r"(?:document|article|excerpt|passage|text|source)s?"
SOURCE_TALK = (rf"(?i)\b{_SHOWN_TEXT} (?:that )?(?:I|we) (?:was|were|have been|had been) (?:given|shown|sent)\b"
               rf"|\b(?:I|we) (?:find|found|read|see|saw) [^.!?]{{0,20}}\bin (?:my|our|the given) {_SHOWN_TEXT}\b"
               rf"|\b(?:material|{_SHOWN_TEXT}) do(?:es)?(?: not|n['’]t) (?:say|cover|mention)\b")
# Questions about the future, and about fewer users than before, in English and Chinese.
FORECAST_PATTERN = (r"(?i)\b(?:forecast|predict|prediction|projection)s?\b"
                    r"|\bwill\b[^.?!]*\b(?:tomorrow|next (?:week|month|quarter|year)|recover|come back)\b"
                    r"|预测|預測|预计|預計|(?:明天|明日|下周|下週|下个月|下個月)[^。？！]*(?:会|會|能|多少)")
_USERS = r"(?:\b(?:users?|players?|usage|traffic|DAU)\b|用户|用戶|使用者|玩家|人数|人數|活跃|活躍)"
_FEWER = (r"(?:\b(?:drop(?:s|ped|ping)?|fell|fall(?:s|ing|en)?|declin(?:e[sd]?|ing)|decreas(?:e[sd]?|ing)|(?:is|are|went) down)\b"
          r"|下降|下跌|下滑|减少|減少|变少|變少)")
USAGE_DROP_PATTERN = rf"(?i){_USERS}[^.?!。？！]{{0,40}}{_FEWER}|{_FEWER}[^.?!。？！]{{0,40}}{_USERS}"
CJK_PATTERN = r"[\x{3400}-\x{9fff}]"


def _matches(text: Column, pattern: str) -> Column:
    return F.coalesce(text.rlike(pattern), F.lit(False))


def usable_answer(body: Column) -> Column:
    """The draft answer, or '' when it is blank or talks about its sources."""
    return F.when((F.trim(F.coalesce(body, F.lit(""))) == "") | _matches(body, SOURCE_TALK), F.lit("")).otherwise(body)


def explained_errors(visible_articles: DataFrame) -> DataFrame:
    """Per audience, the codes of the errors that an article it may read explains."""
    codes = F.regexp_extract_all(F.col("body"), F.lit(EXPLAINED_ERROR), F.lit(1))
    return visible_articles.select("audience", F.explode(codes).alias("code")).groupBy("audience").agg(
        F.collect_set("code").alias("explained"))


def triage_questions(questions: DataFrame, relevance: DataFrame, explained: DataFrame) -> DataFrame:
    """Route each support question; the first matching rule wins:
    moderation flag -> ``BLOCKED_CONTENT``; relevance below the minimum or no
    anchor term -> ``OUT_OF_SCOPE``; the code of an error that ``explained``
    lists for the audience -> ``ANSWERED``; an environment-sensitive term without an environment, or
    too few matched terms -> ``CLARIFICATION_NEEDED``; then ``ANSWERED`` when
    the draft answer is usable and the context sufficient, else
    ``ESCALATION``. Also tags problem reports and CJK text."""
    j = questions.join(relevance.select("request_id", "overall_score", "matched_terms",
                                        "anchor_terms"), "request_id", "left")
    j = j.join(explained, "audience", "left")
    quoted = F.regexp_extract_all(F.upper("question"), F.lit(ERROR_CODE), F.lit(1))
    known_error = F.coalesce(F.arrays_overlap(quoted, "explained"), F.lit(False))
    env_sensitive = _matches(F.col("question"), ENVIRONMENT_SETTING) & ~_matches(F.col("question"), ENVIRONMENT_NAME)
    score = F.coalesce(F.col("overall_score"), F.lit(0.0))
    anchors = F.coalesce(F.size("anchor_terms"), F.lit(0))
    body = usable_answer(F.col("answer_body"))
    category = (
        F.when(F.coalesce(F.col("blocked"), F.lit(False)), F.lit("BLOCKED_CONTENT"))
        .when((score < RELEVANCE_MIN) | (anchors == 0), F.lit("OUT_OF_SCOPE"))
        .when(known_error, F.lit("ANSWERED"))
        .when(env_sensitive | (F.coalesce(F.col("matched_terms"), F.lit(0)) < SPECIFIC_TERMS_MIN),
              F.lit("CLARIFICATION_NEEDED"))
        .when(F.coalesce(F.col("context_sufficient"), F.lit(False)) & (body != ""), F.lit("ANSWERED"))
        .otherwise(F.lit("ESCALATION")))
    trigger = (
        F.when(F.coalesce(F.col("blocked"), F.lit(False)), F.lit("moderation_flag"))
        .when(score < RELEVANCE_MIN, F.lit("relevance_below_minimum"))
        .when(anchors == 0, F.lit("no_domain_anchor_term"))
        .when(known_error, F.lit("error_explained"))
        .when(env_sensitive, F.lit("environment_sensitive_term_without_environment"))
        .when(F.coalesce(F.col("matched_terms"), F.lit(0)) < SPECIFIC_TERMS_MIN,
              F.lit("question_underspecified"))
        .when(F.coalesce(F.col("context_sufficient"), F.lit(False)) & (body != ""),
              F.lit("context_sufficient"))
        .otherwise(F.lit("context_insufficient")))
    return j.select(
        "request_id", "audience", category.alias("category"), trigger.alias("trigger"),
        _matches(F.col("question"), PROBLEM_REPORT).alias("problem_report"),
        _matches(F.col("question"), CJK_PATTERN).alias("cjk"),
        score.alias("overall_score"))


def tag_question_intent(questions: DataFrame) -> DataFrame:
    """Tag each question: ``forecast_not_supported`` for forecast requests
    (checked first), ``usage_drop`` for questions about a drop in usage
    (answered by the usage-scope diagnosis), else ``other``."""
    q = F.col("question")
    intent = (F.when(_matches(q, FORECAST_PATTERN), F.lit("forecast_not_supported"))
              .when(_matches(q, USAGE_DROP_PATTERN), F.lit("usage_drop"))
              .otherwise(F.lit("other")))
    return questions.select("request_id", "audience", intent.alias("intent"),
                            (intent == "usage_drop").alias("routes_to_scope_usage"))


def audit_answers(questions: DataFrame, triage: DataFrame) -> DataFrame:
    """Screen the draft answers of questions that the triage took as far as a
    draft.

    Problems: ``source_talk`` (the answer talks about its sources and is
    blanked), ``internal_reference`` (``leaks`` names the kinds found) and
    ``empty_answer`` (nothing was drafted although the context suffices). Any
    problem turns the row into an ``ESCALATION`` with a ticket."""
    j = triage.select("request_id", "category", "trigger").join(
        questions.select("request_id", "answer_body", "context_sufficient"), "request_id")
    drafted = F.col("trigger").isin("context_sufficient", "context_insufficient")
    body = usable_answer(F.col("answer_body"))
    blank = F.trim(F.coalesce("answer_body", F.lit(""))) == ""
    leaks = F.array_compact(F.array(*[
        F.when(drafted & _matches(F.col("answer_body"), p), F.lit(kind)) for kind, p in INTERNAL_REFERENCES.items()]))
    problems = F.array_compact(F.array(
        F.when(drafted & ~blank & (body == ""), F.lit("source_talk")),
        F.when(F.size(leaks) > 0, F.lit("internal_reference")),
        F.when(drafted & blank & F.coalesce("context_sufficient", F.lit(False)), F.lit("empty_answer"))))
    audited = j.select("request_id", "category", body.alias("answer_body"), leaks.alias("leaks"), problems.alias("problems"))
    final = F.when(F.size("problems") > 0, F.lit("ESCALATION")).otherwise(F.col("category"))
    return audited.select(
        "request_id", F.col("category").alias("triage_category"), final.alias("final_category"),
        F.when(final.isin("ANSWERED", "ESCALATION"), F.col("answer_body")).alias("answer_body"),
        "leaks", "problems", (final == "ESCALATION").alias("requires_human"))


CATEGORIES = ("ANSWERED", "CLARIFICATION_NEEDED", "OUT_OF_SCOPE", "BLOCKED_CONTENT", "ESCALATION")


def outcome_rates(audited: DataFrame, questions: DataFrame) -> DataFrame:
    """Per audience and UTC day: requests, the count and share of each final
    category, and the number that need a person (the ticket queue)."""
    j = audited.join(questions.select("request_id", "audience",
                                      F.to_date("asked_at").alias("day")), "request_id")
    agg = j.groupBy("audience", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col("final_category") == c).alias(f"{c.lower()}_count") for c in CATEGORIES],
        F.count_if(F.col("requires_human")).alias("requires_human_count"))
    return agg.select("*", *[F.round(F.col(f"{c.lower()}_count") / F.col("requests"), 4).alias(f"{c.lower()}_share")
                             for c in CATEGORIES])


# A credential label with its value: quoted, or up to white space, '&', ',' or '}'.
CREDENTIAL_VALUE = (r"(?iU)(partner_id|client_secret)([\"']?\s*[:=]\s*)"
                    r"(\"[^\"]*\"|'[^']*'|[^\s&,}]+)")


def redact_credentials(messages: DataFrame, text_col: str = "question") -> DataFrame:
    """Mask the value after ``partner_id`` or ``client_secret``, its quotes
    included, with ``[REDACTED]``, and turn every ``partner_id`` that is a word
    of its own into ``partner_ref``. All other text is kept as it is."""
    masked = F.regexp_replace(F.col(text_col), CREDENTIAL_VALUE, "$1$2[REDACTED]")
    renamed = F.regexp_replace(masked, r"(?i)(?<![\p{L}\p{N}_])partner_id(?![\p{L}\p{N}_])", "partner_ref")
    return messages.select("request_id", renamed.alias("redacted"),
                           (renamed != F.col(text_col)).alias("changed"))
