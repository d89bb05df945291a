"""Lexical relevance of support questions against the help-article corpus.

The corpus is small and fixed in size (a knowledge base, not a log), while
questions grow with traffic. Article vocabularies are therefore an inverted
index ``(audience, term) -> article`` joined to the exploded question terms;
the join is on (audience, term), so its work is the number of matching
(question term, article) pairs, the figures the per-article score needs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.functions.text import content_terms

# Audiences that read the corpus: the partner sites and the operator.
AUDIENCES = ("site_a", "site_b", "site_c", "operator")

# A term belongs to the subjects of the corpus if at least this share of its
# articles use it; a question needs at least one such term to be in scope.
ANCHOR_SHARE = 0.1


def visible_articles(articles: DataFrame, audiences: Iterable[str] = AUDIENCES) -> DataFrame:
    """(audience, name) for every article an audience may read: its own
    (``audience/...``), ``shared/...`` and unprefixed articles; the operator
    reads all. Computed per article with an array, without a join."""
    known = F.array(*[F.lit(a) for a in audiences])
    prefix = F.when(F.instr("name", "/") > 0, F.substring_index("name", "/", 1))
    readers = F.when(prefix.isNull() | (prefix == "shared"), known).otherwise(
        F.array_intersect(F.array(prefix, F.lit("operator")), known))
    return articles.select(F.explode(readers).alias("audience"), "name", "body")


def corpus_vocabulary(articles: DataFrame, audiences: Iterable[str] = AUDIENCES,
                      stop_words: Iterable[str] | None = None) -> DataFrame:
    """One row per (audience, article, distinct term) the audience may read.

    Terms are lower-cased maximal runs of ASCII ``[a-z0-9_]`` longer than 2
    characters, minus the stop words."""
    vis = visible_articles(articles, audiences)
    return vis.select("audience", "name",
                      F.explode(content_terms(F.col("body"), stop_words)).alias("term"))


def lexical_relevance(questions: DataFrame, vocabulary: DataFrame, articles_seen: DataFrame,
                      anchors: Iterable[str] | None = None,
                      stop_words: Iterable[str] | None = None) -> DataFrame:
    """Per request: distinct question terms, those found in any article the
    audience may read, the overall share (0 without terms or for an unknown
    audience), the best article by share (ties by name) and the matched
    anchor terms: the given ``anchors``, or terms that enough articles use.
    ``articles_seen`` is ``visible_articles``."""
    q = questions.select("request_id", "audience",
                         content_terms(F.col("question"), stop_words).alias("_terms"))
    q = q.withColumn("question_terms", F.size("_terms").cast("int"))
    exploded = q.select("request_id", "audience", F.explode("_terms").alias("term"))
    index = vocabulary.select("audience", "term", "name")
    hits = exploded.join(index, ["audience", "term"])
    matched = hits.groupBy("request_id").agg(F.count_distinct("term").alias("matched_terms"))
    if anchors is None:
        articles = vocabulary.agg(F.count_distinct("name").alias("articles"))
        use = vocabulary.groupBy("term").agg(F.count_distinct("name").alias("used"))
        subjects = use.where(F.col("used") >= ANCHOR_SHARE * articles.scalar()).select("term")
        tied = (exploded.join(subjects, "term").groupBy("request_id")
                .agg(F.array_sort(F.collect_set("term")).alias("anchor_terms")))
        q = q.join(tied, "request_id", "left").withColumn(
            "anchor_terms", F.coalesce("anchor_terms", F.array().cast("array<string>")))
    else:
        given = F.array(*[F.lit(a) for a in sorted(set(anchors))])
        q = q.withColumn("anchor_terms", F.array_sort(F.array_intersect("_terms", given)))
    per_doc = (hits.groupBy("request_id", "name").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("request_id")
               .agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("name"))).alias("_best")))
    first_doc = articles_seen.groupBy("audience").agg(F.min("name").alias("_first"))
    out = (q.join(matched, "request_id", "left").join(per_doc, "request_id", "left")
           .join(F.broadcast(first_doc), "audience", "left"))
    n = F.col("question_terms")
    m = F.coalesce(F.col("matched_terms"), F.lit(0))
    has_terms = (n > 0) & F.col("_first").isNotNull()
    best_n = F.coalesce(-F.col("_best.k"), F.lit(0))
    return out.select(
        "request_id", "audience", "question_terms", m.cast("int").alias("matched_terms"),
        F.when(n > 0, F.round(m / n, 4)).otherwise(F.lit(0.0)).alias("overall_score"),
        F.when(has_terms, F.coalesce(F.col("_best.name"), F.col("_first"))).alias("best_article"),
        F.when(has_terms, F.round(best_n / n, 4)).otherwise(F.lit(0.0)).alias("best_score"),
        "anchor_terms")
