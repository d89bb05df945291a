"""Extract the main text of web pages as a maximum-scoring subsequence.

A page is a row of words and tags. Words score positive, tags negative; the
contiguous part with the highest sum is the core of the content, which goes on to
the bounds of the element around it. The scores are log-odds
of a word or tag inside against outside the content, counted on pages that
label their content themselves with an ``article`` element.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagerlake.llm.rows import add_columns
from wagerlake.sources.tables import read_table

MAX_LABELLED_PAGES = 2000

#: Tags that the labelled pages only have in menus may stand in the articles of
#: others, so that no tag outweighs more than a few words.
BLOCK_FLOOR = -1.0
INLINE_FLOOR = -0.05

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|head)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|$)|<[!?/][^>]*(?:>|$)", re.S | re.I)

#: Tags that stand within a line of text.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
              "small span strike strong sub sup time tt u var wbr".split())
#: Elements that are never part of the content, by tag or by a name in their class, id or role.
_FURNITURE = set("nav header footer aside form button select textarea menu dialog".split())
_COMMENT_WORDS = {"comment", "comments", "disqus"}
_FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer disqus "
    "footer header menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored "
    "subscribe widget".split())
_COMMENTS = frozenset(_COMMENT_WORDS)
#: Furniture that the content follows.
_BEFORE_CONTENT = {"nav", "header", "menu"}
#: Words that may stand beside those in a name, as in site-footer or share-buttons.
_PLACE_WORDS = set(
    "area articles bar block bottom box button buttons consent container form global icons inner item items left link links "
    "list main media outer overlay page posts primary right secondary section signup site slot top unit wrap wrapper".split())
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_VOID = set("area base br col embed hr img input link meta source track wbr".split())

#: Elements that may hold the whole content, the surest first.
_CONTAINERS = (("article",), ("main",), ("section", "div", "td"))

#: (tag name or None, text after it, whether it lies in furniture, whether in an article, whether the tag closes)
Piece = tuple[str | None, str, bool, bool, bool]


@lru_cache(10_000)
def _names_furniture(attributes: str, words: frozenset[str] = frozenset(_FURNITURE_WORDS)) -> bool:
    """Whether a whole name in the attributes says furniture: share-buttons
    does, share-price does not. One of ``words`` must be in it."""
    for name in " ".join("".join(found) for found in _NAMES.findall(attributes)).split():
        parts = {part.lower() for part in _NAME_PARTS.findall(name)}
        if parts & words and parts <= _FURNITURE_WORDS | _PLACE_WORDS:
            return True
    return False


def _pieces(page: str) -> list[Piece]:
    """The page as tags, each with the text that follows it. An element that
    holds most of the page's words is no furniture, whatever its name, unless it
    holds comments: a thread may be longer than the article."""
    spared: set[int] = set()
    while True:
        pieces, named = _scanned(page, spared)
        most = sum(len(piece[1].split()) for piece in pieces) / 2 if named else 0
        wrappers = {at for at, words in named.items() if words > most}
        if not wrappers:
            return pieces
        spared |= wrappers


def _scanned(page: str, spared: set[int]) -> tuple[list[Piece], dict[int, int]]:
    """The pieces, and the words in each element that is furniture by its name
    only, by where its tag ends. Those in ``spared`` are not furniture."""
    pieces, named = [], {}
    at, tag, closing, hidden, depth, articles, opened = 0, None, False, None, 0, 0, None

    def add(text: str) -> None:
        pieces.append((tag, text, hidden is not None, articles > 0, closing))
        if hidden is not None and opened is not None:
            named[opened] = named.get(opened, 0) + len(text.split())

    for m in _MARKUP.finditer(page):
        add(page[at:m.start()])
        at, tag, closing = m.end(), None, False
        if not m[3]:
            continue
        tag, closing = m[3].lower(), bool(m[2])
        comments = not closing and tag not in ("html", "body", "main") and _names_furniture(m[4], _COMMENTS)
        if tag in ("article", "main") and not closing and hidden in _BEFORE_CONTENT and opened is None and not comments:
            hidden = None  # the menu before the content was never closed
        articles = max(0, articles + (-1 if closing else 1)) if tag == "article" else articles
        if tag in _VOID:
            continue
        if hidden is None and not closing and at not in spared and (
                comments or tag in _FURNITURE or tag not in ("html", "body", "article", "main") and _names_furniture(m[4])):
            hidden, depth, opened = tag, 1, None if comments or tag in _FURNITURE - {"form"} else at
        elif tag == hidden:
            depth += -1 if closing else 1
            hidden = hidden if depth else None
    add(page[at:])
    return pieces, named


def learn_scores(pages: DataFrame, html_column: str = "html", max_pages: int = MAX_LABELLED_PAGES) -> dict[str, float]:
    """Scores of a word (key ``""``) and of each tag, from at most
    ``max_pages`` different pages with an article element, chosen by hash."""
    labelled = (pages.select(F.col(html_column).alias("html")).where(F.col("html").contains("<article"))
                .withColumn("hash", F.xxhash64("html")))
    # Only hashes are ordered; the pages themselves stay where they are.
    last = labelled.select("hash").distinct().orderBy("hash").limit(max_pages).agg(F.max("hash")).first()[0]
    labelled = labelled.where(F.col("hash") <= F.lit(last)).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for tag, text, _, inside, _ in _pieces(page):
                    seen["", inside] += len(text.split())
                    if tag:
                        seen[tag, inside and tag != "article"] += 1
        yield pa.record_batch([pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.bool_()),
                               pa.array(list(seen.values()), pa.int64())], names=["token", "inside", "n"])

    counts = labelled.mapInArrow(count, "token string, inside boolean, n long").groupBy("token").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("content"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("other"))
    rows = counts.orderBy(F.desc(F.col("content") + F.col("other")), "token").limit(1000).collect()
    content, other = (sum(r[c] for r in rows) for c in ("content", "other"))
    odds = {r.token: math.log((r.content + 0.5) / (content + 1)) - math.log((r.other + 0.5) / (other + 1)) for r in rows}
    lowest = lambda tag: INLINE_FLOOR if tag in _INLINE else BLOCK_FLOOR
    return {t: max(o, 0.1) if t == "" else min(max(o, lowest(t)), -0.01) for t, o in odds.items()} or {"": 1.0}


def _extended(pieces: list[Piece], start: int, end: int) -> tuple[int, int]:
    """The bounds of the element around the text in [start, end), so that lists
    and tables do not cut it. Without an article or main element it is the
    smallest block, less the links at its ends, which are menus."""
    filled = [i for i in range(start, end) if not pieces[i][2] and pieces[i][1].strip()]
    if not filled:
        return start, end
    for tags in _CONTAINERS:
        opened, around = [], []
        for i, (tag, _, _, _, closing) in enumerate(pieces):
            if tag in tags and not closing:
                opened.append((i, tag))
            elif tag in tags and any(name == tag for _, name in opened):
                while (last := opened.pop())[1] != tag:
                    pass
                around.append((last[0], i))
        around += [(i, len(pieces)) for i, _ in opened]
        around = [(low, high) for low, high in around if low <= filled[0] and filled[-1] < high]
        if around:
            low, high = min(around, key=lambda bounds: bounds[1] - bounds[0])
            return (low, high) if tags[0] in ("article", "main") else _without_menus(pieces, low, high, filled[0], filled[-1] + 1)
    return start, end


def _without_menus(pieces: list[Piece], low: int, high: int, start: int, end: int) -> tuple[int, int]:
    """[low, high) without links at its ends, but with all of [start, end)."""
    linked, own = False, [start, end - 1]
    for i, (tag, text, hidden, _, closing) in enumerate(pieces[:high]):
        linked = not closing if tag == "a" else linked
        if i >= low and not linked and not hidden and any(map(str.isalnum, text)):
            own.append(i)
    return min(own), max(own) + 1


def main_text(page: str, scores: dict[str, float]) -> str:
    """The text of the element around the highest-scoring part of a page,
    without its furniture. A tag without a score counts as one word against the
    content."""
    word = scores.get("", 1.0)
    best, total = (0.0, 0, 0), 0.0
    start, kept, pieces = 0, [], _pieces(page)
    for i, (tag, text, hidden, _, _) in enumerate(pieces):
        if tag:
            total += scores.get(tag, -word)
            if total <= 0:
                total, start = 0.0, i
        total += 0.0 if hidden else word * len(text.split())
        kept.append(("" if tag in _INLINE else " ") + ("" if hidden else text))
        if total > best[0]:
            best = (total, start, i + 1)
    low, high = _extended(pieces, *best[1:])
    return " ".join(html.unescape("".join(kept[low:high])).split())


def extract_main_text(pages: DataFrame, html_column: str = "html", scores: dict[str, float] | None = None) -> DataFrame:
    """``pages`` with ``text``: the article without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, comments and markup.

    White space within a block becomes one space, and blocks are joined by one.
    A null or empty page, or one without content, has an empty text. ``scores``
    are learned from the pages unless given. The result replaces an input column
    called text.
    """
    known = learn_scores(pages, html_column) if scores is None else scores

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        return {"text": [main_text(page or "", known) for page in batch.column(html_column).to_pylist()]}

    return add_columns(pages, {"text": T.StringType()}, compute)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length."""
    found = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
