"""Check the fixed parts of support replies before they are sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _approved(slot: str | None = None) -> Column:
    """The texts approved for a row, of one slot or of all, with the reply's
    own ticket number filled in."""
    ticket = F.nullif(F.col("ticket_id"), F.lit(""))
    copy = F.coalesce("approved_copy", F.array())
    chosen = copy if slot is None else F.filter(copy, lambda c: c["slot"] == slot)
    # Without a ticket, a text that needs its number becomes null and drops out.
    return F.array_compact(F.transform(chosen, lambda c: F.when(
        F.contains(c["text"], F.lit("{ticket_id}")), F.replace(c["text"], F.lit("{ticket_id}"), ticket)).otherwise(c["text"])))


def audit_reply_copy(replies: DataFrame) -> DataFrame:
    """Replies whose fixed texts are missing, altered or not approved:
    (reply_id, problems, final_category), one row per reply.

    A refusal must be exactly an approved refusal. Other replies need an
    acknowledgment and a closing, an answer if they claim to answer, and no
    greeting, acknowledgment or closing but approved ones. Null and empty parts
    are missing. A reply with a problem becomes an ``ESCALATION``.
    """
    missing = lambda part: F.coalesce(F.col(part), F.lit("")) == ""
    among = lambda part, texts: F.coalesce(F.array_contains(texts, F.col(part)), F.lit(False))
    blocked = F.col("category").eqNullSafe("BLOCKED_CONTENT")
    checks = {
        "blocked_refusal_altered": blocked & ~among("answer_body", _approved("refusal")),
        "empty_answer_body_when_answering": ~blocked & F.col("category").eqNullSafe("ANSWERED") & missing("answer_body"),
        "missing_required_slot": ~blocked & (missing("acknowledgment") | missing("closing")),
    } | {f"non_code_owned_text_in_{part}": ~blocked & ~missing(part) & ~among(part, _approved())
         for part in ("greeting", "acknowledgment", "closing")}
    problems = F.array_sort(F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in checks.items()])))
    return replies.select("reply_id", problems.alias("problems"), "category").select(
        "reply_id", "problems", F.when(F.size("problems") > 0, "ESCALATION").otherwise(F.col("category")).alias("final_category"))
