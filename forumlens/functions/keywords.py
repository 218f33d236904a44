"""Keyword lists and the keyword test.

A text mentions a keyword when, after lower-casing both with full Unicode case
mapping (the JVM's ``toLowerCase``), the keyword occurs anywhere as a substring.
There are no word boundaries, so ``war`` matches ``Software``.  Keywords always
travel as literals, never spliced into SQL text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default keyword lists of the analyses, in report order.
# Keyword contrast of high- and low-toxicity texts.
CONTRAST_KEYWORDS = ("ukraine", "russia", "gaza", "israel", "china", "trump", "election", "jew", "muslim", "immigrant")
# Keyword shift over whole board payloads.
SHIFT_KEYWORDS = (
    "ukraine", "russia", "gaza", "israel", "trump", "election", "china",
    "taiwan", "iran", "nato", "jew", "muslim", "war", "genocide",
)
# Per-table keyword counts of the report tables.
TABLE_KEYWORDS = ("ukraine", "russia", "gaza", "israel", "trump", "election", "china", "taiwan")
# The conflict list used by keyword statistics, totals and exports.
CONFLICT_KEYWORDS = (
    "ukraine", "russia", "putin", "zelensky", "gaza", "israel", "hamas",
    "palestine", "taiwan", "china", "election", "trump", "harris", "biden",
    "syria", "iran", "nuclear", "war", "conflict", "invasion", "military",
)
# Daily keyword trend of the volume report.
TREND_KEYWORDS = ("ukraine", "gaza", "taiwan", "election")
# Keyword sentiment of the exports, and the subset compared across platforms.
SENTIMENT_KEYWORDS = ("ukraine", "gaza", "israel", "taiwan", "election", "trump", "russia")
COMMON_SENTIMENT_KEYWORDS = ("ukraine", "gaza", "israel", "taiwan", "election", "trump")
# Event timeline anchors.
EVENT_KEYWORDS = ("ukraine", "gaza")
# Temporal peak analysis.
PEAK_KEYWORD = "ukraine"


def normalise_keywords(keywords: Sequence[str] | None, default: Sequence[str]) -> list[str]:
    """The list to use: ``default`` when none or an empty list is given."""
    if keywords is None or len(keywords) == 0:
        return list(default)
    if isinstance(keywords, str):
        raise ValueError("keywords must be a sequence of strings, not one string")
    out = []
    for k in keywords:
        if not isinstance(k, str) or k == "":
            raise ValueError(f"invalid keyword {k!r}")
        out.append(k)
    return out


def lowered(text: Column) -> Column:
    return F.lower(text)


def mentions(lowered_text: Column, keyword: str) -> Column:
    """True when the already lower-cased text contains ``keyword`` (NULL text gives NULL)."""
    return lowered_text.contains(F.lower(F.lit(keyword)))


def mentions_any(lowered_text: Column, keywords: Sequence[str]) -> Column:
    """True when the lower-cased text contains any keyword.

    The lower-cased text is bound once as a lambda variable and every keyword
    is tested against it.  A plain OR of ``contains`` tests, used as a filter,
    would lower-case the text again for every keyword, because filters get no
    common-subexpression elimination.
    """
    if not keywords:
        return F.lit(False)

    def any_of(t: Column) -> Column:
        cond = None
        for k in keywords:
            c = mentions(t, k)
            cond = c if cond is None else (cond | c)
        return cond

    return F.exists(F.array(lowered_text), any_of)
