"""Text rules: which text an analysis reads, cleaning, stripping and tokenising.

"Title+body" is the title, one space, then the body or an empty string; it is
NULL when the title is NULL (``concat`` keeps NULL, unlike ``concat_ws``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing spaces, tabs, CR and LF, as stripped before the scoring length test.
_EDGE_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"
# Leading or trailing Unicode white space, as stripped before the sentiment length test.
_EDGE_WHITESPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
# A URL run: 'http' up to the next Unicode white space.
_URL_RUN = r"(?U)http[^\s\x{1c}-\x{1f}]+"
# Word runs for vocabulary terms: Unicode letters, digits and underscore.
WORD_RUN = r"[\p{L}\p{N}_]+"
# Tokens for lexicon scoring: Unicode letters, digits and apostrophes.
LEXICON_TOKEN = r"[\p{L}\p{N}']+"


def title_body(title: Column, body: Column) -> Column:
    """Title, a space, then the body or ''; NULL when the title is NULL."""
    return F.concat(title, F.lit(" "), F.coalesce(body, F.lit("")))


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF (``trim`` only removes spaces)."""
    return F.regexp_replace(text, _EDGE_BLANKS, "")


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, _EDGE_WHITESPACE, "")


def flatten_lines(text: Column) -> Column:
    """Replace every LF with a space; CR is kept."""
    return F.translate(text, "\n", " ")


def truncate(text: Column, max_chars: int) -> Column:
    """The first ``max_chars`` characters (code points); NULL stays NULL."""
    return F.substring(text, 1, max_chars)


def clean_text(text: Column, max_chars: int | None = None, flatten: bool = False, strip_urls: bool = False) -> Column:
    """Export and scoring cleaning: optional LF flattening, URL removal and truncation.

    HTML and entities are never stripped.
    """
    out = text
    if flatten:
        out = flatten_lines(out)
    if strip_urls:
        out = remove_urls(out)
    if max_chars is not None:
        out = truncate(out, max_chars)
    return out


def remove_urls(text: Column) -> Column:
    return F.regexp_replace(text, _URL_RUN, "")


def longer_than(text: Column, min_exclusive: int) -> Column:
    return text.isNotNull() & (F.length(text) > F.lit(min_exclusive))


def word_runs(lowered_text: Column) -> Column:
    return F.regexp_extract_all(lowered_text, F.lit(WORD_RUN), 0)


def lexicon_tokens(text: Column) -> Column:
    """Tokens of the lower-cased text for lexicon scoring."""
    return F.regexp_extract_all(F.lower(text), F.lit(LEXICON_TOKEN), 0)
