"""Licence scan: notice phrases, identifier tags and licence expressions in texts.

One Aho-Corasick automaton finds all phrases over the text's words.  What follows an identifier tag
is read as an expression of licence ids with ``and``, ``or`` and ``with``: a shunting-yard parser puts it in postfix
order, and its evaluation says which licences it names and whether it can be met with permissive ones.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import DataFrame

from forumlens.llm.frames import map_texts

#: Phrases whose places are counted, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further phrases that name a licence.
MORE_PHRASES = {
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by license": "cc-by",
    "cc by licence": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
}
#: A version makes "cc by" the name of a licence.
MORE_PHRASES |= {f"cc by {version}": "cc-by" for version in ("1 0", "2 0", "2 5", "3 0", "4 0")}
#: Phrases that put a text under a licence; a name beside them is surer.
NOTICES = ("licensed under", "released under", "distributed under", "under the terms of")
TAG = "spdx license identifier"
TAG_LINE = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\n]*)", re.IGNORECASE)
#: A bracket or a word that starts with a letter or digit and ends without a full stop.
EXPRESSION_TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?)")
BINDING = {"with": 3, "and": 2, "or": 1}
#: Starts of licence ids, and their labels; the longest start that fits counts.
ID_LABELS = {
    "mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "bsd": "bsd", "isc": "isc", "mpl": "mpl",
    "epl": "epl", "cc0": "cc0", "cc-by": "cc-by", "cc-by-sa": "cc-by-sa", "cc-by-nc": "cc-by-nc", "cc-by-nd": "cc-by-nd",
}
PERMISSIVE = {"mit", "apache", "bsd", "isc", "cc0", "cc-by"}

#: Upper-case letters become lower-case; everything but digits, letters and non-ASCII bytes becomes a space.
FOLD = bytes(
    code + 32 if 0x41 <= code <= 0x5A else code if 0x30 <= code <= 0x39 or 0x61 <= code <= 0x7A or code >= 0x80 else 0x20
    for code in range(256)
)


def leading_expression(text: str) -> tuple[str, list[str]]:
    """The licence expression that a text starts with, and its tokens; a comment's end or other words may follow it."""
    tokens, at, depth, operand_next = [], 0, 0, True
    while found := EXPRESSION_TOKEN.match(text, at):
        token = found[1]
        joins = token.lower() in BINDING
        if token == "(":
            fits, depth = operand_next, depth + 1
        elif token == ")":
            fits, depth = not operand_next and depth > 0, depth - 1
        else:
            fits, operand_next = joins != operand_next, joins
        if not fits:
            break
        tokens.append(token)
        at = found.end()
    return text[:at].strip(), tokens


def postfix(tokens: list[str]) -> list[str] | None:
    """Shunting-yard: an expression's tokens in postfix order, or None if it is malformed."""
    out, waiting, operand_next = [], [], True
    for token in tokens:
        word = token.lower()
        if token == "(":
            if not operand_next:
                return None
            waiting.append(token)
        elif token == ")":
            if operand_next:
                return None
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif word in BINDING:
            if operand_next:
                return None
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        else:
            if not operand_next:
                return None
            out.append(token)
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    return out + waiting[::-1]


def licence_label(name: str) -> str:
    """The label of a licence id; an unknown id is its own label."""
    name = name.lower()
    known = max((start for start in ID_LABELS if name.startswith(start)), key=len, default=None)
    return ID_LABELS[known] if known else name.rstrip("+")


def evaluate(expression: str) -> tuple[set[str], bool] | None:
    """The labels that an expression names, and whether permissive licences can meet it; None if malformed."""
    order = postfix(leading_expression(expression)[1])
    if order is None:
        return None
    values: list[tuple[set[str], bool]] = []
    for token in order:
        if token in BINDING:
            right, left = values.pop(), values.pop()
            if token == "with":  # the right side names an exception, not a licence
                values.append(left)
            else:
                met = left[1] and right[1] if token == "and" else left[1] or right[1]
                values.append((left[0] | right[0], met))
        else:
            label = licence_label(token)
            values.append(({label}, label in PERMISSIVE))
    return values[0]


@lru_cache(maxsize=1)
def automaton():
    """The Aho-Corasick automaton of all phrases, each between spaces."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *MORE_PHRASES, *NOTICES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str) -> dict:
    """What ``scan_licences`` returns for one text."""
    words = text.encode().translate(FOLD).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    hits = sorted((end - len(phrase) - 1, phrase) for end, phrase in automaton().iter(line))
    base, labels, phrases, at, word = [], set(), set(), 0, 0
    for start, phrase in hits:
        word += line.count(" ", at, start)
        at = start
        phrases.add(phrase)
        if phrase in BASE_PHRASES:
            base.append((word, BASE_PHRASES[phrase]))
        elif phrase in MORE_PHRASES:
            labels.add(MORE_PHRASES[phrase])
    expressions = []
    if TAG in phrases:
        for expression in TAG_LINE.findall(text):
            value = evaluate(expression)
            expressions.append({"expression": leading_expression(expression)[0], "permissive": value and value[1]})
            labels |= value[0] if value else set()
    base_labels = {label for _, label in base}
    labels |= base_labels
    sure = any(e["permissive"] is not None for e in expressions)
    return {
        "n_words": len(words),
        "n_base": len(base),
        "first_word": base[0][0] if base else None,
        "last_word": base[-1][0] if base else None,
        "base_labels": ",".join(sorted(base_labels)),
        "labels": ",".join(sorted(labels)),
        "score": (1.0 if sure else 0.9 if phrases & set(NOTICES) else 0.6) if labels else 0.0,
        "expressions": expressions,
    }


def scan_licences(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence notices and expressions in every whole text.

    Returns per row ``doc_id``; ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number of places of
    the base phrases and their smallest and largest word position; ``base_labels`` and ``labels``, sorted and
    joined by commas; ``score``, how sure it is that the text is under a licence; and ``expressions``, each with
    whether permissive licences can meet it (null if malformed).  A null or empty text has no words and
    empty labels; null ids and repeated rows pass through.
    """
    fields = (
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double, "
        "expressions array<struct<expression: string, permissive: boolean>>"
    )
    names = [field.split()[0] for field in fields.split(", ")[:7]] + ["expressions"]

    def compute(texts: list[str]) -> dict:
        rows = [scan_text(text) for text in texts]
        return {name: [row[name] for row in rows] for name in names}

    return map_texts(docs, lambda: compute, fields, id_col=id_col, text_col=text_col)
