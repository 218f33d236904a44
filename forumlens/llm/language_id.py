"""Language identification of whole texts, span by span.

Scripts narrow the candidates: a word is scored only for languages whose learned texts use its script.  Per
word, character trigrams give each candidate a log-likelihood.  A Viterbi pass with a penalty for every change of
language then labels the words, so that mixed texts fall into spans.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.frames import let_workers_import, map_texts, sample_by_label, slices

UNDETERMINED = "und"
BUCKETS = 1 << 16
#: First code points of script blocks; letters below the second entry are Latin, and so on.
SCRIPT_STARTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "indic": 0x0900, "southeast_asian": 0x0E00, "georgian": 0x10A0, "hangul_jamo": 0x1100, "african": 0x1200,
    "latin_more": 0x1E00, "greek_more": 0x1F00, "symbols": 0x2000, "kana": 0x3040, "han": 0x3400, "other": 0xA000,
    "hangul": 0xAC00, "private": 0xD7B0, "han_more": 0xF900, "rest": 0xFB00,
}
#: A language uses a script if this share of its learned letters is in it.
LEAST_SCRIPT_SHARE = 0.01
#: Log-likelihood that a change of language costs.
SWITCH_PENALTY = 12.0


@lru_cache(maxsize=1)
def lower_letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for letter in filter(str.isalpha, everything):
        small = letter.lower()
        table[ord(letter)] = ord(small) if len(small) == 1 else ord(letter)
    return table


@dataclass
class Words:
    """The letters of a list of texts, as words."""

    letters: np.ndarray
    trigrams: np.ndarray
    starts: np.ndarray
    text: np.ndarray
    first: np.ndarray
    scripts: np.ndarray


def find_words(texts: list[str]) -> Words:
    """Runs of letters: their trigram buckets (with the word's edges), first letters, texts and scripts."""
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    small = lower_letters()[points]
    inside = small > 0
    before = np.concatenate([np.zeros(1, np.uint32), small[:-1]])
    after = np.concatenate([small[1:], np.zeros(1, np.uint32)])
    spots = np.flatnonzero(inside)
    mixed = before[spots] * np.uint32(0x9E3779B1) + small[spots] * np.uint32(0x85EBCA6B) + after[spots] * np.uint32(0xC2B2AE35)
    trigrams = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    starts = np.flatnonzero(before[spots] == 0)
    first = spots[starts]
    ends = np.cumsum([len(text) + 1 for text in texts])
    owner = np.searchsorted(ends, first, "right")
    scripts = np.searchsorted(np.array(list(SCRIPT_STARTS.values())), points[first], "right") - 1
    return Words(spots, trigrams, starts, owner, first - np.concatenate([[0], ends])[owner], scripts)


@dataclass
class LanguageModel:
    """Learned languages, log-likelihoods by trigram bucket, and the scripts that each language uses."""

    names: list[str]
    weights: np.ndarray
    uses: np.ndarray


def learn_languages(
    docs: DataFrame, *, lang_col: str = "lang", per_language: int = 1000, id_col: str = "doc_id", text_col: str = "text"
) -> LanguageModel:
    """Count trigrams and scripts in about ``per_language`` texts of each language; rows without one are ignored."""
    spark = docs.sparkSession
    let_workers_import(spark)
    labelled = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample = sample_by_label(labelled.where("lang is not null and text is not null"), "lang", "doc_id", per_language)
    width = BUCKETS + len(SCRIPT_STARTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in (part for batch in batches for part in slices(batch)):
            words = find_words(part.column("text").to_pylist())
            langs = np.array(part.column("lang").to_pylist())
            letter_lang = np.repeat(langs[words.text], np.diff(np.append(words.starts, len(words.letters))))
            for lang in set(langs.tolist()):
                own = np.bincount(words.trigrams[letter_lang == lang], minlength=BUCKETS)
                scripts = np.bincount(words.scripts[langs[words.text] == lang], minlength=len(SCRIPT_STARTS))
                totals[lang] = totals.get(lang, 0) + np.concatenate([own, scripts])
        for lang, counts in totals.items():
            held = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(held), "cell": pa.array(held, pa.int32()), "n": counts[held]})

    counted = sample.mapInArrow(count, "lang string, cell int, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counted["lang"].unique())
    counts = np.zeros((width, len(names)))
    counts[counted["cell"], np.searchsorted(names, counted["lang"])] = counted["n"]
    seen, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    weights = np.log(seen / seen.sum(axis=0)).astype(np.float32)
    return LanguageModel(names, weights, scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def best_languages(scores: np.ndarray, owner: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi: the language of each word that maximises a text's total score less the penalties for changes.

    Texts advance together, one word at a time, the longest first.
    """
    chosen = np.zeros(len(scores), np.int64)
    if not len(scores):
        return chosen
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    counts = np.diff(np.append(starts, len(scores)))
    order = np.argsort(-counts, kind="stable")
    starts, counts = starts[order], counts[order]
    active = np.searchsorted(-counts, -np.arange(1, counts[0] + 1), "right")
    total = np.zeros((len(starts), scores.shape[1]), np.float32)
    came = np.zeros(scores.shape, np.int8)
    for step, n in enumerate(active):
        now = total[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - (penalty if step else 0.0)
        rows = starts[:n] + step
        came[rows] = np.where(now >= switched, np.arange(scores.shape[1]), top[:, None])
        np.maximum(now, switched, out=now)
        now += scores[rows]
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        rows = starts[:n] + step
        chosen[rows] = state[:n]
        state[:n] = came[rows, state[:n]]
    return chosen


def label_texts(texts: list[str], model: LanguageModel) -> dict:
    """Language, score and spans of each text."""
    words = find_words(texts)
    predicted, share, spans = [UNDETERMINED] * len(texts), [0.0] * len(texts), [[] for _ in texts]
    if not len(words.starts) or not model.names:
        return {"lang_pred": predicted, "score": share, "spans": spans}
    scores = np.add.reduceat(model.weights[words.trigrams], words.starts, axis=0)
    fits = model.uses[words.scripts]
    scores -= np.where(fits | ~fits.any(axis=1, keepdims=True), 0, 1e4).astype(np.float32)
    scores -= scores.max(axis=1, keepdims=True)
    chosen = best_languages(scores, words.text)
    sizes = np.diff(np.append(words.starts, len(words.letters)))
    totals = np.zeros((len(texts), len(model.names)))
    np.add.at(totals, (words.text, chosen), sizes)
    changes = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(chosen, prepend=-1) != 0))
    for at, last in zip(changes, np.append(changes[1:], len(chosen)) - 1):
        span = {"start": int(words.first[at]), "end": int(words.first[last] + sizes[last]), "lang": model.names[chosen[at]]}
        spans[words.text[at]].append(span)
    for text in np.flatnonzero(totals.any(axis=1)):
        best = int(totals[text].argmax())
        predicted[text], share[text] = model.names[best], float(totals[text, best] / totals[text].sum())
    return {"lang_pred": predicted, "score": share, "spans": spans}


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns ``doc_id``; ``lang_pred``, the language of most letters, or ``und`` for texts that are null or have no
    letter; ``score``, the share of letters in its spans; and ``spans``, each with its first and last character
    (the end excluded) and language.  Null ids and repeated rows pass through.
    """
    fields = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"
    return map_texts(docs, lambda: lambda texts: label_texts(texts, model), fields, id_col=id_col, text_col=text_col)
