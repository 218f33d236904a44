"""How document filters interact: what each would remove in every order, from one pass over the documents.

A document that passes a set of filters survives every subset of them.  With five filters there are 32 subsets, so
a document's survival is a 32-bit word, and counting how many words have each bit set gives the survivors of all
subsets at once.  Every figure for every order follows from these 32 counts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.frames import let_workers_import, map_texts, row_batch, stage

#: The filters, in the order of their bits: too few words, too few distinct words, too many capitals, symbols, copies.
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")
MIN_WORDS, MIN_DISTINCT_PCT, MAX_CAPITALS_PCT = 200, 50, 3
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOL = re.compile(r"[#$%&*|]")

#: By the set of filters that a document fails, the word of the subsets that it survives.
SURVIVAL = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)
#: Populations counted apart in each part: all documents, good ones, toxic ones.
POPULATIONS = ("every", "good", "toxic")


def failed_filters(text: str) -> int:
    """The filters that a text fails by itself, as bits."""
    data = text.encode()
    words = data.split()
    failed = len(words) < MIN_WORDS
    failed |= (100 * len(set(words)) < MIN_DISTINCT_PCT * len(words)) << 1
    failed |= (100 * (len(data) - len(data.translate(None, CAPITALS))) > MAX_CAPITALS_PCT * len(text)) << 2
    return failed | (SYMBOL.search(text) is not None) << 3


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, lowest first.

    Carry-save adders turn three words into a word of sums and a word of carries, which count twice, until at most
    two words of every weight are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate([either ^ c, words[3 * third :]])
        for word in words.tolist():
            counts += weight * (word >> np.arange(32) & 1)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def survivors(documents: DataFrame) -> DataFrame:
    """Per part and population the number of documents that survive each subset of the filters.

    ``documents`` has ``part, good, toxic, passes, fails``: the filter sets between which a word lies, since a
    document counts for the subsets that it survives with ``passes`` failed and does not with ``fails`` (-1: none).
    """
    let_workers_import(documents.sparkSession)
    schema = pa.schema([("part", pa.string()), ("population", pa.string()), ("counts", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("part").dictionary_encode()
            part, fails = codes.indices.to_numpy(), batch.column("fails").to_numpy()
            words = SURVIVAL[batch.column("passes").to_numpy()] & ~np.where(fails < 0, np.uint32(0), SURVIVAL[fails])
            chosen = [np.ones(len(part), bool), *(batch.column(name).to_numpy(zero_copy_only=False) for name in POPULATIONS[1:])]
            rows = []
            for code, name in enumerate(codes.dictionary.to_pylist()):
                for population, those in zip(POPULATIONS, chosen):
                    rows.append((name, population, bit_counts(words[(part == code) & those])))
            yield row_batch(rows, schema)

    counted = documents.select("part", "good", "toxic", "passes", "fails").mapInArrow(count, "part string, population string, counts array<bigint>")
    sums = F.array(*[F.sum(F.col("counts")[s]) for s in range(SUBSETS)])
    return counted.groupBy("part").pivot("population", list(POPULATIONS)).agg(sums)


def audit_filters(docs: DataFrame, labels: DataFrame, *, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each part, order of the filters and step, what the filter of that step removes and what it costs.

    The filters: ``A`` under 200 words, ``B`` fewer than half of the words distinct, ``C`` over 3 % capitals,
    ``D`` any of ``#$%&*|``, ``E`` the text of a document with a smaller id.  ``labels`` has ``doc_id, quality, toxic``.
    Returns ``part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley``, where
    ``shapley`` is the filter's removals summed over all orders.

    A null text counts as empty and a null part as the empty string.  Of rows that share both text and smallest id,
    null ids first, one passes ``E``.  A document without labels, or with null ones, is neither good nor toxic; one with several is
    what any of them says.  No documents give no rows.
    """

    def compute(texts: list[str]) -> dict:
        return {"failed": [failed_filters(text) for text in texts], "digest": [hashlib.sha256(text.encode()).digest() for text in texts]}

    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    judged = map_texts(docs, lambda: compute, "failed int, digest binary", id_col=id_col, text_col=text_col, keep=[("part", part)])
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = judged.join(marks.where("good or toxic"), "doc_id", "left").select(
        "doc_id", "part", "failed", "digest", *[F.coalesce(name, F.lit(False)).alias(name) for name in POPULATIONS[1:]]
    )
    marked = stage(marked, "filter-results")
    # Everything counts as a copy first; the first document of each text then adds the subsets that it survives as an original.
    copies = marked.select("part", "good", "toxic", F.col("failed").bitwiseOR(COPY).alias("passes"), F.lit(-1).alias("fails"))
    first = marked.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "good", "toxic", "failed")).alias("first")).select("first.*")
    originals = first.select("part", "good", "toxic", F.col("failed").alias("passes"), F.col("failed").bitwiseOR(COPY).alias("fails"))
    return by_order(survivors(copies.unionByName(originals)))


def by_order(counts: DataFrame) -> DataFrame:
    """The figures of every order and step from the survivors of the subsets."""
    n = len(FILTERS)
    orders = F.explode(F.lit(["".join(order) for order in permutations(FILTERS)])).alias("filter_order")
    steps = counts.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    bits = " + ".join(f"if(contains({{0}}, '{name}'), {1 << i}, 0)" for i, name in enumerate(FILTERS))
    steps = steps.selectExpr(
        "*",
        bits.format("left(filter_order, step - 1)") + " AS before",
        bits.format("substring(filter_order, step, 1)") + " AS own",
    )
    shares = []
    for i in range(n):
        gains = []
        for subset in (s for s in range(SUBSETS) if not s >> i & 1):
            # Orders in which exactly this subset comes before the filter.
            times = factorial(subset.bit_count()) * factorial(n - 1 - subset.bit_count())
            gains.append(f"{times} * (every[{subset}] - every[{subset | 1 << i}])")
        shares.append(f"WHEN {1 << i} THEN " + " + ".join(gains))
    after, rest = "before | own", f"{SUBSETS - 1} & ~own"
    return steps.selectExpr(
        "part", "filter_order", "step",
        f"every[{after}] AS kept",
        f"every[before] - every[{after}] AS removed",
        f"every[0] - every[own] - every[before] + every[{after}] AS redundant",
        f"every[{rest}] - every[{SUBSETS - 1}] AS unique_fails",
        f"good[before] - good[{after}] AS good_lost",
        f"toxic[before] - toxic[{after}] AS toxic_lost",
        f"CASE own {' '.join(shares)} END AS shapley",
    )
