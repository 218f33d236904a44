"""Passages that repeat across documents, found by compact windows.

A hash function orders the word shingles of a text.  All subsequences of a certain length or more that have the same
minimum form one compact window.  Texts that hold a passage in common share its windows' minima, so minima that occur in one
text only rule out most words.  What is left gets keys that stand for 50 words each.  Each document is
then compared with the first one that has the key, wherever the two share shingles, and what matches is confirmed on the words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.frames import address, addressable, briefly_staged, let_workers_import, map_texts, shuffles_dropped, stage
from forumlens.llm.repeat_filter import repeat_lookup, with_repeat_flag
from forumlens.llm.word_hashes import SHINGLE_WORDS, hash_words, joined_shingles, mix, shingles

#: Words of the shortest passage that counts, and the percentage of shingles that two versions share.
LEAST_WORDS, LEAST_SHARED = 50, 75
#: A version within that limit keeps this many words in a row somewhere, which the sieve seeks by shingles of its own size.
KEPT_WORDS, SIEVE_WORDS = 22, 12
#: Hash functions: the first one sieves, each of the others gives keys of edited versions.
SEEDS = np.random.default_rng(97).integers(1, 1 << 63, 6, dtype=np.uint64)
#: Bits that keys do without: the other 48 tell passages apart and take less room in a shuffle.
SPARED_BITS = np.uint64(16)
#: Edited words that a passage may hold in a row.
GAP = 10
#: Bytes of text hashed at a time: hashing takes some 60 times as much memory.
SLICE_BYTES = 1 << 19


def lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` values in a row."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def turns(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return changed


def compact_windows(hashes: np.ndarray, shortest: int) -> list[int]:
    """Positions of the minima of all compact windows of at least ``shortest`` hashes.

    The minimum of a longer subsequence is that of some ``shortest`` hashes in it, so these are enough.
    """
    if len(hashes) < shortest:
        return []
    starts = np.flatnonzero(turns(lowest(hashes, shortest)))
    return np.unique(starts + hashes[starts[:, None] + np.arange(shortest)].argmin(1)).tolist()


def window_minima(texts: list[str]) -> dict:
    """The different minima of each text's compact windows of ``KEPT_WORDS`` words or more."""
    words = hash_words(texts)
    hashes = mix(shingles(words.hashes, SIEVE_WORDS) ^ SEEDS[0])
    minima = []
    for start, end in zip(words.edges.tolist(), words.edges[1:].tolist()):
        hashed = hashes[start : max(start, end - SIEVE_WORDS + 1)]
        minima.append(np.unique(hashed[compact_windows(hashed, KEPT_WORDS - SIEVE_WORDS + 1)]).view(np.int64))
    return {"minima": minima}


def window_keys(texts: list[str], maybe_repeated: Callable[[np.ndarray], np.ndarray]) -> dict:
    """Keys that stand for a whole passage each, and short hashes of the exact passages behind the first of them.

    Only where other texts may hold ``KEPT_WORDS`` of the words are there keys: under each hash function, one for the minima of
    both halves of ``LEAST_WORDS`` words in a row, which edited versions share.  Neighbouring passages mostly have the same
    minima.  Under the first function, a key brings along a hash of every whole passage that it stands for, which exact repeats share.
    A line that many texts hold has no such hash of its own, so it does not lead to texts with nothing else in common.
    """
    words = hash_words(texts)
    # All texts are hashed in a row; what reaches over the end of a text is left out below.
    longer = shingles(words.hashes, SIEVE_WORDS)
    whole = joined_shingles(longer, SIEVE_WORDS, LEAST_WORDS)
    runs = shingles(words.hashes)
    ordered = [mix(runs ^ seed) for seed in SEEDS[1:]]
    sieve = lowest(mix(longer ^ SEEDS[0]), KEPT_WORDS - SIEVE_WORDS + 1)
    begins = np.flatnonzero(turns(sieve)) if len(sieve) else np.zeros(0, np.int64)
    flags = np.repeat(maybe_repeated(sieve[begins].view(np.int64)), np.diff(begins, append=len(sieve)))
    met = np.concatenate([[0], np.cumsum(flags)])

    keys, exact = [], []
    for start, end in zip(words.edges.tolist(), words.edges[1:].tolist()):
        keys.append(np.zeros(0, np.int64))
        exact.append([])
        size = min(LEAST_WORDS, end - start)
        if size < LEAST_WORDS - GAP:
            continue
        inner = size - KEPT_WORDS + 1
        last = end - size + 1
        held = met[start + inner : last + inner] - met[start:last]
        if not held.any():
            continue
        half = (size - SHINGLE_WORDS + 1) // 2
        other = size - SHINGLE_WORDS + 1 - half
        found = []
        for hashes in ordered:
            low = lowest(hashes[start : end - SHINGLE_WORDS + 1], half)
            left, right = low[: len(held)], low[other:]
            at = np.flatnonzero(turns(left, right, held > 0) & (held > 0))
            if not found and size == LEAST_WORDS:
                places = np.flatnonzero(held == inner)
                short = (whole[start + places] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                edges = np.searchsorted(places, [*at.tolist(), len(held)]).tolist()
                exact[-1] = [short[a:b] for a, b in zip(edges, edges[1:])]
            found.append(mix(left[at] * np.uint64(0x9E3779B97F4A7C15) + right[at]) >> SPARED_BITS)
        keys[-1] = np.concatenate([found[0], np.unique(np.concatenate(found[1:]))]).view(np.int64)
    return {"keys": keys, "exact": exact}


def short_hashes(texts: list[str]) -> dict:
    words = hash_words(texts)
    return {"words": [(words.of(n) >> np.uint64(32)).astype("<u4").tobytes() for n in range(len(texts))]}


def alignments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All shifts between the texts at which they share words: inserted and deleted words move what follows.

    Each shingle on the left is set against its first place on the right.  Where shingles recur, a lone match says little,
    and one of ``LEAST_WORDS`` is enough for one word over and over.
    """
    lefts, rights = (shingles(part.astype(np.uint64)) for part in (left, right))
    if not len(lefts) or not len(rights):
        return np.zeros(0, np.int64)
    known, first, right_counts = np.unique(rights, return_index=True, return_counts=True)
    at = np.minimum(np.searchsorted(known, lefts), len(known) - 1)
    places = np.flatnonzero(known[at] == lefts)
    at, shifts = at[places], places - first[at[places]]
    once = (np.bincount(at, minlength=len(known))[at] == 1) & (right_counts[at] == 1)
    follows = np.zeros(len(places), bool)
    follows[1:] = (np.diff(places) == 1) & (np.diff(shifts) == 0)
    return np.unique(np.concatenate([shifts[once | follows], shifts[::LEAST_WORDS]]))


def common_runs(left: np.ndarray, right: np.ndarray, shifts: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of equal words along the given alignments: start and end on the left, start on the right."""
    runs = []
    for shift in shifts.tolist():
        low, high = max(0, shift), min(len(left), len(right) + shift)
        if high - low < SHINGLE_WORDS:
            continue
        equal = np.concatenate([[0], left[low:high] == right[low - shift : high - shift], [0]])
        turns = np.flatnonzero(np.diff(equal))
        runs += [(low + a, low + b, low + a - shift) for a, b in turns.reshape(-1, 2).tolist() if b - a >= SHINGLE_WORDS]
    return sorted(runs)


def chained(runs: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Runs that follow each other closely on both sides; of words that two runs claim, the first keeps them."""
    chains, open_chains = [], []
    for start, end, other in runs:
        open_chains = [chain for chain in open_chains if start - chain[-1][1] <= GAP]
        best = None
        for chain in open_chains:
            last, last_end, last_other = chain[-1]
            other_end = last_other + last_end - last
            claimed = max(0, last_end - start, other_end - other)
            if other - other_end <= GAP and end - start - claimed >= SHINGLE_WORDS and start > last and other > last_other:
                best = min(best or (claimed + GAP, None), (claimed, chain), key=lambda item: item[0])
        if best and best[1]:
            best[1].append((start + best[0], end, other + best[0]))
        if not best or best[0] and end - start >= LEAST_WORDS:
            chains.append([(start, end, other)])
            open_chains.append(chains[-1])
    return chains


def repeated_passages(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Passages that both texts hold: start and end on the left, start and end on the right.

    Equal runs that follow each other closely on both sides are one edited passage as far as its versions are similar
    enough; passages may overlap.
    """
    found = []
    for chain in chained(common_runs(left, right, alignments(left, right))):
        starts, ends, others = np.array(chain).T
        other_ends = others + ends - starts
        lost = SHINGLE_WORDS - 1
        common = np.cumsum(ends - starts - lost)
        reached = -1
        for n in range(len(chain)):
            both = common[n:] - common[n] + ends[n] - starts[n] - lost
            sizes = ends[n:] - starts[n] + other_ends[n:] - others[n] - 2 * lost
            alike = (100 * both >= LEAST_SHARED * (sizes - both)) & (ends[n:] - starts[n] >= LEAST_WORDS)
            last = n + int(np.flatnonzero(alike)[-1]) if alike.any() else -1
            if last > reached:
                found.append((int(starts[n]), int(ends[last]), int(others[n]), int(other_ends[last])))
                reached = last
    return found


def first_holders(windows: DataFrame, *more: str) -> DataFrame:
    """Each ``doc_id`` with every ``first_id``, the smallest id that has one of its keys too, where that is another one.

    With ``more`` columns, those have to be equal as well.  The keys take more room than anything else here, so they are
    shuffled once and never written besides.
    """
    by_id = Window.partitionBy("key", *more).orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = windows.select("doc_id", F.first("doc_id").over(by_id).alias("first_id"))
    return met.where("doc_id > first_id").distinct()


def passage_pairs(found: DataFrame) -> DataFrame:
    """The ``first_holders`` of all ``keys``, and of all ``exact`` passages behind them.

    The passages travel in the row of their key and get rows of their own only after the shuffle.
    """
    by_key = found.select("doc_id", F.inline(F.arrays_zip("keys", "exact")).alias("key", "exact")).repartition("key")
    passages = F.expr("explode(concat(array(cast(null as int)), coalesce(exact, array())))").alias("exact")
    return first_holders(by_key.select("doc_id", "key", passages), "exact")


def find_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of 50 words or more that an earlier document (one with a smaller id) holds too.

    Returns ``doc_id``, ``start_word`` and ``end_word`` (excluded) of the repeat; ``first_id``, ``first_start`` and ``first_end`` of the
    passage that it repeats; and the address of the row.  Edited versions count if they share three
    quarters of their five-word shingles.  Words that a repeat of a smaller ``first_id`` covers are not reported again.  Null texts and ids have no repeats; rows that share an id are
    not compared with one another.
    """
    let_workers_import(docs.sparkSession)
    source = addressable(docs, "passages")
    known = source.where(F.col(id_col).isNotNull())
    columns = {"id_col": id_col, "text_col": text_col, "slice_bytes": SLICE_BYTES}
    with shuffles_dropped(docs.sparkSession):
        minima = map_texts(known, lambda: window_minima, "minima array<bigint>", **columns)
        with briefly_staged(minima, "window-minima") as kept:
            lookup = repeat_lookup(kept.select(F.explode("minima").alias("key")))
        fields = "keys array<bigint>, exact array<array<int>>"
        found = map_texts(known, lambda: partial(window_keys, maybe_repeated=lookup), fields, **columns)
        pairs = stage(passage_pairs(found), "passage-pairs")

        # A filter that holds each of these ids twice lets few other texts through, and those are compared with none.
        ids = pairs.select("doc_id").union(pairs.select("first_id")).distinct().select(F.col("doc_id").cast("long").alias("key"))
        texts = known.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *address(), F.col(id_col).cast("long").alias("key"))
        texts = with_repeat_flag(texts, ids.union(ids), "met").where("met")
        keep = [(name, F.col(name)) for name in ("row_file", "row_index")]
        words = stage(map_texts(texts, lambda: short_hashes, "words binary", keep=keep, slice_bytes=SLICE_BYTES), "passage-words")
    row = ["doc_id", "row_file", "row_index"]
    others = words.select(F.col("doc_id").alias("first_id"), "words")
    compared = pairs.join(words.select(*row), "doc_id").join(others, "first_id")
    # A text comes once, without a first_id, and then those that it is compared with.
    own = words.withColumn("first_id", F.lit(None).cast(pairs.schema["first_id"].dataType))
    joined = own.unionByName(compared)
    joined = joined.repartition(*row).sortWithinPartitions(*row, "first_id")

    names = ["doc_id", "start_word", "end_word", "first_id", "first_start", "first_end", "row_file", "row_index"]
    schema = pa.schema([(name, pa.int64()) for name in names])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, covered = np.zeros(0, "<u4"), np.zeros(0, bool)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                words = np.frombuffer(row["words"], "<u4")
                if row["first_id"] is None:
                    left, covered = words, np.zeros(len(words), bool)
                if covered.all() or row["first_id"] is None:
                    continue
                for start, end, other, other_end in repeated_passages(left, words):
                    if not covered[start:end].all():
                        covered[start:end] = True
                        rows.append((row["doc_id"], start, end, row["first_id"], other, other_end, row["row_file"], row["row_index"]))
            columns = np.array(rows, np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], schema=schema)

    return joined.mapInArrow(confirm, ", ".join(f"{name} bigint" for name in names))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans, and without the white space after them."""
    data = text.encode()
    starts = np.append(hash_words([text]).starts, len(data))
    kept, at = [], 0
    for start, end in sorted(spans):
        kept.append(data[at : max(at, starts[start])])
        at = max(at, int(starts[end]))
    return b"".join([*kept, data[at:]]).decode()


def cut_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """The documents with repeated passages cut out wherever an earlier document holds them.

    All columns stay as they are but for the text and, where the table has it, its length.  A document that loses
    all of its words goes.
    """
    docs = addressable(docs, "passages")
    spans = F.collect_list(F.struct("start_word", "end_word")).alias("spans")
    repeats = stage(find_repeats(docs, id_col=id_col, text_col=text_col).groupBy("row_file", "row_index").agg(spans), "passages")

    def shorten(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_words(text, [(s["start_word"], s["end_word"]) for s in found]) for text, found in zip(texts, spans)])

    rows = docs.select(F.struct("*").alias("row"), *address()).join(repeats, ["row_file", "row_index"], "left")
    whole = rows.where("spans is null").select("row.*")
    text = F.col("row").getField(text_col)
    cut = rows.where("spans is not null").withColumn("text", F.pandas_udf(shorten, "string")(text, "spans"))
    changed = cut.where(r"text rlike '[^\\x20\\x09-\\x0D]'").withColumn("row", F.col("row").withField(text_col, F.col("text")))
    if length_col in docs.columns:
        size = F.length("text").cast(docs.schema[length_col].dataType)
        changed = changed.withColumn("row", F.col("row").withField(length_col, size))
    return whole.unionByName(changed.select("row.*"))
