"""Best-fit packing of documents into training sequences of a fixed length.

Documents become token ids with an end id.  Only those longer than a sequence are cut.  The pieces'
length histogram, which has as many rows as a sequence has tokens whatever the corpus size, gives a
configuration linear program: choose how often to use each way of filling a sequence.
Multiplicative weights price the lengths, knapsack dynamic programming finds the best
filling for the prices, and whole multiples of fillings are taken.  Pieces then find their places by
their rank among pieces of the same length, which comes from prefix sums over the tasks that wrote them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.frames import map_texts, stage
from forumlens.llm.token_chunks import library_encoder

Filling = tuple[int, dict[int, int]]


def best_filling(prices: np.ndarray, available: np.ndarray, capacity: int) -> dict[int, int]:
    """The dearest set of pieces that fits, by knapsack dynamic programming over the tokens used.

    ``prices`` and ``available`` are indexed by length.  Lengths may repeat in the
    filling, but no more often than they are available.
    """
    lengths = np.flatnonzero(available)
    value = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    worth = prices[lengths]
    for used in range(int(lengths[0]), capacity + 1):
        fits = np.searchsorted(lengths, used, "right")
        gains = value[used - lengths[:fits]] + worth[:fits]
        best = int(gains.argmax())
        if gains[best] > value[used - 1]:
            value[used], choice[used] = gains[best], lengths[best]
        else:
            value[used] = value[used - 1]
    filling: dict[int, int] = {}
    used = capacity
    while used > 0:
        length = int(choice[used])
        if not length:
            used -= 1
            continue
        if filling.get(length, 0) < available[length]:
            filling[length] = filling.get(length, 0) + 1
        used -= length
    room = capacity - sum(length * n for length, n in filling.items())
    while room >= lengths[0]:  # places that scarce lengths left open take the longest piece that fits
        open_lengths = [x for x in lengths[: np.searchsorted(lengths, room, "right")] if available[x] > filling.get(int(x), 0)]
        if not open_lengths:
            break
        filling[int(open_lengths[-1])] = filling.get(int(open_lengths[-1]), 0) + 1
        room -= int(open_lengths[-1])
    return filling


def fill_best_fit(histogram: np.ndarray) -> list[Filling]:
    """Place the longest pieces first, each where it leaves the least room, many alike at a time."""
    capacity = len(histogram) - 1
    open_by_room: dict[int, list[Filling]] = {}
    for length in range(capacity, 0, -1):
        left = int(histogram[length])
        while left:
            room = min((r for r in open_by_room if r >= length), default=capacity)
            alike = open_by_room.get(room)
            times, filling = alike.pop() if alike else (left, {})
            if alike is not None and not alike:
                del open_by_room[room]
            each = min(room // length, left)
            used = min(times, left // each)
            if used < times and filling:
                open_by_room.setdefault(room, []).append((times - used, filling))
            left -= used * each
            open_by_room.setdefault(room - each * length, []).append((used, filling | {length: each}))
    return [filling for alike in open_by_room.values() for filling in alike]


def choose_fillings(histogram: np.ndarray, rounds: int = 250, step: float = 0.5, rate: float = 1.0) -> list[Filling]:
    """How often to use which filling so that every piece of the histogram gets a place.

    ``histogram[n]`` counts the pieces of ``n`` tokens and its last index is the
    capacity.  Each of at most ``rounds`` rounds takes ``step`` of what the scarcest length of the
    filling allows, as a whole number, so the work depends on the capacity and not on
    the number of pieces.  A length's weight falls exponentially (``rate``) with the share of it that
    has been placed, which keeps all lengths in supply.  What rounding leaves over goes
    by best fit, the longest pieces first.
    """
    capacity = len(histogram) - 1
    total = np.maximum(histogram, 1).astype(float)
    left = histogram.astype(np.int64).copy()
    size = np.arange(capacity + 1) / capacity
    worth = size + 0.1 * size**2  # long pieces first: short ones fill any gap later
    chosen: list[Filling] = []
    for _ in range(rounds):
        usable = np.where((left * step >= 2) & (size < 1), left, 0)
        if not usable.any():
            break
        placed = 1 - left / total
        weights = np.exp(-rate * (placed - placed[usable > 0].mean()))
        filling = best_filling(worth * weights, usable, capacity)
        times = max(1, int(min(int(left[length]) // n for length, n in filling.items()) * step))
        if sum(length * n for length, n in filling.items()) < capacity:
            break
        for length, n in filling.items():
            left[length] -= n * times
        chosen.append((times, filling))
    return chosen + fill_best_fit(left)


def places(fillings: list[Filling]) -> pd.DataFrame:
    """Where the pieces of each length go: runs of ranks that share a filling.

    Piece number ``rank`` of ``length``, if at least ``first``, lies in sequence ``sequence +
    (rank - first) // each`` at ``offset + (rank - first) % each * length``.
    """
    runs, taken, sequence = [], {}, 0
    for times, filling in fillings:
        offset = 0
        for length, each in sorted(filling.items(), reverse=True):
            first = taken.get(length, 0)
            runs.append((length, first, each, sequence, offset))
            taken[length] = first + times * each
            offset += length * each
        sequence += times
    return pd.DataFrame(runs, columns=["length", "first", "each", "sequence", "offset"]).sort_values(["length", "first"])


def cut(ids: bytes, capacity: int) -> list[tuple[int, int, int]]:
    """Start, length and checksum of a document's pieces; ids are unsigned 32-bit."""
    count = len(ids) // 4
    first = (count % capacity or capacity) if count > capacity else count
    edges = [0, *range(first, count + 1, capacity)]
    return [(a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for a, b in zip(edges, edges[1:])]


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece, with the task that made it and its rank there among pieces as long."""
    end = np.array([end_id], "<u4").tobytes()

    def make() -> Callable[[list[str]], dict]:
        encoder = library_encoder(tokenizer)
        context = TaskContext.get()
        task = context.partitionId() if context else 0
        seen = np.zeros(capacity + 1, np.int64)

        def compute(texts: list[str]) -> dict:
            rows = []
            for ids in encoder.encode(texts):
                pieces = []
                for n, (start, length, checksum) in enumerate(cut(ids + end, capacity)):
                    pieces.append((n, start, length, checksum, int(seen[length])))
                    seen[length] += 1
                rows.append(pieces)
            return {"pieces": rows, "task": [task] * len(rows)}

        return compute

    fields = "task int, pieces array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint, rank: bigint>>"
    return map_texts(docs, make, fields, id_col=id_col, text_col=text_col).selectExpr("doc_id", "task", "inline(pieces)")


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document into as few sequences of ``capacity`` tokens as the fillings reach.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    ``start`` counts the document's ids before the piece, ``offset`` the sequence's.  A
    null or empty text is its end id alone; repeated rows and null ids are documents of
    their own; no documents give no rows.
    """
    pieces = stage(tokenized_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = stage(by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")

    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # a row per length
        histogram[length] = n
    runs = places(choose_fillings(histogram))
    key = runs["length"].to_numpy(np.int64) << 44 | runs["first"].to_numpy(np.int64)
    each, sequence, offset = (runs[name].to_numpy(np.int64) for name in ("each", "sequence", "offset"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(key, length.to_numpy(np.int64) << 44 | rank.to_numpy(np.int64), "right") - 1
        within = rank.to_numpy(np.int64) - (key[run] & ((1 << 44) - 1))
        return pd.DataFrame(
            {"sequence_id": sequence[run] + within // each[run], "offset": offset[run] + within % each[run] * length}
        )

    ranked = pieces.join(by_task.select("length", "task", "before"), ["length", "task"])
    placed = ranked.withColumn("place", place("length", F.col("rank") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
