"""Quality rules: fixed limits on rule statistics, and an isolation forest for what the limits miss.

Each tree of the forest splits a few hundred documents at random, drawn from all labelled ones.  Documents that few splits set
apart are anomalous; how few is calibrated on every labelled row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.frames import address, addressable, held_out, let_workers_import, map_texts, sample_by_label, stage, without_rows

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"
WINDOW = 8
#: Fixed limits: too few words, or too large a percentage of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: Trees of the forest, documents that each of them splits, and decimals of an anomaly score.
TREES, TREE_SIZE, DECIMALS = 200, 256, 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_marks")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found twice or more, the first time included."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for shift in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[shift : shift + count]
    order = windows.argsort()
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    if not len(same):
        return 0
    found = np.zeros(count, bool)
    found[order[same]] = found[order[same + 1]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:count] += found
    edges[WINDOW:] -= found
    return int((edges.cumsum() > 0).sum())


def rule_statistics(text: str) -> tuple[int, ...]:
    """The numbers named in ``STATISTICS``; words are separated by ASCII white space."""
    data = text.encode()
    words = data.split()
    without = lambda characters: len(data) - len(data.translate(None, characters))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - without(WHITE_SPACE),
        without(SYMBOLS),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        without(MARKS),
    )


def features(rows: pd.DataFrame) -> np.ndarray:
    """What the forest splits on: symbols and exclamation or question marks for each word.

    Lengths and repeats vary much among good documents, so they are left to the fixed limits.
    """
    words = np.maximum(rows["n_words"].to_numpy(float), 1)
    return np.stack([rows["n_symbols"].to_numpy(float) / words, rows["n_marks"].to_numpy(float) / words], axis=1)


def usual_path(count: np.ndarray | float) -> np.ndarray | float:
    """The mean path length of an unsuccessful search among ``count`` points in a random tree."""
    count = np.maximum(count, 2)
    return 2 * (np.log(count - 1) + 0.5772156649) - 2 * (count - 1) / count


class IsolationForest:
    """Random split trees, stored as complete binary trees of arrays."""

    def __init__(self, points: np.ndarray, trees: int = TREES, sample: int = TREE_SIZE, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.sample = min(sample, len(points))
        self.depth = int(np.ceil(np.log2(max(self.sample, 2))))
        nodes = 2 ** (self.depth + 1) - 1
        self.column = np.full((trees, nodes), -1, np.int64)
        self.split = np.zeros((trees, nodes))
        self.length = np.zeros((trees, nodes))
        for tree in range(trees):
            self._grow(tree, 0, 0, points[rng.choice(len(points), self.sample, replace=False)], rng)

    def _grow(self, tree: int, node: int, depth: int, points: np.ndarray, rng: np.random.Generator) -> None:
        low, high = (points.min(0), points.max(0)) if len(points) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(high > low)
        if depth == self.depth or not len(varied):
            self.length[tree, node] = depth + (usual_path(len(points)) if len(points) > 1 else 0)
            return
        column = rng.choice(varied)
        split = rng.uniform(low[column], high[column])
        self.column[tree, node], self.split[tree, node] = column, split
        left = points[:, column] < split
        self._grow(tree, 2 * node + 1, depth + 1, points[left], rng)
        self._grow(tree, 2 * node + 2, depth + 1, points[~left], rng)

    def score(self, points: np.ndarray) -> np.ndarray:
        """Anomaly from 0 to 1: near 1 where few splits set a point apart."""
        total = np.zeros(len(points))
        rows = np.arange(len(points))
        for column, split, length in zip(self.column, self.split, self.length):
            node = np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                inner = column[node] >= 0
                right = points[rows, column[node]] >= split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += length[node]
        return 2.0 ** (-total / len(self.column) / usual_path(self.sample))


def calibrate(scored: DataFrame, most_lost: float) -> float:
    """The lowest threshold above which at most ``most_lost`` of the rows have their ``anomaly``.

    Scores have ``DECIMALS`` decimals, so there are few different ones to count, however many rows there are.
    """
    counts = sorted(map(tuple, scored.groupBy("anomaly").count().collect()))
    if not counts:
        return 1.0
    reached = np.cumsum([count for _, count in counts])
    rank = math.ceil((1 - most_lost) * (int(reached[-1]) - 1))
    return counts[int(np.searchsorted(reached, rank, side="right"))][0]


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    anomalies: float = 0.01,
    most_lost: float = 0.002,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rule statistics of every document and the verdict on it.

    ``labels`` has ``doc_id`` and ``label``, 1 for good documents.  The trees of the forest draw their documents from all
    labelled rows outside the held-out fold, mixed so that ``anomalies`` of them are labelled 0; the threshold rejects at most
    ``most_lost`` of all good ones there.  Without usable labels only the fixed limits count.

    Returns ``doc_id``, the statistics, ``base_failed`` (a fixed limit is broken), ``anomaly``, ``kept``, and the row's
    address.  A null or empty text has no words and fails; null ids and repeated rows are judged like any other.
    """
    let_workers_import(docs.sparkSession)

    def compute(texts: list[str]) -> dict:
        return dict(zip(STATISTICS, zip(*map(rule_statistics, texts))))

    fields = ", ".join(f"{name} bigint" for name in STATISTICS)
    keep = list(zip(("row_file", "row_index"), address()))
    source = addressable(docs, "quality-rules")
    found = stage(map_texts(source, lambda: compute, fields, id_col=id_col, text_col=text_col, keep=keep), "rule-statistics")
    found = found.withColumn("base_failed", broken_limits())

    known = labels.where(f"{label} is not null and doc_id is not null").groupBy("doc_id").agg(F.min(label).alias("label"))
    known = known.where(~held_out(F.col("doc_id")))
    usual = found.where("not base_failed")
    # As many rows of each label as all trees together split.
    drawn = sample_by_label(known, "label", "doc_id", TREES * TREE_SIZE)
    learned = usual.join(F.broadcast(drawn), "doc_id").select(*STATISTICS, "label").toPandas()
    good = learned["label"].to_numpy() == 1
    if good.sum() < 2:
        return found.withColumns({"anomaly": F.lit(0.0), "kept": ~F.col("base_failed")})
    points = features(learned)
    bad = np.flatnonzero(~good)[: max(1, int(anomalies * good.sum()))]
    forest = IsolationForest(np.concatenate([points[good], points[bad]]))

    @F.pandas_udf("double")
    def anomaly(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(features(rows)).round(DECIMALS))

    score = anomaly(F.struct(*STATISTICS))
    threshold = calibrate(usual.join(known.where("label = 1"), "doc_id").select(score.alias("anomaly")), most_lost)
    scored = found.withColumn("anomaly", score)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= threshold))


def broken_limits() -> Column:
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")
    return (F.col("n_words") < LEAST_WORDS) | repeated


def drop_rejected(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns."""
    docs = addressable(docs, "quality-rules")
    return without_rows(docs, judge_documents(docs, labels, **options).where("not kept"))
