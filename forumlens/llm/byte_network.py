"""Quality classifier: a small convolutional network over the bytes of whole documents, in numpy.

A document is cut into overlapping chunks that cover it.  Learned filters slide over each chunk's bytes, the
largest response of every filter describes the chunk, and a linear layer scores it.  A logistic
combination of the mean, lowest and highest chunk score gives the document's probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.frames import map_texts, sample_by_label

WIDTH, FILTERS = 5, 16
#: Bytes from one position of a filter to the next.
STEP = 2
#: Bytes of a chunk, and from one chunk's start to the next.
CHUNK, STRIDE = 256, 224


@dataclass
class Network:
    """Filter weights by offset and byte, their bias, the chunk layer and the document layer."""

    filters: np.ndarray
    bias: np.ndarray
    chunk: np.ndarray
    document: np.ndarray


def chunks(data: bytes) -> np.ndarray:
    """The overlapping chunks of a text as rows of bytes; the last one is padded with zeros."""
    count = max(1, -(-(len(data) - (CHUNK - STRIDE)) // STRIDE))
    padded = np.zeros((count - 1) * STRIDE + CHUNK, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STRIDE]


def responses(rows: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Every filter's response at every position of the chunks."""
    span = rows.shape[1] - WIDTH + 1
    total = np.take(filters[0], rows[:, :span:STEP], axis=0, mode="clip")
    part = np.empty_like(total)
    for offset in range(1, WIDTH):
        total += np.take(filters[offset], rows[:, offset : offset + span : STEP], axis=0, out=part, mode="clip")
    return total


def pooled(rows: np.ndarray, net: Network, block: int = 32) -> np.ndarray:
    """What describes each chunk: the largest response of every filter, cut off at zero."""
    parts = [responses(rows[n : n + block], net.filters).max(axis=1) for n in range(0, len(rows), block)]
    return np.maximum(np.concatenate(parts) + net.bias, 0)


def summary(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean, lowest and highest chunk score of each document, and a constant."""
    counts = np.diff(np.append(starts, len(scores)))
    mean = np.add.reduceat(scores, starts) / counts
    low, high = np.minimum.reduceat(scores, starts), np.maximum.reduceat(scores, starts)
    return np.stack([mean, low, high, np.ones(len(starts))], axis=1)


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def score_texts(texts: list[bytes], net: Network) -> np.ndarray:
    """The probability of label 1 for each text, from all of its bytes."""
    parts = [chunks(text) for text in texts]
    starts = np.cumsum([0, *map(len, parts[:-1])])
    values = np.concatenate([pooled(group, net) for group in grouped(parts)]) @ net.chunk[:-1] + net.chunk[-1]
    return logistic(summary(values, starts) @ net.document)


def grouped(parts: list[np.ndarray], most: int = 4096) -> Iterator[np.ndarray]:
    """Neighbouring texts' chunks together, about ``most`` rows at a time."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(part)
        if rows >= most:
            yield np.concatenate(held)
            held, rows = [], 0
    if held:
        yield np.concatenate(held)


def fit_document_layer(inputs: np.ndarray, labels: np.ndarray, steps: int = 500) -> np.ndarray:
    """Logistic regression by gradient descent on scaled inputs."""
    scale = np.maximum(np.abs(inputs).max(axis=0), 1e-6)
    scaled, weights = inputs / scale, np.zeros(inputs.shape[1])
    for _ in range(steps):
        error = logistic(scaled @ weights) - labels
        weights -= 4.0 * (scaled.T @ error / len(labels) + 1e-4 * weights)
    return weights / scale


def train(texts: list[bytes], labels: np.ndarray, *, epochs: int = 6, per_text: int = 8, rate: float = 0.01, seed: int = 3) -> Network:
    """Fit the network; each epoch sees up to ``per_text`` chunks of every training text, drawn anew.

    Both labels weigh the same.  Only the position where a filter responds most takes part in its gradient.
    """
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.append(rng.normal(0, 0.3, FILTERS), 0).astype(np.float32),
        np.array([1.0, 0, 0, 0]),
    )
    parts = [chunks(text) for text in texts]
    share = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (net.filters, net.bias, net.chunk)]
    step = 0
    for _ in range(epochs):
        drawn = [part[rng.permutation(len(part))[:per_text]] for part in parts]
        owner = np.repeat(np.arange(len(parts)), [len(rows) for rows in drawn])
        rows = np.concatenate(drawn)
        order = rng.permutation(len(rows))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            step += 1
            seen, truth, weight = rows[batch], labels[owner[batch]], share[owner[batch]]
            response = responses(seen, net.filters)
            place = response.argmax(axis=1)
            hidden = np.maximum(np.take_along_axis(response, place[:, None], 1)[:, 0] + net.bias, 0)
            error = (logistic(hidden @ net.chunk[:-1] + net.chunk[-1]) - truth) * weight / len(batch)
            back = (error[:, None] * net.chunk[:-1] * (hidden > 0)).astype(np.float32)
            slopes = [np.zeros_like(net.filters), back.sum(0), np.append(error @ hidden, error.sum()).astype(np.float32)]
            columns = np.broadcast_to(np.arange(FILTERS), place.shape)
            for offset in range(WIDTH):
                np.add.at(slopes[0][offset], (np.take_along_axis(seen, place * STEP + offset, 1), columns), back)
            for weights, slope, (mean, square) in zip((net.filters, net.bias, net.chunk), slopes, moments):  # Adam
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    starts = np.cumsum([0, *map(len, parts[:-1])])
    values = np.concatenate([pooled(group, net) for group in grouped(parts)]) @ net.chunk[:-1] + net.chunk[-1]
    net.document = fit_document_layer(summary(values, starts), labels)
    return net


def learn_quality(docs: DataFrame, labels: DataFrame, label: str, per_label: int, id_col: str, text_col: str) -> Network | None:
    """Train on the whole texts of about ``per_label`` labelled documents of each label."""
    known = sample_by_label(labels.groupBy("doc_id").agg(F.min(label).alias("label")), "label", "doc_id", per_label)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(F.broadcast(known), "doc_id").select("text", "label").collect()
    truth = np.array([row["label"] for row in rows], float)
    if len(set(truth.tolist())) < 2:
        return None
    return train([(row["text"] or "").encode() for row in rows], truth)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    per_label: int = 1500,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id`` and ``score`` of every document: the probability that its label is 1.

    The network is trained on a bounded sample of ``labels`` (``doc_id`` and ``label``); scores are taken over whole
    texts.  A null text counts as empty, null ids and repeated rows are scored like any other. With fewer
    than two label values in the sample there is nothing to learn and every score is 0.5.
    """
    usable = labels.where(f"doc_id is not null and {label} is not null")
    net = learn_quality(docs, usable, label, per_label, id_col, text_col)

    def compute(texts: list[str]) -> dict:
        return {"score": score_texts([text.encode() for text in texts], net) if net else [0.5] * len(texts)}

    return map_texts(docs, lambda: compute, "score double", id_col=id_col, text_col=text_col)
