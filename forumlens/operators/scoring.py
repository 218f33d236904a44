"""Incremental toxicity scoring against an append-only score log.

Parquet has no UPDATE, so scores live in a log keyed by ``item_id`` and are
joined to the stored rows when read.  A pending item has no stored score, a
scoring text, and no ``scored`` or ``skipped`` log row; only ``failed`` items
are retried.  The scorer is the caller's: a factory builds one instance per
partition inside ``mapInPandas``, and a failure affects only its own row.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.functions.scores import has_scores, scores_from_response
from forumlens.functions.text import strip_blanks, truncate
from forumlens.schemas import SCORE_ATTRIBUTES, SCORES
from forumlens.session import scratch_path
from forumlens.sources.fs import path_exists

MAX_SCORING_CHARS = 20_000
MIN_SCORING_CHARS = 3
SECONDS_PER_ITEM = 1.05
# Items scored between two appends to the score log.
SLICE_ITEMS = 100_000
STATUS_SCORED, STATUS_SKIPPED, STATUS_FAILED = "scored", "skipped", "failed"

# Functions of this module run inside Python workers; ship them by value so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ScorerFactory = Callable[[], Callable[[str], Mapping[str, float] | None]]


def scoring_text(items: DataFrame) -> DataFrame:
    """Add ``text``: a board post's or comment's body; a submission's body, else title, else ''."""
    text = F.when(
        F.col("kind") == F.lit(schemas.KIND_SUBMISSION), F.coalesce(F.col("body"), F.col("title"), F.lit(""))
    ).otherwise(F.col("body"))
    return items.withColumn("text", text)


def settled_items(score_log: DataFrame) -> DataFrame:
    """Item ids with a ``scored`` or ``skipped`` log row; these are never sent again."""
    # Distinct ids: an item logged many times must not become a hot key of the anti join.
    return score_log.filter(F.col("status").isin(STATUS_SCORED, STATUS_SKIPPED)).select("item_id").distinct()


def pending_scoring(items: DataFrame, score_log: DataFrame, max_chars: int | None = MAX_SCORING_CHARS) -> DataFrame:
    """``(item_id, kind, text)`` of items still needing scores, text cut to ``max_chars`` characters.

    Jobs that go on to score the items pass None: whether a text is too short to score is decided on all of it.
    """
    rows = scoring_text(items).filter(~has_scores() & F.col("text").isNotNull())
    pending = rows.join(settled_items(score_log), "item_id", "left_anti")
    text = F.col("text") if max_chars is None else truncate(F.col("text"), max_chars)
    return pending.select("item_id", "kind", text.alias("text"))


def scoring_backlog(items: DataFrame, score_log: DataFrame, seconds_per_item: float = SECONDS_PER_ITEM) -> DataFrame:
    """Pending items per table and the hours a scorer pacing ``seconds_per_item`` needs."""
    pending = pending_scoring(items, score_log)
    one = pending.agg(*[F.count_if(F.col("kind") == F.lit(k)).alias(k) for k in schemas.KINDS])
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("kind"),
                F.col(k).alias("pending"),
                (F.col(k) * F.lit(float(seconds_per_item)) / F.lit(3600.0)).alias("est_hours"),
            )
            for k in schemas.KINDS
        ]
    )
    return one.select(F.inline(rows))


_SCORED_SCHEMA = "item_id string, ok boolean, " + ", ".join(f"{a} double" for a in SCORE_ATTRIBUTES)


def _clean_value(v) -> float | None:
    try:
        x = float(v)
    except (TypeError, ValueError):
        return None
    if math.isnan(x) or x < 0.0 or x > 1.0:
        return None
    return x


def _score_partitions(factory: ScorerFactory) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = factory()
        for pdf in batches:
            out = {"item_id": pdf["item_id"].tolist(), "ok": []}
            for a in SCORE_ATTRIBUTES:
                out[a] = []
            for text in pdf["text"].tolist():
                try:
                    result = scorer(text)
                except Exception:
                    result = None
                if not result:
                    out["ok"].append(False)
                    for a in SCORE_ATTRIBUTES:
                        out[a].append(None)
                    continue
                lowered = {str(k).lower(): v for k, v in dict(result).items()}
                values = {a: _clean_value(lowered.get(a)) for a in SCORE_ATTRIBUTES}
                out["ok"].append(any(v is not None for v in values.values()))
                for a in SCORE_ATTRIBUTES:
                    out[a].append(values[a])
            yield pd.DataFrame(out)

    return run


def score_pending(pending: DataFrame, scorer_factory: ScorerFactory) -> DataFrame:
    """``(item_id, status, toxicity_scores)`` for each pending item.

    Texts under 3 characters after stripping spaces, tabs, CR and LF are
    ``skipped`` without calling the scorer.  Of the rest, the scorer gets the
    first 20,000 characters of the stripped text in Arrow batches; they come back
    ``scored``, or ``failed`` when it raises or returns nothing.
    """
    pending = pending.withColumn("text", strip_blanks(F.col("text")))
    stripped = F.length("text")
    skipped = pending.filter(stripped < F.lit(MIN_SCORING_CHARS)).select(
        "item_id", F.lit(STATUS_SKIPPED).alias("status"), F.lit(None).cast(SCORES).alias("toxicity_scores")
    )
    to_score = pending.filter(stripped >= F.lit(MIN_SCORING_CHARS)).select(
        "item_id", truncate(F.col("text"), MAX_SCORING_CHARS).alias("text")
    )
    scored = to_score.mapInPandas(_score_partitions(scorer_factory), _SCORED_SCHEMA)
    struct = F.struct(*[F.col(a).alias(a) for a in SCORE_ATTRIBUTES])
    scored = scored.select(
        "item_id",
        F.when(F.col("ok"), F.lit(STATUS_SCORED)).otherwise(F.lit(STATUS_FAILED)).alias("status"),
        F.when(F.col("ok"), struct).otherwise(F.lit(None).cast(SCORES)).alias("toxicity_scores"),
    )
    return skipped.unionByName(scored)


def merge_scores(items: DataFrame, score_log: DataFrame) -> DataFrame:
    """Every stored row with its stored score, else a logged ``scored`` result, else NULL."""
    logged = (
        score_log.filter((F.col("status") == F.lit(STATUS_SCORED)) & F.col("toxicity_scores").isNotNull())
        .groupBy("item_id")
        .agg(F.min("toxicity_scores").alias("logged"))
    )
    joined = items.join(logged, "item_id", "left")
    source = F.when(has_scores(), F.lit("stored")).when(F.col("logged").isNotNull(), F.lit("log"))
    return joined.select(
        "item_id",
        "kind",
        source.alias("source"),
        F.coalesce(F.col("toxicity_scores"), F.col("logged")).alias("toxicity_scores"),
    )


def flatten_score_responses(responses: DataFrame) -> DataFrame:
    """``(item_id, toxicity_scores)`` from stored classifier replies."""
    return responses.select("item_id", scores_from_response(F.col("payload")).alias("toxicity_scores"))


def run_scoring(spark: SparkSession, items: DataFrame, score_log: DataFrame, log_path: str, scorer_factory: ScorerFactory,
                slice_items: int = SLICE_ITEMS) -> DataFrame:
    """Score every pending item and append the results to the score log at ``log_path``; returns this run's results.

    The items are scored in slices of about ``slice_items``, and each slice is logged before the next begins: a run
    that stops midway has lost one slice at most, and the next run goes on from the log.
    """
    pending = pending_scoring(items, score_log, max_chars=None)
    return log_in_slices(spark, pending, log_path, lambda waiting: score_pending(waiting, scorer_factory), slice_items)


def log_in_slices(spark: SparkSession, pending: DataFrame, log_path: str, score: Callable[[DataFrame], DataFrame], slice_items: int) -> DataFrame:
    """Score ``pending`` in slices of about ``slice_items`` and append each to the log before the next begins; returns all results."""
    base = scratch_path(spark, "scoring")
    slices = max(1, math.ceil(pending.count() / slice_items))
    sliced = pending.withColumn("slice", F.pmod(F.xxhash64("item_id"), F.lit(slices)).cast("int"))
    sliced.hint("rebalance", "slice").write.partitionBy("slice").parquet(f"{base}/pending")
    waiting = spark.read.schema(sliced.schema).parquet(f"{base}/pending")
    tasks = spark.sparkContext.defaultParallelism
    for n in range(slices):
        # Written before it is logged, so that the scorer runs once per item.
        done = f"{base}/results/slice={n}"
        # A slice lies in one file or a few, so its items are dealt out to all cores first.
        score(waiting.filter(F.col("slice") == F.lit(n)).drop("slice").repartition(tasks, "item_id")).write.parquet(done)
        spark.read.schema(schemas.SCORE_LOG).parquet(done).coalesce(1).write.mode("append").parquet(log_path)
    return spark.read.schema(schemas.SCORE_LOG).parquet(f"{base}/results").select(*schemas.SCORE_LOG.fieldNames())


def score_from_responses(pending: DataFrame) -> DataFrame:
    """``(item_id, status, toxicity_scores)`` of pending items that come with the ``payload`` of a stored classifier reply.

    A text under 3 characters is ``skipped``, as ``score_pending`` does; a reply without scores makes its item ``failed``.
    """
    scored = pending.withColumn("found", scores_from_response(F.col("payload")))
    short = F.length(strip_blanks(F.col("text"))) < MIN_SCORING_CHARS
    status = F.when(short, STATUS_SKIPPED).when(F.col("found").isNotNull(), STATUS_SCORED).otherwise(STATUS_FAILED)
    return scored.select("item_id", status.alias("status"), F.when(~short, F.col("found")).alias("toxicity_scores"))


def run_response_scoring(spark: SparkSession, items: DataFrame, responses: DataFrame, log_path: str, baseline_log: DataFrame | None = None,
                         slice_items: int = SLICE_ITEMS) -> DataFrame:
    """Score pending items from classifier replies fetched earlier and append the results to the log at ``log_path``.

    Items without a reply stay pending and give no row.  The log is what tells the next run how far this one came: each slice is
    appended before the next is scored, and a slice that was cut off midway is taken up again without the items that it has
    logged.  So after a complete run, another one returns the ``failed`` items only.  ``baseline_log`` holds results logged elsewhere.
    Of several replies to one item, the smallest payload counts.
    """
    log = scan_or_empty_log(spark, log_path)
    if baseline_log is not None:
        log = log.unionByName(baseline_log)
    # One row per item, so that copies of a stored row are scored once; null replies come after others.
    replies = responses.groupBy("item_id").agg(F.min("payload").alias("payload"))
    waiting = pending_scoring(items, log, max_chars=None).groupBy("item_id").agg(F.min("text").alias("text"))
    return log_in_slices(spark, waiting.join(replies, "item_id"), log_path, score_from_responses, slice_items)


def scan_or_empty_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The score log at ``log_path``, empty where nothing has been logged yet."""
    if path_exists(spark, log_path):
        return spark.read.schema(schemas.SCORE_LOG).parquet(log_path)
    return spark.createDataFrame([], schemas.SCORE_LOG)


class MarkerWordScorer:
    """A deterministic stand-in scorer for tests and demonstrations; it is not a toxicity model.

    Each attribute is a saturating share of marker words among the word tokens.
    """

    # Marker words of the stand-in scorer, per attribute.
    MARKERS = {
        "toxicity": ("idiot", "stupid", "trash", "moron", "loser", "pathetic", "disgusting", "clown", "scum", "worthless"),
        "severe_toxicity": ("scum", "worthless", "disgusting"),
        "identity_attack": ("vermin", "subhuman"),
        "insult": ("idiot", "stupid", "moron", "loser", "clown"),
        "profanity": ("damn", "hell", "crap"),
        "threat": ("kill", "destroy", "hurt"),
    }

    def __call__(self, text: str) -> dict[str, float] | None:
        import re

        words = re.findall(r"[a-z']+", text.lower())
        if not words:
            return None
        out = {}
        for attr, markers in self.MARKERS.items():
            hits = sum(1 for w in words if w in markers)
            out[attr] = round(1.0 - math.exp(-8.0 * hits / len(words)), 6)
        return out


def marker_word_scorer() -> MarkerWordScorer:
    return MarkerWordScorer()


def scoring_progress_daily(items: DataFrame, score_log: DataFrame) -> DataFrame:
    """Per table and UTC day: stored rows, rows with stored scores, rows scored only in the log, and
    rows still pending, to follow a long scoring backfill.

    The log is reduced to one row per item (partial aggregates) before it is
    joined, so an item logged many times is no hot key.
    """
    flags = score_log.groupBy("item_id").agg(
        F.max((F.col("status") == F.lit(STATUS_SCORED)) & F.col("toxicity_scores").isNotNull()).alias("logged"),
        F.max(F.col("status").isin(STATUS_SCORED, STATUS_SKIPPED)).alias("settled"),
    )
    rows = scoring_text(items).select("item_id", "kind", F.to_date("created_at").alias("day"), "text", "toxicity_scores")
    joined = rows.join(flags, "item_id", "left")
    stored = F.col("toxicity_scores").isNotNull()
    return joined.groupBy("kind", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(stored).alias("n_stored"),
        F.count_if(~stored & F.coalesce(F.col("logged"), F.lit(False))).alias("n_logged"),
        F.count_if(~stored & F.col("text").isNotNull() & ~F.coalesce(F.col("settled"), F.lit(False))).alias("n_pending"),
    )
