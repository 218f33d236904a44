"""Collection and scoring jobs over a data folder: poll parsing, ingest, snapshots, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators import collection, ingest, scoring, snapshots
from forumlens.operators.items import unify_items
from forumlens.operators.sample import capped_sample
from forumlens.plans.common import items, round_doubles, side, stored
from forumlens.session import scratch_path
from forumlens.sources import polls


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return side(spark, root, "raw_polls")


def run_unify_items(spark: SparkSession, root: str) -> DataFrame:
    t = stored(spark, root)
    return unify_items(t.board_posts, t.submissions, t.comments)


def run_board_listing_threads(spark: SparkSession, root: str) -> DataFrame:
    return polls.board_listing_threads(_raw(spark, root))


def run_board_thread_posts(spark: SparkSession, root: str) -> DataFrame:
    return polls.board_thread_posts(_raw(spark, root))


def run_community_listing_ids(spark: SparkSession, root: str) -> DataFrame:
    return polls.community_listing_ids(_raw(spark, root))


def run_submission_page_posts(spark: SparkSession, root: str) -> DataFrame:
    return polls.submission_page_posts(_raw(spark, root))


def run_submission_page_comments(spark: SparkSession, root: str) -> DataFrame:
    return polls.submission_page_comments(_raw(spark, root))


def run_dead_threads(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.dead_threads(_raw(spark, root))


def run_refresh_targets(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.refresh_targets(_raw(spark, root))


def run_ingest_board_polls(spark: SparkSession, root: str) -> DataFrame:
    """Add polled posts that the data folder has not stored to a table of this run, laid out by day; returns them."""
    target = scratch_path(spark, "board-ingest")
    new = ingest.add_board_posts(spark, _raw(spark, root), target, stored(spark, root).board_posts)
    return new.drop("toxicity_scores")


def run_ingest_reddit_polls(spark: SparkSession, root: str) -> DataFrame:
    """Add polled submissions and comments as ``run_ingest_board_polls`` does; returns both, tagged by ``kind``."""
    target = scratch_path(spark, "reddit-ingest")
    subs, coms = ingest.add_reddit_rows(spark, _raw(spark, root), target, stored(spark, root))
    subs, coms = subs.withColumn("kind", F.lit(schemas.KIND_SUBMISSION)), coms.withColumn("kind", F.lit(schemas.KIND_COMMENT))
    return subs.unionByName(coms, allowMissingColumns=True).select(*ingest.REDDIT_COLUMNS)


def run_pending_scoring(spark: SparkSession, root: str) -> DataFrame:
    return scoring.pending_scoring(items(spark, root), side(spark, root, "score_log"))


def run_scoring_backlog(spark: SparkSession, root: str) -> DataFrame:
    return round_doubles(scoring.scoring_backlog(items(spark, root), side(spark, root, "score_log")))


def run_score_pending_items(spark: SparkSession, root: str) -> DataFrame:
    """Score what the data folder's log has not settled, log the results for this run, and return them."""
    log_path = f"{scratch_path(spark, 'score-log')}/score_log"
    return scoring.run_scoring(spark, items(spark, root), side(spark, root, "score_log"), log_path, scoring.marker_word_scorer)


def run_score_from_stored_responses(spark: SparkSession, root: str) -> DataFrame:
    """Score pending items from the data folder's stored classifier replies, log the results for this run, and return them."""
    log_path = f"{scratch_path(spark, 'response-log')}/score_log"
    responses = side(spark, root, "classifier_responses")
    return scoring.run_response_scoring(spark, items(spark, root), responses, log_path, side(spark, root, "score_log"))


def run_first_collection(spark: SparkSession, root: str) -> DataFrame:
    """Create the stored tables of this run from the data folder's polls alone, and report what their days hold."""
    return collection.run_first_collection(spark, _raw(spark, root), scratch_path(spark, "first-collection"))


def run_merge_scores(spark: SparkSession, root: str) -> DataFrame:
    return scoring.merge_scores(items(spark, root), side(spark, root, "score_log"))


def run_flatten_score_responses(spark: SparkSession, root: str) -> DataFrame:
    return scoring.flatten_score_responses(side(spark, root, "classifier_responses"))


def run_capped_sample(spark: SparkSession, root: str) -> DataFrame:
    return capped_sample(items(spark, root))


def run_scoring_progress_daily(spark: SparkSession, root: str) -> DataFrame:
    return scoring.scoring_progress_daily(items(spark, root), side(spark, root, "score_log"))
