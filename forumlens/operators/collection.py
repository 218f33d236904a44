"""A collection that starts from nothing: stored tables created from landed polls, unusable responses set aside, and a first report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators.ingest import add_board_posts, add_reddit_rows
from forumlens.session import staged
from forumlens.sources import polls
from forumlens.sources.fs import path_exists
from forumlens.sources.tables import TABLE_NAMES, scan_or_empty, table_path

#: The table of responses that gave no content, beside the stored tables.
UNUSABLE = "unusable_responses"
UNUSABLE_KEY = ["feed", "community", "resource_id", "fetched_at"]


def unusable_responses(raw: DataFrame) -> DataFrame:
    """``(feed, community, resource_id, fetched_at)`` of thread and submission polls that lack the expected structure."""
    unread = (F.col("feed") == polls.FEED_BOARD_THREAD) & polls.thread_posts(F.col("payload")).isNull()
    unread |= (F.col("feed") == polls.FEED_SUBMISSION_PAGE) & polls.page_children(F.col("payload"), 0).isNull()
    return raw.where(unread).select(*UNUSABLE_KEY).distinct()


def set_aside(spark: SparkSession, raw: DataFrame, tables_root: str) -> None:
    """Add the unusable responses of ``raw`` to their table under ``tables_root``, each once."""
    path, found = f"{tables_root.rstrip('/')}/{UNUSABLE}.parquet", unusable_responses(raw)
    if path_exists(spark, path):
        known = spark.read.schema(found.schema).parquet(path)
        match = [found[name].eqNullSafe(known[name]) for name in UNUSABLE_KEY]
        found = found.join(known, match, "left_anti")
    # Staged first, because the table that they go to is read for them.
    staged(found, "unusable").write.mode("append").parquet(path)


def canonical_json(data: str) -> F.Column:
    """JSON text without regard to white space and the order of keys; text that isn't JSON stays as it is."""
    return F.coalesce(F.to_json(F.try_parse_json(data)), F.col(data))


def edited_keys(versions: DataFrame, key: list[str]) -> DataFrame:
    """The keys whose polled versions differ in content."""
    digest = F.md5(canonical_json("data"))
    return versions.groupBy(*key).agg((F.min(digest) < F.max(digest)).alias("edited")).where("edited")


def collection_report(spark: SparkSession, raw: DataFrame, tables_root: str) -> DataFrame:
    """``(kind, community, day, n_rows, n_edited)`` of the stored tables: rows by UTC day, and those that ``raw`` holds in several versions."""
    versions = {
        schemas.KIND_BOARD_POST: polls.board_thread_posts(raw),
        schemas.KIND_SUBMISSION: polls.submission_page_posts(raw),
        schemas.KIND_COMMENT: polls.submission_page_comments(raw),
    }
    parts = []
    for kind, polled in versions.items():
        key = list(schemas.TABLE_KEYS[kind])
        stored = scan_or_empty(spark, table_path(tables_root, TABLE_NAMES[kind]), kind)
        community = "board_name" if kind == schemas.KIND_BOARD_POST else "subreddit"
        rows = stored.select(*key, F.col(community).alias("community")).join(edited_keys(polled, key), key, "left")
        parts.append(
            rows.groupBy(F.lit(kind).alias("kind"), "community", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("edited").alias("n_edited"))
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_first_collection(spark: SparkSession, raw: DataFrame, tables_root: str) -> DataFrame:
    """Store the content of ``raw`` under ``tables_root``, creating the tables by UTC day, and report what they hold.

    Per key the version fetched first is stored.  Responses without the expected structure go to a table of their own and
    stop nothing.  Running again over the same polls adds nothing.
    """
    add_board_posts(spark, raw, tables_root)
    add_reddit_rows(spark, raw, tables_root)
    set_aside(spark, raw, tables_root)
    return collection_report(spark, raw, tables_root)
