"""Idempotent ingest of polled content into the stored tables.

Among polled versions of a key the earliest ``fetched_at`` wins, ties going to
the smaller ``data`` text.  The choice is a ``min`` over a struct, a partial
aggregate, so a key polled thousands of times is reduced map-side instead of
being gathered into one task.  Keys already stored are removed with an anti
join; when the stored table is laid out by day, it is first narrowed to the
days present in the batch, which prunes its partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.session import staged
from forumlens.sources.polls import board_thread_posts, submission_page_comments, submission_page_posts
from forumlens.sources.tables import TABLE_NAMES, StoredTables, append_rows, scan_or_empty, table_path


def first_versions(versions: DataFrame, key: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per key: the version with the earliest ``fetched_at``, then the smaller ``data``."""
    best = F.min(F.struct(F.col("fetched_at"), F.col("data"), *[F.col(c) for c in carry])).alias("v")
    picked = versions.groupBy(*key).agg(best)
    return picked.select(*key, F.col("v.fetched_at").alias("fetched_at"), F.col("v.data").alias("data"),
                         *[F.col(f"v.{c}").alias(c) for c in carry])


def append_new(existing: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``existing`` (the idempotent insert)."""
    known = existing.select(*key)
    if "day" in existing.columns:
        days = incoming.select(F.to_date("created_at").alias("day")).distinct()
        known = existing.join(days, "day", "left_semi").select(*key)
    return incoming.join(known, list(key), "left_anti")


def ingest_board_polls(raw: DataFrame, board_posts: DataFrame) -> DataFrame:
    """New board_posts rows from landed thread polls, one per key not yet stored."""
    key = list(schemas.TABLE_KEYS[schemas.KIND_BOARD_POST])
    posts = board_thread_posts(raw).filter(
        F.col("board_name").isNotNull() & F.col("thread_number").isNotNull()
        & F.col("post_number").isNotNull() & F.col("created_at").isNotNull()
    )
    firsts = first_versions(posts, key, carry=["thread_number"])
    new = append_new(board_posts, firsts, key)
    return new.select(
        "board_name", "thread_number", "post_number", "created_at", "data", F.to_date("created_at").alias("day")
    )


REDDIT_COLUMNS = ("kind", "subreddit", "post_id", "comment_id", "created_at", "author", "title", "data", "day")


def new_submissions(raw: DataFrame, submissions: DataFrame) -> DataFrame:
    key = list(schemas.TABLE_KEYS[schemas.KIND_SUBMISSION])
    subs = submission_page_posts(raw).filter(
        F.col("subreddit").isNotNull() & F.col("post_id").isNotNull() & F.col("created_at").isNotNull()
    )
    firsts = first_versions(subs, key, carry=["author", "title"])
    return append_new(submissions, firsts, key)


def new_comments(raw: DataFrame, comments: DataFrame) -> DataFrame:
    key = list(schemas.TABLE_KEYS[schemas.KIND_COMMENT])
    coms = submission_page_comments(raw).filter(
        F.col("subreddit").isNotNull() & F.col("post_id").isNotNull()
        & F.col("comment_id").isNotNull() & F.col("created_at").isNotNull()
    )
    firsts = first_versions(coms, key, carry=["subreddit"])
    return append_new(comments, firsts, key)


def ingest_reddit_polls(raw: DataFrame, submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """New submissions and comments from landed submission pages, tagged by ``kind``."""
    subs = new_submissions(raw, submissions).select(
        F.lit(schemas.KIND_SUBMISSION).alias("kind"), "subreddit", "post_id",
        F.lit(None).cast("string").alias("comment_id"), "created_at", "author", "title", "data",
    )
    coms = new_comments(raw, comments).select(
        F.lit(schemas.KIND_COMMENT).alias("kind"), "subreddit", "post_id", "comment_id", "created_at",
        F.lit(None).cast("string").alias("author"), F.lit(None).cast("string").alias("title"), "data",
    )
    return subs.unionByName(coms).withColumn("day", F.to_date("created_at"))


def stored_rows(new: DataFrame, kind: str, fetch_time: bool = False) -> DataFrame:
    """Ingest output in the stored layout of table ``kind``, with a NULL score column and, if asked, the fetch time."""
    schema = schemas.TABLE_SCHEMAS[kind]
    cols = []
    for f in schema.fields:
        if f.name in new.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    cols += [F.col("fetched_at")] if fetch_time else []
    return new.select(*cols, F.to_date("created_at").alias("day"))


def add_board_posts(spark: SparkSession, raw: DataFrame, tables_root: str, baseline: DataFrame | None = None) -> DataFrame:
    """Append the posts of ``raw`` that are new to the table under ``tables_root``, and return them in its layout.

    A missing table is created by day.  ``baseline`` holds posts stored elsewhere, which are not new either.
    """
    path = table_path(tables_root, TABLE_NAMES[schemas.KIND_BOARD_POST])
    new = ingest_board_polls(raw, scan_or_empty(spark, path, schemas.KIND_BOARD_POST))
    return _add(new, path, schemas.KIND_BOARD_POST, baseline)


def add_reddit_rows(spark: SparkSession, raw: DataFrame, tables_root: str,
                    baseline: StoredTables | None = None) -> tuple[DataFrame, DataFrame]:
    """``add_board_posts`` for the submissions and the comments of ``raw``."""
    spath = table_path(tables_root, TABLE_NAMES[schemas.KIND_SUBMISSION])
    cpath = table_path(tables_root, TABLE_NAMES[schemas.KIND_COMMENT])
    subs = new_submissions(raw, scan_or_empty(spark, spath, schemas.KIND_SUBMISSION))
    coms = new_comments(raw, scan_or_empty(spark, cpath, schemas.KIND_COMMENT))
    return (
        _add(subs, spath, schemas.KIND_SUBMISSION, baseline and baseline.submissions),
        _add(coms, cpath, schemas.KIND_COMMENT, baseline and baseline.comments),
    )


def _add(new: DataFrame, path: str, kind: str, baseline: DataFrame | None) -> DataFrame:
    if baseline is not None:
        new = append_new(baseline, new, schemas.TABLE_KEYS[kind])
    # Staged first, because the new rows are read from the table that they go to.
    rows = staged(stored_rows(new, kind), f"{kind}-ingest")
    append_rows(new.sparkSession, rows, path)
    return rows


def run_board_ingest(spark: SparkSession, raw: DataFrame, tables_root: str) -> int:
    """``add_board_posts``, returning the number of rows added; running it again over the same polls adds none."""
    return add_board_posts(spark, raw, tables_root).count()


def run_reddit_ingest(spark: SparkSession, raw: DataFrame, tables_root: str) -> tuple[int, int]:
    """``add_reddit_rows``, returning the numbers of submissions and comments added."""
    submissions, comments = add_reddit_rows(spark, raw, tables_root)
    return submissions.count(), comments.count()
