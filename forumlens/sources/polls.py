"""Landed poll responses: one row per fetch, parsed into listings, posts and comments.

Community and thread or post id come from the request envelope, not the
payload.  Unparsable payloads (NULL, truncated JSON, error bodies, 404s) yield
nothing and never stop a job.  Each post or comment object is kept whole as
JSON text in ``data``; it is re-serialised by the parser, so it equals the
fetched object when both are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED_BOARD_LISTING = "board_listing"
FEED_BOARD_THREAD = "board_thread"
FEED_COMMUNITY_LISTING = "community_listing"
FEED_SUBMISSION_PAGE = "submission_page"

_LISTING_PAGES = "array<struct<threads: array<struct<no: bigint>>>>"
_THREAD = "struct<posts: array<string>>"
_POST_FIELDS = "struct<no: bigint, time: double>"
LISTING_CHILDREN = "array<struct<data: struct<id: string>>>"
_COMMUNITY_LISTING = f"struct<data: struct<after: string, children: {LISTING_CHILDREN}>>"
_PAGE_ELEMENT = "struct<data: struct<children: array<struct<kind: string, data: string>>>>"
_SUBMISSION_FIELDS = "struct<author: string, title: string, created_utc: double>"
_COMMENT_FIELDS = "struct<id: string, created_utc: double>"


def _feed(raw: DataFrame, feed: str) -> DataFrame:
    return raw.filter(F.col("feed") == F.lit(feed))


def listing_thread_numbers(payload) -> "F.Column":
    """Thread numbers over all pages of a listing payload; empty when it is not a page array.

    ``from_json`` would read a bare object as a one-page array, so the payload
    must open with ``[``.
    """
    pages = F.when(payload.rlike(r"^\s*\["), F.from_json(payload, _LISTING_PAGES))
    per_page = F.transform(
        F.coalesce(pages, F.array().cast(_LISTING_PAGES)),
        lambda p: F.transform(F.coalesce(p.getField("threads"), F.array().cast("array<struct<no: bigint>>")), lambda t: t.getField("no")),
    )
    return F.filter(F.flatten(per_page), lambda n: n.isNotNull())


def board_listing_threads(raw: DataFrame) -> DataFrame:
    """One row per distinct ``(community, fetched_at, thread_number)`` of board listings."""
    return (
        _feed(raw, FEED_BOARD_LISTING)
        .select("community", "fetched_at", F.explode(listing_thread_numbers(F.col("payload"))).alias("thread_number"))
        .distinct()
    )


def listing_snapshots(raw: DataFrame) -> DataFrame:
    """One row per board listing snapshot ``(community, fetched_at)``, empty ones included."""
    return _feed(raw, FEED_BOARD_LISTING).select("community", "fetched_at").distinct()


def thread_posts(payload) -> "F.Column":
    """The post objects of a thread payload as JSON texts; null where it is no thread."""
    return F.from_json(payload, _THREAD).getField("posts")


def board_thread_posts(raw: DataFrame) -> DataFrame:
    """One row per raw thread poll and post element, before any deduplication."""
    rows = _feed(raw, FEED_BOARD_THREAD).select(
        "community", "resource_id", "fetched_at", thread_posts(F.col("payload")).alias("posts")
    )
    posts = rows.select(
        "community", "resource_id", "fetched_at", F.explode("posts").alias("data")
    ).withColumn("f", F.from_json("data", _POST_FIELDS))
    return posts.select(
        F.col("community").alias("board_name"),
        F.col("resource_id").try_cast("bigint").alias("thread_number"),
        F.col("f.no").alias("post_number"),
        F.timestamp_seconds(F.col("f.time")).alias("created_at"),
        "data",
        "fetched_at",
    )


def community_listing(payload) -> "F.Column":
    """``after`` and ``children`` of a community listing payload; null where it has no data object."""
    return F.from_json(payload, _COMMUNITY_LISTING).getField("data")


def community_listing_ids(raw: DataFrame) -> DataFrame:
    """Submission ids and the next-page cursor from community listing polls."""
    rows = _feed(raw, FEED_COMMUNITY_LISTING).select(
        "community", "fetched_at", community_listing(F.col("payload")).alias("d")
    ).filter(F.col("d").isNotNull())
    children = rows.select(
        "community", "fetched_at", F.col("d.after").alias("next_after"), F.explode("d.children").alias("c")
    )
    pid = F.col("c.data.id")
    return children.filter(pid.isNotNull() & (pid != F.lit(""))).select(
        "community", "fetched_at", pid.alias("post_id"), "next_after"
    )


def page_children(payload, element: int) -> "F.Column":
    """The children of one element of a submission page; null where the page lacks it."""
    return F.from_json(F.get(F.from_json(payload, "array<string>"), element), _PAGE_ELEMENT)["data"]["children"]


def _page_children(raw: DataFrame, element: int) -> DataFrame:
    return _feed(raw, FEED_SUBMISSION_PAGE).select(
        "community", "resource_id", "fetched_at", page_children(F.col("payload"), element).alias("children")
    )


def submission_page_posts(raw: DataFrame) -> DataFrame:
    """The submission of each polled page (first child of element 0), before deduplication."""
    rows = _page_children(raw, 0)
    first = F.get(F.col("children"), 0)
    subs = rows.select("community", "resource_id", "fetched_at", first.getField("data").alias("data")).filter(
        F.col("data").isNotNull()
    )
    f = F.from_json("data", _SUBMISSION_FIELDS)
    return subs.withColumn("f", f).select(
        F.col("community").alias("subreddit"),
        F.col("resource_id").alias("post_id"),
        F.timestamp_seconds(F.col("f.created_utc")).alias("created_at"),
        F.col("f.author").alias("author"),
        F.col("f.title").alias("title"),
        "data",
        "fetched_at",
    )


def submission_page_comments(raw: DataFrame) -> DataFrame:
    """Top-level comments (kind 't1' children of element 1) of each polled page."""
    rows = _page_children(raw, 1)
    kids = rows.select("community", "resource_id", "fetched_at", F.explode("children").alias("c")).filter(
        (F.col("c.kind") == F.lit("t1")) & F.col("c.data").isNotNull()
    )
    f = F.from_json(F.col("c.data"), _COMMENT_FIELDS)
    return kids.withColumn("f", f).select(
        F.col("community").alias("subreddit"),
        F.col("resource_id").alias("post_id"),
        F.col("f.id").alias("comment_id"),
        F.timestamp_seconds(F.col("f.created_utc")).alias("created_at"),
        F.col("c.data").alias("data"),
        "fetched_at",
    )
