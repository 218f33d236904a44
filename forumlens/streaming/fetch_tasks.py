"""What to fetch next, from a stream of listing polls of both platforms.

A board listing asks for every thread that it shows and once more for those that have just vanished, so the stream has to remember
each board's last snapshot.  That state is kept by board and thread bucket: a listing is dealt out to all buckets of its board, and
a busy board's threads are spread over as many tasks.  A community listing needs no memory; its tasks pass through.

The result does not depend on how polls fall into micro-batches.  The sink may hold a task twice, when a poll is repeated later
or its snapshot arrives in pieces; ``read_fetch_tasks`` gives each task once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from forumlens import schemas
from forumlens.operators.snapshots import refresh_targets
from forumlens.sources import polls
from forumlens.streaming.sources import read_parquet_stream, start_trigger

# The state function runs inside Python workers; ship it by value so the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: State groups that a board's threads are dealt out to.
THREAD_BUCKETS = 16
LISTED, VANISHED, NEXT_PAGE = "listed", "vanished", "next_page"
TASKS_SCHEMA = "community string, fetched_at timestamp, task_feed string, resource_id string, reason string"
# Times are epoch microseconds here, so that nothing depends on a worker's time zone.
FOUND_SCHEMA = "community string, at_micros bigint, task_feed string, resource_id string, reason string"
STATE_SCHEMA = "last_at bigint, threads array<bigint>"


def listing_parts(raw: DataFrame, buckets: int = THREAD_BUCKETS) -> DataFrame:
    """Listing polls by state group: ``community, bucket, at_micros, threads, posts, next_page``.

    A board listing has a row for each bucket, also where it shows no thread of it; ``threads`` is null for community listings.
    """
    is_board = F.col("feed") == polls.FEED_BOARD_LISTING
    listings = raw.where(F.col("feed").isin(polls.FEED_BOARD_LISTING, polls.FEED_COMMUNITY_LISTING) & F.col("fetched_at").isNotNull())
    page = polls.community_listing(F.when(~is_board, F.col("payload")))
    rows = listings.select(
        "community", F.unix_micros("fetched_at").alias("at_micros"),
        F.when(is_board, polls.listing_thread_numbers(F.col("payload"))).alias("all_threads"),
        F.transform(page["children"], lambda child: child["data"]["id"]).alias("posts"), page["after"].alias("next_page"),
    )
    community_bucket = F.array(F.pmod(F.xxhash64("at_micros"), F.lit(buckets)))
    every_bucket = F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint"))
    rows = rows.withColumn("bucket", F.explode(F.when(F.col("all_threads").isNull(), community_bucket).otherwise(every_bucket)))
    threads = F.filter("all_threads", lambda number: F.pmod(number, F.lit(buckets)) == F.col("bucket"))
    return rows.select("community", "bucket", "at_micros", threads.alias("threads"), "posts", "next_page")


def _tasks(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    community = key[0]
    last_at, last = None, set()
    if state.exists:
        last_at, threads = state.get
        last = {int(number) for number in threads}
    snapshots: dict[int, set[int]] = {}
    found = []
    for rows in batches:
        for at, threads, posts, next_page in zip(rows["at_micros"], rows["threads"], rows["posts"], rows["next_page"]):
            if threads is not None:
                snapshots.setdefault(int(at), set()).update(int(number) for number in threads)
                continue
            found += [(int(at), "submission_page", post, "listed") for post in (posts if posts is not None else ()) if post]
            if next_page:
                found.append((int(at), "community_listing", next_page, "next_page"))
    for at in sorted(snapshots):
        shown = snapshots[at]
        if last_at is not None and at < last_at:
            continue
        if at == last_at:
            # More of the last snapshot, or a repeat of it.
            shown = shown | last
        elif last_at is not None:
            found += [(at, "board_thread", str(number), "vanished") for number in last - shown]
        found += [(at, "board_thread", str(number), "listed") for number in (shown - last if at == last_at else shown)]
        last_at, last = at, shown
    if last_at is not None:
        state.update((last_at, sorted(last)))
    out = pd.DataFrame(found, columns=["at_micros", "task_feed", "resource_id", "reason"])
    out.insert(0, "community", community)
    yield out


def fetch_task_stream(raw_stream: DataFrame, buckets: int = THREAD_BUCKETS) -> DataFrame:
    """The stream of fetch tasks from a stream of landed polls."""
    parts = listing_parts(raw_stream, buckets).groupBy("community", "bucket")
    found = parts.applyInPandasWithState(_tasks, FOUND_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return found.select("community", F.timestamp_micros("at_micros").alias("fetched_at"), "task_feed", "resource_id", "reason")


def stream_fetch_tasks(spark: SparkSession, raw_path: str, out_path: str, checkpoint: str, trigger: str = "5 minutes",
                       max_files_per_trigger: int | None = 64, buckets: int = THREAD_BUCKETS):
    """Start the stream; tasks are appended to the Parquet table at ``out_path``.

    Each board's listings must land in the order of their fetch times.  Where they don't, as in a table that is read whole, None for
    ``max_files_per_trigger`` puts all that is there into one micro-batch, which orders them.
    """
    raw = read_parquet_stream(spark, raw_path, schemas.RAW_POLLS, max_files_per_trigger)
    tasks = fetch_task_stream(raw, buckets)
    writer = tasks.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append")
    return start_trigger(writer, trigger).start()


def each_once(tasks: DataFrame) -> DataFrame:
    """Every task once; a thread that part of a snapshot shows has not vanished."""
    key = ["community", "fetched_at", "task_feed", "resource_id"]
    return tasks.groupBy(*key).agg(F.min("reason").alias("reason"))


def read_fetch_tasks(spark: SparkSession, out_path: str) -> DataFrame:
    """The tasks that the stream has written so far, each once."""
    return each_once(spark.read.schema(TASKS_SCHEMA).parquet(out_path))


def fetch_tasks(raw: DataFrame) -> DataFrame:
    """The same tasks from a table of landed polls, without a stream."""
    threads = refresh_targets(raw).select(
        "community", "fetched_at", F.lit(polls.FEED_BOARD_THREAD).alias("task_feed"), F.col("thread_number").cast("string").alias("resource_id"),
        F.when(F.col("is_dead"), VANISHED).otherwise(LISTED).alias("reason"),
    )
    pages = raw.where(F.col("feed") == polls.FEED_COMMUNITY_LISTING).select("community", "fetched_at", polls.community_listing(F.col("payload")).alias("page"))
    task = lambda feed, resource, reason: F.struct(F.lit(feed).alias("task_feed"), resource.alias("resource_id"), F.lit(reason).alias("reason"))
    posts = F.transform(F.coalesce("page.children", F.array().cast(polls.LISTING_CHILDREN)), lambda c: task(polls.FEED_SUBMISSION_PAGE, c["data"]["id"], LISTED))
    onward = F.array(task(polls.FEED_COMMUNITY_LISTING, F.col("page.after"), NEXT_PAGE))
    listed = pages.select("community", "fetched_at", F.inline(F.concat(posts, onward))).where("resource_id != ''")
    return each_once(threads.unionByName(listed))
