"""Thread lifecycle from board listing snapshots: dead threads and refresh targets.

Each snapshot is paired with the board's previous one by a window over the
snapshot keys only (one small row per fetch); the thread sets are compared with
equi-joins on ``(community, fetched_at, thread_number)``, so no set is gathered
into one task.  An empty or unparsable snapshot is an empty set, so every
thread of the one before it is dead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.sources.polls import board_listing_threads, listing_snapshots


def previous_snapshots(raw: DataFrame) -> DataFrame:
    """``(community, fetched_at, prev_at)`` for every snapshot after a board's first."""
    keys = listing_snapshots(raw)
    prev = F.lag("fetched_at").over(Window.partitionBy("community").orderBy("fetched_at"))
    return keys.withColumn("prev_at", prev).filter(F.col("prev_at").isNotNull())


def dead_threads(raw: DataFrame) -> DataFrame:
    """Threads in the board's previous snapshot and missing from this one."""
    threads = board_listing_threads(raw)
    before = previous_snapshots(raw).join(
        threads.withColumnRenamed("fetched_at", "prev_at"), ["community", "prev_at"]
    )
    return before.join(threads, ["community", "fetched_at", "thread_number"], "left_anti").select(
        "community", "fetched_at", "thread_number"
    )


def refresh_targets(raw: DataFrame) -> DataFrame:
    """Per snapshot, its own threads plus the ones that just vanished (``is_dead``)."""
    current = board_listing_threads(raw).withColumn("is_dead", F.lit(False))
    dead = dead_threads(raw).withColumn("is_dead", F.lit(True))
    return current.unionByName(dead)
