"""Dead threads across a stream of board listing snapshots.

State per board is the last snapshot's time and thread set, kept by
``applyInPandasWithState`` in the checkpointed state store.  Rows of a
micro-batch are grouped by board, ordered by ``fetched_at``; exact repeats merge
into one snapshot, and a snapshot not newer than the state is ignored.  The
group handed to pandas holds one board's listings of one micro-batch, which
the trigger's file limit bounds.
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
from forumlens.sources.polls import FEED_BOARD_LISTING, listing_thread_numbers
from forumlens.streaming.sources import read_parquet_stream, start_trigger

# The state function runs inside Python workers; ship it by value so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = "community string, fetched_at timestamp, thread_number bigint"
# Times are epoch microseconds here, so that nothing depends on a worker's time zone.
FOUND_SCHEMA = "community string, at_micros bigint, thread_number bigint"
STATE_SCHEMA = "last_at bigint, threads array<bigint>"


def listing_sets(raw: DataFrame) -> DataFrame:
    """``(community, at_micros, threads)`` per landed board listing row; one without a time is no snapshot."""
    listings = raw.filter((F.col("feed") == F.lit(FEED_BOARD_LISTING)) & F.col("fetched_at").isNotNull())
    return listings.select(
        "community", F.unix_micros("fetched_at").alias("at_micros"), listing_thread_numbers(F.col("payload")).alias("threads")
    )


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (community,) = key
    last_at, last = (None, None)
    if state.exists:
        last_at, threads = state.get
        last = set(int(t) for t in threads)
    frames = list(batches)
    rows = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=["at_micros", "threads"])
    snapshots: dict[int, set[int]] = {}
    for micros, threads in zip(rows["at_micros"], rows["threads"]):
        snapshots.setdefault(int(micros), set()).update(int(t) for t in (threads if threads is not None else []))
    out_at, out_no = [], []
    for micros in sorted(snapshots):
        if last_at is not None and micros <= last_at:
            continue
        current = snapshots[micros]
        if last is not None:
            for t in sorted(last - current):
                out_at.append(micros)
                out_no.append(t)
        last_at, last = micros, current
    if last_at is not None:
        state.update((last_at, sorted(last)))
    yield pd.DataFrame({"community": [community] * len(out_no), "at_micros": out_at, "thread_number": out_no})


def dead_thread_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming frame of dead threads per snapshot, from a stream of landed polls."""
    found = (
        listing_sets(raw_stream)
        .groupBy("community")
        .applyInPandasWithState(_advance, FOUND_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    )
    return found.select("community", F.timestamp_micros("at_micros").alias("fetched_at"), "thread_number")


# Landed files per micro-batch by default; it bounds the listings one board hands to pandas.
DEFAULT_FILES_PER_TRIGGER = 64


def stream_dead_threads(spark: SparkSession, raw_path: str, out_path: str, checkpoint: str,
                        trigger: str = "5 minutes", max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER):
    """Start the stream; dead threads are appended to the Parquet side table at ``out_path``.

    A run-once trigger still takes at most ``max_files_per_trigger`` files per
    micro-batch, so a long backlog is worked off in bounded batches.
    """
    raw = read_parquet_stream(spark, raw_path, schemas.RAW_POLLS, max_files_per_trigger)
    writer = (
        dead_thread_stream(raw).writeStream.format("parquet").option("path", out_path)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    return start_trigger(writer, trigger).start()
