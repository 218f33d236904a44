"""Continuous ingest of landed polls into the three stored tables.

Each micro-batch is parsed exactly like the batch ingest, reduced to the first
version per key, and merged into day-partitioned target tables:

* keys already stored, before the stream or by it, are not stored again;
* keys new to the target are appended;
* a version of a key the stream stored earlier that was fetched earlier still
  (polls can land out of order) is appended to a small table beside the target,
  from which readers take it.

Files are only ever added, so a stop at any point loses nothing, and batch and
stream ingest can take turns on the same tables.  Stream-written rows keep their
``fetched_at`` for the comparison; rows without one are never replaced.
Lateness is unlimited: there is no watermark, because correctness comes from the
key comparison, and every key includes the creation time.  Replaying a batch
after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens import schemas
from forumlens.operators.ingest import append_new, first_versions, stored_rows
from forumlens.session import staged
from forumlens.sources.fs import path_exists
from forumlens.sources.polls import board_thread_posts, submission_page_comments, submission_page_posts
from forumlens.sources.tables import TABLE_NAMES, StoredTables, append_rows, earlier_versions_path, scan_first_versions, table_path, utc_day
from forumlens.streaming.sources import read_parquet_stream, start_trigger


def _versions(batch: DataFrame, kind: str) -> DataFrame:
    key = list(schemas.TABLE_KEYS[kind])
    if kind == schemas.KIND_BOARD_POST:
        rows, carry = board_thread_posts(batch), ["thread_number"]
    elif kind == schemas.KIND_SUBMISSION:
        rows, carry = submission_page_posts(batch), ["author", "title"]
    else:
        rows, carry = submission_page_comments(batch), ["subreddit"]
    for k in key + (["subreddit"] if kind != schemas.KIND_BOARD_POST else ["board_name"]):
        rows = rows.filter(F.col(k).isNotNull())
    return first_versions(rows, key, carry)


def rows_of_same_days(table: DataFrame, versions: DataFrame) -> DataFrame:
    """The stored rows created on the days of ``versions``: the only ones that can have the same keys.

    A table laid out by day is read on those days alone; others skip row groups outside the days' range.
    """
    days = sorted(row[0] for row in versions.select(utc_day(F.col("created_at"))).distinct().collect())  # those of one micro-batch
    if not days:
        return table.where("false")
    created = F.col("created_at")
    table = table.where((created >= F.lit(days[0]).cast("timestamp")) & (created < F.lit(days[-1] + timedelta(days=1)).cast("timestamp")))
    return table.where(F.col("day").isin(days)) if "day" in table.columns else table


def merge_batch(spark: SparkSession, batch: DataFrame, kind: str, target: str, baseline: DataFrame | None) -> None:
    """Merge one micro-batch's versions of ``kind`` into the target table at ``target``."""
    key = list(schemas.TABLE_KEYS[kind])
    fetched = T.StructField("fetched_at", T.TimestampType())
    versions = staged(stored_rows(_versions(batch, kind), kind, fetch_time=True), f"stream-{kind}")
    if baseline is not None:
        versions = staged(append_new(rows_of_same_days(baseline, versions), versions, key), f"stream-new-{kind}")
    if not path_exists(spark, target):
        append_rows(spark, versions, target)
        return
    stored = spark.read.schema(T.StructType([*schemas.TABLE_SCHEMAS[kind].fields, fetched])).parquet(target)
    if "day" in stored.columns:
        stored = stored.join(versions.select("day").distinct(), "day", "left_semi")
    known = stored.select(*key, F.col("fetched_at").alias("stored_at"), F.col("data").alias("stored_data"), F.lit(True).alias("found"))
    met = versions.join(known, key, "left")
    earlier = met.where("stored_at is not null and struct(fetched_at, data) < struct(stored_at, stored_data)")
    earlier = earlier.select(*versions.columns)
    if not earlier.isEmpty():
        append_rows(spark, earlier, earlier_versions_path(target))
    append_rows(spark, met.where("found is null").select(*versions.columns), target)


# Landed files per micro-batch by default, so a backlog is merged in bounded batches.
DEFAULT_FILES_PER_TRIGGER = 64


def stream_ingest_polls(spark: SparkSession, raw_path: str, target_root: str, checkpoint: str,
                        baseline: StoredTables | None = None, trigger: str = "5 minutes",
                        max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER):
    """Start the ingest stream from landed polls under ``raw_path`` into tables under ``target_root``."""
    raw = read_parquet_stream(spark, raw_path, schemas.RAW_POLLS, max_files_per_trigger)
    base = {}
    if baseline is not None:
        base = {
            schemas.KIND_BOARD_POST: baseline.board_posts,
            schemas.KIND_SUBMISSION: baseline.submissions,
            schemas.KIND_COMMENT: baseline.comments,
        }

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for kind in schemas.KINDS:
                merge_batch(spark, batch, kind, table_path(target_root, TABLE_NAMES[kind]), base.get(kind))
        finally:
            batch.unpersist()

    writer = raw.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return start_trigger(writer, trigger).start()


def read_ingested(spark: SparkSession, target_root: str, kinds: Sequence[str] = schemas.KINDS) -> DataFrame:
    """The rows the stream stored: ``(kind, community, thread_id, local_id, created_at, data)``."""
    parts = []
    for kind in kinds:
        path = table_path(target_root, TABLE_NAMES[kind])
        if not path_exists(spark, path):
            continue
        df = scan_first_versions(spark, path, kind)
        if kind == schemas.KIND_BOARD_POST:
            sel = [F.col("board_name").alias("community"), F.col("thread_number").cast("string").alias("thread_id"),
                   F.col("post_number").cast("string").alias("local_id")]
        elif kind == schemas.KIND_SUBMISSION:
            sel = [F.col("subreddit").alias("community"), F.col("post_id").alias("thread_id"), F.col("post_id").alias("local_id")]
        else:
            sel = [F.col("subreddit").alias("community"), F.col("post_id").alias("thread_id"), F.col("comment_id").alias("local_id")]
        parts.append(df.select(F.lit(kind).alias("kind"), *sel, "created_at", "data"))
    if not parts:
        return spark.createDataFrame([], "kind string, community string, thread_id string, local_id string, created_at timestamp, data string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
