"""Streaming jobs run once over a data folder: every available file, then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens import schemas
from forumlens.operators.scoring import marker_word_scorer
from forumlens.plans.common import side, stored
from forumlens.session import scratch_path, use_utc
from forumlens.sources.fs import path_exists
from forumlens.sources.tables import table_path
from forumlens.streaming import dead_threads, fetch_tasks, ingest, scoring


def run_stream_ingest_polls(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base = scratch_path(spark, "stream-ingest")
    query = ingest.stream_ingest_polls(
        spark, table_path(root, "raw_polls"), f"{base}/tables", f"{base}/checkpoint",
        baseline=stored(spark, root), trigger="once",
    )
    query.awaitTermination()
    return ingest.read_ingested(spark, f"{base}/tables")


def run_stream_dead_threads(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base = scratch_path(spark, "stream-dead-threads")
    query = dead_threads.stream_dead_threads(
        spark, table_path(root, "raw_polls"), f"{base}/dead", f"{base}/checkpoint", trigger="once"
    )
    query.awaitTermination()
    if path_exists(spark, f"{base}/dead"):
        return spark.read.schema(dead_threads.OUTPUT_SCHEMA).parquet(f"{base}/dead")
    return spark.createDataFrame([], dead_threads.OUTPUT_SCHEMA)


def run_stream_fetch_tasks(spark: SparkSession, root: str) -> DataFrame:
    """What to fetch next after every listing poll of the data folder, which is in no particular order."""
    use_utc(spark)
    base = scratch_path(spark, "stream-fetch-tasks")
    query = fetch_tasks.stream_fetch_tasks(
        spark, table_path(root, "raw_polls"), f"{base}/tasks", f"{base}/checkpoint", trigger="once", max_files_per_trigger=None
    )
    query.awaitTermination()
    return fetch_tasks.read_fetch_tasks(spark, f"{base}/tasks")


def run_stream_scoring(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base = scratch_path(spark, "stream-scoring")
    log_path = f"{base}/score_log"
    query = scoring.stream_scoring(
        spark, root, log_path, f"{base}/checkpoint", marker_word_scorer,
        baseline_log=side(spark, root, "score_log"), trigger="once",
    )
    query.awaitTermination()
    if path_exists(spark, log_path):
        return spark.read.schema(schemas.SCORE_LOG).parquet(log_path)
    return spark.createDataFrame([], schemas.SCORE_LOG)
