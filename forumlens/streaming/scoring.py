"""Incremental scoring of newly stored rows.

The three stored tables are read as file streams and unified; each micro-batch
is scored exactly like the batch job, against the score log as it stands, and
its results are appended to the log slice by slice before the batch commits.  A
restart resumes from the checkpoint; the anti join against the log keeps a replayed
batch from logging an item twice.  Items that failed are left for a batch rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators.items import unify_items
from forumlens.operators.scoring import (
    SLICE_ITEMS,
    STATUS_SKIPPED,
    ScorerFactory,
    log_in_slices,
    pending_scoring,
    scan_or_empty_log,
    score_pending,
)
from forumlens.sources.tables import TABLE_NAMES, table_path
from forumlens.streaming.sources import read_parquet_stream, start_trigger

#: Bytes of new files that a micro-batch takes from each table.
BATCH_BYTES = 64 << 20


def _done(spark: SparkSession, log_path: str, baseline_log: DataFrame | None) -> DataFrame:
    """``item_id`` and ``status`` of what is not to be scored again.

    Whatever the stream's own log holds is done, failures too: a replayed batch must not log them again.
    """
    own = scan_or_empty_log(spark, log_path).select("item_id", F.lit(STATUS_SKIPPED).alias("status"))
    return own if baseline_log is None else own.unionByName(baseline_log.select("item_id", "status"))


def stream_scoring(spark: SparkSession, tables_root: str, log_path: str, checkpoint: str, scorer_factory: ScorerFactory,
                   baseline_log: DataFrame | None = None, trigger: str = "5 minutes", max_files_per_trigger: int | None = None,
                   slice_items: int = SLICE_ITEMS):
    """Start the scoring stream over the stored tables under ``tables_root``; results go to ``log_path``.

    A micro-batch takes about ``BATCH_BYTES`` of new files from each table, so many small files do not make many batches;
    ``max_files_per_trigger`` bounds it by their number instead.  It is scored and logged in slices of about ``slice_items``.
    """
    streams = [
        read_parquet_stream(spark, table_path(tables_root, TABLE_NAMES[k]), schemas.TABLE_SCHEMAS[k], max_files_per_trigger,
                            None if max_files_per_trigger else BATCH_BYTES)
        for k in schemas.KINDS
    ]
    items = unify_items(*streams)

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = _done(spark, log_path, baseline_log).join(batch.select("item_id"), "item_id", "left_semi")
        pending = pending_scoring(batch, done, max_chars=None)
        log_in_slices(spark, pending, log_path, lambda waiting: score_pending(waiting, scorer_factory), slice_items)

    writer = items.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return start_trigger(writer, trigger).start()
