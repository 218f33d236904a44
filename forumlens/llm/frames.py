"""Helpers shared by the corpus operators: text batches, row addresses, staged tables, label folds."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forumlens.session import scratch_path
from forumlens.sources.fs import remove_tree

PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
#: Bytes of text handled at a time inside a task; one longer text is a slice of its own.
SLICE_BYTES = 4 << 20

TextFunction = Callable[[list[str]], dict[str, Sequence]]


#: SQL for what tells the rows of a Parquet scan apart, identical ones too, in every job that reads the files.
ADDRESS_SQL = {"row_file": "xxhash64(_metadata.file_path)", "row_index": "_metadata.row_index"}


def address() -> list[Column]:
    """The address columns ``row_file`` and ``row_index`` of a Parquet scan."""
    return [F.expr(sql).alias(name) for name, sql in ADDRESS_SQL.items()]


def let_workers_import(spark: SparkSession) -> None:
    """Put this package on the Python path of workers that see the same disk as the driver.

    On a cluster the package is installed or sent along with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if PACKAGE_PARENT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, PACKAGE_PARENT])


def slices(batch: pa.RecordBatch, column: str = "text", budget: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``budget`` bytes of ``column`` at most."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    slot = np.cumsum(sizes, dtype=np.int64) // budget
    edges = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(edges, edges[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def map_texts(
    docs: DataFrame,
    make: Callable[[], TextFunction],
    fields: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[tuple[str, Column]] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """One row per document: ``doc_id``, the kept columns, and what the text function returns.

    ``make`` runs once per task and returns a function from a list of texts (null
    counts as empty) to columns named as in ``fields``, a DDL string.  It gets about ``slice_bytes`` of text at a time.  Only
    the id, the text and ``keep`` are read, so other columns of ``docs`` may have any name.
    """
    let_workers_import(docs.sparkSession)
    frame = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
        *(column.alias(name) for name, column in keep),
    )
    passed = [field for field in frame.schema.fields if field.name != "text"]
    made = StructType.fromDDL(fields).fields
    schema = StructType(passed + made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for part in slices(batch, budget=slice_bytes):
                out = compute([text or "" for text in part.column("text").to_pylist()])
                arrays = [part.column(field.name).cast(arrow.field(field.name).type) for field in passed]
                arrays += [pa.array(out[field.name], arrow.field(field.name).type) for field in made]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return frame.mapInArrow(run, schema)


def row_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """A record batch from tuples of values, which may be none."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)


#: Folders that ``stage`` has made in this process; who takes some from the list may remove them.
STAGED: list[str] = []


def stage(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back, which cuts its lineage."""
    spark = frame.sparkSession
    path = scratch_path(spark, purpose)
    STAGED.append(path)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def briefly_staged(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """A staged table that is removed at the end of the block."""
    table = stage(frame, purpose)
    path = STAGED.pop()
    try:
        yield table
    finally:
        remove_tree(frame.sparkSession, path)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let jobs that start in the block drop their shuffle files as they end, and not at some later garbage collection.

    Frames made in the block should be run once: Spark would repeat the dropped shuffles.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def addressable(docs: DataFrame, purpose: str) -> DataFrame:
    """The same rows as a Parquet scan, whose rows have lasting addresses; other frames are staged first."""
    try:
        docs.select(*address())
        return docs
    except AnalysisException:
        return stage(docs, purpose)


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of an addressable frame whose address is not in ``dropped``, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), *address())
    return rows.join(dropped.select("row_file", "row_index"), ["row_file", "row_index"], "left_anti").select("row.*")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels no model may learn from; a null id is in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def sample_by_label(labelled: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label value, chosen by a hash of ``key``.

    The share of each label follows from one count per label, so rare labels are kept whole.
    """
    counts = {row[0]: row[1] for row in labelled.groupBy(label).count().collect()}
    chosen = F.lit(False)
    scale = 1 << 30
    for value, count in counts.items():
        if value is not None:
            share = min(1.0, per_label / count)
            chosen = chosen | ((F.col(label) == value) & (F.pmod(F.xxhash64(key), F.lit(scale)) < int(share * scale)))
    return labelled.where(chosen)
