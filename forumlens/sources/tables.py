"""Stored tables: declared-schema scans, additive score column, day layout.

A stored table lives at ``<root>/<name>.parquet`` (a file or a folder of parts,
optionally partitioned by ``day``).  Reads always declare the schema, so files
written before scoring existed read back with a NULL ``toxicity_scores``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens import schemas
from forumlens.sources.fs import is_file, path_exists

# File names of the tables in a data folder.
TABLE_NAMES = {
    schemas.KIND_BOARD_POST: "board_posts",
    schemas.KIND_SUBMISSION: "submissions",
    schemas.KIND_COMMENT: "post_comments",
}

SIDE_TABLES = {
    "raw_polls": schemas.RAW_POLLS,
    "classifier_responses": schemas.CLASSIFIER_RESPONSES,
    "score_log": schemas.SCORE_LOG,
    "lexicon": schemas.LEXICON,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<name>.parquet`` or a bare folder."""
    root = root.rstrip("/")
    bare = f"{root}/{name}"
    if "://" not in root and not os.path.exists(f"{bare}.parquet") and os.path.isdir(bare):
        return bare
    return f"{bare}.parquet"


def _read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def scan_table(spark: SparkSession, location: str, kind: str) -> DataFrame:
    """Read stored table ``kind`` from ``location`` with its declared schema.

    Columns missing from old files, such as the score column, read as NULL.
    A ``day`` partition column, when the table is laid out by day, is kept so
    that filters on it prune partitions.
    """
    schema = schemas.TABLE_SCHEMAS[kind]
    df = spark.read.schema(schema).parquet(location)
    cols = [F.col(f.name) for f in schema.fields]
    if "day" in df.columns:
        cols.append(F.col("day"))
    return df.select(*cols)


def scan_side_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one of the side tables (raw polls, classifier responses, score log, lexicon)."""
    return _read_declared(spark, location, SIDE_TABLES[name])


def ensure_score_column(df: DataFrame) -> DataFrame:
    """Add a NULL ``toxicity_scores`` column to frames written before scoring existed."""
    if "toxicity_scores" in df.columns:
        return df
    return df.withColumn("toxicity_scores", F.lit(None).cast(schemas.SCORES))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(ts)


def write_time_partitioned(df: DataFrame, path: str, mode: str = "append", grain: str = "day") -> None:
    """Write ``df`` laid out by the UTC day of ``created_at`` (and hour, if asked).

    Range filters on ``day`` then skip whole folders.  Rows are clustered by
    their partition value with a ``rebalance`` hint, so each task writes few
    files and adaptive execution splits a day that holds a large share of the
    rows across several tasks instead of one.
    """
    out = df
    if "day" not in out.columns:
        out = out.withColumn("day", utc_day(F.col("created_at")))
    parts = ["day"]
    if grain == "hour":
        out = out.withColumn("hour", F.hour("created_at"))
        parts.append("hour")
    elif grain != "day":
        raise ValueError(f"unknown grain {grain!r}")
    out.hint("rebalance", *parts).sortWithinPartitions("created_at").write.mode(mode).partitionBy(*parts).parquet(path)


def earlier_versions_path(location: str) -> str:
    """Where versions are kept that were fetched before the stored version of their key but arrived after it."""
    stem = location.removesuffix(".parquet")
    return f"{stem}_earlier{location[len(stem):]}"


def scan_first_versions(spark: SparkSession, location: str, kind: str) -> DataFrame:
    """``scan_table`` with the earliest fetched version of each key, where polls have arrived out of order.

    Stored files are never rewritten for that: the few earlier versions lie in a table of their own.
    """
    rows = scan_table(spark, location, kind)
    earlier = earlier_versions_path(location)
    if not path_exists(spark, earlier):
        return rows
    schema, key = schemas.TABLE_SCHEMAS[kind], list(schemas.TABLE_KEYS[kind])
    given = [f.name for f in schema.fields if f.name not in (*key, "data", "toxicity_scores")]
    versions = spark.read.schema(T.StructType([*schema.fields, T.StructField("fetched_at", T.TimestampType())])).parquet(earlier)
    first = versions.groupBy(*key).agg(F.min(F.struct("fetched_at", "data", *given)).alias("first"))
    joined = rows.join(first, key, "left")
    replaced = {c: F.when(F.col("first").isNotNull(), F.col(f"first.{c}")).otherwise(F.col(c)) for c in ("data", *given)}
    return joined.withColumns(replaced).select(*rows.columns)


def scan_or_empty(spark: SparkSession, location: str, kind: str) -> DataFrame:
    """``scan_table``, or an empty frame with the table's schema where nothing is stored yet."""
    if path_exists(spark, location):
        return scan_table(spark, location, kind)
    return spark.createDataFrame([], schemas.TABLE_SCHEMAS[kind])


def append_rows(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append to a stored table in the layout that it has; a new table is laid out by day.

    Day folders inside a folder of plain files would hide those files from readers, so a flat table stays flat.
    """
    if is_file(spark, path):
        raise ValueError(f"{path} is a single file; rows can only be appended to a table stored as a folder")
    if path_exists(spark, path):
        stored = spark.read.schema("created_at timestamp").parquet(path)
        if "day" not in stored.columns and not stored.isEmpty():
            df.drop("day").write.mode("append").parquet(path)
            return
    write_time_partitioned(df, path)


@dataclass(frozen=True)
class StoredTables:
    """The three stored tables as DataFrames."""

    board_posts: DataFrame
    submissions: DataFrame
    comments: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "StoredTables":
        kinds = (schemas.KIND_BOARD_POST, schemas.KIND_SUBMISSION, schemas.KIND_COMMENT)
        return cls(*(scan_first_versions(spark, table_path(root, TABLE_NAMES[kind]), kind) for kind in kinds))


def load_side(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_side_table(spark, table_path(root, name), name)
