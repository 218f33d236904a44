"""Streaming sources over landed files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single local file becomes a one-file glob."""
    if "://" not in path and os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")
    return path


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path``, in any subfolder (landing zones often nest by date).

    A micro-batch takes so many files, or files of so many bytes (one file at least); one of the two may be given.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(int(max_bytes_per_trigger)))
    return reader.parquet(stream_path(path))


def start_trigger(writer, trigger: str):
    """``'once'`` runs every available file and stops; otherwise a processing-time interval such as '5 minutes'."""
    if trigger == "once":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)
