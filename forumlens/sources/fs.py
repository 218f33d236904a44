"""File system checks through Hadoop, so local paths, ``file:`` URIs and cluster stores behave alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _resolve(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _resolve(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    fs, hpath = _resolve(spark, path)
    fs.delete(hpath, True)
