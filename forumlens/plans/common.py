"""Helpers shared by the jobs: loading a data folder and presenting doubles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.operators.items import items_of
from forumlens.session import use_utc
from forumlens.sources.tables import StoredTables, load_side


def stored(spark: SparkSession, root: str) -> StoredTables:
    use_utc(spark)
    return StoredTables.load(spark, root)


def items(spark: SparkSession, root: str) -> DataFrame:
    return items_of(stored(spark, root))


def side(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return load_side(spark, root, name)


def round_doubles(df: DataFrame, places: int = 6) -> DataFrame:
    """Round every top-level double column for presentation and stable comparison."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(F.round(F.col(f.name), places).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
