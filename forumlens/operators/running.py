"""Running totals over frames of any size, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.session import staged


def running_totals(frame: DataFrame, by: Sequence[str], order: Sequence[str], amounts: Sequence[str]) -> DataFrame:
    """Add ``<amount>_before`` for each amount: its sum over the rows of the same ``by`` that come earlier in ``order``.

    The rows are dealt out in ranges of ``(by, order)``, which together must be unique and not null.  Each task
    sums its own range; what a group has in earlier ranges follows from one sum per group and range, so even a single
    group is spread over all tasks.
    """
    keys = [*by, *order]
    ranged = staged(frame.repartitionByRange(*keys).withColumn("range_no", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy(*by, "range_no").agg(*[F.sum(a).alias(f"{a}_sum") for a in amounts])
    # One row per group and range that it reaches into.
    earlier = Window.partitionBy(*by).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*by, "range_no", *[F.coalesce(F.sum(f"{a}_sum").over(earlier), F.lit(0)).alias(f"{a}_offset") for a in amounts])
    inside = Window.partitionBy("range_no", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.select("*", *[F.coalesce(F.sum(a).over(inside), F.lit(0)).alias(f"{a}_within") for a in amounts])
    totals = [(F.col(f"{a}_offset") + F.col(f"{a}_within")).alias(f"{a}_before") for a in amounts]
    return within.join(offsets, [*by, "range_no"]).select(*frame.columns, *totals)
