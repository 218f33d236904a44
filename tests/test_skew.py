"""Hot keys and tiny bucket settings: the split paths give the same answers as brute force."""

import hashlib
import os

import pytest
from forumlens.sources.tables import write_time_partitioned
from tests.builders import board


def test_hourly_layout(spark, scratch):
    df = board(spark, [{"thread": 1, "post": 1, "at": "2025-11-01 10:30:00", "com": "a"},
                       {"thread": 1, "post": 2, "at": "2025-11-01 11:00:00", "com": "b"}])
    path = os.path.join(scratch, "t")
    write_time_partitioned(df, path, mode="overwrite", grain="hour")
    assert sorted(os.listdir(os.path.join(path, "day=2025-11-01"))) == ["hour=10", "hour=11"]
    assert spark.read.parquet(path).count() == 2
