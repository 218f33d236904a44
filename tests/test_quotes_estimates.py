"""Reply chains against a plain search and SQL, and estimates that beat the mean."""

import os
import random

import pytest

from forumlens import schemas
from forumlens.operators import estimates
from forumlens.operators.items import unify_items
from tests.builders import board, comments, empty, submissions

LINKS = "board_name string, post_number bigint, quoted bigint"


def plain_depths(links):
    depths = {}
    for name, number, quoted in sorted(links):
        depths[name, number] = max(depths.get((name, number), 0), depths.get((name, quoted), 0) + 1)
    return depths


def test_nothing_to_learn_from(spark):
    waiting = board(spark, [{"thread": 1, "post": 1, "at": "2025-11-01 10:00:00", "com": "unscored"}])
    items = unify_items(waiting, submissions(spark, []), comments(spark, []))
    found = estimates.estimate_pending_toxicity(items, empty(spark, schemas.SCORE_LOG))
    assert found.count() == 0 and found.columns == ["item_id", "part", "toxicity", "estimate"]
