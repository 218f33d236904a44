"""The fetch task stream: any split into micro-batches and any restart give the tasks of the whole table."""

import json
import os

import pytest

from forumlens.operators import collection_sql
from forumlens.plans import stream_jobs
from forumlens.streaming import fetch_tasks
from tests.builders import raw
from tests.conftest import data_root
from tests.oracle import assert_same


def board(minute, numbers, name="pol"):
    # Made-up board listing.
    payload = numbers if isinstance(numbers, str) else json.dumps([{"threads": [{"no": n} for n in numbers]}])
    return ("board_listing", name, "threads", f"2025-11-01 00:{minute:02}:00", payload)


def community(minute, ids, after):
    # Made-up community listing.
    payload = json.dumps({"data": {"after": after, "children": [{"data": {"id": i}} for i in ids]}})
    return ("community_listing", "news", "", f"2025-11-01 00:{minute:02}:00", payload)


POLLS = [
    board(0, [1, 2, 40]), board(0, [7], "wrl"), community(1, ["a", "b", "", None], "t3_b"),
    board(5, [2, 3]), board(5, [2, 3]), community(6, ["a"], None), ("community_listing", "news", "", "2025-11-01 00:07:00", '{"error": 429}'),
    board(10, "{}"), board(11, [8], "wrl"), ("board_thread", "pol", "1", "2025-11-01 00:12:00", "{}"),
    board(15, [3, 5]), community(1, ["a", "b", "", None], "t3_b"), board(20, [5, 6]), board(20, [5, 9]),
]


@pytest.mark.parametrize("size", [1, 4, 14])
def test_any_split_gives_the_same_tasks(spark, scratch, size):
    landed, out, ckpt = (os.path.join(scratch, name) for name in ("landed", "tasks", "ckpt"))
    for n in range(0, len(POLLS), size):
        raw(spark, POLLS[n : n + size]).coalesce(1).write.parquet(os.path.join(landed, f"p{n:02}"))
        # Every second run starts anew from the checkpoint with two files at once.
        if n // size % 2 or n + size >= len(POLLS):
            fetch_tasks.stream_fetch_tasks(spark, landed, out, ckpt, trigger="once", max_files_per_trigger=1, buckets=3).awaitTermination()
    got = sorted(tuple(map(str, row)) for row in fetch_tasks.read_fetch_tasks(spark, out).collect())
    want = sorted(tuple(map(str, row)) for row in fetch_tasks.fetch_tasks(raw(spark, POLLS)).collect())
    assert got == want
    found = {(row[1][14:16], row[3], row[4]) for row in got if row[0] == "pol"}
    assert {x for x in found if x[0] in ("05", "10")} == {("05", "1", "vanished"), ("05", "40", "vanished"), ("05", "2", "listed"), ("05", "3", "listed"),
                                                           ("10", "2", "vanished"), ("10", "3", "vanished")}
    assert {x for x in found if x[0] == "20"} == {("20", "3", "vanished"), ("20", "5", "listed"), ("20", "6", "listed"), ("20", "9", "listed")}
    assert [row[2:] for row in got if row[0] == "news" and row[1][14:16] == "01"] == [
        ("community_listing", "t3_b", "next_page"), ("submission_page", "a", "listed"), ("submission_page", "b", "listed")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_polls_match_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    assert_same(stream_jobs.run_stream_fetch_tasks(spark, root), collection_sql.FETCH_TASKS_SQL, root)
