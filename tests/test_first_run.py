"""The first collection run and scoring from stored replies: worked cases, crashes, reruns and SQL."""

import json
import os

import pytest

from forumlens import schemas
from forumlens.operators import collection, collection_sql, scoring
from forumlens.operators.items import unify_items
from forumlens.plans import collection_jobs
from forumlens.sources.tables import scan_table
from tests.builders import board, comments, raw, submissions
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (collection_jobs.run_score_from_stored_responses, collection_sql.SCORE_FROM_RESPONSES_SQL),
    (collection_jobs.run_first_collection, collection_sql.FIRST_COLLECTION_SQL),
]
DAY = 1761955200  # 2025-11-01 00:00 UTC


@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, runner, sql, folder):
    root = os.path.join(data_root(), folder)
    assert_same(runner(spark, root), sql, root)


def thread(number, minute, *posts):
    # Made-up thread payload.
    return ("board_thread", "pol", str(number), f"2025-11-02 00:{minute:02}:00", json.dumps({"posts": list(posts)}))


def test_tables_appear_and_a_rerun_adds_nothing(spark, scratch):
    first, second = {"no": 1, "time": DAY, "com": "a"}, {"com": "a", "time": DAY, "no": 1}
    page = [{"data": {"children": [{"kind": "t3", "data": {"title": "t", "created_utc": float(DAY)}}]}},
            {"data": {"children": [{"kind": "t1", "data": {"id": "c1", "created_utc": float(DAY + 86400), "body": "b"}}]}}]
    rows = [
        thread(1, 1, first, {"no": 2, "time": DAY, "com": "x"}), thread(1, 2, second, {"no": 2, "time": DAY, "com": "edited"}, {"time": DAY}),
        ("board_thread", "pol", "9", "2025-11-02 00:03:00", "{}"), ("board_thread", "pol", "9", "2025-11-02 00:04:00", None),
        ("submission_page", "news", "p1", "2025-11-02 00:05:00", json.dumps(page)), ("submission_page", "news", "p2", "2025-11-02 00:06:00", "[]"),
        ("submission_page", "news", "p3", "2025-11-02 00:07:00", '{"error": 404}'), ("submission_page", "news", "p3", "2025-11-02 00:07:00", '{"error": 404}'),
        ("submission_page", "news", "p4", "2025-11-02 00:08:00", '[{"data": {"chil'), ("board_listing", "pol", "threads", "2025-11-02 00:09:00", None),
    ]
    want = [("board_post", "pol", "2025-11-01", 2, 1), ("comment", "news", "2025-11-02", 1, 0), ("submission", "news", "2025-11-01", 1, 0)]
    for _ in range(2):
        report = collection.run_first_collection(spark, raw(spark, rows), scratch)
        assert sorted((r.kind, r.community, str(r.day), r.n_rows, r.n_edited) for r in report.collect()) == want
        aside = spark.read.parquet(f"{scratch}/{collection.UNUSABLE}.parquet").collect()
        assert sorted((r.resource_id, r.fetched_at.minute) for r in aside) == [("9", 3), ("9", 4), ("p2", 6), ("p3", 7), ("p4", 8)]
    posts = scan_table(spark, f"{scratch}/board_posts.parquet", schemas.KIND_BOARD_POST)
    assert "day" in posts.columns and sorted(json.loads(r.data)["com"] for r in posts.collect()) == ["a", "x"]


def test_a_stopped_run_keeps_its_slices_and_is_taken_up_again(spark, scratch, monkeypatch):
    rows = [{"thread": 1, "post": n, "at": "2025-11-01 10:00:00", "com": "ok" if n == 3 else f"text number {n}"} for n in range(12)]
    items = unify_items(board(spark, rows), submissions(spark, []), comments(spark, []))
    # Made-up classifier replies; item 5 has an error, 7 none at all.
    reply = json.dumps({"attributeScores": {"TOXICITY": {"summaryScore": {"value": 0.5}}}})
    ids = {int(r.item_id.split("/")[2]): r.item_id for r in items.select("item_id").collect()}
    replies = spark.createDataFrame([(ids[n], '{"error": 1}' if n == 5 else reply) for n in ids if n != 7], schemas.CLASSIFIER_RESPONSES)
    log, calls, real = f"{scratch}/log", [], scoring.score_from_responses

    def stops_at_the_third_slice(pending):
        calls.append(pending)
        if len(calls) == 3:
            raise RuntimeError("lost the cluster")
        return real(pending)

    monkeypatch.setattr(scoring, "score_from_responses", stops_at_the_third_slice)
    with pytest.raises(RuntimeError):
        scoring.run_response_scoring(spark, items, replies, log, slice_items=3)
    saved = {r.item_id for r in spark.read.parquet(log).where("status != 'failed'").collect()}
    assert 0 < len(saved) < 10
    monkeypatch.undo()
    taken_up = scoring.run_response_scoring(spark, items, replies, log, slice_items=3).collect()
    assert not saved & {r.item_id for r in taken_up}
    logged = spark.read.parquet(log).where("status != 'failed'").collect()
    assert len(logged) == len({r.item_id for r in logged}) == 10
    assert {r.item_id: r.status for r in logged}[ids[3]] == "skipped"
    again = scoring.run_response_scoring(spark, items, replies, log, slice_items=3).collect()
    assert [(r.item_id, r.status, r.toxicity_scores) for r in again] == [(ids[5], "failed", None)]
