"""Poll parsing, ingest, snapshots, scoring and exports on small made-up polls and rows."""

import json
import os

import pytest
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators import ingest, scoring, snapshots
from forumlens.operators.items import unify_items
from forumlens.sources import polls
from tests.builders import board, comments, empty, raw, submissions

# Made-up poll payloads in the shapes the forums return.
THREAD = json.dumps({"posts": [
    {"no": 100, "resto": 0, "time": 1761955200, "com": "Election news<br>today"},
    {"no": 101, "resto": 100, "time": 1761955260},
]})
LISTING = json.dumps({"data": {"after": "t3_a2", "children": [{"data": {"id": "a1"}}, {"data": {}}, {"data": {"id": ""}}]}})
PAGE = json.dumps([
    {"data": {"children": [{"kind": "t3", "data": {"id": "a1", "created_utc": 1761955200.0, "author": "u1", "title": "Trade talks", "selftext": ""}}]}},
    {"data": {"children": [{"kind": "t1", "data": {"id": "c1", "created_utc": 1761955300.0, "body": "not good"}},
                           {"kind": "more", "data": {"id": "m1"}}]}},
])


def test_thread_poll_gives_one_row_per_post(spark):
    r = raw(spark, [("board_thread", "pol", "100", "2025-11-01 00:05:00", THREAD),
                    ("board_thread", "pol", "100", "2025-11-01 00:06:00", "{}"),
                    ("board_thread", "pol", "100", "2025-11-01 00:07:00", '{"posts": ['),
                    ("board_thread", "pol", "100", "2025-11-01 00:08:00", None)])
    rows = sorted(polls.board_thread_posts(r).collect(), key=lambda x: x.post_number)
    assert [(x.post_number, x.thread_number, str(x.created_at)) for x in rows] == [
        (100, 100, "2025-11-01 00:00:00"), (101, 100, "2025-11-01 00:01:00")]
    assert json.loads(rows[1].data).get("com") is None


def test_listing_and_page_extraction(spark):
    r = raw(spark, [("community_listing", "news", "", "2025-11-01 00:05:00", LISTING),
                    ("community_listing", "news", "", "2025-11-01 00:06:00", '{"error": 429}'),
                    ("submission_page", "news", "a1", "2025-11-01 00:07:00", PAGE),
                    ("submission_page", "news", "a1", "2025-11-01 00:08:00", "[]"),
                    ("submission_page", "news", "a1", "2025-11-01 00:09:00", '{"message": "Not Found", "error": 404}')])
    ids = polls.community_listing_ids(r).collect()
    assert [(x.post_id, x.next_after) for x in ids] == [("a1", "t3_a2")]
    subs = polls.submission_page_posts(r).collect()
    assert [(x.post_id, x.author, x.title) for x in subs] == [("a1", "u1", "Trade talks")]
    coms = polls.submission_page_comments(r).collect()
    assert [(x.comment_id, str(x.created_at)) for x in coms] == [("c1", "2025-11-01 00:01:40")]


def test_ingest_keeps_first_version_and_is_idempotent(spark):
    edited = THREAD.replace("Election news", "Edited news")
    r = raw(spark, [("board_thread", "pol", "100", "2025-11-01 00:09:00", edited),
                    ("board_thread", "pol", "100", "2025-11-01 00:05:00", THREAD),
                    ("board_thread", "pol", "100", "2025-11-01 00:05:00", THREAD)])
    new = ingest.ingest_board_polls(r, empty(spark, schemas.BOARD_POSTS))
    rows = {x.post_number: json.loads(x.data).get("com") for x in new.collect()}
    assert rows == {100: "Election news<br>today", 101: None}
    stored = ingest.stored_rows(new, schemas.KIND_BOARD_POST).drop("day")
    assert ingest.ingest_board_polls(r, stored).count() == 0


def test_board_ingest_job_appends_day_partitions_once(spark, scratch):
    r = raw(spark, [("board_thread", "pol", "100", "2025-11-01 00:05:00", THREAD)])
    root = os.path.join(scratch, "tables")
    board(spark, [{"thread": 1, "post": 1, "at": "2025-10-30 10:00:00", "com": "old"}]).withColumn(
        "day", F.to_date("created_at")).write.partitionBy("day").parquet(os.path.join(root, "board_posts.parquet"))
    assert ingest.run_board_ingest(spark, r, root) == 2
    assert ingest.run_board_ingest(spark, r, root) == 0
    days = sorted(os.listdir(os.path.join(root, "board_posts.parquet")))
    assert "day=2025-11-01" in days and "day=2025-10-30" in days


def test_board_ingest_keeps_the_rows_of_a_flat_table(spark, scratch):
    r = raw(spark, [("board_thread", "pol", "100", "2025-11-01 00:05:00", json.dumps({"posts": [{"no": 100, "time": 1761955200}]}))])
    root = os.path.join(scratch, "tables")
    path = os.path.join(root, "board_posts.parquet")
    board(spark, [{"thread": 1, "post": n, "at": "2025-10-30 10:00:00", "com": "old"} for n in (1, 2)]).write.parquet(path)
    assert ingest.run_board_ingest(spark, r, root) == 1
    assert ingest.run_board_ingest(spark, r, root) == 0
    assert sorted(x.post_number for x in spark.read.parquet(path).collect()) == [1, 2, 100]


def test_board_ingest_starts_without_a_table(spark, scratch):
    r = raw(spark, [("board_thread", "pol", "100", "2025-11-01 00:05:00", THREAD)])
    root = os.path.join(scratch, "new")
    assert ingest.run_board_ingest(spark, r, root) == 2
    assert ingest.run_board_ingest(spark, r, root) == 0
    assert spark.read.parquet(os.path.join(root, "board_posts.parquet")).count() == 2


def test_text_after_many_blanks_is_scored(spark):
    rows = board(spark, [{"thread": 1, "post": 1, "at": "2025-11-01 10:00:00", "com": " " * 20_000 + "you idiot"},
                         {"thread": 1, "post": 2, "at": "2025-11-01 10:00:00", "com": " " * 20_000 + "a"}])
    items = unify_items(rows, empty(spark, schemas.SUBMISSIONS), empty(spark, schemas.COMMENTS))
    pending = scoring.pending_scoring(items, empty(spark, schemas.SCORE_LOG), max_chars=None)
    got = sorted(x.status for x in scoring.score_pending(pending, scoring.marker_word_scorer).collect())
    assert got == ["scored", "skipped"]


def test_url_removal_stops_at_unicode_white_space(spark):
    from forumlens.functions.text import remove_urls

    df = spark.createDataFrame([("http://x.example\u00a0good http://y.example\u2003day",)], "t string")
    assert df.select(remove_urls(F.col("t"))).first()[0] == "\u00a0good \u2003day"


def test_dead_threads_and_targets(spark):
    def listing(nos):
        return json.dumps([{"threads": [{"no": n} for n in nos[:1]]}, {"threads": [{"no": n} for n in nos]}])

    r = raw(spark, [("board_listing", "pol", "threads", "2025-11-01 00:00:00", listing([1, 2])),
                    ("board_listing", "pol", "threads", "2025-11-01 00:05:00", listing([2, 3])),
                    ("board_listing", "pol", "threads", "2025-11-01 00:05:00", listing([2, 3])),
                    ("board_listing", "pol", "threads", "2025-11-01 00:10:00", "{}"),
                    ("board_listing", "wrl", "threads", "2025-11-01 00:07:00", listing([9]))])
    dead = sorted((str(x.fetched_at)[11:16], x.thread_number) for x in snapshots.dead_threads(r).collect())
    assert dead == [("00:05", 1), ("00:10", 2), ("00:10", 3)]
    targets = sorted((str(x.fetched_at)[11:16], x.thread_number, x.is_dead) for x in snapshots.refresh_targets(r).filter("community = 'pol'").collect())
    assert targets == [("00:00", 1, False), ("00:00", 2, False), ("00:05", 1, True), ("00:05", 2, False),
                       ("00:05", 3, False), ("00:10", 2, True), ("00:10", 3, True)]


class FlakyScorer:
    """A made-up scorer that raises on one marker text and scores the rest."""

    def __call__(self, text):
        if "boom" in text:
            raise RuntimeError("scorer failure")
        return {"TOXICITY": 0.5, "threat": 2.0}


def flaky_factory():
    return FlakyScorer()


def test_scoring_statuses_and_retry(spark, scratch):
    b = board(spark, [{"thread": 1, "post": 1, "at": "2025-11-01 10:00:00", "com": "a fine long text"},
                      {"thread": 1, "post": 2, "at": "2025-11-01 10:00:00", "com": " \t\nok "},
                      {"thread": 1, "post": 3, "at": "2025-11-01 10:00:00", "com": "boom here"},
                      {"thread": 1, "post": 4, "at": "2025-11-01 10:00:00", "com": "scored", "tox": 0.3},
                      {"thread": 1, "post": 5, "at": "2025-11-01 10:00:00"}])
    s = submissions(spark, [{"post_id": "a", "at": "2025-11-01 10:00:00", "title": "A title", "selftext": ""}])
    items = unify_items(b, s, empty(spark, schemas.COMMENTS))
    log_path = os.path.join(scratch, "score_log")
    log = empty(spark, schemas.SCORE_LOG)
    first = {x.item_id.split("/")[2] if x.item_id.startswith("board") else "sub": (x.status, x.toxicity_scores)
             for x in scoring.run_scoring(spark, items, log, log_path, flaky_factory).collect()}
    assert first["1"][0] == "scored" and first["1"][1].toxicity == 0.5 and first["1"][1].threat is None
    assert first["2"] == ("skipped", None) and first["3"] == ("failed", None) and first["sub"] == ("skipped", None)
    assert set(first) == {"1", "2", "3", "sub"}
    log = spark.read.schema(schemas.SCORE_LOG).parquet(log_path)
    again = scoring.pending_scoring(items, log).collect()
    assert [x.item_id.split("/")[2] for x in again] == ["3"]
    merged = {x.item_id.split("/")[-2]: x.source for x in scoring.merge_scores(items, log).collect() if x.kind == "board_post"}
    assert merged == {"1": "log", "2": None, "3": None, "4": "stored", "5": None}


def test_classifier_replies_flatten(spark):
    df = spark.createDataFrame([
        ("a", '{"attributeScores": {"TOXICITY": {"summaryScore": {"value": 0.35}}, "THREAT": {"summaryScore": {"value": 0.01}}}}'),
        ("b", "{}"), ("c", None), ("d", '{"attributeScores": {"TOX'), ("e", '{"attributeScores": {"OTHER": {"summaryScore": {"value": 1}}}}'),
    ], schemas.CLASSIFIER_RESPONSES)
    got = {x.item_id: x.toxicity_scores for x in scoring.flatten_score_responses(df).collect()}
    assert got["a"].toxicity == 0.35 and got["a"].threat == 0.01 and got["a"].insult is None
    assert got["b"] is None and got["c"] is None and got["d"] is None and got["e"] is None


def test_files_written_before_scoring_read_with_null_scores(spark, scratch):
    from forumlens.sources.tables import StoredTables

    root = os.path.join(scratch, "tables")
    board(spark, [{"thread": 1, "post": 1, "at": "2025-11-01 10:00:00", "com": "old"}]).drop("toxicity_scores").write.parquet(
        os.path.join(root, "board_posts.parquet"))
    submissions(spark, [{"post_id": "a", "at": "2025-11-01 10:00:00", "title": "t"}]).drop("toxicity_scores").write.parquet(
        os.path.join(root, "submissions.parquet"))
    comments(spark, [{"comment_id": "c", "at": "2025-11-01 10:00:00", "body": "b"}]).write.parquet(os.path.join(root, "post_comments.parquet"))
    tables = StoredTables.load(spark, root)
    items = unify_items(tables.board_posts, tables.submissions, tables.comments)
    got = {r.kind: r.toxicity_scores for r in items.collect()}
    assert got == {"board_post": None, "submission": None, "comment": None}


def test_reddit_ingest_job_appends_once(spark, scratch):
    root = os.path.join(scratch, "tables")
    empty(spark, schemas.SUBMISSIONS).write.parquet(os.path.join(root, "submissions.parquet"))
    empty(spark, schemas.COMMENTS).write.parquet(os.path.join(root, "post_comments.parquet"))
    r = raw(spark, [("submission_page", "news", "a1", "2025-11-01 00:07:00", PAGE),
                    ("submission_page", "news", "a1", "2025-11-01 00:09:00", PAGE.replace("not good", "edited"))])
    assert ingest.run_reddit_ingest(spark, r, root) == (1, 1)
    assert ingest.run_reddit_ingest(spark, r, root) == (0, 0)
    stored = spark.read.parquet(os.path.join(root, "post_comments.parquet"))
    assert [json.loads(x.data)["body"] for x in stored.collect()] == ["not good"]
    assert "day=2025-11-01" in os.listdir(os.path.join(root, "post_comments.parquet"))


def test_interrupted_scoring_keeps_finished_slices(spark, scratch, monkeypatch):
    rows = [{"thread": 1, "post": n, "at": "2025-11-01 10:00:00", "com": f"text number {n}"} for n in range(40)]
    items = unify_items(board(spark, rows), empty(spark, schemas.SUBMISSIONS), empty(spark, schemas.COMMENTS))
    log_path, score, calls = os.path.join(scratch, "log"), scoring.score_pending, []

    def stops_at_third(pending, factory):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return score(pending, factory)

    monkeypatch.setattr(scoring, "score_pending", stops_at_third)
    with pytest.raises(RuntimeError):
        scoring.run_scoring(spark, items, empty(spark, schemas.SCORE_LOG), log_path, scoring.marker_word_scorer, slice_items=10)
    log = spark.read.schema(schemas.SCORE_LOG).parquet(log_path)
    finished = {x.item_id for x in log.collect()}
    assert 0 < len(finished) < 40
    rest = scoring.run_scoring(spark, items, log, log_path, scoring.marker_word_scorer, slice_items=10)
    again = {x.item_id for x in rest.collect()}
    assert not finished & again and len(finished | again) == 40


def test_ingest_leaves_out_rows_stored_elsewhere(spark, scratch):
    r = raw(spark, [("board_thread", "pol", "100", "2025-11-01 00:05:00", THREAD)])
    known = board(spark, [{"thread": 100, "post": 100, "at": "2025-11-01 00:00:00", "com": "stored"}])
    added = [ingest.add_board_posts(spark, r, scratch, known).collect() for _ in range(2)]
    assert [[x.post_number for x in rows] for rows in added] == [[101], []]


def test_text_modes_and_thread_starters(spark):
    from forumlens.operators.items import analysis_text, thread_starters
    from forumlens.sources.tables import ensure_score_column

    b = board(spark, [{"thread": 7, "post": 7, "at": "2025-11-01 10:00:00", "com": "start", "resto": 0},
                      {"thread": 7, "post": 8, "at": "2025-11-01 10:05:00", "com": "reply"}])
    s = submissions(spark, [{"post_id": "a", "at": "2025-11-01 10:00:00", "title": None, "selftext": "body"},
                            {"post_id": "b", "at": "2025-11-01 10:00:00", "title": "T", "selftext": ""}])
    items = unify_items(b, s, empty(spark, schemas.COMMENTS))
    tb = {r.local_id: r.text for r in analysis_text(items, "title_body").collect()}
    assert tb == {"7": "start", "8": "reply", "a": None, "b": "T "}
    sc = {r.local_id: r.text for r in analysis_text(items, "scoring").collect()}
    assert sc["a"] == "body" and sc["b"] == ""
    assert [r.local_id for r in thread_starters(items).collect()] == ["7"]
    assert ensure_score_column(b.drop("toxicity_scores")).schema["toxicity_scores"].dataType == schemas.SCORES


def test_keyword_filter_report_writes_all_outputs(spark, scratch):
    from forumlens.plans.jobs import keyword_filter_report
    from forumlens.sources.tables import StoredTables

    b = board(spark, [{"thread": 1, "post": 1, "at": "2025-11-01 10:00:00", "com": "war and gaza"}])
    tables = StoredTables(b, empty(spark, schemas.SUBMISSIONS), empty(spark, schemas.COMMENTS))
    out = os.path.join(scratch, "report")
    report = keyword_filter_report(tables, out)
    assert sorted(os.listdir(out)) == ["board_posts", "comments", "keyword_stats", "match_totals", "submissions"]
    assert {r.keyword for r in report.stats.collect()} == {"gaza", "war"}
    totals = spark.read.option("header", "true").csv(os.path.join(out, "match_totals")).collect()
    assert {r.kind: r.n for r in totals} == {"board_post": "1", "submission": "0", "comment": "0", "all": "1"}


def test_volume_report_writes_its_tables(spark, scratch):
    from forumlens.plans.jobs import volume_report

    b = board(spark, [{"thread": 1, "post": 1, "at": "2025-11-01 10:00:00", "com": "gaza"}])
    c = comments(spark, [{"comment_id": "c1", "at": "2025-11-01 11:00:00", "body": "x"}])
    report = volume_report(unify_items(b, empty(spark, schemas.SUBMISSIONS), c))
    out = os.path.join(scratch, "volume")
    report.write(out)
    assert sorted(os.listdir(out)) == ["cumulative", "hourly", "keyword_trend", "table_counts"]
    assert spark.read.parquet(os.path.join(out, "cumulative")).count() == 2


def test_scoring_progress_daily(spark):
    b = board(spark, [{"thread": 1, "post": 1, "at": "2025-11-01 10:00:00", "com": "stored", "tox": 0.2},
                      {"thread": 1, "post": 2, "at": "2025-11-01 11:00:00", "com": "logged later"},
                      {"thread": 1, "post": 3, "at": "2025-11-01 12:00:00", "com": "failed twice"},
                      {"thread": 1, "post": 4, "at": "2025-11-02 12:00:00"}])
    items = unify_items(b, empty(spark, schemas.SUBMISSIONS), empty(spark, schemas.COMMENTS))
    ids = {r.local_id: r.item_id for r in items.collect()}
    log = spark.createDataFrame([
        (ids["2"], "scored", {"toxicity": 0.5, "severe_toxicity": None, "identity_attack": None, "insult": None, "profanity": None, "threat": None}),
        (ids["3"], "failed", None), (ids["3"], "failed", None),
    ], schemas.SCORE_LOG)
    got = {str(r.day): (r.n_rows, r.n_stored, r.n_logged, r.n_pending) for r in scoring.scoring_progress_daily(items, log).collect()}
    assert got == {"2025-11-01": (3, 1, 1, 1), "2025-11-02": (1, 0, 0, 0)}
