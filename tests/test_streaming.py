"""Streaming jobs over landed files: restarts, out-of-order polls and equality with the batch jobs."""

import json
import os

from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators import ingest, scoring, snapshots
from forumlens.operators.collection_sql import STREAM_INGEST_POLLS_SQL
from forumlens.operators.items import unify_items
from forumlens.plans import collection_jobs, stream_jobs
from forumlens.sources.tables import StoredTables, scan_first_versions, table_path
from forumlens.streaming import dead_threads, ingest as stream_ingest, scoring as stream_scoring
from tests.builders import board, empty, raw
from tests.oracle import assert_same


def thread(posts):
    # Made-up board thread payload.
    return json.dumps({"posts": posts})


def post(no, when, com):
    return {"no": no, "resto": 100, "time": when, "com": com}


def land(spark, folder, name, rows):
    raw(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def no_baseline(spark):
    return StoredTables(empty(spark, schemas.BOARD_POSTS), empty(spark, schemas.SUBMISSIONS), empty(spark, schemas.COMMENTS))


def test_ingest_stream_survives_restart_and_late_versions(spark, scratch):
    landed = os.path.join(scratch, "landed")
    tables = os.path.join(scratch, "tables")
    ckpt = os.path.join(scratch, "ckpt")
    day = 1761955200
    # The later poll lands first; the earlier-fetched version must still win.
    land(spark, landed, "b1", [("board_thread", "pol", "100", "2025-11-01 02:00:00",
                                thread([post(100, day, "edited"), post(101, day + 60, "reply")]))])
    q = stream_ingest.stream_ingest_polls(spark, landed, tables, ckpt, baseline=no_baseline(spark), trigger="once",
                                          max_files_per_trigger=1)
    q.awaitTermination()
    land(spark, landed, "b2", [("board_thread", "pol", "100", "2025-11-01 01:00:00", thread([post(100, day, "original")]))])
    # A post from ten days before its first poll, seen only in the last batch.
    land(spark, landed, "b3", [("board_thread", "pol", "90", "2025-11-11 00:00:00", thread([post(90, day - 86400 * 10, "old post")]))])
    q = stream_ingest.stream_ingest_polls(spark, landed, tables, ckpt, baseline=no_baseline(spark), trigger="once",
                                          max_files_per_trigger=1)
    q.awaitTermination()
    got = {(r.local_id, json.loads(r.data)["com"]) for r in stream_ingest.read_ingested(spark, tables).collect()}
    assert got == {("100", "original"), ("101", "reply"), ("90", "old post")}
    all_raw = spark.read.schema(schemas.RAW_POLLS).parquet(*[os.path.join(landed, n) for n in ("b1", "b2", "b3")])
    batch = {(str(r.post_number), json.loads(r.data)["com"]) for r in ingest.ingest_board_polls(all_raw, empty(spark, schemas.BOARD_POSTS)).collect()}
    assert got == batch


def test_ingest_stream_skips_stored_keys(spark, scratch):
    landed = os.path.join(scratch, "landed")
    day = 1761955200
    land(spark, landed, "b1", [("board_thread", "pol", "100", "2025-11-01 02:00:00", thread([post(100, day, "x"), post(101, day, "y")]))])
    stored = board(spark, [{"thread": 100, "post": 100, "at": "2025-11-01 00:00:00", "com": "x"}])
    base = StoredTables(stored, empty(spark, schemas.SUBMISSIONS), empty(spark, schemas.COMMENTS))
    q = stream_ingest.stream_ingest_polls(spark, landed, os.path.join(scratch, "t"), os.path.join(scratch, "c"), baseline=base, trigger="once")
    q.awaitTermination()
    assert [r.local_id for r in stream_ingest.read_ingested(spark, os.path.join(scratch, "t")).collect()] == ["101"]


def ingest_once(spark, scratch):
    query = stream_ingest.stream_ingest_polls(spark, f"{scratch}/landed", f"{scratch}/tables", f"{scratch}/ckpt", trigger="once")
    query.awaitTermination()


def test_stream_and_batch_ingest_take_turns_on_the_same_tables(spark, scratch):
    landed, root = os.path.join(scratch, "landed"), os.path.join(scratch, "tables")
    day = 1761955200
    first = [("board_thread", "pol", "100", "2025-11-01 02:00:00", thread([post(100, day, "one")]))]
    assert ingest.run_board_ingest(spark, raw(spark, first), root) == 1
    land(spark, landed, "b1", [("board_thread", "pol", "100", "2025-11-01 03:00:00", thread([post(100, day, "edited"), post(101, day, "two, edited")]))])
    ingest_once(spark, scratch)
    # An earlier version of a stored post and a new post of the same day arrive together.
    last = [("board_thread", "pol", "100", "2025-11-01 02:30:00", thread([post(101, day, "two"), post(102, day, "three")]))]
    land(spark, landed, "b2", last)
    ingest_once(spark, scratch)
    assert ingest.run_board_ingest(spark, raw(spark, last), root) == 0
    want = [(100, "one"), (101, "two"), (102, "three")]
    for location in (root, f"file://{root}"):
        path = table_path(location, "board_posts")
        got = scan_first_versions(spark, path, schemas.KIND_BOARD_POST).collect()
        assert sorted((r.post_number, json.loads(r.data)["com"]) for r in got) == want


def test_stream_ingest_keeps_the_rows_of_a_flat_table(spark, scratch):
    root = os.path.join(scratch, "tables")
    stored = board(spark, [{"thread": 100, "post": 100, "at": "2025-11-01 00:00:00", "com": "x"}])
    stored.write.parquet(f"{root}/board_posts.parquet")
    posts = [post(100, 1761955200, "x"), post(101, 1761955260, "y")]
    land(spark, os.path.join(scratch, "landed"), "b1", [("board_thread", "pol", "100", "2025-11-01 02:00:00", thread(posts))])
    ingest_once(spark, scratch)
    got = scan_first_versions(spark, f"{root}/board_posts.parquet", schemas.KIND_BOARD_POST)
    assert sorted(r.post_number for r in got.collect()) == [100, 101]


def test_dead_thread_stream_equals_batch(spark, scratch):
    landed = os.path.join(scratch, "landed")

    def listing(nos):
        return json.dumps([{"threads": [{"no": n} for n in nos]}])

    batches = [
        [("board_listing", "pol", "threads", "2025-11-01 00:00:00", listing([1, 2])),
         ("board_listing", "wrl", "threads", "2025-11-01 00:01:00", listing([7]))],
        [("board_listing", "pol", "threads", "2025-11-01 00:05:00", listing([2, 3])),
         ("board_listing", "pol", "threads", None, listing([99]))],
        [("board_listing", "pol", "threads", "2025-11-01 00:10:00", "{}"),
         ("board_listing", "wrl", "threads", "2025-11-01 00:11:00", listing([8]))],
    ]
    out, ckpt = os.path.join(scratch, "dead"), os.path.join(scratch, "ckpt")
    for i, rows in enumerate(batches):
        land(spark, landed, f"p{i}", rows)
        q = dead_threads.stream_dead_threads(spark, landed, out, ckpt, trigger="once")
        q.awaitTermination()
    got = sorted((r.community, str(r.fetched_at), r.thread_number) for r in spark.read.schema(dead_threads.OUTPUT_SCHEMA).parquet(out).collect())
    all_raw = spark.read.schema(schemas.RAW_POLLS).parquet(*[os.path.join(landed, f"p{i}") for i in range(3)])
    want = sorted((r.community, str(r.fetched_at), r.thread_number) for r in snapshots.dead_threads(all_raw).collect())
    assert got == want and len(got) == 4


def test_scoring_stream_scores_each_item_once(spark, scratch):
    root = os.path.join(scratch, "tables")
    rows = [{"thread": 1, "post": i, "at": "2025-11-01 10:00:00", "com": f"some text number {i}"} for i in range(6)]
    board(spark, rows[:3]).write.parquet(os.path.join(root, "board_posts.parquet", "part1"))
    empty(spark, schemas.SUBMISSIONS).write.parquet(os.path.join(root, "submissions.parquet"))
    empty(spark, schemas.COMMENTS).write.parquet(os.path.join(root, "post_comments.parquet"))
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    q = stream_scoring.stream_scoring(spark, root, log, ckpt, scoring.marker_word_scorer, trigger="once")
    q.awaitTermination()
    board(spark, rows[3:]).coalesce(1).write.parquet(os.path.join(root, "board_posts.parquet", "part2"))
    q = stream_scoring.stream_scoring(spark, root, log, ckpt, scoring.marker_word_scorer, trigger="once", slice_items=1)
    q.awaitTermination()
    logged = spark.read.schema(schemas.SCORE_LOG).parquet(log)
    assert logged.count() == 6 and logged.select("item_id").distinct().count() == 6
    items = unify_items(board(spark, rows), empty(spark, schemas.SUBMISSIONS), empty(spark, schemas.COMMENTS))
    assert scoring.pending_scoring(items, logged).count() == 0
    assert logged.filter(F.col("status") != "scored").count() == 0


def test_baseline_is_read_on_the_days_of_the_batch_only(spark, scratch):
    stored = [{"thread": 1, "post": n, "at": f"2025-11-0{n} {hour}", "com": "text"} for n in (1, 2, 3, 4) for hour in ("00:00:00", "23:59:59")]
    batch = board(spark, [{"thread": 1, "post": n, "at": f"2025-11-0{n} 12:00:00", "com": "text"} for n in (2, 4)])
    flat = board(spark, stored)
    found = stream_ingest.rows_of_same_days(flat, batch)
    assert sorted(row.post_number for row in found.collect()) == [2, 2, 3, 3, 4, 4]
    by_day = stream_ingest.rows_of_same_days(flat.withColumn("day", F.to_date("created_at")), batch)
    assert sorted(row.post_number for row in by_day.collect()) == [2, 2, 4, 4]
    assert stream_ingest.rows_of_same_days(flat, batch.where("false")).count() == 0


def test_ingest_stream_stores_the_rows_that_sql_finds(spark, sf0001):
    assert_same(stream_jobs.run_stream_ingest_polls(spark, sf0001), STREAM_INGEST_POLLS_SQL, sf0001)


def test_scoring_stream_gives_the_results_of_the_batch_job(spark, sf0001):
    streamed, batch = (
        sorted(str(row) for row in run(spark, sf0001).select("item_id", "status", "toxicity_scores").collect())
        for run in (stream_jobs.run_stream_scoring, collection_jobs.run_score_pending_items)
    )
    assert streamed == batch and streamed


def test_one_slice_is_scored_on_all_cores(spark, scratch):
    waiting = spark.createDataFrame([(f"item {n}", "board_post", f"text {n}") for n in range(50)], "item_id string, kind string, text string")
    tasks = []

    def score(rows):
        tasks.append(rows.rdd.getNumPartitions())
        return scoring.score_pending(rows, scoring.marker_word_scorer)

    assert scoring.log_in_slices(spark, waiting, f"{scratch}/log", score, 100).count() == 50
    assert tasks == [spark.sparkContext.defaultParallelism]


def test_small_files_share_a_scoring_batch(spark, scratch):
    for n in range(4):
        rows = [{"thread": 1, "post": n, "at": "2025-11-01 10:00:00", "com": f"a text to score {n}"}]
        board(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/board_posts.parquet")
    for name, kind in (("submissions", schemas.KIND_SUBMISSION), ("post_comments", schemas.KIND_COMMENT)):
        empty(spark, schemas.TABLE_SCHEMAS[kind]).write.parquet(f"{scratch}/{name}.parquet")
    query = stream_scoring.stream_scoring(spark, scratch, f"{scratch}/log", f"{scratch}/checkpoint", scoring.marker_word_scorer, trigger="once")
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/log").count() == 4
    assert sum(name.isdigit() for name in os.listdir(f"{scratch}/checkpoint/commits")) == 1
