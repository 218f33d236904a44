"""DuckDB SQL stating what the snapshot, ingest, scoring, sample, corpus and export operators return."""

from forumlens.functions.keywords import CONFLICT_KEYWORDS
from forumlens.operators.items_sql import ITEMS_SELECT, sql_lower
from forumlens.sources.polls_sql import (
    BOARD_LISTING_THREADS_SQL,
    BOARD_THREAD_POSTS_SQL,
    COMMUNITY_LISTING_IDS_SQL,
    SUBMISSION_PAGE_COMMENTS_SQL,
    SUBMISSION_PAGE_POSTS_SQL,
)

_ATTRS = ("toxicity", "severe_toxicity", "identity_attack", "insult", "profanity", "threat")

_SNAPSHOTS = f"""
keys AS (SELECT DISTINCT community, timezone('UTC', fetched_at) AS fetched_at FROM raw_polls WHERE feed = 'board_listing'),
prev AS (SELECT community, fetched_at, lag(fetched_at) OVER (PARTITION BY community ORDER BY fetched_at) AS prev_at FROM keys),
t AS ({BOARD_LISTING_THREADS_SQL}),
dead AS (
  SELECT p.community, p.fetched_at, t.thread_number FROM prev p JOIN t ON t.community = p.community AND t.fetched_at = p.prev_at
  WHERE NOT EXISTS (SELECT 1 FROM t c WHERE c.community = p.community AND c.fetched_at = p.fetched_at AND c.thread_number = t.thread_number))"""

DEAD_THREADS_SQL = f"WITH {_SNAPSHOTS} SELECT community, fetched_at, thread_number FROM dead"

REFRESH_TARGETS_SQL = f"""WITH {_SNAPSHOTS}
SELECT community, fetched_at, thread_number, false AS is_dead FROM t
UNION ALL SELECT community, fetched_at, thread_number, true FROM dead"""

FETCH_TASKS_SQL = f"""WITH targets AS ({REFRESH_TARGETS_SQL}),
pages AS (
  SELECT community, timezone('UTC', fetched_at) AS fetched_at, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.data') END AS d
  FROM raw_polls WHERE feed = 'community_listing')
SELECT community, fetched_at, 'board_thread' AS task_feed, CAST(thread_number AS VARCHAR) AS resource_id,
       CASE WHEN is_dead THEN 'vanished' ELSE 'listed' END AS reason FROM targets
UNION SELECT community, fetched_at, 'submission_page', post_id, 'listed' FROM ({COMMUNITY_LISTING_IDS_SQL})
UNION SELECT community, fetched_at, 'community_listing', json_extract_string(d, '$.after'), 'next_page' FROM pages
WHERE json_type(d) = 'OBJECT' AND json_extract_string(d, '$.after') <> ''"""

INGEST_BOARD_POLLS_SQL = f"""
WITH p AS ({BOARD_THREAD_POSTS_SQL}),
v AS (SELECT *, row_number() OVER (PARTITION BY board_name, post_number, created_at ORDER BY fetched_at, data) AS r
      FROM p WHERE board_name IS NOT NULL AND thread_number IS NOT NULL AND post_number IS NOT NULL AND created_at IS NOT NULL)
SELECT board_name, thread_number, post_number, created_at, data, CAST(created_at AS DATE) AS day FROM v
WHERE r = 1 AND NOT EXISTS (
  SELECT 1 FROM board_posts b WHERE b.board_name = v.board_name AND b.post_number = v.post_number
                                AND timezone('UTC', b.created_at) = v.created_at)"""

INGEST_REDDIT_POLLS_SQL = f"""
WITH s AS ({SUBMISSION_PAGE_POSTS_SQL}),
c AS ({SUBMISSION_PAGE_COMMENTS_SQL}),
sv AS (SELECT *, row_number() OVER (PARTITION BY created_at, subreddit, post_id ORDER BY fetched_at, data) AS r
       FROM s WHERE subreddit IS NOT NULL AND post_id IS NOT NULL AND created_at IS NOT NULL),
cv AS (SELECT *, row_number() OVER (PARTITION BY created_at, post_id, comment_id ORDER BY fetched_at, data) AS r
       FROM c WHERE subreddit IS NOT NULL AND post_id IS NOT NULL AND comment_id IS NOT NULL AND created_at IS NOT NULL)
SELECT 'submission' AS kind, subreddit, post_id, CAST(NULL AS VARCHAR) AS comment_id, created_at, author, title, data,
       CAST(created_at AS DATE) AS day
FROM sv WHERE r = 1 AND NOT EXISTS (
  SELECT 1 FROM submissions x WHERE timezone('UTC', x.created_at) = sv.created_at AND x.subreddit = sv.subreddit AND x.post_id = sv.post_id)
UNION ALL
SELECT 'comment', subreddit, post_id, comment_id, created_at, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), data,
       CAST(created_at AS DATE)
FROM cv WHERE r = 1 AND NOT EXISTS (
  SELECT 1 FROM post_comments x WHERE timezone('UTC', x.created_at) = cv.created_at AND x.post_id = cv.post_id AND x.comment_id = cv.comment_id)"""

_PENDING = f"""
i AS ({ITEMS_SELECT}),
t AS (SELECT item_id, kind, CASE WHEN kind = 'submission' THEN coalesce(body, title, '') ELSE body END AS text, toxicity_scores FROM i),
pending AS (SELECT item_id, kind, substr(text, 1, 20000) AS text FROM t
            WHERE toxicity_scores IS NULL AND text IS NOT NULL
              AND item_id NOT IN (SELECT item_id FROM score_log WHERE status IN ('scored', 'skipped')))"""

PENDING_SCORING_SQL = f"WITH {_PENDING} SELECT item_id, kind, text FROM pending"

SCORING_BACKLOG_SQL = f"""WITH {_PENDING}
SELECT k.kind, CAST(count(p.item_id) AS BIGINT) AS pending, round(count(p.item_id) * 1.05 / 3600.0, 6) AS est_hours
FROM (VALUES ('board_post'), ('submission'), ('comment')) k(kind) LEFT JOIN pending p ON p.kind = k.kind GROUP BY k.kind"""

MERGE_SCORES_SQL = f"""
WITH i AS ({ITEMS_SELECT}),
l AS (SELECT item_id, first(toxicity_scores ORDER BY {", ".join(f"toxicity_scores.{a} NULLS FIRST" for a in _ATTRS)}) AS logged
      FROM score_log
      WHERE status = 'scored' AND toxicity_scores IS NOT NULL GROUP BY item_id)
SELECT i.item_id, i.kind,
       CASE WHEN i.toxicity_scores IS NOT NULL THEN 'stored' WHEN l.logged IS NOT NULL THEN 'log' END AS source,
       coalesce(i.toxicity_scores, l.logged) AS toxicity_scores
FROM i LEFT JOIN l USING (item_id)"""

def _attr(a: str) -> str:
    key = f"list_filter(json_keys(a), lambda k: lower(k) = '{a}')[1]"
    v = f"json_extract(a, '$.\"' || {key} || '\".summaryScore.value')"
    return f"CASE WHEN json_type({v}) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST({v} AS DOUBLE) END"


FLATTEN_SCORE_RESPONSES_SQL = f"""
WITH r AS (SELECT item_id, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
                                 AND json_type(json_extract(payload, '$.attributeScores')) = 'OBJECT'
                                THEN json_extract(payload, '$.attributeScores') END AS a FROM classifier_responses),
v AS (SELECT item_id, {", ".join(f"{_attr(a)} AS {a}" for a in _ATTRS)} FROM r)
SELECT item_id, CASE WHEN {" OR ".join(f"{a} IS NOT NULL" for a in _ATTRS)}
                     THEN struct_pack({", ".join(f"{a} := {a}" for a in _ATTRS)}) END AS toxicity_scores
FROM v"""

SCORE_FROM_RESPONSES_SQL = f"""WITH {_PENDING.replace("substr(text, 1, 20000)", "text")},
f AS ({FLATTEN_SCORE_RESPONSES_SQL}),
r AS (SELECT p.item_id, min(length(regexp_replace(p.text, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'))) < 3 AS short, any_value(f.toxicity_scores) AS s
      FROM pending p JOIN f ON f.item_id = p.item_id GROUP BY p.item_id)
SELECT item_id, CASE WHEN short THEN 'skipped' WHEN s IS NULL THEN 'failed' ELSE 'scored' END AS status,
       CASE WHEN NOT short THEN s END AS toxicity_scores
FROM r"""

# A version's top-level fields in the order of their keys.
_FIELDS = "list_sort(list_transform(json_keys(data), lambda k: k || '=' || coalesce(CAST(json_extract(data, '$.\"' || k || '\"') AS VARCHAR), '')))"

FIRST_COLLECTION_SQL = f"""
WITH v AS (
  SELECT 'board_post' AS kind, board_name AS community, created_at, board_name AS k1, CAST(post_number AS VARCHAR) AS k2, data, fetched_at FROM ({BOARD_THREAD_POSTS_SQL})
  WHERE thread_number IS NOT NULL
  UNION ALL SELECT 'submission', subreddit, created_at, subreddit, post_id, data, fetched_at FROM ({SUBMISSION_PAGE_POSTS_SQL})
  UNION ALL SELECT 'comment', subreddit, created_at, post_id, comment_id, data, fetched_at FROM ({SUBMISSION_PAGE_COMMENTS_SQL})),
k AS (SELECT kind, arg_min(community, fetched_at) AS community, created_at, count(DISTINCT {_FIELDS}) AS versions FROM v
      WHERE k1 IS NOT NULL AND k2 IS NOT NULL AND created_at IS NOT NULL GROUP BY kind, k1, k2, created_at)
SELECT kind, community, CAST(created_at AS DATE) AS day, count(*) AS n_rows, count(*) FILTER (versions > 1) AS n_edited FROM k GROUP BY ALL"""

CAPPED_SAMPLE_SQL = f"""
WITH i AS ({ITEMS_SELECT}),
r AS (SELECT item_id, kind, created_at, row_number() OVER (PARTITION BY kind ORDER BY md5(item_id), item_id) AS rn FROM i)
SELECT item_id, kind, created_at FROM r
WHERE rn <= CASE kind WHEN 'board_post' THEN 10000 WHEN 'submission' THEN 7000 ELSE 3000 END"""

TOXIC_CORPUS_SQL = f"""
WITH i AS ({ITEMS_SELECT}),
c AS (SELECT item_id, body AS text, toxicity_scores.toxicity AS tox FROM i
      WHERE kind = 'board_post' AND toxicity_scores IS NOT NULL AND body IS NOT NULL AND length(body) > 10),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE tox > 0.35::DOUBLE) AS nt, count(*) FILTER (WHERE tox <= 0.35::DOUBLE) AS nn FROM c)
SELECT item_id, text, tox AS toxicity FROM c, s WHERE s.n >= 50 AND s.nt >= 10 AND s.nn >= 10 AND tox > 0.35::DOUBLE"""

_ANY = " OR ".join(f"contains({sql_lower('data')}, '{k}')" for k in CONFLICT_KEYWORDS)


def _clean(expr: str, n: int) -> str:
    return f"substr(replace({expr}, chr(10), ' '), 1, {n})"


EXPORT_BOARD_MATCHES_SQL = f"""
SELECT board_name AS board, thread_number AS thread, post_number AS post, timezone('UTC', created_at) AS timestamp,
       {_clean("json_extract_string(data, '$.com')", 500)} AS text, '4chan' AS platform
FROM board_posts WHERE {_ANY}"""

EXPORT_SUBMISSION_MATCHES_SQL = f"""
SELECT subreddit, post_id, timezone('UTC', created_at) AS timestamp, {_clean("title", 200)} AS title,
       {_clean("json_extract_string(data, '$.selftext')", 500)} AS body, 'reddit' AS platform
FROM submissions WHERE {_ANY}"""

EXPORT_COMMENT_MATCHES_SQL = f"""
SELECT subreddit, post_id, comment_id, timezone('UTC', created_at) AS timestamp,
       {_clean("json_extract_string(data, '$.body')", 500)} AS body, 'reddit' AS platform
FROM post_comments WHERE {_ANY}"""

STREAM_INGEST_POLLS_SQL = f"""
WITH b AS ({INGEST_BOARD_POLLS_SQL}), r AS ({INGEST_REDDIT_POLLS_SQL})
SELECT 'board_post' AS kind, board_name AS community, CAST(thread_number AS VARCHAR) AS thread_id,
       CAST(post_number AS VARCHAR) AS local_id, created_at, data FROM b
UNION ALL
SELECT kind, subreddit, post_id, CASE WHEN kind = 'submission' THEN post_id ELSE comment_id END, created_at, data FROM r"""

SCORING_PROGRESS_DAILY_SQL = f"""
WITH i AS ({ITEMS_SELECT}),
t AS (SELECT item_id, kind, CAST(created_at AS DATE) AS day, toxicity_scores,
             CASE WHEN kind = 'submission' THEN coalesce(body, title, '') ELSE body END AS text FROM i),
f AS (SELECT item_id, bool_or(status = 'scored' AND toxicity_scores IS NOT NULL) AS logged,
             bool_or(status IN ('scored', 'skipped')) AS settled FROM score_log GROUP BY item_id)
SELECT kind, day, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE t.toxicity_scores IS NOT NULL) AS BIGINT) AS n_stored,
       CAST(count(*) FILTER (WHERE t.toxicity_scores IS NULL AND coalesce(f.logged, false)) AS BIGINT) AS n_logged,
       CAST(count(*) FILTER (WHERE t.toxicity_scores IS NULL AND t.text IS NOT NULL AND NOT coalesce(f.settled, false)) AS BIGINT) AS n_pending
FROM t LEFT JOIN f USING (item_id) GROUP BY kind, day"""
