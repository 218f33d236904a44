"""DuckDB SQL stating what the poll parsers return over the ``raw_polls`` view.

Times are converted to UTC explicitly; ``data`` is JSON text and compares equal
to the parser's output once both are parsed.
"""

_VALID = "json_valid(payload)"

BOARD_LISTING_THREADS_SQL = f"""
SELECT DISTINCT community, fetched_at, thread_number FROM (
  SELECT community, timezone('UTC', fetched_at) AS fetched_at,
         unnest(TRY_CAST(json_extract(payload, '$[*].threads[*].no') AS BIGINT[])) AS thread_number
  FROM raw_polls
  WHERE feed = 'board_listing' AND CASE WHEN {_VALID} THEN json_type(payload::JSON) = 'ARRAY' ELSE false END)
WHERE thread_number IS NOT NULL"""

BOARD_THREAD_POSTS_SQL = f"""
WITH r AS (
  SELECT community, resource_id, fetched_at,
         CASE WHEN {_VALID} AND json_type(payload::JSON) = 'OBJECT' AND json_type(json_extract(payload, '$.posts')) = 'ARRAY'
              THEN json_extract(payload, '$.posts[*]') END AS posts
  FROM raw_polls WHERE feed = 'board_thread'),
e AS (SELECT community, resource_id, fetched_at, unnest(posts) AS d FROM r)
SELECT community AS board_name, TRY_CAST(resource_id AS BIGINT) AS thread_number,
       TRY_CAST(json_extract(d, '$.no') AS BIGINT) AS post_number,
       timezone('UTC', to_timestamp(TRY_CAST(json_extract(d, '$.time') AS DOUBLE))) AS created_at,
       CAST(d AS VARCHAR) AS data, timezone('UTC', fetched_at) AS fetched_at
FROM e"""

COMMUNITY_LISTING_IDS_SQL = f"""
WITH r AS (
  SELECT community, fetched_at,
         CASE WHEN {_VALID} AND json_type(payload::JSON) = 'OBJECT' THEN json_extract(payload, '$.data') END AS d
  FROM raw_polls WHERE feed = 'community_listing'),
c AS (SELECT community, fetched_at, json_extract_string(d, '$.after') AS next_after,
             unnest(json_extract(d, '$.children[*]')) AS c
      FROM r WHERE json_type(d) = 'OBJECT')
SELECT community, timezone('UTC', fetched_at) AS fetched_at, json_extract_string(c, '$.data.id') AS post_id, next_after
FROM c WHERE json_extract_string(c, '$.data.id') IS NOT NULL AND json_extract_string(c, '$.data.id') <> ''"""

_PAGES = f"""
  SELECT community, resource_id, fetched_at, payload FROM raw_polls
  WHERE feed = 'submission_page' AND CASE WHEN {_VALID} THEN json_type(payload::JSON) = 'ARRAY' ELSE false END"""

SUBMISSION_PAGE_POSTS_SQL = f"""
WITH a AS (SELECT *, json_extract(payload, '$[0].data.children[0].data') AS s FROM ({_PAGES}))
SELECT community AS subreddit, resource_id AS post_id,
       timezone('UTC', to_timestamp(TRY_CAST(json_extract(s, '$.created_utc') AS DOUBLE))) AS created_at,
       json_extract_string(s, '$.author') AS author, json_extract_string(s, '$.title') AS title,
       CAST(s AS VARCHAR) AS data, timezone('UTC', fetched_at) AS fetched_at
FROM a WHERE s IS NOT NULL AND json_type(s) <> 'NULL'"""

SUBMISSION_PAGE_COMMENTS_SQL = f"""
WITH a AS (SELECT community, resource_id, fetched_at, unnest(json_extract(payload, '$[1].data.children[*]')) AS c FROM ({_PAGES}))
SELECT community AS subreddit, resource_id AS post_id, json_extract_string(c, '$.data.id') AS comment_id,
       timezone('UTC', to_timestamp(TRY_CAST(json_extract(c, '$.data.created_utc') AS DOUBLE))) AS created_at,
       CAST(json_extract(c, '$.data') AS VARCHAR) AS data, timezone('UTC', fetched_at) AS fetched_at
FROM a WHERE json_extract_string(c, '$.kind') = 't1' AND json_type(json_extract(c, '$.data')) NOT IN ('NULL')"""
