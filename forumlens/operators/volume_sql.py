"""DuckDB SQL stating what the volume and activity operators return with default parameters."""

from forumlens.operators.items_sql import ITEMS_SELECT

HOURLY_VOLUME_SQL = f"""
SELECT platform, date_trunc('hour', created_at) AS hour, CAST(count(*) AS BIGINT) AS n
FROM ({ITEMS_SELECT}) i GROUP BY ALL"""

ALIGN_HOURLY_VOLUME_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour,
       CAST(count(*) FILTER (WHERE platform = '4chan') AS BIGINT) AS chan_n,
       CAST(count(*) FILTER (WHERE platform = 'reddit') AS BIGINT) AS reddit_n
FROM ({ITEMS_SELECT}) i GROUP BY ALL"""

CUMULATIVE_VOLUME_SQL = f"""
WITH h AS ({ALIGN_HOURLY_VOLUME_SQL})
SELECT hour, chan_n, reddit_n,
       CAST(sum(chan_n) OVER (ORDER BY hour) AS BIGINT) AS chan_cum,
       CAST(sum(reddit_n) OVER (ORDER BY hour) AS BIGINT) AS reddit_cum
FROM h WHERE (SELECT sum(chan_n) FROM h) > 0 AND (SELECT sum(reddit_n) FROM h) > 0"""

_POL = f"""(SELECT * FROM ({ITEMS_SELECT}) i WHERE kind = 'board_post' AND community = 'pol'
            AND created_at >= TIMESTAMP '2025-11-01 00:00:00' AND created_at < TIMESTAMP '2025-11-15 00:00:00')"""

DAILY_BOARD_ACTIVITY_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS total_posts,
       CAST(count(*) FILTER (WHERE is_thread_start) AS BIGINT) AS new_threads
FROM {_POL} b GROUP BY ALL"""

DAILY_NEW_THREADS_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n FROM {_POL} b WHERE is_thread_start GROUP BY ALL"""

HOURLY_BOARD_POSTS_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, CAST(count(*) AS BIGINT) AS n FROM {_POL} b GROUP BY ALL"""

TABLE_COUNTS_SQL = """
SELECT 'board_post' AS kind, CAST(count(*) AS BIGINT) AS n_rows FROM board_posts
UNION ALL SELECT 'submission', CAST(count(*) AS BIGINT) FROM submissions
UNION ALL SELECT 'comment', CAST(count(*) AS BIGINT) FROM post_comments"""

COLLECTION_SUMMARY_SQL = f"""
WITH i AS ({ITEMS_SELECT})
SELECT k.kind, CAST(count(i.kind) AS BIGINT) AS n_rows, min(i.created_at) AS first_at, max(i.created_at) AS last_at,
       CAST(floor((epoch_us(max(i.created_at)) - epoch_us(min(i.created_at))) / 86400000000.0) AS BIGINT) AS duration_days,
       CAST(count(i.toxicity_scores) AS BIGINT) AS n_scored,
       round(CASE WHEN count(i.kind) > 0 THEN 100.0 * count(i.toxicity_scores) / count(i.kind) ELSE 0 END, 6) AS coverage_pct,
       round(coalesce(avg(i.toxicity_scores.toxicity), 0), 6) AS mean_toxicity
FROM (VALUES ('board_post'), ('submission'), ('comment')) k(kind) LEFT JOIN i ON i.kind = k.kind
GROUP BY k.kind"""
