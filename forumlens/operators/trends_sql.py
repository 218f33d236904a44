"""DuckDB SQL that states what the daily series and the platform comparison return with default parameters."""

from forumlens.functions.keywords import TREND_KEYWORDS
from forumlens.operators.items_sql import ITEMS_SELECT, sql_lower
from forumlens.schemas import SCORE_ATTRIBUTES

COMMUNITY_TOXICITY_TREND_SQL = f"""
WITH i AS (SELECT platform, community, CAST(created_at AS DATE) AS day, toxicity_scores.toxicity AS tox FROM ({ITEMS_SELECT}) x),
d AS (SELECT platform, community, day, count(*) AS n_rows, count(tox) AS n_scored, avg(tox) AS mean, count(*) FILTER (tox > 0.35) AS high FROM i GROUP BY ALL)
SELECT platform, community, day, n_rows, n_scored, round(mean, 6) AS mean_toxicity,
       round(CASE WHEN n_scored = 0 THEN 0 ELSE 100.0 * high / n_scored END, 6) AS high_pct,
       round((SELECT avg(tox) FROM i WHERE i.platform = d.platform AND i.community = d.community AND i.day BETWEEN d.day - 6 AND d.day), 6) AS trailing_mean
FROM d"""

_WORDS = ", ".join(f"('{word}')" for word in TREND_KEYWORDS)

KEYWORD_LEAD_LAG_SQL = f"""
WITH i AS (SELECT platform, CAST(created_at AS DATE) AS day, {sql_lower('data')} AS text FROM ({ITEMS_SELECT}) x),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM i),
m AS (SELECT keyword, platform, day, count(*) AS n FROM i JOIN (VALUES {_WORDS}) k(keyword) ON contains(text, keyword) GROUP BY ALL),
s AS (SELECT k.keyword, lag, coalesce(a.n, 0) AS x, coalesce(b.n, 0) AS y
      FROM days d CROSS JOIN (VALUES {_WORDS}) k(keyword) CROSS JOIN (SELECT CAST(unnest(range(-3, 4)) AS INTEGER) AS lag) l
      JOIN days e ON e.day = d.day + lag
      LEFT JOIN m a ON a.keyword = k.keyword AND a.platform = '4chan' AND a.day = d.day
      LEFT JOIN m b ON b.keyword = k.keyword AND b.platform = 'reddit' AND b.day = e.day)
SELECT keyword, lag, count(*) AS n_days, round(CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END, 6) AS correlation
FROM s GROUP BY keyword, lag"""

_SCORES = " UNION ALL ".join(
    f"SELECT '{a}' AS attribute, platform, toxicity_scores.{a} AS v FROM i WHERE toxicity_scores.{a} BETWEEN 0 AND 1" for a in SCORE_ATTRIBUTES
)

PLATFORM_SCORE_DISTANCE_SQL = f"""
WITH i AS ({ITEMS_SELECT}), s AS ({_SCORES}),
t AS (SELECT attribute, v, count(*) FILTER (platform = '4chan') AS c, count(*) FILTER (platform = 'reddit') AS r FROM s GROUP BY ALL),
w AS (SELECT *, sum(c) OVER up AS cc, sum(r) OVER up AS rr, sum(c) OVER (PARTITION BY attribute) AS cn, sum(r) OVER (PARTITION BY attribute) AS rn
      FROM t WINDOW up AS (PARTITION BY attribute ORDER BY v))
SELECT attribute, CAST(max(cn) AS BIGINT) AS chan_n, CAST(max(rn) AS BIGINT) AS reddit_n, round(max(abs(cc / cn - rr / rn)), 6) AS max_gap,
       round(sum(c * (rr - r / 2.0)) / (max(cn) * max(rn)), 6) AS chan_higher
FROM w GROUP BY attribute"""
