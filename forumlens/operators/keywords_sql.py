"""DuckDB SQL stating what the keyword reports return with their default keyword lists."""

from forumlens.functions.keywords import (
    CONFLICT_KEYWORDS,
    CONTRAST_KEYWORDS,
    SHIFT_KEYWORDS,
    TABLE_KEYWORDS,
    TREND_KEYWORDS,
)
from forumlens.operators.items_sql import ITEMS_SELECT, sql_lower


def _keyword_table(keywords) -> str:
    rows = ", ".join(f"('{k}', {i + 1})" for i, k in enumerate(keywords))
    return f"(VALUES {rows}) kw(keyword, position)"


def _rates(texts: str, keywords, with_ratio: bool) -> str:
    ratio = (
        ", round(CASE WHEN lp > 0 THEN hp / lp ELSE 0 END, 6) AS ratio" if with_ratio else ""
    )
    return f"""
WITH t AS ({texts}),
g AS (SELECT {sql_lower('text')} AS lt, CASE WHEN tox > 0.35::DOUBLE THEN 'high' WHEN tox <= 0.35::DOUBLE THEN 'low' END AS grp FROM t),
sizes AS (SELECT count(*) FILTER (WHERE grp = 'high') AS nh, count(*) FILTER (WHERE grp = 'low') AS nl FROM g),
hits AS (
  SELECT kw.keyword, kw.position,
         count(*) FILTER (WHERE g.grp = 'high' AND contains(g.lt, kw.keyword)) AS h,
         count(*) FILTER (WHERE g.grp = 'low' AND contains(g.lt, kw.keyword)) AS l
  FROM {_keyword_table(keywords)} LEFT JOIN g ON true GROUP BY kw.keyword, kw.position),
rates AS (
  SELECT keyword, position, nh, nl,
         CASE WHEN nh > 0 THEN 100.0 * h / nh ELSE 0 END AS hp,
         CASE WHEN nl > 0 THEN 100.0 * l / nl ELSE 0 END AS lp
  FROM hits, sizes)
SELECT keyword, CAST(position AS INTEGER) AS position, CAST(nh AS BIGINT) AS n_high, CAST(nl AS BIGINT) AS n_low,
       round(hp, 6) AS high_pct, round(lp, 6) AS low_pct{ratio}
FROM rates
"""


KEYWORD_CONTRAST_SQL = _rates(
    f"""SELECT body AS text, toxicity_scores.toxicity AS tox FROM ({ITEMS_SELECT}) i
        WHERE kind = 'board_post' AND toxicity_scores IS NOT NULL AND body IS NOT NULL
        UNION ALL
        SELECT title || ' ' || coalesce(body, ''), toxicity_scores.toxicity FROM ({ITEMS_SELECT}) i
        WHERE kind = 'submission' AND toxicity_scores IS NOT NULL""",
    CONTRAST_KEYWORDS,
    True,
)

KEYWORD_SHIFT_SQL = _rates(
    "SELECT data AS text, toxicity_scores.toxicity AS tox FROM board_posts WHERE toxicity_scores IS NOT NULL",
    SHIFT_KEYWORDS,
    False,
)


def _counts(keywords) -> str:
    return f"""
WITH i AS (SELECT kind, {sql_lower('data')} AS lt FROM ({ITEMS_SELECT}) x)
SELECT kw.keyword, CAST(kw.position AS INTEGER) AS position,
       CAST(count(*) FILTER (WHERE i.kind = 'board_post' AND contains(i.lt, kw.keyword)) AS BIGINT) AS board_n,
       CAST(count(*) FILTER (WHERE i.kind = 'submission' AND contains(i.lt, kw.keyword)) AS BIGINT) AS submission_n,
       CAST(count(*) FILTER (WHERE i.kind = 'comment' AND contains(i.lt, kw.keyword)) AS BIGINT) AS comment_n,
       CAST(count(*) FILTER (WHERE contains(i.lt, kw.keyword)) AS BIGINT) AS total
FROM {_keyword_table(keywords)} LEFT JOIN i ON true
GROUP BY kw.keyword, kw.position
"""


KEYWORD_COUNTS_SQL = _counts(TABLE_KEYWORDS)

KEYWORD_STATS_SQL = f"SELECT * FROM ({_counts(CONFLICT_KEYWORDS)}) WHERE total > 0"

_ANY_CONFLICT = " OR ".join(f"contains({sql_lower('data')}, '{k}')" for k in CONFLICT_KEYWORDS)

MATCH_TOTALS_SQL = f"""
WITH i AS (SELECT kind, ({_ANY_CONFLICT}) AS hit FROM ({ITEMS_SELECT}) x)
SELECT k.kind, CAST(count(i.kind) FILTER (WHERE i.hit) AS BIGINT) AS n
FROM (VALUES ('board_post'), ('submission'), ('comment')) k(kind) LEFT JOIN i ON i.kind = k.kind GROUP BY k.kind
UNION ALL
SELECT 'all', CAST(count(*) FILTER (WHERE hit) AS BIGINT) FROM i
"""

KEYWORD_DAILY_TREND_SQL = f"""
WITH i AS (SELECT platform, CAST(created_at AS DATE) AS day, {sql_lower('data')} AS lt FROM ({ITEMS_SELECT}) x
           WHERE kind IN ('board_post', 'submission'))
SELECT kw.keyword, i.platform, i.day, CAST(count(*) AS BIGINT) AS n
FROM {_keyword_table(TREND_KEYWORDS)} JOIN i ON contains(i.lt, kw.keyword)
GROUP BY kw.keyword, i.platform, i.day
"""
