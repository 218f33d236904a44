"""DuckDB SQL stating what the timeline operators return with default parameters."""

from forumlens.functions.keywords import EVENT_KEYWORDS, PEAK_KEYWORD
from forumlens.operators.items_sql import ITEMS_SELECT, sql_lower

_MATCHES = f"""
m AS (
  SELECT platform, CAST(created_at AS DATE) AS day, toxicity_scores.toxicity AS tox FROM ({ITEMS_SELECT}) i
  WHERE toxicity_scores IS NOT NULL AND (
        (kind = 'board_post' AND coalesce(contains({sql_lower('body')}, '{PEAK_KEYWORD}'), false))
     OR (kind = 'submission' AND (coalesce(contains({sql_lower('title')}, '{PEAK_KEYWORD}'), false)
                                  OR coalesce(contains({sql_lower('body')}, '{PEAK_KEYWORD}'), false))))
),
d AS (SELECT platform, day, count(*) AS n, avg(tox) AS mt FROM m GROUP BY platform, day),
p AS (SELECT platform, day AS peak_date, n FROM (
        SELECT *, row_number() OVER (PARTITION BY platform ORDER BY n DESC, day) AS r FROM d) WHERE r = 1)"""

PLATFORM_PEAK_DAY_SQL = f"WITH {_MATCHES} SELECT platform, peak_date, CAST(n AS BIGINT) AS n FROM p"

PEAK_WINDOW_SQL = f"""WITH {_MATCHES}
SELECT d.platform, d.day, p.peak_date, CAST(d.day - p.peak_date AS INTEGER) AS days_from_peak, CAST(d.n AS BIGINT) AS n
FROM d JOIN p USING (platform) WHERE abs(d.day - p.peak_date) <= 3"""

PEAK_WINDOW_TOXICITY_SQL = f"""WITH {_MATCHES}
SELECT d.platform, d.day, p.peak_date, CAST(d.day - p.peak_date AS INTEGER) AS days_from_peak, CAST(d.n AS BIGINT) AS n,
       round(d.mt, 6) AS mean_toxicity
FROM d JOIN p USING (platform) WHERE abs(d.day - p.peak_date) <= 3"""

_EVENT_KW = ", ".join(f"('{k}')" for k in EVENT_KEYWORDS)

_DAILY = f"""
i AS (SELECT platform, kind, CAST(created_at AS DATE) AS day, {sql_lower('data')} AS lt FROM ({ITEMS_SELECT}) x),
d AS (SELECT kw.keyword, i.platform, i.day, count(*) AS n FROM (VALUES {_EVENT_KW}) kw(keyword)
      JOIN i ON contains(i.lt, kw.keyword) GROUP BY kw.keyword, i.platform, i.day),
a AS (SELECT keyword, day AS peak_date, n FROM (
        SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY n DESC, day) AS r FROM d WHERE platform = '4chan')
      WHERE r = 1)"""

ANCHOR_PEAK_DAY_SQL = f"WITH {_DAILY} SELECT keyword, peak_date, CAST(n AS BIGINT) AS n FROM a"

EVENT_RESPONSE_SQL = f"""WITH {_DAILY},
w AS (SELECT d.keyword, d.platform, d.day, CAST(d.day - a.peak_date AS INTEGER) AS days_from_peak, d.n
      FROM d JOIN a USING (keyword) WHERE abs(d.day - a.peak_date) <= 3)
SELECT keyword, platform, day, days_from_peak, CAST(n AS BIGINT) AS mentions,
       round(100.0 * n / max(n) OVER (PARTITION BY keyword, platform), 6) AS pct_of_max
FROM w"""
