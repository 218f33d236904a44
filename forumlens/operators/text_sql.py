"""DuckDB SQL stating what the vocabulary and sentiment operators return with default parameters.

The sentiment text is derived straight from the stored tables by the export
rules (LF to space, cut, then the text, body or title-plus-space fallback),
which is what a CSV round trip of the exports yields.
"""

from forumlens.functions.keywords import COMMON_SENTIMENT_KEYWORDS, CONFLICT_KEYWORDS, SENTIMENT_KEYWORDS
from forumlens.functions.stopwords import default_stop_words
from forumlens.operators.items_sql import ITEMS_SELECT, sql_lower

_STOPS = "[" + ", ".join("'" + w + "'" for w in default_stop_words()) + "]"

_DOCS = f"""
i AS ({ITEMS_SELECT}),
c AS (SELECT item_id, body AS text, toxicity_scores.toxicity AS tox FROM i
      WHERE kind = 'board_post' AND toxicity_scores IS NOT NULL AND body IS NOT NULL AND length(body) > 10),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE tox > 0.35::DOUBLE) AS nt, count(*) FILTER (WHERE tox <= 0.35::DOUBLE) AS nn FROM c),
docs AS (SELECT item_id, text FROM c, s WHERE s.n >= 50 AND s.nt >= 10 AND s.nn >= 10 AND tox > 0.35::DOUBLE),
ndocs AS (SELECT count(*) AS n FROM docs),
toks AS (SELECT item_id, list_filter(regexp_extract_all({sql_lower('text')}, '[\\p{{L}}\\p{{N}}_]+'),
                                     lambda t: regexp_full_match(t, '[a-z]{{2,}}') AND NOT list_contains({_STOPS}, t)) AS kept
         FROM docs),
terms AS (SELECT item_id, unnest(list_concat(kept, list_transform(range(1, len(kept)), lambda j: kept[j] || ' ' || kept[j + 1]))) AS term
          FROM toks),
counts AS (SELECT item_id, term, count(*) AS n FROM terms GROUP BY item_id, term),
stats AS (SELECT term, count(*) AS df, sum(n) AS total FROM counts GROUP BY term),
vocab AS (SELECT term, df, total, ln((1 + (SELECT n FROM ndocs)) / (1 + df)) + 1 AS idf FROM stats
          WHERE df >= 2 AND df <= 0.8 * (SELECT n FROM ndocs) ORDER BY total DESC, term LIMIT 500),
raw AS (SELECT c.item_id, c.term, c.n * v.idf AS raw FROM counts c JOIN vocab v USING (term)),
weights AS (SELECT item_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY item_id)) AS weight FROM raw)"""

TERM_COUNTS_SQL = f"WITH {_DOCS} SELECT item_id, term, CAST(n AS BIGINT) AS n FROM counts"

TFIDF_VOCABULARY_SQL = f"WITH {_DOCS} SELECT term, CAST(df AS BIGINT) AS df, CAST(total AS BIGINT) AS total, round(idf, 6) AS idf FROM vocab"

TFIDF_WEIGHTS_SQL = f"WITH {_DOCS} SELECT item_id, term, round(weight, 6) AS weight FROM weights"

TOP_TOXIC_TERMS_SQL = f"""WITH {_DOCS},
m AS (SELECT term, sum(weight) / (SELECT n FROM ndocs) AS mean_weight FROM weights GROUP BY term)
SELECT '4chan' AS platform, CAST(row_number() OVER (ORDER BY round(mean_weight, 12) DESC, term) AS INTEGER) AS rank, term,
       round(mean_weight, 6) AS mean_weight, CAST((SELECT n FROM ndocs) AS BIGINT) AS n_toxic,
       CAST((SELECT nn FROM s) AS BIGINT) AS n_normal
FROM m ORDER BY round(mean_weight, 12) DESC, term LIMIT 20"""

_ANY = " OR ".join(f"contains({sql_lower('data')}, '{k}')" for k in CONFLICT_KEYWORDS)


def _clean(expr: str, n: int) -> str:
    return f"nullif(substr(replace({expr}, chr(10), ' '), 1, {n}), '')"


_EXPORT_TEXTS = f"""
bt AS (SELECT '4chan' AS platform, coalesce({_clean("json_extract_string(data, '$.com')", 500)}, '') AS text
       FROM board_posts WHERE {_ANY}),
st AS (SELECT 'reddit' AS platform,
              coalesce({_clean("json_extract_string(data, '$.selftext')", 500)}, coalesce({_clean("title", 200)}, '') || ' ') AS text
       FROM submissions WHERE {_ANY}),
texts AS (SELECT * FROM bt UNION ALL SELECT * FROM st),
kept AS (SELECT platform, text FROM texts WHERE length(regexp_replace(text, '^\\s+|\\s+$', '', 'g')) >= 10),
words AS (SELECT term, weight FROM lexicon WHERE role = 'word'),
tokens AS (SELECT k.platform, k.text, k.rid, unnest(regexp_extract_all({sql_lower('k.text')}, '[\\p{{L}}\\p{{N}}'']+')) AS term
           FROM (SELECT *, row_number() OVER () AS rid FROM kept) k),
sums AS (SELECT t.rid, sum(w.weight) AS s FROM tokens t JOIN words w USING (term) GROUP BY t.rid),
scored AS (SELECT k.platform, k.text, coalesce(x.s, 0) AS s FROM (SELECT *, row_number() OVER () AS rid FROM kept) k
           LEFT JOIN sums x USING (rid)),
comp AS (SELECT platform, text, CASE WHEN s = 0 THEN 0.0 ELSE s / sqrt(s * s + 15.0) END AS compound FROM scored)"""

COMPOUND_SENTIMENT_SHARES_SQL = f"""WITH {_EXPORT_TEXTS}
SELECT p.platform, CAST(count(c.platform) AS BIGINT) AS n,
       round(CASE WHEN count(c.platform) > 0 THEN 100.0 * count(*) FILTER (WHERE c.compound >= 0.05) / count(c.platform) ELSE 0 END, 6) AS pos_pct,
       round(CASE WHEN count(c.platform) > 0 THEN 100.0 * count(*) FILTER (WHERE c.compound > -0.05 AND c.compound < 0.05) / count(c.platform) ELSE 0 END, 6) AS neu_pct,
       round(CASE WHEN count(c.platform) > 0 THEN 100.0 * count(*) FILTER (WHERE c.compound <= -0.05) / count(c.platform) ELSE 0 END, 6) AS neg_pct
FROM (VALUES ('4chan'), ('reddit')) p(platform) LEFT JOIN comp c ON c.platform = p.platform GROUP BY p.platform"""


def _keyword_rows(keywords) -> str:
    values = ", ".join(f"('{k}')" for k in keywords)
    return f"""kw_rows AS (SELECT c.platform, k.keyword, c.compound FROM comp c JOIN (VALUES {values}) k(keyword)
                ON contains({sql_lower('c.text')}, k.keyword))"""


KEYWORD_SENTIMENT_SQL = f"""WITH {_EXPORT_TEXTS}, {_keyword_rows(SENTIMENT_KEYWORDS)}
SELECT platform, keyword, CAST(count(*) AS BIGINT) AS n, round(avg(compound), 6) AS mean_compound FROM kw_rows GROUP BY ALL"""

COMMON_KEYWORD_SENTIMENT_SQL = f"""WITH {_EXPORT_TEXTS}, {_keyword_rows(COMMON_SENTIMENT_KEYWORDS)},
g AS (SELECT platform, keyword, count(*) AS n, avg(compound) AS m FROM kw_rows GROUP BY ALL)
SELECT a.keyword, CAST(a.n AS BIGINT) AS chan_n, round(a.m, 6) AS chan_mean, CAST(b.n AS BIGINT) AS reddit_n, round(b.m, 6) AS reddit_mean
FROM g a JOIN g b ON a.keyword = b.keyword AND a.platform = '4chan' AND b.platform = 'reddit'
WHERE a.n > 5 AND b.n > 5"""

SENTIMENT_REPORT_SQL = COMPOUND_SENTIMENT_SHARES_SQL

POLARITY_SUMMARY_SQL = f"""
WITH i AS ({ITEMS_SELECT}),
t AS (SELECT platform, row_number() OVER () AS rid, regexp_replace(body, 'http\\S+', '', 'g') AS text FROM i
      WHERE kind IN ('board_post', 'comment') AND body IS NOT NULL AND length(body) > 20),
words AS (SELECT term, weight FROM lexicon WHERE role = 'word'),
tokens AS (SELECT rid, unnest(regexp_extract_all({sql_lower('text')}, '[\\p{{L}}\\p{{N}}'']+')) AS term FROM t),
m AS (SELECT rid, avg(w.weight / 4.0) AS pol FROM tokens JOIN words w USING (term) GROUP BY rid),
p AS (SELECT t.platform, coalesce(m.pol, 0.0) AS pol FROM t LEFT JOIN m USING (rid))
SELECT k.platform, CAST(count(p.platform) AS BIGINT) AS n,
       round(CASE WHEN count(p.platform) > 0 THEN 100.0 * count(*) FILTER (WHERE p.pol > 0.1) / count(p.platform) ELSE 0 END, 6) AS pos_pct,
       round(CASE WHEN count(p.platform) > 0 THEN 100.0 * count(*) FILTER (WHERE p.pol >= -0.1 AND p.pol <= 0.1) / count(p.platform) ELSE 0 END, 6) AS neu_pct,
       round(CASE WHEN count(p.platform) > 0 THEN 100.0 * count(*) FILTER (WHERE p.pol < -0.1) / count(p.platform) ELSE 0 END, 6) AS neg_pct,
       round(avg(p.pol), 6) AS mean_polarity
FROM (VALUES ('4chan'), ('reddit')) k(platform) LEFT JOIN p ON p.platform = k.platform GROUP BY k.platform"""
