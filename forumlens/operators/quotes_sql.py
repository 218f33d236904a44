"""DuckDB SQL that states what the quote chain report returns."""

QUOTE_CHAIN_TOXICITY_SQL = r"""
WITH RECURSIVE posts AS (
  SELECT row_number() OVER () AS row_no, board_name, post_number, toxicity_scores.toxicity AS tox,
         list_distinct(regexp_extract_all(json_extract_string(data, '$.com'), '&gt;&gt;([0-9]+)', 1)) AS quotes
  FROM board_posts
), quoted AS (
  SELECT row_no, board_name, post_number, TRY_CAST(unnest(quotes) AS BIGINT) AS quoted FROM posts
), links AS (
  SELECT q.* FROM quoted q SEMI JOIN posts p ON p.board_name = q.board_name AND p.post_number = q.quoted
  WHERE q.quoted < q.post_number
), reached AS (
  SELECT board_name, post_number, 0 AS depth FROM posts
  UNION
  SELECT l.board_name, l.post_number, r.depth + 1 FROM links l JOIN reached r ON r.board_name = l.board_name AND r.post_number = l.quoted
), depths AS (
  SELECT board_name, post_number, max(depth) AS depth FROM reached GROUP BY ALL
), own AS (
  SELECT l.row_no, max(d.depth) + 1 AS depth FROM links l
  JOIN depths d ON d.board_name = l.board_name AND d.post_number = l.quoted GROUP BY ALL
)
SELECT p.board_name, CAST(coalesce(o.depth, 0) AS INTEGER) AS depth, count(*) AS n_posts, count(tox) AS n_scored, round(avg(tox), 6) AS mean_toxicity
FROM posts p LEFT JOIN own o USING (row_no) GROUP BY 1, 2
"""
