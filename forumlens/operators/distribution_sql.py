"""DuckDB SQL stating what the distribution operators return with default parameters."""

from forumlens.operators.items_sql import ITEMS_SELECT

# Scored rows with a toxicity value in [0, 1].
_SCORED = f"""
scored AS (
  SELECT platform, toxicity_scores.toxicity AS t FROM ({ITEMS_SELECT}) i
  WHERE toxicity_scores IS NOT NULL AND toxicity_scores.toxicity IS NOT NULL
    AND toxicity_scores.toxicity >= 0 AND toxicity_scores.toxicity <= 1
)"""

_FIXED_BIN = " + ".join(f"CASE WHEN t >= {i}::DOUBLE * 0.05::DOUBLE THEN 1 ELSE 0 END" for i in range(1, 20))

TOXICITY_HISTOGRAM_SQL = f"""
WITH {_SCORED},
binned AS (SELECT platform, ({_FIXED_BIN}) AS bin FROM scored),
spine AS (SELECT p.platform, b.bin FROM (SELECT DISTINCT platform FROM binned) p, range(0, 20) b(bin))
SELECT s.platform, CAST(s.bin AS INTEGER) AS bin, round(s.bin::DOUBLE * 0.05::DOUBLE, 6) AS left_edge,
       CAST(count(x.bin) AS BIGINT) AS n
FROM spine s LEFT JOIN binned x ON x.platform = s.platform AND x.bin = s.bin
GROUP BY s.platform, s.bin
"""

TOXICITY_HISTOGRAM_AUTO_SQL = f"""
WITH {_SCORED},
r0 AS (SELECT platform, min(t) AS lo0, max(t) AS hi0 FROM scored GROUP BY platform),
r AS (SELECT platform, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
binned AS (
  SELECT s.platform, least(greatest(floor((s.t - r.lo) * 50.0 / (r.hi - r.lo)), 0), 49) AS bin
  FROM scored s JOIN r USING (platform)),
spine AS (SELECT r.platform, r.lo, r.hi, b.bin FROM r, range(0, 50) b(bin))
SELECT s.platform, CAST(s.bin AS INTEGER) AS bin,
       round(s.lo + s.bin * ((s.hi - s.lo) / 50.0), 6) AS left_edge,
       round(CASE WHEN s.bin = 49 THEN s.hi ELSE s.lo + (s.bin + 1) * ((s.hi - s.lo) / 50.0) END, 6) AS right_edge,
       CAST(count(x.bin) AS BIGINT) AS n
FROM spine s LEFT JOIN binned x ON x.platform = s.platform AND x.bin = s.bin
GROUP BY s.platform, s.bin, s.lo, s.hi
"""

TOXICITY_STATS_SQL = f"""
WITH {_SCORED}
SELECT platform, CAST(count(*) AS BIGINT) AS n, round(avg(t), 6) AS mean_toxicity FROM scored GROUP BY platform
UNION ALL
SELECT 'all', CAST(count(*) AS BIGINT), round(avg(t), 6) FROM scored
"""

TOXICITY_CDF_SQL = f"""
WITH {_SCORED}
SELECT platform, CAST(rn AS BIGINT) AS rank, t AS toxicity, rn / cnt AS height
FROM (SELECT platform, t, row_number() OVER (PARTITION BY platform ORDER BY t) AS rn,
             count(*) OVER (PARTITION BY platform) AS cnt FROM scored)
"""

TOXICITY_CDF_COMPACT_SQL = f"""
WITH {_SCORED},
c AS (SELECT platform, t, count(*) AS k FROM scored GROUP BY platform, t),
cum AS (SELECT platform, t, sum(k) OVER (PARTITION BY platform ORDER BY t) AS upto,
               sum(k) OVER (PARTITION BY platform) AS total FROM c)
SELECT platform, t AS toxicity, CAST(upto AS BIGINT) AS n_at_or_below, upto / total AS height FROM cum
"""

_ATTRS = ("toxicity", "severe_toxicity", "identity_attack", "insult", "profanity", "threat")

ATTRIBUTE_MEANS_SQL = f"""
WITH s AS (SELECT * FROM ({ITEMS_SELECT}) i WHERE toxicity_scores IS NOT NULL)
""" + "\nUNION ALL\n".join(
    f"SELECT platform, '{a}' AS attribute, CAST(count(toxicity_scores.{a}) AS BIGINT) AS n, "
    f"round(avg(toxicity_scores.{a}), 6) AS mean_score FROM s GROUP BY platform"
    for a in _ATTRS
)

ATTRIBUTE_RATIO_SQL = f"""
WITH s AS (SELECT * FROM ({ITEMS_SELECT}) i WHERE toxicity_scores IS NOT NULL),
m AS (SELECT platform, {", ".join(f"avg(toxicity_scores.{a}) AS {a}" for a in _ATTRS)} FROM s GROUP BY platform),
c AS (SELECT * FROM m WHERE platform = '4chan'),
r AS (SELECT * FROM m WHERE platform = 'reddit')
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS attribute, round(c.{a}, 6) AS chan_mean, round(r.{a}, 6) AS reddit_mean, "
    f"round(CASE WHEN r.{a} > 0 THEN c.{a} / r.{a} ELSE 0 END, 6) AS ratio FROM c, r"
    for a in _ATTRS
)
