"""Result SQL (DuckDB dialect) for jobs over scoring requests."""

from contactml.plans.extract_tables_sql import FEATURE_LIST, USABLE_ROWS

_FEATURES = [f.strip() for f in FEATURE_LIST.split(",")]


def _long(columns: str, source: str) -> str:
    return " UNION ALL ".join(f"SELECT {columns}'{f}' AS feature, CAST({f} AS DOUBLE) AS v FROM {source}" for f in _FEATURES)


REQUEST_VALUES_AGAINST_TRAINING_SQL = f"""
WITH q AS (SELECT DISTINCT ON (request_id) * FROM score_requests), u AS ({USABLE_ROWS}),
s AS ({_long("client, ", "q")}), t AS ({_long("", "u")}),
r AS (SELECT feature, min(v) AS lo, max(v) AS hi, count(*) AS n FROM t GROUP BY feature),
c AS (SELECT client, feature, count(*) AS n, count(v) AS known FROM s GROUP BY client, feature),
x AS (SELECT DISTINCT feature, v FROM s WHERE v IS NOT NULL UNION SELECT DISTINCT feature, v FROM t),
sc AS (SELECT client, feature, v, count(*) AS m FROM s WHERE v IS NOT NULL GROUP BY ALL),
tc AS (SELECT feature, v, count(*) AS m FROM t GROUP BY ALL),
tx AS (SELECT x.feature, x.v, coalesce(sum(tc.m), 0) AS below FROM x LEFT JOIN tc ON tc.feature = x.feature AND tc.v <= x.v GROUP BY ALL),
d AS (SELECT c.client, c.feature, x.v, coalesce(sum(sc.m), 0) / c.known AS share
      FROM c JOIN x ON x.feature = c.feature LEFT JOIN sc ON sc.client = c.client AND sc.feature = c.feature AND sc.v <= x.v
      WHERE c.known > 0 GROUP BY c.client, c.feature, x.v, c.known),
k AS (SELECT d.client, d.feature, max(abs(d.share - tx.below / r.n)) AS distance
      FROM d JOIN tx ON tx.feature = d.feature AND tx.v = d.v JOIN r ON r.feature = d.feature GROUP BY ALL),
o AS (SELECT s.client, s.feature, count(*) FILTER (v < lo OR v > hi) / count(v) AS outside_share
      FROM s JOIN r ON r.feature = s.feature WHERE v IS NOT NULL GROUP BY ALL)
SELECT c.client, c.feature, c.n, 1 - c.known / c.n AS null_share, o.outside_share, k.distance
FROM c LEFT JOIN o ON o.client = c.client AND o.feature = c.feature LEFT JOIN k ON k.client = c.client AND k.feature = c.feature
"""
