"""Result SQL (DuckDB dialect) for the extract jobs, over a view named ``train_rows``.

Each constant states what one job in :mod:`contactml.plans.extract_tables`
returns, written independently of the Spark code; tests compare the two.
"""

FEATURE_LIST = "pssm_central_1_p, pssm_r1_3_h, pssm_r1_2_f, pssm_r2_0_g, pssm_r1_m4_i, pssm_r1_2_h"
_FEATURES = [f.strip() for f in FEATURE_LIST.split(",")]


def keyed_draw(purpose: str, key: str = "pair_id") -> str:
    """u(purpose, key) in DuckDB: first 8 hex digits of an MD5 as a fraction of 2^32."""
    return f"(CAST('0x' || substr(md5('{purpose}:31:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0)"


USABLE = " AND ".join(f"{f} IS NOT NULL" for f in _FEATURES) + " AND class IN (0, 1)"
USABLE_ROWS = f"SELECT * FROM train_rows WHERE {USABLE}"

ROWS_PER_CLASS_SQL = "SELECT class, CAST(count(*) AS BIGINT) AS n FROM train_rows GROUP BY class"

POSITIVE_NEGATIVE_RATIO_SQL = """
SELECT n_pos, n_neg, CASE WHEN n_neg = 0 THEN NULL ELSE n_pos / CAST(n_neg AS DOUBLE) END AS ratio
FROM (SELECT CAST(count(*) FILTER (WHERE class = 1) AS BIGINT) AS n_pos,
             CAST(count(*) FILTER (WHERE class = 0) AS BIGINT) AS n_neg
      FROM train_rows)
"""

USABLE_FEATURE_RANGES_SQL = f"WITH u AS ({USABLE_ROWS})\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{f}' AS feature, CAST(min({f}) AS DOUBLE) AS lo, CAST(max({f}) AS DOUBLE) AS hi FROM u"
    for i, f in enumerate(_FEATURES)
)

USABLE_FEATURE_RANGES_BY_CLASS_SQL = f"WITH u AS ({USABLE_ROWS})\n" + "\nUNION ALL\n".join(
    f"SELECT class, '{f}' AS feature, CAST(count(*) AS BIGINT) AS n, CAST(min({f}) AS DOUBLE) AS lo, "
    f"CAST(max({f}) AS DOUBLE) AS hi, avg({f}) AS mean FROM u GROUP BY class"
    for f in _FEATURES
)

_BALANCED = f"""
u AS ({USABLE_ROWS}),
c AS (SELECT count(*) FILTER (WHERE class = 1) AS n1, count(*) FILTER (WHERE class = 0) AS n0 FROM u),
p AS (SELECT CASE WHEN n1 <= n0 THEN 1 ELSE 0 END AS small,
             CAST(least(n1, n0) AS DOUBLE) / greatest(n1, n0) AS frac FROM c),
kept AS (SELECT u.* FROM u, p WHERE u.class = p.small OR {keyed_draw('balance')} < p.frac)
"""

KEYED_UNDERSAMPLE_SQL = f"WITH {_BALANCED} SELECT * FROM kept"

BALANCE_BEFORE_AFTER_SQL = f"""
WITH {_BALANCED}
SELECT 'before' AS stage, class AS label, CAST(count(*) AS BIGINT) AS n FROM u GROUP BY class
UNION ALL
SELECT 'after' AS stage, class AS label, CAST(count(*) AS BIGINT) AS n FROM kept GROUP BY class
"""

_ROLE = (
    f"CASE WHEN {keyed_draw('split')} >= 0.7 THEN 'test' "
    f"WHEN {keyed_draw('valid')} < 0.8 THEN 'fit' ELSE 'valid' END"
)
_SPLIT = f"CASE WHEN {keyed_draw('split')} < 0.7 THEN 'train' ELSE 'test' END"

ROLE_CLASS_COUNTS_SQL = f"""
SELECT role, class, CAST(count(*) AS BIGINT) AS n
FROM (SELECT {_ROLE} AS role, class FROM ({USABLE_ROWS}))
GROUP BY role, class
"""

TEST_ROWS_WITH_TRAIN_TWINS_SQL = f"""
WITH r AS (SELECT *, {_SPLIT} AS role FROM ({USABLE_ROWS})),
t AS (SELECT * FROM r WHERE role = 'test'),
tw AS (SELECT * FROM t WHERE EXISTS (
    SELECT 1 FROM r AS s WHERE s.role = 'train'
    AND {" AND ".join(f"s.{f} = t.{f}" for f in _FEATURES)}))
SELECT CAST((SELECT count(*) FROM t) AS BIGINT) AS n_test,
       CAST((SELECT count(*) FROM tw) AS BIGINT) AS n_twin,
       CASE WHEN (SELECT count(*) FROM t) = 0 THEN NULL
            ELSE (SELECT count(*) FROM tw) / CAST((SELECT count(*) FROM t) AS DOUBLE) END AS share
"""

THREE_COLUMNS_SQL = "SELECT class, pssm_r1_m4_i, pssm_central_1_p FROM train_rows"

FEATURE_ARRAY_AND_LABEL_SQL = f"""
SELECT pair_id, [{", ".join(f"CAST({f} AS DOUBLE)" for f in _FEATURES)}] AS features, CAST(class AS DOUBLE) AS label
FROM train_rows
"""

POSITIVE_ROWS_SQL = "SELECT * FROM train_rows WHERE class = 1"

STACKED_FEATURES_SQL = f"""
SELECT 'train_rows' AS source, {FEATURE_LIST} FROM train_rows
UNION ALL
SELECT 'score_requests' AS source, {FEATURE_LIST} FROM score_requests
"""

USABLE_FEATURE_ARRAYS_SQL = f"""
SELECT pair_id, [{", ".join(f"CAST({f} AS DOUBLE)" for f in _FEATURES)}] AS features, CAST(class AS DOUBLE) AS label
FROM ({USABLE_ROWS})
"""


def _scaled(f: str, src: str = "r") -> str:
    return (
        f"CASE WHEN {src}.hi_{f} = {src}.lo_{f} THEN 0.5 "
        f"ELSE ({f} - {src}.lo_{f}) / CAST({src}.hi_{f} - {src}.lo_{f} AS DOUBLE) END"
    )


def _ranges(where: str = "TRUE") -> str:
    cols = ", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in _FEATURES)
    return f"SELECT {cols} FROM u WHERE {where}"


USABLE_SCALED_SQL = f"""
WITH u AS ({USABLE_ROWS}), r AS ({_ranges()})
SELECT pair_id, [{", ".join(_scaled(f) for f in _FEATURES)}] AS scaled, CAST(class AS DOUBLE) AS label
FROM u, r
"""

SCALED_BY_TRAIN_RANGES_SQL = f"""
WITH u AS (SELECT *, {_SPLIT} AS role FROM ({USABLE_ROWS})), r AS ({_ranges("role = 'train'")})
SELECT pair_id, role, [{", ".join(_scaled(f) for f in _FEATURES)}] AS scaled, CAST(class AS DOUBLE) AS label
FROM u, r
"""

FIRST_20_SCALED_SQL = f"""
WITH u AS ({USABLE_ROWS}), r AS ({_ranges()})
SELECT pair_id,
       [{", ".join(f"CAST({f} AS DOUBLE)" for f in _FEATURES)}] AS features,
       [{", ".join(_scaled(f) for f in _FEATURES)}] AS scaled,
       CAST(class AS DOUBLE) AS label
FROM u, r ORDER BY pair_id LIMIT 20
"""

FLAT_SCALED_SQL = f"""
WITH u AS ({USABLE_ROWS}), r AS ({_ranges()})
SELECT pair_id, {", ".join(f"{_scaled(f)} AS scaled_{f}" for f in _FEATURES)}, CAST(class AS DOUBLE) AS label
FROM u, r
"""

KEYED_TEN_PERCENT_SQL = f"SELECT * FROM train_rows WHERE {keyed_draw('sample')} < 0.1"

KEYED_TRAIN_TEST_ROLES_SQL = f"SELECT pair_id, class, {_SPLIT} AS role FROM train_rows"

KEYED_FIT_VALID_TEST_ROLES_SQL = f"SELECT pair_id, class, {_ROLE} AS role FROM train_rows"

_TWIN_DRAW = keyed_draw("twins", "concat_ws(':', pssm_central_1_p, pssm_r1_3_h, pssm_r1_2_f, pssm_r2_0_g, pssm_r1_m4_i, pssm_r1_2_h)")

ROLES_WITHOUT_TWINS_SQL = f"""
WITH r AS (SELECT pair_id, class, {_TWIN_DRAW} AS u FROM ({USABLE_ROWS})),
g AS (SELECT u, count(*) AS n FROM r GROUP BY u),
c AS (SELECT u, sum(n) OVER (ORDER BY u) - 0.7 * sum(n) OVER () AS over, 0.7 * sum(n) OVER () - sum(n) OVER (ORDER BY u) + n AS under FROM g)
SELECT pair_id, class, CASE WHEN over < 0 OR (over < under AND under > 0) THEN 'train' ELSE 'test' END AS role FROM r JOIN c USING (u)
"""
