"""Result SQL (DuckDB dialect) for the raw-line jobs, over views ``header_lines`` and ``pair_lines``.

Each constant states what one job in :mod:`contactml.plans.raw_data` returns,
written independently of the Spark code; tests compare the two.
"""

NUMBER = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"

_NAMES = """
first_inputs AS (
    SELECT dataset, header_path, arg_min(text, line_no) AS text
    FROM header_lines WHERE position('@inputs' IN text) > 0
    GROUP BY dataset, header_path),
names AS (
    SELECT dataset, header_path,
           string_split(replace(replace(regexp_replace(text, '\\r$', ''), '@inputs', ''), ' ', ''), ',') AS names
    FROM first_inputs)
"""

HEADER_COLUMN_NAMES_SQL = f"""
WITH {_NAMES}
SELECT dataset, header_path, CAST(i - 1 AS INTEGER) AS position, names[i] AS name
FROM names, range(1, len(names) + 1) AS t(i)
UNION ALL
SELECT dataset, header_path, CAST(len(names) AS INTEGER) AS position, 'class' AS name FROM names
"""

_CHECK = f"""
{_NAMES},
field_counts AS (
    SELECT dataset, len(string_split(text, ',')) AS n_fields, count(*) AS cnt
    FROM pair_lines WHERE text <> '' GROUP BY ALL),
modes AS (
    SELECT dataset, first(n_fields ORDER BY cnt DESC, n_fields ASC) AS n_fields
    FROM field_counts GROUP BY dataset),
datasets AS (SELECT DISTINCT dataset, header_path FROM header_lines),
checked AS (
    SELECT d.dataset, d.header_path, CAST(len(n.names) AS INTEGER) AS n_names,
           CAST(m.n_fields AS INTEGER) AS n_fields,
           CASE WHEN n.names IS NULL THEN 'no_inputs'
                WHEN m.n_fields IS NULL THEN 'no_lines'
                WHEN len(n.names) + 1 < m.n_fields THEN 'too_few_names'
                WHEN len(n.names) + 1 > m.n_fields THEN 'too_many_names'
                ELSE 'ok' END AS status,
           n.names
    FROM datasets d LEFT JOIN names n USING (dataset) LEFT JOIN modes m USING (dataset))
"""

HEADER_STATUS_SQL = f"WITH {_CHECK} SELECT dataset, header_path, n_names, n_fields, status FROM checked"

LINE_OUTCOMES_CTE = f"""
{_CHECK},
split_lines AS (
    SELECT p.*, string_split(p.text, ',') AS f, c.status, c.n_names, c.names
    FROM pair_lines p LEFT JOIN checked c USING (dataset)),
outcomes AS (
    SELECT *,
           CASE WHEN text = '' THEN 'blank'
                WHEN status IS NULL OR status <> 'ok' THEN 'header'
                WHEN len(f) <> n_names + 1 THEN 'field_count'
                WHEN len(list_filter(f[1:n_names], lambda x: NOT regexp_full_match(x, '{NUMBER}'))) > 0 THEN 'bad_number'
                WHEN f[-1] NOT IN ('0', '1') THEN 'bad_class'
                ELSE 'valid' END AS outcome
    FROM split_lines)
"""

QUARANTINED_LINES_SQL = f"""
WITH {LINE_OUTCOMES_CTE}
SELECT line_id, dataset, data_path, line_no, outcome AS reason
FROM outcomes WHERE outcome NOT IN ('valid', 'blank')
"""

LINE_OUTCOME_SHARES_SQL = f"""
WITH {LINE_OUTCOMES_CTE}
SELECT dataset, outcome, CAST(count(*) AS BIGINT) AS n,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY dataset) AS DOUBLE) AS share
FROM outcomes GROUP BY dataset, outcome
"""

LINE_OUTCOME_COUNTS_SQL = f"""
WITH {LINE_OUTCOMES_CTE}
SELECT dataset, outcome, CAST(count(*) AS BIGINT) AS n FROM outcomes GROUP BY dataset, outcome
"""

VALID_CLASS_COUNTS_SQL = f"""
WITH {LINE_OUTCOMES_CTE}
SELECT dataset, CAST(f[-1] AS INTEGER) AS class, CAST(count(*) AS BIGINT) AS n
FROM outcomes WHERE outcome = 'valid' GROUP BY ALL
"""

VALID_CLASS_COUNTS_AND_RATIO_SQL = f"""
WITH c AS ({VALID_CLASS_COUNTS_SQL})
SELECT dataset, class, n,
       CASE WHEN sum(n) FILTER (WHERE class = 0) OVER (PARTITION BY dataset) IS NULL THEN NULL
            ELSE sum(n) FILTER (WHERE class = 1) OVER (PARTITION BY dataset)
                 / CAST(sum(n) FILTER (WHERE class = 0) OVER (PARTITION BY dataset) AS DOUBLE) END AS ratio
FROM c
"""

VALID_MAIN_LINES_PER_FILE_SQL = f"""
WITH {LINE_OUTCOMES_CTE},
per_file AS (
    SELECT data_path, CAST(count(*) FILTER (WHERE f[-1] = '1') AS BIGINT) AS n_pos,
           CAST(count(*) FILTER (WHERE f[-1] = '0') AS BIGINT) AS n_neg
    FROM outcomes WHERE outcome = 'valid' AND dataset = 'contact_ir2' GROUP BY data_path)
SELECT data_path, n_pos, n_neg, (n_pos + n_neg) / CAST(sum(n_pos + n_neg) OVER () AS DOUBLE) AS share
FROM per_file
"""

_MAIN_FIELDS = "SELECT line_id, string_split(text, ',') AS f FROM pair_lines WHERE dataset = 'contact_ir2' AND text <> ''"

MAIN_LINES_BY_POSITION_SQL = (
    f"WITH l AS ({_MAIN_FIELDS})\nSELECT line_id, "
    + ", ".join(
        f"CASE WHEN regexp_full_match(f[{i + 1}], '{NUMBER}') THEN CAST(f[{i + 1}] AS DOUBLE) END AS _c{i}"
        for i in range(30)
    )
    + ", CASE WHEN regexp_full_match(f[31], '-?[0-9]+') THEN TRY_CAST(f[31] AS INTEGER) END AS _c30 FROM l"
)

MAIN_POSITION_TYPES_SQL = f"""
WITH l AS ({_MAIN_FIELDS}),
v AS (SELECT t.i - 1 AS position, f[t.i] AS x FROM l, range(1, 32) AS t(i)),
k AS (SELECT position, x,
             x IS NOT NULL AND x <> '' AS present,
             regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL AS fits32,
             regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL AS fits64,
             regexp_full_match(x, '{NUMBER}') OR x = 'NaN' AS numeric
      FROM v)
SELECT CAST(position AS INTEGER) AS position,
       CASE WHEN count(*) FILTER (WHERE present) = 0 THEN 'string'
            WHEN count(*) FILTER (WHERE present AND NOT fits32) = 0 THEN 'int'
            WHEN count(*) FILTER (WHERE present AND NOT fits64) = 0 THEN 'bigint'
            WHEN count(*) FILTER (WHERE present AND NOT numeric) = 0 THEN 'double'
            ELSE 'string' END AS type,
       CAST(count(*) FILTER (WHERE present AND NOT numeric) AS BIGINT) AS n_nonnumeric
FROM k GROUP BY position
"""

# The six features by their header names, in model order, and their extract-table names.
_HEADER_FEATURES = ["PSSM_central_1_P", "PSSM_r1_3_H", "PSSM_r1_2_F", "PSSM_r2_0_G", "PSSM_r1_-4_I", "PSSM_r1_2_H"]

MAIN_NAMED_EXTRACT_SQL = (
    f"WITH {LINE_OUTCOMES_CTE}\nSELECT "
    + ", ".join(
        f'CAST(f[list_position(names, \'{n}\')] AS DOUBLE) AS "{n}"' for n in _HEADER_FEATURES
    )
    + ", CAST(f[-1] AS INTEGER) AS class FROM outcomes WHERE outcome = 'valid' AND dataset = 'contact_ir2'"
)

ALL_DATASETS_EXTRACT_SQL = (
    f"WITH {LINE_OUTCOMES_CTE}\nSELECT dataset, "
    + ", ".join(
        f"CAST(f[list_position(names, '{n}')] AS DOUBLE) AS {n.lower().replace('-', 'm')}" for n in _HEADER_FEATURES
    )
    + ", CAST(f[-1] AS INTEGER) AS class FROM outcomes WHERE outcome = 'valid' AND "
    + " AND ".join(f"list_contains(names, '{n}')" for n in _HEADER_FEATURES)
)

MAIN_FEATURE_RANGES_SQL = f"WITH e AS ({MAIN_NAMED_EXTRACT_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{n}' AS feature, min(\"{n}\") AS lo, max(\"{n}\") AS hi FROM e"
    for i, n in enumerate(_HEADER_FEATURES)
)

FEATURES_RANKED_BY_SEPARATION_SQL = f"""
WITH {LINE_OUTCOMES_CTE},
v AS (SELECT dataset, names[t.i] AS feature, CAST(t.i - 1 AS INTEGER) AS position, f[-1] = '1' AS hit, CAST(f[t.i] AS DOUBLE) AS x
      FROM outcomes, range(1, 200) AS t(i) WHERE outcome = 'valid' AND t.i <= n_names),
r AS (SELECT *, rank() OVER (PARTITION BY dataset, position ORDER BY x)
                + (count(*) OVER (PARTITION BY dataset, position, x) - 1) / 2 AS midrank
      FROM v),
t AS (SELECT dataset, position, feature, count(*) FILTER (hit) AS p, count(*) FILTER (NOT hit) AS n, sum(midrank) FILTER (hit) AS s
      FROM r GROUP BY ALL HAVING p > 0 AND n > 0),
a AS (SELECT dataset, position, feature, (s - p * (p + 1) / 2) / (p * n) AS auc FROM t)
SELECT *, round(abs(2 * auc - 1), 9) AS strength,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY round(abs(2 * auc - 1), 9) DESC, position) AS INTEGER) AS rank
FROM a
"""

MAIN_LATEST_LINES_SQL = (
    f"WITH {LINE_OUTCOMES_CTE}\nSELECT data_path, line_no, line_id, landed_at, "
    + ", ".join(f"CAST(f[list_position(names, '{n}')] AS DOUBLE) AS {n.lower().replace('-', 'm')}" for n in _HEADER_FEATURES)
    + """, CAST(f[-1] AS INTEGER) AS class FROM outcomes WHERE outcome = 'valid' AND dataset = 'contact_ir2'
QUALIFY row_number() OVER (PARTITION BY data_path, line_no ORDER BY landed_at DESC, line_id DESC) = 1"""
)
