"""Result SQL (DuckDB dialect) for the run-metric jobs, over a view named ``model_scores``.

These single sorted-window formulations are simple to read but run each run
in one task; the Spark jobs compute the same numbers with bucketed prefix
sums. Tests compare the two.
"""

_USED = "SELECT * FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) AND label IS NOT NULL"


def _steps(group: str) -> str:
    return f"""
g AS (SELECT {group}, score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
      FROM ({_USED}) GROUP BY ALL),
c AS (SELECT *, sum(n) OVER (PARTITION BY {group} ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n AS neg_below,
             sum(p) OVER (PARTITION BY {group} ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
             sum(n) OVER (PARTITION BY {group} ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
             sum(p) OVER (PARTITION BY {group}) AS tot_p,
             sum(n) OVER (PARTITION BY {group}) AS tot_n
      FROM g)
"""


def _roc(group: str, extra_select: str = "") -> str:
    return f"""
WITH {_steps(group)}
SELECT {group}{extra_select}, CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(n) AS BIGINT) AS n_neg,
       CASE WHEN sum(p) = 0 OR sum(n) = 0 THEN NULL
            ELSE sum(p * (neg_below + n / 2.0)) / (CAST(sum(p) AS DOUBLE) * sum(n)) END AS auc
FROM c GROUP BY {group}
"""


EXACT_ROC_AUC_PER_RUN_SQL = _roc("run")

EXACT_PR_AUC_PER_RUN_SQL = f"""
WITH {_steps("run")},
pts AS (SELECT run, p, n, tot_p, tot_n,
               tp / CAST(tot_p AS DOUBLE) AS recall, tp / CAST(tp + fp AS DOUBLE) AS precision,
               (tp - p) / CAST(tot_p AS DOUBLE) AS prev_recall,
               CASE WHEN tp - p + fp - n = 0 THEN tp / CAST(tp + fp AS DOUBLE)
                    ELSE (tp - p) / CAST(tp - p + fp - n AS DOUBLE) END AS prev_precision
        FROM c WHERE tot_p > 0)
SELECT r.run, CASE WHEN max(r.tot_p) = 0 OR max(r.tot_n) = 0 THEN NULL ELSE max(a.area) END AS auc
FROM c r LEFT JOIN (SELECT run, sum((recall - prev_recall) * (precision + prev_precision) / 2.0) AS area
                    FROM pts GROUP BY run) a USING (run)
GROUP BY r.run
"""

_MONTHLY = "SELECT *, CAST(date_trunc('month', timezone('UTC', scored_at)) AS DATE) AS month FROM model_scores"

EXACT_ROC_AUC_PER_RUN_AND_MONTH_SQL = _roc("run, month").replace("FROM model_scores WHERE", f"FROM ({_MONTHLY}) WHERE")

PREDICTION_CONFUSION_COUNTS_SQL = """
SELECT run,
       CAST(count(*) FILTER (WHERE prediction = 1 AND label = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE prediction = 1 AND label = 0) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE prediction = 0 AND label = 0) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE prediction = 0 AND label = 1) AS BIGINT) AS fn
FROM model_scores WHERE prediction IS NOT NULL AND label IS NOT NULL GROUP BY run
"""

BALANCED_ACCURACY_PER_RUN_SQL = f"""
WITH c AS ({PREDICTION_CONFUSION_COUNTS_SQL})
SELECT run,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / CAST(tp + fn AS DOUBLE) END AS tpr,
       CASE WHEN tn + fp = 0 THEN NULL ELSE tn / CAST(tn + fp AS DOUBLE) END AS tnr,
       CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL
            ELSE (tp / CAST(tp + fn AS DOUBLE) + tn / CAST(tn + fp AS DOUBLE)) / 2 END AS auc
FROM c
"""

RUNS_RANKED_BY_ROC_AUC_SQL = f"""
WITH a AS ({EXACT_ROC_AUC_PER_RUN_SQL})
SELECT CAST(row_number() OVER (ORDER BY auc DESC, run ASC) AS INTEGER) AS rank, run, auc
FROM a WHERE auc IS NOT NULL
"""

BEST_THRESHOLD_PER_RUN_SQL = """
WITH u AS (SELECT run, score, label FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)),
t AS (SELECT run, sum(label) AS pos, sum(1 - label) AS neg,
             avg(CASE WHEN label = 1 THEN CAST(score > 0.5 AS INTEGER) END) AS usual_tpr,
             avg(CASE WHEN label = 0 THEN CAST(score <= 0.5 AS INTEGER) END) AS usual_tnr
      FROM u GROUP BY run HAVING pos > 0 AND neg > 0),
c AS (SELECT run, score, sum(label) AS p, sum(1 - label) AS n FROM u GROUP BY run, score),
s AS (SELECT run, score, sum(p) OVER w AS tp, sum(n) OVER w AS fp
      FROM c WINDOW w AS (PARTITION BY run ORDER BY score DESC)),
r AS (SELECT s.run, score, tp / pos AS tpr, 1 - fp / neg AS tnr, (usual_tpr + usual_tnr) / 2 AS usual
      FROM s JOIN t ON s.run = t.run)
SELECT run, score AS threshold, tpr, tnr, (tpr + tnr) / 2 AS balanced_accuracy, usual AS default_accuracy
FROM r QUALIFY row_number() OVER (PARTITION BY run ORDER BY round((tpr + tnr) / 2, 12) DESC, score DESC) = 1
"""

SCORE_BINS_AGAINST_LABELS_SQL = """
WITH b AS (SELECT run, CAST(len(list_filter(range(1, 10), lambda i: score >= i / 10)) AS INTEGER) AS bin,
                  count(*) AS n, avg(score) AS mean_score, avg(label) AS positive_share
           FROM model_scores WHERE NOT isnan(score) AND score BETWEEN 0 AND 1 AND label IN (0, 1) GROUP BY ALL)
SELECT *, sum(n * abs(mean_score - positive_share)) OVER (PARTITION BY run) / sum(n) OVER (PARTITION BY run) AS run_error
FROM b
"""

_SHARED = """
WITH u AS (SELECT run, pair_id, label, score FROM model_scores
           WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)
           QUALIFY row_number() OVER (PARTITION BY run, pair_id ORDER BY scored_at DESC, score_id DESC) = 1),
s AS (SELECT a.run AS run_a, b.run AS run_b, a.label, a.score AS score_a, b.score AS score_b
      FROM u a JOIN u b ON a.pair_id = b.pair_id AND a.label = b.label AND a.run < b.run)"""

RUN_PAIRS_ON_SHARED_ROWS_SQL = f"""{_SHARED},
r AS (SELECT *, rank() OVER (PARTITION BY run_a, run_b ORDER BY score_a)
                + (count(*) OVER (PARTITION BY run_a, run_b, score_a) - 1) / 2 AS rank_a,
             rank() OVER (PARTITION BY run_a, run_b ORDER BY score_b)
                + (count(*) OVER (PARTITION BY run_a, run_b, score_b) - 1) / 2 AS rank_b
      FROM s),
t AS (SELECT run_a, run_b, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
             sum(rank_a) FILTER (label = 1) AS sum_a, sum(rank_b) FILTER (label = 1) AS sum_b
      FROM r GROUP BY run_a, run_b)
SELECT run_a, run_b, n_pos, n_neg,
       CASE WHEN n_pos * n_neg > 0 THEN (sum_a - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg) END AS auc_a,
       CASE WHEN n_pos * n_neg > 0 THEN (sum_b - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg) END AS auc_b
FROM t
"""


def _placement(score: str) -> str:
    """Share of the other class's pairs that score on the right side; equal scores count one half."""
    upto = f"OVER (PARTITION BY run_a, run_b ORDER BY {score})"
    equal = f"OVER (PARTITION BY run_a, run_b, {score})"
    whole = "OVER (PARTITION BY run_a, run_b)"
    return f"""CASE WHEN label = 1 THEN (sum(1 - label) {upto} - sum(1 - label) {equal} / 2) / sum(1 - label) {whole}
                    ELSE 1 - (sum(label) {upto} - sum(label) {equal} / 2) / sum(label) {whole} END"""


RUN_PAIRS_THAT_DIFFER_SQL = f"""{_SHARED},
d AS (SELECT run_a, run_b, label, {_placement("score_a")} - {_placement("score_b")} AS d FROM s),
t AS (SELECT run_a, run_b, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
             avg(d) FILTER (label = 1) AS diff,
             sqrt(var_samp(d) FILTER (label = 1) / n_pos + var_samp(d) FILTER (label = 0) / n_neg) AS se
      FROM d GROUP BY run_a, run_b),
k AS (SELECT run_a, run_b, n_pos, n_neg, CASE WHEN least(n_pos, n_neg) > 1 THEN diff END AS diff,
             CASE WHEN least(n_pos, n_neg) > 1 THEN se END AS se FROM t)
SELECT *, diff - 1.96 * se AS low, diff + 1.96 * se AS high, abs(diff) > 1.96 * se AND abs(diff) > 1e-9 AS differs FROM k
"""
