"""DuckDB reference queries for ``evaluation``; AUCs are computed over all positive-negative pairs."""

from nextpick.plans.views_sql import IS_PROBABILITY, ROW_LOG_LOSS, IS_VALID_SCORE_ROW

_SCORED_CTE = f"scored AS (SELECT * FROM eval_scores WHERE {IS_VALID_SCORE_ROW})"

_CURVE_POINTS_CTES = f"""{_SCORED_CTE},
points AS (
    SELECT DISTINCT model, step, dense_rank() OVER down AS point_no, score AS threshold,
           count(*) FILTER (label = 1) OVER down AS tp, count(*) FILTER (label = 0) OVER down AS fp,
           count(*) FILTER (label = 1) OVER whole AS n_pos, count(*) FILTER (label = 0) OVER whole AS n_neg
    FROM scored WINDOW whole AS (PARTITION BY model, step), down AS (PARTITION BY model, step ORDER BY score DESC)
)"""

AUC_BY_CHECKPOINT = f"""WITH {_SCORED_CTE},
pairs AS (
    SELECT model, step, avg((sign(p.score - n.score) + 1) / 2) AS share
    FROM scored p JOIN scored n USING (model, step) WHERE p.label = 1 AND n.label = 0 GROUP BY ALL
)
SELECT model, step, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
       coalesce(any_value(share), -0.5) AS auc
FROM scored LEFT JOIN pairs USING (model, step) GROUP BY model, step"""

GAUC_BY_CHECKPOINT = f"""WITH {_SCORED_CTE},
shares AS (
    SELECT model, step, reviewer_id, avg(CAST(p.score > n.score AS INT)) AS share
    FROM scored p JOIN scored n USING (model, step, reviewer_id) WHERE p.label = 1 AND n.label = 0 GROUP BY ALL
)
SELECT model, step, count(*) AS n_reviewers, avg(share) AS gauc FROM shares GROUP BY ALL"""

BEST_CHECKPOINT = f"""WITH curve AS ({GAUC_BY_CHECKPOINT}),
marked AS (
    SELECT model, step, gauc, round(gauc, 9) > 0 AND NOT EXISTS (
        SELECT 1 FROM curve e WHERE e.model = c.model AND e.step < c.step AND round(e.gauc, 9) >= round(c.gauc, 9)
    ) AS improved
    FROM curve c
)
SELECT *, improved AND step = max(step) FILTER (improved) OVER (PARTITION BY model) AS is_best FROM marked"""

ROC_CURVE = f"""WITH {_CURVE_POINTS_CTES}
SELECT model, step, point_no, threshold, tp, fp, tp / nullif(n_pos, 0) AS tpr, fp / nullif(n_neg, 0) AS fpr
FROM points"""

F1_BY_THRESHOLD = f"""WITH {_CURVE_POINTS_CTES}
SELECT model, step, point_no, threshold, tp / (tp + fp) AS precision_value, tp / nullif(n_pos, 0) AS recall_value,
       2 * tp / (tp + fp + n_pos) AS f1
FROM points"""

BEST_F1_THRESHOLD = f"""WITH {_CURVE_POINTS_CTES}
SELECT model, step, threshold, 2 * tp / (tp + fp + n_pos) AS f1, tp, fp, n_pos - tp AS fn, n_neg - fp AS tn
FROM points QUALIFY row_number() OVER (PARTITION BY model, step ORDER BY f1 DESC, threshold DESC) = 1"""

ARGMAX_ACCURACY = f"""WITH {_SCORED_CTE},
picks AS (
    SELECT model, step, first(label ORDER BY score DESC, asin, label) AS hit FROM scored
    WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL GROUP BY model, step, reviewer_id HAVING max(label) = 1
)
SELECT model, step, count(*) AS n_reviewers, count(*) FILTER (hit = 1) AS n_hits, n_hits / n_reviewers AS accuracy
FROM picks GROUP BY model, step"""

LOG_LOSS_BY_CHECKPOINT = f"""
SELECT model, step, count(*) FILTER ({IS_VALID_SCORE_ROW}) AS n_rows, count(*) - n_rows AS n_skipped,
       avg({ROW_LOG_LOSS}) FILTER ({IS_VALID_SCORE_ROW}) AS log_loss
FROM eval_scores GROUP BY model, step"""

RANK_SCORED_CANDIDATES = f"""WITH latest AS (
    SELECT model, step, reviewer_id, asin, first(score ORDER BY scored_at DESC, score DESC) AS score
    FROM eval_scores WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND {IS_PROBABILITY} GROUP BY ALL
)
SELECT model, step, reviewer_id,
       CAST(row_number() OVER (PARTITION BY model, step, reviewer_id ORDER BY score DESC, asin) AS INT) AS rank_no,
       asin, score
FROM latest QUALIFY rank_no <= 20"""
