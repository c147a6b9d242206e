"""DuckDB reference queries for the ``click_serving`` results that need no neural network, using one row per vector element."""

from nextpick.plans.views_sql import review_events_cte

_UNNEST_EMBEDDING = (
    "CAST(unnest(embedding) AS DOUBLE) AS q, generate_subscripts(embedding, 1) - 1 AS k"
)

_POOLED_CTES = f"""{review_events_cte("product_vectors", "embedding")},
pooled AS (
    SELECT *, avg(q) OVER (
        PARTITION BY reviewer_id, k ORDER BY event_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS u
    FROM (SELECT reviewer_id, event_no, asin, {_UNNEST_EMBEDDING} FROM review_events) QUALIFY event_no > 1
)"""

HISTORY_MEAN_POOL = f"""WITH {_POOLED_CTES}
SELECT reviewer_id, event_no, asin, list(u ORDER BY k) AS pooled FROM pooled GROUP BY ALL"""

INTERACTION_FEATURES = f"""WITH {_POOLED_CTES}
SELECT reviewer_id, event_no, asin, list(u * q ORDER BY k) AS elementwise,
       [elementwise[1], elementwise[32], elementwise[17]] AS wide, sum(u * q) AS dot,
       sum(u + q) FILTER (k = 0) AS first_sum
FROM pooled GROUP BY reviewer_id, event_no, asin"""

DICE_ACTIVATION = f"""WITH gated AS (
    SELECT *, 1 / (1 + exp(-(q - avg(q) OVER position) / (sqrt(var_pop(q) OVER position + 1e-9) + 1e-9))) AS p
    FROM (SELECT asin, {_UNNEST_EMBEDDING} FROM product_vectors) WINDOW position AS (PARTITION BY k)
)
SELECT asin, list(0.25 * (1 - p) * q + p * q ORDER BY k) AS dice, list(if(q > 0, q, 0.25 * q) ORDER BY k) AS prelu
FROM gated GROUP BY asin"""
