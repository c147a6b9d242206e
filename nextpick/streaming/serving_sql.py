"""DuckDB batch reference query for the final output of the score monitoring job."""

from nextpick.plans.views_sql import ROW_LOG_LOSS, IS_VALID_SCORE_ROW

STREAM_SCORE_MONITOR = f"""
SELECT model, CAST(epoch(date_trunc('hour', scored_at)) AS BIGINT) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (label = 1) AS n_pos, avg(score) AS mean_score, avg({ROW_LOG_LOSS}) AS log_loss
FROM eval_scores WHERE {IS_VALID_SCORE_ROW} GROUP BY ALL"""
