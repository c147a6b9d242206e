"""DuckDB SQL equivalents of the ``viewing`` queries."""

from nextpick.plans.views_sql import RATING_EVENTS_CTE

PACKED_SEQUENCES = f"""WITH {RATING_EVENTS_CTE}
SELECT user_id, count(*) AS n_events, string_agg(movie_id || ':' || rated_at, '||' ORDER BY event_no) AS packed
FROM rating_events GROUP BY user_id"""

SLIDING_WINDOW_SAMPLES = f"""WITH {RATING_EVENTS_CTE}
SELECT user_id, event_no,
       list(movie_id) OVER (PARTITION BY user_id ORDER BY event_no ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS history,
       movie_id AS target, (max(rated_at) OVER () - rated_at) / 86400 AS example_age
FROM rating_events QUALIFY event_no >= 10"""

WINDOW_SAMPLES_FROM_FILES = r"""WITH valid AS (
    SELECT line_id, split_part(line, ',', 1) AS user_text, string_split(split_part(line, ',', 2), '||') AS pairs
    FROM file_lines
    WHERE feed = 'sequences' AND regexp_full_match(line, '\d{1,18},\d{1,18}:\d{1,18}(\|\|\d{1,18}:\d{1,18})*')
),
events AS (
    SELECT line_id, CAST(event_no AS INT) AS event_no, CAST(user_text AS BIGINT) AS user_id,
           dense_rank() OVER (ORDER BY CAST(split_part(pair, ':', 1) AS BIGINT)) - 1 AS label,
           CAST(split_part(pair, ':', 2) AS BIGINT) AS rated_at
    FROM (SELECT line_id, user_text, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS event_no FROM valid)
)
SELECT line_id, event_no, user_id,
       list(label) OVER (PARTITION BY line_id ORDER BY event_no ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS history,
       label, (max(rated_at) OVER () - rated_at) / 86400 AS example_age
FROM events QUALIFY event_no >= 10"""

MOVIE_VOCABULARY = """
SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS label, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id"""

RATING_TIME_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
       stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT CASE WHEN isfinite(CAST({column} AS DOUBLE)) THEN CAST({column} AS DOUBLE) END AS x FROM ratings)"""
    for column in ("rated_at", "rating")
)
