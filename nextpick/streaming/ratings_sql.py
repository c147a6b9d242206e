"""DuckDB batch reference queries for the final output of the ratings streaming jobs."""

from nextpick.plans.collaborative_sql import MOVIE_PREFS_CTES, similarity_cte
from nextpick.plans.views_sql import (
    CURRENT_RATINGS_CTE,
    RATING_EVENTS_CTE,
    IS_VALID_RATING,
)

STREAM_LATEST_RATINGS = f"WITH {CURRENT_RATINGS_CTE} SELECT user_id, movie_id, rating, rated_at FROM current_ratings"

STREAM_MOVIE_DAILY_COUNTS = f"""
SELECT movie_id, CAST(floor(rated_at / 86400) AS BIGINT) AS epoch_day, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT DISTINCT * FROM ratings WHERE {IS_VALID_RATING} AND rated_at IS NOT NULL) GROUP BY ALL"""

STREAM_PAIR_COUNTS = f"""WITH {MOVIE_PREFS_CTES}, {similarity_cte()}
SELECT i AS movie_i, j AS movie_j, n_both, similarity FROM sims WHERE i < j"""

STREAM_RECENT_HISTORY = f"""WITH {RATING_EVENTS_CTE}
SELECT user_id, list(movie_id ORDER BY event_no) AS history, max(rated_at) AS last_rated_at
FROM (SELECT * FROM rating_events QUALIFY event_no > count(*) OVER (PARTITION BY user_id) - 9) GROUP BY user_id"""
