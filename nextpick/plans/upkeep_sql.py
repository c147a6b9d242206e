"""DuckDB reference queries for ``upkeep``, each written as a full recomputation."""

from nextpick.plans.collaborative_sql import NEIGHBOURS_CTE, similarity_cte
from nextpick.plans.upkeep import BACKFILL_DATES
from nextpick.plans.views_sql import (
    CURRENT_RATINGS_CTE,
    RATING_LINES_CTE,
    IS_VALID_RATING,
)

RATINGS_UPSERT = f"""WITH {CURRENT_RATINGS_CTE}, {RATING_LINES_CTE},
offers AS (
    SELECT user_id, movie_id, rating, rated_at, true AS is_stored FROM current_ratings
    UNION ALL SELECT user_id, movie_id, rating, rated_at, false FROM rating_lines
)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC, is_stored DESC
) = 1"""

COOCCURRENCE_INCREMENTAL = f"""WITH {CURRENT_RATINGS_CTE}, {RATING_LINES_CTE},
prefs AS (SELECT user_id AS u, movie_id AS item FROM current_ratings UNION SELECT user_id, movie_id FROM rating_lines),
{similarity_cte()},
earlier AS (
    SELECT a.movie_id AS i, b.movie_id AS j, count(*) AS n
    FROM current_ratings a JOIN current_ratings b USING (user_id) GROUP BY ALL
)
SELECT i AS movie_i, j AS movie_j, coalesce(n, 0) AS n_before, n_both AS n_after, similarity
FROM sims LEFT JOIN earlier USING (i, j) WHERE i < j"""


def _snapshot_sql(ds: int) -> str:
    return f"""(WITH prefs AS (
    SELECT DISTINCT user_id AS u, movie_id AS item FROM ratings
    WHERE {IS_VALID_RATING} AND rated_at <= epoch(strptime('{ds}', '%Y%m%d')) + 86399
), {similarity_cte()}, {NEIGHBOURS_CTE}
SELECT {ds} AS ds, i AS movie_id, rank_no, j AS neighbour_id, similarity FROM neighbours)"""


NEIGHBOUR_SNAPSHOT_BACKFILL = " UNION ALL ".join(map(_snapshot_sql, BACKFILL_DATES))
