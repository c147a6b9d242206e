"""DuckDB reference queries for the ``collaborative`` results, using plain self-joins."""

from nextpick.plans.views_sql import CURRENT_RATINGS_CTE

_SIMILARITY_FORMULAS = {
    "cooccurrence": "count(*) / sqrt(a.n_users * b.n_users)",
    "cosine": "sum(a.x * b.x) / nullif(sqrt(sum(a.x * a.x) * sum(b.x * b.x)), 0)",
    "euclidean": "count(*) / (1 + sqrt(sum((a.x - b.x) ** 2)))",
}
MOVIE_PREFS_CTES = f"{CURRENT_RATINGS_CTE}, prefs AS (SELECT user_id AS u, movie_id AS item, rating AS x FROM current_ratings)"


def similarity_cte(measure: str = "cooccurrence") -> str:
    """Return the CTEs that compute ``sims(i, j, n_both, n_i, n_j, similarity)`` from ``prefs(u, item, x)``."""
    return f"""sized AS (SELECT *, count(*) OVER (PARTITION BY item) AS n_users FROM prefs),
sims AS (
    SELECT a.item AS i, b.item AS j, count(*) AS n_both, a.n_users AS n_i, b.n_users AS n_j,
           {_SIMILARITY_FORMULAS[measure]} AS similarity
    FROM sized a JOIN sized b ON a.u = b.u AND a.item <> b.item
    GROUP BY a.item, b.item, a.n_users, b.n_users
)"""


NEIGHBOURS_CTE = """neighbours AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY i ORDER BY round(similarity, 9) DESC, j) AS INT) AS rank_no
    FROM sims QUALIFY rank_no <= 20
)"""


def _score_ctes(similarity_table: str = "sims") -> str:
    return f"""summed AS (
    SELECT u, j AS item, sum(x * similarity) AS pref
    FROM prefs JOIN {similarity_table} ON prefs.item = i WHERE similarity IS NOT NULL GROUP BY u, j
),
scores AS (SELECT * FROM summed ANTI JOIN prefs USING (u, item)),
best AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY u ORDER BY round(pref, 6) DESC, item) AS INT) AS rank_no
    FROM scores QUALIFY rank_no <= 20
)"""


def _similar_movies_sql(measure: str) -> str:
    return f"""WITH {MOVIE_PREFS_CTES}, {similarity_cte(measure)}
SELECT i AS movie_i, j AS movie_j, n_both, similarity,
       coalesce(a.title, '') AS i_title, coalesce(b.title, '') AS j_title,
       coalesce(a.genres, '') AS i_genres, coalesce(b.genres, '') AS j_genres
FROM sims LEFT JOIN movies a ON a.movie_id = i LEFT JOIN movies b ON b.movie_id = j"""


def _top_movies_sql(measure: str) -> str:
    return f"""WITH {MOVIE_PREFS_CTES}, {similarity_cte(measure)}, {_score_ctes()}
SELECT u AS user_id, rank_no, item AS movie_id, coalesce(title, '') AS title, coalesce(genres, '') AS genres, pref
FROM best LEFT JOIN movies ON movies.movie_id = item"""


def _hit_rate_sql(measure: str) -> str:
    return f"""(WITH {similarity_cte(measure)}, {_score_ctes()}
SELECT '{measure}' AS measure, count(*) AS n_users, count(rank_no) AS n_hits, n_hits / nullif(n_users, 0) AS hit_rate
FROM held_out LEFT JOIN best ON user_id = u AND movie_id = item)"""


SIMILAR_MOVIES_COOCCURRENCE = _similar_movies_sql("cooccurrence")
SIMILAR_MOVIES_COSINE = _similar_movies_sql("cosine")
SIMILAR_MOVIES_EUCLIDEAN = _similar_movies_sql("euclidean")
RECOMMEND_COOCCURRENCE_TOP = _top_movies_sql("cooccurrence")
RECOMMEND_COSINE_TOP = _top_movies_sql("cosine")
RECOMMEND_EUCLIDEAN_TOP = _top_movies_sql("euclidean")

CF_RECOMMEND_PUBLISH = f"""WITH {MOVIE_PREFS_CTES}, {similarity_cte()}, {_score_ctes()}
SELECT u AS user_id, item AS movie_id, coalesce(title, '') AS title, coalesce(genres, '') AS genres, pref,
       20181025 AS ds
FROM scores LEFT JOIN movies ON movies.movie_id = item"""

ASSOCIATION_RULES = f"""WITH {MOVIE_PREFS_CTES}, {similarity_cte()}, everyone AS (SELECT count(DISTINCT u) AS n FROM prefs)
SELECT i AS movie_i, j AS movie_j, n_both, n_both / n AS support, n_both / n_i AS confidence,
       confidence / (n_j / n) AS lift, similarity
FROM sims, everyone"""

PRODUCT_NEIGHBOURS_TOP = f"""WITH prefs AS (
    SELECT DISTINCT reviewer_id AS u, asin AS item FROM reviews WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL
), {similarity_cte()}, {NEIGHBOURS_CTE}
SELECT i AS asin, rank_no, j AS neighbour_asin, n_both, similarity, coalesce(title, '') AS neighbour_title
FROM neighbours LEFT JOIN products ON products.asin = j"""

RECOMMEND_PRODUCTS_PRUNED = f"""WITH prefs AS (
    SELECT reviewer_id AS u, asin AS item, overall AS x FROM reviews
    WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND isfinite(overall)
    QUALIFY row_number() OVER (PARTITION BY u, item ORDER BY unix_review_time DESC NULLS LAST, overall DESC) = 1
), {similarity_cte()}, {NEIGHBOURS_CTE}, {_score_ctes("neighbours")}
SELECT u AS reviewer_id, rank_no, item AS asin, pref FROM best"""

CF_HOLDOUT_HIT_RATE = f"""WITH {CURRENT_RATINGS_CTE},
held_out AS (
    SELECT user_id, movie_id FROM current_ratings
    QUALIFY count(*) OVER (PARTITION BY user_id) > 1
        AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id DESC) = 1
),
prefs AS (
    SELECT user_id AS u, movie_id AS item, rating AS x FROM current_ratings ANTI JOIN held_out USING (user_id, movie_id)
)
{" UNION ALL ".join(map(_hit_rate_sql, _SIMILARITY_FORMULAS))}"""

USER_MOVIE_SETS = f"""WITH {CURRENT_RATINGS_CTE}
SELECT user_id, count(*) AS n_movies, list(movie_id ORDER BY movie_id) AS movie_ids,
       list(rating ORDER BY movie_id) AS prefs
FROM current_ratings GROUP BY user_id"""
