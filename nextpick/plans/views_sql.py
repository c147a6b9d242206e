"""DuckDB common table expressions (CTEs) for the cleaned views shared across queries."""

IS_VALID_RATING = "user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)"

CURRENT_RATINGS_CTE = f"""current_ratings AS (
    SELECT * FROM ratings WHERE {IS_VALID_RATING}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)"""

RATING_EVENTS_CTE = """rating_events AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id) AS INT) AS event_no
    FROM (SELECT DISTINCT user_id, movie_id, rated_at FROM ratings)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
)"""

RATING_LINES_CTE = r"""rating_lines AS (
    SELECT line_id,
           TRY_CAST(split_part(line, ',', 1) AS BIGINT) AS user_id,
           TRY_CAST(split_part(line, ',', 2) AS BIGINT) AS movie_id,
           TRY_CAST(split_part(line, ',', 3) AS DOUBLE) AS rating,
           TRY_CAST(split_part(line, ',', 4) AS BIGINT) AS rated_at
    FROM file_lines
    WHERE feed = 'ratings' AND regexp_full_match(line, '\d{1,18},\d{1,18},\d{1,18}(\.\d+)?,\d{1,18}')
)"""

# isfinite is needed because DuckDB may evaluate a range predicate from Parquet statistics, which exclude NaN.
IS_PROBABILITY = "isfinite(score) AND score BETWEEN 0 AND 1"
IS_VALID_SCORE_ROW = f"label IN (0, 1) AND {IS_PROBABILITY}"
ROW_LOG_LOSS = "-ln(greatest(CASE WHEN label = 1 THEN score ELSE 1 - score END, 1e-15))"


def review_events_cte(
    product_table: str = "products",
    extra_column: str = "categories[-1][-1] AS category",
) -> str:
    """Build a CTE that joins reviews to ``product_table``, numbers them per reviewer and adds ``extra_column``."""
    return f"""review_events AS (
    SELECT reviewer_id, asin, unix_review_time, {extra_column},
           CAST(row_number() OVER (PARTITION BY reviewer_id ORDER BY unix_review_time, asin) AS INT) AS event_no,
           count(*) OVER (PARTITION BY reviewer_id) AS n_events
    FROM reviews JOIN {product_table} USING (asin)
    WHERE reviewer_id IS NOT NULL AND unix_review_time IS NOT NULL
)"""
