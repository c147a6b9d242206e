"""DuckDB reference queries for ``ingest``."""

from nextpick.plans.views_sql import RATING_LINES_CTE

RATING_CSV_INGEST = f"""WITH {RATING_LINES_CTE}
SELECT line_id,
       CASE WHEN user_id IS NOT NULL THEN 'ok'
            WHEN line = 'userId,movieId,rating,timestamp' THEN 'header'
            ELSE 'rejected' END AS status,
       user_id, movie_id, rating, rated_at
FROM file_lines LEFT JOIN rating_lines USING (line_id) WHERE feed = 'ratings'"""

REVIEW_DUMP_INGEST = """WITH documents AS (
    SELECT line_id, CASE WHEN json_valid(line) THEN line END AS doc FROM file_lines WHERE feed = 'reviews'
),
valid AS (
    SELECT line_id, doc ->> 'reviewerID' AS reviewer_id, doc ->> 'asin' AS asin,
           TRY_CAST(doc ->> 'unixReviewTime' AS BIGINT) AS unix_review_time,
           CASE WHEN json_type(doc, 'overall') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(doc ->> 'overall' AS DOUBLE) END AS overall,
           CASE WHEN json_type(doc, 'helpful') = 'ARRAY'
                 AND list_has_all(['BIGINT', 'UBIGINT'], json_type(doc, '$.helpful[*]'))
                THEN TRY_CAST(doc -> 'helpful' AS INT[]) END AS helpful,
           CASE WHEN json_type(doc, 'reviewText') = 'VARCHAR' THEN doc ->> 'reviewText' END AS review_text
    FROM documents
    WHERE json_type(doc, 'reviewerID') = 'VARCHAR' AND json_type(doc, 'asin') = 'VARCHAR'
      AND json_type(doc, 'unixReviewTime') IN ('BIGINT', 'UBIGINT') AND unix_review_time IS NOT NULL
)
SELECT line_id, CASE WHEN asin IS NULL THEN 'rejected' ELSE 'ok' END AS status, valid.* EXCLUDE (line_id)
FROM documents LEFT JOIN valid USING (line_id)"""

SPARSE_POINTS_INGEST = r"""WITH pieces AS (
    SELECT line_id, list_filter(string_split(line, ' '), lambda piece: piece <> '') AS piece
    FROM file_lines WHERE feed = 'points'
),
parsed AS (
    SELECT line_id, TRY_CAST(piece[1] AS INT) AS label,
           [TRY_CAST(split_part(pair, ':', 1) AS INT) - 1 FOR pair IN piece[2:]] AS feature_indices,
           [TRY_CAST(split_part(pair, ':', 2) AS DOUBLE) FOR pair IN piece[2:]] AS feature_values
    FROM pieces
    WHERE regexp_full_match(array_to_string(piece, ' '), '\d{1,9}( \d{1,9}:[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)*')
)
SELECT line_id, label, coalesce(max(list_max(feature_indices)) OVER () + 1, 0) AS n_features,
       feature_indices, feature_values
FROM parsed
WHERE feature_indices = list_sort(list_distinct(feature_indices)) AND NOT list_contains(feature_indices, -1)
  AND len([value FOR value IN feature_values IF NOT coalesce(isfinite(value), false)]) = 0"""
