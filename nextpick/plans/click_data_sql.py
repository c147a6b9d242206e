"""DuckDB reference queries for the ``click_data`` results that involve no random sampling."""

from nextpick.plans.views_sql import review_events_cte

_CATEGORY_IDX = "CASE WHEN category IS NOT NULL THEN dense_rank() OVER (ORDER BY category NULLS LAST) - 1 END"

REVIEW_ID_REMAP = f"""WITH {review_events_cte()}
SELECT dense_rank() OVER (ORDER BY reviewer_id) - 1 AS user_idx, event_no,
       dense_rank() OVER (ORDER BY asin) - 1 AS item_idx, {_CATEGORY_IDX} AS category_idx, unix_review_time
FROM review_events"""

PRODUCT_CATEGORY_INDEX = f"""WITH {review_events_cte()}
SELECT asin, row_number() OVER (ORDER BY asin) - 1 AS item_idx, category, {_CATEGORY_IDX} AS category_idx,
       count(*) AS n_events
FROM review_events GROUP BY asin, category"""

REVIEW_CARDINALITIES = f"""WITH {review_events_cte()}
SELECT count(DISTINCT reviewer_id) AS user_count, count(DISTINCT asin) AS item_count,
       count(DISTINCT category) AS category_count, count(*) AS example_count,
       (SELECT count(*) FROM reviews) - count(*) AS dropped_count
FROM review_events"""

EXACT_CATEGORY_REACH = f"""WITH {review_events_cte()}
SELECT category, count(*) AS n_events, count(DISTINCT reviewer_id) AS n_reviewers, count(DISTINCT asin) AS n_products
FROM review_events WHERE category IS NOT NULL GROUP BY category"""

LEAVE_LAST_OUT_SPLIT = f"""WITH {review_events_cte()}
SELECT reviewer_id, event_no, asin, unix_review_time,
       CASE WHEN event_no = 1 THEN 'history' WHEN event_no = n_events THEN 'test' ELSE 'train' END AS split
FROM review_events"""


def _category_lookup_sql(array_col: str) -> str:
    return f"""CASE WHEN len({array_col}) = 0 THEN [] ELSE (
    SELECT list(categories[-1][-1] ORDER BY place)
    FROM (SELECT unnest({array_col}) AS asin, generate_subscripts({array_col}, 1) AS place) LEFT JOIN products USING (asin)
) END"""


HISTORY_CATEGORY_GATHER = f"""
SELECT request_id, {_category_lookup_sql("history")} AS history_categories,
       {_category_lookup_sql("candidates")} AS candidate_categories
FROM (SELECT DISTINCT request_id, history, candidates FROM rank_requests)"""

SWAP_ADJACENT_CANDIDATES = """
SELECT DISTINCT request_id, list_transform(
    candidates, lambda entry, place: candidates[if(place % 2 = 0, place - 1, least(place + 1, len(candidates)))]
) AS swapped
FROM rank_requests"""
