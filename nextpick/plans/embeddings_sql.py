"""DuckDB reference queries for the ``embeddings`` results that involve no model training."""

WORD_COUNT = """
SELECT word, count(*) AS n_tokens, count(DISTINCT line_id) AS n_lines
FROM (SELECT line_id, unnest(string_split(line, ' ')) AS word FROM file_lines WHERE feed = 'corpus')
WHERE word <> '' GROUP BY word"""

NEAREST_PRODUCT_VECTORS = """WITH used AS (
    SELECT asin, CAST(embedding AS DOUBLE[]) AS v FROM product_vectors WHERE list_dot_product(v, v) > 0
),
probes AS (SELECT asin, v FROM used JOIN reviews USING (asin) GROUP BY asin, v ORDER BY count(*) DESC, asin LIMIT 100),
pairs AS (
    SELECT probes.asin, used.asin AS neighbour_asin, list_cosine_similarity(probes.v, used.v) AS cosine
    FROM probes JOIN used ON probes.asin <> used.asin
)
SELECT asin,
       CAST(row_number() OVER (PARTITION BY asin ORDER BY round(cosine, 9) DESC, neighbour_asin) AS INT) AS rank_no,
       neighbour_asin, cosine
FROM pairs QUALIFY rank_no <= 40"""
