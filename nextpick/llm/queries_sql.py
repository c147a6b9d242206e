"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(hex, 1 + i // 8 * 10, 10))::BIGINT >> (35 - i % 8 * 5)) & 31)
           ]
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM payloads
"""

# Assumes doc_id is unique and non-null.
NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_sort(list_distinct([
        array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, sign(len(words))))
    ])) AS shingles
    FROM words
), held AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS copy_of
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
