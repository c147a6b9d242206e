import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from nextpick.llm.simhash import (
    as_hex,
    compute_fingerprints,
    find_near_documents,
    find_near_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of

SPARK_HASH_SEED = 42


def reference_fingerprint(text):
    bit_weights = np.zeros(64)
    for term in set((text or "").lower().encode().split()):
        term_hash = xxhash.xxh64_intdigest(term, SPARK_HASH_SEED)
        bit_weights += min(len(term), 12) * np.array(
            [1 if term_hash >> bit & 1 else -1 for bit in range(64)]
        )
    return f"{sum(1 << bit for bit in range(64) if bit_weights[bit] > 0):016x}"


def bits_apart(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference_including_edge_cases(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "ab cd", " AB\ncd cd ", generate_text(40_000, 1)]
        ),
        (None, "no id"),
        (3, "same id"),
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, "documents", rows + rows[-2:]),
        "term",
        "hash",
        "weight",
        "fingerprint",
    )
    fingerprints_df = compute_fingerprints(docs_df)
    expected = [
        (*row[:1], reference_fingerprint(row[1]), 1 + (row in rows[-2:]))
        for row in rows
    ]
    assert_same_rows(
        fingerprints_df.select("doc_id", as_hex(col("fingerprint")), "n_rows"), expected
    )


def test_hamming_distance_increases_with_edit_count(spark):
    texts = [
        replace_random_words(generate_text(400, seed), n_edits, 0)
        for seed in range(20)
        for n_edits in (0, 4, 80, 400)
    ]
    _, fingerprints, _ = zip(
        *sorted(rows_of(compute_fingerprints(documents(spark, texts))))
    )
    light_dist, heavy_dist, rewrite_dist = (
        np.mean(list(map(bits_apart, fingerprints[::4], fingerprints[offset::4])))
        for offset in (1, 2, 3)
    )
    assert (
        light_dist < 6
        and light_dist + 5 < heavy_dist < rewrite_dist - 5
        and 28 < rewrite_dist < 36
    )


@pytest.mark.parametrize(("radius", "slice_rows"), [(0, 512), (3, 16), (5, 512)])
def test_hamming_radius_search_matches_brute_force(spark, radius, slice_rows):
    rng = random.Random(radius)
    centres = [
        0,
        2**64 - 1,
        *[rng.getrandbits(64)] * 6,
        *(rng.getrandbits(64) for _ in range(10)),
    ]
    noise_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(700)
    ]
    fingerprints = [(rng.choice(centres) ^ mask) - 2**63 for mask in noise_masks]
    rows = [
        (doc_id, fingerprint, 1 + doc_id % 2)
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    fingerprints_df = spark.createDataFrame(
        [*rows, (-1, None, 1)], "doc_id bigint, fingerprint bigint, n_rows bigint"
    )

    expected_pairs = [
        (a, b, bits_apart(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if bits_apart(a, b) <= radius
    ]
    assert_same_rows(
        find_near_pairs(fingerprints_df, radius, slice_rows), expected_pairs
    )
    neighbours = {
        fingerprint: [row for row in rows if bits_apart(fingerprint, row[1]) <= radius]
        for fingerprint in set(fingerprints)
    }
    expected = [
        (fingerprint, sum(row[2] for row in matches), matches[0][0])
        for fingerprint, matches in neighbours.items()
    ]
    assert_same_rows(find_near_documents(fingerprints_df, radius, slice_rows), expected)


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(
    spark, medium_dir, capsys
):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    compute_fingerprints(docs_df).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Python" not in plan and "Arrow" not in plan
    assert find_near_documents(compute_fingerprints(docs_df.limit(0))).collect() == []
