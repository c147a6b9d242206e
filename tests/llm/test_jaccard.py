import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextpick.llm import queries, queries_sql
from nextpick.llm.components import connected_components
from nextpick.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_components,
)
from nextpick.llm.prefixes import PrefixScheme
from nextpick.llm.shingles import build_shingle_profiles
from nextpick.settings import Limit
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_matches_sql, assert_same_rows, rows_of


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def build_near_duplicate_corpus():
    """Build exact duplicates, variants on both sides of the threshold, a sliding-window chain and texts sharing a passage."""
    base_text = generate_text(120, 1)
    shared_passage = generate_text(90, 2)
    chain_words = words(600, 3)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            "Two words",
            "two\tWORDS",
            "É a",
            "é a",
            "a b c d e",
            "a b c d e f",
            "la " * 40,
            "la " * 9,
        ],
        *[base_text] * 40,
        *(replace_random_words(base_text, 1 + n % 4, n) for n in range(160)),
        *(replace_random_words(generate_text(150, 4), 2, n) for n in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 500, 9)),
        *(f"{shared_passage} {generate_text(5 + n % 25, 100 + n)}" for n in range(80)),
        *(generate_text(30 + n, 200 + n) for n in range(30)),
        " ".join(words(104, 5)),
        " ".join(words(104, 5)[:84]),
        " ".join(words(104, 6)),
        " ".join(words(104, 6)[:83]),
        generate_text(30_000, 7),
        replace_random_words(generate_text(30_000, 7), 500, 1),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("scheme", "slice_shingles"),
    [
        (PrefixScheme(), 1 << 18),
        (PrefixScheme(80, (2, 6)), 20_000),
        (PrefixScheme(50), 60_000),
    ],
)
def test_pairs_and_components_match_brute_force(spark, scheme, slice_shingles):
    texts = build_near_duplicate_corpus()
    shingle_sets = [shingles(text) for text in texts]
    first_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(list(enumerate(shingle_sets)))
        if shingle_set
    }
    expected_pairs = []
    for a, b in combinations(first_ids, 2):
        intersection_size = len(a & b)
        if 100 * intersection_size >= scheme.percent * (
            union_size := len(a) + len(b) - intersection_size
        ):
            expected_pairs.append(
                (*sorted([first_ids[a], first_ids[b]]), intersection_size / union_size)
            )
    roots = reference_connected_components(
        range(len(texts)), [pair[:2] for pair in expected_pairs]
    )
    expected = [
        (
            n,
            len(shingle_set),
            roots[first_ids.get(shingle_set, n)],
            first_ids.get(shingle_set, n),
        )
        for n, shingle_set in enumerate(shingle_sets)
    ]

    join = JaccardJoin(
        documents(spark, texts), scheme=scheme, slice_shingles=slice_shingles
    )
    assert_same_rows(join.pairs(), expected_pairs)
    assert_same_rows(
        join.components().select("doc_id", "n_shingles", "component_id", "copy_of"),
        expected,
    )


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.integers(1, 100),
    st.integers(1, 700),
    st.floats(0, 1),
    st.booleans(),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_signature(
    percent, n_common, left_fraction, differences_are_rarest, seed
):
    rng = np.random.default_rng(seed)
    scheme = PrefixScheme(percent, (2, 4, 6))
    n_different = 100 * n_common // percent - n_common
    tokens = rng.integers(0, 2**64, n_common + n_different, np.uint64)
    frequencies = rng.integers(rng.integers(1, 8), 8, len(tokens)).astype(np.uint8)
    order = np.lexsort((tokens, frequencies))
    sides = np.r_[
        np.where(rng.random(n_different) < left_fraction, 1, 2), np.zeros(n_common)
    ]
    sides = sides if differences_are_rarest else rng.permutation(sides)
    indices_by_side = [order[sides != other_side] for other_side in (2, 1)]
    left, right = (
        set(scheme.signatures(len(indices), tokens[indices], frequencies[indices]))
        for indices in indices_by_side
    )
    assert left & right


def test_single_shared_frequent_token_yields_no_candidate_pair():
    left, right = np.sort(
        np.random.default_rng(0).integers(1, 2**64, (2, 100), np.uint64)
    )
    left[0] = right[0] = 0

    def count_shared_signatures(frequency):
        frequencies = np.full(100, frequency, np.uint8)
        return len(
            np.intersect1d(
                *(
                    PrefixScheme().signatures(100, tokens, frequencies)
                    for tokens in (left, right)
                )
            )
        )

    assert (
        count_shared_signatures(frequency=1),
        count_shared_signatures(frequency=9),
    ) == (1, 0)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(300, 500)), (7, 7)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert_same_rows(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_shingle_profiles_are_unchanged_when_hash_ranges_share_tasks(spark, set_limits):
    docs = documents(
        spark,
        [replace_random_words(generate_text(100, n % 5), n % 3, n) for n in range(30)],
    )
    expected = rows_of(build_shingle_profiles(docs, 5, 80))
    set_limits({Limit.GROUP_TASKS: 3})
    assert sorted(rows_of(build_shingle_profiles(docs, 5, 80))) == sorted(expected)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    text_a = generate_text(50, 1)
    text_b = generate_text(50, 2)
    text_c = generate_text(50, 3)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (8, text_a + " x"),
        (5, text_b),
        *[(None, text_c)] * 2,
        (6, ""),
        (7, ""),
    ]
    docs = with_conflicting_columns(
        create_corpus_df(spark, "documents", rows), "node", "text_hash", "component_id"
    )
    components = near_duplicate_components(docs).select("doc_id", "component_id")
    assert_same_rows(
        components,
        [
            (None, 5),
            (5, 5),
            (5, 5),
            (8, 5),
            (5, 5),
            (None, None),
            (None, None),
            (6, 6),
            (7, 7),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(5, text_a), (5, text_b), (None, text_c), (6, ""), (7, "")],
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no_rows", "no_words"])
def test_handles_empty_input(spark, texts):
    components = near_duplicate_components(documents(spark, texts)).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert sorted(rows_of(components)) == [(n, 0, n) for n in range(len(texts))]


def test_standard_documents_match_reference_sql(spark, medium_dir):
    groups = queries.near_duplicate_groups(spark, medium_dir)
    assert_matches_sql(groups, medium_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
