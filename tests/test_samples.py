"""Tests for sampling: deterministic fields match exactly, and random draws are valid, uniform and reproducible."""

import json
import math
from collections import Counter

import pytest

from nextpick.plans import click_data, viewing, viewing_sql
from nextpick.sources.tables import read_table, table_path
from tests.conftest import TINY_LIMITS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_report,
    review_histories,
    rows_of,
    write_rows,
    write_text,
)


def write_reviews(spark, data_dir, histories: dict[str, str]) -> str:
    """Write the reviews and products tables, treating each character of a reviewer's history as an ASIN."""
    reviews = [
        (user, asin, time, None, None, None)
        for user, seq in histories.items()
        for time, asin in enumerate(seq)
    ]
    write_rows(spark, data_dir, "reviews", reviews)
    write_rows(
        spark,
        data_dir,
        "products",
        [(asin, None, None, None, None) for asin in set("".join(histories.values()))],
    )
    return str(data_dir)


def read_indexed_histories(data_dir):
    histories = review_histories(data_dir, "products")
    item_index = {
        asin: idx
        for idx, asin in enumerate(
            sorted({asin for seq in histories.values() for asin in seq})
        )
    }
    return [
        [item_index[asin] for asin in histories[reviewer]]
        for reviewer in sorted(histories)
    ], len(item_index)


def assert_uniform(draws: Counter, outcomes: set):
    assert set(draws) == outcomes
    mean = draws.total() / len(outcomes)
    assert all(abs(count - mean) < 5 * math.sqrt(mean) for count in draws.values())


def test_ctr_train_samples(spark, odd_dir, any_limits):
    histories, n_items = read_indexed_histories(odd_dir)
    samples = rows_of(click_data.ctr_train_samples(spark, odd_dir))
    expected = [
        (user, position + 1, label, seq[:position], seq[position])
        for user, seq in enumerate(histories)
        for position in range(1, len(seq) - 1)
        for label in (0, 1)
        if label or len(set(seq)) < n_items
    ]
    assert_same_rows([sample[:-1] for sample in samples], expected)
    for user, _, label, _, next_item, target in samples:
        assert (
            target == next_item
            if label
            else target in set(range(n_items)) - set(histories[user])
        )


def test_ctr_test_samples(spark, odd_dir, any_limits):
    histories, _ = read_indexed_histories(odd_dir)
    samples = rows_of(click_data.ctr_test_samples(spark, odd_dir))
    assert_same_rows(
        [row[:-1] for row in samples],
        [
            (user, seq[:-1], seq[-1])
            for user, seq in enumerate(histories)
            if len(seq) > 1
        ],
    )
    assert all(negative not in histories[user] for user, *_, negative in samples)


def test_reviewers_with_one_event_or_with_every_product(spark, tmp_path, any_limits):
    data_dir = write_reviews(
        spark, tmp_path, {"all": "abcabcabc", "one": "a", "two": "ab"}
    )
    paths = table_path(data_dir, "reviews"), table_path(data_dir, "products")
    test_df = click_data.build_test_samples(spark, *paths, str(tmp_path / "test"))
    assert_same_rows(test_df, [(0, [0, 1, 2, 0, 1, 2, 0, 1], 2, None), (2, [0], 1, 2)])
    assert read_report(tmp_path / "test")["untested_user_count"] == 1
    train_df = click_data.build_train_samples(spark, *paths, str(tmp_path / "train"))
    assert_same_rows(train_df.select("user_idx", "label"), [(0, 1)] * 7)
    assert read_report(tmp_path / "train")["example_count"] == 12


def test_negatives_are_uniform_over_unseen_products(spark, tmp_path, any_limits):
    data_dir = write_reviews(
        spark, tmp_path, {"fan": "aceh" * 250, "other": "bbbbbbbbdfg"}
    )
    negatives_df = click_data.negative_samples(spark, data_dir).filter(
        "reviewer_id = 'fan'"
    )
    assert_uniform(Counter(row.neg_asin for row in negatives_df.collect()), set("bdfg"))


@pytest.mark.parametrize(
    "query", [click_data.negative_samples, click_data.candidate_sets]
)
def test_sampling_is_independent_of_row_order_and_query_plan(
    spark, odd_dir, tmp_path, set_limits, query
):
    expected = rows_of(query(spark, odd_dir))
    for table in ("reviews", "products"):
        read_table(spark, odd_dir, table).repartition(5).write.parquet(
            table_path(tmp_path, table)
        )
    set_limits(TINY_LIMITS)
    assert_same_rows(query(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_candidate_sets(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    histories = {
        reviewer: seq
        for reviewer, seq in review_histories(data_dir, "products").items()
        if len(seq) > 1
    }
    pool = {asin for seq in histories.values() for asin in seq[:-1]}
    candidate_sets = rows_of(click_data.candidate_sets(spark, data_dir))
    assert sorted(row[0] for row in candidate_sets) == sorted(histories)
    for reviewer, positive, n_candidates, (*negatives, last) in candidate_sets:
        assert positive == last == histories[reviewer][-1]
        assert set(negatives) <= pool - {positive}
        assert (
            n_candidates - 1
            == len(negatives)
            == len(set(negatives))
            == min(99, len(pool - {positive}))
        )
    if len(pool) > 100:
        assert_uniform(
            Counter(asin for row in candidate_sets for asin in row[3][:-1]), pool
        )


def test_candidate_set_with_no_available_negatives(spark, tmp_path):
    assert rows_of(
        click_data.candidate_sets(spark, write_reviews(spark, tmp_path, {"r": "aa"}))
    ) == [("r", "a", 1, ["a"])]


def test_remap_accounts_for_every_review(spark, odd_dir, tmp_path):
    click_data.remap_review_ids(
        spark,
        table_path(odd_dir, "reviews"),
        table_path(odd_dir, "products"),
        str(tmp_path),
    )
    counts = click_data.review_cardinalities(spark, odd_dir).first()
    assert read_report(tmp_path) == counts.asDict()
    tables = [
        "user_index",
        "item_index",
        "category_index",
        "events",
        "non_events",
        "item_categories",
    ]
    assert [spark.read.parquet(f"{tmp_path}/{table}").count() for table in tables] == [
        *counts,
        counts.item_count,
    ]


def test_build_samples_from_dumps_deduplicates_products(spark, tmp_path, any_limits):
    # Both dumps, including their malformed lines, are synthetic test data.
    events = [
        ("ann", "b"),
        ("ann", "a"),
        ("ann", "unknown"),
        ("ann", "b"),
        ("bo", "c"),
        ("bo", "c"),
        ("cy", "a"),
    ]
    reviews = [
        {"reviewerID": user, "asin": asin, "unixReviewTime": n}
        for n, (user, asin) in enumerate(events)
    ]
    products = [
        {"asin": asin, "categories": [[name]]}
        for asin, name in (("a", "old"), ("b", "B"), ("a", "Z"))
    ]
    paths = (
        write_text(tmp_path / "reviews.json", [*map(json.dumps, reviews), "{"]),
        write_text(
            tmp_path / "products.txt", [*map(repr, products), "{'asin': 'c'}", "x()"]
        ),
        f"{tmp_path}/out",
    )
    samples = sorted(
        rows_of(click_data.build_samples_from_dumps(spark, *paths, input_format="text"))
    )
    assert samples[:2] == [
        (0, 2, "train", [1], 0, 1, 2),
        (0, 3, "test", [1, 0], 1, 0, 2),
    ]
    assert samples[2:] in (
        [(1, 2, "test", [2], 2, None, negative)] for negative in (0, 1)
    )
    counts = {
        "user_count": 3,
        "item_count": 3,
        "category_count": 2,
        "example_count": 6,
        "seed": 1234,
    }
    assert read_report(tmp_path / "out") == counts
    tables = [
        "train_samples",
        "test_samples",
        "non_events",
        "reviews/status=rejected",
        "products/status=rejected",
    ]
    assert [
        spark.read.parquet(f"{tmp_path}/out/{table}").count() for table in tables
    ] == [2, 2, 1, 1, 1]


def test_exported_sequences(spark, odd_dir, any_limits):
    exported_df = viewing.sequence_export(spark, odd_dir)
    assert_matches_sql(exported_df.drop("split"), odd_dir, viewing_sql.PACKED_SEQUENCES)
    split_counts = Counter(row.split for row in exported_df.collect())
    assert abs(split_counts["train"] / split_counts.total() - 0.7) < 4 * math.sqrt(
        0.21 / split_counts.total()
    )


def test_windows_from_exported_files_match_windows_from_ratings(
    spark, small_dir, tmp_path
):
    viewing.export_sequences(
        spark, table_path(small_dir, "ratings"), str(tmp_path), train_share=1.0
    )
    windows_df = viewing.build_window_samples(
        spark, f"{tmp_path}/train", str(tmp_path / "windows"), "text"
    )
    columns = ["user_id", "event_no", "example_age"]
    assert_same_rows(
        windows_df.select(columns),
        viewing.sliding_window_samples(spark, small_dir).select(columns),
    )


@pytest.mark.parametrize(
    "query",
    [
        click_data.ctr_train_samples,
        click_data.ctr_test_samples,
        click_data.dumps_to_click_samples,
        click_data.negative_samples,
        click_data.candidate_sets,
        viewing.sequence_export,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
