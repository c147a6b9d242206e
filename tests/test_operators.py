"""Tests for the shared operators, using inputs that stress their handling of data skew and size limits."""

import math
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from nextpick.operators import metrics, ordering
from nextpick.operators.catalogue import lookup_list_values, with_labels
from nextpick.operators.categories import assemble_features
from nextpick.operators.joins import salted_lookup_join
from nextpick.plans import click_data, click_data_sql, evaluation, evaluation_sql
from nextpick.settings import Limit
from nextpick.sources.tables import read_table
from tests.support import assert_same_rows, pairwise_auc, rows_of, run_sql


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("keys", [["key"], []])
def test_prefix_sums_with_hot_keys_nulls_and_duplicates(spark, tiny_limits, keys):
    rows = (
        [("hot", position % 170) for position in range(500)]
        + [(None, 3)] * 300
        + [("cold", 2), ("cold", None)]
    )
    df = spark.createDataFrame(rows, "key string, place int")
    result_df = ordering.with_prefix_sums(
        df, keys, ["place"], {"before": col("place")}, {"size": lit(1)}
    )
    expected = []
    for group in {row[: len(keys)] for row in rows}:
        positions = sorted(
            (row[1] for row in rows if row[: len(keys)] == group),
            key=lambda position: (position is not None, position),
        )
        prefix_sums = accumulate((position or 0 for position in positions), initial=0)
        expected += [
            (*group, position, total, len(positions))
            for position, total in zip(positions, prefix_sums)
        ]
    assert_same_rows(result_df.select(*keys, "place", "before", "size"), expected)


def test_skewed_group_is_spread_across_partitions(
    spark, set_limits, set_conf, monkeypatch
):
    set_limits({Limit.SLICE_ROWS: 100})
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ordering, "_MAX_SAMPLES", 1000)
    numbered_df = ordering.with_prefix_sums(
        spark.range(30_000).withColumn("key", lit(1)),
        ["key"],
        ["id"],
        {"place": lit(1)},
    )
    rows = rows_of(numbered_df.select("id", "place", spark_partition_id()))
    assert all(row_id == position for row_id, position, _ in rows)
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 3
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_key_is_spread_across_partitions(spark, set_conf, tiny_limits, how):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END AS key", "id"
    )
    lookup_df = spark.range(200).selectExpr("int(id % 100) AS key", "id AS value")
    joined_df = salted_lookup_join(skewed_df, lookup_df, "key", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_counts = Counter(rows_of(joined_df.select(spark_partition_id())))
    assert max(partition_counts.values()) < partition_counts.total() / 3


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = ordering.top_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3
    )
    assert "row_number(), 3, Partial" in get_executed_plan(top_df)


def test_lookup_list_values_preserves_positions_nulls_and_empty_lists(spark):
    rows = [
        (1, ["a", None, "?", "a"], None),
        (2, [], ["b"]),
        (3, None, []),
        (4, None, None),
    ]
    df = spark.createDataFrame(rows, "id int, x array<string>, y array<string>")
    result_df = lookup_list_values(
        df,
        "id",
        {"xs": "x", "ys": "y"},
        spark.createDataFrame([("a", "A"), ("b", None)], "k string, v string"),
    )
    assert_same_rows(
        result_df,
        [
            (1, ["A", None, None, "A"], None),
            (2, [], [None]),
            (3, None, []),
            (4, None, None),
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [1, 1 << 20])
def test_feature_vector_metadata_records_categorical_indices(
    spark, set_limits, broadcast_bytes
):
    set_limits({Limit.BROADCAST_BYTES: broadcast_bytes})
    df = spark.createDataFrame(
        [(1, "🍇"), (2, "～"), (3, ""), (4, "")], "number int, word string"
    )
    assembled_df = assemble_features(df, ["number", "word"], ["word"])
    assert_same_rows(
        assembled_df.select("features"),
        [([1.0, 2.0],), ([2.0, 1.0],), ([3.0, 0.0],), ([4.0, 0.0],)],
    )
    assert assembled_df.schema["features"].metadata["ml_attr"]["attrs"]["nominal"] == [
        {"idx": 1, "name": "word", "num_vals": 3}
    ]


def test_approximate_auc_is_within_error_bound_for_clustered_or_tied_scores(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(20_000) < 0.05).astype(int)
    signal = labels + rng.normal(size=len(labels))
    scores_by_log = {
        "crowded": 0.5 + 1e-12 * signal,
        "tied": np.round(signal) / 20 + 0.5,
        "constant": 0 * signal,
        "few": signal[:70],
    }
    rows = [
        (name, int(label), float(score))
        for name, scores in scores_by_log.items()
        for label, score in zip(labels, scores)
    ]
    scored_df = spark.createDataFrame(
        [*rows, ("positive", 1, 0.5), ("negative", 0, 0.5)],
        "log string, label int, score double",
    )
    results = {
        row.log: row for row in metrics.approximate_auc(scored_df, ["log"]).collect()
    }
    assert results["positive"][1:] == (1, 0, None) and results["negative"][1:] == (
        0,
        1,
        None,
    )
    for name, scores in scores_by_log.items():
        assert (
            results[name].n_pos
            == labels[: len(scores)].sum()
            == len(scores) - results[name].n_neg
        )
        assert results[name].auc == pytest.approx(
            pairwise_auc(labels[: len(scores)], scores), abs=0.002
        )


def test_approximate_auc_by_checkpoint(spark, odd_dir):
    _, exact_rows = run_sql(odd_dir, evaluation_sql.AUC_BY_CHECKPOINT)
    assert_same_rows(evaluation.approx_auc(spark, odd_dir), exact_rows, tolerance=0.002)


def test_category_reach_is_exact_for_small_counts(spark, odd_dir):
    assert_same_rows(
        click_data.approx_category_reach(spark, odd_dir),
        run_sql(odd_dir, click_data_sql.EXACT_CATEGORY_REACH)[1],
    )


def test_duplicate_rows_and_many_hot_keys_are_spread_across_partitions(
    spark, set_conf, tiny_limits
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(0, 300_000, 1, 32).selectExpr(
        "if(id % 2 = 0, -1, id % 3001) AS key"
    )
    joined_df = with_labels(
        skewed_df,
        "key",
        spark.range(-1, 9).selectExpr("id", "string(id) AS title"),
        title="title",
    )
    partition_title_counts = Counter(
        rows_of(joined_df.select(spark_partition_id(), "title"))
    )
    assert (
        partition_title_counts.total() == 300_000
        and max(partition_title_counts.values()) < 150_000 / 3
    )
