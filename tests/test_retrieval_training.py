import json
from collections import Counter

import numpy as np
import pytest

from nextpick.plans import retrieval
from nextpick.sources.tables import table_path
from tests.support import assert_same_rows, rating_histories, rows_of


def test_model_beats_popularity_baseline_on_held_out_users(spark, large_dir):
    windows = rows_of(
        retrieval.retrieval_train(spark, large_dir).select(
            "split", "target", "top_movies"
        )
    )
    popular = dict(
        Counter(target for split, target, _ in windows if split == "train").most_common(
            20
        )
    )
    hits = [
        (target in top_k, target in popular)
        for split, target, top_k in windows
        if split == "test"
    ]
    model_hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    assert model_hit_rate > 1.5 * baseline_hit_rate


def test_resumed_training_predicts_every_window_and_saves_usable_model(
    spark, odd_dir, tmp_path, any_limits
):
    ratings_path = table_path(odd_dir, "ratings")
    histories = rating_histories(odd_dir)
    retrieval.train_retrieval(spark, ratings_path, str(tmp_path), epochs=1)
    windows = rows_of(
        retrieval.train_retrieval(spark, ratings_path, str(tmp_path), epochs=2)
    )

    expected = [
        (user, position + 1, movie)
        for user, history in histories.items()
        for position, (_, movie) in enumerate(history)
        if position >= 9
    ]
    assert_same_rows([window[:3] for window in windows], expected)
    assert len({(user, split) for user, _, _, split, _ in windows}) == len(
        {window[0] for window in windows}
    )
    movies = {movie for history in histories.values() for _, movie in history}
    assert all(
        len(top_k) == len(movies.intersection(top_k)) == 20 for *_, top_k in windows
    )
    first_epoch, second_epoch = json.loads(
        (tmp_path / "checkpoints/training_log.json").read_text()
    )["epochs"]
    assert second_epoch["train_loss"] < first_epoch["train_loss"]
    top1_hits = [
        top_k[0] == target for _, _, target, split, top_k in windows if split == "train"
    ]
    assert second_epoch["train_accuracy"] == pytest.approx(np.mean(top1_hits))

    hits = retrieval.evaluate_retrieval(
        spark, str(tmp_path), ratings_path, str(tmp_path / "accuracy")
    )
    assert sum(row.hits_at_20 for row in hits.collect()) == sum(
        target in top_k for _, _, target, _, top_k in windows
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert retrieval.retrieval_train(spark, empty_dir).collect() == []
