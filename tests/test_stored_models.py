"""Tests that scoring with the stored networks matches a NumPy reference implementation."""

import shutil
from collections import Counter
from functools import cache

import numpy as np
import pytest

from nextpick.plans import retrieval
from nextpick.sources.tables import read_table, table_path
from nextpick.streaming import serving
from tests.support import (
    assert_same_rows,
    rating_histories,
    read_report,
    read_table_rows,
)


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def rank_top_k(scores: dict, count: int, decimals: int) -> list[tuple]:
    top_keys = sorted(
        scores, key=lambda key: (-round(float(scores[key]), decimals), key)
    )[: max(count, 0)]
    return [
        (rank, key, float(scores[key])) for rank, key in enumerate(top_keys, start=1)
    ]


@cache
class ReferenceScorer:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.layers = [
            (
                row["net"],
                row["activation"],
                np.array(row["weights"]),
                np.array(row["bias"]),
            )
            for row in sorted(
                read_table_rows(data_dir, "net_layers"), key=lambda row: row["layer_no"]
            )
        ]
        products = read_table_rows(data_dir, "product_vectors")
        movies = read_table_rows(data_dir, "movie_vectors")
        self.embedding = {row["asin"]: np.array(row["embedding"]) for row in products}
        self.bias = {row["asin"]: row["bias"] for row in products}
        self.input = {row["movie_id"]: np.array(row["input_vec"]) for row in movies}
        self.outputs = np.array([row["output_vec"] for row in movies])
        self.movie_bias = np.array([row["bias"] for row in movies])

    def net(self, name, *inputs):
        x = np.concatenate(inputs, axis=-1)
        for net, activation, weights, bias in self.layers:
            if net == name:
                x = x @ weights + bias
                x = (
                    sigmoid(x)
                    if activation == "sigmoid"
                    else np.maximum(x, 0) if activation == "relu" else x
                )
        return x

    def attend(self, history, asin):
        k = np.array([self.embedding[item] for item in history])
        q = np.tile(self.embedding[asin], (len(k), 1))
        weights = np.exp(self.net("attention", q, k, q - k, q * k)[:, 0] / np.sqrt(32))
        return weights / weights.sum(), weights / weights.sum() @ k

    def attention_score(self, history, asin):
        u = self.net("profile", self.attend(history, asin)[1])
        return sigmoid(self.bias[asin] + self.net("ranker", u, self.embedding[asin])[0])

    def averaging_scores(self, history, asin):
        u = self.net(
            "profile", np.mean([self.embedding[item] for item in history], axis=0)
        )
        q = self.embedding[asin]
        logits = [
            self.net("mean_pool", u, q),
            self.net("product_net", u, q, u * q),
            self.net("wide_deep", u, q)
            + self.net("wide", [u[0] * q[0], u[31] * q[31], u[16] * q[16]]),
            self.net("deep_fm", u, q) + self.net("fm", [u @ q, u[0] + q[0]]),
        ]
        return [sigmoid(self.bias[asin] + logit[0]) for logit in logits]

    def requests(self):
        for row in {
            row["request_id"]: row
            for row in read_table_rows(self.data_dir, "rank_requests")
        }.values():
            history = [asin for asin in row["history"] or [] if asin in self.embedding]
            if history:
                candidates = self.embedding.keys() & set(row["candidates"] or [])
                yield row["request_id"], history, candidates, (
                    20 if row["top_n"] is None else row["top_n"]
                )

    def rankings(self, score_fn):
        return [
            (request_id, *row)
            for request_id, history, candidates, top_n in self.requests()
            for row in rank_top_k(
                {asin: score_fn(history, asin) for asin in candidates}, top_n, 9
            )
        ]

    def viewings(self):
        return rating_histories(self.data_dir, set(self.input))

    def logits(self, events, age=0.0):
        query = self.net(
            "retrieval",
            np.mean([self.input[movie] for _, movie in events], axis=0),
            [age],
        )
        return dict(zip(self.input, self.outputs @ query))

    def clicks(self, movies):
        u = np.tile(
            np.mean([self.input[movie] for movie in movies], axis=0),
            (len(self.input), 1),
        )
        logits = self.net("movie_click", u, np.array(list(self.input.values())))[:, 0]
        return dict(zip(self.input, sigmoid(self.movie_bias + logits)))


def test_streaming_request_ranking(spark, odd_dir):
    scorer = ReferenceScorer(odd_dir)
    expected = scorer.rankings(
        lambda history, asin: scorer.averaging_scores(history, asin)[3]
    )
    assert_same_rows(serving.stream_rank_requests(spark, odd_dir), expected)


def test_retrieval(spark, odd_dir, any_limits):
    scorer = ReferenceScorer(odd_dir)
    expected = [
        (user, *row)
        for user, events in scorer.viewings().items()
        if len(events) >= 9
        for row in rank_top_k(scorer.logits(events[-9:]), 20, 8)
    ]
    assert_same_rows(retrieval.retrieve_top_movies(spark, odd_dir), expected)


def test_retrieve_then_rank(spark, odd_dir, any_limits):
    scorer, expected = ReferenceScorer(odd_dir), []
    titles = {
        row["movie_id"]: row["title"] for row in read_table_rows(odd_dir, "movies")
    }
    for user, events in scorer.viewings().items():
        if len(events) >= 9:
            seen = {movie for _, movie in events}
            unseen_logits = {
                movie: logit
                for movie, logit in scorer.logits(events[-9:]).items()
                if movie not in seen
            }
            retrieval_ranks = {
                movie: rank for rank, movie, _ in rank_top_k(unseen_logits, 100, 8)
            }
            click_scores = scorer.clicks([movie for _, movie in events[-9:]])
            for rank, movie, score in rank_top_k(
                {movie: click_scores[movie] for movie in retrieval_ranks}, 20, 8
            ):
                expected.append(
                    (
                        user,
                        rank,
                        movie,
                        titles.get(movie) or "",
                        retrieval_ranks[movie],
                        score,
                    )
                )
    assert_same_rows(retrieval.retrieve_then_rank(spark, odd_dir), expected)


def test_full_catalog_scoring(spark, odd_dir, any_limits):
    scorer = ReferenceScorer(odd_dir)
    watched = {}
    for row in read_table_rows(odd_dir, "ratings"):
        if row["user_id"] is not None and row["movie_id"] in scorer.input:
            watched.setdefault(row["user_id"], set()).add(row["movie_id"])
    expected = [
        (user, *row)
        for user, movies in watched.items()
        for row in rank_top_k(scorer.clicks(movies), 20, 9)
    ]
    assert_same_rows(retrieval.score_whole_catalog(spark, odd_dir), expected)


def test_retrieval_accuracy_and_report(spark, odd_dir, any_limits, tmp_path):
    scorer = ReferenceScorer(odd_dir)
    counts = Counter()
    histories = scorer.viewings().values()
    max_ts = max(events[-1][0] for events in histories)
    for events in histories:
        for position, (ts, movie) in enumerate(events[9:]):
            top_k = [
                key
                for _, key, _ in rank_top_k(
                    scorer.logits(
                        events[position : position + 9], (max_ts - ts) / 86400
                    ),
                    20,
                    8,
                )
            ]
            counts.update(
                {
                    (movie, "all"): 1,
                    (movie, 1): movie == top_k[0],
                    (movie, 20): movie in top_k,
                }
            )
    expected = [
        (movie, count, counts[movie, 1], counts[movie, 20])
        for (movie, kind), count in counts.items()
        if kind == "all"
    ]

    assert_same_rows(
        retrieval.evaluate_retrieval(
            spark, odd_dir, table_path(odd_dir, "ratings"), str(tmp_path)
        ),
        expected,
    )
    _, n_samples, hits_at_1, _ = map(sum, zip(*expected))
    assert read_report(tmp_path)["accuracy_at_1"] == pytest.approx(
        hits_at_1 / n_samples
    )
