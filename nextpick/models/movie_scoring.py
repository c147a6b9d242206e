"""Candidate retrieval and movie scoring with stored models.

Input rows have a ``profile`` column, the mean input embedding of a user's history. Retrieval also requires
``example_age``, and accepts the concatenated history embeddings as ``profile`` in place of their mean.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, flatten, lit

from nextpick.functions.vectors import mean_vector
from nextpick.models.descent import sigmoid
from nextpick.models.stored import ROWS_PER_PASS, Net, apply_net
from nextpick.operators.batches import to_matrix, to_numpy
from nextpick.operators.blocks import repartition_across_cores
from nextpick.operators.joins import salted_lookup_join
from nextpick.operators.matching import Scorer, find_top_matches
from nextpick.operators.nearest import vector_bytes
from nextpick.operators.sequences import (
    WINDOW_LENGTH,
    example_age,
    latest_rating_events,
    sliding_windows,
)

LOGIT_DECIMALS = 8
SCORE_DECIMALS = 9
_MAX_SAFE_EXPONENT = 300


def build_user_profiles(
    history: DataFrame, vectors: DataFrame, width: int
) -> DataFrame:
    """Average each user's movie embeddings, returning ``user_id``, ``n_movies`` and ``profile``.

    ``history`` has ``user_id`` and ``movie_id`` columns and should ideally be partitioned by user.
    """
    history_vectors = salted_lookup_join(
        history, vectors.select("movie_id", "input_vec"), "movie_id"
    )
    return history_vectors.groupBy("user_id").agg(
        F.count("*").alias("n_movies"), mean_vector("input_vec", width).alias("profile")
    )


def build_serving_profiles(
    events: DataFrame, vectors: DataFrame, retrieval: Net
) -> DataFrame:
    """Build the current profile of each user with a full event window. ``example_age`` is 0 at serving time."""
    profiles = build_user_profiles(
        repartition_across_cores(latest_rating_events(events), "user_id"),
        vectors,
        _input_width(retrieval),
    )
    return profiles.filter(col("n_movies") == WINDOW_LENGTH).select(
        "user_id", "profile", lit(0.0).alias("example_age")
    )


def build_window_profiles(
    events: DataFrame, vectors: DataFrame, retrieval: Net
) -> DataFrame:
    """Build the user's profile as of just before each stored, numbered event that has a full preceding window."""

    def join_input_vectors(segments: DataFrame) -> DataFrame:
        input_vectors = vectors.select("movie_id", "input_vec")
        return salted_lookup_join(
            repartition_across_cores(segments, "user_id", "stretch"),
            input_vectors,
            "movie_id",
            sample_from=events,
        )

    def concat_input_vectors(history_window: WindowSpec) -> Column:
        return flatten(collect_list("input_vec").over(history_window))

    windows = sliding_windows(
        events, "user_id", "profile", concat_input_vectors, enrich=join_input_vectors
    )
    return windows.select(
        "user_id", "event_no", "movie_id", "profile", example_age("rated_at", events)
    )


def retrieve(
    profiles: DataFrame,
    keys: Sequence[str],
    vectors: DataFrame,
    retrieval: Net,
    count: int,
) -> DataFrame:
    """Return ``keys`` and ``matches``, the top ``count`` movies by logit over the full vocabulary."""
    catalogue = vectors.select("movie_id", "output_vec")
    entry_bytes = vector_bytes(len(retrieval[-1].bias))
    return find_top_matches(
        profiles,
        keys,
        catalogue,
        entry_bytes,
        _RetrievalScorer(retrieval),
        count,
        LOGIT_DECIMALS,
    )


def retrieve_unseen_with_click_scores(
    profiles: DataFrame, vectors: DataFrame, retrieval: Net, click: Net, count: int
) -> DataFrame:
    """Retrieve the top movies per ``user_id``, excluding those in ``seen``, and add a ``click`` score to each."""
    entry_bytes = vector_bytes(_input_width(retrieval) + len(retrieval[-1].bias))
    return find_top_matches(
        profiles,
        ["user_id"],
        vectors,
        entry_bytes,
        _TwoStageScorer(retrieval, click),
        count,
        LOGIT_DECIMALS,
    )


def rank_by_click_score(
    profiles: DataFrame, vectors: DataFrame, click: Net, count: int
) -> DataFrame:
    """Return ``user_id`` and ``matches``, the top ``count`` movies by click score over the full catalogue."""
    catalogue = vectors.drop("output_vec")
    entry_bytes = vector_bytes(sum(click[0].weights.shape))
    return find_top_matches(
        profiles,
        ["user_id"],
        catalogue,
        entry_bytes,
        _ClickScorer(click),
        count,
        SCORE_DECIMALS,
    )


def _input_width(retrieval: Net) -> int:
    return len(retrieval[0].weights) - 1


class _RetrievalScorer(Scorer):
    def __init__(self, retrieval: Net):
        self.retrieval = retrieval

    def load(self, catalogue: pa.Table) -> None:
        super().load(catalogue)
        self.outputs = to_matrix(catalogue["output_vec"])

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        mean_vectors = (
            to_matrix(batch["profile"])
            .reshape(batch.num_rows, -1, _input_width(self.retrieval))
            .mean(axis=1)
        )
        return (
            apply_net(self.retrieval, mean_vectors, to_numpy(batch["example_age"]))
            @ self.outputs.T
        )


class _TwoStageScorer(_RetrievalScorer):
    details = ("click",)

    def __init__(self, retrieval: Net, click: Net):
        super().__init__(retrieval)
        self.click = click

    def load(self, catalogue: pa.Table) -> None:
        super().load(catalogue)
        self.inputs, self.bias = to_matrix(catalogue["input_vec"]), to_numpy(
            catalogue["bias"]
        )

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.rule_out(super().scores(batch), batch["seen"])

    def describe(
        self, batch: pa.RecordBatch, row_indices: np.ndarray, movie_indices: np.ndarray
    ) -> list[np.ndarray]:
        profiles = to_matrix(batch["profile"])
        logits = self.bias[movie_indices]
        for start in range(0, len(row_indices), ROWS_PER_PASS):
            chunk = slice(start, start + ROWS_PER_PASS)
            logits[chunk] += apply_net(
                self.click,
                profiles[row_indices[chunk]],
                self.inputs[movie_indices[chunk]],
            )[:, 0]
        return [sigmoid(logits)]


class _ClickScorer(Scorer):
    """Click scorer that splits the first layer into a user term and a movie term, so each is computed only once."""

    def __init__(self, click: Net):
        self.first, *self.rest = click
        self.on_user, self.on_movie = np.split(self.first.weights, 2)

    def load(self, catalogue: pa.Table) -> None:
        super().load(catalogue)
        self.bias = to_numpy(catalogue["bias"])
        self.from_movie = (
            to_matrix(catalogue["input_vec"]) @ self.on_movie + self.first.bias
        )

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        user_terms = to_matrix(batch["profile"]) @ self.on_user
        logits = np.empty((len(user_terms), len(self.bias)))
        for start in range(0, len(self.bias), ROWS_PER_PASS):
            movie_slice = slice(start, start + ROWS_PER_PASS)
            for user_index, hidden in enumerate(
                self._first_layer(user_terms, self.from_movie[movie_slice])
            ):
                logits[user_index, movie_slice] = apply_net(self.rest, hidden)[:, 0]
        return sigmoid(logits + self.bias)

    def _first_layer(
        self, user_terms: np.ndarray, movie_terms: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each user's first-layer activations for all given movies.

        Where safe, uses sigmoid(a + b) = e^a / (e^a + e^-b) to avoid computing exp for every user-movie pair.
        """
        max_magnitude = max(np.abs(user_terms).max(), np.abs(movie_terms).max())
        if self.first.activation == "sigmoid" and max_magnitude < _MAX_SAFE_EXPONENT:
            exp_neg_movie = np.exp(-movie_terms)
            return (
                exp_user / (exp_user + exp_neg_movie) for exp_user in np.exp(user_terms)
            )
        return (
            self.first.activate(user_term + movie_terms) for user_term in user_terms
        )
