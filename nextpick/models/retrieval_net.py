"""Retrieval network that predicts the next movie from the mean history embedding and the example age."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from nextpick.models.descent import (
    ShardWeights,
    TensorSpec,
    forward_dense_stack,
    dense_tensor_specs,
    softmax,
)
from nextpick.operators.batches import to_matrix, to_numpy

# Convert example ages to years to keep them on the same scale as the other features.
AGE_UNIT_DAYS = 365.0


@dataclass(frozen=True)
class RetrievalNet:
    """Next-movie network trained with sampled softmax, so the cost per step is independent of vocabulary size."""

    width: int = 24
    hidden_units: tuple[int, ...] = (128, 64)
    n_sampled: int = 100
    learning_rate: float = 0.002
    embedding_rate: float = 3.0
    batch_size: int = 128

    @property
    def n_layers(self) -> int:
        return len(self.hidden_units) + 1

    @property
    def tables(self) -> dict[str, TensorSpec]:
        return {
            name: TensorSpec((self.width,), self.embedding_rate, scale=0.05)
            for name in ("input", "output")
        }

    @property
    def layers(self) -> dict[str, TensorSpec]:
        return dense_tensor_specs(
            [self.width + 1, *self.hidden_units, self.width], "relu", self.learning_rate
        )

    def learn(
        self, weights: ShardWeights, examples: pa.Table, rng: np.random.Generator
    ) -> Iterator[tuple]:
        histories = weights.locate("input", to_matrix(examples["history"], np.int64))
        targets = weights.locate("output", to_numpy(examples["label"], np.int64))
        ages = to_numpy(examples["example_age"], np.float32)[:, None] / AGE_UNIT_DAYS
        n_movies = len(weights["output"])

        # Each step uses in-batch negatives plus a few uniformly sampled movies. Popular movies are included
        # more often, so subtract the log inclusion probability from their logits (logQ correction).
        frequency = np.bincount(targets, minlength=n_movies) / len(targets)
        inclusion_prob = (
            1
            - (1 - frequency) ** self.batch_size * (1 - 1 / n_movies) ** self.n_sampled
        )
        logq_correction = np.log(inclusion_prob, dtype=np.float32)

        for batch in np.split(
            rng.permutation(len(targets)),
            range(self.batch_size, len(targets), self.batch_size),
        ):
            history = histories[batch]
            features = np.hstack([weights["input"][history].mean(axis=1), ages[batch]])
            query, backward = forward_dense_stack(
                weights, features, self.n_layers, "relu", is_training=True
            )

            negatives = rng.integers(n_movies, size=self.n_sampled)
            candidates, columns = np.unique(
                np.r_[targets[batch], negatives], return_inverse=True
            )
            target_index = (np.arange(len(batch)), columns[: len(batch)])
            output_vectors = weights["output"][candidates]
            logits = query @ output_vectors.T
            corrected_logits = logits - logq_correction[candidates]
            corrected_logits[target_index] = logits[target_index]
            error = softmax(corrected_logits)
            loss = -np.log(error[target_index] + 1e-30).sum()
            error[target_index] -= 1

            history_grad = backward(error @ output_vectors)[:, :-1] / history.shape[1]
            weights.update_rows("output", candidates, error.T @ query)
            weights.update_rows(
                "input",
                history.ravel(),
                np.repeat(history_grad, history.shape[1], axis=0),
            )
            yield len(batch), loss, (logits.argmax(axis=1) == target_index[1]).sum()
