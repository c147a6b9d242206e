"""Skip-gram embeddings for arbitrary token sequences, such as words in lines or movies in viewing histories.

Trained with negative sampling (Mikolov et al., 2013). The model is stored as a table, so the same method
works for any vocabulary size. Long sequences are split into overlapping chunks (pieces), each starting
with the last tokens of the previous chunk, so every pair within the window is trained exactly once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    xxhash64,
)

from nextpick.functions.arrays import collect_sorted
from nextpick.models.checkpoints import Checkpoints
from nextpick.models.descent import ShardWeights, TensorSpec, sigmoid
from nextpick.models.training import Schedule, Shards, embedding_table, train
from nextpick.operators.batches import to_numpy, flatten_lists
from nextpick.operators.joins import salted_lookup_join
from nextpick.sources.workspace import new_scratch_dir, materialize


@dataclass(frozen=True)
class SkipGram:
    """Skip-gram model with ``width``-dimensional embeddings and a context of ``window`` positions on each side."""

    width: int = 50
    window: int = 5
    min_count: int = 5
    epochs: int = 1
    n_negatives: int = 5
    batch_size: int = 1024
    piece_tokens: int = 1024

    @property
    def tables(self) -> dict[str, TensorSpec]:
        return {
            name: TensorSpec((self.width,), learning_rate=1.0, scale=0.1)
            for name in ("centre", "context")
        }

    @property
    def layers(self) -> dict[str, TensorSpec]:
        return {}

    def pieces(self, tokens: DataFrame) -> DataFrame:
        """Group rows of ``sequence``, ``place`` and ``token_id`` into overlapping chunks.

        Tokens repeated from the previous chunk have a negative ``place``.
        """
        chunk_ids = expr(
            f"sequence(place div {self.piece_tokens}, (place + {self.window}) div {self.piece_tokens})"
        )
        token = expr(
            f"struct(int(place - piece * {self.piece_tokens}) AS place, token_id)"
        )
        chunked_tokens = tokens.withColumn("piece", explode(chunk_ids))
        return chunked_tokens.groupBy("sequence", "piece").agg(
            collect_sorted("place", token).alias("tokens")
        )

    def pairs(self, chunks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunks' flattened token ids and the (centre, context) index pairs into that array."""
        tokens, offsets = flatten_lists(chunks["tokens"])
        positions = to_numpy(tokens.field("place"), np.int64)
        chunk_ids = np.repeat(np.arange(len(chunks)), np.diff(offsets))
        index_pairs = []
        for lag in range(1, self.window + 1):
            in_window = (chunk_ids[lag:] == chunk_ids[:-lag]) & (
                positions[lag:] - positions[:-lag] <= self.window
            )
            # Assign each pair to the chunk of its later token so that overlaps do not produce duplicates.
            index_pairs.append(
                np.flatnonzero(in_window & (positions[lag:] >= 0))[:, None] + [0, lag]
            )
        return to_numpy(tokens.field("token_id"), np.int64), np.concatenate(
            [*index_pairs, *(pair[:, ::-1] for pair in index_pairs)]
        )

    def learn(
        self, weights: ShardWeights, examples: pa.Table, rng: np.random.Generator
    ) -> Iterator[tuple]:
        """Train each token to distinguish its context tokens from negatives sampled from the shard.

        Each batch shares ``10 * n_negatives`` negatives, weighted 0.1 each, so scoring them takes one matrix product.
        """
        token_ids, index_pairs = self.pairs(examples)
        tokens = weights.locate("centre", token_ids)
        pairs = tokens[index_pairs[rng.permutation(len(index_pairs))]]
        neg_weight = 0.1
        for start in range(0, len(pairs), self.batch_size):
            centre, context = pairs[start : start + self.batch_size].T
            negatives = rng.choice(tokens, 10 * self.n_negatives)
            centre_vecs = weights["centre"][centre]
            pos_vecs = weights["context"][context]
            neg_vecs = weights["context"][negatives]
            pos_logits = np.einsum("ij,ij->i", centre_vecs, pos_vecs)
            neg_logits = centre_vecs @ neg_vecs.T
            pos_error = sigmoid(-pos_logits)[:, None]
            neg_error = neg_weight * sigmoid(neg_logits)
            weights.update_rows(
                "centre", centre, neg_error @ neg_vecs - pos_error * pos_vecs
            )
            weights.update_rows(
                "context",
                np.r_[context, negatives],
                np.vstack([-pos_error * centre_vecs, neg_error.T @ centre_vecs]),
            )
            yield len(centre), _softplus(-pos_logits).sum() + neg_weight * _softplus(
                neg_logits
            ).sum(), (pos_logits > 0).sum()


def learn_vectors(
    tokens: DataFrame, model: SkipGram, seed: int, schedule: Schedule = Schedule()
) -> DataFrame:
    """Train embeddings and return ``word``, ``n_tokens`` and ``vector`` for words seen at least ``min_count`` times.

    ``tokens`` has one row per token, with columns ``sequence``, ``place`` (zero-based position) and ``word``.
    Rarer words get no embedding but still count towards the distance between tokens.
    """
    spark = tokens.sparkSession
    counts = (
        tokens.groupBy("word")
        .agg(count("*").alias("n_tokens"))
        .filter(col("n_tokens") >= model.min_count)
    )
    vocabulary = materialize(
        counts.withColumn("token_id", xxhash64("word")), "vocabulary"
    )
    n_tokens = vocabulary.agg(F.sum("n_tokens")).first()[0]
    if not n_tokens:
        return vocabulary.select(
            "word", "n_tokens", lit(None).cast("array<float>").alias("vector")
        )
    chunks = model.pieces(
        salted_lookup_join(tokens, vocabulary.drop("n_tokens"), "word")
    )
    embedding_ids = dict.fromkeys(model.tables, array_distinct("tokens.token_id"))
    shards = Shards.deal(
        chunks, ["sequence", "piece"], n_tokens, embedding_ids, schedule
    )
    checkpoints = Checkpoints(spark, new_scratch_dir(spark, "skip-gram"))
    train(model, shards, checkpoints, model.epochs, seed)
    vectors = embedding_table(
        checkpoints.best_weights(), "centre", "token_id", "vector"
    )
    return vocabulary.join(vectors, "token_id").drop("token_id")


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0) + np.log1p(np.exp(-np.abs(x)))
