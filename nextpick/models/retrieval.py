"""Train the next-movie retrieval model and export it in the format used by ``movie_scoring``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, explode, lit

from nextpick.models.checkpoints import Checkpoints
from nextpick.models.descent import ShardWeights
from nextpick.models.movie_scoring import retrieve
from nextpick.models.retrieval_net import AGE_UNIT_DAYS, RetrievalNet
from nextpick.models.stored import Layer, Net
from nextpick.models.training import (
    Schedule,
    Shards,
    embedding_table,
    layer_arrays,
    train,
)
from nextpick.operators.batches import to_matrix, to_vector_column


def train_retrieval_net(
    samples: DataFrame,
    n_samples: int,
    vocabulary: DataFrame,
    net: RetrievalNet,
    checkpoints: Checkpoints,
    epochs: int,
    seed: int,
    schedule: Schedule,
) -> tuple[DataFrame, Net]:
    """Train the model, or resume from a checkpoint, and return the movie embeddings and the network.

    ``samples`` has columns ``user_id``, ``event_no``, ``history``, ``label`` and ``example_age``, and
    ``vocabulary`` maps ``movie_id`` to ``label``. Movies absent from the samples keep their initial embeddings.
    The accuracy logged per epoch is top-1 accuracy on the samples, ranked over the full vocabulary.
    """
    embedding_ids = {
        "input": col("history"),
        "output": array_append("history", col("label")),
    }
    shards = Shards.deal(
        samples, ["user_id", "event_no"], n_samples, embedding_ids, schedule
    )
    embedding_rows = vocabulary.select(
        explode(lit(list(net.tables))).alias("name"), col("label").alias("row")
    )

    def evaluate_accuracy(weights: DataFrame) -> dict:
        profiles = shards.run(
            net,
            weights,
            _profiles,
            "label bigint, example_age double, profile array<double>",
        )
        output_vectors = embedding_table(weights, "output", "movie_id", "output_vec")
        top_matches = retrieve(
            profiles, ["label"], output_vectors, _weights_to_layers(weights, net), 1
        )
        return (
            top_matches.selectExpr("avg(int(matches[0].id = label)) AS train_accuracy")
            .first()
            .asDict()
        )

    train(
        net,
        shards,
        checkpoints,
        epochs,
        seed,
        embedding_rows,
        evaluate=evaluate_accuracy,
    )
    weights = checkpoints.best_weights()
    vectors = vocabulary
    for table in net.tables:
        vectors = vectors.join(
            embedding_table(weights, table, "label", f"{table}_vec"), "label"
        )
    return vectors.selectExpr(
        "movie_id", "input_vec", "output_vec", "float(0) AS bias", "label"
    ), _weights_to_layers(weights, net)


def _profiles(weights: ShardWeights, samples: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in samples.to_batches(10_000):
        history_vectors = weights["input"][
            weights.locate("input", to_matrix(batch["history"], np.int64))
        ]
        profiles = to_vector_column(history_vectors.mean(axis=1, dtype=np.float64))
        yield batch.select(["label", "example_age"]).append_column("profile", profiles)


def _weights_to_layers(weights: DataFrame, net: RetrievalNet) -> Net:
    arrays = layer_arrays(weights, net)
    arrays["weights1"][-1] /= AGE_UNIT_DAYS
    return [
        Layer(
            "relu" if layer_no < net.n_layers else "none",
            arrays[f"weights{layer_no}"],
            arrays[f"bias{layer_no}"],
        )
        for layer_no in range(1, net.n_layers + 1)
    ]
