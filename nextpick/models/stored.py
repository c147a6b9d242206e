"""Serialization and inference for dense networks stored as a table with one row per layer."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nextpick.functions import numbers
from nextpick.models.descent import sigmoid
from nextpick.operators.blocks import collect_model_part
from nextpick.sources.tables import SCHEMAS, create_local_df

# Rows per forward pass; small enough for the activations to stay in the CPU cache.
ROWS_PER_PASS = 1024
_LAYER_BYTES = 256 << 10
_ACTIVATIONS = {
    "sigmoid": sigmoid,
    "relu": lambda x: np.maximum(x, 0),
    "none": lambda x: x,
}
_COLUMN_ACTIVATIONS = {
    "sigmoid": numbers.sigmoid,
    "relu": lambda x: (x + F.abs(x)) / 2,
    "none": lambda x: x,
}


@dataclass(frozen=True)
class Layer:
    """Dense layer that computes ``activation(x @ weights + bias)``.

    A 'dice' layer is applied elementwise instead: its two weight rows are ``alpha`` (the slope when the
    sigmoid gate is 0) and the gate's gain, and its bias is the gate's offset.
    """

    activation: str
    weights: np.ndarray
    bias: np.ndarray

    def activate(self, x: np.ndarray) -> np.ndarray:
        return _ACTIVATIONS[self.activation](x)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        if self.activation == "dice":
            alpha, gain = self.weights
            return x * (alpha + (1 - alpha) * sigmoid(gain * x + self.bias))
        x = x @ self.weights
        x += self.bias
        return self.activate(x)


Net = Sequence[Layer]


def apply_net(net: Net, *inputs: np.ndarray) -> np.ndarray:
    """Run a forward pass on ``inputs``, concatenated column-wise."""
    x = np.column_stack(inputs) if len(inputs) > 1 else inputs[0]
    for layer in net:
        x = layer(x)
    return x


def net_to_columns(net: Net, inputs: Sequence[Column]) -> list[Column]:
    """Convert a small network to SQL expressions, one per output. Outputs are null if any input is null."""
    for layer in net:
        units = zip(layer.weights.T.tolist(), layer.bias.tolist())
        weighted_sums = [
            sum(
                (x * weight for x, weight in zip(inputs, weights, strict=True)),
                lit(bias),
            )
            for weights, bias in units
        ]
        inputs = [
            _COLUMN_ACTIVATIONS[layer.activation](value) for value in weighted_sums
        ]
    return list(inputs)


def load_nets(layers: DataFrame, names: Sequence[str]) -> dict[str, Net]:
    """Load the named networks in double precision, raising ``ValueError`` if any is missing."""
    layer_table = collect_model_part(
        layers.filter(col("net").isin(*names)), _LAYER_BYTES, "layers"
    )
    nets = {}
    for row in layer_table.sort_by("layer_no").to_pylist():
        nets.setdefault(row["net"], []).append(
            Layer(row["activation"], np.array(row["weights"]), np.array(row["bias"]))
        )
    missing = sorted(set(names) - set(nets))
    if missing:
        raise ValueError(f"The stored model has no net named {', '.join(missing)}")
    return nets


def nets_to_dataframe(spark: SparkSession, nets: Mapping[str, Net]) -> DataFrame:
    """Serialize networks to a DataFrame with one row per layer. The inverse of ``load_nets``."""
    rows = [
        (name, layer_no, layer.activation, layer.weights.tolist(), layer.bias.tolist())
        for name, net in nets.items()
        for layer_no, layer in enumerate(net, start=1)
    ]
    return create_local_df(spark, rows, SCHEMAS["net_layers"])
