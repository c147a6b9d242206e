import numpy as np
import pyarrow as pa

from nextpick.models.descent import ShardWeights, build_weight_batch
from nextpick.models.retrieval_net import RetrievalNet


def test_inactive_unit_momentum_flushes_subnormals_to_zero():
    batch = build_weight_batch(
        "bias1", np.zeros(1, np.int64), np.zeros((1, 2)), np.ones(1), np.zeros((1, 5))
    )
    weights = ShardWeights(
        pa.Table.from_batches([batch]), RetrievalNet(hidden_units=(2,))
    )
    for step in range(1200):
        weights.update_layer("bias1", np.array([step == 0, 1], np.float32))
    (updated_batch,) = weights.changed_rows()
    n_steps, inactive_momentum, active_momentum, *_ = updated_batch["state"][0].as_py()
    assert (n_steps, inactive_momentum, round(active_momentum, 4)) == (1200, 0, 1)
