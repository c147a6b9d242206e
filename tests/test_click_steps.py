from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from nextpick.models import descent


@pytest.mark.parametrize("positions", [[4, 1, 2], [3, 3, 3], [5, 0, 5, 2, 0, 5]])
def test_gradients_are_summed_per_row(positions):
    positions, gradients = np.array(positions), np.random.default_rng(0).random(
        (len(positions), 3)
    )
    rows, counts, sums = descent._sum_gradients_by_row(positions, gradients)
    np.testing.assert_array_equal(
        [rows, counts], np.unique(positions, return_counts=True)
    )
    np.testing.assert_allclose(
        sums, [gradients[positions == row].sum(axis=0) for row in rows]
    )
