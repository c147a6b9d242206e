import math

import numpy as np
import pyarrow as pa
import pytest

from nextpick.operators import neighbours


def test_pairs_outside_top_n_are_pruned_within_task():
    basket = {
        "own": [0, 7],
        "code": list(range(500)),
        "n": [1] * 250 + [2] * 250,
        "n_heavy": [0] * 500,
    }
    top_pairs = neighbours._count_block_pairs(
        pa.Table.from_pylist([basket]), 3
    ).to_pydict()
    assert top_pairs == {
        "code_i": [0, 0, 0, 7, 7, 7],
        "code_j": [1, 2, 3, 0, 1, 2],
        "n_both": [1] * 6,
    }
