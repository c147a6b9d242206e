import numpy as np
import pyarrow as pa
import pytest
from nextpick.operators.batches import to_matrix, pack_floats, to_vector_column


@pytest.mark.parametrize("width", [0, 3])
def test_packed_floats_round_trip_through_sliced_and_chunked_arrays(width):
    matrix = np.random.default_rng(0).random((6, width), np.float32)
    packed = pack_floats(to_vector_column(matrix)[1:])
    np.testing.assert_array_equal(to_matrix(packed[1:3]), matrix[2:4])
    np.testing.assert_array_equal(
        to_matrix(pa.chunked_array([packed[:2], packed[2:]])), matrix[1:]
    )
