import pytest
from nextpick.operators.ratings import current_ratings, deduplicate_by_user
from nextpick.sources.tables import SCHEMAS, create_local_df
from tests.support import assert_same_rows, get_shuffle_row_counts


def test_hot_user_ratings_are_deduplicated_before_shuffle(spark, tiny_limits):
    rows = [(1, timestamp % 3, 1.0, timestamp) for timestamp in range(900)] + [
        (2, 1, 1.0, 1),
        (2, 1, 2.0, 1),
        (None, 1, 1.0, 1),
    ]
    latest_df = deduplicate_by_user(
        create_local_df(spark, rows, SCHEMAS["ratings"]).coalesce(2), current_ratings
    )
    assert max(get_shuffle_row_counts(latest_df)) <= 6
    assert_same_rows(
        latest_df,
        [(1, 0, 1.0, 897), (1, 1, 1.0, 898), (1, 2, 1.0, 899), (2, 1, 2.0, 1)],
    )
