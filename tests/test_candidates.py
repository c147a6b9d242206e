import pytest
from nextpick.operators.sampling import sample_candidates
from nextpick.settings import Limit
from tests.support import rows_of


def test_candidate_sampling_avoids_explode_and_matches_join_fallback(
    spark, set_limits, capsys
):
    positives_df = spark.range(60).selectExpr("id AS user", "string(id) AS own")
    pool_df = spark.range(40).selectExpr("string(id)")
    candidates_df = sample_candidates(positives_df, pool_df, 7, seed=1)
    candidates_df.explain()
    assert "Generate" not in capsys.readouterr().out
    set_limits({Limit.LOOKUP_BYTES: 1})
    assert sorted(rows_of(candidates_df)) == sorted(
        rows_of(sample_candidates(positives_df, pool_df, 7, seed=1))
    )
