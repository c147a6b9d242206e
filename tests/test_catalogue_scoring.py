from nextpick.operators.ratings import deduplicate_by_user, distinct_movies
from nextpick.plans.retrieval import TOP_N, score_whole_catalog
from nextpick.settings import get_parallelism
from tests.support import (
    assert_same_rows,
    rows_of,
    get_shuffle_row_counts,
    read_table_rows,
    write_rows,
)


def test_scoring_shuffles_once_and_uses_full_parallelism(spark, small_dir):
    top_n_df = score_whole_catalog(spark, small_dir)
    assert len(get_shuffle_row_counts(top_n_df)) == 1
    assert top_n_df.rdd.getNumPartitions() >= get_parallelism(spark)


def test_duplicates_nulls_and_unknown_movies_do_not_affect_scores(
    spark, small_dir, tmp_path, any_limits
):
    for table in ("movie_vectors", "net_layers"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{small_dir}/{table}.parquet")
    first, second = (
        row["movie_id"] for row in read_table_rows(small_dir, "movie_vectors")[:2]
    )
    watched = [
        (1, first),
        (1, second),
        *[(2, first)] * 200,
        (2, second),
        (2, None),
        (2, -9),
    ]
    watched += [(3, None), (4, -9), (None, first)]
    write_rows(
        spark,
        tmp_path,
        "ratings",
        [(user, movie, None, None) for user, movie in watched],
    )

    top_n_rows = rows_of(score_whole_catalog(spark, str(tmp_path)))
    baseline_rows = [row[1:] for row in top_n_rows if row[0] == 1]
    assert len(baseline_rows) == TOP_N
    assert_same_rows(
        top_n_rows, [(user, *row) for user in (1, 2) for row in baseline_rows]
    )


def test_deduplication_partition_count_scales_with_input(spark):
    n_partitions = 2 * get_parallelism(spark)
    watched_df = spark.range(0, 600, 1, n_partitions).selectExpr(
        "id % 100 AS user_id", "id % 3 AS movie_id"
    )
    history_df = deduplicate_by_user(watched_df, distinct_movies)
    assert history_df.rdd.getNumPartitions() > n_partitions
    assert_same_rows(history_df, watched_df.distinct())
