"""Tests that reruns and crash recovery cause no data loss, duplicates or partial writes."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from nextpick.plans import upkeep, upkeep_sql
from nextpick.sources import versions
from nextpick.sources.sinks import has_date_partition, write_date_partition
from nextpick.sources.tables import read_table, table_path
from nextpick.sources.versions import AppendTable, CounterTable, UpsertTable
from nextpick.streaming import ratings, ratings_sql, serving, serving_sql
from tests.support import assert_matches_sql, assert_same_rows, rows_of, write_rows


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def inject_crash(monkeypatch, dir_suffix: str, after_write: bool):
    """Crash when the matching version directory is written, either after the commit or leaving it uncommitted."""
    write_table = versions.write_table

    def write_then_crash(df, output_dir, name):
        written = write_table(df, output_dir, name)
        if f"{output_dir}/{name}".endswith(dir_suffix):
            if not after_write:
                Path(output_dir, name, "_SUCCESS").unlink()
            raise SimulatedCrash
        return written

    monkeypatch.setattr(versions, "write_table", write_then_crash)


@pytest.mark.parametrize(
    ("make_table", "expected"),
    [
        (AppendTable, [(0, 0), (0, 2), (0, 4), (1, 1), (1, 3)]),
        (partial(UpsertTable, keys=["key"]), [(0, 4), (1, 3)]),
        (partial(CounterTable, keys=["key"]), [(0, 6), (1, 4)]),
    ],
)
def test_commits_are_idempotent_and_merge_across_snapshots(
    spark, tmp_path, monkeypatch, make_table, expected
):
    monkeypatch.setattr(versions, "CHANGES_PER_SNAPSHOT", 2)
    table = make_table(spark, str(tmp_path), "key bigint, value bigint")
    assert table.latest_version() == -1 and table.read().collect() == []
    for version in (0, 1, 1, 2, 3, 4):
        table.commit(
            spark.range(version, version + 1).selectExpr(
                "id % 2 AS key", "id AS value"
            ),
            version,
        )
    assert (tmp_path / "0000000003-snapshot").exists()
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.read(version=0), [(0, 0)])


def test_failed_overwrite_preserves_existing_partition(spark, tmp_path):
    write_date_partition(spark.range(3), str(tmp_path), 1)
    with pytest.raises(Exception, match="made-up failure"):
        write_date_partition(
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('made-up failure'), id) AS id"
            ),
            str(tmp_path),
            1,
        )
    assert has_date_partition(spark, str(tmp_path), 1)
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_backfill_recomputes_only_incomplete_partitions(spark, small_dir, tmp_path):
    backfill = partial(
        upkeep.backfill_neighbours,
        spark,
        table_path(small_dir, "ratings"),
        str(tmp_path),
    )
    backfill(upkeep.BACKFILL_DATES[:2])
    complete_dir, incomplete_dir = (
        tmp_path / f"neighbours/ds={ds}" for ds in upkeep.BACKFILL_DATES[:2]
    )
    (incomplete_dir / "_SUCCESS").unlink()
    original_files = set(tmp_path.rglob("*.parquet"))

    assert_matches_sql(
        backfill(upkeep.BACKFILL_DATES),
        small_dir,
        upkeep_sql.NEIGHBOUR_SNAPSHOT_BACKFILL,
    )
    assert {path.parent for path in original_files if path.exists()} == {complete_dir}


@pytest.mark.parametrize(
    ("job", "table", "stopping_point", "about_delivery"),
    [
        (upkeep.merge_rating_delivery, "ratings", "1-changes", ["outcome"]),
        (
            upkeep.merge_product_dump,
            "products",
            "1-changes",
            ["outcome", "old_category"],
        ),
        (
            upkeep.update_cooccurrence,
            "ratings",
            "covered/0000000001-changes",
            ["n_before"],
        ),
    ],
)
def test_incremental_merge_recovers_from_crash_and_is_idempotent(
    spark, small_dir, tmp_path, job, table, stopping_point, about_delivery
):
    merge = partial(
        job, spark, table_path(small_dir, table), table_path(small_dir, "file_lines")
    )
    expected_df = merge(str(tmp_path / "undisturbed"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, stopping_point, after_write=False)
        merge(str(tmp_path / "stopped"))
    assert_same_rows(merge(str(tmp_path / "stopped")), expected_df)
    assert_same_rows(
        merge(str(tmp_path / "stopped")).drop(*about_delivery),
        expected_df.drop(*about_delivery),
    )
    assert (tmp_path / "stopped/quarantine/version=1/_SUCCESS").exists()


def run_with_crash_and_restart(spark, data_dir, table, job, work_dir, after_write):
    read_table(spark, data_dir, table).repartition(3).write.parquet(f"{work_dir}/in")
    run = partial(job, spark, f"{work_dir}/in", f"{work_dir}/out", files_per_batch=1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash(patch, "1-changes", after_write)
        run()
    return run()


@pytest.mark.parametrize("after_write", [False, True])
@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        pytest.param(
            ratings.keep_latest_ratings,
            "ratings",
            ratings_sql.STREAM_LATEST_RATINGS,
            id="latest",
        ),
        pytest.param(
            ratings.keep_daily_counts,
            "ratings",
            ratings_sql.STREAM_MOVIE_DAILY_COUNTS,
            id="daily",
        ),
        pytest.param(
            ratings.keep_pair_counts,
            "ratings",
            ratings_sql.STREAM_PAIR_COUNTS,
            id="pairs",
        ),
        pytest.param(
            ratings.keep_recent_history,
            "ratings",
            ratings_sql.STREAM_RECENT_HISTORY,
            id="history",
        ),
        pytest.param(
            serving.monitor_scores,
            "eval_scores",
            serving_sql.STREAM_SCORE_MONITOR,
            id="monitor",
        ),
    ],
)
def test_stream_resumes_after_crash(
    spark, small_dir, tmp_path, job, table, sql, after_write
):
    assert_matches_sql(
        run_with_crash_and_restart(spark, small_dir, table, job, tmp_path, after_write),
        small_dir,
        sql,
    )


@pytest.mark.parametrize("after_write", [False, True])
def test_retried_requests_are_deduplicated_across_restart(
    spark, odd_dir, tmp_path, after_write
):
    job = partial(serving.answer_request_stream, model_dir=odd_dir)
    resumed_df = run_with_crash_and_restart(
        spark, odd_dir, "rank_requests", job, tmp_path, after_write
    )
    assert_same_rows(resumed_df, serving.stream_rank_requests(spark, odd_dir))


def test_late_arriving_rating_does_not_overwrite_newer_rating(spark, tmp_path):
    input_dir = write_rows(
        spark, tmp_path, "ratings", [(1, 1, 2.0, 500), (1, 2, 1.0, 500)]
    )
    ratings.keep_latest_ratings(spark, input_dir, str(tmp_path / "out"))
    write_rows(
        spark,
        tmp_path,
        "ratings",
        [(1, 1, 5.0, 100), (1, 2, 3.0, 500), (None, 1, 1.0, 0)],
    )
    assert_same_rows(
        ratings.keep_latest_ratings(spark, input_dir, str(tmp_path / "out")),
        [(1, 1, 2.0, 500), (1, 2, 3.0, 500)],
    )
    assert spark.read.parquet(f"{tmp_path}/out/unusable_ratings/*").count() == 1


def test_small_key_lookup_is_pushed_down_to_sorted_table_scan(spark, tmp_path, capsys):
    table = versions.SortedTable(spark, str(tmp_path), "key bigint, value bigint")
    table.commit(spark.range(9000).selectExpr("id % 3000 AS key", "id AS value"), 0)
    small_df, large_df = (
        table.rows_of(spark.range(n_keys).toDF("key"), 0) for n_keys in (2, 2000)
    )
    assert (small_df.count(), large_df.count()) == (6, 6000)
    small_df.explain("formatted")
    assert "PushedFilters: [In(key" in capsys.readouterr().out
