import pytest

from nextpick import cli
from nextpick.plans import upkeep
from tests.support import assert_same_rows, write_text


def test_cli_options_match_job_parameters():
    args = cli.build_parser().parse_args(
        "backfill-neighbours --ratings-path r --output-dir o --dates 20200101 20200102".split()
    )
    assert (args.job, args.dates, args.top_n) == (
        upkeep.backfill_neighbours,
        [20200101, 20200102],
        20,
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["backfill-neighbours"])


def test_similar_movies_from_csv_files(spark, tmp_path, capsys):
    # The malformed rating and the titles are synthetic test data.
    ratings_path = write_text(
        tmp_path / "ratings.csv",
        ["userId,movieId,rating,timestamp", "1,1,4,9", "1,2,3,9", "2,2,n/a,9"],
    )
    movies_path = write_text(
        tmp_path / "movies.csv",
        ["movieId,title,genres", '1,"One, ""Two"" (1999)",Drama|War'],
    )
    options = f"--ratings-path {ratings_path} --movies-path {movies_path} --output-dir {tmp_path} --input-format csv"
    cli.main(["find-similar-movies", "--measure", "euclidean", *options.split()])
    title = 'One, "Two" (1999)'
    assert title in capsys.readouterr().out
    expected = [
        (1, 2, 1, 0.5, title, "", "Drama|War", ""),
        (2, 1, 1, 0.5, "", title, "", "Drama|War"),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/similar_movies_euclidean"), expected
    )


def test_query_runs_as_cli_command(spark, small_dir, tmp_path):
    cli.main(
        ["rating-time-profile", "--data-dir", small_dir, "--save-to", str(tmp_path)]
    )
    assert spark.read.parquet(f"{tmp_path}/rating_time_profile").count() == 2


def test_every_command_has_help_text(capsys):
    parser = cli.build_parser()
    for name in (job.__name__.replace("_", "-") for job in cli.iter_commands()):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out and name in parser.format_help()
