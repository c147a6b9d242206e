import pyarrow.parquet as pq

from nextpick.sources.sinks import read_date_partitions, write_date_partition
from tests.support import assert_same_rows


def test_date_partition_round_trips_with_zstd_compression(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "sqrt(id) AS pref")
    write_date_partition(df, str(tmp_path), 20200101)
    files = tmp_path.glob("ds=20200101/*.parquet")
    assert {
        pq.read_metadata(path).row_group(0).column(1).compression for path in files
    } == {"ZSTD"}
    reloaded_df = read_date_partitions(
        spark, str(tmp_path), "id long, pref double", [20200101]
    )
    assert_same_rows(reloaded_df.drop("ds"), df, tolerance=0)
