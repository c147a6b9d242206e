"""Incrementally updated co-occurrence counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from nextpick.operators.pairs import Preferences, pair_sums
from nextpick.operators.ratings import is_valid_rating
from nextpick.operators.similarity import COOCCURRENCE, with_audiences
from nextpick.sources.versions import CounterTable, SortedTable


class CooccurrenceCounts:
    """Persisted user counts per movie and per movie pair, along with the user-movie pairs already processed.

    The processed pairs are written last and act as the commit marker that determines which version is
    read. Updates are therefore atomic and idempotent: a partial one is not visible, and a replay is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str):
        pair_key = ["item_i", "item_j"]
        self._pairs = CounterTable(
            spark,
            f"{path}/pair_counts",
            "item_i bigint, item_j bigint, n_both bigint",
            pair_key,
        )
        self._movies = CounterTable(
            spark, f"{path}/movie_counts", "item bigint, n_users bigint", ["item"]
        )
        self._covered = SortedTable(
            spark, f"{path}/covered", "user bigint, item bigint"
        )

    def latest_version(self) -> int:
        return self._covered.latest_version()

    def add(self, ratings_df: DataFrame, version: int) -> None:
        """Count the new user-movie pairs in ``ratings_df``, pairing each only with the same user's other movies."""
        current_version = self.latest_version()
        if version <= current_version:
            return
        incoming_df = ratings_df.filter(is_valid_rating()).selectExpr(
            "user_id AS user", "movie_id AS item", "0 AS is_old"
        )
        existing_df = self._covered.rows_of(incoming_df, current_version)
        affected_df = (
            incoming_df.unionByName(existing_df.withColumn("is_old", lit(1)))
            .groupBy("user", "item")
            .agg(F.max("is_old").alias("is_old"))
        )
        preferences = Preferences.of(affected_df, "user", "item", col("is_old"))
        new_df = preferences.rows.filter("value = 0")

        self._pairs.write_changes(pair_sums(preferences, only_new=True), version)
        self._movies.write_changes(
            new_df.groupBy("item").agg(count("*").alias("n_users")), version
        )
        self._covered.write_changes(new_df, version)
        for table in (self._pairs, self._movies, self._covered):
            table.compact(version)

    def pair_counts(self, version: int) -> DataFrame:
        """Return ``n_both`` for each pair ``item_i`` < ``item_j`` as of ``version``."""
        return self._pairs.read(version)

    def similarities(self) -> DataFrame:
        """Return the latest pair counts with their ``similarity``."""
        version = self.latest_version()
        counts_df = with_audiences(
            self._pairs.read(version), self._movies.read(version)
        )
        return counts_df.selectExpr(
            "item_i", "item_j", "n_both", f"{COOCCURRENCE} AS similarity"
        )
