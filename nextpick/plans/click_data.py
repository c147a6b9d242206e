"""Data preparation for the click models: dense indices, leave-last-out splits, negative sampling and samples.

An *event* is a review with a reviewer, a timestamp and a known product. A reviewer's events are ordered
by timestamp, then asin.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    max_by,
    size,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from nextpick.functions.arrays import swap_adjacent
from nextpick.operators.catalogue import lookup_list_values, get_product_categories
from nextpick.operators.joins import lookup_join, salted_lookup_join
from nextpick.operators.ordering import dense_index, with_prefix_sums
from nextpick.operators.sampling import sample_candidates, with_negative_sample
from nextpick.operators.sequences import (
    filter_complete_reviews,
    leave_last_out,
    numbered_reviews,
    review_events,
    get_excluded_reviews,
    with_history,
)
from nextpick.plans.ingest import ingest_reviews
from nextpick.session import run_concurrently
from nextpick.sources.feeds import read_lines
from nextpick.sources.parsers import parse_product_lines, valid_rows
from nextpick.sources.sinks import (
    write_by_status,
    write_report,
    write_table,
    write_tables,
)
from nextpick.sources.tables import read_input, read_table, table_path
from nextpick.sources.workspace import frees_scratch, new_scratch_dir, materialize

SEED = 1234
N_RANDOM_CANDIDATES = 99
_SKETCH_SIZE_LOG2 = 14
_EVENT_RANGE_BY_SPLIT = {
    "train": ("2", "n_events - 1"),
    "test": ("greatest(2, n_events)", "n_events"),
    "both": ("2", "n_events"),
}


@dataclass(frozen=True)
class IndexedReviews:
    """Numbered ``events`` with ``user_idx``, ``item_idx`` and ``category_idx``, plus the user and item lookup tables."""

    events: DataFrame
    users: DataFrame
    items: DataFrame

    @classmethod
    def of(cls, reviews: DataFrame, products: DataFrame) -> "IndexedReviews":
        reviewers = review_events(reviews, products).select("reviewer_id").distinct()
        index_users = partial(dense_index, reviewers, "reviewer_id", "user_idx")
        users, items = run_concurrently(
            reviews.sparkSession, index_users, partial(item_lookup, reviews, products)
        )
        events = salted_lookup_join(
            numbered_reviews(reviews, products),
            users,
            "reviewer_id",
            sample_from=reviews,
        )
        events = salted_lookup_join(
            events, items.drop("n_events"), "asin", sample_from=reviews
        )
        events = events.select(
            "user_idx",
            "event_no",
            "n_events",
            "item_idx",
            "category_idx",
            "unix_review_time",
        )
        return cls(events, users, items)

    def counts(self) -> dict[str, int]:
        item_stats = self.items.selectExpr(
            "count(*) AS item_count",
            "coalesce(max(category_idx) + 1, 0) AS category_count",
            "coalesce(sum(n_events), 0) AS example_count",
        )
        return {"user_count": self.users.count(), **item_stats.first().asDict()}

    def samples(self, split: str, n_items: int, seed: int) -> DataFrame:
        """Return the events of a leave-last-out split ('train', 'test' or 'both') with ``history`` and ``neg_idx``."""
        with_negatives = with_negative_sample(
            materialize(self.events.drop("unix_review_time"), "events"),
            "user_idx",
            n_items,
            seed,
        )
        return with_history(
            with_negatives, "user_idx", "item_idx", *_EVENT_RANGE_BY_SPLIT[split]
        )

    def index_tables(self) -> dict[str, DataFrame]:
        """Return the key-to-index and item-to-category mapping tables, keyed by table name."""
        return {
            "user_index": self.users,
            "item_index": self.items.select("asin", "item_idx"),
            "category_index": self.items.select("category", "category_idx")
            .dropna()
            .distinct(),
            "item_categories": self.items.select("item_idx", "category_idx"),
        }


def item_lookup(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``asin``, ``item_idx``, ``category``, ``category_idx`` and ``n_events`` for each product with events."""
    items = materialize(_reviewed_products(reviews, products), "items")
    categories = dense_index(
        items.select("category").dropna().distinct(), "category", "category_idx"
    )
    indexed = lookup_join(
        with_prefix_sums(items, [], ["asin"], {"item_idx": lit(1)}),
        categories,
        "category",
        "left",
    )
    return materialize(
        indexed.select("asin", "item_idx", "category", "category_idx", "n_events"),
        "items",
    )


@frees_scratch
def remap_review_ids(
    spark: SparkSession, reviews_path: str, products_path: str, output_dir: str
) -> DataFrame:
    """Remap keys to dense indices and write the events, lookup tables, excluded reviews and counts."""
    reviews = read_input(spark, reviews_path, "reviews")
    products = read_input(spark, products_path, "products")
    indexed = IndexedReviews.of(reviews, products)
    events = indexed.events.drop("n_events")
    non_events = get_excluded_reviews(reviews, products)
    output_tables = write_tables(
        output_dir, events=events, non_events=non_events, **indexed.index_tables()
    )
    write_report(
        spark,
        output_dir,
        **indexed.counts(),
        dropped_count=output_tables["non_events"].count(),
    )
    return output_tables["events"]


@frees_scratch
def build_train_samples(
    spark: SparkSession,
    reviews_path: str,
    products_path: str,
    output_dir: str,
    seed: int = SEED,
) -> DataFrame:
    """Write a positive and a negative sample, each with its history, for every event but a reviewer's first and last."""
    reviews = read_input(spark, reviews_path, "reviews")
    products = read_input(spark, products_path, "products")
    indexed = IndexedReviews.of(reviews, products)
    counts = indexed.counts()
    samples = _to_pointwise_samples(
        indexed.samples("train", counts["item_count"], seed)
    )
    samples = write_table(samples, output_dir, "train_samples", has_long_rows=True)
    write_table(
        indexed.items.select("item_idx", "category_idx"), output_dir, "item_categories"
    )
    write_report(spark, output_dir, **counts, seed=seed)
    return samples


@frees_scratch
def build_test_samples(
    spark: SparkSession,
    reviews_path: str,
    products_path: str,
    output_dir: str,
    seed: int = SEED,
) -> DataFrame:
    """Write each reviewer's last item, a negative item and the history; list reviewers without history separately."""
    reviews = read_input(spark, reviews_path, "reviews")
    products = read_input(spark, products_path, "products")
    indexed = IndexedReviews.of(reviews, products)
    counts = indexed.counts()
    samples = write_table(
        _to_pairwise_samples(indexed.samples("test", counts["item_count"], seed)),
        output_dir,
        "test_samples",
    )
    untested_users = write_table(
        indexed.users.join(samples, "user_idx", "left_anti"),
        output_dir,
        "untested_users",
    )
    n_samples = samples.count()
    n_untested = untested_users.count()
    if n_samples + n_untested != counts["user_count"]:
        raise RuntimeError(
            f"{n_samples} test samples for {counts['user_count'] - n_untested} reviewers; expected one each"
        )
    write_report(
        spark,
        output_dir,
        **counts,
        seed=seed,
        sample_count=n_samples,
        untested_user_count=n_untested,
    )
    return samples


@frees_scratch
def build_samples_from_dumps(
    spark: SparkSession,
    reviews_dump_path: str,
    products_dump_path: str,
    output_dir: str,
    seed: int = SEED,
    input_format: str = "parquet",
) -> DataFrame:
    """Build indexed ``train_samples`` and ``test_samples`` from the raw review and product dumps in one job.

    Products are deduplicated by ``asin``, keeping the latest line. Invalid lines are quarantined
    under ``reviews`` and ``products``, and reviews of unknown products are written to ``non_events``.
    Returns every event except each reviewer's first, with its history and a negative sample.
    """
    reviews = valid_rows(
        ingest_reviews(spark, reviews_dump_path, output_dir, input_format)
    )
    parsed_products = parse_product_lines(
        read_lines(spark, products_dump_path, "meta", input_format)
    )
    valid_products = valid_rows(
        write_by_status(parsed_products, output_dir, "products")
    )
    products = materialize(
        valid_products.groupBy("asin").agg(
            max_by("categories", "line_id").alias("categories")
        ),
        "products",
    )

    indexed = IndexedReviews.of(reviews, products)
    counts = indexed.counts()
    samples = indexed.samples("both", counts["item_count"], seed).withColumn(
        "split", leave_last_out()
    )
    samples = write_table(samples, output_dir, "samples", has_long_rows=True)
    run_concurrently(
        spark,
        partial(
            write_table,
            _to_pointwise_samples(samples.filter("split = 'train'")),
            output_dir,
            "train_samples",
            True,
        ),
        partial(
            write_table,
            _to_pairwise_samples(samples.filter("split = 'test'")),
            output_dir,
            "test_samples",
        ),
        partial(
            write_tables,
            output_dir,
            non_events=get_excluded_reviews(reviews, products),
            **indexed.index_tables(),
        ),
    )
    write_report(spark, output_dir, **counts, seed=seed)
    return samples.selectExpr(
        "user_idx",
        "event_no",
        "split",
        "history",
        "item_idx AS pos_item",
        "category_idx",
        "neg_idx AS neg_item",
    )


def dumps_to_click_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the click models' training and test events directly from the raw dump lines."""
    lines_path = table_path(data_dir, "file_lines")
    return build_samples_from_dumps(
        spark, lines_path, lines_path, new_scratch_dir(spark, "dump-samples")
    )


def review_id_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered events with dense reviewer, product and category indices."""
    return remap_review_ids(
        spark, *_review_paths(data_dir), new_scratch_dir(spark, "remapped")
    )


def ctr_train_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CTR training set: each history prefix paired with its next product and with a negative sample."""
    return build_train_samples(
        spark, *_review_paths(data_dir), new_scratch_dir(spark, "train-samples")
    )


def ctr_test_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CTR test set: each reviewer's last product paired with a negative sample."""
    return build_test_samples(
        spark, *_review_paths(data_dir), new_scratch_dir(spark, "test-samples")
    )


def product_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense item and category indices of each reviewed product."""
    return item_lookup(*_read_review_tables(spark, data_dir))


def review_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, items, categories, examples and the reviews that do not qualify as events."""
    reviews, products = _read_review_tables(spark, data_dir)
    events = review_events(reviews, products)
    item_stats = _reviewed_products(reviews, products).selectExpr(
        "count(*) AS item_count",
        "count(DISTINCT category) AS category_count",
        "coalesce(sum(n_events), 0) AS example_count",
    )
    n_users = events.agg(count_distinct("reviewer_id")).scalar()
    n_reviews = reviews.agg(count("*")).scalar()
    return item_stats.select(
        n_users.alias("user_count"),
        "*",
        (n_reviews - col("example_count")).alias("dropped_count"),
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and approximate distinct reviewer and product counts per category.

    Theta sketches merge on the map side, are exact for small counts and have a standard error below 1%.
    """
    reviews, products = _read_review_tables(spark, data_dir)
    events = salted_lookup_join(
        filter_complete_reviews(reviews),
        get_product_categories(products).dropna(),
        "asin",
    )
    approx_distinct_counts = [
        theta_sketch_estimate(
            theta_sketch_agg(xxhash64(column), _SKETCH_SIZE_LOG2)
        ).alias(name)
        for column, name in (("reviewer_id", "n_reviewers"), ("asin", "n_products"))
    ]
    return events.groupBy("category").agg(
        count("*").alias("n_events"), *approx_distinct_counts
    )


def leave_last_out_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to the 'history', 'train' or 'test' split."""
    events = numbered_reviews(*_read_review_tables(spark, data_dir))
    return events.select(
        "reviewer_id",
        "event_no",
        "asin",
        "unix_review_time",
        leave_last_out().alias("split"),
    )


def negative_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every event, sample one product that the reviewer never reviewed."""
    events = materialize(
        numbered_reviews(*_read_review_tables(spark, data_dir)).drop(
            "unix_review_time"
        ),
        "events",
    )
    items = dense_index(events.select("asin").distinct(), "asin", "item_idx")
    with_negatives = with_negative_sample(
        salted_lookup_join(events, items, "asin"), "reviewer_id", items.count(), SEED
    )
    with_neg_asin = lookup_join(
        with_negatives, items.toDF("neg_asin", "neg_idx"), "neg_idx", "left"
    )
    return with_neg_asin.select("reviewer_id", "event_no", "asin", "neg_asin")


def candidate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ranking test candidates per reviewer: 99 products sampled from all histories, then the held-out product."""
    events = materialize(
        numbered_reviews(*_read_review_tables(spark, data_dir)).drop(
            "unix_review_time"
        ),
        "events",
    )
    held_out = events.filter(leave_last_out() == "test").selectExpr(
        "reviewer_id", "asin AS pos_asin"
    )
    candidate_pool = events.filter("event_no < n_events").select("asin").distinct()
    candidates = sample_candidates(held_out, candidate_pool, N_RANDOM_CANDIDATES, SEED)
    return candidates.select(
        "reviewer_id",
        "pos_asin",
        size("candidates").alias("n_candidates"),
        "candidates",
    )


def history_category_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the category of every history and candidate item in each ranking request, preserving array order."""
    requests = read_table(spark, data_dir, "rank_requests").dropDuplicates(
        ["request_id"]
    )
    array_cols = {"history_categories": "history", "candidate_categories": "candidates"}
    return lookup_list_values(
        requests,
        "request_id",
        array_cols,
        get_product_categories(read_table(spark, data_dir, "products")),
    )


def swap_adjacent_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap adjacent pairs in each request's candidate list."""
    requests = read_table(spark, data_dir, "rank_requests").dropDuplicates(
        ["request_id"]
    )
    return requests.select(
        "request_id", swap_adjacent(col("candidates")).alias("swapped")
    )


def _to_pointwise_samples(samples: DataFrame) -> DataFrame:
    """Expand each event into a positive row (label 1) and, if it has a negative sample, a negative row (label 0)."""
    stacked = samples.selectExpr(
        "*", "stack(2, 1, item_idx, 0, neg_idx) AS (label, target)"
    ).filter("target IS NOT NULL")
    return stacked.selectExpr(
        "user_idx", "event_no", "label", "history", "item_idx AS next_item", "target"
    )


def _to_pairwise_samples(samples: DataFrame) -> DataFrame:
    return samples.selectExpr(
        "user_idx", "history", "item_idx AS pos_item", "neg_idx AS neg_item"
    )


def _reviewed_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``asin``, ``n_events`` and ``category``. Aggregating first reduces the join input to one row per product."""
    event_counts = (
        filter_complete_reviews(reviews)
        .groupBy("asin")
        .agg(count("*").alias("n_events"))
    )
    return lookup_join(event_counts, get_product_categories(products), "asin")


def _review_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "reviews"), table_path(data_dir, "products")


def _read_review_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "reviews"), read_table(
        spark, data_dir, "products"
    )
