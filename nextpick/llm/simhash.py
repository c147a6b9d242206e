"""SimHash fingerprinting and Hamming radius search, implemented entirely in Spark SQL.

Each term's 64-bit hash casts a weighted vote for or against each bit (Charikar, 2002). For the search,
the bits are split into radius + 3 blocks. Two fingerprints within the radius match on at least three
blocks, so each combination of three gets a hash table keyed on those bits. This is equivalent to
permuting them to the front (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007).
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_position,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from nextpick.operators.joins import salted_lookup_join, with_group_aggregates
from nextpick.sources.workspace import materialize

FINGERPRINT_BITS = 64

_KEY_BLOCKS = 3
# Pack two counters into each sum: votes for bit i in the low 32 bits and for bit i + 32 in the high 32 bits.
_TWO_LANE_MASK = 1 << 32 | 1


def length_weight(term: Column) -> Column:
    """Weight a term by its byte length. Longer words are rarer and more informative, but only up to about 12 bytes."""
    return least(octet_length(term), lit(12))


def compute_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    weight_fn: Callable[[Column], Column] = length_weight,
) -> DataFrame:
    """Return one row per distinct ``keys`` and ``text``, with the keys, ``fingerprint`` and row count ``n_rows``.

    Terms are the distinct lowercased words of the full text. ``weight_fn`` must return non-negative
    integers that sum to less than 2 ** 31 per text. A fingerprint depends only on the text. Ties produce
    a 0 bit, so null texts and texts with no words have fingerprint 0. Null keys are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    rows = docs.select(
        struct(*keys).alias("keys"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    # Sort so that row numbers are deterministic across task retries.
    rows = rows.sortWithinPartitions("text_hash", "keys").withColumn(
        "row_no", monotonically_increasing_id()
    )
    term = col("term")
    terms = array_distinct(split(lower("text"), r"\s+"))
    term_weight = when(term == "", 0).otherwise(weight_fn(term)).cast("long")
    # A row's terms stay in one partition, so they are aggregated map-side before the shuffle.
    term_rows = rows.select("keys", "text_hash", "row_no", explode(terms).alias("term"))
    term_rows = term_rows.withColumns({"hash": xxhash64(term), "weight": term_weight})
    packed_sums = [
        F.sum(shiftright("hash", bit).bitwiseAND(_TWO_LANE_MASK) * col("weight"))
        for bit in range(FINGERPRINT_BITS // 2)
    ]
    bit_weights = [packed.bitwiseAND(0xFFFFFFFF) for packed in packed_sums] + [
        shiftright(packed, 32) for packed in packed_sums
    ]
    bits = [
        shiftleft((2 * bit_weight > F.sum("weight")).cast("long"), bit)
        for bit, bit_weight in enumerate(bit_weights)
    ]
    fingerprints = term_rows.groupBy("keys", "text_hash", "row_no").agg(
        _bitwise_or_all(bits).alias("fingerprint")
    )
    fingerprint_counts = fingerprints.groupBy("keys", "text_hash", "fingerprint").agg(
        F.count("*").alias("n_rows")
    )
    return fingerprint_counts.select("keys.*", "fingerprint", "n_rows")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def as_hex(fingerprint: Column) -> Column:
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def find_near_pairs(
    fingerprints: DataFrame, radius: int = 3, slice_rows: int = 512
) -> DataFrame:
    """Return (fingerprint, other, distance) once per pair of distinct fingerprints within the radius, with fingerprint < other."""
    neighbours = _build_neighbour_lists(
        fingerprints.select("fingerprint").dropna().distinct(), radius, slice_rows
    )
    pairs = neighbours.select(
        "fingerprint", explode("near.fingerprint").alias("other")
    ).filter("fingerprint < other")
    return pairs.withColumn(
        "distance", hamming_distance(col("fingerprint"), col("other"))
    )


def find_near_documents(
    fingerprints: DataFrame, radius: int = 3, slice_rows: int = 512
) -> DataFrame:
    """Aggregate the (doc_id, fingerprint, n_rows) rows within the radius of each distinct fingerprint, including its own.

    ``n_near`` is their total row count and ``first_near_id`` their minimum id. Exact duplicates are counted, not paired.
    """
    aggregates = [
        F.sum("n_near").alias("n_near"),
        F.min("first_near_id").alias("first_near_id"),
    ]
    rows = fingerprints.select(
        "fingerprint",
        col("n_rows").alias("n_near"),
        col("doc_id").alias("first_near_id"),
    )
    distinct_fingerprints = materialize(
        rows.filter("fingerprint IS NOT NULL").groupBy("fingerprint").agg(*aggregates),
        "fingerprints",
    )
    n_near = aggregate(
        "near.n_near", lit(0).cast("long"), lambda acc, count: acc + count
    )
    neighbour_stats = _build_neighbour_lists(
        distinct_fingerprints, radius, slice_rows
    ).select("fingerprint", n_near, array_min("near.first_near_id"))
    return (
        distinct_fingerprints.union(neighbour_stats)
        .groupBy("fingerprint")
        .agg(*aggregates)
    )


def table_masks(radius: int) -> list[int]:
    """Return the key bitmask of each hash table as a signed 64-bit integer."""
    n_blocks = radius + _KEY_BLOCKS
    if not _KEY_BLOCKS <= n_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"radius must lie from 0 to {FINGERPRINT_BITS - _KEY_BLOCKS}, got {radius}"
        )
    block_masks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(
            FINGERPRINT_BITS * i // n_blocks for i in range(n_blocks + 1)
        )
    ]
    masks = (
        reduce(operator.or_, key_blocks)
        for key_blocks in combinations(block_masks, _KEY_BLOCKS)
    )
    return [mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS) for mask in masks]


def _bitwise_or_all(bits: Sequence[Column]) -> Column:
    middle = len(bits) // 2
    return (
        _bitwise_or_all(bits[:middle]).bitwiseOR(_bitwise_or_all(bits[middle:]))
        if middle
        else bits[0]
    )


def _build_neighbour_lists(
    distinct_fingerprints: DataFrame, radius: int, slice_rows: int
) -> DataFrame:
    """Return (fingerprint, near) rows. Each neighbour within the radius appears once across a fingerprint's lists.

    Each bucket is split into slices of about ``slice_rows`` rows, which are compared pairwise as arrays.
    """
    masks = array(*(lit(mask).cast("long") for mask in table_masks(radius)))
    fingerprint = col("entry.fingerprint")
    bucket_size = F.count("*").alias("size")
    entries = distinct_fingerprints.select(
        struct("*").alias("entry"), posexplode(masks).alias("table_no", "mask")
    )
    bucket = struct("table_no", fingerprint.bitwiseAND(col("mask")).alias("key")).alias(
        "bucket"
    )
    entries = with_group_aggregates(
        entries.select("entry", bucket), "bucket", bucket_size, having="size > 1"
    )
    # Group by a single struct key, or Spark would reuse the join's partitioning and co-locate a bucket's slices.
    slice_key = struct(
        "bucket", pmod(xxhash64(fingerprint), ceil(col("size") / slice_rows))
    ).alias("place")
    slices = entries.groupBy(slice_key).agg(collect_list("entry").alias("own"))
    slices = materialize(slices.select("place.bucket", "own"), "slices")

    def is_first_match(other: Column) -> Column:
        """Check that the pair is within the radius and that this is the first table in which it shares a bucket."""
        differing_bits = fingerprint.bitwiseXOR(other.fingerprint)
        first_table = (
            array_position(
                transform(masks, lambda mask: mask.bitwiseAND(differing_bits) == 0),
                True,
            )
            - 1
        )
        return bit_count(differing_bits).between(1, radius) & (
            first_table == col("bucket.table_no")
        )

    slice_pairs = salted_lookup_join(
        slices, slices.toDF("bucket", "others"), "bucket"
    ).hint("rebalance")
    candidates = slice_pairs.select("bucket", "others", explode("own").alias("entry"))
    return candidates.select(
        fingerprint, F.filter("others", is_first_match).alias("near")
    )
