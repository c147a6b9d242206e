import math
import struct
from datetime import datetime

from pyspark.sql.functions import col

from nextpick.functions import arrays, draws, numbers, text
from nextpick.plans.campaign import scalar_helpers
from tests.support import assert_same_rows, rows_of, read_table_rows


def evaluate(spark, function, schema, cases):
    df = spark.createDataFrame(cases, schema)
    return [value for (value,) in rows_of(df.select(function(*map(col, df.columns))))]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def int64_pow(base, exponent):
    return (
        None
        if None in (base, exponent) or exponent < 0
        else to_signed_int64(pow(base, exponent, 2**64))
    )


def unit_product(word):
    return (
        None
        if word is None
        else to_signed_int64(
            math.prod(
                code_unit
                for (code_unit,) in struct.iter_unpack("<H", word.encode("utf-16-le"))
            )
        )
    )


def test_power_wraps_on_overflow(spark):
    cases = [
        (0, 0),
        (0, 5),
        (-3, 41),
        (2, 63),
        (2, 64),
        (7, 2**31 - 1),
        (-(2**31), 3),
        (2, -1),
        (None, 0),
        (2, None),
    ]
    assert evaluate(spark, numbers.wrapping_power, "a int, b int", cases) == [
        int64_pow(*case) for case in cases
    ]


def test_code_unit_product_wraps_on_overflow(spark):
    words = ["", "a", "Admin. ", "🍇é", "oddlylongwordgoesonandon" * 3, "a\0", None]
    assert evaluate(
        spark, numbers.code_unit_product, "a string", [(word,) for word in words]
    ) == list(map(unit_product, words))


def test_scalar_helpers(spark, odd_dir):
    expected = [
        (
            row["call_id"],
            row["balance"] and abs(row["balance"]),
            int64_pow(row["campaign"], row["previous"]),
            unit_product(row["job"]),
        )
        for row in read_table_rows(odd_dir, "campaign_calls")
    ]
    assert_same_rows(scalar_helpers(spark, odd_dir), expected)
    assert evaluate(spark, numbers.absolute, "a int", [(-(2**31),)]) == [2**31]


def test_rounded_sort_key_rounds_half_away_from_zero(spark):
    values = [0.125, -0.125, 0.124, 0.0, 2.5, 1e30]
    keys = evaluate(
        spark,
        lambda value: numbers.rounded_sort_key(value, 2),
        "a double",
        [(value,) for value in values],
    )
    assert keys == [13, -13, 12, 0, 250, 1e32]


def test_epoch_seconds_floors_pre_1970_timestamps(spark):
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, 59, 500_000),),
        (datetime(2018, 10, 25),),
    ]
    assert evaluate(spark, numbers.epoch_seconds, "a timestamp_ntz", timestamps) == [
        -1,
        1_540_425_600,
    ]


def test_last_category_does_not_fall_back_to_earlier_category(spark):
    paths = [
        [["a", "b"], ["c", "d"]],
        [["a"], []],
        [["a"], None],
        [["a", None]],
        [],
        None,
    ]
    assert evaluate(
        spark,
        arrays.last_category,
        "a array<array<string>>",
        [(path,) for path in paths],
    ) == [
        "d",
        *[None] * 5,
    ]


def test_swap_adjacent(spark):
    cases = [([1, 2, 3, 4],), ([1, None, 3],), ([],), (None,)]
    assert evaluate(spark, arrays.swap_adjacent, "a array<int>", cases) == [
        [2, 1, 4, 3],
        [None, 1, 3],
        [],
        None,
    ]


def test_tokens_split_on_ascii_spaces_only(spark):
    assert evaluate(spark, text.tokens, "a string", [("  a\tb  c　d ",), ("",)]) == [
        ["a\tb", "c　d"],
        [],
    ]


def test_random_split_depends_only_on_seed_and_key(spark):
    def get_train_ids(seed, n_partitions):
        return {
            row.id
            for row in spark.range(5000)
            .repartition(n_partitions)
            .filter(draws.random_split(0.7, seed, "id") == "train")
            .collect()
        }

    train_ids = get_train_ids(1, 1)
    assert abs(len(train_ids) / 5000 - 0.7) < 4 * math.sqrt(0.21 / 5000)
    assert train_ids == get_train_ids(1, 5) != get_train_ids(2, 1)
