"""Scalar arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    conv,
    encode,
    exp,
    expr,
    greatest,
    isnan,
    lit,
    log,
    pmod,
    regexp_extract_all,
    rint,
    signum,
    split,
    timestamp_diff,
    when,
)

SECONDS_PER_DAY = 86_400
MIN_PROBABILITY = 1e-15


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Returns null for null input."""
    return ~isnan(value) & (F.abs(value) != float("inf"))


def sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def log_loss(label: Column, score: Column) -> Column:
    """Compute the binary cross-entropy of a prediction, clipped to stay finite for scores of exactly 0 or 1."""
    likelihood = when(label == 1, score).otherwise(1 - score)
    return 0.0 - log(greatest(likelihood, lit(MIN_PROBABILITY)))


def rounded_sort_key(value: Column, decimals: int) -> Column:
    """Return a key that sorts like ``round(value, decimals)`` without the cost of decimal arithmetic.

    Rankings sort by this key so that floating-point summation order cannot reorder ties.
    """
    shifted = F.abs(value) * 10.0**decimals + 0.5
    nearest = rint(shifted)
    return signum(value) * when(nearest > shifted, nearest - 1).otherwise(nearest)


def floor_divide(value: Column, divisor: int) -> Column:
    """Compute integer floor division, exact over the full 64-bit range."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to Unix epoch seconds, regardless of the session time zone."""
    microseconds = timestamp_diff(
        "MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp
    )
    return floor_divide(microseconds, 1_000_000)


def absolute(value: Column) -> Column:
    """Return the absolute value of a 32-bit integer as a bigint, so the minimum value does not overflow."""
    return F.abs(value.cast("bigint"))


def wrapping_multiply(left: Column, right: Column) -> Column:
    """Multiply two 64-bit integers modulo 2^64, returning a signed integer. Never raises an overflow error."""
    half_range = lit(Decimal(2**63))
    full_range = lit(Decimal(2**64))
    product = left.cast("decimal(19,0)") * right.cast("decimal(19,0)")
    return (pmod(product + half_range, full_range) - half_range).cast("bigint")


def wrapping_power(base: Column, exponent: Column) -> Column:
    """Raise ``base`` to ``exponent`` modulo 2^64. Returns null for a negative exponent."""

    def square_and_multiply(acc: Column, bit: Column) -> Column:
        return wrapping_multiply(
            wrapping_multiply(acc, acc), when(bit == "1", base).otherwise(1)
        )

    power = aggregate(
        split(F.bin(exponent), ""), lit(1).cast("bigint"), square_and_multiply
    )
    return when(base.isNotNull() & (exponent >= 0), power)


def code_unit_product(text: Column) -> Column:
    """Return the product of a string's UTF-16 code units modulo 2^64, or 1 for an empty string."""
    code_units = regexp_extract_all(F.hex(encode(text, "UTF-16BE")), lit("(....)"))
    return aggregate(
        code_units,
        lit(1).cast("bigint"),
        lambda acc, unit: wrapping_multiply(acc, conv(unit, 16, 10)),
    )
