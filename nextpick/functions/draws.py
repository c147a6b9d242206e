"""Hash-based random values derived from a row's key, deterministic across reruns, task retries and row order."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64

_FRACTION_STEPS = 1 << 53


def random_int(upper_bound: Column | int, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform integer in [0, ``upper_bound``), or null if the range is empty."""
    upper_bound = lit(upper_bound)
    return when(upper_bound > 0, pmod(xxhash64(lit(seed), *key_cols), upper_bound))


def random_fraction(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1)."""
    return random_int(_FRACTION_STEPS, seed, *key_cols) / _FRACTION_STEPS


def random_split(train_share: float, seed: int, *key_cols: Column | str) -> Column:
    """Return 'train' with probability ``train_share``, else 'test'. Rows with the same key get the same split."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie from 0 to 1, got {train_share}")
    return when(random_fraction(seed, *key_cols) < train_share, "train").otherwise(
        "test"
    )
