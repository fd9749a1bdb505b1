"""Deterministic pseudorandom values hashed from row keys, so that task retries produce the same results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample uniformly from [0, 1). Samples for different seeds, salts or keys are independent."""
    hash_value = F.xxhash64(F.lit(seed), F.lit(salt), *keys)
    return F.shiftrightunsigned(hash_value, 64 - _FRACTION_BITS) / 2**_FRACTION_BITS


def random_choice(values: range, seed: int, salt: str, *keys: Column | str) -> Column:
    """Select one of ``values`` with equal probability."""
    return (
        F.floor(uniform(seed, salt, *keys) * len(values)) * values.step + values.start
    )
