"""Deterministic pseudo-random values derived from a seed and a row key.

Unlike ``rand()``, they don't depend on partitioning or row order, so results are reproducible
across task retries and reruns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def random_key(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudo-random 64-bit integer. Different salts give independent values.

    The hash is injective in a trailing bigint key, so rows with different IDs never collide.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample uniformly from [0, 1)."""
    bits = F.shiftrightunsigned(random_key(seed, salt, *keys), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def random_below(
    upper_bound: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Sample an integer uniformly from ``[0, upper_bound)``."""
    return F.pmod(random_key(seed, salt, *keys), F.lit(upper_bound))
