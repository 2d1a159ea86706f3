"""Deterministic pseudorandom values derived by hashing a seed and a row key.

Unlike ``rand``, results are stable across task retries and repartitioning. Different ``salt``
strings produce independent values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 25


def _seeded_hash(seed: int, salt: str, key: Column | str) -> Column:
    return xxhash64(lit(f"{seed}/{salt}"), key)


def seeded_randint(seed: int, salt: str, key: Column | str, max_value: int) -> Column:
    """Return a uniformly distributed integer in [1, ``max_value``]."""
    return pmod(_seeded_hash(seed, salt, key), lit(max_value)) + 1


def seeded_uniform(seed: int, salt: str, key: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(_seeded_hash(seed, salt, key), 11) / float(2**53)
