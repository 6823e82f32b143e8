"""Deterministic pseudo-random values derived from a seed, a row key and a field name.

Unlike ``rand(seed)``, a hash does not depend on partitioning, so a retried or repartitioned job
generates the same values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(seed: int, key: str, field: str) -> Column:
    """Return a uniformly distributed 64-bit hash that is independent across fields."""
    return F.xxhash64(F.lit(f"{seed}:{field}"), key)


def random_integer(
    seed: int, key: str, field: str, low: int, high: int | Column
) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    return F.pmod(random_bits(seed, key, field), F.lit(high - low + 1)) + low


def random_choice(seed: int, key: str, field: str, values: Sequence) -> Column:
    """Return a random element of ``values``. Repeat a value to increase its weight."""
    position = random_integer(seed, key, field, 1, len(values))
    return F.element_at(F.lit(list(values)), position.cast("int"))
