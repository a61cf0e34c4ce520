"""Deterministic pseudo-random values derived from row hashes.

Unlike ``rand``, a row's hash is stable across repartitioning, task retries, and inserts or deletes of other
rows. Each caller passes a ``purpose`` that salts the hash, keeping different uses independent.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, shiftrightunsigned, xxhash64

from cardsift.schema import KEY

_DOUBLE_BITS = 53


def seeded_hash(purpose: str, seed: int, key: str = KEY) -> Column:
    return xxhash64(lit(f"{purpose}:{seed}"), col(key))


def uniform_draw(purpose: str, seed: int, key: str = KEY) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(
        seeded_hash(purpose, seed, key), 64 - _DOUBLE_BITS
    ) / float(2**_DOUBLE_BITS)


def fingerprint(names: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Null flags distinguish ``(null, 1)`` from ``(1, null)``."""
    sorted_names = sorted(names)
    return xxhash64(*sorted_names, *(isnull(name) for name in sorted_names))
