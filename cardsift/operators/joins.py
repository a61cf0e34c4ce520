"""Joins that broadcast a table only after measuring its size.

Spark estimates the size of an aggregate or filter from its input, so it shuffles a large table to join it with
a few rows. A table too large to broadcast falls back to a sort-merge join, where AQE splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

from cardsift.sources.scratch import materialize

BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast or merge join hint based on the size of ``df`` as JSON. It should be cheap to read twice."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return df.hint("broadcast" if size_bytes <= max_bytes else "merge")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Inner-join ``df`` with a lookup table that has one row per join key, such as an aggregate of ``df``."""
    return df.join(
        broadcast_if_small(materialize(lookup_df), broadcast_bytes), list(join_keys)
    )
