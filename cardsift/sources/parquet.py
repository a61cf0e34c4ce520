"""Settings for writing wide numeric rows as Parquet."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Row groups are not splittable, so fitting several in each input split keeps read tasks balanced.
_ROW_GROUP_BYTES = 32 * 1024 * 1024
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_lock = threading.Lock()
# Per-session stack of previous _MAX_WRITERS_CONF values, one per open context. Threads may exit in any order.
_saved_conf_values: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def get_write_options(df: DataFrame) -> dict[str, Any]:
    """Return Parquet write options that disable dictionary encoding for doubles, where it nearly doubles write time.

    Size statistics and min/max statistics for vector elements are also disabled, as Spark does not use them for data skipping.
    """
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.size.statistics.enabled": False,
    }
    for name, dtype in df.dtypes:
        if dtype == "double":
            options[f"parquet.enable.dictionary#{name}"] = False
        elif dtype == "array<double>":
            options[f"parquet.enable.dictionary#{name}.list.element"] = False
            options[f"parquet.column.statistics.enabled#{name}.list.element"] = False
    return options


@contextmanager
def unsorted_writes(spark: SparkSession, partition_count: int) -> Iterator[None]:
    """Temporarily enable concurrent writers so each task can write ``partition_count`` partitions without sorting."""
    with _lock:
        _saved_conf_values.setdefault(spark, []).append(
            spark.conf.get(_MAX_WRITERS_CONF)
        )
        # Add one because Spark falls back to sorting as soon as the limit is reached.
        spark.conf.set(_MAX_WRITERS_CONF, partition_count + 1)
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_MAX_WRITERS_CONF, _saved_conf_values[spark].pop())
