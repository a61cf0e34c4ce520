"""Helpers for frequency tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc


def top_k_by_count(counts: DataFrame, key_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by descending ``count``, breaking ties by ascending key. Scans the input twice.

    A naive top-k sends ``k`` rows from every partition to a single task. To avoid that, first derive the cutoff from
    a histogram of the counts. The histogram is small: N tokens have fewer than ``sqrt(2 * N)`` distinct counts.
    """
    min_count, cumulative_rows = 0, 0
    for min_count, n_rows in (
        counts.groupBy("count").agg(count("*")).orderBy(desc("count")).take(k)
    ):
        if (cumulative_rows := cumulative_rows + n_rows) >= k:
            break
    return (
        counts.filter(col("count") >= min_count)
        .orderBy(desc("count"), key_col)
        .limit(k)
    )
