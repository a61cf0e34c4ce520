"""Exact running totals without sorting an entire group in a single task.

``Window.partitionBy(group).orderBy(value)`` sends each group to one task, and a skewed group may hold most of
the table. This module splits the sort range into buckets of similar size. Windows run within each bucket, and a
small table of bucket sums provides the offsets. Bucket boundaries only affect load balancing, never the result.
"""

import math
import sys
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    get,
    least,
    lit,
    percentile_approx,
    struct,
    width_bucket,
)

from cardsift.functions.values import (
    conditional_counts,
    double_literals,
    is_finite,
    alias_columns,
)
from cardsift.operators.joins import join_lookup
from cardsift.operators.sizing import coalesce_for_sketch, get_shuffle_partitions

BUCKET = "_bucket"
_GROUP_BUCKET_KEY = "_slice"
_BUCKETS_PER_PARTITION = 8
_MAX_BUCKETS = 32_768
_SUB_BUCKET_COUNT = 16
_MAX_BOUNDARY = sys.float_info.max / _SUB_BUCKET_COUNT


def bucket_count(spark: SparkSession) -> int:
    return min(_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark), _MAX_BUCKETS)


def compute_bucket_boundaries(df: DataFrame, value_col: str) -> list[float]:
    """Compute, in one pass, approximate quantiles that split a column into buckets of similar size.

    The quantiles are computed across all groups, which bounds the number of rows any group has in a bucket.
    """
    finite_df = df.select(value_col).filter(is_finite(col(value_col)))
    num_buckets = bucket_count(df.sparkSession)
    probabilities = double_literals(i / num_buckets for i in range(num_buckets + 1))
    return (
        coalesce_for_sketch(finite_df)
        .agg(percentile_approx(value_col, probabilities, 4 * num_buckets))
        .first()[0]
        or []
    )


def with_bucket(
    df: DataFrame, value_col: str, boundaries: Sequence[float], fine: bool = False
) -> DataFrame:
    """Add a ``BUCKET`` index that increments at each distinct boundary. Nulls and NaN get their own buckets.

    With ``fine``, each bucket is split into equal-width sub-buckets. This suits a few large groups, where it
    reduces the number of values that need sorting.
    """
    splits = [
        -math.inf,
        *sorted({0.0, *(bound for bound in boundaries if abs(bound) < _MAX_BOUNDARY)}),
        math.inf,
    ]
    bucketizer = Bucketizer(
        splits=splits, inputCol=value_col, outputCol=BUCKET, handleInvalid="keep"
    )
    # Adding zero normalizes -0.0 to 0.0; the bucketizer would otherwise treat them as different values.
    bucketed_df = bucketizer.transform(
        df.withColumn(value_col, col(value_col) + 0.0)
    ).withColumn(BUCKET, col(BUCKET).cast("int"))
    if not fine:
        return bucketed_df
    lower, upper = (
        get(double_literals(edges), BUCKET) for edges in (splits, splits[1:])
    )
    sub_bucket = least(
        width_bucket(value_col, lower, upper, lit(_SUB_BUCKET_COUNT)),
        lit(_SUB_BUCKET_COUNT),
    )
    return bucketed_df.withColumn(BUCKET, col(BUCKET) * _SUB_BUCKET_COUNT + sub_bucket)


def count_by_value(
    df: DataFrame,
    value_col: str,
    conditions: Mapping[str, Column],
    by: Sequence[str] = (),
    boundaries: Sequence[float] | None = None,
    fine: bool = False,
) -> DataFrame:
    """Return one row per group and distinct value, with its bucket and a count for each condition.

    Equal values are aggregated before the shuffle, so even a heavily skewed value reduces to one row.
    """
    if boundaries is None:
        boundaries = compute_bucket_boundaries(df, value_col)
    return with_bucket(
        df.groupBy(*by, value_col).agg(*conditional_counts(conditions)),
        value_col,
        boundaries,
        fine,
    )


def cumulative_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], descending: bool = False
) -> WindowSpec:
    direction = desc if descending else asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add the inclusive running total ``<measure>_so_far`` and the group total ``<measure>_total``.

    The input must have a ``BUCKET`` column that is non-decreasing when sorted by ``order_cols``.
    """
    bucket_sums_df = df.groupBy(*by, BUCKET).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets_df = _with_offsets(bucket_sums_df, measures, by, descending).drop(
        *by, BUCKET
    )
    joined_df = df.withColumn(_GROUP_BUCKET_KEY, _group_bucket_key(by)).join(
        offsets_df, _GROUP_BUCKET_KEY
    )
    return joined_df.select(
        *df.drop(BUCKET).columns,
        *_running_total_columns(order_cols, measures, descending),
    )


def running_counts_where(
    df: DataFrame,
    value_col: str,
    conditions: Mapping[str, Column],
    bucket_filter: Column,
    by: Sequence[str] = (),
    boundaries: Sequence[float] | None = None,
) -> DataFrame:
    """Compute ``running_totals`` over ``count_by_value``, only for buckets that match ``bucket_filter``.

    The first scan computes counts per bucket. ``bucket_filter`` selects buckets by their ``<count>_before``,
    ``<count>_through`` and ``<count>_total`` columns, and the second scan shuffles only the values in those buckets.
    """
    bucketed_df = with_bucket(
        df,
        value_col,
        compute_bucket_boundaries(df, value_col) if boundaries is None else boundaries,
        fine=True,
    )
    offsets_df = _with_offsets(
        bucketed_df.groupBy(*by, BUCKET).agg(*conditional_counts(conditions)),
        list(conditions),
        by,
    )
    selected_buckets_df = (
        offsets_df.withColumn("_matters", bucket_filter)
        .filter("_matters")
        .drop(*by, BUCKET, "_matters")
    )
    return (
        join_lookup(
            bucketed_df.withColumn(_GROUP_BUCKET_KEY, _group_bucket_key(by)),
            selected_buckets_df,
            [_GROUP_BUCKET_KEY],
        )
        .groupBy(*by, value_col, *selected_buckets_df.columns)
        .agg(*conditional_counts(conditions))
        .select(*by, value_col, *_running_total_columns([value_col], list(conditions)))
    )


def _group_bucket_key(by: Sequence[str]) -> Column:
    """Build a join key from the bucket and group columns. Using a struct makes the join null-safe."""
    return struct(BUCKET, *by)


def _with_offsets(
    bucket_sums_df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    offsets = {_GROUP_BUCKET_KEY: _group_bucket_key(by)}
    for name in measures:
        cumulative_sum = F.sum(name).over(cumulative_window(by, [BUCKET], descending))
        offsets[f"{name}_before"] = cumulative_sum - col(name)
        offsets[f"{name}_through"] = cumulative_sum
        offsets[f"{name}_total"] = F.sum(name).over(Window.partitionBy(*by))
    return bucket_sums_df.select(*by, BUCKET, *alias_columns(offsets))


def _running_total_columns(
    order_cols: Sequence[str], measures: Sequence[str], descending: bool = False
) -> list[Column]:
    bucket_window = cumulative_window([_GROUP_BUCKET_KEY], order_cols, descending)
    cumulative_sums = {
        f"{name}_so_far": col(f"{name}_before") + F.sum(name).over(bucket_window)
        for name in measures
    }
    return [
        *alias_columns(cumulative_sums),
        *(col(f"{name}_total") for name in measures),
    ]
