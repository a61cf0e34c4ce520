"""Feature profiling statistics, each computed for all features in one grouped job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    greatest,
    hour,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from cardsift.functions.values import (
    as_double,
    conditional_counts,
    is_finite,
    is_present,
)
from cardsift.operators.curves import rank_auc
from cardsift.operators.features import (
    FEATURE_NO,
    VALUE,
    melt,
    melted_bucket_boundaries,
)
from cardsift.operators.ordering import running_counts_where
from cardsift.operators.quantiles import (
    QUARTILES,
    approx_quartiles,
    exact_quartiles,
    quartile_columns,
)
from cardsift.operators.sizing import coalesce_for_sketch
from cardsift.schema import AMOUNT, LABEL, TXN_AT
from cardsift.sources.literals import create_literal_df

AMOUNT_BANDS = (0, 1, 10, 100, 1000, 10000)
OUTLIER_IQR_MULTIPLIER = 1.5
_UNKNOWN = -1


def _name_at_index(names: Sequence[str], index_col: str = FEATURE_NO) -> Column:
    return lit(list(names))[col(index_col)]


def _fill_missing_features(
    stats_df: DataFrame, feature_cols: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add the ``feature`` name column, and a row with zero counts for each feature that has no statistics."""
    features_df = create_literal_df(
        stats_df.sparkSession,
        enumerate(feature_cols),
        f"{FEATURE_NO} int, feature string",
    )
    return features_df.join(broadcast(stats_df), FEATURE_NO, "left").fillna(
        0, list(count_cols)
    )


def profile_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Count each feature's missing values and compute the min, max, mean and stddev of its finite values."""
    value = col(VALUE)
    finite_value = when(is_finite(value), value)
    conditions = {
        "null_count": value.isNull(),
        "non_finite_count": value.isNotNull() & ~is_finite(value),
        "value_count": is_finite(value),
        "zero_count": value == 0,
    }
    stats_df = (
        melt(df, feature_cols)
        .groupBy(FEATURE_NO)
        .agg(
            *conditional_counts(conditions),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
            stddev_samp(finite_value).alias("std_dev"),
        )
    )
    return _fill_missing_features(stats_df, feature_cols, list(conditions)).drop(
        FEATURE_NO
    )


def scaler_statistics(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles and the interquartile range of each feature's non-missing values."""
    stats_df = (
        melt(coalesce_for_sketch(df), feature_cols)
        .groupBy(FEATURE_NO)
        .agg(
            count_if(is_present(col(VALUE))).alias("value_count"),
            approx_quartiles(col(VALUE)).alias("q"),
        )
        .select(FEATURE_NO, "value_count", *quartile_columns(col("q")))
    )
    return _fill_missing_features(stats_df, feature_cols, ["value_count"]).drop(
        FEATURE_NO
    )


def box_statistics(
    df: DataFrame, feature_cols: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute exact quartiles and outlier counts of each feature's finite values, per class."""
    by = [FEATURE_NO, label]
    values_df = melt(df.filter(col(label).isin(0, 1)), feature_cols, [label]).filter(
        is_finite(col(VALUE))
    )
    quartiles_df = exact_quartiles(
        values_df, VALUE, by, cuts=melted_bucket_boundaries(df, feature_cols)
    )
    iqr_margin = OUTLIER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    outlier_conditions = {
        "low_outliers": col(VALUE) < col("q1") - iqr_margin,
        "high_outliers": col(VALUE) > col("q3") + iqr_margin,
    }
    return (
        values_df.join(
            broadcast(quartiles_df), by
        )  # Safe to broadcast: two rows per feature.
        .groupBy(*by)
        .agg(
            *(first(name).alias(name) for name in ("value_count", *QUARTILES)),
            *conditional_counts(outlier_conditions),
        )
        .select(
            _name_at_index(feature_cols).alias("feature"),
            label,
            "value_count",
            *QUARTILES,
            *outlier_conditions,
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations. Values must be finite; a constant column yields null.

    The first pass centres each column and scales it by its range, which keeps the sums of products numerically
    stable at any magnitude and offset. The second pass aggregates one row of the Gram matrix per column.
    """
    column_stats = (
        melt(df, columns)
        .groupBy(FEATURE_NO)
        .agg(avg(VALUE), F.max(VALUE) - F.min(VALUE))
        .collect()
    )
    normalized_cols = dict.fromkeys(columns, lit(0.0))
    normalized_cols.update(
        {
            columns[index]: (as_double(columns[index]) - mean) / span
            for index, mean, span in column_stats
            if span
        }
    )

    dot_products = array(*(F.sum(col(VALUE) * col(name)) for name in columns))
    gram_matrix_df = (
        melt(df.withColumns(normalized_cols), columns, keep=columns)
        .groupBy(FEATURE_NO)
        .agg(count("*").alias("row_count"), dot_products.alias("products"))
    )
    diagonal_entry = struct(FEATURE_NO, col("products")[col(FEATURE_NO)])
    norm_product = sqrt(
        col("squares")[col(FEATURE_NO)] * col("squares")[col("other_no")]
    )
    return (
        _fill_missing_features(gram_matrix_df, columns, ["row_count"])
        .withColumn(
            "squares",
            map_from_entries(collect_list(diagonal_entry).over(Window.partitionBy())),
        )
        .select("*", posexplode(lit(list(columns))).alias("other_no", "column_b"))
        .filter(col(FEATURE_NO) < col("other_no"))
        .select(
            col("feature").alias("column_a"),
            "column_b",
            "row_count",
            try_divide(col("products")[col("other_no")], norm_product).alias(
                "correlation"
            ),
        )
    )


def rank_features_by_auc(
    df: DataFrame, feature_cols: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Rank features by the absolute distance of their univariate ROC AUC from 0.5."""
    auc_df = rank_auc(
        melt(df, feature_cols, [label]),
        VALUE,
        [FEATURE_NO],
        label,
        cuts=melted_bucket_boundaries(df, feature_cols),
        fine=True,
    )
    rank_window = Window.orderBy(F.round("strength", 9).desc_nulls_last(), FEATURE_NO)
    return (
        _fill_missing_features(auc_df, feature_cols, ["fraud_count", "normal_count"])
        .withColumn("strength", greatest(col("roc_auc"), 1 - col("roc_auc")))
        .withColumn("feature_rank", row_number().over(rank_window))
        .drop(FEATURE_NO)
    )


def compute_ks_drift(
    old_df: DataFrame, new_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance of each feature between two DataFrames.

    Bucket counts give the CDF difference at each bucket boundary and an upper bound on it within the bucket.
    Only buckets whose upper bound reaches the largest boundary difference are evaluated value by value.
    """

    def cdf_diff(old_suffix: str, new_suffix: str) -> Column:
        return F.abs(
            try_divide(f"old_{old_suffix}", "old_total")
            - try_divide(f"new_{new_suffix}", "new_total")
        )

    max_boundary_diff = F.max(cdf_diff("through", "through")).over(
        Window.partitionBy(FEATURE_NO)
    )
    may_contain_max = (
        greatest(cdf_diff("through", "before"), cdf_diff("before", "through"))
        >= max_boundary_diff
    )
    # If either sample is empty, the differences are null and the first bucket is enough to report the counts.
    bucket_filter = coalesce(
        may_contain_max, col("old_before") + col("new_before") == 0
    )

    combined_df = old_df.select(*feature_cols, lit(False).alias("is_new")).unionByName(
        new_df.select(*feature_cols, lit(True).alias("is_new"))
    )
    values_df = melt(combined_df, feature_cols, ["is_new"]).filter(
        is_present(col(VALUE))
    )
    sample_conditions = {"old": ~col("is_new"), "new": col("is_new")}
    distances_df = (
        running_counts_where(
            values_df,
            VALUE,
            sample_conditions,
            bucket_filter,
            [FEATURE_NO],
            melted_bucket_boundaries(combined_df, feature_cols),
        )
        .groupBy(FEATURE_NO)
        .agg(
            F.max("old_total").alias("old_count"),
            F.max("new_total").alias("new_count"),
            F.max(cdf_diff("so_far", "so_far")).alias("ks_distance"),
        )
    )
    return _fill_missing_features(
        distances_df, feature_cols, ["old_count", "new_count"]
    ).drop(FEATURE_NO)


def fraud_by_hour_and_amount(
    df: DataFrame, bands: Sequence[int] = AMOUNT_BANDS, label: str = LABEL
) -> DataFrame:
    """Aggregate fraud rate and fraud amount by transaction hour and amount band. Unknown hours or amounts map to -1."""
    amount = col(AMOUNT)
    is_fraud = col(label) == 1
    band = greatest(
        lit(_UNKNOWN),
        *(when(is_present(amount) & (amount >= lower), lower) for lower in bands),
    )
    return df.groupBy(
        coalesce(hour(TXN_AT), lit(_UNKNOWN)).alias("hour_of_day"),
        band.alias("amount_from"),
    ).agg(
        count("*").alias("row_count"),
        count_if(is_fraud).alias("fraud_count"),
        (count_if(is_fraud) / count("*")).alias("fraud_ratio"),
        F.sum(when(is_fraud & is_finite(amount), amount).otherwise(0.0)).alias(
            "fraud_amount"
        ),
    )
