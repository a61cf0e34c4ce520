"""ROC and precision-recall curves and their AUCs, for any grouping of a prediction table.

Curves include only rows with a label of 0 or 1 and a score in [0, 1]. Tied scores share one threshold.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from cardsift.functions.scores import is_valid_scored_row, logit
from cardsift.functions.values import conditional_counts, is_present
from cardsift.operators.ordering import (
    BUCKET,
    running_totals,
    count_by_value,
    cumulative_window,
    with_bucket,
)
from cardsift.operators.sizing import coalesce_for_sketch
from cardsift.operators.weights import class_conditions
from cardsift.schema import LABEL, SCORE
from cardsift.sources.literals import create_literal_df
from cardsift.sources.scratch import materialize

# The one-pass estimate counts scores in equal-width log-odds bins, at most about 70,000 per group.
_BINS_PER_LOGIT = 1024
_SCORE_EPSILON = 1e-15
_PLOT_RANK_ACCURACY = 10_000


def has_both_classes() -> Column:
    return (col("fraud_count") > 0) & (col("normal_count") > 0)


def _class_predicates(label: str) -> dict[str, Column]:
    return {"frauds": col(label) == 1, "normals": col(label) == 0}


def threshold_table(
    predictions: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Compute the full ROC and precision-recall curves, with one row per group and distinct score.

    ``frauds`` and ``normals`` count the rows exactly at the ``threshold``, ``true_positive`` and
    ``false_positive`` the rows at or above it, and ``fraud_count`` and ``normal_count`` the whole group.
    ``tpr`` (the same as ``recall``) and ``fpr`` are null if their class is absent.
    """
    score_counts = count_by_value(
        predictions.filter(is_valid_scored_row(label)),
        SCORE,
        _class_predicates(label),
        by,
    )
    column_renames = {
        SCORE: "threshold",
        "frauds_so_far": "true_positive",
        "normals_so_far": "false_positive",
        "frauds_total": "fraud_count",
        "normals_total": "normal_count",
    }
    recall = try_divide("true_positive", "fraud_count")
    return (
        running_totals(
            score_counts, [SCORE], ["frauds", "normals"], by, descending=True
        )
        .withColumnsRenamed(column_renames)
        .withColumns(
            {
                "tpr": recall,
                "fpr": try_divide("false_positive", "normal_count"),
                "precision": _precision(col("true_positive"), col("false_positive")),
                "recall": recall,
            }
        )
    )


def _precision(tp: Column, fp: Column) -> Column:
    return try_divide(tp, tp + fp)


def curve_areas(
    points: DataFrame, by: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``roc_auc`` and ``pr_auc`` from a ``threshold_table`` using the trapezoidal rule.

    The precision-recall curve starts at recall 0 with its first precision. Both AUCs are null if a class is absent.
    """
    frauds = col("frauds")
    normals = col("normals")
    tp = col("true_positive")
    fp = col("false_positive")
    precision = _precision(tp, fp)
    previous_precision = coalesce(_precision(tp - frauds, fp - normals), precision)
    totals_df = points.groupBy(*by).agg(
        count("*").alias("threshold_count"),
        F.sum(frauds).alias("fraud_count"),
        F.sum(normals).alias("normal_count"),
        F.sum(normals * (tp - frauds / 2)).alias("roc_auc"),
        F.sum(frauds * (precision + previous_precision) / 2).alias("pr_auc"),
        *extra_aggs,
    )
    return totals_df.withColumns(
        {
            "roc_auc": try_divide("roc_auc", _pair_count()),
            "pr_auc": when(has_both_classes(), col("pr_auc") / col("fraud_count")),
        }
    )


def _pair_count() -> Column:
    """Return the number of fraud-normal pairs as a double, because it overflows a bigint on large tables."""
    return col("fraud_count").cast("double") * col("normal_count")


def rank_auc(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    label: str = LABEL,
    counts: Mapping[str, Column] | None = None,
    cuts: Sequence[float] | None = None,
    fine: bool = False,
) -> DataFrame:
    """Compute the exact ``roc_auc``: the probability that a fraud ranks above a normal row, ties counting half.

    Rows with a missing value are not paired, but their group is still returned. Pairs are counted within each bucket
    and then between buckets, which avoids a join. Additional ``counts`` are aggregated in the same shuffles.
    """
    has_value = is_present(col(value_col))
    counts = {
        **{
            name: has_value & in_class
            for name, in_class in class_conditions(label).items()
        },
        **(counts or {}),
    }
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in counts]
    frauds = col("fraud_count")
    normals = col("normal_count").cast("double")

    normals_below_in_bucket = (
        F.sum(normals).over(cumulative_window([BUCKET, *by], [value_col])) - normals / 2
    )
    bucket_totals = (
        count_by_value(df, value_col, counts, by, cuts, fine)
        .withColumn("wins", frauds * normals_below_in_bucket)
        .groupBy(*by, BUCKET)
        .agg(F.sum("wins").alias("wins"), *sum_exprs)
    )
    normals_in_lower_buckets = (
        F.sum(normals).over(cumulative_window(by, [BUCKET])) - normals
    )
    return (
        bucket_totals.withColumn(
            "wins", col("wins") + frauds * normals_in_lower_buckets
        )
        .groupBy(*by)
        .agg(F.sum("wins").alias("wins"), *sum_exprs)
        .select(*by, *counts, try_divide("wins", _pair_count()).alias("roc_auc"))
    )


def estimate_curve_areas(
    predictions: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    roc_tolerance: float = 0.001,
    pr_tolerance: float = 0.005,
) -> DataFrame:
    """Estimate both AUCs within a guaranteed tolerance, usually in one scan that shuffles only bin counts.

    Log-odds bins keep their resolution where scores cluster near 0 or 1. Treating a bin as a tie loses only the
    order within it, which bounds the error. Groups whose bound exceeds the tolerance are computed exactly.
    """
    valid_df = predictions.filter(is_valid_scored_row(label))
    running_window = cumulative_window(by, ["cell"], descending=True)
    group_window = Window.partitionBy(*by)
    bin_counts = (
        valid_df.groupBy(
            *by,
            floor(logit(col(SCORE), _SCORE_EPSILON) * _BINS_PER_LOGIT).alias("cell"),
        )
        .agg(
            *conditional_counts(_class_predicates(label)),
            (F.min(SCORE) < F.max(SCORE)).alias("mixed"),
        )
        .withColumns(
            {
                "true_positive": F.sum("frauds").over(running_window),
                "false_positive": F.sum("normals").over(running_window),
                "fraud_count": F.sum("frauds").over(group_window),
                "normal_count": F.sum("normals").over(group_window),
            }
        )
    )
    roc_bound, pr_bound = _auc_error_bounds()
    exceeds_tolerance = coalesce(
        (roc_bound > roc_tolerance) | (pr_bound > pr_tolerance), lit(False)
    )
    estimates = materialize(
        curve_areas(bin_counts, by, [exceeds_tolerance.alias("too_wide")])
    )

    columns = [*by, "fraud_count", "normal_count", "roc_auc", "pr_auc"]
    accepted_df = estimates.filter(~col("too_wide")).select(*columns)
    recompute_df = estimates.filter("too_wide")
    if recompute_df.isEmpty():
        return accepted_df
    if by:
        group_key = struct(*by).alias("_group")
        valid_df = valid_df.select("*", group_key).join(
            recompute_df.select(group_key), "_group", "left_semi"
        )
    return accepted_df.unionByName(
        curve_areas(threshold_table(valid_df, by, label), by).select(*columns)
    )


def _auc_error_bounds() -> tuple[Column, Column]:
    """Return aggregate expressions that bound the ROC and PR AUC errors for any score order within the bins."""
    frauds = col("frauds")
    normals = col("normals")
    tp = col("true_positive")
    fp = col("false_positive")
    best_precision = _precision(tp, fp - normals)
    worst_precision = coalesce(_precision(tp - frauds, fp), lit(1.0))
    recall_step = when(col("mixed"), try_divide(frauds, "fraud_count"))
    return (
        F.sum(recall_step * try_divide(normals, "normal_count") / 2),
        F.sum(recall_step * (best_precision - worst_precision)),
    )


def plot_points(
    predictions: DataFrame, num_points: int = 200, label: str = LABEL
) -> DataFrame:
    """Downsample both curves to points evenly spaced in recall. The result is empty if a class is absent.

    The thresholds are approximate quantiles of the fraud scores; the rates at them are exact. To avoid a global
    sort, a second scan counts the rows between adjacent thresholds.
    """
    valid_df = predictions.filter(is_valid_scored_row(label))
    recall_levels = [i / num_points for i in range(1, num_points + 1)]
    negated_quantiles = percentile_approx(
        -col(SCORE), recall_levels, _PLOT_RANK_ACCURACY
    )
    fraud_df = coalesce_for_sketch(valid_df.filter(col(label) == 1))
    thresholds = [
        0.0 - score for score in fraud_df.agg(negated_quantiles).first()[0] or []
    ]
    thresholds_df = create_literal_df(
        valid_df.sparkSession,
        enumerate(thresholds, 1),
        "point_no int, threshold double",
    )

    running_window = cumulative_window([], [BUCKET], descending=True)
    global_window = Window.partitionBy()
    tp = F.sum("frauds").over(running_window)
    fp = F.sum("normals").over(running_window)
    fraud_count = F.sum("frauds").over(global_window)
    normal_count = F.sum("normals").over(global_window)
    rates_df = (
        with_bucket(valid_df, SCORE, thresholds)
        .groupBy(BUCKET)
        .agg(
            F.min(SCORE).alias("threshold"),
            *conditional_counts(_class_predicates(label)),
        )
        .select(
            "threshold",
            fraud_count.alias("fraud_count"),
            normal_count.alias("normal_count"),
            try_divide(fp, normal_count).alias("fpr"),
            try_divide(tp, fraud_count).alias("recall"),
            _precision(tp, fp).alias("precision"),
        )
    )
    return (
        rates_df.filter(has_both_classes())
        .join(thresholds_df, "threshold")
        .select("point_no", "fraud_count", "threshold", "fpr", "recall", "precision")
    )
