"""Data quality reports: how many rows pass cleaning, and why the others are removed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    when,
)

from cardsift.config import FeatureSpec
from cardsift.functions.rules import (
    ValidationRule,
    passes_all_rules,
    violation_conditions,
)
from cardsift.functions.values import all_present, conditional_counts
from cardsift.operators.cleaning import COPY_COUNT, deduplicate_with_counts
from cardsift.operators.ordering import cumulative_window
from cardsift.operators.sizing import coalesce_for_sketch
from cardsift.schema import BATCH_DATE, KEY, LABEL, MERCHANT
from cardsift.sources.scratch import materialize

# HyperLogLog sketches with 2^17 registers have a standard error of 0.3%.
_SKETCH_BITS = 17


def _count_rows_where(condition: Column) -> Column:
    """Build an aggregate over ``deduplicate_with_counts`` that counts matching input rows, including duplicates."""
    return coalesce(F.sum(when(condition, col(COPY_COUNT))), lit(0))


def summarize_quality(
    df: DataFrame,
    rules: Sequence[ValidationRule],
    by: Sequence[str] = (),
    key: str | None = None,
) -> DataFrame:
    """Count input rows, duplicates, violations per rule, output rows and removed rows in one scan.

    Duplicates and violations are counted before filtering. They can overlap, so may not sum to ``removed_rows``.
    """
    return deduplicate_with_counts(df, key).groupBy(*by).agg(*quality_measures(rules))


def quality_measures(rules: Sequence[ValidationRule]) -> list[Column]:
    """Return the quality report columns as aggregates over the output of ``deduplicate_with_counts``."""
    total_count = _count_rows_where(lit(True))
    silver_count = count_if(passes_all_rules(rules))
    return [
        total_count.alias("total_rows"),
        (total_count - count("*")).alias("duplicate_rows"),
        *(
            _count_rows_where(is_violated).alias(name)
            for name, is_violated in sorted(violation_conditions(rules).items())
        ),
        silver_count.alias("silver_rows"),
        (total_count - silver_count).alias("removed_rows"),
        try_divide(100 * (total_count - silver_count), total_count).alias(
            "removed_pct"
        ),
    ]


def with_share_of_removed(report_df: DataFrame) -> DataFrame:
    """Add each group's share of all removed rows to a grouped quality report."""
    report_df = materialize(report_df)
    total_removed = report_df.agg(F.sum("removed_rows")).scalar()
    return report_df.withColumn(
        "share_of_removed", try_divide("removed_rows", total_removed)
    )


def count_violations(
    df: DataFrame,
    rules: Sequence[ValidationRule],
    by: Sequence[str],
    label: str = LABEL,
) -> DataFrame:
    """Count rule violations and valid rows. The checks are row-level, so this also works on a stream."""
    is_valid = passes_all_rules(rules)
    conditions = {
        **dict(sorted(violation_conditions(rules).items())),
        "valid_rows": is_valid,
        "valid_frauds": is_valid & (col(label) == 1),
    }
    return (
        df.groupBy(*by)
        .agg(count("*").alias("total_rows"), *conditional_counts(conditions))
        .withColumn(
            "invalid_pct",
            try_divide(100 * (col("total_rows") - col("valid_rows")), "total_rows"),
        )
    )


def count_stages(
    df: DataFrame,
    rules: Sequence[ValidationRule],
    spec: FeatureSpec,
    by: Sequence[str] = (),
    key: str | None = None,
) -> DataFrame:
    """Count rows and frauds at each stage, showing how many feature assembly drops due to missing values."""
    in_silver = passes_all_rules(rules)
    in_gold = in_silver & col("complete")
    is_fraud = col(spec.target) == 1
    stage_conditions = {
        "silver_rows": in_silver,
        "gold_rows": in_gold,
        "silver_frauds": in_silver & is_fraud,
        "gold_frauds": in_gold & is_fraud,
    }
    return (
        deduplicate_with_counts(
            df.withColumn("complete", all_present(spec.features)), key
        )
        .groupBy(*by)
        .agg(
            _count_rows_where(lit(True)).alias("bronze_rows"),
            _count_rows_where(in_silver).alias("valid_rows"),
            *conditional_counts(stage_conditions),
        )
        .withColumn("gold_share", try_divide("gold_rows", "bronze_rows"))
    )


def estimate_distinct_growth(df: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct ID counts, per batch date and cumulatively.

    Row counts growing faster than distinct IDs indicate redelivered data. Only the sketches are shuffled.
    """
    date_window = cumulative_window([], [BATCH_DATE])
    return (
        coalesce_for_sketch(df)
        .groupBy(BATCH_DATE)
        .agg(
            count("*").alias("batch_rows"),
            hll_sketch_agg(KEY, _SKETCH_BITS).alias("txns"),
            hll_sketch_agg(MERCHANT, _SKETCH_BITS).alias("merchants"),
        )
        .select(
            BATCH_DATE,
            "batch_rows",
            F.sum("batch_rows").over(date_window).alias("total_rows"),
            hll_sketch_estimate("txns").alias("batch_txns"),
            hll_sketch_estimate(hll_union_agg("txns").over(date_window)).alias(
                "total_txns"
            ),
            hll_sketch_estimate(hll_union_agg("merchants").over(date_window)).alias(
                "total_merchants"
            ),
        )
    )
