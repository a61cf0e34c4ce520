"""Training set preparation. Feature scaling and class counts are computed from the training rows only."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, posexplode

from cardsift.config import FeatureSpec
from cardsift.functions.values import conditional_counts
from cardsift.operators.features import FeatureTransform, scaler_quartiles
from cardsift.operators.sizing import coalesce_for_sketch
from cardsift.operators.weights import ClassCounts, class_conditions
from cardsift.schema import KEY, LABEL, VECTOR

_ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class TrainingSet:
    """Rows of ``(txn_id, fraud_class, features)``, their class counts, and the transform that produced them.

    ``is_laid_out`` indicates that the rows come from a materialized result of ``repartition_deterministically``.
    """

    rows: DataFrame
    counts: ClassCounts
    transform: FeatureTransform
    is_laid_out: bool = False


def repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort so the layout depends only on the row IDs and count, since MLlib samples by position."""
    return df.repartition(
        max(1, math.ceil(row_count / _ROWS_PER_PARTITION)), KEY
    ).sortWithinPartitions(KEY)


def select_training_columns(features_df: DataFrame, target: str) -> DataFrame:
    return features_df.select(KEY, col(target).cast("int").alias(LABEL), VECTOR)


def prepare_training_sets(
    df: DataFrame, spec: FeatureSpec, conditions: Sequence[Column]
) -> list[TrainingSet]:
    """Build one training set per filter condition (e.g. all folds but the third), fitting all scalers in one pass.

    Every row must have all features and a label of 0 or 1. Learners rescan ``df``, so it should be materialized.
    """
    spec.check_against(df.schema)
    stats_df = (
        coalesce_for_sketch(df)
        .select(
            spec.target,
            *spec.scaled,
            posexplode(array(*conditions)).alias("set_no", "is_member"),
        )
        .filter("is_member")
        .groupBy("set_no")
        .agg(
            scaler_quartiles(spec).alias("quartiles"),
            *conditional_counts(class_conditions(spec.target)),
        )
    )
    stats_by_set = {row.set_no: row for row in stats_df.collect()}
    datasets = []
    for set_idx, condition in enumerate(conditions):
        counts = ClassCounts(0, 0)
        transform = FeatureTransform(spec, {})
        if row := stats_by_set.get(set_idx):
            counts = ClassCounts(row.normal_count, row.fraud_count)
            transform = FeatureTransform.from_quartiles(
                spec, row.quartiles
            ).keeping_flat_columns()
        features_df = df.filter(condition).withColumn(VECTOR, transform.vector())
        datasets.append(
            TrainingSet(
                select_training_columns(features_df, spec.target), counts, transform
            )
        )
    return datasets
