"""Class balance, class weights, train/test splits, sampling and cross-validation folds for clean transactions."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators.sampling import (
    assign_folds,
    sample_stratified,
    split_randomly,
    split_stratified,
)
from cardsift.operators.weights import summarize_class_balance, with_class_weights
from cardsift.queries.inputs import CLEAN_TXNS_SQL, clean_txns
from cardsift.schema import BATCH_DATE, FOLD, KEY, LABEL, SPLIT


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_txns(spark, data_dir).select(KEY, LABEL)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class counts and fraud rate in silver, and the positive class weight that balances the classes."""
    return summarize_class_balance(_read_labels(spark, data_dir))


CLASS_BALANCE_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (fraud_class = 1) AS fraud_count,
       count(*) FILTER (fraud_class = 0) AS normal_count,
       fraud_count / nullif(total_rows, 0) AS fraud_ratio, normal_count / nullif(fraud_count, 0) AS scale_pos_weight
FROM {CLEAN_TXNS_SQL}"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's training weight under the ratio and balanced weighting schemes."""
    return with_class_weights(_read_labels(spark, data_dir))


CLASS_WEIGHTS_SQL = f"""
SELECT txn_id, fraud_class,
       CASE WHEN fraud_class = 0 THEN 1 ELSE sum(1 - fraud_class) OVER () / count(*) OVER own END AS ratio_weight,
       count(*) OVER () / (2 * count(*) OVER own) AS balanced_weight
FROM {CLEAN_TXNS_SQL} WINDOW own AS (PARTITION BY fraud_class)"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reproducible, unstratified 80/20 train/test split used in production."""
    return split_randomly(clean_txns(spark, data_dir).select(KEY, BATCH_DATE, LABEL))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified train/test split that holds out exactly 20% of each class."""
    return split_stratified(_read_labels(spark, data_dir)).select(
        KEY, LABEL, SPLIT, "class_rows", "class_test_rows"
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows into a stratified holdout, a stratified 10% tuning sample of the other rows, and the remainder."""
    return sample_stratified(_read_labels(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to five shuffled cross-validation folds, stratified by label."""
    return assign_folds(_read_labels(spark, data_dir)).select(
        KEY, LABEL, FOLD, "class_rows"
    )
