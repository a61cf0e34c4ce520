"""Shared input DataFrames for the queries, and their DuckDB SQL equivalents.

In ``card_txns``, ``pending_txns`` and ``scored_txns``, rows with the same id are exact duplicates, so they are
deduplicated by id.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsift.config import PRODUCTION_PARAMS, FeatureSpec, build_config_document
from cardsift.functions.rules import transaction_rules
from cardsift.functions.values import all_finite, all_present
from cardsift.operators.cleaning import clean, deduplicate
from cardsift.schema import FEATURES, KEY
from cardsift.sources.configs import save_config
from cardsift.sources.tables import read_table

FEATURE_SPEC = FeatureSpec()


def clean_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated historical transactions."""
    return clean(read_table(spark, data_dir, "card_txns"), transaction_rules(), KEY)


def complete_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean transactions with no null or NaN features, as required by tree models."""
    return clean(
        read_table(spark, data_dir, "card_txns").filter(all_present(FEATURES)),
        transaction_rules(),
        KEY,
    )


def finite_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean transactions whose features are all finite, suitable for any estimator."""
    return clean(
        read_table(spark, data_dir, "card_txns").filter(all_finite(FEATURES)),
        transaction_rules(),
        KEY,
    )


def distinct_pending_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate(read_table(spark, data_dir, "pending_txns"), KEY)


def save_production_config(spark: SparkSession, work_dir: str) -> str:
    """Write the production config as a JSON file for the jobs to read, and return its path."""
    return save_config(
        spark,
        f"{work_dir}/config",
        build_config_document(FEATURE_SPEC, PRODUCTION_PARAMS),
    )


FEATURE_LIST_SQL = ", ".join(FEATURES)
IS_VALID_SQL = (
    "coalesce((amount >= 0 OR isnan(amount)) AND fraud_class IN (0, 1), false)"
)
IS_COMPLETE_SQL = " AND ".join(
    f"coalesce(NOT isnan({name}), false)" for name in FEATURES
)
IS_FINITE_SQL = " AND ".join(f"isfinite({name})" for name in FEATURES)
IS_USABLE_SCORE_SQL = (
    "coalesce(fraud_class IN (0, 1) AND probability_one BETWEEN 0 AND 1, false)"
)
CLEAN_TXNS_SQL = f"(SELECT DISTINCT * FROM card_txns WHERE {IS_VALID_SQL})"

CONFUSION_SQL = """
    count(*) FILTER (fraud_class = 1 AND prediction = 1) AS true_positive,
    count(*) FILTER (fraud_class = 0 AND prediction = 1) AS false_positive,
    count(*) FILTER (fraud_class = 0 AND prediction = 0) AS true_negative,
    count(*) FILTER (fraud_class = 1 AND prediction = 0) AS false_negative,
    coalesce(true_positive / nullif(true_positive + false_positive, 0), 0) AS "precision",
    coalesce(true_positive / nullif(true_positive + false_negative, 0), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score"""


def rank_sum_auc_sql(
    relation: str, group_by: str, score_col: str = "probability_one"
) -> str:
    """Build a subquery that computes ROC AUC per group using the rank-sum formula."""
    return f"""(
    SELECT {group_by}, count(*) FILTER (fraud_class = 1) AS fraud_count, count(*) FILTER (fraud_class = 0) AS normal_count,
           (sum(mid_rank) FILTER (fraud_class = 1) - fraud_count * (fraud_count + 1) / 2)
               / nullif(fraud_count * normal_count, 0) AS roc_auc
    FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
          FROM {relation} WINDOW rising AS (PARTITION BY {group_by} ORDER BY {score_col}))
    GROUP BY {group_by})"""
