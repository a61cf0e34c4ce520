"""Feature profiling queries for exploratory analysis before training."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.rules import amount_rules
from cardsift.operators import profiling
from cardsift.operators.cleaning import clean
from cardsift.operators.quantiles import cumulative_quartiles
from cardsift.queries.inputs import (
    CLEAN_TXNS_SQL,
    FEATURE_LIST_SQL,
    IS_FINITE_SQL,
    clean_txns,
    finite_txns,
    rank_sum_auc_sql,
)
from cardsift.schema import AMOUNT, BATCH_DATE, FEATURES, KEY, LABEL
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_table

_FEATURES_SQL = f"(SELECT unnest({list(FEATURES)}) AS feature, unnest(range({len(FEATURES)})) AS feature_no)"
_UNPIVOT_FEATURES_SQL = (
    f"unnest({list(FEATURES)}) AS feature, unnest([{FEATURE_LIST_SQL}]) AS value"
)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing value counts, range, mean and standard deviation for each raw feature."""
    return profiling.profile_features(
        read_table(spark, data_dir, "card_txns"), FEATURES
    )


FEATURE_PROFILE_SQL = f"""
SELECT feature, count(txn_id) - count(value) AS null_count, count(value) - count(finite) AS non_finite_count,
       count(finite) AS value_count, count(*) FILTER (finite = 0) AS zero_count,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value, stddev_samp(finite) AS std_dev
FROM {_FEATURES_SQL}
LEFT JOIN (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite
           FROM (SELECT txn_id, {_UNPIVOT_FEATURES_SQL} FROM card_txns)) USING (feature)
GROUP BY feature"""


def robust_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and interquartile range of every feature, so any of them can be scaled."""
    return profiling.scaler_statistics(clean_txns(spark, data_dir), FEATURES)


def scaler_refresh_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative amount quartiles by batch date to track changes in the scaler statistics."""
    return cumulative_quartiles(clean_txns(spark, data_dir), AMOUNT, BATCH_DATE)


def feature_quartiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and outlier counts per feature and class."""
    return profiling.box_statistics(materialize(clean_txns(spark, data_dir)), FEATURES)


FEATURE_QUARTILES_BY_CLASS_SQL = f"""
WITH cells AS (FROM (SELECT fraud_class, {_UNPIVOT_FEATURES_SQL} FROM {CLEAN_TXNS_SQL}) WHERE isfinite(value)),
quartiles AS (
    SELECT feature, fraud_class, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.5) AS median,
           quantile_disc(value, 0.75) AS q3
    FROM cells GROUP BY ALL)
SELECT feature, fraud_class, count(*) AS value_count, q1, median, q3,
       count(*) FILTER (value < q1 - 1.5 * (q3 - q1)) AS low_outliers,
       count(*) FILTER (value > q3 + 1.5 * (q3 - q1)) AS high_outliers
FROM cells JOIN quartiles USING (feature, fraud_class) GROUP BY ALL"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among all features and the label."""
    return profiling.correlations(
        materialize(finite_txns(spark, data_dir)), [*FEATURES, LABEL]
    )


FEATURE_CORRELATIONS_SQL = f"""
WITH names AS (SELECT unnest({[*FEATURES, LABEL]}) AS name, unnest(range(1, {len(FEATURES) + 2})) AS place),
vectors AS (SELECT [{FEATURE_LIST_SQL}, fraud_class] AS cells FROM {CLEAN_TXNS_SQL} WHERE {IS_FINITE_SQL})
SELECT a.name AS column_a, b.name AS column_b, count(cells) AS row_count,
       nullif(corr(cells[a.place], cells[b.place]), 'NaN'::DOUBLE) AS correlation
FROM names a JOIN names b ON a.place < b.place LEFT JOIN vectors ON true
GROUP BY a.name, b.name"""


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by how well they separate the classes, measured by univariate ROC AUC."""
    ranking_df = profiling.rank_features_by_auc(
        materialize(clean_txns(spark, data_dir)), FEATURES
    )
    return ranking_df.select(
        "feature", "fraud_count", "normal_count", "roc_auc", "strength", "feature_rank"
    )


FEATURE_AUC_RANKING_SQL = f"""
WITH cells AS (FROM (SELECT fraud_class, {_UNPIVOT_FEATURES_SQL} FROM {CLEAN_TXNS_SQL}) WHERE NOT isnan(value))
SELECT feature, coalesce(fraud_count, 0) AS fraud_count, coalesce(normal_count, 0) AS normal_count, roc_auc,
       greatest(roc_auc, 1 - roc_auc) AS strength,
       row_number() OVER (ORDER BY round(strength, 9) DESC NULLS LAST, feature_no)::INTEGER AS feature_rank
FROM {_FEATURES_SQL} LEFT JOIN {rank_sum_auc_sql("cells", "feature", "value")} USING (feature)"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift as the Kolmogorov-Smirnov distance between training history and pending batch."""
    pending_df = clean(read_table(spark, data_dir, "pending_txns"), amount_rules(), KEY)
    return profiling.compute_ks_drift(
        materialize(clean_txns(spark, data_dir)), materialize(pending_df), FEATURES
    )


FEATURE_DRIFT_SQL = f"""
WITH cells AS (
    SELECT true AS is_old, {_UNPIVOT_FEATURES_SQL} FROM {CLEAN_TXNS_SQL}
    UNION ALL
    SELECT false, {_UNPIVOT_FEATURES_SQL} FROM (SELECT DISTINCT * FROM pending_txns WHERE amount >= 0 OR isnan(amount))),
gaps AS (
    SELECT feature, is_old,
           count(*) FILTER (is_old) OVER rising / nullif(count(*) FILTER (is_old) OVER whole, 0)
           - count(*) FILTER (NOT is_old) OVER rising / nullif(count(*) FILTER (NOT is_old) OVER whole, 0) AS gap
    FROM cells WHERE NOT isnan(value)
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY value))
SELECT feature, count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count,
       max(abs(gap)) AS ks_distance
FROM {_FEATURES_SQL} LEFT JOIN gaps USING (feature) GROUP BY feature"""


def fraud_rate_by_hour_and_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by hour of day and amount bucket."""
    return profiling.fraud_by_hour_and_amount(clean_txns(spark, data_dir))


FRAUD_RATE_BY_HOUR_AND_AMOUNT_SQL = f"""
SELECT coalesce(hour(txn_at), -1)::INTEGER AS hour_of_day,
       CASE WHEN isnan(amount) THEN -1 WHEN amount >= 10000 THEN 10000 WHEN amount >= 1000 THEN 1000
            WHEN amount >= 100 THEN 100 WHEN amount >= 10 THEN 10 WHEN amount >= 1 THEN 1 ELSE 0 END AS amount_from,
       count(*) AS row_count, count(*) FILTER (fraud_class = 1) AS fraud_count, avg(fraud_class) AS fraud_ratio,
       coalesce(sum(amount) FILTER (fraud_class = 1 AND isfinite(amount)), 0) AS fraud_amount
FROM {CLEAN_TXNS_SQL} GROUP BY ALL"""
