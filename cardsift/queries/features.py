"""Feature vectors, robust scaling and the gold layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, lit

from cardsift.config import FeatureSpec
from cardsift.functions.rules import transaction_rules
from cardsift.operators.config_tables import feature_coverage
from cardsift.operators.features import (
    FeatureTransform,
    RobustScale,
    assemble_vector,
    fit_exact,
    fit_interpolated,
)
from cardsift.plans.gold import build_gold, read_gold, split_silver
from cardsift.plans.silver import rebuild_silver
from cardsift.queries.inputs import (
    CLEAN_TXNS_SQL,
    FEATURE_LIST_SQL,
    IS_COMPLETE_SQL,
    FEATURE_SPEC,
    clean_txns,
    distinct_pending_txns,
    save_production_config,
)
from cardsift.schema import AMOUNT, FEATURES, KEY, LABEL, SPLIT, VECTOR
from cardsift.sources.artifacts import load_transform, save_transform
from cardsift.sources.configs import load_config
from cardsift.sources.scratch import new_scratch_path
from cardsift.sources.tables import read_table, table_path


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the cleaned history and return each silver row with its split and feature vector, if any."""
    work_dir = new_scratch_path(spark, "gold")
    silver_path = f"{work_dir}/silver"
    gold_path = f"{work_dir}/gold"
    config = load_config(spark, save_production_config(spark, work_dir))
    rebuild_silver(
        spark, table_path(data_dir, "card_txns"), silver_path, transaction_rules()
    )
    build_gold(spark, config, silver_path, gold_path, f"{work_dir}/transform")

    gold_df, transform = read_gold(spark, gold_path)
    common_cols = (KEY, SPLIT, LABEL, AMOUNT)
    accepted_df = gold_df.select(
        *common_cols,
        lit(True).alias("in_gold"),
        element_at(VECTOR, -1).alias("amount_scaled"),
        VECTOR,
    )
    rejected_df = split_silver(spark, config, silver_path).filter(~transform.accepts())
    return accepted_df.unionByName(
        rejected_df.select(*common_cols, lit(False).alias("in_gold")),
        allowMissingColumns=True,
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and unscaled feature vector of each transaction with no missing features."""
    txns_df = clean_txns(spark, data_dir)
    return assemble_vector(
        txns_df, FeatureSpec.infer(txns_df.schema, scaled=()).features
    ).select(KEY, LABEL, VECTOR)


ASSEMBLE_FEATURES_SQL = f"""
SELECT txn_id, fraud_class, [{FEATURE_LIST_SQL}] AS features FROM {CLEAN_TXNS_SQL} WHERE {IS_COMPLETE_SQL}"""


def robust_scale_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale three columns of the pending batch using the history's exact medians and interquartile ranges."""
    spec = FeatureSpec(scaled=(AMOUNT, "elapsed_s", "v28"), passthrough=())
    transform = fit_exact(clean_txns(spark, data_dir), spec)
    scaled_cols = (
        transform.scaled(name).alias(f"{name}_scaled") for name in spec.scaled
    )
    return (
        distinct_pending_txns(spark, data_dir)
        .filter(transform.accepts())
        .select(KEY, *scaled_cols)
    )


_HAS_SCALED_COLUMNS_SQL = "NOT (isnan(amount) OR isnan(elapsed_s) OR isnan(v28))"
ROBUST_SCALE_EXACT_SQL = f"""
WITH quartiles AS (
    SELECT name, quantile_disc(value, [0.25, 0.5, 0.75]) AS q
    FROM (UNPIVOT (FROM {CLEAN_TXNS_SQL} WHERE {_HAS_SCALED_COLUMNS_SQL}) ON amount, elapsed_s, v28) GROUP BY name),
scaled AS (
    SELECT txn_id, name, CASE WHEN q[3] = q[1] THEN 0 ELSE (value - q[2]) / (q[3] - q[1]) END AS value
    FROM (UNPIVOT (FROM pending_txns WHERE {_HAS_SCALED_COLUMNS_SQL}) ON amount, elapsed_s, v28)
    JOIN quartiles USING (name))
SELECT txn_id, max(value) FILTER (name = 'amount') AS amount_scaled,
       max(value) FILTER (name = 'elapsed_s') AS elapsed_s_scaled, max(value) FILTER (name = 'v28') AS v28_scaled
FROM scaled GROUP BY txn_id"""


def robust_scale_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean rows with the amount scaled using interpolated quartiles, followed by the unscaled features."""
    txns_df = clean_txns(spark, data_dir)
    amount_scaled = (
        fit_interpolated(txns_df, FEATURE_SPEC).scaled(AMOUNT).alias("amount_scaled")
    )
    return txns_df.select(KEY, amount_scaled, *FEATURE_SPEC.passthrough, LABEL)


ROBUST_SCALE_INTERPOLATED_SQL = f"""
SELECT txn_id, coalesce((amount - q[2]) / coalesce(nullif(q[3] - q[1], 0), 1), 'NaN'::DOUBLE) AS amount_scaled,
       {", ".join(FEATURE_SPEC.passthrough)}, fraud_class
FROM (SELECT *, (SELECT quantile_cont(amount, [0.25, 0.5, 0.75]) FROM {CLEAN_TXNS_SQL} WHERE isfinite(amount)) AS q
      FROM {CLEAN_TXNS_SQL})"""


def saved_transform_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature transform on the history, save and reload it, then apply it to the pending batch."""
    transform_path = new_scratch_path(spark, "transform")
    save_transform(
        spark,
        transform_path,
        FeatureTransform.fit(clean_txns(spark, data_dir), FEATURE_SPEC),
    )
    transform = load_transform(spark, transform_path)
    scale = transform.scales.get(AMOUNT, RobustScale(0.0, 0.0))
    return transform.apply(distinct_pending_txns(spark, data_dir)).select(
        KEY,
        AMOUNT,
        lit(scale.median).alias("amount_median"),
        lit(scale.iqr).alias("amount_iqr"),
        VECTOR,
    )


def config_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored config against the silver columns and count its usable training rows and fraud cases."""
    configs_df = read_table(spark, data_dir, "model_configs")
    return feature_coverage(configs_df, clean_txns(spark, data_dir), [*FEATURES, LABEL])


_PRESENT_COLUMNS_SQL = ", ".join(
    f"CASE WHEN NOT isnan({name}) THEN '{name}' END" for name in (*FEATURES, LABEL)
)
CONFIG_FEATURE_COVERAGE_SQL = f"""
WITH parsed AS (
    SELECT model_id, try_cast(config_json AS JSON) AS config,
           coalesce(try_cast(config -> '$.preprocessing.passthrough_columns' AS VARCHAR[]), [])
               || coalesce(try_cast(config -> '$.preprocessing.scaled_columns' AS VARCHAR[]), []) AS features,
           list_append(features, config ->> 'target_column') AS roles
    FROM model_configs),
checked AS (
    SELECT model_id, features,
           CASE WHEN json_type(config) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN json_type(config, 'target_column') IS DISTINCT FROM 'VARCHAR' THEN 'no_target'
                WHEN len(features) = 0 THEN 'no_features'
                WHEN len([name FOR name IN roles IF name IN {[*FEATURES, LABEL]}]) < len(roles) THEN 'unknown_column'
                WHEN list_unique(roles) < len(roles) THEN 'repeated_column' ELSE 'ok' END AS status
    FROM parsed),
counted AS (
    SELECT model_id, len(features)::INTEGER AS feature_count, count(fraud_class) AS usable_rows,
           count(*) FILTER (fraud_class = 1) AS usable_frauds
    FROM checked
    LEFT JOIN (SELECT fraud_class, [{_PRESENT_COLUMNS_SQL}] AS present FROM {CLEAN_TXNS_SQL})
        ON list_has_all(present, features)
    WHERE status = 'ok' GROUP BY model_id, features)
SELECT model_id, status, feature_count, usable_rows, usable_frauds FROM checked LEFT JOIN counted USING (model_id)"""
