"""Operators on a table of stored configs: ``(model_id, model_name, config_json)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    size,
    sort_array,
    split,
    when,
)

from cardsift.config import TUNED_PARAMS
from cardsift.functions.json_fields import (
    get_string_array,
    get_number,
    parse_object,
    get_string,
)
from cardsift.functions.values import all_of, as_double, first_match, is_present
from cardsift.schema import LABEL, MODEL_ID


def parse_configs(configs: DataFrame) -> DataFrame:
    """Add the parsed ``config``, its tuned parameters and its column roles. Unparseable fields are null or empty."""
    config = col("config")
    return configs.withColumn("config", parse_object(col("config_json"))).withColumns(
        {
            **{
                name: get_number(config, f"$.tuned_params.{name}", dtype)
                for name, dtype in TUNED_PARAMS.items()
            },
            "target_column": get_string(config, "$.target_column"),
            "scaled_columns": get_string_array(
                config, "$.preprocessing.scaled_columns"
            ),
            "passthrough_columns": get_string_array(
                config, "$.preprocessing.passthrough_columns"
            ),
        }
    )


def get_tuned_configs(configs: DataFrame) -> DataFrame:
    """Return the parsed configs that have a numeric value for every tuned parameter."""
    return parse_configs(configs).filter(
        all_of(col(name).isNotNull() for name in TUNED_PARAMS)
    )


def validate_roles(configs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Validate each config against ``columns``, returning its ``status`` and, if ``ok``, its sorted ``features``."""
    features = concat("passthrough_columns", "scaled_columns")
    referenced_cols = array_append(features, col("target_column"))
    status = first_match(
        {
            "unreadable": col("config").isNull(),
            "no_target": col("target_column").isNull(),
            "no_features": size(features) == 0,
            "unknown_column": size(array_except(referenced_cols, lit(list(columns))))
            > 0,
            "repeated_column": size(array_distinct(referenced_cols))
            < size(referenced_cols),
            "ok": lit(True),
        }
    )
    return (
        parse_configs(configs)
        .withColumn("status", status)
        .select(
            MODEL_ID,
            "status",
            when(col("status") == "ok", sort_array(features)).alias("features"),
        )
    )


def feature_coverage(
    configs: DataFrame, df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Validate each config, and count the rows and frauds that have all of its features.

    The data is scanned once and grouped by missing-value pattern. Each pattern's counts are added to the feature
    sets that use none of its missing columns. The number of sets is bounded by the number of hand-written configs.
    """
    validated_df = validate_roles(configs, columns)
    feature_sets = validated_df.agg(collect_set("features")).scalar()
    missing_cols = concat_ws(
        ",", *(when(~is_present(as_double(name)), name) for name in columns)
    )
    complete_sets = F.filter(
        "feature_sets",
        lambda features: ~arrays_overlap(features, split("missing", ",")),
    )
    coverage_df = (
        df.groupBy(missing_cols.alias("missing"))
        .agg(count("*").alias("rows"), count_if(col(label) == 1).alias("frauds"))
        .withColumn("feature_sets", feature_sets)
        .withColumn("features", explode(complete_sets))
        .groupBy("features")
        .agg(F.sum("rows").alias("usable_rows"), F.sum("frauds").alias("usable_frauds"))
    )
    zero_if_valid = when(col("status") == "ok", 0)
    return validated_df.join(coverage_df, "features", "left").select(
        MODEL_ID,
        "status",
        array_size("features").alias("feature_count"),
        coalesce("usable_rows", zero_if_valid).alias("usable_rows"),
        coalesce("usable_frauds", zero_if_valid).alias("usable_frauds"),
    )
