import json
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from cardsift.config import (
    PRODUCTION_PARAMS,
    BoostParams,
    FeatureSpec,
    ModelConfig,
    build_config_document,
)
from cardsift.errors import ConfigError
from cardsift.queries import features, leaderboard
from tests.comparison import assert_same_rows
from tests.datasets import make_txn, write_tables

CONFIG_DOCUMENT = build_config_document(FeatureSpec(), PRODUCTION_PARAMS)


def test_from_tuned_casts_sampling_fraction_to_float_and_estimator_count_to_int():
    params = BoostParams.from_tuned(
        {**CONFIG_DOCUMENT["tuned_params"], "colsample_bytree": 1, "n_estimators": 50.0}
    )
    assert (repr(params.colsample_bytree), repr(params.n_estimators)) == ("1.0", "50")


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"target_column": None}, "column names"),
        ({"preprocessing": {}}, "no features"),
        (
            {"preprocessing": {"scaled_columns": "amount"}},
            "scaled_columns must be of type list",
        ),
        ({"preprocessing": {"scaled_columns": ["fraud_class"]}}, "more than one role"),
        ({"tuned_params": {"n_estimators": "100"}}, "lacks a number"),
        (
            {"tuned_params": {**CONFIG_DOCUMENT["tuned_params"], "subsample": 0}},
            "subsample must lie",
        ),
    ],
)
def test_invalid_configs_are_rejected(changes, message):
    with pytest.raises(ConfigError, match=message):
        ModelConfig.from_document({**CONFIG_DOCUMENT, **changes})


def test_columns_must_exist_and_be_numeric(spark):
    with pytest.raises(ConfigError, match=r"\['b', 'c'\]"):
        FeatureSpec("y", ("A",), ("b", "c")).check_against(
            StructType.fromDDL("y int, a double, b string")
        )


@pytest.fixture(scope="module")
def edge_json_dir(tmp_path_factory):
    """Write synthetic configs with identical scores. Only the last is valid JSON, despite its duplicate key."""
    valid = json.dumps(
        build_config_document(FeatureSpec(), BoostParams(n_estimators=2))
    )
    configs = [
        valid + "] junk",
        valid + " junk",
        '{"note": NaN, ' + valid[1:],
        '{"model": "draft", ' + valid[1:],
    ]
    txns = [*map(make_txn, range(60))]
    return write_tables(
        tmp_path_factory.mktemp("json"),
        card_txns=txns,
        fold_scores=[
            {**row, "model_id": i, "fold": 0, "probability_one": 0.5}
            for row in txns
            for i in range(4)
        ],
        model_configs=[
            {"model_id": i, "config_json": config_json}
            for i, config_json in enumerate(configs)
        ],
    )


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (
            features.config_feature_coverage,
            "status",
            [*((i, "unreadable") for i in range(3)), (3, "ok")],
        ),
        (
            leaderboard.run_record_append,
            "n_estimators",
            [*((i, None) for i in range(3)), (3, 2)],
        ),
        (leaderboard.best_params, "setting_count", [(3, 1)]),
        (leaderboard.selection_summary, "n_samples", [(3, 60)]),
    ],
)
def test_queries_reject_malformed_json_but_accept_duplicate_keys(
    spark, edge_json_dir, query, column, expected
):
    result_df = query(spark, edge_json_dir).withColumnRenamed(
        "tuned_model_id", "model_id"
    )
    assert_same_rows(result_df.select("model_id", column).distinct(), expected)
