"""Check report queries against hand-calculated results on small synthetic datasets."""

import math
from datetime import date, datetime

import pytest

from cardsift.queries import (
    bronze,
    evaluation,
    features,
    leaderboard,
    profiling,
    silver,
)
from cardsift.schema import CSV_SCHEMA
from tests.comparison import assert_same_rows
from tests.datasets import CSV_HEADER, INF, NAN, day, make_txn, write_tables


def make_rows(columns: str, *rows: tuple, base: dict | None = None) -> list[dict]:
    return [
        {**(base or {}), **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def make_timestamp(hour_offset: int) -> datetime:
    return datetime(2025, 3, 3 + hour_offset // 24, hour_offset % 24)


# Six valid transactions (2 duplicates 1 under a different ID), then an exact duplicate of 1, a negative amount and a null class.
HISTORY_TXNS = make_rows(
    "txn_id merchant_id txn_at batch_date v1 amount fraud_class",
    (1, 10, make_timestamp(9), day(2), 1.0, 5.0, 0),
    (2, 10, make_timestamp(9), day(1), 1.0, 5.0, 0),
    (3, 10, make_timestamp(9), day(1), 2.0, 9.0, 1),
    (4, 20, make_timestamp(23), day(1), 2.0, 100.0, 0),
    (5, 20, None, day(1), 50.0, 0.0, 0),
    (6, None, make_timestamp(23), day(1), None, NAN, 1),
    (1, 10, make_timestamp(9), day(2), 1.0, 5.0, 0),
    (7, 20, make_timestamp(0), day(1), INF, -1.0, 0),
    (8, 20, make_timestamp(0), day(1), 0.0, 3.0, None),
    base=make_txn(0),
)
PENDING_TXNS = make_rows(
    "txn_id v1 amount",
    (1, 2.0, 1.0),
    (2, 60.0, 1.0),
    (2, 60.0, 1.0),
    (3, 0.0, -1.0),
    base=make_txn(0),
)
LOGGED_PREDICTIONS = make_rows(
    "txn_id txn_at probability_one fraud_class",
    *[
        (1, make_timestamp(1), 0.9, 1),
        (3, make_timestamp(2), 0.6, 1),
        (2, make_timestamp(3), 0.6, 0),
        (4, make_timestamp(25), 0.1, 0),
    ],
    *[(5, make_timestamp(4), NAN, 1), (6, make_timestamp(5), 0.7, None)],
    base=make_txn(0),
)
CSV_LINES = make_rows(
    "file_id line_no line_text",
    *[
        (1, 1, '"Id",amount,note'),
        (1, 2, "1,2,3"),
        (1, 3, "3000000000,2.5,n/a,extra"),
        (1, 4, "  "),
        (1, 5, ""),
    ],
    *[
        (2, 7, ",".join(reversed(CSV_SCHEMA.names))),
        (3, 0, CSV_HEADER),
        (4, 0, "a,b"),
        (4, 1, "-7,3000000000"),
    ],
)
MODEL_CONFIGS = make_rows(
    "model_id model_name config_json",
    (
        1,
        "Other",
        '{"target_column": "fraud_class", "preprocessing": {"scaled_columns": ["v1", "v2"]}}',
    ),
    (
        2,
        "Boosted Trees",
        '{"target_column": "fraud_class", "preprocessing": {"passthrough_columns": ["V1"]}}',
    ),
    (3, "Boosted Trees", '{"target_column": "fraud_class"}'),
)
FOLD_SCORES = make_rows(
    "model_id fold txn_id fraud_class probability_one",
    *[
        (1, 0, 1, 1, 0.9),
        (1, 0, 2, 0, 0.1),
        (2, 0, 1, 1, 0.9),
        (2, 0, 2, 0, 0.6),
        (2, 1, 3, 1, 0.2),
        (2, 1, 4, 0, 0.2),
    ],
)
COLUMNS_EXCEPT_AMOUNT = ",".join(name for name in CSV_SCHEMA.names if name != "amount")

# Maps each query to (filter condition, selected columns, expected rows).
EXAMPLES = {
    bronze.csv_type_inference: (
        "file_id IN (1, 4)",
        "column_name inferred_type value_count non_numeric",
        [("Id", "string", 3, 1), ("amount", "double", 2, 0), ("note", "string", 2, 1)]
        + [("a", "int", 1, 0), ("b", "bigint", 1, 0)],
    ),
    bronze.csv_header_check: (
        "file_id < 4",
        "column_count data_lines missing_columns unknown_columns accepted reordered",
        [
            (3, 2, COLUMNS_EXCEPT_AMOUNT, "Id,note", False, False),
            (33, 0, "", "", True, True),
            (33, 0, "", "", True, False),
        ],
    ),
    silver.dedup_by_content: (
        "true",
        "txn_id batch_date row_count id_count",
        [(2, day(1), 3, 2), *((txn_id, day(1), 1, 1) for txn_id in range(3, 9))],
    ),
    silver.quality_by_merchant: (
        "true",
        "merchant_id total_rows duplicate_rows invalid_amount null_class silver_rows removed_pct share_of_removed",
        [
            (10, 4, 1, 0, 0, 3, 25.0, 1 / 3),
            (20, 4, 0, 1, 1, 2, 50.0, 2 / 3),
            (None, 1, 0, 0, 0, 1, 0.0, 0.0),
        ],
    ),
    features.config_feature_coverage: (
        "true",
        "model_id status feature_count usable_rows usable_frauds",
        [
            (1, "ok", 2, 5, 1),
            (2, "unknown_column", None, None, None),
            (3, "no_features", None, None, None),
        ],
    ),
    profiling.feature_profile: (
        "feature = 'v1'",
        "null_count non_finite_count value_count zero_count min_value max_value mean_value std_dev",
        [(1, 1, 7, 1, 0.0, 50.0, 57 / 7, math.sqrt((2511 - 57**2 / 7) / 6))],
    ),
    profiling.feature_drift: (
        "feature = 'v1'",
        "old_count new_count ks_distance",
        [(5, 2, 0.5)],
    ),
    profiling.feature_quartiles_by_class: (
        "feature = 'v1'",
        "fraud_class value_count q1 median q3 low_outliers high_outliers",
        [(0, 4, 1.0, 1.0, 2.0, 0, 1), (1, 1, 2.0, 2.0, 2.0, 0, 0)],
    ),
    profiling.feature_auc_ranking: (
        "feature_rank <= 3",
        "feature fraud_count normal_count roc_auc feature_rank",
        [
            ("amount", 1, 4, 0.75, 1),
            ("v1", 1, 4, 0.625, 2),
            ("elapsed_s", 2, 4, 0.5, 3),
        ],
    ),
    profiling.fraud_rate_by_hour_and_amount: (
        "true",
        "hour_of_day amount_from row_count fraud_ratio fraud_amount",
        [
            (9, 1, 3, 1 / 3, 9.0),
            (23, 100, 1, 0.0, 0.0),
            (-1, 0, 1, 0.0, 0.0),
            (23, -1, 1, 1.0, 0.0),
        ],
    ),
    evaluation.score_decile_lift: (
        "true",
        "decile row_count fraud_count mean_score lift cumulative_recall",
        [(1, 1, 1, 0.9, 2.0, 0.5), (3, 2, 1, 0.6, 1.0, 1.0), (8, 1, 0, 0.1, 0.0, 1.0)],
    ),
    evaluation.daily_top_alerts: (
        "true",
        "txn_date alert_rank txn_id frauds_so_far",
        [
            (date(2025, 3, 3), *alert)
            for alert in ((1, 1, 1), (2, 6, 1), (3, 2, 1), (4, 3, 2))
        ]
        + [(date(2025, 3, 4), 1, 4, 0)],
    ),
    leaderboard.model_lookup: (
        "true",
        "model_id model_rank fold_count roc_auc precision recall f1_score",
        [(2, 2, 2, 0.75, 0.25, 0.5, 1 / 3)],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    tables = {
        "card_txns": HISTORY_TXNS,
        "pending_txns": PENDING_TXNS,
        "scored_txns": LOGGED_PREDICTIONS,
        "txn_csv_lines": CSV_LINES,
    }
    return write_tables(
        tmp_path_factory.mktemp("examples"),
        **tables,
        model_configs=MODEL_CONFIGS,
        fold_scores=FOLD_SCORES,
    )


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_matches_hand_calculated_results(spark, example_dir, query):
    condition, columns, expected = EXAMPLES[query]
    assert_same_rows(
        query(spark, example_dir).filter(condition).select(*columns.split()), expected
    )
