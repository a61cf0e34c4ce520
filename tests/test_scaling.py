"""Test that query plans avoid unnecessary scans and shuffles and distribute hot keys across tasks."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, spark_partition_id

from cardsift.functions.rules import transaction_rules
from cardsift.operators.cleaning import deduplicate, get_rejected_rows
from cardsift.operators.curves import threshold_table
from cardsift.operators.merging import get_latest_versions, find_matching_rows
from cardsift.operators.sampling import assign_folds, select_sample_rows, split_randomly
from cardsift.queries import evaluation, sampling, silver
from cardsift.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing, which small test data would trigger."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def get_max_partition_fraction(df) -> float:
    row_count_expr = count_if(F.hash(*df.columns) != 0)
    partition_sizes = [
        size
        for _, size in df.groupBy(spark_partition_id()).agg(row_count_expr).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (silver.quality_report, "txn_id,amount,fraud_class"),
        (sampling.stratified_folds, "txn_id,amount,fraud_class"),
        (evaluation.roc_curve, "fraud_class,probability_one"),
        (
            evaluation.metrics_by_merchant,
            "merchant_id,fraud_class,prediction,probability_one",
        ),
    ],
)
def test_query_uses_single_scan_with_column_pruning(
    spark, sample_dir, plan_of, query, columns
):
    plan = re.sub(r"#\d+L?", "", plan_of(query(spark, sample_dir)))
    assert re.findall(r"FileScan parquet \[(.*?)\]", plan) == [columns]


def test_rank_limits_apply_before_shuffle(spark, odd_dir, plan_of):
    for df in (
        evaluation.daily_top_alerts(spark, odd_dir),
        get_latest_versions(read_table(spark, odd_dir, "txn_feed")),
    ):
        assert re.search("WindowGroupLimit.*Partial", plan_of(df))


def test_deduplicate_by_key_drops_duplicates_before_shuffle_without_aggregation(
    spark, plan_of
):
    df = spark.range(60).selectExpr(
        "nullif(id % 3, 0) txn_id", "double(nullif(id % 3, 1)) amount"
    )
    deduplicated_df = deduplicate(df, "txn_id")
    plan = plan_of(deduplicated_df)
    assert re.search("WindowGroupLimit.*Partial", plan) and "Aggregate" not in plan
    assert deduplicated_df.orderBy("txn_id").collect() == [
        (None, 0.0),
        (1, None),
        (2, 2.0),
    ]


def test_splitting_sampling_and_matching_do_not_shuffle_wide_rows(
    spark, odd_dir, plan_of, as_if_large
):
    txns_df = read_table(spark, odd_dir, "card_txns")
    sample_df = select_sample_rows(
        txns_df, "fraud_class", test_share=0.2, sample_share=0.1, min_rows=5, seed=1
    )
    matched_df = find_matching_rows(
        txns_df, read_table(spark, odd_dir, "txn_feed"), ["txn_id"]
    )
    for df in (split_randomly(txns_df), sample_df, matched_df):
        assert "Exchange hashpartitioning" not in plan_of(df)


def test_ranking_is_distributed_across_tasks_for_skewed_class_or_model(
    spark, as_if_large
):
    df = spark.range(40_000).selectExpr(
        "id txn_id",
        "int(id % 100 = 0) fraud_class",
        "1 model_id",
        "pow(id / 40000, 20) probability_one",
    )
    assert get_max_partition_fraction(assign_folds(df)) < 0.3
    assert get_max_partition_fraction(threshold_table(df, ["model_id"])) < 0.3


def test_quarantining_duplicates_of_one_row_is_distributed_across_tasks(
    spark, as_if_large
):
    duplicates_df = spark.range(40_000).selectExpr(
        "1 txn_id", "5d amount", "0 fraud_class"
    )
    assert (
        get_max_partition_fraction(
            get_rejected_rows(duplicates_df, transaction_rules(), copies_per_chunk=500)
        )
        < 0.3
    )
