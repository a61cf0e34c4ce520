import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from cardsift.errors import MissingClassError
from cardsift.operators.sampling import (
    assign_folds,
    select_sample_rows,
    sample_stratified,
    split_randomly,
    split_stratified,
    ensure_key,
)
from cardsift.operators.weights import ClassCounts
from cardsift.queries import sampling
from tests.comparison import assert_same_rows

CLASS_SIZES = (1, 2, 3, 5, 7, 8, 56, 69, 81, 1003)


@pytest.fixture(scope="module")
def classes(spark):
    """Return a DataFrame in which each class label equals that class's row count."""
    rows = [(10_000 * size + i, size) for size in CLASS_SIZES for i in range(size)]
    return spark.createDataFrame(rows, "txn_id bigint, fraud_class int").cache()


def is_near_20_percent(flags) -> bool:
    return abs(flags.sum() - 0.2 * len(flags)) <= 2 * math.sqrt(len(flags)) + 1


def test_random_split_is_independent_of_class_date_and_id_order(spark, sample_dir):
    pdf = sampling.random_split(spark, sample_dir).toPandas()
    is_test = pdf.split == "test"
    assert pdf.txn_id.is_unique and is_near_20_percent(is_test)
    for group_keys in (pdf.fraud_class, pdf.batch_date, pdf.txn_id.rank() // 1000):
        assert is_test.groupby(group_keys).apply(is_near_20_percent).all()


def test_split_assignment_is_stable_when_other_rows_are_removed(classes):
    is_odd = col("txn_id") % 2 == 1
    assert_same_rows(
        split_randomly(classes.where(is_odd)),
        split_randomly(classes).where(is_odd).collect(),
    )


@pytest.mark.parametrize(
    "choose", [split_randomly, split_stratified, sample_stratified, assign_folds]
)
def test_assignments_depend_on_seed_but_not_partitioning_or_row_order(classes, choose):
    assignments = sorted(choose(classes).collect())
    assert (
        sorted(
            choose(
                classes.repartition(5).sortWithinPartitions(desc("txn_id"))
            ).collect()
        )
        == assignments
    )
    assert sorted(choose(classes, seed=1).collect()) != assignments


def test_holdout_and_sample_have_exact_sizes_in_every_class(classes):
    rows = (
        sample_stratified(classes)
        .join(split_stratified(classes), ["txn_id", "fraud_class"])
        .collect()
    )
    subset_sizes = Counter((row.fraud_class, row.subset) for row in rows)
    for row in rows:
        n_test = (2 * row.fraud_class + 5) // 10
        n_train = row.fraud_class - n_test
        assert row.class_rows == row.fraud_class
        assert subset_sizes[row.fraud_class, "test"] == row.class_test_rows == n_test
        assert (
            subset_sizes[row.fraud_class, "sample"]
            == row.class_sample_rows
            == max((n_train + 5) // 10, min(n_train, 5))
        )
        assert (row.subset == "test") == (row.split == "test")


def test_select_sample_rows_matches_stratified_sample(classes):
    expected_df = (
        sample_stratified(classes).where("subset = 'sample'").select(*classes.columns)
    )
    assert_same_rows(
        select_sample_rows(classes, "fraud_class", 0.2, 0.1, min_rows=5, seed=42),
        expected_df,
    )


def test_fold_sizes_differ_by_at_most_one_in_every_class(classes):
    row_counts = Counter(
        (row.fraud_class, row.fold) for row in assign_folds(classes).collect()
    )
    for class_size in CLASS_SIZES:
        fold_sizes = [row_counts[class_size, fold] for fold in range(5)]
        assert sum(fold_sizes) == class_size and max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize(
    "query",
    [sampling.stratified_split, sampling.stratified_sample, sampling.stratified_folds],
)
def test_stratified_queries_return_each_clean_row_once(
    spark, odd_dir, empty_dir, query
):
    columns = ("txn_id", "fraud_class")
    assert_same_rows(
        query(spark, odd_dir).select(*columns),
        sampling.class_weights(spark, odd_dir).select(*columns),
    )
    assert query(spark, empty_dir).isEmpty()


def test_ensure_key_derives_missing_key_from_row_content(spark):
    df = spark.createDataFrame(
        [(1.0, None), (None, 1.0), (1.0, None)], "a double, b double"
    )
    first_key, second_key, duplicate_key = (
        row.txn_id for row in ensure_key(df).collect()
    )
    assert first_key == duplicate_key != second_key


def test_ratio_and_balanced_weights_give_classes_equal_total_weight():
    counts = ClassCounts(normal_count=90, fraud_count=10)
    assert counts.ratio_weights() == (1, 9)
    assert counts.balanced_weights() == pytest.approx((50 / 90, 5))
    with pytest.raises(MissingClassError, match="90 normal and 0 fraud"):
        ClassCounts(normal_count=90, fraud_count=0).require_both()
