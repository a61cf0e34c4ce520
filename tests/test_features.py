import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from cardsift.config import FeatureSpec
from cardsift.operators.features import FeatureTransform, fit_exact, fit_interpolated
from cardsift.operators.profiling import correlations
from cardsift.queries import features, profiling
from cardsift.queries.inputs import clean_txns
from cardsift.schema import FEATURES
from tests.brute_force import is_approx_quantile
from tests.comparison import assert_same_rows
from tests.datasets import read_pandas, make_txn, read_valid_txns_pandas, write_tables

SINGLE_COLUMN_SPEC = FeatureSpec(scaled=("x",), passthrough=())


def column(spark, values):
    return spark.createDataFrame([(value,) for value in values], "x int")


def has_expected_quartiles(values, row) -> bool:
    quartiles = zip((row.q1, row.median, row.q3), (0.25, 0.5, 0.75))
    within_tolerance = all(
        is_approx_quantile(values, value, probability)
        for value, probability in quartiles
    )
    return (
        within_tolerance
        and row.value_count == len(values)
        and row.iqr == row.q3 - row.q1
    )


@pytest.mark.parametrize(
    ("fit", "values", "last_scaled"),
    [
        (FeatureTransform.fit, [1, 2, 3, 4, 5, None, 100], 97 / 3),
        (fit_exact, [1, 2, 3, 4, 5, None, 100], 97 / 3),
        (fit_interpolated, [1, 2, 3, 4, 5, None, 100], 38.6),
        (FeatureTransform.fit, [5, 5, 5, 5, 9], 0),
        (fit_exact, [5, 5, 5, 5, 9], 0),
        (fit_interpolated, [5, 5, 5, 5, 9], 4),
    ],
)
def test_scaling(spark, fit, values, last_scaled):
    transform = fit(column(spark, values), SINGLE_COLUMN_SPEC)
    assert transform.apply(
        column(spark, values[-1:])
    ).first().features == pytest.approx([last_scaled])


def test_booleans_are_inferred_as_features_and_scaling_is_optional(spark):
    df = spark.createDataFrame(
        [(7, True, "web", 2, 0)], "txn_id int, abroad boolean, via string, n int, y int"
    )
    transform = FeatureTransform.fit(df, FeatureSpec.infer(df.schema, "y", scaled=()))
    assert transform.apply(df).first().features == [1.0, 2.0]


def test_gold_contains_complete_rows_scaled_with_training_statistics(spark, odd_dir):
    pdf = features.gold_features(spark, odd_dir).toPandas().set_index("txn_id")
    source = read_valid_txns_pandas(odd_dir).set_index("txn_id")
    assert sorted(pdf.index) == sorted(
        row.txn_id for row in clean_txns(spark, odd_dir).collect()
    )
    assert sorted(pdf.index[pdf.in_gold]) == sorted(source.index)
    assert pdf[~pdf.in_gold][["amount_scaled", "features"]].isna().all(axis=None)

    q1, median, q3 = np.nanquantile(
        pdf.amount[pdf.split == "train"], [0.25, 0.5, 0.75], method="inverted_cdf"
    )
    gold = pdf.loc[source.index]
    np.testing.assert_allclose(
        gold.amount_scaled, (source.amount - median) / (q3 - q1), rtol=0.01, atol=0.01
    )
    np.testing.assert_array_equal(
        np.stack(gold.features),
        source[list(FEATURES)].assign(amount=gold.amount_scaled),
    )


def test_holdout_rows_do_not_leak_into_scaling(spark, tmp_path_factory):
    def build_gold(rows):
        return features.gold_features(
            spark, write_tables(tmp_path_factory.mktemp("gold"), card_txns=rows)
        ).collect()

    before = build_gold([make_txn(txn_id) for txn_id in range(100)])
    test_ids = {row.txn_id for row in before if row.split == "test"}
    after = build_gold(
        [make_txn(i, amount=1e9) if i in test_ids else make_txn(i) for i in range(100)]
    )
    assert_same_rows(
        *(
            [row for row in gold if row.txn_id not in test_ids]
            for gold in (before, after)
        )
    )


@pytest.mark.parametrize("size", [0, 10])
def test_gold_is_empty_without_training_amounts(spark, folder, size):
    write_tables(
        folder, card_txns=[make_txn(txn_id, amount=math.nan) for txn_id in range(size)]
    )
    assert [row.in_gold for row in features.gold_features(spark, folder).collect()] == [
        False
    ] * size


def test_new_batch_uses_scaler_fitted_on_historical_data(spark, odd_dir):
    result_pdf = (
        features.saved_transform_apply(spark, odd_dir).toPandas().sort_values("txn_id")
    )
    pending_pdf = (
        read_pandas(odd_dir, "pending_txns")
        .drop_duplicates()
        .dropna(subset=FEATURES)
        .sort_values("txn_id")
    )
    (median,), (iqr,) = (
        result_pdf.amount_median.unique(),
        result_pdf.amount_iqr.unique(),
    )
    assert is_approx_quantile(
        clean_txns(spark, odd_dir).toPandas().amount.dropna(), median, 0.5
    )
    expected = pending_pdf[list(FEATURES)].assign(
        amount=(pending_pdf.amount - median) / iqr
    )
    np.testing.assert_array_equal(np.stack(result_pdf.features), expected)


@pytest.mark.parametrize(
    "query", [features.saved_transform_apply, features.robust_scale_exact]
)
def test_scaling_returns_no_rows_without_training_values(spark, folder, query):
    write_tables(
        folder, card_txns=[make_txn(1, amount=math.nan)], pending_txns=[make_txn(2)]
    )
    assert query(spark, folder).isEmpty()


def test_robust_scaler_fit_estimates_quartiles_for_every_feature(
    spark, odd_dir, empty_dir
):
    clean_pdf = clean_txns(spark, odd_dir).toPandas()
    rows = profiling.robust_scaler_fit(spark, odd_dir).collect()
    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    assert all(
        has_expected_quartiles(clean_pdf[row.feature].dropna(), row) for row in rows
    )
    assert_same_rows(
        profiling.robust_scaler_fit(spark, empty_dir),
        [(name, 0, *[None] * 4) for name in FEATURES],
    )


def test_amount_quartiles_are_cumulative_across_batches(spark, odd_dir):
    clean_pdf = clean_txns(spark, odd_dir).toPandas().dropna(subset="amount")
    rows = profiling.scaler_refresh_by_batch(spark, odd_dir).collect()
    assert {
        row.batch_date: row.batch_rows for row in rows
    } == clean_pdf.batch_date.value_counts().to_dict()
    assert all(
        has_expected_quartiles(
            clean_pdf.amount[clean_pdf.batch_date <= row.batch_date], row
        )
        for row in rows
    )


def test_correlations_are_shift_and_scale_invariant(spark):
    df = spark.range(200).selectExpr(
        "double(id % 7) a", "double(id % 7 + id % 5) b", "0.1d constant"
    )
    transformed_df = df.withColumns({"a": col("a") + 1e12, "b": col("b") * 1e-30})
    assert_same_rows(
        correlations(transformed_df, df.columns), correlations(df, df.columns)
    )
