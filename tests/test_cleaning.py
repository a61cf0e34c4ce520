from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from cardsift.functions.rules import transaction_rules
from cardsift.operators.cleaning import clean, deduplicate, get_rejected_rows
from cardsift.operators.features import assemble_vector
from cardsift.operators.quality import estimate_distinct_growth, summarize_quality
from cardsift.queries.silver import approx_distinct_counts
from tests.comparison import assert_same_rows
from tests.datasets import NAN, read_pandas, make_txn, write_tables


@pytest.fixture(scope="module")
def dirty(spark):
    rows = [
        (0.0, 0.1, 10.0, 0),
        (0.0, 0.1, 10.0, 0),
        (1.0, 0.2, 0.0, 1),
        (2.0, 0.3, -5.0, 0),
        (2.0, 0.3, -5.0, 0),
        (3.0, 0.4, None, 0),
        (4.0, 0.5, 7.0, None),
        (5.0, 0.6, 8.0, 2),
        (6.0, 0.7, -1.0, 3),
        (7.0, 0.8, NAN, 0),
        (8.0, None, 9.0, 1),
        (9.0, 0.9, 20.0, 0),
        (10.0, 1.0, None, None),
    ]
    return spark.createDataFrame(
        rows, "Time double, V1 double, Amount double, Class int"
    ).cache()


@pytest.fixture(scope="module")
def rules(spark):
    return transaction_rules("Amount", "Class")


def test_nan_and_null_features_pass_cleaning_but_not_vector_assembly(dirty, rules):
    silver_df = clean(dirty, rules)
    assert sorted(row.Time for row in silver_df.collect()) == [0, 1, 7, 8, 9]
    assert sorted(
        row.Time for row in assemble_vector(silver_df, ["V1", "Amount"]).collect()
    ) == [0, 1, 9]
    assert_same_rows(clean(silver_df, rules), silver_df)


def test_quality_counters_overlap(dirty, rules):
    assert summarize_quality(dirty, rules).first() == (
        13,
        2,
        3,
        2,
        2,
        2,
        5,
        8,
        pytest.approx(61.538461),
    )


def test_rejected_and_clean_rows_reconcile_with_input_when_duplicates_span_chunks(
    dirty, rules
):
    df = dirty.withColumn(
        "copy", explode(sequence(lit(0), col("Time").cast("int")))
    ).drop("copy")
    assert_same_rows(
        get_rejected_rows(df, rules, copies_per_chunk=3)
        .drop("reason")
        .union(clean(df, rules)),
        df,
    )


def test_deduplicate_keeps_earliest_ingestion_timestamp(spark):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 2, 1)
    df = spark.createDataFrame(
        [(1, late), (1, early), (2, late)], "a int, ingestion_timestamp timestamp"
    )
    assert_same_rows(deduplicate(df), [(1, early), (2, late)])


def test_clean_keeps_nan_amount_when_parquet_statistics_are_all_negative(spark, folder):
    write_tables(folder, card_txns=[make_txn(1, amount=-1.0), make_txn(2, amount=NAN)])
    silver_df = clean(
        spark.read.parquet(f"{folder}/card_txns.parquet"), transaction_rules()
    )
    assert [row.txn_id for row in silver_df.collect()] == [2]


def test_approx_distinct_counts_track_batch_and_cumulative_counts(spark, odd_dir):
    pdf = pd.concat(
        [read_pandas(odd_dir, "card_txns"), read_pandas(odd_dir, "txn_feed")]
    )
    estimates = approx_distinct_counts(spark, odd_dir).collect()
    assert len(estimates) == pdf.batch_date.nunique()
    for row in estimates:
        batch_pdf = pdf[pdf.batch_date == row.batch_date]
        cumulative_pdf = pdf[pdf.batch_date <= row.batch_date]
        expected = (
            batch_pdf.txn_id.nunique(),
            cumulative_pdf.txn_id.nunique(),
            cumulative_pdf.merchant_id.nunique(),
        )
        assert (row.batch_rows, row.total_rows) == (len(batch_pdf), len(cumulative_pdf))
        assert (row.batch_txns, row.total_txns, row.total_merchants) == pytest.approx(
            expected, rel=0.02, abs=2
        )


def test_distinct_estimates_handle_high_cardinality_and_all_null_columns(spark):
    df = spark.range(900_000).selectExpr(
        "id % 600000 txn_id", "id div 300000 batch_date", "bigint(null) merchant_id"
    )
    estimates = sorted(estimate_distinct_growth(df).collect())
    assert [row.total_txns for row in estimates] == pytest.approx(
        [300_000, 600_000, 600_000], rel=0.02
    )
    assert [row.total_merchants for row in estimates] == [0, 0, 0]
