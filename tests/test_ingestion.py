import gzip
from pathlib import Path

import pytest

from cardsift.operators.joins import join_lookup
from cardsift.queries import bronze
from cardsift.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.datasets import CSV_HEADER, make_csv_line, day, write_tables


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_ingestion_timestamp_is_constant_within_load_and_increases_across_loads(
    spark, odd_dir
):
    loads = sorted(
        bronze.bronze_ingest_table(spark, odd_dir)
        .groupBy("ingestion_timestamp")
        .count()
        .collect()
    )
    expected_counts = [
        read_table(spark, odd_dir, table).count() for table in ("card_txns", "txn_feed")
    ]
    assert [load["count"] for load in loads] == expected_counts


@pytest.mark.parametrize(
    ("limit", "strategy"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(spark, capsys, limit, strategy):
    df = spark.range(30).selectExpr("id % 3 AS k")
    joined_df = join_lookup(df, df.groupBy("k").count(), ["k"], broadcast_bytes=limit)
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert_same_rows(joined_df, [(i % 3, 10) for i in range(30)])


def test_all_csv_queries_reject_header_with_byte_order_mark(spark, folder):
    # Synthetic input: the first file starts with a byte order mark (BOM).
    lines = [
        (1, 1, "\ufeff" + CSV_HEADER),
        (1, 2, make_csv_line(1)),
        (2, 1, CSV_HEADER),
        (2, 2, make_csv_line(2)),
    ]
    write_tables(
        folder,
        txn_csv_lines=[
            dict(zip(("file_id", "line_no", "line_text"), line)) for line in lines
        ],
    )
    assert_same_rows(
        bronze.csv_header_check(spark, folder).select("file_id", "accepted"),
        [(1, False), (2, True)],
    )
    assert_same_rows(
        bronze.csv_bad_lines(spark, folder).select("file_id", "reason"),
        [(1, "refused_file")],
    )
    assert_same_rows(bronze.bronze_ingest_csv(spark, folder).select("txn_id"), [(2,)])
