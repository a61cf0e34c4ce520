import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardsift.functions.rules import transaction_rules
from cardsift.plans.silver import (
    DeliveryReport,
    MergeReport,
    insert_deliveries,
    expire_silver,
    merge_corrections,
    read_quality_reports,
    read_silver,
    rebuild_silver,
    filter_new_rows,
    update_silver,
)
from cardsift.queries.silver import quality_report
from cardsift.sources import versions
from cardsift.sources.layers import VersionedTable
from tests.comparison import assert_same_rows
from tests.datasets import NAN, day, make_txn, make_txn_df


@pytest.fixture(scope="module")
def rules(spark):
    return transaction_rules()


def read_amounts(spark, silver_path):
    return sorted(read_silver(spark, silver_path).select("txn_id", "amount").collect())


def make_txn_versions_df(spark, *rows):
    return make_txn_df(
        spark,
        [
            make_txn(txn_id, batch_date=day(offset), amount=amount)
            for txn_id, offset, amount in rows
        ],
    )


def test_insert_deduplicates_by_row_content(spark, folder, rules):
    insert_deliveries(
        make_txn_versions_df(spark, (1, 0, NAN), (2, 0, 5.0)), folder, rules
    )
    feed_df = make_txn_versions_df(
        spark,
        (1, 1, NAN),
        (2, 1, 6.0),
        (3, 1, -1.0),
        (2, 2, 6.0),
        (4, 2, 7.0),
        (4, 2, 7.0),
    )
    assert insert_deliveries(feed_df, folder, rules) == [
        DeliveryReport(day(1), 1, 2),
        DeliveryReport(day(2), 1, 2),
    ]
    assert insert_deliveries(feed_df, folder, rules) == [
        DeliveryReport(day(1), 0, 3),
        DeliveryReport(day(2), 0, 3),
    ]
    assert_same_rows(
        read_silver(spark, folder),
        make_txn_versions_df(spark, (1, 0, NAN), (2, 0, 5.0), (2, 1, 6.0), (4, 2, 7.0)),
    )


def test_merge_reports_change_counts_and_is_idempotent(spark, folder, rules):
    insert_deliveries(
        make_txn_versions_df(
            spark, (1, 0, 1.0), (2, 0, 2.0), (3, 1, 3.0), (4, 10, 4.0)
        ),
        folder,
        rules,
    )
    feed_df = make_txn_versions_df(
        spark, (1, 30, 9.0), (1, 31, 1.5), (2, 30, -2.0), (5, 30, 5.0), (6, 30, -6.0)
    )

    assert merge_corrections(feed_df, folder, rules) == MergeReport(
        inserted=1, updated=1, deleted=1
    )
    assert (
        VersionedTable(spark, f"{folder}/_corrections")
        .read()
        .filter("txn_id IN (3, 4)")
        .isEmpty()
    )
    assert merge_corrections(feed_df, folder, rules) == MergeReport(
        inserted=0, updated=0, deleted=0
    )
    assert read_amounts(spark, folder) == [(1, 1.5), (3, 3.0), (4, 4.0), (5, 5.0)]


def test_stale_versions_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, folder, rules
):
    merge_corrections(
        make_txn_versions_df(spark, (1, 5, 1.0), (2, 5, -1.0), (3, 5, -1.0)),
        folder,
        rules,
    )
    merge_corrections(
        make_txn_versions_df(spark, (1, 4, 9.0), (2, 4, 9.0), (3, 20, 3.0)),
        folder,
        rules,
    )
    assert read_amounts(spark, folder) == [(1, 1.0), (3, 3.0)]


def test_interrupted_merge_leaves_silver_unchanged(spark, folder, rules, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    insert_deliveries(make_txn_versions_df(spark, (1, 0, 1.0)), folder, rules)
    feed_df = make_txn_versions_df(spark, (1, 1, 2.0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versions, "publish_version", raise_interrupted)
        merge_corrections(feed_df, folder, rules)
    assert read_amounts(spark, folder) == [(1, 1.0)]
    merge_corrections(feed_df, folder, rules)
    assert read_amounts(spark, folder) == [(1, 2.0)]


def test_merge_writes_only_changed_rows_when_changes_span_all_partitions(
    spark, folder, rules
):
    def count_stored_rows():
        return sum(
            pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
        )

    insert_deliveries(make_txn_df(spark, [*map(make_txn, range(1000))]), folder, rules)
    merge_corrections(
        make_txn_versions_df(
            spark, *((key, 30, key - 50.0) for key in range(0, 1000, 25))
        ),
        folder,
        rules,
    )
    assert count_stored_rows() == 1040 and read_silver(spark, folder).count() == 998


def test_load_prunes_partitions_and_deduplicates_late_and_null_timestamp_rows(
    spark, folder, rules, capsys
):
    edge_cases = [
        make_txn(2000, txn_at=None),
        make_txn(2001, txn_at=datetime(2020, 1, 1)),
    ]
    insert_deliveries(
        make_txn_df(spark, [*map(make_txn, range(100)), *edge_cases]), folder, rules
    )
    resent_df = make_txn_df(
        spark,
        [
            {**row, "batch_date": day(40)}
            for row in [*edge_cases, make_txn(2002, txn_at=None)]
        ],
    )
    assert insert_deliveries(resent_df, folder, rules) == [
        DeliveryReport(day(40), 1, 2)
    ]

    table = VersionedTable(spark, folder, ["paid_week"])
    filter_new_rows(table, table.read().filter("txn_id >= 2000"), ["txn_id"]).explain(
        "formatted"
    )
    assert re.search(
        r"PartitionFilters: \[.*2019-12-30.* OR isnull\(paid_week",
        capsys.readouterr().out,
    )


def test_cleaning_inserts_merges_and_expiry_operate_on_same_silver_table(
    spark, folder, rules
):
    bronze_table = VersionedTable(spark, f"{folder}/bronze")
    silver_path = f"{folder}/silver"
    for batch in (
        [(1, 0, 1.0), (2, 0, 2.0), (3, 0, 3.0), (9, 0, -1.0)],
        [(3, 0, 3.0), (4, 1, 4.0)],
    ):
        bronze_table.append(make_txn_versions_df(spark, *batch))
        update_silver(spark, bronze_table.location, silver_path, rules)
    assert VersionedTable(spark, silver_path).read_last_write().count() == 1
    insert_deliveries(
        make_txn_versions_df(spark, (1, 2, 1.0), (1, 2, 1.5)), silver_path, rules
    )
    assert merge_corrections(
        make_txn_versions_df(spark, (1, 5, 7.0), (2, 5, -1.0)), silver_path, rules
    ) == MergeReport(0, 1, 1)
    insert_deliveries(make_txn_versions_df(spark, (1, 6, 8.0)), silver_path, rules)
    expected = [(1, 7.0), (1, 8.0), (3, 3.0), (4, 4.0)]
    assert read_amounts(spark, silver_path) == expected

    assert expire_silver(spark, silver_path) == []
    assert (
        sorted(spark.read.parquet(silver_path).select("txn_id", "amount").collect())
        == read_amounts(spark, silver_path)
        == expected
    )
    assert merge_corrections(
        make_txn_versions_df(spark, (2, 4, 9.0)), silver_path, rules
    ) == MergeReport(0, 0, 0)
    assert [
        report["total_rows"] for report in read_quality_reports(spark, silver_path)
    ] == [4, 2]
    rebuild_silver(spark, bronze_table.location, silver_path, rules)
    assert read_amounts(spark, silver_path) == [(1, 7.0), (3, 3.0), (4, 4.0)]
