"""Idempotency tests: reprocessing a written but uncommitted micro-batch after a restart must not change the output."""

from functools import partial
from pathlib import Path

import pytest

from cardsift.functions.rules import transaction_rules
from cardsift.plans.silver import read_silver
from cardsift.queries import streams
from cardsift.sources.layers import read_layer
from cardsift.sources.tables import read_table, table_path
from cardsift.streaming import jobs
from cardsift.streaming.arrivals import (
    run_available_now,
    read_landing_stream,
    replay_table,
)
from tests.comparison import assert_matches_sql


def delete_last_commit(checkpoint_dir: str) -> None:
    last_commit = max(
        Path(checkpoint_dir, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            lambda stream_df, output_path, _rules: jobs.ingest_stream(
                stream_df, output_path
            ),
            "card_txns",
            streams.HISTORY_SQL,
        ),
        (jobs.clean_stream, "card_txns", streams.STREAM_SILVER_CLEAN_SQL),
        (jobs.merge_stream, "txn_feed", streams.STREAM_SILVER_UPSERT_SQL),
        (jobs.count_quality_stream, "txn_feed", streams.STREAM_QUALITY_COUNTERS_SQL),
    ],
    ids=["ingest", "clean", "merge", "count"],
)
def test_restart_after_crash_before_commit_is_idempotent(
    spark, odd_dir, folder, job, table, sql
):
    output_path = f"{folder}/output"
    checkpoint_dir = f"{folder}/progress"

    def build_writer(stream_df):
        return job(stream_df, output_path, transaction_rules())

    replay_table(
        spark,
        table_path(odd_dir, table),
        build_writer,
        folder,
        runs=3,
        batches_per_run=1,
    )
    delete_last_commit(checkpoint_dir)
    run_available_now(
        build_writer(
            read_landing_stream(
                spark, f"{folder}/landing", read_table(spark, odd_dir, table).schema
            )
        ),
        checkpoint_dir,
    )
    assert_matches_sql(
        read_silver(spark, output_path).drop("ingestion_timestamp"), odd_dir, sql
    )


def test_each_batch_has_one_ingestion_timestamp_and_idle_restart_adds_no_rows(
    spark, odd_dir, folder
):
    history_df = read_table(spark, odd_dir, "card_txns")
    build_writer = partial(jobs.ingest_stream, bronze=f"{folder}/bronze")
    replay_table(spark, table_path(odd_dir, "card_txns"), build_writer, folder)
    run_available_now(
        build_writer(
            read_landing_stream(spark, f"{folder}/landing", history_df.schema)
        ),
        f"{folder}/progress",
    )
    batches = (
        read_layer(spark, f"{folder}/bronze")
        .groupBy("ingestion_timestamp")
        .count()
        .collect()
    )
    assert (
        len(batches) == 4
        and sum(batch["count"] for batch in batches) == history_df.count()
    )
