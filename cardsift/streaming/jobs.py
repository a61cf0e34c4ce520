"""Streaming counterparts of the batch jobs. Each takes a streaming DataFrame and returns a writer that is ready to start.

No job uses a watermark, because late data is always accepted. Per-transaction state is kept in the output
table rather than the state store, which would grow without bound and send every duplicate of a hot key to one
task. Each micro-batch write is atomic and idempotent, so a restart neither loses nor duplicates rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import DataStreamWriter

from cardsift.functions.rules import ValidationRule
from cardsift.functions.stamps import current_timestamp_literal
from cardsift.operators.alerts import TXN_DATE, with_txn_date
from cardsift.operators.cleaning import clean, deduplicate
from cardsift.operators.evaluation import evaluate
from cardsift.operators.quality import count_violations
from cardsift.plans.silver import append_clean_rows, append_new_rows, merge_corrections
from cardsift.plans.training import SCORE_COLUMNS
from cardsift.schema import BATCH_DATE, INGESTED_AT, KEY, RECEIVED_AT
from cardsift.sources.artifacts import load_model
from cardsift.sources.layers import VersionedTable

RECEIVED_ON = "received_on"


def _for_each_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, _batch_id: write_batch(batch_df)
    )


def _write_running_aggregate(agg_df: DataFrame, location: str) -> DataStreamWriter:
    """Overwrite the output table with the running aggregate (one row per day) after each micro-batch."""
    writer = _for_each_batch(
        agg_df,
        lambda batch_df: VersionedTable(batch_df.sparkSession, location).replace(
            batch_df
        ),
    )
    return writer.outputMode("complete")


def ingest_stream(arrivals: DataFrame, bronze: str) -> DataStreamWriter:
    """Append raw rows with a per-batch ingestion timestamp to a bronze table that batch loads can also write to."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze_table = VersionedTable(batch_df.sparkSession, bronze)
        # The query ID is stable for the lifetime of the checkpoint, and batch IDs are scoped to it.
        state_key = "stream " + batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if bronze_table.state().get(state_key, -1) < batch_id:
            timestamped_df = batch_df.withColumn(
                INGESTED_AT, current_timestamp_literal()
            )
            bronze_table.append(
                timestamped_df,
                lambda version: version.notes["state"].update({state_key: batch_id}),
            )

    return arrivals.writeStream.foreachBatch(write_batch)


def clean_stream(
    arrivals: DataFrame, silver: str, rules: Sequence[ValidationRule]
) -> DataStreamWriter:
    """Append valid rows to silver, deduplicating across all micro-batches."""
    return _for_each_batch(
        arrivals, lambda batch_df: append_clean_rows(clean(batch_df, rules), silver)
    )


def merge_stream(
    arrivals: DataFrame, silver: str, rules: Sequence[ValidationRule]
) -> DataStreamWriter:
    """Upsert corrections and voids into silver, keeping one current row per transaction regardless of arrival order."""
    return _for_each_batch(
        arrivals, lambda batch_df: merge_corrections(batch_df, silver, rules)
    )


def score_stream(
    arrivals: DataFrame, scores: str, model_location: str
) -> DataStreamWriter:
    """Score each transaction once with the model that is current when the job starts.

    Scores are partitioned by received date, which duplicates share, so each micro-batch reads only its own partitions.
    """
    model = load_model(arrivals.sparkSession, model_location)

    def write_batch(batch_df: DataFrame) -> None:
        append_new_rows(
            VersionedTable(batch_df.sparkSession, scores, [RECEIVED_ON]),
            deduplicate(batch_df, KEY),
            [KEY],
        )

    received_date = to_date(RECEIVED_AT).alias(RECEIVED_ON)
    return _for_each_batch(
        model.score(arrivals).select(*SCORE_COLUMNS, received_date), write_batch
    )


def count_quality_stream(
    arrivals: DataFrame, counters: str, rules: Sequence[ValidationRule]
) -> DataStreamWriter:
    """Maintain running data quality counters for each batch date."""
    return _write_running_aggregate(
        count_violations(arrivals, rules, [BATCH_DATE]), counters
    )


def monitor_stream(predictions: DataFrame, metrics: str) -> DataStreamWriter:
    """Maintain the confusion matrix and fraud metrics of logged predictions for each transaction date."""
    return _write_running_aggregate(
        evaluate(with_txn_date(predictions), [TXN_DATE]), metrics
    )
