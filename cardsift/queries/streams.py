"""Queries that replay a table through a streaming job in micro-batches, with a stop and restart halfway."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cardsift.functions.rules import transaction_rules
from cardsift.plans.silver import read_silver
from cardsift.queries.inputs import CLEAN_TXNS_SQL, CONFUSION_SQL, IS_VALID_SQL
from cardsift.queries.production import save_model_of_history
from cardsift.sources.layers import read_layer
from cardsift.sources.scratch import new_scratch_path
from cardsift.sources.tables import table_path
from cardsift.streaming import jobs
from cardsift.streaming.arrivals import replay_table


def _replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: Callable[[DataFrame, str], DataStreamWriter],
) -> str:
    """Replay a table through a streaming job and return the output path."""
    work_dir = new_scratch_path(spark, "stream")
    output_path = f"{work_dir}/output"
    replay_table(
        spark,
        table_path(data_dir, table_name),
        lambda stream_df: job(stream_df, output_path),
        work_dir,
    )
    return output_path


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history into bronze exactly once and return the rows with their ingestion timestamps."""
    return read_layer(
        spark, _replay_as_stream(spark, data_dir, "card_txns", jobs.ingest_stream)
    )


# The result of stream_bronze_ingest without its ingestion timestamp.
HISTORY_SQL = "SELECT * FROM card_txns"


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history into silver and return the deduplicated valid rows."""
    job = partial(jobs.clean_stream, rules=transaction_rules())
    return read_silver(spark, _replay_as_stream(spark, data_dir, "card_txns", job))


STREAM_SILVER_CLEAN_SQL = f"SELECT * FROM {CLEAN_TXNS_SQL}"


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's corrections and voids out of order and return the current row for each transaction."""
    job = partial(jobs.merge_stream, rules=transaction_rules())
    return read_silver(spark, _replay_as_stream(spark, data_dir, "txn_feed", job))


STREAM_SILVER_UPSERT_SQL = f"""
SELECT DISTINCT * FROM txn_feed QUALIFY batch_date = max(batch_date) OVER (PARTITION BY txn_id) AND {IS_VALID_SQL}"""


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the data quality counters for each batch date."""
    job = partial(jobs.count_quality_stream, rules=transaction_rules())
    return read_layer(spark, _replay_as_stream(spark, data_dir, "txn_feed", job))


STREAM_QUALITY_COUNTERS_SQL = f"""
SELECT batch_date, count(*) AS total_rows, count(*) FILTER (amount < 0) AS invalid_amount,
       count(*) FILTER (fraud_class NOT IN (0, 1)) AS invalid_class, count(*) FILTER (amount IS NULL) AS null_amount,
       count(*) FILTER (fraud_class IS NULL) AS null_class, count(*) FILTER ({IS_VALID_SQL}) AS valid_rows,
       count(*) FILTER ({IS_VALID_SQL} AND fraud_class = 1) AS valid_frauds,
       100 * (total_rows - valid_rows) / total_rows AS invalid_pct
FROM txn_feed GROUP BY batch_date"""


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pending transaction once on arrival, using a saved model trained on the history."""
    model_path = new_scratch_path(spark, "model")
    save_model_of_history(spark, data_dir, model_path)
    scores_path = _replay_as_stream(
        spark,
        data_dir,
        "pending_txns",
        partial(jobs.score_stream, model_location=model_path),
    )
    return read_layer(spark, scores_path).drop(jobs.RECEIVED_ON)


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live model's prediction log and return its confusion matrix and fraud metrics by transaction date."""
    return read_layer(
        spark, _replay_as_stream(spark, data_dir, "scored_txns", jobs.monitor_stream)
    ).drop("accuracy")


STREAM_DAILY_METRICS_SQL = f"""
SELECT txn_at::DATE AS txn_date, count(*) AS total_rows, {CONFUSION_SQL}
FROM scored_txns WHERE txn_at IS NOT NULL GROUP BY txn_date"""
