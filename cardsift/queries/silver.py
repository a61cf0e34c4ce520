"""Queries that build and maintain the silver layer and report on rows removed by cleaning."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.rules import transaction_rules
from cardsift.operators.cleaning import deduplicate_by_content, get_rejected_rows
from cardsift.operators.quality import (
    count_stages,
    estimate_distinct_growth,
    summarize_quality,
    with_share_of_removed,
)
from cardsift.plans.ingestion import ingest
from cardsift.plans.silver import (
    append_clean_rows,
    insert_deliveries,
    merge_corrections,
    read_silver,
    rebuild_silver,
)
from cardsift.queries.inputs import (
    CLEAN_TXNS_SQL,
    FEATURE_LIST_SQL,
    IS_COMPLETE_SQL,
    IS_VALID_SQL,
    FEATURE_SPEC,
    clean_txns,
)
from cardsift.schema import AMOUNT, BATCH_DATE, FEATURES, KEY, LABEL, MERCHANT
from cardsift.sources.layers import VersionedTable
from cardsift.sources.scratch import new_scratch_path
from cardsift.sources.tables import read_table, table_path


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the transaction history into bronze, clean it into silver, and return the silver table."""
    work_dir = new_scratch_path(spark, "silver")
    bronze_path = f"{work_dir}/bronze"
    silver_path = f"{work_dir}/silver"
    ingest(spark, table_path(data_dir, "card_txns"), bronze_path)
    rebuild_silver(spark, bronze_path, silver_path, transaction_rules())
    return read_silver(spark, silver_path)


# The result of silver_clean without its audit timestamps.
DISTINCT_VALID_ROWS_SQL = f"SELECT * FROM {CLEAN_TXNS_SQL}"


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize silver from the history, insert feed rows not already present, and return the silver table."""
    silver_path = new_scratch_path(spark, "incremental")
    for table_name in ("card_txns", "txn_feed"):
        insert_deliveries(
            read_table(spark, data_dir, table_name), silver_path, transaction_rules()
        )
    return read_silver(spark, silver_path)


SILVER_INCREMENTAL_LOAD_SQL = f"""
SELECT * EXCLUDE (from_feed)
FROM (SELECT *, false AS from_feed FROM card_txns UNION ALL SELECT *, true FROM txn_feed)
WHERE {IS_VALID_SQL}
QUALIFY row_number() OVER (
    PARTITION BY txn_id, merchant_id, txn_at, {FEATURE_LIST_SQL}, fraud_class ORDER BY from_feed, batch_date) = 1"""


def silver_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after loading the history and upserting the feed's late labels, corrections and voids."""
    silver_path = new_scratch_path(spark, "upsert")
    rules = transaction_rules()
    append_clean_rows(clean_txns(spark, data_dir), silver_path)
    merge_corrections(read_table(spark, data_dir, "txn_feed"), silver_path, rules)
    return read_silver(spark, silver_path)


SILVER_UPSERT_CORRECTIONS_SQL = f"""
SELECT * FROM (
    SELECT * FROM txn_feed QUALIFY batch_date = max(batch_date) OVER (PARTITION BY txn_id)
    UNION
    SELECT * FROM card_txns WHERE txn_id NOT IN (SELECT txn_id FROM txn_feed))
WHERE {IS_VALID_SQL}"""

_QUALITY_COUNTERS_SQL = f"""
    count(*) AS total_rows, total_rows - count(DISTINCT card_txns) AS duplicate_rows,
    count(*) FILTER (amount < 0) AS invalid_amount, count(*) FILTER (fraud_class NOT IN (0, 1)) AS invalid_class,
    count(*) FILTER (amount IS NULL) AS null_amount, count(*) FILTER (fraud_class IS NULL) AS null_class,
    count(DISTINCT card_txns) FILTER ({IS_VALID_SQL}) AS silver_rows,
    total_rows - silver_rows AS removed_rows, 100 * removed_rows / nullif(total_rows, 0) AS removed_pct"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions retained by cleaning and those removed, by reason."""
    return summarize_quality(
        read_table(spark, data_dir, "card_txns"), transaction_rules(), key=KEY
    )


QUALITY_REPORT_SQL = f"SELECT {_QUALITY_COUNTERS_SQL} FROM card_txns"


def quality_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality report for each merchant, with its share of all removed rows."""
    history_df = read_table(spark, data_dir, "card_txns")
    return with_share_of_removed(
        summarize_quality(history_df, transaction_rules(), [MERCHANT], KEY)
    )


QUALITY_BY_MERCHANT_SQL = f"""
SELECT *, removed_rows / nullif(sum(removed_rows) OVER (), 0) AS share_of_removed
FROM (SELECT merchant_id, {_QUALITY_COUNTERS_SQL} FROM card_txns GROUP BY merchant_id)"""


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rejected row in full, with its reason, to a quarantine table and return the main columns."""
    quarantine_table = VersionedTable(spark, new_scratch_path(spark, "rejected"))
    quarantine_table.append(
        get_rejected_rows(
            read_table(spark, data_dir, "card_txns"), transaction_rules(), KEY
        )
    )
    return quarantine_table.read().select(
        KEY, MERCHANT, BATCH_DATE, AMOUNT, LABEL, "reason"
    )


REJECTED_ROWS_SQL = f"""
SELECT txn_id, merchant_id, batch_date, amount, fraud_class,
       CASE WHEN amount IS NULL THEN 'null_amount' WHEN amount < 0 THEN 'negative_amount'
            WHEN fraud_class IS NULL THEN 'null_class' WHEN fraud_class NOT IN (0, 1) THEN 'invalid_class'
            ELSE 'duplicate' END AS reason
FROM (SELECT * FROM card_txns EXCEPT ALL {CLEAN_TXNS_SQL})"""


def dedup_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on features and label, so that a payment submitted under two IDs counts once."""
    deduplicated_df = deduplicate_by_content(
        read_table(spark, data_dir, "card_txns"), [*FEATURES, LABEL]
    )
    return deduplicated_df.select(
        KEY, BATCH_DATE, AMOUNT, LABEL, "row_count", "id_count"
    )


DEDUP_BY_CONTENT_SQL = f"""
SELECT first(txn_id ORDER BY batch_date, txn_id) AS txn_id, min(batch_date) AS batch_date, amount, fraud_class,
       count(*) AS row_count, count(DISTINCT txn_id) AS id_count
FROM card_txns GROUP BY {FEATURE_LIST_SQL}, fraud_class"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and fraud counts per batch date across the bronze, silver and gold layers."""
    return count_stages(
        read_table(spark, data_dir, "card_txns"),
        transaction_rules(),
        FEATURE_SPEC,
        [BATCH_DATE],
        KEY,
    )


STAGE_COUNTS_SQL = f"""
SELECT batch_date, count(*) AS bronze_rows, count(*) FILTER (in_silver) AS valid_rows,
       count(DISTINCT txn) FILTER (in_silver) AS silver_rows, count(DISTINCT txn) FILTER (in_gold) AS gold_rows,
       count(DISTINCT txn) FILTER (in_silver AND fraud_class = 1) AS silver_frauds,
       count(DISTINCT txn) FILTER (in_gold AND fraud_class = 1) AS gold_frauds,
       gold_rows / bronze_rows AS gold_share
FROM (SELECT *, {IS_VALID_SQL} AS in_silver, in_silver AND {IS_COMPLETE_SQL} AS in_gold FROM card_txns) txn
GROUP BY batch_date"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distinct transactions and merchants in bronze after each batch, within 2%."""
    history_df, feed_df = (
        read_table(spark, data_dir, table_name)
        for table_name in ("card_txns", "txn_feed")
    )
    return estimate_distinct_growth(history_df.unionByName(feed_df))
