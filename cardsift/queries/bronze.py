"""Bronze ingestion and CSV validation queries."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardsift.operators.csv_lines import get_bad_lines, check_headers, infer_types
from cardsift.plans.ingestion import (
    delivery_inventory,
    ingest,
    ingest_checked_csv,
    load_deliveries,
)
from cardsift.schema import BATCH_DATE, CSV_SCHEMA
from cardsift.sources.csv_files import export_csv, restore_files
from cardsift.sources.layers import VersionedTable, read_layer
from cardsift.sources.scratch import new_scratch_path
from cardsift.sources.tables import read_source, read_table

_CSV_SQL = rf"""
WITH split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           [regexp_replace(field, '(?s)^"(.*)"$', '\1') FOR field IN string_split(line_text, ',')] AS fields
    FROM txn_csv_lines),
headers AS (
    SELECT file_id, fields AS given, [lower(field) FOR field IN fields] AS names, {CSV_SCHEMA.names} AS expected,
           list_sort(names) = list_sort(expected) AS accepted
    FROM split_lines WHERE is_header),
cells AS (
    SELECT *, regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole,
           is_whole AND try_cast(cell AS INTEGER) IS NOT NULL AS is_int,
           is_whole AND try_cast(cell AS BIGINT) IS NOT NULL AS is_bigint,
           regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN') AS is_double
    FROM (SELECT file_id, line_no, unnest(fields) AS cell, generate_subscripts(fields, 1) AS column_no
          FROM split_lines WHERE NOT is_header)
    WHERE cell <> '')"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as CSV, read it back with schema inference, and cast to the original column types."""
    history_df = read_table(spark, data_dir, "card_txns")
    return read_source(
        spark, export_csv(history_df, new_scratch_path(spark, "csv-scan"))
    ).select(*(col(name).cast(dtype) for name, dtype in history_df.dtypes))


CSV_SCAN_SQL = "SELECT * FROM card_txns"


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all lines, showing where one bad value makes a numeric column a string."""
    return infer_types(read_table(spark, data_dir, "txn_csv_lines"))


CSV_TYPE_INFERENCE_SQL = f"""{_CSV_SQL}
SELECT file_id, column_no::INTEGER AS column_no, column_name,
       CASE WHEN bool_and(is_int) THEN 'int' WHEN bool_and(is_bigint) THEN 'bigint'
            WHEN bool_and(is_double) THEN 'double' ELSE 'string' END AS inferred_type,
       count(cell) AS value_count, count(*) FILTER (NOT is_double) AS non_numeric
FROM (SELECT file_id, unnest(given) AS column_name, generate_subscripts(given, 1) AS column_no FROM headers)
LEFT JOIN cells USING (file_id, column_no)
GROUP BY file_id, column_no, column_name"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV header against the bronze schema and report missing or unknown columns."""
    return check_headers(read_table(spark, data_dir, "txn_csv_lines"), CSV_SCHEMA)


CSV_HEADER_CHECK_SQL = f"""{_CSV_SQL}
SELECT file_id, len(given)::INTEGER AS column_count, data_lines,
       coalesce(array_to_string([name FOR name IN expected IF name NOT IN names], ','), '') AS missing_columns,
       coalesce(array_to_string([name FOR name IN given IF lower(name) NOT IN expected], ','), '') AS unknown_columns,
       accepted, accepted AND names <> expected AS reordered
FROM headers
JOIN (SELECT file_id, count(*) FILTER (NOT is_header AND trim(line_text, ' ') <> '') AS data_lines
      FROM split_lines GROUP BY file_id) USING (file_id)"""


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines with their location and rejection reason, and return the quarantine table."""
    quarantine = VersionedTable(spark, new_scratch_path(spark, "bad-lines"))
    quarantine.append(
        get_bad_lines(read_table(spark, data_dir, "txn_csv_lines"), CSV_SCHEMA)
    )
    return quarantine.read()


_CHECKED_LINES_SQL = f"""{_CSV_SQL},
faults AS (
    SELECT file_id, line_no, arg_min(names[column_no], column_no) AS first_fault
    FROM cells JOIN headers USING (file_id)
    WHERE NOT CASE WHEN names[column_no] IN ('txn_id', 'merchant_id') THEN is_bigint
                   WHEN names[column_no] = 'fraud_class' THEN is_int ELSE is_double END
    GROUP BY file_id, line_no),
checked AS (
    SELECT *, CASE WHEN NOT accepted THEN 'refused_file' WHEN len(fields) <> len(expected) THEN 'field_count'
                   WHEN first_fault IS NOT NULL THEN 'bad_value' END AS reason
    FROM split_lines JOIN headers USING (file_id) LEFT JOIN faults USING (file_id, line_no)
    WHERE NOT is_header AND trim(line_text, ' ') <> '')"""

CSV_BAD_LINES_SQL = f"""{_CHECKED_LINES_SQL}
SELECT file_id, line_no, reason, CASE WHEN reason = 'bad_value' THEN first_fault END AS bad_column,
       len(fields)::INTEGER AS field_count, line_text
FROM checked WHERE reason IS NOT NULL"""


def bronze_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV files, load their valid lines into a new bronze layer, and return it."""
    work_dir = new_scratch_path(spark, "ingest-csv")
    landing_path = f"{work_dir}/delivered"
    bronze_path = f"{work_dir}/bronze"
    restore_files(read_table(spark, data_dir, "txn_csv_lines"), landing_path)
    ingest_checked_csv(
        spark, landing_path, bronze_path, f"{work_dir}/quarantine", line_separator="\n"
    )
    return read_layer(spark, bronze_path)


_TYPED_FIELDS_SQL = ", ".join(
    f"try_cast(fields[list_position(names, '{column.name}')] AS {column.dataType.simpleString()}) AS {column.name}"
    for column in CSV_SCHEMA
)
# The result of bronze_ingest_csv without its timestamp.
LOADABLE_CSV_ROWS_SQL = (
    f"{_CHECKED_LINES_SQL} SELECT {_TYPED_FIELDS_SQL} FROM checked WHERE reason IS NULL"
)


def bronze_ingest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the history and then the feed by catalog name, and return the combined bronze layer."""
    bronze_path = new_scratch_path(spark, "ingest-table")
    for table in ("card_txns", "txn_feed"):
        view = f"{table}_{uuid4().hex}"
        read_table(spark, data_dir, table).createTempView(view)
        try:
            ingest(spark, view, bronze_path)
        finally:
            spark.catalog.dropTempView(view)
    return read_layer(spark, bronze_path)


# The result of bronze_ingest_table without its timestamp.
HISTORY_AND_FEED_SQL = "SELECT * FROM card_txns UNION ALL SELECT * FROM txn_feed"


def bronze_batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily batches, replay the first history batch and last feed batch, and return the bronze inventory."""
    work_dir = new_scratch_path(spark, "replay")
    bronze_path = f"{work_dir}/bronze"
    load_log_path = f"{work_dir}/load_log"
    tables = {
        name: read_table(spark, data_dir, name) for name in ("card_txns", "txn_feed")
    }
    for name, df in tables.items():
        load_deliveries(df, name, bronze_path, load_log_path)
    for (name, df), agg_func in zip(tables.items(), (F.min, F.max)):
        replayed_date = df.agg(agg_func(BATCH_DATE)).first()[0]
        load_deliveries(
            df.filter(col(BATCH_DATE) == replayed_date),
            name,
            bronze_path,
            load_log_path,
        )
    return delivery_inventory(spark, bronze_path, load_log_path)


BRONZE_BATCH_REPLAY_SQL = """
SELECT 'card_txns' AS source_table, batch_date, count(*) AS row_count, count(DISTINCT txn_id) AS txn_count,
       CASE WHEN batch_date = min(batch_date) OVER () THEN 2 ELSE 1 END AS times_loaded
FROM card_txns GROUP BY batch_date
UNION ALL
SELECT 'txn_feed', batch_date, count(*), count(DISTINCT txn_id),
       CASE WHEN batch_date = max(batch_date) OVER () THEN 2 ELSE 1 END
FROM txn_feed GROUP BY batch_date"""
