"""Bronze-to-silver jobs. One table layout supports full rebuilds, appends and merges, in any order.

Rows are partitioned by transaction week, which duplicates and redeliveries share, so a load reads only the affected
partitions. Corrections are merge-on-read: a merge appends the latest versions and tombstones to an internal
corrections table, ``read_silver`` applies them, and ``expire_silver`` compacts them into the base table.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit, struct, xxhash64

from cardsift.functions.hashing import fingerprint
from cardsift.functions.rules import ValidationRule, passes_all_rules
from cardsift.functions.stamps import current_timestamp_literal
from cardsift.functions.values import conditional_counts, alias_columns
from cardsift.operators.cleaning import (
    COPY_COUNT,
    business_columns,
    deduplicate_with_counts,
)
from cardsift.operators.joins import broadcast_if_small
from cardsift.operators.merging import (
    IS_LIVE,
    REVISION,
    WAS_LIVE,
    deduplicate_redeliveries,
    get_latest_versions,
    filter_newer_versions,
    find_matching_rows,
    week_start,
)
from cardsift.operators.quality import quality_measures
from cardsift.schema import AUDIT_COLUMNS, BATCH_DATE, CLEANED_AT, KEY, TXN_AT
from cardsift.sources.layers import VersionedTable, conform_to_schema, read_layer
from cardsift.sources.scratch import Workspace
from cardsift.sources.versions import (
    VERSION_COLUMN,
    BeforePublishHook,
    Version,
    require_latest_version,
    iter_committed_versions,
    get_latest_version,
)

log = logging.getLogger(__name__)

TXN_WEEK = "paid_week"
# Hash of all columns except the batch date and audit columns. It only needs to distinguish versions of the same
# transaction, so the collision probability is 2^-64 per pair of versions.
CONTENT_HASH = "content_hash"
# The silver version that a correction was merged into. The correction does not supersede rows appended later.
_MERGED_INTO = "merged_into"


def _rows(spark: SparkSession, silver: str) -> VersionedTable:
    return VersionedTable(spark, silver, [TXN_WEEK])


def _corrections_layer(spark: SparkSession, silver: str) -> VersionedTable:
    return VersionedTable(spark, f"{silver}/_corrections")


def _with_layout_columns(df: DataFrame) -> DataFrame:
    txn_date = (
        (col(TXN_AT) if TXN_AT in df.columns else lit(None))
        .cast("string")
        .try_cast("date")
    )
    content_cols = [name for name in business_columns(df) if name != BATCH_DATE]
    return df.withColumns(
        {CONTENT_HASH: fingerprint(content_cols), TXN_WEEK: week_start(txn_date)}
    )


def _align_audit_columns(table: VersionedTable, df: DataFrame) -> DataFrame:
    """Add or drop audit columns to match those of the target table."""
    if not table.exists():
        return df
    target_cols = table.read().columns
    timestamp = current_timestamp_literal()
    missing_cols = {
        name: timestamp
        for name in AUDIT_COLUMNS
        if name in target_cols and name not in df.columns
    }
    return df.withColumns(missing_cols).drop(
        *(name for name in AUDIT_COLUMNS if name not in target_cols)
    )


def read_silver(spark: SparkSession, silver: str) -> DataFrame:
    """Read current transactions from a silver layer, Parquet directory or catalog table, without internal columns."""
    if not _has_uncompacted_corrections(spark, silver):
        return read_layer(spark, silver).drop(CONTENT_HASH, TXN_WEEK)
    table = _rows(spark, silver)
    state = table.state()
    base_df = table.read_with_versions()
    corrections_df = get_latest_versions(
        _corrections_layer(spark, silver).read_after(state.get("corrections_folded", 0))
    )
    corrected_keys_df = corrections_df.select(
        col(KEY).alias("_key"),
        greatest(_MERGED_INTO, lit(state["since"])).alias("_through"),
    )
    is_superseded = (col(KEY) == col("_key")) & (col(VERSION_COLUMN) <= col("_through"))
    unchanged_df = base_df.join(
        broadcast_if_small(corrected_keys_df), is_superseded, "left_anti"
    ).drop(VERSION_COLUMN, CONTENT_HASH, TXN_WEEK)
    return unchanged_df.union(
        corrections_df.filter(col(IS_LIVE)).select(*unchanged_df.columns)
    )


def _has_uncompacted_corrections(spark: SparkSession, silver: str) -> bool:
    return silver_versions(spark, silver)[1] > _rows(spark, silver).state().get(
        "corrections_folded", 0
    )


def silver_versions(spark: SparkSession, silver: str) -> list[int]:
    """Return the current versions of the base and corrections tables. One increases whenever silver changes."""
    latest_versions = (
        get_latest_version(spark, get_table(spark, silver).location)
        for get_table in (_rows, _corrections_layer)
    )
    return [version.number if version else 0 for version in latest_versions]


def rebuild_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    rules: Sequence[ValidationRule],
    before_publish: BeforePublishHook | None = None,
) -> dict[str, Any]:
    """Overwrite silver with the deduplicated, valid bronze rows, and store and return the quality report.

    Rows that differ only in load time are duplicates, so reruns and re-ingested files add nothing. Quality metrics
    are observed during the write, sharing its single scan and shuffle. Merged corrections are preserved.
    """
    return _clean_bronze_to_silver(
        VersionedTable(spark, bronze), None, silver, rules, before_publish
    )


def update_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    rules: Sequence[ValidationRule],
    before_publish: BeforePublishHook | None = None,
) -> dict[str, Any]:
    """Incrementally clean and report on the rows appended to bronze since the last run.

    Falls back to ``rebuild_silver`` if the rules changed, or if bronze had non-append changes or has no key column.
    """
    bronze_table = VersionedTable(spark, bronze)
    checkpoint = _rows(spark, silver).state().get("cleaned")
    signature_matches = checkpoint and checkpoint["basis"] == _source_signature(
        bronze_table, rules
    )
    if (
        signature_matches
        and "has_replaced_partitions" not in bronze_table.state()
        and KEY in bronze_table.read().columns
    ):
        return _clean_bronze_to_silver(
            bronze_table, checkpoint["through"], silver, rules, before_publish
        )
    return rebuild_silver(spark, bronze, silver, rules, before_publish)


def _source_signature(bronze: VersionedTable, rules: Sequence[ValidationRule]) -> list:
    return [
        bronze.location,
        bronze.state().get("since"),
        *(str(rule.holds) for rule in rules),
    ]


def _clean_bronze_to_silver(
    bronze: VersionedTable,
    after_version: int | None,
    silver: str,
    rules: Sequence[ValidationRule],
    before_publish: BeforePublishHook | None,
) -> dict[str, Any]:
    """Clean and append the bronze rows written after ``after_version``, or fully rebuild silver if it is None."""
    spark, observation = bronze.spark, Observation()
    # Capture the version before reading, so a batch that arrives concurrently is reprocessed rather than skipped.
    bronze_version = get_latest_version(spark, bronze.location)
    signature = _source_signature(bronze, rules)
    raw_df = (
        read_layer(spark, bronze.location)
        if after_version is None
        else bronze.read_after(after_version)
    )
    deduplicated_df = deduplicate_with_counts(raw_df).observe(
        observation, *quality_measures(rules)
    )
    valid_df = (
        deduplicated_df.filter(passes_all_rules(rules))
        .drop(COPY_COUNT)
        .withColumn(CLEANED_AT, current_timestamp_literal())
    )

    def record_run_metadata(version: Version) -> None:
        version.notes["quality"] = [observation.get]
        if bronze_version:
            version.notes["state"]["cleaned"] = {
                "basis": signature,
                "through": bronze_version.number,
            }
        if before_publish:
            before_publish(version)

    if after_version is None:
        _rows(spark, silver).replace(
            _with_layout_columns(valid_df), record_run_metadata
        )
    else:
        append_clean_rows(valid_df, silver, record_run_metadata)
    log.info("cleaned %s into %s: %s", bronze.location, silver, observation.get)
    return observation.get


def read_quality_reports(spark: SparkSession, silver: str) -> list[dict[str, Any]]:
    """Return the stored quality report of each cleaning run, oldest first."""
    reports = []
    for version in iter_committed_versions(spark, silver):
        reports = version.notes.get("quality", []) + reports
        if version.notes.get("holds_earlier_reports"):
            break
    return reports


def append_clean_rows(
    df: DataFrame, silver: str, before_publish: BeforePublishHook | None = None
) -> int:
    """Append already deduplicated and validated rows that are not yet in silver, and return the number appended."""
    table = _rows(df.sparkSession, silver)
    key_cols = [name for name in (KEY, BATCH_DATE) if name in df.columns]
    return append_new_rows(
        table,
        _with_layout_columns(_align_audit_columns(table, df)),
        [*key_cols, CONTENT_HASH],
        before_publish,
    )


def append_new_rows(
    table: VersionedTable,
    df: DataFrame,
    key_cols: Sequence[str],
    before_publish: BeforePublishHook | None = None,
) -> int:
    """Append the rows whose key is not yet in the table, and return the number appended.

    This operation is idempotent. Rows with the same key must belong to the same partition.
    """
    if not table.exists():
        return table.append(df, before_publish)
    with Workspace(table.spark) as workspace:
        return table.append(
            filter_new_rows(table, workspace.store(df), key_cols), before_publish
        )


def filter_new_rows(
    table: VersionedTable, incoming_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in the table, reading only the key columns of matching partitions."""
    # Struct keys are null-safe but slow to sort. A leading hash lets a sort-merge join skip most struct comparisons.
    existing_df = table.read()
    join_keys = {"_identity_hash": xxhash64(*key_cols), "_identity": struct(*key_cols)}
    for name in table.partition_by:
        partition_values = [
            value for (value,) in incoming_df.select(name).distinct().collect()
        ]
        existing_df = existing_df.filter(
            col(name).isin(partition_values)
            | (col(name).isNull() & lit(None in partition_values))
        )
    matched_keys_df = find_matching_rows(
        existing_df.select(*alias_columns(join_keys)),
        incoming_df.select(*alias_columns(join_keys)),
        list(join_keys),
    )
    return (
        incoming_df.withColumns(join_keys)
        .join(matched_keys_df, list(join_keys), "left_anti")
        .drop(*join_keys)
    )


@dataclass(frozen=True)
class DeliveryReport:
    batch_date: date
    inserted: int
    skipped: int


def insert_deliveries(
    df: DataFrame, silver: str, rules: Sequence[ValidationRule]
) -> list[DeliveryReport]:
    """Insert the valid rows that are not in silver under any batch date. Nothing is updated or deleted.

    This is equivalent to loading the batches one by one in date order, but reads silver only once.
    """
    table = _rows(df.sparkSession, silver)
    append_new_rows(
        table,
        _with_layout_columns(
            _align_audit_columns(table, deduplicate_redeliveries(df, rules))
        ),
        [KEY, CONTENT_HASH],
    )

    is_inserted = col("stored")
    incoming_df = df.select(BATCH_DATE, lit(False).alias("stored"))
    counts_df = (
        incoming_df.union(table.read_last_write().select(BATCH_DATE, lit(True)))
        .groupBy(BATCH_DATE)
        .agg(count_if(is_inserted), count_if(~is_inserted) - count_if(is_inserted))
    )
    reports = [DeliveryReport(*row) for row in sorted(counts_df.collect())]
    log.info("added to %s: %s", silver, reports)
    return reports


@dataclass(frozen=True)
class MergeReport:
    inserted: int
    updated: int
    deleted: int


def merge_corrections(
    changes_df: DataFrame, silver: str, rules: Sequence[ValidationRule]
) -> MergeReport:
    """Upsert changes into silver: the change with the latest ``batch_date`` replaces all rows for its transaction.

    An invalid version, such as a void, deletes the transaction. The merge is idempotent and handles out-of-order
    changes. One row is written per changed transaction, and all are committed atomically.
    """
    spark = changes_df.sparkSession
    table = _rows(spark, silver)
    corrections_table = _corrections_layer(spark, silver)
    if not table.exists():
        table.append(_with_layout_columns(changes_df.limit(0)))
    base_df = table.read().drop(CONTENT_HASH, TXN_WEEK)
    changes_df = conform_to_schema(
        _align_audit_columns(table, changes_df), base_df.schema, silver
    )
    existing_versions_df = base_df.select(
        KEY, lit(None).cast("date").alias(REVISION), lit(True).alias(IS_LIVE)
    )
    if corrections_table.exists():
        existing_versions_df = existing_versions_df.union(
            corrections_table.read().select(KEY, BATCH_DATE, IS_LIVE)
        )

    was_live = col(WAS_LIVE)
    is_live = col(IS_LIVE)
    change_conditions = {
        "inserted": ~was_live & is_live,
        "updated": was_live & is_live,
        "deleted": was_live & ~is_live,
    }
    with Workspace(spark) as workspace:
        latest_df = workspace.store(
            get_latest_versions(changes_df).withColumn(
                IS_LIVE, passes_all_rules(rules).eqNullSafe(True)
            )
        )
        newer_versions_df = workspace.store(
            filter_newer_versions(latest_df, existing_versions_df)
        )
        changed_count, *counts = newer_versions_df.agg(
            count("*"), *conditional_counts(change_conditions)
        ).first()
        if changed_count:
            target_version = lit(require_latest_version(spark, silver).number)
            corrections_table.append(
                newer_versions_df.drop(WAS_LIVE).withColumn(
                    _MERGED_INTO, target_version
                )
            )
    report = MergeReport(*counts)
    log.info("merged into %s: %s", silver, report)
    return report


def expire_silver(spark: SparkSession, silver: str) -> list[str]:
    """Compact corrections into the base table, then expire old versions with ``VersionedTable.expire``.

    The corrections table retains each transaction's latest correction, so an older one cannot overwrite it.
    """
    table = _rows(spark, silver)
    corrections_table = _corrections_layer(spark, silver)
    state = table.state()
    reports = read_quality_reports(spark, silver)

    def finalize_compaction(version: Version) -> None:
        version.notes.update(
            state={**state, **version.notes["state"]},
            quality=reports,
            holds_earlier_reports=True,
        )
        if corrections_table.exists():
            corrections_table.replace(get_latest_versions(corrections_table.read()))
            version.notes["state"]["corrections_folded"] = require_latest_version(
                spark, corrections_table.location
            ).number

    table.replace(_with_layout_columns(read_silver(spark, silver)), finalize_compaction)
    return table.expire() + corrections_table.expire()
