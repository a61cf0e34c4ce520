"""Determine which incoming rows to upsert into a target table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, lit, row_number, struct, weekday

from cardsift.functions.rules import ValidationRule, passes_all_rules
from cardsift.operators.cleaning import business_columns
from cardsift.operators.joins import broadcast_if_small
from cardsift.schema import BATCH_DATE, KEY

# These columns track a transaction's current version. A voided transaction is kept as a tombstone (not live), so that
# an older version cannot restore it. A null revision is superseded by any correction.
REVISION = "revision"
IS_LIVE = "is_live"
WAS_LIVE = "was_live"


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def deduplicate_redeliveries(
    df: DataFrame, rules: Sequence[ValidationRule]
) -> DataFrame:
    """Deduplicate the valid rows by content, keeping the earliest batch date and audit values."""
    content_cols = [name for name in business_columns(df) if name != BATCH_DATE]
    min_exprs = [
        F.min(name).alias(name) for name in df.columns if name not in content_cols
    ]
    distinct_df = (
        df.filter(passes_all_rules(rules)).groupBy(*content_cols).agg(*min_exprs)
    )
    return distinct_df.select(*df.columns)


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return each transaction's latest row by batch date. Spark also applies the rank limit before the shuffle."""
    window = Window.partitionBy(KEY).orderBy(desc(BATCH_DATE))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )


def find_matching_rows(
    existing_df: DataFrame, incoming_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows that match an incoming row on ``join_keys``.

    Spark can broadcast only the right side of a left outer or anti join. Filtering the existing table first means
    that a small batch scans it but does not shuffle it.
    """
    return existing_df.join(
        broadcast_if_small(incoming_df.select(*join_keys)), list(join_keys), "left_semi"
    )


def filter_newer_versions(latest_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Keep versions that are new or supersede every existing ``(txn_id, revision, is_live)``, adding ``was_live``."""
    current_version = F.max(struct(REVISION, IS_LIVE)).alias("_in_force")
    revision = col("_in_force")[REVISION]
    is_live = col("_in_force")[IS_LIVE]
    return (
        latest_df.join(
            find_matching_rows(existing_df, latest_df, [KEY])
            .groupBy(KEY)
            .agg(current_version),
            KEY,
            "left",
        )
        .filter(revision.isNull() | (col(BATCH_DATE) > revision))
        .withColumn(WAS_LIVE, is_live.eqNullSafe(True))
        .drop("_in_force")
    )


def union_versions(originals: DataFrame, revisions: DataFrame) -> DataFrame:
    """Union two tables that each have one row per transaction, adding ``in_history``, ``is_current`` and ``is_new``."""

    def add_source_flags(
        df: DataFrame, other_df: DataFrame, in_history: bool
    ) -> DataFrame:
        other_keys = other_df.select(KEY, lit(True).alias("_in_both"))
        return df.join(other_keys, KEY, "left").withColumn(
            "in_history", lit(in_history)
        )

    is_revision = ~col("in_history")
    is_only_version = col("_in_both").isNull()
    return (
        add_source_flags(originals, revisions, in_history=True)
        .unionByName(add_source_flags(revisions, originals, in_history=False))
        .withColumns(
            {
                "is_current": is_revision | is_only_version,
                "is_new": is_revision & is_only_version,
            }
        )
        .drop("_in_both")
    )
