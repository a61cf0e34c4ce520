"""Remove invalid and duplicate rows, and report the rejected rows.

Duplicates are always reduced map-side, before the shuffle, so a heavily duplicated row does not cause
partition skew. Null equals null and NaN equals NaN.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from cardsift.functions.rules import ValidationRule, passes_all_rules, rejection_reason
from cardsift.functions.values import quote_identifier
from cardsift.operators.sizing import get_shuffle_partitions
from cardsift.schema import AUDIT_COLUMNS, BATCH_DATE, KEY

COPY_COUNT = "_copies"
_COPIES_PER_CHUNK = 100_000


def business_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in AUDIT_COLUMNS]


def deduplicate_with_counts(df: DataFrame, key: str | None = None) -> DataFrame:
    """Return the distinct rows, with their number of occurrences in ``COPY_COUNT``.

    Audit columns are not compared and keep their earliest value. Pass a ``key`` only if rows that share it are
    known to be duplicates: Spark then reads and shuffles only the columns that are used downstream.
    """
    key_cols = [key] if key else business_columns(df)
    agg_exprs = [
        expr(
            f"{'min' if name in AUDIT_COLUMNS else 'first'}({quote_identifier(name)}) AS {quote_identifier(name)}"
        )
        for name in df.columns
        if name not in key_cols
    ]
    distinct_df = df.groupBy(*map(quote_identifier, key_cols)).agg(
        count("*").alias(COPY_COUNT), *agg_exprs
    )
    return distinct_df.selectExpr(*map(quote_identifier, df.columns), COPY_COUNT)


def deduplicate(df: DataFrame, key: str | None = None) -> DataFrame:
    """Remove duplicate rows, using the same comparison as ``deduplicate_with_counts``.

    With a ``key``, one whole row is selected per key, both before and after the shuffle. On wide rows
    this is several times faster than aggregating each column.
    """
    if not key:
        return deduplicate_with_counts(df).drop(COPY_COUNT)
    window = Window.partitionBy(quote_identifier(key))
    audit_cols = {
        name: F.min(name).over(window) for name in AUDIT_COLUMNS if name in df.columns
    }
    ranked_df = df.withColumns(
        {
            **audit_cols,
            "_copy_no": row_number().over(window.orderBy(quote_identifier(key))),
        }
    )
    return ranked_df.filter(col("_copy_no") == 1).drop("_copy_no")


def clean(
    df: DataFrame, rules: Sequence[ValidationRule], key: str | None = None
) -> DataFrame:
    """Return the distinct rows that pass all validation rules."""
    return deduplicate(df.filter(passes_all_rules(rules)), key)


def get_rejected_rows(
    df: DataFrame,
    rules: Sequence[ValidationRule],
    key: str | None = None,
    copies_per_chunk: int = _COPIES_PER_CHUNK,
) -> DataFrame:
    """Return every row that ``clean`` removes, with a ``reason``: the first failed rule, or ``duplicate``.

    Duplicates are aggregated into counts and then exploded in chunks, which spreads a hot key over many tasks.
    """
    failed_rule = rejection_reason(rules)
    rejected_count = col(COPY_COUNT) - failed_rule.isNull().cast("long")
    chunk_size = least(col(COPY_COUNT) - col("_chunk"), lit(copies_per_chunk)).cast(
        "int"
    )
    # An explicit partition count stops AQE from coalescing the chunks, which are tiny until they are exploded.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        deduplicate_with_counts(df, key)
        .withColumns(
            {
                COPY_COUNT: rejected_count,
                "reason": coalesce(failed_rule, lit("duplicate")),
            }
        )
        .filter(col(COPY_COUNT) > 0)
        .withColumn(
            "_chunk",
            explode(sequence(lit(0), col(COPY_COUNT) - 1, lit(copies_per_chunk))),
        )
        .repartition(num_partitions, "_chunk", *df.columns)
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .select(*df.columns, "reason")
    )


def deduplicate_by_content(df: DataFrame, content_cols: Sequence[str]) -> DataFrame:
    """Deduplicate on ``content_cols``, keeping the id with the earliest batch date (lowest id on ties).

    ``row_count`` is the number of rows with that content and ``id_count`` the number of distinct ids among them.
    """
    return (
        df.groupBy(*content_cols, KEY)
        .agg(F.min(BATCH_DATE).alias(BATCH_DATE), count("*").alias(COPY_COUNT))
        .groupBy(*content_cols)
        .agg(
            F.min(struct(BATCH_DATE, KEY)).alias("first"),
            F.sum(COPY_COUNT).alias("row_count"),
            count("*").alias("id_count"),
        )
        .select(
            f"first.{KEY}",
            f"first.{BATCH_DATE}",
            *content_cols,
            "row_count",
            "id_count",
        )
    )
