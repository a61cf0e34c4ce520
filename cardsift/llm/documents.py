"""Shared helpers for corpus operators. A document table has an integer ``doc_id``, a ``text`` and any other columns.

Operators work on their own projection and join the results back, which avoids name collisions with the other columns.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.operators.joins import broadcast_if_small
from cardsift.sources.shipping import ship_package

# Composite join key. The text hash distinguishes rows that share a doc_id.
ROW_KEY = ["doc_id", "text_key"]


def text_key() -> Column:
    return F.hash(col("text").cast("string"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"),
        text_key().alias("text_key"),
        col("text").cast("string"),
    )


def unused_column_name(rows: DataFrame) -> str:
    name = "_found"
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    output_col: str,
    how: str,
    key: Column | None = None,
) -> DataFrame:
    """Join ``findings`` to ``docs`` on ``ROW_KEY``, as a struct column named ``output_col``."""
    finding = col(output_col)
    condition = col("doc_id").eqNullSafe(finding["doc_id"]) & (
        (text_key() if key is None else key) == finding["text_key"]
    )
    return docs.join(findings.select(struct("*").alias(output_col)), condition, how)


def anti_join_rows(
    docs: DataFrame, excluded: DataFrame, key: Column | None = None
) -> DataFrame:
    """Drop rows matching the materialized ``excluded`` keys. Shuffles only if the keys are too large to broadcast."""
    return join_findings(
        docs,
        broadcast_if_small(excluded.select(*ROW_KEY)),
        unused_column_name(docs),
        "anti",
        key,
    )


def map_arrow_batches(
    rows: DataFrame, task: Callable[..., Iterator[tuple]], ddl: str, **kwargs: object
) -> DataFrame:
    """Run ``task(batches, **kwargs)`` via ``mapInArrow``. It must yield tuples of arrays in ``ddl`` column order."""
    ship_package(rows.sparkSession)
    schema = StructType.fromDDL(ddl)
    use_large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)
    return rows.mapInArrow(
        partial(_as_batches, partial(task, **kwargs), arrow_schema), schema
    )


def _as_batches(
    task: Callable, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for columns in task(batch for batch in batches if len(batch)):
        if len(columns[0]):
            yield pa.RecordBatch.from_arrays(list(columns), schema=schema)
