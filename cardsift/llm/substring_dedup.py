"""Exact substring deduplication: remove long passages found in earlier documents, without shuffling every window.

Recompression assigns each window of words an anchor symbol, and equal windows get equal anchors. Consecutive windows
with the same anchor form a *span*, and only spans are shuffled:

1. A span whose anchor occurs in no other document is unique.
2. A span with the same windows as a span in an earlier document is a full duplicate.
3. Where different spans share an anchor, as at the ends of a duplicate passage, windows are compared individually.

Windows are equal when their anchors and 64-bit fingerprints match. All comparisons are aggregates joined back to
their rows, so a hot key, such as a passage in a third of the corpus, is pre-aggregated before the shuffle and split
across tasks in the join.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    struct,
    when,
)

from cardsift.llm.arrays import (
    RangeHasher,
    to_list_array,
    run_start_mask,
    split_batches,
    list_offsets,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
    text_slices,
)
from cardsift.llm.documents import (
    ROW_KEY,
    join_findings,
    select_keyed_texts,
    map_arrow_batches,
    unused_column_name,
)
from cardsift.llm.recompression import window_anchors
from cardsift.llm.words import split_words
from cardsift.sources.scratch import Workspace, materialize_as_parquet

WINDOW_WORDS = 50
_COMPARED_BYTES = 4 * 1024 * 1024
_SPAN_SCHEMA = (
    "anchor long, content long, doc_id long, text_key int, first int, windows int"
)
_REMOVAL_RESULT_SCHEMA = "struct<text string, n_words long, n_removed long, removed_spans array<struct<start long, end long>>>"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Every row is returned, with the shortened ``text``, ``n_words``, ``n_removed`` and ``removed_spans`` (word
    indices, end-exclusive). These overwrite input columns of the same names. Whitespace following a removed word is
    also removed; all other text is unchanged. Duplicates are detected on the input, before any removal.

    Null text stays null and has zero words. Duplicates within a document, or between rows that share an id, are
    kept. Rows with a null id are left unchanged and cause no removals elsewhere. Texts may have any length.
    """
    result_col = unused_column_name(docs)
    fields = {
        field: col(result_col)[field]
        for field in ("text", "n_words", "n_removed", "removed_spans")
    }
    return (
        _with_removal_result(docs, result_col, window)
        .withColumns(fields)
        .drop(result_col)
    )


def deduplicate_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, length_column: str | None = None
) -> DataFrame:
    """Like ``remove_repeated_passages``, but keep the input columns and drop rows whose words were all removed.

    In modified rows, ``length_column`` is set to the new length of the text.
    """
    result_col = unused_column_name(docs)
    result = col(result_col)
    updates = {"text": result["text"]}
    if length_column:
        new_length = length(result["text"]).cast(docs.schema[length_column].dataType)
        updates[length_column] = when(result["n_removed"] > 0, new_length).otherwise(
            col(length_column)
        )
    should_keep = (result["n_removed"] == 0) | (result["n_removed"] < result["n_words"])
    return (
        _with_removal_result(docs, result_col, window)
        .where(should_keep)
        .withColumns(updates)
        .drop(result_col)
    )


def _with_removal_result(docs: DataFrame, result_col: str, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least one word")

    @arrow_udf(_REMOVAL_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[rows], spans[rows], window)
                for rows in text_slices(texts)
            ]
        )

    joined = join_findings(
        docs, _find_repeated_spans(select_keyed_texts(docs), window), result_col, "left"
    )
    # Mark the UDF nondeterministic so Spark does not evaluate it twice when the result is filtered.
    return joined.withColumn(
        result_col,
        remove_spans_udf.asNondeterministic()(
            col("text").cast("string"), col(result_col)["stretches"]
        ),
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Collect each row's spans that occur in an earlier document into ``stretches``, omitting rows with none."""
    texts = texts.where(col("doc_id").isNotNull())
    first_doc_id = F.min("doc_id").alias("owner")
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("shared")
    with Workspace(texts.sparkSession) as workspace:
        spans = workspace.store(
            map_arrow_batches(texts, _find_spans, _SPAN_SCHEMA, window=window)
        )
        anchors = spans.groupBy("anchor").agg(
            is_shared, (F.min("content") < F.max("content")).alias("varied")
        )
        candidates = workspace.store(
            spans.join(
                workspace.store(anchors.where("shared").drop("shared")), "anchor"
            )
        )
        workspace.discard(spans)

        def join_first_doc_id(df: DataFrame, how: str) -> DataFrame:
            first_doc_ids = (
                df.groupBy("anchor", "content")
                .agg(first_doc_id, is_shared)
                .where("shared")
                .drop("shared")
            )
            return df.join(workspace.store(first_doc_ids), ["anchor", "content"], how)

        is_duplicate = coalesce(col("owner") < col("doc_id"), lit(False))
        annotated_spans = workspace.store(join_first_doc_id(candidates, "left"))
        unresolved_spans = _group_spans_by_row(
            annotated_spans.where(col("varied") & ~is_duplicate), "anchor"
        )
        unresolved_texts = texts.join(unresolved_spans, ROW_KEY)
        windows = workspace.store(
            map_arrow_batches(
                unresolved_texts,
                _compare_windows,
                f"{_SPAN_SCHEMA}, settled boolean",
                window=window,
            )
        )
        unresolved_windows = join_first_doc_id(windows.where(~col("settled")), "inner")
        duplicates = (
            annotated_spans.where(is_duplicate),
            windows.where("settled"),
            unresolved_windows.where(is_duplicate),
        )
        duplicates = reduce(
            DataFrame.union,
            (df.select(*ROW_KEY, "first", "windows") for df in duplicates),
        )
        return materialize_as_parquet(_group_spans_by_row(duplicates))


def _group_spans_by_row(spans: DataFrame, *extra_cols: str) -> DataFrame:
    return spans.groupBy(*ROW_KEY).agg(
        collect_set(struct("first", "windows", *extra_cols)).alias("stretches")
    )


def _find_spans(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        hashes = words.hashes()
        counts = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        rows = offsets_to_parent_indices(counts_to_offsets(counts))
        anchors = window_anchors(hashes, window)[starts]
        span_starts = np.flatnonzero(run_start_mask(anchors) | run_start_mask(rows))
        fingerprints = np.add.reduceat(
            mix64(RangeHasher(hashes).windows(window)[starts]), span_starts
        )
        rows = rows[span_starts]
        yield (
            anchors[span_starts].view(np.int64),
            fingerprints.view(np.int64),
            *batch.select(ROW_KEY).take(rows).columns,
            starts[span_starts] - words.offsets[rows],
            np.diff(span_starts, append=len(starts)),
        )


def _compare_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Explode spans into single windows, except where they duplicate an earlier document in the same batch.

    With this map-side deduplication, each batch sends only one copy of a very common passage to the shuffle.
    """
    for batch in split_batches(batches, _COMPARED_BYTES):
        words = split_words(batch["text"])
        spans = batch["stretches"].flatten()
        counts = spans.field("windows").to_numpy()
        span_indices = offsets_to_parent_indices(counts_to_offsets(counts))
        window_starts = concat_ranges(spans.field("first").to_numpy(), counts)
        rows = offsets_to_parent_indices(list_offsets(batch["stretches"]))[span_indices]
        anchors = spans.field("anchor").to_numpy()[span_indices]
        doc_ids = batch["doc_id"].to_numpy()[rows]
        fingerprints = (
            RangeHasher(words.hashes())
            .windows(window)[words.offsets[rows] + window_starts]
            .view(np.int64)
        )
        is_local_duplicate = (
            doc_ids
            > pd.Series(doc_ids)
            .groupby([anchors, fingerprints], sort=False)
            .transform("min")
            .to_numpy()
        )
        span_starts = np.flatnonzero(
            ~is_local_duplicate
            | run_start_mask(is_local_duplicate)
            | run_start_mask(span_indices)
        )
        yield (
            anchors[span_starts],
            fingerprints[span_starts],
            *batch.select(ROW_KEY).take(rows[span_starts]).columns,
            window_starts[span_starts],
            np.diff(span_starts, append=len(window_starts)),
            is_local_duplicate[span_starts],
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray, window: int) -> pa.StructArray:
    words = split_words(texts)
    flat_spans = spans.flatten()
    starts = (
        words.offsets[offsets_to_parent_indices(list_offsets(spans))]
        + flat_spans.field("first").to_numpy()
    )
    ends = starts + flat_spans.field("windows").to_numpy() + (window - 1)
    size = len(words.starts) + 1
    rows = offsets_to_parent_indices(words.offsets)
    is_removed = (
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    ).cumsum()[:-1] > 0

    bounds = np.flatnonzero(
        np.append(run_start_mask(is_removed) | run_start_mask(rows), True)
    )
    is_removed_run = is_removed[bounds[:-1]]
    starts = bounds[:-1][is_removed_run]
    ends = bounds[1:][is_removed_run]
    rows = rows[starts]
    removed_spans = pa.StructArray.from_arrays(
        [starts - words.offsets[rows], ends - words.offsets[rows]], ["start", "end"]
    )
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    text_ends = words.borders[1:] - 1
    removed_bytes = (
        np.minimum(np.append(words.starts, len(words.content))[ends], text_ends[rows])
        - words.starts[starts]
    )
    keep_mask = np.ones(len(words.content), bool)
    keep_mask[text_ends] = keep_mask[
        concat_ranges(words.starts[starts], removed_bytes)
    ] = False
    offsets = counts_to_offsets(
        text_ends - words.borders[:-1] - segment_sums(removed_bytes, span_offsets)
    )
    deduplicated = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(words.content[keep_mask])
    )
    columns = {
        "text": pc.if_else(texts.is_valid(), deduplicated.cast(texts.type), None),
        "n_words": words.counts,
        "n_removed": segment_sums(ends - starts, span_offsets),
        "removed_spans": to_list_array(removed_spans, span_offsets),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
