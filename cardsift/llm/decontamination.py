"""Detect benchmark questions in documents, including variants with different numbers, names and units.

Both inputs are split into sliding token windows, once verbatim and once as templates. A Bloom filter drops corpus
windows that cannot match, and the rest are joined on their hashes. Matches with the same alignment between a document
and an item are merged into a passage. Its slots are *consistent* if the document applies the same substitution
throughout: equal values stay equal, and distinct names stay distinct. For example, "Ann owes Bob, so Ann pays" matches
"Cem owes Dee, so Cem pays", whereas "Cem owes Dee, so Dee pays" is a different question.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    zeroifnull,
    zip_with,
)

from cardsift.llm.arrays import (
    RangeHasher,
    to_list_array,
    split_batches,
    counts_to_offsets,
    offsets_to_parent_indices,
)
from cardsift.llm.documents import (
    ROW_KEY,
    join_findings,
    select_keyed_texts,
    map_arrow_batches,
    anti_join_rows,
)
from cardsift.llm.templates import LITERAL, NAME, Tokens, tokenize
from cardsift.sources.scratch import Workspace, materialize_as_parquet

_WINDOW_SCHEMA = "doc_id long, text_key int, hash long, place int, width int, slots array<struct<kind byte, value long>>"
# Hash bit offsets of the three Bloom filter probes. Hitting the filter's size cap only adds false positives.
_PROBE_SHIFTS = (36, 18, 0)
_FILTER_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching token windows.

    A window spans ``window`` tokens, or the whole item if shorter, and needs at least ``min_literals`` non-slot tokens.
    If none of an item's windows qualifies, they are widened until one does, up to the item's length. Items with fewer
    than ``min_literals`` literals only match verbatim, and items with fewer than ``min_literals`` tokens never match.
    """

    window: int = 10
    min_literals: int = 5


def find_shared_passages(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Find passages shared between ``docs`` and a benchmark with ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``text_key``, ``item_id``, ``first_token``, ``end_token``, ``changed_slots`` and
    ``consistent``. Items that share a window each get a passage, checked against their own slot values. Null or empty
    texts and items with too few tokens never match. Null ids are treated as regular ids. Texts have no length limit.
    """
    items = select_keyed_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    with Workspace(docs.sparkSession) as workspace:
        item = struct("doc_id", "text_key", "place", "width", "slots").alias("item")
        item_windows = workspace.store(
            map_arrow_batches(
                items, _item_windows, _WINDOW_SCHEMA, matching=matching
            ).select("hash", item)
        )
        width_counts = dict(item_windows.groupBy("item.width").count().collect())
        bloom = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_windows, sum(width_counts.values()))
        )
        doc_windows = map_arrow_batches(
            select_keyed_texts(docs),
            _document_windows,
            _WINDOW_SCHEMA,
            widths=sorted(width_counts),
            bloom=bloom,
        )
        return materialize_as_parquet(
            _merge_into_passages(doc_windows.join(item_windows, "hash"))
        )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched ``item_ids`` and whether any is ``reparameterised``.

    Only consistent passages count. Duplicate rows are preserved, and an empty benchmark flags nothing.
    """
    leaks = (
        find_shared_passages(docs, benchmark, matching)
        .filter("consistent")
        .groupBy(*ROW_KEY)
    )
    leaks = leaks.agg(
        sort_array(collect_set("item_id")).alias("items"),
        F.max("changed_slots").alias("changed"),
    )
    return join_findings(
        select_keyed_texts(docs).drop("text"), leaks, "leak", "left", col("text_key")
    ).select(
        "doc_id",
        col("leak").isNotNull().alias("contaminated"),
        coalesce("leak.items", array()).alias("item_ids"),
        (zeroifnull("leak.changed") > 0).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows that share a consistent passage with the benchmark, preserving all columns."""
    return anti_join_rows(
        docs, find_shared_passages(docs, benchmark, matching).filter("consistent")
    )


def _build_bloom_filter(item_windows: DataFrame, n_windows: int) -> np.ndarray:
    n_bits = min(
        1 << (_FILTER_BITS_PER_WINDOW * max(n_windows, 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = array(
        *(
            shiftrightunsigned("hash", shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    words = item_windows.select(explode(probes).alias("bit")).groupBy(
        shiftright("bit", 6).alias("word")
    )
    words = words.agg(
        expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")
    ).toArrow()
    bloom = np.zeros(n_bits // 64, "<i8")
    bloom[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom.view(np.uint8)


def _merge_into_passages(matches: DataFrame) -> DataFrame:
    def bind_slots(item_slot: Column, doc_slot: Column) -> Column:
        return struct(
            item_slot["kind"].alias("kind"),
            item_slot["value"].alias("asked"),
            doc_slot["value"].alias("found"),
        )

    def all_distinct(bindings: Column, field: str) -> Column:
        return size(array_distinct(bindings[field])) == size(bindings)

    alignment = struct(
        "item.text_key", col("place") - col("item.place"), size("slots") > 0
    )
    passages = matches.groupBy(
        *ROW_KEY, col("item.doc_id").alias("item_id"), alignment.alias("alignment")
    ).agg(
        F.min("place").alias("first_token"),
        F.max(col("place") + col("width")).alias("end_token"),
        array_distinct(
            flatten(collect_set(zip_with("item.slots", "slots", bind_slots)))
        ).alias("bindings"),
    )
    bindings = col("bindings")
    name_bindings = F.filter(bindings, lambda slot: slot["kind"] == NAME)
    return passages.select(
        *ROW_KEY,
        "item_id",
        "first_token",
        "end_token",
        size(F.filter(bindings, lambda slot: slot["asked"] != slot["found"])).alias(
            "changed_slots"
        ),
        (all_distinct(bindings, "asked") & all_distinct(name_bindings, "found")).alias(
            "consistent"
        ),
    )


def _item_windows(
    batches: Iterator[pa.RecordBatch], matching: MatchSettings
) -> Iterator[tuple]:
    for batch in split_batches(batches):
        tokens = tokenize(batch["text"])
        for view in _token_views(tokens):
            literal_cumsum = counts_to_offsets(view.kinds == LITERAL)
            hasher = RangeHasher(view.template())
            widths = _window_widths(tokens.offsets, literal_cumsum, matching)
            for width in np.unique(widths).tolist():
                has_min_literals = (
                    literal_cumsum[width:] - literal_cumsum[:-width]
                    >= matching.min_literals
                )
                starts = np.flatnonzero(
                    has_min_literals & (widths[: len(has_min_literals)] == width)
                )
                yield _build_window_columns(
                    batch, view, starts, width, hasher.windows(width)
                )


def _window_widths(
    offsets: np.ndarray, literal_cumsum: np.ndarray, matching: MatchSettings
) -> np.ndarray:
    """Return the window width of each token's item. ``literal_cumsum`` counts the literals before each position."""
    item_indices = offsets_to_parent_indices(offsets)
    lengths = np.diff(offsets)
    ends = np.searchsorted(literal_cumsum, literal_cumsum[:-1] + matching.min_literals)
    starts = np.flatnonzero(ends <= offsets[item_indices + 1])
    min_widths = lengths.copy()
    np.minimum.at(min_widths, item_indices[starts], ends[starts] - starts)
    return np.minimum(np.maximum(min_widths, matching.window), lengths)[item_indices]


def _document_windows(
    batches: Iterator[pa.RecordBatch], widths: Sequence[int], bloom: Broadcast
) -> Iterator[tuple]:
    bitset = bloom.value
    for batch in split_batches(batches):
        for view in _token_views(tokenize(batch["text"])):
            hasher = RangeHasher(view.template())
            for width in widths:
                hashes = candidates = hasher.windows(width)
                starts = np.arange(len(hashes))
                for shift in _PROBE_SHIFTS:
                    probes = (candidates >> shift).view(np.int64) & (
                        8 * len(bitset) - 1
                    )
                    hits = np.flatnonzero(
                        (bitset[probes >> 3] >> (probes & 7).astype(np.uint8) & 1).view(
                            bool
                        )
                    )
                    starts = starts[hits]
                    candidates = candidates[hits]
                yield _build_window_columns(batch, view, starts, width, hashes)


def _token_views(tokens: Tokens) -> tuple[Tokens, Tokens]:
    """Return the template and all-literal views. Case affects name detection, so re-cased copies need the latter."""
    return tokens, tokens._replace(kinds=np.full_like(tokens.kinds, LITERAL))


def _build_window_columns(
    batch: pa.RecordBatch,
    tokens: Tokens,
    starts: np.ndarray,
    width: int,
    hashes: np.ndarray,
) -> tuple:
    """Build the ``_WINDOW_SCHEMA`` columns, dropping windows that cross a text boundary."""
    rows = np.searchsorted(tokens.offsets, starts, "right") - 1
    in_bounds = starts + width <= tokens.offsets[rows + 1]
    rows, starts = rows[in_bounds], starts[in_bounds]
    window_indices, slot_offsets = np.nonzero(
        tokens.kinds[starts[:, None] + np.arange(width)]
    )
    positions = starts[window_indices] + slot_offsets
    slots = pa.StructArray.from_arrays(
        [tokens.kinds[positions], tokens.values[positions].view(np.int64)],
        ["kind", "value"],
    )
    return (
        *batch.select(ROW_KEY).take(rows).columns,
        hashes[starts].view(np.int64),
        starts - tokens.offsets[rows],
        np.full(len(starts), width),
        to_list_array(
            slots, np.searchsorted(window_indices, np.arange(len(starts) + 1))
        ),
    )
