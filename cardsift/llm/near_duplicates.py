"""Group near duplicates: find candidates with MinHash LSH, filter by signature, and verify on full shingle sets.

Buckets are never expanded into pairs. Sets are compared in *tiles* of at most two blocks, and each tile returns only
the links needed to connect its components:

1. Identical sets are deduplicated.
2. Each set is compared with the most central set in its buckets. This resolves a group of any size in linear time.
3. Buckets that still contain several groups are tiled, skipping comparisons within the largest group. If a bucket
   exceeds a block, for example due to shared boilerplate, sets with too many unique shingles to match any other set
   are pruned first.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cardsift.llm.arrays import (
    to_list_array,
    get_string_buffers,
    split_batches,
    list_offsets,
    mix64,
    offsets_to_parent_indices,
    segment_sums,
)
from cardsift.llm.components import connected_components
from cardsift.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    map_arrow_batches,
    unused_column_name,
)
from cardsift.llm.minhash import BAND_MASK, MinHash
from cardsift.operators.joins import broadcast_if_small
from cardsift.sources.scratch import Workspace, materialize_as_parquet

BLOCK_SETS = 200
_BLOCK_SHINGLES = 500_000
_SKETCH_SCHEMA = "doc_id long, text_key int, n_shingles long, sum_a long, sum_b long, signature binary, buckets array<long>"
# Two sums over a set's shingles form a 128-bit fingerprint.
_FINGERPRINT_COLUMNS = ["sum_a", "sum_b"]


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return one row per id with ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    Documents are linked when the Jaccard similarity of their lowercased word shingles reaches the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is marked as ``kept``.
    ``block_sets`` only controls the amount of work per task.

    Texts that are null or have no words never match. The ``n_rows`` rows that share an id count as one document,
    which can match on any of its texts and reports the size of its largest shingle set. A null id never matches
    and is always kept.
    """
    texts = select_keyed_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.store(
            map_arrow_batches(texts, _compute_sketches, _SKETCH_SCHEMA, minhash=minhash)
        )
        valid_df = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        first_row = min_by(
            struct(*ROW_KEY, "n_shingles", "signature", "buckets"), struct(*ROW_KEY)
        )
        sets = (
            valid_df.groupBy(*_FINGERPRINT_COLUMNS)
            .agg(first_row.alias("first"))
            .select(*_FINGERPRINT_COLUMNS, "first.*")
        )
        sets = workspace.store(sets.withColumn("set_no", monotonically_increasing_id()))
        exact_links = valid_df.join(
            sets.select(*_FINGERPRINT_COLUMNS, col("doc_id").alias("label")),
            _FINGERPRINT_COLUMNS,
        )

        links = _LinkSearch(workspace, sets, texts, minhash, block_sets).links()
        components = connected_components(
            exact_links.select("doc_id", "label").union(links.select("doc_id", "label"))
        )
        sizes = sketches.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows")
        )
        return materialize_as_parquet(
            sizes.join(components, col("doc_id") == col("node"), "left").select(
                "doc_id",
                "n_shingles",
                coalesce("component", "doc_id").alias("component_id"),
                col("component").isNull().alias("kept"),
                "n_rows",
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the kept document of each group with all its columns, deduplicated by id and text.

    Only rows that share an id are shuffled to find these exact duplicates.
    """
    groups = near_duplicate_groups(docs, minhash)
    join_key = unused_column_name(docs)

    def filter_docs(selected_groups: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(selected_groups.select(col("doc_id").alias(join_key)))
        return docs.join(ids, col("doc_id").eqNullSafe(col(join_key)), how)

    is_kept = col("kept")
    shares_id = col("n_rows") > 1
    unique_df = filter_docs(groups.filter(~is_kept | shares_id), "anti")
    shared_ids = groups.filter(is_kept & shares_id)
    return (
        unique_df
        if shared_ids.isEmpty()
        else unique_df.union(
            filter_docs(shared_ids, "semi").dropDuplicates(["doc_id", "text"])
        )
    )


class _LinkSearch:
    """Finds links between distinct shingle sets. A link's ``label`` is the id of a document in the same group."""

    def __init__(
        self,
        workspace: Workspace,
        sets: DataFrame,
        texts: DataFrame,
        minhash: MinHash,
        block_sets: int,
    ) -> None:
        self._work, self._minhash = workspace, minhash
        load = greatest(
            lit(1 / block_sets), least(col("n_shingles") / _BLOCK_SHINGLES, lit(1.0))
        )
        memberships = sets.select("set_no", explode("buckets").alias("bucket"))
        shared_buckets = workspace.store(
            memberships.groupBy("bucket").count().filter(col("count") > 1)
        )
        self._members = workspace.store(memberships.join(shared_buckets, "bucket"))
        centrality = self._members.groupBy("set_no").agg(
            F.sum("count").alias("centrality")
        )
        candidates = sets.select(
            "set_no", *ROW_KEY, "n_shingles", "signature", "buckets", load.alias("load")
        )
        self._suspects = workspace.store(
            candidates.join(centrality, "set_no")
            .join(texts, ROW_KEY)
            .dropDuplicates(["set_no"])
        )

    def links(self) -> DataFrame:
        centre_links = self._compare(self._tiles_around_centres())
        return centre_links.union(
            self._compare(self._tiles_between_groups(centre_links))
        )

    def _tiles_around_centres(self) -> DataFrame:
        store = self._work.store
        rank = struct(
            "centrality", bitwise_not("doc_id").alias("seniority"), "set_no"
        ).alias("rank")
        ranked = self._members.join(
            self._suspects.select("set_no", "load", rank), "set_no"
        )
        centres = store(ranked.groupBy("bucket").agg(F.max("rank").alias("centre")))
        assignments = (
            ranked.join(centres, "bucket")
            .groupBy("set_no", "load")
            .agg(F.max("centre")["set_no"].alias("centre"))
        )
        assignments = store(assignments.filter(col("set_no") != col("centre")))
        sizes = store(
            assignments.groupBy("centre").agg(ceil(F.sum("load")).alias("blocks"))
        )
        member_rows = assignments.join(sizes, "centre").select(
            "centre", _assign_block(col("blocks")).alias("block"), "set_no"
        )
        centre_rows = sizes.select(
            "centre", explode(sequence(lit(0), col("blocks") - 1)), "centre"
        )
        tile = struct("centre", "block", lit(0).alias("band"))
        return member_rows.union(centre_rows).select(
            _tile_key(tile), "set_no", col("set_no").alias("label")
        )

    def _tiles_between_groups(self, links: DataFrame) -> DataFrame:
        labels = links.groupBy("set_no").agg(F.min("label").alias("label"))
        labelled = self._suspects.join(labels, "set_no", "left")
        labelled = labelled.select(
            "set_no", "load", coalesce("label", "doc_id").alias("label")
        )
        members = self._work.store(self._members.drop("count").join(labelled, "set_no"))
        buckets = self._mixed_buckets(members)
        is_oversized = col("blocks") > 2
        if not buckets.filter(is_oversized).isEmpty():
            mixed_members = members.join(buckets, "bucket")
            unmatchable = self._loners(
                mixed_members.filter(is_oversized).select("set_no")
            )
            remaining = mixed_members.join(
                unmatchable, (col("set_no") == col("loner")) & is_oversized, "anti"
            )
            members = self._work.store(remaining.select(*members.columns))
            buckets = self._mixed_buckets(members)
        members = members.join(buckets, "bucket")

        # Assign the largest group to the last blocks and compare it only with the other groups' blocks.
        in_largest = col("label") == col("largest")
        n_minor = col("minor_blocks")
        block = when(
            in_largest, n_minor + _assign_block(col("blocks") - n_minor)
        ).otherwise(_assign_block(n_minor))
        partner_blocks = sequence(
            lit(0), when(in_largest, n_minor).otherwise(col("blocks")) - 1
        )
        block_pairs = members.select(
            "*", block.alias("block"), explode(partner_blocks).alias("partner")
        )
        band = col("bucket").bitwiseAND(BAND_MASK).alias("band")
        tile = struct(
            "bucket", least("block", "partner"), greatest("block", "partner"), band
        )
        return block_pairs.filter(col("block") != col("partner")).select(
            _tile_key(tile), "set_no", "label"
        )

    def _mixed_buckets(self, members: DataFrame) -> DataFrame:
        """Return the buckets that contain multiple labels, with their ``largest`` group and required block counts."""
        groups = members.groupBy("bucket", "label").agg(F.sum("load").alias("load"))
        minor_blocks = ceil(F.sum("load") - F.max("load"))
        buckets = groups.groupBy("bucket").agg(
            F.max(struct("load", "label"))["label"].alias("largest"),
            minor_blocks.alias("minor_blocks"),
            (minor_blocks + ceil(F.max("load"))).alias("blocks"),
        )
        return self._work.store(buckets.filter(col("minor_blocks") > 0))

    def _loners(self, candidates: DataFrame) -> DataFrame:
        """Return the sets that share too few shingles with all other candidates combined to match any of them."""
        sets = self._suspects.join(candidates, "set_no", "semi").select(
            "set_no", "text"
        )
        shingles = map_arrow_batches(
            sets,
            _count_shingles,
            "shingle long, set_no long, size int, sets long",
            minhash=self._minhash,
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            F.sum("sets").alias("sets"),
            F.min("set_no").alias("loner"),
            F.min("size").alias("size"),
        )
        unique_counts = (
            shingle_stats.filter(col("sets") == 1).groupBy("loner", "size").count()
        )
        size = col("size").cast("long")
        below_threshold = (
            100 * (size - col("count")) < self._minhash.threshold_percent * size
        )
        return self._work.store(unique_counts.filter(below_threshold).select("loner"))

    def _compare(self, tiles: DataFrame) -> DataFrame:
        """Return the links within each tile. Text is shuffled to a tile only for sets that pass signature screening."""
        signatures = tiles.join(
            self._suspects.select("set_no", "signature", "buckets"), "set_no"
        )
        earlier_buckets = F.slice(
            "buckets", 1, col("tile").bitwiseAND(BAND_MASK).cast("int")
        )
        signatures = _gather(
            signatures.withColumn("earlier", earlier_buckets),
            "set_no",
            "label",
            "signature",
            "earlier",
        )
        candidates = map_arrow_batches(
            signatures,
            _screen_candidates,
            "tile long, set_no long",
            minhash=self._minhash,
        )
        texts = _gather(
            candidates.join(self._suspects, "set_no"),
            "centrality",
            "doc_id",
            "set_no",
            "text",
        )
        links = map_arrow_batches(
            texts,
            _verify_candidates,
            "set_no long, doc_id long, label long",
            minhash=self._minhash,
        )
        return self._work.store(links)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("set_no"), n_blocks)


def _tile_key(tile: Column) -> Column:
    """Hash a tile to a key with the band index in the low byte, as for bucket keys.

    Collisions are harmless: tiles with the same key are compared as a single tile.
    """
    return xxhash64(tile).bitwiseAND(~BAND_MASK).bitwiseOR(tile["band"]).alias("tile")


def _gather(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy("tile").agg(collect_list(struct(*columns)).alias("sets"))


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[tuple]:
    """Yield each row's key, shingle count, fingerprint, signature and LSH buckets.

    Signatures keep one byte of each MinHash value, so collisions can only add false positives during screening.
    """
    for batch in split_batches(batches):
        shingles, offsets = minhash.shingle_sets(batch["text"])
        minima = minhash.minima(shingles, offsets)
        yield (
            *batch.select(ROW_KEY).columns,
            np.diff(offsets),
            segment_sums(shingles, offsets).view(np.int64),
            segment_sums(mix64(shingles), offsets).view(np.int64),
            [row.tobytes() for row in minima.astype(np.uint8)],
            to_list_array(
                minhash.buckets(minima).ravel(),
                np.arange(len(batch) + 1) * minhash.bands,
            ),
        )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[tuple]:
    """Yield each distinct shingle in a batch, with one set that contains it and the number of sets that do."""
    for batch in split_batches(batches):
        shingles, offsets = minhash.shingle_sets(batch["text"])
        distinct, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        rows = offsets_to_parent_indices(offsets)[first_indices]
        yield distinct.view(np.int64), batch["set_no"].take(rows), np.diff(offsets)[
            rows
        ], counts


def _screen_candidates(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[tuple]:
    for batch in batches:
        sets, offsets, tiles = (
            batch["sets"].flatten(),
            list_offsets(batch["sets"]),
            batch["tile"].to_numpy(),
        )
        signatures, labels = (
            get_string_buffers(sets.field("signature"))[0].reshape(len(sets), -1),
            sets.field("label").to_numpy(),
        )
        earlier_buckets = sets.field("earlier")
        buckets_by_tile = np.split(
            earlier_buckets.flatten().to_numpy(),
            list_offsets(earlier_buckets)[offsets[1:-1]],
        )
        is_candidate = np.concatenate(
            [
                minhash.plausible(
                    signatures[start:end],
                    labels[start:end],
                    buckets.reshape(end - start, -1),
                )
                for buckets, (start, end) in zip(
                    buckets_by_tile, pairwise(offsets.tolist())
                )
            ]
        )
        yield tiles[offsets_to_parent_indices(offsets)[is_candidate]], sets.field(
            "set_no"
        ).filter(is_candidate)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[tuple]:
    """Link each set to the most central set in its group, so that tiles sharing a centre use the same label."""
    for batch in batches:
        sets = batch["sets"].flatten()
        offsets = list_offsets(batch["sets"])
        ids = sets.field("doc_id").to_numpy()
        texts = sets.field("text")
        order = np.lexsort(
            (
                ids,
                -sets.field("centrality").to_numpy(),
                offsets_to_parent_indices(offsets),
            )
        )
        labels = np.empty_like(ids)
        for rows in np.split(order, offsets[1:-1]):
            labels[rows] = ids[rows][minhash.groups(texts.take(rows))]
        is_linked = labels != ids
        yield sets.field("set_no").filter(is_linked), ids[is_linked], labels[is_linked]
