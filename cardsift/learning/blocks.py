"""Cached blocks of binned training rows, and the Spark job that aggregates histograms over them.

Blocks are stored in an RDD because boosting reads them a hundred times or more, and would otherwise plan a query
and convert every row on each pass. Spark still copies each cached block to Python on every pass, which takes longer
than the aggregation. When shared storage is a mounted directory, only the margins are therefore cached, and tasks
memory-map the rest of each block from that directory.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, explode, floor, get, lit, pmod

from cardsift.functions.hashing import seeded_hash
from cardsift.learning.packing import (
    BLOCK_SCHEMA,
    FRAGMENT_SCHEMA,
    PackedRows,
    bin_into_fragments,
    merge_fragments,
    store_rows,
    load_rows,
)
from cardsift.learning.training_sets import TrainingSet
from cardsift.learning.trees import (
    SelectedSplits,
    TreeGrower,
    SplitRequest,
    Tree,
    add_trees,
    choose_splits,
    build_histogram,
)
from cardsift.schema import DEFAULT_SEED, LABEL, VECTOR
from cardsift.sources.files import (
    make_dir,
    mounted_path,
    remove_checkpoint,
    remove_dir_if_owned,
)
from cardsift.sources.scratch import new_scratch_path

BLOCK_ROWS = 50_000
_BLOCKS_PER_TASK = 32
_BLOCKS_PER_CHUNK = 8
# Minimum models per core needed to keep the cluster busy without splitting a model across tasks.
_MODELS_PER_CORE = 4
_FAN_IN = 64
# Up to this many leaf histograms across all tasks, collecting them to the driver is faster than shuffling.
_DIRECT_SUM_LEAVES = 8192
# Tasks apply recent trees on the fly, because rewriting the cached margins costs more than evaluating a few trees.
_TREES_PER_UPDATE = 5
_UPDATES_PER_CHECKPOINT = 4

# Identifies a model by (training set index, hyperparameter setting index).
ModelKey = tuple[int, int]
# A bounded number of rows and their margins (log-odds) for each model.
Block = tuple[PackedRows, dict[ModelKey, np.ndarray]]


@dataclass(frozen=True)
class BlockLayout:
    """Assignment of blocks to partitions.

    Each training set has ``sizes[set_no]`` blocks. With few blocks and many hyperparameter settings, the settings
    are assigned round-robin to ``groups``, each with a replica of the blocks, to keep all cores busy. Blocks are
    ordered by set, group and block. Each task processes ``per_task`` consecutive blocks and emits one combined
    histogram per model.

    A search with many more models than cores uses one task per set and group, provided no set exceeds the
    per-task block limit. It then shuffles the rows once instead of shuffling histograms at every tree level.
    """

    sizes: Sequence[int]
    groups: int
    per_task: int

    @classmethod
    def plan(
        cls, row_counts: Sequence[int], setting_count: int, cores: int, block_rows: int
    ) -> BlockLayout:
        sizes = [math.ceil(row_count / block_rows) for row_count in row_counts]
        groups = min(setting_count, cores)
        if sum(sizes) >= 2 * cores:
            if (
                groups > 1
                and len(sizes) * setting_count >= _MODELS_PER_CORE * cores
                and max(sizes) <= _BLOCKS_PER_TASK
            ):
                return cls([max(sizes)] * len(sizes), groups, max(sizes))
            groups = 1
        # Split each core's blocks into equal-sized tasks to avoid stragglers at the end of a pass.
        blocks_per_core = math.ceil(groups * sum(sizes) / cores)
        return cls(
            sizes,
            groups,
            math.ceil(blocks_per_core / math.ceil(blocks_per_core / _BLOCKS_PER_TASK)),
        )

    @property
    def partitions(self) -> int:
        return math.ceil(self.groups * sum(self.sizes) / self.per_task)

    @cached_property
    def spreads(self) -> list[int]:
        """The maximum number of partitions spanned by one model's blocks, for each training set."""
        lengths = [size for size in self.sizes for _ in range(self.groups)]
        block_ranges = pairwise(accumulate(lengths, initial=0))
        spans = [
            (end - 1) // self.per_task - start // self.per_task + 1
            for start, end in block_ranges
        ]
        return [
            max(spans[start : start + self.groups])
            for start in range(0, len(spans), self.groups)
        ]

    @property
    def spread(self) -> int:
        return max(self.spreads)

    def distribute(self, blocks_df: DataFrame) -> DataFrame:
        """Replicate each ``(set_no, block_no)`` row for every ``group_no`` and repartition by this layout."""
        starts = [self.groups * offset for offset in accumulate(self.sizes, initial=0)]
        start, size = (
            get(lit(list(values)), "set_no") for values in (starts, self.sizes)
        )
        block_index = start + col("group_no") * size + col("block_no")
        replicated_df = blocks_df.withColumn(
            "group_no", explode(lit(list(range(self.groups))))
        )
        return replicated_df.repartitionById(
            self.partitions, floor(block_index / self.per_task).cast("int")
        )


class BinnedBlocks:
    """Binned training sets distributed across the cluster, for fitting ``setting_count`` models per set."""

    def __init__(
        self,
        train_sets: Sequence[TrainingSet],
        edges: Sequence[Sequence[np.ndarray]],
        setting_count: int,
        block_rows: int = BLOCK_ROWS,
    ) -> None:
        spark = train_sets[0].rows.sparkSession
        self._folder = new_scratch_path(spark, "blocks")
        row_counts = [train_set.counts.total for train_set in train_sets]
        self._layout = BlockLayout.plan(
            row_counts, setting_count, spark.sparkContext.defaultParallelism, block_rows
        )
        self._spark = spark
        self._cached: list[RDD] = []
        self._checkpointed: list[RDD] = []
        self._updates = 0
        self._on_driver: Mapping[ModelKey, TreeGrower] = {}
        self._numbers: dict[ModelKey, int] = {}
        self._shuffled: list[RDD] = []
        groups = self._layout.groups
        mounted_dir = (
            mounted_path(spark, self._folder) if self._layout.spread > 1 else None
        )

        def to_block(row: Row) -> Block:
            settings = range(row.group_no, setting_count, groups)
            margins = {
                (row.set_no, setting): np.zeros(len(row.labels)) for setting in settings
            }
            return store_rows(row.bins, row.labels, row.hashes, mounted_dir), margins

        self._blocks = self._layout.distribute(
            pack_blocks(train_sets, edges, self._layout.sizes)
        ).rdd.map(to_block)

    def grow(
        self, growers: Mapping[ModelKey, TreeGrower]
    ) -> dict[ModelKey, list[Tree]]:
        """Train all models. If each model's blocks are in a single partition, histograms stay local to the task."""
        if self._layout.spread == 1:
            return self._grow_in_place(growers)
        make_dir(self._spark, self._folder)
        try:
            return self._grow_by_passes(growers)
        finally:
            self._release(keep=0)
            remove_dir_if_owned(self._spark, self._folder)

    def _grow_in_place(
        self, growers: Mapping[ModelKey, TreeGrower]
    ) -> dict[ModelKey, list[Tree]]:
        def train_partition(
            blocks: Iterable[Block],
        ) -> Iterator[tuple[ModelKey, list[Tree]]]:
            blocks = [(*load_rows(rows), margins) for rows, margins in blocks]
            for key, grower in growers.items():
                if inputs := [
                    (*rows, margins[key]) for *rows, margins in blocks if key in margins
                ]:
                    while not grower.is_done:
                        num_applied = len(grower.trees)
                        while len(grower.trees) == num_applied:
                            grower.accept(
                                grower.choose(
                                    build_histogram(grower.request(num_applied), inputs)
                                )
                            )
                        inputs = [
                            (
                                *rows,
                                add_trees(margins, grower.trees[num_applied:], rows[0]),
                            )
                            for *rows, margins in inputs
                        ]
                    yield key, grower.trees

        return self._blocks.mapPartitions(train_partition).collectAsMap()

    def _grow_by_passes(
        self, growers: Mapping[ModelKey, TreeGrower]
    ) -> dict[ModelKey, list[Tree]]:
        """Train all models in lockstep, so that shuffled histograms can be cleaned up after each boosting round."""
        max_histograms = sum(
            self._layout.spreads[set_no] * grower.most_histograms
            for (set_no, _), grower in growers.items()
        )
        self._on_driver = growers if max_histograms <= _DIRECT_SUM_LEAVES else {}
        self._numbers = {key: model_no for model_no, key in enumerate(growers)}
        self._cache(self._blocks)
        num_applied = num_trees = 0
        while active := {
            key: grower for key, grower in growers.items() if not grower.is_done
        }:
            if num_trees - num_applied >= _TREES_PER_UPDATE:
                self._absorb(
                    {key: grower.trees[num_applied:] for key, grower in active.items()}
                )
                num_applied = num_trees
            while requests := {
                key: grower.request(num_applied)
                for key, grower in active.items()
                if not grower.trees[num_trees:]
            }:
                for key, splits in self.histograms(requests).items():
                    growers[key].accept(splits)
            while self._shuffled:
                self._shuffled.pop().cleanShuffleDependencies()
            num_trees += 1
        return {key: grower.trees for key, grower in growers.items()}

    def _cache(self, blocks: RDD) -> None:
        """Cache the RDD as the current blocks. Periodic checkpoints limit recomputation after executor loss."""
        # PySpark compresses a serialized cache, and decompressing it on every pass takes longer than the aggregation.
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
            self._checkpointed.append(blocks)
        self._updates += 1
        self._cached.append(blocks)

    def _absorb(self, new_trees: Mapping[ModelKey, Sequence[Tree]]) -> None:
        """Apply new trees to the cached margins, and drop the margins of models not in ``new_trees``."""

        def update_margins(block: Block) -> Block:
            rows, margins = block
            bins = load_rows(rows)[0]
            active_keys = margins.keys() & new_trees.keys()
            return rows, {
                key: add_trees(margins[key], new_trees[key], bins)
                for key in active_keys
            }

        self._cache(self._cached[-1].map(update_margins))

    def histograms(
        self, requests: Mapping[ModelKey, SplitRequest]
    ) -> dict[ModelKey, SelectedSplits]:
        """Aggregate the requested histograms in one pass over all rows, and return the selected splits."""

        def build_partial_histograms(
            partition_id: int, blocks: Iterable[Block]
        ) -> Iterator[tuple]:
            sums: dict[ModelKey, np.ndarray] = {}
            blocks = ((*load_rows(rows), margins) for rows, margins in blocks)
            while chunk := list(islice(blocks, _BLOCKS_PER_CHUNK)):
                for key, request in requests.items():
                    if inputs := [
                        (*rows, margins[key])
                        for *rows, margins in chunk
                        if key in margins
                    ]:
                        sums[key] = sums.get(key, 0) + build_histogram(request, inputs)
            return (((key, partition_id), histogram) for key, histogram in sums.items())

        partials = self._cached[-1].mapPartitionsWithIndex(build_partial_histograms)
        if self._on_driver:
            totals = dict.fromkeys(requests, 0.0)
            for (key, _), histogram in partials.collect():
                totals[key] += histogram
            splits = {
                key: self._on_driver[key].choose(histogram)
                for key, histogram in totals.items()
            }
        else:
            splits = self._choose_in_tasks(requests, partials)
        self._release(keep=1)
        return splits

    def _choose_in_tasks(
        self, requests: Mapping[ModelKey, SplitRequest], partials: RDD
    ) -> dict[ModelKey, SelectedSplits]:
        """Tree-reduce each model's histograms with bounded fan-in, and select its splits in the final reducer.

        Parent histograms are reread from the shuffle output of earlier passes, so none is collected to the driver.
        """
        model_numbers, num_buckets = self._numbers, self._layout.spread
        pending = {
            model_numbers[key]: (key, request._replace(recent_trees=[]))
            for key, request in requests.items()
        }
        current_pass = len(self._shuffled)

        def key_by_bucket(num_buckets: int, entry: tuple) -> tuple:
            (key, bucket), histogram = entry
            return (key, bucket % num_buckets), histogram

        def key_by_model(entry: tuple) -> tuple:
            (key, _), histogram = entry
            return model_numbers[key], (current_pass, histogram)

        def choose_partition_splits(
            entries: Iterable[tuple],
        ) -> Iterator[tuple[ModelKey, SelectedSplits]]:
            histograms_by_model: dict[int, dict[int, np.ndarray]] = {}
            for model_no, (pass_no, histogram) in entries:
                histograms_by_pass = histograms_by_model.setdefault(model_no, {})
                histograms_by_pass[pass_no] = (
                    histograms_by_pass.get(pass_no, 0) + histogram
                )
            for model_no in histograms_by_model.keys() & pending.keys():
                key, request = pending[model_no]
                yield key, choose_splits(request, histograms_by_model[model_no])

        while num_buckets > _FAN_IN:
            num_buckets = math.ceil(num_buckets / _FAN_IN)
            num_partitions = min(self._layout.partitions, num_buckets * len(requests))
            partials = partials.map(partial(key_by_bucket, num_buckets)).reduceByKey(
                np.add, num_partitions
            )
        num_partitions = math.ceil(len(model_numbers) * num_buckets / _FAN_IN)
        self._shuffled.append(partials.map(key_by_model).partitionBy(num_partitions))
        parent_passes = {
            pass_no
            for request in requests.values()
            for parent in request.parents
            for pass_no, _ in parent
        }
        # A union of co-partitioned RDDs preserves their partitioning, so this does not trigger another shuffle.
        histogram_rdd = reduce(
            RDD.union, (self._shuffled[i] for i in parent_passes | {current_pass})
        ).partitionBy(num_partitions)
        return histogram_rdd.mapPartitions(choose_partition_splits).collectAsMap()

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            remove_checkpoint(self._spark, self._checkpointed.pop(0))


def pack_blocks(
    train_sets: Sequence[TrainingSet],
    edges: Sequence[Sequence[np.ndarray]],
    sizes: Sequence[int],
) -> DataFrame:
    """Bin the rows, assign them to blocks by a hash of their ID, and return one row of packed arrays per block."""
    feature_counts = [len(set_edges) for set_edges in edges]

    def pack_block(key: tuple, fragments: pa.Table) -> pa.Table:
        set_no, block_no = key
        arrays = merge_fragments(fragments, feature_counts[set_no.as_py()])
        return pa.Table.from_pylist(
            [{"set_no": set_no, "block_no": block_no, **arrays}]
        )

    binned_dfs = [
        train_set.rows.select(
            pmod(seeded_hash("block", DEFAULT_SEED), lit(sizes[set_no])).alias(
                "block_no"
            ),
            VECTOR,
            LABEL,
            seeded_hash("rows", DEFAULT_SEED).alias("row_hash"),
        )
        .mapInArrow(partial(bin_into_fragments, edges[set_no]), FRAGMENT_SCHEMA)
        .withColumn("set_no", lit(set_no))
        for set_no, train_set in enumerate(train_sets)
    ]
    return (
        reduce(DataFrame.union, binned_dfs)
        .groupBy("set_no", "block_no")
        .applyInArrow(pack_block, BLOCK_SCHEMA)
    )
