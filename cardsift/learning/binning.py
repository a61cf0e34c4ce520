"""The candidate thresholds of boosted trees, from a mergeable sketch of all training rows.

A sketch counts values by their leading bits, and keeps as many bits as leave it at most ``_CELLS`` cells. Unlike
Spark's own quantile sketch, it comes out the same however the rows are partitioned and the parts are merged.
"""

import pickle
import sys
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cardsift.learning.trees import feature_columns
from cardsift.schema import LABEL, VECTOR

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_SKETCH_CELLS = 4096
_BATCHES_PER_CHUNK = 4
_MAGNITUDE_MASK = np.int64(2**63 - 1)

# (number of low bits dropped, cells in ascending order, count per cell)
Sketch = tuple[int, np.ndarray, np.ndarray]
# Keyed by (training set index, feature index, label).
Sketches = dict[tuple[int, int, int], Sketch]


def compute_bin_edges(
    training_dfs: Sequence[DataFrame], max_bins: int
) -> list[list[np.ndarray]]:
    """Compute the bin edges for each training set and feature.

    Half of the edges are quantiles of the fraud class, which gives finer resolution in the tails.
    """
    sketch_dfs = [
        df.select(LABEL, VECTOR).mapInArrow(
            partial(_sketch_partition, set_no), "sketches binary"
        )
        for set_no, df in enumerate(training_dfs)
    ]
    sketch_rdd = reduce(DataFrame.union, sketch_dfs).rdd
    depth = 1 + sketch_rdd.getNumPartitions().bit_length() // 7
    sketches = sketch_rdd.map(lambda row: pickle.loads(row.sketches)).treeReduce(
        _merge_sketch_maps, depth
    )

    probabilities = np.arange(1, max_bins // 2) / (max_bins // 2)
    edges: list[dict[int, np.ndarray]] = [{} for _ in training_dfs]
    for set_no, feature, label in sorted(sketches):
        quantiles = _quantiles(sketches[set_no, feature, label], probabilities)
        edges[set_no][feature] = np.union1d(edges[set_no].get(feature, []), quantiles)
    return [list(edges_by_feature.values()) for edges_by_feature in edges]


def _sketch_partition(
    number: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sketches: Sketches = {}
    batch_arrays = (
        (feature_columns(batch[VECTOR]), batch[LABEL].to_numpy())
        for batch in filter(len, batches)
    )
    while chunk := list(islice(batch_arrays, _BATCHES_PER_CHUNK)):
        columns, labels = map(np.hstack, zip(*chunk))
        for label in np.unique(labels).tolist():
            row_indices = np.flatnonzero(labels == label)
            for feature, values in enumerate(columns):
                key = number, feature, label
                shift = sketches[key][0] if key in sketches else 0
                cells = (
                    _flip_negative_bits((values.take(row_indices) + 0.0).view(np.int64))
                    >> shift
                )
                _merge_sketch_maps(
                    sketches, {key: (shift, *np.unique(cells, return_counts=True))}
                )
    yield pa.record_batch({"sketches": [pickle.dumps(sketches)]})


def _flip_negative_bits(bits: np.ndarray) -> np.ndarray:
    """Map the bit patterns of doubles to integers with the same sort order. The mapping is its own inverse."""
    return bits ^ (bits >> 63 & _MAGNITUDE_MASK)


def _merge_sketch_maps(sketches: Sketches, more: Sketches) -> Sketches:
    for key, sketch in more.items():
        sketches[key] = _merge_sketches(
            [sketches[key], sketch] if key in sketches else [sketch]
        )
    return sketches


def _merge_sketches(sketches: Sequence[Sketch]) -> Sketch:
    shift = max(sketch[0] for sketch in sketches)
    cells = np.concatenate(
        [cells >> (shift - sketch_shift) for sketch_shift, cells, _ in sketches]
    )
    order = cells.argsort(kind="stable")
    cells, counts = (
        cells[order],
        np.concatenate([sketch[2] for sketch in sketches])[order],
    )
    # Adjacent cells merge once all of their differing bits are shifted out.
    bit_diffs = (cells[1:] ^ cells[:-1]).view(np.uint64)
    extra_shift = (
        int(
            np.partition(bit_diffs, -_MAX_SKETCH_CELLS)[-_MAX_SKETCH_CELLS]
        ).bit_length()
        if len(cells) > _MAX_SKETCH_CELLS
        else 0
    )
    starts = np.flatnonzero(np.append(True, bit_diffs >> extra_shift != 0))
    return (
        shift + extra_shift,
        cells[starts] >> extra_shift,
        np.add.reduceat(counts, starts),
    )


def _quantiles(sketch: Sketch, probabilities: np.ndarray) -> np.ndarray:
    """Approximate each quantile by the upper bound of the cell that contains it."""
    shift, cells, counts = sketch
    quantile_cells = cells[
        np.searchsorted(counts.cumsum(), probabilities * counts.sum())
    ]
    return np.fmin(
        _flip_negative_bits(quantile_cells << shift | (1 << shift) - 1).view(np.float64)
        + 0.0,
        np.inf,
    )
