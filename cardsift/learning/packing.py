"""Serialization of a training block's immutable data: binned features, labels and row ID hashes."""

import sys
from collections.abc import Iterator, Sequence
from itertools import islice
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from cardsift.learning.trees import feature_columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRAGMENT_SCHEMA = "block_no bigint, records binary"
BLOCK_SCHEMA = "set_no int, block_no bigint, bins binary, labels binary, hashes binary"
_BATCHES_PER_CHUNK = 16

# The row count, and either the serialized rows or the path of the file containing them.
PackedRows = tuple[int, bytes | str]


def _record_dtype(feature_count: int) -> np.dtype:
    return np.dtype(
        [
            ("bins", np.uint8, (feature_count,)),
            ("labels", np.uint8),
            ("hashes", np.int64),
        ]
    )


def bin_into_fragments(
    edges: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin ``(block number, features, label, hash)`` rows and pack them by block into binary values for the shuffle."""

    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        block_numbers, vectors, labels, hashes = batch.columns
        records = np.empty(len(batch), _record_dtype(len(edges)))
        records["bins"] = np.array(
            list(map(np.searchsorted, edges, feature_columns(vectors))), np.uint8
        ).T
        records["labels"], records["hashes"] = (
            labels.to_numpy(zero_copy_only=False),
            hashes.to_numpy(),
        )
        return block_numbers.to_numpy().copy(), records

    binned_batches = map(bin_batch, filter(len, batches))
    while chunk := list(islice(binned_batches, _BATCHES_PER_CHUNK)):
        block_numbers, records = map(np.concatenate, zip(*chunk))
        unique_blocks, row_counts = np.unique(block_numbers, return_counts=True)
        offsets = np.append(0, row_counts.cumsum()) * records.itemsize
        payload = records.take(block_numbers.argsort()).tobytes()
        fragments = pa.Array.from_buffers(
            pa.large_binary(),
            len(unique_blocks),
            [None, *map(pa.py_buffer, (offsets, payload))],
        )
        yield pa.record_batch(
            {"block_no": unique_blocks, "records": fragments.cast(pa.binary())}
        )


def merge_fragments(fragments: pa.Table, feature_count: int) -> dict[str, bytes]:
    """Merge one block's fragments into columnar buffers, with each feature's bins stored contiguously."""
    records = np.frombuffer(
        b"".join(fragments["records"].to_numpy()), _record_dtype(feature_count)
    )
    return {name: records[name].T.tobytes() for name in records.dtype.names}


def store_rows(
    bins: bytes, labels: bytes, hashes: bytes, output_dir: str | None
) -> PackedRows:
    """Pack the rows into one buffer, writing it to a file if ``output_dir`` is given.

    Each task attempt writes its own file, so readers never see a partial write.
    """
    payload = b"".join((hashes, labels, bins))
    if output_dir is None:
        return len(labels), payload
    path = Path(output_dir, uuid4().hex)
    path.write_bytes(payload)
    return len(labels), str(path)


def load_rows(packed_rows: PackedRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-copy views of the binned features, labels and hashes."""
    row_count, payload = packed_rows
    buffer = np.frombuffer(
        np.memmap(payload, mode="r") if isinstance(payload, str) else payload, np.uint8
    )
    hashes, labels, bins = np.split(buffer, [8 * row_count, 9 * row_count])
    return bins.reshape(-1, row_count), labels, hashes.view(np.uint64)
