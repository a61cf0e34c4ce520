"""Top-k inner product search with the No Random Access (NRA) algorithm of Fagin, Lotem and Naor (2003).

Each dimension has a list of all rows sorted by that component. A query scans it in descending order if its own
component is positive, and in ascending order if negative. For a row not yet seen in a list, the component lies between
the last value read and the list's final value. This gives lower and upper bounds on every row's score. The scan stops
once the upper bounds of all but k rows are below the k-th highest lower bound.

Queries scan in lockstep, so they share the scan state and the bounds reduce to two matrix products.
"""

import math
from typing import NamedTuple

import numpy as np

# Scan depths at which the bounds are checked, as fractions of the list length.
SCAN_DEPTHS = (1 / 16, 1 / 2, 7 / 8, 63 / 64, 1)
_QUERY_BATCH_SIZE = 64


class TopKResult(NamedTuple):
    """Top-k matches as parallel ``queries``, ``rows`` and ``scores`` arrays, plus the scan depth each query needed."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    depths: np.ndarray


class _Cursor:
    """Sorted access to every list in both directions. An ascending scan is a descending scan of the negated list."""

    def __init__(self, vectors: np.ndarray) -> None:
        sort_indices = vectors.T.argsort(axis=1)
        values = np.take_along_axis(vectors.T, sort_indices, axis=1)
        self._rows = np.vstack([sort_indices[:, ::-1], sort_indices])
        self._values = np.vstack([values[:, ::-1], -values])
        self.depth = 0
        self.least = np.repeat(self._values[:, -1:], len(vectors), axis=1)

    def read_to(self, depth: int) -> None:
        np.put_along_axis(
            self.least,
            self._rows[:, self.depth : depth],
            self._values[:, self.depth : depth],
            axis=1,
        )
        self.depth = depth

    def most(self) -> np.ndarray:
        return np.maximum(self.least, self._values[:, self.depth - 1, None])


def top_k_inner_products(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> TopKResult:
    """Return the ``k`` highest inner products for each integer query.

    ``vectors`` must be non-empty. Ties go to the lower row index.
    """
    dtype = _select_exact_dtype(queries, vectors)
    weights = np.hstack([queries, -queries]).clip(0).astype(dtype)
    cursor = _Cursor(vectors.astype(dtype))
    k = min(k, len(vectors))
    depths = np.zeros(len(queries), np.int64)
    matches = []
    query_batches = np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) / _QUERY_BATCH_SIZE)
    )
    pending = [(batch, np.arange(len(vectors))) for batch in query_batches]
    for depth in sorted(
        {math.ceil(fraction * len(vectors)) for fraction in SCAN_DEPTHS}
    ):
        if not pending:
            break
        cursor.read_to(depth)
        min_components = cursor.least.T.copy()
        max_components = cursor.most().T.copy()
        active = pending
        pending = []
        for query_indices, candidates in active:
            lower = weights[query_indices] @ min_components[candidates].T
            upper = weights[query_indices] @ max_components[candidates].T
            threshold = np.partition(lower, -k, axis=1)[:, -k, None]
            is_candidate = upper >= threshold
            if depth == len(vectors):
                is_tied = upper == threshold
                is_candidate &= ~is_tied | (
                    is_tied.cumsum(axis=1)
                    <= k - (upper > threshold).sum(axis=1, keepdims=True)
                )
            is_done = np.count_nonzero(is_candidate, axis=1) == k
            depths[query_indices[is_done]] = depth
            matches.append(
                (
                    np.repeat(query_indices[is_done], k),
                    candidates[np.nonzero(is_candidate[is_done])[1]],
                )
            )
            if not is_done.all():
                pending.append(
                    (
                        query_indices[~is_done],
                        candidates[is_candidate[~is_done].any(axis=0)],
                    )
                )

    # The top-k rows are known, but exact scores need all their components. Finish the scan once for all queries.
    cursor.read_to(len(vectors))
    components = cursor.least.T.copy()
    scores = [
        (weights[query_indices] * components[rows]).sum(axis=1)
        for query_indices, rows in matches
    ]
    return TopKResult(
        *map(np.concatenate, zip(*matches)),
        np.concatenate(scores).astype(np.int64),
        depths
    )


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every score bound exactly."""
    max_magnitude = (
        np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).max(axis=0)
    ).max()
    for dtype, limit in (
        (np.float32, 2**24),
        (np.float64, 2**52),
        (np.int64, 2**63 - 2**20),
    ):
        if max_magnitude < limit:
            return dtype
    raise OverflowError(
        "inner products of these vectors may exceed 64 bits; use a smaller scale"
    )
