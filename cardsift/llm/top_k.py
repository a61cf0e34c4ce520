"""Exact top-k search by integer inner product, for a set of queries against all vectors.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. A task searches one block
against the sorted lists of one shard, and the per-shard top-k results are then merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from cardsift.llm.arrays import list_offsets, offsets_to_parent_indices, concat_ranges
from cardsift.llm.sorted_lists import top_k_inner_products
from cardsift.operators.sizing import get_shuffle_partitions
from cardsift.sources.scratch import materialize_as_parquet
from cardsift.sources.shipping import ship_package

SCALE = 64
SHARD_ROWS = 8192
BLOCK_QUERIES = 16_384
_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(embeddings: DataFrame, scale: float = SCALE) -> DataFrame:
    """Quantize each ``embedding`` with ``floor(scale * x)``, returning only ``vec_id`` and ``vector``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vector = transform(components, lambda x: floor(scale * x)).alias("vector")
    return embeddings.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"), vector
    )


def nearest_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` highest-scoring vectors per query.

    Both inputs use the output schema of ``quantize``. A query never matches the vector with its own id, and ties go to
    the smaller id. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(vectors.sparkSession)
    (queries, n_blocks), (vectors, n_shards) = _assign_hash_buckets(
        queries, "block", block_queries
    ), _assign_hash_buckets(vectors, "shard", shard_rows)

    def group_by_tile(df: DataFrame, replica_col: str, n_replicas: int) -> GroupedData:
        replicated = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        tiles = replicated.select(
            (col("block") * n_shards + col("shard")).alias("tile"), "vec_id", "vector"
        )
        # Fix the partition count, or Spark would coalesce these small but compute-heavy partitions.
        return tiles.repartition(
            get_shuffle_partitions(df.sparkSession), "tile"
        ).groupBy("tile")

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            _search_top_k(block, shard, k)
            if len(block) and len(shard)
            else _MATCH_SCHEMA.empty_table()
        )

    tiles = group_by_tile(queries, "shard", n_shards).cogroup(
        group_by_tile(vectors, "block", n_blocks)
    )
    matches = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_hash_buckets(
    df: DataFrame, bucket_col: str, bucket_size: int
) -> tuple[DataFrame, int]:
    df = materialize_as_parquet(
        df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    n_buckets = max(1, math.ceil(df.count() / bucket_size))
    return df.withColumn(bucket_col, pmod(xxhash64("vec_id"), n_buckets)), n_buckets


def _search_top_k(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Find the top ``k + 1`` matches per query, since one may be the query itself, and drop self-matches."""
    vectors = vectors.sort_by("vec_id")
    combined = pa.concat_arrays(
        [
            *queries["vector"].chunks,
            *vectors["vector"].cast(queries["vector"].type).chunks,
        ]
    )
    offsets = list_offsets(combined)
    matrix = np.zeros((len(combined), np.diff(offsets).max(initial=1)), np.int64)
    matrix[offsets_to_parent_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
        combined.flatten().to_numpy()
    )
    matches = top_k_inner_products(
        matrix[: len(queries)], matrix[len(queries) :], k + 1
    )
    query_ids = queries["vec_id"].to_numpy()[matches.queries]
    vec_ids = vectors["vec_id"].to_numpy()[matches.rows]
    return pa.table([query_ids, vec_ids, matches.scores], schema=_MATCH_SCHEMA).filter(
        query_ids != vec_ids
    )
