import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cardsift.llm.sorted_lists import top_k_inner_products
from cardsift.llm.top_k import nearest_by_inner_product, quantize
from cardsift.sources.literals import create_literal_df
from tests.comparison import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def assert_matches_brute_force(queries, vectors, k):
    result = top_k_inner_products(queries, vectors, k)
    scores = queries @ vectors.T
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    expected = [
        (query, row, scores[query, row])
        for query, rows in enumerate(top_indices)
        for row in rows
    ]
    assert sorted(zip(*result[:3])) == sorted(expected)
    return result


@pytest.mark.parametrize("spread", [1, 64, 10**5, 10**9])
@pytest.mark.parametrize(("rows", "k"), [(1, 3), (5, 5), (700, 1), (700, 21)])
def test_sorted_access_matches_brute_force(spread, rows, k):
    rng = np.random.default_rng(spread)
    queries, vectors = (
        rng.integers(-spread, spread + 1, (count, 6)) for count in (150, rows)
    )
    assert_matches_brute_force(queries, vectors, k)


def test_scan_terminates_early_when_a_few_vectors_dominate():
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 20, (1600, 8))
    vectors[100:105] += 100
    vectors[100:105, 0] = 10
    assert set(
        assert_matches_brute_force(rng.integers(1, 5, (9, 8)), vectors, 5).depths
    ) == {100}


def test_raises_when_scores_could_overflow():
    with pytest.raises(OverflowError):
        top_k_inner_products(np.array([[2**40]]), np.array([[2**40]]), 1)


@pytest.mark.parametrize("k", [4, 500])
def test_top_k_is_exact_across_shards_and_query_blocks(spark, k):
    valid_vectors = dict(
        enumerate(np.random.default_rng(1).normal(0, 0.1, (120, 5)).tolist(), -10)
    )
    valid_vectors |= {
        **dict.fromkeys(range(200, 260), [0.5] * 5),
        300: [],
        303: [0.7],
        306: [0.0] * 5,
    }
    edge_case_rows = [
        (400, None),
        (402, [0.1, None]),
        (405, [math.nan]),
        (408, [-math.inf]),
        (None, [1.0]),
        (303, [0.1]),
    ]
    df = create_literal_df(
        spark,
        [*valid_vectors.items(), *edge_case_rows, (200, [0.5] * 5)],
        VECTORS_SCHEMA,
    )
    vectors = quantize(
        df.withColumns({name: lit(0) for name in ("vector", "shard", "score", "rank")})
    )
    actual = nearest_by_inner_product(
        vectors.filter("vec_id % 3 = 0"), vectors, k, shard_rows=40, block_queries=30
    )

    def get_expected_neighbors(query_id):
        def score(vec_id):
            return sum(
                math.floor(64 * x) * math.floor(64 * y)
                for x, y in zip(valid_vectors[query_id], valid_vectors[vec_id])
            )

        ranked_ids = sorted(
            valid_vectors.keys() - {query_id},
            key=lambda vec_id: (-score(vec_id), vec_id),
        )
        return [
            (query_id, rank, vec_id, score(vec_id))
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]

    assert_same_rows(
        actual,
        [
            match
            for query_id in valid_vectors
            if query_id % 3 == 0
            for match in get_expected_neighbors(query_id)
        ],
    )


def test_single_vector_and_empty_inputs_return_no_neighbors(spark):
    single_df = quantize(create_literal_df(spark, [(1, [1.0])], VECTORS_SCHEMA))
    for queries, vectors in (
        (single_df, single_df),
        (single_df.limit(0), single_df),
        (single_df, single_df.limit(0)),
    ):
        assert nearest_by_inner_product(queries, vectors, 3).isEmpty()
