import random
from itertools import combinations

import pyarrow as pa
import pytest

from cardsift.llm import near_duplicates
from cardsift.llm.components import connected_components
from cardsift.llm.minhash import MinHash
from cardsift.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from cardsift.sources.literals import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_shingles(text):
    words = split_words(text, lower=True)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def cluster_duplicates_brute_force(rows):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if doc_id is not None and shingles
        ],
        2,
    )
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if 175 * len(a & b) >= 75 * (len(a) + len(b))
    ]
    sizes = dict(
        sorted(
            ((doc_id, len(shingles)) for doc_id, shingles in shingle_sets),
            key=lambda entry: entry[1],
        )
    )
    return [
        (doc_id, sizes[doc_id], min_id, doc_id == min_id)
        for doc_id, min_id in find_connected_components(sizes, edges).items()
    ]


def test_groups_match_brute_force_pairwise_comparison(spark):
    base = generate_text(1, 204)
    sliding_words = generate_text(2, 400).split()
    boilerplate = generate_text(3, 90)
    rng = random.Random(0)
    texts = [
        *[base, base.upper(), base.replace(" ", "\n")] * 4,
        *(" ".join(generate_text(4, 204).split()[:length]) for length in (204, 154)),
        *(" ".join(generate_text(5, 204).split()[:length]) for length in (204, 153)),
        *(replace_words(base, rng.sample(range(204), 4 + i % 5), i) for i in range(50)),
        *(" ".join(sliding_words[start : start + 150]) for start in range(0, 250, 15)),
        *(f"{boilerplate} {generate_text(100 + i, 12 + i)}" for i in range(50)),
        *("one two", "ONE two", "one two three", "É", "é"),
    ]
    rows = [
        *zip(rng.sample(range(-50, 500), len(texts)), texts),
        (None, base),
        *make_edge_case_rows(),
        (9500, ""),
        (9501, None),
    ]
    groups_df = near_duplicate_groups(make_documents_df(spark, rows), block_sets=6)
    assert_same_rows(groups_df.drop("n_rows"), cluster_duplicates_brute_force(rows))


def test_low_byte_band_collision_does_not_miss_duplicate_pairs(spark, monkeypatch):
    minhash = MinHash()
    pairs = [
        (generate_text(seed, 104), generate_text(seed, 84))
        for seed in (402, 656, 772, 873)
    ]
    for pair in pairs:
        bands_a, bands_b = minhash.minima(
            *minhash.shingle_sets(pa.array(pair))
        ).reshape(2, minhash.bands, -1)
        assert (bands_a % 256 == bands_b % 256).all(axis=1).argmax() < (
            bands_a == bands_b
        ).all(axis=1).argmax()

    # Disable centre-based tiles so that pairs are compared only in the tiles of their LSH buckets.
    original_method = near_duplicates._LinkSearch._tiles_around_centres
    monkeypatch.setattr(
        near_duplicates._LinkSearch,
        "_tiles_around_centres",
        lambda self: original_method(self).limit(0),
    )
    rows = list(enumerate(text for pair in pairs for text in pair))
    assert_same_rows(
        near_duplicate_groups(make_documents_df(spark, rows)).drop("n_rows"),
        cluster_duplicates_brute_force(rows),
    )


def test_work_scales_linearly_with_large_groups_and_boilerplate(spark, monkeypatch):
    def gather_spy(df, *columns):
        tile_sizes.extend(size for _, size in df.groupBy("tile").count().collect())
        return original_gather(df, *columns)

    original_gather = near_duplicates._gather
    tile_sizes = []
    base = generate_text(1, 200)
    boilerplate = generate_text(2, 60)
    monkeypatch.setattr(near_duplicates, "_gather", gather_spy)
    near_duplicate_texts = [replace_words(base, [i % 200], i) for i in range(600)]
    texts = [
        *[base] * 600,
        *near_duplicate_texts,
        *(f"{boilerplate} {generate_text(seed, 40)}" for seed in range(10, 610)),
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, list(enumerate(texts))), block_sets=10
    )
    assert groups_df.filter("kept").count() == 601
    assert max(tile_sizes) <= 40 and sum(tile_sizes) <= 2 * len(texts)


def test_drops_duplicates_and_keeps_distinct_rows_with_shared_or_null_ids(spark):
    expected_rows = [
        (1, generate_text(1, 30)),
        (2, generate_text(2, 30)),
        (2, generate_text(3, 30)),
        (None, generate_text(1, 30)),
        (None, None),
        (5, None),
    ]
    duplicate_rows = [
        (3, generate_text(1, 30)),
        (4, generate_text(3, 30)),
        (4, generate_text(3, 30)),
        *expected_rows[1:],
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, expected_rows + duplicate_rows)),
        make_documents_df(spark, expected_rows),
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHash(bands=200, band_rows=5)
    texts = [
        generate_text(1, 500),
        replace_words(generate_text(1, 500), range(0, 500, 25)),
    ]
    signature_a, signature_b = minhash.minima(*minhash.shingle_sets(pa.array(texts)))
    a, b = map(get_shingles, texts)
    assert (signature_a == signature_b).mean() == pytest.approx(
        len(a & b) / len(a | b), abs=0.05
    )
    assert MinHash().least_agreement == 71


def test_connected_components_on_shuffled_path_star_graph_and_degenerate_edges(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, neighbour) for neighbour in range(400, 600)),
        (-1, 700),
        (700, -1),
    ]
    components_df = connected_components(
        create_literal_df(spark, [*edges, (None, 3)], "a long, b long")
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        components_df,
        [(node, min_id) for node, min_id in expected.items() if node != min_id],
    )
