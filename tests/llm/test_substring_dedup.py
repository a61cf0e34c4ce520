import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.llm import recompression
from cardsift.llm.arrays import mix64
from cardsift.llm.substring_dedup import deduplicate_passages, remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def names(word_ids):
    return mix64(np.array(word_ids, np.uint64) + 1)


def deduplicate_substrings_brute_force(rows, window):
    tokenized_docs = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_window.setdefault(words[start : start + window], doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1) if doc_id is not None else []
        removed_positions = {
            i + offset
            for i in starts
            if first_doc_by_window[words[i : i + window]] < doc_id
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 2, 3, 10, 1000]),
    st.sampled_from([1, 2, 7, 20, 50, 70]),
)
def test_window_anchors_are_independent_of_surrounding_text(seed, vocab_size, width):
    rng = random.Random(seed)

    def generate_words(run_count):
        return [
            word
            for _ in range(run_count)
            for word in [rng.randrange(vocab_size)] * rng.choice([1, 1, 1, 1, 2, 9])
        ]

    passage = generate_words(rng.choice([3, 120])) * 30
    prefix = generate_words(rng.randrange(40))
    standalone_anchors = recompression.window_anchors(names(passage), width)
    in_context_anchors = recompression.window_anchors(
        names(prefix + passage + generate_words(rng.randrange(40))), width
    )
    np.testing.assert_array_equal(
        in_context_anchors[len(prefix) :][: len(standalone_anchors)], standalone_anchors
    )


def test_anchors_are_sparse_and_independent_of_chunk_size(monkeypatch):
    word_hashes = names(np.random.default_rng(0).zipf(1.2, 30_000))
    anchors = recompression.window_anchors(word_hashes, 50)
    assert (
        len(anchors) == len(word_hashes) - 49
        and len(set(anchors)) < len(word_hashes) / 12
    )
    monkeypatch.setattr(recompression, "_PIECE_WORDS", 777)
    np.testing.assert_array_equal(
        recompression.window_anchors(word_hashes, 50), anchors
    )


def test_passage_removal_matches_brute_force(spark):
    base = generate_text(1, 400)
    shared = generate_text(2, 50)
    rows = [
        (5, base),
        (3, replace_words(base, [60, 111, 161, 300])),
        (4, base.replace(" ", "\n\t")),
        (6, base.upper()),
        *(
            (
                10 + i,
                f"{generate_text(100 + i, i % 7)} {shared} {generate_text(200 + i, 9)}",
            )
            for i in range(60)
        ),
        (80, shared.partition(" ")[2]),
        (81, f"{generate_text(3, 60)} " * 3),
        *((90 + i, "go " * repeats) for i, repeats in enumerate([49, 50, 200, 49])),
        *(
            (95 + i, "to be or " * repeats + "not")
            for i, repeats in enumerate([20, 40, 17])
        ),
        (-7, generate_text(8000, 140_000)[-900:]),
        (None, base),
        *make_edge_case_rows(),
    ]
    result = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result
    ]
    assert_same_rows(actual, deduplicate_substrings_brute_force(rows, 50))
    assert all((row.doc_id, row.text) in rows for row in result if not row.n_removed)
    assert all(
        sum(end - start for start, end in row.removed_spans) == row.n_removed
        for row in result
    )
    assert {(row["_found"], row["a.b"]) for row in result} == {("_found", "a.b")}


def test_deduplication_preserves_whitespace_and_schema_and_updates_length(spark):
    rows = [
        (1, "a b c", 99),
        (2, " x\ta b c\ny  z a b c", 99),
        (3, "a  b c ", 99),
        (4, None, None),
    ]
    docs = make_documents_df(spark, rows, ", size int")
    result = deduplicate_passages(docs, window=3, length_column="size")
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result.select("doc_id", "text", "size"), [rows[0], (2, " x\ty  z ", 8), rows[3]]
    )


def test_empty_input_returns_empty_and_zero_window_raises(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="window"):
        remove_repeated_passages(make_documents_df(spark, []), 0)
