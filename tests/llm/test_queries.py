"""Tests for the predefined queries against the standard tables."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardsift.llm import queries
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.datasets import read_pandas
from tests.llm.corpus import split_words


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_pandas(sample_dir, "documents").set_index("doc_id").text.sort_index()


@pytest.fixture(scope="module")
def token_ids(texts, word_tokenizer):
    encodings = Tokenizer.from_file(word_tokenizer).encode_batch(
        list(texts), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts.index, encodings)}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passage_removal, queries.REPEATED_PASSAGE_REMOVAL_SQL),
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["repeats", "near copies", "nearest"],
)
def test_queries_match_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


def test_language_model_beats_count_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    scores = (
        queries.language_model_scores(spark, sample_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(scores.n_tokens) == [len(split_words(text)) + 1 for text in texts]
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts.index
    ]
    assert set(scores.train_tokens) == {scores.n_known[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum()
        > 0.95 * scores.base_score[scores.held_out].sum()
    )


def test_token_files_contain_every_document(spark, sample_dir, token_ids):
    ids_with_eos = [
        np.array([*ids, queries.END_ID], "<u4") for ids in token_ids.values()
    ]
    expected = zip(
        token_ids,
        accumulate(map(len, ids_with_eos), initial=0),
        map(len, ids_with_eos),
        map(zlib.crc32, ids_with_eos),
    )
    assert_same_rows(queries.token_file_contents(spark, sample_dir), expected)


def test_bpe_round_trip_digests_match_reference_tokenizer(
    spark, sample_dir, token_ids, word_tokenizer
):
    def compute_digests(ids):
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        return (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(decoded).hexdigest(),
        )

    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = [(doc_id, *compute_digests(ids)) for doc_id, ids in token_ids.items()]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir, texts
):
    items = read_pandas(sample_dir, "benchmark").text.str.upper()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in texts.str.upper().items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
