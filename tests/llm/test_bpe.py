import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardsift.errors import ConfigError
from cardsift.llm.arrays import get_string_buffers
from cardsift.llm.bpe import BpeCodec
from cardsift.llm.lexicon import Lexicon, compile_lexicon
from cardsift.llm.merges import BpeMerges
from cardsift.llm.tokenizing import tokenizer_path
from cardsift.sources.literals import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_edge_case_texts,
)


def group_ids_by_word(word_indices, token_ids, num_words):
    return [token_ids[word_indices == i].tolist() for i in range(num_words)]


def open_lexicon(folder, entries):
    Path(folder, "words.lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(f"{folder}/words.lexicon")


@pytest.mark.parametrize("size", [0, 1, 400])
def test_lexicon_lookup_matches_compiled_entries(folder, size):
    rng = random.Random(size)
    words = list(
        {
            bytes(rng.choices(b"\x00ab\xff", k=rng.randrange(7))): None
            for _ in range(2000)
        }
    )
    entries = {word: rng.choices(range(3), k=rng.randrange(4)) for word in words[:size]}
    in_lexicon, *matches = open_lexicon(folder, entries).look_up(
        *get_string_buffers(pa.array(words))
    )
    assert in_lexicon.tolist() == [word in entries for word in words]
    assert group_ids_by_word(*matches, len(words)) == [
        entries.get(word, []) for word in words
    ]


def test_lexicon_shares_common_suffixes(folder):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ed": 8, b"ing": 9}
    entries = {
        stem + suffix: [stem_id, suffix_id]
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    assert (
        open_lexicon(folder, entries).arc_count == len("wtb" + "alk" + "ed" + "ing") + 1
    )


def test_merges_match_reference_tokenizer_on_short_long_and_repetitive_words(
    word_tokenizer,
):
    rng = random.Random(0)
    model = Tokenizer.from_file(word_tokenizer).model
    alphabets = ("a", "ha", "!.", "etaoinshrdlu")
    words = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in [*range(70), 999]
    ]
    merged = BpeMerges(json.loads(Path(word_tokenizer).read_bytes())["model"]).apply(
        *get_string_buffers(pa.array(words))
    )
    assert group_ids_by_word(*merged, len(words)) == [
        [token.id for token in model.tokenize(word)] for word in words
    ]


@pytest.mark.parametrize("lexicon_words", [0, 3000])
def test_encode_and_decode_match_reference_tokenizer(
    spark, word_tokenizer, lexicon_words
):
    reference = Tokenizer.from_file(word_tokenizer)
    rows = [*enumerate(make_edge_case_texts()), *make_edge_case_rows()]
    docs_df = make_documents_df(spark, rows)
    codec = BpeCodec.compile(docs_df, word_tokenizer, lexicon_words)
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    decoded = [
        (doc_id, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert_same_rows(
        codec.encode(docs_df), [(doc_id, len(ids), ids) for doc_id, ids in encoded]
    )
    assert_same_rows(codec.decode(codec.encode(docs_df)), decoded)
    expected = [
        (doc_id, len(ids), np.array(ids, "<u4").tobytes(), text)
        for (doc_id, ids), (_, text) in zip(encoded, decoded)
    ]
    assert_same_rows(codec.round_trip(docs_df), expected)


def test_handles_empty_input_null_texts_and_unknown_ids(spark, word_tokenizer):
    codec = BpeCodec.compile(make_documents_df(spark, []), word_tokenizer)
    assert codec.decode(codec.encode(make_documents_df(spark, []))).isEmpty()
    assert codec.encode(make_documents_df(spark, [(None, None)])).collect() == [
        (None, 0, [])
    ]
    token_ids_df = create_literal_df(
        spark,
        [(1, None), (2, [0, -1, None, 10**9, 1])],
        "doc_id long, token_ids array<int>",
    )
    assert_same_rows(codec.decode(token_ids_df), [(1, ""), (2, '! "')])


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ConfigError, match="word-level"):
        BpeCodec.compile(
            make_documents_df(spark, []), tokenizer_path("byte_bpe_50k.json")
        )
