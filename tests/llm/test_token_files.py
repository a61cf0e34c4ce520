import math
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsift.llm import elias_fano
from cardsift.llm.token_files import ShardReader, read_token_files, write_token_files
from cardsift.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_edge_case_texts,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**64 - 1))),
    st.sampled_from([1, 300]),
)
def test_elias_fano_round_trips_all_values(values, copies):
    values = sorted(values * copies)
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    assert sequence.select(np.arange(len(sequence))[::-1]).tolist() == values[::-1]


def test_elias_fano_size_is_near_optimal():
    values = np.random.default_rng(0).integers(1, 2000, 100_000).cumsum()
    encoded = elias_fano.encode(values)
    assert 8 * len(encoded) / len(values) < math.log2(values[-1] / len(values)) + 2.2
    np.testing.assert_array_equal(
        elias_fano.EliasFano(encoded).select(np.arange(len(values))), values
    )
    with pytest.raises(IndexError):
        elias_fano.EliasFano(encoded).select([len(values)])
    with pytest.raises(ValueError, match="ascending"):
        elias_fano.encode([2, 1])


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, folder, name, end_id
):
    rows = [
        *enumerate(make_edge_case_texts(), -9),
        *make_edge_case_rows(),
        (2**63 - 1, "last"),
        (-(2**63), "first"),
    ][::-1]
    write_token_files(
        make_documents_df(spark, rows),
        f"{folder}/my tokens",
        tokenizer_path(name),
        end_id,
        shard_tokens=500,
    )

    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0],
            zlib.crc32((row[1] or "").encode()),
        )
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    expected = zip(
        [doc_id for doc_id, _ in rows],
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    assert sorted(
        read_token_files(spark, f"{folder}/my tokens").collect(),
        key=lambda row: row.start,
    ) == list(expected)


def test_shard_is_readable_without_spark_and_unlisted_shards_are_ignored(
    spark, folder, word_tokenizer
):
    write_token_files(
        make_documents_df(spark, [(7, "hello"), (None, ""), (-3, "hello world")]),
        folder,
        word_tokenizer,
        1,
    )
    (path,) = Path(folder).glob("*.tokens")
    shard = ShardReader(pa.memory_map(str(path)))
    assert [shard.find(doc_id) for doc_id in (-3, 0, 7, 8)] == [
        [3306, 1002, 1],
        None,
        [3306, 1],
        None,
    ]
    assert np.memmap(path, "<u2", "r", shape=6).tolist() == [1, 3306, 1002, 1, 3306, 1]

    # Simulate a partial shard left by a task that failed mid-write.
    Path(folder, "lost.tokens").write_bytes(path.read_bytes()[:-3])
    assert read_token_files(spark, folder, packed=True).count() == 3
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.memory_map(f"{folder}/lost.tokens"))
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), folder, word_tokenizer, 1)


def test_empty_table_round_trips(spark, folder, word_tokenizer):
    write_token_files(make_documents_df(spark, []), folder, word_tokenizer, 1)
    assert read_token_files(spark, folder).isEmpty()
