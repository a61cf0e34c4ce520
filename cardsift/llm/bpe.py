"""Byte-pair encoding and decoding, with a precomputed lexicon of the corpus's frequent words.

Word frequencies are computed in Spark. The most frequent words are encoded once and compiled into a finite-state
transducer, which each executor memory-maps. All other words fall back to exact BPE merging, so the lexicon affects
performance but never the token ids.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardsift.errors import ConfigError
from cardsift.llm import tokenizing
from cardsift.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    get_string_buffers,
    split_batches,
    list_offsets,
    counts_to_offsets,
    offsets_to_parent_indices,
    slice_by_size,
)
from cardsift.llm.counts import top_k_by_count
from cardsift.llm.documents import select_keyed_texts, map_arrow_batches
from cardsift.llm.lexicon import LONGEST_WORD, Lexicon, compile_lexicon
from cardsift.llm.merges import BpeMerges, byte_to_unicode
from cardsift.sources.scratch import Workspace
from cardsift.sources.shipping import ship_file

LEXICON_WORDS = 50_000


@dataclass(frozen=True)
class BpeCodec:
    """BPE encoder and decoder that matches the ``tokenizers`` library with special tokens neither added nor skipped.

    Each method returns one row per input row, including duplicates and rows with a null id. ``doc_id`` is the only
    input column passed through. Null texts and id lists are treated as empty. Texts and words have no length limit.
    """

    definition: Broadcast
    lexicon_file: str

    @classmethod
    def compile(
        cls, docs: DataFrame, tokenizer_path: str, lexicon_size: int = LEXICON_WORDS
    ) -> Self:
        """Build a codec with a lexicon of the special tokens and the top ``lexicon_size`` words in ``docs``."""
        spark = docs.sparkSession
        definition = tokenizing.read_tokenizer_definition(spark, tokenizer_path)
        vocabulary = _load_vocabulary(definition)
        counts = map_arrow_batches(
            select_keyed_texts(docs).select("text"),
            _count_pieces,
            "piece string, count long",
        )
        with Workspace(spark) as workspace:
            counts = workspace.store(
                counts.groupBy("piece").agg(F.sum("count").alias("count"))
            )
            top_pieces = (
                top_k_by_count(counts, "piece", lexicon_size)
                .toArrow()["piece"]
                .combine_chunks()
            )
        lexicon = compile_lexicon(vocabulary.entries(top_pieces))
        return cls(
            spark.sparkContext.broadcast(definition),
            ship_file(spark, lexicon, ".lexicon"),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each document, returning ``doc_id``, ``n_tokens`` and ``token_ids``."""
        return self._map(
            docs, _encode, "doc_id long, n_tokens long, token_ids array<int>"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids``, returning ``doc_id`` and a ``text`` of space-separated tokens. Skips unknown ids."""
        ids = encoded.select(
            col("doc_id").cast("long"), col("token_ids").cast("array<long>")
        )
        return map_arrow_batches(ids, _decode, "doc_id long, text string", codec=self)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single pass.

        Returns ``doc_id``, ``n_tokens``, ``packed_ids`` (32-bit little-endian) and ``decoded``.
        """
        return self._map(
            docs,
            _round_trip,
            "doc_id long, n_tokens long, packed_ids binary, decoded string",
        )

    def _map(self, docs: DataFrame, task: Callable, ddl: str) -> DataFrame:
        return map_arrow_batches(
            select_keyed_texts(docs).drop("text_key"), task, ddl, codec=self
        )


class _Vocabulary:
    """Vectorized form of a tokenizer definition. Uses ``tokenizers`` only to normalize Unicode and pre-tokenize."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        unsupported = (
            config["decoder"]
            or model.get("continuing_subword_prefix")
            or model.get("ignore_merges")
        )
        if (
            model.get("type") != "BPE"
            or unsupported
            or not tokenizing.supports_word_level_encoding(definition)
        ):
            raise ConfigError(
                "the tokenizer must be a word-level BPE that drops white space and has no decoder"
            )
        self._definition = definition
        self._merges = BpeMerges(model)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})")
        self._byte_of = {ord(char): byte for byte, char in enumerate(byte_to_unicode())}
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._added).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )

    def entries(self, pieces: pa.Array) -> dict[bytes, list[int]]:
        words = self._words(pieces)[1]
        words = words.filter(pc.less_equal(pc.binary_length(words), LONGEST_WORD))
        ids = _group_token_ids(
            *self._merges.apply(*get_string_buffers(words)), len(words)
        )
        added_entries = {
            token.encode(): [token_id] for token, token_id in self._added.items()
        }
        return dict(zip(words.to_pylist(), ids.to_pylist())) | added_entries

    def encode(self, lexicon: Lexicon, pieces: pa.Array) -> pa.ListArray:
        piece_indices, words = self._words(pieces)
        in_lexicon, *lexicon_hits = lexicon.look_up(*get_string_buffers(words))
        miss_indices = np.flatnonzero(~in_lexicon)
        merged_word_indices, merged_ids = self._merges.apply(
            *get_string_buffers(words.take(miss_indices))
        )
        word_indices, ids = map(
            np.concatenate,
            zip(lexicon_hits, (miss_indices[merged_word_indices], merged_ids)),
        )
        order = word_indices.argsort(kind="stable")
        return _group_token_ids(
            piece_indices[word_indices[order]], ids[order], len(pieces)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._tokens) - 1
        tokens = self._tokens.take(np.where((flat < 0) | (flat > unk_id), unk_id, flat))
        offsets = list_offsets(ids)
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                counts_to_offsets(tokens.is_valid().to_numpy(False))[offsets],
            )
        return pc.binary_join(to_list_array(tokens, offsets), " ")

    def _words(self, pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the piece index and bytes of each word or added token in ``pieces``. A plain piece is one word."""
        is_plain = tokenizing.is_plain_word(pieces).to_numpy(False)
        splits = [
            list(self._split(text)) for text in pieces.filter(~is_plain).to_pylist()
        ]
        splits = pa.array(splits, pa.list_(pa.binary()))
        piece_indices = np.append(
            np.flatnonzero(is_plain),
            np.flatnonzero(~is_plain)[offsets_to_parent_indices(list_offsets(splits))],
        )
        return piece_indices, pa.concat_arrays(
            [pieces.filter(is_plain).cast(pa.binary()), splits.flatten()]
        )

    def _split(self, text: str) -> Iterator[bytes]:
        tokenizer = tokenizing.build_tokenizer(self._definition)
        for part in self._around_added.split(text):
            if part in self._added:
                yield part.encode()
            else:
                for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                    tokenizer.normalizer.normalize_str(part)
                ):
                    yield word.translate(self._byte_of).encode("latin-1")


_load_vocabulary = lru_cache(maxsize=2)(_Vocabulary)


def _group_token_ids(
    parent_indices: np.ndarray, ids: np.ndarray, n_groups: int
) -> pa.ListArray:
    grouped_ids = ids[parent_indices.argsort(kind="stable")].astype(np.int32)
    return to_list_array(
        grouped_ids, counts_to_offsets(np.bincount(parent_indices, minlength=n_groups))
    )


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in split_batches(batches, tokenizing.BATCH_BYTES):
        words, counts = (
            pc.ascii_split_whitespace(batch["text"]).flatten().value_counts().flatten()
        )
        pieces = tokenizing.pre_tokenize(words)
        dict_encoded = pieces.flatten().dictionary_encode()
        weights = counts.to_numpy()[offsets_to_parent_indices(list_offsets(pieces))]
        yield dict_encoded.dictionary, np.bincount(
            dict_encoded.indices, weights
        ).astype(np.int64)


def _encode(batches: Iterator[pa.RecordBatch], codec: BpeCodec) -> Iterator[tuple]:
    encode = partial(
        _load_vocabulary(codec.definition.value).encode,
        Lexicon(SparkFiles.get(codec.lexicon_file)),
    )
    for batch in split_batches(batches, tokenizing.BATCH_BYTES):
        for rows, ids in tokenizing.encode_by_word(batch["text"], encode):
            yield batch["doc_id"][rows], pc.list_value_length(ids), ids


def _decode(batches: Iterator[pa.RecordBatch], codec: BpeCodec) -> Iterator[tuple]:
    vocabulary = _load_vocabulary(codec.definition.value)
    for batch in batches:
        for rows in slice_by_size(
            np.diff(list_offsets(batch["token_ids"])), SLICE_BYTES
        ):
            yield batch["doc_id"][rows], vocabulary.decode(batch["token_ids"][rows])


def _round_trip(batches: Iterator[pa.RecordBatch], codec: BpeCodec) -> Iterator[tuple]:
    vocabulary = _load_vocabulary(codec.definition.value)
    for doc_ids, lengths, ids in _encode(batches, codec):
        yield doc_ids, lengths, tokenizing.pack_ids(ids), vocabulary.decode(ids)
