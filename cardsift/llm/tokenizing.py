"""Load tokenizer files and tokenize batches of texts, encoding each distinct word only once."""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cardsift.llm.arrays import to_list_array, list_offsets, text_slices
from cardsift.sources import files

# Larger batches have a smaller fraction of distinct words, so deduplication saves more work.
BATCH_BYTES = 18 * 1024 * 1024
_PIECE_BATCH_SIZE = 16_384
# Printable ASCII except ' and <, plus Latin-1 letters. These behave the same in all Unicode versions.
_PLAIN_PIECE_PATTERN = "^[!-&(-;=-~À-ÿ]*$"
# The normalizer and pre-tokenizer of word-level BPE files. They drop whitespace and never match across it.
_WORD_RULES = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

PieceEncoder = Callable[[pa.Array], pa.ListArray]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_tokenizer_definition(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file from local disk, falling back to any file system that Spark can read."""
    return (
        Path(path).read_bytes()
        if Path(path).is_file()
        else files.read_bytes(spark, path)
    ).decode()


@lru_cache(maxsize=2)
def build_tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_word_level_encoding(definition: str) -> bool:
    """Check whether encoding a text is equivalent to concatenating the token ids of its pieces."""
    config = json.loads(definition)
    added_tokens_intact = all(
        re.fullmatch(r"<\S*", token["content"])
        and not (token["normalized"] or token["single_word"])
        for token in config["added_tokens"]
    )
    rules_match = all(
        config[component] == rule for component, rule in _WORD_RULES.items()
    )
    return rules_match and added_tokens_intact and not config["model"].get("dropout")


def is_plain_word(words: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(words, _PLAIN_PIECE_PATTERN)


def pre_tokenize(words: pa.Array) -> pa.ListArray:
    """Lowercase plain words and split them into letter runs, single digits and symbol runs. Leave others unchanged."""
    delimited = pc.replace_substring_regex(
        pc.utf8_lower(words), r"[0-9]|[^\pL0-9]+", r" \0 "
    )
    return pc.ascii_split_whitespace(
        pc.if_else(is_plain_word(words), pc.ascii_trim_whitespace(delimited), words)
    )


def encode_by_word(
    texts: pa.Array, encode: PieceEncoder
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Yield row slices and their token ids, calling ``encode`` on distinct pieces only. Null texts have no tokens."""
    words, word_offsets = _dictionary_encode_lists(pc.ascii_split_whitespace(texts))
    pieces, piece_offsets = _dictionary_encode_lists(pre_tokenize(words.dictionary))
    starts = range(0, len(pieces.dictionary), _PIECE_BATCH_SIZE)
    chunks = [
        encode(pieces.dictionary.slice(start, _PIECE_BATCH_SIZE)) for start in starts
    ]
    piece_ids = pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
    word_ids = _gather_token_ids(piece_ids, pieces.indices, piece_offsets)
    for rows in text_slices(texts):
        offsets = word_offsets[rows.start : rows.stop + 1]
        yield rows, _gather_token_ids(
            word_ids, words.indices[offsets[0] : offsets[-1]], offsets - offsets[0]
        )


def _dictionary_encode_lists(
    lists: pa.ListArray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    return lists.flatten().dictionary_encode(), list_offsets(lists)


def _gather_token_ids(
    ids: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    gathered = ids.take(indices)
    return to_list_array(gathered.flatten(), gathered.offsets.to_numpy()[offsets])


def pack_ids(ids: pa.ListArray) -> pa.Array:
    """Pack each list into a binary value of little-endian unsigned 32-bit integers."""
    buffers = pa.py_buffer(4 * list_offsets(ids)), pa.py_buffer(
        ids.flatten().to_numpy().astype("<u4")
    )
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, *buffers])
