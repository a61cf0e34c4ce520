"""Store a corpus as binary shards of token ids, with Elias-Fano document boundaries instead of offset tables.

A shard file starts with the concatenated token ids of its documents, so a trainer can memory-map them as one array.
The document boundaries and ``doc_id`` values follow, both Elias-Fano encoded, and then a fixed-size footer.

The Parquet table ``manifest`` lists each shard's ``file``, ``first_doc_id``, ``last_doc_id``, ``n_docs``, ``n_tokens``
and ``start`` (its global token offset). Spark commits it last, so orphan files from failed or retried tasks are never
listed. Tasks open the files through Arrow, which supports mounted directories, HDFS and the common object stores.
"""

import struct
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, spark_partition_id
from tokenizers import Tokenizer

from cardsift.llm import elias_fano, tokenizing
from cardsift.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    split_batches,
    list_offsets,
    slice_by_size,
)
from cardsift.llm.documents import select_keyed_texts, map_arrow_batches
from cardsift.llm.merges import byte_to_unicode
from cardsift.operators.ordering import BUCKET, running_totals
from cardsift.operators.sizing import get_shuffle_partitions
from cardsift.sources import files
from cardsift.sources.scratch import Workspace

SHARD_TOKENS = 1 << 27
_SHARD_DOCS = 1 << 18
_MAGIC = b"TOKENSEF"
_FOOTER = struct.Struct("<QIIqIB8s")
_MANIFEST_SCHEMA = "shard_no long, file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"


class _Footer(NamedTuple):
    """Shard footer. Documents with a null id come first. Other ids are stored as deltas from ``first_doc_id``."""

    n_tokens: int
    boundary_bytes: int
    doc_id_bytes: int
    first_doc_id: int
    without_id: int
    id_width: int
    magic: bytes


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode every text with the ``tokenizers`` library, append ``eos_id``, and write the ids in ``doc_id`` order.

    ``folder`` must be new or empty. Token ids take 16 bits if the vocabulary allows, else 32. A shard is closed soon
    after it reaches ``shard_tokens`` tokens, and never splits a document. Null and empty texts produce only ``eos_id``.
    Null document ids come first. Rows with duplicate ids are all written, ordered by the CRC-32 of their texts. Other
    columns are ignored, and an empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if files.list_dir(spark, folder):
        raise FileExistsError(folder)
    definition = tokenizing.read_tokenizer_definition(spark, tokenizer_path)
    max_token_id = max(
        eos_id, *tokenizing.build_tokenizer(definition).get_vocab().values()
    )
    files.make_dir(spark, folder)
    keyed_docs = select_keyed_texts(docs).withColumn("text_key", crc32("text"))
    shards = map_arrow_batches(
        keyed_docs.repartitionByRange("doc_id", "text_key").sortWithinPartitions(
            "doc_id", "text_key"
        ),
        _write_shards,
        _MANIFEST_SCHEMA,
        folder=files.qualify_path(spark, folder),
        encode=partial(
            _encode,
            spark.sparkContext.broadcast(definition),
            tokenizing.supports_word_level_encoding(definition),
        ),
        end=np.array(eos_id, "<u2" if max_token_id < 1 << 16 else "<u4"),
        shard_tokens=shard_tokens,
    )
    with Workspace(spark) as workspace:
        shards = workspace.store(shards.withColumn(BUCKET, spark_partition_id()))
        with_totals = running_totals(shards, ["shard_no"], ["n_tokens"])
        start = (col("n_tokens_so_far") - col("n_tokens")).alias("start")
        manifest = with_totals.select(
            "file", "first_doc_id", "last_doc_id", "n_docs", "n_tokens", start
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read shards as rows of ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, if ``packed``, a binary value of 32-bit little-endian integers.
    """
    shards = (
        spark.read.parquet(f"{folder}/manifest")
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return map_arrow_batches(
        shards,
        _read_shards,
        schema,
        folder=files.qualify_path(spark, folder),
        packed=packed,
    )


class ShardReader:
    """Random-access reader for an open shard file, such as ``pyarrow.memory_map(path)``. Does not require Spark."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._footer = footer = _Footer(
            *_FOOTER.unpack(file.read_at(_FOOTER.size, file.size() - _FOOTER.size))
        )
        index_start = footer.n_tokens * footer.id_width
        index_bytes = footer.boundary_bytes + footer.doc_id_bytes
        if (
            footer.magic != _MAGIC
            or index_start + index_bytes + _FOOTER.size != file.size()
        ):
            raise ValueError("not a complete shard of token ids")
        index = file.read_at(index_bytes, index_start)
        self._boundaries = elias_fano.EliasFano(index[: footer.boundary_bytes])
        self._distances = elias_fano.EliasFano(index[footer.boundary_bytes :])

    def __len__(self) -> int:
        return len(self._distances)

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the token offsets of documents ``[start, stop)``, followed by the end offset of the last one."""
        return self._boundaries.select(np.arange(start, stop + 1)).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        indices = np.arange(start, stop)
        ids = self._distances.select(indices).view(np.int64) + self._footer.first_doc_id
        return pa.array(ids, mask=indices < self._footer.without_id)

    def token_ids(self, start: int, stop: int) -> pa.ListArray:
        offsets = self.offsets(start, stop)
        width = self._footer.id_width
        content = self._file.read_at(
            width * (offsets[-1] - offsets[0]), width * offsets[0]
        )
        return to_list_array(
            np.frombuffer(content, f"<u{width}").astype(np.int32), offsets - offsets[0]
        )

    def find(self, doc_id: int) -> list[int] | None:
        """Return the token ids of the first document with this id, or None if there is no match."""

        def get_doc_id(i: int) -> int:
            return self.doc_ids(i, i + 1)[0].as_py()

        pos = bisect_left(
            range(len(self)), doc_id, lo=self._footer.without_id, key=get_doc_id
        )
        return (
            self.token_ids(pos, pos + 1)[0].as_py()
            if pos < len(self) and get_doc_id(pos) == doc_id
            else None
        )


def _encode(
    definition: Broadcast, by_word: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    tokenizer = tokenizing.build_tokenizer(definition.value)
    for batch in split_batches(
        batches, tokenizing.BATCH_BYTES if by_word else SLICE_BYTES
    ):
        if by_word:
            for rows, ids in tokenizing.encode_by_word(
                batch["text"], partial(_encode_pieces, tokenizer)
            ):
                yield batch["doc_id"][rows], ids
        else:
            encodings = tokenizer.encode_batch_fast(
                batch["text"].fill_null("").to_pylist(), add_special_tokens=False
            )
            yield batch["doc_id"], pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )


def _encode_pieces(tokenizer: Tokenizer, pieces: pa.Array) -> pa.ListArray:
    """Encode pieces. Plain ones are already single normalized words, so they are byte-mapped and passed to the model."""
    tokenize = tokenizer.model.tokenize
    byte_map = byte_to_unicode()
    ids = []
    offsets = [0]
    for piece, is_plain in zip(
        pieces.to_numpy(False),
        tokenizing.is_plain_word(pieces).to_numpy(False).tolist(),
    ):
        if is_plain:
            byte_level_piece = (
                piece
                if piece.isascii()
                else piece.encode().decode("latin-1").translate(byte_map)
            )
            ids += [token.id for token in tokenize(byte_level_piece)]
        else:
            ids += tokenizer.encode(piece, add_special_tokens=False).ids
        offsets.append(len(ids))
    return to_list_array(np.array(ids, np.int32), offsets)


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encode: partial,
    end: np.ndarray,
    shard_tokens: int,
) -> Iterator[tuple]:
    file_system, path = files.open_location(folder)
    encoded = encode(batches)
    for shard_no, first_batch in enumerate(encoded):
        name = f"{uuid4().hex}.tokens"
        doc_ids = []
        boundaries = [0]
        with file_system.open_output_stream(f"{path}/{name}") as file:
            for batch_doc_ids, tokens in chain([first_batch], encoded):
                offsets = list_offsets(tokens)
                file.write(
                    np.insert(
                        tokens.flatten().to_numpy().astype(end.dtype), offsets[1:], end
                    )
                )
                doc_ids += batch_doc_ids.to_pylist()
                boundaries += (boundaries[-1] + offsets + np.arange(len(offsets)))[
                    1:
                ].tolist()
                if boundaries[-1] >= shard_tokens or len(doc_ids) >= _SHARD_DOCS:
                    break
            file.write(_serialize_index(doc_ids, boundaries, end.itemsize))
        yield [shard_no], [name], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], boundaries[
            -1:
        ]


def _serialize_index(
    doc_ids: list[int | None], boundaries: list[int], id_width: int
) -> bytes:
    first_id = next((doc_id for doc_id in doc_ids if doc_id is not None), 0)
    parts = elias_fano.encode(boundaries), elias_fano.encode(
        [0 if doc_id is None else doc_id - first_id for doc_id in doc_ids]
    )
    footer = _Footer(
        boundaries[-1],
        *map(len, parts),
        first_id,
        doc_ids.count(None),
        id_width,
        _MAGIC,
    )
    return b"".join(parts) + _FOOTER.pack(*footer)


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[tuple]:
    file_system, path = files.open_location(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{path}/{entry['file']}") as file:
            shard = ShardReader(file)
            offsets, doc_ids = shard.offsets(0, len(shard)), shard.doc_ids(
                0, len(shard)
            )
            lengths = np.diff(offsets)
            for rows in slice_by_size(lengths, SLICE_BYTES):
                ids = shard.token_ids(rows.start, rows.stop)
                ids = tokenizing.pack_ids(ids) if packed else ids
                yield doc_ids[rows], entry["start"] + offsets[rows], lengths[rows], ids
