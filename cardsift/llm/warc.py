"""Read and parse WARC (ISO 28500) web archive records into DataFrames."""

from collections.abc import Iterator
from io import BufferedReader
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    get,
    inline,
    instr,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    startswith,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

from cardsift.llm.documents import map_arrow_batches
from cardsift.sources.files import open_location

_HEADER_TERMINATOR = "\r\n\r\n"
_BATCH_BYTES = 8 * 1024 * 1024


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse plain or gzipped archives. Each file is streamed by one task; truncated files raise an error."""
    archives = spark.read.format("binaryFile").load(path).select("path")
    return parse_records(map_arrow_batches(archives, _read_archives, "record binary"))


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse the binary column ``record`` using built-in Spark functions.

    Columns: ``record_id``, ``warc_type``, ``url``, ``fetched_at``, ``profile``, ``payload_digest``, ``truncated``,
    and for HTTP responses ``status``, ``headers`` (a list of ``name`` and ``value``) and ``payload``. Missing or
    malformed fields are null. If a block is not an HTTP response, the entire block becomes the payload.
    """
    fields, block = _split_header_and_body(col("record"))
    split_df = raw.select(_unfold_headers(fields).alias("fields"), block.alias("block"))

    def get_field(name: str) -> Column:
        return get(
            regexp_extract_all("fields", lit(rf"\n(?i){name}:[ \t]*([^\r\n]*[^\s])")), 0
        )

    length = coalesce(get_field("Content-Length").try_cast("int"), F.length("block"))
    records = split_df.select(
        get_field("WARC-Record-ID").alias("record_id"),
        lower(get_field("WARC-Type")).alias("warc_type"),
        get_field("WARC-Target-URI").alias("url"),
        get_field("WARC-Date").try_cast("timestamp").alias("fetched_at"),
        get_field("WARC-Profile").alias("profile"),
        get_field("WARC-Payload-Digest").alias("payload_digest"),
        (get_field("WARC-Truncated").isNotNull() | (F.length("block") < length)).alias(
            "truncated"
        ),
        substring("block", 1, length).alias("block"),
    )
    header, payload = _split_header_and_body(col("block"))
    is_http = startswith("block", lit(b"HTTP/"))
    record = struct(
        *records.columns[:-1],
        regexp_extract(header, r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        when(is_http, _parse_headers(header)).alias("headers"),
        when(is_http, payload).otherwise(col("block")).alias("payload"),
    )
    # The generator blocks predicate pushdown. Each pushed-down filter would parse the record again.
    return records.select(inline(array(record)))


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of a header. ``name`` must be lowercase."""
    return get(get_header_values(headers, name), 0)


def get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def _split_header_and_body(content: Column) -> tuple[Column, Column]:
    header = substring_index(content.cast("string"), _HEADER_TERMINATOR, 1)
    return make_valid_utf8(header), substr(
        content, octet_length(header) + len(_HEADER_TERMINATOR) + 1
    )


def _unfold_headers(header: Column) -> Column:
    return replace(replace(header, lit("\r\n "), lit(" ")), lit("\r\n\t"), lit(" "))


def _parse_headers(header: Column) -> Column:
    def parse_line(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t\r"))
        return struct(
            trim(substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    lines = split(_unfold_headers(header), "\n")
    return transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_line,
    )


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    records, size = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        file_system, path = open_location(uri)
        with file_system.open_input_stream(path) as stream:
            for record in _split_records(BufferedReader(stream), uri):
                records.append(record)
                if (size := size + len(record)) >= _BATCH_BYTES:
                    yield (records,)
                    records, size = [], 0
    yield (records,)


def _split_records(stream: BinaryIO, uri: str) -> Iterator[bytes]:
    for version in filter(bytes.strip, iter(stream.readline, b"")):
        lines = [version]
        while lines[-1].strip():
            lines.append(stream.readline())
        sizes = [
            int(line.partition(b":")[2])
            for line in lines
            if line.lower().startswith(b"content-length:")
        ]
        if not (
            version.startswith(b"WARC/")
            and sizes
            and len(block := stream.read(sizes[0])) == sizes[0]
        ):
            raise ValueError(
                f"{uri} has a damaged record that starts with {version[:40]!r}"
            )
        yield b"".join(lines) + block
