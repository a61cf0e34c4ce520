"""Strictly typed JSON field extraction. Missing values and type mismatches return null."""

import json
import sys

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)


def _get_field(value: Column, path: str) -> Column:
    return try_variant_get(value, path, "variant")


def _has_type(value: Column, pattern: str) -> Column:
    return schema_of_variant(value).rlike(f"^(?:{pattern})")


def parse_object(text: Column) -> Column:
    """Parse the text as a variant, or return null unless it is exactly one JSON object.

    Duplicate keys keep their last value. Spark's parser ignores trailing content and rejects duplicate keys,
    so the text is validated and normalized in Python first.
    """

    def normalize_json_object(raw_json: str | None) -> str | None:
        def reject_constant(token: str) -> None:
            raise ValueError(f"{token} is not JSON")

        def parse_clamped_float(token: str) -> float:
            return max(-sys.float_info.max, min(float(token), sys.float_info.max))

        try:
            document = json.loads(
                raw_json or "",
                parse_constant=reject_constant,
                parse_float=parse_clamped_float,
            )
        except (ValueError, RecursionError):
            return None
        return json.dumps(document) if isinstance(document, dict) else None

    @arrow_udf("string")
    def normalize_json_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(normalize_json_object, texts.to_pylist()), pa.string())

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every downstream filter.
    return try_parse_json(normalize_json_udf.asNondeterministic()(text))


def get_string(document: Column, path: str) -> Column:
    value = _get_field(document, path)
    return when(_has_type(value, "STRING"), value.cast("string"))


def get_number(document: Column, path: str, sql_type: str) -> Column:
    value = _get_field(document, path)
    return when(_has_type(value, "BIGINT|DECIMAL|DOUBLE"), value.try_cast(sql_type))


def get_string_array(document: Column, path: str) -> Column:
    """Extract a JSON array as an array of strings. Any other value returns an empty array."""
    return coalesce(
        try_variant_get(document, path, "array<string>"), array().cast("array<string>")
    )
