"""Field parsing for the CSV dialect used by transaction exports.

Every comma is a delimiter, one pair of enclosing double quotes is stripped, and whitespace is preserved.
Numbers are validated by regex first because Spark's casts also accept padding, ``1d`` and ``Infinity``.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    shiftright,
    split,
    translate,
    trim,
    when,
)

NUMBER_TYPES = ("int", "bigint", "double")

_QUOTED_FIELD = r'"(?<![^,]")([^,]*)"(?![^,])'
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"(?:[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)"


def _unquote_fields(line: Column) -> Column:
    return when(
        line.contains('"'), regexp_replace(line, _QUOTED_FIELD, "$1")
    ).otherwise(line)


def split_fields(line: Column) -> Column:
    return split(_unquote_fields(line), ",", -1)


def _count_commas(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(",")))


def parse_header(header: Column) -> Column:
    """Split a header line into column names, lowercasing ASCII letters."""
    return split_fields(translate(header, ascii_uppercase, ascii_lowercase))


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def count_leading_numeric_fields(line: Column) -> Column:
    """Count the leading fields that are empty or numeric, using a single regex match per line."""
    return _count_commas(
        regexp_extract(
            concat(_unquote_fields(line), lit(",")), rf"\A(?:{_DECIMAL}?,)*+", 0
        )
    )


def infer_type_index(text: Column) -> Column:
    """Return the index of the first type in ``NUMBER_TYPES`` that fits, or ``len(NUMBER_TYPES)`` if none does."""
    as_bigint = when(text.rlike(rf"\A{_INTEGER}\z"), text.try_cast("bigint"))
    overflows_int32 = ~shiftright(as_bigint, 31).isin(0, -1)
    double_index = when(text.rlike(rf"\A{_DECIMAL}\z"), NUMBER_TYPES.index("double"))
    return coalesce(overflows_int32.cast("int"), double_index, lit(len(NUMBER_TYPES)))
