"""Numeric predicates and helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    count_if,
    expr,
    isnan,
    lit,
    split,
    try_divide,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Build one aggregate per condition, counting the rows where it is true."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none matches."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def is_present(value: Column) -> Column:
    """Check that a value is neither null nor NaN. Infinite values count as present."""
    return value.isNotNull() & ~isnan(value)


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite.

    Spark sorts NaN above infinity, so one comparison excludes both.
    """
    return value.isNotNull() & (F.abs(value) < float("inf"))


def quote_identifier(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def as_double(name: str) -> Column:
    return expr(f"double({quote_identifier(name)})")


# Parse long expressions from strings, because building them with the Column API takes thousands of JVM calls.
def double_array(names: Iterable[str]) -> Column:
    return expr(
        f"array({', '.join(f'double({quote_identifier(name)})' for name in names)})"
    ).cast("array<double>")


def double_literals(values: Iterable[float]) -> Column:
    return split(lit(",".join(map(repr, values))), ",").cast("array<double>")


def _all_columns_satisfy(sql_template: str, names: Iterable[str]) -> Column:
    return expr(
        " AND ".join(sql_template.format(quote_identifier(name)) for name in names)
        or "true"
    )


def all_present(names: Iterable[str]) -> Column:
    return _all_columns_satisfy("{0} IS NOT NULL AND NOT isnan(double({0}))", names)


def all_finite(names: Iterable[str]) -> Column:
    return _all_columns_satisfy(
        "{0} IS NOT NULL AND abs(double({0})) < double('Infinity')", names
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def exact_ratio_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key for a ratio of counts in [0, 1] that distinguishes ratios rounding to the same double.

    The key holds the first 36 decimal places, computed with two steps of long division.
    """
    scale_factor = lit(10**18).cast("decimal(19, 0)")
    scaled = numerator.cast("decimal(18, 0)") * scale_factor
    remainder = (scaled % denominator).cast("decimal(18, 0)") * scale_factor
    return array(
        call_function("div", scaled, denominator),
        call_function("div", remainder, denominator),
    )
