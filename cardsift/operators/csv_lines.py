"""Validate and parse CSV files represented as rows of ``(file_id, line_no, line_text)``.

A file's lowest ``line_no`` is its header. Spark's CSV reader applies one header to all files and cannot report
where or why a line failed. These operators parse each file using its own header, and keep a large file's lines
distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_min,
    array_position,
    col,
    count,
    count_if,
    element_at,
    explode_outer,
    get,
    lit,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from cardsift.functions.csv_fields import (
    NUMBER_TYPES,
    parse_header,
    is_blank,
    count_leading_numeric_fields,
    infer_type_index,
    split_fields,
)
from cardsift.functions.values import first_match
from cardsift.operators.joins import join_lookup

BLANK = "blank"
REFUSED_FILE = "refused_file"
QUARANTINE_COLUMNS = (
    "file_id",
    "line_no",
    "reason",
    "bad_column",
    "field_count",
    "line_text",
)

_INFERRED_TYPES = (*NUMBER_TYPES, "string")


def _expected_names(schema: StructType) -> Column:
    return lit([name.lower() for name in schema.names])


def _header_matches_schema(names: Column, schema: StructType) -> Column:
    return sort_array(names) == sort_array(_expected_names(schema))


def extract_file_headers(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per file with ``header``, ``header_line_no`` and any ``extra_aggs`` over its lines."""
    return lines.groupBy("file_id").agg(
        F.min("line_no").alias("header_line_no"),
        min_by("line_text", "line_no").alias("header"),
        *extra_aggs,
    )


def with_headers(lines: DataFrame) -> DataFrame:
    return join_lookup(lines, extract_file_headers(lines), ["file_id"])


def check_headers(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate each file's header against a schema. Case and column order do not affect acceptance."""
    expected = _expected_names(schema)
    names = col("names")
    header = col("header")
    unknown_cols = F.filter(
        split_fields(header), lambda _, index: ~array_contains(expected, names[index])
    )
    return (
        extract_file_headers(
            lines, count_if(~is_blank(col("line_text"))).alias("filled_lines")
        )
        .withColumn("names", parse_header(header))
        .select(
            "file_id",
            size(names).alias("column_count"),
            (col("filled_lines") - (~is_blank(header)).cast("long")).alias(
                "data_lines"
            ),
            array_join(array_except(expected, names), ",").alias("missing_columns"),
            array_join(unknown_cols, ",").alias("unknown_columns"),
            _header_matches_schema(names, schema).alias("accepted"),
            (_header_matches_schema(names, schema) & (names != expected)).alias(
                "reordered"
            ),
        )
    )


def check_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate every line against a schema of int, bigint and double columns.

    Valid lines have a null ``reason``. Invalid lines get the first that applies: ``blank``,
    ``refused_file``, ``field_count``, or ``bad_value`` with the leftmost ``bad_column``. Header lines are
    validated like any other and always fail. ``places`` holds the index in ``fields`` of each schema column.
    """
    sql_types = [field.dataType.simpleString() for field in schema]
    if not set(sql_types) <= set(NUMBER_TYPES):
        raise ValueError(
            f"checked CSV loading supports {NUMBER_TYPES}, not {schema.simpleString()}"
        )

    names, line = col("names"), col("line_text")
    positions = transform(
        _expected_names(schema),
        lambda name: (array_position(names, name) - 1).cast("int"),
    )
    file_layouts = (
        extract_file_headers(lines)
        .withColumn("names", parse_header(col("header")))
        .select(
            "file_id",
            "header_line_no",
            when(_header_matches_schema(names, schema), positions).alias("places"),
        )
    )

    error_positions = [count_leading_numeric_fields(line)]
    for index, sql_type in enumerate(sql_types):
        if sql_type != "double":
            text = _get_field("fields", index)
            pos = get("places", index)
            error_positions.append(
                when(
                    (text != "")
                    & (infer_type_index(text) > NUMBER_TYPES.index(sql_type)),
                    pos,
                )
            )
    reason = first_match(
        {
            BLANK: is_blank(line),
            REFUSED_FILE: col("places").isNull(),
            "field_count": size("fields") != len(schema),
            "bad_value": col("bad_place") < len(schema),
        }
    )
    bad_column = element_at(
        _expected_names(schema), array_position("places", col("bad_place")).cast("int")
    )
    return (
        join_lookup(lines, file_layouts, ["file_id"])
        .withColumn("fields", _evaluate_once(split_fields(line)))
        .withColumn("bad_place", _evaluate_once(array_min(array(*error_positions))))
        .withColumns({"reason": reason, "field_count": size("fields")})
        .withColumn("bad_column", when(col("reason") == "bad_value", bad_column))
    )


def _evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row: Spark does not inline an exploded column into the filters that use it."""
    return explode_outer(array(expr))


def _get_field(fields_col: str, column_index: int) -> Column:
    return get(fields_col, get("places", column_index))


def with_parsed_values(validated_df: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``row`` struct of typed values, matched by header name. All fields are null for an invalid line."""
    values = [
        _get_field(
            "doubles" if field.dataType == DoubleType() else "sound_fields", index
        )
        .try_cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(schema)
    ]
    return (
        validated_df.withColumn(
            "sound_fields", when(col("reason").isNull(), col("fields"))
        )
        .withColumn("doubles", col("sound_fields").try_cast("array<double>"))
        .withColumn("row", struct(*values))
        .drop("sound_fields", "doubles")
    )


def get_bad_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the data lines that fail validation. Blank lines are ignored."""
    is_invalid = (col("reason") != BLANK) & (col("line_no") > col("header_line_no"))
    return check_lines(lines, schema).filter(is_invalid).select(*QUARANTINE_COLUMNS)


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    ``non_numeric`` counts the values that force a column to string. A column with no values defaults to string.
    """
    text = col("text")
    string_type_index = len(NUMBER_TYPES)
    header_line_numbers = lines.groupBy("file_id").agg(
        F.min("line_no").alias("header_line_no")
    )
    joined_df = join_lookup(lines, header_line_numbers, ["file_id"])
    is_header = col("line_no") == col("header_line_no")
    fields = posexplode_outer(split_fields(col("line_text")))

    columns_df = joined_df.filter(is_header).select(
        "file_id", fields.alias("place", "column_name")
    )
    stats_df = (
        joined_df.filter(~is_header)
        .select("file_id", fields.alias("place", "text"))
        .filter(text != "")
        .select("file_id", "place", infer_type_index(text).alias("width"))
        .groupBy("file_id", "place")
        .agg(
            F.max("width").alias("widest"),
            count("*").alias("value_count"),
            count_if(col("width") == string_type_index).alias("non_numeric"),
        )
    )
    return (
        columns_df.join(stats_df, ["file_id", "place"], "left")
        .fillna({"widest": string_type_index, "value_count": 0, "non_numeric": 0})
        .select(
            "file_id",
            (col("place") + 1).alias("column_no"),
            "column_name",
            lit(list(_INFERRED_TYPES))[col("widest")].alias("inferred_type"),
            "value_count",
            "non_numeric",
        )
    )
