"""Exact, approximate and cumulative quartiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    exists,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    when,
)

from cardsift.functions.values import is_present, alias_columns
from cardsift.operators.ordering import running_counts_where, cumulative_window
from cardsift.operators.sizing import coalesce_for_sketch

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# An approximate quartile is an observed value with a rank error of at most n / _ACCURACY.
_ACCURACY = 2_000
# A KLL sketch of this size has a rank error of about 0.00016 * n, regardless of the number of merges.
_SKETCH_SIZE = 20_000


def exact_quartiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    interpolate: bool = False,
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Compute ``value_count``, ``q1``, ``median`` and ``q3`` of the non-missing values in each group.

    The p-quantile is the value at rank ceil(pn) or, with ``interpolate``, the linear interpolation at position
    p(n - 1). Spark's ``percentile`` holds all of a group's values in one task; this shuffles only the buckets
    that contain a target rank. ``cuts`` optionally provides precomputed bucket boundaries.
    """

    def quantile_rank(probability: float, count: Column) -> Column:
        return (
            probability * (count - 1) + 1 if interpolate else ceil(probability * count)
        )

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("n_so_far") >= rank, col(value_col)))

    def quantile(probability: float) -> Column:
        rank = quantile_rank(probability, col("n_total"))
        lower = value_at_rank(floor(rank))
        return (
            lower + F.max(rank % 1) * (value_at_rank(ceil(rank)) - lower)
            if interpolate
            else lower
        )

    target_ranks = [
        round_fn(quantile_rank(probability, col("n_total")))
        for probability in QUARTILES.values()
        for round_fn in (floor, ceil)
    ]
    contains_target_rank = exists(
        array(*target_ranks),
        lambda rank: (rank > col("n_before")) & (rank <= col("n_through")),
    )
    return (
        running_counts_where(
            df.filter(is_present(col(value_col))),
            value_col,
            {"n": lit(True)},
            contains_target_rank,
            by,
            cuts,
        )
        .groupBy(*by)
        .agg(
            coalesce(F.max("n_total"), lit(0)).alias("value_count"),
            *(
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
        )
    )


def approx_quartiles(value: Column) -> Column:
    """Aggregate non-missing values into an array of three approximate quartiles, or null if there are none."""
    return percentile_approx(
        when(is_present(value), value), list(QUARTILES.values()), _ACCURACY
    )


def quartile_columns(quartiles: Column) -> list[Column]:
    """Expand an array of quartiles into ``q1``, ``median``, ``q3`` and ``iqr`` columns."""
    columns = {name: quartiles[index] for index, name in enumerate(QUARTILES)}
    return alias_columns({**columns, "iqr": columns["q3"] - columns["q1"]})


def cumulative_quartiles(df: DataFrame, value_col: str, date_col: str) -> DataFrame:
    """Compute approximate quartiles of the non-missing values up to and including each date.

    A single scan builds one sketch per date, and the cumulative window merges only those sketches.
    """
    date_window = cumulative_window([], [date_col])
    merged_sketch = kll_merge_agg_double("sketch", _SKETCH_SIZE).over(date_window)
    return (
        coalesce_for_sketch(df.filter(is_present(col(value_col))))
        .groupBy(date_col)
        .agg(
            F.count("*").alias("batch_rows"),
            kll_sketch_agg_double(value_col, _SKETCH_SIZE).alias("sketch"),
        )
        .withColumn("value_count", F.sum("batch_rows").over(date_window))
        .withColumn(
            "quartiles",
            kll_sketch_get_quantile_double(
                merged_sketch, lit(list(QUARTILES.values()))
            ),
        )
        .select(
            date_col, "batch_rows", "value_count", *quartile_columns(col("quartiles"))
        )
    )
