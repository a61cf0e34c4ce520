"""Test that bucketed running totals and quantiles match single-window results for any bucket boundaries."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, randn, when

from cardsift.operators.ordering import (
    BUCKET,
    bucket_count,
    running_totals,
    count_by_value,
)
from cardsift.operators.quantiles import cumulative_quartiles, exact_quartiles
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.datasets import INF, NAN

EVERY_ROW = "n"


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "a", "b", None]), round(rng.gauss(0, 2), 1))
        for _ in range(500)
    ]
    rows += [("a", 0.0), ("a", -0.0)] * 120 + [("b", INF), ("b", -INF), ("single", 7.0)]
    return spark.createDataFrame(rows, "g string, x double").cache()


@pytest.mark.parametrize(
    "cuts", [None, [], [-0.0], [-INF, -1.0, 0.0, 0.0, 0.05, 99.0, INF]]
)
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_single_window(values, cuts, descending):
    counts_df = count_by_value(values, "x", {EVERY_ROW: lit(True)}, ["g"], cuts)
    group_window = Window.partitionBy("g")
    running_count = count("*").over(
        group_window.orderBy(desc("x") if descending else "x")
    )
    assert_same_rows(
        running_totals(counts_df, ["x"], [EVERY_ROW], ["g"], descending).select(
            "g", "x", "n_so_far", "n_total"
        ),
        values.select(
            "g", "x", running_count, count("*").over(group_window)
        ).distinct(),
    )


def test_bucket_sizes_are_bounded_for_skewed_and_tied_values(spark):
    skewed_col = when(col("id") % 3 == 0, 0.5).otherwise(1e-9 + col("id") * 1e-18)
    df = spark.range(60_000).select(skewed_col.alias("x"))
    bucket_sizes_df = (
        count_by_value(df, "x", {EVERY_ROW: lit(True)}).groupBy(BUCKET).count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 3 * 60_000 / bucket_count(
        spark
    )


@pytest.mark.parametrize(
    ("interpolate", "method"), [(False, "inverted_cdf"), (True, "linear")]
)
def test_exact_quartiles_match_numpy(spark, values, interpolate, method):
    with_missing_df = values.union(
        spark.createDataFrame([("a", None), ("a", NAN), ("none", None)], values.schema)
    )
    pdf = values.fillna("null").toPandas()
    assert_same_rows(
        exact_quartiles(with_missing_df, "x", ["g"], interpolate).fillna("null"),
        [
            (g, len(x), *np.quantile(x, [0.25, 0.5, 0.75], method=method))
            for g, x in pdf.groupby("g").x
        ],
    )


def test_cumulative_quartiles_stay_within_error_bound_when_input_exceeds_sketch_size(
    spark,
):
    df = spark.range(240_000).select(
        (col("id") % 6).alias("day"), (randn(1) + col("id") % 6).alias("x")
    )
    pdf = df.toArrow().to_pandas()
    for row in cumulative_quartiles(df, "x", "day").collect():
        history = pdf.x[pdf.day <= row.day]
        assert (row.batch_rows, row.value_count) == (40_000, len(history))
        assert all(
            map(
                brute_force.is_approx_quantile,
                [history] * 3,
                (row.q1, row.median, row.q3),
                (0.25, 0.5, 0.75),
            )
        )
