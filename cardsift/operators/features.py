"""Feature vectors and robust scaling.

A fitted transform stores a few parameters and is applied as plain column arithmetic. It stays inside
whole-stage code generation, works on streaming DataFrames, and is serialized as readable JSON.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, posexplode, when

from cardsift.config import FeatureSpec
from cardsift.functions.values import all_present, as_double, double_array, is_finite
from cardsift.operators.ordering import compute_bucket_boundaries
from cardsift.operators.quantiles import approx_quartiles, exact_quartiles
from cardsift.operators.sizing import coalesce_for_sketch
from cardsift.schema import VECTOR

FEATURE_NO = "feature_no"
VALUE = "value"


@dataclass(frozen=True)
class RobustScale:
    """The median and interquartile range (IQR) of a column."""

    median: float
    iqr: float

    @classmethod
    def from_quartiles(cls, q1: float, median: float, q3: float) -> RobustScale:
        return cls(median, 0.0 if q3 == q1 else q3 - q1)

    def apply(self, name: str) -> Column:
        """Return ``(value - median) / iqr``, or 0 if the IQR is 0."""
        return (as_double(name) - self.median) / self.iqr if self.iqr else lit(0.0)


@dataclass(frozen=True)
class FeatureTransform:
    """Scaling parameters fitted on training data, with the layout of the feature vector.

    ``scales`` is empty if there was no data to fit on; the transform then drops every row.
    """

    spec: FeatureSpec
    scales: Mapping[str, RobustScale]

    @classmethod
    def fit(cls, train: DataFrame, spec: FeatureSpec) -> FeatureTransform:
        """Fit on approximate quartiles, in one pass."""
        return cls.from_quartiles(
            spec, coalesce_for_sketch(train).agg(scaler_quartiles(spec)).first()[0]
        )

    @classmethod
    def from_quartiles(
        cls, spec: FeatureSpec, quartiles: Sequence[Sequence[float] | None]
    ) -> FeatureTransform:
        column_quartiles = zip(spec.scaled, quartiles, strict=True)
        return cls(
            spec,
            {
                name: RobustScale.from_quartiles(*values)
                for name, values in column_quartiles
                if values
            },
        )

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> FeatureTransform:
        spec_dict = document["spec"]
        spec = FeatureSpec(
            spec_dict["target"],
            tuple(spec_dict["scaled"]),
            tuple(spec_dict["passthrough"]),
        )
        return cls(
            spec,
            {name: RobustScale(**scale) for name, scale in document["scales"].items()},
        )

    def to_document(self) -> dict[str, Any]:
        return asdict(self)

    def keeping_flat_columns(self) -> FeatureTransform:
        """Return a copy of the transform that divides zero-IQR columns by 1 instead of setting them to 0."""
        scales = {
            name: RobustScale(scale.median, scale.iqr or 1.0)
            for name, scale in self.scales.items()
        }
        return FeatureTransform(self.spec, scales)

    def accepts(self) -> Column:
        """Return a predicate that is true if the row has every feature and every scaled column was fitted."""
        return all_present(self.spec.features) & lit(
            len(self.scales) == len(self.spec.scaled)
        )

    def scaled(self, name: str) -> Column:
        return (
            self.scales[name].apply(name) if name in self.scales else lit(float("nan"))
        )

    def vector(self) -> Column:
        return array(
            *map(as_double, self.spec.passthrough), *map(self.scaled, self.spec.scaled)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` column, dropping rows with a missing feature."""
        return df.filter(self.accepts()).withColumn(VECTOR, self.vector())


def scaler_quartiles(spec: FeatureSpec) -> Column:
    """Build an aggregate of approximate quartiles per scaled column, over rows that have all scaled columns."""
    is_complete = all_present(spec.scaled)
    return array(
        *(approx_quartiles(when(is_complete, as_double(name))) for name in spec.scaled)
    )


def fit_exact(train: DataFrame, spec: FeatureSpec) -> FeatureTransform:
    """Fit on exact quartiles without interpolation, over the rows that have all scaled columns."""
    melted_df = melt(train.filter(all_present(spec.scaled)), spec.scaled)
    return FeatureTransform(
        spec, _compute_exact_scales(melted_df, spec.scaled, interpolate=False)
    )


def fit_interpolated(train: DataFrame, spec: FeatureSpec) -> FeatureTransform:
    """Fit on exact, interpolated quartiles of each column's finite values. An IQR of 0 is replaced with 1."""
    melted_df = melt(train, spec.scaled).filter(is_finite(col(VALUE)))
    return FeatureTransform(
        spec, _compute_exact_scales(melted_df, spec.scaled, interpolate=True)
    ).keeping_flat_columns()


def _compute_exact_scales(
    melted_df: DataFrame, columns: Sequence[str], interpolate: bool
) -> dict[str, RobustScale]:
    quartiles = exact_quartiles(melted_df, VALUE, [FEATURE_NO], interpolate).collect()
    return {
        columns[row[FEATURE_NO]]: RobustScale.from_quartiles(row.q1, row.median, row.q3)
        for row in quartiles
    }


def assemble_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble unscaled columns into ``features``, dropping rows with a null or NaN in any of them."""
    return df.filter(all_present(columns)).withColumn(VECTOR, double_array(columns))


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``(feature_no, value)`` rows, so that one grouped job can process all features."""
    return df.select(*keep, posexplode(double_array(columns)).alias(FEATURE_NO, VALUE))


def melted_bucket_boundaries(df: DataFrame, columns: Sequence[str]) -> list[float]:
    """Compute bucket boundaries for ``melt`` output. Sampling one value per row is enough to balance the buckets."""
    values = double_array(columns)
    sampled_value = values[pmod(F.hash(values), lit(len(columns)))]
    return compute_bucket_boundaries(df.select(sampled_value.alias(VALUE)), VALUE)
