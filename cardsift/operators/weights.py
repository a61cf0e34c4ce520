"""Class balance statistics and sample weights that compensate for class imbalance."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from cardsift.errors import MissingClassError
from cardsift.functions.values import conditional_counts
from cardsift.schema import LABEL


class ClassWeights(NamedTuple):
    normal: float
    fraud: float

    def column(self, label: str = LABEL) -> Column:
        return when(col(label) == 1, self.fraud).otherwise(self.normal)


@dataclass(frozen=True)
class ClassCounts:
    normal_count: int
    fraud_count: int

    @classmethod
    def of(cls, df: DataFrame, label: str = LABEL) -> ClassCounts:
        return cls(
            **df.agg(*conditional_counts(class_conditions(label))).first().asDict()
        )

    @property
    def total(self) -> int:
        return self.normal_count + self.fraud_count

    @property
    def has_both(self) -> bool:
        return self.normal_count > 0 and self.fraud_count > 0

    def require_both(self) -> None:
        if not self.has_both:
            raise MissingClassError(
                f"training needs both classes but has {self.normal_count} normal and {self.fraud_count} fraud rows"
            )

    def ratio_weights(self) -> ClassWeights:
        """Return a weight of 1 for normal rows and the normal-to-fraud ratio for fraud rows."""
        return ClassWeights(1.0, self.normal_count / max(self.fraud_count, 1))

    def balanced_weights(self) -> ClassWeights:
        """Return weights that give each class a total weight of half the row count."""
        return ClassWeights(
            *(
                self.total / (2 * max(count, 1))
                for count in (self.normal_count, self.fraud_count)
            )
        )


def class_conditions(label: str = LABEL) -> dict[str, Column]:
    return {"fraud_count": col(label) == 1, "normal_count": col(label) == 0}


def summarize_class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return one row with the class counts, the fraud rate and the fraud weight that balances the classes."""
    return df.agg(
        F.count("*").alias("total_rows"), *conditional_counts(class_conditions(label))
    ).withColumns(
        {
            "fraud_ratio": try_divide("fraud_count", "total_rows"),
            "scale_pos_weight": try_divide("normal_count", "fraud_count"),
        }
    )


def with_class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Add ``ratio_weight`` and ``balanced_weight``, computed from the class counts of ``df``."""
    counts = ClassCounts.of(df, label)
    return df.withColumns(
        {
            "ratio_weight": counts.ratio_weights().column(label),
            "balanced_weight": counts.balanced_weights().column(label),
        }
    )
