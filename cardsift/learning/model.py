"""A classifier bundled with the feature transform used to train it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, lit, when

from cardsift.config import FeatureSpec
from cardsift.functions.scores import predicted_class
from cardsift.learning.candidates import Classifier, Learner
from cardsift.learning.training_sets import TrainingSet, prepare_training_sets
from cardsift.operators.features import FeatureTransform
from cardsift.schema import PREDICTION, SCORE, VECTOR

SCORED = "scored"


@dataclass(frozen=True)
class FraudModel:
    transform: FeatureTransform
    classifier: Classifier

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        spec: FeatureSpec,
        learner: Learner,
        where: Column | None = None,
    ) -> FraudModel:
        """Fit the scaler, class weights and classifier on the rows matching ``where`` (all rows by default)."""
        (dataset,) = prepare_training_sets(
            df, spec, [lit(True) if where is None else where]
        )
        return cls(dataset.transform, *learner.fit([dataset]))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``scored``, ``probability_one`` and ``prediction`` to a raw batch or streaming DataFrame.

        Rows with a missing feature are kept, with ``scored`` set to false and a null probability and prediction.
        """
        placeholder = array_repeat(lit(0.0), len(self.transform.spec.features))
        features_df = df.withColumn(SCORED, self.transform.accepts()).withColumn(
            VECTOR, when(col(SCORED), self.transform.vector()).otherwise(placeholder)
        )
        return (
            self.classifier.score(features_df)
            .withColumn(SCORE, when(col(SCORED), col(SCORE)))
            .withColumn(PREDICTION, predicted_class())
            .drop(VECTOR)
        )


def fit_trainable_sets(
    datasets: Sequence[TrainingSet], learner: Learner
) -> list[FraudModel | None]:
    """Fit one model per training set, returning ``None`` for any set that is missing a class."""
    classifiers = iter(
        learner.fit([dataset for dataset in datasets if dataset.counts.has_both])
    )
    return [
        (
            FraudModel(dataset.transform, next(classifiers))
            if dataset.counts.has_both
            else None
        )
        for dataset in datasets
    ]
