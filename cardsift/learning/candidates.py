"""The five candidate classifiers for model selection. All of them give the two classes equal total weight."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when

from cardsift.config import BoostParams
from cardsift.functions.hashing import uniform_draw
from cardsift.functions.scores import sigmoid
from cardsift.learning.boosting import Weighting, fit_boosted
from cardsift.learning.concurrency import run_together
from cardsift.learning.forest import fit_forests
from cardsift.learning.training_sets import TrainingSet, repartition_deterministically
from cardsift.operators.weights import ClassCounts
from cardsift.schema import DEFAULT_SEED, LABEL, SCORE, VECTOR
from cardsift.sources.scratch import materialize

_MLLIB_COLUMN_PARAMS = {
    "featuresCol": "_vector",
    "labelCol": LABEL,
    "weightCol": "_weight",
}


class Classifier(Protocol):
    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability_one`` to a DataFrame with a ``features`` column."""


class Learner(Protocol):
    def fit(self, datasets: Sequence[TrainingSet]) -> list[Classifier]:
        """Fit one classifier per training set. Raises ``MissingClassError`` if a set is missing a class."""


@dataclass(frozen=True)
class BoostingLearner:
    params: BoostParams
    weighting: Weighting = ClassCounts.ratio_weights

    def fit(self, datasets: Sequence[TrainingSet]) -> list[Classifier]:
        return [
            model for (model,) in fit_boosted(datasets, [self.params], self.weighting)
        ]


@dataclass(frozen=True)
class LinearClassifier:
    """A fitted logistic regression, evaluated with Spark column expressions."""

    intercept: float
    slopes: Sequence[float]

    @classmethod
    def of(cls, models: Sequence[Model]) -> LinearClassifier:
        (model,) = models
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def log_odds(self) -> Column:
        return sum(
            (coef * get(VECTOR, i) for i, coef in enumerate(self.slopes)),
            lit(self.intercept),
        )

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn(SCORE, sigmoid(self.log_odds()))


@dataclass(frozen=True)
class ForestLearner:
    """Fits ``tree_count`` unpruned trees with balanced class weights, using ``bins`` bins per feature.

    Trains on all rows by default. A training set larger than ``max_rows`` is downsampled to roughly that size by
    hashing row IDs, as evenly across classes as their sizes allow. The classifier still scores every row.
    """

    tree_count: int
    bins: int
    max_rows: int | None = None

    def fit(self, datasets: Sequence[TrainingSet]) -> list[Classifier]:
        return fit_forests(
            [self.within_bound(dataset) for dataset in datasets],
            self.tree_count,
            self.bins,
        )

    def within_bound(self, training: TrainingSet) -> TrainingSet:
        counts = training.counts
        if self.max_rows is None or counts.total <= self.max_rows:
            return training
        max_per_class = max(
            self.max_rows / 2,
            self.max_rows - min(counts.normal_count, counts.fraud_count),
        )
        class_size = when(col(LABEL) == 1, counts.fraud_count).otherwise(
            counts.normal_count
        )
        sampled_df = materialize(
            training.rows.filter(
                uniform_draw("fit", DEFAULT_SEED) * class_size < max_per_class
            )
        )
        return TrainingSet(
            sampled_df, ClassCounts.of(sampled_df, LABEL), training.transform
        )


@dataclass(frozen=True)
class MllibLearner:
    """Fits MLlib estimators with balanced class weights.

    ``estimators`` builds the estimators for a given row count, and ``classifier`` combines the fitted models.
    """

    estimators: Callable[[int], list[Estimator]]
    classifier: Callable[[Sequence[Model]], Classifier]

    def fit(self, datasets: Sequence[TrainingSet]) -> list[Classifier]:
        if not datasets:
            return []
        for dataset in datasets:
            dataset.counts.require_both()
        spark = datasets[0].rows.sparkSession
        weighted_dfs = run_together(
            spark, [partial(_to_weighted_vectors, dataset) for dataset in datasets]
        )
        tasks_by_set = [
            [
                partial(estimator.fit, df)
                for estimator in self.estimators(dataset.counts.total)
            ]
            for dataset, df in zip(datasets, weighted_dfs)
        ]
        models = iter(
            run_together(spark, [task for tasks in tasks_by_set for task in tasks])
        )
        return [
            self.classifier([next(models) for _ in tasks]) for tasks in tasks_by_set
        ]


def _to_weighted_vectors(training: TrainingSet) -> DataFrame:
    df = (
        training.rows
        if training.is_laid_out
        else materialize(
            repartition_deterministically(training.rows, training.counts.total)
        )
    )
    weight = training.counts.balanced_weights().column()
    return df.select(
        array_to_vector(VECTOR).alias("_vector"), LABEL, weight.alias("_weight")
    )


def _build_logistic_estimators(row_count: int) -> list[Estimator]:
    """Build a logistic regression that minimizes the total loss plus half the squared L2 norm of the coefficients.

    MLlib averages the loss, so ``regParam`` is 1/n.
    """
    return [
        LogisticRegression(
            regParam=1 / row_count,
            standardization=False,
            maxIter=1000,
            tol=1e-10,
            **_MLLIB_COLUMN_PARAMS,
        )
    ]


BASELINE = "boosted"
CANDIDATES: dict[str, Learner] = {
    "logistic": MllibLearner(_build_logistic_estimators, LinearClassifier.of),
    "tree": ForestLearner(tree_count=1, bins=128),
    "forest": ForestLearner(tree_count=100, bins=32),
    BASELINE: BoostingLearner(BoostParams()),
    "boosted_balanced": BoostingLearner(
        BoostParams(max_depth=5, learning_rate=0.1, min_leaf_rows=20),
        ClassCounts.balanced_weights,
    ),
}
