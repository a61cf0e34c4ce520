import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from cardsift.config import BoostParams, FeatureSpec
from cardsift.errors import MissingClassError
from cardsift.learning.candidates import CANDIDATES, BoostingLearner
from cardsift.learning.diagnostics import learning_curve, with_permuted_features
from cardsift.learning.model import FraudModel
from cardsift.operators.sampling import split_randomly
from cardsift.sources.tables import read_table
from tests import brute_force
from tests.datasets import make_txn, make_txn_df, write_tables

SPEC = FeatureSpec()
FAST_LEARNER = BoostingLearner(BoostParams(n_estimators=5, max_depth=2))
SMALL_GRID = {"n_estimators": (2, 5), "max_depth": (1, 2)}


@pytest.fixture(scope="module")
def rows(spark):
    return make_txn_df(spark, [make_txn(txn_id) for txn_id in range(400)])


@pytest.mark.parametrize("name", CANDIDATES)
def test_every_candidate_rejects_single_class_training_data(rows, name):
    with pytest.raises(MissingClassError):
        FraudModel.fit(rows, SPEC, CANDIDATES[name], col("fraud_class") == 1)


def test_feature_permutation_is_uncorrelated_and_has_no_fixed_points(spark):
    df = spark.range(25_000).selectExpr("id txn_id", "array(id) features")
    ids, permuted = np.array(
        with_permuted_features(df).selectExpr("txn_id", "donor[0]").collect()
    ).T
    assert (
        sorted(permuted) == sorted(ids)
        and not any(ids == permuted)
        and abs(np.corrcoef(ids, permuted)[0, 1]) < 0.03
    )


def test_learning_curve_reports_metrics_per_boosting_round(rows):
    rows = split_randomly(rows)
    model = FraudModel.fit(rows, SPEC, FAST_LEARNER, col("split") == "train")
    curve = sorted(learning_curve(model, rows).collect())
    assert [point.is_best for point in curve] == [
        point is min(curve, key=lambda p: p.test_loss) for point in curve
    ]
    for point in curve[::2]:
        pdf = (
            FraudModel(model.transform, model.classifier.first(point.round_no))
            .score(rows)
            .toPandas()
        )
        is_fraud, is_train = pdf.fraud_class == 1, pdf.split == "train"
        weights = np.where(
            is_fraud, sum(is_train & ~is_fraud) / sum(is_train & is_fraud), 1
        )
        losses = -np.log(
            np.where(is_fraud, pdf.probability_one, 1 - pdf.probability_one)
        )
        expected = [
            np.average(losses[mask], weights=weights[mask])
            for mask in (is_train, ~is_train)
        ]
        assert [point.train_loss, point.test_loss] == pytest.approx(expected)
        assert point.test_auc == pytest.approx(
            brute_force.roc_auc(is_fraud[~is_train], pdf.probability_one[~is_train])
        )
