"""What a fitted model depends on, and how it came to be as good as it is."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    first,
    lead,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    when,
)

from cardsift.config import FeatureSpec
from cardsift.functions.hashing import seeded_hash
from cardsift.functions.scores import log_loss
from cardsift.learning.boosting import predict_margins
from cardsift.learning.candidates import CANDIDATES
from cardsift.learning.model import FraudModel
from cardsift.learning.training_sets import TrainingSet, select_training_columns
from cardsift.operators.curves import rank_auc
from cardsift.operators.features import fit_interpolated
from cardsift.operators.weights import ClassCounts
from cardsift.schema import DEFAULT_SEED, KEY, LABEL, SCORE, SPLIT, TEST, TRAIN, VECTOR
from cardsift.sources.literals import create_literal_df
from cardsift.sources.scratch import materialize

_ROWS_PER_RING = 10_000
_UNSHUFFLED = -1


def with_permuted_features(vectors: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``donor``, the features of a random other row. Every row is a donor exactly once.

    Rows are dealt at random into rings of bounded size and take from their neighbour, which permutes the
    table without a global order or a join.
    """
    rings = vectors.count() // _ROWS_PER_RING + 1
    ring = Window.partitionBy(pmod(seeded_hash("ring", seed), lit(rings))).orderBy(
        seeded_hash("seat", seed), KEY
    )
    return vectors.withColumn(
        "donor", coalesce(lead(VECTOR).over(ring), first(VECTOR).over(ring))
    )


def permutation_importance(
    model: FraudModel, holdout: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """How much holdout ROC AUC each feature takes with it when its values are shuffled among the rows.

    All features are shuffled, scored and measured in the same jobs. Ties rank in feature order.
    """
    spec = model.transform.spec
    paired = with_permuted_features(
        select_training_columns(model.transform.apply(holdout), spec.target), seed
    )
    variant = array(
        *(
            when(col("shuffled") == place, col("donor")[place]).otherwise(
                col(VECTOR)[place]
            )
            for place in range(len(spec.features))
        )
    )
    variants = paired.withColumn(
        "shuffled", explode(sequence(lit(_UNSHUFFLED), lit(len(spec.features) - 1)))
    )
    scores = materialize(
        model.classifier.score(variants.withColumn(VECTOR, variant)).select(
            "shuffled", LABEL, SCORE
        )
    )
    baseline = F.max(when(col("shuffled") == _UNSHUFFLED, col("roc_auc"))).over(
        Window.partitionBy()
    )
    return (
        rank_auc(scores, SCORE, ["shuffled"])
        .withColumn("baseline_auc", baseline)
        .filter(col("shuffled") != _UNSHUFFLED)
        .withColumn("auc_drop", col("baseline_auc") - col("roc_auc"))
        .select(
            lit(list(spec.features))[col("shuffled")].alias("feature"),
            "baseline_auc",
            "auc_drop",
            row_number()
            .over(Window.orderBy(desc("auc_drop"), "shuffled"))
            .alias("importance_rank"),
        )
    )


def learning_curve(model: FraudModel, rows: DataFrame) -> DataFrame:
    """The quality of a boosted model after each of its trees, on rows with the ``split`` it was fitted by.

    The losses are means under the training weights. ``is_best`` marks the first minimum of the test loss.
    """
    target = model.transform.spec.target
    ensemble = model.classifier
    weight = (
        ClassCounts.of(rows.filter(col(SPLIT) == TRAIN), target)
        .ratio_weights()
        .column(target)
    )
    stages = predict_margins(
        [ensemble.first(size) for size in range(1, len(ensemble.trees) + 1)]
    )

    def margins_of(side: str) -> DataFrame:
        return model.transform.apply(rows.filter(col(SPLIT) == side)).select(
            target, stages.alias("margins")
        )

    def by_stage(staged: DataFrame) -> DataFrame:
        return staged.select(
            target, posexplode_outer("margins").alias("stage", "margin")
        )

    def losses(staged: DataFrame, name: str) -> DataFrame:
        mean_loss = F.sum(weight * log_loss(col("margin"), col(target))) / F.sum(weight)
        return staged.groupBy("stage").agg(mean_loss.alias(name))

    test = by_stage(materialize(margins_of(TEST)))
    lowest_loss_first = Window.orderBy(asc_nulls_last("test_loss"), "stage")
    return (
        losses(by_stage(margins_of(TRAIN)), "train_loss")
        .join(losses(test, "test_loss"), "stage", "left")
        .join(rank_auc(test, "margin", ["stage"], target), "stage", "left")
        .select(
            (col("stage") + 1).alias("round_no"),
            "train_loss",
            "test_loss",
            col("roc_auc").alias("test_auc"),
            (row_number().over(lowest_loss_first) == 1).alias("is_best"),
        )
    )


def fit_logistic_coefficients(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The coefficients of the class-balanced logistic regression, in the units of the features.

    Scaled columns are in interquartile ranges, by exact interpolated quartiles. ``objective`` is the minimized
    sum of weighted losses and penalty. Empty unless both classes occur.
    """
    columns = "term string, coefficient double, objective double, usable_rows bigint"
    counts = ClassCounts.of(rows, spec.target)
    if not counts.has_both:
        return create_literal_df(rows.sparkSession, [], columns)
    transform = fit_interpolated(rows, spec)
    training = TrainingSet(
        select_training_columns(transform.apply(rows), spec.target), counts, transform
    )
    (model,) = CANDIDATES["logistic"].fit([training])
    loss = F.sum(
        counts.balanced_weights().column() * log_loss(col("log_odds"), col(LABEL))
    )
    penalty = sum(slope**2 for slope in model.slopes) / 2
    objective = (
        training.rows.withColumn("log_odds", model.log_odds()).agg(loss).first()[0]
        + penalty
    )
    terms = [("intercept", model.intercept), *zip(spec.features, model.slopes)]
    return create_literal_df(
        rows.sparkSession, [(*term, objective, counts.total) for term in terms], columns
    )
