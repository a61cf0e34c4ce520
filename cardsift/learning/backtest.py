"""Walk-forward backtesting of a retraining schedule on historical batches."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from cardsift.config import FeatureSpec
from cardsift.functions.scores import predicted_class
from cardsift.learning.candidates import Learner
from cardsift.learning.model import fit_trainable_sets
from cardsift.learning.training_sets import prepare_training_sets
from cardsift.operators.merging import week_start
from cardsift.schema import BATCH_DATE, KEY, PREDICTION, SCORE
from cardsift.sources.layers import VersionedTable
from cardsift.sources.scratch import new_scratch_path

WEEK = "week_start"
MAX_CONCURRENT_WEEKS = 4


def backtest_weekly(
    df: DataFrame,
    spec: FeatureSpec,
    learner: Learner,
    max_concurrent_weeks: int = MAX_CONCURRENT_WEEKS,
) -> DataFrame:
    """Score each week's batches with a model trained only on the preceding weeks (an expanding window).

    ``train_rows`` is the training set size. Scores are null if that set is missing a class, as in the first week.
    The input is materialized once, partitioned by week, and at most ``max_concurrent_weeks`` training sets are
    passed to the learner at a time.
    """
    weekly_table = VersionedTable(
        df.sparkSession, new_scratch_path(df.sparkSession, "weeks"), [WEEK]
    )
    weekly_table.replace(
        df.select(
            KEY, week_start(col(BATCH_DATE)).alias(WEEK), spec.target, *spec.features
        )
    )
    df = weekly_table.read()
    weeks = [
        row[WEEK] for row in df.select(WEEK).distinct().orderBy(desc(WEEK)).collect()
    ] or [None]

    scored_dfs = []
    for start in range(0, len(weeks), max_concurrent_weeks):
        week_chunk = weeks[start : start + max_concurrent_weeks]
        training_sets = prepare_training_sets(
            df, spec, [col(WEEK) < week for week in week_chunk]
        )
        for week, training_set, model in zip(
            week_chunk, training_sets, fit_trainable_sets(training_sets, learner)
        ):
            test_df = df.filter(col(WEEK).eqNullSafe(week))
            scored_df = (
                model.score(test_df)
                if model
                else test_df.withColumn(SCORE, lit(None).cast("double"))
            )
            train_rows = (
                lit(training_set.counts.total).cast("bigint").alias("train_rows")
            )
            scored_dfs.append(
                scored_df.select(KEY, WEEK, train_rows, spec.target, SCORE)
            )
    return reduce(DataFrame.union, scored_dfs).withColumn(PREDICTION, predicted_class())
