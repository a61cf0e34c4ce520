"""Model monitoring: evaluate stored scores against late-arriving labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, lit, when

from cardsift.functions.rules import ValidationRule, passes_all_rules
from cardsift.operators.evaluation import evaluate_with_auc
from cardsift.schema import BATCH_DATE, KEY, LABEL, PREDICTION, SCORE
from cardsift.sources.layers import VersionedTable
from cardsift.sources.literals import create_literal_df
from cardsift.sources.scratch import Workspace

AS_OF = "as_of_date"
_MEASURES = ("fraud_count", "true_positive", "false_positive", "precision", "recall")


def record_late_label_metrics(
    scores_df: DataFrame,
    feed_df: DataFrame,
    metrics_path: str,
    rules: Sequence[ValidationRule],
) -> int:
    """Append model metrics as of each batch date not yet recorded, and return the number of rows appended.

    A transaction's label comes from its latest version as of that date, if that version is valid. A chargeback thus
    changes its class and a void excludes it, while its score is unchanged. Existing metric rows are never updated.
    """
    spark = scores_df.sparkSession
    metrics_table = VersionedTable(scores_df.sparkSession, metrics_path)
    pending_dates_df = feed_df.select(col(BATCH_DATE).alias(AS_OF)).distinct()
    if metrics_table.exists():
        pending_dates_df = pending_dates_df.join(
            metrics_table.read(), AS_OF, "left_anti"
        )
    pending_dates = sorted(day for (day,) in pending_dates_df.collect())

    versions_df = feed_df.groupBy(KEY, BATCH_DATE).agg(
        F.max(when(passes_all_rules(rules), col(LABEL))).alias(LABEL)
    )
    superseded_on = lead(BATCH_DATE).over(Window.partitionBy(KEY).orderBy(BATCH_DATE))
    labels_df = versions_df.withColumn("until", superseded_on).filter(
        col(LABEL).isNotNull()
    )
    scored_df = scores_df.filter(col(SCORE).isNotNull()).select(KEY, SCORE, PREDICTION)
    effective_dates = F.filter(
        lit(pending_dates).cast("array<date>"),
        lambda day: (day >= col(BATCH_DATE))
        & (col("until").isNull() | (day < col("until"))),
    )
    with Workspace(spark) as workspace:
        labelled_df = workspace.store(scored_df.join(labels_df, KEY))
        metrics_df = evaluate_with_auc(
            labelled_df.withColumn(AS_OF, explode(effective_dates)), [AS_OF]
        )
        all_dates_df = create_literal_df(
            spark, zip(pending_dates), f"{AS_OF} date"
        ).join(metrics_df, AS_OF, "left")
        return metrics_table.append(
            all_dates_df.fillna(0, ["total_rows", *_MEASURES]).select(
                AS_OF,
                col("total_rows").alias("labelled_rows"),
                (scored_df.count() - col("total_rows")).alias("unlabelled_rows"),
                *_MEASURES,
                "roc_auc",
            )
        )
