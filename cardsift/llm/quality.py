"""Score document quality with hierarchical empirical Bayes, combining a text classifier with host and path priors.

Classifier probabilities are aggregated by host and by path within each host. Host rates are shrunk towards the corpus
rate and path rates towards their host's, so sites with few documents have little influence. Shrinkage strength is
estimated from the variance between hosts and between paths. Each document is excluded from its prior (leave-one-out).
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cardsift.llm.arrays import split_batches
from cardsift.llm.documents import map_arrow_batches, anti_join_rows
from cardsift.llm.text_classifier import TextClassifier
from cardsift.sources.scratch import Workspace, materialize_as_parquet

QUALITY_THRESHOLD = 0.5
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e15
_EVIDENCE_SCHEMA = "doc_id long, text_key long, host long, path long, junk_probability double, toxic_probability double"


class Priors(NamedTuple):
    """Corpus-wide rate of good documents, and the host and path prior strengths as pseudo-counts."""

    rate: float
    host_strength: float
    path_strength: float


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``quality_probability`` and ``kept`` (probability >= ``threshold``) for each row.

    Diagnostic columns are the text-only ``junk_probability`` and ``toxic_probability``, plus ``host_prior`` and
    ``path_prior``. ``text_key`` distinguishes rows that share an id.

    Null text is scored as empty text. A null host falls back to the corpus prior, and a null path to the host prior.
    Duplicate rows and rows with a null id are counted and scored like any other. Empty input gives empty output.
    """
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        _row_key(host, path).alias("text_key"),
        when(host.isNotNull(), xxhash64(host)).alias("host"),
        when(host.isNotNull() & path.isNotNull(), xxhash64(host, path)).alias("path"),
        col("text").cast("string"),
    )
    evidence = map_arrow_batches(
        keyed_docs, _classify, _EVIDENCE_SCHEMA, classifier=classifier
    )
    p_good = (1 - col("junk_probability")) * (1 - col("toxic_probability"))
    return apply_site_priors(evidence.withColumn("chance", p_good)).select(
        "doc_id",
        (col("posterior") >= threshold).alias("kept"),
        col("posterior").alias("quality_probability"),
        *(
            "junk_probability",
            "toxic_probability",
            "host_prior",
            "path_prior",
            "text_key",
        ),
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Drop the rows that ``score_quality`` rejects, preserving all input columns."""
    rejected = score_quality(docs, classifier, host, path, threshold).filter(
        ~col("kept")
    )
    return anti_join_rows(docs, rejected, _row_key(host, path))


def apply_site_priors(evidence: DataFrame) -> DataFrame:
    """Add ``host_prior``, ``path_prior`` and ``posterior`` to rows with ``host``, ``path`` and ``chance``.

    ``chance`` must be strictly between 0 and 1, and ``path`` values must be unique across hosts.
    """
    with Workspace(evidence.sparkSession) as workspace:
        df, p_good = workspace.store(evidence), col("chance")
        aggs = (
            count("*").cast("double").alias("n"),
            F.sum(p_good).alias("good"),
            F.sum(p_good**2).alias("squares"),
        )
        path_stats = workspace.store(df.groupBy("host", "path").agg(*aggs))
        host_stats = workspace.store(
            path_stats.groupBy("host").agg(
                *_totals("n", "good", "squares"), *_anova_aggregates("path")
            )
        )
        priors = _estimate_priors(host_stats)

        def smoothed_rate(level: str, prior_mean: Column, strength: float) -> Column:
            group = col(f"of_{level}")
            return coalesce(
                (group["good"] - p_good + strength * prior_mean)
                / (group["n"] - 1 + strength),
                prior_mean,
            )

        for level, stats in (("host", host_stats), ("path", path_stats)):
            df = df.join(
                stats.select(level, struct("n", "good").alias(f"of_{level}")),
                level,
                "left",
            )
        df = df.withColumn(
            "host_prior", smoothed_rate("host", lit(priors.rate), priors.host_strength)
        )
        df = df.withColumn(
            "path_prior", smoothed_rate("path", col("host_prior"), priors.path_strength)
        )
        good_weight = p_good * col("path_prior") * (1 - priors.rate)
        bad_weight = (1 - p_good) * (1 - col("path_prior")) * priors.rate
        posterior = coalesce(try_divide(good_weight, good_weight + bad_weight), p_good)
        return materialize_as_parquet(
            df.withColumn("posterior", posterior).drop("of_host", "of_path")
        )


def _totals(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _anova_aggregates(level: str) -> list[Column]:
    """Return the aggregate expressions needed for an ANOVA over the groups at ``level``."""
    return [
        count("*").alias(f"{level}s"),
        F.sum(col("good") ** 2 / col("n")).alias(f"by_{level}"),
        F.sum(col("n") ** 2).alias(f"{level}_weight"),
    ]


def _estimate_priors(host_stats: DataFrame) -> Priors:
    """Estimate Beta prior strengths from the variance components of a nested ANOVA (method of moments)."""
    nested_weight = F.sum(col("path_weight") / col("n")).alias("nested_weight")
    sums = host_stats.agg(
        *_totals(*host_stats.drop("host").columns),
        *_anova_aggregates("host"),
        nested_weight,
    ).first()
    if not sums.hosts:
        return Priors(0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR)
    rate = sums.good / sums.n

    def estimate_variance(
        sum_squares: float, dof: float, default: float = 0.0
    ) -> float:
        return max(sum_squares, 0.0) / dof if dof > 1e-6 else default

    def to_prior_strength(rate_var: float) -> float:
        pseudo_count = (
            rate * (1 - rate) / rate_var - 1 if rate_var else _STRONGEST_PRIOR
        )
        return min(max(pseudo_count, _WEAKEST_PRIOR), _STRONGEST_PRIOR)

    within_var = estimate_variance(
        sums.squares - sums.by_path, sums.n - sums.paths, default=rate * (1 - rate)
    )
    path_var = estimate_variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * within_var,
        sums.n - sums.nested_weight,
    )
    explained = (sums.hosts - 1) * within_var + (
        sums.nested_weight - sums.path_weight / sums.n
    ) * path_var
    host_var = estimate_variance(
        sums.by_host - sums.good * rate - explained, sums.n - sums.host_weight / sums.n
    )
    return Priors(rate, to_prior_strength(host_var), to_prior_strength(path_var))


def _row_key(host: Column, path: Column) -> Column:
    return xxhash64("text", host, host.isNull(), path)


def _classify(
    batches: Iterator[pa.RecordBatch], classifier: TextClassifier
) -> Iterator[tuple]:
    for batch in split_batches(batches):
        yield *batch.drop_columns("text").columns, *classifier.defect_chances(
            batch["text"]
        ).T
