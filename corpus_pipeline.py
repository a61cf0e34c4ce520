"""Convert raw documents to token IDs: filter by quality, deduplicate documents and passages, decontaminate and encode.

Each stage is materialized as Parquet in shared storage before the next one reads it. All stages except the last preserve
their input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.llm.bpe import BpeCodec
from cardsift.llm.decontamination import drop_contaminated
from cardsift.llm.near_duplicates import drop_near_duplicates
from cardsift.llm.quality import drop_low_quality
from cardsift.llm.queries import TOKENIZER
from cardsift.llm.substring_dedup import deduplicate_passages
from cardsift.llm.text_classifier import train_text_classifier
from cardsift.llm.tokenizing import tokenizer_path
from cardsift.sources.scratch import Workspace, materialize_as_parquet
from cardsift.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents using a classifier trained on ``labels``.

    If there are no labels, all documents are kept. Null text is treated as empty.
    """
    classifier = train_text_classifier(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, classifier, host=col("source"), path=col("lang"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest ID in each near-duplicate cluster. Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars``. Null and empty texts are unchanged."""
    return deduplicate_passages(docs, length_column="n_chars")


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a question from ``benchmark``. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``n_tokens`` and ``token_ids``. Null or empty text has no tokens."""
    return BpeCodec.compile(docs, tokenizer_path(TOKENIZER)).encode(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_duplicate_passages),
    ("benchmark_decontamination", remove_contaminated_documents),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each intermediate table is removed once the next one is written."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.discard(previous_docs)
        return materialize_as_parquet(final_stage(spark, docs, sf_dir))
