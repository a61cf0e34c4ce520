import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cardsift.llm.quality import apply_site_priors, drop_low_quality, score_quality
from cardsift.llm.text_classifier import TextClassifier, train_text_classifier
from cardsift.llm.urls import extract_host, extract_section
from cardsift.llm.words import split_words
from cardsift.sources.literals import create_literal_df
from cardsift.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents_df,
    make_labelled_corpus,
    make_edge_case_rows,
    generate_text,
)

EVIDENCE_SCHEMA = "name string, host string, path string, chance double"


@pytest.fixture(scope="module")
def classifier(spark):
    rows, labels = make_labelled_corpus(200)
    edge_case_labels = [(0, None, None), (1, 1, 0), (None, 0, 1), (5000, 0, 0)]
    return train_text_classifier(
        make_documents_df(spark, rows + rows[:9]),
        create_literal_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize("quarter", [0, 1])
def test_held_out_accuracy_on_the_standard_tables(spark, large_dir, quarter):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    classifier = train_text_classifier(docs, labels.where(f"doc_id % 4 <> {quarter}"))
    scored_pdf = (
        score_quality(docs, classifier, col("source"), col("lang"))
        .join(labels, "doc_id")
        .toPandas()
    )
    held_out = scored_pdf[scored_pdf.doc_id % 4 == quarter]
    assert held_out.kept[(held_out.quality == 1) & (held_out.toxic == 0)].mean() > 0.99
    assert held_out.kept[held_out.quality == 0].mean() < 0.02
    assert held_out.kept[held_out.toxic == 1].mean() < 0.1


def test_drops_low_quality_and_toxic_rows_and_scores_edge_cases(spark, classifier):
    rows, labels = (part[200:] for part in make_labelled_corpus(240))
    urls = ["https://a.example/news/1", "https://a.example/", "not a URL", None]
    docs = make_documents_df(
        spark,
        [(*row, urls[i % 4]) for i, row in enumerate(rows + make_edge_case_rows())],
        ", url string",
    )
    site_cols = extract_host(col("url")), extract_section(col("url"))
    scores = score_quality(docs, classifier, *site_cols).collect()
    assert len(scores) == len(rows + make_edge_case_rows()) and all(
        0 <= row.quality_probability <= 1 for row in scores
    )
    expected_ids = {
        doc_id for doc_id, quality, toxic in labels if quality and not toxic
    }
    assert {row.doc_id for row in scores if row.kept} & set(range(240)) == expected_ids
    filtered_df = drop_low_quality(docs, classifier, *site_cols)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [(row.doc_id,) for row in scores if row.kept]
    )


def test_term_frequency_weight_saturates(classifier):
    terms = pd.Index(split_words(pa.array(["oaf"])).hashes().view(np.int64))
    single_term_model = TextClassifier(
        terms, np.zeros_like(classifier.shape_weights), np.ones((1, 2))
    )
    probs = single_term_model.defect_chances(
        pa.array([None, "an oaf", "", "Oaf, you oaf!", "oaf " * 100_000, "loaf"])
    )[:, 1]
    assert np.log(probs / (1 - probs)) == pytest.approx([0, 1, 0, 1.5, 3, 0], abs=1e-3)


def test_untrained_classifier_keeps_all_rows_and_empty_input_returns_empty(
    spark, classifier
):
    docs = make_documents_df(spark, [(1, generate_text(1, 20)), (2, None)])
    null_site = lit(None).cast("string")
    untrained = train_text_classifier(docs, create_literal_df(spark, [], LABELS_SCHEMA))
    assert drop_low_quality(docs, untrained, null_site, null_site).count() == 2
    assert score_quality(docs.limit(0), classifier, null_site, null_site).isEmpty()


def test_site_prior_dominates_uncertain_scores_with_shrinkage_for_sparse_sites(spark):
    rng = random.Random(0)
    rates = {
        "good": (0.95, 0.9),
        "bad": (0.1, 0.05),
        "mixed": (0.9, 0.1),
        "fair": (0.6, 0.5),
    }
    paths = [
        (host, f"{host}/{i}", rate)
        for host, path_rates in rates.items()
        for i, rate in enumerate(path_rates)
    ]
    rows = [
        (None, host, path, 0.01 + 0.98 * (rng.random() < rate))
        for host, path, rate in paths
        for _ in range(200)
    ]
    rows += [(None, "sparse", "sparse/0", 0.01), (None, "good", None, 0.99)]
    uncertain_paths = [
        "good/0",
        "bad/0",
        "bad/new",
        "mixed/0",
        "mixed/1",
        "sparse/0",
        "unseen/0",
    ]
    rows += [
        *((path, path.split("/")[0], path, 0.5) for path in uncertain_paths),
        ("nowhere", None, None, 0.5),
    ]
    rows += [("clear", "bad", "bad/1", 0.9999)]
    result = apply_site_priors(
        create_literal_df(spark, rows, EVIDENCE_SCHEMA)
    ).collect()
    posterior = {row.name: row.posterior for row in result}
    assert min(posterior["good/0"], posterior["mixed/0"], posterior["clear"]) > 0.85
    assert (
        max(posterior["bad/0"], posterior["bad/new"], posterior["mixed/1"])
        < 0.15
        < posterior["sparse/0"]
        < 0.5
    )
    assert [posterior["unseen/0"], posterior["nowhere"]] == pytest.approx([0.5, 0.5])


def test_site_priors_are_robust_to_sampling_noise(spark):
    rng = random.Random(1)
    rows = [
        (None, f"h{i % 100}", f"p{i % 300}", rng.choice([0.02, 0.98, 0.98]))
        for i in range(3000)
    ]
    priors = [
        row.path_prior
        for row in apply_site_priors(
            create_literal_df(spark, rows, EVIDENCE_SCHEMA)
        ).collect()
    ]
    assert np.std(priors) < 0.03
