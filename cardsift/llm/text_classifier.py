"""Reference-free text classifier: logistic regressions for junk and toxicity, using text shape and term features.

A term is a word or its stem (a fixed-length prefix). Spark counts all terms in the labelled examples, and those most
associated with a defect are selected as features. An L1 penalty then drops terms that only co-occur with a stronger
predictor. Term frequency saturates as in BM25, so that a text is not flagged for its length alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cardsift.llm.arrays import (
    to_list_array,
    sort_and_deduplicate_lists,
    get_string_buffers,
    run_start_mask,
    split_batches,
    list_offsets,
    offsets_to_parent_indices,
    segment_sums,
)
from cardsift.llm.documents import select_keyed_texts, map_arrow_batches
from cardsift.llm.words import WordSpans, hash_spans, split_words
from cardsift.sources.scratch import Workspace

DEFECTS = ("junk", "toxic")
MAX_EXAMPLES = 20_000
TERMS_PER_DEFECT = 1024
_STEM_BYTES = (4, 5, 6)
# Minimum log-likelihood ratio against the base rate, and minimum precision, for a term to be selected.
_LEAST_EVIDENCE, _LEAST_PRECISION = 8.0, 0.3
_L1, _L2, _SWEEPS = 0.1, 0.1, 30
# Upper bound on the weight of a repeated term, as a multiple of a single occurrence.
_SATURATION = 3.0
_MAX_LOGIT = 30.0
# Byte classes for the shape features: uppercase, digits, punctuation, ! and ?, symbols and newlines.
_BYTE_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@[\\]^_`{|}~",
    b"\n",
)
_SHAPE_FEATURES = len(_BYTE_KINDS) + 4
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_EXAMPLE_SCHEMA = """doc_id long, junk boolean, toxic boolean, shape array<double>,
    hits array<struct<term int, strength float>>"""


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier. Each weight matrix has one column per entry in ``DEFECTS``."""

    terms: pd.Index
    shape_weights: np.ndarray
    term_weights: np.ndarray

    def defect_chances(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of each defect for each text. Null texts are treated as empty."""
        shape_features, hits = _features(texts, self.terms)
        logits, (rows, term_indices, strengths) = (
            shape_features @ self.shape_weights,
            _flatten_hits(hits),
        )
        np.add.at(logits, rows, self.term_weights[term_indices] * strengths[:, None])
        return _sigmoid(logits)


def train_text_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> TextClassifier:
    """Fit a classifier on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id``, ``quality`` (0 is junk) and ``toxic`` (1 is toxic). A null label is excluded from that
    defect's regression only, and conflicting labels resolve to the defect. A defect that lacks positive or negative
    examples is never predicted.
    """
    label_aggs = F.max(col("quality") == 0).alias("junk"), F.max(
        col("toxic") == 1
    ).alias("toxic")
    texts = select_keyed_texts(docs)
    sample = (
        labels.groupBy("doc_id")
        .agg(*label_aggs)
        .join(texts.select("doc_id"), "doc_id", "semi")
    )
    with Workspace(docs.sparkSession) as workspace:
        sample = workspace.store(
            sample.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        examples = (
            texts.join(broadcast(sample), "doc_id")
            .groupBy(*sample.columns)
            .agg(F.max("text").alias("text"))
        )
        examples = workspace.store(examples)
        counts = map_arrow_batches(
            examples,
            _count_terms,
            "term long, junk_n int, junk int, toxic_n int, toxic int",
        )
        counts = counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in counts.columns[1:])
        )
        base_rates = sample.agg(
            *(avg(col(defect).cast("int")) for defect in DEFECTS)
        ).first()
        scores = [
            _term_evidence_score(defect, rate).alias(defect)
            for defect, rate in zip(DEFECTS, base_rates)
        ]
        candidates = workspace.store(
            counts.select("term", *scores).where(greatest(*DEFECTS) > 0)
        )
        ranked = (
            candidates.where(col(defect) > 0).orderBy(desc(defect), "term")
            for defect in DEFECTS
        )
        selected_terms = [
            [row.term for row in df.take(TERMS_PER_DEFECT)] for df in ranked
        ]
        terms = pd.Index(sum(selected_terms, []), np.int64).unique()
        table = (
            map_arrow_batches(
                examples, _featurize_batches, _EXAMPLE_SCHEMA, terms=terms
            )
            .toArrow()
            .sort_by("doc_id")
        )

    shape_features = (
        table["shape"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _SHAPE_FEATURES)
    )
    hits = table["hits"].combine_chunks()
    shape_weights = np.zeros((_SHAPE_FEATURES, len(DEFECTS)))
    term_weights = np.zeros((len(terms), len(DEFECTS)))
    for column, defect in enumerate(DEFECTS):
        has_label = table[defect].is_valid().to_numpy()
        term_indices = terms.get_indexer(selected_terms[column])
        weights = _fit_logistic_regression(
            shape_features[has_label],
            hits.filter(has_label),
            term_indices,
            table[defect].drop_null().to_numpy(),
        )
        shape_weights[:, column], term_weights[term_indices, column] = weights
    return TextClassifier(terms, shape_weights, term_weights)


def _term_evidence_score(defect: str, base_rate: float | None) -> Column:
    if not base_rate or base_rate == 1:
        return lit(0.0)
    positives = col(defect)
    negatives = col(f"{defect}_n") - col(defect)
    precision = try_divide(positives, positives + negatives)
    llr = zeroifnull(positives * log(precision / base_rate)) + zeroifnull(
        negatives * log((1 - precision) / (1 - base_rate))
    )
    return when(
        (precision >= max(base_rate, _LEAST_PRECISION)) & (llr >= _LEAST_EVIDENCE), llr
    ).otherwise(0.0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits.clip(-_MAX_LOGIT, _MAX_LOGIT)))


def _fit_logistic_regression(
    shape_features: np.ndarray,
    hits: pa.ListArray,
    terms: np.ndarray,
    labels: np.ndarray,
) -> tuple:
    """Fit with damped Newton steps: one term at a time, strongest first, then all shape features jointly."""
    shape_weights = np.zeros(shape_features.shape[1])
    term_weights = np.zeros(len(terms))
    if labels.all() or not labels.any():
        shape_weights[0] = -_MAX_LOGIT
        return shape_weights, term_weights
    hit_rows, hit_terms, hit_strengths = _flatten_hits(hits)
    hits_by_term = pd.Series(hit_terms).groupby(hit_terms).indices
    postings = [
        (hit_rows[hits_by_term[term]], hit_strengths[hits_by_term[term]])
        for term in terms
    ]
    shape_weights[0] = np.log(labels.mean() / (1 - labels.mean()))
    logits = shape_features @ shape_weights
    for _ in range(_SWEEPS):
        for i, (rows, strengths) in enumerate(postings):
            probs = _sigmoid(logits[rows])
            gradient = (probs - labels[rows]) @ strengths + _L1 + _L2 * term_weights[i]
            curvature = (probs * (1 - probs)) @ strengths**2 + _L2
            step = min(max(-gradient / curvature, -term_weights[i], -2.0), 2.0)
            term_weights[i] += step
            logits[rows] += step * strengths
        probs = _sigmoid(logits)
        hessian = (
            shape_features.T * (probs * (1 - probs))
        ) @ shape_features + _L2 * np.eye(len(shape_weights))
        steps = -np.linalg.solve(
            hessian, shape_features.T @ (probs - labels) + _L2 * shape_weights
        )
        steps /= max(1.0, np.abs(shape_features @ steps).max() / 4)
        shape_weights += steps
        logits += shape_features @ steps
    return shape_weights, term_weights


def _hash_terms(words: WordSpans) -> np.ndarray:
    """Return one row of hashes per word: the word without a trailing punctuation mark, then its stems."""
    lengths = (
        words.ends - words.starts - _IS_PUNCTUATION.take(words.content[words.ends - 1])
    )
    sizes = [lengths, *(np.minimum(lengths, size) for size in _STEM_BYTES)]
    return np.column_stack(
        [hash_spans(words.content, words.starts, size) for size in sizes]
    ).view(np.int64)


def _features(texts: pa.Array, vocabulary: pd.Index) -> tuple[np.ndarray, pa.ListArray]:
    """Extract shape features and vocabulary hits. Ratios are square-rooted to amplify short defective spans."""
    words, (content, byte_offsets) = split_words(texts, lower=True), get_string_buffers(
        texts.fill_null("")
    )
    terms = _hash_terms(words)
    sizes = np.diff(byte_offsets)
    classes = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_KINDS, 1):
        classes[list(members)] = class_id
    classes = classes.take(content)
    positions = np.flatnonzero(classes > 0)
    classes, class_offsets = classes[positions], np.searchsorted(
        positions, byte_offsets
    )
    ratios = [
        segment_sums(classes == class_id + 1, class_offsets, np.int64) / (sizes + 20)
        for class_id in range(len(_BYTE_KINDS))
    ]
    is_repeated_word = ~(
        run_start_mask(terms[:, 0])
        | run_start_mask(offsets_to_parent_indices(words.offsets))
    )
    ratios.append(
        segment_sums(is_repeated_word, words.offsets, np.int64) / (words.counts + 5)
    )
    length_features = (
        np.log((sizes + 30) / (6 * words.counts + 30)),
        np.log1p(words.counts) / 5 - 1,
    )
    shape_features = np.column_stack(
        [np.ones(len(texts)), *(3 * np.sqrt(ratios)), *length_features]
    )
    return shape_features, _match_known_terms(terms, words.offsets, vocabulary)


def _match_known_terms(
    terms: np.ndarray, offsets: np.ndarray, vocabulary: pd.Index
) -> pa.ListArray:
    """Return the index and saturated frequency of each text's vocabulary terms. A word equal to its stem counts once."""
    vocab_indices = vocabulary.get_indexer(terms.ravel())
    positions = np.flatnonzero(vocab_indices >= 0)
    word_indices, columns = np.divmod(positions, terms.shape[1])
    is_distinct = (columns == 0) | (
        terms[word_indices, columns] != terms[word_indices, 0]
    )
    rows = np.searchsorted(offsets, word_indices[is_distinct], "right") - 1
    pair_keys, counts = np.unique(
        rows * len(vocabulary) + vocab_indices[positions[is_distinct]],
        return_counts=True,
    )
    rows, term_indices = np.divmod(pair_keys, len(vocabulary))
    strengths = _SATURATION * counts / (counts + _SATURATION - 1)
    hits = pa.StructArray.from_arrays(
        [term_indices.astype(np.int32), strengths.astype(np.float32)],
        ["term", "strength"],
    )
    return to_list_array(hits, np.searchsorted(rows, np.arange(len(offsets))))


def _flatten_hits(hits: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term index and strength of every hit as parallel arrays."""
    return offsets_to_parent_indices(list_offsets(hits)), *(
        field.to_numpy() for field in hits.flatten().flatten()
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each term and defect, count the labelled documents and the positive documents that contain the term."""
    for batch in split_batches(batches, 4 * 1024 * 1024):
        words = split_words(batch["text"], lower=True)
        terms, offsets = sort_and_deduplicate_lists(
            _hash_terms(words).ravel(), (1 + len(_STEM_BYTES)) * words.offsets
        )
        (codes, unique_terms), rows = pd.factorize(terms), offsets_to_parent_indices(
            offsets
        )
        masks = [
            mask
            for defect in DEFECTS
            for mask in (batch[defect].is_valid(), batch[defect].fill_null(False))
        ]
        yield unique_terms, *(
            np.bincount(codes[mask.to_numpy(False)[rows]], minlength=len(unique_terms))
            for mask in masks
        )


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], terms: pd.Index
) -> Iterator[tuple]:
    for batch in split_batches(batches):
        shape_features, hits = _features(batch["text"], terms)
        shape_features = to_list_array(
            shape_features.ravel(), np.arange(len(batch) + 1) * _SHAPE_FEATURES
        )
        yield *batch.select(["doc_id", *DEFECTS]).columns, shape_features, hits
