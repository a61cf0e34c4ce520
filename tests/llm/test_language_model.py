import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardsift.llm import gru
from cardsift.llm.arrays import counts_to_offsets
from cardsift.llm.language_model import (
    SPELLING_CLASSES,
    ModelSettings,
    token_keys,
    train_language_model,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)

NETWORK = gru.GruNetwork(shortlist=7, class_size=3, rare_classes=2, hidden=4)
SMALL_MODEL_SETTINGS = ModelSettings(
    shortlist=12, class_size=4, broadcast_words=40, lanes=16
)


@pytest.fixture(scope="module")
def vector():
    return np.random.default_rng(0).normal(0, 0.7, len(NETWORK.initial(np.ones(9), 0)))


def compute_reference_log_likelihood(network, flat_weights, inputs, targets, state):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    weights, total = network.unpack(flat_weights), 0.0
    for symbol, target in zip(inputs, targets):
        state = state * (symbol != gru.END)
        input_proj = weights.embedding[symbol] @ weights.input + weights.gate_bias[:, 0]
        hidden_proj = state @ weights.recurrent
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        if target >= 0:
            total += log_softmax(weights.classes @ state + weights.class_bias[:, 0])[
                network.class_of[target]
            ]
        if 0 <= target < network.shortlist:
            class_words = np.flatnonzero(network.class_of == network.class_of[target])
            total += log_softmax(
                weights.words[class_words] @ state + weights.word_bias[class_words, 0]
            )[target - class_words[0]]
    return total


def generate_sequential_text(seed):
    """Generate text in one of two languages where each word determines the next, followed by three random words."""
    rng = random.Random(seed)
    words = rng.choice(
        ["One two three four five.", "un deux trois quatre cinq."]
    ).split()
    start = rng.randrange(5)
    return (
        " ".join(words[(start + i) % 5] for i in range(120))
        + " "
        + generate_text(seed, 3)
    )


def test_gradient_matches_finite_differences(vector):
    rng = np.random.default_rng(1)
    inputs = rng.integers(9, size=(6, 3))
    targets = rng.integers(-1, 9, (6, 3))
    states = rng.normal(size=(3, 4))

    def loss(weights):
        return -sum(
            compute_reference_log_likelihood(NETWORK, weights, *sequence)
            for sequence in zip(inputs.T, targets.T, states)
        )

    expected = [
        (loss(vector + step) - loss(vector - step)) / 2e-6
        for step in 1e-6 * np.eye(len(vector))
    ]
    np.testing.assert_allclose(
        NETWORK.backpropagate(vector, inputs, targets, states)[0], expected, atol=1e-6
    )


@pytest.mark.parametrize("at_once", [1, 7, 4096])
def test_hidden_state_persists_across_windows_and_resets_between_documents(
    vector, monkeypatch, at_once
):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", at_once)
    sequences = [
        [*np.random.default_rng(length).integers(1, 9, length), gru.END]
        for length in (5, 0, 90, 1, 33)
    ]
    actual = NETWORK.log_likelihoods(
        vector, np.concatenate(sequences), counts_to_offsets(list(map(len, sequences)))
    )
    expected = [
        compute_reference_log_likelihood(
            NETWORK, vector, [gru.END, *seq], seq, np.zeros(4)
        )
        for seq in sequences
    ]
    np.testing.assert_allclose(actual, expected)


def test_symbol_probabilities_sum_to_one(vector):
    log_probs, _ = NETWORK.predict(
        NETWORK.unpack(vector), np.tile([0.3, -0.9, 0.1, 0.5], (9, 1)), np.arange(9)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def training():
    return [
        *((doc_id, generate_sequential_text(doc_id)) for doc_id in range(300)),
        (None, None),
        (1, ""),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(
        make_documents_df(spark, training), SMALL_MODEL_SETTINGS
    )


@pytest.fixture(scope="module")
def counts(training):
    return Counter(
        token
        for _, text in training
        for token in [*split_words(text, lower=True), None]
    )


def test_counts_and_base_scores_are_exact_beyond_broadcast_vocabulary(
    spark, training, model, counts
):
    def compute_expected_row(doc_id, text):
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        log_probs = (
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            math.fsum(log_probs),
        )

    rows = [*training[:20], *make_edge_case_rows()]
    scores = model.score(make_documents_df(spark, rows)).collect()
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert_same_rows(
        [row[:4] for row in scores], [compute_expected_row(*row) for row in rows]
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_single_byte_word_maps_to_same_token_regardless_of_trailing_whitespace(spark):
    model = train_language_model(
        make_documents_df(spark, [(1, "a a\ta\nA")]), SMALL_MODEL_SETTINGS
    )
    (row,) = model.score(make_documents_df(spark, [(2, "a\ra\x0ba\x0c")])).collect()
    assert (model.train_tokens, model.distinct_tokens) == (5, 2)
    assert row[:4] == (
        2,
        4,
        4,
        pytest.approx(3 * math.log10(4.5 / 6.5) + math.log10(1.5 / 6.5)),
    )


def test_rare_word_score_includes_within_class_probability(spark, model, counts):
    def encode(text):
        return model.frequent.value.look_up(token_keys(pa.array([text]))[0])[1]

    vocabulary = [word for word in counts if word]
    text = f"one unheard-of {generate_text(5, 3)} two"
    symbols = encode(text)
    shortlist_size = model.network.shortlist
    class_totals = np.bincount(
        encode(" ".join(vocabulary))[:-1], [counts[word] + 0.5 for word in vocabulary]
    )
    class_totals = np.pad(class_totals, (0, SPELLING_CLASSES)) + 0.5
    within_class_probs = [
        (counts[word] + 0.5) / class_totals[symbol]
        for word, symbol in zip(text.split(), symbols)
        if symbol >= shortlist_size
    ]
    initial_state = np.zeros(SMALL_MODEL_SETTINGS.hidden)
    log_likelihood = compute_reference_log_likelihood(
        model.network, model.weights, [gru.END, *symbols], symbols, initial_state
    )
    expected = log_likelihood / math.log(10) + sum(map(math.log10, within_class_probs))
    assert model.score(
        make_documents_df(spark, [(1, text)])
    ).first().score == pytest.approx(expected, rel=1e-5)


def test_outperforms_unigram_baseline_on_held_out_text_but_not_shuffled_text(
    spark, model
):
    text = generate_sequential_text(1000)
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 123))
    original_row, shuffled_row = sorted(
        model.score(make_documents_df(spark, [(1, text), (2, shuffled_text)])).collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert (
        original_row.score > original_row.base_score / 3
        and shuffled_row.score < shuffled_row.base_score
    )


def test_training_and_scoring_handle_empty_input(spark, model):
    assert model.score(make_documents_df(spark, [])).isEmpty()
    (row,) = (
        train_language_model(make_documents_df(spark, []), SMALL_MODEL_SETTINGS)
        .score(make_documents_df(spark, [(1, "a b")]))
        .collect()
    )
    assert row[:4] == (1, 3, 0, pytest.approx(0)) and row.score == pytest.approx(
        -3 * math.log10(SPELLING_CLASSES + 1)
    )
