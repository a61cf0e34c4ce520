"""Score whole documents with a recurrent language model that is trained on the corpus itself.

Tokens are ASCII-lowercased words plus one end token. The network predicts the most frequent words individually.
For any other word it predicts a spelling class, whose probability is split among its words in proportion to their
training counts. Each class reserves a pseudocount of 0.5 for out-of-vocabulary words.

The counts stay in a Spark table. Only the ``broadcast_words`` most frequent words are broadcast, which removes the
hot keys from the join that looks up the rest. Each word is identified by a 64-bit key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from cardsift.llm.arrays import (
    to_list_array,
    split_batches,
    mix64,
    counts_to_offsets,
    segment_sums,
    text_slices,
)
from cardsift.llm.counts import top_k_by_count
from cardsift.llm.documents import select_keyed_texts, map_arrow_batches
from cardsift.llm.gru import GruNetwork, Trainer
from cardsift.llm.words import split_words
from cardsift.sources.scratch import Workspace, materialize_as_parquet

SMOOTHING = 0.5
# The low bits of a word's key hold its spelling class: a hash of its first two bytes plus an end-of-sentence flag.
SPELLING_CLASSES = 64
_SPELLING_BY_START = (
    mix64(np.arange(1 << 16, dtype=np.uint64)) % (SPELLING_CLASSES // 2) * 2
).astype(np.uint8)
_SPELLING_BY_END = np.isin(np.arange(256), list(b".!?"))
_END_KEY = 0
_BATCH_BYTES = 40 * 1024 * 1024
_PARTIAL_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<long>"


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for one training epoch, with documents split into phases in proportion to ``phase_shares``.

    In each phase, every task trains a replica of the weights on its partition, and the replicas are then averaged.
    Each update covers ``lanes`` parallel sequences of ``steps`` tokens.
    """

    hidden: int = 24
    shortlist: int = 512
    class_size: int = 64
    broadcast_words: int = 300_000
    phase_shares: tuple[int, ...] = (1, 3, 12)
    learning_rate: float = 0.03
    lanes: int = 256
    steps: int = 12
    seed: int = 42


@dataclass(frozen=True)
class FrequentWords:
    """Token keys and counts (end token first, then by descending count), and each network symbol's smoothed count."""

    keys: pd.Index
    counts: np.ndarray
    masses: np.ndarray

    @property
    def shortlist(self) -> int:
        return len(self.masses) - SPELLING_CLASSES

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's frequency rank (-1 if not found) and its network symbol."""
        ranks = self.keys.get_indexer(keys)
        in_shortlist = ranks.view(np.uint64) < self.shortlist
        return ranks, np.where(
            in_shortlist, ranks, self.shortlist + (keys & (SPELLING_CLASSES - 1))
        ).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent: Broadcast
    network: GruNetwork
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities of the full text for each row.

        ``score`` comes from the model and ``base_score`` from the smoothed unigram counts alone. Null text is treated
        as empty, and empty text still has an end token. Duplicate rows and rows with a null id are scored like any
        other row. Other columns are ignored, and empty input returns no rows.
        """
        kwargs = {
            "frequent": self.frequent,
            "network": self.network,
            "weights": self.weights,
        }
        partial_df = map_arrow_batches(
            select_keyed_texts(docs).drop("text_key"),
            _score,
            _PARTIAL_SCORE_SCHEMA,
            **kwargs,
        )
        with Workspace(docs.sparkSession) as workspace:
            partial_df = workspace.store(
                partial_df.withColumn("row_no", monotonically_increasing_id())
            )
            rare_df = partial_df.select("row_no", explode("rare").alias("key")).join(
                self.counts, "key", "left"
            )
            log_sum = F.sum(log10(zeroifnull("count") + SMOOTHING))
            rare_df = rare_df.groupBy("row_no").agg(
                count("count").alias("rare_known"), log_sum.alias("rare_logs")
            )
            log_total = float(
                np.log10(self.train_tokens + SMOOTHING * (self.distinct_tokens + 1))
            )
            rare_log_sum = zeroifnull("rare_logs")
            return materialize_as_parquet(
                partial_df.join(rare_df, "row_no", "left").select(
                    "doc_id",
                    "n_tokens",
                    (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
                    (
                        col("log_counts") + rare_log_sum - col("n_tokens") * log_total
                    ).alias("base_score"),
                    (col("score") + rare_log_sum).alias("score"),
                )
            )


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count tokens and train the network on every row. With empty input, all symbols are equally likely.

    The counts are exact. The weights depend on how the rows are partitioned.
    """
    texts = select_keyed_texts(docs)
    with Workspace(docs.sparkSession):
        counts = map_arrow_batches(texts.select("text"), _count, "key long, count long")
        counts = materialize_as_parquet(
            counts.groupBy("key").agg(F.sum("count").alias("count"))
        )
    aggregates = F.sum("count").alias("tokens"), count("*").alias("words")
    class_stats = (
        counts.groupBy(pmod("key", SPELLING_CLASSES)).agg(*aggregates).collect()
    )
    words = _collect_frequent_words(counts, class_stats, settings)
    frequent = docs.sparkSession.sparkContext.broadcast(words)

    network = GruNetwork(
        words.shortlist, settings.class_size, SPELLING_CLASSES, settings.hidden
    )
    weights = network.initial(words.masses, settings.seed)
    hash_bucket = pmod(
        xxhash64("doc_id", lit(settings.seed)), sum(settings.phase_shares)
    )
    for low, high in pairwise(accumulate(settings.phase_shares, initial=0)):
        phase_df = texts.where(hash_bucket.between(low, high - 1)).select("text")
        trainer = Trainer(
            network, weights, settings.learning_rate, settings.lanes, settings.steps
        )
        replicas = map_arrow_batches(
            phase_df,
            _train,
            "tokens long, weights array<float>",
            frequent=frequent,
            trainer=trainer,
        )
        mean = F.sum(col("col").cast("double") * col("tokens")) / F.sum("tokens")
        means = (
            replicas.select("tokens", posexplode("weights"))
            .groupBy("pos")
            .agg(mean.alias("mean"))
            .toArrow()
        )
        weights[means["pos"].to_numpy()] = means["mean"].to_numpy()
    totals = sum(row.tokens for row in class_stats), sum(
        row.words for row in class_stats
    )
    return LanguageModel(counts, *totals, frequent, network, weights)


def _collect_frequent_words(
    counts: DataFrame, class_stats: list, settings: ModelSettings
) -> FrequentWords:
    is_end = col("key") == _END_KEY
    top_words = top_k_by_count(
        counts.where(~is_end), "key", max(settings.broadcast_words, settings.shortlist)
    )
    top_words = pa.concat_tables([counts.where(is_end).toArrow(), top_words.toArrow()])
    keys, top_counts = (column.to_numpy() for column in top_words.columns)
    if not len(keys):
        keys = np.array([_END_KEY])
        top_counts = np.array([0])
        class_stats = [(_END_KEY % SPELLING_CLASSES, 0, 1)]

    shortlist_counts = top_counts[: settings.shortlist] + SMOOTHING
    rare_counts = np.full(SPELLING_CLASSES, SMOOTHING)
    for spelling_class, n_tokens, n_words in class_stats:
        rare_counts[spelling_class] += n_tokens + SMOOTHING * n_words
    np.subtract.at(
        rare_counts, keys[: len(shortlist_counts)] % SPELLING_CLASSES, shortlist_counts
    )
    return FrequentWords(
        pd.Index(keys), top_counts, np.append(shortlist_counts, rare_counts)
    )


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of each text's words and end token, with per-text offsets."""
    words = split_words(texts, lower=True)
    first, second, last = (
        words.content[positions]
        for positions in (words.starts, words.starts + 1, words.ends - 1)
    )
    # Normalize the whitespace after a single-byte word so that it does not affect the key.
    second[words.ends - words.starts == 1] = ord(" ")
    spelling_class = _SPELLING_BY_START.take(
        first.astype(np.uint16) << 8 | second
    ) + _SPELLING_BY_END.take(last)
    keys = words.hashes().view(np.int64) & -SPELLING_CLASSES | spelling_class
    return np.insert(keys, words.offsets[1:], _END_KEY), counts_to_offsets(
        words.counts + 1
    )


def _keys_in_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (token_keys(texts[rows]) for rows in text_slices(texts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in split_batches(batches, _BATCH_BYTES):
        yield np.unique(
            np.concatenate([keys for keys, _ in _keys_in_slices(batch["text"])]),
            return_counts=True,
        )


def _train(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast, trainer: Trainer
) -> Iterator[tuple]:
    n_tokens = 0
    for batch in split_batches(batches, _BATCH_BYTES):
        symbols = np.concatenate(
            [
                frequent.value.look_up(keys)[1]
                for keys, _ in _keys_in_slices(batch["text"])
            ]
        )
        trainer.learn(symbols)
        n_tokens += len(symbols)
    if n_tokens:
        yield [n_tokens], [trainer.vector]


def _score(
    batches: Iterator[pa.RecordBatch],
    frequent: Broadcast,
    network: GruNetwork,
    weights: np.ndarray,
) -> Iterator[tuple]:
    """Yield partial scores. The log counts of the ``rare`` tokens are added to both scores by a later join."""
    words: FrequentWords = frequent.value
    log_counts = np.append(np.log10(words.counts + SMOOTHING), 0)
    is_known = np.append(words.counts > 0, False)
    log_masses = np.log10(words.masses)
    for batch in split_batches(batches, _BATCH_BYTES):
        parts = []
        for keys, offsets in _keys_in_slices(batch["text"]):
            ranks, symbols = words.look_up(keys)
            token_counts = (
                segment_sums(mask, offsets, np.int64)
                for mask in (is_known[ranks], ranks < 0)
            )
            log_sums = (
                segment_sums(values, offsets)
                for values in (log_counts[ranks], log_masses[symbols])
            )
            parts.append(
                (symbols, keys[ranks < 0], np.diff(offsets), *token_counts, *log_sums)
            )
        symbols, rare_keys, n_tokens, n_known, n_rare, log_count_sums, log_mass_sums = (
            map(np.concatenate, zip(*parts))
        )
        log_likelihoods = network.log_likelihoods(
            weights, symbols, counts_to_offsets(n_tokens)
        ) / np.log(10)
        score = log_likelihoods + log_count_sums - log_mass_sums
        yield batch["doc_id"], n_tokens, n_known, log_count_sums, score, to_list_array(
            rare_keys, counts_to_offsets(n_rare)
        )
