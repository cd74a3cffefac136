"""A toxicity classifier: FTRL-proximal logistic regression (McMahan et al., 2013) on hashed n-grams and skip-grams.

Features are unigrams, stems, bigrams, trigrams, and skip-bigrams with a gap of one or two words. The first few
occurrences of a feature in a text get separate weights, since a stem shared with harmless words may be a weak signal
once but a strong one twice. Per-coordinate learning rates let the model learn rare insults as fast as common ones,
and L1 regularisation keeps most weights at exactly zero. The rest are broadcast, so scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.llm.arrays import (
    GOLDEN_GAMMA,
    HashTable,
    to_binary_array,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from faremill.llm.corpus import stage_to_parquet, select_texts
from faremill.llm.labelled import MAX_TRAINING_ROWS, sample_labelled_docs
from faremill.llm.pieces import terms
from faremill.llm.tasks import Columns, CachedBroadcast, map_batches, map_texts

# Word offsets of each n-gram or skip-gram, relative to its first word.
NGRAM_PATTERNS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))
# Truncating words to these prefix lengths acts as a language-independent stemmer.
STEM_BYTES = (4, 5, 6, 7, 8)
MAX_WEIGHTED_OCCURRENCES = 2
MAX_FEATURES = 2**18 - 1
EPOCHS = 4


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.3
    l2: float = 0.0


class Ftrl:
    """FTRL-proximal optimiser state, from which the weights are computed in closed form."""

    def __init__(self, size: int, settings: FtrlSettings):
        self._settings = settings
        self._pull = np.zeros(size)
        self._squares = np.zeros(size)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the current weights. A weight is zero unless its accumulator `z` exceeds the L1 penalty in magnitude."""
        settings, z = self._settings, self._pull[features]
        denominator = (
            settings.beta + np.sqrt(self._squares[features])
        ) / settings.alpha + settings.l2
        return (z.clip(-settings.l1, settings.l1) - z) / denominator

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Apply one update for a sparse example, given as distinct feature indices and their values."""
        weights = self.weights(features)
        grad_sq_sum = self._squares[features]
        gradients = (_sigmoid(weights @ values) - label) * values
        self._squares[features] = new_grad_sq_sum = grad_sq_sum + gradients**2
        self._pull[features] += (
            gradients
            - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum))
            / self._settings.alpha
            * weights
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model whose `features` are 64-bit hashes.

    The log odds of label 1 are the bias plus the weights of a text's feature occurrences. `weights` has one row per
    feature and one column per occurrence, up to `MAX_WEIGHTED_OCCURRENCES`.
    """

    bias: float
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        max_features: int = MAX_FEATURES,
        settings: FtrlSettings = FtrlSettings(),
    ) -> "ToxicityModel":
        """Train on at most `max_rows` documents selected by `sample_labelled_docs`.

        Uses the top `max_features` features by toxic document frequency, each of which must occur in at least two
        toxic documents. Updates are sequential, so the examples are streamed through a single task. With no labels,
        every score is 0.5.
        """
        sample = stage_to_parquet(
            sample_labelled_docs(docs, labels, max_rows), "toxicity-sample"
        )
        features = _find_recurring_features(sample.filter("label = 1"), max_features)
        training_df = (
            _build_training_examples(sample, features)
            .repartition(1)
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(EPOCHS))))
            .sortWithinPartitions("epoch", F.xxhash64("epoch", "doc_id"))
        )
        n_weights = len(features) * MAX_WEIGHTED_OCCURRENCES
        weights_df = map_batches(
            training_df,
            lambda batches: [[train(batches, n_weights, settings)]],
            "weight double",
        )
        weights, bias = np.split(weights_df.toArrow()["weight"].to_numpy(), [n_weights])
        weights = weights.reshape(-1, MAX_WEIGHTED_OCCURRENCES)
        nonzero_rows = np.flatnonzero(weights.any(axis=1))
        return cls(float(bias.sum()), features[nonzero_rows], weights[nonzero_rows])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability of label 1 based only on its text.

        A null or empty text has no features, so its score comes from the bias alone. Only the first occurrences of
        a feature count, so text length neither dilutes nor inflates its effect. Null and duplicate ids pass through.
        """
        model_bc = CachedBroadcast(
            docs.sparkSession,
            (HashTable.of(self.features), self.weights.ravel(), self.bias),
        )

        def score_batch(batch: pa.RecordBatch) -> Columns:
            table, weights, bias = model_bc.get()
            features, offsets = lookup_feature_indices(batch["text"], table)
            return batch["doc_id"], _sigmoid(
                bias
                + np.bincount(
                    offsets_to_row_indices(offsets), weights[features], len(batch)
                )
            )

        return map_texts(select_texts(docs), score_batch, "doc_id long, score double")


def feature_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all feature occurrences, for each of `NGRAM_PATTERNS` and `STEM_BYTES`."""
    spans = terms(pc.utf8_lower(texts))
    word_hashes = spans.hashes()
    text_indices = offsets_to_row_indices(spans.offsets)
    for pattern_index, pattern in enumerate(NGRAM_PATTERNS):
        count = max(len(word_hashes) - pattern[-1], 0)
        hashes = np.full(count, pattern_index, np.uint64)
        for offset in pattern:
            hashes *= GOLDEN_GAMMA
            hashes += word_hashes[offset : offset + count]
        in_same_text = text_indices[:count] == text_indices[pattern[-1] :]
        yield text_indices[:count][in_same_text], mix64(hashes[in_same_text])
    for selected_terms, stems in map(spans.heads, STEM_BYTES):
        yield text_indices[selected_terms], mix64(stems)


def lookup_feature_indices(
    texts: pa.Array, table: HashTable
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each text's features in `table` and return the flattened weight indices and per-text offsets."""
    matches = []
    for text_indices, hashes in feature_hashes(texts):
        indices = table.find(hashes)
        matches.append(text_indices[indices >= 0] << 32 | indices[indices >= 0])
    pairs = np.sort(np.concatenate(matches))
    run_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    pairs, counts = pairs[run_starts], np.minimum(
        np.diff(run_starts, append=len(pairs)), MAX_WEIGHTED_OCCURRENCES
    )
    indices = concat_ranges(
        pairs.astype(np.int32) * MAX_WEIGHTED_OCCURRENCES, counts
    ).astype(np.int32)
    return (
        indices,
        lengths_to_offsets(counts)[
            np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        ],
    )


def train(
    batches: Iterator[pa.RecordBatch], size: int, settings: FtrlSettings
) -> np.ndarray:
    """Train on examples sorted by `epoch` and return `size` weights followed by the bias.

    Epoch 0 only collects per-label feature counts.
    """
    model = Ftrl(size + 1, settings)
    counts = np.zeros((2, size + 1))
    values = None
    for batch in batches:
        indices, offsets = from_binary_array(batch["features"], np.int32)
        examples = zip(
            batch["epoch"].to_pylist(),
            batch["label"].to_pylist(),
            np.split(indices, offsets[1:-1]),
        )
        for epoch, label, active_features in examples:
            features = np.append(active_features, size)
            if epoch == 0:
                counts[label, features] += 1
                continue
            if values is None:
                values = _feature_values(counts)
            model.learn(features, values[features], label)
    return model.weights() if values is None else model.weights() * values


def _feature_values(counts: np.ndarray) -> np.ndarray:
    """Return a scale factor from 0 to 1 per feature, higher for a more significant association with toxic texts.

    `counts` holds document counts by label and feature, with per-label totals in the last column. Without scaling,
    the thousands of features that a few toxic texts share by chance would be learned as readily as actual insults.
    """
    totals = counts[:, -1:]
    expected = counts.sum(axis=0) * totals / totals.sum()
    log_likelihood_ratio = (
        counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=0)
    noise_threshold = np.log(counts.shape[1] + 1)
    effect_size = np.maximum(counts[1] - expected[1], 0) / np.maximum(expected[0], 1e-9)
    values = (
        effect_size
        * log_likelihood_ratio**2
        / (log_likelihood_ratio**2 + noise_threshold**2)
    )
    values[-1] = 1
    return values


def _find_recurring_features(toxic_docs: DataFrame, max_features: int) -> np.ndarray:
    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        text_indices, hashes = map(np.concatenate, zip(*feature_hashes(batch["text"])))
        _, first_indices = np.unique(
            hashes + mix64(text_indices.view(np.uint64)), return_index=True
        )
        return np.unique(hashes[first_indices].view(np.int64), return_counts=True)

    doc_frequencies = (
        map_texts(toxic_docs, count_doc_frequencies, "feature long, texts long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
    )
    top_features = (
        doc_frequencies.filter("texts > 1")
        .orderBy(F.desc("texts"), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))


def _build_training_examples(sample: DataFrame, features: np.ndarray) -> DataFrame:
    table_bc = CachedBroadcast(sample.sparkSession, HashTable.of(features))

    def extract_features(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            batch["label"],
            to_binary_array(*lookup_feature_indices(batch["text"], table_bc.get())),
        )

    return map_texts(
        sample, extract_features, "doc_id long, label int, features binary"
    )


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
