"""Quality filtering: length and repetition checks, then a likelihood ratio between trusted text and the raw corpus.

Both corpora are modelled as multinomials over hashed n-grams, as in importance resampling (Xie et al., 2023).
A document's score is its log-likelihood ratio per n-gram. Text that is equally common in both corpora scores near
zero, while text unlike the trusted documents scores well below zero. Implemented entirely in Spark SQL.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.corpus import (
    id_column,
    repartition_if_small,
    text_column,
    select_texts,
)
from faremill.llm.expressions import let, literal, select_text_metrics, split_words
from faremill.llm.text_stats import base_counts

BUCKETS = 2**16
# Additive smoothing: this pseudocount is added to every bucket in both corpora to reduce noise from rare buckets.
PRIOR_COUNT = 5.0
# In nats per n-gram. A rejected document's average n-gram is under 0.6 times as likely in trusted text.
MIN_LOG_RATIO = -0.5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class NgramRatios:
    """Log ratio of each n-gram bucket's probability in trusted text to its probability in the raw corpus."""

    log_ratios: Sequence[float]

    @classmethod
    def fit(cls, raw_df: DataFrame, trusted_df: DataFrame) -> "NgramRatios":
        """Fit on all n-grams of both corpora. If either has no words, all log ratios are zero and reject nothing."""
        raw_counts = _bucket_counts(raw_df)
        trusted_counts = _bucket_counts(trusted_df)
        if not raw_counts or not trusted_counts:
            return cls([0.0] * BUCKETS)
        # Scale both corpora to the size of the smaller one, whose counts are less reliable.
        min_total = min(sum(counts.values()) for counts in (raw_counts, trusted_counts))

        def smooth_counts(counts: dict[int, int]) -> list[float]:
            scale = min_total / sum(counts.values())
            return [
                counts.get(bucket, 0) * scale + PRIOR_COUNT for bucket in range(BUCKETS)
            ]

        count_pairs = zip(smooth_counts(trusted_counts), smooth_counts(raw_counts))
        return cls(
            [
                round(math.log(trusted_count / raw_count), 6)
                for trusted_count, raw_count in count_pairs
            ]
        )

    def log_ratio(self, words: Column) -> Column:
        """Return the mean n-gram log ratio, or zero if there are no words. `words` must be bound with `let`."""

        def compute_mean(ratios: Column) -> Column:
            def score_word(word: Column, idx: Column) -> Column:
                first, *rest = (
                    ratios[bucket]
                    for bucket in ngram_buckets(word, F.get(words, idx + 1))
                )
                return sum(rest, first) / (1 + len(rest))

            total = F.aggregate(
                F.transform(words, score_word), F.lit(0.0), lambda acc, x: acc + x
            )
            return total / F.greatest(F.size(words), F.lit(1))

        return let(literal(list(self.log_ratios), "array<double>"), compute_mean)


def ngram_buckets(word: Column, next_word: Column) -> list[Column]:
    """Return the hash buckets of a word's unigram, its bigram with the next word, and its two-character suffix.

    The suffix captures markup and punctuation attached to words that are too rare to have their own counts.
    """
    hashes = (
        F.hash(word),
        F.hash(word, next_word, F.lit(2)),
        F.hash(F.substring(word, -2, 2), F.lit(3)),
    )
    return [value.bitwiseAND(BUCKETS - 1) for value in hashes]


def evaluate_quality(
    docs: DataFrame, ratios: NgramRatios, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return each row's `doc_id`, `base_counts` metrics, `base_failed`, `kept` and `log_ratio`.

    A text fails the base rules if it has fewer than ten words (including null or empty text) or more than 20% of its
    words are in repeated windows. Otherwise it is kept if `log_ratio >= min_log_ratio`. Rows are evaluated
    independently, so null and duplicate ids are preserved and identical texts get identical results.
    """
    return _with_quality_verdict(docs, ratios, min_log_ratio).drop("row")


def filter_by_quality(
    docs: DataFrame, ratios: NgramRatios, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns unchanged."""
    return (
        _with_quality_verdict(docs, ratios, min_log_ratio)
        .filter("kept")
        .select("row.*")
    )


def _with_quality_verdict(
    docs: DataFrame, ratios: NgramRatios, min_log_ratio: float
) -> DataFrame:
    input_df = repartition_if_small(docs).select(
        id_column(), text_column(), F.struct("*").alias("row")
    )
    metrics = select_text_metrics(
        lambda text, words: {
            **base_counts(text, words),
            "log_ratio": ratios.log_ratio(words),
        }
    )
    metrics_df = input_df.select("row", "doc_id", metrics)
    fails_base_rules = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    passes_quality = ~fails_base_rules & (F.col("log_ratio") >= min_log_ratio)
    return metrics_df.select(
        *metrics_df.columns[:-1],
        fails_base_rules.alias("base_failed"),
        passes_quality.alias("kept"),
        "log_ratio",
    )


def _bucket_counts(docs: DataFrame) -> dict[int, int]:
    """Count n-grams per non-empty bucket. Each task emits, and the driver collects, at most one row per bucket."""
    words_df = select_texts(docs).select(split_words("text").alias("words"))
    # With plain `posexplode`, Spark would split every text an extra time to filter out those with no words.
    exploded_df = words_df.select(
        "words", F.posexplode_outer("words").alias("at", "word")
    ).filter("word IS NOT NULL")
    buckets = ngram_buckets(F.col("word"), F.get("words", F.col("at") + 1))
    return dict(
        exploded_df.select(F.explode(F.array(*buckets)).alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    )
