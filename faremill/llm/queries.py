"""Queries that run each operator on stored tables with production parameters and return one row per document.

The tables are stored as Parquet at `<data_dir>/<name>.parquet`: `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality, toxic) and `benchmark` (item_id, text). Tokenizer files are loaded from
`tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.llm import byte_bpe
from faremill.llm.corpus import id_column, join_staged
from faremill.llm.decontamination import find_contamination
from faremill.llm.expressions import select_text_metrics
from faremill.llm.licenses import scan_licenses
from faremill.llm.quality_rules import NgramRatios, evaluate_quality
from faremill.llm.rule_ensemble import RuleEnsemble
from faremill.llm.simhash import find_near_duplicate_groups
from faremill.llm.substring_dedup import find_repeats
from faremill.llm.token_counts import count_tokens
from faremill.llm.token_files import read_token_files, write_token_files
from faremill.llm.toxicity import ToxicityModel
from faremill.sources.storage import create_scratch_folder
from faremill.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2048
END_ID = 2
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    return encode_with_digests(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words, keeping the first. Return counts, spans and a digest of the remaining text."""

    def compute_metrics(_: Column, remaining_words: Column) -> dict[str, Column]:
        return {
            "n_kept": F.size(remaining_words),
            "kept_sha256": F.sha2(F.array_join(remaining_words, " "), 256),
        }

    repeats_df = find_repeats(read_corpus_table(spark, data_dir, "documents"))
    metrics_df = repeats_df.select(
        "doc_id", "n_removed", "spans", select_text_metrics(compute_metrics)
    )
    return metrics_df.selectExpr(
        "doc_id", "n_kept + n_removed AS n_words", "n_removed", "kept_sha256", "spans"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the documents that hold a benchmark item, as it is or with other numbers, names or units."""
    docs, benchmark_df = (
        read_corpus_table(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_df)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each document as kept or rejected using the base rules and n-gram similarity to high-quality documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality(
        docs, NgramRatios.fit(docs, filter_trusted_documents(docs, data_dir))
    )


def token_files_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to binary files, then read back each document's offset, length and checksum."""
    token_files_dir = out_dir or create_scratch_folder(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), token_files_dir, END_ID
    )
    return read_token_files(spark, token_files_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble, holding out a third of the labels from training."""
    return _fit_and_classify(
        spark, data_dir, RuleEnsemble, "quality", _in_fold(1, 3), QUALITY_THRESHOLD
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with an FTRL model, holding out a quarter of the labels from training."""
    return _fit_and_classify(
        spark, data_dir, ToxicityModel, "toxic", _in_fold(2, 4), TOXICITY_THRESHOLD
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document quotes or names, with their coverage and spans."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def filter_trusted_documents(docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents marked as high quality in the `labels` table."""
    trusted_ids_df = (
        read_corpus_table(docs.sparkSession, data_dir, "labels")
        .filter("quality = 1")
        .select(id_column())
    )
    return join_staged(
        docs.select(id_column(), "text"),
        trusted_ids_df,
        ["doc_id"],
        "text",
        "left_semi",
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's byte-level BPE `ids`, token count, and SHA-256 digests of the ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(get_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return byte_bpe.encode(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
        "ids",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.ifnull(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def _fit_and_classify(
    spark: SparkSession,
    data_dir: str,
    model_cls: type[RuleEnsemble | ToxicityModel],
    label_col: str,
    is_held_out: Column,
    threshold: float,
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels_df = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )
    prediction = (F.col("score") >= threshold).cast("int").alias("predicted")
    return (
        model_cls.fit(docs, train_labels_df)
        .score(docs)
        .select("doc_id", is_held_out.alias("held_out"), "score", prediction)
    )
