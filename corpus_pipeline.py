"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns. Handling of nulls, duplicate rows, ties, extra columns and empty tables is
documented on the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.llm.decontamination import drop_contaminated
from faremill.llm.quality_rules import NgramRatios, filter_by_quality
from faremill.llm.queries import (
    encode_with_digests,
    read_corpus_table,
    filter_trusted_documents,
)
from faremill.llm.simhash import drop_near_duplicates
from faremill.llm.substring_dedup import remove_repeats
from faremill.sources.storage import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all those with null or empty text."""
    return filter_by_quality(
        docs, NgramRatios.fit(docs, filter_trusted_documents(docs, sf_dir))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of SimHash near-duplicates, choosing the lowest ID."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, drop documents left with no words, and update `n_chars`."""
    deduped_df = remove_repeats(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs (none for null or empty text), with digests of the IDs and the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next.

    Outputs are written to new subdirectories of `out_dir`. If it is omitted, they go to a scratch directory that
    lasts until the application ends.
    """
    base_dir = out_dir or create_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
