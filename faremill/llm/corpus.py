"""Helpers for reading documents, assigning document keys and staging intermediate results in shared storage."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.operators.joins import join_sized_lookup
from faremill.session import overriding
from faremill.sources.storage import create_scratch_folder

DOC_KEY_COLUMNS = ("doc", "tie")
MAX_DOC_ID = 2**63 - 1
# Spark's minimum scan split is much larger than the input needed to justify a text-processing task.
_SCAN_TASK_BYTES = 4 * 2**20
_TEXT_TASK_BYTES = 2**19
# Estimated size of a row with a few numeric columns in a join's hash table.
LOOKUP_ROW_BYTES = 128


def text_column() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def id_column() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the normalised `doc_id` and `text` columns, partitioned for text processing."""
    return repartition_if_small(docs).select(id_column(), text_column())


def sample_texts(docs: DataFrame, sample_size: int) -> DataFrame:
    """Randomly sample the `text` of approximately `sample_size` documents, for warming a cache."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    return (
        repartition_if_small(docs)
        .select("text")
        .sample(fraction=fraction, seed=0)
        .select(text_column())
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small corpus whose scan would leave cores idle. Return a larger corpus unchanged."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_partitions = min(cores, size_bytes // _TEXT_TASK_BYTES)
    return (
        docs.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * _SCAN_TASK_BYTES
        else docs
    )


def stage_to_parquet(df: DataFrame, stage_name: str) -> DataFrame:
    """Materialise `df` as Parquet in shared scratch storage, clean up its shuffle files and read it back."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, stage_name)}/rows"
    with overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def join_staged(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    row_bytes: Column | int = LOOKUP_ROW_BYTES,
) -> DataFrame:
    """Broadcast-join a small lookup, or salt a larger one. The lookup is scanned twice, so it should be cheap to read."""
    ((lookup_bytes,),) = lookup.agg(F.sum(F.lit(row_bytes))).collect()
    return join_sized_lookup(df, lookup, lookup_bytes or 0, join_keys, salt_by, how)


@dataclass(frozen=True)
class KeyedCorpus:
    """Documents with a composite key (`doc`, `tie`) that identifies and orders them despite null or duplicate ids.

    Null ids sort last. Rows with the same id but different texts are distinct documents, ordered by a text hash.
    Rows with the same id and text are duplicates of a single document.
    """

    # The key columns, `doc_id`, `text`, and the input columns nested in the `row` struct to avoid name collisions.
    rows: DataFrame
    has_unique_ids: bool

    @classmethod
    def of(cls, docs: DataFrame) -> "KeyedCorpus":
        """Assign document keys. Scans the ids once so the tie-breaker hash can be skipped if they are unique."""
        doc = F.coalesce(id_column(), F.lit(MAX_DOC_ID)).alias("doc")
        has_unique_ids = docs.groupBy(doc).count().filter("count > 1").isEmpty()
        tie_breaker = (
            F.xxhash64(id_column(), text_column())
            if not has_unique_ids
            else F.lit(0).cast("long")
        )
        rows = repartition_if_small(docs).select(
            doc,
            tie_breaker.alias("tie"),
            id_column(),
            text_column(),
            F.struct("*").alias("row"),
        )
        return cls(rows, has_unique_ids)

    def texts(self) -> DataFrame:
        """Return the key columns, `doc_id` and `text`, deduplicated to one row per document."""
        texts = self.rows.drop("row")
        return texts if self.has_unique_ids else texts.distinct()

    def join(
        self, results: DataFrame, how: str, row_bytes: Column | int = LOOKUP_ROW_BYTES
    ) -> DataFrame:
        """Join the corpus with staged `results`, which must have at most one row per document."""
        return join_staged(self.rows, results, DOC_KEY_COLUMNS, "doc", how, row_bytes)
