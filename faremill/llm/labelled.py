"""Sample labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.llm.corpus import id_column, text_column

MAX_TRAINING_ROWS = 20_000
_HASH_RANGE = 2**62


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for up to `max_rows` labelled documents, sampled by id hash.

    `labels` has `doc_id` and `label`. Rows with a null id or a label other than 0 or 1 are ignored. Conflicting
    labels resolve to 1. If an id has multiple texts, the lexicographically smallest is used.
    """
    grouped_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        id_column()
    )
    doc_labels = grouped_labels.agg(F.max("label").cast("int").alias("label"))
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE))
    # Without this pre-filter, every partition would send its top `max_rows` to the task that applies the global limit.
    fraction = min(1.0, (2 * max_rows + 100) / max(doc_labels.count(), 1))
    sampled_labels = (
        doc_labels.filter(id_hash < int(fraction * _HASH_RANGE))
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.select(id_column(), "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(
        F.min(text_column()).alias("text")
    )
