"""Near-duplicate detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated first, so exact duplicates add no comparisons. The distinct fingerprints are linked by
the grid range join in `popcount_grid`, and each connected component forms a near-duplicate group.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from faremill.llm.arrays import (
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from faremill.llm.components import find_connected_components
from faremill.llm.corpus import (
    DOC_KEY_COLUMNS,
    KeyedCorpus,
    join_staged,
    stage_to_parquet,
)
from faremill.llm.pieces import word_spans
from faremill.llm.popcount_grid import find_spanning_links
from faremill.llm.tasks import Columns, map_texts

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (a long), `component_id` and `component_size` (row count).

    Rows are linked if their fingerprints differ in at most `max_distance` bits, and `component_id` is the minimum id
    in the connected component. Texts with no words, including nulls, have fingerprint zero and form one group. Ids do
    not affect linking: each duplicate row gets its own result, and a group with only null ids has a null `component_id`.
    """
    return _assign_duplicate_groups(
        KeyedCorpus.of(docs), shingle_words, max_distance
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("least_id", "doc_id").alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, with all columns unchanged.

    The first row in `KeyedCorpus` order is kept. Ties between rows with the same id and text are broken arbitrarily.
    """
    corpus = KeyedCorpus.of(docs)
    duplicates_df = _assign_duplicate_groups(
        corpus, shingle_words, max_distance
    ).filter(F.col("leader") != F.struct(*DOC_KEY_COLUMNS))
    deduped_df = corpus.join(
        stage_to_parquet(
            duplicates_df.select(*DOC_KEY_COLUMNS).distinct(), "near-duplicates"
        ),
        "left_anti",
    )
    return (
        deduped_df
        if corpus.has_unique_ids
        else deduped_df.dropDuplicates(list(DOC_KEY_COLUMNS))
    ).select("row.*")


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes, counting duplicates.

    A shingle is `shingle_words` consecutive words (or all words if there are fewer), ASCII-lowercased and space-joined.
    """
    words = word_spans(pc.ascii_lower(texts))
    joined_words = pc.binary_join(
        to_list_array(words.strings().cast(pa.string()), [0, len(words.starts)]), " "
    )
    joined_bytes = from_binary_array(joined_words)[0].tobytes()
    word_starts = lengths_to_offsets(words.ends - words.starts + 1)

    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices = offsets_to_row_indices(lengths_to_offsets(shingle_counts))
    first_word_indices = concat_ranges(words.offsets[:-1], shingle_counts)
    shingle_ends = (
        word_starts[
            np.minimum(
                first_word_indices + shingle_words, words.offsets[text_indices + 1]
            )
        ]
        - 1
    )
    shingle_spans = zip(word_starts[first_word_indices].tolist(), shingle_ends.tolist())
    hashes = np.array(
        [
            xxh64_intdigest(joined_bytes[start:end], SEED)
            for start, end in shingle_spans
        ],
        "<u8",
    )

    byte_histograms = (
        np.bincount(text_indices * 256 + byte, None, len(texts) * 256)
        for byte in hashes.view("8u1").T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in byte_histograms]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _assign_duplicate_groups(
    corpus: KeyedCorpus, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, plus its group's `leader`, `least_id` and `members` (null for singletons)."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc"],
            batch["tie"],
            batch["doc_id"],
            compute_fingerprints(batch["text"], shingle_words),
        )

    schema = "doc long, tie long, doc_id long, fingerprint long"
    fingerprints_df = stage_to_parquet(
        map_texts(corpus.rows.drop("row"), fingerprint_batch, schema), "fingerprints"
    )
    distinct_df = stage_to_parquet(
        fingerprints_df.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    components_df = find_connected_components(
        find_spanning_links(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    doc_components_df = join_staged(
        fingerprints_df, components_df, ["fingerprint"], "doc", "left"
    )
    doc_components_df = doc_components_df.withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups_df = doc_components_df.groupBy("root").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("leader"),
        F.min("doc_id").alias("least_id"),
        F.count("*").alias("members"),
    )
    return join_staged(
        doc_components_df,
        stage_to_parquet(groups_df.filter("members > 1"), "groups"),
        ["root"],
        "doc",
        "left",
    )
