"""Find repeated paths in the De Bruijn graph of a corpus.

Each window of k words (a k-mer) is an edge from the node for its first k - 1 words to the node for its last k - 1,
and a document is a walk along these edges. An edge is repeated if it occurred earlier, and its source is the
coordinate of an earlier occurrence. Adjacent repeated edges form one path unless the graph branches between them,
meaning the walk and its source diverge or end. Paths are tracked per pair of walks, so the many small branches in a
large cluster of near-duplicates do not fragment each other's paths.

Edges are identified by hash, so a path is only a candidate until the words at its two coordinates are compared.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faremill.llm.arrays import (
    to_binary_array,
    from_binary_array,
    offsets_to_row_indices,
    window_hashes,
)
from faremill.llm.corpus import DOC_KEY_COLUMNS, stage_to_parquet
from faremill.llm.pieces import word_spans
from faremill.llm.tasks import Columns, map_groups, map_texts
from faremill.session import shuffle_partitions

# Bytes of input text per block (edges deduplicated before the shuffle) and per bucket (held by a task after it).
BLOCK_BYTES = 2 * 2**20
BUCKET_BYTES = 6 * 2**20
# Edges are shuffled as packed rows. Above this bucket count, packs would be nearly empty, so the shuffle runs in rounds.
# Each round deduplicates edges, so even a passage that occurs in every block cannot skew a bucket.
FAN_OUT = 4096
# A path starts at word offset `at` in document (`doc`, `tie`). The `source_*` columns locate its source the same way.
PATH_COLUMNS = ("doc", "tie", "at", "source_doc", "source_tie", "source_at", "n_edges")
_PATH_DTYPE = np.dtype([(name, "<i8") for name in PATH_COLUMNS])
# A coordinate is encoded as a page plus an offset (`places`). Nearby edges share a page, so it compresses well in the shuffle.
_PAGE_DTYPE = np.dtype([("doc", "<i8"), ("tie", "<i8"), ("page", "<i2")])
_PAGE_BITS = 16
_PACK_SCHEMA = "bucket int, hashes binary, pages binary, places binary, paths binary"


def find_repeated_paths(
    texts: DataFrame, k: int, hash_bits: int = 64, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return paths (`PATH_COLUMNS`) that cover each window with a previously seen hash exactly once.

    `texts` must have one `text` per `KeyedCorpus` key. An edge's source is a recent occurrence rather than the first,
    so each occurrence is the source of at most one other per merge round, regardless of the number of duplicates.
    """
    spark = texts.sparkSession
    ((text_bytes,),) = texts.agg(F.sum(F.octet_length("text"))).collect()
    buckets = max(
        math.ceil((text_bytes or 0) / BUCKET_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    stride = 1
    while buckets > stride * FAN_OUT:
        stride *= FAN_OUT

    packs = map_texts(
        texts,
        partial(_pack_block, k, hash_bits, buckets, stride),
        _PACK_SCHEMA,
        block_bytes,
    )
    while stride > 1:
        salted_groups = packs.groupBy(
            "bucket", F.pmod(F.xxhash64("hashes", "pages", "paths"), stride)
        )
        stride //= FAN_OUT
        packs = map_groups(
            salted_groups, partial(_repack_edges, buckets, stride), _PACK_SCHEMA
        )

    bucket_groups = packs.repartitionById(
        min(buckets, 8 * shuffle_partitions(spark)), "bucket"
    ).groupBy("bucket")
    edges = map_groups(
        bucket_groups,
        _find_repeated_edges,
        ", ".join(f"{name} long" for name in PATH_COLUMNS),
    )
    return compact(stage_to_parquet(edges, "repeated-edges"))


def compact(paths: DataFrame) -> DataFrame:
    """Merge adjacent paths, where one starts at the node at which another ends, within the same pair of walks.

    A self-join matches path ends to path starts. The unmatched rows are the first and last nodes of each merged path.
    """
    walk_keys = ["doc", "tie", "source_doc", "source_tie", "shift"]
    shifted = paths.withColumn("shift", F.expr("at - source_at"))
    starts = shifted.selectExpr(*walk_keys, "at AS node", "true AS departs")
    ends = shifted.selectExpr(*walk_keys, "at + n_edges AS node", "true AS arrives")
    boundaries = starts.join(ends, [*walk_keys, "node"], "full").filter(
        "departs IS NULL OR arrives IS NULL"
    )
    spans = boundaries.withColumn(
        "last_node", F.lead("node").over(Window.partitionBy(*walk_keys).orderBy("node"))
    )
    return spans.filter("departs").selectExpr(
        "doc",
        "tie",
        "node AS at",
        "source_doc",
        "source_tie",
        "node - shift AS source_at",
        "last_node - node n_edges",
    )


def _extract_block_edges(
    block: pa.RecordBatch, k: int, hash_bits: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, page and page offset of each edge's first occurrence, plus the paths repeated within the block."""
    block = block.sort_by([(name, "ascending") for name in DOC_KEY_COLUMNS])
    words = word_spans(block["text"])
    hashes, starts = window_hashes(words.hashes(), words.offsets, k)
    hashes <<= 64 - hash_bits
    row_indices = offsets_to_row_indices(words.offsets)[starts]
    coordinates = (
        *(block[name].to_numpy()[row_indices] for name in DOC_KEY_COLUMNS),
        starts - words.offsets[row_indices],
    )

    duplicates, sources = _find_duplicate_hashes(hashes, [starts])
    continues_path = (np.diff(starts[duplicates], prepend=-2) == 1) & (
        np.diff(starts[sources], prepend=-2) == 1
    )
    path_starts = np.flatnonzero(~continues_path)
    paths = _build_paths(
        coordinates,
        duplicates[path_starts],
        sources[path_starts],
        np.diff(path_starts, append=len(duplicates)),
    )

    first_seen = np.delete(np.arange(len(hashes)), duplicates)
    doc, tie, positions = (column[first_seen] for column in coordinates)
    return (
        hashes[first_seen],
        np.asarray(np.rec.fromarrays([doc, tie, positions >> _PAGE_BITS], _PAGE_DTYPE)),
        positions.astype("<u2"),
        paths,
    )


def _pack_edges(
    hashes: np.ndarray,
    pages: np.ndarray,
    places: np.ndarray,
    paths: np.ndarray,
    buckets: int,
    stride: int,
) -> Columns:
    """Pack edges into one row per range of `stride` buckets. Paths need no bucketing and are spread evenly."""
    bucket_ids = (
        (hashes ^ hashes >> 56) % np.uint64(buckets) // np.uint64(stride)
    ).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(np.diff(bucket_ids[order].astype(np.int64), prepend=-1))
    edges = (
        to_binary_array(column.take(order), np.append(starts, len(order)))
        for column in (hashes, pages, places)
    )
    path_offsets = np.arange(len(starts) + 1) * len(paths) // max(len(starts), 1)
    return bucket_ids[order[starts]], *edges, to_binary_array(paths, path_offsets)


def _merge_packed_edges(packs: pa.Table) -> tuple[np.ndarray, ...]:
    """Deduplicate packed edges like `_extract_block_edges`, appending each duplicate as a single-edge path."""
    dtypes = {
        "hashes": np.uint64,
        "pages": _PAGE_DTYPE,
        "places": "<u2",
        "paths": _PATH_DTYPE,
    }
    hashes, pages, places, paths = (
        from_binary_array(packs[name].combine_chunks(), dtype)[0]
        for name, dtype in dtypes.items()
    )
    coordinates = (
        pages["doc"],
        pages["tie"],
        pages["page"].astype(np.int64) << _PAGE_BITS | places,
    )
    duplicates, sources = _find_duplicate_hashes(hashes, coordinates)
    paths = np.concatenate(
        [
            paths,
            _build_paths(coordinates, duplicates, sources, np.ones_like(duplicates)),
        ]
    )
    first_seen = np.delete(np.arange(len(hashes)), duplicates)
    return hashes[first_seen], pages.take(first_seen), places[first_seen], paths


def _pack_block(
    k: int, hash_bits: int, buckets: int, stride: int, block: pa.RecordBatch
) -> Columns:
    return _pack_edges(*_extract_block_edges(block, k, hash_bits), buckets, stride)


def _repack_edges(buckets: int, stride: int, packs: pa.Table) -> Columns:
    return _pack_edges(*_merge_packed_edges(packs), buckets, stride)


def _find_repeated_edges(bucket: pa.Table) -> Columns:
    *_, paths = _merge_packed_edges(bucket)
    return [paths[name] for name in PATH_COLUMNS]


def _find_duplicate_hashes(
    hashes: np.ndarray, order: list | tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending indices of hashes seen earlier by the sort keys `order`, and each one's previous occurrence."""
    hash_order = np.argsort(hashes)
    equal_to_next = np.flatnonzero(np.diff(hashes[hash_order]) == 0)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[hash_order[equal_to_next]] = is_repeated[
        hash_order[equal_to_next + 1]
    ] = True
    occurrences = np.flatnonzero(is_repeated)
    occurrences = occurrences[
        np.lexsort([column[occurrences] for column in (*reversed(order), hashes)])
    ]
    predecessors = np.flatnonzero(np.diff(hashes[occurrences]) == 0)
    predecessors = predecessors[np.argsort(occurrences[predecessors + 1])]
    return occurrences[predecessors + 1], occurrences[predecessors]


def _build_paths(
    coordinates: tuple, starts: np.ndarray, sources: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    columns = [
        *(column[starts] for column in coordinates),
        *(column[sources] for column in coordinates),
        lengths,
    ]
    return np.column_stack(columns).astype("<i8").ravel().view(_PATH_DTYPE)
