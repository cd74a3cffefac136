"""Read and write token ids as compact binary files, sorted by ascending `doc_id`.

Token ids are replaced by their corpus frequency ranks, so the 256 most frequent take one byte each, and the ranks
are stored with the variable-length encoding in `vbyte`. The output directory contains:

- `streams/<name>.control` and `streams/<name>.data`: the two byte streams of each shard;
- `index`: Parquet with each document's shard `name`, its length and its offsets within that shard;
- `ranking`: Parquet with the `token_id` and the `frequency` of each `rank`;
- `shards`: Parquet with each shard's `name` and `first_token`. It is written last and acts as the success marker.

Each task attempt writes its streams under a unique name, and only the attempt that Spark commits appears in the
index. A lost executor can therefore leave orphaned files, but cannot corrupt committed ones.
"""

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.llm import vbyte
from faremill.llm.arrays import to_binary_array, from_binary_array, lengths_to_offsets
from faremill.llm.corpus import MAX_DOC_ID, join_staged, stage_to_parquet, select_texts
from faremill.llm.tasks import (
    Columns,
    CachedBroadcast,
    file_system,
    map_batches,
    map_texts,
    slice_batch,
)
from faremill.llm.token_counts import broadcast_encoder
from faremill.sources.storage import HadoopFiles

SHARD_TOKENS = 2**24
_SLICE_TOKENS = 2**17
_NULLS_LAST = f"IF(doc_id IS NULL, {MAX_DOC_ID}, least(doc_id, {MAX_DOC_ID - 1}))"
_INDEX_SCHEMA = """
    doc_id long, name string, n_tokens long, token_offset long, control_offset long, data_offset long, data_bytes long
"""


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append `end_id`, and write shards of about `shard_tokens` tokens to a new directory.

    A null or empty text produces only `end_id`. Rows with a null `doc_id` sort last. Rows with the same `doc_id` are
    all written, ordered by a checksum of their token ids. Empty input produces a directory with no shards.
    `output_dir` must be on a file system that both Spark and PyArrow can access from every executor.
    """
    spark = docs.sparkSession
    files = HadoopFiles(spark, output_dir)
    if files.names(output_dir):
        raise FileExistsError(output_dir)
    encoder_bc = broadcast_encoder(docs, tokenizer_path)
    vocab_size = max(encoder_bc.get().vocabulary_size, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder_bc.get().encode(batch["text"])
        terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
        return (
            batch["doc_id"],
            np.diff(offsets) + 1,
            to_binary_array(terminated_ids, offsets + np.arange(len(offsets))),
        )

    encoded_df = stage_to_parquet(
        map_texts(
            select_texts(docs), encode_batch, "doc_id long, n_tokens long, ids binary"
        ),
        "token-ids",
    )
    frequencies = _count_token_frequencies(encoded_df, vocab_size)
    rank_to_id = np.argsort(-frequencies, kind="stable")
    ranking = pa.table(
        {
            "rank": np.arange(vocab_size),
            "token_id": rank_to_id,
            "frequency": frequencies[rank_to_id],
        }
    )
    spark.createDataFrame(ranking).coalesce(1).write.parquet(f"{output_dir}/ranking")

    shard_boundaries = _compute_shard_boundaries(
        encoded_df, math.ceil(frequencies.sum() / shard_tokens)
    )
    sorted_df = (
        _pack_documents(
            encoded_df, np.argsort(rank_to_id).astype(id_dtype), shard_boundaries
        )
        .repartitionById(len(shard_boundaries) + 1, "shard")
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "tie", "data", "control")
    )
    streams_uri = files.uri(f"{output_dir}/streams")
    map_batches(
        sorted_df, lambda batches: _write_shard(batches, streams_uri), _INDEX_SCHEMA
    ).write.parquet(f"{output_dir}/index")

    shard_sizes = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{output_dir}/index")
        .groupBy("name")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_sizes.selectExpr(
        "name", "sum(size) OVER (ORDER BY name) - size AS first_token"
    ).write.parquet(f"{output_dir}/shards")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens`, and `ids` as little-endian uint32."""
    shards = spark.read.schema("name string, first_token long").parquet(
        f"{input_dir}/shards"
    )
    index = join_staged(
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{input_dir}/index"),
        shards,
        ["name"],
        "name",
    )
    ranking = (
        spark.read.schema("rank long, token_id long")
        .parquet(f"{input_dir}/ranking")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id_bc = CachedBroadcast(spark, ranking["token_id"].to_numpy().astype("<u4"))
    streams_uri = HadoopFiles(spark, input_dir).uri(f"{input_dir}/streams")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for run in _split_contiguous_runs(batch):
                yield from _read_documents(run, streams_uri, rank_to_id_bc.get())

    return map_batches(
        index, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_token_frequencies(encoded_df: DataFrame, vocab_size: int) -> np.ndarray:
    """Count each token id across all documents, pre-aggregating so that each task emits one count per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in _token_slices(batches):
            counts += np.bincount(
                from_binary_array(batch["ids"], np.min_scalar_type(vocab_size))[0],
                minlength=vocab_size,
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_batches(encoded_df, count_partition, "id long, times long")
        .groupBy("id")
        .sum("times")
        .toArrow()
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies


def _compute_shard_boundaries(encoded_df: DataFrame, n_shards: int) -> np.ndarray:
    """Return the upper `doc_id` bound of every shard except the last.

    Spark's range partitioner would pack every document just to compute these bounds.
    """
    if n_shards <= 1:
        return np.empty(0, np.int64)
    quantiles = (np.arange(1, n_shards) / n_shards).tolist()
    ((boundaries,),) = encoded_df.agg(
        F.percentile_approx(F.expr(_NULLS_LAST), quantiles, 10 * n_shards)
    ).collect()
    return np.array(boundaries, np.int64)


def _pack_documents(
    encoded_df: DataFrame, id_to_rank: np.ndarray, shard_boundaries: np.ndarray
) -> DataFrame:
    lookups_bc = CachedBroadcast(
        encoded_df.sparkSession, (id_to_rank, shard_boundaries)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        ranks, boundaries = lookups_bc.get()
        for batch in _token_slices(batches):
            ids, offsets = from_binary_array(batch["ids"], ranks.dtype)
            control, data = vbyte.pack(ranks.take(ids), offsets)
            # A skewed `doc_id` that spans several shards is distributed across all of them in tie-breaker order.
            first_shard, last_shard = (
                np.searchsorted(boundaries, batch["place"].to_numpy(), side)
                for side in ("left", "right")
            )
            shard = first_shard + (
                batch["tie"].to_numpy() * (last_shard - first_shard + 1)
            ).astype(np.int64)
            yield shard, batch["doc_id"], batch["tie"], batch[
                "n_tokens"
            ], to_binary_array(*control), to_binary_array(*data)

    keyed_df = encoded_df.selectExpr(
        "*", f"{_NULLS_LAST} AS place", f"crc32(ids) / {2**32} AS tie"
    )
    return map_batches(
        keyed_df,
        pack_partition,
        "shard int, doc_id long, tie double, n_tokens long, control binary, data binary",
    )


def _token_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slice_batch(batch, batch["n_tokens"].to_numpy(), _SLICE_TOKENS)


def _write_shard(
    batches: Iterator[pa.RecordBatch], streams_uri: str
) -> Iterator[Columns]:
    """Write a partition's documents to new control and data streams, and yield their index rows."""
    fs, path = file_system(streams_uri)
    fs.create_dir(path)
    name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}"
    tokens_written = 0
    with (
        fs.open_output_stream(f"{path}/{name}.control") as control_file,
        fs.open_output_stream(f"{path}/{name}.data") as data_file,
    ):
        for batch in batches:
            control, control_offsets = from_binary_array(batch["control"])
            data, data_offsets = from_binary_array(batch["data"])
            token_offsets = tokens_written + lengths_to_offsets(
                batch["n_tokens"].to_numpy()
            )
            file_offsets = (
                control_file.tell() + control_offsets[:-1],
                data_file.tell() + data_offsets[:-1],
            )
            control_file.write(control)
            data_file.write(data)
            tokens_written = token_offsets[-1]
            shard_names = pa.repeat(name, len(batch))
            yield batch["doc_id"], shard_names, batch["n_tokens"], token_offsets[
                :-1
            ], *file_offsets, np.diff(data_offsets)


def _split_contiguous_runs(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index rows into runs that each cover a contiguous byte range in one shard."""
    offsets = index["data_offset"].to_numpy()
    sizes = index["data_bytes"].to_numpy()
    shard_changed = pc.not_equal(index["name"][1:], index["name"][:-1]).to_numpy(
        zero_copy_only=False
    )
    split_points = (
        np.flatnonzero(shard_changed | (offsets[1:] != offsets[:-1] + sizes[:-1])) + 1
    )
    for start, end in zip([0, *split_points], [*split_points, len(index)]):
        yield index.slice(start, end - start)


def _read_documents(
    run: pa.RecordBatch, streams_uri: str, rank_to_id: np.ndarray
) -> Iterator[Columns]:
    fs, path = file_system(streams_uri)
    (first_row,) = run.slice(0, 1).to_pylist()
    with (
        fs.open_input_file(f"{path}/{first_row['name']}.control") as control_file,
        fs.open_input_file(f"{path}/{first_row['name']}.data") as data_file,
    ):
        control_file.seek(first_row["control_offset"])
        data_file.seek(first_row["data_offset"])
        for batch in _token_slices([run]):
            counts = batch["n_tokens"].to_numpy()
            control = np.frombuffer(
                control_file.read(vbyte.control_size(counts).sum()), np.uint8
            )
            data = np.frombuffer(
                data_file.read(batch["data_bytes"].to_numpy().sum()), np.uint8
            )
            ids = rank_to_id.take(vbyte.unpack(control, data, counts))
            starts = first_row["first_token"] + batch["token_offset"].to_numpy()
            yield batch["doc_id"], starts, counts, to_binary_array(
                ids, lengths_to_offsets(counts)
            )
