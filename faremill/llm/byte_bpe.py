"""Byte-level BPE encoding and decoding as Spark expressions.

Higher-order functions apply merges in rank order to the bytes of each distinct word, looking up ranks in a literal
map. Frequent words are encoded once into a lookup table that every worker reads. Each block of documents then
collects its remaining distinct words and encodes them within its partition, so documents are never shuffled.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.llm.arrays import (
    HashTable,
    to_list_array,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from faremill.llm.corpus import sample_texts, stage_to_parquet, select_texts
from faremill.llm.expressions import let, literal
from faremill.llm.pieces import pretoken_spans, whole
from faremill.llm.tasks import Columns, CachedBroadcast, file_system, map_texts

# Pre-tokenization pattern for byte-level vocabularies. Each resulting word is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TABLE_SIZE = 1_000_000
SAMPLE_DOCUMENTS = 30_000
_MAX_TABLE_ENTRY_BYTES = 32
_COUNT_SLICE_BYTES = 4 * 2**20
# A document alternates between runs of precomputed token IDs and rare pre-tokens, which are lists of byte arrays.
_BLOCK_SCHEMA = """
    rare array<array<array<smallint>>>,
    documents array<struct<doc_id: long, known_runs: array<array<int>>, rare_nos: array<int>>>
"""
_LONG_WORD_BYTES = 256
_BUCKET_STRIDE = 1021
# During merging, each token is packed into a long: its ID in the low bits, and the rank of its merge with the
# next token in the high bits.
_ID_BITS = 24
_ID_MASK = 2**_ID_BITS - 1
_NO_MERGE = _ID_MASK << _ID_BITS


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to IDs for a trained BPE model. A token's ID is also its merge rank."""

    ids: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a rank file with a base64 byte string and its rank on each line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError(f"{path} lacks a token for some single byte.")
        return cls(ids)

    @cached_property
    def spare_id(self) -> int:
        """A sentinel greater than every token ID. All its bits are set, so it also serves as a bitmask."""
        return 2 ** (max(self.ids.values()) + 1).bit_length() - 1

    @cached_property
    def joinable(self) -> np.ndarray:
        """A boolean matrix of the byte pairs that are adjacent in some token. Other pairs can never be merged."""
        table = np.zeros((256, 256), bool)
        for pair in {pair for token in self.ids for pair in pairwise(token)}:
            table[pair] = True
        return table

    def rank_map(self, spark: SparkSession) -> Column:
        """Build a constant lookup of the ranks of all mergeable token pairs, for use with `pair`.

        Spark map lookups are linear scans, so the map is bucketed into an array of small maps. There are more
        buckets than IDs, so the right token is a unique key within a bucket. The literal is wrapped in a scalar
        subquery because inlining it would add megabytes to every printed or retained plan description.
        """
        left, right, rank = np.fromiter(self._merges(), (np.int64, 3)).T
        buckets = (left + right * _BUCKET_STRIDE) & self.spare_id
        order = np.argsort(buckets)
        offsets = lengths_to_offsets(
            np.bincount(buckets, minlength=self.spare_id + 1)
        ).astype(np.int32)
        maps = pa.MapArray.from_arrays(offsets, right[order], rank[order] << _ID_BITS)
        return spark.createDataFrame(
            pa.table({"ranks": to_list_array(maps, [0, len(maps)])})
        ).scalar()

    def _merges(self) -> Iterator[tuple[int, int, int]]:
        for token, rank in self.ids.items():
            for split_index in range(1, len(token)):
                if token[:split_index] in self.ids and token[split_index:] in self.ids:
                    yield self.ids[token[:split_index]], self.ids[
                        token[split_index:]
                    ], rank

    def pair(self, rank_map: Column, left: Column, right: Column) -> Column:
        """Pack the pair's merge rank (high bits) and the left token ID (low bits) into a long."""
        bucket = rank_map[(left + right * _BUCKET_STRIDE).bitwiseAND(self.spare_id)]
        return F.coalesce(bucket[right], F.lit(_NO_MERGE)).bitwiseOR(left)


@dataclass(frozen=True)
class _PrecomputedTable:
    """A Parquet-backed lookup table of `size` pre-tokens, with hashes in `doc_id` and token IDs in `ids`."""

    files: Sequence[str] = ()
    size: int = 0

    @cached_property
    def lookup(self) -> tuple[HashTable, np.ndarray, np.ndarray]:
        """The hash-to-index table, the flattened token IDs, and each pre-token's offset into them.

        The table is loaded in batches because inserting all keys at once needs several times its size in memory.
        """
        table = HashTable(self.size)
        ids = [np.empty(0, np.uint8)]
        offsets = np.zeros(self.size + 1, np.int32)
        for batch in self._batches():
            batch_ids, batch_offsets = from_list_array(batch["ids"])
            ids.append(batch_ids.astype(np.min_scalar_type(batch_ids.max(initial=0))))
            offsets[table.size : table.size + len(batch_offsets)] = (
                offsets[table.size] + batch_offsets
            )
            table.add(batch["doc_id"].to_numpy().view(np.uint64))
        return table, np.concatenate(ids), offsets

    def _batches(self) -> Iterator[pa.RecordBatch]:
        for fs, path in map(file_system, self.files):
            with pq.ParquetFile(path, filesystem=fs) as file:
                yield from file.iter_batches(use_threads=False)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, table_size: int = TABLE_SIZE
) -> DataFrame:
    """Tokenize each row and return its `doc_id` and `ids`. Special-token strings are treated as ordinary text.

    Null or empty text produces no tokens. Rows are encoded independently, so null and duplicate document IDs pass
    through. Up to `table_size` of the most frequent short pre-tokens in a sample are encoded in advance, which only
    affects speed and memory usage.
    """
    precomputed_df = stage_to_parquet(
        _encode_with_table(
            _frequent_pretokens(docs, table_size), _PrecomputedTable(), vocabulary
        ),
        "folded-words",
    )
    return _encode_with_table(
        select_texts(docs),
        _PrecomputedTable(precomputed_df.inputFiles(), precomputed_df.count()),
        vocabulary,
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to bytes. A null array yields null, and an out-of-range ID raises an error."""
    base64_by_id = {
        token_id: base64.b64encode(token).decode()
        for token, token_id in vocabulary.ids.items()
    }
    # `array_join` only accepts string arrays. The casts leave the underlying bytes unchanged.
    tokens = literal(
        [base64_by_id.get(token_id) for token_id in range(max(base64_by_id) + 1)],
        "array<binary>",
    ).cast("array<string>")
    return F.array_join(F.transform(ids, lambda token_id: tokens[token_id]), "").cast(
        "binary"
    )


def _frequent_pretokens(docs: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent short pre-tokens in a sample as documents, with their hashes as `doc_id`."""

    def count_pretokens(batch: pa.RecordBatch) -> Columns:
        spans = pretoken_spans(batch["text"])
        pretokens, counts = (
            spans.strings(spans.ends - spans.starts <= _MAX_TABLE_ENTRY_BYTES)
            .value_counts()
            .flatten()
        )
        return whole(pretokens).hashes().view(np.int64), pretokens, counts

    sample_df = sample_texts(docs, SAMPLE_DOCUMENTS)
    counts_df = map_texts(
        sample_df,
        count_pretokens,
        "doc_id long, text string, times long",
        _COUNT_SLICE_BYTES,
    )
    frequent_df = (
        counts_df.groupBy("doc_id", "text")
        .agg(F.sum("times").alias("times"))
        .orderBy(F.desc("times"))
        .limit(limit)
    )
    return frequent_df.drop("times").repartition("doc_id")


def _encode_with_table(
    texts_df: DataFrame, table: _PrecomputedTable, vocabulary: Vocabulary
) -> DataFrame:
    broadcast_table = CachedBroadcast(texts_df.sparkSession, table)
    joinable = vocabulary.joinable
    blocks_df = map_texts(
        texts_df,
        lambda batch: _build_block(batch, joinable, *broadcast_table.get().lookup),
        _BLOCK_SCHEMA,
    )
    byte_ids = literal(
        [vocabulary.ids[bytes([byte])] for byte in range(256)], "array<long>"
    )

    def encode_rare_pretokens(rank_map: Column) -> Column:
        def encode_word(word: Column) -> Column:
            tokens = F.transform(word, lambda byte: byte_ids[byte])
            short_word_ids = F.when(
                F.size(word) < _LONG_WORD_BYTES,
                _merge_pairs_sequentially(tokens, rank_map, vocabulary),
            )
            return short_word_ids.otherwise(
                _merge_pairs_by_rank(tokens, rank_map, vocabulary)
            )

        return F.transform(
            "rare",
            lambda words: F.flatten(F.transform(words, encode_word)).cast("array<int>"),
        )

    def assemble_document(rare_ids: Column, document: Column) -> Column:
        def append_rare_ids(run: Column, rare_index: Column) -> Column:
            return F.coalesce(F.concat(run, rare_ids[rare_index]), run)

        ids = F.flatten(
            F.zip_with(document["known_runs"], document["rare_nos"], append_rare_ids)
        )
        return F.struct(document["doc_id"].alias("doc_id"), ids.alias("ids"))

    def assemble_documents(rare_ids: Column) -> Column:
        return F.transform(
            "documents", lambda document: assemble_document(rare_ids, document)
        )

    with_ranks_df = blocks_df.withColumn(
        "rank_map", vocabulary.rank_map(texts_df.sparkSession)
    )
    return with_ranks_df.select(
        F.inline(let(let(F.col("rank_map"), encode_rare_pretokens), assemble_documents))
    )


def _build_block(
    batch: pa.RecordBatch,
    joinable: np.ndarray,
    table: HashTable,
    ids: np.ndarray,
    offsets: np.ndarray,
) -> Columns:
    """Build one row containing a batch's documents and their distinct pre-tokens missing from the lookup table."""
    spans = pretoken_spans(batch["text"])
    table_indices = table.find(spans.hashes())
    miss_indices = np.flatnonzero(table_indices < 0)
    rare_pretokens = spans.strings(miss_indices).dictionary_encode()
    rare_words = _split_to_byte_arrays(rare_pretokens.dictionary, joinable)

    starts = offsets[table_indices]
    lengths = np.where(table_indices < 0, 0, offsets[table_indices + 1] - starts)
    known_runs = to_list_array(
        ids[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[np.sort(np.append(spans.offsets, miss_indices))],
    )
    rare_offsets = np.searchsorted(miss_indices, spans.offsets)
    run_offsets = rare_offsets + np.arange(len(batch) + 1)
    fields = (
        batch["doc_id"],
        to_list_array(known_runs, run_offsets),
        to_list_array(rare_pretokens.indices, rare_offsets),
    )
    documents = pa.StructArray.from_arrays(fields, ["doc_id", "known_runs", "rare_nos"])
    return to_list_array(rare_words, [0, len(rare_words)]), to_list_array(
        documents, [0, len(documents)]
    )


def _split_to_byte_arrays(texts: pa.Array, joinable: np.ndarray) -> pa.ListArray:
    """Split each text into per-word byte arrays, also splitting at unmergeable byte pairs to shorten long words."""
    words = list(
        map(regex.compile(SPLIT_PATTERN).findall, texts.to_numpy(zero_copy_only=False))
    )
    data, word_offsets = from_binary_array(
        pa.array(list(chain.from_iterable(words)), pa.string())
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~joinable[data[:-1], data[1:]]
    is_boundary[word_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        to_list_array(data, boundaries),
        np.searchsorted(
            boundaries, word_offsets[lengths_to_offsets(list(map(len, words)))]
        ),
    )


def _merge_pairs_sequentially(
    tokens: Column, rank_map: Column, vocabulary: Vocabulary
) -> Column:
    """Apply the leftmost lowest-rank merge until none remain. Each step looks up only the two pairs that change."""
    sentinel = F.array(F.lit(vocabulary.spare_id).cast("long"))

    def merge_at(packed: Column, index: Column) -> Column:
        prev_id = packed[index - 1].bitwiseAND(_ID_MASK)
        next_id = packed[index + 2].bitwiseAND(_ID_MASK)
        merged_id = F.shiftright(packed[index], _ID_BITS)
        updated_pairs = F.array(
            vocabulary.pair(rank_map, prev_id, merged_id),
            vocabulary.pair(rank_map, merged_id, next_id),
        )
        merged = F.concat(
            F.slice(packed, 1, index - 1),
            updated_pairs,
            F.slice(packed, index + 3, _LONG_WORD_BYTES),
        )
        return F.when(packed[index] < _NO_MERGE, merged).otherwise(packed)

    def merge_step(packed: Column, _: Column) -> Column:
        return let(
            (F.array_position(packed, F.array_min(packed)) - 1).cast("int"),
            lambda index: merge_at(packed, index),
        )

    def unpack_ids(packed: Column) -> Column:
        return F.transform(
            F.slice(packed, 2, F.size(packed) - 2),
            lambda token: token.bitwiseAND(_ID_MASK),
        )

    def apply_merges(ids: Column) -> Column:
        return F.aggregate(
            ids,
            _with_merge_ranks(F.concat(sentinel, ids, sentinel), rank_map, vocabulary),
            merge_step,
            unpack_ids,
        )

    return let(tokens, apply_merges)


def _merge_pairs_by_rank(
    tokens: Column, rank_map: Column, vocabulary: Vocabulary
) -> Column:
    """Apply all lowest-rank merges in each step, so the number of merge steps does not grow with word length."""

    def make_state(ids: Column, done: bool) -> Column:
        return F.struct(ids.alias("ids"), F.lit(done).alias("done"))

    def merge_all(ids: Column, packed: Column, best_pair: Column) -> Column:
        # L and R mark the left and right tokens of a merge. Replacing left to right resolves overlapping pairs.
        candidates = F.array_join(
            F.transform(
                packed, lambda token: F.when(token == best_pair, "x").otherwise("-")
            ),
            "",
        )
        markers = F.split(F.regexp_replace(candidates, "x.", "LR"), "")
        merged_id = F.shiftright(best_pair, _ID_BITS)
        merged = F.zip_with(
            ids,
            markers,
            lambda token, marker: F.when(marker == "L", merged_id).when(
                marker == "-", token
            ),
        )
        return F.when(
            best_pair < _NO_MERGE, make_state(F.array_compact(merged), False)
        ).otherwise(make_state(ids, True))

    def merge_step(state: Column, _: Column) -> Column:
        ids = state["ids"]
        pairs = _with_merge_ranks(ids, rank_map, vocabulary)
        next_state = let(
            pairs,
            lambda packed: let(
                F.array_min(packed), lambda best_pair: merge_all(ids, packed, best_pair)
            ),
        )
        return F.when(state["done"], state).otherwise(next_state)

    return let(
        tokens,
        lambda ids: F.aggregate(
            ids, make_state(ids, False), merge_step, lambda state: state["ids"]
        ),
    )


def _with_merge_ranks(
    tokens: Column, rank_map: Column, vocabulary: Vocabulary
) -> Column:
    def pack_ranks(ids: Column) -> Column:
        return F.zip_with(
            ids,
            F.slice(ids, 2, F.size(ids)),
            lambda left, right: vocabulary.pair(rank_map, left, right),
        )

    return let(tokens, pack_ranks)
