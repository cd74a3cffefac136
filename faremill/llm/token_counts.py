"""Map-side token counting with a two-tier lookup.

A small set of distinct pre-tokens accounts for most of a corpus. The frequent ones are encoded once and broadcast
as a compact hash table. Each Python worker encodes the rest on first use and stores them in a bounded cache.
Pre-tokens are never shuffled.
"""

import os
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from faremill.llm.arrays import (
    HashTable,
    to_list_array,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from faremill.llm.corpus import sample_texts, select_texts
from faremill.llm.pieces import TextSpans, pretoken_spans, whole
from faremill.llm.tasks import (
    Columns,
    CachedBroadcast,
    map_batches,
    map_texts,
    slice_text_batches,
)
from faremill.llm.word_merges import WordMerges

TABLE_SIZE = 65_535
CACHE_SIZE = 2_000_000
SAMPLE_DOCUMENTS = 2_000
_MAX_TABLE_ENTRY_BYTES = 64
_CACHED_IDS_PER_ENTRY = 5
# Covers every kind of boundary that `pretoken_spans` splits on.
_PROBE_TEXT = (
    "It's 12 o'clock,  they said.\n\nThen: nothing!\nÉtude no. 3?! \n (the end)"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = TABLE_SIZE,
    cache_size: int = CACHE_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes` and `n_tokens`, using a `tokenizers` file without adding special tokens.

    No truncation or padding is applied, and null or empty texts have zero bytes and tokens. Rows are processed
    independently, so null and duplicate ids pass through. `table_size` and `cache_size` are measured in pre-tokens
    and affect only speed and memory use.
    """
    encoder_bc = broadcast_encoder(docs, tokenizer_path, table_size, cache_size)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            np.diff(from_binary_array(batch["text"])[1]),
            encoder_bc.get().count(batch["text"]),
        )

    return map_texts(
        select_texts(docs), count_batch, "doc_id long, n_bytes long, n_tokens long"
    )


class TwoTierEncoder:
    """A tokenizer wrapper with a static pre-token lookup table and a cache for misses, both keyed by 64-bit hashes.

    Both tiers share one index space. The token ids of entry i are `_ids[_offsets[i]:_offsets[i + 1]]`.
    """

    def __init__(self, tokenizer_json: str, table_pretokens: pa.Array, cache_size: int):
        self._definition = tokenizer_json
        self._cache_size = cache_size
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._merges = WordMerges.of(self._tokenizer)
        self._check_cuts()
        self._table = HashTable.of(whole(table_pretokens).hashes())
        self._ids, self._offsets = self._encode_each(table_pretokens)
        self._cache = HashTable(0)

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        spans = pretoken_spans(texts)
        _, lengths = self._look_up(spans)
        return np.diff(lengths_to_offsets(lengths)[spans.offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        spans = pretoken_spans(texts)
        starts, lengths = self._look_up(spans)
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[spans.offsets],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _check_cuts(self) -> None:
        piecewise_ids, _ = self._encode_each(
            pretoken_spans(pa.array([_PROBE_TEXT])).strings()
        )
        if (
            piecewise_ids.tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "This tokenizer's tokens depend on neighbouring words, so they cannot be looked up."
            )

    def _encode_each(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._merges is None:
            return self._encode_by_library(pretokens)
        use_merges = self._merges.covers(pretokens)
        encodings = self._encode_by_library(
            pretokens.filter(~use_merges)
        ), self._merges.encode(pretokens.filter(use_merges))
        id_lists = pa.concat_arrays(
            [
                to_list_array(ids.astype(np.uint32), offsets)
                for ids, offsets in encodings
            ]
        )
        return from_list_array(
            id_lists.take(np.argsort(np.argsort(use_merges, kind="stable")))
        )

    def _encode_by_library(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pretoken_list = pretokens.to_numpy(zero_copy_only=False).tolist()
        encoded = self._tokenizer.encode(
            pretoken_list, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(pretoken_list)
        )
        return np.array(encoded.ids, np.uint32), lengths_to_offsets(lengths)

    def _look_up(self, spans: TextSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's start offset in `_ids` and its token count, encoding and caching any misses."""
        keys = spans.hashes()
        entries = self._table.find(keys)
        table_misses = np.flatnonzero(entries < 0)
        self._make_room(len(table_misses))
        cache_entries = self._cache.find(keys[table_misses])
        cache_misses = table_misses[cache_entries < 0]
        if len(cache_misses):
            unique_misses = np.sort(
                cache_misses[np.unique(keys[cache_misses], return_index=True)[1]]
            )
            self._remember(
                keys[unique_misses], *self._encode_each(spans.strings(unique_misses))
            )
            cache_entries[cache_entries < 0] = self._cache.find(keys[cache_misses])
        entries[table_misses] = self._table.size + cache_entries
        starts = self._offsets[entries]
        return starts, self._offsets[entries + 1] - starts

    def _make_room(self, n_entries: int) -> None:
        """Reset the cache if it cannot fit `n_entries` more entries or has exceeded its token id limit."""
        n_cached_ids = (
            self._offsets[self._table.size + self._cache.size]
            - self._offsets[self._table.size]
        )
        if (
            self._cache.size + n_entries > self._cache.capacity
            or n_cached_ids > _CACHED_IDS_PER_ENTRY * self._cache_size
        ):
            self._cache = HashTable(max(self._cache_size, n_entries))
            self._offsets = np.pad(
                self._offsets[: self._table.size + 1], (0, self._cache.capacity)
            )

    def _remember(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        next_entry = self._table.size + self._cache.size
        start = self._offsets[next_entry]
        if start + len(ids) >= len(self._ids):
            self._ids = np.pad(self._ids[:start], (0, start // 2 + len(ids) + 1))
        self._ids[start : start + len(ids)] = ids
        self._offsets[next_entry : next_entry + len(offsets)] = start + offsets
        self._cache.add(keys)


def broadcast_encoder(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = TABLE_SIZE,
    cache_size: int = CACHE_SIZE,
) -> CachedBroadcast:
    """Broadcast a `TwoTierEncoder` with a lookup table built from `docs`. Executors do not need the tokenizer file."""
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    return CachedBroadcast(
        docs.sparkSession,
        TwoTierEncoder(
            tokenizer_json, frequent_pretokens(docs, table_size), cache_size
        ),
    )


def frequent_pretokens(docs: DataFrame, limit: int) -> pa.Array:
    """Return up to `limit` short pre-tokens that recur in a random sample of about `SAMPLE_DOCUMENTS` documents.

    Sampling only affects which tier serves a pre-token, never its token ids.
    """

    def find_most_common(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = Counter()
        for batch in slice_text_batches(batches, 4 * 2**20):
            spans = pretoken_spans(batch["text"])
            short_pretokens = spans.strings(
                spans.ends - spans.starts <= _MAX_TABLE_ENTRY_BYTES
            )
            distinct_pretokens, batch_counts = short_pretokens.value_counts().flatten()
            counts.update(
                dict(zip(distinct_pretokens.to_pylist(), batch_counts.to_pylist()))
            )
            if len(counts) > 8 * limit:
                counts = Counter(dict(counts.most_common(4 * limit)))
        yield (
            [pretoken for pretoken, count in counts.most_common(limit) if count > 1],
        )

    sample = sample_texts(docs, SAMPLE_DOCUMENTS).repartition(1)
    return (
        map_batches(sample, find_most_common, "pretoken string")
        .toArrow()["pretoken"]
        .combine_chunks()
    )
