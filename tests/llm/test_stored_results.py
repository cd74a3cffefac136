"""Test queries with exact results against pure Python and the tokenizer libraries, using all stored documents."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from faremill.llm import queries
from faremill.llm.byte_bpe import SPLIT_PATTERN, Vocabulary
from tests.llm.corpora import WORD_PATTERN, sort_rows, collect_sorted
from tests.llm.test_quality import BASE_COLUMNS, reference_counts
from tests.llm.test_simhash import cluster_by_hamming_distance, reference_fingerprint
from tests.llm.test_substring_dedup import find_duplicate_window_starts


@pytest.fixture(scope="module")
def texts(medium_dir) -> dict[int, str]:
    """Return document texts keyed by `doc_id`, in ascending ID order."""
    rows = (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def word_ids(texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assert_leading_columns(
    result_df, column_types: dict[str, str], expected: list[tuple]
) -> None:
    """Assert that the schema starts with `doc_id` and `column_types`, and that those columns hold the expected rows."""
    assert result_df.dtypes[: len(column_types) + 1] == [
        ("doc_id", "bigint"),
        *column_types.items(),
    ]
    assert collect_sorted(result_df, "doc_id", *column_types) == sort_rows(expected)


def test_token_counts(spark, medium_dir, texts, word_ids):
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 2048)
        for doc_id, ids in word_ids.items()
    ]
    column_types = {"n_bytes": "bigint", "n_tokens": "bigint", "over_limit": "boolean"}
    assert_leading_columns(
        queries.token_counts(spark, medium_dir), column_types, expected
    )


def test_byte_bpe_round_trip(spark, medium_dir, texts):
    ranks = Vocabulary.read(queries.get_tokenizer_path("byte_bpe_50k.tiktoken")).ids
    reference_encoding = tiktoken.Encoding(
        "bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = {
        doc_id: reference_encoding.encode_ordinary(text)
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in encoded.items()
    ]
    column_types = {
        "n_tokens": "bigint",
        "ids_sha256": "string",
        "decoded_sha256": "string",
    }
    assert_leading_columns(
        queries.byte_bpe_round_trip(spark, medium_dir), column_types, expected
    )


def test_token_files_round_trip(spark, medium_dir, word_ids):
    ids_with_eos = [np.array([*ids, 2], "<u4") for ids in word_ids.values()]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids.tobytes()))
        for doc_id, offset, ids in zip(word_ids, offsets, ids_with_eos)
    ]
    column_types = dict.fromkeys(("start", "n_tokens", "ids_crc32"), "bigint")
    assert_leading_columns(
        queries.token_files_round_trip(spark, medium_dir), column_types, expected
    )


def test_repeated_passages(spark, medium_dir, texts):
    expected = []
    for (doc_id, text), starts in find_duplicate_window_starts(
        list(texts.items()), 20
    ).items():
        words, removed_indices = WORD_PATTERN.findall(text), {
            start + offset for start in starts for offset in range(20)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected.append(
            (doc_id, len(words), len(removed_indices), sha256(deduplicated_text))
        )
    column_types = {"n_words": "bigint", "n_removed": "bigint", "kept_sha256": "string"}
    assert_leading_columns(
        queries.repeated_passages(spark, medium_dir), column_types, expected
    )


def test_quality_verdicts(spark, medium_dir, texts):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    column_types = {**dict.fromkeys(BASE_COLUMNS, "bigint"), "base_failed": "boolean"}
    assert_leading_columns(
        verdicts_df,
        column_types,
        [(doc_id, *reference_counts(text)) for doc_id, text in texts.items()],
    )
    assert set(collect_sorted(verdicts_df, "base_failed", "kept")) == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_simhash_groups(spark, medium_dir, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = cluster_by_hamming_distance(fingerprints.values(), 3)
    min_id_by_group = {
        groups[value]: doc_id for doc_id, value in reversed(fingerprints.items())
    }
    expected = [
        (doc_id, f"{value % 2**64:016x}", min_id_by_group[groups[value]])
        for doc_id, value in fingerprints.items()
    ]
    column_types = {"fingerprint": "string", "component_id": "bigint"}
    assert_leading_columns(
        queries.simhash_groups(spark, medium_dir), column_types, expected
    )


def test_benchmark_contamination(spark, medium_dir, texts):
    def normalize_text(text: str) -> str:
        return "".join(filter(str.isalnum, text.casefold()))

    benchmark_items = list(
        map(
            normalize_text,
            pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    normalized_texts = {doc_id: normalize_text(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, any(item in text for item in benchmark_items))
        for doc_id, text in normalized_texts.items()
    ]
    assert_leading_columns(
        queries.benchmark_contamination(spark, medium_dir),
        {"contaminated": "boolean"},
        expected,
    )
