"""Test token counts, token files and byte-level BPE against the reference tokenizer libraries."""

import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from faremill.llm import byte_bpe
from faremill.llm.pieces import pretoken_spans
from faremill.llm.queries import BYTE_RANKS, WORD_TOKENIZER, get_tokenizer_path
from faremill.llm.token_counts import TwoTierEncoder, count_tokens
from faremill.llm.token_files import read_token_files, write_token_files
from faremill.llm.word_merges import WordMerges
from faremill.sources.tables import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    collect_sorted,
    generate_text,
)

FRAGMENTS = [*"aeinrstEI.,!' \n\t1éßñİΣж  ́\x1f\x85", "'ll", " the", "<|endoftext|>"]
texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(get_tokenizer_path(BYTE_RANKS))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_two_tier_encoder_matches_reference_when_cache_overflows(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TwoTierEncoder(tokenizer_json, pa.array([" the", ".", " a"]), 50)

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(texts, max_size=4))
    def assert_matches_reference(batch):
        expected = [reference_token_ids(reference_tokenizer, text) for text in batch]
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected
        assert encoder.count(pa.array(batch, pa.string())).tolist() == list(
            map(len, expected)
        )

    assert_matches_reference()


def test_fast_path_matches_reference_for_all_supported_letters(tokenizer):
    characters = pa.array(map(chr, range(1, 0x600)))
    letters = characters.filter(WordMerges.covers(characters)).to_pylist()
    rng = random.Random(0)
    words = [
        *letters,
        *(
            "".join(rng.choices(letters[: rng.choice((5, 52, 999))], k=9))
            for _ in range(3000)
        ),
    ]
    ids, offsets = WordMerges.of(tokenizer).encode(pa.array(words))
    assert [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(tokenizer, word) for word in words
    ]


def test_rejects_context_dependent_tokenizer():
    prefix_space_tokenizer = Tokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.json")
    )
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    with pytest.raises(ValueError, match="neighbouring words"):
        TwoTierEncoder(prefix_space_tokenizer.to_str(), pa.array([], pa.string()), 10)


def test_token_counts_match_reference(spark, tokenizer):
    counts_df = count_tokens(
        create_documents_df(spark, make_edge_case_rows()),
        get_tokenizer_path(WORD_TOKENIZER),
        table_size=100,
    )
    expected = (
        (doc_id, len((text or "").encode()), len(reference_token_ids(tokenizer, text)))
        for doc_id, text in make_edge_case_rows()
    )
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        expected
    )
    assert (
        "hashpartitioning"
        not in counts_df._jdf.queryExecution().executedPlan().toString()
    )


def test_token_files_round_trip_all_rows_in_doc_id_order(spark, tokenizer, tmp_path):
    output_dir = tmp_path / "token files"
    docs_df = create_documents_df(spark, make_edge_case_rows()[::-1])
    write_token_files(
        docs_df,
        get_tokenizer_path(WORD_TOKENIZER),
        str(output_dir),
        end_id=2,
        shard_tokens=50_000,
    )
    stored_rows = (
        read_token_files(spark, str(output_dir)).toArrow().sort_by("start").to_pylist()
    )

    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in stored_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, [*reference_token_ids(tokenizer, text), 2])
        for doc_id, text in make_edge_case_rows()
    )
    assert [doc_id for doc_id, _ in actual] == sorted(
        (doc_id for doc_id, _ in actual),
        key=lambda doc_id: (doc_id is None, doc_id or 0),
    )
    assert [row["start"] for row in stored_rows] == np.cumsum(
        [0, *(len(ids) for _, ids in actual[:-1])]
    ).tolist()

    frequencies = (
        spark.read.parquet(f"{output_dir}/ranking")
        .toArrow()
        .sort_by("rank")["frequency"]
        .to_numpy()
    )
    assert (np.diff(frequencies) <= 0).all()
    shard_sizes = [path.stat().st_size for path in output_dir.glob("streams/*.data")]
    assert len(shard_sizes) > 1
    assert sum(shard_sizes) == frequencies[:256].sum() + 2 * frequencies[256:].sum()
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, get_tokenizer_path(WORD_TOKENIZER), str(output_dir), end_id=2
        )


def test_rows_with_same_doc_id_are_balanced_across_shards(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(7, generate_text(seed, 20)) for seed in range(400)]
    )
    write_token_files(
        docs_df,
        get_tokenizer_path(WORD_TOKENIZER),
        str(tmp_path),
        end_id=2,
        shard_tokens=3000,
    )
    shard_sizes = [path.stat().st_size for path in tmp_path.glob("streams/*.data")]
    assert len(shard_sizes) >= 4 and max(shard_sizes) < 2 * min(shard_sizes)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(texts, max_size=4))
@example(["gap at the end \n\n", "next text"])
def test_pretoken_boundaries_align_with_split_pattern(batch):
    split = regex.compile(byte_bpe.SPLIT_PATTERN).findall
    spans = pretoken_spans(pa.array(batch, pa.string()))
    assert sum(map(split, spans.strings().to_pylist()), []) == sum(
        map(split, batch), []
    )


def test_byte_bpe_matches_tiktoken_and_round_trips(spark, vocabulary):
    ranks = vocabulary.ids
    reference_encoding = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    long_words = (
        "".join(random.Random(length).choices("acgtes", k=length))
        for length in (254, 255, 256, 2000)
    )
    random_letters = "".join(random.Random(0).choices(string.ascii_letters, k=50_000))
    rows = [*make_edge_case_rows(), (200, " ".join(long_words)), (201, random_letters)]
    encoded_df = byte_bpe.encode(
        create_documents_df(spark, rows), vocabulary, table_size=300
    )
    actual = collect_sorted(
        encoded_df.withColumn("decoded", byte_bpe.decode("ids", vocabulary)),
        "doc_id",
        "ids",
        "decoded",
    )
    assert actual == sort_rows(
        (doc_id, reference_encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )
    assert len(encoded_df._jdf.queryExecution().executedPlan().toString()) < 50_000


def test_decode_preserves_incomplete_utf8_sequences(spark, vocabulary):
    ids_df = create_small_df(
        spark,
        [([vocabulary.ids[b"\xe2"], vocabulary.ids[b"a"]],), (None,)],
        "ids array<int>",
    )
    assert collect_sorted(
        ids_df.select(byte_bpe.decode("ids", vocabulary).alias("bytes")), "bytes"
    ) == [(None,), (b"\xe2a",)]


def test_empty_input_returns_no_tokens(spark, vocabulary, tmp_path):
    docs_df = create_documents_df(spark, [])
    write_token_files(
        docs_df, get_tokenizer_path(WORD_TOKENIZER), str(tmp_path), end_id=2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert count_tokens(docs_df, get_tokenizer_path(WORD_TOKENIZER)).collect() == []
    assert byte_bpe.encode(docs_df, vocabulary).collect() == []
