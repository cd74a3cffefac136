"""Tests that compare the executor-side array routines with pure Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faremill.llm import vbyte
from faremill.llm.arrays import HashTable, lengths_to_offsets
from faremill.llm.components import contract_to_stars
from faremill.llm.pieces import pretoken_spans, terms, whole, word_spans
from tests.llm.corpora import WORD_PATTERN

no_deadline = settings(deadline=None, database=None)
texts = st.lists(
    st.text(
        st.sampled_from("aB1., \n\t é€") | st.characters(codec="utf-8"), max_size=30
    ),
    max_size=5,
)
keys = st.integers(0, 2**64 - 1)


def group_by_text(spans) -> list[list[str]]:
    strings = spans.strings().to_pylist()
    return [strings[start:end] for start, end in zip(spans.offsets, spans.offsets[1:])]


@no_deadline
@given(texts)
def test_word_spans_split_on_ascii_whitespace(batch):
    sliced = pa.array(["skipped", *batch], pa.string())[1:]
    assert group_by_text(word_spans(sliced)) == [
        WORD_PATTERN.findall(text) for text in batch
    ]


@no_deadline
@given(texts)
def test_pretokens_concatenate_to_original_text(batch):
    assert (
        list(map("".join, group_by_text(pretoken_spans(pa.array(batch, pa.string())))))
        == batch
    )


def test_terms_split_letters_from_numbers_and_respect_text_boundaries():
    batch = pa.array(["“Pay” $1,250.50—or 5km, 3€ now 1.", "5 é", "7", ".5"])
    expected = [
        ["Pay", "$", "1,250.50", "or", "5", "km", "3", "€", "now", "1"],
        ["5", "é"],
        ["7"],
        ["5"],
    ]
    assert group_by_text(terms(batch)) == expected


def test_span_hashes_match_only_for_equal_strings():
    distinct = [
        char * length + suffix
        for char in "a\0"
        for length in range(1, 70)
        for suffix in ("", "b")
    ]
    hashes = whole(pa.array(distinct + distinct[::-1])).hashes().tolist()
    assert hashes == hashes[::-1]
    assert len(set(hashes)) == len(distinct)


@no_deadline
@given(st.lists(keys, unique=True), st.lists(keys))
def test_hash_table_finds_only_inserted_keys(inserted_keys, other_keys):
    table = HashTable(len(inserted_keys))
    for chunk in np.array_split(np.array(inserted_keys, np.uint64), 2):
        table.add(chunk)
    lookup_keys = inserted_keys + other_keys
    assert table.find(np.array(lookup_keys, np.uint64)).tolist() == [
        inserted_keys.index(k) if k in inserted_keys else -1 for k in lookup_keys
    ]


@no_deadline
@given(
    st.lists(
        st.lists(
            st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
        )
    )
)
def test_vbyte_encoding_is_lossless_and_minimal(docs):
    values = np.array(sum(docs, []), np.uint32)
    counts = np.array(list(map(len, docs)), np.int64)
    (control, _), (data, data_offsets) = vbyte.pack(values, lengths_to_offsets(counts))
    assert vbyte.unpack(control, data, counts).tolist() == values.tolist()
    assert np.diff(data_offsets).tolist() == [
        sum(max(1, -(-n.bit_length() // 8)) for n in doc) for doc in docs
    ]


def test_vbyte_packs_expected_bytes_and_rejects_truncated_data():
    (control, _), (data, _) = vbyte.pack(
        np.array([1, 0x0302, 4, 0x08070605, 0x0B0A09], np.uint32), np.array([0, 5])
    )
    assert (control.tolist(), data.tolist()) == (
        [0b11_00_01_00, 0b10],
        list(range(1, 12)),
    )
    with pytest.raises(ValueError, match="data bytes"):
        vbyte.unpack(control, data[:-1], np.array([5]))


@no_deadline
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_star_contraction_maps_nodes_to_component_minimum(edges):
    components = []
    for edge in edges:
        incident = [component for component in components if component & set(edge)]
        components = [
            *(component for component in components if component not in incident),
            set(edge).union(*incident),
        ]
    stars = contract_to_stars(np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(stars.T.tolist()) == {
        node: min(component)
        for component in components
        for node in component - {min(component)}
    }
