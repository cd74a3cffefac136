"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from faremill.llm.components import find_connected_components
from faremill.llm.popcount_grid import AXES, grid_masks, find_spanning_links
from faremill.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from faremill.session import overriding
from faremill.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    collect_sorted,
    generate_text,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    bits = "".join(
        f"{xxh64_intdigest(b' '.join(words[start : start + shingle_size]), 42):064b}"
        for start in starts
    )
    return to_signed_int64(
        int(
            "".join(
                "01"[2 * bits[bit_index::64].count("1") > len(starts)]
                for bit_index in range(64)
            ),
            2,
        )
    )


def groups_of(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        components.update(
            dict.fromkeys(merged := components[left] | components[right], merged)
        )
    return components


def cluster_by_hamming_distance(
    fingerprints, max_distance: int
) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return groups_of(
        fingerprints,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
        ),
    )


@pytest.mark.parametrize("width", [1, 3, 5])
@pytest.mark.parametrize("batch", [EDGE_CASE_TEXTS[1:], [""], []])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(batch, width):
    actual = compute_fingerprints(pa.array(batch, pa.string()), width)
    assert actual.tolist() == [reference_fingerprint(text, width) for text in batch]


def test_groups_match_brute_force_connected_components(spark):
    base_words = generate_text(9, 400).split()
    edited_rows = [
        (
            500 - i,
            " ".join([*base_words[: 9 * i], f"edit{i}", *base_words[9 * i + 1 :]]),
        )
        for i in range(40)
    ]
    rows = [
        *make_edge_case_rows(),
        *edited_rows,
        *((600 + i, generate_text(10, 30)) for i in range(50)),
        (700, generate_text(10, 30).upper()),
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = cluster_by_hamming_distance(
        [fingerprint for _, fingerprint in fingerprints], 3
    )
    expected = []
    assert max(map(len, groups.values())) > 5
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in fingerprints
            if other_fingerprint in groups[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                fingerprint,
                min(
                    (member_id for member_id in member_ids if member_id is not None),
                    default=None,
                ),
                len(member_ids),
            )
        )

    result_df = find_near_duplicate_groups(create_documents_df(spark, rows))
    assert collect_sorted(
        result_df, "doc_id", "fingerprint", "component_id", "component_size"
    ) == sort_rows(expected)


@pytest.mark.parametrize("distance", [1, 3])
def test_tiling_dense_cells_preserves_connectivity(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(400)
    )
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    edges_df = find_spanning_links(
        create_small_df(
            spark, [(value,) for value in fingerprints], "fingerprint long"
        ),
        distance,
        8,
    )
    assert groups_of(
        fingerprints, collect_sorted(edges_df, "node", "parent")
    ) == cluster_by_hamming_distance(fingerprints, distance)


@pytest.mark.parametrize("points", [0, 10**5, 10**8, 10**11])
def test_every_axis_triple_is_excluded_by_some_mask_and_cell_size_is_bounded(points):
    masks = grid_masks(points, 3)
    for axes in combinations(range(AXES), 3):
        assert any(not mask & sum(0b11 << 2 * axis for axis in axes) for mask in masks)
    assert all(
        points * (3 / 8) ** ((mask % 2**64).bit_count() / 2) < 1000 for mask in masks
    )


def test_chain_spanning_multiple_batches_forms_one_component(spark):
    nodes = random.Random(0).sample(range(1000), 120)
    edges_df = create_small_df(
        spark, [*zip(nodes, nodes[1:]), (2001, 2000)], "node long, parent long"
    )
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 30}):
        roots = dict(
            collect_sorted(
                find_connected_components(edges_df, links_at_once=30), "node", "root"
            )
        )
    assert roots == {**dict.fromkeys(sorted(nodes)[1:], min(nodes)), 2001: 2000}


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    docs_df = create_documents_df(
        spark,
        [
            (7, text),
            (3, text.upper()),
            (None, text),
            (5, other_text),
            (5, other_text),
            (9, None),
            (8, " "),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (3, text.upper()),
        (5, other_text),
        (8, " "),
    ]
    assert_columns_preserved(deduplicated_df, docs_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
