"""Test substring deduplication against a reference implementation that tracks every sliding window in a set."""

import random

import pytest

from faremill.llm import de_bruijn
from faremill.llm.corpus import KeyedCorpus
from faremill.llm.de_bruijn import find_repeated_paths
from faremill.llm.substring_dedup import find_repeats, remove_repeats, verify_windows
from tests.llm.corpora import (
    WORD_PATTERN,
    assert_columns_preserved,
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    collect_sorted,
    generate_text,
)


def find_duplicate_window_starts(
    rows: list[tuple], window_size: int
) -> dict[tuple, list[int]]:
    """Map each distinct row to the start offsets of its windows that duplicate an earlier window."""
    seen, duplicate_starts = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words, duplicate_starts[row] = WORD_PATTERN.findall(row[1] or ""), []
        for start in range(len(words) - window_size + 1):
            passage = " ".join(words[start : start + window_size])
            if passage in seen:
                duplicate_starts[row].append(start)
            seen.add(passage)
    return duplicate_starts


def test_removes_exactly_the_words_in_duplicate_windows(spark):
    passage = generate_text(20, 60).split()
    long_text = generate_text(0, 100_000).split()
    rows = [
        *make_edge_case_rows(),
        *(
            (
                300 + i,
                f"{generate_text(30 + i, i)} {' '.join(passage[i % 7 :])} {generate_text(90 + i, 5)}",
            )
            for i in range(40)
        ),
        (400, " ".join(passage[:19])),
        (401, "\t\n".join(passage[:20])),
        (402, " ".join(passage).upper()),
        (403, "again " * 500),
        (404, " ".join([generate_text(21, 7)] * 9)),
        (405, " ".join(long_text[65_500:65_600] + long_text[99_000:])),
        (None, generate_text(1, 40)),
    ]
    duplicate_starts = find_duplicate_window_starts(rows, 20)
    expected = []
    for row in rows:
        words, removed_indices = WORD_PATTERN.findall(row[1] or ""), {
            start + offset for start in duplicate_starts[row] for offset in range(20)
        }
        expected.append(
            (
                row[0],
                len(words),
                len(removed_indices),
                [word for i, word in enumerate(words) if i not in removed_indices],
            )
        )

    actual = collect_sorted(
        find_repeats(create_documents_df(spark, rows[::-1])),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
        "spans",
    )
    assert sort_rows(
        (*row[:3], WORD_PATTERN.findall(row[3])) for row in actual
    ) == sort_rows(expected)
    spans = {row[0]: row[4] for row in actual}
    assert (spans[400], spans[403], spans[405]) == (
        [],
        [{"start": 1, "end": 500}],
        [{"start": 0, "end": 1100}],
    )


def test_repeated_path_is_split_where_documents_diverge(spark):
    passage = generate_text(1, 200).split()
    rows = [
        (1, " ".join(["x", *passage])),
        (2, " ".join([*passage[:120], "changed", *passage[121:]])),
    ]
    paths_df = find_repeated_paths(
        KeyedCorpus.of(create_documents_df(spark, rows)).texts(), 20, block_bytes=1
    )
    assert collect_sorted(
        paths_df, "doc", "at", "source_doc", "source_at", "n_edges"
    ) == [(2, 0, 1, 1, 101), (2, 121, 1, 122, 60)]


def test_results_are_exact_with_hash_collisions_and_multi_stage_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(de_bruijn, "BUCKET_BYTES", 100)
    monkeypatch.setattr(de_bruijn, "FAN_OUT", 3)
    rng = random.Random(0)
    rows = [(doc_id, " ".join(rng.choices("abcd", k=30))) for doc_id in range(20)]
    texts_df = KeyedCorpus.of(create_documents_df(spark, rows)).texts()
    verified_df = verify_windows(
        texts_df, find_repeated_paths(texts_df, 4, hash_bits=7, block_bytes=200), 4
    )
    actual = [
        (doc, start + offset)
        for doc, start, n_edges in collect_sorted(verified_df, "doc", "at", "n_edges")
        for offset in range(n_edges)
    ]
    assert sorted(actual) == [
        (row[0], start)
        for row, starts in find_duplicate_window_starts(rows, 4).items()
        for start in starts
    ]


def test_remove_repeats_preserves_whitespace_and_columns_and_drops_fully_duplicated_rows(
    spark,
):
    docs_df = create_documents_df(
        spark,
        [(1, " a b\nc d "), (2, "x\ty a b c z\nw"), (3, "b c  d"), (4, None), (5, "")],
    )
    result_df = remove_repeats(docs_df, window=3)
    assert collect_sorted(result_df, "doc_id", "text") == [
        (1, " a b\nc d "),
        (2, "x\ty z\nw"),
        (4, None),
        (5, ""),
    ]
    assert_columns_preserved(result_df, docs_df)


def test_find_repeats_handles_empty_input_and_rejects_single_word_window(spark):
    assert find_repeats(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        find_repeats(create_documents_df(spark, []), window=1)
