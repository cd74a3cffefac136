"""Integration tests for the corpus queries and pipeline on stored tables."""

import hashlib
import zlib

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from faremill.llm import cli, queries
from faremill.llm.cli import QUERIES
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
)


def get_holdout_predictions(
    scores, data_dir: str, holdout_fold: int, num_folds: int, threshold: float
) -> pd.DataFrame:
    """Validate the scores and return the holdout predictions joined with their labels."""
    scores = scores.toArrow().to_pandas()
    assert len(scores) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % num_folds == holdout_fold
        for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= threshold)).all()
    return scores[scores.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )


def compute_per_class_recall(predictions: pd.DataFrame, label_col: str) -> list[float]:
    """Return the recall for class 0 and class 1."""
    return (
        (predictions.predicted == predictions[label_col])
        .groupby(predictions[label_col])
        .mean()
        .tolist()
    )


def test_quality_classifier_recall_on_holdout_set(spark, large_dir):
    predictions = get_holdout_predictions(
        queries.quality_scores(spark, large_dir), large_dir, 1, 3, 0.5
    )
    assert min(compute_per_class_recall(predictions, "quality")) > 0.95


def test_toxicity_classifier_recall_on_holdout_set(spark, large_dir):
    predictions = get_holdout_predictions(
        queries.toxicity_scores(spark, large_dir), large_dir, 2, 4, 0.3
    )
    non_toxic_recall, toxic_recall = compute_per_class_recall(predictions, "toxic")
    assert non_toxic_recall > 0.99
    # Some low-quality documents are labelled toxic but contain no insults, so require higher recall on readable ones.
    assert toxic_recall > 0.85
    assert (
        min(compute_per_class_recall(predictions[predictions.quality == 1], "toxic"))
        > 0.95
    )


def write_corpus_tables(
    data_dir, rows: list[tuple], trusted_ids: list[int], items: list[str]
) -> str:
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    extra_columns = {
        name: pa.nulls(len(rows), pa.string())
        for name in ("lang", "source", *CONFLICTING_COLUMNS)
    }
    lengths = pa.array([text and len(text) or None for _, text in rows], pa.int64())
    positive_labels = pa.repeat(1, len(trusted_ids))
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            **extra_columns,
            "n_chars": lengths,
        },
        "labels": {
            "doc_id": pa.array(trusted_ids, pa.int64()),
            "quality": positive_labels,
            "toxic": positive_labels,
        },
        "benchmark": {
            "item_id": pa.array(range(len(items)), pa.int64()),
            "text": pa.array(items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(100 + n, generate_text(n, 150)) for n in range(40)]
    benchmark_item = generate_text(60, 30)
    unique_text = generate_text(61, 150)
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:6]),
        *clean_rows,
        clean_rows[0],
        *((200 + n, generate_text(70 + n, 200).replace(" ", " | ")) for n in range(5)),
        (300, clean_rows[1][1].replace(" ", "  ")),
        (400, f"{unique_text} {' '.join(clean_rows[2][1].split()[20:80])}"),
        (500, f"{generate_text(62, 100)} {benchmark_item}"),
        (None, generate_text(63, 150)),
    ]
    data_dir = write_corpus_tables(
        tmp_path, rows, [doc_id for doc_id, _ in clean_rows], [benchmark_item]
    )
    tokens_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [
        set(table["doc_id"].to_pylist()) - set(dict(clean_rows))
        for table in stage_outputs
    ] == [
        {300, 400, 500, None},
        {400, 500, None},
        {400, 500, None},
        {400, None},
    ]
    assert all(
        table.column_names == pq.read_schema(f"{data_dir}/documents.parquet").names
        for table in stage_outputs
    )
    expected_texts = {
        **dict(clean_rows),
        400: f"{unique_text} ",
        None: generate_text(63, 150),
    }
    assert {row["doc_id"]: row["n_chars"] for row in stage_outputs[-1].to_pylist()} == {
        doc_id: len(text) for doc_id, text in expected_texts.items()
    }
    digests = collect_sorted(tokens_df, "doc_id", "decoded_sha256")
    assert len(digests) == len(expected_texts)
    assert dict(digests) == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected_texts.items()
    }


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_tables(tmp_path, [], [], [])).collect()
        == []
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_one_row_per_document_for_null_and_empty_texts(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = write_corpus_tables(
        tmp_path, [(1, None), (2, ""), (2, ""), (None, None)], [1, 2], [""]
    )
    cli.main([name, data_dir, str(tmp_path / "result")])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result")), "doc_id") == [
        (1,),
        (2,),
        (2,),
        (None,),
    ]
