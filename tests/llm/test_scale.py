"""Scalability and fault tolerance tests for the LLM operators: data skew, shuffle cleanup and task retries."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from faremill.llm.corpus import KeyedCorpus, stage_to_parquet
from faremill.llm.de_bruijn import find_repeated_paths
from faremill.llm.decontamination import find_contamination
from faremill.llm.simhash import find_near_duplicate_groups
from faremill.llm.substring_dedup import find_repeats
from faremill.operators import joins
from faremill.session import overriding
from faremill.sources.tables import create_small_df
from tests.llm.corpora import create_documents_df, collect_sorted, generate_text
from tests.test_scale import inject_task_failure

DUPLICATE_TEXT = generate_text(0, 30)


@pytest.fixture
def copies_without_broadcasts(spark, monkeypatch):
    """Yield 90 documents, every third one identical, with salted joins forced and tasks that fail once."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 8)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        rows = [
            (doc_id, generate_text(doc_id, 30) if doc_id % 3 else DUPLICATE_TEXT)
            for doc_id in range(90)
        ]
        yield inject_task_failure(
            create_documents_df(spark, rows).select("doc_id", "text")
        )


def test_find_repeats_with_salted_joins_and_task_retries(copies_without_broadcasts):
    actual = dict(
        collect_sorted(find_repeats(copies_without_broadcasts), "doc_id", "n_removed")
    )
    assert actual == {
        doc_id: 30 if doc_id and doc_id % 3 == 0 else 0 for doc_id in range(90)
    }


def test_find_near_duplicate_groups_with_salted_joins_and_task_retries(
    copies_without_broadcasts,
):
    actual = dict(
        collect_sorted(
            find_near_duplicate_groups(copies_without_broadcasts),
            "doc_id",
            "component_id",
        )
    )
    assert actual == {doc_id: doc_id if doc_id % 3 else 0 for doc_id in range(90)}


def test_find_contamination_with_salted_joins_and_task_retries(
    spark, copies_without_broadcasts
):
    benchmark_df = create_small_df(
        spark, [(1, DUPLICATE_TEXT)], "item_id long, text string"
    )
    actual = dict(
        collect_sorted(
            find_contamination(copies_without_broadcasts, benchmark_df),
            "doc_id",
            "contaminated",
        )
    )
    assert actual == {doc_id: doc_id % 3 == 0 for doc_id in range(90)}


def test_each_source_document_is_referenced_by_at_most_two_duplicates(spark):
    texts_df = KeyedCorpus.of(
        create_documents_df(spark, [(doc_id, DUPLICATE_TEXT) for doc_id in range(600)])
    ).texts()
    source_counts_df = (
        find_repeated_paths(texts_df, 20, block_bytes=3000)
        .groupBy("source_doc")
        .count()
    )
    assert tuple(source_counts_df.agg(F.sum("count"), F.max("count")).first()) == (
        599,
        2,
    )


def test_staging_cleans_up_upstream_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    assert (
        len(stage_to_parquet(spark.range(1000).repartition(3), "numbers").collect())
        == 1000
    )
    assert list_shuffle_files() <= files_before
