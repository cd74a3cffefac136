"""Tests for the quality rules against reference counts, and for the rule ensemble on unseen texts."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faremill.llm.labelled import sample_labelled_docs
from faremill.llm.quality_rules import (
    PRIOR_COUNT,
    NgramRatios,
    evaluate_quality,
    filter_by_quality,
)
from faremill.llm.rule_ensemble import RuleEnsemble, parse_tree_rules
from faremill.sources.tables import create_small_df
from tests.llm.corpora import (
    WORD_PATTERN,
    assert_columns_preserved,
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    collect_sorted,
    generate_text,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic text that is deliberately corrupted with symbols."""
    words = generate_text(seed, 80).split()
    return " | ".join(words) if seed % 2 else " ".join(word + "###" for word in words)


def make_mixed_quality_rows(seeds: range) -> list[tuple[int, str]]:
    return [
        (
            seed,
            (
                generate_low_quality_text(seed)
                if seed % 5 == 0
                else generate_text(seed, 80)
            ),
        )
        for seed in seeds
    ]


def reference_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def create_labels_df(spark, rows: list[tuple]):
    return create_small_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def ratios(spark):
    raw_df = create_documents_df(spark, make_mixed_quality_rows(range(200)))
    return NgramRatios.fit(raw_df, raw_df.where("doc_id % 5 != 0 AND doc_id < 100"))


def test_base_counts_match_reference_implementation(spark, ratios):
    repeated_ngram = "a b c d e"
    rows = [
        *make_edge_case_rows(),
        (200, "one line\n \none line\none line \n \none line\n\n<b>#1</b> & 5% | $*"),
        (201, f"{repeated_ngram} {generate_text(1, 40)} {repeated_ngram}"),
        (202, f"{repeated_ngram} {generate_text(1, 39)} {repeated_ngram}"),
        (203, "x " * 6 + generate_text(2, 30)),
        (204, generate_text(3, 9)),
        (205, generate_text(3, 10)),
    ]
    quality_df = evaluate_quality(create_documents_df(spark, rows), ratios)
    assert collect_sorted(quality_df, "doc_id", *BASE_COLUMNS) == sort_rows(
        (doc_id, *reference_counts(text or "")) for doc_id, text in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        quality_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_filter_keeps_only_high_quality_unseen_docs_that_pass_base_rules(spark, ratios):
    rows = make_mixed_quality_rows(range(1000, 1040))
    docs_df = create_documents_df(
        spark,
        [
            *rows,
            rows[1],
            (None, generate_text(7, 50)),
            (1, None),
            (2, "too short"),
            (3, "the an " * 30),
        ],
    )
    filtered_df = filter_by_quality(docs_df, ratios)
    assert collect_sorted(filtered_df, "doc_id") == sort_rows(
        [*((doc_id,) for doc_id, _ in rows if doc_id % 5), (1001,), (None,)]
    )
    assert_columns_preserved(filtered_df, docs_df)


def test_log_ratio_matches_formula_and_threshold_is_inclusive(spark):
    raw_df = create_documents_df(
        spark, [(n, "good" if n < 30 else "bad") for n in range(40)]
    )
    fitted_ratios = NgramRatios.fit(raw_df, raw_df.where("doc_id < 20"))
    log_ratios = dict(
        collect_sorted(evaluate_quality(raw_df, fitted_ratios), "doc_id", "log_ratio")
    )
    assert log_ratios[0] == pytest.approx(
        math.log((20 + PRIOR_COUNT) / (15 + PRIOR_COUNT)), abs=1e-5
    )
    assert log_ratios[39] == pytest.approx(
        math.log(PRIOR_COUNT / (5 + PRIOR_COUNT)), abs=1e-5
    )

    neutral_ratios = NgramRatios.fit(raw_df, create_documents_df(spark, []))
    assert collect_sorted(
        evaluate_quality(
            create_documents_df(spark, [(1, generate_low_quality_text(1))]),
            neutral_ratios,
            0.0,
        ),
        "log_ratio",
        "kept",
    ) == [(0.0, True)]
    assert (
        filter_by_quality(create_documents_df(spark, []), neutral_ratios).collect()
        == []
    )


def test_parses_one_rule_per_non_root_tree_node():
    debug_string = "\n".join(
        [
            "  Tree 0 (weight 1.0):",
            "    If (feature 1 <= 0.5)",
            "     If (feature 1 <= 1.0E-4)",
            "      Predict: 1.0",
            "     Else (feature 1 > 1.0E-4)",
            "      Predict: 0.0",
            "    Else (feature 1 > 0.5)",
            "     Predict: 0.0",
        ]
    )
    expected = ["b <= 0.5D", "b <= 0.0001D", "b <= 0.5D AND b > 0.0001D", "b > 0.5D"]
    assert list(parse_tree_rules(debug_string, ["a", "b"])) == expected


def test_ensemble_classifies_unseen_docs_and_scores_every_row(spark):
    labels_df = create_labels_df(spark, [(n, int(n % 5 != 0)) for n in range(150)])
    model = RuleEnsemble.fit(
        create_documents_df(spark, make_mixed_quality_rows(range(150))), labels_df
    )
    holdout_scores = collect_sorted(
        model.score(
            create_documents_df(spark, make_mixed_quality_rows(range(1000, 1100)))
        ),
        "doc_id",
        "score",
    )
    assert all((score >= 0.5) == (doc_id % 5 != 0) for doc_id, score in holdout_scores)

    scores = collect_sorted(
        model.score(create_documents_df(spark, make_edge_case_rows())),
        "doc_id",
        "score",
    )
    assert sort_rows(
        (doc_id,) for doc_id, score in scores if 0 <= score <= 1
    ) == sort_rows((doc_id,) for doc_id, _ in make_edge_case_rows())
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 1), (2, 0)], 1 / 2)],
)
def test_ensemble_falls_back_to_smoothed_class_prior_without_signal(
    spark, labels, score
):
    docs_df = create_documents_df(spark, [(1, "same"), (2, "same")])
    model = RuleEnsemble.fit(docs_df, create_labels_df(spark, labels))
    assert (
        collect_sorted(model.score(docs_df), "score") == [(pytest.approx(score),)] * 2
    )


def test_training_sample_is_bounded_and_has_one_row_per_valid_id(spark):
    docs_df = create_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = create_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (5, 1)]
    )
    assert collect_sorted(
        sample_labelled_docs(docs_df, labels_df), "doc_id", "label", "text"
    ) == [(1, 1, "a"), (2, 0, "")]
    large_df = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit(1).alias("label")
    )
    assert sample_labelled_docs(large_df, large_df, max_rows=50).count() == 50
