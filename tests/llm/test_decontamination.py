"""Tests for benchmark contamination detection. All questions are synthetic."""

import random

import pytest

from faremill.llm import decontamination
from faremill.llm.decontamination import drop_contaminated, find_contamination
from faremill.sources.tables import create_small_df
from tests.llm.corpora import (
    assert_columns_preserved,
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    collect_sorted,
    generate_text,
)
from tests.shuffles import count_shuffle_records

RACE_TEMPLATE = "{0} runs {2} {4} before {1} starts. If {5} then runs {3} {6} and {7} rests, how far is {8} from {9} in {10}?"
RACE_QUESTION = RACE_TEMPLATE.format(
    "Ana", "Ben", 12, 5, "km", "Ana", "km", "Ben", "Ana", "Ben", "km"
)
MARKET_TEMPLATE = "{} has {} apples and buys {} more pears at the old market today"
PASSAGE = generate_text(50, 44)
TABLE = " ".join(map(str, range(100, 130)))
BENCHMARK_ITEMS = [
    (1, RACE_QUESTION),
    (9, RACE_QUESTION),
    (2, PASSAGE),
    (3, "Too short to tell."),
    (4, None),
    (5, TABLE),
    (None, generate_text(51, 20)),
]
CASES = {
    "verbatim": RACE_QUESTION,
    "shouted": RACE_QUESTION.upper().replace(" ", "!! "),
    "new values": RACE_TEMPLATE.format(
        "Ola",
        "Kim",
        "7.5",
        "two",
        "miles",
        "Ola",
        "miles",
        "Kim",
        "Ola",
        "Kim",
        "miles",
    ),
    "mixed up": RACE_TEMPLATE.format(
        "Ola", "Kim", 7, 2, "miles", "Sam", "hours", "Lee", "Max", "Joe", "kg"
    ),
    "one name for two": RACE_TEMPLATE.format(
        "Ola", "Ola", 7, 2, "km", "Ola", "km", "Ola", "Ola", "Ola", "km"
    ),
    "half a passage": " ".join(PASSAGE.split()[9:31]),
    "a phrase": " ".join(PASSAGE.split()[5:14]),
    "two items": f"{PASSAGE} {RACE_QUESTION} {PASSAGE}",
    "other numbers": " ".join(map(str, range(200, 230))),
    "short item": "Too short to tell.",
    "most of a short item": "Too short to say.",
    "item without id": generate_text(51, 20),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_small_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.fixture(scope="module")
def findings(spark, benchmark):
    case_rows = [
        (1000 + n, f"{generate_text(60, 30)} {text} {generate_text(61, 30)}")
        for n, text in enumerate(CASES.values())
    ]
    return (
        find_contamination(
            create_documents_df(spark, [*make_edge_case_rows(), *case_rows]), benchmark
        )
        .toArrow()
        .to_pylist()
    )


def get_finding(findings: list[dict], case: str, *columns: str) -> tuple:
    (row,) = (
        row for row in findings if row["doc_id"] == 1000 + list(CASES).index(case)
    )
    return tuple(row[name] for name in columns)


@pytest.mark.parametrize(
    ("case", "changed"), [("verbatim", 0), ("shouted", 0), ("new values", 11)]
)
def test_detects_question_despite_case_changes_or_consistent_substitutions(
    findings, case, changed
):
    columns = (
        "contaminated",
        "n_items",
        "item_id",
        "coverage",
        "changed_slots",
        "first_term",
    )
    assert get_finding(findings, case, *columns) == (True, 1, 1, 1.0, changed, 30)


@pytest.mark.parametrize(
    "case",
    [
        "mixed up",
        "one name for two",
        "a phrase",
        "other numbers",
        "most of a short item",
    ],
)
def test_ignores_inconsistent_slots_and_small_overlaps(findings, case):
    assert get_finding(findings, case, "contaminated", "n_items", "item_id") == (
        False,
        0,
        None,
    )


def test_detects_partial_matches_multiple_items_and_items_with_null_id(findings):
    assert get_finding(findings, "half a passage", "item_id", "coverage") == (2, 0.5)
    assert get_finding(findings, "two items", "n_items", "item_id") == (2, 1)
    assert get_finding(findings, "item without id", "contaminated", "item_id") == (
        True,
        None,
    )


def test_detects_short_item_among_longer_items(findings):
    columns = (
        "contaminated",
        "n_items",
        "item_id",
        "coverage",
        "changed_slots",
        "first_term",
    )
    assert get_finding(findings, "short item", *columns) == (True, 1, 3, 1.0, 0, 30)


def test_short_items_require_full_exact_match(spark):
    words = "Who wrote the novel Moby Dick in 1851".split()
    prefix_rows = [(n, " ".join(words[:n]) + "?") for n in range(9)]
    items_df = create_small_df(spark, prefix_rows, "item_id long, text string")
    extra_rows = [
        (10, "Quiz: WHO wrote the novel, MOBY DICK"),
        (11, "Who wrote the novel Jane Eyre?"),
        (12, "Moby Dick"),
    ]
    docs_df = create_documents_df(spark, [*prefix_rows, *extra_rows])
    actual = collect_sorted(
        find_contamination(docs_df, items_df),
        "doc_id",
        "n_items",
        "item_id",
        "coverage",
        "first_term",
    )
    expected_matches = [
        *((n, n, 1, 1.0, 0) for n in range(1, 9)),
        (10, 6, 1, 1.0, 1),
        (11, 4, 1, 1.0, 0),
    ]
    assert actual == sort_rows(
        [*expected_matches, (0, 0, None, None, None), (12, 0, None, None, None)]
    )
    assert collect_sorted(drop_contaminated(docs_df, items_df), "doc_id") == [
        (0,),
        (12,),
    ]


def test_all_edge_case_rows_are_reported_as_uncontaminated(findings):
    edge_case_findings = [
        row for row in findings if not 1000 <= (row["doc_id"] or 0) < 2000
    ]
    expected = sort_rows((doc_id, False) for doc_id, _ in make_edge_case_rows())
    assert (
        sort_rows((row["doc_id"], row["contaminated"]) for row in edge_case_findings)
        == expected
    )


def test_drop_contaminated_filters_by_text_not_id(spark, benchmark):
    docs_df = create_documents_df(
        spark,
        [
            (1, RACE_QUESTION),
            (1, "clean"),
            (None, RACE_QUESTION),
            (None, None),
            (2, "twice"),
            (2, "twice"),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark)
    assert collect_sorted(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (2, "twice"),
        (2, "twice"),
        (None, None),
    ]
    assert_columns_preserved(clean_df, docs_df)


def test_shared_instruction_matches_all_items_without_join_explosion(spark):
    instruction = generate_text(52, 22)
    texts = [
        f"{instruction} {generate_text(1000 + n, 22 if n else 11).lower()}"
        for n in range(300)
    ]
    items_df = create_small_df(
        spark, list(enumerate(texts)), "item_id long, text string"
    )
    docs_df = create_documents_df(spark, [*enumerate(texts), (300, instruction)])
    results = []
    num_shuffle_records = count_shuffle_records(
        spark, lambda: results.extend(find_contamination(docs_df, items_df).collect())
    )
    expected = [*((n, n, 1.0) for n in range(300)), (300, 0, 22 / 33)]
    assert (
        sorted((row.doc_id, row.item_id, row.coverage) for row in results) == expected
    )
    assert num_shuffle_records < 300 * 300
    assert {row.n_items for row in results} == {300}


@pytest.mark.parametrize("count", [16, 17])
def test_checks_document_against_every_question_variant(spark, count):
    variants = [(n, MARKET_TEMPLATE.format("Tom", 5, 5 + n)) for n in range(count)]
    items_df = create_small_df(spark, variants, "item_id long, text string")
    docs_df = create_documents_df(
        spark,
        [
            (1, MARKET_TEMPLATE.format("Ola", 70, 80)),
            (2, MARKET_TEMPLATE.format("Ola", 70, 70)),
        ],
    )
    actual = collect_sorted(
        find_contamination(docs_df, items_df),
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
    )
    assert actual == [(1, True, count - 1, 1), (2, True, count, 0)]


def test_grouped_alignment_matches_per_item_alignment(spark, monkeypatch):
    rng = random.Random(0)

    def sample_passage() -> str:
        question = MARKET_TEMPLATE.format(
            rng.choice(["Tom", "Ola"]), rng.randint(1, 3), rng.randint(1, 3)
        )
        return rng.choice(
            [question, question, generate_text(70, 10), generate_text(71, 16)]
        )

    def sample_filler() -> str:
        return generate_text(
            rng.randrange(100, 140), rng.choice([0, 0, 1, 2, 4, 9])
        ).lower()

    def sample_excerpt() -> str:
        return " ".join(
            rng.choice(texts).split()[rng.randrange(5) :][: rng.randint(8, 30)]
        )

    texts = [
        f"{sample_filler()} {sample_passage()} {sample_filler()}" for _ in range(200)
    ]
    items_df = create_small_df(
        spark,
        [(n or None, text) for n, text in enumerate(texts)],
        "item_id long, text string",
    )
    rows = [
        (
            n,
            " ".join(
                sampler()
                for sampler in rng.choices(
                    [sample_passage, sample_filler, sample_excerpt], k=2
                )
            ),
        )
        for n in range(150)
    ]
    docs_df = create_documents_df(spark, rows)
    grouped_result_df = find_contamination(docs_df, items_df)
    monkeypatch.setattr(decontamination, "MAX_TELLING_USES", 10**6)
    assert collect_sorted(grouped_result_df, "*") == collect_sorted(
        find_contamination(docs_df, items_df), "*"
    )


def test_empty_inputs_yield_no_contamination(spark, benchmark):
    assert find_contamination(create_documents_df(spark, []), benchmark).collect() == []
    assert collect_sorted(
        find_contamination(
            create_documents_df(spark, [(1, RACE_QUESTION)]), benchmark.limit(0)
        ),
        "contaminated",
    ) == [(False,)]
