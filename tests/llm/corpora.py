"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.sources.tables import create_small_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two words",
    "  leading,  doubled   and trailing gaps \n\n",
    "It's 1,250.50 € or $3?! They'll say: no.\nYes.\r\nNo",
    "no break  em　 wide \u0085next \x1f unit\x00nul",
    "Ünïcödé ΟΔΟΣ İstanbul ǅ straße é ́ 日本語のテキスト 👩‍👩‍👧 Привет",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>",
    "a" * 3001 + " " + "ab" * 700 + "aab" * 100,
    "=" * 600 + " " * 500 + "\n" * 300 + "1234567890" * 40,
]
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "tie",
    "row",
    "at",
    "salt",
    "words",
    "n_words",
    "kept",
    "spans",
    "score",
    "label",
    "ids",
    "a.b c",
)
_SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` synthetic words, grouped into sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 2, 3))))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering unusual and very long texts, duplicate rows, and duplicate, null and extreme IDs."""
    duplicate_row = (100, generate_text(1, 40))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(0, 100_000)),
        duplicate_row,
        duplicate_row,
        (101, generate_text(2, 30)),
        (101, generate_text(3, 30)),
        (None, generate_text(4, 30)),
        (None, generate_text(5, 30)),
        (None, None),
        (-(2**63), generate_text(6, 30)),
        (2**63 - 1, generate_text(7, 30)),
    ]


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows, with extra columns that collide with internal names."""
    docs_df = create_small_df(spark, rows, "doc_id long, text string").coalesce(2)
    return docs_df.select(
        "*",
        F.lit(None).cast("string").alias("lang"),
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, ordered by `sort_rows`."""
    return sort_rows(
        zip(*(column.to_pylist() for column in df.select(*columns).toArrow().columns))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by `repr`, which is null-safe."""
    return sorted(rows, key=repr)


def assert_columns_preserved(result_df: DataFrame, docs_df: DataFrame) -> None:
    assert result_df.dtypes == docs_df.dtypes
    assert {tuple(row[-len(CONFLICTING_COLUMNS) :]) for row in result_df.collect()} == {
        CONFLICTING_COLUMNS
    }
