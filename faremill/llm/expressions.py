"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split text into an array of non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def literal(value: list, data_type: str) -> Column:
    """Build a large constant from a single JSON string, which the optimiser constant-folds into a literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def select_text_metrics(
    compute_metrics: Callable[[Column, Column], Mapping[str, Column]],
) -> Column:
    """Select one column per metric that `compute_metrics` derives from the `text` column and its words.

    Emitting the columns from a generator prevents Spark from inlining their expressions into downstream filters.
    """

    def build_metrics_struct(words: Column) -> Column:
        return F.struct(
            *(
                value.alias(name)
                for name, value in compute_metrics(F.col("text"), words).items()
            )
        )

    return F.inline(F.transform(F.array(split_words("text")), build_metrics_struct))
