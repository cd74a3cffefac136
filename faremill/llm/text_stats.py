"""Spark column expressions for basic text statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faremill.llm.expressions import WORD, let

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5


def base_counts(text: Column, words: Column) -> dict[str, Column]:
    """Return five count expressions for a text whose `words` are already bound with `let`.

    - `n_words` and `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: characters that match `SYMBOL`;
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: words in five-word windows that occur more than once, including the first occurrence.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matching_chars(text, SYMBOL),
        "n_dup_lines": let(
            lines,
            lambda bound_lines: F.size(bound_lines)
            - F.size(F.array_distinct(bound_lines)),
        ),
        "n_repeat_words": let(_window_hashes(words), _count_repeated_window_words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def count_matching_chars(text: Column, character_class: str) -> Column:
    """Count the code points in `text` that match a regex character class."""
    return F.length(
        F.array_join(F.regexp_extract_all(text, F.lit(f"{character_class}++"), 0), "")
    )


def _window_hashes(words: Column) -> Column:
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: F.xxhash64(
            word, *(words[i + n] for n in range(1, REPEAT_WINDOW))
        ),
    )


def _count_repeated_window_words(hashes: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_equal_neighbour(window: Column, i: Column) -> Column:
            prev_window = F.get(sorted_windows, i - 1)
            next_window = F.get(sorted_windows, i + 1)
            return (window["hash"] == prev_window["hash"]) | (
                window["hash"] == next_window["hash"]
            )

        return F.sort_array(
            F.transform(
                F.filter(sorted_windows, has_equal_neighbour),
                lambda window: window["start"],
            )
        )

    def count_covered_words(starts: Column) -> Column:
        # Stop at the next window's start to avoid double counting; `least` ignores the null after the last window.
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    windows = F.transform(
        hashes, lambda value, start: F.struct(value.alias("hash"), start.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(windows), find_duplicate_starts), count_covered_words)
    )
