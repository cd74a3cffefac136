"""Exact substring deduplication: remove every passage that duplicates an earlier one anywhere in the corpus.

Repeated paths in the De Bruijn graph identify candidate passages and their sources. Each candidate is verified
against the words at its source, so the result is exact even when window hashes collide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.corpus import (
    DOC_KEY_COLUMNS,
    LOOKUP_ROW_BYTES,
    KeyedCorpus,
    join_staged,
    stage_to_parquet,
)
from faremill.llm.de_bruijn import PATH_COLUMNS, find_repeated_paths
from faremill.llm.expressions import SPACE, WORD, let, split_words

WINDOW_WORDS = 20
_POSITION_ROW_BYTES = 112


def find_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_removed`, removed word `spans` (start, end) and remaining `text`.

    A word is removed if it falls in a window of `window` words that also occurs earlier, either in a document with
    a smaller id or earlier in the same document. Windows are matched against the original text, before any removal.
    Retained words keep their trailing whitespace. Texts shorter than the window, including null and empty ones, have
    nothing removed. Null and duplicate ids are ordered as in `KeyedCorpus`: rows with the same id and text count as
    one document and get identical results.
    """
    return _with_repeats(docs, window).selectExpr(
        "doc_id", "n_words", "n_removed", "spans", "rest AS text"
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate `text` as in `find_repeats`, preserving other columns and dropping rows that lose all their words."""
    annotated_df = _with_repeats(docs, window)
    text = F.when(F.col("n_removed") > 0, F.col("rest")).otherwise(F.col("row.text"))
    # Filter inside a generator so Spark does not evaluate span removal twice, for the filter and for the projection.
    updated_rows = F.array(F.col("row").withField("text", text))
    return annotated_df.select(
        F.inline(
            F.filter(
                updated_rows,
                lambda row: (F.col("n_removed") == 0) | (row["text"] != ""),
            )
        )
    )


def verify_windows(texts: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """Verify candidate paths and return the runs of windows (`doc`, `tie`, `at`, `n_edges`) that are true duplicates.

    A path whose words differ from its source's comes from a hash collision, which may also have masked the true
    source. That source is then a window or source of another mismatched path, so the windows of all mismatched
    paths are compared with each other.
    """
    digests_by_path = _compute_path_digests(texts, paths, window).groupBy(*PATH_COLUMNS)
    checked_paths = stage_to_parquet(
        digests_by_path.agg((F.min("digest") == F.max("digest")).alias("equal")),
        "judged-paths",
    )
    matched_df = checked_paths.filter("equal").select(*DOC_KEY_COLUMNS, "at", "n_edges")
    mismatched_df = checked_paths.filter("NOT equal")
    if mismatched_df.isEmpty():
        return matched_df

    edges = mismatched_df.withColumn(
        "step", F.expr("explode(sequence(0, n_edges - 1))")
    ).withColumns(
        {
            "at": F.expr("at + step"),
            "source_at": F.expr("source_at + step"),
            "n_edges": F.expr("1L"),
        }
    )
    windows = stage_to_parquet(
        _compute_path_digests(texts, edges, window), "doubtful-windows"
    )
    first_occurrences = stage_to_parquet(
        windows.groupBy("digest").agg(F.min("place").alias("first_place")),
        "first-windows",
    )
    duplicates = join_staged(windows, first_occurrences, ["digest"], "place").filter(
        "place > first_place"
    )
    return matched_df.unionByName(
        duplicates.filter("place = struct(doc, tie, at)").select(
            *DOC_KEY_COLUMNS, "at", "n_edges"
        )
    )


def _compute_path_digests(texts: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """Return a row for each path and one for its source, with the position (`place`) and the words' SHA-256 `digest`."""
    positions_expr = "inline(array(struct(doc, tie, at), struct(source_doc AS doc, source_tie AS tie, source_at AS at)))"
    positions = paths.select(
        F.struct(*PATH_COLUMNS).alias("path"), F.expr(positions_expr)
    )
    positions_by_doc = stage_to_parquet(
        positions.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_list(F.struct("at", "path")).alias("places")
        ),
        "path-places",
    )
    row_bytes = LOOKUP_ROW_BYTES + F.size("places").cast("long") * _POSITION_ROW_BYTES

    def add_digest(words: Column, position: Column) -> Column:
        passage = _slice_words(
            words,
            position["at"],
            position["at"] + position["path"]["n_edges"] + (window - 1),
        )
        return position.withField("digest", F.sha2(F.array_join(passage, " "), 256))

    digests = let(
        split_words("text"),
        lambda words: F.transform(
            "places", lambda position: add_digest(words, position)
        ),
    )
    digests_df = join_staged(
        texts, positions_by_doc, DOC_KEY_COLUMNS, "doc", row_bytes=row_bytes
    ).select(*DOC_KEY_COLUMNS, F.inline(digests))
    return digests_df.select(
        "path.*", F.struct(*DOC_KEY_COLUMNS, "at").alias("place"), "digest"
    )


def _with_repeats(docs: DataFrame, window: int) -> DataFrame:
    if window < 2:
        raise ValueError("A window needs at least two words.")
    corpus = KeyedCorpus.of(docs)
    texts = corpus.texts().drop("doc_id")
    duplicate_runs = verify_windows(texts, find_repeated_paths(texts, window), window)
    span = F.struct(
        F.col("at").alias("start"), F.expr(f"at + n_edges + {window - 1}").alias("end")
    )
    spans_by_doc = duplicate_runs.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    merged_spans = stage_to_parquet(
        spans_by_doc.withColumn("spans", _merge_spans(F.col("spans"))), "repeated-spans"
    )

    joined_df = corpus.join(
        merged_spans,
        "left",
        LOOKUP_ROW_BYTES + F.size("spans").cast("long") * _POSITION_ROW_BYTES,
    )
    joined_df = joined_df.withColumn("spans", F.coalesce("spans", F.array()))
    return joined_df.withColumns(
        {
            "n_words": F.size(split_words("text")).cast("long"),
            "n_removed": F.expr(
                "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
            "rest": F.when(
                F.size("spans") > 0, _remove_spans(F.col("text"), F.col("spans"))
            ).otherwise(F.col("text")),
        }
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    opening_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    closing_spans = F.filter(
        spans,
        lambda span, i: F.ifnull(
            F.get(spans, i + 1)["start"] > span["end"], F.lit(True)
        ),
    )
    return F.zip_with(
        opening_spans,
        closing_spans,
        lambda first, last: first.withField("end", last["end"]),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        return F.array_join(
            F.flatten(
                F.zip_with(
                    starts, ends, lambda start, end: _slice_words(words, start, end)
                )
            ),
            "",
        )

    return let(
        F.regexp_extract_all(text, F.lit(f"{WORD}{SPACE}*"), 0), concat_remaining_words
    )


def _slice_words(words: Column, start: Column, end: Column) -> Column:
    # Avoid `slice`, which would copy the document's entire word array for each passage.
    return F.when(
        start < end, F.transform(F.sequence(start, end - 1), lambda i: words[i])
    ).otherwise(F.array())
