"""Finding documents that hold a benchmark item, also with other numbers, names or units.

Windows of the documents' templates are hash-joined with those of the benchmark, behind a Bloom filter of bounded
size that lets hardly any other window out of its task. Matching windows at one offset make an alignment. There the
slots must be consistent: what is one value in the item must be one value in the document.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.llm.arrays import to_binary_array, from_binary_array, lengths_to_offsets
from faremill.llm.corpus import (
    DOC_KEY_COLUMNS,
    LOOKUP_ROW_BYTES,
    KeyedCorpus,
    join_staged,
    stage_to_parquet,
    text_column,
)
from faremill.llm.tasks import Columns, CachedBroadcast, map_batches, slice_text_batches
from faremill.llm.templates import NAME, Templates, classify_terms

WINDOW_TERMS = 8
# A document matches an item if one alignment covers this many terms, or all together cover this fraction of the item.
MIN_ALIGNED_TERMS = 13
MIN_COVERAGE = 0.7
# A window with a lower fraction of fixed words would match any table of numbers or list of names.
MIN_FIXED_SHARE = 3 / 8
# Windows that occur more often than this in the benchmark, such as instruction boilerplate, identify no single item.
# They are aligned once per family of items that share them. This affects performance only, never the result.
MAX_TELLING_USES = 16
MAX_FILTER_WORDS = 2**22
_ITEM_COLUMNS = ("item", "item_id", "item_terms")
_OVERLAP_COLUMNS = ("aligned_terms", "covered_terms", "alignment")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_TERMS
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, match count `n_items` and highest-coverage benchmark item.

    The item is described by `item_id`, `coverage`, and its best alignment's `changed_slots` and `first_term` in the
    document; all four are null for a clean row. Ties are broken by fewest changes, then lowest id. `benchmark` has an
    integer `item_id` and a `text`; duplicate texts count once. An item shorter than the window must match in full and
    verbatim, ignoring case and punctuation. Texts with no terms, including null or empty ones, never match on
    either side. Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    corpus = KeyedCorpus.of(docs)
    return corpus.join(
        _find_contaminated_docs(corpus, benchmark, window), "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_TERMS
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all input columns."""
    corpus = KeyedCorpus.of(docs)
    return corpus.join(
        _find_contaminated_docs(corpus, benchmark, window), "left_anti"
    ).select("row.*")


def consistent_terms(
    starts: np.ndarray, asked: np.ndarray, found: np.ndarray
) -> tuple[list[int], int]:
    """Return the item term positions covered by an alignment's consistent windows, and their changed slot count.

    `asked` (item) and `found` (document) each hold one row of slot values per window. Each item value maps to its most
    frequent replacement, but no two names may map to the same one. Windows with any other replacement are excluded.
    """
    positions = starts[:, None] + np.arange(asked.shape[1])
    is_slot = asked != 0
    slots = dict(
        zip(
            positions[is_slot].tolist(),
            zip(asked[is_slot].tolist(), found[is_slot].tolist()),
        )
    )
    replacements, used_names = {}, set()
    for (old, new), _ in Counter(slots.values()).most_common():
        if old not in replacements and new not in used_names:
            replacements[old] = new
            if classify_terms(old) == NAME:
                used_names.add(new)
    conflicts = [
        pos for pos, (old, new) in slots.items() if replacements.get(old) != new
    ]
    covered = sorted(
        set(positions[~np.isin(positions, conflicts).any(axis=1)].ravel().tolist())
    )
    return covered, sum(
        slots[pos][0] != slots[pos][1] for pos in covered if pos in slots
    )


def _find_contaminated_docs(
    corpus: KeyedCorpus, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return the key, `n_items` and `best` item for each contaminated document."""
    item_windows = stage_to_parquet(
        _benchmark_windows(benchmark, window), "benchmark-windows"
    )
    short_items = item_windows.filter(f"item_terms < {window}")
    short_widths = [
        num_terms
        for (num_terms,) in short_items.select("item_terms").distinct().collect()
    ]
    candidates = stage_to_parquet(
        _find_candidate_windows(
            corpus.texts(), _build_bloom_filter(item_windows), window, short_widths
        ),
        "suspect-windows",
    )
    matches = _match_items(candidates, item_windows, window).withColumn(
        "coverage", F.expr("covered_terms / item_terms")
    )
    sort_key = "struct(-coverage, alignment.changed_slots, item_id, item)"
    best = F.expr(f"min_by(struct(item_id, coverage, alignment.*), {sort_key})")
    return stage_to_parquet(
        matches.groupBy(*DOC_KEY_COLUMNS).agg(
            F.sum("n_items").alias("n_items"), best.alias("best")
        ),
        "contamination",
    )


def _match_items(found: DataFrame, asked: DataFrame, width: int) -> DataFrame:
    """Return each document's matching items and overlaps. Each row represents `n_items` matches and holds the best.

    Joining directly on a common window would produce a cross product of the documents and items that contain it. An
    item is therefore aligned individually only with documents that share one of its rare windows, otherwise by family.
    """

    def match_individually(matches: DataFrame) -> DataFrame:
        return (
            _compute_overlaps(matches, width)
            .filter(_meets_overlap_threshold(F.col("item_terms")))
            .withColumn("n_items", F.lit(1))
        )

    template_counts = asked.groupBy("template").count()
    common_templates = stage_to_parquet(
        template_counts.filter(f"count > {MAX_TELLING_USES}").select("template"),
        "common-windows",
    )
    if common_templates.isEmpty():
        return match_individually(_join_windows(found, asked, "template", width))

    rare_windows, common_windows = (
        join_staged(asked, common_templates, ["template"], "item", how)
        for how in ("left_anti", "left_semi")
    )
    common_windows = stage_to_parquet(common_windows, "shared-windows")
    rare_matches = _join_windows(found, rare_windows, "template", width)
    direct_pairs = stage_to_parquet(
        rare_matches.select(*DOC_KEY_COLUMNS, "item").distinct(), "singled-out-items"
    )
    common_matches = _join_windows(direct_pairs, common_windows, "item", width).join(
        found, [*DOC_KEY_COLUMNS, "template"]
    )
    return match_individually(rare_matches.unionByName(common_matches)).unionByName(
        _match_item_families(found, common_windows, direct_pairs, width)
    )


def _match_item_families(
    found: DataFrame, common_windows: DataFrame, direct_pairs: DataFrame, width: int
) -> DataFrame:
    """Return the match count and best member per document and family, excluding the pairs in `direct_pairs`.

    The remaining members have the same overlap, so they match up to a cutoff rank and the first has the highest coverage.
    """
    members = stage_to_parquet(_assign_families(common_windows), "item-families")
    family_windows = join_staged(
        common_windows,
        members.filter("rank = 1").select("item"),
        ["item"],
        "template",
        "left_semi",
    )
    overlaps = _compute_overlaps(
        _join_windows(found, family_windows, "template", width), width
    )
    overlaps = overlaps.select(
        *DOC_KEY_COLUMNS, F.col("item").alias("family"), *_OVERLAP_COLUMNS
    )

    lengths = members.groupBy("family", "item_terms").agg(F.max("rank").alias("rank"))
    lengths = lengths.groupBy("family").agg(
        F.collect_list(F.struct("item_terms", "rank")).alias("lengths")
    )
    cutoff_rank = F.array_max(
        F.filter(
            "lengths", lambda length: _meets_overlap_threshold(length["item_terms"])
        )["rank"]
    )
    matches = join_staged(
        overlaps,
        lengths,
        ["family"],
        "doc",
        row_bytes=LOOKUP_ROW_BYTES + 32 * F.size("lengths"),
    )
    matches = matches.withColumn("last_held", cutoff_rank).drop("lengths")

    excluded = join_staged(direct_pairs, members, ["item"], "doc").groupBy(
        *DOC_KEY_COLUMNS, "family"
    )
    matches = matches.join(
        excluded.agg(F.collect_list("rank").alias("taken")),
        [*DOC_KEY_COLUMNS, "family"],
        "left",
    )
    remaining = matches.withColumn("taken", F.coalesce("taken", F.array())).selectExpr(
        *DOC_KEY_COLUMNS,
        *_OVERLAP_COLUMNS,
        "family",
        "last_held - size(filter(taken, rank -> rank <= last_held)) AS n_items",
        "array_min(array_except(sequence(1, size(taken) + 1), taken)) AS rank",
    )
    return join_staged(
        remaining.filter("n_items > 0"), members, ["family", "rank"], "doc"
    ).drop("family", "rank")


def _assign_families(common_windows: DataFrame) -> DataFrame:
    """Assign each item a `family` and a `rank` within it, by length then id. The first item is the family's key.

    Items in a family have the same common windows, with the same relative offsets and slot values.
    """
    windows = F.sort_array(
        F.collect_list(F.struct("item_at", "verbatim", "template", "asked"))
    ).alias("windows")
    family_hash = "xxhash64(transform(windows, w -> struct(w.item_at - windows[0].item_at, w.verbatim, w.template, w.asked)))"
    items = (
        common_windows.groupBy(*_ITEM_COLUMNS)
        .agg(windows)
        .select(*_ITEM_COLUMNS, F.expr(family_hash).alias("part"))
    )
    window_spec = Window.partitionBy("part").orderBy("item_terms", "item_id", "item")
    return items.select(
        *_ITEM_COLUMNS,
        F.first("item").over(window_spec).alias("family"),
        F.row_number().over(window_spec).alias("rank"),
    )


def _join_windows(
    rows: DataFrame, windows: DataFrame, key: str, width: int
) -> DataFrame:
    return join_staged(
        rows, windows, [key], "doc", row_bytes=LOOKUP_ROW_BYTES + 8 * width
    )


def _compute_overlaps(matches: DataFrame, width: int) -> DataFrame:
    """Compute the best `alignment`, its `aligned_terms` and the overall `covered_terms` per document and item."""
    alignments = matches.groupBy(
        *DOC_KEY_COLUMNS,
        *_ITEM_COLUMNS,
        "verbatim",
        F.expr("at - item_at").alias("shift"),
    ).agg(
        F.sort_array(F.collect_list(F.struct("item_at", "asked", "found"))).alias(
            "windows"
        )
    )
    valid_alignments = _with_consistent_terms(alignments, width).filter(
        "size(covered) > 0"
    )

    alignment = F.expr("struct(changed_slots, shift + covered[0] AS first_term)")
    return valid_alignments.groupBy(*DOC_KEY_COLUMNS, *_ITEM_COLUMNS).agg(
        F.max(F.size("covered")).alias("aligned_terms"),
        F.expr("size(array_distinct(flatten(collect_set(covered))))").alias(
            "covered_terms"
        ),
        F.min_by(
            alignment,
            F.expr("struct(-size(covered), changed_slots, shift + covered[0])"),
        ).alias("alignment"),
    )


def _meets_overlap_threshold(item_terms: Column) -> Column:
    return (F.col("aligned_terms") >= MIN_ALIGNED_TERMS) | (
        F.col("covered_terms") / item_terms >= MIN_COVERAGE
    )


def _benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            templates = Templates.of(batch["text"])
            item_terms = np.diff(templates.offsets)
            for verbatim in (False, True):
                hashes, starts = templates.windows(width, verbatim)
                slots = templates.slots(starts, width)[0].reshape(-1, width) * (
                    not verbatim
                )
                is_informative = (slots == 0).mean(axis=1) >= MIN_FIXED_SHARE
                item_indices, positions = templates.locate(starts[is_informative])
                item_columns = (
                    column.take(item_indices)
                    for column in (batch["item"], batch["item_id"], item_terms)
                )
                item_slots = to_binary_array(
                    slots[is_informative].ravel(), width * np.arange(len(positions) + 1)
                )
                yield hashes[is_informative].view(np.int64), np.full(
                    len(positions), verbatim
                ), *item_columns, positions, item_slots
            for short_width in np.intersect1d(item_terms, np.arange(1, width)).tolist():
                hashes, starts = templates.windows(short_width, verbatim=True)
                item_indices, positions = templates.locate(starts)
                full_length = np.flatnonzero(item_terms[item_indices] == short_width)
                item_columns = (
                    column.take(item_indices[full_length])
                    for column in (batch["item"], batch["item_id"], item_terms)
                )
                item_slots = _empty_slots(len(full_length), width)
                yield hashes[full_length].view(np.int64), np.full(
                    len(full_length), True
                ), *item_columns, positions[full_length], item_slots

    items = benchmark.groupBy(text_column()).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    schema = "template long, verbatim boolean, item long, item_id long, item_terms long, item_at long, asked binary"
    return map_batches(
        items.withColumn("item", F.xxhash64("text")), extract_windows, schema
    )


def _empty_slots(count: int, width: int) -> pa.BinaryArray:
    """Return zeroed slot values for `count` short verbatim windows, padded to the full window width."""
    return to_binary_array(
        np.zeros(count * width, np.uint64), width * np.arange(count + 1)
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter with two bits per `template` in one 64-bit word. Collects at most `MAX_FILTER_WORDS` words."""
    filter_words = np.zeros(
        min(2 << windows.count().bit_length(), MAX_FILTER_WORDS), np.int64
    )
    bitmask = F.expr(
        "bit_or(shiftleft(1L, int(template >>> 58)) | shiftleft(1L, int((template >>> 52) & 63)))"
    )
    nonzero_words = (
        windows.groupBy(F.col("template").bitwiseAND(len(filter_words) - 1))
        .agg(bitmask)
        .toArrow()
    )
    filter_words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return filter_words.view(np.uint64)


def _find_candidate_windows(
    texts: DataFrame, bloom_filter: np.ndarray, width: int, short_widths: list[int]
) -> DataFrame:
    broadcast_filter = CachedBroadcast(texts.sparkSession, bloom_filter)
    window_configs = [
        (width, False),
        *((num_terms, True) for num_terms in (width, *short_widths)),
    ]

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filter_words = broadcast_filter.get()
        for batch in slice_text_batches(batches):
            templates = Templates.of(batch["text"])
            for num_terms, verbatim in window_configs:
                hashes, starts = templates.windows(num_terms, verbatim)
                probed_words = filter_words.take(
                    hashes.view(np.int64) & len(filter_words) - 1
                )
                hits = np.flatnonzero(
                    probed_words >> (hashes >> 58)
                    & probed_words >> (hashes >> 52 & 63)
                    & 1
                )
                if len(hits):
                    row_indices, positions = templates.locate(starts[hits])
                    doc_key = batch["doc"].take(row_indices), batch["tie"].take(
                        row_indices
                    )
                    if num_terms < width:
                        doc_slots = _empty_slots(len(hits), width)
                    else:
                        doc_slots = to_binary_array(
                            *templates.slots(starts[hits], width)
                        )
                    yield hashes[hits].view(np.int64), *doc_key, positions, doc_slots

    return map_batches(
        texts,
        extract_windows,
        "template long, doc long, tie long, at long, found binary",
    )


def _with_consistent_terms(alignments: DataFrame, width: int) -> DataFrame:
    passthrough_columns = [*DOC_KEY_COLUMNS, *_ITEM_COLUMNS, "shift"]

    def check_consistency(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            starts, *slots = batch["windows"].flatten().flatten()
            columns = starts.to_numpy(), *(
                from_binary_array(blobs, np.uint64)[0].reshape(-1, width)
                for blobs in slots
            )
            split_points = lengths_to_offsets(
                batch["windows"].value_lengths().to_numpy()
            )[1:-1]
            covered, changed_slots = zip(
                *map(
                    consistent_terms,
                    *(np.split(column, split_points) for column in columns),
                )
            )
            yield *(batch[name] for name in passthrough_columns), list(covered), list(
                changed_slots
            )

    schema = (
        "".join(f"{name} long, " for name in passthrough_columns)
        + "covered array<long>, changed_slots long"
    )
    # Truncate `covered` because the padded window of a short item extends past the item's end.
    return map_batches(alignments, check_consistency, schema).withColumn(
        "covered", F.expr("slice(covered, 1, int(item_terms))")
    )
