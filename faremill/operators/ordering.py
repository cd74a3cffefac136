"""Exact row numbers and running totals without sorting a whole table or large group in a single task.

Rows are range-partitioned by the sort order. Each task scans one range independently, then applies
the totals of the preceding ranges from a summary with one row per group and range.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.functions.draws import seeded_hash, uniform
from faremill.operators.joins import join_sized_lookup
from faremill.session import shuffle_partitions
from faremill.sources.storage import materialize, partition_count

# Maximum number of rows that one task generates from a single input row.
EXPANSION_CHUNK = 65_536
# monotonically_increasing_id() stores the row's index within its partition in the lower 33 bits.
_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {2**33}"
_RANGE_OFFSET_BYTES = 48


@dataclass(frozen=True)
class Ranges:
    """Rows split by group keys, then sort order, into `count` similarly sized ranges identified by `range_no`."""

    rows: DataFrame
    groups: Sequence[str]
    order: Sequence[Column | str]
    count: int

    @classmethod
    def of(
        cls, rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
    ) -> "Ranges":
        """Range-partition the rows, with a partition count based on data size. Group keys must not be null.

        Rows with equal sort keys share a range, so pre-aggregate ties. Range boundaries are
        sampled, so the result is checkpointed to keep them stable for all downstream steps.
        """
        partitioned = materialize(
            rows.repartitionByRange(*group_cols, *order).withColumn(
                "range_no", F.spark_partition_id()
            )
        )
        return cls(partitioned, group_cols, order, partition_count(partitioned))

    def with_running_totals(
        self,
        sums: Mapping[str, Column] | None = None,
        minima: Mapping[str, Column] | None = None,
    ) -> "Ranges":
        """Add running sums and minima within each group, up to and including the current row.

        Also add `<name>_overall` for each aggregate, computed over the whole group.
        """
        sums, minima = sums or {}, minima or {}
        agg_inputs = {**sums, **minima}
        agg_fns = {name: F.sum if name in sums else F.min for name in agg_inputs}
        keys = [*self.groups, "range_no"]

        group_window = Window.partitionBy(*self.groups).orderBy("range_no")
        preceding_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
        all_ranges = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        range_totals = self.rows.groupBy(*keys).agg(
            *(agg_fn(agg_inputs[name]).alias(name) for name, agg_fn in agg_fns.items())
        )
        prefix_totals = range_totals.select(
            *keys,
            *(
                agg_fn(name).over(preceding_ranges).alias(f"{name}_carried")
                for name, agg_fn in agg_fns.items()
            ),
            *(
                agg_fn(name).over(all_ranges).alias(f"{name}_overall")
                for name, agg_fn in agg_fns.items()
            ),
        )

        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        totals = {
            name: F.expr(f"{name} + coalesce({name}_carried, 0)") for name in sums
        }
        totals |= {name: F.least(name, f"{name}_carried") for name in minima}
        # Hash partitioning on range_no would give some tasks several ranges and leave a third of the tasks empty.
        rows = (
            self.rows.repartitionById(self.count, "range_no")
            .withColumns(
                {
                    name: agg_fn(agg_inputs[name]).over(running_window)
                    for name, agg_fn in agg_fns.items()
                }
            )
            .join(prefix_totals.repartitionById(self.count, "range_no"), keys)
            .withColumns(totals)
            .drop(*(f"{name}_carried" for name in agg_inputs))
        )
        return replace(self, rows=rows)


def with_rank(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add each row's 1-based rank within its group. The sort order must have no ties."""
    ranked = Ranges.of(rows, group_cols, order).with_running_totals(
        sums={name: F.lit(1)}
    )
    return ranked.rows.drop("range_no", f"{name}_overall")


def repeat_rows(rows: DataFrame, count: str, index: str) -> DataFrame:
    """Repeat each row the number of times in column `count`, numbering the copies from 0 in column `index`.

    Rows with a count below 1 are dropped. Rows with a large count are first split into chunks and
    repartitioned to avoid skew.
    """
    single_chunk = rows.filter(
        f"{count} >= 1 AND {count} <= {EXPANSION_CHUNK}"
    ).selectExpr("*", "0L AS chunk_start")
    multi_chunk = (
        rows.filter(f"{count} > {EXPANSION_CHUNK}")
        .selectExpr(
            "*", f"explode(sequence(0L, {count} - 1, {EXPANSION_CHUNK})) AS chunk_start"
        )
        .repartition(shuffle_partitions(rows.sparkSession), count, "chunk_start")
    )
    indexes_sql = (
        f"sequence(chunk_start, least(chunk_start + {EXPANSION_CHUNK}, {count}) - 1)"
    )
    return (
        single_chunk.unionByName(multi_chunk)
        .selectExpr("*", f"explode({indexes_sql}) AS {index}")
        .drop("chunk_start")
    )


def with_row_key(rows: DataFrame) -> DataFrame:
    """Add `row_key`, a hash that distinguishes duplicate rows and is independent of row order and file layout.

    Duplicates are counted before the shuffle and expanded again after it, so heavily duplicated rows
    do not cause skew. An existing `row_key` is kept, which avoids the shuffle.
    """
    if "row_key" in rows.columns:
        return rows
    row_counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    numbered = repeat_rows(row_counts, "copies", "copy_no")
    return numbered.select(
        *rows.columns, F.xxhash64(*rows.columns, "copy_no").alias("row_key")
    )


def with_random_position(keyed: DataFrame, seed: int | str) -> DataFrame:
    """Add `position`, 0..n-1 in a seeded random order, and the row count as `n_rows`.

    The input must have a `row_key` and is read twice, so materialise it first. The random sort keys are
    uniformly distributed, so range boundaries need no sampling.
    """
    n_ranges = max(
        partition_count(keyed), keyed.sparkSession.sparkContext.defaultParallelism
    )
    with_sort_key = keyed.withColumn("draw", uniform(seeded_hash(seed, "row_key")))
    bucketed = with_sort_key.selectExpr("*", f"int(draw * {n_ranges}) AS range_no")
    ordered = bucketed.repartitionById(n_ranges, "range_no").sortWithinPartitions(
        "draw", *keyed.columns
    )
    with_offsets = _with_range_offset(
        ordered.selectExpr("*", f"{_INDEX_IN_PARTITION} AS place"), bucketed, n_ranges
    )
    return with_offsets.selectExpr(
        *keyed.columns, "range_start + place AS position", "n_rows"
    )


def with_dense_id(rows: DataFrame, name: str) -> DataFrame:
    """Add ids 0..n-1 in arbitrary order, and the row count as `n_rows`, without shuffling the rows.

    Each partition gets a contiguous range of ids. A checkpoint keeps the partitions consistent with their counts.
    """
    indexed = materialize(
        rows.selectExpr(
            "*", "spark_partition_id() AS range_no", f"{_INDEX_IN_PARTITION} AS place"
        )
    )
    with_offsets = _with_range_offset(indexed, indexed, partition_count(indexed))
    return with_offsets.selectExpr(
        *rows.columns, f"range_start + place AS {name}", "n_rows"
    )


def _with_range_offset(
    indexed: DataFrame, bucketed: DataFrame, n_ranges: int
) -> DataFrame:
    """Add `range_start` (rows in preceding ranges) and `n_rows` (total rows), both counted from `bucketed`.

    `indexed` must have a `place` column, which salts the join.
    """
    range_sizes = bucketed.groupBy("range_no").count()
    offsets = range_sizes.selectExpr(
        "range_no",
        "sum(count) OVER (ORDER BY range_no) - count AS range_start",
        "sum(count) OVER () AS n_rows",
    )
    return join_sized_lookup(
        indexed, offsets, n_ranges * _RANGE_OFFSET_BYTES, ["range_no"], salt_by="place"
    )
