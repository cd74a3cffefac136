"""Exact quantiles without sorting a whole table or large group, or collecting its values on one node.

The q quantile of n values is the ceil(qn)-th smallest. It is found by histogram refinement: each pass splits
a bracket (a value range) into `CELLS` cells, and the cell containing the target rank becomes the next bracket.
Counts are aggregated map-side, so ties and large groups add no cost. Two passes resolve millions of
values and four resolve trillions; only the first two scan the whole table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.functions.numeric import is_finite, quantile_rank, to_sql_literal
from faremill.operators.joins import join_sized_lookup
from faremill.session import shuffle_partitions
from faremill.sources.storage import materialize

CELLS = 4096
# A group's bracket is resolved by sorting once it has at most this many values.
SETTLE_VALUES = 250_000

_CELL_AGGREGATES = (
    "count(*) AS size",
    "sum(weight) AS weight",
    "min(value) AS low",
    "max(value) AS high",
)
_BRACKET_BYTES = 128


@dataclass(frozen=True)
class Quantile:
    """A quantile value with the total row count and the counts of rows below and equal to it."""

    value: float | int
    rows: int
    rows_below: int
    rows_equal: int


@dataclass(frozen=True, order=True)
class _Bracket:
    """A column's value range [`low`, `high`], containing `size` values and preceded by `below` smaller ones."""

    column_no: int
    low: float | int
    high: float | int
    below: int
    size: int


def exact_quantiles(
    rows: DataFrame,
    expected_ranges: Mapping[str, tuple[float, float]],
    probabilities: Sequence[float],
) -> dict[str, list[Quantile]]:
    """Compute exact quantiles of each column's finite values. Columns must be all double or all bigint.

    `expected_ranges` maps each column to the range expected to contain most of its values; a poor
    estimate costs an extra pass but does not affect accuracy. Columns with no finite values are omitted.
    """
    columns = list(expected_ranges)
    values = rows.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (column_no, value)", "1L AS weight"
    )
    values = values.where(is_finite("value"))

    lower_bounds = ", ".join(
        to_sql_literal(float(low)) for low, _ in expected_ranges.values()
    )
    upper_bounds = ", ".join(
        to_sql_literal(float(high)) for _, high in expected_ranges.values()
    )
    initial_cell_sql = f"width_bucket(value, array({lower_bounds})[column_no], array({upper_bounds})[column_no], {CELLS})"
    totals, brackets = {}, {}
    for column_no, cells in _histograms(values, "column_no", initial_cell_sql).items():
        totals[column_no] = int(cells["weight"].sum())
        for q in probabilities:
            brackets[column_no, q] = _find_cell_by_rank(
                cells, column_no, 0, quantile_rank(q, totals[column_no])
            )

    while unresolved := sorted(
        {bracket for bracket in brackets.values() if bracket.low < bracket.high}
    ):
        values = _filter_to_brackets(values, unresolved)
        if max(bracket.size for bracket in unresolved) > CELLS:
            # More passes may follow. Materialise so they read only the remaining distinct values and their counts.
            values = materialize(
                values.groupBy(*values.drop("weight").columns).agg(
                    F.sum("weight").alias("weight")
                )
            )
        histograms = _histograms(values, "bracket_no", _cell_index_sql())
        for (column_no, q), bracket in brackets.items():
            if bracket in unresolved:
                cells = histograms[unresolved.index(bracket)]
                rank = quantile_rank(q, totals[column_no])
                brackets[column_no, q] = _find_cell_by_rank(
                    cells, column_no, bracket.below, rank
                )

    quantiles = {columns[column_no]: [] for column_no in totals}
    for (column_no, _), bracket in brackets.items():
        quantiles[columns[column_no]].append(
            Quantile(bracket.low, totals[column_no], bracket.below, bracket.size)
        )
    return quantiles


def _cell_index_sql() -> str:
    """Return SQL for a value's histogram cell. In small brackets, each distinct value gets its own cell."""
    return (
        f"IF(size <= {CELLS}, value, width_bucket(value - low, 0, high - low, {CELLS}))"
    )


def _filter_to_brackets(values: DataFrame, brackets: Sequence[_Bracket]) -> DataFrame:
    """Keep values that fall in one of the disjoint brackets, adding its bracket_no, low, high and size."""
    cases = []
    for bracket_no, bracket in enumerate(brackets):
        low = to_sql_literal(bracket.low)
        high = to_sql_literal(bracket.high)
        cases.append(
            f"WHEN column_no = {bracket.column_no} AND value >= {low} AND value <= {high} "
            f"THEN struct({bracket_no} AS bracket_no, {low} AS low, {high} AS high, {bracket.size}L AS size)"
        )
    with_bracket = values.withColumn("bracket", F.expr(f"CASE {' '.join(cases)} END"))
    return with_bracket.where("bracket IS NOT NULL").select(
        "column_no", "value", "weight", "bracket.*"
    )


def _histograms(values: DataFrame, key: str, cell_sql: str) -> dict[int, pd.DataFrame]:
    """Collect a sorted histogram per key: up to about `CELLS` cells, each with its weight, minimum and maximum."""
    cells = (
        values.groupBy(key, F.expr(f"{cell_sql} AS cell"))
        .agg(*map(F.expr, _CELL_AGGREGATES))
        .toArrow()
        .to_pandas()
    )
    return {
        int(key_value): group
        for key_value, group in cells.sort_values("low").groupby(key)
    }


def _find_cell_by_rank(
    cells: pd.DataFrame, column_no: int, below: int, rank: int
) -> _Bracket:
    cumulative_weights = below + cells["weight"].to_numpy().cumsum()
    cell_index = cumulative_weights.searchsorted(rank)
    low, high, size = (
        cells[name].iloc[cell_index].item() for name in ("low", "high", "weight")
    )
    return _Bracket(
        column_no, low, high, int(cumulative_weights[cell_index]) - size, size
    )


def grouped_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    weight: str = "1L",
) -> DataFrame:
    """Return one row per group, with a column for each named quantile. Input values must be finite.

    Each row counts `weight` times. Group keys must not be null. The input is read once per pass, so
    materialise it first. Unlike in `exact_quantiles`, brackets are not collected to the driver, because
    the number of groups is unbounded.
    """
    values = rows.selectExpr(*group_cols, f"{column} AS value", f"{weight} AS weight")
    ranks_sql = ", ".join(
        f"'{name}', greatest(bigint(ceil({q}BD * weight)), 1)"
        for name, q in probabilities.items()
    )
    group_stats = values.groupBy(*group_cols).agg(*map(F.expr, _CELL_AGGREGATES))
    brackets = group_stats.selectExpr(
        *group_cols,
        "low",
        "high",
        "size",
        f"stack({len(probabilities)}, {ranks_sql}) AS (share, rank)",
    )

    needs_narrowing = F.expr(f"low < high AND size > {SETTLE_VALUES}")
    while True:
        brackets = materialize(brackets)
        ((n_brackets, n_to_narrow),) = brackets.agg(
            F.count("*"), F.count_if(needs_narrowing)
        ).collect()
        if not n_to_narrow:
            return _resolve_quantiles(
                values, brackets, n_brackets, group_cols, list(probabilities)
            )
        narrowed = _narrow_brackets(
            values, brackets.where(needs_narrowing), n_to_narrow, group_cols
        )
        brackets = brackets.where(~needs_narrowing).unionByName(narrowed)


def _join_group_brackets(
    values: DataFrame, brackets: DataFrame, count: int, group_cols: Sequence[str]
) -> DataFrame:
    """Join each value to the brackets in its group that contain it. `count` is the maximum number of brackets."""
    # Salt by row id rather than by value, because a single value may dominate a group.
    joined = join_sized_lookup(
        values,
        brackets,
        count * _BRACKET_BYTES,
        group_cols,
        salt_by=F.monotonically_increasing_id(),
    )
    return joined.where("value >= low AND value <= high")


def _narrow_brackets(
    values: DataFrame, brackets: DataFrame, count: int, group_cols: Sequence[str]
) -> DataFrame:
    """Narrow each bracket to the cell containing its target rank, and make the rank relative to that cell."""
    preceding_weight = f"sum(weight) OVER (PARTITION BY {', '.join(group_cols)}, share ORDER BY low) - weight"
    return (
        _join_group_brackets(values, brackets, count, group_cols)
        .groupBy(*group_cols, "share", "rank", F.expr(f"{_cell_index_sql()} AS cell"))
        .agg(*map(F.expr, _CELL_AGGREGATES))
        .withColumn("rank", F.expr(f"rank - ({preceding_weight})"))
        .where("rank >= 1 AND rank <= weight")
        .drop("cell", "weight")
    )


def _resolve_quantiles(
    values: DataFrame,
    brackets: DataFrame,
    count: int,
    group_cols: Sequence[str],
    names: Sequence[str],
) -> DataFrame:
    """Return the value at each bracket's target rank, per group. Quantiles in the same bracket share one sort."""
    resolved = brackets.where("low = high").selectExpr(
        *group_cols, *(f"IF(share = '{name}', low, NULL) AS {name}" for name in names)
    )
    ranks = (
        F.expr(f"max(IF(share = '{name}', rank, NULL)) AS {name}_rank")
        for name in names
    )
    unresolved = (
        brackets.where("low < high").groupBy(*group_cols, "low", "high").agg(*ranks)
    )
    cumulative_weight = f"sum(weight) OVER (PARTITION BY {', '.join(group_cols)}, low ORDER BY value ROWS UNBOUNDED PRECEDING)"
    candidates = (
        _join_group_brackets(values, unresolved, count, group_cols)
        .selectExpr("*", f"{cumulative_weight} AS reached")
        .selectExpr(
            *group_cols,
            *(f"IF(reached >= {name}_rank, value, NULL) AS {name}" for name in names),
        )
    )
    return (
        resolved.unionByName(candidates)
        .groupBy(*group_cols)
        .agg(*(F.min(name).alias(name) for name in names))
    )


def approximate_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return one row per group with n_rows and the named quantiles, estimated in one pass to within `rank_error`.

    Each task builds quantile sketches before the shuffle. A single task merges all sketches for a group, so
    the input is coalesced to the cluster's parallelism to limit their number. Merging can increase the error,
    so sketches are built with four times the requested accuracy.
    """
    spark = rows.sparkSession
    sketches_per_group = max(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    estimates = F.percentile_approx(
        column, list(probabilities.values()), int(4 / rank_error)
    )
    return (
        rows.coalesce(sketches_per_group)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_rows"), estimates.alias("estimates"))
        .selectExpr(
            *group_cols,
            "n_rows",
            *(
                f"estimates[{index}] AS {name}"
                for index, name in enumerate(probabilities)
            ),
        )
    )
