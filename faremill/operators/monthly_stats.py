"""Incrementally maintain monthly statistics by reading only the new rows of a records table.

Each new record is added to its month, and the record it replaced is retracted from its own. Sums are fixed-point
integers, so a retraction exactly cancels the original addition, regardless of the number or order of changes.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from faremill.functions.clock import year_month
from faremill.sources.tables import create_small_df
from faremill.sources.warehouse import Warehouse
from faremill.spec import BOUNDS, CONTINUOUS, PICKUP_TIME, TARGET

STATS_INPUT_COLUMNS = (
    "live",
    "correction_id",
    PICKUP_TIME,
    TARGET,
    *CONTINUOUS,
    "predicted_fare",
)
_STATS = {
    "pickup_month": "string",
    "n_trips": "bigint",
    "corrected_trips": "bigint",
    "means": "array<double>",
    "stddevs": "array<double>",
    "scored_trips": "bigint",
    "rmse": "double",
}
STATS_COLUMNS = tuple(_STATS)
_COUNTS = ("n_trips", "corrected_trips", "scored_trips")
_SUMS = (
    *(f"{name}_{suffix}" for name in CONTINUOUS for suffix in ("sum", "squares")),
    "error_squares",
)
_FIXED_POINT_SCALE = 10**12
_FIXED_POINT_TYPE = "decimal(38)"
# Offset features by their lower bounds so the sums can hold a trillion trips per month without overflow.
_FEATURE_OFFSETS = {name: int(BOUNDS.get(name, (0,))[0]) for name in CONTINUOUS}


def update_monthly_stats(
    warehouse: Warehouse, records_table: str, stats_table: str
) -> None:
    """Update `stats_table` to the latest version of `records_table`.

    `records_table` must retain the previous values of `STATS_INPUT_COLUMNS` in its `replaced` column.
    The output has `STATS_COLUMNS` and the exact sums for each pickup month with live trips. These few rows are
    finalised on the driver, because the variance needs more precision than Spark's decimals provide.
    """
    commit = warehouse.last_commit(records_table)
    last_processed = (
        warehouse.table(stats_table).select("records_version").first()
        if warehouse.exists(stats_table)
        else None
    )
    if last_processed and last_processed.records_version == commit.version:
        return
    # Compaction resets the table's history, so the sums must be fully recomputed.
    is_incremental = last_processed and last_processed.records_version >= commit.since
    partial_sums = _signed_deltas(
        warehouse.table(
            records_table,
            since=last_processed.records_version + 1 if is_incremental else 0,
        )
    )
    if is_incremental:
        partial_sums = partial_sums.unionByName(
            warehouse.table(stats_table).select(*partial_sums.columns)
        )
    totals = partial_sums.groupBy("pickup_month").agg(
        *(F.sum(name).alias(name) for name in (*_COUNTS, *_SUMS))
    )

    monthly_totals = totals.filter("n_trips > 0").collect()
    rows = [
        (
            *_finalize_month_stats(month),
            *(month[name] for name in _SUMS),
            commit.version,
        )
        for month in monthly_totals
    ]
    column_types = {
        **_STATS,
        **dict.fromkeys(_SUMS, _FIXED_POINT_TYPE),
        "records_version": "bigint",
    }
    warehouse.publish(
        stats_table,
        create_small_df(
            warehouse.spark, rows, ", ".join(map(" ".join, column_types.items()))
        ).coalesce(1),
    )


def _signed_deltas(records: DataFrame) -> DataFrame:
    """Return deltas to the monthly sums: positive for each live record, negative for each replaced live record."""
    added = F.struct(F.lit(1).alias("sign"), *STATS_INPUT_COLUMNS)
    removed = F.struct(
        F.lit(-1).alias("sign"), *(f"replaced.{name}" for name in STATS_INPUT_COLUMNS)
    )

    def count_delta(condition: Column) -> Column:
        return F.when(condition, F.col("sign")).otherwise(0).cast("bigint")

    deltas = {
        "n_trips": count_delta(F.col("live")),
        "corrected_trips": count_delta(F.isnotnull("correction_id")),
        "scored_trips": count_delta(F.isnotnull("predicted_fare")),
        "error_squares": F.expr(
            f"ifnull(sign * pow(predicted_fare - {TARGET}, 2) * {_FIXED_POINT_SCALE}, 0)"
        ).cast(_FIXED_POINT_TYPE),
    }
    for name, offset in _FEATURE_OFFSETS.items():
        scaled = F.rint(
            (F.col(name).cast("double") - offset) * _FIXED_POINT_SCALE
        ).cast("bigint")
        signed = (F.col("sign") * scaled).cast("decimal(18)")
        deltas[f"{name}_sum"], deltas[f"{name}_squares"] = signed.cast(
            _FIXED_POINT_TYPE
        ), signed * scaled.cast("decimal(18)")
    live_records = records.select(F.inline(F.array(added, removed))).filter("live")
    return live_records.select(
        year_month(PICKUP_TIME).alias("pickup_month"),
        *(delta.alias(name) for name, delta in deltas.items()),
    )


def _finalize_month_stats(month: Row) -> tuple:
    n_trips, means, stddevs = month.n_trips, [], []
    for name, offset in _FEATURE_OFFSETS.items():
        total = int(month[f"{name}_sum"])
        sum_squares = int(month[f"{name}_squares"])
        means.append(offset + total / (n_trips * _FIXED_POINT_SCALE))
        if n_trips > 1:
            stddevs.append(
                math.sqrt(
                    (n_trips * sum_squares - total**2) / (n_trips * (n_trips - 1))
                )
                / _FIXED_POINT_SCALE
            )
    rmse = (
        math.sqrt(int(month.error_squares) / (month.scored_trips * _FIXED_POINT_SCALE))
        if month.scored_trips
        else None
    )
    return (
        month.pickup_month,
        n_trips,
        month.corrected_trips,
        means,
        stddevs or None,
        month.scored_trips,
        rmse,
    )
