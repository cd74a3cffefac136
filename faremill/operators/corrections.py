"""An append-only, merge-on-read feature table that accepts trips, corrections and deletions in any order.

Each row is a *record*: the original or a corrected version of a trip. The latest version is the current one,
and the trip is visible if that record is `live`. The first stored record of a trip goes to the *base* partition.
Later ones go to the small `pending` partition and override the base records at read time.
A merge thus writes one row per changed trip. `compact_records` merges pending records into the base partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.operators.cleaning import is_plausible, with_calendar, with_distance
from faremill.operators.joins import filter_by_keys
from faremill.operators.upkeep import exclude_changed_keys
from faremill.sources.storage import materialize
from faremill.sources.warehouse import Warehouse
from faremill.spec import MODEL_COLUMNS, PICKUP_TIME, TRIP_VALUES

# These are null for an original trip, so it sorts before any of its corrections.
_VERSION_COLUMNS = ("corrected_at", "correction_id")
_CORRECTION_TYPES = {
    "corrected_at": "timestamp_ntz",
    "correction_id": "bigint",
    "voided": "boolean",
}


def merge_records(
    warehouse: Warehouse,
    table_name: str,
    incoming: DataFrame,
    derived_columns: Mapping[str, Column] | None = None,
    remembered: Sequence[str] = (),
) -> None:
    """Upsert incoming trips, corrections or both, appending those that are new or supersede the stored version.

    `derived_columns` are computed for the appended rows only. Each of these also keeps, in `replaced`, the version
    and the `remembered` columns of the record that it supersedes. The merge is idempotent.
    """
    changes = _resolve_arrivals(incoming)
    replaced_struct = F.struct(*dict.fromkeys([*_VERSION_COLUMNS, *remembered]))
    if warehouse.exists(table_name):
        changes = materialize(changes)
        existing = filter_by_keys(warehouse.table(table_name), changes, "trip_id")
        current = existing.groupBy("trip_id").agg(
            F.max(replaced_struct).alias("replaced")
        )
        is_newer = F.struct(*_VERSION_COLUMNS) > F.struct(
            *(f"replaced.{column}" for column in _VERSION_COLUMNS)
        )
        changes = materialize(
            changes.join(current, "trip_id", "left").filter(
                F.isnull("replaced") | is_newer
            )
        )
        if changes.isEmpty():
            return
        changes = changes.withColumns(derived_columns or {})
    else:
        changes = changes.withColumns(derived_columns or {}).withColumn(
            "replaced", F.when(F.lit(False), replaced_struct)
        )
    warehouse.append(table_name, _partition_and_sort(changes), ["pending"])


def read_current_records(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return each trip's latest record, live or not. Base rows are shuffled only if very many rows are pending."""
    records = warehouse.table(table_name).drop("replaced")
    base, pending = (
        records.filter(F.col("pending") == flag).drop("pending")
        for flag in (False, True)
    )
    latest = materialize(_get_latest_records(pending))
    return exclude_changed_keys(base, latest, "trip_id").unionByName(latest)


def corrected_trips(
    warehouse: Warehouse, table_name: str, *derived_columns: str
) -> DataFrame:
    """Return the live trips with their latest correction_id, if any, and the given derived columns."""
    live = read_current_records(warehouse, table_name).filter("live")
    return live.select(
        "trip_id", "correction_id", PICKUP_TIME, *MODEL_COLUMNS, *derived_columns
    )


def compact_records(warehouse: Warehouse, table_name: str) -> None:
    """Keep only the latest records. Non-live ones stay as tombstones, so an older version cannot restore a trip."""
    null_struct = F.lit(None).cast(
        warehouse.table(table_name).schema["replaced"].dataType
    )
    warehouse.compact(
        table_name,
        _partition_and_sort(
            read_current_records(warehouse, table_name).withColumn(
                "replaced", null_struct
            )
        ),
    )


def is_record_table(warehouse: Warehouse, table_name: str) -> bool:
    """Return whether the table is managed by `merge_records`."""
    return {"live", "replaced", "pending"} <= set(warehouse.table(table_name).columns)


def _resolve_arrivals(incoming: DataFrame) -> DataFrame:
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _CORRECTION_TYPES.items()
        if name not in incoming.columns
    }
    latest = _get_latest_records(
        incoming.withColumns(missing).select(
            "trip_id", *_CORRECTION_TYPES, *TRIP_VALUES
        )
    )
    is_live = F.expr("voided IS NOT TRUE") & F.ifnull(is_plausible(), F.lit(False))
    # An implausible trip that was never corrected supersedes nothing, so it needs no tombstone.
    records = (
        with_calendar(with_distance(latest))
        .withColumn("live", is_live)
        .filter("live OR correction_id IS NOT NULL")
    )
    return records.select(
        "trip_id", *_VERSION_COLUMNS, "live", PICKUP_TIME, *MODEL_COLUMNS
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    values = F.struct(*(column for column in records.columns if column != "trip_id"))
    latest = records.groupBy("trip_id").agg(
        F.max_by(values, F.struct(*_VERSION_COLUMNS)).alias("last")
    )
    return latest.select("trip_id", "last.*")


def _partition_and_sort(records: DataFrame) -> DataFrame:
    """Add the partition column and sort by it and trip_id, so that later merges can skip most of each file."""
    return records.withColumn("pending", F.isnotnull("replaced")).sortWithinPartitions(
        "pending", "trip_id"
    )
