"""Incremental table maintenance. All operations are idempotent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.clock import year_month
from faremill.operators.cleaning import filter_plausible, deduplicate_plausible
from faremill.operators.joins import KEY_BYTES, join_sized_lookup
from faremill.operators.scaling import cumulative_stats, feature_summaries
from faremill.sources.storage import materialize
from faremill.sources.warehouse import Warehouse
from faremill.spec import PICKUP_TIME


def partition_values(df: DataFrame, partition_col: Column | str) -> list:
    """Collect the distinct non-null values of a low-cardinality partition column, such as a month or bucket."""
    return [
        row[0]
        for row in df.select(partition_col).distinct().collect()
        if row[0] is not None
    ]


def cluster_by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance by the partition column to avoid small files. Spark splits large partitions across tasks."""
    return df.hint("rebalance", partition_col)


def upsert(
    warehouse: Warehouse,
    table_name: str,
    changes: DataFrame,
    key: str,
    partition_col: str,
    partitions: Sequence,
) -> None:
    """Upsert rows by key, rewriting only `partitions`, which must list every partition a changed key leaves or enters.

    Existing rows are already partitioned and are not rebalanced. `changes` is read several
    times, so materialize it first.
    """
    if not warehouse.exists(table_name):
        warehouse.publish(
            table_name, cluster_by_partition(changes, partition_col), [partition_col]
        )
    elif partitions:
        existing = warehouse.table(table_name).filter(
            F.col(partition_col).isin(list(partitions))
        )
        unchanged = exclude_changed_keys(existing, changes, key)
        warehouse.replace_partitions(
            table_name,
            cluster_by_partition(changes, partition_col).unionByName(unchanged),
            partition_col,
            partitions,
        )


def exclude_changed_keys(
    existing: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Anti-join existing rows against the changed keys, avoiding a table shuffle when `changes` is small."""
    return join_sized_lookup(
        existing,
        changes.select(key),
        changes.count() * KEY_BYTES,
        [key],
        key,
        "left_anti",
    )


def append_new_trips(warehouse: Warehouse, table_name: str, trips: DataFrame) -> None:
    """Deduplicate plausible trips and append those not yet in the table, partitioned by pickup month.

    Duplicates of a trip share its pickup month and load month (the month it was first received),
    so only existing trips with matching pickup and load months are checked.
    """
    month_cols = {
        "load_month": year_month("received_at"),
        "pickup_month": year_month(PICKUP_TIME),
    }
    new_trips = deduplicate_plausible(trips, "received_at").withColumns(month_cols)
    if warehouse.exists(table_name):
        new_trips = materialize(new_trips)
        ((load_months, pickup_months),) = new_trips.agg(
            *map(F.collect_set, month_cols)
        ).collect()
        month_filter = F.col("load_month").isin(load_months) & F.col(
            "pickup_month"
        ).isin(pickup_months)
        new_trips = materialize(
            new_trips.join(
                warehouse.table(table_name).filter(month_filter), "trip_id", "left_anti"
            )
        )
        if new_trips.isEmpty():
            return
    warehouse.append(
        table_name,
        cluster_by_partition(new_trips, "pickup_month"),
        partition_by=["pickup_month"],
    )


def refresh_stats(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Store per-load-month summaries of a batch of trips and return cumulative statistics over all loads.

    Earlier batches contribute only through `load_summaries`. Summaries are keyed by load month and a trip ID checksum,
    so a month can arrive in any number of batches and a replayed batch is counted once. The statistics as of the
    latest load are published as `current_stats`.
    """
    checksum = F.sum(F.xxhash64("trip_id").cast("decimal(28)")).alias("part")
    plausible_trips = filter_plausible(trips).withColumn(
        "load_month", year_month("received_at")
    )
    summaries = feature_summaries(plausible_trips, "load_month", beside=[checksum])
    if warehouse.exists("load_summaries"):
        existing = warehouse.table("load_summaries")
        summaries = existing.unionByName(
            summaries.join(existing, ["load_month", "part"], "left_anti")
        )
    stats = cumulative_stats(
        warehouse.publish("load_summaries", summaries), "load_month"
    )
    flagged_stats = stats.withColumn(
        "is_latest", F.expr("load_month = max(load_month) OVER (PARTITION BY feature)")
    )
    warehouse.publish(
        "current_stats", flagged_stats.filter("is_latest").drop("is_latest")
    )
    return stats
