"""Jobs that incrementally update stored tables.

`apply_delivery` is the step a scheduler runs for each incoming batch. The jobs apply several batches
to a table. Updates are idempotent: replaying a batch, for example after a retry, has no effect.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.functions.clock import year_month
from faremill.operators.cleaning import filter_plausible
from faremill.operators.corrections import (
    compact_records,
    corrected_trips,
    is_record_table,
    merge_records,
)
from faremill.operators.upkeep import append_new_trips, refresh_stats
from faremill.sources.storage import HadoopFiles
from faremill.sources.tables import read_table, table_path
from faremill.sources.warehouse import Warehouse

MaintainedTable = Literal["corrected_trips", "monthly_trips", "current_stats"]


def apply_delivery(warehouse: Warehouse, table: MaintainedTable, data_dir: str) -> None:
    """Update a table with the trips in `data_dir`. `corrected_trips` accepts trips, corrections or both."""
    spark = warehouse.spark
    match table:
        case "corrected_trips":
            fs = HadoopFiles(spark, data_dir)
            source_tables = [
                name
                for name in ("trips", "trip_corrections")
                if fs.exists(table_path(data_dir, name))
            ]
            if not source_tables:
                raise FileNotFoundError(
                    f"There are neither trips nor corrections in {data_dir}."
                )
            for name in source_tables:
                merge_records(warehouse, table, read_table(spark, data_dir, name))
        case "monthly_trips":
            append_new_trips(warehouse, table, read_table(spark, data_dir, "trips"))
        case "current_stats":
            refresh_stats(warehouse, read_table(spark, data_dir, "trips"))
        case _:
            raise ValueError(f"Unknown table: {table!r}.")


def compact_table(warehouse: Warehouse, table: str) -> None:
    """Compact a table's accumulated versions into one, applying any corrections."""
    if is_record_table(warehouse, table):
        compact_records(warehouse, table)
    else:
        warehouse.compact(table)


def merge_trip_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the plausible trips into `corrected_trips`, then merge in updates, inserts and deletes."""
    warehouse = Warehouse(spark, out_dir)
    for source_table in ("trips", "trip_corrections", "trip_corrections"):
        merge_records(
            warehouse, "corrected_trips", read_table(spark, data_dir, source_table)
        )
    return corrected_trips(warehouse, "corrected_trips")


def append_monthly_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `monthly_trips`, append the latest month's load, and aggregate the table by pickup month."""
    warehouse = Warehouse(spark, out_dir)
    table = "monthly_trips"
    earlier_loads, latest_load = _split_off_latest_load(
        read_table(spark, data_dir, "trips")
    )
    for batch in (earlier_loads, latest_load, latest_load):
        append_new_trips(warehouse, table, batch)
    return (
        warehouse.table(table)
        .groupBy("pickup_month")
        .agg(
            F.expr("count(*) AS n_trips"),
            F.expr("count_if(load_month > pickup_month) AS late_trips"),
            F.expr("int(count(DISTINCT load_month)) AS n_loads"),
            F.expr("sum(fare_amount) AS fare_sum"),
            F.expr("sum(distance_km) AS distance_sum"),
        )
    )


def refresh_feature_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate earlier loads, then the latest load, and derive monthly scaling statistics from the aggregates."""
    warehouse = Warehouse(spark, out_dir)
    earlier_loads, latest_load = _split_off_latest_load(
        read_table(spark, data_dir, "trips")
    )
    refresh_stats(warehouse, earlier_loads)
    return refresh_stats(warehouse, latest_load)


def _split_off_latest_load(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips by `received_at` into (earlier, latest) at the start of the last month with a plausible trip."""
    ((last_month,),) = (
        filter_plausible(trips).agg(year_month("max(received_at)")).collect()
    )
    cutoff = F.lit(last_month).cast("timestamp_ntz")
    return trips.filter(F.col("received_at") < cutoff), trips.filter(
        F.col("received_at") >= cutoff
    )
