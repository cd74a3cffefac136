"""Jobs that parse CSV files into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from faremill.plans.inputs import restore_trip_exports, restore_ride_files
from faremill.sources.tables import read_table
from faremill.sources.trip_csv import (
    infer_column_types,
    ingest_trip_files,
    read_ingested_lines,
)
from faremill.sources.untyped_csv import column_summaries, ingest_untyped
from faremill.sources.warehouse import Warehouse


def ingest_trip_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the exports into `typed_trips`, quarantine bad lines in `malformed_lines`, and return each line's status.

    A line is accepted if it has nine correctly quoted fields, each empty or parseable as its column's type.
    Duplicates and implausible values are also accepted; filtering is left to the preparation stage.
    """
    warehouse = Warehouse(spark, out_dir)
    ingest_trip_files(restore_trip_exports(spark, data_dir), warehouse)
    return read_ingested_lines(warehouse)


def ingest_untyped_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a directory tree of CSV files with differing headers into `rides` and profile the inferred columns."""
    warehouse = Warehouse(spark, out_dir)
    ingest_untyped(restore_ride_files(spark, data_dir), warehouse, "rides")
    return column_summaries(warehouse, "rides")


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's schema from all its lines, showing where malformed values force a column to string."""
    return infer_column_types(read_table(spark, data_dir, "trip_lines"))
