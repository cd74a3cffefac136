"""Shared helpers for reading job inputs and initializing runs."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from faremill.operators.cleaning import filter_plausible
from faremill.operators.splitting import SplitKind
from faremill.plans import stages
from faremill.sources.models import Model, get_latest_model, require_latest_model
from faremill.sources.storage import create_scratch_folder
from faremill.sources.tables import read_table
from faremill.sources.text_lines import write_lines
from faremill.sources.trip_csv import EXPORT_HEADER
from faremill.sources.warehouse import Warehouse


def read_plausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips that pass the plausibility checks, with their derived features."""
    return filter_plausible(read_table(spark, data_dir, "trips"))


def load_latest_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the most recently saved model."""
    return get_latest_model(read_table(spark, data_dir, "fare_models"))


def load_serving_model(spark: SparkSession, data_dir: str) -> Model:
    """Like `load_latest_model`, but raise if no model exists. Intended for jobs that publish predictions."""
    return require_latest_model(read_table(spark, data_dir, "fare_models"))


def read_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned trips split by trip ID without publishing them, for jobs that need only one or two passes."""
    return stages.split_trips(read_table(spark, data_dir, "trips"))


def read_keyed_split_rows(
    spark: SparkSession, data_dir: str, split: Literal["train", "valid"]
) -> DataFrame:
    """Return the training or validation rows from `read_keyed_split`."""
    return read_keyed_split(spark, data_dir).filter(f"split = '{split}'").drop("split")


def restore_trip_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV exports stored in the `trip_lines` table and return their directory."""
    csv_dir = f"{create_scratch_folder(spark, 'exports')}/csv"
    write_lines(read_table(spark, data_dir, "trip_lines"), csv_dir, EXPORT_HEADER)
    return csv_dir


def restore_ride_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the files stored in the `ride_lines` table, each with its own header, and return their directory."""
    csv_dir = f"{create_scratch_folder(spark, 'rides')}/csv"
    write_lines(read_table(spark, data_dir, "ride_lines"), csv_dir)
    return csv_dir


def init_prepared_run(
    spark: SparkSession, data_dir: str, out_dir: str | None, kind: SplitKind = "keyed"
) -> Warehouse:
    """Initialize a run by publishing the typed trips as `train` and `valid`."""
    warehouse = Warehouse(spark, out_dir)
    stages.prepare(warehouse, read_table(spark, data_dir, "trips"), kind)
    return warehouse


def init_tuning_run(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Warehouse:
    """Initialize a tuning-only run by publishing `stats` and `sample`. The full training set is not stored."""
    warehouse = Warehouse(spark, out_dir)
    stages.publish_tuning_sample(
        warehouse, train=read_keyed_split_rows(spark, data_dir, "train")
    )
    return warehouse


def init_training_run(
    spark: SparkSession, data_dir: str, out_dir: str | None, kind: SplitKind = "keyed"
) -> Warehouse:
    """Run `init_prepared_run` and publish the best logged trial's hyperparameters as `best_settings`."""
    warehouse = init_prepared_run(spark, data_dir, out_dir, kind)
    stages.adopt_best_trial(warehouse, read_table(spark, data_dir, "tuning_trials"))
    return warehouse
