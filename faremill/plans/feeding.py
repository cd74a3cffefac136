"""Jobs that estimate memory requirements and shuffle and batch trips for training."""

from pyspark.sql import DataFrame, SparkSession

from faremill.operators.batching import (
    assign_batches,
    plan_loads,
    estimate_memory_usage,
    shuffle_epochs,
)
from faremill.operators.ordering import with_row_key
from faremill.operators.splitting import holdout_split
from faremill.plans.inputs import read_keyed_split_rows, read_plausible_trips
from faremill.sources.storage import materialize
from faremill.sources.tables import read_table
from faremill.spec import BATCH_SIZE, EPOCHS, TARGET, TUNING_BATCH_SIZE

LOAD_ROWS = 80_000


def measure_row_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate worker memory per training row, and the resulting load size and count under the default budget."""
    return estimate_memory_usage(read_keyed_split_rows(spark, data_dir, "train"))


def load_plan_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan loading and sampling of the current plausible trips under each past run's memory budget."""
    n_rows = read_plausible_trips(spark, data_dir).count()
    return plan_loads(read_table(spark, data_dir, "tuning_runs"), n_rows)


def minibatch_feed(
    spark: SparkSession, data_dir: str, load_rows: int = LOAD_ROWS
) -> DataFrame:
    """Assign each plausible trip a row ID, a load (a chunk that fits in memory) and a mini-batch within that load."""
    return assign_batches(
        read_plausible_trips(spark, data_dir).select("trip_id"), load_rows, BATCH_SIZE
    )


def epoch_shuffle(
    spark: SparkSession, data_dir: str, epochs: int = EPOCHS
) -> DataFrame:
    """Deterministically reshuffle the plausible trips and assign batch numbers for each epoch."""
    return shuffle_epochs(
        read_plausible_trips(spark, data_dir).select("trip_id"),
        epochs,
        TUNING_BATCH_SIZE,
    )


def tuning_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically shuffle the plausible trips and assign an exact 80/20 training/holdout split."""
    trips = read_plausible_trips(spark, data_dir).select("trip_id", TARGET)
    return holdout_split(materialize(with_row_key(trips))).select(
        "position", "split", "trip_id", TARGET
    )
