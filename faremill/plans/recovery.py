"""Fault injection jobs that interrupt and restart a stage to show that completed work is preserved.

The two attempts share only the warehouse directory and the run ID.
"""

from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.functions.search_space import HYPERPARAMETERS
from faremill.operators.scoring import predicted_fare
from faremill.plans import stages
from faremill.plans.inputs import init_tuning_run, init_training_run
from faremill.sources.models import ModelStore
from faremill.sources.tables import read_table
from faremill.sources.warehouse import Commit, Warehouse
from faremill.spec import TARGET


class _SimulatedCrash(Exception):
    """Raised to abort an attempt as if its process had crashed."""


@contextmanager
def stopping(run: Warehouse, table: str, completed_writes: int) -> Iterator[Warehouse]:
    """Yield a warehouse that allows `completed_writes` writes to `table`, then aborts the block before the next commits."""
    crash_point = table, run.next_version(table) + completed_writes

    def inject_crash(table_name: str, commit: Commit) -> None:
        if (table_name, commit.version) == crash_point:
            raise _SimulatedCrash

    with suppress(_SimulatedCrash):
        yield Warehouse(
            run.spark, run.root, run.run_id, run.attempt, before_commit=inject_crash
        )


def open_next_attempt(run: Warehouse) -> Warehouse:
    """Open the warehouse for the next attempt of the same run."""
    return Warehouse(run.spark, run.root, run.run_id, run.attempt + 1)


def resume_preparation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Interrupt preparation while it writes `stats`, resume it, and report which attempt committed each table."""

    def run_preparation(warehouse: Warehouse) -> None:
        stages.prepare(warehouse, read_table(spark, data_dir, "trips"))
        stages.publish_train_stats(warehouse)

    run = Warehouse(spark, out_dir)
    with stopping(run, "stats", completed_writes=0) as first_attempt:
        run_preparation(first_attempt)
    run_preparation(open_next_attempt(run))

    def summarize_table(
        table_name: str, distance_col: str = "distance_km"
    ) -> DataFrame:
        return run.table(table_name).select(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.avg(distance_col).alias("mean_distance_km"),
            F.lit(run.last_commit(table_name).attempt).alias("attempt"),
        )

    return (
        summarize_table("train")
        .union(summarize_table("valid"))
        .union(summarize_table("stats", "distance_km_mean"))
    )


def resume_tuning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Interrupt a six-trial search during the fourth trial, resume it, and return the trial log with attempt numbers."""
    run = init_tuning_run(spark, data_dir, out_dir)
    with stopping(run, run.run_table("trials"), completed_writes=3) as first_attempt:
        stages.tune(first_attempt, max_evals=6)
    return stages.tune(open_next_attempt(run), max_evals=6).select(
        "trial_no", "attempt", *HYPERPARAMETERS, "rmse", "is_best"
    )


def resume_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Interrupt training after the first checkpoint, resume it, and compare predictions with an uninterrupted run."""
    run = init_training_run(spark, data_dir, out_dir)
    with stopping(run, run.run_table("epochs"), completed_writes=1) as first_attempt:
        stages.train(first_attempt, "resumed")
    resumed_result = stages.train(open_next_attempt(run), "resumed")
    stages.train(Warehouse(spark, run.root), "unbroken")

    store = ModelStore(run)
    return run.table("valid").select(
        "trip_id",
        TARGET,
        F.lit(resumed_result.resumed_after).alias("resumed_after_epoch"),
        predicted_fare(store.load("resumed").network).alias("predicted_fare"),
        predicted_fare(store.load("unbroken").network).alias("unbroken_fare"),
    )
