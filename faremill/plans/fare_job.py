"""End-to-end pipeline from trip CSV files to a saved fare model."""

import logging
from dataclasses import asdict, dataclass
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.operators.splitting import SplitKind
from faremill.operators.training import LOCAL_STEPS, FitResult, TrainingParallelism
from faremill.plans import stages
from faremill.plans.inputs import restore_trip_exports
from faremill.sources.tables import create_small_df
from faremill.sources.text_lines import ORIGIN_COLUMNS
from faremill.sources.warehouse import Warehouse
from faremill.spec import (
    EPOCHS,
    MAX_EVALS,
    SEED,
    TARGET,
    TRAIN_FRACTION,
    UTILISATION,
    WORKER_MEMORY,
)

log = logging.getLogger(__name__)

# Options that may change when an interrupted run is restarted.
RESTART_MUTABLE_OPTIONS = ("parallelism", "model_name")
_MIN_OPTION_VALUES = {
    **dict.fromkeys(
        (
            "max_evals",
            "parallelism",
            "epochs",
            "worker_memory",
            "wave_width",
            "local_steps",
        ),
        1,
    ),
    **dict.fromkeys(("tuning_batch_size", "batch_size"), 2),
}


@dataclass(frozen=True)
class JobOptions:
    """Configuration for a pipeline run.

    `utilisation` is the fraction of `worker_memory` that one load of training rows may use, and `seed` seeds the
    hyperparameter search. See `TrainingParallelism` for `batch_size`, `wave_width` and `local_steps`.
    Sizes set to None are derived from the data.
    """

    train_fraction: float = TRAIN_FRACTION
    split: SplitKind = "random"
    max_evals: int = MAX_EVALS
    parallelism: int = 1
    epochs: int = EPOCHS
    utilisation: float = UTILISATION
    worker_memory: int = WORKER_MEMORY
    model_name: str = stages.MODEL_NAME
    seed: int = SEED
    tuning_batch_size: int | None = None
    batch_size: int | None = None
    wave_width: int | None = None
    local_steps: int = LOCAL_STEPS

    def __post_init__(self):
        """Fail fast on invalid options that a later stage would only reject hours into the run."""
        if self.split not in get_args(SplitKind):
            raise ValueError(
                f"split must be one of {', '.join(get_args(SplitKind))}, not {self.split!r}."
            )
        for name in ("train_fraction", "utilisation"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must lie above 0 and up to 1, not at {getattr(self, name)}."
                )
        for name, minimum in _MIN_OPTION_VALUES.items():
            if (value := getattr(self, name)) is not None and value < minimum:
                raise ValueError(f"{name} must be at least {minimum}, not {value}.")


def run_fare_job(
    warehouse: Warehouse, path: str, options: JobOptions = JobOptions()
) -> FitResult:
    """Ingest, clean and split the CSV data at `path`, then tune, train, validate and save the model.

    Each stage persists its tables in the warehouse, so an interrupted run resumes when given the same run ID.
    """
    _check_restart_options(warehouse, path, options)
    rank_error = 0.0 if options.split == "keyed" else stages.RANK_ERROR
    stages.prepare(
        warehouse,
        stages.ingest(warehouse, path),
        options.split,
        options.train_fraction,
        rank_error,
    )
    train_count = stages.publish_train_stats(warehouse).first().train_rows
    if not train_count:
        raise ValueError(
            f"No trip in {path} is clean and on the train side, so there is nothing to train on."
        )
    log.info("Prepared %d train rows.", train_count)

    worker_memory = options.worker_memory
    train_parallelism = TrainingParallelism(
        options.batch_size, options.wave_width, options.local_steps
    )
    stages.tune(
        warehouse,
        options.max_evals,
        options.parallelism,
        worker_memory,
        options.seed,
        options.tuning_batch_size,
    )
    result = stages.train(
        warehouse,
        options.model_name,
        options.epochs,
        options.utilisation,
        worker_memory,
        train_parallelism,
    )
    log.info(
        "Saved the model '%s' in %s; its validation RMSE is %s.",
        options.model_name,
        warehouse.root,
        result.rmse,
    )
    return result


def build_run_report(warehouse: Warehouse, result: FitResult) -> DataFrame:
    """Build a one-row report of a completed run: row counts, hyperparameters, RMSE and mean-fare baseline RMSE."""
    mean_fare = warehouse.table("stats").first().mean_fare
    tables = {
        "read_rows": "typed_trips",
        "train_rows": "train",
        "sample_rows": "sample",
    }
    return warehouse.table("valid").select(
        *(
            F.lit(warehouse.table(table).count()).cast("bigint").alias(name)
            for name, table in tables.items()
        ),
        F.count("*").alias("valid_rows"),
        *(
            F.lit(value).alias(name)
            for name, value in asdict(stages.read_best_settings(warehouse)).items()
        ),
        F.lit(result.rmse).cast("double").alias("rmse"),
        F.sqrt(F.avg((F.col(TARGET) - mean_fare) ** 2)).alias("baseline_rmse"),
    )


def _check_restart_options(
    warehouse: Warehouse, path: str, options: JobOptions
) -> None:
    """Record the options the run's tables depend on. Reject changes on restart, as they would be silently ignored."""
    options_table = warehouse.run_table("options")
    requested = {
        name: str(value)
        for name, value in {"path": path, **asdict(options)}.items()
        if name not in RESTART_MUTABLE_OPTIONS
    }
    if not warehouse.exists(options_table):
        options_df = create_small_df(
            warehouse.spark, list(requested.items()), "name string, value string"
        )
        warehouse.publish(options_table, options_df.coalesce(1))
    elif changed := [
        f"{name}={value}"
        for name, value in warehouse.table(options_table).collect()
        if requested[name] != value
    ]:
        raise ValueError(
            f"The run {warehouse.run_id} began with {', '.join(changed)}. Keep that, or use a new run id."
        )


def csv_to_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline on the trip exports, split by trip ID, and score the validation set with the saved model."""
    warehouse = Warehouse(spark, out_dir)
    options = JobOptions(split="keyed")
    result = run_fare_job(warehouse, restore_trip_exports(spark, data_dir), options)
    return stages.predict_validation_rows(
        warehouse, options.model_name, result, ORIGIN_COLUMNS
    )
