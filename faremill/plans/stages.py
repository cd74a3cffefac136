"""Pipeline stages. Each reads upstream tables from the run's warehouse and publishes its own outputs there.

A stage is skipped if the run has already completed its output tables, so an interrupted run can be
resumed by restarting it with the same run id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.functions.search_space import HYPERPARAMETERS
from faremill.operators.batching import max_rows_in_memory, tuning_sample_size
from faremill.operators.cleaning import clean_trips
from faremill.operators.scaling import TrainProfile, feature_stats
from faremill.operators.scoring import predicted_fare
from faremill.operators.search import TrialRunner, run_search
from faremill.operators.splitting import SplitKind, sample_approx_rows, with_split
from faremill.operators.training import (
    FitResult,
    FitPlan,
    TrainingParallelism,
    Settings,
    fit,
    init_network,
)
from faremill.operators.trial_logs import best_trials, finished_loss
from faremill.sources.models import Model, ModelStore
from faremill.sources.text_lines import ORIGIN_COLUMNS
from faremill.sources.trip_csv import ingest_trip_files
from faremill.sources.warehouse import Warehouse
from faremill.spec import (
    EPOCHS,
    MAX_EVALS,
    MODEL_COLUMNS,
    PICKUP_TIME,
    SEED,
    TARGET,
    TRAIN_FRACTION,
    UTILISATION,
    WORKER_MEMORY,
)

MODEL_NAME = "fare_model"
# Rank error of the single-pass approximate quantiles used to prepare CSV input, unless the split is keyed.
RANK_ERROR = 0.0001


def ingest(warehouse: Warehouse, path: str) -> DataFrame:
    """Parse each CSV file using its own header into `typed_trips` and `malformed_lines`, and return `typed_trips`."""
    if not warehouse.finished("typed_trips", "malformed_lines"):
        ingest_trip_files(path, warehouse)
    return warehouse.table("typed_trips")


def split_trips(
    trips: DataFrame,
    kind: SplitKind = "keyed",
    train_fraction: float = TRAIN_FRACTION,
    rank_error: float = 0.0,
) -> DataFrame:
    """Return cleaned trips with their id columns, features and a train/validation label in `split`."""
    if kind == "keyed" and "trip_id" not in trips.columns:
        raise ValueError("A keyed split needs the column trip_id.")
    if set(ORIGIN_COLUMNS) <= set(trips.columns):
        trips = trips.withColumn("row_key", F.xxhash64(*ORIGIN_COLUMNS))
    id_columns = [
        name
        for name in (*ORIGIN_COLUMNS, "trip_id", "row_key")
        if name in trips.columns
    ]
    cleaned_trips = clean_trips(trips, rank_error).select(
        *id_columns, PICKUP_TIME, *MODEL_COLUMNS
    )
    return with_split(cleaned_trips, kind, train_fraction, rank_error)


def prepare(
    warehouse: Warehouse,
    trips: DataFrame,
    kind: SplitKind = "keyed",
    train_fraction: float = TRAIN_FRACTION,
    rank_error: float = 0.0,
) -> None:
    """Publish the output of `split_trips` as `train` (with a `monotonic_id` column) and `valid` in a single pass."""
    if not warehouse.finished("train", "valid"):
        split_df = split_trips(trips, kind, train_fraction, rank_error)
        columns = [name for name in split_df.columns if name != "split"]
        indexed_df = split_df.withColumn(
            "monotonic_id", F.monotonically_increasing_id()
        )
        warehouse.route(
            indexed_df, "split", {"train": [*columns, "monotonic_id"], "valid": columns}
        )


def prepared_rows(warehouse: Warehouse) -> DataFrame:
    """Return the union of the published `train` and `valid` tables, labelled by a `split` column."""
    train_df, valid_df = (
        warehouse.table(split).withColumn("split", F.lit(split))
        for split in ("train", "valid")
    )
    return train_df.unionByName(valid_df, allowMissingColumns=True)


def publish_train_stats(
    warehouse: Warehouse, train: DataFrame | None = None
) -> DataFrame:
    """Publish and return `stats`, a single row of statistics for the training set (the `train` table by default)."""
    if warehouse.finished("stats"):
        return warehouse.table("stats")
    return warehouse.publish(
        "stats", feature_stats(warehouse.table("train") if train is None else train)
    )


def publish_tuning_sample(
    warehouse: Warehouse,
    worker_memory: int = WORKER_MEMORY,
    train: DataFrame | None = None,
) -> DataFrame:
    """Publish and return `sample`, a random sample of the training set small enough for a tuning trial."""
    if warehouse.finished("sample"):
        return warehouse.table("sample")
    train = warehouse.table("train") if train is None else train
    total_rows = publish_train_stats(warehouse, train).first().train_rows
    sample = sample_approx_rows(
        train.drop("monotonic_id", PICKUP_TIME),
        tuning_sample_size(train, worker_memory),
        total_rows,
    )
    return warehouse.publish("sample", sample.hint("rebalance"))


def create_trial_runner(
    warehouse: Warehouse,
    parallelism: int,
    worker_memory: int = WORKER_MEMORY,
    batch_size: int | None = None,
) -> TrialRunner:
    """Create a trial runner for the published sample, using the published statistics for feature scaling."""
    profile = TrainProfile.from_stats(publish_train_stats(warehouse))
    return TrialRunner(
        publish_tuning_sample(warehouse, worker_memory),
        profile,
        parallelism,
        batch_size,
    )


def tune(
    warehouse: Warehouse,
    max_evals: int = MAX_EVALS,
    parallelism: int = 1,
    worker_memory: int = WORKER_MEMORY,
    seed: int = SEED,
    batch_size: int | None = None,
) -> DataFrame:
    """Run a hyperparameter search, publish the best trial's settings as `best_settings`, and return the trial log."""
    trials = run_search(
        create_trial_runner(warehouse, parallelism, worker_memory, batch_size),
        warehouse,
        max_evals,
        seed,
    )
    warehouse.publish(
        "best_settings", trials.filter("is_best").select(*HYPERPARAMETERS).coalesce(1)
    )
    return trials


def adopt_best_trial(warehouse: Warehouse, trial_log: DataFrame) -> None:
    """Publish the best logged trial's hyperparameters as `best_settings` instead of running a new search."""
    if not warehouse.finished("best_settings"):
        best_trial = best_trials(trial_log.withColumn("loss", finished_loss()), count=1)
        warehouse.publish("best_settings", best_trial.select(*HYPERPARAMETERS))


def read_best_settings(warehouse: Warehouse) -> Settings:
    """Read the published `best_settings` table into a `Settings` object."""
    rows = warehouse.table("best_settings").collect()
    if not rows:
        raise ValueError(
            "No tuning trial has finished with a finite loss, so there are no settings to train with."
        )
    return Settings.from_row(rows[0])


def train(
    warehouse: Warehouse,
    model_name: str = MODEL_NAME,
    epochs: int = EPOCHS,
    utilisation: float = UTILISATION,
    worker_memory: int = WORKER_MEMORY,
    pace: TrainingParallelism = TrainingParallelism(),
) -> FitResult:
    """Fit a new network on the full training set with the best settings, validate it and save it as `model_name`.

    The saved network uses the mean embedding for category values beyond those in the training set.
    """
    profile = TrainProfile.from_stats(publish_train_stats(warehouse))
    settings = read_best_settings(warehouse)
    train_df = warehouse.table("train")
    plan = FitPlan.for_settings(
        profile.rows,
        settings,
        epochs,
        max_rows_in_memory(train_df, worker_memory, utilisation),
        pace,
    )
    result = fit(
        train_df,
        warehouse.table("valid"),
        init_network(profile, settings),
        plan,
        warehouse,
    )
    ModelStore(warehouse).save(
        Model(model_name, result.network.covering_all_categories())
    )
    return result


def predict_validation_rows(
    warehouse: Warehouse, model_name: str, result: FitResult, id_columns: Sequence[str]
) -> DataFrame:
    """Return the validation rows with the saved model's predicted fare and the overall validation RMSE."""
    return warehouse.table("valid").select(
        *id_columns,
        TARGET,
        predicted_fare(ModelStore(warehouse).load(model_name).network).alias(
            "predicted_fare"
        ),
        F.lit(result.rmse).cast("double").alias("rmse"),
    )
