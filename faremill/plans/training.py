"""Jobs that train new networks or adapt the latest saved one. Models are saved to the warehouse's `ModelStore`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.functions.draws import in_hash_sample
from faremill.functions.losses import error_metrics
from faremill.operators.adaptation import recalibrated, tune_output_layer
from faremill.operators.batching import max_rows_in_memory
from faremill.operators.scaling import TrainProfile, feature_stats
from faremill.operators.scoring import can_score, predicted_fare, with_errors
from faremill.operators.training import (
    FitPlan,
    Settings,
    fit,
    read_fit_history,
    fit_network,
    init_network,
)
from faremill.plans import stages
from faremill.plans.inputs import (
    load_latest_model,
    read_plausible_trips,
    init_prepared_run,
    init_training_run,
)
from faremill.sources.models import Model, ModelStore
from faremill.sources.tables import create_small_df
from faremill.sources.warehouse import Warehouse
from faremill.spec import EPOCHS, TARGET, TRAIN_FRACTION

CURVE_PERCENTS = (1, 10, 100)
# A pretrained network needs a lower learning rate than one trained from scratch.
RETRAIN_RATE = 0.01
RETRAIN_DECAY = 0.001


def train_fare_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on the full training set with the best logged settings, save the model, and score the validation set.

    Each epoch's training loss, validation loss and RMSE are logged and stored with that epoch's checkpoint.
    """
    warehouse = init_training_run(spark, data_dir, out_dir, "keyed")
    return stages.predict_validation_rows(
        warehouse, stages.MODEL_NAME, stages.train(warehouse), ["trip_id"]
    )


def train_chronological_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on earlier trips, save the model, and score the latest 5% to simulate production use."""
    warehouse = init_training_run(spark, data_dir, out_dir, "chronological")
    model_name = f"{stages.MODEL_NAME}_chronological"
    return stages.predict_validation_rows(
        warehouse, model_name, stages.train(warehouse, model_name), ["trip_id"]
    )


def training_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = EPOCHS
) -> DataFrame:
    """Train as in `train_fare_model` and return per-epoch row counts, steps and losses to help choose `epochs`."""
    warehouse = init_training_run(spark, data_dir, out_dir, "keyed")
    stages.train(warehouse, epochs=epochs)
    return read_fit_history(warehouse)


def learning_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on increasing fractions of the training set to measure the gain over a tuning-sized sample.

    The samples are nested. Each network is evaluated on the full validation set, against a baseline
    that predicts its sample's mean fare.
    """
    warehouse = init_training_run(spark, data_dir, out_dir)
    train_df = warehouse.table("train")
    valid_df = warehouse.table("valid")
    settings = stages.read_best_settings(warehouse)
    valid_count, points = valid_df.count(), []
    for percent in CURVE_PERCENTS:
        sample = train_df.filter(
            in_hash_sample("trip_id", TRAIN_FRACTION * percent / 100)
        )
        profile = TrainProfile.from_stats(feature_stats(sample))
        metrics = (
            _fit_and_evaluate(sample, valid_df, profile, settings)
            if profile.rows >= 2
            else (None, None, None)
        )
        points.append((percent, profile.rows, valid_count, *metrics))
    schema = "train_percent int, fit_rows bigint, valid_rows bigint, rmse double, mae double, baseline_mae double"
    return create_small_df(spark, points, schema)


def _fit_and_evaluate(
    train: DataFrame, valid: DataFrame, profile: TrainProfile, settings: Settings
) -> tuple:
    """Fit a new network and return its validation RMSE and MAE, plus the MAE of the mean-fare baseline."""
    plan = FitPlan.for_settings(
        profile.rows, settings, EPOCHS, max_rows_in_memory(train)
    )
    network = fit_network(
        train, init_network(profile, settings), plan
    ).covering_all_categories()
    baseline_mae = F.avg(F.abs(F.col(TARGET) - profile.mean_fare))
    return tuple(
        with_errors(valid, network)
        .agg(*error_metrics("rmse", "mae"), baseline_mae)
        .collect()[0]
    )


def warm_start_retrain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Continue training the latest model on current data, save both versions, and score the validation set with each."""
    warehouse = init_prepared_run(spark, data_dir, out_dir)
    base_model = load_latest_model(spark, data_dir)
    train_df, valid_df = (
        warehouse.table(split).filter(can_score(base_model.network))
        for split in ("train", "valid")
    )
    network = base_model.network
    if train_count := train_df.count():
        plan = FitPlan.for_rows(
            train_count,
            RETRAIN_RATE,
            RETRAIN_DECAY,
            EPOCHS,
            max_rows_in_memory(train_df),
        )
        network = fit(train_df, valid_df, base_model.network, plan, warehouse).network
        ModelStore(warehouse).save(
            base_model, Model(f"{base_model.name}_retrained", network)
        )
    return valid_df.select(
        "trip_id",
        TARGET,
        predicted_fare(base_model.network).alias("old_fare"),
        predicted_fare(network).alias("new_fare"),
    )


def recalibrate_batch_norm(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute and return the latest model's batch norm statistics on current trips, saving both model versions."""
    base_model = load_latest_model(spark, data_dir)
    unit_stats = []
    if network := recalibrated(
        read_plausible_trips(spark, data_dir), base_model.network
    ):
        ModelStore(Warehouse(spark, out_dir)).save(
            base_model, Model(f"{base_model.name}_recalibrated", network)
        )
        tensors = network.tensors()
        unit_stats = [
            (
                layer,
                unit,
                tensors["running_mean", layer][unit, 0],
                tensors["running_var", layer][unit, 0],
            )
            for layer, width in enumerate(network.layout.norm_widths)
            for unit in range(width)
        ]
    return create_small_df(
        spark,
        unit_stats,
        "layer_no int, unit_no int, running_mean double, running_var double",
    )


def finetune_output_layer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: int = 10,
    rate: float = 0.05,
    decay: float = 0.01,
) -> DataFrame:
    """Fine-tune the latest model's output layer on current fares, save both versions, and return the step history.

    This is a cheap way to adapt to a tariff change, since the features learned by the hidden layers remain valid.
    """
    base_model = load_latest_model(spark, data_dir)
    history = tune_output_layer(
        read_plausible_trips(spark, data_dir), base_model.network, steps, rate, decay
    )
    if history:
        ModelStore(Warehouse(spark, out_dir)).save(
            base_model, Model(f"{base_model.name}_finetuned", history[-1].network)
        )
    rows = []
    for step_no, step in enumerate(history):
        tensors = step.network.tensors()
        weight = tensors["out_weight", 0].ravel()
        bias = tensors["out_bias", 0].item()
        rows.append((step_no, weight, bias, step.smooth_l1, step.rmse))
    schema = "step int, out_weight array<double>, out_bias double, smooth_l1 double, rmse double"
    return create_small_df(spark, rows, schema)
