"""Jobs that evaluate saved models on the current trip data."""

from pyspark.sql import DataFrame, SparkSession

from faremill.operators.cleaning import clean_trips
from faremill.operators.evaluation import (
    compute_calibration_bins,
    compare_models_by_month,
    error_quantiles_by_fleet,
    errors_by_cell,
    errors_by_segment,
    estimate_rmse_stderr,
    top_errors_per_fleet,
)
from faremill.operators.scoring import score_models, with_errors
from faremill.plans.inputs import (
    read_keyed_split_rows,
    load_latest_model,
    read_plausible_trips,
)
from faremill.sources.models import model_batches, get_latest_models
from faremill.sources.tables import read_table

VALID_PERCENTS = (1, 2, 5, 10, 20)


def validate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation set with every saved model and rank the models by RMSE."""
    valid_df = read_keyed_split_rows(spark, data_dir, "valid")
    scores = score_models(
        valid_df, model_batches(read_table(spark, data_dir, "fare_models"))
    ).drop("mean_prediction")
    # An unpartitioned window is safe here: it holds one small row per model, regardless of the trip count.
    rank_expr = "row_number() OVER (ORDER BY rmse NULLS LAST, model_id)"
    return scores.selectExpr("*", f"IF(rmse IS NULL, NULL, {rank_expr}) AS rmse_rank")


def holdout_size_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the standard error of the latest model's RMSE for 1-20% holdouts, to help choose the train fraction."""
    trips = clean_trips(read_table(spark, data_dir, "trips"))
    return estimate_rmse_stderr(
        trips, load_latest_model(spark, data_dir).network, VALID_PERCENTS
    )


def compare_newest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired per-trip comparison of the two latest models, aggregated by month."""
    latest, previous = get_latest_models(read_table(spark, data_dir, "fare_models"), 2)
    return compare_models_by_month(
        read_plausible_trips(spark, data_dir), latest.network, previous.network
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the latest model's errors by time, passenger count and trip length."""
    return errors_by_segment(_latest_model_errors(spark, data_dir))


def error_by_pickup_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest model's errors by pickup location on a 0.01-degree grid."""
    return errors_by_cell(_latest_model_errors(spark, data_dir))


def worst_errors_per_fleet(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """List each fleet's trips with the largest absolute prediction errors, which may be undetected data entry errors."""
    return top_errors_per_fleet(
        _latest_model_errors(spark, data_dir).filter("fleet_id IS NOT NULL"), count
    )


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and actual fares for each prediction decile."""
    return compute_calibration_bins(
        _latest_model_errors(spark, data_dir), bins=10
    ).withColumnRenamed("bin_no", "decile")


def fleet_error_quantiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Compute approximate quantiles of the latest model's errors for each fleet."""
    return error_quantiles_by_fleet(
        _latest_model_errors(spark, data_dir).filter("fleet_id IS NOT NULL"), rank_error
    )


def _latest_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_errors(
        read_plausible_trips(spark, data_dir),
        load_latest_model(spark, data_dir).network,
    )
