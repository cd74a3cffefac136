"""Jobs that fit simple fare models as baselines for the neural networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.functions.losses import error_metrics
from faremill.operators.baselines import (
    monthly_backtest,
    fit_ridge_baseline,
    with_route_fare,
)
from faremill.operators.fleet_lines import fit_fleet_regressions
from faremill.plans.inputs import read_keyed_split, read_plausible_trips
from faremill.sources.storage import materialize
from faremill.sources.tables import create_small_df
from faremill.spec import TARGET


def linear_fare_baseline(
    spark: SparkSession, data_dir: str, penalty: float = 0.001
) -> DataFrame:
    """Fit a ridge regression on the network's features and score the validation set to get a baseline RMSE."""
    split_df = read_keyed_split(spark, data_dir)
    train_df = split_df.filter("split = 'train'")
    valid_df = split_df.filter("split = 'valid'")
    prediction_col = fit_ridge_baseline(train_df, penalty)
    if prediction_col is None:
        return create_small_df(
            spark,
            [],
            f"trip_id bigint, {TARGET} double, predicted_fare double, rmse double",
        )
    return _with_rmse(
        valid_df.select("trip_id", TARGET, prediction_col.alias("predicted_fare"))
    )


def route_fare_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation set with a lookup baseline based on trip distance and historical route fares.

    Tolls and flat fares are route-specific, so a linear model cannot capture them. A network that does not
    beat this baseline has not learned them from the coordinates.
    """
    split_df = read_keyed_split(spark, data_dir)
    predictions = with_route_fare(
        split_df.filter("split = 'valid'"), train=split_df.filter("split = 'train'")
    )
    return _with_rmse(
        predictions.select("trip_id", TARGET, "route_rows", "predicted_fare")
    )


def smooth_l1_fleet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each fleet's base fare and per-kilometre rate using the outlier-robust smooth L1 training loss."""
    return fit_fleet_regressions(read_plausible_trips(spark, data_dir))


def rolling_month_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, scoring each month with a linear fare model fitted on all earlier trips."""
    return monthly_backtest(read_plausible_trips(spark, data_dir))


def _with_rmse(predictions: DataFrame) -> DataFrame:
    predictions = materialize(predictions)
    ((rmse,),) = (
        predictions.selectExpr(f"predicted_fare - {TARGET} AS error")
        .agg(*error_metrics("rmse"))
        .collect()
    )
    return predictions.withColumn("rmse", F.lit(rmse).cast("double"))
