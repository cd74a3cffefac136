"""Interpretability and diagnostic jobs for the latest model."""

from pyspark.sql import DataFrame, SparkSession

from faremill.operators.adaptation import mean_loss_gradient
from faremill.operators.cleaning import deduplicate_plausible
from faremill.operators.inspection import (
    partial_dependence_on_hour,
    estimate_dropout_uncertainty,
    feature_importance,
)
from faremill.plans.inputs import load_latest_model, read_plausible_trips
from faremill.sources.tables import read_table


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's feature importance by permuting each feature across all trips."""
    return feature_importance(
        read_plausible_trips(spark, data_dir),
        load_latest_model(spark, data_dir).network,
    )


def fare_dependence_on_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's partial dependence on hour of day by scoring every trip at each hour."""
    return partial_dependence_on_hour(
        read_plausible_trips(spark, data_dir),
        load_latest_model(spark, data_dir).network,
    )


def dropout_fare_spread(
    spark: SparkSession, data_dir: str, passes: int = 20
) -> DataFrame:
    """Estimate the latest model's prediction uncertainty for each trip using Monte Carlo dropout."""
    trips = deduplicate_plausible(read_table(spark, data_dir, "trips"))
    return estimate_dropout_uncertainty(
        trips, load_latest_model(spark, data_dir).network, passes
    )


def loss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training loss gradient for each weight of the latest model to assess its fit to the current trips."""
    return mean_loss_gradient(
        read_plausible_trips(spark, data_dir),
        load_latest_model(spark, data_dir).network,
    )
