"""Exploratory analysis jobs for plausible trips: feature relationships, split balance, leakage and drift."""

from pyspark.sql import DataFrame, SparkSession

from faremill.operators.cleaning import filter_plausible
from faremill.operators.drift import (
    drift_by_month,
    measure_split_leakage,
    compare_split_distributions,
)
from faremill.operators.ordering import with_row_key
from faremill.operators.profiling import compute_correlations, fares_by_calendar
from faremill.operators.splitting import (
    chronological_split_label,
    keyed_split_label,
    random_split_label,
)
from faremill.plans.inputs import read_plausible_trips
from faremill.sources.tables import read_table
from faremill.spec import CONTINUOUS, MODEL_COLUMNS, PICKUP_TIME, TARGET


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and validation distributions per column for the keyed and chronological splits."""
    trips = read_plausible_trips(spark, data_dir)
    split_labels = {
        "keyed": keyed_split_label(),
        "chronological": chronological_split_label(trips),
    }
    return compare_split_distributions(trips, split_labels, [TARGET, *CONTINUOUS])


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation rows that have a duplicate in the training set, for each split strategy.

    Records can be delivered more than once, and a random split assigns each duplicate independently, leaking
    training data into the validation RMSE. The other two strategies keep duplicates in the same split.
    """
    trips = read_plausible_trips(spark, data_dir).select("trip_id", PICKUP_TIME)
    split_labels = {
        "random": random_split_label(),
        "keyed": keyed_split_label(),
        "chronological": chronological_split_label(trips),
    }
    return measure_split_leakage(with_row_key(trips), split_labels)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the fare and the nine features."""
    return compute_correlations(read_plausible_trips(spark, data_dir), MODEL_COLUMNS)


def fare_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares by weekday and hour, with subtotals, to assess how informative the categorical features are."""
    return fares_by_calendar(read_plausible_trips(spark, data_dir))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift between scoring requests and the trips used for training."""
    requests = filter_plausible(
        read_table(spark, data_dir, "fare_requests"), priced=False
    ).dropDuplicates(["request_id"])
    return drift_by_month(read_plausible_trips(spark, data_dir), requests)
