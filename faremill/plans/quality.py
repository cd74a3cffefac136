"""Data quality jobs that profile the raw trips and report the impact of the cleaning rules."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.operators.cleaning import (
    distance_limit,
    distance_limits,
    violations_by_fleet,
    funnel_by_month,
    is_plausible,
    get_rejected_trips,
    with_distance,
)
from faremill.operators.profiling import (
    profile_columns,
    offset_errors_by_month,
    quantiles_by_month,
)
from faremill.sources.tables import read_table
from faremill.sources.warehouse import Warehouse
from faremill.spec import COORDINATES, TARGET

LOCAL_TIME_ZONE = "America/New_York"
LIMIT_RANK_ERRORS = {"default": 0.01, "tight": 0.0001, "exact": 0.0}
MONTHLY_QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def quarantine_rejected_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the trips dropped by cleaning as `rejected_trips`, with their raw values and rule violations.

    The job fails if the accepted and quarantined row counts do not reconcile with the input count.
    """
    trips = read_table(spark, data_dir, "trips")
    limit_km = distance_limit(trips)
    quarantine_df = Warehouse(spark, out_dir).publish(
        "rejected_trips", get_rejected_trips(trips, limit_km)
    )
    ((n_total, n_accepted),) = (
        with_distance(trips)
        .agg(F.count("*"), F.count_if(is_plausible(limit_km)))
        .collect()
    )
    n_quarantined = quarantine_df.count()
    if n_accepted + n_quarantined != n_total:
        raise RuntimeError(
            f"{n_accepted} accepted and {n_quarantined} quarantined trips do not add up to {n_total}."
        )
    return quarantine_df.select("trip_id", "fleet_id", "reasons")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each month of arrivals, how many trips each cleaning rule costs."""
    trips = read_table(spark, data_dir, "trips")
    return funnel_by_month(trips, distance_limit(trips))


def fleet_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule violations by fleet and type, so that data quality issues can be fixed upstream."""
    return violations_by_fleet(read_table(spark, data_dir, "trips"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw numeric trip columns to help choose cleaning thresholds."""
    return profile_columns(
        read_table(spark, data_dir, "trips"), [TARGET, *COORDINATES, "passenger_count"]
    )


def fixed_offset_audit(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Count the trips per month whose calendar features differ between the fixed UTC offset and actual local time."""
    return offset_errors_by_month(read_table(spark, data_dir, "trips"), zone)


def distance_limit_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance limit at three accuracy levels, with an exact count of the trips exceeding each limit."""
    trips = read_table(spark, data_dir, "trips")
    limits = dict(
        zip(LIMIT_RANK_ERRORS, distance_limits(trips, list(LIMIT_RANK_ERRORS.values())))
    )
    summary_structs = (
        F.struct(
            F.lit(accuracy).alias("accuracy"),
            F.count("distance_km").alias("n_rows"),
            F.lit(limit_km if math.isfinite(limit_km) else None)
            .cast("double")
            .alias("limit_km"),
            F.count_if(F.col("distance_km") > limit_km).alias("rows_above"),
        )
        for accuracy, limit_km in limits.items()
    )
    return (
        with_distance(trips)
        .agg(F.array(*summary_structs).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def monthly_quantiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate monthly fare and distance quantiles to check that the cleaning thresholds remain suitable."""
    return quantiles_by_month(
        read_table(spark, data_dir, "trips"), MONTHLY_QUANTILES, rank_error
    )
