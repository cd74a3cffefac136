"""Test column expressions against hand-calculated values."""

import hashlib
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from faremill.functions.clock import (
    calendar_columns,
    epoch_micros,
    epoch_seconds,
    year_month,
    to_fixed_offset_time,
)
from faremill.functions.draws import in_hash_sample
from faremill.functions.geo import grid_cell, haversine_km
from faremill.functions.losses import error_metrics
from faremill.functions.numeric import quantile_rank, sample_stddev, to_sql_literal
from faremill.functions.schedule import one_cycle_rate
from faremill.functions.search_space import INTERVALS, parameter_count
from faremill.model.network import ParameterLayout
from faremill.model.optimizer import Schedule
from faremill.sources.tables import create_small_df


def values(df, column):
    return df.select(column.alias("value")).toArrow()["value"].to_pylist()


def test_haversine_from_identical_to_antipodal_points(spark):
    points = [
        (40.7, -74.0, 40.7, -74.0),
        (0.0, 0.0, 0.0, 1.0),
        (40.7, -74.0, -40.7, 106.0),
        (0.0, 0.0, 360.0, 720.0),
    ]
    df = create_small_df(spark, points, "a double, b double, c double, d double")
    expected = [0, 6371 * math.pi / 180, 6371 * math.pi, 0]
    assert values(df, haversine_km(*"abcd")) == pytest.approx(
        expected, rel=1e-7, abs=1e-9
    )
    assert values(df, haversine_km(*"abcd")) == values(df, haversine_km(*"cdab"))


def test_haversine_is_null_for_invalid_and_finite_for_huge_coordinates(spark):
    df = create_small_df(
        spark,
        [(coord, -1e308) for coord in (None, math.nan, math.inf, 1e308)],
        "a double, b double",
    )
    *invalid_input_results, huge_input_result = values(
        df, haversine_km("a", "a", "b", "b")
    )
    assert invalid_input_results == [None] * 3
    assert math.isfinite(huge_input_result)


def test_calendar_features_use_fixed_utc_offset(spark):
    timestamps = [
        datetime(2009, 6, 15, 17, 26, 21),
        datetime(2010, 1, 6, 2, 52),
        datetime(2024, 3, 10, 6, 30),
        None,
    ]
    df = create_small_df(
        spark, [(timestamp,) for timestamp in timestamps], "utc timestamp_ntz"
    )
    features = (
        df.withColumns(calendar_columns("utc", hours_back=4)).drop("utc").collect()
    )
    assert features == [(13, 1, 1), (22, 1, 2), (2, 0, 0), (None, 1, None)]


def test_hour_offset_matches_shifted_timestamp_across_days_and_weeks(spark):
    utc_df = spark.range(-400, 400).selectExpr(
        "TIMESTAMP_NTZ '1970-01-01' + id * INTERVAL 30 MINUTES AS utc"
    )
    df = utc_df.withColumn("local", to_fixed_offset_time("utc"))
    from_utc_df, from_local_df = (
        df.withColumns(columns)
        for columns in (calendar_columns("utc", 4), calendar_columns("local"))
    )
    assert from_utc_df.collect() == from_local_df.collect()


def test_pre_epoch_timestamps_round_down(spark):
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, 58, 500_000),),
        (datetime(9999, 12, 31, 23, 59, 59, 999_999),),
    ]
    df = create_small_df(spark, timestamps, "utc timestamp_ntz")
    assert values(df, epoch_seconds("utc")) == [-2, 253402300799]
    assert values(df, epoch_micros("utc")) == [-1_500_000, 253402300799_999_999]
    assert values(df, year_month("utc")) == ["1969-12", "9999-12"]


def test_hash_sample_selects_keys_with_hash_below_fraction(spark):
    hashes = [
        int(hashlib.md5(str(key).encode()).hexdigest()[:8], 16) / 2**32
        for key in range(-50, 50)
    ]
    keys_df = spark.range(-50, 50, numPartitions=1)
    for fraction in (
        0,
        0.0095,
        0.95,
        hashes[0],
        math.nextafter(hashes[0], 1),
        math.nextafter(1, 0),
        1,
    ):
        assert values(keys_df, in_hash_sample("id", fraction)) == [
            key_hash < fraction for key_hash in hashes
        ]


def test_grid_cells_round_towards_negative_infinity(spark):
    assert values(
        create_small_df(spark, [(40.759,), (-73.981,)], "x double"), grid_cell("x")
    ) == [4075, -7399]


@pytest.mark.parametrize(
    "number",
    [0.1 + 0.2, -5e-324, 1.7976931348623157e308, math.inf, 2**63 - 1, -(2**63)],
)
def test_numeric_sql_literals_round_trip(spark, number):
    assert values(spark.range(1), F.expr(to_sql_literal(number))) == [number]


def test_quantile_rank_avoids_floating_point_error():
    assert math.ceil(0.07 * 100) == 8
    assert [
        quantile_rank(0.07, 100),
        quantile_rank(0.99, 100),
        quantile_rank(0.99, 101),
        quantile_rank(0.0, 5),
    ] == [7, 99, 100, 1]


def test_stddev_of_constant_column_is_exactly_zero(spark):
    df = spark.range(0, 1001, numPartitions=7).withColumn(
        "x", F.lit(40.7) + F.col("id") * 0
    )
    assert values(df, sample_stddev("x")) == [0.0]
    assert values(df.limit(1), sample_stddev("x")) == [None]


def test_error_metrics(spark):
    errors_df = create_small_df(spark, [(0.5,), (-3.0,), (None,)], "error double")
    metrics = errors_df.agg(
        *error_metrics("n_rows", "bias", "mae", "rmse", "smooth_l1")
    ).first()
    assert metrics == pytest.approx(
        (2, -1.25, 1.75, math.sqrt(9.25 / 2), (0.125 + 2.5) / 2)
    )


def test_one_cycle_rate_matches_training_schedule(spark):
    learning_rates = values(
        spark.range(0, 40, numPartitions=1),
        one_cycle_rate(F.lit(0.08), F.col("id") / 40),
    )
    assert learning_rates == pytest.approx(
        [Schedule(0.08, 0, 1).rate(step / 40) for step in range(40)]
    )
    assert (learning_rates[0], learning_rates[10]) == pytest.approx((0.08 / 25, 0.08))


def test_parameter_count_matches_network_layout(spark):
    architectures = [[8], [64, 9], [10, 20, 30]]
    df = create_small_df(
        spark, [(widths,) for widths in architectures], "widths array<int>"
    )
    actual = values(df, parameter_count("widths"))
    assert actual == [
        ParameterLayout([(24, 12), (2, 1), (7, 4)], widths).trainable_size
        for widths in architectures
    ]


@pytest.mark.parametrize("name", INTERVALS)
def test_hyperparameters_stay_within_bounds(spark, name):
    interval = INTERVALS[name]
    low, high = values(
        create_small_df(spark, [(0.0,), (1.0,)], "unit double"),
        interval.from_unit(F.col("unit")),
    )
    assert interval.low == low < high <= interval.high
    assert high == pytest.approx(interval.high)
