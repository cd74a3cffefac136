"""Test reports on small synthetic datasets against hand-calculated results."""

import hashlib
import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from faremill.catalog import get_job_summary
from faremill.operators.evaluation import with_fare_range
from faremill.operators.scoring import with_errors
from faremill.plans.inputs import load_latest_model, read_plausible_trips
from tests import made_up

# Length of one step, defined as 0.01 degrees of latitude.
STEP_KM = 6371 * math.pi / 18000


def find_ids_in_split_range(low: float, high: float) -> list[int]:
    """Return trip IDs whose normalised keyed-split hash is in [low, high). Hashes >= 0.95 go to validation."""
    return [
        n
        for n in range(2000)
        if low <= int(hashlib.md5(b"%d" % n).hexdigest()[:8], 16) / 2**32 < high
    ]


TRAIN = find_ids_in_split_range(0, 0.8)
VALID = find_ids_in_split_range(0.99, 1)


def make_northbound_trip(trip_id: int, steps: int, fare: float, **overrides) -> dict:
    """Build a trip that ends the given number of steps due north of a fixed pickup location."""
    latitudes = {"pickup_latitude": 40.705, "dropoff_latitude": 40.705 + steps / 100}
    defaults = {
        "pickup_longitude": -73.995,
        "dropoff_longitude": -73.995,
        "passenger_count": 1,
        "fleet_id": 1,
    }
    return (
        made_up.trip(trip_id, fare_amount=fare, pickup_datetime=made_up.START)
        | latitudes
        | defaults
        | overrides
    )


def make_request(request_id: int, steps: int, **overrides) -> dict:
    return make_northbound_trip(
        request_id,
        steps,
        0.0,
        request_id=request_id,
        requested_at=made_up.START,
        **overrides
    )


def make_linear_fare_model() -> dict:
    """Build a model that predicts 2 + 3 * steps, using one hidden unit that passes the distance through."""

    def identity_batch_norm(units: int) -> dict:
        params = {
            "gamma": 1.0,
            "beta": 0.0,
            "running_mean": 0.0,
            "running_var": 1 - 1e-5,
        }
        return {name: [value] * units for name, value in params.items()}

    layer = {"weight": [[0.0] * 22 + [1.0]], "bias": [0.0], **identity_batch_norm(1)}
    scaling = {
        "feature_mean": [0.0] * 6,
        "feature_stddev": [STEP_KM] * 6,
        "input_norm": identity_batch_norm(6),
    }
    return made_up.make_model_record(
        1,
        "tariff",
        1,
        [1],
        hidden_layers=[layer],
        out_weight=[3.0],
        out_bias=2.0,
        **scaling
    )


@pytest.fixture
def report(spark, data_dir_of):
    def run_report(job_name: str, **tables: list[dict]) -> list:
        return sorted(
            get_job_summary()[job_name](
                spark, data_dir_of(fare_models=[make_linear_fare_model()], **tables)
            ).collect()
        )

    return run_report


def assert_rows(actual: list, *expected: tuple) -> None:
    assert list(map(tuple, actual)) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


def test_fare_ranges_add_residual_quantiles_and_clip_to_plausible_bounds(report):
    # The 21 one-step trips are predicted at 5 and cost 2.5 to 22.5; the 2nd and 20th fares set the bounds.
    trips = [make_northbound_trip(n, 1, 2.5 + n) for n in range(21)] + [
        make_northbound_trip(99, 30, 3.0)
    ]
    actual = report(
        "quote_fare_ranges",
        trips=trips,
        fare_requests=[make_request(1, 1), make_request(2, 5), make_request(3, 20)],
    )
    assert_rows(actual, (1, 5.0, 3.5, 21.5), (2, 17.0, None, None), (3, 62.0, 2.5, 2.5))


def test_fare_ranges_cover_90_percent_of_holdout_fares(spark, medium_dir):
    errors_df = with_errors(
        read_plausible_trips(spark, medium_dir),
        load_latest_model(spark, medium_dir).network,
    )
    is_holdout = F.xxhash64("trip_id") % 3 == 0
    ranges_df = with_fare_range(
        errors_df.filter(is_holdout), errors_df.filter(~is_holdout), 0.05, 0.95
    )
    metric_exprs = (
        "avg(int(fare_amount BETWEEN low_fare AND high_fare))",
        "min(low_fare)",
        "max(high_fare)",
    )
    coverage, min_fare, max_fare = ranges_df.selectExpr(*metric_exprs).first()
    assert coverage == pytest.approx(0.9, abs=0.02)
    assert 2.5 <= min_fare < max_fare <= 200


def test_route_baseline_adds_smoothed_route_residual(report):
    # The linear fit is 2 + 3 * steps. Two equal-length routes have five trips each, with residuals of +2 and -2.
    other_route = {"pickup_longitude": -73.905, "dropoff_longitude": -73.905}
    trips = [
        *(make_northbound_trip(n, 1, 7.0) for n in TRAIN[:5]),
        *(make_northbound_trip(n, 1, 3.0, **other_route) for n in TRAIN[5:10]),
        make_northbound_trip(TRAIN[10], 3, 11.0),
        make_northbound_trip(VALID[0], 1, 9.0),
        make_northbound_trip(VALID[1], 2, 12.0),
    ]
    rmse = math.sqrt((3**2 + 4**2) / 2)
    actual = report("route_fare_baseline", trips=trips)
    assert_rows(actual, (VALID[0], 9.0, 5, 6.0, rmse), (VALID[1], 12.0, 0, 8.0, rmse))


def test_holdout_precision_counts_duplicates_as_one_trip(report):
    # Errors of 1 (duplicated) and 5 give an MSE of 9. Per trip, the squared errors deviate from it by -16 and +16 in total.
    trips = [make_northbound_trip(VALID[0], 1, 6.0)] * 2 + [
        make_northbound_trip(find_ids_in_split_range(0.9, 0.95)[0], 1, 10.0)
    ]
    small_holdouts = ((percent, 2, 1, 1.0, None) for percent in (1, 2, 5))
    large_holdouts = ((percent, 3, 2, 3.0, 32 / 3 / 6) for percent in (10, 20))
    assert_rows(
        report("holdout_size_precision", trips=trips), *small_holdouts, *large_holdouts
    )


def test_fleet_faults_are_counted_by_type(report):
    swapped = {
        "pickup_latitude": -74.0,
        "dropoff_latitude": -73.9,
        "pickup_longitude": 40.7,
        "dropoff_longitude": 40.8,
    }
    trips = [
        make_northbound_trip(1, 1, 5.0),
        make_northbound_trip(2, 1, 5.0, dropoff_longitude=0.0),
        make_northbound_trip(3, 1, 5.0, **swapped),
        make_northbound_trip(4, 1, -1.0),
        make_northbound_trip(5, 1, 5.0, fleet_id=2),
    ]
    actual = report("fleet_fault_report", trips=trips)
    assert_rows(
        actual, (1, 4, 3, 1, 1, 0.75, "dropoff_longitude"), (2, 1, 0, 0, 0, 0.0, None)
    )


def test_scaling_vectors_use_train_rows_and_minimum_divisor(report):
    trips = [
        make_northbound_trip(n, steps, 5.0, passenger_count=2 * steps)
        for n, steps in zip(TRAIN, (1, 2, 3))
    ]
    (actual,) = report(
        "scaling_vectors", trips=[*trips, make_northbound_trip(VALID[0], 1, 5.0)]
    )
    assert actual.means == pytest.approx(
        [40.705, -73.995, 40.725, -73.995, 4, 2 * STEP_KM]
    )
    assert actual.divisors == pytest.approx([1e-5, 1e-5, 0.01, 1e-5, 2, STEP_KM])


def test_queued_trial_similar_to_best_trials_ranks_first(report):
    # Only the layer count varies: the two low-loss trials have one layer, and the 18 high-loss trials have two.
    def make_trial(trial_id: int, n_layers: int, **overrides) -> dict:
        return made_up.make_trial_record(
            0, 1, n_layers=n_layers, loss=float(n_layers)
        ) | {"trial_id": trial_id, **overrides}

    queued = [
        make_trial(100 + layers, layers, status="new", loss=None) for layers in (1, 2)
    ]
    peak_density = 1 / (0.2 * math.sqrt(2 * math.pi))
    base_score = 6 * math.log(
        (1 + 2 * peak_density) / 3 / ((1 + 18 * peak_density) / 19)
    )
    actual = report(
        "rank_queued_trials",
        tuning_trials=[*(make_trial(n, 1 + (n >= 2)) for n in range(20)), *queued],
    )
    assert_rows(
        actual,
        (101, 1, base_score + math.log(3 / 5 * 21), 1),
        (102, 1, base_score + math.log(1 / 5 * 21 / 19), 2),
    )


def test_drift_psi_uses_smoothed_proportions_over_ten_bins(report):
    # The five trips and five requests each fall in one bin, with a smoothed proportion of 0.55 (0.05 for empty bins).
    requests = [make_request(n, 1, passenger_count=3) for n in range(5)]
    actual = report(
        "request_feature_drift",
        trips=[make_northbound_trip(n, 1, 5.0) for n in range(5)],
        fare_requests=requests * 2,
    )
    assert len(actual) == 6
    assert_rows(
        [row for row in actual if row.psi],
        ("2024-01", "passenger_count", 5, math.log(11)),
    )


def test_split_balance_reports_means_and_ks_statistic(report):
    fares = dict(
        zip(
            [TRAIN[0], VALID[0], TRAIN[1], VALID[1], TRAIN[2]],
            [4.0, 7.0, 6.0, 9.0, 8.0],
        )
    )
    trips = [
        make_northbound_trip(
            n, 1, fare, pickup_datetime=made_up.START + timedelta(days=day)
        )
        for day, (n, fare) in enumerate(fares.items())
    ]
    actual = [
        row
        for row in report("split_balance", trips=trips)
        if row.column_name == "fare_amount"
    ]
    expected_chronological = "chronological", "fare_amount", 4, 1, 6.5, 8.0, 3 / 4
    assert_rows(
        actual, expected_chronological, ("keyed", "fare_amount", 3, 2, 6.0, 8.0, 2 / 3)
    )


def test_calibration_deciles_have_equal_row_counts(report):
    trips = [
        make_northbound_trip(
            100 - steps, steps, 2.0 + 3 * steps + (1 if steps % 2 else 7)
        )
        for steps in range(1, 21)
    ]
    expected = (
        (n, 2, 6.0 * n - 1, 6.0 * n + 2, 6 * n + 0.5, 6 * n + 4.5, 5.0)
        for n in range(1, 11)
    )
    assert_rows(report("calibration_deciles", trips=trips), *expected)


def test_rolling_backtest_uses_linear_fit_from_prior_months(report):
    january = [
        make_northbound_trip(n, steps, 2.0 + 3 * steps)
        for n, steps in enumerate([1, 3] * 50)
    ]
    february = [
        make_northbound_trip(200 + n, 4, fare, pickup_datetime=datetime(2024, 2, 9))
        for n, fare in enumerate((15.0, 7.0))
    ]
    actual = report("rolling_month_backtest", trips=january + february + february[:1])
    assert_rows(
        actual, ("2024-02", 100, 3, 2.0, 3 / STEP_KM, math.sqrt(17), math.sqrt(33))
    )


def test_quarantine_stores_raw_values_and_rejection_reasons(
    spark, data_dir_of, warehouse
):
    invalid_trip = make_northbound_trip(
        2, 1, -4.0, passenger_count=9, remark="made-up note"
    )
    get_job_summary()["quarantine_rejected_trips"](
        spark,
        data_dir_of(trips=[make_northbound_trip(1, 1, 5.0), invalid_trip]),
        warehouse.root,
    )
    (stored,) = warehouse.table("rejected_trips").toArrow().to_pylist()
    assert stored == invalid_trip | {
        "distance_km": pytest.approx(STEP_KM),
        "reasons": ["passenger_count", "fare_amount"],
    }
