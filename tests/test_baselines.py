"""Test the linear baselines against directly computed reference solutions."""

import numpy as np
import pytest

from faremill.model import robust_line
from faremill.model.robust_line import optimize_lines, line_sums, fit_lines
from faremill.operators import fleet_lines as fits
from faremill.plans import baselines
from faremill.plans.inputs import read_plausible_trips
from faremill.spec import CONTINUOUS
from tests import made_up
from tests.expected import to_pandas, mean_smooth_l1, rmse, query_pandas_df


def find_min_smooth_l1_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum loss of a linear fit by bisecting the convex loss's gradient over intercept and slope."""

    def find_root(derivative) -> float:
        low, high = -1e5, 1e5
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if derivative(middle) > 0 else (middle, high)
        return low

    def compute_residuals(slope: float) -> np.ndarray:
        return (
            find_root(lambda intercept: np.clip(intercept + slope * x - y, -1, 1).sum())
            + slope * x
            - y
        )

    return mean_smooth_l1(
        compute_residuals(
            find_root(lambda slope: np.clip(compute_residuals(slope), -1, 1) @ x)
        )
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_linear_baseline_matches_ridge_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trips = query_pandas_df(data_dir, "FROM clean_trips ORDER BY trip_id")
    train_mask = (trips.split == "train").to_numpy()
    features = trips[list(CONTINUOUS)]
    scaled_features = (features - features[train_mask].mean()) / features[
        train_mask
    ].std()
    design_matrix = np.hstack(
        [
            np.ones((len(trips), 1)),
            np.eye(24)[trips.hour],
            np.eye(7)[trips.weekday],
            scaled_features,
        ]
    )
    penalty = np.sqrt(0.001 * train_mask.sum()) * np.eye(38)[1:]
    targets = np.append(trips.fare_amount[train_mask], np.zeros(37))
    weights = np.linalg.lstsq(np.vstack([design_matrix[train_mask], penalty]), targets)[
        0
    ]

    actual = to_pandas(baselines.linear_fare_baseline(spark, data_dir)).sort_values(
        "trip_id"
    )
    assert actual.predicted_fare.to_numpy() == pytest.approx(
        design_matrix[~train_mask] @ weights, rel=1e-9
    )
    assert actual.rmse.to_numpy() == pytest.approx(
        rmse(actual.predicted_fare - actual.fare_amount)
    )


def test_baselines_return_no_rows_for_single_trip(spark, data_dir_of):
    data_dir = data_dir_of(trips=[made_up.trip(1)])
    assert baselines.linear_fare_baseline(spark, data_dir).collect() == []
    assert baselines.smooth_l1_fleet_lines(spark, data_dir).collect() == []


@pytest.mark.parametrize(
    ("tables", "block_rows"),
    [("small_dir", 10_000), ("awkward_dir", 10_000), ("awkward_dir", 125)],
)
def test_fleet_regressions_minimize_loss_regardless_of_block_size(
    spark, request, monkeypatch, tables, block_rows
):
    monkeypatch.setattr(fits, "LARGE_FLEETS_AT_ONCE", 2)
    data_dir = request.getfixturevalue(tables)
    fleets = query_pandas_df(data_dir, "FROM plausible_trips").groupby("fleet_id")
    actual = fits.fit_fleet_regressions(
        read_plausible_trips(spark, data_dir), block_rows
    ).collect()
    eligible_fleet_sizes = fleets.size()[
        (fleets.size() >= 30) & (fleets.distance_km.nunique() > 1)
    ]
    assert {
        row.fleet_id: row.n_rows for row in actual
    } == eligible_fleet_sizes.to_dict()
    for row in actual:
        x, y = (
            fleets.get_group(row.fleet_id)[["distance_km", "fare_amount"]].to_numpy().T
        )
        assert row.smooth_l1 == pytest.approx(
            mean_smooth_l1(row.base_fare + row.rate_per_km * x - y), rel=1e-9
        )
        assert row.smooth_l1 == pytest.approx(find_min_smooth_l1_loss(x, y), rel=1e-9)


@pytest.mark.parametrize("seed", range(12))
def test_optimizer_converges_when_most_residuals_are_large(seed):
    rng = np.random.default_rng(seed)
    x = rng.choice([-0.5, 0.5], 31) if seed % 2 else rng.uniform(-0.5, 0.5, 30)
    y = rng.choice([2.5, 200.0], len(x)) if seed % 3 else rng.uniform(2.5, 200, len(x))
    _, losses = optimize_lines(
        lambda _, coefficients: line_sums(x, y, np.array([len(x)]), coefficients),
        np.array([[y.mean(), 0.0]]),
    )
    assert losses[0] / len(x) == pytest.approx(find_min_smooth_l1_loss(x, y), rel=1e-9)


def test_batched_fit_matches_per_group_fits():
    rng = np.random.default_rng(1)
    group_sizes = np.array([30, 500, 31, 90])
    x = rng.uniform(-0.5, 0.5, group_sizes.sum())
    y = (
        10
        + 20 * x
        + rng.standard_cauchy(len(x)) * np.repeat([0, 1, 50, 3], group_sizes)
    )
    batched_coefficients, _ = fit_lines(x, y, group_sizes)
    for coefficients, indices in zip(
        batched_coefficients,
        np.split(np.arange(len(x)), group_sizes.cumsum()[:-1]),
        strict=True,
    ):
        assert coefficients == pytest.approx(
            fit_lines(x[indices], y[indices], np.array([len(indices)]))[0][0], rel=1e-12
        )


def test_fit_lines_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(robust_line, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="still gain"):
        fit_lines(np.arange(-2.0, 3), np.array([1.0, 2, 3, 4, 90]), np.array([5]))
