"""Baseline fare models to compare a network against. Each is fitted from one aggregation pass over the trips."""

from collections.abc import Iterable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from faremill.functions.clock import year_month
from faremill.functions.geo import grid_cell
from faremill.operators.joins import join_sized_lookup
from faremill.operators.scaling import standardize_features
from faremill.sources.storage import materialize
from faremill.spec import (
    CATEGORY_COUNTS,
    CONTINUOUS,
    COORDINATES,
    MIN_STDDEV,
    PICKUP_TIME,
    TARGET,
)

MIN_HISTORY_ROWS = 100
# Pseudo-count of zero-surcharge trips added to each route, which shrinks the surcharge of rare routes towards zero.
ROUTE_PRIOR_ROWS = 5
_ROUTE_ROW_BYTES = 64

_HOURS = CATEGORY_COUNTS["hour"]
_WEEKDAYS = CATEGORY_COUNTS["weekday"]
# The ridge coefficients are ordered hours, weekdays, intercept, features. The target column comes after them.
_INTERCEPT_INDEX = _HOURS + _WEEKDAYS
_NUMERIC_COLUMNS = ("1D", *CONTINUOUS, TARGET)


def fit_ridge_baseline(train: DataFrame, penalty: float) -> Column | None:
    """Fit a ridge regression on hour, weekday and the standardised features, and return its prediction column.

    Minimises the mean squared error plus `penalty` times the squared weights, excluding the intercept.
    One pass sums the products of the numeric columns per hour and weekday. The result, at most 168 rows,
    determines both the feature scaling and the normal equations. Returns None for fewer than two training rows.
    """
    reference_row = train.select(*CONTINUOUS).first()
    if reference_row is None:
        return None
    # Shift by an arbitrary row to avoid catastrophic cancellation in the variance of large coordinates.
    shifted = train.withColumns(
        standardize_features(reference_row, [1.0] * len(CONTINUOUS))
    )
    products = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(_NUMERIC_COLUMNS, 2)
    )
    gram = _gram_matrix(
        shifted.groupBy("hour", "weekday").agg(F.expr(f"array({products})")).collect()
    )
    n_rows = gram[_INTERCEPT_INDEX, _INTERCEPT_INDEX]
    feature_idx = np.arange(len(CONTINUOUS)) + _INTERCEPT_INDEX + 1
    if n_rows < 2:
        return None

    means = gram[_INTERCEPT_INDEX, feature_idx] / n_rows
    stddevs = np.sqrt(
        np.maximum(
            (gram[feature_idx, feature_idx] - n_rows * means**2) / (n_rows - 1),
            MIN_STDDEV**2,
        )
    )
    scaled = standardize_features((means + reference_row).tolist(), stddevs.tolist())
    scaling = np.eye(len(gram))
    scaling[feature_idx, feature_idx], scaling[feature_idx, _INTERCEPT_INDEX] = (
        1 / stddevs,
        -means / stddevs,
    )
    moments = scaling @ gram @ scaling.T / n_rows
    penalties = np.full(len(moments) - 1, penalty)
    penalties[_INTERCEPT_INDEX] = 0
    weights = np.linalg.solve(
        moments[:-1, :-1] + np.diag(penalties), moments[:-1, -1]
    ).tolist()

    hour_term = F.get(F.lit(weights[:_HOURS]), F.col("hour"))
    weekday_term = F.get(F.lit(weights[_HOURS:_INTERCEPT_INDEX]), F.col("weekday"))
    feature_term = sum(
        slope * feature
        for slope, feature in zip(weights[_INTERCEPT_INDEX + 1 :], scaled.values())
    )
    return weights[_INTERCEPT_INDEX] + hour_term + weekday_term + feature_term


def _gram_matrix(group_sums: Iterable[Row]) -> np.ndarray:
    """Assemble the Gram matrix of all model columns from the sums per (hour, weekday) group.

    Within a group, the one-hot columns for its hour and weekday equal the intercept column.
    """
    size = _INTERCEPT_INDEX + len(_NUMERIC_COLUMNS)
    gram = np.zeros((size, size))
    for hour, weekday, sums in group_sums:
        upper = np.zeros((len(_NUMERIC_COLUMNS), len(_NUMERIC_COLUMNS)))
        upper[np.triu_indices(len(_NUMERIC_COLUMNS))] = sums
        numeric_to_model = np.eye(size, len(_NUMERIC_COLUMNS), -_INTERCEPT_INDEX)
        numeric_to_model[[hour, _HOURS + weekday], 0] = 1
        gram += numeric_to_model @ (upper + np.triu(upper, 1).T) @ numeric_to_model.T
    return gram


def with_route_fare(trips: DataFrame, train: DataFrame) -> DataFrame:
    """Add `predicted_fare`: a regression of fare on distance fitted on `train`, plus the route's smoothed residual.

    A route is a pair of grid cells, and `route_rows` counts its training rows. One pass aggregates `train`
    by route, and the regression is fitted from those sums. The result is empty if `train` is empty.
    """
    route_keys = {f"{name}_cell": grid_cell(name) for name in COORDINATES}
    points = train.withColumns(route_keys).selectExpr(
        *route_keys, "distance_km AS x", f"{TARGET} AS y"
    )
    sums = [
        "count(*) AS n",
        "sum(x) AS x",
        "sum(y) AS y",
        "sum(x * x) AS xx",
        "sum(x * y) AS xy",
    ]
    route_stats = materialize(
        points.groupBy(*route_keys).agg(
            *map(F.expr, [*sums, "min(x) AS low", "max(x) AS high"])
        )
    )
    slope_sql = "try_divide(sum(n) * sum(xy) - sum(x) * sum(y), sum(n) * sum(xx) - sum(x) * sum(x))"
    ((n_routes, rate_per_km, mean_distance, mean_fare),) = route_stats.selectExpr(
        "count(*)",
        f"zeroifnull(IF(min(low) < max(high), {slope_sql}, NULL))",
        "zeroifnull(sum(x) / sum(n))",
        "zeroifnull(sum(y) / sum(n))",
    ).collect()
    base_fare = mean_fare - rate_per_km * mean_distance

    surcharge = (F.col("y") - base_fare * F.col("n") - rate_per_km * F.col("x")) / (
        F.col("n") + ROUTE_PRIOR_ROWS
    )
    surcharges = route_stats.select(
        *route_keys, F.col("n").alias("route_rows"), surcharge.alias("surcharge")
    )
    keyed = (trips if n_routes else trips.limit(0)).withColumns(route_keys)
    salt = F.monotonically_increasing_id()
    return join_sized_lookup(
        keyed,
        surcharges,
        n_routes * _ROUTE_ROW_BYTES,
        list(route_keys),
        salt,
        how="left",
    ).select(
        *trips.columns,
        F.zeroifnull("route_rows").alias("route_rows"),
        (
            base_fare + rate_per_km * F.col("distance_km") + F.zeroifnull("surcharge")
        ).alias("predicted_fare"),
    )


def monthly_backtest(trips: DataFrame) -> DataFrame:
    """Backtest a least-squares regression of fare on distance, testing on each month after fitting on all earlier ones.

    One pass aggregates each month to its means, variances and covariance. Every fit and test error
    is derived from those, so the expanding window processes only one row per calendar month.
    """
    points = trips.selectExpr(PICKUP_TIME, "distance_km AS x", f"{TARGET} AS y")
    monthly_stats = points.groupBy(year_month(PICKUP_TIME).alias("test_month")).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(x) AS mean_x"),
        F.expr("avg(y) AS mean_y"),
        F.expr("var_pop(x) AS var_x"),
        F.expr("var_pop(y) AS var_y"),
        F.expr("covar_pop(x, y) AS covar"),
        F.expr("min(x) AS low"),
        F.expr("max(x) AS high"),
    )

    train_window = (
        "OVER (ORDER BY test_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )

    def train_mean_sql(expr: str) -> str:
        return f"sum(n * ({expr})) {train_window} / sum(n) {train_window}"

    # Shift distances by the first month's mean to avoid catastrophic cancellation when they are nearly equal.
    shifted = monthly_stats.selectExpr(
        "*", "first(mean_x) OVER (ORDER BY test_month) AS origin"
    )
    train_stats = shifted.selectExpr("*", "mean_x - origin AS dx").selectExpr(
        "*",
        f"sum(n) {train_window} AS train_rows",
        f"min(low) {train_window} < max(high) {train_window} AS varied",
        f"{train_mean_sql('dx')} AS past_x",
        f"{train_mean_sql('mean_y')} AS past_y",
        f"{train_mean_sql('var_x + dx * dx')} AS past_xx",
        f"{train_mean_sql('covar + dx * mean_y')} AS past_xy",
    )
    return (
        train_stats.filter(f"train_rows >= {MIN_HISTORY_ROWS} AND varied")
        .selectExpr(
            "*",
            "try_divide(past_xy - past_x * past_y, past_xx - past_x * past_x) AS rate",
            "past_y + rate * (dx - past_x) - mean_y AS bias",
        )
        .selectExpr(
            "test_month",
            "train_rows",
            "n AS test_rows",
            "past_y - rate * (origin + past_x) AS base_fare",
            "rate AS rate_per_km",
            "sqrt(greatest(bias * bias + rate * rate * var_x - 2 * rate * covar + var_y, 0)) AS rmse",
            "sqrt(pow(past_y - mean_y, 2) + var_y) AS baseline_rmse",
        )
    )
