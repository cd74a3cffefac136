"""Model error analysis reports. Unless stated otherwise, they take the output of `scoring.with_errors`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.functions.clock import year_month
from faremill.functions.draws import in_hash_sample
from faremill.functions.geo import grid_cell
from faremill.functions.losses import error_metrics, error_sums, pooled_error_metrics
from faremill.functions.numeric import bin_index
from faremill.model.network import Network
from faremill.operators.ordering import Ranges
from faremill.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    grouped_quantiles,
)
from faremill.operators.scoring import can_score, predicted_fare, with_errors
from faremill.sources.storage import materialize
from faremill.spec import BOUNDS, CATEGORICAL, PICKUP_TIME, TARGET

MAX_SEGMENT_KM = 20
# A model wins on a trip only if its absolute error is lower by more than a cent.
MIN_IMPROVEMENT = 0.01


def errors_by_segment(errors: DataFrame) -> DataFrame:
    """Compute error metrics by hour, am_pm, weekday, passenger count and whole-kilometre bucket, and overall.

    The trips are pre-aggregated once per combination of these values, then rolled up for each dimension.
    """
    partials = errors.groupBy(
        *CATEGORICAL, "passenger_count", _distance_bucket().alias("distance_km")
    ).agg(*error_sums())
    dimensions = [*CATEGORICAL, "passenger_count", "distance_km", "all"]
    sum_columns = [name for name in partials.columns if name not in dimensions]
    return (
        partials.withColumn("all", F.lit(0))
        .unpivot(sum_columns, dimensions, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(*pooled_error_metrics("n_rows", "bias", "mae", "rmse", "smooth_l1"))
    )


def _distance_bucket() -> Column:
    return F.expr(f"int(least(distance_km, {MAX_SEGMENT_KM}))")


def with_fare_range(
    quotes: DataFrame, errors: DataFrame, low_quantile: float, high_quantile: float
) -> DataFrame:
    """Add `low_fare` and `high_fare` to quotes with a distance and a predicted_fare from the same model as `errors`.

    The interval bounds are the prediction plus exact residual quantiles of the trips in the same distance
    bucket (Lei et al., 2018), clipped to the plausible fare range. They are null if the bucket has no trips.
    """
    min_fare, max_fare = BOUNDS[TARGET]
    bound_exprs = (
        f"IF({margin} IS NULL, NULL, least(greatest(predicted_fare + {margin}, {min_fare}D), {max_fare}D)) AS {name}"
        for margin, name in (("below", "low_fare"), ("above", "high_fare"))
    )
    residuals = materialize(
        errors.select(
            _distance_bucket().alias("kilometres"), F.negate("error").alias("excess")
        )
    )
    margins = grouped_quantiles(
        residuals,
        ["kilometres"],
        "excess",
        {"below": low_quantile, "above": high_quantile},
    )
    # Safe to broadcast: the margins have one row per whole kilometre up to MAX_SEGMENT_KM.
    return (
        quotes.withColumn("kilometres", _distance_bucket())
        .join(F.broadcast(materialize(margins)), "kilometres", "left")
        .selectExpr(*quotes.columns, *bound_exprs)
    )


def estimate_rmse_stderr(
    trips: DataFrame, network: Network, percents: Sequence[int]
) -> DataFrame:
    """Report holdout row and trip counts, RMSE and its stderr per valid_percent of a hash split of clean trips.

    Duplicates add no information, so the standard error treats trips, not rows, as independent.
    The holdouts are nested, so only the largest is scored.
    """

    def in_holdout(percent: int) -> Column:
        return ~in_hash_sample("trip_id", (100 - percent) / 100)

    errors = with_errors(trips.filter(in_holdout(max(percents))), network)
    per_trip = errors.groupBy("trip_id").agg(
        F.count("*").alias("n"), F.expr("avg(error * error) AS square")
    )
    holdouts = F.array_compact(
        F.array(*(F.when(in_holdout(percent), percent) for percent in percents))
    )
    holdout_stats = (
        per_trip.withColumn("valid_percent", F.explode(holdouts))
        .groupBy("valid_percent")
        .agg(
            F.expr("sum(n) AS valid_rows"),
            F.expr("count(*) AS valid_trips"),
            F.expr("sum(n * square) / sum(n) AS mse"),
            *(
                F.expr(f"sum(pow(n, 2) * pow(square, {power})) AS moment_{power}")
                for power in range(3)
            ),
        )
    )
    # `sum_of_squares` is the sum over trips of (n * (square - mse))^2.
    # Taking the square root of the MSE halves its relative error (delta method).
    sum_of_squares = "greatest(moment_2 - 2 * mse * moment_1 + mse * mse * moment_0, 0)"
    mse_stderr = f"sqrt({sum_of_squares} * try_divide(valid_trips, valid_trips - 1)) / valid_rows"
    return holdout_stats.selectExpr(
        "valid_percent",
        "valid_rows",
        "valid_trips",
        "sqrt(mse) AS rmse",
        f"try_divide({mse_stderr}, 2 * rmse) AS rmse_stderr",
    )


def errors_by_cell(errors: DataFrame) -> DataFrame:
    """Compute bias, RMSE and the exact median and 0.9 quantile of the absolute error for each pickup cell."""
    cells = {
        "cell_lat": grid_cell("pickup_latitude"),
        "cell_lon": grid_cell("pickup_longitude"),
    }
    cell_errors = materialize(errors.withColumns(cells).select(*cells, "error"))
    metrics = cell_errors.groupBy(*cells).agg(*error_metrics("n_rows", "bias", "rmse"))
    quantiles = grouped_quantiles(
        cell_errors,
        list(cells),
        "abs(error)",
        {"median_abs_error": 0.5, "p90_abs_error": 0.9},
    )
    return metrics.join(quantiles, list(cells))


def top_errors_per_fleet(errors: DataFrame, top_n: int) -> DataFrame:
    """Return each fleet's `top_n` distinct trips by absolute error.

    Each input partition first selects its local top N, which Spark does before the shuffle. Duplicates
    tie in that ranking and are removed afterwards, so neither a large fleet nor a heavily duplicated trip
    ends up in a single task, and the full table is never shuffled.
    """
    columns = ["trip_id", TARGET, "predicted_fare", "abs_error"]
    ordering = [F.desc("abs_error"), "trip_id"]
    candidates = (
        errors.withColumns(
            {"abs_error": F.abs("error"), "part": F.spark_partition_id()}
        )
        .withColumn(
            "place",
            F.dense_rank().over(
                Window.partitionBy("fleet_id", "part").orderBy(*ordering)
            ),
        )
        .filter(F.col("place") <= top_n)
        .select("fleet_id", *columns)
        .distinct()
    )
    ranked = candidates.withColumn(
        "error_rank",
        F.row_number().over(Window.partitionBy("fleet_id").orderBy(*ordering)),
    )
    return ranked.filter(F.col("error_rank") <= top_n).select(
        "fleet_id", "error_rank", *columns
    )


def error_quantiles_by_fleet(errors: DataFrame, rank_error: float) -> DataFrame:
    """Compute the trip count and the approximate 0.05, 0.5 and 0.95 error quantiles per fleet."""
    return approximate_quantiles(
        errors,
        ["fleet_id"],
        "error",
        {"p05": 0.05, "p50": 0.5, "p95": 0.95},
        rank_error,
    )


def compute_calibration_bins(errors: DataFrame, bins: int = 10) -> DataFrame:
    """Compare predicted and actual fares in equal-frequency bins, ordered by prediction and then trip_id.

    To avoid a full sort, rows are aggregated into a few *runs* that are contiguous in that order. A run that
    crosses a bin boundary, which is only possible for duplicates of one trip, is split proportionally.
    """
    runs = _aggregate_prediction_ranges(
        materialize(errors.select("trip_id", TARGET, "predicted_fare")), bins
    )
    ordering = ["edges_below", F.asc_nulls_first("tied_trip")]
    runs_with_offsets = (
        Ranges.of(runs, [], ordering)
        .with_running_totals(sums={"run_end": F.col("size")})
        .rows
    )
    # With n rows, the row at index i belongs to bin i * bins div n.
    bin_overlaps = (
        runs_with_offsets.selectExpr(
            "*", "run_end - size AS run_start", "run_end_overall AS n"
        )
        .selectExpr(
            "*",
            f"explode(sequence(run_start * {bins} div n, (run_end - 1) * {bins} div n)) AS bin",
        )
        .selectExpr(
            "*",
            f"(bin * n + {bins - 1}) div {bins} AS bin_start",
            f"((bin + 1) * n + {bins - 1}) div {bins} AS bin_end",
            "least(run_end, bin_end) - greatest(run_start, bin_start) AS part",
        )
        .filter("part > 0")
    )
    return bin_overlaps.groupBy(F.expr("int(bin + 1) AS bin_no")).agg(
        F.expr("sum(part) AS n_rows"),
        F.expr("min(low) AS min_prediction"),
        F.expr("max(high) AS max_prediction"),
        F.expr("sum(part * prediction) / sum(part) AS mean_prediction"),
        F.expr("sum(part * fare) / sum(part) AS mean_fare"),
        F.expr("sqrt(sum(part * square_error) / sum(part)) AS rmse"),
    )


def _aggregate_prediction_ranges(scored: DataFrame, bins: int) -> DataFrame:
    """Aggregate rows into one run per interval between exact prediction quantiles, and one per trip on an edge."""
    quantiles = exact_quantiles(
        scored,
        {"predicted_fare": BOUNDS[TARGET]},
        [edge / bins for edge in range(1, bins)],
    )
    edges = [quantile.value for quantile in quantiles.get("predicted_fare", [])]
    tied_trip = F.when(F.col("predicted_fare").isin(edges), F.col("trip_id"))
    return scored.groupBy(
        bin_index("predicted_fare", edges).alias("edges_below"),
        tied_trip.alias("tied_trip"),
    ).agg(
        F.expr("count(*) AS size"),
        F.expr("min(predicted_fare) AS low"),
        F.expr("max(predicted_fare) AS high"),
        F.expr("avg(predicted_fare) AS prediction"),
        F.expr(f"avg({TARGET}) AS fare"),
        F.expr(f"avg(pow(predicted_fare - {TARGET}, 2)) AS square_error"),
    )


def compare_models_by_month(
    trips: DataFrame, new_network: Network, old_network: Network
) -> DataFrame:
    """Run a paired comparison of two networks per pickup month, on the plausible trips that both can score."""
    abs_errors = trips.filter(can_score(new_network) & can_score(old_network)).select(
        year_month(PICKUP_TIME).alias("pickup_month"),
        F.abs(predicted_fare(new_network) - F.col(TARGET)).alias("new_miss"),
        F.abs(predicted_fare(old_network) - F.col(TARGET)).alias("old_miss"),
    )
    return (
        abs_errors.selectExpr("*", "old_miss - new_miss AS gain")
        .groupBy("pickup_month")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("sqrt(avg(new_miss * new_miss)) AS new_rmse"),
            F.expr("sqrt(avg(old_miss * old_miss)) AS old_rmse"),
            F.expr(f"count_if(gain > {MIN_IMPROVEMENT}) AS new_wins"),
            F.expr(f"count_if(gain < -{MIN_IMPROVEMENT}) AS old_wins"),
            F.expr("avg(gain) AS mean_gain"),
            F.expr("stddev(gain) / sqrt(count(*)) AS gain_stderr"),
        )
    )
