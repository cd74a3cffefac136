"""Feature derivation and data quality filtering for raw trips.

A trip is *plausible* if it has a pickup time, its values lie within `spec.BOUNDS` and its distance is at
least ten metres. It is *clean* if it is also no longer than the 0.99 quantile of all raw distances.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import permutations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.clock import calendar_columns, year_month
from faremill.functions.geo import haversine_km
from faremill.functions.numeric import to_sql_literal
from faremill.operators.quantiles import exact_quantiles
from faremill.spec import (
    BOUNDS,
    COORDINATES,
    DISTANCE_LIMIT_QUANTILE,
    MIN_DISTANCE_KM,
    PICKUP_TIME,
    TARGET,
    TRIP_VALUES,
    UTC_SHIFT_HOURS,
)

# Initial search range for exact distance quantiles. It affects performance only.
TYPICAL_DISTANCE_RANGE_KM = (0.0, 64.0)


def with_distance(trips: DataFrame) -> DataFrame:
    """Add `distance_km`, the great-circle distance from pickup to drop-off."""
    return trips.withColumn("distance_km", haversine_km(*COORDINATES))


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add the categorical features hour, am_pm and weekday."""
    return trips.withColumns(calendar_columns(PICKUP_TIME, UTC_SHIFT_HOURS))


def cleaning_rules(max_distance_km: float = math.inf) -> dict[str, Column]:
    """Return the ordered validation rules, keyed by column. Each is true if met, and false or null otherwise."""
    ranges = {
        **BOUNDS,
        "distance_km": (MIN_DISTANCE_KM, to_sql_literal(max_distance_km)),
    }
    rules = {
        name: F.expr(f"{name} >= {low} AND {name} <= {high}")
        for name, (low, high) in ranges.items()
    }
    return {**rules, PICKUP_TIME: F.col(PICKUP_TIME).isNotNull()}


def is_plausible(max_distance_km: float = math.inf, priced: bool = True) -> Column:
    """Combine all rules into one predicate. Requires `distance_km`; skips the fare rule if `priced` is false."""
    return reduce(
        and_,
        (
            rule
            for name, rule in cleaning_rules(max_distance_km).items()
            if priced or name != TARGET
        ),
    )


def filter_plausible(
    trips: DataFrame, max_distance_km: float = math.inf, priced: bool = True
) -> DataFrame:
    """Return the plausible trips with their features. Triggers no action, so it also works on streams."""
    # Spark would inline a plain column into both bound checks, computing each distance three times.
    trips_with_distance = trips.withColumn(
        "distance_km", F.explode(F.array(haversine_km(*COORDINATES)))
    )
    return with_calendar(
        trips_with_distance.filter(is_plausible(max_distance_km, priced))
    )


def deduplicate_plausible(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct plausible trips with their trip_id, values, features and `extra_columns`.

    Duplicates are removed first, which keeps the derived features out of the shuffle.
    """
    return filter_plausible(
        trips.select("trip_id", *extra_columns, *TRIP_VALUES).distinct()
    )


def distance_limit(trips: DataFrame, rank_error: float = 0.0) -> float:
    """Compute the distance cutoff for clean trips, either exactly or in a single pass within `rank_error`.

    Returns infinity (no limit) if there are no distances.
    """
    return distance_limits(trips, [rank_error])[0]


def distance_limits(trips: DataFrame, rank_errors: Sequence[float]) -> list[float]:
    """Compute `distance_limit` for each rank error. All approximate limits share one pass."""
    distances, limits = with_distance(trips), {}
    if nonzero_errors := [error for error in rank_errors if error]:
        sketches = (
            F.percentile_approx(
                "distance_km", DISTANCE_LIMIT_QUANTILE, math.ceil(1 / e)
            )
            for e in nonzero_errors
        )
        limits.update(zip(nonzero_errors, distances.agg(*sketches).first()))
    if not all(rank_errors):
        quantiles = exact_quantiles(
            distances,
            {"distance_km": TYPICAL_DISTANCE_RANGE_KM},
            [DISTANCE_LIMIT_QUANTILE],
        )
        limits[0.0] = quantiles["distance_km"][0].value if quantiles else None
    return [
        math.inf if limits[error] is None else limits[error] for error in rank_errors
    ]


def clean_trips(trips: DataFrame, rank_error: float = 0.0) -> DataFrame:
    """Return the clean trips with their features. The distance limit is computed before any filtering."""
    return filter_plausible(trips, distance_limit(trips, rank_error))


def get_rejected_trips(trips: DataFrame, max_distance_km: float) -> DataFrame:
    """Return the trips that cleaning drops, with the names of all violated rules in `reasons`."""
    rules = cleaning_rules(max_distance_km)
    reasons = F.array_compact(
        F.array(*(F.when(_is_violated(rule), name) for name, rule in rules.items()))
    )
    return (
        with_distance(trips)
        .filter(_is_violated(is_plausible(max_distance_km)))
        .withColumn("reasons", reasons)
    )


def funnel_by_month(trips: DataFrame, max_distance_km: float) -> DataFrame:
    """Count the trips that fail each rule, fail only it, fail it first and remain after it, per received month.

    Trips are grouped by a bitmask of their violated rules, and each metric is a test on that mask.
    """
    rules = cleaning_rules(max_distance_km)
    violations = sum(
        F.when(rule, 0).otherwise(1 << index)
        for index, rule in enumerate(rules.values())
    )
    by_mask = with_distance(trips).groupBy(
        year_month("received_at").alias("received_month"), violations.alias("broken")
    )
    numbered_rules = ", ".join(
        f"{index + 1}, '{name}', {1 << index}" for index, name in enumerate(rules)
    )
    return (
        by_mask.count()
        .selectExpr(
            "*", f"stack({len(rules)}, {numbered_rules}) AS (rule_no, rule_name, bit)"
        )
        .selectExpr("*", "broken & (2 * bit - 1) AS broken_so_far")
        .groupBy("received_month", "rule_no", "rule_name")
        .agg(
            F.expr("sum(IF(broken & bit != 0, count, 0)) AS failing_rows"),
            F.expr("sum(IF(broken = bit, count, 0)) AS only_failing_rows"),
            F.expr("sum(IF(broken_so_far = bit, count, 0)) AS dropped_rows"),
            F.expr("sum(IF(broken_so_far = 0, count, 0)) AS remaining_rows"),
        )
    )


def violations_by_fleet(trips: DataFrame) -> DataFrame:
    """Report implausible, unlocated and swapped trips and the most violated rule per fleet_id, including null.

    A trip is *unlocated* if a coordinate is zero, as reported by a GPS receiver without a fix, and *swapped* if
    both endpoints would be in bounds with latitude and longitude exchanged. Ties are broken by rule order.
    """
    rules = cleaning_rules()
    swapped_bounds = {
        f"{endpoint}_{axis}": BOUNDS[f"{endpoint}_{other_axis}"]
        for endpoint in ("pickup", "dropoff")
        for axis, other_axis in permutations(("latitude", "longitude"))
    }
    is_swapped = reduce(
        and_, (F.col(name).between(*bounds) for name, bounds in swapped_bounds.items())
    )
    fleet_counts = (
        with_distance(trips)
        .groupBy("fleet_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(_is_violated(is_plausible())).alias("implausible_rows"),
            F.count_if(F.lit(0.0).isin(*map(F.abs, COORDINATES))).alias(
                "unlocated_rows"
            ),
            F.count_if(is_swapped).alias("swapped_rows"),
            F.array(*(F.count_if(_is_violated(rule)) for rule in rules.values())).alias(
                "by_rule"
            ),
        )
    )
    top_rule = F.get(
        F.lit(list(rules)),
        F.expr("int(array_position(by_rule, nullif(array_max(by_rule), 0))) - 1"),
    )
    return fleet_counts.withColumns(
        {
            "implausible_share": F.expr("implausible_rows / n_rows"),
            "most_broken_rule": top_rule,
        }
    ).drop("by_rule")


def _is_violated(rule: Column) -> Column:
    return ~rule.eqNullSafe(True)
