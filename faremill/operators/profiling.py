"""Profile trip data to help choose cleaning bounds and features."""

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.clock import calendar_columns, to_local_time, year_month
from faremill.functions.numeric import is_finite, sample_stddev, to_sql_literal
from faremill.operators.cleaning import with_distance
from faremill.operators.quantiles import approximate_quantiles, grouped_quantiles
from faremill.sources.storage import materialize
from faremill.spec import PICKUP_TIME, TARGET, UTC_SHIFT_HOURS


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null and non-finite counts per numeric column, with exact summary statistics of its finite values.

    Distinct values are counted in a separate scan. In a combined aggregation, the partial aggregates
    of all other statistics would be shuffled with every distinct value.
    """
    # Adding zero normalises -0.0 to 0.0.
    finite_cols = {
        f"{name}_finite": F.when(is_finite(f"double({name})"), F.col(name) + 0.0)
        for name in columns
    }
    values = rows.withColumns(finite_cols)

    def build_profile(name: str, finite_col: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"count(*) - count({name}) AS null_rows"),
            F.expr(f"count({name}) - count({finite_col}) AS nonfinite_rows"),
            F.expr(f"count({finite_col}) AS finite_rows"),
            F.expr(f"count_if({finite_col} = 0) AS zero_rows"),
            F.lit(0).alias("distinct_values"),
            F.expr(f"min({finite_col}) AS min_value"),
            F.expr(f"max({finite_col}) AS max_value"),
            F.expr(f"avg({finite_col}) AS mean"),
            sample_stddev(finite_col).alias("stddev"),
        )

    profiles = values.agg(
        F.array(*map(build_profile, columns, finite_cols)).alias("profiles")
    )
    distinct_counts = (
        values.select(F.posexplode(F.array(*finite_cols)))
        .distinct()
        .groupBy("pos")
        .agg(F.count("col").alias("n"))
    )
    return (
        profiles.selectExpr("posexplode(profiles) AS (pos, profile)")
        .join(distinct_counts, "pos", "left")
        .select(
            F.col("profile")
            .withField("distinct_values", F.zeroifnull("n"))
            .alias("profile")
        )
        .select("profile.*")
    )


def offset_errors_by_month(trips: DataFrame, timezone: str) -> DataFrame:
    """Count trips per pickup month whose calendar features differ between the fixed UTC offset and local time."""
    with_local_time = trips.filter(F.col(PICKUP_TIME).isNotNull()).withColumn(
        "civil", to_local_time(PICKUP_TIME, timezone)
    )
    fixed_cols = calendar_columns(PICKUP_TIME, UTC_SHIFT_HOURS)
    local_cols = calendar_columns("civil")
    mismatch_counts = (
        F.count_if(fixed_cols[name] != local_cols[name]).alias(f"{name}_differs")
        for name in fixed_cols
    )
    return with_local_time.groupBy(year_month(PICKUP_TIME).alias("pickup_month")).agg(
        F.count("*").alias("n_rows"), *mismatch_counts
    )


def quantiles_by_month(
    trips: DataFrame, probabilities: Mapping[str, float], rank_error: float
) -> DataFrame:
    """Compute approximate quantiles of raw fares and distances per pickup month and for 'all' months combined."""
    values = (
        with_distance(trips.filter(F.col(PICKUP_TIME).isNotNull()))
        .withColumn("month", year_month(PICKUP_TIME))
        .unpivot("month", [TARGET, "distance_km"], "measure", "value")
        .filter(is_finite("value"))
        .selectExpr("explode(array(month, 'all')) AS pickup_month", "measure", "value")
    )
    estimates = approximate_quantiles(
        values, ["pickup_month", "measure"], "value", probabilities, rank_error
    )
    return estimates.withColumnRenamed("n_rows", "n_values")


def compute_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of non-null columns in one pass. Constant columns yield null.

    Values are shifted by those of the first row. This keeps the sums of products well
    conditioned, and makes them exactly zero for a constant column.
    """
    names = sorted(columns)
    offsets = rows.select(*names).first() or [0.0] * len(names)
    shifted = rows.selectExpr(
        *(
            f"{name} - {to_sql_literal(float(offset))} AS {name}"
            for name, offset in zip(names, offsets)
        )
    )
    comoments = (
        f"sum({a} * {b}) - sum({a}) * sum({b}) / greatest(count(*), 1) AS {a}_{b}"
        for a, b in combinations_with_replacement(names, 2)
    )
    pairs = [
        f"'{a}', '{b}', {a}_{b}, {a}_{a} * {b}_{b}" for a, b in combinations(names, 2)
    ]
    return (
        shifted.selectExpr("count(*) AS n_rows", *comoments)
        .selectExpr(
            "n_rows",
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_a, column_b, comoment, spreads)",
        )
        .selectExpr(
            "column_a",
            "column_b",
            "n_rows",
            "IF(spreads > 0, least(greatest(comoment / sqrt(spreads), -1), 1), NULL) AS correlation",
        )
    )


def fares_by_calendar(trips: DataFrame) -> DataFrame:
    """Compute fare statistics by weekday and hour, with subtotals that mark the rolled-up dimension as -1.

    Trips are pre-aggregated by weekday, hour and fare; subtotals and exact medians are derived from those counts.
    """
    keys = ["weekday", "hour"]
    counts = trips.groupBy(*keys, TARGET).agg(
        F.count("*").alias("n"), F.sum("distance_km").alias("km")
    )
    grouping_sets = materialize(counts).selectExpr(
        TARGET,
        "n",
        "km",
        "stack(4, weekday, hour, weekday, -1, -1, hour, -1, -1) AS (weekday, hour)",
    )
    sums = grouping_sets.groupBy(*keys).agg(
        F.expr("sum(n) AS n_rows"),
        F.expr(f"sum(n * {TARGET}) AS fares"),
        F.expr("sum(km) AS km"),
    )
    medians = grouped_quantiles(
        grouping_sets, keys, TARGET, {"median_fare": 0.5}, weight="n"
    )
    return sums.join(medians, keys).selectExpr(
        *keys,
        "n_rows",
        "fares / n_rows AS mean_fare",
        "median_fare",
        "km / n_rows AS mean_distance_km",
        "fares / km AS fare_per_km",
    )
