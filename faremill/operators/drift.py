"""Distribution drift and leakage checks: training versus validation rows, and requests versus trips."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.clock import year_month
from faremill.functions.numeric import bin_index, to_sql_literal
from faremill.operators.cleaning import TYPICAL_DISTANCE_RANGE_KM
from faremill.operators.ordering import Ranges
from faremill.operators.quantiles import Quantile, exact_quantiles
from faremill.spec import BOUNDS, CONTINUOUS

DRIFT_BINS = 10
# Pseudocount added to every bin, which keeps the population stability index finite when a bin is empty.
BIN_SMOOTHING = 0.5


def _prepare_drift_features(rides: DataFrame) -> DataFrame:
    """Cast passenger_count to double and round distances to the millimetre, so equal trips tie on every platform."""
    return rides.withColumns(
        {
            "passenger_count": F.expr("double(passenger_count)"),
            "distance_km": F.expr("rint(distance_km * 1e6) / 1e6"),
        }
    )


def compare_split_distributions(
    trips: DataFrame, methods: Mapping[str, Column], columns: Sequence[str]
) -> DataFrame:
    """Compute train and validation counts, means and exact Kolmogorov-Smirnov distance per split method and column.

    Each method is a column of 'train' and 'valid' labels. All methods share one aggregation by distinct value
    and one running total over the resulting counts.
    """
    train_flags = {
        f"{method}_train": (split == "train").cast("int")
        for method, split in methods.items()
    }
    counts = (
        _prepare_drift_features(trips)
        .withColumns(train_flags)
        .select(
            *train_flags, F.posexplode(F.array(*columns)).alias("column_no", "value")
        )
        .groupBy("column_no", "value")
        .agg(
            F.count("*").alias("n"), *(F.sum(name).alias(name) for name in train_flags)
        )
    )
    running_sums = {f"{name}_so_far": F.col(name) for name in ("n", *train_flags)}
    totals = (
        Ranges.of(counts, ["column_no"], ["value"])
        .with_running_totals(sums=running_sums)
        .rows
    )
    # Placeholder rows keep every column in the result even if there are no trips.
    placeholders = trips.sparkSession.range(
        0, len(columns), numPartitions=1
    ).selectExpr("int(id) AS column_no")
    column_name = F.get(F.lit(list(columns)), F.col("column_no"))
    return (
        totals.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            F.array(
                *(_split_overlap_metrics(method, column_name) for method in methods)
            ).alias("methods")
        )
        .select(F.inline("methods"))
    )


def _split_overlap_metrics(method: str, column_name: Column) -> Column:
    train_col = f"{method}_train"
    train_cdf = f"try_divide({train_col}_so_far, {train_col}_so_far_overall)"
    valid_cdf = f"try_divide(n_so_far - {train_col}_so_far, n_so_far_overall - {train_col}_so_far_overall)"
    return F.struct(
        F.lit(method).alias("split_method"),
        column_name.alias("column_name"),
        F.expr(f"coalesce(sum({train_col}), 0) AS train_rows"),
        F.expr(f"coalesce(sum(n - {train_col}), 0) AS valid_rows"),
        F.expr(f"try_divide(sum(value * {train_col}), sum({train_col})) AS train_mean"),
        F.expr(
            f"try_divide(sum(value * (n - {train_col})), sum(n - {train_col})) AS valid_mean"
        ),
        F.expr(f"max(abs({train_cdf} - {valid_cdf})) AS ks_distance"),
    )


def measure_split_leakage(trips: DataFrame, methods: Mapping[str, Column]) -> DataFrame:
    """Report, per split method, the split sizes and the validation rows and trips duplicated in the training set.

    Each method is a column of 'train' and 'valid' labels. All methods share one aggregation by trip.
    """
    train_counts = (
        F.count_if(split == "train").alias(method) for method, split in methods.items()
    )
    trip_counts = trips.groupBy("trip_id").agg(
        F.count("*").alias("copies"), *train_counts
    )
    return (
        trip_counts.unpivot("copies", list(methods), "split_method", "in_train")
        .selectExpr(
            "*",
            "copies - in_train AS in_valid",
            "in_train > 0 AND in_train < copies AS on_both_sides",
        )
        .groupBy("split_method")
        .agg(
            F.expr("sum(in_train) AS train_rows"),
            F.expr("sum(in_valid) AS valid_rows"),
            F.expr("count_if(on_both_sides) AS leaked_trips"),
            F.expr("sum(IF(on_both_sides, in_valid, 0)) AS leaked_rows"),
        )
        .selectExpr("*", "try_divide(leaked_rows, valid_rows) AS leaked_share")
    )


def drift_by_month(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the population stability index of requests against trips per request month and continuous feature.

    Bin edges are the trips' exact deciles. Computing those also counts the trips up to each edge, so
    only the requests have to be binned. Without trips there is no baseline, and the result is empty.
    """
    search_ranges = {
        name: BOUNDS.get(name, TYPICAL_DISTANCE_RANGE_KM) for name in CONTINUOUS
    }
    deciles = exact_quantiles(
        _prepare_drift_features(trips),
        search_ranges,
        [edge / DRIFT_BINS for edge in range(1, DRIFT_BINS)],
    )
    if not deciles:
        requests, deciles = requests.limit(0), dict.fromkeys(CONTINUOUS, [])

    bins = (
        bin_index(name, [edge.value for edge in deciles[name]]).alias(name)
        for name in CONTINUOUS
    )
    request_fractions = (
        _smoothed_fraction_sql(f"count_if(bin = {index})", "count(*)")
        for index in range(DRIFT_BINS)
    )
    trip_fractions = " ".join(
        f"WHEN '{name}' THEN {_bin_fractions_sql(deciles[name])}" for name in CONTINUOUS
    )
    psi_terms = f"zip_with(request_shares, CASE feature {trip_fractions} END, (r, t) -> (r - t) * ln(r / t))"
    return (
        _prepare_drift_features(requests)
        .select(year_month("requested_at").alias("request_month"), *bins)
        .unpivot("request_month", list(CONTINUOUS), "feature", "bin")
        .groupBy("request_month", "feature")
        .agg(
            F.count("*").alias("n_requests"),
            F.array(*map(F.expr, request_fractions)).alias("request_shares"),
        )
        .withColumn(
            "psi", F.expr(f"aggregate({psi_terms}, 0D, (total, term) -> total + term)")
        )
        .drop("request_shares")
    )


def _bin_fractions_sql(edges: Sequence[Quantile]) -> str:
    """Build a SQL array of the smoothed fraction of rows in each bin defined by `edges`."""
    total = edges[0].rows if edges else 0
    cumulative = [0, *(edge.rows_below + edge.rows_equal for edge in edges), total]
    fractions = (
        _smoothed_fraction_sql(to_sql_literal(end - start), to_sql_literal(total))
        for start, end in pairwise(cumulative)
    )
    return f"array({', '.join(fractions)})"


def _smoothed_fraction_sql(count: str, total: str) -> str:
    return f"({count} + {to_sql_literal(BIN_SMOOTHING)}) / ({total} + {to_sql_literal(DRIFT_BINS * BIN_SMOOTHING)})"
