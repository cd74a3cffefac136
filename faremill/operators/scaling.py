"""Training set statistics and feature scaling for model inputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.numeric import sample_stddev, to_sql_literal
from faremill.spec import (
    CATEGORICAL,
    CONTINUOUS,
    MAX_EMBEDDING_WIDTH,
    MIN_STDDEV,
    TARGET,
)

SCALING_COLUMNS = tuple(
    f"{name}_{stat}" for stat in ("mean", "stddev") for name in CONTINUOUS
)


def feature_stats(train: DataFrame) -> DataFrame:
    """Compute, in one pass, a single row of the training set statistics needed to initialise a network."""
    return train.agg(
        F.count("*").alias("train_rows"),
        *(F.expr(f"avg({name}) AS {name}_mean") for name in CONTINUOUS),
        *(sample_stddev(name).alias(f"{name}_stddev") for name in CONTINUOUS),
        *(F.expr(f"max({name}) + 1 AS {name}_categories") for name in CATEGORICAL),
        F.avg(TARGET).alias("mean_fare"),
    )


@dataclass(frozen=True)
class TrainProfile:
    """The `feature_stats` row as Python values, in the model's feature order."""

    rows: int
    means: tuple[float, ...]
    stddevs: tuple[float, ...]
    categories: tuple[int, ...]
    mean_fare: float | None

    @classmethod
    def from_stats(cls, stats: DataFrame) -> "TrainProfile":
        """Collect the `feature_stats` row. Feature statistics that are undefined due to too few rows default to 0."""
        (row,) = stats.collect()
        return cls(
            rows=row.train_rows,
            means=tuple(row[f"{name}_mean"] or 0.0 for name in CONTINUOUS),
            stddevs=tuple(row[f"{name}_stddev"] or 0.0 for name in CONTINUOUS),
            categories=tuple(row[f"{name}_categories"] or 0 for name in CATEGORICAL),
            mean_fare=row.mean_fare,
        )


def standardize_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> dict[str, Column]:
    """Return a z-score expression per continuous feature, with stddev floored at `MIN_STDDEV` to keep it positive."""
    return {
        name: F.expr(
            f"({name} - {to_sql_literal(mean)}) / {to_sql_literal(max(stddev, MIN_STDDEV))}"
        )
        for name, mean, stddev in zip(CONTINUOUS, means, stddevs)
    }


def with_model_inputs(trips: DataFrame, profile: TrainProfile) -> DataFrame:
    """Add `cats` (64-bit integers), `conts` (standardised, then cast to single precision) and the target `y`."""
    scaled_features = standardize_features(profile.means, profile.stddevs).values()
    return trips.withColumns(
        {
            "cats": F.array(*(F.col(name).cast("bigint") for name in CATEGORICAL)),
            "conts": F.array(*(feature.cast("float") for feature in scaled_features)),
            "y": F.col(TARGET).cast("float"),
        }
    )


def scaling_as_vectors(stats: DataFrame) -> DataFrame:
    """Convert the `feature_stats` row to single-precision vectors of means and clamped standard deviations."""
    return stats.select(
        F.lit(list(CONTINUOUS)).alias("features"),
        F.array(*(f"{name}_mean" for name in CONTINUOUS))
        .cast("array<float>")
        .alias("means"),
        F.array(*(_clamp_stddev(f"{name}_stddev") for name in CONTINUOUS))
        .cast("array<float>")
        .alias("divisors"),
    )


def embedding_table_sizes(split_trips: DataFrame) -> DataFrame:
    """Size each categorical feature's embedding table from the training set, and count out-of-range validation rows."""
    counts = split_trips.groupBy("split", *CATEGORICAL).count()
    values = counts.unpivot(["split", "count"], list(CATEGORICAL), "feature", "value")
    return (
        values.selectExpr(
            "*",
            "max(IF(split = 'train', value + 1, NULL)) OVER (PARTITION BY feature) AS n_categories",
        )
        .filter("n_categories IS NOT NULL")
        .selectExpr(
            "*", f"int(least(ceil(n_categories / 2), {MAX_EMBEDDING_WIDTH})) AS width"
        )
        .groupBy("feature", "n_categories", "width")
        .agg(F.expr("sum(IF(value >= n_categories, count, 0)) AS valid_rows_outside"))
    )


def feature_summaries(
    trips: DataFrame, *group_cols: str, beside: Sequence[Column] = ()
) -> DataFrame:
    """Compute n_rows, mean, sample stddev, min_value and max_value per group and continuous feature.

    `beside` lists additional aggregates to include. Trips are aggregated in wide format, so a streaming
    query keeps only one state row per group.
    """

    def build_summary(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.expr("count(*) AS n_rows"),
            # Clamp the mean to [min, max] so that it is exact for a constant feature.
            F.expr(f"least(greatest(avg({name}), min({name})), max({name})) AS mean"),
            sample_stddev(name).alias("stddev"),
            F.expr(f"double(min({name})) AS min_value"),
            F.expr(f"double(max({name})) AS max_value"),
        )

    wide_stats = trips.groupBy(*group_cols).agg(
        *beside, F.array(*map(build_summary, CONTINUOUS)).alias("features")
    )
    return wide_stats.select(*wide_stats.columns[:-1], F.inline("features")).filter(
        "n_rows > 0"
    )


def cumulative_stats(summaries: DataFrame, period_col: str) -> DataFrame:
    """Combine per-period `feature_summaries` into cumulative statistics for each feature and period.

    A period may have several summaries. Means are shifted by the first mean to avoid catastrophic cancellation
    when values, such as coordinates, are large relative to their spread.
    """
    window_sql = f"OVER (PARTITION BY feature ORDER BY {period_col})"
    running_sums = summaries.selectExpr(
        "*", f"first(mean) {window_sql} AS origin"
    ).selectExpr(
        period_col,
        "feature",
        "origin",
        f"sum(n_rows) {window_sql} AS n",
        f"sum(n_rows * (mean - origin)) {window_sql} AS total",
        f"sum((n_rows - 1) * pow(coalesce(stddev, 0), 2) + n_rows * pow(mean - origin, 2)) {window_sql} AS squares",
    )
    return (
        running_sums.distinct()
        .selectExpr(
            period_col,
            "feature",
            "n AS n_rows",
            "origin + total / n AS mean",
            "sqrt(try_divide(greatest(squares - total * total / n, 0), n - 1)) AS stddev",
        )
        .withColumn("divisor", _clamp_stddev("stddev"))
    )


def _clamp_stddev(stddev_col: str) -> Column:
    return F.greatest(stddev_col, F.lit(MIN_STDDEV))
