"""Jobs that derive features, split the trips and compute training set statistics."""

from pyspark.sql import DataFrame, SparkSession

from faremill.functions.clock import epoch_seconds, to_fixed_offset_time
from faremill.operators.cleaning import clean_trips, with_calendar, with_distance
from faremill.operators.scaling import (
    SCALING_COLUMNS,
    TrainProfile,
    embedding_table_sizes,
    feature_stats,
    scaling_as_vectors,
    with_model_inputs,
)
from faremill.operators.splitting import SplitKind, pickup_time_quantiles
from faremill.plans import stages
from faremill.plans.inputs import (
    restore_trip_exports,
    read_keyed_split_rows,
    read_keyed_split,
    init_prepared_run,
    init_tuning_run,
)
from faremill.sources.tables import read_table, create_small_df
from faremill.sources.text_lines import ORIGIN_COLUMNS
from faremill.sources.warehouse import Warehouse
from faremill.spec import CATEGORICAL, MODEL_COLUMNS, PICKUP_TIME

TRAIN_PERCENTS = (80, 90, 95, 99)


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw trip's great-circle distance, or null if a coordinate is missing or not finite."""
    return with_distance(read_table(spark, data_dir, "trips")).select(
        "trip_id", "distance_km"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw trip's fixed-offset pickup time and its hour, AM/PM indicator, weekday and epoch seconds."""
    trips = with_calendar(read_table(spark, data_dir, "trips"))
    features_df = trips.select(
        "trip_id",
        to_fixed_offset_time(PICKUP_TIME).alias("edt_pickup_datetime"),
        *CATEGORICAL
    )
    return features_df.withColumn("seconds_count", epoch_seconds("edt_pickup_datetime"))


def prepare_csv_random_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest and clean the exports, then publish `train` and `valid` using the default random split.

    Each line is assigned independently based on its file name and line number, so the split is reproducible.
    """
    prepared_df = _prepare_exports(spark, data_dir, out_dir, "random")
    return prepared_df.select(*ORIGIN_COLUMNS, "split", "monotonic_id", *MODEL_COLUMNS)


def prepare_chronological_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest and clean the exports, then publish the latest 5% as `valid` and the rest as `train`.

    All training pickups precede all validation pickups, so validation measures out-of-time performance.
    """
    prepared_df = _prepare_exports(spark, data_dir, out_dir, "chronological")
    return prepared_df.select(
        *ORIGIN_COLUMNS, "split", "monotonic_id", PICKUP_TIME, *MODEL_COLUMNS
    )


def _prepare_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None, kind: SplitKind
) -> DataFrame:
    warehouse = Warehouse(spark, out_dir)
    trips = stages.ingest(warehouse, restore_trip_exports(spark, data_dir))
    stages.prepare(warehouse, trips, kind, rank_error=stages.RANK_ERROR)
    return stages.prepared_rows(warehouse)


def prepare_keyed_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the typed trips deterministically by trip ID and publish them as `train` and `valid`.

    The distance limit is exact, and duplicates of a trip share a split, so none leak into validation.
    """
    return stages.prepared_rows(init_prepared_run(spark, data_dir, out_dir)).select(
        "trip_id", "split", *MODEL_COLUMNS
    )


def chronological_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact pickup time cutoff and row counts of a chronological split for several train fractions."""
    cutoffs = pickup_time_quantiles(
        clean_trips(read_table(spark, data_dir, "trips")),
        [percent / 100 for percent in TRAIN_PERCENTS],
    )
    rows = [
        (percent, cutoff.value, cutoff.rows_below, cutoff.rows - cutoff.rows_below)
        for percent, cutoff in zip(TRAIN_PERCENTS, cutoffs)
    ]
    return create_small_df(
        spark,
        rows,
        "train_percent int, cut_time timestamp_ntz, train_rows bigint, valid_rows bigint",
    )


def train_feature_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each continuous feature's training set mean and sample standard deviation as `stats`."""
    stats = feature_stats(read_keyed_split_rows(spark, data_dir, "train"))
    return (
        Warehouse(spark, out_dir)
        .publish("stats", stats)
        .select("train_rows", *SCALING_COLUMNS)
    )


def scaling_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training statistics as ordered vectors of means and divisors, for scaling features outside Spark."""
    return scaling_as_vectors(
        feature_stats(read_keyed_split_rows(spark, data_dir, "train"))
    )


def embedding_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size each categorical feature's embedding from the training set and count out-of-range validation rows."""
    return embedding_table_sizes(read_keyed_split(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build categorical inputs, continuous inputs and targets for both splits, scaling with training statistics only."""
    split_df = read_keyed_split(spark, data_dir)
    profile = TrainProfile.from_stats(feature_stats(split_df.filter("split = 'train'")))
    inputs = with_model_inputs(split_df if profile.rows else split_df.limit(0), profile)
    return inputs.select("trip_id", "split", "cats", "conts", "y")


def tuning_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a reproducible random sample of the training set as `sample`, for hyperparameter tuning.

    The target size is 100,000 rows, capped at what fits in 10% of a worker's memory.
    """
    return (
        init_tuning_run(spark, data_dir, out_dir)
        .table("sample")
        .select("trip_id", *MODEL_COLUMNS)
    )
