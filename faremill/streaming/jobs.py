"""Streaming jobs that replay stored tables in several micro-batches, across a restart, and return the result.

`out_dir` holds the stream's checkpoint, which is specific to a single replay, so it must be a new directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.operators.monthly_stats import STATS_COLUMNS
from faremill.plans.stages import prepared_rows
from faremill.sources.models import require_latest_model
from faremill.sources.tables import read_table
from faremill.sources.trip_csv import read_ingested_lines
from faremill.sources.warehouse import Warehouse
from faremill.spec import MODEL_COLUMNS, TRIP_VALUES
from faremill.streaming import flows
from faremill.streaming.replay import Feed, replay


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming trip CSV export exactly once and return a per-file summary of the stored rows."""
    warehouse = Warehouse(spark, out_dir)
    export_feed = Feed.of_exports(read_table(spark, data_dir, "trip_lines"))
    replay(
        flows.ingest_exports(export_feed.stream, export_feed.inbox, warehouse),
        export_feed,
    )
    return (
        read_ingested_lines(warehouse)
        .groupBy("file_name")
        .agg(
            F.expr("count_if(status = 'ok') AS ok_rows"),
            F.expr("count_if(status = 'malformed') AS malformed_rows"),
            F.expr("sum(fare_amount) AS fare_sum"),
            F.expr("min(pickup_datetime) AS first_pickup"),
            F.expr("max(pickup_datetime) AS last_pickup"),
        )
    )


def stream_prepare_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean incoming trips, derive features and append each trip once to the training or validation table."""
    warehouse = Warehouse(spark, out_dir)
    trip_feed = _trip_feed(spark, data_dir)
    replay(flows.prepare_trips(trip_feed.stream, warehouse), trip_feed)
    return prepared_rows(warehouse).select("trip_id", "split", *MODEL_COLUMNS)


def stream_feature_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the scaling statistics of the continuous features from the trip stream."""
    warehouse = Warehouse(spark, out_dir)
    trip_feed = _trip_feed(spark, data_dir)
    replay(flows.track_feature_stats(trip_feed.stream, warehouse), trip_feed)
    return warehouse.table("feature_stats")


def stream_score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each incoming fare request once with the requested model and store the quote."""
    warehouse = Warehouse(spark, out_dir)
    request_feed = Feed.of_rows(read_table(spark, data_dir, "fare_requests"))
    replay(
        flows.quote_request_stream(
            request_feed.stream, read_table(spark, data_dir, "fare_models"), warehouse
        ),
        request_feed,
    )
    return warehouse.table("quotes")


def stream_error_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the latest model's error metrics over seven-day sliding windows as actual fares arrive."""
    warehouse = Warehouse(spark, out_dir)
    trip_feed = _trip_feed(spark, data_dir)
    network = require_latest_model(read_table(spark, data_dir, "fare_models")).network
    replay(flows.track_errors(trip_feed.stream, network, warehouse), trip_feed)
    return warehouse.table("error_windows")


def stream_quote_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the request and trip streams, and store the quoted and actual fares."""
    warehouse = Warehouse(spark, out_dir)
    models_df = read_table(spark, data_dir, "fare_models")
    request_feed = Feed.of_rows(read_table(spark, data_dir, "fare_requests"))
    trip_feed = _trip_feed(spark, data_dir)
    replay(
        flows.match_outcomes(
            request_feed.stream, trip_feed.stream, models_df, warehouse
        ),
        request_feed,
        trip_feed,
    )
    return warehouse.table("quote_outcomes")


def stream_corrected_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the feature table, its predictions and monthly statistics as trips and corrections arrive."""
    warehouse = Warehouse(spark, out_dir)
    network = require_latest_model(read_table(spark, data_dir, "fare_models")).network
    trip_feed = _trip_feed(spark, data_dir)
    correction_feed = Feed.of_rows(read_table(spark, data_dir, "trip_corrections"))
    replay(
        flows.maintain_corrected_store(
            trip_feed.stream, correction_feed.stream, network, warehouse
        ),
        trip_feed,
        correction_feed,
    )
    return warehouse.table("monthly_stats").select(*STATS_COLUMNS)


def stream_best_trials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the best trial of each hyperparameter search as trial reports arrive."""
    warehouse = Warehouse(spark, out_dir)
    trial_feed = Feed.of_rows(read_table(spark, data_dir, "tuning_trials"))
    replay(flows.track_best_trials(trial_feed.stream, warehouse), trial_feed)
    return warehouse.table("best_trials").drop("bucket")


def _trip_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed.of_rows(
        read_table(spark, data_dir, "trips").select("trip_id", *TRIP_VALUES)
    )
