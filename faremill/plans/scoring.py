"""Batch inference jobs that use saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.operators.cleaning import filter_plausible
from faremill.operators.evaluation import with_fare_range
from faremill.operators.scoring import (
    QUOTE_COLUMNS,
    can_score,
    input_vector,
    predicted_fare,
    quote_requests,
    score_models,
    with_errors,
    with_prediction,
)
from faremill.plans.inputs import (
    restore_trip_exports,
    read_plausible_trips,
    load_serving_model,
)
from faremill.session import overriding
from faremill.sources.models import ModelStore, model_batches, filter_requested_models
from faremill.sources.storage import materialize
from faremill.sources.tables import read_table
from faremill.sources.text_lines import SPLIT_BY_BYTES_CONF
from faremill.sources.trip_csv import read_by_header
from faremill.sources.warehouse import Warehouse
from faremill.spec import PICKUP_TIME, TARGET


def score_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the fare of every plausible trip with the latest model and publish the results as `predictions`."""
    model = load_serving_model(spark, data_dir)
    predictions = read_plausible_trips(spark, data_dir).select(
        "trip_id",
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        TARGET,
        predicted_fare(model.network).alias("predicted_fare"),
    )
    return Warehouse(spark, out_dir).publish("predictions", predictions)


def score_trip_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the raw CSV exports with the latest model and publish the results as `csv_predictions`.

    Equivalent to running the `predict` command on the exports. Ingestion is skipped and no rows are
    dropped: malformed or implausible trips get a null prediction.
    """
    raw_trips = read_by_header(spark, restore_trip_exports(spark, data_dir))
    scored_trips = with_prediction(
        raw_trips, load_serving_model(spark, data_dir).network
    )
    predictions = scored_trips.select("trip_id", PICKUP_TIME, TARGET, "predicted_fare")
    with overriding(spark, SPLIT_BY_BYTES_CONF):
        return Warehouse(spark, out_dir).publish("csv_predictions", predictions)


def score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate requests, score each with its requested model, and publish the results as `quotes`.

    Rejected requests are included, with the first applicable reason as their status: unknown_model,
    bad_input or unseen_category.
    """
    requests = read_table(spark, data_dir, "fare_requests")
    models = filter_requested_models(
        requests, read_table(spark, data_dir, "fare_models")
    )
    quotes = quote_requests(requests.dropDuplicates(["request_id"]), models)
    return Warehouse(spark, out_dir).publish("quotes", quotes.select(*QUOTE_COLUMNS))


def quote_fare_ranges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    low_share: float = 0.05,
    high_share: float = 0.95,
) -> DataFrame:
    """Add a prediction interval (90% by default) to each quote and publish the results as `fare_ranges`.

    Covers the requests that `score_requests` quotes with the latest model. The bounds come from that
    model's residuals on paid trips, so the interval also compensates for tariff changes.
    """
    model = load_serving_model(spark, data_dir)
    uses_serving_model = F.isnull("model_id") | (F.col("model_id") == model.model_id)
    requests = (
        read_table(spark, data_dir, "fare_requests")
        .filter(uses_serving_model)
        .dropDuplicates(["request_id"])
    )
    scorable_requests = filter_plausible(requests, priced=False).filter(
        can_score(model.network)
    )
    quotes = scorable_requests.withColumn(
        "predicted_fare", predicted_fare(model.network)
    )
    errors = with_errors(read_plausible_trips(spark, data_dir), model.network)
    ranges = with_fare_range(quotes, errors, low_share, high_share)
    columns = ["request_id", "predicted_fare", "low_fare", "high_fare"]
    return Warehouse(spark, out_dir).publish("fare_ranges", ranges.select(*columns))


def model_input_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each trip's learned embeddings and normalised features as `input_vectors` for downstream models."""
    vector = input_vector(load_serving_model(spark, data_dir).network)
    vectors = read_plausible_trips(spark, data_dir).select(
        "trip_id", vector.alias("input_vector")
    )
    return Warehouse(spark, out_dir).publish("input_vectors", vectors)


def save_and_reload_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save all models, reload the latest version for each name, and score the trips with the reloaded models."""
    store = ModelStore(Warehouse(spark, out_dir))
    store.save_table(read_table(spark, data_dir, "fare_models"))

    reloaded_models = materialize(store.current())
    scores = score_models(
        read_plausible_trips(spark, data_dir), model_batches(reloaded_models)
    )
    widths_expr = "transform(hidden_layers, layer -> size(layer.bias)) AS widths"
    architectures = reloaded_models.selectExpr("model_name", "model_id", widths_expr)
    return architectures.join(scores, "model_id").select(
        *architectures.columns, "scored_rows", "mean_prediction"
    )
