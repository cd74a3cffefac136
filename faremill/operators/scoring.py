"""Fare prediction. The network is shipped to executors and scores trips in Arrow batches without a shuffle."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.losses import pooled_error_metrics
from faremill.model.forward import ForwardPass
from faremill.model.network import FARE_ROW, Network, smooth_l1
from faremill.operators.cleaning import is_plausible, with_calendar, with_distance
from faremill.operators.vectors import to_matrix
from faremill.sources.models import MODEL_BATCH_BYTES, model_batches, order_by_latest
from faremill.sources.storage import materialize
from faremill.sources.tables import create_small_df
from faremill.spec import CATEGORICAL, CATEGORY_COUNTS, FEATURES, TARGET

QUOTE_COLUMNS = ("request_id", "used_model_id", "status", "predicted_fare")
# Maximum rows that `predicted_fare` copies from an Arrow batch at once, regardless of the session's batch size.
SLICE_TRIPS = 16_384
_MODEL_SUMS_SCHEMA = """
    model_id bigint, n_rows bigint, unscored_rows bigint, prediction_sum double,
    error_sum double, absolute_sum double, square_sum double, smooth_l1_sum double
"""


def can_score(network: Network) -> Column:
    """Return a predicate checking that the network has an embedding for each category of a plausible trip."""
    counts = {
        name: count for name, (count, _) in zip(CATEGORICAL, network.layout.embeddings)
    }
    conditions = (
        f"{name} < {count}"
        for name, count in counts.items()
        if count < CATEGORY_COUNTS[name]
    )
    return F.expr(" AND ".join(conditions) or "true")


def predicted_fare(network: Network) -> Column:
    """Predict the fare from the nine feature columns, returning null for rows the network cannot score."""

    @F.arrow_udf("double")
    def predict(*features: pa.Array) -> pa.Array:
        fares = np.empty(len(features[0]))
        for start in range(0, len(fares), SLICE_TRIPS):
            row_slice = slice(start, start + SLICE_TRIPS)
            fares[row_slice] = network.predict(
                to_matrix([feature[row_slice] for feature in features])
            )
        return pa.array(fares, from_pandas=True)

    return predict(*FEATURES)


def with_errors(trips: DataFrame, network: Network) -> DataFrame:
    """Filter plausible trips to scorable rows and add `predicted_fare` and `error` (predicted minus actual)."""
    scored_df = trips.where(can_score(network)).withColumn(
        "predicted_fare", predicted_fare(network)
    )
    return scored_df.selectExpr("*", f"predicted_fare - {TARGET} AS error")


def with_prediction(raw_trips: DataFrame, network: Network) -> DataFrame:
    """Add `predicted_fare` to raw trips, null for implausible or unscorable rows. No fare column is required."""
    features_df = with_calendar(with_distance(raw_trips))
    fare = F.when(is_plausible(priced=False), predicted_fare(network))
    derived_columns = (name for name in FEATURES if name not in raw_trips.columns)
    return features_df.withColumn("predicted_fare", fare).drop(*derived_columns)


def input_vector(network: Network) -> Column:
    """Return the first hidden layer's input (embeddings, then normalised features), or null for unscorable rows."""

    @F.arrow_udf("array<double>")
    def embed(*features: pa.Array) -> pa.Array:
        batch = to_matrix(features)
        is_scorable = network.scorable(batch)
        vectors = ForwardPass(
            network, network.standardize(batch.compress(is_scorable, axis=1))
        ).output(0)
        offsets = np.append(0, is_scorable.cumsum()) * len(vectors)
        return pa.ListArray.from_arrays(
            offsets, vectors.T.ravel(), mask=pa.array(~is_scorable)
        )

    return embed(*FEATURES)


def quote_requests(
    requests: DataFrame, models: DataFrame, batch_bytes: int = MODEL_BATCH_BYTES
) -> DataFrame:
    """Score each request with its requested model, adding used_model_id, status and predicted_fare.

    Requests without a model_id use the latest model, and status explains any missing prediction. Requests are
    validated before scoring and are never grouped by model, so a popular model does not cause skew.
    """
    latest_model = order_by_latest(models).select("model_id").first()
    quotes_df = with_calendar(with_distance(requests)).withColumns(
        {
            "used_model_id": F.coalesce(
                "model_id", F.lit(latest_model.model_id if latest_model else None)
            ),
            "valid_input": is_plausible(priced=False),
            "known_model": F.lit(False),
            "predicted_fare": F.lit(None).cast("double"),
        }
    )
    for batch_no, networks in enumerate(model_batches(models, batch_bytes)):
        if batch_no > 0:
            # Truncate the lineage to keep networks from earlier batches out of the query plan.
            quotes_df = materialize(quotes_df)
        fare = _fare_by_model(networks, F.expr("IF(valid_input, used_model_id, NULL)"))
        is_known = F.expr(
            f"known_model OR used_model_id IN ({', '.join(map(str, networks))})"
        )
        quotes_df = quotes_df.withColumns(
            {
                "known_model": is_known,
                "predicted_fare": F.coalesce("predicted_fare", fare),
            }
        )
    status_sql = """
        CASE
            WHEN known_model IS NOT TRUE THEN 'unknown_model'
            WHEN valid_input IS NOT TRUE THEN 'bad_input'
            WHEN predicted_fare IS NULL THEN 'unseen_category'
            ELSE 'ok'
        END
    """
    return quotes_df.selectExpr(
        *requests.columns, "used_model_id", f"{status_sql} AS status", "predicted_fare"
    )


def _fare_by_model(networks: Mapping[int, Network], model_id: Column) -> Column:
    @F.arrow_udf("double")
    def predict(model_ids: pa.Array, *features: pa.Array) -> pa.Array:
        batch = to_matrix(features)
        fares = np.full(len(model_ids), np.nan)
        for requested_id in networks.keys() & model_ids.unique().to_pylist():
            row_indices = (
                pc.indices_nonzero(pc.equal(model_ids, requested_id))
                .to_numpy()
                .astype(np.intp)
            )
            fares[row_indices] = networks[requested_id].predict(
                batch.take(row_indices, axis=1)
            )
        return pa.array(fares, from_pandas=True)

    # Mark the UDF nondeterministic so Spark does not inline it into every downstream filter on status.
    return predict.asNondeterministic()(model_id, *FEATURES)


def score_models(
    trips: DataFrame, batches: Iterable[Mapping[int, Network]]
) -> DataFrame:
    """Compute scored_rows, unscored_rows, mean_prediction, rmse, mae and smooth_l1 per model_id.

    Each batch of networks shares one scan of the trips, which emits only partial sums per network and Arrow batch.
    """
    spark = trips.sparkSession
    sums_df = create_small_df(spark, [], _MODEL_SUMS_SCHEMA)
    for batch_no, networks in enumerate(batches):
        if batch_no > 0:
            sums_df = materialize(sums_df)
        # A placeholder row keeps each model in the result even if there are no trips.
        placeholder_df = create_small_df(
            spark, [(model_id,) for model_id in networks], _MODEL_SUMS_SCHEMA
        ).coalesce(1)
        sums_df = sums_df.unionByName(placeholder_df).unionByName(
            _model_sums(trips, networks)
        )
    return sums_df.groupBy("model_id").agg(
        F.expr("coalesce(sum(n_rows), 0) AS scored_rows"),
        F.expr("coalesce(sum(unscored_rows), 0) AS unscored_rows"),
        F.expr("try_divide(sum(prediction_sum), sum(n_rows)) AS mean_prediction"),
        *pooled_error_metrics("rmse", "mae", "smooth_l1"),
    )


def _model_sums(trips: DataFrame, networks: Mapping[int, Network]) -> DataFrame:
    def compute_partial_sums(model_id: int, batch: np.ndarray) -> dict:
        fares = networks[model_id].predict(batch)
        is_scored = ~np.isnan(fares)
        errors = (fares - batch[FARE_ROW])[is_scored]
        return {
            "model_id": model_id,
            "n_rows": len(errors),
            "unscored_rows": len(fares) - len(errors),
            "prediction_sum": fares[is_scored].sum(),
            "error_sum": errors.sum(),
            "absolute_sum": np.abs(errors).sum(),
            "square_sum": errors @ errors,
            "smooth_l1_sum": smooth_l1(errors)[0].sum(),
        }

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch.columns)
            yield pa.RecordBatch.from_pylist(
                [compute_partial_sums(model_id, matrix) for model_id in networks]
            )

    return trips.select(*FEATURES, TARGET).mapInArrow(
        aggregate_batches, _MODEL_SUMS_SCHEMA
    )
