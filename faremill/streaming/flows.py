"""Streaming queries. Each builder takes streaming DataFrames and returns a `Flow` that writes to a warehouse.

Results do not depend on arrival order, batch boundaries or restarts. Late data is always processed,
so no query has a watermark. State is kept as small as that allows: one row per day or run, or
only the key of each record. Progress and state are checkpointed in the warehouse.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faremill.functions.losses import error_sums, pooled_error_metrics
from faremill.model.network import Network
from faremill.operators.cleaning import filter_plausible
from faremill.operators.corrections import merge_records
from faremill.operators.matching import find_completed_matches, build_ledger_entries
from faremill.operators.monthly_stats import STATS_INPUT_COLUMNS, update_monthly_stats
from faremill.operators.scaling import feature_summaries
from faremill.operators.scoring import (
    QUOTE_COLUMNS,
    predicted_fare,
    quote_requests,
    with_errors,
)
from faremill.operators.splitting import keyed_split_label
from faremill.operators.trial_logs import finished_loss, best_trial_agg
from faremill.operators.upkeep import partition_values, upsert
from faremill.session import overriding
from faremill.sources.models import filter_requested_models
from faremill.sources.storage import materialize
from faremill.sources.text_lines import SPLIT_BY_BYTES_CONF, TextFiles, text_with_origin
from faremill.sources.trip_csv import ingest_lines
from faremill.sources.warehouse import Warehouse
from faremill.spec import MODEL_COLUMNS, PICKUP_TIME, TARGET

WINDOW_DAYS = 7
# Runs with nearby IDs tend to be active at the same time, so they are bucketed into the same table partition.
RUN_BUCKET = "int(pmod(run_id div 4096, 256))"

# State with one key per record does not fit in the executor heap, so it is stored on disk in RocksDB.
_STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": True,
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": False,
}


@dataclass(frozen=True)
class Flow:
    """A streaming query definition. `store` is called with each micro-batch of `rows` and its batch ID."""

    name: str
    warehouse: Warehouse
    rows: DataFrame
    store: Callable[[DataFrame, int], None]
    output_mode: str = "append"
    settings: Mapping[str, str | bool] = field(default_factory=dict)

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the query's progress and state."""
        return f"{self.warehouse.root}/streams/{self.name}"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume it from its checkpoint, with a trigger such as `processingTime="1 minute"`."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        with overriding(self.rows.sparkSession, self.settings):
            return writer.start(checkpointLocation=self.checkpoint)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, however late duplicates arrive. Flows using this need `ROCKSDB_STATE_CONF`.

    Streaming deduplication sends all rows with the same key to one task. Duplicates within an Arrow batch are
    therefore dropped before the shuffle, which reduces the rows for a hot key by a factor of thousands.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        is_first = np.zeros(len(keys), bool)
        is_first[np.unique(keys.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    return stream.filter(is_first_in_batch.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


def ingest_exports(text: DataFrame, root: str, warehouse: Warehouse) -> Flow:
    """Ingest a text stream of CSV files under `root`.

    Valid lines are appended to `typed_trips` and the rest to `malformed_lines`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_lines(TextFiles.of(batch_df, root), warehouse, batch_id)

    return Flow(
        "ingest_exports",
        warehouse,
        text_with_origin(text),
        write_batch,
        settings=SPLIT_BY_BYTES_CONF,
    )


def prepare_trips(trips: DataFrame, warehouse: Warehouse) -> Flow:
    """Deduplicate plausible trips and append them, with their features, to `train` or `valid` based on trip ID."""
    columns = ["trip_id", *MODEL_COLUMNS]
    new_trips = deduplicate_stream(
        filter_plausible(trips).select(*columns), "trip_id"
    ).withColumn("split", keyed_split_label())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.route(
            batch_df, "split", {"train": columns, "valid": columns}, batch_id
        )

    return Flow(
        "prepare_trips", warehouse, new_trips, write_batch, settings=ROCKSDB_STATE_CONF
    )


def track_feature_stats(trips: DataFrame, warehouse: Warehouse) -> Flow:
    """Publish running statistics of the continuous features over all plausible trips to `feature_stats`."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.publish("feature_stats", batch_df)

    return Flow(
        "feature_stats",
        warehouse,
        feature_summaries(filter_plausible(trips)),
        write_batch,
        output_mode="complete",
    )


def quote_request_stream(
    requests: DataFrame, models: DataFrame, warehouse: Warehouse
) -> Flow:
    """Append one quote or rejection per request to `quotes`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        quotes = quote_requests(batch_df, filter_requested_models(batch_df, models))
        warehouse.append("quotes", quotes.select(*QUOTE_COLUMNS), batch_id=batch_id)

    return Flow(
        "quotes",
        warehouse,
        deduplicate_stream(requests, "request_id"),
        write_batch,
        settings=ROCKSDB_STATE_CONF,
    )


def track_errors(trips: DataFrame, network: Network, warehouse: Warehouse) -> Flow:
    """Publish the network's error metrics to `error_windows`, over seven-day pickup time windows that slide daily.

    Each trip updates only the partial sums for its own day. These are rolled up into windows after each batch.
    """
    daily_sums = (
        with_errors(filter_plausible(trips), network)
        .groupBy(F.expr(f"date({PICKUP_TIME}) AS day"))
        .agg(*error_sums())
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        window_metrics = (
            batch_df.selectExpr(
                "*", f"explode(sequence(0, {WINDOW_DAYS - 1})) AS days_before"
            )
            .groupBy(F.expr("day - days_before AS window_start"))
            .agg(*pooled_error_metrics("n_rows", "bias", "mae", "rmse"))
        )
        warehouse.publish("error_windows", window_metrics)

    return Flow(
        "error_windows", warehouse, daily_sums, write_batch, output_mode="complete"
    )


def match_outcomes(
    requests: DataFrame, trips: DataFrame, models: DataFrame, warehouse: Warehouse
) -> Flow:
    """Append each quoted request whose trip began within an hour to `quote_outcomes`, with the actual fare.

    Either side may arrive arbitrarily late. A stream-stream join would keep every trip in state
    indefinitely and send all requests for the same trip to one task. Rows are buffered in the
    `quote_ledger` table instead, where each batch looks up only the affected months and trips.
    """
    actual_fares = filter_plausible(trips).select("trip_id", PICKUP_TIME, TARGET)
    events = requests.filter("trip_id IS NOT NULL").unionByName(
        actual_fares, allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_requests = batch_df.filter("request_id IS NOT NULL")
        quotes = quote_requests(
            batch_requests, filter_requested_models(batch_requests, models)
        ).filter("status = 'ok'")
        entries = build_ledger_entries(
            quotes, batch_df.filter("request_id IS NULL"), batch_id
        )
        warehouse.append("quote_ledger", entries, ["month"], batch_id)
        matches = find_completed_matches(warehouse.table("quote_ledger"), batch_id)
        warehouse.append("quote_outcomes", matches, batch_id=batch_id)

    return Flow("quote_outcomes", warehouse, events, write_batch)


def maintain_corrected_store(
    trips: DataFrame, corrections: DataFrame, network: Network, warehouse: Warehouse
) -> Flow:
    """Incrementally maintain `scored_trips` (corrected trips with predictions) and its `monthly_stats`.

    Each batch scores and appends only new or changed trips. The statistics are then updated from the table,
    so they also recover from a failure between the two writes. Replaying a batch is a no-op.
    """
    table_name = "scored_trips"
    derived_columns = {"predicted_fare": predicted_fare(network)}

    def write_batch(batch_df: DataFrame, _: int) -> None:
        merge_records(
            warehouse,
            table_name,
            batch_df,
            derived_columns,
            remembered=STATS_INPUT_COLUMNS,
        )
        update_monthly_stats(warehouse, table_name, "monthly_stats")

    return Flow(
        "corrected_store",
        warehouse,
        trips.unionByName(corrections, allowMissingColumns=True),
        write_batch,
    )


def track_best_trials(trial_log: DataFrame, warehouse: Warehouse) -> Flow:
    """Maintain each run's trial counts and best trial in `best_trials`, upserting the runs that changed."""
    trials = deduplicate_stream(
        trial_log.select("trial_id", "run_id", "status", finished_loss().alias("loss")),
        "trial_id",
    )
    run_summaries = (
        trials.groupBy("run_id")
        .agg(
            F.expr("count(loss) AS n_finished"),
            F.expr("count_if(status = 'new') AS n_queued"),
            F.expr("count_if(loss IS NULL AND status != 'new') AS n_failed"),
            best_trial_agg().alias("best"),
        )
        .selectExpr(
            "*",
            "best.trial_id AS best_trial_id",
            "best.loss AS best_loss",
            f"{RUN_BUCKET} AS bucket",
        )
        .drop("best")
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        changed_runs = materialize(batch_df)
        upsert(
            warehouse,
            "best_trials",
            changed_runs,
            "run_id",
            "bucket",
            partition_values(changed_runs, "bucket"),
        )

    return Flow(
        "best_trials",
        warehouse,
        run_summaries,
        write_batch,
        output_mode="update",
        settings=ROCKSDB_STATE_CONF,
    )
