"""Streaming flows over continuously growing input tables, for use by a service or scheduled job."""

from typing import Literal

from pyspark.sql import DataFrame

from faremill.sources.models import require_latest_model
from faremill.sources.tables import file_stream, read_table, stream_table
from faremill.sources.warehouse import Warehouse
from faremill.streaming import flows

FlowName = Literal[
    "ingest_exports",
    "prepare_trips",
    "feature_stats",
    "quotes",
    "error_windows",
    "quote_outcomes",
    "corrected_store",
    "best_trials",
]


def build_live_flow(
    name: FlowName,
    data_dir: str,
    warehouse: Warehouse,
    files_per_batch: int | None = None,
) -> flows.Flow:
    """Build the named flow, reading from the input tables in `data_dir` or the CSV files in `data_dir/exports`.

    Each run resumes from the checkpoint and uses the models available at startup. Rows scored by an
    earlier run keep their predictions, and their errors remain in the window aggregates.
    """
    spark = warehouse.spark

    def read_stream(table_name: str) -> DataFrame:
        return stream_table(spark, data_dir, table_name, files_per_batch)

    def read_models() -> DataFrame:
        return read_table(spark, data_dir, "fare_models")

    match name:
        case "ingest_exports":
            exports_dir = f"{data_dir}/exports"
            return flows.ingest_exports(
                file_stream(spark, files_per_batch).text(exports_dir, lineSep="\n"),
                exports_dir,
                warehouse,
            )
        case "prepare_trips":
            return flows.prepare_trips(read_stream("trips"), warehouse)
        case "feature_stats":
            return flows.track_feature_stats(read_stream("trips"), warehouse)
        case "quotes":
            return flows.quote_request_stream(
                read_stream("fare_requests"), read_models(), warehouse
            )
        case "error_windows":
            return flows.track_errors(
                read_stream("trips"),
                require_latest_model(read_models()).network,
                warehouse,
            )
        case "quote_outcomes":
            return flows.match_outcomes(
                read_stream("fare_requests"),
                read_stream("trips"),
                read_models(),
                warehouse,
            )
        case "corrected_store":
            network = require_latest_model(read_models()).network
            return flows.maintain_corrected_store(
                read_stream("trips"),
                read_stream("trip_corrections"),
                network,
                warehouse,
            )
        case "best_trials":
            return flows.track_best_trials(read_stream("tuning_trials"), warehouse)
    raise ValueError(f"Unknown stream: {name!r}.")
