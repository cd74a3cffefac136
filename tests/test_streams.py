"""Tests for streaming jobs, including crash recovery and restarts."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from faremill.operators.corrections import compact_records, corrected_trips
from faremill.operators.monthly_stats import STATS_COLUMNS
from faremill.plans.stages import prepared_rows
from faremill.sources.models import filter_requested_models, require_latest_model
from faremill.sources.tables import read_table
from faremill.sources.trip_csv import read_ingested_lines
from faremill.sources.warehouse import Commit, Warehouse
from faremill.streaming import flows, jobs
from faremill.streaming.replay import NUM_INPUT_BATCHES, Feed
from tests import made_up
from tests.expected import assert_same_rows, get_expected_result


@pytest.fixture
def inbox(spark, tmp_path, data_dir_of):
    """Provide a function that appends rows to a table's source directory and returns a stream over it."""

    def append_rows(name: str, *rows: dict):
        batch_df = read_table(spark, data_dir_of(**{name: list(rows)}), name)
        batch_df.write.parquet(str(tmp_path / name), mode="append")
        return spark.readStream.schema(batch_df.schema).parquet(str(tmp_path / name))

    return append_rows


def inject_commit_failure(warehouse: Warehouse, table: str, version: int) -> Warehouse:
    """Return a warehouse at the same root that fails the first attempt to commit the given table version."""
    failures = [ConnectionError("made-up failure")]

    def fail_once(name: str, commit: Commit) -> None:
        if (name, commit.version) == (table, version) and failures:
            raise failures.pop()

    return Warehouse(warehouse.spark, warehouse.root, before_commit=fail_once)


def crash_and_restart(
    flow: flows.Flow, *feeds: Feed, deliveries: int = NUM_INPUT_BATCHES
) -> None:
    for feed in feeds:
        feed.land(range(deliveries))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        flow.catch_up()
    flow.catch_up()


def test_ingestion_recovers_from_crash_between_table_commits(
    spark, small_dir, warehouse
):
    feed = Feed.of_exports(read_table(spark, small_dir, "trip_lines"))
    failing_warehouse = inject_commit_failure(warehouse, "malformed_lines", 0)
    crash_and_restart(
        flows.ingest_exports(feed.stream, feed.inbox, failing_warehouse), feed
    )
    assert_same_rows(
        read_ingested_lines(warehouse).toArrow(),
        get_expected_result(small_dir, "ingest_trip_csv"),
    )


def test_monthly_stats_stay_consistent_with_trips_after_crash_and_compaction(
    spark, awkward_dir, warehouse
):
    feeds = [
        Feed.of_rows(read_table(spark, awkward_dir, name))
        for name in ("trips", "trip_corrections")
    ]
    network = require_latest_model(
        read_table(spark, awkward_dir, "fare_models")
    ).network
    failing_warehouse = inject_commit_failure(warehouse, "monthly_stats", 1)
    flow = flows.maintain_corrected_store(
        feeds[0].stream, feeds[1].stream, network, failing_warehouse
    )
    crash_and_restart(flow, *feeds, deliveries=2)
    assert [
        warehouse.next_version(name) for name in ("scored_trips", "monthly_stats")
    ] == [2, 2]
    trip_count = warehouse.table("monthly_stats").selectExpr("sum(n_trips)").first()[0]
    assert trip_count == corrected_trips(warehouse, "scored_trips").count()

    compact_records(warehouse, "scored_trips")
    for feed in feeds:
        feed.land([2])
    flow.catch_up()
    stored_trips = corrected_trips(warehouse, "scored_trips")
    assert_same_rows(
        stored_trips.toArrow(),
        get_expected_result(awkward_dir, "merge_trip_corrections"),
    )
    stats = warehouse.table("monthly_stats").select(*STATS_COLUMNS)
    assert_same_rows(
        stats.toArrow(), get_expected_result(awkward_dir, "stream_corrected_store")
    )


def test_batch_loads_only_requested_and_latest_models(spark, awkward_dir):
    requests = read_table(spark, awkward_dir, "fare_requests").filter(
        "model_id IN (2, 77) OR model_id IS NULL"
    )
    models = filter_requested_models(
        requests, read_table(spark, awkward_dir, "fare_models")
    )
    assert sorted(models.select("model_id").collect()) == [(2,), (2**62 + 1,)]


def test_unmatched_requests_and_trips_persist_across_restarts(
    spark, awkward_dir, warehouse, inbox
):
    def make_trip(trip_id: int) -> dict:
        # Both trips start in the month after they were requested.
        return made_up.trip(trip_id, pickup_datetime=datetime(2024, 2, 1))

    def make_request(trip_id: int) -> dict:
        requested_at = datetime(2024, 2, 1) - timedelta(minutes=trip_id)
        return make_trip(trip_id) | {
            "request_id": trip_id,
            "requested_at": requested_at,
            "model_id": 2,
        }

    models = read_table(spark, awkward_dir, "fare_models")
    snapshots = []
    for request_ids, trip_ids in (([1], [2]), ([1, 2], [1, 2]), ([1, 2], [1, 2])):
        requests = inbox("fare_requests", *map(make_request, request_ids))
        trips = inbox("trips", *map(make_trip, trip_ids))
        flows.match_outcomes(requests, trips, models, warehouse).catch_up()
        snapshots.append(
            sorted(
                warehouse.table("quote_outcomes")
                .select("request_id", "wait_seconds")
                .collect()
            )
        )
    assert snapshots == [[], [(1, 60), (2, 120)], [(1, 60), (2, 120)]]


def test_feature_stats_are_published_after_every_batch(spark, small_dir, warehouse):
    jobs.stream_feature_stats(spark, small_dir, warehouse.root)
    assert warehouse.next_version("feature_stats") == 3


def test_replay_rejects_existing_checkpoint(spark, small_dir, warehouse):
    jobs.stream_ingest_csv(spark, small_dir, warehouse.root)
    assert warehouse.next_version("typed_trips") > 1
    with pytest.raises(FileExistsError):
        jobs.stream_ingest_csv(spark, small_dir, warehouse.root)
