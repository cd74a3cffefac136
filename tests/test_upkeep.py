"""Tests for incremental table maintenance with out-of-order, partial and replayed updates."""

import pytest

from faremill.operators import joins
from faremill.operators.corrections import (
    compact_records,
    corrected_trips,
    merge_records,
)
from faremill.operators.upkeep import append_new_trips, refresh_stats
from faremill.sources.tables import read_table
from tests.expected import (
    assert_same_rows,
    to_pandas,
    query_pandas_df,
    get_expected_result,
)


@pytest.fixture
def trips(spark, awkward_dir):
    return read_table(spark, awkward_dir, "trips")


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_merge_handles_out_of_order_corrections_and_late_arriving_trips(
    spark, awkward_dir, trips, warehouse, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    corrections = read_table(spark, awkward_dir, "trip_corrections")
    merge_records(warehouse, "features", trips.where("trip_id % 2 = 0"))
    for predicate in ("day(corrected_at) > 2", "correction_id % 2 = 1"):
        merge_records(warehouse, "features", corrections.where(predicate))
    compact_records(warehouse, "features")
    assert warehouse.table("features").where("pending").isEmpty()
    merge_records(warehouse, "features", corrections.where("day(corrected_at) <= 2"))
    merge_records(warehouse, "features", trips)
    expected = get_expected_result(awkward_dir, "merge_trip_corrections")
    assert_same_rows(corrected_trips(warehouse, "features").toArrow(), expected)


def test_merge_writes_one_row_per_corrected_trip_and_is_idempotent(
    spark, awkward_dir, trips, warehouse
):
    corrections = read_table(spark, awkward_dir, "trip_corrections")
    merge_records(warehouse, "features", trips)
    file_sets = [set(warehouse.table("features").inputFiles())]
    for _ in range(2):
        merge_records(warehouse, "features", corrections)
        file_sets.append(set(warehouse.table("features").inputFiles()))
    assert file_sets[0] < file_sets[1] == file_sets[2]
    assert (
        warehouse.table("features", since=1).count()
        == corrections.select("trip_id").distinct().count()
    )


def test_append_completes_partial_load_without_duplicates(
    awkward_dir, trips, warehouse
):
    file_sets = []
    for batch_df in (trips.where("trip_id < 300"), trips, trips):
        append_new_trips(warehouse, "features", batch_df)
        file_sets.append(set(warehouse.table("features").inputFiles()))
    assert file_sets[0] < file_sets[1] == file_sets[2]
    expected = query_pandas_df(
        awkward_dir, "SELECT DISTINCT trip_id FROM plausible_trips"
    )
    assert sorted(to_pandas(warehouse.table("features")).trip_id) == sorted(
        expected.trip_id
    )


def test_refresh_stats_merges_partial_loads_in_any_order_and_publishes_latest_month(
    awkward_dir, trips, warehouse
):
    early_february = "month(received_at) = 2 AND day(received_at) < 15"
    for predicate in (early_february, f"NOT ({early_february})", early_february):
        stats = refresh_stats(warehouse, trips.where(predicate))
    assert_same_rows(
        stats.toArrow(), get_expected_result(awkward_dir, "refresh_feature_stats")
    )
    latest_stats = stats.where(stats.load_month == to_pandas(stats).load_month.max())
    assert_same_rows(warehouse.table("current_stats").toArrow(), latest_stats.toArrow())
