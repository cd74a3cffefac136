"""Scalability tests covering query plans, shuffle volume, data skew and task retries."""

import re
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.catalog import get_job_summary
from faremill.operators import joins, matching, ordering, quantiles
from faremill.operators.batching import assign_batches, shuffle_epochs
from faremill.operators.cleaning import filter_plausible
from faremill.operators.evaluation import top_errors_per_fleet
from faremill.operators.scoring import quote_requests, with_errors
from faremill.operators.splitting import sample_approx_rows
from faremill.plans import stages
from faremill.plans.inputs import load_latest_model, read_plausible_trips
from faremill.session import overriding
from faremill.sources.tables import read_table
from faremill.sources.warehouse import Warehouse
from tests.expected import assert_same_rows, get_expected_result
from tests.shuffles import count_shuffle_records


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_plan_operators(df: DataFrame, capsys) -> list[str]:
    """Return the operator names in the physical plan, starting from the scan."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df, capsys), re.MULTILINE)


def test_cleaning_prunes_columns_pushes_down_filters_and_computes_distance_once(
    spark, small_dir, capsys
):
    plan = get_query_plan(
        read_plausible_trips(spark, small_dir).select("hour", "distance_km"), capsys
    )
    read_schema, pushed_filters = (
        re.search(rf"{field}: (.*)", plan)[1]
        for field in ("ReadSchema", "PushedFilters")
    )
    assert not re.search("remark|fleet_id|received_at|trip_id", read_schema)
    assert (
        "GreaterThanOrEqual(pickup_latitude,40.0)" in pushed_filters
        and "LessThanOrEqual(fare_amount,200.0)" in pushed_filters
    )
    assert plan.count("ASIN") == 1


def test_scoring_avoids_shuffle_and_evaluates_udf_once(spark, small_dir, capsys):
    errors = with_errors(
        read_plausible_trips(spark, small_dir),
        load_latest_model(spark, small_dir).network,
    )
    operators = get_plan_operators(errors, capsys)
    assert "Exchange" not in operators and operators.count("ArrowEvalPython") == 1


def test_filtering_quotes_evaluates_udf_once(spark, small_dir, capsys):
    quotes = quote_requests(
        read_table(spark, small_dir, "fare_requests"),
        read_table(spark, small_dir, "fare_models"),
    )
    assert (
        get_plan_operators(quotes.filter("status = 'ok'"), capsys).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_worst_errors_applies_group_limit_before_first_shuffle(
    spark, small_dir, capsys
):
    operators = get_plan_operators(
        get_job_summary()["worst_errors_per_fleet"](spark, small_dir), capsys
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "minibatch_feed",
        "epoch_shuffle",
        "search_progress",
        "rank_queued_trials",
        "split_balance",
    ],
)
def test_ordered_results_avoid_cross_join_and_global_sort(
    spark, small_dir, capsys, name
):
    plan = get_query_plan(get_job_summary()[name](spark, small_dir), capsys)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython|rangepartitioning", plan)


@pytest.mark.parametrize(
    "name",
    [
        "search_progress",
        "rank_queued_trials",
        "split_balance",
        "calibration_deciles",
        "hyperparameter_effects",
        "error_by_pickup_cell",
        "fare_by_calendar",
        "route_fare_baseline",
        "ingest_trip_csv",
    ],
)
def test_results_are_correct_with_many_ranges_quantile_refinement_and_salted_joins(
    spark, awkward_dir, monkeypatch, unmerged_shuffles, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 40)
    monkeypatch.setattr(quantiles, "SETTLE_VALUES", 30)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            get_job_summary()[name](spark, awkward_dir).toArrow(),
            get_expected_result(awkward_dir, name),
        )


def test_top_errors_ranks_heavily_duplicated_trip_once(spark):
    errors = spark.range(0, 3000, numPartitions=6).selectExpr(
        "1L AS fleet_id",
        "IF(id % 3 = 0, 9999L, id) AS trip_id",
        "double(trip_id) AS error",
    )
    errors = errors.withColumns(
        {"fare_amount": F.lit(0.0), "predicted_fare": F.col("error")}
    )
    actual = top_errors_per_fleet(errors, 3).select("error_rank", "trip_id")
    assert sorted(actual.collect()) == [(1, 9999), (2, 2999), (3, 2998)]


def test_matches_requests_with_skewed_join_key_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(joins, "KEYS_PER_BROADCAST", 100)
    # Row 0 is the trip; the rest are its quotes, one second apart. Odd-numbered quotes arrive one batch later.
    ledger = spark.range(0, 900, numPartitions=3).selectExpr(
        "nullif(id, 0) AS request_id",
        "7L AS trip_id",
        "-id * 1000000 AS time",
        "9.5D AS fare",
        "'1970-01' AS month",
        "id % 2 AS batch_id",
    )
    actual = matching.find_completed_matches(ledger, batch_id=1).select(
        "request_id", "wait_seconds"
    )
    assert sorted(actual.collect()) == [
        (request_id, request_id) for request_id in range(1, 900, 2)
    ]


@pytest.mark.parametrize("keys_per_broadcast", [joins.KEYS_PER_BROADCAST, 60])
def test_quote_batch_shuffle_volume_is_independent_of_ledger_size(
    spark, monkeypatch, keys_per_broadcast
):
    monkeypatch.setattr(joins, "KEYS_PER_BROADCAST", keys_per_broadcast)

    def measure_shuffle(num_trips: int) -> int:
        # Batch 0 holds every trip with one quote each. Batch 1 adds quotes for 100 evenly spaced trips.
        existing_df = spark.range(2 * num_trips, numPartitions=2).selectExpr(
            "IF(id % 2 = 0, id, NULL)", "id div 2", "0L"
        )
        new_df = spark.range(
            0, num_trips, num_trips // 100, numPartitions=1
        ).selectExpr("2 * id + 1", "id", "1L")
        ledger = existing_df.union(new_df).toDF("request_id", "trip_id", "batch_id")
        ledger = ledger.selectExpr(
            "*", "0L AS time", "9.5D AS fare", "'1970-01' AS month"
        )
        matches = []
        num_shuffled = count_shuffle_records(
            spark,
            lambda: matches.extend(
                matching.find_completed_matches(ledger, 1).collect()
            ),
        )
        assert len(matches) == 100
        return num_shuffled

    assert measure_shuffle(200_000) == measure_shuffle(2_000) < 1000


def test_sampling_shuffle_volume_grows_sublinearly_with_input_size(spark):
    def measure_shuffle(num_rows: int) -> int:
        trips = spark.range(num_rows).selectExpr(
            "IF(id % 3 = 0, -1, id div 2) AS trip_id"
        )
        sample = []
        num_shuffled = count_shuffle_records(
            spark,
            lambda: sample.extend(sample_approx_rows(trips, 300, num_rows).collect()),
        )
        assert 230 < len(sample) < 370 and 60 < sample.count((-1,)) < 140
        return num_shuffled

    assert measure_shuffle(5_000_000) < 3 * measure_shuffle(50_000) < 50_000


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after one batch to simulate executor loss."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of a task")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_preparation_is_deterministic_under_task_retries(spark, awkward_dir):
    warehouse = Warehouse(spark)
    stages.prepare(
        warehouse, inject_task_failure(read_table(spark, awkward_dir, "trips"))
    )
    expected = get_job_summary()["prepare_keyed_split"](spark, awkward_dir)
    assert_same_rows(
        stages.prepared_rows(warehouse).select(*expected.columns).toArrow(),
        expected.toArrow(),
    )
    assert (
        warehouse.table("train")
        .groupBy("monotonic_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "place",
    [
        lambda trips: assign_batches(trips, load_rows=400, batch_size=64),
        lambda trips: shuffle_epochs(trips, epochs=2, batch_size=64),
        lambda trips: ordering.with_rank(trips.distinct(), [], ["trip_id"], "place"),
    ],
)
def test_row_positions_are_deterministic_under_task_retries(
    spark, awkward_dir, unmerged_shuffles, place
):
    trips = filter_plausible(read_table(spark, awkward_dir, "trips")).select("trip_id")
    assert sorted(place(inject_task_failure(trips)).collect()) == sorted(
        place(trips).collect()
    )
