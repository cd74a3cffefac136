"""Tests that a Python worker keeps only a small part of a training shard in memory. All trips are synthetic."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from faremill.model.network import ParameterLayout, Network
from faremill.model.optimizer import Optimizer, Schedule, initial_parameters
from faremill.operators import scoring, training
from faremill.operators.training import FitPlan
from faremill.operators.vectors import to_matrix
from faremill.plans import stages
from faremill.plans import training as jobs
from faremill.plans.fare_job import run_fare_job
from faremill.session import overriding
from faremill.sources.tables import read_table
from faremill.spec import CATEGORY_COUNTS, CONTINUOUS, FEATURES, TARGET
from tests import made_up

ARROW_ROWS = 50
TRIPS = 400


def measure_peak_memory(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_example_batch(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(training.EXAMPLE_COLUMNS, values.astype(np.float32)))
    )


def make_untrained_network(layer_widths: tuple[int, ...]) -> Network:
    layout = ParameterLayout(((24, 12), (2, 1), (7, 4)), layer_widths)
    return Network(
        layout, initial_parameters(layout, 10.0, 1), (0.0,) * 6, (1.0,) * 6, 0.1
    )


def train_rows(spark, num_rows: int):
    continuous_exprs = (
        f"pmod(xxhash64(id, '{name}'), 1000) / 500 AS {name}"
        for name in (*CONTINUOUS, TARGET)
    )
    categorical_exprs = (
        f"id % {cardinality} AS {name}" for name, cardinality in CATEGORY_COUNTS.items()
    )
    return spark.range(num_rows).selectExpr(*categorical_exprs, *continuous_exprs)


@pytest.fixture(scope="module")
def data_dir(data_dir_of):
    return data_dir_of(
        trips=[made_up.trip(i) for i in range(TRIPS)],
        tuning_trials=[made_up.make_trial_record(1, 1)],
    )


@pytest.fixture
def small_copies_only(spark, monkeypatch):
    """Fail any task that copies more than one Arrow batch of training rows at a time."""
    max_rows = ARROW_ROWS

    def checked_to_matrix(columns, dtype):
        if len(columns[0]) > max_rows:
            raise MemoryError(f"{len(columns[0])} rows were copied at once.")
        return to_matrix(columns, dtype)

    monkeypatch.setattr(training, "to_matrix", checked_to_matrix)
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": max_rows}):
        yield


@pytest.fixture
def large_arrow_batches(spark):
    """Raise the Arrow batch size so Spark can send all of a task's rows to its worker in one batch."""
    with overriding(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10_000_000}
    ):
        yield


@pytest.fixture
def limit_task_memory(spark, monkeypatch):
    """Return a function that sets a memory limit, in bytes, for `mapInArrow` tasks.

    A task fails if its peak allocations plus its largest input Arrow batch exceed the limit.
    """
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def set_memory_limit(max_bytes: int) -> None:
        def limited_map_in_arrow(df, func, schema):
            def run_task(batches):
                batch_sizes = [0]

                def track_batch_sizes():
                    for batch in batches:
                        batch_sizes.append(batch.nbytes)
                        yield batch

                # Warm up NumPy and Arrow so their lazy imports don't count toward the task's memory.
                pa.array(np.random.default_rng(0).random(1))
                tracemalloc.start()
                try:
                    yield from func(track_batch_sizes())
                    peak_bytes = tracemalloc.get_traced_memory()[1] + max(batch_sizes)
                finally:
                    tracemalloc.stop()
                if peak_bytes > max_bytes:
                    raise MemoryError(f"A task held {peak_bytes} bytes.")

            return original_map_in_arrow(df, run_task, schema)

        monkeypatch.setattr(dataframe_cls, "mapInArrow", limited_map_in_arrow)

    return set_memory_limit


def test_pack_examples_has_low_memory_overhead():
    batch = make_example_batch(np.zeros((10, 1000)))
    assert (
        measure_peak_memory(lambda: training.pack_examples([batch] * 200))
        < 1.25 * 200 * batch.nbytes
    )


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_unpack_examples_is_zero_copy(kind):
    values = np.arange(30).reshape(10, 3)
    packed = [
        training.pack_examples([make_example_batch(values)] * num_batches)
        for num_batches in (1, 0, 2)
    ]
    shards = pa.concat_arrays(packed).cast(kind)[1:]
    empty_shard, two_batch_shard = training.unpack_examples(shards)
    assert empty_shard.shape == (10, 0) and np.array_equal(
        two_batch_shard, np.hstack([values, values])
    )
    assert np.shares_memory(
        two_batch_shard, np.frombuffer(shards.buffers()[2], np.uint8)
    )


def test_training_step_copies_only_current_minibatch():
    layout = ParameterLayout(((24, 12), (2, 1), (7, 4)), (8,))
    shard = np.zeros((100_000, 10), np.float32).T
    optimizer = Optimizer(
        Network(
            layout, initial_parameters(layout, 10.0, 1), (0.0,) * 6, (1.0,) * 6, 0.1
        )
    )
    schedule = Schedule(0.01, 0.0, 256)
    rng = np.random.default_rng(1)
    assert (
        measure_peak_memory(lambda: optimizer.train_on(shard, schedule, (0, 1), rng))
        < shard.nbytes / 2
    )


def test_learning_curve_packs_shards_incrementally(spark, data_dir, small_copies_only):
    *_, full_data_result = sorted(jobs.learning_curve(spark, data_dir).collect())
    assert (
        full_data_result.fit_rows > 5 * ARROW_ROWS
        and full_data_result.mae <= full_data_result.rmse
    )


def test_fare_model_is_independent_of_arrow_batch_size(
    spark, data_dir, small_copies_only
):
    baseline = sorted(jobs.train_fare_model(spark, data_dir).collect())
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert baseline and baseline == sorted(
            jobs.train_fare_model(spark, data_dir).collect()
        )


def test_fare_job_packs_sample_and_shards_incrementally(
    warehouse, tmp_path, small_copies_only
):
    (tmp_path / "trips.csv").write_text(
        "\n".join([made_up.HEADER, *map(made_up.line, range(TRIPS))])
    )
    assert np.isfinite(run_fare_job(warehouse, str(tmp_path / "trips.csv")).rmse)
    num_rows = warehouse.table("train").count()
    trials = warehouse.table(warehouse.run_table("trials")).collect()
    assert (
        num_rows > 5 * ARROW_ROWS
        and [trial.fit_rows + trial.holdout_rows for trial in trials] == [num_rows] * 3
    )


def test_incremental_packing_includes_all_rows_in_every_epoch(
    spark, data_dir, warehouse, small_copies_only
):
    history = jobs.training_history(spark, data_dir, warehouse.root).collect()
    assert [epoch.train_rows for epoch in history] == [
        warehouse.table("train").count()
    ] * 3


def test_chronological_model_packs_shards_incrementally(
    spark, data_dir, warehouse, small_copies_only
):
    fares = [
        row.predicted_fare
        for row in jobs.train_chronological_model(
            spark, data_dir, warehouse.root
        ).collect()
    ]
    assert (
        len(fares) == warehouse.table("valid").count() > 0 and np.isfinite(fares).all()
    )


def test_training_step_has_bounded_memory_per_layer():
    optimizer = Optimizer(make_untrained_network((64, 64, 64)))
    batch = np.zeros((10, 8192), np.float32)
    schedule = Schedule(0.01, 0.0, 8192)
    rng = np.random.default_rng(1)
    layer_bytes = 64 * batch[0].nbytes
    assert (
        measure_peak_memory(lambda: optimizer.train_on(batch, schedule, (0, 1), rng))
        < 7 * layer_bytes
    )


def test_fit_task_memory_stays_within_half_of_shard_size(spark, limit_task_memory):
    num_rows = 400_000
    limit_task_memory(num_rows * 40 // 2)
    network = training.fit_network(
        train_rows(spark, num_rows),
        make_untrained_network((8,)),
        FitPlan(1, 1, 1, Schedule(0.01, 0.0, 4096)),
    )
    assert np.isfinite(network.parameters).all()


@pytest.mark.parametrize("rows", [1, 321, 322])
def test_streamed_training_matches_in_memory_training(spark, rows, small_copies_only):
    train_df = train_rows(spark, rows)
    initial_network = make_untrained_network((9, 8))
    plan = FitPlan(1, 1, 1, Schedule(0.01, 0.1, 32))
    blocks = (
        training.store_loads(train_df, initial_network, plan)
        .orderBy("first_row")
        .toArrow()["trips"]
        .combine_chunks()
    )
    optimizer = Optimizer(initial_network)
    optimizer.train_on(
        np.hstack(list(training.unpack_examples(blocks))),
        plan.schedule,
        (0, 1),
        plan.random(0, 0),
    )
    assert (
        training.fit_network(train_df, initial_network, plan).parameters
        == optimizer.network().parameters
    ).all()


def test_epoch_row_and_step_counts_are_independent_of_file_splits(
    spark, warehouse, limit_task_memory
):
    num_rows = 400_000
    plan = FitPlan(2, 1, 1, Schedule(0.01, 0.0, 4000))
    limit_task_memory(num_rows * 40 // 2)
    with overriding(
        spark, {"spark.sql.files.maxPartitionBytes": "1m", "parquet.block.size": 2**20}
    ):
        with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000}):
            training.fit(
                train_rows(spark, num_rows),
                train_rows(spark, 10),
                make_untrained_network((8,)),
                plan,
                warehouse,
            )
    history = sorted(training.read_fit_history(warehouse).collect())
    assert [(epoch.train_rows, epoch.steps) for epoch in history] == [
        (num_rows, 100),
        (num_rows, 200),
    ]


def test_chronological_model_task_memory_stays_within_half_of_shard_size(
    spark, data_dir, warehouse, limit_task_memory
):
    trips = read_table(spark, data_dir, "trips").crossJoin(spark.range(1000)).drop("id")
    stages.prepare(warehouse, trips, "chronological")
    stages.adopt_best_trial(warehouse, read_table(spark, data_dir, "tuning_trials"))
    limit_task_memory(warehouse.table("train").count() * 40 // 2)
    result = stages.train(
        warehouse,
        epochs=1,
        pace=training.TrainingParallelism(
            batch_size=1000, wave_width=1, local_steps=400
        ),
    )
    fares = stages.predict_validation_rows(
        warehouse, stages.MODEL_NAME, result, ["trip_id"]
    ).toArrow()["predicted_fare"]
    assert (
        len(fares) == warehouse.table("valid").count() > 0 and np.isfinite(fares).all()
    )


def test_fit_streams_rows_when_session_allows_large_arrow_batches(
    spark, warehouse, monkeypatch, large_arrow_batches, limit_task_memory
):
    num_train_rows = 400_000
    num_validation_rows = 100_000

    def checked_to_matrix(columns):
        columns = list(columns)
        if columns[0].get_total_buffer_size() > num_validation_rows * 8 // 2:
            raise MemoryError("Half of the valid rows arrived at once.")
        return to_matrix(columns)

    monkeypatch.setattr(scoring, "to_matrix", checked_to_matrix)
    limit_task_memory(num_train_rows * 40 // 2)
    train_df = train_rows(spark, num_train_rows)
    validation_df = train_rows(spark, num_validation_rows).coalesce(1)
    training.fit(
        train_df,
        validation_df,
        make_untrained_network((8,)),
        FitPlan(1, 1, 1, Schedule(0.01, 0.0, 4000)),
        warehouse,
    )
    (epoch,) = training.read_fit_history(warehouse).collect()
    assert (epoch.train_rows, epoch.steps) == (num_train_rows, 100) and np.isfinite(
        epoch.rmse
    )


def test_scoring_copies_large_arrow_batches_in_chunks(
    spark, monkeypatch, large_arrow_batches
):
    num_rows = 100_000
    network = make_untrained_network((9, 8))

    def checked_to_matrix(columns):
        if len(columns[0]) > num_rows // 4:
            raise MemoryError(f"{len(columns[0])} rows were copied at once.")
        return to_matrix(columns)

    monkeypatch.setattr(scoring, "to_matrix", checked_to_matrix)
    trips = train_rows(spark, num_rows).replace(5, None, "hour").coalesce(1)
    scored = trips.withColumn(
        "predicted_fare", scoring.predicted_fare(network)
    ).toArrow()
    expected = network.predict(to_matrix(scored.select(FEATURES).columns))
    assert (
        len(scored) == num_rows
        and scored["predicted_fare"].null_count == scored["hour"].null_count > 0
    )
    assert np.array_equal(scored["predicted_fare"].to_numpy(), expected, equal_nan=True)
