"""Distributed network training using local updates and model averaging (McMahan et al., 2017).

Training rows are standardised, randomly partitioned into shards (*loads*) that fit a worker's memory budget,
and written once. An epoch consists of one or more synchronisation rounds (*waves*). In a wave, each task trains
on one shard in mini-batches from the current state, and Spark averages the resulting states weighted by row count.
Only states are exchanged. Spark sorts each shard by mini-batch and streams it to the worker, which holds one
mini-batch at a time. Sharding and random numbers depend on row values and the seed, not on the cluster or the files,
so task retries, job restarts and different layouts of the same rows all produce the same network.
"""

import json
import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from faremill.functions.draws import seeded_hash
from faremill.functions.losses import error_metrics
from faremill.model.network import ParameterLayout, Network, embedding_width
from faremill.model.optimizer import (
    Optimizer,
    Schedule,
    initial_parameters,
    shuffled_batches,
)
from faremill.operators.ordering import with_row_key
from faremill.operators.scaling import TrainProfile, standardize_features
from faremill.operators.scoring import with_errors
from faremill.operators.vectors import store_blocks, sum_task_vectors, to_matrix
from faremill.session import overriding
from faremill.sources.models import Model, models_to_df
from faremill.sources.warehouse import Warehouse
from faremill.spec import BATCH_SIZE, BATCH_SIZE_RATIO, FEATURES, SEED, TARGET

log = logging.getLogger(__name__)

EXAMPLE_COLUMNS = (*FEATURES, TARGET)
HISTORY_COLUMNS = ("epoch", "train_rows", "steps", "train_loss", "valid_loss", "rmse")

# Training row count at which the batch size reaches its maximum.
FULL_BATCH_ROWS = 10_000_000
MIN_BATCH_SIZE = 32
LOCAL_STEPS = 64

# Cap the Arrow batch size, or a worker could receive a whole shard, or all of a task's validation rows, at once.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
_WAVE_CONF = {
    # Never split a shard's file, and set the open cost high enough that even a small file gets its own task.
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    # A row holds thousands of trips, so only a few rows are read and sent at a time.
    "spark.sql.parquet.columnarReaderBatchSize": 4,
    "spark.sql.execution.arrow.maxBytesPerBatch": "512k",
    # Without whole-stage codegen, the sort finishes before training starts, so a task needs one Python worker, not two.
    "spark.sql.codegen.wholeStage": False,
}


@dataclass(frozen=True)
class Settings:
    """A hyperparameter configuration: learning rate, weight decay, dropout and hidden layer sizes."""

    lr: float
    wd: float
    dp: float
    n_layers: int
    layer_1: int
    layer_2: int
    layer_3: int

    @classmethod
    def from_row(cls, row: Row) -> "Settings":
        """Build settings from a trial log row."""
        return cls(**{field.name: field.type(row[field.name]) for field in fields(cls)})

    @property
    def widths(self) -> tuple[int, ...]:
        """The widths of the active hidden layers."""
        return (self.layer_1, self.layer_2, self.layer_3)[: self.n_layers]


def init_network(
    profile: TrainProfile, settings: Settings, seed: int = SEED
) -> Network:
    """Create an untrained network with embedding sizes and feature scaling derived from the training data."""
    if not profile.rows:
        raise ValueError("There are no train rows, so no network can be fitted.")
    layout = ParameterLayout(
        [(count, embedding_width(count)) for count in profile.categories],
        settings.widths,
    )
    parameters = initial_parameters(layout, profile.mean_fare, seed)
    return Network(layout, parameters, profile.means, profile.stddevs, settings.dp)


def scaled_batch_size(rows: int, max_batch_size: int, full_batch_rows: int) -> int:
    """Scale the batch size with the row count, up to `max_batch_size`, so small datasets still get enough steps."""
    return max(
        min(max_batch_size * rows // full_batch_rows, max_batch_size), MIN_BATCH_SIZE
    )


@dataclass(frozen=True)
class TrainingParallelism:
    """Controls the trade-off between sequential steps and parallelism. None values are derived from the row count.

    `batch_size` defaults to `scaled_batch_size`. `wave_width` is the number of shards trained in parallel. It defaults
    to sqrt(batches per epoch) / 4, so larger datasets get both more tasks and more steps.
    A width of 1 is fully sequential. States are averaged after at most roughly `local_steps` steps.
    """

    batch_size: int | None = None
    wave_width: int | None = None
    local_steps: int = LOCAL_STEPS


@dataclass(frozen=True)
class FitPlan:
    """A distributed training plan: each epoch has `waves` waves, each training on `loads` shards in parallel."""

    epochs: int
    waves: int
    loads: int
    schedule: Schedule
    seed: int = SEED

    @classmethod
    def for_rows(
        cls,
        rows: int,
        peak_rate: float,
        weight_decay: float,
        epochs: int,
        budget_rows: float,
        pace: TrainingParallelism = TrainingParallelism(),
    ) -> "FitPlan":
        """Build a plan for the given row count, with a memory budget of `budget_rows` rows per worker."""
        if epochs < 1 or budget_rows < 4 * MIN_BATCH_SIZE:
            raise ValueError(
                f"Training needs an epoch and memory for {4 * MIN_BATCH_SIZE} rows at the least."
            )
        batch_size = pace.batch_size or scaled_batch_size(
            rows, BATCH_SIZE, FULL_BATCH_ROWS
        )
        shards_per_wave = pace.wave_width or max(
            1, math.ceil(math.sqrt(rows / batch_size) / 4)
        )
        # Rows are assigned at random, so target a shard size six standard deviations below the budget.
        rows_per_shard = min(
            budget_rows - 6 * math.sqrt(budget_rows), pace.local_steps * batch_size
        )
        n_waves = max(1, math.ceil(rows / (shards_per_wave * rows_per_shard)))
        return cls(
            epochs,
            n_waves,
            shards_per_wave,
            Schedule(peak_rate, weight_decay, batch_size),
        )

    @classmethod
    def for_settings(
        cls,
        rows: int,
        settings: Settings,
        epochs: int,
        budget_rows: float,
        pace: TrainingParallelism = TrainingParallelism(),
    ) -> "FitPlan":
        """Build a plan from tuned settings, scaling the learning rate by the full training/tuning batch size ratio."""
        return cls.for_rows(
            rows, BATCH_SIZE_RATIO * settings.lr, settings.wd, epochs, budget_rows, pace
        )

    @classmethod
    def from_json(cls, text: str) -> "FitPlan":
        """Deserialise a plan written by `to_json`."""
        values = json.loads(text)
        return cls(**{**values, "schedule": Schedule(**values["schedule"])})

    def to_json(self) -> str:
        """Serialise the plan to JSON for checkpointing."""
        return json.dumps(asdict(self))

    def random(self, waves_done: int, load_no: int) -> np.random.Generator:
        """Return the seeded RNG for a shard in a wave, used first to shuffle its rows and then for dropout."""
        return np.random.default_rng([self.seed, waves_done, load_no])


def to_training_examples(
    trips: DataFrame, means: Sequence[float], stddevs: Sequence[float], key: Column
) -> DataFrame:
    """Convert trips to standardised float32 training examples with a sort `key`."""
    scaled_df = trips.withColumns({"key": key, **standardize_features(means, stddevs)})
    return scaled_df.selectExpr(
        "key", *(f"float({name}) AS {name}" for name in EXAMPLE_COLUMNS)
    )


def pack_examples(batches: Iterable[pa.RecordBatch]) -> pa.Array:
    """Pack rows from `to_training_examples` into one row-major binary value, preserving input order.

    Arrow batches are appended to the output buffer one at a time, so only one copy of the rows is held in memory.
    """
    buffer = bytearray()
    for batch in batches:
        buffer += to_matrix(
            batch.select(EXAMPLE_COLUMNS).columns, np.float32
        ).T.tobytes()
    return _binary_values(buffer, np.array([0, len(buffer)]))


def _binary_values(data: bytearray | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_examples(values: pa.Array) -> Iterator[np.ndarray]:
    """Yield a zero-copy view of each batch packed by `pack_examples`. Using Arrow scalars would copy the data."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_binary(values.type) else np.int32
    )
    for start, end in pairwise(bounds[values.offset :][: len(values) + 1].tolist()):
        yield np.frombuffer(data[start:end], np.float32).reshape(
            -1, len(EXAMPLE_COLUMNS)
        ).T


def store_loads(train: DataFrame, network: Network, plan: FitPlan) -> DataFrame:
    """Write each shard to its own file as blocks of trips, so waves read only their shards with no further shuffle.

    Rows are hash-partitioned by their values and duplicate index, so even heavily duplicated rows cause no skew.
    Each shard is a sorted partition. A block is one Arrow batch of that shard: `n_rows` rows starting at `first_row`.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_row = 0
        for batch in batches:
            block = {
                "load_no": [batch["load_no"][0].as_py()],
                "first_row": [first_row],
                "n_rows": [len(batch)],
            }
            yield pa.record_batch({**block, "trips": pack_examples([batch])})
            first_row += len(batch)

    total_shards = plan.waves * plan.loads
    keyed_df = with_row_key(train.select(*EXAMPLE_COLUMNS))
    shards_df = (
        to_training_examples(
            keyed_df,
            network.feature_mean,
            network.feature_stddev,
            seeded_hash(plan.seed, "row_key"),
        )
        .withColumn("load_no", F.pmod("key", F.lit(total_shards)).cast("int"))
        .repartitionById(total_shards, "load_no")
        .sortWithinPartitions("key")
        .mapInArrow(
            pack_blocks, "load_no bigint, first_row bigint, n_rows bigint, trips binary"
        )
        .selectExpr("*", f"load_no div {plan.loads} AS wave")
    )
    with overriding(train.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return store_blocks(shards_df, by="wave", file_per_task=True)


@dataclass(frozen=True)
class Epoch:
    """Training state after an epoch, with that epoch's row count and mean training loss."""

    number: int
    optimizer: Optimizer
    rows: int = 0
    train_loss: float | None = None


def fit_epochs(train: DataFrame, plan: FitPlan, last_epoch: Epoch) -> Iterator[Epoch]:
    """Run the plan's remaining epochs after `last_epoch`, yielding the state after each."""
    if last_epoch.number >= plan.epochs:
        return
    network = last_epoch.optimizer.network()
    state = last_epoch.optimizer.state
    shards_df = store_loads(train, network, plan)
    sizes = dict(shards_df.groupBy("load_no").sum("n_rows").collect())
    for epoch in range(last_epoch.number, plan.epochs):
        rows = loss = 0.0
        for wave in range(plan.waves):
            sums = _run_wave(
                shards_df.filter(F.col("wave") == wave),
                network,
                state,
                plan,
                sizes,
                epoch * plan.waves + wave,
            )
            if sums is None:
                continue
            if not np.isfinite(sums).all():
                raise ArithmeticError(
                    f"The fit diverged in epoch {epoch + 1} under {plan.schedule}."
                )
            wave_rows = sums[0]
            wave_loss = sums[1]
            weighted_states = sums[2:]
            rows = rows + wave_rows
            loss = loss + wave_loss
            state = weighted_states / wave_rows
        yield Epoch(
            epoch + 1,
            Optimizer(network, state),
            int(rows),
            float(loss / rows) if rows else None,
        )


def _run_wave(
    shards_df: DataFrame,
    network: Network,
    state: np.ndarray,
    plan: FitPlan,
    sizes: Mapping[int, int],
    waves_done: int,
) -> np.ndarray | None:
    """Train on a wave's stored shards and sum the `_train_on_loads` results. Return None if the wave is empty."""
    split_by_batch = partial(_split_blocks_by_batch, plan, sizes, waves_done)
    train_on_shards = partial(_train_on_loads, network, state, plan, sizes, waves_done)
    with overriding(shards_df.sparkSession, _WAVE_CONF):
        chunks_df = shards_df.mapInArrow(
            split_by_batch,
            "load_no bigint, batch_no bigint, places array<int>, trips binary",
        )
        return sum_task_vectors(
            chunks_df.sortWithinPartitions("load_no", "batch_no"),
            train_on_shards,
            tasks=plan.loads,
        )


def _split_blocks_by_batch(
    plan: FitPlan,
    sizes: Mapping[int, int],
    waves_done: int,
    stored: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each block into chunks by mini-batch. `places` holds each trip's position in its shuffled shard."""
    batch_size = plan.schedule.batch_size
    for load_no, blocks in groupby(
        _unpack_rows(stored, "load_no", "first_row"), itemgetter(0)
    ):
        shard_positions, n_batches = _shuffled_positions(
            sizes[load_no], batch_size, plan.random(waves_done, load_no)
        )
        for _, first_row, block in blocks:
            order = np.argsort(shard_positions[first_row : first_row + block.shape[1]])
            positions = shard_positions[first_row + order]
            trips = block.T.take(order, axis=0)
            batch_nos, starts = np.unique(
                np.minimum(positions // np.int64(batch_size), n_batches - 1),
                return_index=True,
            )
            offsets = np.append(starts, len(positions))
            yield pa.record_batch(
                {
                    "load_no": np.full(len(batch_nos), load_no),
                    "batch_no": batch_nos,
                    "places": pa.ListArray.from_arrays(offsets, positions),
                    "trips": _binary_values(trips, offsets * trips[0].nbytes),
                }
            )


def _shuffled_positions(
    rows: int, batch_size: int, random: np.random.Generator
) -> tuple[np.ndarray, int]:
    """Return each row's position in the `shuffled_batches` order, and the number of batches."""
    positions = np.empty(rows, np.int32)
    batches = shuffled_batches(rows, batch_size, random)
    for batch_no, batch in enumerate(batches):
        positions[batch] = batch_no * batch_size + np.arange(len(batch))
    return positions, len(batches)


def _train_on_loads(
    network: Network,
    state: np.ndarray,
    plan: FitPlan,
    sizes: Mapping[int, int],
    waves_done: int,
    sorted_pieces: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Train on each shard and yield a vector of its row count, total loss and final state weighted by row count."""
    total_waves = plan.epochs * plan.waves
    progress_range = waves_done / total_waves, (waves_done + 1) / total_waves
    for load_no, chunks in groupby(
        _unpack_rows(sorted_pieces, "load_no", "batch_no", "places"), itemgetter(0)
    ):
        optimizer = Optimizer(network, state)
        rows = sizes[load_no]
        rng = plan.random(waves_done, load_no)
        # Regenerating the permutation also advances the RNG to the state where dropout sampling starts.
        n_batches = len(shuffled_batches(rows, plan.schedule.batch_size, rng))
        batches = (
            _assemble_batch(batch_chunks)
            for _, batch_chunks in groupby(chunks, itemgetter(1))
        )
        loss = optimizer.train_on_batches(
            batches, n_batches, plan.schedule, progress_range, rng
        )
        yield np.concatenate([[rows, loss], rows * optimizer.state.astype(np.float64)])


def _assemble_batch(chunks: Iterable[tuple]) -> np.ndarray:
    *_, positions, trips = zip(*chunks)
    return np.hstack(trips).take(np.argsort(np.concatenate(positions)), axis=1)


def _unpack_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Yield one tuple per row: the values of `columns`, followed by the unpacked `trips`."""
    for batch in batches:
        values = (batch[name].to_numpy(zero_copy_only=False) for name in columns)
        yield from zip(*values, unpack_examples(batch["trips"]))


def fit_network(train: DataFrame, start: Network, plan: FitPlan) -> Network:
    """Train for all planned epochs without validation or checkpoints, and return the final network."""
    *_, last_epoch = fit_epochs(train, plan, Epoch(0, Optimizer(start)))
    return last_epoch.optimizer.network()


@dataclass(frozen=True)
class FitResult:
    """The trained network, its validation RMSE, and the number of epochs already checkpointed before this fit."""

    network: Network
    rmse: float | None
    resumed_after: int


def fit(
    train: DataFrame,
    valid: DataFrame,
    start: Network,
    plan: FitPlan,
    warehouse: Warehouse,
) -> FitResult:
    """Train with validation and a checkpoint after every epoch, resuming from the run's latest checkpoint.

    A checkpoint holds the network, the optimiser state and the plan. Validation data is only used to report metrics.
    """
    checkpoint_table = warehouse.run_table("epochs")
    last_epoch = Epoch(0, Optimizer(start))
    rmse = None
    if warehouse.exists(checkpoint_table):
        latest = warehouse.table(checkpoint_table).orderBy(F.desc("epoch")).first()
        last_epoch = Epoch(
            latest.epoch,
            Optimizer(
                Model.from_row(latest).network, np.frombuffer(latest.state, np.float32)
            ),
        )
        plan = FitPlan.from_json(latest.plan)
        rmse = latest.rmse
        log.info("Resuming after epoch %d of %d.", last_epoch.number, plan.epochs)

    network = last_epoch.optimizer.network()
    for epoch in fit_epochs(train, plan, last_epoch):
        network = epoch.optimizer.network()
        errors_df = with_errors(valid, network.covering_all_categories())
        with overriding(valid.sparkSession, _SMALL_ARROW_BATCH_CONF):
            ((valid_loss, rmse),) = errors_df.agg(
                *error_metrics("smooth_l1", "rmse")
            ).collect()
        log.info(
            "Epoch %d: train loss %s, valid loss %s, RMSE %s",
            epoch.number,
            epoch.train_loss,
            valid_loss,
            rmse,
        )
        checkpoint_df = models_to_df(
            warehouse.spark, Model(f"epoch {epoch.number}", network)
        ).withColumns(
            {
                "epoch": F.lit(epoch.number),
                "train_rows": F.lit(epoch.rows).cast("bigint"),
                "steps": F.lit(epoch.optimizer.steps).cast("bigint"),
                "train_loss": F.lit(epoch.train_loss).cast("double"),
                "valid_loss": F.lit(valid_loss).cast("double"),
                "rmse": F.lit(rmse).cast("double"),
                "state": F.lit(epoch.optimizer.state.tobytes()),
                "plan": F.lit(plan.to_json()),
            }
        )
        warehouse.append(checkpoint_table, checkpoint_df)
    return FitResult(network, rmse, last_epoch.number)


def read_fit_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per completed epoch of the run, with its cumulative sequential step count, losses and RMSE."""
    return warehouse.table(warehouse.run_table("epochs")).select(*HISTORY_COLUMNS)
