"""Hyperparameter search. Each trial fits a new network to the tuning sample within a single Spark task."""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faremill.functions.search_space import HYPERPARAMETERS, sample_hyperparameters
from faremill.model.forward import ForwardPass
from faremill.model.network import FARE_ROW, iter_blocks
from faremill.model.optimizer import Optimizer, Schedule
from faremill.operators.parzen import RANDOM_TRIALS, propose_trials
from faremill.operators.scaling import TrainProfile
from faremill.operators.training import (
    EXAMPLE_COLUMNS,
    Settings,
    to_training_examples,
    init_network,
    pack_examples,
    scaled_batch_size,
    unpack_examples,
)
from faremill.sources.storage import materialize
from faremill.sources.tables import create_small_df
from faremill.sources.warehouse import Warehouse
from faremill.spec import (
    EPOCHS,
    MAX_TUNING_ROWS,
    SEED,
    TUNING_BATCH_SIZE,
    TUNING_FIT_FRACTION,
)

log = logging.getLogger(__name__)

# A random sample may slightly exceed its target size. At 40 bytes per row, this limit is under 5 MB.
MAX_SAMPLE_ROWS = int(1.1 * MAX_TUNING_ROWS)
# Sample row count at which the batch size reaches its maximum.
FULL_BATCH_SAMPLE_ROWS = 50_000
# Number of folds in the shuffled sample. Each trial holds out one fold.
FOLDS = round(1 / (1 - TUNING_FIT_FRACTION))

_TRIAL_RESULT = pa.schema(
    {
        "trial_no": pa.int64(),
        **dict.fromkeys(("lr", "wd", "dp"), pa.float64()),
        **dict.fromkeys(("n_layers", "layer_1", "layer_2", "layer_3"), pa.int32()),
        **dict.fromkeys(("fit_rows", "holdout_rows"), pa.int64()),
        **dict.fromkeys(("rmse", "baseline_rmse"), pa.float64()),
        "failure": pa.string(),
    }
)


@dataclass(frozen=True)
class _Trial:
    number: int
    settings: Settings
    held_out_fold: int = FOLDS


class TrialRunner:
    """Runs trials in parallel on a size-limited tuning sample.

    The sample is serialised once and checkpointed with one replica per *slot*; each slot runs one trial at a time.
    It is never collected to the driver, and running a wave of trials requires no shuffle.
    `batch_size` defaults to the `scaled_batch_size` of the sample.
    """

    def __init__(
        self,
        sample: DataFrame,
        profile: TrainProfile,
        parallelism: int,
        batch_size: int | None = None,
    ):
        if parallelism < 1:
            raise ValueError("The parallelism must be at least 1.")
        if (row_count := sample.count()) > MAX_SAMPLE_ROWS:
            raise ValueError(
                f"A trial holds its sample in memory; {row_count} rows are more than {MAX_SAMPLE_ROWS}."
            )

        examples_df = to_training_examples(
            sample, profile.means, profile.stddevs, key=F.xxhash64(*EXAMPLE_COLUMNS)
        )
        packed_df = examples_df.repartition(1).mapInArrow(_pack_sample, "trips binary")
        replicas_df = packed_df.selectExpr(
            "trips", f"explode(sequence(0, {parallelism - 1})) AS slot"
        )
        self._copies = materialize(replicas_df.repartitionById(parallelism, "slot"))
        batch_size = batch_size or scaled_batch_size(
            row_count, TUNING_BATCH_SIZE, FULL_BATCH_SAMPLE_ROWS
        )
        self._run_slots = partial(_run_slots, profile, batch_size)
        self.parallelism = parallelism

    def run(self, trials: Mapping[int, Settings]) -> DataFrame:
        """Return one row per trial number with its holdout RMSE, which is null if the trial failed or diverged."""
        return self._run(
            [_Trial(trial_no, settings) for trial_no, settings in trials.items()]
        )

    def cross_validate(self, settings: Settings) -> DataFrame:
        """Run one trial per held-out `fold`, with the same metrics as `run`, which always holds out the last fold."""
        fold_trials = [_Trial(fold, settings, fold) for fold in range(1, FOLDS + 1)]
        return self._run(fold_trials).selectExpr(
            "int(trial_no) AS fold", "* EXCEPT (trial_no)"
        )

    def _run(self, trials: Sequence[_Trial]) -> DataFrame:
        by_slot = [trials[slot :: self.parallelism] for slot in range(self.parallelism)]
        return self._copies.mapInArrow(
            partial(self._run_slots, by_slot), from_arrow_schema(_TRIAL_RESULT)
        )


def _pack_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the small sample in memory and pack it. After a Spark sort, no task would run for an empty sample."""
    if batches := list(batches):
        batches = (
            pa.Table.from_batches(batches)
            .sort_by("key")
            .to_batches(max_chunksize=len(batches[0]))
        )
    yield pa.record_batch({"trips": pack_examples(batches)})


def _run_slots(
    profile: TrainProfile,
    batch_size: int,
    by_slot: Sequence[Sequence[_Trial]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slot, sample in zip(
            batch["slot"].to_pylist(), unpack_examples(batch["trips"])
        ):
            for trial in by_slot[slot]:
                train, holdout = _split_fit_holdout(sample, trial.held_out_fold)
                result = _run_trial(profile, trial.settings, batch_size, train, holdout)
                row = {"trial_no": trial.number, **asdict(trial.settings), **result}
                yield pa.RecordBatch.from_pylist([row], _TRIAL_RESULT)


def _split_fit_holdout(sample: np.ndarray, fold: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.random.default_rng(SEED).permutation(sample.shape[1])
    holdout_slice = slice(
        (fold - 1) * len(indices) // FOLDS, fold * len(indices) // FOLDS
    )
    return sample.take(np.delete(indices, holdout_slice), axis=1), sample.take(
        indices[holdout_slice], axis=1
    )


def _run_trial(
    profile: TrainProfile,
    settings: Settings,
    batch_size: int,
    train: np.ndarray,
    holdout: np.ndarray,
) -> dict:
    result = {"fit_rows": train.shape[1], "holdout_rows": holdout.shape[1]}
    if not train.size or not holdout.size:
        return {**result, "failure": "The sample has too few rows."}
    result["baseline_rmse"] = _rmse(train[FARE_ROW].mean(dtype=np.float64), holdout)

    schedule = Schedule(settings.lr, settings.wd, batch_size)
    rng = np.random.default_rng(SEED)
    try:
        with np.errstate(over="raise", invalid="raise"):
            optimizer = Optimizer(init_network(profile, settings))
            for epoch in range(EPOCHS):
                optimizer.train_on(
                    train, schedule, (epoch / EPOCHS, (epoch + 1) / EPOCHS), rng
                )
            network = optimizer.network()
            rmse = _rmse(
                np.concatenate(
                    [
                        ForwardPass(network, block).fares
                        for block in iter_blocks(holdout)
                    ]
                ),
                holdout,
            )
    except ArithmeticError:
        rmse = math.nan
    except Exception as error:
        return {**result, "failure": f"{type(error).__name__}: {error}"}
    return (
        {**result, "rmse": rmse}
        if math.isfinite(rmse)
        else {**result, "failure": "The fit diverged."}
    )


def _rmse(predictions: np.ndarray, trips: np.ndarray) -> float:
    return float(np.sqrt(np.square(predictions - trips[FARE_ROW]).mean()))


def run_search(
    runner: TrialRunner, warehouse: Warehouse, max_evals: int, seed: int = SEED
) -> DataFrame:
    """Run the trials in 1..max_evals not yet in the run's log, and return the log with an `is_best` flag.

    Trials run in waves of up to `runner.parallelism`, and each wave is logged on completion. The first twenty
    use random hyperparameters; later ones are proposed by the Parzen estimator from the trial history.
    """
    if max_evals < 1:
        raise ValueError("A search needs at least one trial.")
    spark = warehouse.spark
    log_table = warehouse.run_table("trials")
    n_completed = (
        warehouse.table(log_table).count() if warehouse.exists(log_table) else 0
    )
    random_df = _slots(spark, range(1, RANDOM_TRIALS + 1)).withColumns(
        sample_hyperparameters(seed, "run_id", "trial_no")
    )
    settings = _collect_trial_settings(random_df)

    while n_completed < max_evals:
        guided = n_completed >= RANDOM_TRIALS
        phase_end = max_evals if guided else min(max_evals, RANDOM_TRIALS)
        wave = range(
            n_completed + 1, min(n_completed + runner.parallelism, phase_end) + 1
        )
        if guided:
            history_df = warehouse.table(log_table).selectExpr(
                "*", "0L AS run_id", "trial_no AS trial_id", "rmse AS loss"
            )
            settings = _collect_trial_settings(
                propose_trials(
                    _slots(spark, wave), history_df, min_finished=1, seed=seed
                )
            )
        results_df = runner.run(
            {trial_no: settings[trial_no] for trial_no in wave}
        ).withColumns(
            {
                "trial_no": F.col("trial_no").cast("int"),
                "guided": F.lit(guided),
                "attempt": F.lit(warehouse.attempt),
            }
        )
        warehouse.append(log_table, results_df)
        n_completed = wave[-1]
        log.info("%d of %d trials are done.", n_completed, max_evals)

    trials = warehouse.table(log_table)
    best = trials.where("rmse IS NOT NULL").orderBy("rmse", "trial_no").first()
    return trials.withColumn(
        "is_best", F.col("trial_no").eqNullSafe(best.trial_no if best else None)
    )


def _slots(spark: SparkSession, trial_numbers: range) -> DataFrame:
    return create_small_df(
        spark,
        [(0, trial_no) for trial_no in trial_numbers],
        "run_id bigint, trial_no bigint",
    )


def _collect_trial_settings(trials: DataFrame) -> dict[int, Settings]:
    return {
        row.trial_no: Settings.from_row(row)
        for row in trials.select("trial_no", *HYPERPARAMETERS).collect()
    }
