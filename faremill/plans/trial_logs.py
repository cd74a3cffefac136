"""Jobs that analyse hyperparameter search logs and plan the next trials."""

from pyspark.sql import DataFrame, SparkSession

from faremill.operators.parzen import next_trial_slots, propose_trials, rank_queue
from faremill.operators.trial_logs import (
    describe_architectures,
    deduplicate_trials,
    sample_random_trials,
    compute_search_progress,
    learning_rate_schedules,
    setting_effects,
    select_best_trial_per_run,
)
from faremill.sources.tables import read_table


def draw_trial_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a new, reproducible set of random trial hyperparameters for each run."""
    return sample_random_trials(read_table(spark, data_dir, "tuning_runs"))


def trial_architectures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each logged trial's network architecture and trainable parameter count from its hyperparameters."""
    return describe_architectures(_read_trials(spark, data_dir))


def best_trial_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best trial and derive the settings for its final training."""
    return select_best_trial_per_run(
        read_table(spark, data_dir, "tuning_runs").select("run_id"),
        _read_trials(spark, data_dir),
    )


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each search's running best loss by trial, to show how many trials are worth running."""
    return compute_search_progress(_read_trials(spark, data_dir))


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ranges of each hyperparameter gave low losses across all logged searches."""
    return setting_effects(_read_trials(spark, data_dir))


def one_cycle_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-step learning rate schedule for each run's final training."""
    return learning_rate_schedules(
        read_table(spark, data_dir, "tuning_runs"), _read_trials(spark, data_dir)
    )


def rank_queued_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stopped search's queued trials by their likelihood ratio under its good versus bad trials."""
    return rank_queue(_read_trials(spark, data_dir))


def propose_guided_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose each run's next batch of trials: random until 20 have finished, then guided by their losses."""
    trials = _read_trials(spark, data_dir)
    return propose_trials(
        next_trial_slots(read_table(spark, data_dir, "tuning_runs"), trials), trials
    )


def _read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_trials(read_table(spark, data_dir, "tuning_trials"))
