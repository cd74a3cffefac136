"""Analysis of hyperparameter search logs. Functions expect `deduplicate_trials` output unless noted otherwise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.numeric import is_finite
from faremill.functions.schedule import one_cycle_rate
from faremill.functions.search_space import (
    MAX_LAYERS,
    layer_widths,
    parameter_count,
    sample_hyperparameters,
)
from faremill.operators.joins import join_lookup
from faremill.operators.ordering import Ranges, repeat_rows
from faremill.operators.quantiles import grouped_quantiles
from faremill.sources.storage import materialize
from faremill.spec import BATCH_SIZE, BATCH_SIZE_RATIO, EPOCHS, MAX_EVALS, SEED

# Bucket expression per hyperparameter, before flooring: half decades, tenths, and steps of eight for active layers.
_BUCKETS = {
    "lr": "2 * log10(lr)",
    "wd": "2 * log10(wd)",
    "dp": "10 * dp",
    "n_layers": "n_layers",
    **{
        f"layer_{layer}": f"IF(n_layers >= {layer}, layer_{layer} / 8, NULL)"
        for layer in range(1, MAX_LAYERS + 1)
    },
}


def finished_loss() -> Column:
    """Return the loss for finished trials (status 'ok' and a finite loss), and null otherwise."""
    return F.when((F.col("status") == "ok") & is_finite("loss"), F.col("loss"))


def deduplicate_trials(raw_log: DataFrame) -> DataFrame:
    """Deduplicate a raw trial log, setting the loss to null for unfinished trials."""
    return raw_log.drop("finished_at").withColumn("loss", finished_loss()).distinct()


def best_trial_agg(*columns: Column | str) -> Column:
    """Aggregate to a struct of loss, trial_id and `columns` for the lowest-loss trial, breaking ties by lowest ID."""
    return F.min(
        F.when(F.col("loss").isNotNull(), F.struct("loss", "trial_id", *columns))
    )


def best_trials(trials: DataFrame, count: int) -> DataFrame:
    """Return the `count` finished trials with the lowest loss across all runs."""
    return trials.filter("loss IS NOT NULL").orderBy("loss", "trial_id").limit(count)


def describe_architectures(trials: DataFrame) -> DataFrame:
    """Return each trial's hidden layer widths and trainable parameter count."""
    widths_df = trials.select("trial_id", "run_id", layer_widths().alias("widths"))
    return widths_df.withColumn("parameter_count", parameter_count("widths"))


def select_best_trial_per_run(runs: DataFrame, trials: DataFrame) -> DataFrame:
    """Return each run's trial counts and best hyperparameters, with the learning rate scaled for final training."""
    run_stats_df = trials.groupBy("run_id").agg(
        F.count("*").alias("n_trials"),
        F.count("loss").alias("n_finished"),
        best_trial_agg("lr", "wd", "dp", layer_widths().alias("widths")).alias("best"),
    )
    return runs.join(run_stats_df, "run_id", "left").selectExpr(
        *runs.columns,
        "coalesce(n_trials, 0) AS n_trials",
        "coalesce(n_finished, 0) AS n_finished",
        "best.trial_id AS best_trial_id",
        *(f"best.{name}" for name in ("loss", "lr", "wd", "dp", "widths")),
        f"{BATCH_SIZE_RATIO} * best.lr AS adjusted_lr",
    )


def learning_rate_schedules(runs: DataFrame, trials: DataFrame) -> DataFrame:
    """Return the epoch and learning rate for every step of each run's final training."""
    steps_df = runs.filter("train_rows > 0").selectExpr(
        "run_id",
        f"(train_rows - 1) div {BATCH_SIZE} + 1 AS batches",
        f"batches * coalesce(number_of_epochs, {EPOCHS}) AS steps",
    )
    plans_df = (
        select_best_trial_per_run(steps_df, trials)
        .filter("adjusted_lr IS NOT NULL")
        .select(*steps_df.columns, "adjusted_lr")
    )
    return repeat_rows(plans_df, "steps", "step").select(
        "run_id",
        "step",
        F.expr("int(step div batches + 1) AS epoch"),
        one_cycle_rate(F.col("adjusted_lr"), F.expr("step / steps")).alias(
            "learning_rate"
        ),
    )


def sample_random_trials(runs: DataFrame, seed: int = SEED) -> DataFrame:
    """Sample hyperparameters for trials 1..max_evals of each run. Increasing max_evals preserves earlier samples."""
    counts_df = runs.selectExpr("run_id", f"coalesce(max_evals, {MAX_EVALS}) AS trials")
    numbered_df = repeat_rows(counts_df, "trials", "earlier").selectExpr(
        "run_id", "int(earlier + 1) AS trial_no"
    )
    return numbered_df.withColumns(sample_hyperparameters(seed, "run_id", "trial_no"))


def compute_search_progress(trials: DataFrame) -> DataFrame:
    """Return, per trial, its run's best loss so far, an improvement flag, and the regret (gap to the final best)."""
    ranges = Ranges.of(
        trials.select("trial_id", "run_id", "loss"), ["run_id"], ["trial_id"]
    )
    numbered = ranges.with_running_totals(sums={"place": F.lit(1)})
    # The running minimum of this struct gives the lowest loss so far and the position of the first trial to reach it.
    loss_with_position = F.expr("IF(loss IS NULL, NULL, struct(loss, place))")
    return numbered.with_running_totals(
        minima={"best": loss_with_position}
    ).rows.selectExpr(
        "trial_id",
        "run_id",
        "int(place) AS trial_no",
        "best.loss AS best_loss",
        "best.place <=> place AS improved",
        "int(place - best.place) AS trials_since_best",
        "best.loss - best_overall.loss AS regret",
    )


def setting_effects(trials: DataFrame) -> DataFrame:
    """Summarise finished trials' excess loss over their run's best, grouped by hyperparameter and value bucket."""
    finished_df = trials.filter("loss IS NOT NULL")
    min_loss_df = finished_df.groupBy("run_id").agg(F.min("loss").alias("lowest"))
    buckets_sql = ", ".join(
        f"'{name}', int(floor({bucket}))" for name, bucket in _BUCKETS.items()
    )
    excess_loss_df = materialize(
        join_lookup(
            finished_df, min_loss_df, ["run_id"], salt_by="trial_id", row_bytes=32
        )
        .selectExpr(
            "loss - lowest AS excess",
            f"stack({len(_BUCKETS)}, {buckets_sql}) AS (setting, bucket)",
        )
        .filter("bucket IS NOT NULL")
    )
    group_keys = ["setting", "bucket"]
    summary_df = excess_loss_df.groupBy(*group_keys).agg(
        F.expr("count(*) AS n_trials"),
        F.expr("count_if(excess = 0) AS n_winners"),
        F.expr("avg(excess) AS mean_excess"),
    )
    return summary_df.join(
        grouped_quantiles(excess_loss_df, group_keys, "excess", {"median_excess": 0.5}),
        group_keys,
    )
