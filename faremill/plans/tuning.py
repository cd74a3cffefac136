"""Jobs that tune hyperparameters on a sample of the current training set.

Every trial fits a new network on the same 80% of the sample and is evaluated on the remaining holdout.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.functions.search_space import HYPERPARAMETERS
from faremill.operators.search import FOLDS
from faremill.operators.training import Settings
from faremill.operators.trial_logs import best_trials, deduplicate_trials
from faremill.plans import stages
from faremill.plans.inputs import init_tuning_run
from faremill.sources.tables import read_table, create_small_df
from faremill.spec import MAX_EVALS


def tune_random_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_evals: int = MAX_EVALS,
) -> DataFrame:
    """Run the default sequential random search and publish the lowest-RMSE hyperparameters as `best_settings`."""
    trials = stages.tune(init_tuning_run(spark, data_dir, out_dir), max_evals)
    return trials.select(
        "trial_no", *HYPERPARAMETERS, "fit_rows", "holdout_rows", "rmse", "is_best"
    )


def tune_guided_parallel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_evals: int = 32,
    parallelism: int = 4,
) -> DataFrame:
    """Run trials in parallel, guided by earlier losses after the first 20, and publish `best_settings`."""
    trials = stages.tune(
        init_tuning_run(spark, data_dir, out_dir), max_evals, parallelism
    )
    return trials.select(
        "trial_no", "guided", *HYPERPARAMETERS, "rmse", "baseline_rmse", "is_best"
    )


def rerun_best_trials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 8
) -> DataFrame:
    """Rerun the best logged trials in parallel on current trips and publish the ranked results as `reruns`."""
    warehouse = init_tuning_run(spark, data_dir, out_dir)
    top_trials = best_trials(
        deduplicate_trials(read_table(spark, data_dir, "tuning_trials")), count
    ).collect()
    runner = stages.create_trial_runner(warehouse, parallelism=count)
    results = runner.run(
        {trial.trial_id: Settings.from_row(trial) for trial in top_trials}
    )
    # Both sides of the join have at most `count` rows.
    logged_losses = create_small_df(
        spark,
        [(trial.trial_id, trial.loss) for trial in top_trials],
        "trial_no bigint, loss double",
    )
    reruns = results.join(F.broadcast(logged_losses), "trial_no").selectExpr(
        "trial_no AS trial_id",
        "loss AS logged_loss",
        "rmse",
        "row_number() OVER (ORDER BY rmse NULLS LAST, trial_no) AS new_rank",
        "baseline_rmse",
    )
    return warehouse.publish("reruns", reruns)


def cross_validate_best_trial(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run 5-fold cross-validation of the best logged settings on the sample and publish the results as `folds`.

    The spread in RMSE across folds is random noise. If the best trial leads a search by much less than
    that spread, its lead is not significant, and a larger sample would help more than further trials.
    """
    warehouse = init_tuning_run(spark, data_dir, out_dir)
    stages.adopt_best_trial(warehouse, read_table(spark, data_dir, "tuning_trials"))
    folds = stages.create_trial_runner(warehouse, parallelism=FOLDS).cross_validate(
        stages.read_best_settings(warehouse)
    )
    return warehouse.publish(
        "folds",
        folds.select("fold", "fit_rows", "holdout_rows", "rmse", "baseline_rmse"),
    )
