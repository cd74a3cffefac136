"""Tests for hyperparameter search, random sampling and guided trial proposals."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from faremill.functions.search_space import INTERVALS, HYPERPARAMETERS
from faremill.operators import search
from faremill.operators.training import Settings
from faremill.operators.trial_logs import sample_random_trials
from faremill.plans import recovery, stages, trial_logs, tuning
from faremill.plans.inputs import init_prepared_run
from faremill.sources.tables import read_table
from tests import made_up
from tests.expected import to_pandas, query_pandas_df


def assert_distinct_and_in_space(trials: pd.DataFrame) -> None:
    assert not trials.duplicated(list(HYPERPARAMETERS)).any()
    assert trials.n_layers.isin([1, 2, 3]).all()
    for name, interval in INTERVALS.items():
        assert trials[name].between(interval.low, interval.high).all()


def assert_search(trials: pd.DataFrame, expected_count: int) -> pd.DataFrame:
    trials = trials.sort_values("trial_no", ignore_index=True)
    assert trials.trial_no.tolist() == list(range(1, expected_count + 1))
    assert trials.index[trials.is_best].tolist() == [trials.rmse.idxmin()]
    assert_distinct_and_in_space(trials)
    return trials


def test_random_search_persists_best_settings(spark, small_dir, warehouse):
    trials = assert_search(
        to_pandas(tuning.tune_random_search(spark, small_dir, warehouse.root)), 3
    )
    num_rows = len(query_pandas_df(small_dir, "FROM clean_trips WHERE split = 'train'"))
    assert set(zip(trials.fit_rows, trials.holdout_rows)) == {
        (num_rows * 4 // 5, num_rows - num_rows * 4 // 5)
    }
    assert stages.read_best_settings(warehouse) == Settings.from_row(
        trials[trials.is_best].iloc[0]
    )


def test_resumed_search_matches_uninterrupted_search_and_skips_saved_trials(
    spark, small_dir, monkeypatch
):
    started, original_run = [], search.TrialRunner.run
    monkeypatch.setattr(
        search.TrialRunner,
        "run",
        lambda runner, trials: started.extend(trials) or original_run(runner, trials),
    )
    resumed = assert_search(to_pandas(recovery.resume_tuning(spark, small_dir)), 6)
    assert started == [1, 2, 3, 4, 4, 5, 6]
    assert resumed.attempt.tolist() == [1, 1, 1, 2, 2, 2]
    uninterrupted = assert_search(
        to_pandas(tuning.tune_random_search(spark, small_dir, max_evals=6)), 6
    )
    assert resumed[[*HYPERPARAMETERS, "rmse"]].equals(
        uninterrupted[[*HYPERPARAMETERS, "rmse"]]
    )


def test_guided_trials_outperform_random_trials(spark, medium_dir):
    trials = assert_search(
        to_pandas(tuning.tune_guided_parallel(spark, medium_dir)), 32
    )
    assert trials.guided.tolist() == [False] * 20 + [True] * 12
    assert trials.baseline_rmse.nunique() == 1
    assert trials.rmse.min() <= 0.7 * trials.baseline_rmse[0]
    assert trials.rmse[trials.guided].median() < trials.rmse[~trials.guided].median()


def test_rerun_reranks_best_logged_trials(spark, medium_dir):
    actual = to_pandas(tuning.rerun_best_trials(spark, medium_dir)).sort_values(
        ["rmse", "trial_id"]
    )
    expected = query_pandas_df(
        medium_dir, "FROM finished_trials ORDER BY loss, trial_id LIMIT 8"
    )
    assert dict(zip(actual.trial_id, actual.logged_loss)) == dict(
        zip(expected.trial_id, expected.loss)
    )
    assert actual.new_rank.tolist() == list(range(1, 9))
    assert actual.rmse.min() <= 0.7 * actual.baseline_rmse.min()


def test_folds_hold_out_each_sampled_row_once_and_last_fold_matches_default_holdout(
    spark, small_dir
):
    folds = to_pandas(tuning.cross_validate_best_trial(spark, small_dir)).sort_values(
        "fold"
    )
    num_rows = len(query_pandas_df(small_dir, "FROM clean_trips WHERE split = 'train'"))
    assert folds.fold.tolist() == [1, 2, 3, 4, 5]
    assert folds.holdout_rows.sum() == num_rows and set(
        folds.fit_rows + folds.holdout_rows
    ) == {num_rows}
    assert folds.rmse.is_unique and (folds.rmse < folds.baseline_rmse).all()
    assert (
        folds.rmse.iloc[-1]
        == tuning.rerun_best_trials(spark, small_dir, count=1).first().rmse
    )


def test_empty_fold_has_no_rmse(spark, data_dir_of):
    data_dir = data_dir_of(
        trips=[made_up.trip(1)] * 3, tuning_trials=[made_up.make_trial_record(1, 1)]
    )
    folds = to_pandas(tuning.cross_validate_best_trial(spark, data_dir))
    assert (
        folds.rmse.isna() == (folds.holdout_rows == 0)
    ).all() and folds.holdout_rows.sum() == 3


def test_trials_run_in_separate_tasks_and_isolate_divergence_and_errors(
    spark, awkward_dir
):
    runner = stages.create_trial_runner(
        init_prepared_run(spark, awkward_dir, None), parallelism=4
    )
    trials = {
        trial_no: Settings(lr, 0.1, 0.1, 2, 8, 8, 8)
        for trial_no, lr in enumerate((0.01, 1e30, 0.02))
    }
    trials[3] = Settings(0.01, 0.1, 0.1, 2, -8, 8, 8)
    results = to_pandas(
        runner.run(trials).withColumn("task", F.spark_partition_id())
    ).sort_values("trial_no")
    assert results.task.is_unique
    assert (
        results.rmse.isna().tolist()
        == results.failure.notna().tolist()
        == [False, True, False, True]
    )


def test_different_seeds_sample_different_settings(spark, small_dir):
    runs = (init_prepared_run(spark, small_dir, None) for _ in range(2))
    first, second = (
        stages.tune(run, max_evals=1, seed=seed).first()
        for seed, run in enumerate(runs)
    )
    assert first.lr != second.lr


def test_search_rejects_sample_exceeding_row_limit(spark, small_dir, monkeypatch):
    monkeypatch.setattr(search, "MAX_SAMPLE_ROWS", 100)
    with pytest.raises(ValueError, match="more than 100"):
        tuning.tune_random_search(spark, small_dir)


def test_search_on_empty_input_has_no_best_trial(spark, empty_dir, warehouse):
    trials = tuning.tune_random_search(spark, empty_dir, warehouse.root)
    assert (
        trials.select("fit_rows", "rmse", "is_best").collect() == [(0, None, False)] * 3
    )
    with pytest.raises(ValueError, match="No tuning trial"):
        stages.read_best_settings(warehouse)


def test_random_samples_follow_search_space_and_are_independent(spark, large_dir):
    samples = to_pandas(trial_logs.draw_trial_settings(spark, large_dir))
    expected_counts = query_pandas_df(
        large_dir, "SELECT run_id, coalesce(max_evals, 3) AS n FROM tuning_runs"
    )
    trial_numbers = samples.groupby("run_id").trial_no.agg(sorted).to_dict()
    assert trial_numbers == {
        run_id: list(range(1, num_trials + 1))
        for run_id, num_trials in expected_counts.values
    }
    assert_distinct_and_in_space(samples)

    sampling_error = 1 / math.sqrt(len(samples))
    expected_cdfs = {
        "lr": np.log(samples.lr / 1e-4) / math.log(1000),
        "wd": np.log(samples.wd / 1e-4) / math.log(3000),
        "dp": (samples.dp - 0.001) / 0.499,
        "n_layers": samples.n_layers / 3,
        **{
            name: np.log((samples[name] + 0.5).clip(upper=64) / 8) / math.log(8)
            for name in HYPERPARAMETERS[4:]
        },
    }
    for name, cdf in expected_cdfs.items():
        assert (
            samples[name].rank(method="max", pct=True) - cdf
        ).abs().max() < 2.5 * sampling_error
    assert (
        np.abs(samples[list(HYPERPARAMETERS)].rank().corr() - np.eye(7)).max(axis=None)
        < 5 * sampling_error
    )


def test_increasing_max_evals_preserves_earlier_samples(spark, awkward_dir):
    runs = read_table(spark, awkward_dir, "tuning_runs")
    original, extended = (
        set(sample_random_trials(df).collect())
        for df in (runs, runs.withColumn("max_evals", F.lit(500)))
    )
    assert len(original) == 400 + 5 * 3 and original < extended


def test_proposals_favor_low_loss_settings_after_twenty_finished_trials(
    spark, data_dir_of
):
    parallelism = {1: 60, 2: 60, 3: None}
    runs = [
        {"run_id": run_id, "started_at": made_up.START, "parallelism": n}
        for run_id, n in parallelism.items()
    ]
    # The synthetic losses are lowest at a learning rate of 0.01.
    trial_log = [
        made_up.make_trial_record(i, run_id=1 if i < 600 else 2) for i in range(619)
    ]
    proposals = to_pandas(
        trial_logs.propose_guided_trials(
            spark,
            data_dir_of(tuning_runs=runs, tuning_trials=trial_log + trial_log[::2]),
        )
    )
    assert_distinct_and_in_space(proposals)

    by_run = proposals.assign(miss=(np.log10(proposals.lr) + 2).abs()).groupby("run_id")
    assert by_run.trial_no.agg(sorted).to_dict() == {
        1: list(range(601, 661)),
        2: list(range(20, 80)),
        3: [1],
    }
    assert (proposals.guided == (proposals.run_id == 1)).all() and (
        proposals.guided == (proposals.score > 0)
    ).all()
    assert by_run.miss.mean()[1] < 0.6 * by_run.miss.mean()[2]
