"""Tests for the validation accuracy and reproducibility of training jobs."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from faremill.operators import vectors
from faremill.operators.scaling import TrainProfile, feature_stats
from faremill.operators.training import (
    FitPlan,
    TrainingParallelism,
    Settings,
    fit,
    read_fit_history,
    fit_network,
    init_network,
    store_loads,
)
from faremill.plans import fare_job, recovery, stages, training
from faremill.plans.inputs import init_prepared_run
from faremill.sources.models import ModelStore
from faremill.sources.tables import read_table
from faremill.sources.warehouse import Warehouse
from faremill.spec import CONTINUOUS
from tests import made_up
from tests.expected import (
    to_pandas,
    reference_forward_pass,
    mean_smooth_l1,
    get_latest_model_record,
    rmse,
    query_pandas_df,
)

SETTINGS = Settings(
    lr=0.005, wd=0.001, dp=0.05, n_layers=2, layer_1=16, layer_2=8, layer_3=64
)


@pytest.fixture(scope="module")
def sides(medium_dir):
    clean_df = query_pandas_df(medium_dir, "FROM clean_trips ORDER BY trip_id")
    return clean_df[clean_df.split == "train"], clean_df[clean_df.split == "valid"]


def assert_learned(predictions: pd.DataFrame, train_mean: float) -> None:
    errors = predictions.predicted_fare - predictions.fare_amount
    assert np.isfinite(errors).all()
    assert (
        errors.abs().mean() <= (predictions.fare_amount - train_mean).abs().mean() / 2
    )
    if "rmse" in predictions:
        assert predictions.rmse.to_numpy() == pytest.approx(rmse(errors), rel=1e-12)


def test_saved_model_uses_best_trial_architecture_and_beats_mean_baseline(
    spark, medium_dir, sides, warehouse
):
    train, valid = sides
    predictions = to_pandas(
        training.train_fare_model(spark, medium_dir, warehouse.root)
    ).sort_values("trip_id")
    assert predictions.trip_id.tolist() == valid.trip_id.tolist()
    assert_learned(predictions, train.fare_amount.mean())

    saved = ModelStore(warehouse).load("fare_model").to_record()
    best_trial = query_pandas_df(
        medium_dir, "FROM finished_trials ORDER BY loss, trial_id"
    ).iloc[0]
    assert ([len(layer["bias"]) for layer in saved["hidden_layers"]], saved["dp"]) == (
        list(best_trial.widths),
        best_trial.dp,
    )
    assert saved["feature_stddev"] == pytest.approx(
        train[list(CONTINUOUS)].std().tolist()
    )
    assert predictions.predicted_fare.to_numpy() == pytest.approx(
        reference_forward_pass(saved, valid)[0]
    )


def test_each_epoch_uses_all_training_rows_and_reports_losses(spark, medium_dir, sides):
    history = to_pandas(training.training_history(spark, medium_dir)).sort_values(
        "epoch"
    )
    assert history.epoch.tolist() == [1, 2, 3]
    assert history.train_rows.tolist() == [len(sides[0])] * 3
    assert history.steps.diff().dropna().between(55, 70).all()
    assert history.train_loss.is_monotonic_decreasing
    assert (history.valid_loss < history.rmse).all()


def test_validation_labels_do_not_leak_and_unseen_categories_are_scored(
    spark, data_dir_of
):
    def train_and_predict(late_fare: float) -> pd.DataFrame:
        monday_morning = made_up.START.replace(hour=9)
        saturday_night = made_up.START.replace(day=7, hour=3)
        early_trips = [
            made_up.trip(trip_id, pickup_datetime=monday_morning)
            for trip_id in range(90)
        ]
        late_overrides = {"pickup_datetime": saturday_night, "fare_amount": late_fare}
        late_trips = [
            made_up.trip(trip_id, **late_overrides) for trip_id in range(90, 100)
        ]
        data_dir = data_dir_of(
            trips=early_trips + late_trips,
            tuning_trials=[made_up.make_trial_record(1, 1)],
        )
        return to_pandas(
            training.train_chronological_model(spark, data_dir)
        ).sort_values("trip_id", ignore_index=True)

    low_fare_df = train_and_predict(5.0)
    high_fare_df = train_and_predict(150.0)
    assert len(low_fare_df) >= 9 and np.isfinite(low_fare_df.predicted_fare).all()
    assert low_fare_df.predicted_fare.equals(high_fare_df.predicted_fare)


def test_chronological_model_is_validated_on_latest_trips(spark, medium_dir, sides):
    trips = pd.concat(sides)
    is_holdout = (
        trips.pickup_datetime
        >= trips.pickup_datetime.sort_values().iloc[(95 * len(trips) + 99) // 100 - 1]
    )
    predictions = to_pandas(training.train_chronological_model(spark, medium_dir))
    assert sorted(predictions.trip_id) == sorted(trips.trip_id[is_holdout])
    assert_learned(predictions, trips.fare_amount[~is_holdout].mean())


def test_resumed_training_matches_uninterrupted_run(spark, medium_dir, sides):
    predictions = to_pandas(recovery.resume_training(spark, medium_dir))
    assert set(predictions.resumed_after_epoch) == {1} and len(predictions) == len(
        sides[1]
    )
    assert predictions.predicted_fare.equals(predictions.unbroken_fare)
    assert_learned(predictions, sides[0].fare_amount.mean())


def test_warm_start_improves_on_saved_model(spark, large_dir, warehouse):
    actual = to_pandas(training.warm_start_retrain(spark, large_dir, warehouse.root))
    assert mean_smooth_l1(actual.new_fare - actual.fare_amount) < mean_smooth_l1(
        actual.old_fare - actual.fare_amount
    )
    original = get_latest_model_record(large_dir)
    retrained = (
        ModelStore(warehouse).load(f"{original['model_name']}_retrained").to_record()
    )
    assert [name for name in original if original[name] == retrained[name]] == [
        "dp",
        "feature_mean",
        "feature_stddev",
    ]


def test_learning_curve_improves_with_more_training_rows(spark, medium_dir, sides):
    hash_fraction_sql = "('0x' || md5(trip_id::VARCHAR)[:8])::BIGINT / 2 ** 32"
    hashed_trips = query_pandas_df(
        medium_dir, f"SELECT fare_amount, {hash_fraction_sql} AS u FROM clean_trips"
    )
    curve = sorted(training.learning_curve(spark, medium_dir).collect())
    for row, percent, threshold in zip(
        curve, (1, 10, 100), (0.0095, 0.095, 0.95), strict=True
    ):
        fares = hashed_trips.fare_amount[hashed_trips.u < threshold]
        assert row[:3] == (percent, len(fares), len(sides[1]))
        assert row.baseline_mae == pytest.approx(
            (sides[1].fare_amount - fares.mean()).abs().mean()
        )
        assert row.mae <= row.rmse
    assert curve[2].mae < curve[1].mae <= curve[1].baseline_mae / 2


def test_learning_curve_metrics_are_null_with_too_few_rows(spark, data_dir_of):
    data_dir = data_dir_of(
        trips=[made_up.trip(1)], tuning_trials=[made_up.make_trial_record(1, 1)]
    )
    empty_metrics = (0, None, None, None)
    curve = sorted(training.learning_curve(spark, data_dir).collect())
    assert curve == [
        (1, 0, *empty_metrics),
        (10, 0, *empty_metrics),
        (100, 1, *empty_metrics),
    ]


def test_loads_respect_row_budget_and_fit_ignores_partitioning_with_many_duplicates(
    spark, awkward_dir, monkeypatch
):
    trips = init_prepared_run(spark, awkward_dir, None).table("train")
    profile = TrainProfile.from_stats(feature_stats(trips))
    initial_network = init_network(profile, SETTINGS)
    plan = FitPlan.for_settings(profile.rows, SETTINGS, epochs=1, budget_rows=400)
    row_counts = to_pandas(
        store_loads(trips, initial_network, plan).selectExpr("length(trips) / 40 AS n")
    ).n
    assert (
        plan.waves > 1 and row_counts.max() <= 400 and row_counts.sum() == profile.rows
    )

    baseline = fit_network(trips, initial_network, plan)
    monkeypatch.setattr(vectors, "DIRECT_TASKS", 0)
    assert (
        fit_network(trips.repartition(5), initial_network, plan).parameters
        == baseline.parameters
    ).all()


def test_model_depends_on_learning_rate_but_not_file_count(spark, awkward_dir):
    def fit_parameters(trips, learning_rate: float) -> np.ndarray:
        run = Warehouse(spark)
        stages.prepare(run, trips)
        profile = TrainProfile.from_stats(stages.publish_train_stats(run))
        plan = FitPlan.for_settings(
            profile.rows,
            replace(SETTINGS, lr=learning_rate),
            epochs=1,
            budget_rows=10_000,
        )
        return fit_network(
            run.table("train"), init_network(profile, SETTINGS), plan
        ).parameters

    trips = read_table(spark, awkward_dir, "trips")
    baseline = fit_parameters(trips, 0.001)
    assert fit_parameters(trips.repartition(3), 0.001) == pytest.approx(
        baseline, abs=1e-5
    )
    assert fit_parameters(trips, 0.0001) != pytest.approx(baseline, abs=1e-2)


def test_max_batch_size_converges_at_high_learning_rate_over_multiple_waves(
    spark, medium_dir
):
    run = init_prepared_run(spark, medium_dir, None)
    # Generate near-duplicates so there are enough rows to reach the maximum batch size.
    train = run.table("train").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(58)))
    )
    train = train.withColumn("pickup_latitude", F.expr("pickup_latitude + copy * 1e-7"))
    profile = TrainProfile.from_stats(feature_stats(train))
    settings = replace(SETTINGS, lr=0.0534)
    plan = FitPlan.for_settings(
        profile.rows,
        settings,
        3,
        10**7,
        TrainingParallelism(batch_size=32768, wave_width=2, local_steps=9),
    )
    assert (plan.waves, plan.loads, plan.schedule.peak_rate) == (
        2,
        2,
        pytest.approx(0.4272),
    )

    result = fit(train, run.table("valid"), init_network(profile, settings), plan, run)
    assert (
        result.rmse
        < 0.6 * run.table("valid").selectExpr("stddev(fare_amount)").first()[0]
    )
    assert 48 <= max(row.steps for row in read_fit_history(run).collect()) <= 54


def test_fit_plans_scale_smoothly_and_steps_increase_with_row_count():
    row_counts = np.geomspace(10**4, 10**12, 2000).astype(np.int64)
    plans = [
        FitPlan.for_settings(int(num_rows), SETTINGS, epochs=3, budget_rows=10**7)
        for num_rows in row_counts
    ]
    batch_sizes, load_counts = np.array(
        [(plan.schedule.batch_size, plan.loads) for plan in plans]
    ).T
    assert {plan.schedule.peak_rate for plan in plans} == {8 * SETTINGS.lr}
    for series in (batch_sizes, load_counts):
        assert (np.diff(series) >= 0).all() and (
            np.diff(series) <= 1 + series[1:] / 100
        ).all()
    steps = (row_counts / (batch_sizes * load_counts))[row_counts > 10**7]
    assert (steps[250:] > 2.5 * steps[:-250]).all()


def test_diverged_fit_writes_no_checkpoint(spark, awkward_dir):
    run = init_prepared_run(spark, awkward_dir, None)
    profile = TrainProfile.from_stats(feature_stats(run.table("train")))
    plan = FitPlan.for_rows(
        profile.rows, peak_rate=1e30, weight_decay=0.1, epochs=2, budget_rows=10_000
    )
    with pytest.raises(ArithmeticError, match="diverged in epoch 1"):
        fit(
            run.table("train"),
            run.table("valid"),
            init_network(profile, SETTINGS),
            plan,
            run,
        )
    assert not run.exists(run.run_table("epochs"))


@pytest.mark.parametrize("rows", [10**7, 55 * 10**6, 2 * 10**12])
def test_large_inputs_use_max_batch_size_and_8x_tuned_learning_rate(rows):
    plan = FitPlan.for_settings(
        rows, replace(SETTINGS, lr=0.1), epochs=3, budget_rows=500_000
    )
    assert (plan.schedule.batch_size, plan.schedule.peak_rate) == (32768, 0.8)
    assert (
        1 < plan.loads <= 8192 and 200_000 < rows / (plan.loads * plan.waves) < 500_000
    )


def test_end_to_end_job_trains_from_csv_and_beats_mean_baseline(
    spark, medium_dir, warehouse
):
    predictions = to_pandas(
        fare_job.csv_to_saved_model(spark, medium_dir, warehouse.root)
    )
    assert (
        len(predictions) > 200
        and not predictions.duplicated(["file_name", "line_no"]).any()
    )
    assert_learned(predictions, to_pandas(warehouse.table("train")).fare_amount.mean())
    assert warehouse.table("train").where("trip_id IS NULL").count() > 0
    assert warehouse.table("valid").where("trip_id IS NULL").count() == 0
    assert (
        warehouse.table("sample")
        .join(warehouse.table("valid"), ["file_name", "line_no"])
        .count()
        == 0
    )
    assert (
        read_fit_history(
            Warehouse(spark, warehouse.root, warehouse.last_commit("models").run_id)
        ).count()
        == 3
    )


@pytest.mark.parametrize(
    "option",
    [
        {"train_fraction": 0},
        {"utilisation": 1.5},
        {"epochs": 0},
        {"parallelism": -1},
        {"split": "even"},
        {"batch_size": 1},
    ],
)
def test_invalid_options_are_rejected_on_construction(option):
    with pytest.raises(ValueError, match=next(iter(option))):
        fare_job.JobOptions(**option)


def test_end_to_end_job_rejects_empty_training_set(spark, warehouse, tmp_path):
    (tmp_path / "trips.csv").write_text(
        f"{made_up.HEADER}\n{made_up.line(1, fare_amount='0')}\n"
    )
    with pytest.raises(ValueError, match="nothing to train on"):
        fare_job.run_fare_job(warehouse, str(tmp_path / "trips.csv"))
    assert not warehouse.exists("models")
